"""Fingerprint likeness against sets of word chains in plain Python (all texts are made up)."""

import re

import numpy as np
from pyspark.sql import functions as F

from calltone.llm import spot_signatures as G


def chains(text):
    """The signatures of a text, unhashed."""
    words = [w for w in re.split(r"[\W_]+", (text or "").lower()) if w]
    content = [(i, w) for i, w in enumerate(words) if w not in G.ANCHORS]
    plain = {("+", *words[i:i + 4]) for i in range(len(words))}
    return plain | {(w, *[c for j, c in content if j > i][:3]) for i, w in enumerate(words) if w in G.ANCHORS}


def test_likeness_matches_sets_of_chains(spark):
    rng = np.random.default_rng(4)
    words = ["the", "of", "und", "la", *(f"w{i}" for i in range(60)), "漢字", "Größe"]
    texts = [" ".join(rng.choice(words[(4 if i % 3 == 0 else 0):], n)) for i, n in enumerate([1, 3, 40, 41, 300, 301, 320])]
    texts += [None, "", " \n", "the", "the " * 2000, texts[4] + " more", texts[6].replace("w1 ", "w2 ")]
    pairs = [(a, b) for a in texts for b in texts]
    df = spark.createDataFrame(pairs, "a string, b string").select(
        "a", "b", G.likeness(G.signatures(F.col("a")), G.signatures(F.col("b"))).alias("near"),
        (G.fingerprint(G.signatures(F.col("a"))) == G.fingerprint(G.signatures(F.col("b")))).alias("same"))
    for r in df.collect():
        a, b = chains(r.a), chains(r.b)
        assert abs(r.near - (len(a & b) / len(a | b) if a | b else 1.0)) < 1e-12
        assert r.same == (a == b)


def test_one_more_word_changes_little(spark):
    few_anchors = " ".join(f"item{i}" for i in range(320))
    df = spark.createDataFrame([(few_anchors, "the " + few_anchors)], "a string, b string")
    assert df.select(G.likeness(G.signatures(F.col("a")), G.signatures(F.col("b")))).first()[0] > 0.95
