"""The Merkle manifest against a recursive one in plain Python (all texts are made up)."""

import hashlib

import pytest
from pyspark.sql import functions as F

from calltone.llm import merkle_manifest as M


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def encoded(value):
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def root_of(nodes, fanout):
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + fanout]) for i in range(0, len(nodes), fanout)]
    return nodes[0]


ROWS = ([(i, "en", f"text {i}") for i in range(23)] + [(i, "de", "gleich") for i in range(30, 34)]
        + [(40, "10", "a"), (41, "2", None), (42, None, ""), (43, None, "ü" * 50_000), (44, "en", "x"), (44, "en", "x"),
           (None, "en", "no id")])


@pytest.mark.parametrize("fanout, small", [(2, 1000), (2, 0), (3, 1000)])
def test_manifest_matches_recursion(spark, monkeypatch, fanout, small):
    monkeypatch.setattr(M, "SMALL_LEVEL", small)
    docs = spark.createDataFrame(ROWS, "doc_id long, lang string, text string").repartition(5)
    got = M.merkle_manifest(docs, M.leaf_digest(F.col("doc_id"), F.col("text")), "lang", "doc_id", ["doc_id", "lang"],
                            fanout)
    rows = got.withColumns({"folded": M.folded(F.col("leaf"), F.col("steps")),
                            "other": M.folded(F.lit("0" * 64), F.col("steps"))}).collect()
    groups = {}
    for doc, lang, text in sorted(ROWS, key=lambda r: (r[0] is not None, r[0] or 0)):
        groups.setdefault(lang, []).append(digest(encoded(doc), encoded(text)))
    order = sorted(groups, key=lambda lang: (lang is not None, (lang or "").encode()))
    subroots = {lang: root_of(groups[lang], fanout) for lang in order}
    root = root_of([subroots[lang] for lang in order], fanout)
    assert len(rows) == len(ROWS)
    for r in rows:
        assert r.leaf in groups[r.lang]
        assert (r.subroot, r.root, r.folded) == (subroots[r.lang], root, root)
        assert r.other != root


def test_single_and_no_rows(spark):
    docs = spark.createDataFrame(ROWS[:1], "doc_id long, lang string, text string")
    manifest = lambda rows: M.merkle_manifest(rows, M.leaf_digest(F.col("text")), "lang", "doc_id", ["doc_id"])
    row = manifest(docs).first()
    assert row.leaf == row.subroot == row.root and row.steps == []
    assert manifest(docs.limit(0)).collect() == []
