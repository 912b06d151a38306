"""Batched model inference with a stand-in model; texts are made up for the test."""

import os
import time

import pyarrow.parquet as pq
import pytest

from calltone.operators import inference as INF
from tests.compare import rows_of
from tests.conftest import data_dir


class WordCountModel:
    """Made up for the test: logits from counts of 'up' and 'down'."""

    labels = ["positive", "negative", "neutral"]

    def logits(self, texts, max_tokens):
        assert len(texts) <= 2
        out = []
        for t in texts:
            words = t.split()[:max_tokens]
            out.append([words.count("up"), words.count("down"), 0.5])
        return out


def test_batched_classification(spark):
    df = spark.createDataFrame([("up up",), ("down",), ("",), (None,), ("flat",), ("up down down",)],
                               "clean_text string").repartition(2)
    got = {r["clean_text"]: (r["finbert_sentiment"], round(r["finbert_confidence"], 6))
           for r in rows_of(INF.classify_with_model(df, WordCountModel, "word-count", batch_size=2, max_tokens=2))}
    assert got[""] == ("neutral", 0.0) and got[None] == ("neutral", 0.0)
    assert got["up up"][0] == "positive" and got["down"][0] == "negative" and got["flat"][0] == "neutral"
    assert got["up down down"][0] == "positive"


def test_softmax_decode_ties_to_first_label():
    import numpy as np
    labels, conf = INF.softmax_decode(np.array([[1.0, 1.0, 0.0]]), ["a", "b", "c"])
    assert labels == ["a"] and abs(conf[0] - np.e / (2 * np.e + 1)) < 1e-12


class EvenBatchModel(WordCountModel):
    """Made up for the test: fails on a batch that mixes long and short texts."""

    def logits(self, texts, max_tokens):
        lengths = [len(t) for t in texts]
        assert max(lengths) - min(lengths) <= 3, lengths
        return super().logits(texts, max_tokens)


def test_texts_of_like_length_share_a_batch(spark):
    texts = [" ".join(["up" if i % 3 else "down"] * (1 if i % 2 else 40)) for i in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "i int, clean_text string").coalesce(1)
    got = rows_of(INF.classify_with_model(df, EvenBatchModel, "even-batches", batch_size=2))
    assert {r["i"]: r["finbert_sentiment"] for r in got} == {
        i: "positive" if i % 3 else "negative" for i in range(20)}


class NumberedModel(WordCountModel):
    """Made up for the test: its only label names the process and the moment that loaded it."""

    def __init__(self):
        self.labels = [f"{os.getpid()} {time.perf_counter_ns()}"]

    def logits(self, texts, max_tokens):
        return [[0.0]] * len(texts)


def test_a_worker_loads_the_model_once_for_all_its_tasks(spark):
    df = spark.range(400).selectExpr("'up' AS clean_text").repartition(16)
    loads = {r.finbert_sentiment for r in INF.classify_with_model(df, NumberedModel, "numbered").collect()}
    assert len(loads) == len({load.split()[0] for load in loads})


def test_blocks_of_one_file_are_labelled_on_all_cores(spark):
    path = os.path.join(data_dir("sf0.001"), "classifier_model.parquet")
    if not os.path.exists(path):
        pytest.skip("inputs missing")
    df = spark.range(400).selectExpr("id", "'strong quarter' AS clean_text").coalesce(1)
    got = INF.pretrained_classifier(spark.read.parquet(path))(df).selectExpr("id", "spark_partition_id() AS part").collect()
    assert sorted(r.id for r in got) == list(range(400))
    assert len({r.part for r in got}) >= 2 * spark.sparkContext.defaultParallelism


def test_word_ids_equal_those_of_whole_texts():
    path = os.path.join(data_dir("sf0.001"), "classifier_model.parquet")
    if not os.path.exists(path):
        pytest.skip("inputs missing")
    files = {r["file"]: r["content"] for r in pq.read_table(path).to_pylist()}
    model = INF.OnnxTextClassifier(files["model.onnx"], files["tokenizer.json"], WordCountModel.labels)
    # Made up for the test: odd spaces, accents, control characters, special tokens, long words and texts.
    texts = ["growth in revenue", "  Caf\u00e9\u00a0au\tlait,\x1cno\x85 [SEP] x[MASK]y ", "\u4e2d\u6587 e \u0301 \u0130 \u03a3\u03a3",
             "z" * 150 + " margin", "strong quarter " * 300]
    by_word = model.encoded(texts, 64)
    assert model.ends
    model.ends = None
    whole = model.encoded(texts, 64)
    assert all((by_word[name] == whole[name]).all() for name in whole)
