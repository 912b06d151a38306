"""Repacking of partitions that miss their bound, and the ids of the corpus pipeline's sequences."""

import os

import numpy as np
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from calltone.llm import packing, tokens
from tests.conftest import data_dir


def test_repacking_saves_sequences_and_keeps_every_piece(spark):
    lengths = np.random.default_rng(2).integers(15, 51, 240)
    pieces = spark.createDataFrame([(i, 0, int(n)) for i, n in enumerate(lengths)], "doc_id long, piece int, length long")
    sequences = lambda packed: packed.select("sequence_id").distinct().count()
    packed = packing.pack(pieces, capacity=100, pieces_per_partition=30)
    assert sequences(packed) < sequences(packing._packed(pieces, 8, 0, 100))
    assert sorted((r.doc_id, r.length) for r in packed.collect()) == list(enumerate(lengths))
    assert packed.groupBy("sequence_id").agg(F.sum("length").alias("n")).filter("n > 100").isEmpty()


def test_pipeline_returns_the_ids_of_the_texts_it_keeps(spark):
    folder = data_dir("sf0.001")
    rows = corpus_pipeline.run(spark, folder).collect()
    texts = {r.doc_id: r.text for r in spark.read.parquet(f"{folder}/documents.parquet").collect()}
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"), "rb") as file:
        ranks = tokens.parse_ranks(file.read())
    encoding = tiktoken.Encoding("ranks", pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    ids, places = {}, {}
    for r in sorted(rows, key=lambda r: (r.doc_id, r.piece)):
        ids[r.doc_id] = ids.get(r.doc_id, []) + r.ids
        places.setdefault(r.sequence_id, []).append((r.offset, len(r.ids)))
    assert 0 < len(ids) < len(texts)
    assert all(own == [*encoding.encode_ordinary(texts[doc] or ""), packing.END_ID] for doc, own in ids.items())
    for own in places.values():
        ends = np.cumsum([n for _, n in sorted(own)])
        assert [start for start, _ in sorted(own)] == [0, *ends[:-1]] and ends[-1] <= packing.CAPACITY
