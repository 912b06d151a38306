"""Incremental jobs: stopped and restarted runs end equal to the batch result, without doubles."""

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from calltone.operators import blocks as B
from calltone.operators import scoring as S
from calltone.operators.inference import pretrained_classifier
from calltone.plans import tables
from calltone.plans.stages import Stages
from calltone.schemas import BLOCKS, CALL_METRICS_V2, CLASSIFIED, LEXICON_SCORED, SCORED, column_names
from calltone.streaming import incremental as I
from calltone.streaming.progress import UnsafeRestartError
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


def split_parquet(src: str, folder: str, parts: int, start: int = 0, stop: int = None):
    """Copy the rows of ``src`` into ``parts`` files; write only files ``start``..``stop``."""
    table = pq.read_table(src)
    os.makedirs(folder, exist_ok=True)
    n = table.num_rows
    stop = parts if stop is None else stop
    for i in range(start, stop):
        lo, hi = n * i // parts, n * (i + 1) // parts
        pq.write_table(table.slice(lo, hi - lo), os.path.join(folder, f"part-{i:03d}.parquet"))


@pytest.fixture(scope="module")
def inputs(spark):
    folder = data_dir("odd")
    if not os.path.isdir(folder):
        pytest.skip("odd inputs missing")
    return folder, Stages.from_folder(spark, folder)


def test_blocks_resume_after_stop(spark, inputs, scratch_dir):
    folder, stages = inputs
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    split_parquet(f"{folder}/transcripts.parquet", src, 6, 0, 3)
    I.incremental_speaker_blocks(spark, src, out, ckpt, stages.vocabulary, max_files=1)
    split_parquet(f"{folder}/transcripts.parquet", src, 6, 3, 6)
    I.incremental_speaker_blocks(spark, src, out, ckpt, stages.vocabulary, max_files=2)
    I.incremental_speaker_blocks(spark, src, out, ckpt, stages.vocabulary, max_files=2)
    expected = rows_of(stages.blocks)
    assert_same_rows(spark.read.parquet(out), expected, column_names(BLOCKS))


def _blocks_folder(spark, stages, scratch_dir, parts=4):
    blocks_dir = os.path.join(scratch_dir, "blocks")
    stages.blocks.repartition(parts).write.parquet(blocks_dir)
    return blocks_dir


def test_lexicon_scores_refuse_and_restart(spark, inputs, scratch_dir):
    _, stages = inputs
    blocks_dir = _blocks_folder(spark, stages, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "scored"), os.path.join(scratch_dir, "progress")
    I.incremental_lexicon_scores(spark, blocks_dir, out, ckpt, stages.lexicon, max_files=1)
    I.incremental_lexicon_scores(spark, blocks_dir, out, ckpt, stages.lexicon, max_files=1)
    expected = rows_of(stages.lexicon_scored)
    assert_same_rows(spark.read.parquet(out), expected, column_names(LEXICON_SCORED))
    with pytest.raises(UnsafeRestartError):
        I.incremental_lexicon_scores(spark, blocks_dir, out, os.path.join(scratch_dir, "other"), stages.lexicon)
    fresh = os.path.join(scratch_dir, "scored_again")
    I.incremental_lexicon_scores(spark, blocks_dir, fresh, ckpt, stages.lexicon)
    assert_same_rows(spark.read.parquet(fresh), expected, column_names(LEXICON_SCORED))


def test_both_scores(spark, inputs, scratch_dir):
    _, stages = inputs
    blocks_dir = _blocks_folder(spark, stages, scratch_dir)
    out, ckpt = os.path.join(scratch_dir, "scored"), os.path.join(scratch_dir, "progress")
    I.incremental_block_scores(spark, blocks_dir, out, ckpt, stages.lexicon, stages.classifier, max_files=3)
    expected = rows_of(S.classify_linear(stages.lexicon_scored, stages.classifier))
    assert_same_rows(spark.read.parquet(out), expected, column_names(SCORED))


def test_streaming_call_metrics_equal_batch(spark, inputs, scratch_dir):
    _, stages = inputs
    scored_dir = os.path.join(scratch_dir, "scored")
    stages.scored.select(*column_names(SCORED)).orderBy("block_idx").repartition(5).write.parquet(scored_dir)
    out, ckpt = os.path.join(scratch_dir, "calls"), os.path.join(scratch_dir, "ckpt")
    files = sorted(f for f in os.listdir(scored_dir) if f.endswith(".parquet"))
    staging = os.path.join(scratch_dir, "arriving")
    os.makedirs(staging)
    for f in files[:2]:
        os.link(os.path.join(scored_dir, f), os.path.join(staging, f))
    I.streaming_call_metrics(spark, staging, out, ckpt, max_files=1)
    for f in files[2:]:
        os.link(os.path.join(scored_dir, f), os.path.join(staging, f))
    I.streaming_call_metrics(spark, staging, out, ckpt, max_files=2)
    got = I.current_call_metrics(spark, out)
    assert_same_rows(got, rows_of(stages.call_metrics), column_names(CALL_METRICS_V2))
    snapshot = I.compact_call_metrics(spark, out, os.path.join(scratch_dir, "snapshot"))
    assert_same_rows(snapshot, rows_of(stages.call_metrics), column_names(CALL_METRICS_V2))


def test_upsert_keeps_one_version_per_call(spark, inputs, scratch_dir):
    folder, stages = inputs
    src, out, ckpt = (os.path.join(scratch_dir, x) for x in ("in", "out", "ckpt"))
    split_parquet(f"{folder}/transcripts.parquet", src, 3, 0, 2)
    I.upsert_call_blocks(spark, src, out, ckpt, stages.vocabulary, max_files=1)
    split_parquet(f"{folder}/transcripts.parquet", src, 3, 2, 3)
    I.upsert_call_blocks(spark, src, out, ckpt, stages.vocabulary, max_files=1)
    current = rows_of(I.current_call_blocks(spark, out))
    keys = [(r["symbol"], r["year"], r["quarter"], r["block_idx"]) for r in current]
    assert len(keys) == len(set(keys))
    per_row = rows_of(B.build_speaker_blocks(
        stages.transcripts.withColumn("_row", F.monotonically_increasing_id()), stages.vocabulary,
        keep_extra=["_row"]))
    versions = {}
    for b in per_row:
        versions.setdefault((b["symbol"], b["year"], b["quarter"]), {}).setdefault(b["_row"], set()).add(
            tuple(b[c] for c in column_names(BLOCKS)))
    by_call = {}
    for r in current:
        by_call.setdefault((r["symbol"], r["year"], r["quarter"]), set()).add(tuple(r[c] for c in column_names(BLOCKS)))
    assert set(by_call) == set(versions)
    for call, blocks in by_call.items():
        assert any(blocks == v for v in versions[call].values()), call


@pytest.mark.parametrize("parts", [1, 3])
def test_upserted_table_holds_whole_calls_of_a_folder(spark, inputs, scratch_dir, parts):
    folder, stages = inputs
    for name in os.listdir(folder):
        if name != "transcripts.parquet":
            os.symlink(os.path.join(folder, name), os.path.join(scratch_dir, name))
    table = os.path.join(scratch_dir, "transcripts.parquet")
    if parts == 1:
        os.symlink(f"{folder}/transcripts.parquet", table)
    else:
        split_parquet(f"{folder}/transcripts.parquet", table, parts)
    current = rows_of(tables.upsert_call_blocks(spark, scratch_dir))
    keys = [(r["symbol"], r["year"], r["quarter"], r["block_idx"]) for r in current]
    assert len(keys) == len(set(keys))
    calls = {(b["symbol"], b["year"], b["quarter"]) for b in rows_of(stages.blocks)}
    assert {key[:3] for key in keys} == calls


class _UpDownModel:
    """Made up for the test: counts of 'growth' and 'loss' as logits."""

    labels = ["positive", "negative", "neutral"]

    def logits(self, texts, max_tokens):
        return [[t.split()[:max_tokens].count("growth"), t.split()[:max_tokens].count("loss"), 0.5] for t in texts]


def test_pretrained_labels_resume_after_stop(spark, inputs, scratch_dir):
    folder, stages = inputs
    blocks, out, ckpt = (os.path.join(scratch_dir, x) for x in ("blocks", "labelled", "progress"))
    classify = pretrained_classifier(spark.read.parquet(f"{data_dir('sf0.001')}/classifier_model.parquet"))
    stored = _blocks_folder(spark, stages, os.path.join(scratch_dir, "all"), parts=1)
    [file] = [name for name in os.listdir(stored) if name.endswith(".parquet")]
    for start, stop in ((0, 2), (2, 4), (4, 4)):  # two deliveries, then a run that finds nothing new
        split_parquet(os.path.join(stored, file), blocks, 4, start, stop)
        I.incremental_model_labels(spark, blocks, out, ckpt, classify, max_files=1)
    expected = rows_of(classify(spark.read.parquet(stored)))
    assert_same_rows(spark.read.parquet(out), expected, column_names(CLASSIFIED), rel=1e-5)
