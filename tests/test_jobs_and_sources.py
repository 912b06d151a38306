"""Landing checks, CSV round trips, partition overwrites, dictionaries of all sizes."""

import os
import shutil

import pytest
from pyspark.sql import functions as F

from calltone.plans import jobs, tables
from calltone.plans.stages import Stages
from calltone.schemas import (BLOCKS, CALL_METRICS_V2, CLASSIFIED, LEXICON_SCORED, ROLE_SECTION_METRICS_V2,
                              SCORED, column_names)
from calltone.sources import export, landing
from calltone.sources.landing import Resources
from calltone.streaming.incremental import incremental_lexicon_scores
from tests.compare import assert_same_rows, rows_of
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def folder():
    path = data_dir("odd")
    if not os.path.isdir(path):
        pytest.skip("odd inputs missing")
    return path


def test_landing_fails_early_on_missing_column(spark, folder, scratch_dir):
    path = os.path.join(scratch_dir, "broken")
    spark.read.parquet(f"{folder}/transcripts.parquet").drop("structured_content").write.parquet(path)
    with pytest.raises(landing.MissingInputError, match="structured_content"):
        landing.land_transcripts(spark, path)
    labels = os.path.join(scratch_dir, "labels")
    spark.read.parquet(f"{folder}/finbert_labels.parquet").drop("speaker").write.parquet(labels)
    with pytest.raises(landing.MissingInputError, match="speaker"):
        landing.land_classifier_labels(spark, labels)


def test_landing_casts_to_declared_types(spark, folder, scratch_dir):
    path = os.path.join(scratch_dir, "wide")
    spark.read.parquet(f"{folder}/transcripts.parquet").withColumn("year", F.col("year").cast("long")) \
        .write.parquet(path)
    landed = landing.land_transcripts(spark, path)
    assert dict(landed.dtypes)["year"] == "int"
    assert landed.count() == spark.read.parquet(path).count()


def test_csv_exports_round_trip_in_key_order(spark, folder, scratch_dir):
    stages = Stages.from_folder(spark, folder)
    calls = stages.call_metrics
    back = jobs.export_call_metrics_csv(spark, calls, os.path.join(scratch_dir, "calls_csv"))
    assert_same_rows(back, rows_of(calls.select(*column_names(CALL_METRICS_V2))), column_names(CALL_METRICS_V2))
    files = [f for f in os.listdir(os.path.join(scratch_dir, "calls_csv")) if f.endswith(".csv")]
    assert len(files) == 1
    with open(os.path.join(scratch_dir, "calls_csv", files[0])) as fh:
        lines = fh.read().splitlines()
    assert lines[0] == ",".join(column_names(CALL_METRICS_V2))
    keys = [tuple(r[c] for c in ("symbol", "company_name", "year", "quarter", "date")) for r in back.collect()]
    assert keys == sorted(keys)
    first = len(keys)
    again = jobs.export_call_metrics_csv(spark, calls, os.path.join(scratch_dir, "calls_csv"))
    assert again.count() == first
    roles = jobs.export_role_metrics_csv(spark, stages.role_section_metrics, os.path.join(scratch_dir, "roles"))
    assert_same_rows(roles, rows_of(stages.role_section_metrics), column_names(ROLE_SECTION_METRICS_V2))


def test_partition_overwrite_replaces_only_chosen_quarters(spark, folder, scratch_dir):
    stages = Stages.from_folder(spark, folder)
    scored = stages.scored.select(*column_names(SCORED))
    path = os.path.join(scratch_dir, "by_quarter")
    full = jobs.write_scored_partitions(scored, path)
    assert_same_rows(full, rows_of(scored), column_names(SCORED))
    year, quarter = rows_of(scored.where(F.col("year").isNotNull()).select("year", "quarter").limit(1))[0].values()
    changed = scored.withColumn("block_length", F.col("block_length") + 1000)
    after = rows_of(jobs.write_scored_partitions(changed, path, quarters=[(year, quarter)]))
    chosen = lambda r: r["year"] == year and r["quarter"] == quarter
    assert all(r["block_length"] >= 1000 for r in after if chosen(r))
    assert all(r["block_length"] < 1000 for r in after if not chosen(r))
    assert len(after) == len(rows_of(scored))


def test_partition_overwrite_empties_a_chosen_quarter_and_takes_nulls(spark, scratch_dir):
    rows = [(2024, 1, "a"), (2024, 2, "b"), (None, None, "c")]
    columns = "year int, quarter int, speaker string"
    jobs.write_scored_partitions(spark.createDataFrame(rows, columns), scratch_dir)
    later = spark.createDataFrame([(None, None, "d"), (2024, 2, "not chosen")], columns)
    stored = jobs.write_scored_partitions(later, scratch_dir, quarters=[(2024, 1), (None, None)])
    assert {tuple(r) for r in stored.collect()} == {(2024, 2, "b"), (None, None, "d")}


@pytest.mark.parametrize("entries", [50, 2_001, 50_000])
def test_dictionaries_of_any_size_give_equal_results(spark, folder, scratch_dir, entries):
    """Adds made-up words that no text holds; batch and streaming results stay the same."""
    plain = Stages.from_folder(spark, folder)
    word = F.concat(F.lit("zzqx"), F.col("id"))
    more = spark.range(entries)
    own = plain.resources
    larger = Resources(
        stop_words=own.stop_words.union(more.select(F.concat(F.lit("stop"), word))),
        lemmas=own.lemmas.union(more.select(word, F.lit("other"))),
        lexicon=own.lexicon.union(more.select(word, F.lit(1.0))),
        classifier_weights=own.classifier_weights.union(more.select(word, F.array(*[F.lit(1.0)] * 3))),
        classifier_head=own.classifier_head)
    stages = Stages(plain.transcripts, larger, plain.labels)
    assert len(stages.lexicon.valences) > entries
    assert_same_rows(stages.blocks, rows_of(plain.blocks), column_names(BLOCKS))
    assert_same_rows(stages.lexicon_scored, rows_of(plain.lexicon_scored), column_names(LEXICON_SCORED))
    assert_same_rows(stages.classified, rows_of(plain.classified), column_names(CLASSIFIED))
    source, out, progress = (os.path.join(scratch_dir, name) for name in ("blocks", "scores", "progress"))
    plain.blocks.write.parquet(source)
    incremental_lexicon_scores(spark, source, out, progress, stages.lexicon)
    assert_same_rows(spark.read.parquet(out), rows_of(plain.lexicon_scored), column_names(LEXICON_SCORED))


def test_roles_need_the_transcripts_alone(spark, folder, scratch_dir):
    spark.read.parquet(f"{folder}/transcripts.parquet").write.parquet(f"{scratch_dir}/transcripts.parquet")
    assert tables.label_roles_v1(spark, scratch_dir).count() == tables.label_roles_v1(spark, folder).count() > 0


def test_merge_job_reports_counts(spark, folder, scratch_dir, caplog):
    import logging
    stages = Stages.from_folder(spark, folder)
    with caplog.at_level(logging.INFO, logger="calltone"):
        stored = jobs.store_scored_blocks(stages, os.path.join(scratch_dir, "scored"))
    assert stored.count() == stages.scored.count()
    message = " ".join(r.getMessage() for r in caplog.records)
    assert f"'scored': {stored.count()}" in message
    assert f"'classifier_labels': {stages.labels.count()}" in message


def test_dashboard_then_measures_from_stored_tables(spark, folder, scratch_dir):
    from calltone.__main__ import main
    from calltone.operators import report as R

    out, measures = os.path.join(scratch_dir, "dash"), os.path.join(scratch_dir, "measures")
    assert main(["dashboard", "--input", folder, "--output", out]) == 0
    assert main(["measures", "--dashboard", out, "--output", measures]) == 0
    stages = Stages.from_folder(spark, folder)
    stored = spark.read.parquet(os.path.join(measures, "qoq_momentum"))
    assert_same_rows(stored, rows_of(R.qoq_momentum(stages.call_metrics)), stored.columns)
    calls = spark.read.parquet(os.path.join(out, "call_metrics_v2"))
    assert_same_rows(calls, rows_of(stages.call_metrics), column_names(CALL_METRICS_V2))


def test_land_transcripts_from_csv_export(spark, folder, scratch_dir):
    from calltone.schemas import TRANSCRIPTS
    from calltone.sources import export
    landed = landing.land_transcripts(spark, f"{folder}/transcripts.parquet")
    path = os.path.join(scratch_dir, "transcripts_csv")
    export.export_csv(landed, path, ["symbol", "year", "quarter"], single_file=False)
    back = landing.land_transcripts(spark, path, fmt="csv")
    assert_same_rows(back, rows_of(landed), column_names(TRANSCRIPTS))
    spark.read.parquet(f"{folder}/transcripts.parquet").drop("date").write.option("header", True) \
        .csv(os.path.join(scratch_dir, "no_date"))
    with pytest.raises(landing.MissingInputError, match="date"):
        landing.land_transcripts(spark, os.path.join(scratch_dir, "no_date"), fmt="csv")


def test_command_line_v1_and_stream(spark, folder, scratch_dir):
    from calltone.__main__ import main
    from calltone.schemas import BLOCKS, CALL_METRICS_V1

    out = os.path.join(scratch_dir, "v1")
    assert main(["v1", "--input", folder, "--output", out]) == 0
    stages = Stages.from_folder(spark, folder)
    assert_same_rows(spark.read.parquet(os.path.join(out, "call_metrics_v1")), rows_of(stages.call_metrics_v1),
                     column_names(CALL_METRICS_V1))
    arriving = os.path.join(scratch_dir, "arriving")
    os.makedirs(arriving)
    shutil.copyfile(f"{folder}/transcripts.parquet", os.path.join(arriving, "part-0.parquet"))
    blocks, ckpt = os.path.join(scratch_dir, "blocks"), os.path.join(scratch_dir, "ckpt")
    args = ["blocks-stream", "--source", arriving, "--resources", folder, "--output", blocks, "--checkpoint", ckpt]
    assert main(args) == 0 and main(args) == 0
    assert_same_rows(spark.read.parquet(blocks), rows_of(stages.blocks), column_names(BLOCKS))


def test_dashboard_rerun_overwrites(spark, folder, scratch_dir):
    out = os.path.join(scratch_dir, "dash")
    first = rows_of(jobs.refresh_dashboard_tables(spark, folder, out))
    second = jobs.refresh_dashboard_tables(spark, folder, out)
    assert_same_rows(second, first, column_names(CALL_METRICS_V2))
    stages = Stages.from_folder(spark, folder)
    stage_of = {"blocks": "blocks", "scored_blocks": "scored", "role_section_metrics_v2": "role_section_metrics"}
    for table, stage in stage_of.items():
        assert spark.read.parquet(os.path.join(out, table)).count() == getattr(stages, stage).count()


def test_csv_export_keeps_spaces_quotes_and_line_breaks(spark, scratch_dir):
    schema = "name string, n int"
    names = ["Acme", " Acme", "Acme ", "  ", 'A "b", c', "two\nlines"]  # made up for the test
    df = spark.createDataFrame([(name, i) for i, name in enumerate(names)], schema)
    export.export_csv(df, f"{scratch_dir}/out", ["n"])
    back = export.read_csv_export(spark, f"{scratch_dir}/out", df.schema)
    assert [r.name for r in back.orderBy("n").collect()] == names


def test_csv_keeps_empty_text_and_null_apart(spark, scratch_dir):
    df = spark.createDataFrame([(1, "", None), (2, None, 1.5), (3, "NULL", 0.0)], "n int, t string, d double")
    export.export_csv(df, f"{scratch_dir}/out", ["n"])
    assert_same_rows(export.read_csv_export(spark, f"{scratch_dir}/out", df.schema), rows_of(df))


def test_dashboard_files_are_published_together(spark, folder, scratch_dir, monkeypatch):
    def contents():
        return {name: open(f"{scratch_dir}/{name}", encoding="utf-8").read() for name in (jobs.CALL_FILE, jobs.ROLE_FILE)}

    for name in (jobs.CALL_FILE, jobs.ROLE_FILE):
        with open(f"{scratch_dir}/{name}", "w", encoding="utf-8") as file:
            file.write("earlier")
    moves = []

    def second_new_file_fails(fs, source, target):
        moves.append(target)
        if len(moves) == 4:
            raise OSError("disk full")
        assert fs.rename(source, target)

    with monkeypatch.context() as patched:
        patched.setattr(export, "_move", second_new_file_fails)
        with pytest.raises(OSError, match="disk full"):
            jobs.publish_dashboard_files(spark, folder, scratch_dir)
    assert set(contents().values()) == {"earlier"}

    got = {r.file: r for r in jobs.publish_dashboard_files(spark, folder, scratch_dir).collect()}
    stages = Stages.from_folder(spark, folder)
    calls, roles = got[jobs.CALL_FILE], got[jobs.ROLE_FILE]
    assert (calls.calls, calls.blocks) == (roles.calls, roles.blocks)
    assert (calls.rows, roles.rows) == (stages.call_metrics.count(), stages.role_section_metrics.count())
    assert contents()[jobs.CALL_FILE].startswith("symbol,company_name,")
    back = export.read_csv_export(spark, f"{scratch_dir}/{jobs.ROLE_FILE}", ROLE_SECTION_METRICS_V2)
    assert_same_rows(back, rows_of(stages.role_section_metrics))
