"""Batch jobs that write tables.

Each job checks its inputs before any work, writes every stage it names
with ``overwrite`` (a rerun on the same input gives the same tables), and
reads the written stage back, which cuts the lineage between stages.
"""

import logging
import uuid
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F

from calltone.operators import inference
from calltone.operators import merge as M
from calltone.operators import metrics as MT
from calltone.operators import report as R
from calltone.operators import scoring as S
from calltone.operators import training

from calltone.plans.stages import Stages
from calltone.schemas import (CALL_KEY, CALL_METRICS_V1, CALL_METRICS_V2, ROLE_METRICS_V1,
                              ROLE_SECTION_METRICS_V2, SCORED, column_names)
from calltone.session import new_run_folder
from calltone.sources import export


def materialize(df: DataFrame, path: str, partition_by=None) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the stored table."""
    export.write_parquet(df, path, "overwrite", partition_by)
    return df.sparkSession.read.parquet(path)


log = logging.getLogger("calltone")


def store_scored_blocks(stages: Stages, path: str) -> DataFrame:
    """Write the merged scored blocks and log the row counts of both inputs and the output.

    The counts are observed while the single write job runs (``observe``),
    so reporting them costs no extra pass over the data.
    """
    observed = {name: Observation(name) for name in ("lexicon_scored", "classifier_labels", "scored")}
    left = stages.lexicon_scored.observe(observed["lexicon_scored"], F.count(F.lit(1)).alias("rows"))
    right = stages.labels.observe(observed["classifier_labels"], F.count(F.lit(1)).alias("rows"))
    merged = M.merge_scores(left, right).observe(observed["scored"], F.count(F.lit(1)).alias("rows"))
    stored = materialize(merged.select(*column_names(SCORED)), path)
    counts = {name: obs.get.get("rows", 0) for name, obs in observed.items()}
    log.info("merge row counts: %s", counts)
    return stored


def refresh_dashboard_tables(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Raw transcripts and landed labels -> blocks, scored blocks, role-section and call tables.

    Writes ``blocks``, ``scored_blocks``, ``role_section_metrics_v2`` and
    ``call_metrics_v2`` under ``output_folder`` and returns the call table.
    Metrics are computed from the stored scored blocks, so labels are joined once.
    """
    stages = Stages.from_folder(spark, input_folder)
    blocks = materialize(stages.blocks, f"{output_folder}/blocks")
    stored = stages.with_blocks(blocks)
    return _store_dashboard(stored, store_scored_blocks(stored, f"{output_folder}/scored_blocks"), output_folder)


def score_and_refresh_dashboard(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Raw transcripts alone -> blocks, scored blocks, role-section and call tables.

    Both scores are computed here, by the rule-based analyzer and the exported transformer, so each
    block counts once and none waits for a landed label.  Writes the same tables as
    ``refresh_dashboard_tables``; a missing table, column or model file stops it before any is written.
    """
    stages = Stages.from_folder(spark, input_folder, with_labels=False)
    words = S.rule_lexicon(stages.resources.vader_lexicon)
    label = inference.pretrained_classifier(stages.resources.classifier_model)
    stored = stages.with_blocks(materialize(stages.blocks, f"{output_folder}/blocks"))
    scored = label(S.score_rules(stored.blocks, words)).select(*column_names(SCORED))
    return _store_dashboard(stored, materialize(scored, f"{output_folder}/scored_blocks"), output_folder)


def _store_dashboard(stored: Stages, scored: DataFrame, output_folder: str) -> DataFrame:
    """Writes the role-section and call tables of stored scored blocks; returns the call table."""
    stored.__dict__["call_pairs"] = MT.scored_pairs(scored)
    sums = materialize(stored.role_section_sums, f"{output_folder}/_role_section_sums")
    stored.__dict__["role_section_sums"] = sums
    materialize(stored.role_section_metrics.select(*column_names(ROLE_SECTION_METRICS_V2)),
                f"{output_folder}/role_section_metrics_v2")
    calls = materialize(stored.call_metrics.select(*column_names(CALL_METRICS_V2)),
                        f"{output_folder}/call_metrics_v2")
    return calls


def refresh_v1_tables(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Raw transcripts and landed labels -> first-version role and call tables (call table returned)."""
    stages = Stages.from_folder(spark, input_folder)
    blocks = materialize(stages.blocks, f"{output_folder}/blocks")
    stored = stages.with_blocks(blocks)
    stored.__dict__["role_sums_v1"] = materialize(stored.role_sums_v1, f"{output_folder}/_role_sums_v1")
    materialize(stored.role_metrics_v1.select(*column_names(ROLE_METRICS_V1)), f"{output_folder}/role_metrics_v1")
    return materialize(stored.call_metrics_v1.select(*column_names(CALL_METRICS_V1)),
                       f"{output_folder}/call_metrics_v1")


def export_call_metrics_csv(spark: SparkSession, calls: DataFrame, path: str) -> DataFrame:
    """Single-header CSV of the call table in call-key order; returns the rows read back."""
    export.export_csv(calls.select(*column_names(CALL_METRICS_V2)), path, CALL_KEY)
    return export.read_csv_export(spark, path, CALL_METRICS_V2)


def export_role_metrics_csv(spark: SparkSession, roles: DataFrame, path: str) -> DataFrame:
    """Single-header CSV of the role-section table in key order; returns the rows read back."""
    order = CALL_KEY + ["speaker_role_v2", "section"]
    export.export_csv(roles.select(*column_names(ROLE_SECTION_METRICS_V2)), path, order)
    return export.read_csv_export(spark, path, ROLE_SECTION_METRICS_V2)


ROLE_FILE = "powerbi_role_level_metrics_v2.csv"
CALL_FILE = "powerbi_call_level_metrics_v2.csv"


def publish_dashboard_files(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Raw transcripts and landed labels -> the two CSV files of the reporting tool, replaced together.

    Both files come from the same stored sums and are complete before the first earlier file moves
    (see ``export.publish_together``).  Returns a row per file: file, rows, calls and blocks, read
    back from it.
    """
    sums = materialize(Stages.from_folder(spark, input_folder).role_section_sums, new_run_folder(spark, "publish_sums"))
    staged = f"{output_folder}/_staged/{uuid.uuid4().hex[:12]}"
    tables = {ROLE_FILE: (MT.role_section_metrics_v2(sums), ROLE_SECTION_METRICS_V2, ["speaker_role_v2", "section"], "blocks"),
              CALL_FILE: (MT.call_metrics_v2(sums), CALL_METRICS_V2, [], "total_blocks")}
    for name, (table, schema, more_keys, _) in tables.items():
        export.export_csv(table.select(*column_names(schema)), f"{staged}/{name}", CALL_KEY + more_keys)
    export.publish_together(spark, {name: f"{staged}/{name}" for name in tables}, output_folder)
    return reduce(DataFrame.unionByName, [
        export.read_csv_export(spark, f"{output_folder}/{name}", schema)
        .agg(F.lit(name).alias("file"), F.count("*").alias("rows"), F.countDistinct(F.struct(*CALL_KEY)).alias("calls"),
             F.coalesce(F.sum(blocks), F.lit(0)).cast("long").alias("blocks"))
        for name, (_, schema, _, blocks) in tables.items()])


def train_label_model(spark: SparkSession, input_folder: str, output_folder: str) -> DataFrame:
    """Train on landed labels, test on the latest quarters and label what the classifier missed.

    Writes ``classifier_weights.parquet`` and ``classifier_head.parquet`` (the model, in the form
    of the resource tables), ``accuracy`` on the test quarters and ``predictions``, and returns these.
    """
    stages = Stages.from_folder(spark, input_folder)
    labelled = materialize(training.labelled_blocks(stages.blocks, stages.labels), new_run_folder(spark, "labelled_blocks"))
    test = training.latest_quarters(labelled)
    weights, head = training.train(labelled.where(~training.is_in(test)).select("clean_text", F.inline("examples")))
    model = S.linear_model(materialize(weights, f"{output_folder}/classifier_weights.parquet"),
                           materialize(head, f"{output_folder}/classifier_head.parquet"))
    predicted = materialize(training.predictions(labelled, test, model), f"{output_folder}/predictions")
    result = training.accuracy(predicted)
    log.info("label model on quarters %s: %s", test, result)
    materialize(spark.createDataFrame([result], "examples long, accuracy double, commonest double"),
                f"{output_folder}/accuracy")
    return predicted


# The value that Spark puts into a partition folder's name for null.
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"


def write_scored_partitions(scored: DataFrame, path: str, quarters=None) -> DataFrame:
    """Store scored blocks partitioned by fiscal year and quarter.

    ``quarters`` is a list of (year, quarter) pairs to rewrite, nulls
    included; None writes the whole table.  Each chosen quarter is written
    as a folder of its own, so one that has no rows any more ends up empty,
    and all others keep their files.  Returns the whole stored table in the
    scored-block column order.
    """
    if quarters is None:
        (scored.hint("rebalance", F.col("year"), F.col("quarter"))  # few files for each quarter
         .write.mode("overwrite").partitionBy("year", "quarter").parquet(path))
    else:
        for year, quarter in quarters:
            rows = scored.where(F.col("year").eqNullSafe(F.lit(year)) & F.col("quarter").eqNullSafe(F.lit(quarter)))
            folders = [f"{name}={NULL_FOLDER if value is None else value}"
                       for name, value in (("year", year), ("quarter", quarter))]
            rows.drop("year", "quarter").write.mode("overwrite").parquet("/".join([path, *folders]))
    stored = scored.sparkSession.read.schema(scored.schema).parquet(path)
    return stored.select(*scored.columns)


def refresh_dashboard_measures(spark: SparkSession, dashboard_folder: str, output_folder: str, symbols=(), years=(),
                               quarters=(), sections=()) -> dict:
    """Every dashboard measure from the stored call and role-section tables, for all calls or a selection.

    Reads ``call_metrics_v2`` and ``role_section_metrics_v2`` as written by
    ``refresh_dashboard_tables`` (small tables: one row per call, or per call,
    role and section) and writes one table per measure under
    ``output_folder``.  Returns {measure name: stored DataFrame}.

    Empty lists restrict nothing.  A selection changes neither a company's baseline, which covers
    all periods and sections, nor what a quarter is compared with.
    """
    all_calls = spark.read.parquet(f"{dashboard_folder}/call_metrics_v2")
    all_roles = spark.read.parquet(f"{dashboard_folder}/role_section_metrics_v2")
    periods = {"years": years, "quarters": quarters}
    in_sections = R.slice_metrics(all_roles, symbols, sections=sections)
    roles = R.slice_metrics(in_sections, **periods)
    # Calls of every period, restated where only some sections count.
    series = R.selected_calls(in_sections) if sections else R.slice_metrics(all_calls, symbols)
    calls = R.slice_metrics(series, **periods)
    measures = {
        "add_call_key": R.add_call_key(calls),
        "kpi_summary": R.kpi_summary(calls),
        "kpi_by_company": R.kpi_by_company(calls),
        "dashboard_for_selection": R.dashboard_for_selection(all_roles, symbols, years, quarters, sections),
        "sentiment_trend": R.sentiment_trend(calls),
        "compare_roles": R.compare_roles(roles),
        "role_gap_trend": R.role_gap_trend(roles),
        "compare_sections": R.compare_sections(roles),
        "sentiment_mix": R.sentiment_mix(calls),
        "sentiment_mix_trend": R.sentiment_mix_trend(calls),
        "role_insights": R.role_insights(roles),
        "gap_percentile": R.gap_percentile(calls),
        "baseline_delta": R.baseline_delta(calls, all_calls),
        "qoq_momentum": R.slice_metrics(R.qoq_momentum(series), **periods),
        "early_warning_quarters": R.slice_metrics(R.early_warning_quarters(series), **periods),
        "call_extremes": R.call_extremes(calls),
        "confidence_band": R.confidence_band(calls),
        "model_disagreement": R.model_disagreement(calls),
        "top_swings": R.top_swings(series, **periods),
        "company_quarter_panel": R.slice_metrics(R.company_quarter_panel(series, in_sections), **periods),
        "qa_share_by_call": R.qa_share_by_call(calls, roles),
        "management_under_questions": R.management_under_questions(roles),
    }
    return {name: materialize(df, f"{output_folder}/{name}") for name, df in measures.items()}
