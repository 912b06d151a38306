"""Incremental block building, scoring and call metrics.

Sources are folders that receive Parquet files over time; each run
processes what has arrived (``availableNow``) in micro-batches of at most
``max_files`` files and stops.  The file sink's metadata log makes every
micro-batch commit exactly once, so a run stopped at any point and started
again from its checkpoint neither loses nor doubles rows.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from calltone.functions import rules
from calltone.operators import blocks as B
from calltone.operators import scoring as S
from calltone.operators.merge import full_call_key
from calltone.schemas import BLOCKS, CALL_KEY, SCORED, TRANSCRIPTS, TRANSCRIPTS_REQUIRED, column_names
from calltone.sources.landing import validate_columns
from calltone.streaming.progress import checkpoint_for

MAX_FILES_PER_BATCH = 25


def read_stream(spark: SparkSession, folder: str, schema: T.StructType, max_files: int = MAX_FILES_PER_BATCH,
                glob: str = None) -> DataFrame:
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", max_files)
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    return reader.parquet(folder)


def _run_append(df: DataFrame, output: str, checkpoint: str, until_done: bool = True):
    query = (df.writeStream.format("parquet").outputMode("append")
             .option("path", output).option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    if until_done:
        query.awaitTermination()
    return query


def incremental_speaker_blocks(spark: SparkSession, source: str, output: str, checkpoint: str,
                               vocab: B.Vocabulary, max_files: int = MAX_FILES_PER_BATCH, glob: str = None,
                               until_done: bool = True):
    """Build speaker blocks from transcript files as they arrive and append them to ``output``.

    ``checkpoint`` is the progress record; restarting with the same one
    resumes after the last committed micro-batch.
    """
    stream = read_stream(spark, source, TRANSCRIPTS, max_files, glob)
    blocks = B.build_speaker_blocks(stream, vocab)
    return _run_append(blocks, output, checkpoint, until_done)


def incremental_lexicon_scores(spark: SparkSession, blocks_folder: str, output: str, checkpoint_root: str,
                               lexicon: S.Lexicon, max_files: int = MAX_FILES_PER_BATCH, until_done: bool = True):
    """Append lexicon-scored blocks for block files not scored yet.

    Refuses to start when ``output`` holds data without a progress record
    and starts over when the record exists without output.
    """
    checkpoint = checkpoint_for(spark, checkpoint_root, output)
    stream = read_stream(spark, blocks_folder, BLOCKS, max_files)
    return _run_append(S.score_lexicon(stream, lexicon), output, checkpoint, until_done)


def incremental_block_scores(spark: SparkSession, blocks_folder: str, output: str, checkpoint_root: str,
                             lexicon: S.Lexicon, classifier: S.LinearModel,
                             max_files: int = MAX_FILES_PER_BATCH, until_done: bool = True):
    """Append blocks scored with the lexicon and the linear classifier, each block once."""
    checkpoint = checkpoint_for(spark, checkpoint_root, output)
    stream = read_stream(spark, blocks_folder, BLOCKS, max_files)
    scored = S.classify_linear(S.score_lexicon(stream, lexicon), classifier)
    return _run_append(scored.select(*column_names(SCORED)), output, checkpoint, until_done)


def incremental_model_labels(spark: SparkSession, blocks_folder: str, output: str, checkpoint_root: str,
                             classify: Callable[[DataFrame], DataFrame], max_files: int = MAX_FILES_PER_BATCH,
                             until_done: bool = True):
    """Append blocks labelled by ``classify``, such as a ``pretrained_classifier``, each block once.

    Same progress rules as the other scoring streams.
    """
    checkpoint = checkpoint_for(spark, checkpoint_root, output)
    stream = read_stream(spark, blocks_folder, BLOCKS, max_files)
    return _run_append(classify(stream), output, checkpoint, until_done)


# --------------------------------------------------------- call metrics

_ROLES = ("management", "analyst")
_SECTIONS = ("Q&A", "Prepared Remarks")


def _cell(role, sec):
    return f"{role[:2]}_{'qa' if sec == 'Q&A' else 'pr'}"


def _call_state_aggs():
    """Additive sums per call: all rows, and per (role, section) cell the gap needs."""
    label = F.col("finbert_sentiment")
    score = rules.label_score(label)
    vader = rules.zero_if_missing(F.col("sentiment_vader"))
    conf = rules.zero_if_missing(F.col("finbert_confidence"))
    aggs = [
        F.count(F.lit(1)).alias("total_blocks"),
        F.sum(F.col("block_length")).cast("double").alias("_len"),
        F.sum(vader).alias("_vader"),
        F.sum(score).cast("double").alias("_score"),
        F.sum(F.when(label == "positive", 1).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(label == "negative", 1).otherwise(0)).cast("double").alias("_neg"),
        F.sum(F.when(label == "neutral", 1).otherwise(0)).cast("double").alias("_neu"),
        F.sum(conf).alias("_conf"),
    ]
    for role in _ROLES:
        for sec in _SECTIONS:
            hit = (F.col("_role") == role) & (F.col("_section") == sec)
            c = _cell(role, sec)
            aggs += [F.sum(F.when(hit, 1).otherwise(0)).alias(f"{c}_n"),
                     F.sum(F.when(hit, vader).otherwise(0.0)).alias(f"{c}_v"),
                     F.sum(F.when(hit, score).otherwise(0)).cast("double").alias(f"{c}_s")]
    return aggs


def _role_value(role: str, suffix: str):
    """Plain mean of the role's section means; null when the role has no rows."""
    parts = [(F.col(f"{_cell(role, s)}_{suffix}") / F.col(f"{_cell(role, s)}_n")) for s in _SECTIONS]
    present = [F.col(f"{_cell(role, s)}_n") > 0 for s in _SECTIONS]
    total = sum((F.when(p, x).otherwise(F.lit(0.0)) for p, x in zip(present, parts)), F.lit(0.0))
    count = sum((F.when(p, 1).otherwise(0) for p in present), F.lit(0))
    return F.when(count > 0, total / count)


def call_rows_from_state(state: DataFrame) -> DataFrame:
    n = F.col("total_blocks")
    return state.select(
        *CALL_KEY, n.cast("long").alias("total_blocks"),
        (F.col("_len") / n).alias("avg_block_len"), (F.col("_vader") / n).alias("vader_mean"),
        (F.col("_score") / n).alias("finbert_mean"), (F.col("_pos") / n).alias("finbert_pos"),
        (F.col("_neg") / n).alias("finbert_neg"), (F.col("_neu") / n).alias("finbert_neu"),
        (F.col("_conf") / n).alias("finbert_avg_conf"),
        (_role_value("management", "v") - _role_value("analyst", "v")).alias("vader_gap_mgmt_minus_analyst_v2"),
        (_role_value("management", "s") - _role_value("analyst", "s")).alias("finbert_gap_mgmt_minus_analyst_v2"))


def streaming_call_metrics(spark: SparkSession, scored_folder: str, output: str, checkpoint: str,
                           max_files: int = MAX_FILES_PER_BATCH, until_done: bool = True):
    """Keep the call-level table current while scored blocks arrive.

    A streaming aggregation keeps additive sums per call in the state
    store; each micro-batch emits the current values of the calls it
    touched, which are written as ``<output>/log/batch=<id>`` (overwritten
    if the batch is replayed after a failure, so replays are idempotent).
    ``current_call_metrics`` reads the newest row of every call.
    """
    stream = read_stream(spark, scored_folder, SCORED, max_files)
    rows = (full_call_key(stream)
            .withColumn("_role", rules.role_v2("speaker", "clean_text"))
            .withColumn("_section", rules.section("clean_text")))
    state = rows.groupBy(*CALL_KEY).agg(*_call_state_aggs())

    def write_batch(batch: DataFrame, batch_id: int):
        call_rows_from_state(batch).write.mode("overwrite").parquet(f"{output}/log/batch={batch_id}")

    query = (state.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if until_done:
        query.awaitTermination()
    return query


def current_call_metrics(spark: SparkSession, output: str) -> DataFrame:
    """The call-level table as of the last committed batch: the newest row per call."""
    log = spark.read.parquet(f"{output}/log")
    cols = [c for c in log.columns if c not in CALL_KEY and c != "batch"]
    newest = log.groupBy(*CALL_KEY).agg(F.max(F.struct("batch", *cols)).alias("_row"))
    return newest.select(*CALL_KEY, *[F.col(f"_row.{c}").alias(c) for c in cols])


def compact_call_metrics(spark: SparkSession, output: str, snapshot: str) -> DataFrame:
    """Write the current call table as one snapshot table at ``snapshot`` and return it.

    Readers can then scan a plain table instead of resolving the log; the
    log itself is left in place for the running stream.
    """
    current_call_metrics(spark, output).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


# ------------------------------------------------------ upserted blocks

CALL_ID = ["symbol", "year", "quarter"]


def upsert_call_blocks(spark: SparkSession, source: str, output: str, checkpoint: str, vocab: B.Vocabulary,
                       max_files: int = MAX_FILES_PER_BATCH, glob: str = None, until_done: bool = True):
    """Merge arriving transcript versions into a block table keyed by (symbol, year, quarter).

    Every micro-batch stores the blocks of each distinct transcript row it
    received, tagged with (batch id, row hash), under
    ``<output>/versions/batch=<id>``.  ``current_call_blocks`` returns, per
    call, all blocks of its newest version that yields blocks, so a
    corrected re-issue replaces the call's blocks wholesale and two versions
    never mix.
    """
    stream = read_stream(spark, source, TRANSCRIPTS, max_files, glob)

    def write_batch(batch: DataFrame, batch_id: int):
        rows = batch.dropDuplicates().withColumn("_version", F.xxhash64(*column_names(TRANSCRIPTS)))
        vocab_blocks = B.build_speaker_blocks(rows, vocab, keep_extra=["_version"])
        vocab_blocks.write.mode("overwrite").parquet(f"{output}/versions/batch={batch_id}")

    query = (stream.writeStream.foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    if until_done:
        query.awaitTermination()
    return query


def current_call_blocks(spark: SparkSession, output: str) -> DataFrame:
    versions = spark.read.parquet(f"{output}/versions")
    newest = versions.groupBy(*CALL_ID).agg(F.max(F.struct("batch", "_version")).alias("_v"))
    chosen = newest.select(*CALL_ID, F.col("_v.batch").alias("batch"), F.col("_v._version").alias("_version"))
    return versions.join(chosen, CALL_ID + ["batch", "_version"], "left_semi").select(*column_names(BLOCKS))


def compact_call_blocks(spark: SparkSession, output: str, snapshot: str) -> DataFrame:
    """Write the current block table (one version per call) as a plain snapshot table."""
    current_call_blocks(spark, output).write.mode("overwrite").parquet(snapshot)
    return spark.read.parquet(snapshot)


def validate_transcript_folder(spark: SparkSession, folder: str, glob: str = None) -> None:
    reader = spark.read.option("pathGlobFilter", glob) if glob else spark.read
    validate_columns(reader.parquet(folder), TRANSCRIPTS_REQUIRED, "transcripts")
