"""Both dashboard tables, kept current while transcripts and classifier labels land separately.

Transcripts and labels are two streams, and either side of a match may land first, by any time.
State is kept per call and never expires: the call's distinct blocks and label rows, without text,
and how often each has landed.  Whenever rows of a call land, all its matching pairs are summed
anew, so medians stay exact and every pair counts once.

What a run writes below its output folder:

* ``changes/batch=<n>``: the role-section sums of every call that batch n touched, in full;
* ``published/through=<n>``: the sums of all calls after batch n and both dashboard tables.

A batch that is repeated after a stop overwrites its own folder, so restarts lose and double
nothing.  Readers take the newest finished publication; older ones are left in place.
"""

import json
from collections import defaultdict

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from calltone.functions.shipping import ship_by_value
from calltone.operators import blocks as B
from calltone.operators import metrics as MT
from calltone.operators import scoring as S
from calltone.operators.merge import full_call_key
from calltone.schemas import CALL_KEY, CALL_METRICS_V2, CLASSIFIER_LABELS, ROLE_SECTION_METRICS_V2, TRANSCRIPTS, column_names
from calltone.session import list_children
from calltone.streaming.incremental import MAX_FILES_PER_BATCH, read_stream
from calltone.streaming.progress import checkpoint_for

ship_by_value(__name__)

PUBLISH_EVERY = 50  # batches, in a run that goes on for long

CALL = "symbol string, company_name string, year int, quarter int, date string"
BLOCK = "speaker_role_v2 string, section string, block_length int, vader double"
LABEL = "label string, finbert_score int, conf double"


def _arrivals(features: DataFrame, kind: str, fields: str) -> DataFrame:
    """Rows as the state keeps them: call, kind, place in the call and the fields that count."""
    names = [field.split()[0] for field in fields.split(", ")]
    call = F.struct(*[F.col(c).cast("string").alias(c) if c == "date" else F.col(c) for c in CALL_KEY])
    return full_call_key(features).select(
        F.to_json(call).alias("call"), F.lit(kind).alias("kind"),
        F.to_json(F.struct("block_idx", "speaker")).alias("place"), F.to_json(F.struct(*names)).alias("row"))


def _matching_pairs(key, batches, state):
    """Adds landed rows to a call's state; yields its matching pairs and how often each occurs."""
    landed = {"block": defaultdict(dict), "label": defaultdict(dict)}
    if state.exists:
        for kind, places in json.loads(state.get[0]).items():
            landed[kind].update(places)
    for batch in batches:
        for (kind, place, row), count in batch.groupby(["kind", "place", "row"]).size().items():
            rows = landed[kind][place]
            rows[row] = rows.get(row, 0) + int(count)
    state.update((json.dumps(landed),))
    pairs = [(key[0], block, label, n * m) for place, blocks in landed["block"].items()
             for block, n in blocks.items() for label, m in landed["label"].get(place, {}).items()]
    yield pd.DataFrame(pairs, columns=["call", "block", "label", "n"])


def _sums(pairs: DataFrame) -> DataFrame:
    """Role-section sums of the calls in ``pairs``."""
    parsed = pairs.select(F.from_json("call", CALL).alias("call"), F.from_json("block", BLOCK).alias("block"),
                          F.from_json("label", LABEL).alias("label"), F.col("n").alias(MT.W))
    return MT.role_section_sums(parsed.select("call.*", "block.*", "label.*", MT.W)
                                .withColumn("date", F.col("date").cast("timestamp_ntz")))


def _published(spark: SparkSession, output: str) -> list[int]:
    """Batches after which both tables were published in full, in order."""
    folder = f"{output}/published"
    batches = [int(name.removeprefix("through=")) for name in list_children(spark, folder)]
    return sorted(n for n in batches if "_SUCCESS" in list_children(spark, f"{folder}/through={n}/call_metrics_v2"))


def publish(spark: SparkSession, output: str) -> None:
    """Writes both tables as of the last batch, from the last publication and the changes since."""
    changes = [int(name.removeprefix("batch=")) for name in list_children(spark, f"{output}/changes")]
    before = max(_published(spark, output), default=-1)
    if not changes or max(changes) <= before:
        return
    target = f"{output}/published/through={max(changes)}"
    sums = (spark.read.parquet(f"{output}/changes").where(F.col("batch") > before)
            .withColumn("batch", F.col("batch").cast("long")))
    if before >= 0:
        sums = sums.unionByName(spark.read.parquet(f"{output}/published/through={before}/sums"))
    newest = sums.groupBy(*CALL_KEY).agg(F.max("batch").alias("batch"))
    sums.join(newest, [*CALL_KEY, "batch"], "left_semi").write.mode("overwrite").parquet(f"{target}/sums")
    stored = spark.read.parquet(f"{target}/sums")
    for name, table in (("role_section_metrics_v2", MT.role_section_metrics_v2(stored)),
                        ("call_metrics_v2", MT.call_metrics_v2(stored))):
        table.write.mode("overwrite").parquet(f"{target}/{name}")


def live_dashboard_tables(spark: SparkSession, transcripts: tuple[str, str | None], labels: tuple[str, str | None],
                          output: str, checkpoint_root: str, vocab: B.Vocabulary, lexicon: S.Lexicon,
                          max_files: int = MAX_FILES_PER_BATCH, publish_every: int = PUBLISH_EVERY) -> None:
    """Takes in all files that have landed since the last run and publishes both tables.

    ``transcripts`` and ``labels`` are a folder and a pattern for the names of its files (None: all
    Parquet files).  ``checkpoint_root`` keeps the progress record with the state; the rules for
    restarts are those of ``calltone.streaming.progress``.
    """
    checkpoint = checkpoint_for(spark, checkpoint_root, output)
    blocks = B.build_speaker_blocks(read_stream(spark, transcripts[0], TRANSCRIPTS, max_files, transcripts[1]), vocab)
    arrivals = _arrivals(MT.block_features(S.score_lexicon(blocks, lexicon)), "block", BLOCK).unionByName(
        _arrivals(MT.label_features(read_stream(spark, labels[0], CLASSIFIER_LABELS, max_files, labels[1])),
                  "label", LABEL))
    pairs = arrivals.groupBy("call").applyInPandasWithState(
        _matching_pairs, "call string, block string, label string, n long", "landed string", "update",
        GroupStateTimeout.NoTimeout)

    def write(batch: DataFrame, batch_id: int) -> None:
        _sums(batch).write.mode("overwrite").parquet(f"{output}/changes/batch={batch_id}")
        if (batch_id + 1) % publish_every == 0:
            publish(spark, output)

    (pairs.writeStream.outputMode("update").foreachBatch(write).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    publish(spark, output)


def current_tables(spark: SparkSession, output: str) -> tuple[DataFrame, DataFrame]:
    """(role-section table, call table) of the newest publication; without one, both are empty."""
    schemas = {"role_section_metrics_v2": ROLE_SECTION_METRICS_V2, "call_metrics_v2": CALL_METRICS_V2}
    published = _published(spark, output)
    if not published:
        return tuple(spark.createDataFrame([], schema) for schema in schemas.values())
    folder = f"{output}/published/through={published[-1]}"
    return tuple(spark.read.parquet(f"{folder}/{name}").select(*column_names(schema))
                 for name, schema in schemas.items())
