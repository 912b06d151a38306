"""Token totals by source, language and tokenizer version, kept up to date by signed deltas.

A batch of changes is reduced to additive deltas of its groups and committed as a small table of
its own.  The totals are the sum over all committed batches, so nothing is ever recounted.  A batch
that is committed again, after a crash or by a retry, changes nothing.
"""

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.tokens import Encoder
from calltone.session import list_children

ship_by_value(__name__)

GROUP = ["source", "lang", "tokenizer"]
MEASURES = ["documents", "tokens"]


def count_tokens(ranks: Broadcast, text: Column) -> Column:
    """Tokens of each whole text; null counts as empty."""
    @F.pandas_udf("bigint")
    def count(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        encoder = Encoder(ranks)
        for texts in batches:
            yield pd.Series([len(encoder.ids(text)) for text in texts], dtype="int64")

    return count(text)


def signed_deltas(changes: DataFrame) -> DataFrame:
    """Additive deltas per group of ``changes``.

    changes: ``op`` (insert, delete or revise), ``source``, ``lang``, ``tokenizer``, ``tokens`` and
    ``old_tokens``.  An insert adds a document with its tokens, a delete takes away one with
    ``old_tokens``, a revision replaces ``old_tokens`` by ``tokens``.  Null counts are 0; null
    group values form groups of their own; other values of ``op`` are ignored.
    """
    sign = F.when(F.col("op") == "insert", 1).when(F.col("op") == "delete", -1).when(F.col("op") == "revise", 0)
    new = F.when(F.col("op") != "delete", F.coalesce("tokens", F.lit(0))).otherwise(0)
    old = F.when(F.col("op") != "insert", F.coalesce("old_tokens", F.lit(0))).otherwise(0)
    return (changes.filter(sign.isNotNull()).groupBy(*GROUP)
            .agg(F.sum(sign).cast("long").alias("documents"), F.sum(new - old).cast("long").alias("tokens")))


def _committed(spark: SparkSession, ledger: str) -> dict[str, str]:
    """Folder of the first complete attempt of each batch."""
    found: dict[str, str] = {}
    for batch in list_children(spark, ledger):
        for attempt in list_children(spark, f"{ledger}/{batch}"):
            if batch not in found and "_SUCCESS" in list_children(spark, f"{ledger}/{batch}/{attempt}"):
                found[batch] = f"{ledger}/{batch}/{attempt}"
    return found


def commit_batch(changes: DataFrame, ledger: str, batch_id: str) -> bool:
    """Commits the deltas of one batch; false where it was committed before.

    Each attempt writes to a new folder that counts once it is complete; of two attempts that run
    at the same time, readers take one.
    """
    spark = changes.sparkSession
    if f"batch={batch_id}" in _committed(spark, ledger):
        return False
    signed_deltas(changes).coalesce(1).write.parquet(f"{ledger}/batch={batch_id}/{uuid.uuid4().hex}")
    return True


def totals(spark: SparkSession, ledger: str) -> DataFrame:
    """Documents and tokens of each group over all committed batches; groups without documents
    and tokens are left out."""
    schema = ", ".join([f"{c} string" for c in GROUP] + [f"{c} bigint" for c in MEASURES])
    folders = list(_committed(spark, ledger).values())
    deltas = spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema)
    return (deltas.groupBy(*GROUP).agg(*(F.sum(c).alias(c) for c in MEASURES))
            .filter("documents <> 0 OR tokens <> 0"))
