"""Exact duplicates by progressive refinement: length, then prefix hash, then full hash.

Each step only looks further into texts that still have a possible twin.  Texts whose length, or
whose length and first characters, no other text shares are known to be unique; they are never
hashed in full and never shuffled.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.llm import sieve
from calltone.llm.storage import read_table

PREFIX_CHARS = 128


def _refined(docs: DataFrame, text: Column, prefix_chars: int) -> tuple[DataFrame, DataFrame]:
    """(rows surely unique, rows that may have a twin with ``__length`` and ``__hash``)."""
    rows = docs.withColumn("__length", F.octet_length(text))
    by_length = sieve.slot(F.col("__length"))
    rows = sieve.marked(rows, by_length, sieve.repeated(rows, by_length), "__same_length")
    by_prefix = sieve.slot(F.col("__length"), F.substring(text, 1, prefix_chars))
    twins = sieve.repeated(rows.filter("__same_length"), by_prefix)
    alone = rows.filter("not __same_length")
    rows = sieve.marked(rows.filter("__same_length"), by_prefix, twins, "__same_prefix")
    unique = alone.unionByName(rows.filter("not __same_prefix").drop("__same_prefix"))
    shared = rows.filter("__same_prefix").withColumn("__hash", F.sha2(text, 256))
    return (unique.drop("__length", "__same_length"),
            shared.drop("__same_length", "__same_prefix"))


def _with_group(shared: DataFrame, id_col: str) -> DataFrame:
    """Adds the largest id and the row count of each full hash.

    Grouping by the hash and joining on hash and length gives both join sides an exchange of
    their own, so adaptive execution can split a text that a large share of all rows repeat.
    """
    groups = (shared.groupBy(F.col("__hash").alias("__group"))
              .agg(F.max(id_col).alias("__keep"), F.count("*").alias("__size"),
                   F.min("__length").alias("__group_length")))
    return (shared.join(groups, (F.col("__hash") == F.col("__group"))
                        & (F.col("__length") == F.col("__group_length")))
            .drop("__group", "__group_length"))


def exact_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """Every row with ``keep_id``, ``group_size`` and ``kept``.

    Texts are equal when identical; a null text counts as empty.  Of equal texts the row with the
    largest id is kept.  Rows that repeat an id and its text share one verdict.  An empty input
    gives no rows.  Input columns named like the added ones are replaced.
    """
    docs = docs.drop("keep_id", "group_size", "kept")
    text = F.coalesce(F.col(text_col), F.lit(""))
    unique, shared = _refined(docs, text, prefix_chars)
    alone = unique.withColumns({"keep_id": F.col(id_col), "group_size": F.lit(1).cast("long"),
                                "kept": F.lit(True)})
    grouped = (_with_group(shared, id_col)
               .withColumns({"keep_id": F.col("__keep"), "group_size": F.col("__size"),
                             "kept": F.col(id_col).eqNullSafe(F.col("__keep"))})
               .drop("__keep", "__size", "__hash", "__length"))
    return alone.unionByName(grouped)


def drop_exact_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          prefix_chars: int = PREFIX_CHARS) -> DataFrame:
    """One row of each distinct text, that with the largest id, with the columns of ``docs``.

    Of rows that repeat both text and id any one stays.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    unique, shared = _refined(docs, text, prefix_chars)
    kept = (_with_group(shared, id_col).filter(F.col(id_col).eqNullSafe(F.col("__keep")))
            .dropDuplicates(["__hash"]))
    return unique.unionByName(kept.select(*docs.columns))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Exact-duplicate verdict and text digest of every document."""
    docs = (read_table(spark, folder, "documents")
            .select("doc_id", "text",
                    F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256")))
    return exact_groups(docs).select("doc_id", "keep_id", "group_size", "kept", "text_sha256")


DOCUMENT_GROUPS_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
