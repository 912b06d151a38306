"""Joining lexicon-scored blocks with landed classifier labels.

The join is an inner equi-join on the block key where null matches null.
n equal blocks and m equal label rows give n*m rows; blocks without a
label and labels without a block are dropped (``unmatched`` shows them).
"""

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from calltone.functions import rules
from calltone.schemas import BLOCK_KEY, CALL_KEY, SCORED, column_names


def null_safe_condition(left: DataFrame, right: DataFrame, keys):
    return reduce(lambda a, b: a & b, [left[k].eqNullSafe(right[k]) for k in keys])


def merge_scores(lexicon_scored: DataFrame, labels: DataFrame, keys=BLOCK_KEY) -> DataFrame:
    """Scored blocks: every block/label pair that agrees on ``keys``."""
    left = lexicon_scored.alias("b")
    right = labels.select(*keys, "finbert_sentiment", "finbert_confidence").alias("l")
    joined = left.join(right, null_safe_condition(left, right, keys), "inner")
    cols = [F.col(f"b.{c}") for c in column_names(SCORED) if c not in ("finbert_sentiment", "finbert_confidence")]
    return joined.select(*cols, F.col("l.finbert_sentiment"), F.col("l.finbert_confidence"))


def unmatched_blocks_and_labels(lexicon_scored: DataFrame, labels: DataFrame, keys=BLOCK_KEY,
                                keep=None) -> DataFrame:
    """What the merge drops: blocks without a label and label rows without a block.

    The block keys are read by both anti-joins; ``keep`` (for example a
    checkpoint) is applied to them so the block pipeline runs once.
    """
    b = lexicon_scored.select(*keys)
    if keep is not None:
        b = keep(b)
    l_ = labels.select(*keys)
    no_label = (b.alias("b").join(l_.alias("l"), null_safe_condition(b.alias("b"), l_.alias("l"), keys), "left_anti")
                .withColumn("side", F.lit("block_without_label")))
    no_block = (l_.alias("l").join(b.alias("b"), null_safe_condition(l_.alias("l"), b.alias("b"), keys), "left_anti")
                .withColumn("side", F.lit("label_without_block")))
    return no_label.unionByName(no_block)


# The same results in SQL over the landed tables (DuckDB dialect).
NORMALIZED_LABELS_SQL = """
SELECT symbol, company_name, year, quarter, date, block_idx, speaker, finbert_sentiment,
       CAST(CASE WHEN finbert_sentiment = 'positive' THEN 1
                 WHEN finbert_sentiment = 'negative' THEN -1 ELSE 0 END AS INTEGER) AS finbert_score,
       CASE WHEN finbert_confidence IS NULL OR isnan(finbert_confidence) THEN 0.0
            ELSE finbert_confidence END AS finbert_confidence
FROM finbert_labels
"""

DISTINCT_LABELS_SQL = """
SELECT DISTINCT symbol, company_name, year, quarter, date, block_idx, speaker, finbert_sentiment,
       finbert_confidence
FROM finbert_labels
"""

DISTINCT_TRANSCRIPTS_SQL = """
SELECT DISTINCT symbol, company_name, company_id, year, quarter, date, content, structured_content
FROM transcripts
"""


def normalize_classifier_labels(labels: DataFrame) -> DataFrame:
    """Numeric label score and a confidence with null and NaN as 0.0."""
    return labels.select(*BLOCK_KEY, "finbert_sentiment",
                         rules.label_score(F.col("finbert_sentiment")).alias("finbert_score"),
                         rules.zero_if_missing(F.col("finbert_confidence")).alias("finbert_confidence"))


def dedupe_rows(df: DataFrame) -> DataFrame:
    """One row per distinct row (null equals null, NaN equals NaN); values unchanged."""
    return df.dropDuplicates()


def full_call_key(df: DataFrame) -> DataFrame:
    """Rows whose call key has no null column."""
    return df.where(reduce(lambda a, b: a & b, [F.col(k).isNotNull() for k in CALL_KEY]))
