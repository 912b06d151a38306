"""Role-level and call-level tone metrics.

Metrics are computed from *weighted* scored blocks: blocks and labels are
each collapsed to distinct rows with a count before the join, and a joined
pair stands for n*m scored rows.  Every measure is a weighted sum (the
median is Spark's exact ``percentile`` with a frequency), so repeated
blocks or label rows cost one row each instead of a quadratic fan-out, and
the derived per-block columns are computed before the shuffle so the block
text never crosses it.

Measures over a group: ``blocks``; means of block_length, the lexicon
score, the label score and the confidence; the exact lexicon median; and
the share of rows labelled exactly positive, negative and neutral (other
labels count only in the denominator).
"""

from pyspark.sql import DataFrame, functions as F

from calltone.functions import rules
from calltone.operators.merge import full_call_key, null_safe_condition
from calltone.schemas import BLOCK_KEY, CALL_KEY

W = "_w"


def _block_columns() -> list:
    return [*map(F.col, BLOCK_KEY), F.col("speaker_role"),
            rules.role_v2("speaker", "clean_text").alias("speaker_role_v2"),
            rules.section("clean_text").alias("section"),
            F.col("block_length"),
            rules.zero_if_missing(F.col("sentiment_vader")).alias("vader"),
            F.col("clean_text").isNotNull().alias("has_text"),
            _missing(F.col("sentiment_vader")).alias("vader_missing")]


def _label_columns() -> list:
    return [F.col("finbert_sentiment").alias("label"),
            rules.label_score(F.col("finbert_sentiment")).alias("finbert_score"),
            rules.zero_if_missing(F.col("finbert_confidence")).alias("conf"),
            _missing(F.col("finbert_confidence")).alias("conf_missing")]


def block_features(lexicon_scored: DataFrame) -> DataFrame:
    """Per block, the columns every metric needs, with the text reduced to flags and roles."""
    return lexicon_scored.select(*_block_columns())


def label_features(labels: DataFrame) -> DataFrame:
    return labels.select(*BLOCK_KEY, *_label_columns())


def scored_pairs(scored: DataFrame) -> DataFrame:
    """The pairs of a stored scored-block table, each standing for itself."""
    return scored.select(*_block_columns(), *_label_columns(), F.lit(1).alias(W))


def _missing(value):
    return value.isNull() | F.isnan(value)


def _counted(df: DataFrame, name: str) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias(name))


def weighted_scored_blocks(lexicon_scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct scored-block rows with ``_w``, the number of merged rows each stands for."""
    b = _counted(block_features(lexicon_scored), "_n").alias("b")
    l_ = _counted(label_features(labels), "_m").alias("l")
    joined = b.join(l_, null_safe_condition(b, l_, BLOCK_KEY), "inner")
    keep = [F.col(f"b.{c}") for c in block_features_columns()]
    return joined.select(*keep, "l.label", "l.finbert_score", "l.conf", "l.conf_missing",
                         (F.col("b._n") * F.col("l._m")).alias(W))


def call_pairs(lexicon_scored: DataFrame, labels: DataFrame) -> DataFrame:
    """Weighted scored blocks with a full call key, dealt by call for the metrics that follow.

    Blocks and labels are dealt once by block key, for counting and joining, and the pairs once by
    call, for role and call metrics.  Rows with a null key column belong to no call; blocks always
    have a speaker.
    """
    b, l_ = (_counted(full_call_key(side).repartition(*BLOCK_KEY), n)
             for side, n in ((block_features(lexicon_scored), "_n"), (label_features(labels), "_m")))
    return b.join(l_, BLOCK_KEY).withColumn(W, F.col("_n") * F.col("_m")).drop("_n", "_m").repartition(*CALL_KEY)


def block_features_columns():
    return BLOCK_KEY + ["speaker_role", "speaker_role_v2", "section", "block_length", "vader", "has_text",
                        "vader_missing"]


def _weighted_sums(blocks_col=None):
    w = F.col(W)
    blocks = F.sum(w) if blocks_col is None else F.sum(F.when(blocks_col, w).otherwise(0))
    return [
        blocks.cast("long").alias("blocks"),
        F.sum(w).cast("long").alias("_rows"),
        F.sum(F.col("block_length") * w).cast("double").alias("_len"),
        F.sum(F.col("vader") * w).alias("_vader"),
        F.sum(F.col("finbert_score") * w).cast("double").alias("_score"),
        F.sum(F.when(F.col("label") == "positive", w).otherwise(0)).cast("double").alias("_pos"),
        F.sum(F.when(F.col("label") == "negative", w).otherwise(0)).cast("double").alias("_neg"),
        F.sum(F.when(F.col("label") == "neutral", w).otherwise(0)).cast("double").alias("_neu"),
        F.sum(F.col("conf") * w).alias("_conf"),
    ]


SUM_COLUMNS = ["_rows", "_len", "_vader", "_score", "_pos", "_neg", "_neu", "_conf"]


def _means(df: DataFrame, with_median: bool = True) -> list:
    n = F.col("_rows")
    cols = [(F.col("_len") / n).alias("avg_block_len"), (F.col("_vader") / n).alias("vader_mean")]
    if with_median:
        cols.append(F.col("vader_median"))
    cols += [
        (F.col("_score") / n).alias("finbert_mean"),
        (F.col("_pos") / n).alias("finbert_pos"),
        (F.col("_neg") / n).alias("finbert_neg"),
        (F.col("_neu") / n).alias("finbert_neu"),
        (F.col("_conf") / n).alias("finbert_avg_conf"),
    ]
    return cols


def _median():
    return F.percentile(F.col("vader"), F.lit(0.5), F.col(W)).alias("vader_median")


def role_section_sums(wsb: DataFrame) -> DataFrame:
    """Weighted sums and the median per call, second-version role and section."""
    return (full_call_key(wsb)
            .groupBy(*CALL_KEY, "speaker_role_v2", "section")
            .agg(*_weighted_sums(), _median()))


def role_section_metrics_v2(sums: DataFrame) -> DataFrame:
    return sums.select(*CALL_KEY, "speaker_role_v2", "section", "blocks", *_means(sums))


def role_sums_v1(wsb: DataFrame) -> DataFrame:
    """Weighted sums and the median per call and first-version role."""
    return (full_call_key(wsb).groupBy(*CALL_KEY, "speaker_role")
            .agg(*_weighted_sums(F.col("has_text")), _median()))


def role_metrics_v1_from_sums(sums: DataFrame) -> DataFrame:
    """Per call and first-version role; ``blocks`` counts rows with a cleaned text."""
    return sums.select(*CALL_KEY, "speaker_role", "blocks", *_means(sums))


def role_metrics_v1(wsb: DataFrame) -> DataFrame:
    """Per call and first-version role; ``blocks`` counts rows with a cleaned text."""
    return role_metrics_v1_from_sums(role_sums_v1(wsb))


def _gap(a: str, b: str):
    return F.col(a) - F.col(b)


def _role_value(role_col: str, role: str, measure: str, how=F.avg):
    return how(F.when(F.col(role_col) == role, F.col(measure)))


def _call_metrics(sums: DataFrame, role_col: str, suffix: str) -> DataFrame:
    """Call-level measures and gaps in one aggregation of the sums per call and role.

    A role's value in the gap is the plain mean of its rows' means.
    """
    n = F.col("_rows")
    staged = sums.select(*CALL_KEY, role_col, *SUM_COLUMNS, (F.col("_vader") / n).alias("_role_vader"),
                         (F.col("_score") / n).alias("_role_score"))
    rolled = staged.groupBy(*CALL_KEY).agg(
        *(F.sum(c).alias(c) for c in SUM_COLUMNS),
        _role_value(role_col, "management", "_role_vader").alias("_mv"),
        _role_value(role_col, "analyst", "_role_vader").alias("_av"),
        _role_value(role_col, "management", "_role_score").alias("_mf"),
        _role_value(role_col, "analyst", "_role_score").alias("_af"))
    return rolled.select(
        *CALL_KEY, F.col("_rows").alias("total_blocks"), *_means(rolled, with_median=False),
        _gap("_mv", "_av").alias(f"vader_gap_mgmt_minus_analyst{suffix}"),
        _gap("_mf", "_af").alias(f"finbert_gap_mgmt_minus_analyst{suffix}"))


def call_metrics_v2(role_section_sums: DataFrame) -> DataFrame:
    """The call table with second-version gaps; each role is valued by the mean of its section means."""
    return _call_metrics(role_section_sums, "speaker_role_v2", "_v2")


def call_metrics_v1(role_sums: DataFrame) -> DataFrame:
    """The call table with first-version gaps."""
    return _call_metrics(role_sums, "speaker_role", "")


def role_gaps_v1(role_metrics: DataFrame) -> DataFrame:
    """Management minus analyst means per call, from the first-version role metrics."""
    g = role_metrics.groupBy(*CALL_KEY).agg(
        _role_value("speaker_role", "management", "vader_mean", F.max).alias("_mv"),
        _role_value("speaker_role", "analyst", "vader_mean", F.max).alias("_av"),
        _role_value("speaker_role", "management", "finbert_mean", F.max).alias("_mf"),
        _role_value("speaker_role", "analyst", "finbert_mean", F.max).alias("_af"))
    return g.select(*CALL_KEY, _gap("_mv", "_av").alias("vader_gap_mgmt_minus_analyst"),
                    _gap("_mf", "_af").alias("finbert_gap_mgmt_minus_analyst"))


def role_gaps_v2(role_section_metrics: DataFrame) -> DataFrame:
    """Management minus analyst, each role valued by the plain mean of its section means."""
    g = role_section_metrics.groupBy(*CALL_KEY).agg(
        _role_value("speaker_role_v2", "management", "vader_mean").alias("_mv"),
        _role_value("speaker_role_v2", "analyst", "vader_mean").alias("_av"),
        _role_value("speaker_role_v2", "management", "finbert_mean").alias("_mf"),
        _role_value("speaker_role_v2", "analyst", "finbert_mean").alias("_af"))
    return g.select(*CALL_KEY, _gap("_mv", "_av").alias("vader_gap_mgmt_minus_analyst_v2"),
                    _gap("_mf", "_af").alias("finbert_gap_mgmt_minus_analyst_v2"))


def label_distribution_v2(wsb: DataFrame) -> DataFrame:
    """Scored blocks per second-version role and per section (all rows, null keys included).

    One pass: both groupings are grouping sets of the same aggregation.
    """
    g = (wsb.groupingSets([["speaker_role_v2"], ["section"]], "speaker_role_v2", "section")
         .agg(F.sum(W).cast("long").alias("blocks"), F.grouping_id().alias("_set")))
    by_role = F.col("_set") == 1
    return g.select(F.when(by_role, F.lit("speaker_role_v2")).otherwise(F.lit("section")).alias("dimension"),
                    F.when(by_role, F.col("speaker_role_v2")).otherwise(F.col("section")).alias("value"),
                    "blocks")
