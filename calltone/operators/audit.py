"""Audits of the inputs and of what the metric jobs do to them.

They make visible what the dashboard tables hide: repeated or conflicting
call keys, company-name variants, quarters without a transcript, scores
coerced to zero, and how the two scorers agree.
"""

from functools import reduce

from pyspark.sql import DataFrame, Window, functions as F

from calltone.functions import rules
from calltone.operators.merge import full_call_key
from calltone.operators.metrics import W
from calltone.schemas import CALL_KEY


def stage_counts(stages) -> DataFrame:
    """Row and column counts per stage; ``stages`` is a list of (name, DataFrame, column count)."""
    parts = [df.agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(name).alias("stage"), "rows", F.lit(columns).cast("int").alias("columns"))
             for name, df, columns in stages]
    return reduce(DataFrame.unionByName, parts)


def weighted_count(df: DataFrame, name: str, columns: int) -> DataFrame:
    """A stage-count row for weighted scored blocks: the number of rows they stand for."""
    return df.agg(F.coalesce(F.sum(W), F.lit(0)).cast("long").alias("rows")).select(
        F.lit(name).alias("stage"), "rows", F.lit(columns).cast("int").alias("columns"))


ISSUES = ("vader_missing", "confidence_missing", "label_null", "label_unknown", "call_key_null")


def score_quality_report(wsb: DataFrame) -> DataFrame:
    """Rows the metric jobs coerce or ignore, per issue, with their share of all scored rows."""
    w = F.col(W)
    label = F.col("label")
    key_null = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in CALL_KEY])
    flags = {
        "vader_missing": F.col("vader_missing"),
        "confidence_missing": F.col("conf_missing"),
        "label_null": label.isNull(),
        "label_unknown": label.isNotNull() & ~label.isin(list(rules.LABELS)),
        "call_key_null": key_null,
    }
    counts = wsb.agg(F.coalesce(F.sum(w), F.lit(0)).alias("_total"),
                     *[F.coalesce(F.sum(F.when(cond, w)), F.lit(0)).alias(name) for name, cond in flags.items()])
    long = counts.unpivot(["_total"], list(ISSUES), "issue", "rows")
    return long.select("issue", F.col("rows").cast("long").alias("rows"),
                       F.when(F.col("_total") == 0, F.lit(0.0))
                       .otherwise(F.col("rows") / F.col("_total")).alias("share"))


# The same result in SQL over the transcripts table (DuckDB dialect).
CALL_KEY_CONFLICTS_SQL = """
SELECT symbol, year, quarter, count(*) AS rows,
       count(DISTINCT struct_pack(n := company_name, d := date)) AS keys,
       count(DISTINCT struct_pack(v := structured_content)) AS versions
FROM transcripts
GROUP BY symbol, year, quarter
HAVING count(DISTINCT struct_pack(n := company_name, d := date)) > 1
    OR count(DISTINCT struct_pack(v := structured_content)) > 1
"""


def call_key_conflicts(transcripts: DataFrame) -> DataFrame:
    """Fiscal quarters of a company landed under several call keys or several payload versions.

    Payload versions are compared by their SHA-256 digest, so the shuffle
    carries 64 characters per row instead of the whole transcript.
    """
    g = transcripts.groupBy("symbol", "year", "quarter").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct(F.struct("company_name", "date")).alias("keys"),
        F.count_distinct(F.struct(F.sha2("structured_content", 256).alias("v"))).alias("versions"))
    return g.where((F.col("keys") > 1) | (F.col("versions") > 1))


COMPANY_NAME_VARIANTS_SQL = """
SELECT symbol, company_name, count(*) AS rows, count(*) OVER (PARTITION BY symbol) AS variants
FROM transcripts
WHERE company_name IS NOT NULL
GROUP BY symbol, company_name
"""


def company_name_variants(transcripts: DataFrame) -> DataFrame:
    """Each ticker's stored company-name spellings with their row counts."""
    pairs = (transcripts.where(F.col("company_name").isNotNull())
             .groupBy("symbol", "company_name").agg(F.count(F.lit(1)).alias("rows")))
    return pairs.withColumn("variants", F.count(F.lit(1)).over(Window.partitionBy("symbol")))


MISSING_QUARTERS_SQL = """
WITH periods AS (
  SELECT DISTINCT symbol, year * 4 + quarter - 1 AS period FROM transcripts
  WHERE symbol IS NOT NULL AND year IS NOT NULL AND quarter IS NOT NULL),
spans AS (SELECT symbol, min(period) AS lo, max(period) AS hi FROM periods GROUP BY symbol),
inside AS (SELECT symbol, unnest(generate_series(lo + 1, hi - 1)) AS period FROM spans WHERE hi - lo > 1)
SELECT i.symbol, CAST(i.period // 4 AS INTEGER) AS year, CAST(i.period % 4 + 1 AS INTEGER) AS quarter
FROM inside i ANTI JOIN periods p ON i.symbol = p.symbol AND i.period = p.period
"""


def missing_quarters(transcripts: DataFrame) -> DataFrame:
    """Fiscal quarters strictly between a company's first and last call with no transcript row."""
    periods = (transcripts.select("symbol", (F.col("year") * 4 + F.col("quarter") - 1).alias("period"))
               .where(F.col("symbol").isNotNull() & F.col("period").isNotNull())
               .distinct())
    span = periods.groupBy("symbol").agg(F.min("period").alias("_first"), F.max("period").alias("_last"))
    inside = (span.where(F.col("_last") - F.col("_first") > 1)
              .select("symbol", F.explode(F.sequence(F.col("_first") + 1, F.col("_last") - 1)).alias("period")))
    holes = inside.join(periods, ["symbol", "period"], "left_anti")
    return holes.select("symbol", F.floor(F.col("period") / 4).cast("int").alias("year"),
                        (F.pmod(F.col("period"), F.lit(4)) + 1).cast("int").alias("quarter"))


def model_agreement_by_call(wsb: DataFrame) -> DataFrame:
    """Per call, how many scored blocks have a lexicon sign equal to the label score."""
    w = F.col(W)
    agree = F.signum(F.col("vader")).cast("int") == F.col("finbert_score")
    g = full_call_key(wsb).groupBy(*CALL_KEY).agg(
        F.sum(w).cast("long").alias("blocks"),
        F.sum(F.when(agree, w).otherwise(0)).cast("long").alias("agreeing"))
    return g.withColumn("agree_share", F.col("agreeing") / F.col("blocks"))


def speaker_tone_history(wsb: DataFrame) -> DataFrame:
    """Per exact speaker label: calls, blocks, mean tone, first and last call date."""
    w = F.col(W)
    g = full_call_key(wsb).groupBy("speaker").agg(
        F.count_distinct(*CALL_KEY).alias("calls"),
        F.sum(w).cast("long").alias("blocks"),
        (F.sum(F.col("vader") * w) / F.sum(w)).alias("vader_mean"),
        (F.sum(F.col("finbert_score") * w) / F.sum(w)).alias("finbert_mean"),
        F.min("date").alias("first_call"), F.max("date").alias("last_call"))
    return g


def approx_vader_quantiles_by_role(scored_v2: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th lexicon-score percentiles per second-version role.

    ``percentile_approx`` keeps a mergeable quantile sketch per role, built
    partially on every executor, so a role holding most rows costs no more
    than the others; rank error is at most 1/accuracy.
    """
    v = rules.zero_if_missing(F.col("sentiment_vader"))
    g = scored_v2.groupBy("speaker_role_v2").agg(
        F.count(F.lit(1)).alias("blocks"),
        F.percentile_approx(v, [0.1, 0.5, 0.9], accuracy).alias("_q"))
    return g.select("speaker_role_v2", "blocks", F.col("_q")[0].alias("p10"), F.col("_q")[1].alias("p50"),
                    F.col("_q")[2].alias("p90"))


def approx_distinct_speakers(turns: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per company, exact turn count and an approximate distinct speaker count (HyperLogLog++)."""
    g = turns.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("turns"), F.approx_count_distinct("speaker", rsd).alias("speakers"))
    return g.withColumn("speakers", F.greatest(F.col("speakers"), F.lit(1)).cast("long"))


def speaker_turnover(relabelled: DataFrame, keep=None) -> DataFrame:
    """Per company and fiscal quarter, analysts who joined, stayed on or left its calls.

    Analysts are distinct speaker labels with the second-version analyst
    role on the quarter's blocks.  ``returning`` were also on the previous
    fiscal quarter's calls, ``new`` were not, ``departed`` were there before
    but not now; the three are null when the company has no block in the
    previous quarter.  Every step is a distinct set or an equi-join on
    (symbol, period, speaker), so a company with many calls is spread over
    the cluster like any other.  ``keep`` (for example a checkpoint) is
    applied to the small distinct set that every later step reads, so the
    block pipeline under it runs once.
    """
    period = F.col("year") * 4 + F.col("quarter") - 1
    seen = (relabelled.where(F.col("symbol").isNotNull() & F.col("year").isNotNull()
                             & F.col("quarter").isNotNull())
            .select("symbol", period.alias("period"), "speaker",
                    (F.col("speaker_role_v2") == "analyst").alias("is_analyst"))
            .distinct())
    if keep is not None:
        seen = keep(seen)
    quarters = seen.select("symbol", "period").distinct()
    analysts = seen.where("is_analyst").select("symbol", "period", "speaker")
    counts = analysts.groupBy("symbol", "period").agg(F.count(F.lit(1)).alias("analysts"))
    prev = analysts.select("symbol", (F.col("period") + 1).alias("period"), "speaker")
    returning = (analysts.join(prev, ["symbol", "period", "speaker"], "left_semi")
                 .groupBy("symbol", "period").agg(F.count(F.lit(1)).alias("returning")))
    departed = (prev.join(analysts, ["symbol", "period", "speaker"], "left_anti")
                .groupBy("symbol", "period").agg(F.count(F.lit(1)).alias("departed")))
    has_prev = quarters.select("symbol", (F.col("period") + 1).alias("period")).withColumn("_prev", F.lit(True))
    out = (quarters.join(counts, ["symbol", "period"], "left")
           .join(returning, ["symbol", "period"], "left")
           .join(departed, ["symbol", "period"], "left")
           .join(has_prev, ["symbol", "period"], "left"))
    n = F.coalesce(F.col("analysts"), F.lit(0)).cast("long")
    known = F.col("_prev").isNotNull()
    ret = F.coalesce(F.col("returning"), F.lit(0)).cast("long")
    return out.select(
        "symbol", F.floor(F.col("period") / 4).cast("int").alias("year"),
        (F.pmod(F.col("period"), F.lit(4)) + 1).cast("int").alias("quarter"),
        n.alias("analysts"),
        F.when(known, n - ret).alias("new"),
        F.when(known, ret).alias("returning"),
        F.when(known, F.coalesce(F.col("departed"), F.lit(0)).cast("long")).alias("departed"))
