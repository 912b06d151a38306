"""Dashboard measures over the call-level (CM) and role-section (RM) tables.

A weighted mean over rows is sum(measure * blocks) / sum(blocks), blocks
being ``total_blocks`` in CM and ``blocks`` in RM.  Every measure is a
grouped aggregation (partial aggregation before the shuffle) or a join of
aggregates; no measure puts all calls of a quarter or a company in one
task, and global rankings use a bounded histogram or a sketch.
"""

import json

from pyspark.sql import Column, DataFrame, Window, functions as F

from calltone.schemas import CALL_KEY


def wmean(measure, weight) -> Column:
    m, w = F.col(measure) if isinstance(measure, str) else measure, F.col(weight)
    return F.try_divide(F.sum(m * w), F.sum(F.when(m.isNotNull(), w)))


def _wmean_where(cond: Column, measure: str, weight: str) -> Column:
    m, w = F.col(measure), F.col(weight)
    return F.try_divide(F.sum(F.when(cond, m * w)), F.sum(F.when(cond, w)))


# ------------------------------------------------------------------ slicing

def slice_metrics(rm: DataFrame, symbols=(), years=(), quarters=(), sections=()) -> DataFrame:
    """Rows whose symbol, year, quarter and section are in the given lists (empty: no restriction)."""
    out = rm
    for col, values in (("symbol", symbols), ("year", years), ("quarter", quarters), ("section", sections)):
        if values:
            out = out.where(F.col(col).isin(list(values)))
    return out


def selected_calls(rm: DataFrame) -> DataFrame:
    """The call table restated from role-section rows, so that it covers only the selected sections.

    Measures are means weighted by blocks; the gaps compare plain means of section means.
    """
    means = ("avg_block_len", "vader_mean", "finbert_mean", "finbert_pos", "finbert_neg", "finbert_neu", "finbert_avg_conf")
    of_role = lambda role, measure: F.avg(F.when(F.col("speaker_role_v2") == role, F.col(measure)))
    gap = lambda measure: of_role("management", measure) - of_role("analyst", measure)
    return rm.groupBy(*CALL_KEY).agg(
        F.sum("blocks").alias("total_blocks"), *(wmean(m, "blocks").alias(m) for m in means),
        gap("vader_mean").alias("vader_gap_mgmt_minus_analyst_v2"),
        gap("finbert_mean").alias("finbert_gap_mgmt_minus_analyst_v2"))


def dashboard_for_selection(rm: DataFrame, symbols=(), years=(), quarters=(), sections=()) -> DataFrame:
    """Per company with selected rows, its headline measures and label shares against its own baseline.

    The baseline covers all periods and sections, whatever is selected.  Both come from one
    aggregation per company.
    """
    one_of = lambda name, values: F.col(name).isin(list(values)) if values else F.lit(True)
    chosen = (one_of("symbol", symbols) & one_of("year", years) & one_of("quarter", quarters)
              & one_of("section", sections))
    role = lambda name: F.col("_chosen") & (F.col("speaker_role_v2") == name)
    shares = {"pos": "finbert_pos", "neu": "finbert_neu", "neg": "finbert_neg"}
    means = {"vader": "vader_mean", "finbert": "finbert_mean", "confidence": "finbert_avg_conf", **shares}
    g = rm.withColumn("_chosen", chosen).groupBy("symbol").agg(
        F.count_distinct(F.when(F.col("_chosen"), F.struct(*CALL_KEY))).alias("calls"),
        F.sum(F.when(F.col("_chosen"), F.col("blocks"))).alias("blocks"),
        *(_wmean_where(F.col("_chosen"), m, "blocks").alias(name) for name, m in means.items()),
        (_wmean_where(role("management"), "finbert_mean", "blocks")
         - _wmean_where(role("analyst"), "finbert_mean", "blocks")).alias("mgmt_minus_analyst"),
        *(wmean(m, "blocks").alias(f"_{name}") for name, m in shares.items()))
    return g.where("calls > 0").select("symbol", "calls", "blocks", *means, "mgmt_minus_analyst", *(
        (F.col(name) - F.col(f"_{name}")).alias(f"{name}_delta") for name in shares))


def call_key(symbol="symbol", date="date", year="year", quarter="quarter") -> Column:
    """Readable call key: SYMBOL-yyyyMMdd-<fiscal year>Q<fiscal quarter>."""
    return F.concat(F.col(symbol), F.lit("-"), F.date_format(F.col(date), "yyyyMMdd"), F.lit("-"),
                    F.col(year).cast("string"), F.lit("Q"), F.col(quarter).cast("string"))


def add_call_key(cm: DataFrame) -> DataFrame:
    return cm.select(*CALL_KEY, call_key().alias("call_key"))


# ---------------------------------------------------------------- headlines

def _kpis():
    return [F.count(F.lit(1)).alias("calls"), F.sum("total_blocks").cast("long").alias("blocks"),
            wmean("vader_mean", "total_blocks").alias("vader_weighted"),
            wmean("finbert_mean", "total_blocks").alias("finbert_weighted"),
            wmean("finbert_avg_conf", "total_blocks").alias("confidence_weighted")]


def kpis(cm: DataFrame, by=()) -> DataFrame:
    """Calls, blocks and block-weighted scores and confidence, per ``by`` group (or overall)."""
    if not by:
        return cm.agg(*_kpis()).withColumn("blocks", F.coalesce(F.col("blocks"), F.lit(0).cast("long")))
    return cm.groupBy(*by).agg(*_kpis())


def kpi_summary(cm: DataFrame) -> DataFrame:
    return kpis(cm)


def kpi_by_company(cm: DataFrame) -> DataFrame:
    return kpis(cm, ["symbol"])


def sentiment_trend(cm: DataFrame, by=()) -> DataFrame:
    """The KPIs per fiscal quarter (and ``by``), in time order."""
    keys = list(by) + ["year", "quarter"]
    return kpis(cm, keys).orderBy(*keys)


def _role_compare(rm: DataFrame, by) -> DataFrame:
    mg = F.col("speaker_role_v2") == "management"
    an = F.col("speaker_role_v2") == "analyst"
    g = rm.groupBy(*by).agg(
        _wmean_where(mg, "vader_mean", "blocks").alias("mgmt_vader"),
        _wmean_where(an, "vader_mean", "blocks").alias("analyst_vader"),
        _wmean_where(mg, "finbert_mean", "blocks").alias("mgmt_finbert"),
        _wmean_where(an, "finbert_mean", "blocks").alias("analyst_finbert"))
    return g.select(*by, "mgmt_vader", "analyst_vader",
                    (F.col("mgmt_vader") - F.col("analyst_vader")).alias("vader_gap"),
                    "mgmt_finbert", "analyst_finbert",
                    (F.col("mgmt_finbert") - F.col("analyst_finbert")).alias("finbert_gap"))


def compare_roles(rm: DataFrame, by=("symbol",)) -> DataFrame:
    """Per ``by`` group, management against analyst tone with the block-weighted gap."""
    return _role_compare(rm, list(by))


def role_gap_trend(rm: DataFrame) -> DataFrame:
    """Per fiscal quarter, management against analyst tone with the gap."""
    return _role_compare(rm, ["year", "quarter"])


def compare_sections(rm: DataFrame, by=("symbol",)) -> DataFrame:
    """Per ``by`` group, Prepared Remarks against Q&A tone; differences are Q&A minus Prepared."""
    by = list(by)
    pr = F.col("section") == "Prepared Remarks"
    qa = F.col("section") == "Q&A"
    g = rm.groupBy(*by).agg(
        _wmean_where(pr, "vader_mean", "blocks").alias("prepared_vader"),
        _wmean_where(qa, "vader_mean", "blocks").alias("qa_vader"),
        _wmean_where(pr, "finbert_mean", "blocks").alias("prepared_finbert"),
        _wmean_where(qa, "finbert_mean", "blocks").alias("qa_finbert"))
    return g.select(*by, "prepared_vader", "qa_vader",
                    (F.col("qa_vader") - F.col("prepared_vader")).alias("vader_diff"),
                    "prepared_finbert", "qa_finbert",
                    (F.col("qa_finbert") - F.col("prepared_finbert")).alias("finbert_diff"))


def _mix(cm: DataFrame, by) -> DataFrame:
    g = cm.groupBy(*by).agg(wmean("finbert_pos", "total_blocks").alias("positive"),
                            wmean("finbert_neu", "total_blocks").alias("neutral"),
                            wmean("finbert_neg", "total_blocks").alias("negative"))
    return g.unpivot(list(by), ["positive", "neutral", "negative"], "label", "share")


def sentiment_mix(cm: DataFrame, by=("symbol",)) -> DataFrame:
    """Per ``by`` group, weighted label shares in long form."""
    return _mix(cm, list(by))


def sentiment_mix_trend(cm: DataFrame) -> DataFrame:
    """Per fiscal quarter, weighted label shares in long form."""
    return _mix(cm, ["year", "quarter"])


def role_insights(rm: DataFrame, by=("symbol",)) -> DataFrame:
    """Per ``by`` group and role, both scores and their difference from the group's all-role level."""
    by = list(by)
    g = rm.groupBy(*by, "speaker_role_v2").agg(
        F.sum("blocks").cast("long").alias("blocks"),
        F.sum(F.col("vader_mean") * F.col("blocks")).alias("_sv"),
        F.sum(F.col("finbert_mean") * F.col("blocks")).alias("_sf"))
    company = Window.partitionBy(*by)
    return g.select(
        *by, "speaker_role_v2", "blocks",
        (F.col("_sv") / F.col("blocks")).alias("vader"),
        (F.col("_sv") / F.col("blocks") - F.sum("_sv").over(company) / F.sum("blocks").over(company))
        .alias("vader_delta"),
        (F.col("_sf") / F.col("blocks")).alias("finbert"),
        (F.col("_sf") / F.col("blocks") - F.sum("_sf").over(company) / F.sum("blocks").over(company))
        .alias("finbert_delta"))


# ------------------------------------------------------------- call ranking

GAP = "finbert_gap_mgmt_minus_analyst_v2"
GAP_DECIMALS = 4


def _direction(gap: Column) -> Column:
    return (F.when(gap > 0, "management more positive")
            .when(gap < 0, "analysts more positive").otherwise("aligned"))


def _calls_with_gap(cm: DataFrame) -> DataFrame:
    return cm.where(F.col(GAP).isNotNull()).select(*CALL_KEY, F.round(GAP, GAP_DECIMALS).alias("gap"))


def gap_percentile(cm: DataFrame) -> DataFrame:
    """Exact percentile of each call's rounded gap among calls that have one.

    Rounded gaps take at most 40,001 values (the gap lies in [-2, 2]), so
    the ranking runs on a histogram of that bounded size, and the calls
    join back to it.
    """
    calls = _calls_with_gap(cm)
    hist = calls.groupBy("gap").agg(F.count(F.lit(1)).alias("_c"))
    ordered = Window.orderBy("gap").rowsBetween(Window.unboundedPreceding, -1)
    hist = hist.select("gap", F.coalesce(F.sum("_c").over(ordered), F.lit(0)).alias("_below"),
                       F.sum("_c").over(Window.partitionBy()).alias("_n"))
    out = calls.join(hist, "gap")
    pct = F.when(F.col("_n") <= 1, F.lit(0.0)).otherwise(F.col("_below") / (F.col("_n") - 1))
    return out.select(*CALL_KEY, "gap", pct.alias("percentile"), _direction(F.col("gap")).alias("direction"))


SKETCH_POINTS = 1000
SKETCH_ACCURACY = 100000


def approx_gap_percentile(cm: DataFrame, points: int = SKETCH_POINTS, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """Percentile of each call's gap read off a quantile sketch of all gaps.

    One pass builds ``points`` quantiles of the gaps (a mergeable sketch,
    partially aggregated on every executor); only those ``points`` numbers
    reach the driver, and each call then counts the quantiles strictly
    below its gap.  The error is at most
    1/points + 1/accuracy of the rank, times n/(n-1); the result is
    monotone in the gap and equal gaps share a percentile.
    """
    calls = _calls_with_gap(cm)
    probs = [k / points for k in range(1, points + 1)]
    summary = calls.agg(F.percentile_approx("gap", probs, accuracy).alias("q"),
                        F.count(F.lit(1)).alias("n")).first()
    n = summary["n"]
    quantiles = F.array(*[F.lit(float(x)) for x in (summary["q"] or [])]) if n else F.array().cast("array<double>")
    below = F.size(F.filter(quantiles, lambda x: x < F.col("gap"))) / F.lit(float(points))
    pct = F.lit(0.0) if n <= 1 else below * F.lit(n / (n - 1))
    return calls.select(*CALL_KEY, "gap", pct.alias("percentile"), _direction(F.col("gap")).alias("direction"))


def _extreme_key(best: bool) -> Column:
    """Struct whose minimum is the best (or worst) call: score, then more blocks, then smaller key."""
    score = -F.col("finbert_mean") if best else F.col("finbert_mean")
    return F.struct(score.alias("s"), (-F.col("total_blocks")).alias("b"), F.col("call_key").alias("k"),
                    F.col("finbert_mean").alias("v"))


def call_extremes(cm: DataFrame, by=("year", "quarter")) -> DataFrame:
    """Best and worst call by classifier score per group, named by call key."""
    g = (cm.withColumn("call_key", call_key())
         .groupBy(*by).agg(F.min(_extreme_key(True)).alias("_best"), F.min(_extreme_key(False)).alias("_worst")))
    return g.select(*by, F.col("_best.k").alias("best_call_key"), F.col("_best.v").alias("best_finbert"),
                    F.col("_worst.k").alias("worst_call_key"), F.col("_worst.v").alias("worst_finbert"))


def confidence_band(cm: DataFrame, high: float = 0.80, medium: float = 0.70) -> DataFrame:
    band = (F.when(F.col("finbert_avg_conf") >= high, "High")
            .when(F.col("finbert_avg_conf") >= medium, "Medium").otherwise("Low"))
    return cm.select(*CALL_KEY, "finbert_avg_conf", band.alias("confidence_band"))


def model_disagreement(cm: DataFrame, min_abs: float = 0.05) -> DataFrame:
    v, f = F.col("vader_mean"), F.col("finbert_mean")
    clear = (F.abs(v) >= min_abs) & (F.abs(f) >= min_abs) & (F.signum(v) != F.signum(f))
    return cm.where(clear).select(*CALL_KEY, "vader_mean", "finbert_mean")


def baseline_delta(cm: DataFrame, all_calls: DataFrame = None) -> DataFrame:
    """Each call's label shares and net score against its company's all-period baseline.

    ``all_calls`` gives the baseline where ``cm`` is a selection.
    """
    base = (cm if all_calls is None else all_calls).groupBy("symbol").agg(wmean("finbert_pos", "total_blocks").alias("_bp"),
                                    wmean("finbert_neu", "total_blocks").alias("_bu"),
                                    wmean("finbert_neg", "total_blocks").alias("_bn"))
    j = cm.join(base, "symbol")
    net = F.col("finbert_pos") - F.col("finbert_neg")
    return j.select(*CALL_KEY,
                    (F.col("finbert_pos") - F.col("_bp")).alias("pos_delta"),
                    (F.col("finbert_neu") - F.col("_bu")).alias("neu_delta"),
                    (F.col("finbert_neg") - F.col("_bn")).alias("neg_delta"),
                    net.alias("net_score"), (net - (F.col("_bp") - F.col("_bn"))).alias("net_delta"))


# ------------------------------------------------------------ quarter series

def _period(year="year", quarter="quarter") -> Column:
    return F.col(year) * 4 + F.col(quarter) - 1


def company_quarters(cm: DataFrame) -> DataFrame:
    """Per (symbol, year, quarter): calls, blocks and weighted scores over all names and dates."""
    return cm.groupBy("symbol", "year", "quarter").agg(
        F.count(F.lit(1)).alias("calls"), F.sum("total_blocks").cast("long").alias("blocks"),
        wmean("vader_mean", "total_blocks").alias("vader"), wmean("finbert_mean", "total_blocks").alias("finbert"))


def qoq_momentum(cm: DataFrame) -> DataFrame:
    """Change of both scores from the previous fiscal quarter; null when that quarter is missing."""
    return _momentum(cm).drop("calls")


def _momentum(cm: DataFrame) -> DataFrame:
    """``qoq_momentum`` with the number of calls of each company quarter.

    The previous quarter is found by an equi-join on (symbol, period - 1),
    so a hole is never skipped over and no company lands in one task.
    """
    cur = company_quarters(cm).withColumn("_period", _period())
    prev = cur.select("symbol", (F.col("_period") + 1).alias("_period"),
                      F.col("vader").alias("_pv"), F.col("finbert").alias("_pf"))
    j = cur.join(prev, ["symbol", "_period"], "left")
    return j.select("symbol", "year", "quarter", "blocks", "vader", "finbert",
                    (F.col("vader") - F.col("_pv")).alias("vader_change"),
                    (F.col("finbert") - F.col("_pf")).alias("finbert_change"),
                    "calls")


def early_warning_quarters(cm: DataFrame, history: int = 8, minimum: int = 4, threshold: float = 2.0) -> DataFrame:
    """Company quarters whose classifier tone falls far below the company's recent past.

    A quarter is compared with the company's quarters among the ``history`` fiscal quarters before
    it, at least ``minimum`` of them; missing ones aren't replaced by older ones.  ``deviation``
    counts standard deviations from their mean, and below ``-threshold`` the quarter is a warning.
    """
    past = Window.partitionBy("symbol").orderBy(_period()).rangeBetween(-history, -1)
    enough = F.col("quarters") >= minimum
    rows = (company_quarters(cm)
            .select("symbol", "year", "quarter", "finbert", F.count("*").over(past).alias("quarters"),
                    F.avg("finbert").over(past).alias("expected"), F.stddev_samp("finbert").over(past).alias("spread"))
            .withColumns({"expected": F.when(enough, F.col("expected")),
                          "spread": F.when(enough, F.round("spread", 9))}))
    deviation = F.try_divide(F.col("finbert") - F.col("expected"), F.col("spread"))
    return (rows.withColumn("deviation", deviation)
            .withColumn("warning", F.coalesce(F.col("deviation") < -threshold, F.lit(False))))


def top_swings(cm: DataFrame, k: int = 10, min_blocks: int = 20, years=(), quarters=()) -> DataFrame:
    """The k largest absolute quarter-on-quarter classifier moves, each with the quarter's worst call.

    ``years`` and ``quarters`` restrict which moves are ranked, not what they are compared with.
    """
    moves = (slice_metrics(_momentum(cm), years=years, quarters=quarters)
             .where(F.col("finbert_change").isNotNull() & (F.col("blocks") >= min_blocks))
             .orderBy(F.abs("finbert_change").desc(), F.col("symbol").asc(), F.col("year").asc(),
                      F.col("quarter").asc())
             .limit(k)
             .select("symbol", "year", "quarter", "finbert_change"))
    ranked = moves.withColumn("rank", F.row_number().over(
        Window.orderBy(F.abs("finbert_change").desc(), "symbol", "year", "quarter")).cast("int"))
    worst = call_extremes(cm.join(moves.select("symbol", "year", "quarter"), ["symbol", "year", "quarter"], "left_semi"),
                          by=("symbol", "year", "quarter"))
    return (ranked.join(worst.select("symbol", "year", "quarter", "worst_call_key"), ["symbol", "year", "quarter"], "left")
            .select("rank", "symbol", "year", "quarter", "finbert_change", "worst_call_key"))


def company_quarter_panel(cm: DataFrame, rm: DataFrame) -> DataFrame:
    """One wide row per company quarter: tone, momentum, role gap and section split."""
    q = _momentum(cm)
    mg, an = F.col("speaker_role_v2") == "management", F.col("speaker_role_v2") == "analyst"
    qa, pr = F.col("section") == "Q&A", F.col("section") == "Prepared Remarks"
    splits = rm.groupBy("symbol", "year", "quarter").agg(
        (_wmean_where(mg, "finbert_mean", "blocks") - _wmean_where(an, "finbert_mean", "blocks"))
        .alias("mgmt_minus_analyst"),
        (_wmean_where(qa, "finbert_mean", "blocks") - _wmean_where(pr, "finbert_mean", "blocks"))
        .alias("qa_minus_prepared"))
    j = q.join(splits, ["symbol", "year", "quarter"], "left")
    return j.select("symbol", "year", "quarter", "calls", "blocks", "vader", "finbert", "vader_change",
                    "finbert_change", "mgmt_minus_analyst", "qa_minus_prepared")


def qa_share_by_call(cm: DataFrame, rm: DataFrame) -> DataFrame:
    """Per call, Q&A block count and share, with Q&A and Prepared Remarks classifier tone."""
    qa, pr = F.col("section") == "Q&A", F.col("section") == "Prepared Remarks"
    per_call = rm.groupBy(*CALL_KEY).agg(
        F.sum(F.when(qa, F.col("blocks")).otherwise(0)).cast("long").alias("qa_blocks"),
        _wmean_where(qa, "finbert_mean", "blocks").alias("qa_finbert"),
        _wmean_where(pr, "finbert_mean", "blocks").alias("prepared_finbert"))
    j = cm.select(*CALL_KEY, "total_blocks").join(per_call, CALL_KEY, "left")
    qa_blocks = F.coalesce(F.col("qa_blocks"), F.lit(0)).cast("long")
    return j.select(*CALL_KEY, "total_blocks", qa_blocks.alias("qa_blocks"),
                    (qa_blocks / F.col("total_blocks")).alias("qa_share"), "qa_finbert", "prepared_finbert")


def management_under_questions(rm: DataFrame) -> DataFrame:
    """Per call, management's tone in Prepared Remarks against its tone in Q&A.

    One row per call with management blocks: their count, both scores in
    each section (null when a section has no management block) and the
    shift, Q&A minus Prepared Remarks.
    """
    mg = F.col("speaker_role_v2") == "management"
    pr, qa = mg & (F.col("section") == "Prepared Remarks"), mg & (F.col("section") == "Q&A")
    g = rm.where(mg).groupBy(*CALL_KEY).agg(
        F.sum("blocks").cast("long").alias("mgmt_blocks"),
        F.max(F.when(pr, F.col("vader_mean"))).alias("prepared_vader"),
        F.max(F.when(qa, F.col("vader_mean"))).alias("qa_vader"),
        F.max(F.when(pr, F.col("finbert_mean"))).alias("prepared_finbert"),
        F.max(F.when(qa, F.col("finbert_mean"))).alias("qa_finbert"))
    return g.select(*CALL_KEY, "mgmt_blocks", "prepared_vader", "qa_vader",
                    (F.col("qa_vader") - F.col("prepared_vader")).alias("vader_shift"),
                    "prepared_finbert", "qa_finbert",
                    (F.col("qa_finbert") - F.col("prepared_finbert")).alias("finbert_shift"))


def company_tone_volatility(cm: DataFrame) -> DataFrame:
    """Per company, how much its quarterly tone moves: spread of the block-weighted quarter scores.

    One row per symbol: quarters with calls, and for each score the sample
    standard deviation across those quarters (null with one quarter) and
    the range (largest minus smallest quarter).
    """
    q = company_quarters(cm)
    return q.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("quarters"),
        F.stddev_samp("finbert").alias("finbert_std"),
        (F.max("finbert") - F.min("finbert")).alias("finbert_range"),
        F.stddev_samp("vader").alias("vader_std"),
        (F.max("vader") - F.min("vader")).alias("vader_range"))


def firm_of(speaker: Column, firms: dict) -> Column:
    """The research firm named in a speaker label: by the longest alias in it, then the first in the alphabet.

    ``firms`` maps lower-case aliases to firm names.
    """
    ordered = sorted(firms, key=lambda alias: (-len(alias), alias))
    table = F.from_json(F.lit(json.dumps([{"alias": a, "firm": firms[a]} for a in ordered])),
                        "array<struct<alias:string,firm:string>>")
    label = F.lower(speaker)
    return F.get(F.filter(table, lambda f: F.contains(label, f["alias"])), F.lit(0))["firm"]


def analyst_tone_by_firm(weighted: DataFrame, firms: dict) -> DataFrame:
    """Per research firm, the calls its analysts spoke on and the mean tone of their questions.

    Reads weighted scored blocks.  Whoever names a firm in the speaker label and is neither
    operator nor management counts as its analyst.
    """
    sums = [F.sum(F.col(c) * F.col("_w")).alias(c) for c in ("vader", "finbert_score")]
    speakers = (weighted.where(~F.col("speaker_role_v2").isin("operator", "management"))
                .groupBy("speaker", "symbol", "year", "quarter").agg(F.sum("_w").alias("questions"), *sums))
    g = (speakers.withColumn("firm", firm_of(F.col("speaker"), firms)).where(F.col("firm").isNotNull())
         .groupBy("firm").agg(F.count_distinct("symbol", "year", "quarter").alias("calls"),
                              F.sum("questions").cast("long").alias("questions"), F.sum("vader").alias("vader"),
                              F.sum("finbert_score").alias("finbert")))
    return g.select("firm", "calls", "questions", (F.col("vader") / F.col("questions")).alias("vader_mean"),
                    (F.col("finbert") / F.col("questions")).alias("finbert_mean"))
