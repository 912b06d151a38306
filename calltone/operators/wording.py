"""What companies say from one fiscal quarter to the next: wording, new terms and words that move the tone.

Quarters are compared token by token: every count is sent to its own quarter as the current one
and to the following quarter as the previous one, and both meet in one aggregation.  A quarter
without a direct predecessor has nothing to compare with; older quarters don't take its place.
"""

from pyspark.sql import Column, DataFrame, Window, functions as F

from calltone.functions import dictionary, rules
from calltone.functions.text import split_clean_text
from calltone.operators import scoring as S

TOP_TERMS = 20

# Stands beside the tokens for the quarter as a whole; no token is empty.
WHOLE = ""


def _period() -> Column:
    """Fiscal quarters counted in one series."""
    return F.col("year") * 4 + F.col("quarter") - 1


def _year_and_quarter() -> list[Column]:
    return [F.expr("period div 4").cast("int").alias("year"), (F.col("period") % 4 + 1).cast("int").alias("quarter")]


def distinct_blocks(blocks: DataFrame) -> DataFrame:
    """(symbol, period, tokens): rows alike in position, speaker and text count once per fiscal quarter."""
    return (blocks.select("symbol", _period().alias("period"), "block_idx", "speaker", "clean_text").distinct()
            .select("symbol", "period", split_clean_text(F.col("clean_text")).alias("tokens")))


def beside_previous(values: DataFrame, keys: list[str], value: str) -> DataFrame:
    """(keys, period, current, previous): ``value`` in each quarter and in the one before, 0 where missing."""
    zero = F.lit(0).cast(values.schema[value].dataType)
    placed = F.array(F.struct(F.col("period"), F.col(value).alias("current"), zero.alias("previous")),
                     F.struct((F.col("period") + 1).alias("period"), zero.alias("current"), F.col(value).alias("previous")))
    return (values.select(*keys, F.inline(placed)).groupBy(*keys, "period")
            .agg(F.sum("current").alias("current"), F.sum("previous").alias("previous")))


def company_language_change(blocks: DataFrame) -> DataFrame:
    """Per company quarter, how alike its wording is to the quarter before.

    Over what neither operator nor analysts say: the number of words, the cosine between the word
    counts of both quarters, and how many distinct words are new or dropped (null without a
    previous quarter).
    """
    own = blocks.where(~rules.role_v2().isin("operator", "analyst"))
    counts = (distinct_blocks(own).select("symbol", "period", F.explode("tokens").alias("token"))
              .groupBy("symbol", "period", "token").agg(F.count("*").alias("n")))
    now, before = F.col("current"), F.col("previous")
    squares = lambda n: F.sum(n.cast("double") * n)
    changes = (beside_previous(counts, ["symbol", "token"], "n").groupBy("symbol", "period")
               .agg(F.sum(now).alias("words"), F.sum(before).alias("_previous_words"),
                    # rounding must not lift the cosine of equal shares above 1
                    F.least(F.lit(1.0), F.try_divide(F.sum(now.cast("double") * before),
                                                     F.sqrt(squares(now)) * F.sqrt(squares(before)))).alias("similarity"),
                    F.count_if((now > 0) & (before == 0)).alias("new_words"),
                    F.count_if((now == 0) & (before > 0)).alias("dropped_words"))
               .where("words > 0"))
    return changes.select("symbol", *_year_and_quarter(), "words", *(
        F.when(F.col("_previous_words") > 0, F.col(name)).alias(name)
        for name in ("similarity", "new_words", "dropped_words")))


def emerging_terms(blocks: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """Per fiscal quarter, the terms used by more companies than in the quarter before.

    A term's share is the part of all companies with a block in the quarter that use it at all.
    The ``top`` terms by rise, then alphabet, are kept; each task ranks its own terms first, so
    no quarter is sorted as a whole.
    """
    tokens = F.array_union(F.array(F.lit(WHOLE)), split_clean_text(F.col("clean_text")))
    companies = (blocks.select("symbol", _period().alias("period"), F.explode(tokens).alias("term")).distinct()
                 .groupBy("period", "term").agg(F.count("*").alias("companies")))
    both = beside_previous(companies, ["term"], "companies")
    quarters = (both.where((F.col("term") == WHOLE) & (F.col("current") > 0) & (F.col("previous") > 0))
                .select("period", F.col("current").alias("all_now"), F.col("previous").alias("all_before")))
    share, before = F.col("current") / F.col("all_now"), F.col("previous") / F.col("all_before")
    rises = (both.where(F.col("term") != WHOLE).join(quarters, "period")
             .select("period", "term", share.alias("share"), before.alias("previous_share"),
                     F.round(share - before, 9).alias("rise")).where("rise > 0"))
    order = Window.partitionBy("period").orderBy(F.desc("rise"), "term")
    return (rises.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select(*_year_and_quarter(), "rank", "term", "share", "previous_share", "rise"))


def tone_change_drivers(blocks: DataFrame, lexicon: S.Lexicon) -> DataFrame:
    """Per company quarter and lexicon word, its part in the change of tone since the quarter before.

    A word's weight is its valence times its share of all words, so the weights of a quarter add
    up to its mean valence per word and the changes to the change of that mean.
    """
    counts = (distinct_blocks(blocks)
              .select("symbol", "period", F.explode(F.concat("tokens", F.array(F.lit(WHOLE)))).alias("token"),
                      F.size("tokens").alias("words"))
              .groupBy("symbol", "period", "token").agg(F.count("*").alias("n"), F.sum("words").alias("words")))
    whole = F.col("token") == WHOLE
    quarter = Window.partitionBy("symbol", "period")
    valence = F.expr(dictionary.lookup_sql("token", lexicon.valences, "double"))
    weights = (counts.withColumns({"valence": F.when(whole, 1.0).otherwise(valence),
                                   "all": F.max(F.when(whole, F.col("words"))).over(quarter)})
               .where(F.col("valence").isNotNull())
               .select("symbol", "period", "token",
                       F.when(whole, 1.0).otherwise(F.col("valence") * F.col("n") / F.col("all")).alias("weight")))
    both = beside_previous(weights, ["symbol", "token"], "weight")
    in_both = F.max(F.when(whole, F.least("current", "previous"))).over(quarter)
    return (both.withColumn("in_both", in_both).where((F.col("in_both") > 0) & ~whole)
            .select("symbol", *_year_and_quarter(), "token", F.col("previous").alias("previous_weight"),
                    F.col("current").alias("current_weight"), F.round(F.col("current") - F.col("previous"), 12).alias("change")))
