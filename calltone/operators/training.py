"""A label model trained on landed classifier labels, to label blocks that the classifier missed.

The model is a multinomial logistic regression over word counts.  It is stored as the two tables
that the linear classifier reads (weights by token, labels with their biases), so later runs apply
it with ``calltone.operators.scoring`` like any other model.
"""

from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame, functions as F

from calltone.functions import rules
from calltone.functions.text import split_clean_text
from calltone.operators import scoring as S
from calltone.operators.merge import null_safe_condition
from calltone.schemas import BLOCK_KEY

TEST_QUARTERS = 4
VOCABULARY = 20_000     # commonest words that get weights
REGULARIZATION = 0.01
ITERATIONS = 50


class Accuracy(NamedTuple):
    """Results on the test quarters; ``commonest`` is the share of the commonest true label."""

    examples: int
    accuracy: float | None
    commonest: float | None


def labelled_blocks(blocks: DataFrame, labels: DataFrame) -> DataFrame:
    """Every block with ``examples``: the usable labels landed for it, as (label, times) pairs.

    Only exact label names are usable.  Blocks without one keep an empty list.
    """
    counts = labels.where(F.col("finbert_sentiment").isin(*rules.LABELS)).groupBy(*BLOCK_KEY).agg(
        F.array(*(F.struct(F.lit(label).alias("label"), F.count_if(F.col("finbert_sentiment") == label).alias("times"))
                  for label in rules.LABELS)).alias("found"))
    b, c = blocks.alias("b"), counts.alias("c")
    present = F.filter(F.coalesce("c.found", F.array().cast(counts.schema["found"].dataType)), lambda e: e["times"] > 0)
    return (b.join(c, null_safe_condition(b, c, BLOCK_KEY), "left")
            .select(*(F.col(f"b.{name}") for name in [*BLOCK_KEY, "clean_text"]), present.alias("examples")))


def latest_quarters(labelled: DataFrame, count: int = TEST_QUARTERS) -> list[tuple[int, int]]:
    """The last fiscal quarters that have examples."""
    quarters = labelled.where(F.size("examples") > 0).select("year", "quarter").distinct()
    return [tuple(q) for q in quarters.orderBy(F.desc("year"), F.desc("quarter")).limit(count).collect()]


def is_in(quarters: list[tuple[int, int]]):
    return F.struct("year", "quarter").isin([F.struct(F.lit(y), F.lit(q)) for y, q in quarters]) if quarters else F.lit(False)


def train(examples: DataFrame, vocabulary: int = VOCABULARY) -> tuple[DataFrame, DataFrame]:
    """(weights, head) tables of a model for ``clean_text``, ``label`` and ``times``.

    Labels without an example are never predicted.  Without any examples, all labels are equally likely.
    """
    spark = examples.sparkSession
    index = F.array_position(F.array(*map(F.lit, rules.LABELS)), F.col("label")).cast("double") - 1
    rows = examples.select(split_clean_text(F.col("clean_text")).alias("words"), index.alias("index"),
                           F.col("times").cast("double").alias("times"))
    known = [int(r[0]) for r in rows.select("index").distinct().collect()]
    tokens, weights = [], []
    biases = [0.0 if i in known or not known else -1e3 for i in range(len(rules.LABELS))]
    if len(known) > 1:
        counter = CountVectorizer(inputCol="words", outputCol="counts", vocabSize=vocabulary).fit(rows)
        model = LogisticRegression(featuresCol="counts", labelCol="index", weightCol="times", family="multinomial",
                                   regParam=REGULARIZATION, maxIter=ITERATIONS).fit(counter.transform(rows))
        tokens, weights = counter.vocabulary, model.coefficientMatrix.toArray()
        biases = [float(model.interceptVector[i]) if i in known else -1e3 for i in range(model.numClasses)]
        biases += [-1e3] * (len(rules.LABELS) - len(biases))
    table = [(token, [float(weights[i][j]) if i < len(weights) else 0.0 for i in range(len(rules.LABELS))])
             for j, token in enumerate(tokens)]
    return (spark.createDataFrame(table, "token string, weights array<double>"),
            spark.createDataFrame([(i, label, biases[i]) for i, label in enumerate(rules.LABELS)],
                                  "label_idx int, label string, bias double"))


def predictions(labelled: DataFrame, test: list[tuple[int, int]], model: S.LinearModel) -> DataFrame:
    """A row per test example with its label, and one per block without examples, ``actual`` being null."""
    rows = labelled.where((F.size("examples") == 0) | is_in(test))
    scored = S.classify_linear(rows, model, label_col="predicted", conf_col="confidence")
    actual = F.flatten(F.transform("examples", lambda e: F.array_repeat(e["label"], e["times"].cast("int"))))
    return scored.select(*BLOCK_KEY, F.explode_outer(actual).alias("actual"), "predicted", "confidence")


def accuracy(predicted: DataFrame) -> Accuracy:
    tested = predicted.where(F.col("actual").isNotNull())
    counts = [F.count_if(F.col("actual") == label) for label in rules.LABELS]
    total = F.count("*")
    return Accuracy(*tested.agg(total, F.try_divide(F.count_if(F.col("actual") == F.col("predicted")), total),
                                F.try_divide(F.greatest(*counts), total)).first())
