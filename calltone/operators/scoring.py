"""Block scoring: a lexicon score and a three-class linear classifier.

Both read the cleaned text, whose tokens are separated by single spaces.
Tokens are looked up inside the row (``calltone.functions.dictionary``).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from calltone.functions import dictionary, text
from calltone.operators.merge import full_call_key
from calltone.schemas import CALL_KEY

# Normalisation constant of the compound score s / sqrt(s^2 + ALPHA).
COMPOUND_ALPHA = 15.0
SCORE_DECIMALS = 4

# What a block with no text gets instead of a model call.
BLANK_LABEL = "neutral"
BLANK_CONFIDENCE = 0.0


def compound(total: Column, alpha: float = COMPOUND_ALPHA) -> Column:
    """Map a valence sum into (-1, 1), rounded to four decimals."""
    return F.round(total / F.sqrt(total * total + F.lit(alpha)), SCORE_DECIMALS)


@dataclass(frozen=True)
class Lexicon:
    """Valences by token."""

    valences: dict


def lexicon(table: DataFrame) -> Lexicon:
    """Reads the table; rows with a null are ignored."""
    return Lexicon({r.token: float(r.valence) for r in table.select("token", "valence").dropna().collect()})


def _has_text(col: Column) -> Column:
    return col.isNotNull() & text.has_visible_char(col)


def score_lexicon(blocks: DataFrame, model: Lexicon, text_col: str = "clean_text",
                  out_col: str = "sentiment_vader") -> DataFrame:
    """Add the compound lexicon score; null or blank text scores 0.0."""
    total = F.expr(dictionary.sum_values_sql(f"split(`{text_col}`, ' ')", model.valences))
    staged = blocks.withColumn("_valence_sum", total)
    score = F.when(_has_text(F.col(text_col)), compound(F.col("_valence_sum"))).otherwise(F.lit(0.0))
    return staged.withColumn(out_col, score).drop("_valence_sum")


@dataclass(frozen=True)
class RuleLexicon:
    """Valences, words that strengthen or weaken the next ones, and words that turn them round."""

    valences: dict
    boosters: dict
    negations: dict


#: How much of a booster's effect reaches a word one, two and three places on.
BOOSTER_REACH = (1.0, 0.95, 0.9)


def rule_lexicon(table: DataFrame) -> RuleLexicon:
    """Reads (token, kind, value); rows with a null are ignored."""
    kinds = {"valence": {}, "booster": {}, "negation": {}}
    for r in table.select("token", "kind", "value").dropna().where(F.col("kind").isin(*kinds)).collect():
        kinds[r.kind][r.token] = float(r.value)
    return RuleLexicon(*kinds.values())


def score_rules(blocks: DataFrame, model: RuleLexicon, text_col: str = "clean_text",
                out_col: str = "sentiment_vader") -> DataFrame:
    """Add the compound score of the rule-based analyzer; null or blank text scores 0.0.

    Each of the three words before a word with a valence that has none itself moves the valence away
    from zero (or towards it) if it is a booster, and multiplies it if it is a negation.  The
    analyzer's rules on punctuation, capitals and function words such as "but" find nothing in
    cleaned text and are left out.
    """
    kinds = {"valence": model.valences, "booster": model.boosters, "negation": model.negations}
    words = {word: {kind: values[word] for kind, values in kinds.items() if word in values}
             for word in set().union(*kinds.values())}
    found = dictionary.lookup_sql("t", words, f"struct<{','.join(f'{kind}:double' for kind in kinds)}>")
    reach = ", ".join(f"{share}D" for share in BOOSTER_REACH)
    before = "get(_marks, place - distance)"
    boosted = f"v + IF(v < 0, -1, 1) * coalesce({before}.booster, 0D) * element_at(array({reach}), distance)"
    valence = (f"aggregate(sequence(1, {len(BOOSTER_REACH)}), mark.valence, (v, distance) -> "
               f"IF({before}.valence IS NULL, ({boosted}) * coalesce({before}.negation, 1D), v))")
    total = (f"aggregate(transform(_marks, (mark, place) -> IF(mark.valence IS NULL, 0D, {valence})), 0D, "
             "(total, v) -> total + v)")
    staged = (blocks.withColumn("_marks", F.expr(f"transform(split(`{text_col}`, ' '), t -> {found})"))
              .withColumn("_valence_sum", F.expr(total)))
    score = F.when(_has_text(F.col(text_col)), compound(F.col("_valence_sum"))).otherwise(F.lit(0.0))
    return staged.withColumn(out_col, score).drop("_marks", "_valence_sum")


@dataclass(frozen=True)
class LinearModel:
    """A linear classifier: logit_j = bias_j + sum of weights[j] of the text's tokens."""

    labels: tuple
    biases: tuple
    weights: tuple                 # per label: {token: weight}


def linear_model(weights: DataFrame, head: DataFrame) -> LinearModel:
    """Reads both tables; tokens that are null or have no weights are ignored."""
    head_rows = sorted(head.select("label_idx", "label", "bias").collect(), key=lambda r: r.label_idx)
    labels = tuple(r.label for r in head_rows)
    biases = tuple(float(r.bias) for r in head_rows)
    rows = weights.select("token", "weights").dropna().collect()
    per_label = tuple({r.token: float(r.weights[j]) for r in rows} for j in range(len(labels)))
    return LinearModel(labels, biases, weights=per_label)


def decode_logits(logits: Column, labels) -> tuple:
    """(label, confidence): softmax, argmax (ties to the first label), its probability."""
    top = F.array_max(logits)
    exps = F.transform(logits, lambda x: F.exp(x - top))
    total = F.aggregate(exps, F.lit(0.0), lambda acc, x: acc + x)
    probs = F.transform(exps, lambda x: x / total)
    best = F.array_max(probs)
    position = F.array_position(probs, best).cast("int")
    label = F.element_at(F.array(*[F.lit(x) for x in labels]), position)
    return label, best


def _logits(model: LinearModel, text_col: str) -> Column:
    split = f"split(`{text_col}`, ' ')"
    return F.array(*[F.lit(bias) + F.expr(dictionary.sum_values_sql(split, weights))
                     for bias, weights in zip(model.biases, model.weights)])


def classify_linear(blocks: DataFrame, model: LinearModel, text_col: str = "clean_text",
                    label_col: str = "finbert_sentiment", conf_col: str = "finbert_confidence") -> DataFrame:
    """Add the classifier's label and confidence; blank text gets neutral, 0.0 without the model."""
    staged = blocks.withColumn("_logits", _logits(model, text_col))
    label, confidence = decode_logits(F.col("_logits"), model.labels)
    has_text = _has_text(F.col(text_col))
    return (staged
            .withColumn(label_col, F.when(has_text, label).otherwise(F.lit(BLANK_LABEL)))
            .withColumn(conf_col, F.when(has_text, confidence).otherwise(F.lit(BLANK_CONFIDENCE)))
            .drop("_logits"))


def lexicon_coverage(blocks: DataFrame, model: Lexicon, text_col: str = "clean_text") -> DataFrame:
    """Per call, how many cleaned words the lexicon knows, to show how much text a score rests on.

    One row per call key with no null column: blocks, words (sum of token
    counts), lexicon_words (tokens found in the lexicon, repeats counted)
    and coverage = lexicon_words / words (null when there are no words).
    """
    hits_name = "_hits"
    ones = dict.fromkeys(model.valences, 1.0)
    staged = blocks.withColumn(hits_name, F.expr(dictionary.sum_values_sql(f"split(`{text_col}`, ' ')", ones)))
    g = full_call_key(staged).groupBy(*CALL_KEY).agg(
        F.count(F.lit(1)).alias("blocks"), F.sum("block_length").cast("long").alias("words"),
        F.sum(hits_name).cast("long").alias("lexicon_words"))
    return g.withColumn("coverage", F.try_divide(F.col("lexicon_words"), F.col("words")))
