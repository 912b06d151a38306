"""A text quality score from compression with two dictionaries.

One zstandard dictionary is trained on samples of good text, another on samples of bad text.  A
text is compressed with both, and the better fitting dictionary gives the smaller size.  The
difference of the sizes, divided by their sum, becomes a probability through a logistic curve
fitted on labelled texts that are in neither dictionary.  The share of its bytes that a text
keeps when compressed is a second input of the curve: it tells endless repetition, which either
dictionary compresses equally well.
"""

import random
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import read_table

ship_by_value(__name__)

SAMPLE_ROWS = 1500      # labelled texts of each class that are fetched to fit the model
DICTIONARY_BYTES = 1 << 16
BLOCK_BYTES = 1 << 10   # texts are compressed in blocks, so that a dictionary counts throughout
BLOCKS_PER_TEXT = 5     # blocks of each sampled text that a dictionary learns from, spread over the text
LEVEL = 3
THRESHOLD = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Dictionaries and the logistic curve: a weight for each input, then the intercept."""

    good: bytes
    bad: bytes
    weights: tuple[float, float, float]

    def score(self, texts: pd.Series) -> pd.Series:
        x = _inputs(texts, self.good, self.bad) @ np.array(self.weights)
        return pd.Series(1 / (1 + np.exp(-np.clip(x, -700, 700))), dtype=float)


def _blocks(text: str | None) -> list[bytes]:
    data = (text or "").encode("utf-8", "surrogatepass")
    return [data[start:start + BLOCK_BYTES] for start in range(0, len(data), BLOCK_BYTES)]


def _compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    data = zstandard.ZstdCompressionDict(dictionary)
    data.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(level=LEVEL, dict_data=data, write_content_size=False,
                                    write_dict_id=False)


def _inputs(texts: pd.Series, good: bytes, bad: bytes) -> np.ndarray:
    """A row for each text: normalised size difference, compressed share, 1."""
    out = np.zeros((len(texts), 3))
    out[:, 2] = 1
    if good and bad:
        by_good, by_bad = _compressor(good), _compressor(bad)
        for i, text in enumerate(texts):
            if blocks := _blocks(text):
                g = sum(len(by_good.compress(block)) for block in blocks)
                b = sum(len(by_bad.compress(block)) for block in blocks)
                out[i, :2] = (b - g) / (b + g), (b + g) / (2 * sum(map(len, blocks)))
    return out


def _spread_blocks(text: Column, blocks: int = BLOCKS_PER_TEXT) -> Column:
    """Up to ``blocks`` parts of a text at even distances, or the whole text in blocks where it is short."""
    length = F.char_length(text)
    count = F.least(F.ceil(length / BLOCK_BYTES), F.lit(blocks)).cast("int")
    gap = F.greatest(length - BLOCK_BYTES, F.lit(0)) / F.greatest(count - 1, F.lit(1))
    return F.when(length > 0, F.transform(F.sequence(F.lit(0), count - 1), lambda i: F.substring(
        text, (F.floor(i * gap) + 1).cast("int"), F.lit(BLOCK_BYTES))))


def _dictionary(parts: list[str]) -> bytes:
    """Trained on parts of texts; their plain content where there is too little to train on."""
    blocks = [block for part in parts for block in _blocks(part)]
    random.Random(0).shuffle(blocks)
    try:
        return zstandard.train_dictionary(DICTIONARY_BYTES, blocks, level=LEVEL).as_bytes()
    except zstandard.ZstdError:
        return b"".join(blocks)[:DICTIONARY_BYTES]


def _logistic(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Weights by Newton steps, with a small penalty that keeps them finite."""
    weights, penalty = np.zeros(x.shape[1]), 1e-3 * np.eye(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -700, 700)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + penalty,
                               x.T @ (y - p) - penalty @ weights)
        weights = weights + step
        if np.abs(step).max() < 1e-9:
            break
    return weights


def fit_quality_model(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id",
                      text_col: str = "text", label_col: str = "quality",
                      sample_rows: int = SAMPLE_ROWS) -> QualityModel:
    """Fits on about ``sample_rows`` rows of each class of ``labels``, drawn by a hash of the id.

    Half of them train the dictionaries, on parts from all over each text.  Half fit the curve, on
    whole texts, and it is then moved to the classes' true shares.  Labels other than 0 and 1 are ignored.  Without labels of both classes every
    text gets the share of label 1, or 0.5 where there are no labels.
    """
    marks = (labels.filter(F.col(label_col).isin(0, 1) & F.col(id_col).isNotNull())
             .select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label")))
    counts = {r["label"]: r["count"] for r in marks.groupBy("label").count().collect()}
    good, bad = counts.get(1, 0), counts.get(0, 0)
    prior = good / (good + bad) if counts else 0.5
    constant = QualityModel(b"", b"", (0.0, 0.0, float(np.log((prior + 1e-3) / (1 - prior + 1e-3)))))
    if not good or not bad:
        return constant
    # only the drawn labels, a bounded number, are sent to the texts
    draw = F.pmod(F.xxhash64("id", F.lit("sample")), F.lit(1 << 30)) / (1 << 30)
    share = F.when(F.col("label") == 1, min(1.0, sample_rows / good)).otherwise(min(1.0, sample_rows / bad))
    drawn = marks.filter(draw < share).limit(3 * sample_rows)
    text = F.coalesce(text_col, F.lit(""))
    sample = docs.select(F.col(id_col).alias("id"), text.alias("text")).join(F.broadcast(drawn), "id")
    for_dictionary = F.pmod(F.xxhash64("id", F.lit("half")), F.lit(2)) == 0
    parts = (sample.filter(for_dictionary).select("id", "label", F.explode(_spread_blocks(F.col("text"))).alias("part"))
             .toPandas().sort_values(["id", "part"]))
    dictionaries = [_dictionary(parts.part[parts.label == k].tolist()) for k in (1, 0)]

    @F.pandas_udf("array<double>")
    def inputs(texts: pd.Series) -> pd.Series:
        return pd.Series(list(_inputs(texts, *dictionaries)))

    curve = sample.filter(~for_dictionary).select("id", "label", inputs("text").alias("x")).toPandas().sort_values("id")
    x, y = np.array(curve.x.tolist()).reshape(-1, 3), curve.label.to_numpy()
    if len(set(y)) < 2 or not all(dictionaries):
        return constant
    weights = _logistic(x, y)
    # the sample holds the classes in other shares than the corpus
    weights[2] += np.log(good / bad) - np.log((y == 1).sum() / (y == 0).sum())
    return QualityModel(*dictionaries, tuple(map(float, weights)))


def quality_score(model: QualityModel, text: Column) -> Column:
    """Probability that the text has label 1; null counts as empty."""
    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return model.score(texts)

    return score(F.coalesce(text, F.lit("")))


def _fold(id_col: str, folds: int) -> Column:
    return F.pmod(F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))), F.lit(folds))


def keep_good_texts(docs: DataFrame, labels: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``docs`` without the texts that the classifier fitted on ``labels`` rejects.

    Columns stay as they are, null texts are judged as empty ones and repeated rows alike.
    """
    model = fit_quality_model(docs, labels.filter(_fold("doc_id", 5) != 0))
    return docs.filter(quality_score(model, F.col("text")) >= threshold)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, and whether it was held out from training."""
    docs = read_table(spark, folder, "documents")
    labels = read_table(spark, folder, "labels").filter(_fold("doc_id", 5) != 0)
    model = fit_quality_model(docs, labels)
    return (docs.select("doc_id", (_fold("doc_id", 5) == 0).alias("held_out"),
                        quality_score(model, F.col("text")).alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))
