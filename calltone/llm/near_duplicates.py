"""Near-duplicate texts: MinHash banding, then exact Jaccard on full word n-gram sets.

Words are runs of non-space characters in lower case.  Texts with equal word sequences form one
*wording*, searched once whatever its number of copies.  Band hashes bring similar wordings
together.  A pair is linked when the Jaccard similarity of the two full n-gram sets reaches the
threshold, and linked wordings form a class.
"""

import math
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm import sieve
from calltone.llm.linking import link_through_buckets
from calltone.llm.pairwise import partner_counts
from calltone.llm.storage import read_table, stored

ship_by_value(__name__)

NGRAM = 5
THRESHOLD = 0.8
RECALL = 0.9999
MAX_HASHES = 128


def choose_bands(threshold: float, recall: float, max_hashes: int = MAX_HASHES) -> tuple[int, int]:
    """(bands, rows per band): the most selective choice under which a pair at the threshold
    shares a band with at least the wanted probability."""
    best = None
    for rows in range(1, max_hashes + 1):
        bands = math.ceil(math.log(1 - recall) / math.log1p(-threshold ** rows))
        if bands * rows > max_hashes:
            break
        best = bands, rows
    if best is None:
        raise ValueError("max_hashes is too small for this threshold and recall")
    return best


class _WordHashes(dict):
    """Hashes of words seen so far; emptied when full, and never shipped with its contents."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 1 << 17:
            self.clear()
        self[word] = value = xxhash.xxh3_64_intdigest(word.encode("utf-8", "surrogatepass"))
        return value

    def __reduce__(self):
        return type(self), ()


_WORD_HASHES = _WordHashes()


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def ngram_hashes(text: str | None, n: int = NGRAM) -> np.ndarray:
    """Distinct 64-bit hashes of the word n-grams; a shorter text has itself as its only one."""
    words = (text or "").lower().split()
    if not words:
        return np.empty(0, np.uint64)
    h = np.fromiter(map(_WORD_HASHES.__getitem__, words), np.uint64, len(words))
    size = min(n, len(h))
    rolled = np.zeros(len(h) - size + 1, np.uint64)
    for k in range(size):
        rolled = _mixed(rolled + h[k:len(h) - size + 1 + k])
    return np.unique(rolled)


def jaccard(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Similarity of two sorted distinct arrays; 0 where the sizes rule ``at_least`` out."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    return both / (len(a) + len(b) - both)


def signatures(docs: DataFrame, id_col: str, text_col: str, n: int, bands: int,
               rows: int) -> DataFrame:
    """id, a 128-bit digest of the word sequence, the n-gram set's size, one hash for each band."""
    seeds = np.random.default_rng(20240229)
    factors = seeds.integers(1, 1 << 63, bands * rows, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
    shifts = seeds.integers(0, 1 << 63, bands * rows, dtype=np.uint64)

    def band_hashes(grams: np.ndarray) -> np.ndarray:
        least = np.full(bands * rows, np.iinfo(np.uint64).max, np.uint64)
        for start in range(0, len(grams), 256):  # keeps the products in the processor's cache
            part = grams[start:start + 256, None] * factors + shifts
            np.minimum(least, part.min(axis=0), out=least)
        band = np.arange(bands, dtype=np.uint64)
        for k in range(rows):
            band = _mixed(band + least.reshape(bands, rows)[:, k])
        return band.view(np.int64)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for text in batch[text_col].fillna(""):
                grams = ngram_hashes(text, n)
                words = " ".join(text.lower().split()).encode("utf-8", "surrogatepass")
                rows.append((xxhash.xxh3_128_digest(words), len(grams), band_hashes(grams)))
            yield pd.DataFrame(rows, columns=["wording", "size", "bands"]).assign(**{id_col: batch[id_col].values})

    id_type = docs.schema[id_col].dataType.simpleString()
    return (docs.select(id_col, text_col)
            .mapInPandas(run, f"`{id_col}` {id_type}, wording binary, size bigint, bands array<bigint>"))


def _texts_of(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, text) of all the ``ids`` and perhaps a few others."""
    key = sieve.slot(F.col("id"))
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    return sieve.marked(texts, key, sieve.present(ids, key), "needed").filter("needed").drop("needed")


def _sets(ids: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int) -> DataFrame:
    """(id, items): the n-gram hashes of the texts with these ids."""
    @F.pandas_udf("array<bigint>")
    def hashes(texts: pd.Series) -> pd.Series:
        return pd.Series([ngram_hashes(text, n).view(np.int64) for text in texts], dtype=object)

    return _texts_of(ids, docs, id_col, text_col).select("id", hashes("text").alias("items"))


def _verified(pairs: DataFrame, docs: DataFrame, id_col: str, text_col: str, n: int,
              threshold: float) -> DataFrame:
    """``pairs`` (a, b) with their similarity, where it reaches the threshold."""
    texts = _texts_of(pairs.select(F.explode(F.array("a", "b")).alias("id")), docs, id_col, text_col)

    @F.pandas_udf("double")
    def similarity(left: pd.Series, right: pd.Series) -> pd.Series:
        sets = lru_cache(maxsize=64)(lambda text: ngram_hashes(text, n))
        return pd.Series([jaccard(sets(a), sets(b), threshold) for a, b in zip(left, right)], dtype=float)

    similarity = similarity.asNondeterministic()  # else the filter would compute it a second time
    return (pairs.join(texts.select(F.col("id").alias("a"), F.col("text").alias("text_a")), "a")
            .join(texts.select(F.col("id").alias("b"), F.col("text").alias("text_b")), "b")
            .select("a", "b", similarity("text_a", "text_b").alias("similarity"))
            .filter(F.col("similarity") >= threshold))


def near_duplicate_classes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                           n: int = NGRAM, threshold: float = THRESHOLD,
                           recall: float = RECALL, count_links: bool = True) -> tuple[DataFrame, DataFrame]:
    """(classes, links).

    classes: one row per input row with ``wording_id`` (smallest id with the same words),
    ``class_id`` (smallest id of the class) and ``n_links``, the number of other wordings of the
    class that are similar to this one.  Counting compares all wordings of a class with each
    other; ``count_links=False`` saves that and leaves the column out.
    links: verified pairs ``a``, ``b`` of wording ids with their ``similarity``, enough to connect
    each class.

    Texts without words form one class; null counts as empty.  Shorter texts than ``n`` words
    are compared as a whole.  Rows with a null id are left out of the search and come back as a
    class of their own with null ids.  Rows that repeat an id share its verdict.
    """
    bands, rows = choose_bands(threshold, recall)
    named = docs.filter(F.col(id_col).isNotNull())
    signed = stored(signatures(named, id_col, text_col, n, bands, rows), "near-signatures")
    wordings = stored(signed.groupBy("wording")
                      .agg(F.min(id_col).alias("id"), F.min("size").alias("size"),
                           F.min_by("bands", id_col).alias("bands")),
                      "near-wordings")
    banded = wordings.select("id", "size", F.posexplode("bands").alias("band", "bucket"))
    links, labels = link_through_buckets(
        banded, lambda pairs: _verified(pairs, named, id_col, text_col, n, threshold),
        lambda ids: _sets(ids, named, id_col, text_col, n), threshold)
    verdicts = (wordings.select("wording", "id").join(labels, "id", "left")
                .select("wording", F.col("id").alias("wording_id"), F.coalesce("label", "id").alias("class_id")))
    if count_links:
        members = stored(wordings.select("id", "size").join(labels, "id")
                         .select(F.col("label").alias("group"), "id", "label", "size"), "near-members")
        counts = partner_counts(members, _sets(members, named, id_col, text_col, n), threshold)
        verdicts = (verdicts.join(counts.select(F.col("id").alias("wording_id"), F.col("n").alias("n_links")),
                                  "wording_id", "left").fillna(0, "n_links"))
    verdict = ["wording_id", "class_id"] + ["n_links"] * count_links
    classes = signed.select(id_col, "wording").join(verdicts, "wording").select(id_col, *verdict)
    nameless = docs.filter(F.col(id_col).isNull()).select(
        id_col, F.col(id_col).alias("wording_id"), F.col(id_col).alias("class_id"),
        F.lit(0).cast("long").alias("n_links")).select(id_col, *verdict)
    return classes.unionByName(nameless), links


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                         n: int = NGRAM, threshold: float = THRESHOLD,
                         recall: float = RECALL) -> DataFrame:
    """``docs`` with one row of each class: that with the smallest id."""
    classes, _ = near_duplicate_classes(docs, id_col, text_col, n, threshold, recall, count_links=False)
    dropped = stored(classes.filter(F.col(id_col) != F.col("class_id")).select(id_col), "near-dropped")
    return sieve.without_ids(docs, id_col, dropped)


def document_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class and number of similar wordings of every document."""
    return near_duplicate_classes(read_table(spark, folder, "documents"))[0]
