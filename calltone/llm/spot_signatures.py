"""Document fingerprints from spot signatures.

A spot signature is a common word together with the chain of content words that follow it.  Every
word also starts a plain chain with the words after it, so that lists, tables and languages without
known common words are covered as well, and a small edit changes few signatures of any text.  The
fingerprint of a text is the set of its signatures' hashes; texts compare by their Jaccard
similarity.  Everything is built from SQL functions.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from calltone.llm.linking import link_through_buckets
from calltone.llm.storage import stored

CHAIN = 3
THRESHOLD = 0.8

#: Common words of English, German, French and Spanish that signatures start from.
ANCHORS = """
the of and to in is that for it was with as be by on are this from at a an
der die das und zu den von mit ist des auf für im dem nicht ein eine
le la les de des et en un une que qui dans pour par sur est au du
el los las y del se con una su para al lo como por
""".split()


def signatures(text: Column, chain: int = CHAIN) -> Column:
    """Sorted distinct signature hashes of a text, in lower case; null counts as empty.

    Chains at the end of the text are shorter.  A text without words has no signatures.
    """
    words = F.filter(F.split(F.lower(F.coalesce(text, F.lit(""))), r"[^\p{L}\p{N}]+"), lambda w: w != "")
    is_anchor = lambda w: w.isin(ANCHORS)

    def of(words: Column) -> Column:
        content = F.filter(words, lambda w: ~is_anchor(w))
        spots = F.filter(F.transform(words, lambda w, i: F.when(is_anchor(w), F.struct(w.alias("w"), i.alias("i")))),
                         lambda s: s.isNotNull())
        return F.struct(content.alias("content"), spots.alias("spots"), words.alias("words"))

    def chained(parts: Column) -> Column:
        # the k-th anchor at word i has i - k content words before it
        chain_at = lambda start: [F.get(parts["content"], start + step) for step in range(chain)]
        at_spots = F.transform(parts["spots"], lambda s, k: F.xxhash64(s["w"], *chain_at(s["i"] - k)))
        at_words = F.transform(parts["words"], lambda w, i: F.xxhash64(
            F.lit("+"), w, *(F.get(parts["words"], i + step) for step in range(1, chain + 1))))
        return F.array_sort(F.array_distinct(F.concat(at_spots, at_words)))

    # one-element arrays bind intermediate results, so that they are computed once
    return F.transform(F.transform(F.array(words), of), chained)[0]


def fingerprint(signature_set: Column) -> Column:
    """A 128-bit digest of a signature set in hexadecimal; equal texts have equal ones."""
    return F.lower(F.concat(*(F.lpad(F.hex(F.xxhash64(signature_set, F.lit(seed))), 16, "0") for seed in (1, 2))))


def likeness(a: Column, b: Column, at_least: float = 0.0) -> Column:
    """Jaccard similarity of two signature sets; 0 where their sizes rule ``at_least`` out.

    Two empty sets are alike.
    """
    both = F.size(F.array_intersect(a, b))
    exact = both / (F.size(a) + F.size(b) - both)
    return (F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0)
            .when(F.least(F.size(a), F.size(b)) < at_least * F.greatest(F.size(a), F.size(b)), 0.0)
            .otherwise(exact))


def similar_texts(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                  threshold: float = THRESHOLD) -> DataFrame:
    """(id, class_id): texts whose signature sets reach the threshold, directly or in a chain.

    Sets are partitioned by length so that similar ones lie in the same or the next partition.
    There, two similar sets share one of the first signatures in hash order, as many as the
    threshold demands.  Equal sets are compared once.  Rows with a null id are left out.
    """
    sets = stored(docs.filter(F.col(id_col).isNotNull())
                  .select(F.col(id_col).alias("id"), signatures(F.col(text_col)).alias("signatures"))
                  .withColumn("digest", fingerprint(F.col("signatures"))), "signatures")
    distinct = stored(sets.groupBy("digest").agg(F.min("id").alias("id"),
                                                 F.min_by("signatures", "id").alias("signatures")),
                      "signature-sets")
    size = F.size("signatures")
    part = F.floor(F.log(F.greatest(size, F.lit(1))) / math.log(1 / threshold)).cast("int")
    first = F.slice("signatures", 1, F.greatest(size - F.ceil(size * threshold - 1e-9).cast("int") + 1, F.lit(1)))
    banded = (distinct.filter(size > 0)
              .select("id", size.alias("size"), F.explode(F.array(part, part + 1)).alias("band"), first.alias("first"))
              .withColumn("signature", F.explode("first"))
              .select("id", "size", "band", F.xxhash64("band", "signature").alias("bucket")))

    def verified(pairs: DataFrame) -> DataFrame:
        left = distinct.select(F.col("id").alias("a"), F.col("signatures").alias("left"))
        right = distinct.select(F.col("id").alias("b"), F.col("signatures").alias("right"))
        alike = likeness(F.col("left"), F.col("right"), threshold)
        return (pairs.join(left, "a").join(right, "b").select("a", "b", alike.alias("similarity"))
                .filter(F.col("similarity") >= threshold))

    sets_of = lambda ids: distinct.select("id", F.col("signatures").alias("items"))
    _, labels = link_through_buckets(banded, verified, sets_of, threshold)
    classes = distinct.select("digest", "id").join(labels, "id", "left").select(
        "digest", F.coalesce("label", "id").alias("class_id"))
    return sets.select(F.col("id").alias(id_col), "digest").join(classes, "digest").drop("digest")
