"""Compares the sets of a group's members with one another, in blocks that many tasks share.

No row is made for a compared pair: each row holds two blocks, and only what is found leaves it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 1 << 15  # elements of the sets in a block, on average
LEAST = 128      # smaller sets count as so many elements, which bounds the members of a block


def block_pairs(members: DataFrame, sets: DataFrame) -> DataFrame:
    """Every two blocks of each group, as arrays ``left`` and ``right`` of (block, id, label, items).

    members: ``group``, ``id``, ``label`` and the ``size`` of the id's set; sets: ``id``, ``items``.
    Any two members meet twice, once with either of them on the left.
    """
    blocks = members.groupBy("group").agg(
        F.ceil(F.sum(F.greatest("size", F.lit(LEAST))) / BLOCK).cast("int").alias("n"))
    every = F.sequence(F.lit(0), F.col("n") - 1)
    places = F.array_distinct(F.concat(
        F.transform(every, lambda k: F.struct(F.col("block").alias("i"), k.alias("j"))),
        F.transform(every, lambda k: F.struct(k.alias("i"), F.col("block").alias("j")))))
    dealt = (members.join(blocks, "group")
             .withColumn("block", F.pmod(F.xxhash64("id"), F.col("n")).cast("int"))
             .join(sets, "id").withColumn("place", F.explode(places)))
    side = lambda name: F.filter("both", lambda one: one["block"] == F.col("place")[name])
    return (dealt.groupBy("group", "place")
            .agg(F.collect_list(F.struct("block", "id", "label", "items")).alias("both"))
            .select(side("i").alias("left"), side("j").alias("right")))


def alike(a: Column, b: Column, threshold: float) -> Column:
    """Whether the Jaccard similarity of two sets, not both empty, reaches the threshold."""
    n, m = F.size(a), F.size(b)
    # the one-element array binds the intersection, so that it is computed once
    return (F.least(n, m) >= threshold * F.greatest(n, m)) & F.exists(
        F.array(F.size(F.array_intersect(a, b))), lambda both: both / (n + m - both) >= threshold)


def partner_counts(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """(id, n): the number of other members of the id's group with a similar set."""
    counted = lambda one: F.struct(one["id"].alias("id"), F.size(F.filter("right", lambda other: (
        one["id"] != other["id"]) & alike(one["items"], other["items"], threshold))).alias("n"))
    return (block_pairs(members, sets).select(F.inline(F.transform("left", counted)))
            .groupBy("id").agg(F.sum("n").alias("n")))


def links_between_labels(members: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of similar members with different labels.

    A member gets one partner of each label in a block, which is enough to join the labels.
    """
    def partners(one: Column) -> Column:
        found = F.filter("right", lambda other: (one["id"] < other["id"]) & (one["label"] != other["label"])
                         & alike(one["items"], other["items"], threshold))
        named = F.transform(found, lambda other: F.struct(other["label"].alias("label"), other["id"].alias("id")))
        first = lambda all_found: F.filter(all_found, lambda other, k: ~F.exists(
            F.slice(all_found, F.lit(1), k), lambda before: before["label"] == other["label"]))
        return F.transform(F.flatten(F.transform(F.array(named), first)),
                           lambda other: F.struct(one["id"].alias("a"), other["id"].alias("b")))

    return block_pairs(members, sets).select(F.inline(F.flatten(F.transform("left", partners)))).distinct()
