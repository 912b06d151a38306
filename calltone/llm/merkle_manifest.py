"""A Merkle manifest: one digest for a dataset, and a short proof for every row.

Each row is a leaf.  The leaves of a group form a tree, and the roots of all groups form another
on top, so that a group can be checked or replaced by itself.  Trees grow level by level: an
equijoin of the nodes with themselves, by computed sibling indices, gives every node its
siblings, and the first node of each run of siblings emits the parent.  Proofs then travel down,
from each parent to its children.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from calltone.llm.storage import stored

FANOUT = 2
SMALL_LEVEL = 1000  # levels of at most so many nodes (a few KB each) are sent to all executors
MAX_LEVELS = 62


def encoded(value: Column) -> Column:
    """``-`` for null, else the length in UTF-8 bytes, a colon and the value, so that no two rows read alike."""
    text = value.cast("string")
    return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))


def leaf_digest(*values: Column) -> Column:
    """The leaf of a row: SHA-256 over its encoded values, in lowercase hexadecimal."""
    return F.sha2(F.concat(*map(encoded, values)), 256)


def folded(leaf: Column, steps: Column) -> Column:
    """The root that follows from a leaf and its proof."""
    return F.aggregate(steps, leaf, lambda node, s: F.sha2(F.concat(s["before"], node, s["after"]), 256))


def proof_digest(steps: Column) -> Column:
    """SHA-256 over all siblings of a proof, from the leaf upwards."""
    return F.sha2(F.array_join(F.transform(steps, lambda s: F.concat(s["before"], s["after"])), ""), 256)


def _numbered(leaves: DataFrame) -> DataFrame:
    """Adds ``index`` and ``size``: the place in the group by ``key``, then digest, and the group's number of leaves.

    Leaves are dealt into ranges of the order, numbered there and moved by what lies before them,
    so a group of any size is shared by many tasks.
    """
    ranged = stored(leaves.repartitionByRange("group", "key", "digest").withColumn("part", F.spark_partition_id()),
                    "ordered-leaves")
    counts = ranged.groupBy("group", "part").agg(F.count("*").alias("n"))
    group = Window.partitionBy("group")
    before = group.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("group", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"),
                            F.sum("n").over(group).alias("size"))
    place = F.row_number().over(Window.partitionBy("group", "part").orderBy("key", "digest")) - 1
    return (ranged.withColumn("place", place).join(offsets, ["group", "part"])
            .select("group", (F.col("start") + F.col("place")).alias("index"), "size", "digest", "row"))


def _with_siblings(nodes: DataFrame, fanout: int) -> DataFrame:
    """Adds the digests of the siblings left (``before``) and right of each node (``after``), joined to one text."""
    index, slot = F.col("index"), F.col("index") % fanout
    for shift in range(1, fanout):
        other = index.bitwiseXOR(F.lit(1)) if fanout == 2 else index - slot + (slot + shift) % fanout
        sibling = nodes.select("group", F.col("index").alias(f"at_{shift}"), F.struct(
            F.col("index").alias("index"), F.col("digest").alias("digest")).alias(f"sibling_{shift}"))
        nodes = (nodes.withColumn(f"at_{shift}", other)
                 .join(sibling, ["group", f"at_{shift}"], "left").drop(f"at_{shift}"))
    names = [f"sibling_{shift}" for shift in range(1, fanout)]
    siblings = F.array_sort(F.filter(F.array(*names), lambda s: s.isNotNull()))
    side = lambda keep: F.array_join(F.transform(F.filter(siblings, keep), lambda s: s["digest"]), "")
    return nodes.withColumns({"before": side(lambda s: s["index"] < index),
                              "after": side(lambda s: s["index"] > index)}).drop(*names)


def _grown(leaves: DataFrame, fanout: int) -> tuple[list[DataFrame], list[int]]:
    """The stored levels of all groups' trees from the leaves up, and their numbers of nodes."""
    nodes = stored(_numbered(leaves), "numbered-leaves")
    # Every node of a level has one leaf whose index divides by the number of leaves below a node.
    heights = [h for h in range(MAX_LEVELS) if fanout ** h < 1 << MAX_LEVELS]
    counts = nodes.agg(*(F.count_if(F.col("index") % fanout ** h == 0) for h in heights)).first()
    counts = list(counts[:counts.index(counts[-1]) + 1])
    levels = []
    for _ in counts:
        levels.append(stored(_with_siblings(nodes, fanout), "merkle-level"))
        nodes = levels[-1].filter((F.col("index") % fanout == 0) & (F.col("size") > 1)).select(
            "group", F.expr(f"index div {fanout}").alias("index"), F.ceil(F.col("size") / fanout).alias("size"),
            F.sha2(F.concat("digest", "after"), 256).alias("digest"))
    return levels, counts


def _proven(levels: list[DataFrame], counts: list[int], roots: DataFrame, fanout: int) -> DataFrame:
    """(row, digest, above, steps) of every leaf; ``roots`` (group, above, steps) says what lies above each group."""
    seeds = roots.select("group", F.lit(-1).cast("long").alias("up"), "above", "steps")
    known, rows = seeds, counts[-1]
    for height in reversed(range(len(levels))):
        open_ = F.col("size") > 1
        parents = F.broadcast(known) if rows <= SMALL_LEVEL else known
        own = F.array(F.struct("before", "after"))
        children = (levels[height].withColumn("up", F.when(open_, F.expr(f"index div {fanout}")).otherwise(-1))
                    .join(parents, ["group", "up"])
                    .withColumn("steps", F.when(open_, F.concat(own, "steps")).otherwise(F.col("steps"))))
        if height == 0:
            return children.select("row", "digest", "above", "steps")
        known = children.select("group", F.col("index").alias("up"), "above", "steps").unionByName(seeds)
        rows = counts[height] + counts[-1]


def merkle_manifest(rows: DataFrame, leaf: Column, group_col: str, order_col: str, keep: list[str],
                    fanout: int = FANOUT) -> DataFrame:
    """The ``keep`` columns of every row with ``leaf``, ``subroot`` (its group's), ``root`` and the proof ``steps``.

    A group's leaves stand in the order of ``order_col``, nulls first, equal ones by digest.  While
    several nodes remain, each run of ``fanout`` consecutive ones, the last one maybe shorter,
    becomes the SHA-256 of their digests.  The groups' roots, by group in byte order with null
    first, give the root in the same way.  Each step of a proof holds the siblings' digests
    ``before`` and ``after`` the node; ``folded`` leads from a leaf to the root.

    Repeated rows are leaves of their own.  Null groups form one group.  Kept columns may have any
    name but those of the results.  No rows give no rows, and so no root.
    """
    group = F.coalesce(F.concat(F.lit("."), F.col(group_col).cast("string")), F.lit(""))
    leaves = rows.select(group.alias("group"), F.col(order_col).alias("key"), leaf.alias("digest"),
                         F.struct(*keep).alias("row"))
    levels, counts = _grown(leaves, fanout)
    tops = reduce(DataFrame.unionByName,
                  [level.filter("size = 1").select("group", "digest") for level in levels])
    upper, upper_counts = _grown(tops.select(F.lit("").alias("group"), F.col("group").alias("key"), "digest",
                                             F.struct("group").alias("row")), fanout)
    root = upper[-1].select("group", F.struct(F.col("digest").alias("root")).alias("above"),
                            F.array().cast("array<struct<before:string,after:string>>").alias("steps"))
    groups = _proven(upper, upper_counts, root, fanout).select(
        "row.group", F.struct(F.col("digest").alias("subroot"), "above.root").alias("above"), "steps")
    return (_proven(levels, counts, stored(groups, "group-proofs"), fanout)
            .select("row.*", F.col("digest").alias("leaf"), "above.subroot", "above.root", "steps"))
