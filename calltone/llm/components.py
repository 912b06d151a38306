"""Connected components of an edge table, by alternating star contractions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltone.llm.storage import stored


def _stars(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Joins the neighbours of each node to the smallest node among them and itself.

    ``larger_only``: only neighbours above the node move, else only those up to it do.
    """
    around = (edges.select(F.col("a").alias("node"), F.col("b").alias("near"))
              .unionByName(edges.select(F.col("b").alias("node"), F.col("a").alias("near"))))
    if not larger_only:
        around = around.filter("near < node")
    least = (around.groupBy("node").agg(F.min("near").alias("least"), F.max("near").alias("most"))
             .select("node", F.least("node", "least").alias("least")))
    # written, so that each side of the join gets an exchange that can be split
    moved = around.join(stored(least, "component-stars"), "node")
    if larger_only:
        moved = moved.filter("near > node").select(F.col("near").alias("b"), F.col("least").alias("a"))
    else:
        moved = (moved.select(F.col("near").alias("b"), F.col("least").alias("a"))
                 .unionByName(moved.select(F.col("node").alias("b"), F.col("least").alias("a"))))
    return moved.filter("a <> b").select("a", "b").distinct()


def component_labels(edges: DataFrame) -> DataFrame:
    """(id, label) for every node of ``edges`` (a, b): the smallest id of its component.

    The number of passes grows with the logarithm of the longest path; each is written to the
    shared folder.  An edge from a node to itself is ignored.
    """
    edges = stored(edges.filter("a <> b").select(F.least("a", "b").alias("a"),
                                                 F.greatest("a", "b").alias("b")).distinct(),
                   "component-edges")
    seen = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
        edges = stored(_stars(stored(_stars(edges, True), "component-large"), False), "component-edges")
    roots = edges.select(F.col("a").alias("id"), F.col("a").alias("label")).distinct()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("label")).unionByName(roots)
