"""Links similar items through buckets without comparing all pairs of a bucket.

In each bucket every member is compared with one leader, so a bucket costs as many comparisons
as it has members.  Then more leaders are drawn for members that are still in different classes.
That joins the bulk of each class.  What a bucket still holds apart is compared pair by pair, so
similar items that share a bucket always end in one class.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from calltone.llm.components import component_labels
from calltone.llm.pairwise import links_between_labels
from calltone.llm.storage import stored

LATER_LEADERS = 8


def _shared_buckets(banded: DataFrame) -> DataFrame:
    """The rows of buckets that hold at least two items."""
    # The second join column gives each side an exchange of its own, which adaptive execution
    # can split where one bucket holds a large share of all rows.
    held = (banded.groupBy("bucket").agg(F.count("*").alias("n"), F.min("band").alias("band"))
            .filter("n > 1").drop("n"))
    return banded.join(held, ["bucket", "band"])


def _candidates(buckets: DataFrame, labels: DataFrame, draws: range, threshold: float) -> DataFrame:
    """Distinct pairs (a, b) of a bucket's members with its leader of each draw, where they are
    not yet known to belong together and their sizes allow the threshold.

    Members of the class that most leaders of a bucket belong to are not compared with outsiders;
    the outsiders are compared with them, so the pairs grow with the outsiders alone.
    """
    members = (buckets.join(labels, "id", "left")
               .select("bucket", "band", "id", "size", F.coalesce("label", "id").alias("label")))
    who = F.struct("id", "size", "label")
    leaders = (members.groupBy("bucket")
               .agg(F.min("band").alias("band"), F.min("label").alias("low"), F.max("label").alias("high"),
                    F.array(*(F.min_by(who, F.xxhash64("id", "bucket", F.lit(d))) for d in draws)).alias("leaders"))
               .filter("low < high").select("bucket", "band", F.array_distinct("leaders").alias("leaders")))
    votes = F.transform("leaders", lambda one: F.struct(
        F.size(F.filter("leaders", lambda other: other["label"] == one["label"])), one["label"].alias("label")))
    leaders = leaders.withColumn("main", F.array_max(votes)["label"])
    return (members.join(leaders, ["bucket", "band"]).filter("label <> main")
            .withColumn("leader", F.explode("leaders"))
            .filter("label <> leader.label")
            .filter(F.least("size", "leader.size") >= threshold * F.greatest("size", "leader.size"))
            .select(F.least("id", "leader.id").alias("a"), F.greatest("id", "leader.id").alias("b"))
            .distinct())


def _still_apart(buckets: DataFrame, labels: DataFrame) -> DataFrame:
    """Members of the buckets that hold several classes, as groups to compare.

    The members of a bucket of two have met as leader and member.  Of buckets with the same
    members one is enough.
    """
    members = buckets.join(labels, "id", "left").withColumn("label", F.coalesce("label", "id"))
    mixed = (members.groupBy("bucket")
             .agg(F.min("band").alias("band"), F.min("label").alias("low"), F.max("label").alias("high"),
                  F.count("*").alias("n"), *(F.sum(F.xxhash64("id", F.lit(seed)).cast("decimal(38,0)")).alias(f"sum_{seed}")
                                             for seed in (1, 2)))
             .filter("low < high and n > 2")
             .groupBy("n", "sum_1", "sum_2").agg(F.min(F.struct("bucket", "band")).alias("one")).select("one.*"))
    return members.join(mixed, ["bucket", "band"]).select(F.col("bucket").alias("group"), "id", "label", "size")


def link_through_buckets(banded: DataFrame, verified: Callable[[DataFrame], DataFrame],
                         sets: Callable[[DataFrame], DataFrame],
                         threshold: float) -> tuple[DataFrame, DataFrame]:
    """(verified links, class labels of the linked ids).

    banded: ``bucket``, ``band``, ``id`` and the ``size`` of the id's set; a bucket belongs to one
    band.  ``verified`` takes pairs (a, b) and returns the similar ones; ``sets`` takes rows with
    an ``id`` and returns the sets of these ids as ``id``, ``items``.  The links connect each
    class; they are not all similar pairs within it.
    """
    buckets = stored(_shared_buckets(banded), "link-buckets")
    labels = banded.select("id", F.col("id").alias("label")).limit(0)
    links = tried = None
    for draws in (range(1), range(1, 1 + LATER_LEADERS)):
        pairs = _candidates(buckets, labels, draws, threshold)
        if tried is not None:
            pairs = pairs.join(tried, ["a", "b"], "left_anti")
        tried = stored(pairs, "link-candidates")
        found = stored(verified(tried), "links")
        links = found if links is None else links.unionByName(found)
        labels = component_labels(links.select("a", "b"))
    apart = stored(_still_apart(buckets, labels), "link-apart")
    rest = stored(links_between_labels(apart, sets(apart), threshold), "link-rest")
    if not rest.isEmpty():
        links = links.unionByName(stored(verified(rest), "links"))
        labels = component_labels(links.select("a", "b"))
    return links, labels
