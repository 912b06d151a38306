"""Block and allow rules for URLs, applied by a sort-merge range join.

A host is keyed by its labels in reverse order, so ``m.example.net`` becomes ``net.example.m.``
and the rule host ``example.net`` covers exactly the keys that start with ``net.example.``: an
interval of the sorted keys.  URLs and rules are dealt into the same key ranges and sorted; one
sweep per range keeps a stack of the rule hosts that enclose the current key.
"""

import bisect
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from calltone.functions.shipping import ship_by_value
from calltone.llm.storage import read_table

ship_by_value(__name__)

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ROWS_PER_RANGE = 200_000
SPLIT_SAMPLE = 20_000  # host keys fetched to choose the ranges; it only affects their balance

#: verdict, host and path of each rule; a path is compared from its first slash
CRAWL_RULES = [
    ("block", "net", "/"),
    ("allow", "example.net", "/en/"),
    ("block", "example.com", "/de/"),
    ("allow", "org", "/fr/"),
]


class _Level(NamedTuple):
    key: str
    paths: dict[str, tuple[str, str]]  # path -> (rule, verdict)


def host_of(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z in lower case."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """After the host up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _host_key(host: Column) -> Column:
    return F.concat(F.array_join(F.reverse(F.split(host, r"\.")), "."), F.lit("."))


def _split_points(keys: DataFrame, ranges: int) -> list[str]:
    """Keys at which the ranges begin, from a bounded sample; a common key may span several."""
    if ranges < 2:
        return []
    fraction = min(1.0, SPLIT_SAMPLE / max(1, keys.count()))
    sample = sorted(r[0] for r in keys.sample(fraction, seed=7).limit(2 * SPLIT_SAMPLE).collect())
    return [sample[i * len(sample) // ranges] for i in range(1, ranges)] if sample else []


def judge_urls(urls: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow",
               rows_per_range: int = ROWS_PER_RANGE) -> DataFrame:
    """Adds ``host``, ``path``, ``rule`` and ``verdict`` to ``urls``.

    rules: ``verdict``, ``host``, ``path``.  A rule fits its host and all subdomains where the
    URL's path starts with the rule's.  The longest fitting rule wins, then the longer host; of
    rules with the same host and path, the first verdict in alphabetical order.  URLs without a
    fitting rule get a null ``rule`` and the ``default`` verdict.  A null URL or one without
    ``://`` has an empty host and path, which no rule fits.  Input columns of the added names are
    replaced.
    """
    payload = [c for c in urls.columns if c not in ("host", "path", "rule", "verdict")]
    keyed = (urls.select(F.struct(*payload).alias("row"), host_of(F.col(url_col)).alias("host"),
                         path_of(F.col(url_col)).alias("path"))
             .withColumn("key", _host_key(F.col("host"))))
    least = int(urls.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = max(least, -(-urls.count() // rows_per_range))
    splits = _split_points(keyed.select("key"), ranges)

    # A common key can begin several ranges; its URLs are spread over them by the path's hash.
    @F.pandas_udf("int")
    def range_of(keys: pd.Series, spread: pd.Series) -> pd.Series:
        return pd.Series([(low := bisect.bisect_left(splits, k)) + s % (bisect.bisect_right(splits, k) - low + 1)
                          for k, s in zip(keys, spread)], dtype="int32")

    @F.pandas_udf("array<int>")
    def ranges_of(keys: pd.Series) -> pd.Series:
        return pd.Series([np.arange(bisect.bisect_left(splits, k), bisect.bisect_left(splits, k + "\U0010ffff") + 1,
                                    dtype=np.int32) for k in keys])

    empty_row = F.lit(None).cast(keyed.schema["row"].dataType)
    spread = F.pmod(F.xxhash64("path", "row"), F.lit(1 << 20)).cast("int")
    events = keyed.select("key", "host", "path", F.lit(None).cast("string").alias("verdict"), "row",
                          range_of("key", spread).alias("range"))
    rule_key = _host_key(F.translate("host", UPPER, LOWER))
    starts = (rules.filter(F.col("host").isNotNull() & F.col("path").isNotNull() & F.col("verdict").isNotNull())
              .groupBy(F.translate("host", UPPER, LOWER).alias("host"), "path").agg(F.min("verdict").alias("verdict"))
              .withColumn("key", rule_key)
              .select("key", "host", "path", "verdict", empty_row.alias("row"),
                      F.explode(ranges_of("key")).alias("range")))

    def sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        stack: list[_Level] = []
        at = None
        for batch in batches:
            found = []
            columns = (batch.column(name).to_pylist() for name in ("key", "host", "path", "verdict", "range"))
            for key, host, path, verdict, range_no in zip(*columns):
                if range_no != at:
                    stack, at = [], range_no
                while stack and not key.startswith(stack[-1].key):
                    stack.pop()
                if verdict is not None:
                    if not stack or stack[-1].key != key:
                        stack.append(_Level(key, {}))
                    stack[-1].paths[path] = (host + path, verdict)
                    continue
                best = None
                for level in stack:  # outer hosts first, so that at equal length the inner one wins
                    for end in sorted({len(p) for p in level.paths}, reverse=True):
                        hit = level.paths.get(path[:end]) if end <= len(path) else None
                        if hit and (best is None or len(hit[0]) >= len(best[0])):
                            best = hit
                            break
                found.append(best or (None, default))
            kept = batch.filter(batch.column("verdict").is_null())
            yield pa.RecordBatch.from_arrays(
                [*(kept.column(name) for name in ("row", "host", "path")),
                 *(pa.array(values, pa.string()) for values in ([r for r, _ in found], [v for _, v in found]))],
                names=["row", "host", "path", "rule", "verdict"])

    schema = f"row {keyed.schema['row'].dataType.simpleString()}, host string, path string, rule string, verdict string"
    return (events.unionByName(starts).repartition(ranges, "range")
            .sortWithinPartitions("range", "key", F.col("verdict").isNull())
            .mapInArrow(sweep, schema)
            .select("row.*", "host", "path", "rule", "verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """The crawl rules' verdict on the URL of every page."""
    rules = spark.createDataFrame(CRAWL_RULES, "verdict string, host string, path string")
    return judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).drop("url")


PAGE_VERDICTS_SQL = r"""
WITH parts AS (
    SELECT page_id,
           translate(coalesce(regexp_extract(url, '^.*?://([^/?#]*)', 1, 's'), ''),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           coalesce(regexp_extract(url, '^.*?://[^/?#]*([^?#]*)', 1, 's'), '') AS path
    FROM pages),
rules(verdict, rule_host, rule_path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')),
hits AS (
    SELECT page_id, arg_max(rule_host || rule_path, length(rule_host || rule_path)) AS rule,
           arg_max(verdict, length(rule_host || rule_path)) AS verdict
    FROM parts JOIN rules ON (host = rule_host OR ends_with(host, '.' || rule_host))
                         AND starts_with(path, rule_path)
    GROUP BY page_id)
SELECT page_id, host, path, rule, coalesce(verdict, 'allow') AS verdict
FROM parts LEFT JOIN hits USING (page_id)
"""
