"""Writers for exchange files and stage tables."""

import uuid

from pyspark.sql import DataFrame, SparkSession

from calltone.sources.landing import CSV_TIMESTAMP_FORMAT, read_csv_table


def write_parquet(df: DataFrame, path: str, mode: str = "overwrite", partition_by=None) -> None:
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def export_csv(df: DataFrame, path: str, order_by, single_file: bool = True) -> None:
    """Write ``df`` as CSV with one header line, rows in ``order_by`` order.

    The sort is distributed (range partitioning); with ``single_file`` the
    sorted partitions are then concatenated in order by one writer task, which
    is what a reporting tool that expects one file needs.  Fields holding
    commas, quotes or line breaks are quoted, so reading back gives the same
    rows.  An existing export at ``path`` is replaced.
    """
    ordered = df.orderBy(*order_by)
    if single_file:
        ordered = ordered.coalesce(1)
    (ordered.write.mode("overwrite")
     .option("header", True).option("escape", '"').option("quote", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("timestampNTZFormat", CSV_TIMESTAMP_FORMAT)
     .csv(path))


def read_csv_export(spark: SparkSession, path: str, schema) -> DataFrame:
    return read_csv_table(spark, path, schema)


def _move(fs, source, target) -> None:
    if not fs.rename(source, target):
        raise OSError(f"could not move {source} to {target}")


def publish_together(spark: SparkSession, exports: dict[str, str], folder: str) -> None:
    """Give the single data file of each export its name in ``folder``, all of them or none.

    ``exports`` maps file names to finished single-file exports on the same file system.  Earlier
    files of these names move to ``<folder>/_previous/<id>`` and stay there.  If any move fails,
    the moves before it are undone, so the earlier files are in place again.
    """
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs = path(folder).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    new = {}
    for name, export in exports.items():
        parts = [s.getPath() for s in fs.listStatus(path(export)) if s.getPath().getName().startswith("part-")]
        if len(parts) != 1:
            raise ValueError(f"{export} has {len(parts)} data files; a published export has one")
        new[name] = parts[0]
    previous = path(f"{folder}/_previous/{uuid.uuid4().hex[:12]}")
    fs.mkdirs(previous)
    moves = [(path(folder, name), path(previous, name)) for name in new if fs.exists(path(folder, name))]
    moves += [(part, path(folder, name)) for name, part in new.items()]
    done = []
    try:
        for source, target in moves:
            _move(fs, source, target)
            done.append((source, target))
    except Exception:
        for source, target in reversed(done):
            _move(fs, target, source)
        raise
