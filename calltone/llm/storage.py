"""Reading input tables and keeping intermediate ones where every executor sees them."""

from pyspark.sql import DataFrame, SparkSession

from calltone.session import new_run_folder


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once below ``spark.checkpoint.dir`` and read back.

    The written table cuts the lineage, so a lost executor costs the tasks that read it and
    not the steps before them.
    """
    path = new_run_folder(df.sparkSession, job)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
