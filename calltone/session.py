"""Where jobs keep the tables and progress records they write.

On a cluster the shared folder named by ``spark.checkpoint.dir`` is used.  A
local session without that setting gets a fresh temporary folder, which is
then also registered as the checkpoint folder.
"""

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    configured = spark.conf.get("spark.checkpoint.dir", None)
    current = spark.sparkContext.getCheckpointDir()
    if configured:
        if not current:
            spark.sparkContext.setCheckpointDir(configured)
        return configured
    if current:
        return current
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder shared by all executors"
        )
    folder = tempfile.mkdtemp(prefix="calltone-")
    spark.sparkContext.setCheckpointDir(folder)
    return spark.sparkContext.getCheckpointDir() or folder


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A folder no earlier run has used, under the shared checkpoint root."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/calltone/{job}-{uuid.uuid4().hex[:12]}"


def list_children(spark: SparkSession, path: str) -> list:
    """Names of the entries directly under ``path`` (empty when it is missing), on the file system
    that Spark would use for it."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(hpath):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hpath))
