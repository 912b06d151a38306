"""Progress records of incremental jobs.

A job's progress record is a Structured Streaming checkpoint.  Each start
of a job uses ``<checkpoint_root>/attempt-<n>``: the latest attempt when
its output exists, a new one when the output is gone (the job starts over
and never deletes the old record), and it refuses to start when output
exists but no progress record does, since that run's progress is unknown.
"""

from pyspark.sql import SparkSession

from calltone.session import list_children

ATTEMPT = "attempt-"


class UnsafeRestartError(RuntimeError):
    """Output exists without a progress record; appending could double rows."""


def has_output(spark: SparkSession, output: str) -> bool:
    return any(not name.startswith(".") for name in list_children(spark, output))


def checkpoint_for(spark: SparkSession, checkpoint_root: str, output: str) -> str:
    attempts = sorted((int(name[len(ATTEMPT):]) for name in list_children(spark, checkpoint_root)
                       if name.startswith(ATTEMPT) and name[len(ATTEMPT):].isdigit()))
    output_exists = has_output(spark, output)
    if not attempts:
        if output_exists:
            raise UnsafeRestartError(
                f"{output} holds data but {checkpoint_root} has no progress record; refusing to append")
        return f"{checkpoint_root}/{ATTEMPT}0"
    latest = attempts[-1]
    if not output_exists:
        return f"{checkpoint_root}/{ATTEMPT}{latest + 1}"
    return f"{checkpoint_root}/{ATTEMPT}{latest}"
