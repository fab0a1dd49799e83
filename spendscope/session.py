"""Spark session factory for the CLI. Library functions accept any session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

DEFAULT_SPARK_CONF = {
    "spark.ui.enabled": "false",
    # Let Spark clean up this application's checkpoints once they are no longer referenced.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Tables have few partitions, so a task can write them concurrently instead of sorting its rows.
    "spark.sql.maxConcurrentOutputFileWriters": "12",
    # Capturing the Python call site of every expression doubles the calls needed to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def create_spark_session(
    master: str | None = None, conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session on ``master``, which defaults to the one set by ``spark-submit``.

    ``conf`` extends and overrides `DEFAULT_SPARK_CONF`. Use the session as a context manager, or
    call ``stop``, to disconnect.
    """
    builder = SparkSession.builder.appName("spendscope")
    if master:
        builder = builder.master(master)
    return builder.config(map={**DEFAULT_SPARK_CONF, **(conf or {})}).getOrCreate()
