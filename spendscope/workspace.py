"""Session utilities for shared storage, configuration, and shipping data and code to executors.

Intermediate results must survive executor loss, so they are written to the shared folder that the
cluster configures in ``spark.checkpoint.dir``.
"""

import re
import sys
import tempfile
import threading
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from urllib.parse import urlparse

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
# Each open file buffers a few megabytes. Above this limit, a task sorts its remaining rows instead.
MAX_CONCURRENT_WRITERS = 32

_CONCURRENT_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"
_writers_lock = threading.RLock()


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    current = sc.getCheckpointDir()
    if configured:
        if urlparse(configured).path.rstrip("/") + "/" not in (current or ""):
            sc.setCheckpointDir(configured)
    elif current is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="spendscope-"))
    return sc.getCheckpointDir()


def new_workspace_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared folder, truncating its lineage."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def drop_plan_statistics(df: DataFrame) -> DataFrame:
    """Rebuild ``df`` from its RDD to discard its logical plan and size estimate.

    A checkpoint inherits the estimate, and a join's estimate is the product of its inputs'. In a
    loop that joins a table to its own aggregates, the number of digits would grow exponentially.
    """
    spark, jdf = df.sparkSession, df._jdf
    return DataFrame(
        spark._jsparkSession.createDataFrame(jdf.javaRDD(), jdf.schema()), spark
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_conf_bytes(spark: SparkSession, key: str) -> int:
    """Return a size config value, such as ``128MB``, in bytes."""
    value = spark.conf.get(key).strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", value).groups()
    return int(number) * 1024 ** ["", *"kmgtp"].index(unit)


@contextmanager
def parts_side_by_side(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes can skip the sort.

    A limit already set on the session is respected. Otherwise the config is set temporarily, and
    threads are serialized with a lock because it must not change during a write.
    """
    with _writers_lock:
        if spark.conf.get(_CONCURRENT_WRITERS_KEY, None) is None:
            spark.conf.set(_CONCURRENT_WRITERS_KEY, MAX_CONCURRENT_WRITERS)
            try:
                yield
            finally:
                spark.conf.unset(_CONCURRENT_WRITERS_KEY)
            return
    yield


def create_local_df(spark: SparkSession, schema: str, **columns: Sequence) -> DataFrame:
    """Create a DataFrame from driver-side values, using Arrow to avoid running Python tasks."""
    return spark.createDataFrame(pa.table(columns), schema)


def register_pickle_by_value(module_name: str) -> None:
    """Pickle a module's functions by value so that executors don't need the library installed."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])
