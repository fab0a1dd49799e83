"""Parquet tables bucketed and sorted by a key, so that joins on that key avoid a shuffle.

Spark only reads bucketing information from its catalog. A sidecar metadata file stores the bucket
spec, so that any session can register the table in its catalog, with or without a metastore.
"""

import json
import uuid

from pyspark.sql import DataFrame, SparkSession

from spendscope.sources.files import HadoopFolder
from spendscope.sources.tables import read_parquet
from spendscope.workspace import get_shuffle_partitions

_BUCKET_METADATA_FILE = "_buckets.json"


def write_bucketed(table: DataFrame, path: str, key: str, n_buckets: int) -> None:
    """Write ``table`` to a new directory, bucketed by ``key`` with one sorted file per bucket."""
    folder = HadoopFolder(table.sparkSession, path)
    table_name = f"bucketed_{uuid.uuid4().hex}"
    if folder.exists(""):
        raise FileExistsError(f"{path} exists already")
    writer = (
        table.repartition(n_buckets, key).write.bucketBy(n_buckets, key).sortBy(key)
    )
    writer.saveAsTable(table_name, format="parquet", path=folder.uri)
    metadata_json = json.dumps({"name": table_name, "key": key, "n_buckets": n_buckets})
    folder.create_text(_BUCKET_METADATA_FILE, metadata_json, draft=f"_{table_name}")


def read_bucketed(spark: SparkSession, path: str, key: str) -> DataFrame:
    """Read a Parquet table containing ``key``, as bucketed if `write_bucketed` used that key."""
    folder = HadoopFolder(spark, path)
    unbucketed_df = read_parquet(spark, path, [key])
    metadata = (
        json.loads(folder.read_text(_BUCKET_METADATA_FILE))
        if folder.exists(_BUCKET_METADATA_FILE)
        else {}
    )
    if metadata.get("key") != key:
        return unbucketed_df
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS IDENTIFIER(:name) ({unbucketed_df.schema.toDDL()}) USING parquet
        CLUSTERED BY (`{key}`) SORTED BY (`{key}`) INTO {int(metadata["n_buckets"])} BUCKETS
        LOCATION {json.dumps(folder.uri)}""",
        args={"name": metadata["name"]},
    )
    return spark.table(metadata["name"])


def write_column_tables(
    table: DataFrame, path: str, key: str, n_buckets: int | None = None
) -> list[str]:
    """Write each column with the unique ``key`` as its own bucketed table and return the paths.

    A column can then be replaced or added without rewriting the others. ``n_buckets`` defaults to
    the number of shuffle partitions.
    """
    n_buckets = n_buckets or get_shuffle_partitions(table.sparkSession)
    paths = {name: f"{path}/{name}" for name in table.columns if name != key}
    for name, column_path in paths.items():
        write_bucketed(table.select(key, name), column_path, key, n_buckets)
    return list(paths.values())
