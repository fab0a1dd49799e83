"""File stream sources and exactly-once publishing of micro-batches.

The streaming functions return a `StreamJob`. Start its writer with a trigger to run it
continuously, or call `StreamJob.catch_up` from a scheduler. No job uses a watermark, because
transactions are reported months late and no row may be dropped.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from spendscope.sources.store import Release, TableStore
from spendscope.sources.tables import cast_signing_date

# The whole backlog is processed, but in batches of this many files, so a failure loses little work.
FILES_PER_BATCH = 256


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream existing and new Parquet files from ``path``, a folder or a single file.

    Signing dates may be strings or timestamps if that type can be inferred from existing files.
    """
    if spark.read.schema(schema).parquet(path).inputFiles():
        date_field = spark.read.parquet(path).schema["date_signed"]
        schema = StructType(
            [date_field if f.name == date_field.name else f for f in schema]
        )
    reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", files_per_batch
    )
    # The file source accepts only folders and globs, so express the last path segment as a glob.
    parent, sep, name = str(path).rstrip("/").rpartition("/")
    return cast_signing_date(reader.parquet(f"{parent}{sep}{{{name}}}"))


@dataclass(frozen=True)
class StreamJob:
    """A job that calls ``apply`` to write each micro-batch's new or updated rows to a new release.

    Each release records its batch ID, which makes writes idempotent. If Spark replays a batch after
    a restart, the batch is executed to update the streaming state but is not applied again.
    """

    stream: DataFrame
    store: TableStore
    apply: Callable[[Release, DataFrame], None]

    def writer(self) -> DataStreamWriter:
        """Return a configured stream writer. The caller sets the trigger and starts it."""
        return (
            self.stream.writeStream.outputMode("update")
            .option("checkpointLocation", self.store.folder.path("checkpoint"))
            .foreachBatch(self._publish)
        )

    def catch_up(self) -> Release:
        """Process all data that has arrived since the last run, and return the latest release.

        If no data has ever arrived, apply an empty batch to initialize the tables.
        """
        self.writer().trigger(availableNow=True).start().awaitTermination()
        if "batch_id" not in self.store.latest().notes:
            empty_table = to_arrow_schema(self.stream.schema).empty_table()
            self._apply(self.store.spark.createDataFrame(empty_table), batch_id=-1)
        return self.store.latest()

    def _publish(self, batch_df: DataFrame, batch_id: int) -> None:
        if batch_id > self.store.latest().notes.get("batch_id", -1):
            self._apply(batch_df, batch_id)
        else:
            batch_df.write.format("noop").mode("append").save()

    def _apply(self, batch_df: DataFrame, batch_id: int) -> None:
        with self.store.publish() as release:
            self.apply(release, batch_df)
            release.notes["batch_id"] = batch_id
