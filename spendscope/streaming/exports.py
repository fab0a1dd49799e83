"""Streaming ingestion of export files.

Spark's Parquet sink commits each batch atomically, so a restart neither loses nor duplicates rows.
The output is a single table partitioned by ``status``, separating accepted and rejected lines.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if
from pyspark.sql.streaming import DataStreamWriter

from spendscope.jobs.ingest import CLEANED_COLUMNS
from spendscope.operators.prepare import clean
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.sources.delimited import (
    ACCEPTED,
    EXPORT_FORMAT,
    REJECT_COLUMNS,
    REJECTED,
    FileNameExtractor,
    parse_lines,
    read_lines,
)
from spendscope.sources.files import base_name
from spendscope.streaming.batches import FILES_PER_BATCH
from spendscope.workspace import create_local_df


class ExportTable:
    """A table of the lines from all export files ingested into ``folder``."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    def ingest(
        self,
        input_dir: str,
        extract_name: FileNameExtractor = base_name,
        files_per_batch: int = FILES_PER_BATCH,
    ) -> DataStreamWriter:
        """Return a writer that appends the cleaned, keyed lines of each file in ``input_dir``."""
        reader = self._spark.readStream.option("maxFilesPerTrigger", files_per_batch)
        lines = clean(read_lines(reader, input_dir, EXPORT_FORMAT, extract_name))
        return (
            lines.writeStream.format("parquet")
            .partitionBy("status")
            .option("path", f"{self._folder}/lines")
            .option("checkpointLocation", f"{self._folder}/checkpoint")
        )

    def transactions(self) -> DataFrame:
        """Return the accepted lines."""
        return self._lines().filter(col("status") == ACCEPTED).select(*CLEANED_COLUMNS)

    def rejected(self) -> DataFrame:
        """Return the malformed lines with their source file names."""
        return self._lines().filter(col("status") == REJECTED).select(*REJECT_COLUMNS)

    def file_accounts(
        self, training: Period = TRAINING_PERIOD, test: Period = TEST_PERIOD
    ) -> DataFrame:
        """Count accepted and rejected lines per file, breaking accepted lines down by period."""
        is_accepted = col("status") == ACCEPTED
        return (
            self._lines()
            .groupBy("file_name")
            .agg(
                count_if(is_accepted).alias("accepted_lines"),
                count_if(col("status") == REJECTED).alias("rejected_lines"),
                count_if(is_accepted & training.contains()).alias("training_lines"),
                count_if(is_accepted & test.contains()).alias("test_lines"),
                count_if(is_accepted & col("date_signed").isNull()).alias(
                    "undated_lines"
                ),
            )
        )

    def _lines(self) -> DataFrame:
        empty_df = create_local_df(
            self._spark, "value string, file_name string", value=[], file_name=[]
        )
        schema = clean(parse_lines(empty_df, EXPORT_FORMAT)).schema
        return self._spark.read.schema(schema).parquet(f"{self._folder}/lines")
