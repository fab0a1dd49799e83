"""Reader for the CSV file in which analysts manually add signatures to contracts."""

from pyspark.sql import DataFrame, SparkSession

from spendscope.functions.signatures import SIGNATURE_COLUMNS
from spendscope.schemas import require_columns


def read_injections(spark: SparkSession, path: str) -> DataFrame:
    """Read matrix rows from a CSV file with a header, or a directory of files with the same header.

    Columns are matched by name and ``addkey`` is optional. Values are read verbatim as strings: an
    unquoted empty field is null, and a quoted empty field is an empty string.
    """
    injections_df = spark.read.csv(
        path,
        header=True,
        enforceSchema=False,
        multiLine=True,
        escape='"',
        # Override the default null marker (the empty string) to distinguish "" from null.
        nullValue="\0",
    )
    require_columns(injections_df.columns, ["contract_name", *SIGNATURE_COLUMNS], path)
    return injections_df
