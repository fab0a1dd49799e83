"""Reader for delimited text files with one record per line.

Files are read as plain text, so Spark can split a large file across tasks. Each line is parsed
independently, so a malformed line cannot corrupt the next. Schemas are explicit, never inferred.
"""

from collections.abc import Callable, Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, DataFrameReader
from pyspark.sql.functions import (
    col,
    from_csv,
    get,
    left,
    length,
    lit,
    nullif,
    size,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DateType, LongType, StructType

from spendscope.functions.dates import parse_day
from spendscope.functions.numbers import parse_amount, parse_integer
from spendscope.schemas import AMOUNT_TYPE, LEGACY_SCHEMA, TRANSACTION_SCHEMA
from spendscope.sources.files import base_name

ACCEPTED = "accepted"
REJECTED = "rejected"
SKIPPED = "skipped"
REJECT_COLUMNS = ("file_name", "rejected_text")

FileNameExtractor = Callable[[Column], Column]


@dataclass(frozen=True)
class DelimitedFormat:
    """Schema, delimiter and quoting mode of a delimited file.

    If ``quoted``, fields may be enclosed in double quotes, with embedded quotes escaped by a
    backslash. Otherwise quotes are always literal. A line is treated as a header if its first
    field equals the first column name.
    """

    schema: StructType
    separator: str
    quoted: bool


EXPORT_FORMAT = DelimitedFormat(TRANSACTION_SCHEMA, "\t", quoted=True)
LEGACY_CSV_FORMAT = DelimitedFormat(LEGACY_SCHEMA, ",", quoted=True)
LEGACY_TSV_FORMAT = DelimitedFormat(LEGACY_SCHEMA, "\t", quoted=False)


def read_lines(
    reader: DataFrameReader | DataStreamReader,
    path: str,
    layout: DelimitedFormat,
    extract_file_name: FileNameExtractor = base_name,
) -> DataFrame:
    """Read all lines of the files under ``path`` and parse them with `parse_lines`.

    ``reader`` is ``spark.read`` or ``spark.readStream``, and ``extract_file_name`` maps a file URI
    to the reported file name. Both LF and CRLF line endings are supported.
    """
    line = col("value")
    stripped_line = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(
        line
    )
    lines_df = reader.text(path, lineSep="\n", recursiveFileLookup=True).select(
        stripped_line.alias("value"),
        extract_file_name(col("_metadata.file_path")).alias("file_name"),
    )
    return parse_lines(lines_df, layout)


def parse_lines(lines_df: DataFrame, layout: DelimitedFormat) -> DataFrame:
    """Parse each line's ``value`` into a ``status`` and typed columns, keeping ``file_name``.

    Headers and empty lines are `SKIPPED`. Lines with the wrong number of fields are `REJECTED`,
    with the raw line in ``rejected_text``. The rest are `ACCEPTED`; their empty and unparseable
    fields become null, and whitespace is not trimmed.
    """
    text = col("value")
    split_fn = _split_quoted if layout.quoted else _split_unquoted
    parsed, fields, is_malformed = split_fn(text, layout)

    first_column = layout.schema.names[0]
    status = (
        when((text == "") | (fields[first_column] == first_column), SKIPPED)
        .when(is_malformed, REJECTED)
        .otherwise(ACCEPTED)
    )
    return (
        lines_df.select(text, "file_name", parsed)
        .withColumn("status", status)
        .select(
            "file_name",
            "status",
            rejected_text(text),
            *cast_fields(fields, layout.schema),
        )
    )


def rejected_text(text: Column) -> Column:
    """Return ``text`` for rejected records and null for any other ``status``."""
    return when(col("status") == REJECTED, text).alias("rejected_text")


def cast_fields(
    fields: Mapping[str, Column], schema: StructType, allow_exponent: bool = False
) -> list[Column]:
    """Cast string fields to the types in ``schema``; unparseable values become null."""
    parsers = {
        LongType(): parse_integer,
        DateType(): parse_day,
        AMOUNT_TYPE: lambda text: parse_amount(text, allow_exponent),
    }
    columns = []
    for field in schema:
        text, parser = fields[field.name], parsers.get(field.dataType)
        value = parser(text) if parser else text.try_cast(field.dataType)
        columns.append(value.alias(field.name))
    return columns


def _split_quoted(
    line: Column, layout: DelimitedFormat
) -> tuple[Column, dict[str, Column], Column]:
    names = layout.schema.names
    options = {
        "sep": layout.separator,
        "columnNameOfCorruptRecord": "_damaged",
        # By default two backslashes collapse to one, but this format only escapes quotes.
        # The option cannot be disabled, so set it to the one character no line can contain.
        "charToEscapeQuoteEscaping": "\n",
    }
    schema_ddl = ", ".join(f"`{name}` string" for name in [*names, "_damaged"])
    parsed = col("parsed")
    fields = {name: parsed[name] for name in names}
    is_malformed = parsed["_damaged"].isNotNull()
    return from_csv(line, schema_ddl, options).alias("parsed"), fields, is_malformed


def _split_unquoted(
    line: Column, layout: DelimitedFormat
) -> tuple[Column, dict[str, Column], Column]:
    names = layout.schema.names
    parsed = col("parsed")
    fields = {
        name: nullif(get(parsed, index), lit("")) for index, name in enumerate(names)
    }
    is_malformed = size(parsed) != len(names)
    return split(line, rf"\Q{layout.separator}\E").alias("parsed"), fields, is_malformed
