"""Parallel reader for CSV files with multiline quoted fields and quotes escaped by doubling.

Spark would read such a file in a single task. This module instead reads each file as plain lines,
split into blocks, using only built-in functions. A quote opens a field only at the start of that
field, and the next unescaped quote closes it.

A closing quote must be followed by a comma or a line ending. A line whose first unescaped quote is
followed by anything else therefore cannot continue an open field and is a *restart*: it begins a
new record regardless of the preceding lines. Most lines are restarts that close all their fields,
and these are parsed without a shuffle. For the rest, a prefix scan within each block and then
across blocks determines which lines end inside a quoted field.
"""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    desc,
    from_csv,
    lag,
    last,
    lit,
    max_by,
    monotonically_increasing_id,
    sort_array,
    struct,
    when,
)

from spendscope.workspace import materialize

_CSV_OPTIONS = {"escape": '"', "columnNameOfCorruptRecord": "damaged"}
_QUOTED_CONTENT_PATTERN = r'(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:"{_QUOTED_CONTENT_PATTERN}"|(?!"))[^,]*+,)*+"{_QUOTED_CONTENT_PATTERN}\z'
)
_RECORD_RESTART_PATTERN = rf'^{_QUOTED_CONTENT_PATTERN}"(?!,|\r?\z)'


def read_records(
    spark: SparkSession, path: str, n_fields: int, line_end: str
) -> DataFrame:
    """Read the ``file``, position (``place``) and ``fields`` of each non-empty record.

    Empty fields are null, and record length is unlimited. ``damaged`` holds the raw text of any
    record that does not have ``n_fields`` fields. After an unterminated quote, each line up to the
    next restart is reported as a separate malformed record.
    """
    text = col("text")
    lines_df = read_plain_lines(spark, path, line_end).select(
        "file", "block", monotonically_increasing_id().alias("number"), text
    )
    is_complete = text.rlike(_RECORD_RESTART_PATTERN) & ~text.rlike(
        _ENDS_IN_QUOTES_PATTERN
    )
    complete_df = lines_df.filter(is_complete).select(
        "file", _line_position(), text, lit(False).alias("is_cut")
    )
    merged_df = _merge_lines_into_records(
        _with_quote_state(materialize(lines_df.filter(~is_complete))), line_end
    )
    return _split_fields(
        complete_df.unionByName(merged_df), [f"field_{i}" for i in range(n_fields)]
    )


def read_plain_lines(spark: SparkSession, path: str, line_end: str) -> DataFrame:
    """Read each line's ``text`` with its ``file`` path and ``block`` start offset."""
    return spark.read.text(path, lineSep=line_end, recursiveFileLookup=True).selectExpr(
        "value AS text",
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
    )


def _line_position() -> Column:
    return struct("block", "number").alias("place")


def _with_quote_state(lines_df: DataFrame) -> DataFrame:
    """Add the ``ends_inside`` and ``next_exit`` columns.

    ``ends_inside`` is true if the line ends inside a quoted field. ``next_exit`` identifies the
    next line that would close that field or restart the record.
    """
    text = col("text")
    opens_quote = col("opens")
    restarts = col("restarts")
    stays_in_quotes = col("stays")
    line_flags = {
        "opens": text.rlike(_ENDS_IN_QUOTES_PATTERN),
        "restarts": text.rlike(_RECORD_RESTART_PATTERN),
    }
    state_if_in_quotes = when(restarts, opens_quote).otherwise(
        concat(lit('"'), text).rlike(_ENDS_IN_QUOTES_PATTERN)
    )
    flagged_df = lines_df.withColumns(line_flags).withColumn(
        "stays", state_if_in_quotes
    )
    transitions_df = flagged_df.withColumns(
        {
            "fixed": when(opens_quote == stays_in_quotes, opens_quote),
            "flips": opens_quote & ~stays_in_quotes,
            "exit": when(
                restarts | ~stays_in_quotes, struct(_line_position(), restarts)
            ),
        }
    )
    block_window = Window.partitionBy("file", "block")
    file_window = Window.partitionBy("file")
    scanned_df = _accumulate_state_transitions(
        transitions_df, block_window.orderBy("number")
    )
    blocks_df = scanned_df.groupBy("file", "block").agg(
        *(max_by(name, "number").alias(name) for name in ("fixed", "flips")),
        F.min("exit").alias("exit"),
    )
    ends_in_quotes = coalesce("fixed", "flips")
    ordered_file_window = file_window.orderBy("block")
    block_context_df = _accumulate_state_transitions(
        blocks_df, ordered_file_window
    ).select(
        "file",
        "block",
        lag(ends_in_quotes, default=False)
        .over(ordered_file_window)
        .alias("starts_inside"),
        _next_quote_exit(file_window, "block").alias("later_exit"),
    )
    return scanned_df.join(block_context_df, ["file", "block"]).withColumns(
        {
            "ends_inside": coalesce("fixed", col("flips") != col("starts_inside")),
            "next_exit": coalesce(
                _next_quote_exit(block_window, "number"), "later_exit"
            ),
        }
    )


def _accumulate_state_transitions(
    transitions_df: DataFrame, window: WindowSpec
) -> DataFrame:
    """Compose each state transition with all preceding ones in ``window`` (a prefix scan).

    A transition sets the state to ``fixed`` if that is not null. Otherwise it toggles the state if
    ``flips`` is true and leaves it unchanged if not.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    fixed, flips = col("fixed"), col("flips")
    parity_df = transitions_df.withColumn(
        "flips", count_if(flips).over(cumulative_window) % 2 == 1
    )
    return parity_df.withColumn(
        "fixed", last(fixed != flips, True).over(cumulative_window) != flips
    )


def _next_quote_exit(window: WindowSpec, order_column: str) -> Column:
    lookahead_window = window.orderBy(desc(order_column)).rowsBetween(
        Window.unboundedPreceding, -1
    )
    return F.min("exit").over(lookahead_window)


def _merge_lines_into_records(lines_df: DataFrame, line_end: str) -> DataFrame:
    """Merge lines into records by closing line; flag unterminated lines with ``is_cut``."""
    ends_in_quotes = col("ends_inside")
    is_closed = col("next_exit.restarts").eqNullSafe(False)
    end_position = when(ends_in_quotes & is_closed, col("next_exit.place")).otherwise(
        _line_position()
    )
    sorted_lines = sort_array(collect_list(struct(_line_position(), "text")))
    return (
        lines_df.groupBy(
            "file",
            end_position.alias("last"),
            (ends_in_quotes & ~is_closed).alias("is_cut"),
        )
        .agg(sorted_lines.alias("lines"))
        .select(
            "file",
            col("lines.place")[0].alias("place"),
            array_join("lines.text", line_end).alias("text"),
            "is_cut",
        )
    )


def _split_fields(records_df: DataFrame, field_names: list[str]) -> DataFrame:
    text = col("text")
    is_unterminated = col("is_cut")
    parsed = col("parsed")
    schema_ddl = ", ".join(f"{name} string" for name in [*field_names, "damaged"])
    return (
        records_df.filter(text != "")
        .withColumn(
            "parsed", from_csv(when(~is_unterminated, text), schema_ddl, _CSV_OPTIONS)
        )
        .select(
            "file",
            "place",
            array(*(parsed[name] for name in field_names)).alias("fields"),
            when(is_unterminated, text).otherwise(parsed["damaged"]).alias("damaged"),
        )
    )
