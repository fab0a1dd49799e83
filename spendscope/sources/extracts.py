"""Reader for the legacy system's CSV extracts.

Records may span lines, ``NA`` means null, and the first field is an unnamed row number.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_compact,
    array_except,
    array_position,
    array_union,
    arrays_overlap,
    bool_or,
    btrim,
    coalesce,
    col,
    collect_set,
    explode,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    nullif,
    replace,
    size,
    struct,
    to_csv,
    when,
)

from spendscope.operators.joins import LookupTable
from spendscope.schemas import LEGACY_COLUMNS, LEGACY_SCHEMA, require_columns
from spendscope.sources.delimited import (
    ACCEPTED,
    REJECTED,
    SKIPPED,
    FileNameExtractor,
    rejected_text,
    cast_fields,
)
from spendscope.sources.files import base_name
from spendscope.sources.multiline import read_plain_lines, read_records
from spendscope.workspace import materialize

NULL_TEXT = "NA"
ROW_NUMBER, *NAMED_COLUMNS = LEGACY_COLUMNS

# The legacy system's default column order.
DEFAULT_HEADER = [
    None,
    "a_aid_acontid_piid",
    "ag_name",
    "bureau_name",
    "cd_contactiontype",
    "cd_descofcontreq",
    "funding_agency_name",
    "mod_number",
    "naics_code",
    "obligatedamount",
    "place_code",
    "prod_or_serv_code",
    "refidvid_piid",
    "signeddate",
    "vend_contoffbussizedeterm",
    "vend_dunsnumber",
]
N_FIELDS = len(DEFAULT_HEADER)


def read_extract(
    spark: SparkSession,
    path: str,
    line_end: str = "\n",
    extract_file_name: FileNameExtractor = base_name,
) -> DataFrame:
    """Read all records under ``path`` in the format of `spendscope.sources.delimited.read_lines`.

    Columns are mapped by each file's header, or by the default order if it has none. A record with
    an empty first field is a header if it is first in its file or contains a column name. A header
    missing a legacy column raises ``MissingColumnsError``. Other records with an empty row number,
    or with the wrong number of fields, are rejected.
    """
    records_df = read_records(spark, path, N_FIELDS, line_end)
    positions = {name: lit(DEFAULT_HEADER.index(name)) for name in NAMED_COLUMNS}
    if _may_have_custom_headers(read_plain_lines(spark, path, line_end)):
        records_df = _get_column_positions_by_file(records_df).join(
            records_df, ["file"]
        )
        positions = {
            name: coalesce(name, default) for name, default in positions.items()
        }

    fields = col("fields")
    values = {
        name: nullif(get(fields, position), lit(NULL_TEXT))
        for name, position in {ROW_NUMBER: 0, **positions}.items()
    }
    status = (
        when(_is_header(), SKIPPED)
        .when(col("damaged").isNotNull() | fields[0].isNull(), REJECTED)
        .otherwise(ACCEPTED)
    )
    raw_text = btrim("damaged", lit(line_end))
    serialized_text = to_csv(
        struct(*(fields[position] for position in range(N_FIELDS))), {"escape": '"'}
    )
    return records_df.withColumn("status", status).select(
        extract_file_name(col("file")).alias("file_name"),
        "status",
        rejected_text(coalesce(raw_text, serialized_text)),
        *cast_fields(values, LEGACY_SCHEMA, allow_exponent=True),
    )


def _is_header() -> Column:
    has_column_name = arrays_overlap(array_compact("fields"), lit(NAMED_COLUMNS))
    return col("fields")[0].isNull() & has_column_name


def _may_have_custom_headers(lines_df: DataFrame) -> bool:
    """Pre-check raw lines for custom headers, which usually avoids parsing every record twice."""
    text = col("text")
    is_default_header = replace(text, lit('"')) == ",".join(["", *DEFAULT_HEADER[1:]])
    is_header_candidate = (
        text.startswith(",") | text.startswith('"",')
    ) & ~is_default_header
    return not (
        lines_df.filter(text != "")
        .withColumn("number", monotonically_increasing_id())
        .groupBy("file", "block")
        .agg(
            min_by(is_header_candidate, "number").alias("leads"),
            bool_or(is_header_candidate & text.rlike("|".join(NAMED_COLUMNS))).alias(
                "names"
            ),
        )
        .filter("leads OR names")
        .isEmpty()
    )


def _get_column_positions_by_file(records_df: DataFrame) -> LookupTable:
    """Build a lookup table of zero-based column positions for each file that has a header."""
    first_record = min_by("fields", "place")
    starts_with_header = first_record[0].isNull() & (
        size(array_compact(first_record)) > 0
    )
    named_headers = collect_set(when(_is_header(), col("fields")))
    all_headers = when(
        starts_with_header, array_union(named_headers, array(first_record))
    ).otherwise(named_headers)
    per_file_df = records_df.groupBy("file").agg(all_headers.alias("headers"))
    headers_df = materialize(
        per_file_df.select("file", explode("headers").alias("fields"))
    )
    if incomplete_header := headers_df.filter(
        size(array_except(lit(NAMED_COLUMNS), "fields")) > 0
    ).first():
        require_columns(
            incomplete_header.fields,
            NAMED_COLUMNS,
            f"the header of {incomplete_header.file}",
        )
    if conflict := headers_df.groupBy("file").count().filter(col("count") > 1).first():
        raise ValueError(f"{conflict.file} has headers that disagree")
    positions = (
        array_position("fields", name).cast("int") - 1 for name in NAMED_COLUMNS
    )
    return LookupTable.of_stored(
        headers_df.select("file", *positions).toDF("file", *NAMED_COLUMNS)
    )
