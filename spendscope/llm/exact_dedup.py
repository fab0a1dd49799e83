"""Exact duplicates, found with two passes through a counting Bloom filter.

Texts are equal if they are identical after lower-casing A-Z; null counts as empty. The first pass
adds every text's SHA-256 to the filter. The second looks each one up: a hash with a counter below
two is certainly unique, and its row passes straight through. Only the others are grouped.

The filter is a table of 64-bit blocks. A block has three parts of seven 3-bit counters, and a hash
counts once in each part of one block, so adding hashes is a sum that tasks combine before they
shuffle. Only blocks that can report a repeat are kept. Everything here is built-in functions.
"""

from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    shiftright,
    struct,
    try_sum,
    when,
    xxhash64,
)

from spendscope.llm.columns import lower_ascii, null_to_empty, single_bit
from spendscope.llm.tables import SideTable, deduplicate_by_group
from spendscope.workspace import materialize

# With two rows to a block, about 4% of the unique hashes are taken for possible repeats.
ROWS_PER_BLOCK = 2

_PARTS, _COUNTERS, _COUNTER_BITS = 3, 7, 3
_PART_BITS = _COUNTERS * _COUNTER_BITS
_COUNTER_LOW_BITS_MASK = sum(
    1 << position for position in range(0, _PART_BITS, _COUNTER_BITS)
)


def find_exact_duplicates(
    docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """Per row: ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Of equal texts, the row with the largest id is kept, and a null id is the smallest. Repeated
    rows each count and each get a result row, and exactly one row of every group is ``kept``.
    Texts of any length are hashed whole. Other columns are ignored, and an empty table gives an
    empty result. ``rows_per_block`` sizes the filter and has no effect on the result.
    """
    return _resolve_duplicates(docs, rows_per_block).drop("text_hash")


def drop_exact_duplicates(
    docs: DataFrame, rows_per_block: int = ROWS_PER_BLOCK
) -> DataFrame:
    """The rows that `find_exact_duplicates` keeps, with all their columns."""
    copies = _resolve_duplicates(docs, rows_per_block).filter(col("group_size") > 1)
    members = copies.withColumnRenamed("text_sha256", "group")
    return deduplicate_by_group(docs, members, largest_id=True)


def flag_candidate_duplicates(
    hashes: DataFrame, column: str, n_blocks: int
) -> DataFrame:
    """Add ``may_repeat``: true for every repeated value of ``column`` and a few others."""
    counters = (pmod(xxhash64(column, lit(part)), _COUNTERS) for part in range(_PARTS))
    placed = hashes.withColumns(
        {
            "block": pmod(xxhash64(column), lit(n_blocks)),
            "ones": sum(
                single_bit(part * _PART_BITS + counter * _COUNTER_BITS)
                for part, counter in enumerate(counters)
            ),
        }
    )
    probed = _build_duplicate_filter(placed).join_few(placed, ["block"])
    may_repeat = col("twice").bitwiseAND(col("ones")).eqNullSafe(col("ones"))
    return probed.select(*hashes.columns, may_repeat.alias("may_repeat"))


def _build_duplicate_filter(placed: DataFrame) -> SideTable:
    """Per ``block``, ``twice``: the lowest bit of each counter is set if it reached two."""
    total, twice = try_sum("ones"), col("twice")
    may_overflow = count("*") >= 2**_COUNTER_BITS
    upper_bits = shiftright(total, 1).bitwiseOR(shiftright(total, 2))
    blocks = placed.groupBy("block").agg(
        when(may_overflow, -1).otherwise(upper_bits).alias("twice")
    )
    in_part = (
        twice.bitwiseAND(_COUNTER_LOW_BITS_MASK << part * _PART_BITS) != 0
        for part in range(_PARTS)
    )
    return SideTable.of(blocks.filter(reduce(and_, in_part)))


def _resolve_duplicates(docs: DataFrame, rows_per_block: int) -> DataFrame:
    hashes = materialize(
        docs.select(
            "doc_id",
            sha2(lower_ascii(null_to_empty("text")), 256).alias("text_sha256"),
            xxhash64("text").alias("text_hash"),
            monotonically_increasing_id().alias("row"),
        )
    )
    marked = flag_candidate_duplicates(
        hashes, "text_sha256", 1 + hashes.count() // rows_per_block
    )
    unique = marked.filter(~col("may_repeat")).withColumns(
        {"keep_id": col("doc_id"), "keep_row": col("row"), "group_size": lit(1)}
    )
    suspects = marked.filter("may_repeat")
    last = F.max(struct("doc_id", "row"))
    groups = suspects.groupBy("text_sha256").agg(
        last["doc_id"].alias("keep_id"),
        last["row"].alias("keep_row"),
        count("*").alias("group_size"),
    )
    decided = unique.unionByName(SideTable.of(groups).join(suspects, ["text_sha256"]))
    kept = (col("row") == col("keep_row")).alias("kept")
    return decided.select(
        "doc_id", "keep_id", "group_size", kept, "text_sha256", "text_hash"
    )
