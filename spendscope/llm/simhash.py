"""Near-duplicate detection using 64-bit SimHash fingerprints and pigeonhole blocking.

If fingerprints are split into six blocks, any two that differ in at most three bits match on at
least three blocks. Each fingerprint is therefore assigned to one bucket per combination of three
blocks, and Hamming distances are computed only within buckets (Manku, Jain and Das Sarma, 2007).
Oversized buckets are split recursively in the same way, on the bits that vary among their members,
which bounds the bucket size in each task without losing any matches.
"""

from collections.abc import Iterator
from functools import reduce
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrow_udf,
    bit_and,
    bit_or,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    size,
    transform,
    xxhash64,
)

from spendscope.llm.columns import null_to_empty, single_bit
from spendscope.llm.tables import SideTable, deduplicate_by_group
from spendscope.llm.union_find import replace_with_roots, union_find
from spendscope.workspace import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

_FINGERPRINT_BITS = 64
_SHINGLE_BATCH_SIZE = 2**16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` (long), ``component_id`` and ``component_size`` per row.

    Documents are connected if their fingerprints differ in at most ``max_distance`` bits, and each
    connected component is identified by its smallest non-null id. Null, empty and blank texts have
    fingerprint zero and are matched like any other. Duplicate rows are counted and returned
    separately. Texts are never truncated, other columns are ignored, and empty input gives an
    empty result.
    """
    components = _assign_components(docs, shingle_words, max_distance)
    return components.select("doc_id", "fingerprint", "component_id", "component_size")


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row per component, choosing the smallest id and preserving all columns."""
    components = _assign_components(docs, shingle_words, max_distance)
    return deduplicate_by_group(
        docs, components.filter("component_size > 1"), largest_id=False
    )


def fingerprint(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a text's SimHash: the bits set in more than half of its word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is treated as a single shingle.
    """

    @arrow_udf("long")
    def simhash(texts: pa.Array) -> pa.Array:
        return pa.array(
            (_simhash(item.as_py(), shingle_words) for item in texts), pa.int64()
        )

    return simhash(null_to_empty(text).cast("binary"))


def build_fingerprint_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shared_blocks: int = 3,
    max_bucket_size: int = 1024,
) -> DataFrame:
    """Return edges ``a``, ``b`` with the same components as all near-duplicate fingerprint pairs.

    Members of a bucket match on ``shared_blocks`` blocks; higher values give smaller buckets but
    replicate each fingerprint more often. Buckets larger than ``max_bucket_size`` are split again.
    Neither setting affects the components, and each bucket emits fewer edges than it has members.
    """
    if max_bucket_size < 2**max_distance:
        raise ValueError(
            f"buckets of {max_bucket_size} cannot be cut for a distance of {max_distance}"
        )
    n_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    distinct = (
        fingerprints.select("fingerprint")
        .distinct()
        .repartition(n_partitions, "fingerprint")
    )
    members = materialize(distinct).withColumn("bucket", lit(0))
    masks = array(*map(lit, _block_masks(max_distance + shared_blocks, shared_blocks)))
    edge_dfs = []
    while True:
        entries = _explode_into_buckets(members, masks)
        oversized = _find_oversized_buckets(
            entries, max_bucket_size, n_blocks=max_distance + 1
        )
        edge_dfs.append(
            _verify_candidates(
                oversized.join(entries, ["bucket"], "left_anti"), max_distance
            )
        )
        if not oversized.n_rows:
            return reduce(DataFrame.union, edge_dfs)
        members = materialize(oversized.join_few(entries, ["bucket"], "inner"))
        masks = array(*oversized.table.drop("bucket").columns)


def _assign_components(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> DataFrame:
    fingerprints = materialize(
        docs.select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            fingerprint("text", shingle_words).alias("fingerprint"),
        )
    )
    roots = union_find(build_fingerprint_edges(fingerprints, max_distance))
    grouped = replace_with_roots(
        fingerprints.withColumn("group", col("fingerprint")), "group", roots
    )
    group_stats = grouped.groupBy("group").agg(
        F.min("doc_id").alias("first"), count("*").alias("n")
    )
    joined = SideTable.of(group_stats.filter("n > 1")).join(grouped, ["group"])
    return joined.withColumns(
        {
            "component_id": coalesce("first", "doc_id"),
            "component_size": coalesce("n", lit(1)),
        }
    )


def _simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shifted = (
        islice(words, start, None) for start in range(min(shingle_words, len(words)))
    )
    hashes = map(
        xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(HASH_SEED)
    )
    bit_counts = np.zeros(_FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, _FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.int32)
        )
        n_shingles += len(batch)
    return int(np.packbits(2 * bit_counts > n_shingles).view("<i8")[0])


def _block_masks(n_blocks: int, shared_blocks: int) -> list[int]:
    """Return a signed 64-bit mask for each combination of ``shared_blocks`` blocks."""
    blocks = [
        sum(1 << bit for bit in range(start, _FINGERPRINT_BITS, n_blocks))
        for start in range(n_blocks)
    ]
    masks = [sum(combination) for combination in combinations(blocks, shared_blocks)]
    return np.array(masks, np.uint64).view(np.int64).tolist()


def _explode_into_buckets(members: DataFrame, masks: Column) -> DataFrame:
    """Emit one row per member and mask. Bucket hash collisions only cost extra comparisons."""
    exploded = members.select("bucket", "fingerprint", explode(masks).alias("mask"))
    masked_bits = col("fingerprint").bitwiseAND(col("mask"))
    return exploded.select(
        xxhash64("bucket", "mask", masked_bits).alias("bucket"), "fingerprint"
    )


def _find_oversized_buckets(
    entries: DataFrame, max_bucket_size: int, n_blocks: int
) -> SideTable:
    """Return oversized buckets, with their varying bits assigned round-robin to block masks."""
    varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
    buckets = entries.groupBy("bucket").agg(
        count("*").alias("n"), varying_mask.alias("varying")
    )
    varying_bits = F.filter(
        transform(sequence(lit(0), lit(_FINGERPRINT_BITS - 1)), single_bit),
        lambda bit: col("varying").bitwiseAND(bit) != 0,
    )

    def build_block_mask(block_index: int) -> Column:
        block_bits = F.filter(varying_bits, lambda _, i: i % n_blocks == block_index)
        mask = aggregate(
            block_bits, lit(0).cast("long"), lambda acc, bit: acc.bitwiseOR(bit)
        )
        return mask.alias(f"block_{block_index}")

    oversized = buckets.filter(col("n") > max_bucket_size)
    return SideTable.of(
        oversized.select("bucket", *map(build_block_mask, range(n_blocks)))
    )


def _verify_candidates(entries: DataFrame, max_distance: int) -> DataFrame:
    def build_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            edges = set()
            for members in batch["members"].to_numpy(zero_copy_only=False):
                edges.update(_iter_spanning_edges(members, max_distance))
            a, b = np.array(list(edges), np.int64).reshape(-1, 2).T
            yield pa.record_batch({"a": a, "b": b})

    buckets = entries.groupBy("bucket").agg(
        collect_list("fingerprint").alias("members")
    )
    return (
        buckets.filter(size("members") > 1)
        .select("members")
        .mapInArrow(build_edges, "a long, b long")
    )


def _iter_spanning_edges(
    members: np.ndarray, max_distance: int
) -> Iterator[tuple[int, int]]:
    """Yield edges linking a bucket's fingerprints to the smallest in their component, using BFS."""
    unvisited = np.sort(members)
    while len(unvisited) > 1:
        root = int(unvisited[0])
        frontier = unvisited[:1]
        unvisited = unvisited[1:]
        while len(frontier) and len(unvisited):
            distances = np.bitwise_count(
                (frontier[:, None] ^ unvisited).view(np.uint64)
            )
            is_neighbor = (distances <= max_distance).any(axis=0)
            frontier = unvisited[is_neighbor]
            unvisited = unvisited[~is_neighbor]
            yield from zip(frontier.tolist(), repeat(root))
