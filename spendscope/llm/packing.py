"""Pack documents into training sequences, splitting only those that exceed the sequence length.

Documents are tokenized in the tasks that read them. Their pieces are randomly assigned to shards of
bounded size, so every shard has the corpus's length distribution, and each shard is packed with
`bin_packing`. The least-filled sequences from several shards are then merged and repacked until one
shard remains, so that no shard's leftover capacity is wasted.
"""

import zlib
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    count_if,
    expr,
    flatten,
    monotonically_increasing_id,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from spendscope.llm.bin_packing import best_fit_decreasing, improve_packing
from spendscope.llm.columns import sanitize_utf8
from spendscope.llm.tables import SideTable, write_aside
from spendscope.llm.tokenizing import Encode, WorkerEncoder, load_tokenizer, pack_ids
from spendscope.workspace import (
    materialize,
    register_pickle_by_value,
    get_shuffle_partitions,
)

register_pickle_by_value(__name__)

SEQUENCE_CAPACITY = 2048
EOS_TOKEN_ID = 0
PIECES_PER_SHARD = 16_384
SHARD_MERGE_FACTOR = 32

_PACKED_SCHEMA = "number long, length long, shard long, sequence_id long, offset long, is_loose boolean"
_PIECE_TYPE = pa.struct(
    {
        "piece": pa.int32(),
        "start": pa.int64(),
        "length": pa.int64(),
        "ids_crc32": pa.int64(),
    }
)


def chunk_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int = SEQUENCE_CAPACITY,
    eos_id: int = EOS_TOKEN_ID,
    with_ids: bool = True,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Returns one row per piece with ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32`` and,
    if ``with_ids`` is set, ``ids``. The CRC is computed over little-endian 32-bit token ids.

    ``eos_id`` is appended to every document, so null or empty text yields only that token. Only
    documents longer than ``capacity`` are split: the first piece holds the remainder and the rest
    are full. Duplicate rows each produce their own pieces. Other columns are ignored, and empty
    input produces no pieces.
    """
    encode = WorkerEncoder(docs.sparkSession, tokenizer_path, _build_library_encoder)

    def chunk_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            doc_ids = batch["doc_id"]
            for tokens in encode(batch["text"]):
                pieces = _chunk_tokens(doc_ids, tokens, capacity, eos_id)
                yield pieces if with_ids else pieces.drop_columns("ids")
                doc_ids = doc_ids[len(tokens) :]

    texts = docs.select("doc_id", sanitize_utf8("text").alias("text"))
    schema = f"doc_id {texts.dtypes[0][1]}, piece int, start long, length long, ids_crc32 long"
    return texts.mapInArrow(
        chunk_batches, schema + (", ids array<int>" if with_ids else "")
    )


def pack_pieces(
    pieces: DataFrame,
    capacity: int = SEQUENCE_CAPACITY,
    shard_pieces: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``, with offsets contiguous from 0.

    Existing columns with those names are replaced. Every row, including duplicates, is assigned
    exactly once, and ties in length are broken by input order. Raises ``ValueError`` if any
    ``length`` is null or outside 1 to ``capacity``. A task packs about ``shard_pieces`` pieces at a
    time in the first round, and up to about `PIECES_PER_SHARD` from underfilled sequences after that.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # A persisted row id spreads even identical rows across shards and keeps task retries deterministic.
    indexed = pieces.select(monotonically_increasing_id(), "length", struct("*"))
    staged = write_aside(indexed.toDF("number", "length", "row"), "pieces")
    is_valid_length = col("length").between(1, capacity)
    n_pieces, n_valid = staged.agg(count("*"), count_if(is_valid_length)).first()
    if n_valid < n_pieces:
        raise ValueError(
            f"{n_pieces - n_valid} pieces have no length from 1 to {capacity}"
        )

    def pack(shard: pa.Table) -> pa.Table:
        return _pack_shard(
            shard.sort_by("number"), capacity, PIECES_PER_SHARD // SHARD_MERGE_FACTOR
        )

    n_shards = 1 + n_pieces // shard_pieces
    finalized = []
    shard = pmod(xxhash64("number"), n_shards).alias("shard")
    singletons = staged.selectExpr(
        "number", "bigint(length) AS length", "number AS sequence_id"
    )
    pending = singletons.select("*", shard)
    while True:
        n_partitions = min(n_shards, get_shuffle_partitions(pieces.sparkSession))
        shards = pending.repartition(n_partitions, "shard").groupBy("shard")
        packed = materialize(shards.applyInArrow(pack, _PACKED_SCHEMA))
        if n_shards == 1:
            break
        finalized.append(packed.filter("NOT is_loose"))
        pending = packed.filter("is_loose").withColumn(
            "shard", expr(f"shard div {SHARD_MERGE_FACTOR}")
        )
        n_shards = 1 + (n_shards - 1) // SHARD_MERGE_FACTOR
    assignments = reduce(DataFrame.union, finalized, packed).select(
        "number", "sequence_id", "offset"
    )
    joined = staged.join(SideTable.of_counted(assignments, n_pieces).hinted, "number")
    return joined.select("row.*", "sequence_id", "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate token ``ids`` per ``sequence_id``, with each piece's ``doc_ids`` and ``offsets``."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "ids")))
    return packed.groupBy("sequence_id").agg(
        flatten(pieces["ids"]).alias("ids"),
        pieces["doc_id"].alias("doc_ids"),
        pieces["offset"].alias("offsets"),
    )


def _build_library_encoder(definition: str) -> Encode:
    tokenizer = load_tokenizer(definition)
    return lambda text: pack_ids(tokenizer.encode(text, add_special_tokens=False).ids)


def _chunk_tokens(
    doc_ids: pa.Array, tokens: pa.ListArray, capacity: int, eos_id: int
) -> pa.RecordBatch:
    row_indices, metadata, chunks = [], [], []
    for row_index, doc_tokens in enumerate(tokens):
        ids = np.append(doc_tokens.values, eos_id).astype("<i4")
        for piece, end in enumerate(reversed(range(len(ids), 0, -capacity))):
            start = max(end - capacity, 0)
            row_indices.append(row_index)
            chunks.append(ids[start:end])
            metadata.append((piece, start, end - start, zlib.crc32(chunks[-1])))
    pieces = pa.RecordBatch.from_struct_array(pa.array(metadata, _PIECE_TYPE))
    pieces = pieces.add_column(0, "doc_id", doc_ids.take(row_indices))
    return pieces.append_column("ids", pa.array(chunks, tokens.type))


def _pack_shard(shard: pa.Table, capacity: int, repack_budget: int) -> pa.Table:
    """Repack a shard's pieces without increasing the number of sequences.

    Each sequence takes the row id of its first piece as its id. Underfilled sequences are flagged
    ``is_loose`` for the next round, least-filled first, until their total piece count exceeds
    ``repack_budget``.
    """
    row_ids = shard["number"].to_numpy()
    lengths = shard["length"].to_numpy()
    input_bins: dict[int, list[int]] = {}
    for piece, sequence_id in enumerate(shard["sequence_id"].to_pylist()):
        input_bins.setdefault(sequence_id, []).append(piece)
    initial_bins = min(
        best_fit_decreasing(lengths.tolist(), capacity),
        list(input_bins.values()),
        key=len,
    )
    bins = improve_packing(initial_bins, lengths.tolist(), capacity)

    sequence_ids, offsets = np.zeros((2, len(shard)), np.int64)
    needs_repack = np.zeros(len(shard), bool)
    for pieces in sorted(bins, key=lambda pieces: lengths[pieces].sum()):
        ends = lengths[pieces].cumsum()
        sequence_ids[pieces], offsets[pieces] = (
            row_ids[pieces[0]],
            ends - lengths[pieces],
        )
        needs_repack[pieces] = ends[-1] < capacity and repack_budget >= 0
        repack_budget -= len(pieces)
    passthrough = {name: shard[name] for name in ("number", "length", "shard")}
    return pa.table(
        {
            **passthrough,
            "sequence_id": sequence_ids,
            "offset": offsets,
            "is_loose": needs_repack,
        }
    )
