import math
import random
import struct
import zlib
from collections import defaultdict
from itertools import permutations

import pytest
from tokenizers import Tokenizer

from spendscope.llm import queries
from spendscope.llm.bin_packing import best_fit_decreasing, improve_packing
from spendscope.llm.packing import assemble_sequences, chunk_documents, pack_pieces
from spendscope.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    create_docs_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import columns, sort_rows, collect_sorted_rows

PIECE_COLUMNS = ["doc_id", "piece", "start", "length", "ids_crc32"]


@pytest.fixture(scope="module")
def path():
    return resolve_tokenizer_path(queries.BYTE_TOKENIZER)


def reference_pieces(tokenizer_path, rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_path)
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        boundaries = sorted(
            {0, *range(len(token_ids) % capacity, len(token_ids) + 1, capacity)}
        )
        for piece, (start, end) in enumerate(zip(boundaries, boundaries[1:])):
            checksum = zlib.crc32(
                struct.pack(f"<{end - start}I", *token_ids[start:end])
            )
            yield doc_id, piece, start, end - start, checksum


def get_validated_sequence_lengths(packed_df, capacity):
    """Return each sequence's length, asserting that it fits the capacity with no gaps or overlaps."""
    sequence_lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == sequence_lengths[sequence_id]
        sequence_lengths[sequence_id] += length
    assert max(sequence_lengths.values()) <= capacity
    return list(sequence_lengths.values())


def test_sample_packing_is_lossless_and_near_optimal(
    spark, sample_dir, sample_docs, path
):
    packed_df = queries.best_fit_packing(spark, sample_dir)
    rows = [(doc["doc_id"], doc["text"]) for doc in sample_docs]
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == sort_rows(
        reference_pieces(path, rows, 2048)
    )
    sequence_lengths = get_validated_sequence_lengths(packed_df, 2048)
    assert len(sequence_lengths) <= math.ceil(sum(sequence_lengths) / 2048) + 1


def test_edge_case_rows_round_trip_through_sequences(spark, path):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 5000),
        " a" * 15,
        " a" * 16,
        " a" * 31,
        "x <|endoftext|> y",
    ]
    rows = [*enumerate(texts), (None, "no id"), (3, "one"), (3, "one")]
    docs = with_conflicting_columns(create_docs_df(spark, rows))
    packed_df = pack_pieces(
        chunk_documents(docs, path, capacity=16), capacity=16, shard_pieces=300
    )
    assert collect_sorted_rows(packed_df, *PIECE_COLUMNS) == sort_rows(
        reference_pieces(path, rows, 16)
    )
    get_validated_sequence_lengths(packed_df, 16)
    sequences = dict(
        collect_sorted_rows(assemble_sequences(packed_df), "sequence_id", "ids")
    )
    for row in packed_df.collect():
        assert (
            sequences[row.sequence_id][row.offset : row.offset + row.length] == row.ids
        )


def test_swaps_save_one_bin_over_best_fit():
    lengths = [5, 4, 3, 3, 3, 2]
    initial_bins = best_fit_decreasing(lengths, 10)
    assert (len(initial_bins), len(improve_packing(initial_bins, lengths, 10))) == (
        3,
        2,
    )


@pytest.mark.parametrize(
    "shortest, longest, waste", [(100, 300, 0), (130, 660, 1), (200, 500, 6)]
)
def test_local_search_preserves_pieces_and_reduces_bin_count(shortest, longest, waste):
    """``waste`` counts bins over the total-length lower bound; some remain without short pieces."""
    rng = random.Random(0)
    lengths = [rng.randint(shortest, longest) for _ in range(600)]
    initial_bins = best_fit_decreasing(lengths, 1000)
    improved_bins = improve_packing(initial_bins, lengths, 1000)
    assert sorted(piece for pieces in improved_bins for piece in pieces) == list(
        range(600)
    )
    assert (
        max(sum(lengths[piece] for piece in pieces) for pieces in improved_bins) <= 1000
    )
    assert (
        len(improved_bins) <= math.ceil(sum(lengths) / 1000) + waste < len(initial_bins)
    )


def test_sharding_does_not_increase_sequence_count(spark, sample_docs, path):
    pieces_df = chunk_documents(
        documents(spark, [doc["text"] for doc in sample_docs]), path
    )
    unsharded, sharded = (
        get_validated_sequence_lengths(pack_pieces(pieces_df, shard_pieces=n), 2048)
        for n in (10_000, 200)
    )
    assert len(sharded) <= len(unsharded)


def test_small_inputs_match_brute_force_optimum():
    def count_next_fit_bins(lengths):
        loads = [0]
        for length in lengths:
            loads[-1:] = (
                [loads[-1] + length]
                if loads[-1] + length <= 20
                else [loads[-1], length]
            )
        return len(loads)

    rng = random.Random(0)
    for lengths in ([rng.randint(3, 12) for _ in range(7)] for _ in range(60)):
        min_bins = min(map(count_next_fit_bins, set(permutations(lengths))))
        assert (
            len(improve_packing(best_fit_decreasing(lengths, 20), lengths, 20))
            == min_bins
        )


def test_identical_pieces_merge_across_shards_and_preserve_input_columns(spark):
    input_columns = {
        "length": [1] * 900,
        "shard": ["own"] * 900,
        "number": [7] * 900,
        "offset": [-1] * 900,
    }
    packed_df = pack_pieces(
        columns(spark, **input_columns), capacity=1000, shard_pieces=100
    )
    assert get_validated_sequence_lengths(packed_df, 1000) == [900]
    assert set(collect_sorted_rows(packed_df, "shard", "number")) == {("own", 7)}


@pytest.mark.parametrize("length", [None, 0, 2049])
def test_invalid_piece_length_raises(spark, length):
    with pytest.raises(ValueError, match="1 pieces"):
        pack_pieces(columns(spark, length=[5, length]))


def test_handles_empty_input(spark, path):
    assert pack_pieces(chunk_documents(documents(spark, []), path)).isEmpty()
