"""Tests for dividing aggregated training counts into classifier calibration splits."""

import struct

import xxhash
from pyspark.sql.functions import xxhash64

from spendscope.learning.folds import split_training_counts
from tests.support import columns, get_physical_plan, collect_sorted_rows


def count_rows_in_split(seed, label, count, split):
    """Return how many of ``count`` rows fall in one of three splits, hashing the first 64 and dividing the rest evenly."""

    def assign_split(row_number):
        hash_value = 42
        for fmt, value in (("<q", seed), ("<i", label), ("<q", row_number)):
            hash_value = xxhash.xxh64_intdigest(struct.pack(fmt, value), hash_value)
        return (hash_value - (hash_value >> 63 << 64)) % 3

    n_hashed = min(count, 64)
    return (
        sum(assign_split(row_number) == split for row_number in range(1, n_hashed + 1))
        + (count - n_hashed + split) // 3
    )


def test_split_assignment_is_computed_once_per_row(spark):
    counts = {"n_rows": [1, 7, 64, 1000], "positives": [1, 0, 30, 65]}
    training_df = columns(spark, fold=[1] * 4, vendor=[*"abcd"], **counts)
    seeded_rows = collect_sorted_rows(
        training_df.select("vendor", xxhash64("vendor"), *counts)
    )
    expected = [
        (vendor, split, split_positives + split_negatives, split_positives)
        for vendor, seed, n_rows, positives in seeded_rows
        for split in range(3)
        for split_positives in [count_rows_in_split(seed, 1, positives, split)]
        for split_negatives in [count_rows_in_split(seed, 0, n_rows - positives, split)]
        if split_positives + split_negatives
    ]
    splits_df = split_training_counts(training_df, ["vendor"], 3).filter("n_rows > 0")
    assert get_physical_plan(splits_df).count("lambdafunction") == 2
    assert (
        collect_sorted_rows(splits_df, "vendor", "part", "n_rows", "positives")
        == expected
    )
