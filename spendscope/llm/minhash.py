"""MinHash LSH buckets and exact Jaccard similarity of character shingles, using built-in functions.

Higher-order array functions are interpreted, which makes them ten times slower than generated code.
Instead, each line is exploded into short runs of consecutive shingles, hashed as columns, and
aggregated again within its partition.

Signatures use one permutation hashing (Li, Owen and Zhang, 2012): the top bits of a single hash
assign each shingle to a bin, and each bin's minimum hash is one MinHash value. Empty bins are
densified by probing other bins in a per-bin random order (Shrivastava, 2017). A run updates only a
few bins and costs almost nothing for the rest.
"""

import random
from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_if,
    encode,
    expr,
    flatten,
    greatest,
    least,
    length,
    lit,
    sort_array,
    when,
    zeroifnull,
)

# Aggregation costs far more per row than per value, so each row holds this many shingles. With more,
# scanning the whole run for every bin it updates would outweigh the savings from having fewer rows.
_HASH_COLUMNS = [f"hash_{n}" for n in range(16)]
_BIN_BITS = 6
_DENSIFICATION_PROBES = 16
_BYTES_PER_CHAR = 2


@dataclass(frozen=True)
class JaccardSimilarity:
    """Match lines whose shingle sets have a Jaccard index of at least ``threshold``.

    A shingle is ``shingle_chars`` consecutive characters, or the whole line if it is shorter.
    Characters above U+FFFF count as two. Two lines are a candidate pair if all ``band_rows`` MinHash
    values match in any of the ``n_bands`` bands.

    The DataFrame methods replace the ``line`` column, and the remaining columns must form a unique
    key. No shuffle is needed if the input is already partitioned by a subset of those columns.
    """

    threshold: Fraction = Fraction(4, 5)
    shingle_chars: int = 8
    n_bands: int = 12
    band_rows: int = 5

    def recall(self, jaccard: float) -> float:
        """Return the probability that two lines with the given Jaccard index share a bucket.

        With the defaults, this is 0.99 at 0.8 and 0.999 at 0.85. Lines under 30 characters have too
        few shingles for independent MinHash values, and reach 0.96.
        """
        return 1 - (1 - jaccard**self.band_rows) ** self.n_bands

    def allows(self, distance: Column, total_size: Column) -> Column:
        """Check whether two sets meet the similarity threshold.

        ``distance`` is the size of their symmetric difference, and ``total_size`` is the sum of
        their sizes.
        """
        return self.excess(distance, total_size) <= 0

    def excess(self, distance: Column, total_size: Column) -> Column:
        """Return how far ``distance`` exceeds the limit in `allows`. Linear in both arguments."""
        numer, denom = self.threshold.as_integer_ratio()
        return distance.cast("long") * (denom + numer) - total_size.cast("long") * (
            denom - numer
        )

    def compared(self, lines: DataFrame) -> DataFrame:
        """Compute the shingle set sizes and symmetric difference for each pair of lines.

        A pair is two rows whose keys differ only in ``is_first``. ``first_size`` and ``second_size``
        count distinct shingles. ``difference`` holds a 64-bit hash of each shingle found in only one
        line, with the lowest bit set if that is the second line.

        Sorting is cheaper than building sets. It makes a shingle's hashes adjacent, the first line's
        before the second's, so each hash is compared only with its neighbour on the other line's side.
        """
        keys = lines.drop("line", "is_first").columns
        tagged_lines = lines.selectExpr(*keys, "if(is_first, 0L, 1L) AS side", "line")
        tagged_hashes = ", ".join(f"({name} & -2) | side" for name in _HASH_COLUMNS)
        sorted_hashes = (
            self._hashed_runs(tagged_lines.sortWithinPartitions(*keys), "xxhash64")
            .selectExpr(*keys, f"explode(array(array({tagged_hashes}))) AS run")
            .groupBy(*keys)
            .agg(sort_array(flatten(collect_list("run"))).alias("hashes"))
            .selectExpr(
                "*", "size(hashes) AS n_hashes", "posexplode(hashes) AS (at, hash)"
            )
        )
        neighbour_xor = expr(
            "ifnull(hash ^ get(hashes, at + 1 - 2 * int(hash & 1)), -1)"
        )
        is_duplicate = col("gap") == 0
        is_shared = col("gap") == 1
        # Always keep the first hash, so that a pair with an empty difference still produces a row.
        filtered = sorted_hashes.withColumn("gap", neighbour_xor).filter(
            ~is_shared | (col("at") == 0)
        )
        unshared = when(~is_duplicate & ~is_shared, col("hash")).alias("unshared")
        total_size = col("n_hashes") - count_if("is_repeat")
        size_delta = zeroifnull(F.sum(expr("2 * (unshared & 1) - 1")))
        return (
            filtered.select(
                *keys, "n_hashes", is_duplicate.alias("is_repeat"), unshared
            )
            .groupBy(*keys, "n_hashes")
            .agg(
                ((total_size - size_delta) / 2).cast("int").alias("first_size"),
                ((total_size + size_delta) / 2).cast("int").alias("second_size"),
                collect_list("unshared").alias("difference"),
            )
            .drop("n_hashes")
        )

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        """Compute each line's LSH ``buckets`` from all of its shingles, one hash per band."""
        n_bins, shift = 2**_BIN_BITS, 32 - _BIN_BITS

        def bin_min_sql(index: int) -> str:
            """Build the SQL aggregate for the minimum hash in a bin.

            A temporary XOR of the top bits makes this bin's hashes the smallest. Including the bin's
            upper bound in ``least`` ensures that another bin's hash is never the running minimum.
            """
            mask = f"int({(index << shift) - 2**31})"
            upper = 2**shift - 1 - 2**31
            row_min = f"least({upper}, {', '.join(f'{name} ^ {mask}' for name in _HASH_COLUMNS)})"
            return f"min({row_min}) FILTER (WHERE touched & shiftleft(1L, {index}) != 0) ^ {mask}"

        def minhash_sql(index: int) -> str:
            probes = [
                index % n_bins,
                *random.Random(index).sample(range(n_bins), _DENSIFICATION_PROBES),
            ]
            return f"coalesce({', '.join(f'bin_{probe}' for probe in probes)}, overall)"

        def bucket_sql(band: int) -> str:
            rows = range(band * self.band_rows, (band + 1) * self.band_rows)
            return f"xxhash64({band}, {', '.join(map(minhash_sql, rows))})"

        bin_bitmap = " | ".join(
            f"shiftleft(1L, shiftrightunsigned({h}, {shift}))" for h in _HASH_COLUMNS
        )
        bin_minima = (
            expr(f"{bin_min_sql(index)} AS bin_{index}") for index in range(n_bins)
        )
        keys = lines.drop("line").columns
        bands = range(self.n_bands)
        signatures = (
            self._hashed_runs(lines, "hash")
            .withColumn("touched", expr(bin_bitmap))
            .groupBy(*keys)
            .agg(*bin_minima, F.min(least(*_HASH_COLUMNS)).alias("overall"))
        )
        # A single projection for all bands would generate too much code for the JVM to compile.
        for band in bands:
            signatures = signatures.selectExpr(
                "*", f"explode(array({bucket_sql(band)})) AS bucket_{band}"
            )
        return signatures.select(
            *keys, array(*(f"bucket_{band}" for band in bands)).alias("buckets")
        )

    def _hashed_runs(self, lines: DataFrame, hash_fn: str) -> DataFrame:
        """Hash every shingle, one run per row, padding the last run with the last shingle."""
        keys = lines.drop("line").columns
        width = self.shingle_chars * _BYTES_PER_CHAR
        hash_exprs = (
            f"{hash_fn}(substring(chars, least(at + {n * _BYTES_PER_CHAR}, last), {width})) AS {name}"
            for n, name in enumerate(_HASH_COLUMNS)
        )
        return (
            lines.select(*keys, encode("line", "UTF-16BE").alias("chars"))
            .withColumn("last", greatest(length("chars") - width, lit(0)) + 1)
            .selectExpr(
                "*",
                f"explode(sequence(1, last, {len(_HASH_COLUMNS) * _BYTES_PER_CHAR})) AS at",
            )
            .selectExpr(*keys, *hash_exprs)
        )
