"""Signature matrices (the distinct signatures of each contract) and signature frequencies.

Transactions must be cleaned (see `spendscope.operators.prepare.clean`) and filtered to the
relevant period.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, try_divide

from spendscope.functions.signatures import SIGNATURE_COLUMNS, signature_key
from spendscope.operators.joins import LookupTable
from spendscope.operators.ledger import sum_over_signature
from spendscope.operators.ordering import with_position
from spendscope.operators.prepare import with_key
from spendscope.workspace import materialize

MATRIX_COLUMNS = ("contract_name", *SIGNATURE_COLUMNS, "addkey")


def build_signature_matrix(transactions: DataFrame) -> DataFrame:
    """Return one row per contract and signature. Rows with a missing code get a null key."""
    return with_key(transactions.select("contract_name", *SIGNATURE_COLUMNS).distinct())


def with_signature_position(matrix: DataFrame) -> DataFrame:
    """Add ``position``, the row number ordered by signature and then contract, with nulls first."""
    return with_position(matrix, [*SIGNATURE_COLUMNS, "contract_name"])


def filter_addressable(transactions: DataFrame, matrix: DataFrame) -> DataFrame:
    """Return the transactions whose signature is in ``matrix``, without duplicating rows."""
    keys = LookupTable.of(matrix.select("addkey").distinct())
    matching = keys.join(transactions, ["addkey"], "left_semi", spread_by=["txn_id"])
    return matching.select(*transactions.columns)


def fill_injection_keys(injections: DataFrame) -> DataFrame:
    """Fill in missing keys on manually supplied matrix rows. Existing keys are not validated."""
    supplied_key = col("addkey") if "addkey" in injections.columns else lit(None)
    keyed = injections.withColumn("addkey", coalesce(supplied_key, signature_key()))
    return keyed.select(*MATRIX_COLUMNS)


def append_injections(matrix: DataFrame, injections: DataFrame) -> DataFrame:
    """Append manually supplied rows without deduplicating, and tag each row with its ``origin``."""
    learned = matrix.select(*MATRIX_COLUMNS, lit("learned").alias("origin"))
    injected = fill_injection_keys(injections).withColumn("origin", lit("injected"))
    return learned.unionByName(injected)


def count_signatures(transactions: DataFrame) -> DataFrame:
    """Count transactions per key as ``total``. Null keys are grouped into one row."""
    return transactions.groupBy("addkey").agg(count("*").alias("total"))


def rank_signatures_by_frequency(transactions: DataFrame) -> DataFrame:
    """Return `count_signatures` with a ``position`` column ranking keys by ascending total."""
    return with_position(count_signatures(transactions), ["total", "addkey"])


def signature_share(transactions: DataFrame, addkey: str) -> DataFrame:
    """Return a single row with the count and proportion of transactions that match ``addkey``."""
    matching_count = count_if(col("addkey") == addkey)
    total_count = count("*")
    return transactions.agg(
        lit(addkey).alias("addkey"),
        matching_count.alias("matching_rows"),
        total_count.alias("total_rows"),
        try_divide(matching_count, total_count).alias("proportion"),
    )


def with_proportion(
    matrix: DataFrame, transactions: DataFrame, min_proportion: float = 0.0
) -> DataFrame:
    """Add each signature's ``proportion`` of the transactions and a ``kept`` flag.

    ``kept`` is true if the proportion is at least ``min_proportion``. Null and unseen keys have
    proportion 0, so a threshold of 0 keeps every row.
    """
    counts = materialize(count_signatures(transactions))
    total_count = counts.agg(F.sum("total")).scalar()
    proportions = counts.select(
        "addkey", try_divide("total", total_count).alias("proportion")
    )
    proportion = coalesce("proportion", lit(0.0))
    return matrix.join(proportions, "addkey", "left").select(
        *matrix.columns,
        proportion.alias("proportion"),
        (proportion >= min_proportion).alias("kept")
    )


def contract_signature_shares(transactions: DataFrame) -> DataFrame:
    """Count transactions per contract and signature, with each count's share of both totals.

    Rows with a null key still count towards their contract's total, and rows with a null contract
    towards their signature's total.
    """
    pair_counts = materialize(
        transactions.groupBy("contract_name", "addkey").agg(count("*").alias("total"))
    )
    contract_totals = pair_counts.groupBy("contract_name").agg(
        F.sum("total").alias("contract_total")
    )
    non_null_pairs = pair_counts.withColumn(
        "signature_total", sum_over_signature("total")
    ).dropna()
    return (
        LookupTable.of(contract_totals)
        .join(non_null_pairs, ["contract_name"])
        .select(
            "contract_name",
            "addkey",
            "total",
            (col("total") / col("contract_total")).alias("share_of_contract"),
            (col("total") / col("signature_total")).alias("share_of_signature"),
        )
    )
