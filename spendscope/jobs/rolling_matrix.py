"""Incrementally maintained contract-key matrix over a rolling window of fiscal years.

The store keeps ``yearly_counts`` for each (contract, key) pair alongside the ``matrix``, so
advancing the training window only reads transactions from the new years. Late-arriving transactions
for a year that is already aggregated are picked up by the next `publish_matrix`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from spendscope.functions.dates import fiscal_year
from spendscope.operators.ledger import sum_counts
from spendscope.periods import Period
from spendscope.sources.store import TableStore

_KEY_COLUMNS = ["contract_name", "addkey"]


def publish_matrix(transactions: DataFrame, years: range, store: TableStore) -> None:
    """Build and publish the matrix for the fiscal ``years`` from cleaned transactions."""
    with store.publish() as release:
        release.write_parts(
            "yearly_counts",
            _count_by_fiscal_year(transactions, years),
            by=col("fiscal_year"),
        )
        totals_df = (
            release.read("yearly_counts")
            .groupBy(_KEY_COLUMNS)
            .agg(F.sum("n_rows").alias("n_rows"))
        )
        release.write("matrix", totals_df)
        release.notes.update(years=list(years), rolled=False)


def roll_forward(
    transactions: DataFrame, last_year: int, store: TableStore
) -> DataFrame:
    """Advance the stored window to end at ``last_year``, then publish and return ``changes``.

    ``changes`` lists each pair's ``old_rows``, ``new_rows`` and status (added, dropped or kept).
    The target year is explicit so that reruns are idempotent and do not advance the window again.
    """
    current = store.latest()
    if "years" not in current.notes:
        raise ValueError(f"{store.folder.root} holds no matrix to move on")
    old_years = current.notes["years"]
    if last_year == old_years[-1] and current.notes["rolled"]:
        return current.read("changes")
    if last_year <= old_years[-1]:
        raise ValueError(
            f"the stored matrix already reaches fiscal year {old_years[-1]}"
        )

    new_years = range(last_year - len(old_years) + 1, last_year + 1)
    added_years = range(max(new_years[0], old_years[-1] + 1), last_year + 1)
    expired_years = [year for year in old_years if year not in new_years]
    with store.publish() as release:
        release.write_parts(
            "yearly_counts",
            _count_by_fiscal_year(transactions, added_years),
            col("fiscal_year"),
            replacing=expired_years,
        )
        counts_df = current.read("yearly_counts").unionByName(
            release.read("yearly_counts", added_years)
        )
        changes_df = release.write(
            "changes", _compare_periods(counts_df, old_years, list(new_years))
        )
        active_df = changes_df.filter(col("new_rows") > 0)
        release.write(
            "matrix", active_df.select(*_KEY_COLUMNS, col("new_rows").alias("n_rows"))
        )
        release.notes.update(years=list(new_years), rolled=True)
    return changes_df


def _count_by_fiscal_year(transactions: DataFrame, years: range) -> DataFrame:
    return (
        Period.fiscal(years[0], years[-1])
        .of(transactions)
        .filter(col("contract_name").isNotNull())
        .groupBy(*_KEY_COLUMNS, fiscal_year().alias("fiscal_year"))
        .agg(count("*").alias("n_rows"))
        .dropna()
    )


def _compare_periods(
    counts_df: DataFrame, old_years: list[int], new_years: list[int]
) -> DataFrame:
    year = col("fiscal_year")
    status = (
        when(col("old_rows") == 0, "added")
        .when(col("new_rows") == 0, "dropped")
        .otherwise("kept")
    )
    return (
        counts_df.groupBy(_KEY_COLUMNS)
        .agg(
            sum_counts("n_rows", where=year.isin(old_years)).alias("old_rows"),
            sum_counts("n_rows", where=year.isin(new_years)).alias("new_rows"),
        )
        .withColumn("status", status)
    )
