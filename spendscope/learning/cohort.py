"""Cohort, label and feature definitions for the classifiers."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, count_if, when

from spendscope.functions.dates import fiscal_year
from spendscope.functions.money import spend
from spendscope.periods import ARCHIVE_YEARS, Period

LABEL = "vaccine"

# The kernel and nearest-neighbour classifiers use BASIC_FEATURES, the linear classifier uses
# LINEAR_FEATURES, and STUDY_FEATURES are the candidates for feature selection.
BASIC_FEATURES = ("naics_description", "funding_agency_name", "vendor_name")
LINEAR_FEATURES = (
    "vendor_name",
    "funding_agency_name",
    "contracting_agency_name",
    "naics_description",
)
STUDY_FEATURES = (
    "vendor_name",
    "funding_agency_name",
    "contracting_agency_name",
    "product_or_service_description",
    "naics_description",
)
STUDY_COLUMNS = ("date_signed", *STUDY_FEATURES, "description_of_requirement")


@dataclass(frozen=True)
class Cohort:
    """One department's purchases of one product, labelled by a regular expression."""

    product_code: str
    department: str
    keyword: str

    def contains(self) -> Column:
        """Return a null-safe predicate for whether a transaction belongs to the cohort."""
        matches_product = col("product_or_service_code").eqNullSafe(self.product_code)
        return matches_product & col("funding_department_name").eqNullSafe(
            self.department
        )

    def label(self) -> Column:
        """Return 1 if the keyword matches anywhere in the description, else 0 (including nulls)."""
        return when(col("description_of_requirement").rlike(self.keyword), 1).otherwise(
            0
        )

    def labelled(self, transactions: DataFrame) -> DataFrame:
        """Filter transactions to the cohort and add the label column."""
        return transactions.filter(self.contains()).withColumn(LABEL, self.label())

    def examples(
        self,
        transactions: DataFrame,
        features: Sequence[str],
        *extra_cols: Column | str
    ) -> DataFrame:
        """Select the id, features, label and ``extra_cols`` of cohort rows with no null features."""
        complete_df = self.labelled(transactions).dropna(subset=list(features))
        return complete_df.select("txn_id", *features, LABEL, *extra_cols)

    def study_table(
        self, transactions: DataFrame, test_years: Period = ARCHIVE_YEARS
    ) -> DataFrame:
        """Return labelled cohort rows with a non-null date, description and `STUDY_FEATURES`.

        ``test_year`` is the fiscal year for rows signed in ``test_years``, and null otherwise.
        """
        return (
            self.labelled(transactions)
            .dropna(subset=list(STUDY_COLUMNS))
            .select(
                "txn_id",
                "date_signed",
                *STUDY_FEATURES,
                LABEL,
                "description_of_requirement"
            )
            .withColumn("test_year", when(test_years.contains(), fiscal_year()))
        )

    def spend_by(self, transactions: DataFrame, *group_cols: Column | str) -> DataFrame:
        """Aggregate row counts and spend for the cohort and its positives. Supports streaming."""
        is_positive = col(LABEL) == 1
        return (
            self.labelled(transactions)
            .groupBy(*group_cols)
            .agg(
                count("*").alias("n_rows"),
                spend().alias("cohort_spend"),
                count_if(is_positive).alias("vaccine_rows"),
                spend(where=is_positive).alias("vaccine_spend"),
            )
        )


# Drug purchases funded by Health and Human Services, with vaccines labelled by keyword.
DRUG_PURCHASES = Cohort("6505", "HEALTH AND HUMAN SERVICES, DEPARTMENT OF", "VACCINE")
