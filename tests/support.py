"""Helpers for building small test inputs and comparing results with DuckDB. All records are synthetic."""

from contextlib import contextmanager
from datetime import date
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.classic.dataframe import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from spendscope.schemas import TRANSACTION_COLUMNS, TRANSACTION_SCHEMA
from spendscope.sources.store import Release

HEALTH = "HEALTH AND HUMAN SERVICES, DEPARTMENT OF"
DEFAULT_ADDRESSABILITY_KEY = "6505_325412_FALSE_FALSE_FALSE_FALSE_FALSE"
EXPORT_HEADER = "\t".join(TRANSACTION_COLUMNS)


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def make_transaction(
    txn_id, signed_date="2015-01-15", amount="1.00", contract=None, **columns
):
    """Build a health-department drug purchase with no flags set; ``columns`` overrides the defaults."""
    return {
        **dict.fromkeys(TRANSACTION_COLUMNS),
        "txn_id": txn_id,
        "date_signed": signed_date and date.fromisoformat(signed_date),
        "dollars_obligated": amount and Decimal(amount),
        "contract_name": contract,
        "product_or_service_code": "6505",
        "naics_code": "325412",
        "funding_department_name": HEALTH,
        **columns,
    }


def export_line(row):
    return "\t".join(
        "" if row[name] is None else str(row[name]) for name in TRANSACTION_COLUMNS
    )


def create_df(spark, rows, schema=TRANSACTION_SCHEMA):
    return spark.createDataFrame(pa.Table.from_pylist(rows, to_arrow_schema(schema)))


def columns(spark, **values):
    return spark.createDataFrame(pa.table(values))


def write_parquet(path, rows, schema=TRANSACTION_SCHEMA):
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(rows, to_arrow_schema(schema)), path)
    return str(path)


def count_stored_rows(folder):
    """Return the total row count of all Parquet part files under ``folder``, including superseded ones."""
    return sum(
        pq.read_metadata(path).num_rows for path in Path(folder).rglob("part-*.parquet")
    )


def write_lines(path, *lines):
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes("\n".join(lines).encode())
    return str(path)


def collect_sorted_rows(table, *column_names):
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    return sort_rows((table.select(*column_names) if column_names else table).collect())


def sort_rows(rows):
    return sorted(map(tuple, rows), key=lambda row: [(v is not None, v) for v in row])


def connect_database(data_dir):
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
    return connection


def assert_matches_sql(result, sql, data_dir):
    expected = connect_database(data_dir).sql(sql)
    assert result.columns == expected.columns
    actual_rows = collect_sorted_rows(result)
    expected_rows = sort_rows(expected.fetchall())
    assert len(actual_rows) == len(expected_rows)
    for row, expected_row in zip(actual_rows, expected_rows):
        assert row == tuple(
            pytest.approx(v, rel=1e-12) if type(v) is float else v for v in expected_row
        )


def get_physical_plan(table):
    return table._jdf.queryExecution().executedPlan().toString()


def get_recent_plans(spark, n_plans=20):
    """Return the physical plans of the most recent SQL executions, including writes."""
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    executions = (
        spark._jsparkSession.sharedState()
        .statusStore()
        .executionsList()
        .takeRight(n_plans)
    )
    return [
        executions.apply(n).physicalPlanDescription() for n in range(executions.size())
    ]


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name, None) for name in values}
    try:
        for name, value in values.items():
            spark.conf.set(name, value)
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def inspecting_stored_plans(inspect):
    """Call ``inspect`` with the physical plan of every DataFrame checkpointed or written in the block."""

    def with_plan_inspection(method):
        def wrapper(table, *args):
            inspect(get_physical_plan(table))
            return method(table, *args)

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(
            DataFrame, "checkpoint", with_plan_inspection(DataFrame.checkpoint)
        )
        patch.setattr(
            DataFrame, "write", property(with_plan_inspection(DataFrame.write.fget))
        )
        yield


@contextmanager
def watching_collects():
    """Yield a list that records the row count of each result collected to the driver in the block."""
    row_counts = []

    def with_row_count_tracking(method):
        def wrapper(table):
            rows = method(table)
            row_counts.append(len(rows))
            return rows

        return wrapper

    with pytest.MonkeyPatch.context() as patch:
        for name in ("collect", "toArrow", "toPandas"):
            patch.setattr(
                DataFrame, name, with_row_count_tracking(getattr(DataFrame, name))
            )
        yield row_counts


def assert_plan_scales(plan):
    """Assert that the plan uses only shuffled equi-joins and built-in functions. Broadcasts must be disabled."""
    for operator in (
        "Cartesian",
        "NestedLoop",
        "BroadcastExchange",
        "Python",
        "MapIn",
        "GroupsIn",
    ):
        assert operator not in plan


@contextmanager
def stopped_before_publishing():
    """Simulate a crash in the block after the job writes its data but before it commits the release."""
    original_save = Release.save

    def fail_on_release(release, manifest_path):
        if manifest_path.startswith("releases/"):
            raise SimulatedCrash("the job was stopped")
        original_save(release, manifest_path)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="was stopped"
    ):
        patch.setattr(Release, "save", fail_on_release)
        yield
