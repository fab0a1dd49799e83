"""Test each query with a deterministic result against its reference SQL in DuckDB."""

import inspect
from functools import partial
from importlib import import_module

import pytest

from spendscope.cli import collect_queries
from spendscope.periods import TEST_PERIOD, TRAINING_PERIOD, Period
from spendscope.plans import files, signatures, signatures_sql
from tests.support import (
    assert_matches_sql,
    assert_plan_scales,
    connect_database,
    get_physical_plan,
)


def get_reference_sql(query):
    if (
        query.__module__ == files.__name__
        or "injections" in inspect.signature(query).parameters
    ):
        return None
    return getattr(
        import_module(f"{query.__module__}_sql"), query.__name__.upper(), None
    )


def in_overlapping_periods(query):
    parameters = inspect.signature(query).parameters
    return partial(
        query,
        **{
            name: OVERLAPPING_PERIODS[name]
            for name in OVERLAPPING_PERIODS
            if name in parameters
        },
    )


def between(period):
    return f"BETWEEN '{period.first}' AND '{period.last}'"


OVERLAPPING_PERIODS = {
    "training": Period.fiscal(2012, 2015),
    "test": Period.fiscal(2015, 2016),
}
QUERIES_WITH_SQL = [
    query for query in collect_queries().values() if get_reference_sql(query)
]
OVERLAPPING_PERIOD_QUERIES = [
    query for query in map(in_overlapping_periods, QUERIES_WITH_SQL) if query.keywords
]


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_sample_data(query, sample_results, sample_dir):
    assert_matches_sql(
        sample_results[query].result(), get_reference_sql(query), sample_dir
    )


@pytest.mark.parametrize("query", QUERIES_WITH_SQL)
def test_query_matches_reference_sql_on_edge_cases(query, awkward_results, awkward_dir):
    result_df = awkward_results[query].result()
    assert_matches_sql(result_df, get_reference_sql(query), awkward_dir)
    assert_plan_scales(get_physical_plan(result_df))


@pytest.mark.parametrize(
    "query", OVERLAPPING_PERIOD_QUERIES, ids=lambda query: query.func.__name__
)
def test_query_matches_reference_sql_with_custom_overlapping_periods(
    query, awkward_results, awkward_dir
):
    reference_sql = get_reference_sql(query.func)
    for default_period, custom_period in zip(
        [TRAINING_PERIOD, TEST_PERIOD], OVERLAPPING_PERIODS.values()
    ):
        reference_sql = reference_sql.replace(
            between(default_period), between(custom_period)
        )
    assert_matches_sql(awkward_results[query].result(), reference_sql, awkward_dir)


def test_inject_signatures_from_csv_matches_reference_sql(spark, awkward_dir, tmp_path):
    path = str(tmp_path / "injections.csv")
    connect_database(awkward_dir).execute(f"COPY signature_injections TO '{path}'")
    result_df = signatures.inject_signatures(spark, awkward_dir, path)
    assert_matches_sql(result_df, signatures_sql.INJECT_SIGNATURES, awkward_dir)
