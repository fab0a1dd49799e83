"""Physical plan checks for the corpus reports, covering intermediate tables and final results."""

import pytest

from spendscope import cli
from spendscope.llm import queries
from tests.llm.corpora import documents, generate_text
from tests.support import (
    assert_plan_scales,
    inspecting_stored_plans,
    get_physical_plan,
    collect_sorted_rows,
)

BUILT_IN_ONLY_QUERIES = [
    queries.exact_duplicates,
    queries.line_dedup,
    queries.quality_verdicts,
    queries.secret_report,
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    corpus_dir = tmp_path_factory.mktemp("corpus")
    texts = [generate_text(1, 60), generate_text(1, 60), generate_text(1, 61)]
    documents(spark, texts).write.parquet(f"{corpus_dir}/documents.parquet")
    return str(corpus_dir)


@pytest.mark.parametrize("query", BUILT_IN_ONLY_QUERIES)
def test_plans_need_no_python_udfs_or_broadcasts(
    spark, data_dir, shuffled_joins, query
):
    with inspecting_stored_plans(assert_plan_scales):
        assert_plan_scales(get_physical_plan(query(spark, data_dir)))


def test_reports_run_as_cli_subcommands(spark, data_dir, tmp_path):
    argv = ["exact_duplicates", data_dir, "--save", f"{tmp_path}/result"]
    cli.run(spark, cli.build_parser([queries]).parse_args(argv))
    assert collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/result").filter("kept"), "doc_id"
    ) == [(1,), (2,)]
