from pathlib import Path
from urllib.parse import urlparse

import pytest

from spendscope.llm.tables import write_aside, run_checkpointed_steps
from spendscope.workspace import get_shared_folder
from tests.support import collect_sorted_rows


def list_folders_with_prefix(spark, prefix):
    folders = Path(urlparse(get_shared_folder(spark)).path).glob(f"{prefix}*")
    return sorted(folder.name.split("-")[0] for folder in folders)


def doubled(rows):
    return rows.selectExpr("2 * id AS id")


def test_only_input_and_final_checkpoint_are_retained(spark):
    input_df = write_aside(spark.range(3), "doubled_0")
    result = run_checkpointed_steps(
        input_df, [(f"doubled_{n}", doubled) for n in (1, 2, 3)]
    )
    assert collect_sorted_rows(result) == [(0,), (8,), (16,)]
    assert list_folders_with_prefix(spark, "doubled_") == ["doubled_0", "doubled_3"]


def test_failed_step_preserves_previous_checkpoint(spark):
    def failing_step(rows):
        return rows.filter("raise_error('the step failed') IS NULL")

    with pytest.raises(Exception, match="the step failed"):
        run_checkpointed_steps(
            spark.range(3), [("sound", doubled), ("failing", failing_step)]
        )
    assert list_folders_with_prefix(spark, "sound") == ["sound"]
