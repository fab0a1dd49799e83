"""Tests for the corpus pipeline. The documents and the credential they contain are synthetic."""

import time

import pytest
from pyspark.sql.functions import expr
from tokenizers import Tokenizer

import corpus_pipeline
from spendscope.llm.queries import BYTE_TOKENIZER
from spendscope.llm.secret_scan import find_secrets
from spendscope.llm.tables import write_aside
from spendscope.llm.tokenizing import resolve_tokenizer_path
from tests.llm.corpora import (
    assert_columns_preserved,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import collect_sorted_rows


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), "xx") for n in range(300)]
    long_text = generate_text(300, 3000)
    text_with_secret = f"{generate_text(301, 200)} password=madeup123"
    dirty_rows = [
        (300, generate_text(1, 50, "αβγδεζηθ"), None),
        (301, None, None),
        (302, "", "xx"),
        (303, clean_rows[0][1].upper(), "xx"),
        (304, long_text, "xx"),
        (305, f"{long_text} more", "xx"),
        (306, text_with_secret, None),
        (None, generate_text(302, 100), "xx"),
        clean_rows[1],
    ]
    ids, texts, langs = zip(*clean_rows, *dirty_rows)
    docs = input_df = with_conflicting_columns(documents(spark, texts, ids, lang=langs))
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    dropped_ids = {}
    for name, stage in filter_stages:
        ids_before = set(collect_sorted_rows(docs, "doc_id"))
        docs = write_aside(stage(spark, docs, str(tmp_path)), name)
        assert_columns_preserved(docs, input_df)
        dropped_ids[name] = sorted(
            n for (n,) in ids_before - set(collect_sorted_rows(docs, "doc_id"))
        )
    assert list(dropped_ids.values()) == [[300, 301, 302], [0], [305], []]

    token_ids_by_doc = {}
    for doc_id, _, piece_token_ids in collect_sorted_rows(
        pack_stage(spark, docs, str(tmp_path)), "doc_id", "piece", "ids"
    ):
        token_ids_by_doc.setdefault(doc_id, []).extend(piece_token_ids)
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(BYTE_TOKENIZER))
    decoded = {
        doc_id: tokenizer.decode(token_ids[:-1])
        for doc_id, token_ids in token_ids_by_doc.items()
    }
    assert decoded == dict(collect_sorted_rows(docs, "doc_id", "text"))
    assert decoded[306] == text_with_secret.replace("password=madeup123", "[REDACTED]")


@pytest.mark.parametrize(
    "name, kept",
    [
        ("language_id", [None, 3, 3, 4, 5]),
        ("exact_dedup", [None, 2, 3, 4, 5]),
        ("simhash_near_dedup", [None, 1, 3, 4, 5]),
        ("secret_scan", [None, 1, 2, 3, 3, 4, 5]),
        ("best_fit_packing", [None, 1, 2, 3, 3, *[4] * 50, 5]),
    ],
)
def test_each_stage_handles_edge_case_rows_in_isolation(spark, name, kept):
    """The last text has an invalid UTF-8 byte appended."""
    texts = ["no id", None, "", "twice", "twice", " word" * 101_000, "broken"]
    docs = documents(
        spark, texts, [None, 1, 2, 3, 3, 4, 5], lang=[None, "xx"] * 3 + ["xx"]
    )
    malformed_text = expr("if(doc_id = 5, text || string(X'FF'), text)")
    docs = with_conflicting_columns(docs.withColumn("text", malformed_text))
    result_df = write_aside(dict(corpus_pipeline.STAGES)[name](spark, docs, ""), name)
    assert [doc_id for (doc_id,) in collect_sorted_rows(result_df, "doc_id")] == kept


def test_masking_time_is_comparable_to_scan_time_on_large_document(spark):
    separator = "\ufeffé😀 some other words "
    docs = documents(spark, [f"{'0f' * 16}{separator}" * 20_000])
    start = time.perf_counter()
    assert len(find_secrets(docs).first().spans) >= 20_000
    scan_seconds = time.perf_counter() - start
    assert (
        corpus_pipeline.mask_secrets(spark, docs, "").first().text
        == f"[REDACTED]{separator}" * 20_000
    )
    assert time.perf_counter() - start < 5 * scan_seconds


def test_pipeline_handles_empty_input(spark, tmp_path):
    documents(spark, [], lang=[]).write.parquet(str(tmp_path / "documents.parquet"))
    spark.conf.unset(corpus_pipeline.ARROW_BATCH_BYTES_CONF)
    packed_df = corpus_pipeline.run(spark, str(tmp_path))
    assert (
        packed_df.isEmpty()
        and spark.conf.get(corpus_pipeline.ARROW_BATCH_BYTES_CONF, None) is None
    )
    assert {"doc_id", "ids", "sequence_id", "offset"} <= set(packed_df.columns)
