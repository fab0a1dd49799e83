"""Predefined reports that run each operator on a directory's full ``documents`` or ``pages`` table."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
    transform,
)

from spendscope.llm import (
    exact_dedup,
    licenses,
    packing,
    quality,
    secret_scan,
    simhash,
    warc,
)
from spendscope.llm.bpe import BytePairCodec
from spendscope.llm.collocations import find_collocations
from spendscope.llm.language import LanguageIdentifier
from spendscope.llm.likelihood import LanguageModel, read_vocabulary
from spendscope.llm.line_dedup import drop_duplicate_lines
from spendscope.llm.search import SearchIndex
from spendscope.llm.tokenizing import resolve_tokenizer_path
from spendscope.sources.tables import read_parquet, table_path
from spendscope.workspace import new_workspace_path

BYTE_TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"
PIECE_VOCABULARY = "piece_bpe_32k.model"


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on two thirds of the documents.

    The remaining third is flagged ``held_out`` to measure how well the model generalises.
    """
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 3).eqNullSafe(1)
    predictions = LanguageIdentifier.fit(docs.filter(~held_out)).identify(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), *predictions.columns[1:]
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that are exact or near duplicates of a line in an earlier document."""
    return drop_duplicate_lines(_read_documents(spark, data_dir))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the licences declared in each document, with their locations and wording as JSON."""
    findings = col("findings")
    return licenses.find_licenses(_read_documents(spark, data_dir)).select(
        "doc_id",
        size(findings).cast("long").alias("n_findings"),
        array_join(sort_array(array_distinct(findings["license"])), ",").alias(
            "licenses"
        ),
        to_json(findings).alias("findings"),
    )


def best_fit_packing(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack document pieces into 2,048-token sequences, heuristically minimizing the sequence count."""
    tokenizer_path = resolve_tokenizer_path(BYTE_TOKENIZER, tokenizer_dir)
    pieces = packing.chunk_documents(
        _read_documents(spark, data_dir), tokenizer_path, with_ids=False
    )
    return packing.pack_pieces(pieces)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the secrets in each document, with a digest of the base-rule matches."""
    spans = col("spans")
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    def format_spans(span_array: Column) -> Column:
        formatted = transform(
            span_array, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(formatted, ",")

    return secret_scan.find_secrets(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint and the minimum id in its connected component."""
    components = simhash.find_near_duplicates(_read_documents(spark, data_dir))
    return components.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's duplicate group size and the id to keep, ignoring ASCII case."""
    return exact_dedup.find_exact_duplicates(_read_documents(spark, data_dir))


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, and hash its token ids and decoded text."""
    codec = BytePairCodec(spark, resolve_tokenizer_path(WORD_TOKENIZER, tokenizer_dir))
    encoded = _read_documents(spark, data_dir).select(
        "doc_id", codec.encode("text").alias("ids")
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2(codec.decode("ids"), 256).alias("decoded_sha256"),
    )


def warc_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write all pages to WARC, storing duplicates as revisit records, and read the records back."""
    pages = read_parquet(
        spark, table_path(data_dir, "pages"), ["page_id", "url", "html"]
    )
    archive_dir = output_dir or new_workspace_path(spark, "warc")
    warc.write_archives(pages, archive_dir)
    return warc.read_archives(spark, archive_dir).drop("url", "payload")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's text statistics and a keep flag based on the rules' weighted votes."""
    scored, _ = quality.score_quality(_read_documents(spark, data_dir))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return scored.select(
        "doc_id", *count_columns, "base_failed", "kept", "quality", "objections"
    )


def document_likelihoods(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Score each document's likelihood over all subword segmentations and under a word-count model.

    Both models are trained on 90% of the documents, and the rest are flagged ``held_out``.
    """
    docs = _read_documents(spark, data_dir)
    held_out = (crc32(col("doc_id").cast("string")) % 10).eqNullSafe(0)
    vocabulary = read_vocabulary(
        resolve_tokenizer_path(PIECE_VOCABULARY, tokenizer_dir)
    )
    model = LanguageModel.fit(docs.filter(~held_out), vocabulary)
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten documents by BM25 score for each item in the ``benchmark`` table."""
    items = read_parquet(spark, table_path(data_dir, "benchmark"), ["item_id", "text"])
    return SearchIndex.build(_read_documents(spark, data_dir)).search(items)


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 2,000 bigram and trigram collocations per language by association score."""
    return find_collocations(_read_documents(spark, data_dir))


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_parquet(spark, table_path(data_dir, "documents"), ["doc_id", "text"])
