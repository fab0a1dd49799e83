"""Detect and redact credentials in text, using a trigram index and only built-in Spark functions.

Each rule's regex is compiled to a Boolean trigram query and evaluated only on the candidate
documents that the index returns. A rule with no required trigram is evaluated on every document.
"""

import codecs
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    coalesce,
    col,
    concat,
    decode,
    element_at,
    encode,
    greatest,
    inline,
    lit,
    octet_length,
    regexp_extract_all,
    size,
    sort_array,
    spark_partition_id,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from spendscope.llm import trigrams
from spendscope.llm.columns import bind_once, null_to_empty, prefix_scan
from spendscope.llm.tables import SideTable


@dataclass(frozen=True)
class SecretRule:
    """A rule that detects one kind of secret as leftmost, non-overlapping Java regex matches.

    A match is dropped if its capture ``group`` has fewer than ``min_length`` characters. The
    pattern must not match the empty string.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


# Password and token assignments, access key ids, and long hexadecimal values.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
        r"([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Publicly documented key and token formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----"
        r"(?:[A-Za-z0-9+/=\s]++-----END [A-Z ]{0,20}PRIVATE KEY-----)?",
    ),
    SecretRule("github_token", r"\bgh[opsur]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe_key", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("google_key", r"\bAIza[A-Za-z0-9_-]{35}"),
    SecretRule("web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]{1,64}:[^\s/@]{3,128}@"),
)
SECRET_RULES = BASE_RULES + FORMAT_RULES
REDACTION_MASK = "[REDACTED]"


def find_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Return each row's ``doc_id`` and ``spans``, an array of ``kind``, ``start`` and ``end``.

    A span covers a full match, as zero-based code point offsets with an exclusive end. Spans are
    sorted by start and then by rule, and spans from different rules may overlap. Texts are never
    truncated, and null or empty texts have no spans. Rows with duplicate ids each get their own
    spans. Other columns are ignored, and empty input gives an empty result.

    ``index`` may be a prebuilt `trigrams.build_index` of ``docs`` that covers the rules' trigrams.
    """
    return _with_secret_spans(docs.select("doc_id", "text"), rules, index).select(
        "row.doc_id", "spans"
    )


def redact_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = SECRET_RULES,
    mask: str = REDACTION_MASK,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each run of overlapping secrets in ``text`` with a single ``mask``.

    All rows and columns are preserved. If ``docs`` has ``length_column``, it is updated for
    redacted rows. Rows without secrets are unchanged, including nulls. Runtime is linear in the
    text length and number of secrets. Duplicate rows are each redacted, and empty input gives an
    empty result.
    """
    row, spans = col("row"), col("spans")

    def with_text(text: Column) -> Column:
        updated_row = row.withField("text", text)
        if length_column not in docs.columns:
            return updated_row
        length = F.length(text).cast(docs.schema[length_column].dataType)
        return updated_row.withField(length_column, length)

    redacted = when(
        size(spans) > 0, bind_once(_mask_spans(row["text"], spans, mask), with_text)
    )
    # Expand the struct with a generator so it is evaluated once rather than once per column.
    return _with_secret_spans(docs, rules, None).select(
        inline(array(coalesce(redacted, row)))
    )


def _with_secret_spans(
    docs: DataFrame, rules: Sequence[SecretRule], index: DataFrame | None
) -> DataFrame:
    """Return each input row as a ``row`` struct alongside its secret ``spans``."""
    queries = {rule: trigrams.build_trigram_query(rule.pattern) for rule in rules}
    indexed_queries = {
        rule: query for rule, query in queries.items() if query != trigrams.MATCH_ALL
    }
    rows = docs.select(*trigrams.posting_position("doc_id"), struct("*").alias("row"))
    if indexed_queries:
        if index is None:
            index = trigrams.build_index(
                docs, trigrams.collect_trigrams(indexed_queries.values())
            )
        candidates = SideTable.of(
            trigrams.search(index, list(indexed_queries.values()))
        )
        rows = candidates.join_few(
            rows.withColumn("task", spark_partition_id()),
            ["block", "bit"],
            spread_by=["task"],
        )

    is_candidate = {
        rule: substring("hits", pos, 1) == "1"
        for pos, rule in enumerate(indexed_queries, 1)
    }
    spans_per_rule = (
        when(
            is_candidate.get(rule, lit(True)),
            _find_verified_spans(null_to_empty("row.text"), rule, rule_index),
        ).otherwise(array())
        for rule_index, rule in enumerate(rules)
    )
    spans = transform(
        sort_array(concat(*spans_per_rule)),
        lambda span: struct(
            *(span[name].alias(name) for name in ("kind", "start", "end"))
        ),
    )
    return rows.select("row", spans.alias("spans"))


def _find_verified_spans(text: Column, rule: SecretRule, rule_index: int) -> Column:
    """Return a rule's match spans, with end offsets from a prefix sum of gap and match lengths."""
    pattern = lit(rule.pattern)

    def build_span(match: Column, end: Column) -> Column:
        return struct(
            (end - F.length(match)).alias("start"),
            lit(rule_index).alias("rule"),
            end.alias("end"),
            lit(rule.kind).alias("kind"),
        )

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(matches))
        segment_lengths = zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        ends = F.slice(
            prefix_scan(segment_lengths, lambda a, b: a + b), 2, size(matches)
        )
        valid_spans = zip_with(
            zip_with(matches, ends, build_span),
            regexp_extract_all(text, pattern, rule.group),
            lambda span, secret: when(F.length(secret) >= rule.min_length, span),
        )
        return when(size(matches) > 0, array_compact(valid_spans)).otherwise(array())

    return bind_once(regexp_extract_all(text, pattern, 0), locate_matches)


def _mask_spans(text: Column, spans: Column, mask: str) -> Column:
    """Mask the spans, slicing fixed-width UTF-32 because UTF-8 substrings scan from the start."""

    def build_masked_text(precomputed: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            segment = substring(precomputed["chars"], 4 * start + 1, 4 * (end - start))
            return decode(concat(lit(codecs.BOM_UTF32_BE), segment), "UTF-32")

        def emit_gap_and_mask(span: Column, span_index: Column) -> Column:
            start = precomputed["covered_to"][span_index]
            end = span["start"]
            return when(start <= end, concat(slice_text(start, end), lit(mask)))

        suffix = slice_text(
            element_at(precomputed["covered_to"], -1), octet_length(text)
        )
        return concat(array_join(transform(spans, emit_gap_and_mask), ""), suffix)

    running_max_end = prefix_scan(spans["end"], lambda a, b: greatest(a, b)).alias(
        "covered_to"
    )
    return bind_once(
        struct(encode(text, "UTF-32").alias("chars"), running_max_end),
        build_masked_text,
    )
