"""A trigram inverted index, and Boolean queries over it derived from regular expressions.

A text can match ``api_?key`` only if it contains the trigrams ``api`` and ``key`` plus those of
one of the two variants in between (Cox, 2012). Trigrams are three bytes of the text with A-Z
lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterable, Sequence
from dataclasses import dataclass
from re import _parser as syntax

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    col,
    collect_list,
    explode,
    greatest,
    length,
    lit,
    map_from_entries,
    sequence,
    shiftright,
    struct,
    substring,
    zeroifnull,
)

from spendscope.llm.columns import lower_ascii, null_to_empty, single_bit

# Maximum number of literal strings that a pattern segment may expand to.
_MAX_EXPANSIONS = 12
_WINDOW_BYTES = 1024
_REPEAT_OPCODES = (syntax.MAX_REPEAT, syntax.MIN_REPEAT, syntax.POSSESSIVE_REPEAT)
# Syntax that Java parses differently from Python: nested or intersected character classes, octal
# escapes, and the Unicode-case and free-spacing flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\[(?:\\.|[^]])*\[|&&|\\0|\(\?[a-zA-Z]*[uUx]")


@dataclass(frozen=True)
class TrigramQuery:
    """An AND or OR of trigrams and subqueries. An empty AND matches every text."""

    needs_all: bool
    terms: tuple[str | TrigramQuery, ...]

    def as_sql(self, postings: str) -> str:
        """Return SQL that combines the trigram bitmaps in the ``postings`` map with AND and OR."""
        bitmaps = (
            (
                term.as_sql(postings)
                if isinstance(term, TrigramQuery)
                else f"coalesce({postings}[string(X'{term.encode().hex()}')], 0L)"
            )
            for term in self.terms
        )
        return f"({(' & ' if self.needs_all else ' | ').join(bitmaps) or '-1L'})"


MATCH_ALL = TrigramQuery(True, ())


def build_trigram_query(pattern: str) -> TrigramQuery:
    """Build a query that every matching text satisfies; `MATCH_ALL` if no trigram is required."""
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _sequence_query(syntax.parse(pattern))
    except re.error:
        return MATCH_ALL


def posting_position(doc_id: Column | str) -> tuple[Column, Column]:
    """Return a document's block of 64 ids and its bit within that block.

    Duplicate ids share a bit, and a null id is treated as 0. This can only add false positives.
    """
    numeric_id = zeroifnull(doc_id).cast("long")
    return shiftright(numeric_id, 6).alias("block"), single_bit(
        numeric_id.bitwiseAND(63)
    ).alias("bit")


def build_index(docs: DataFrame, trigrams: Collection[str] | None = None) -> DataFrame:
    """Build a ``docs`` bitmap per ``trigram`` and ``block``, optionally only for ``trigrams``.

    Posting lists are split into blocks so that frequent trigrams do not skew the aggregation.
    """
    data, start = col("data"), col("start")

    def explode_offsets(step: int) -> Column:
        last_offset = greatest(length(data) - 2, lit(1))
        return explode(sequence(lit(1), last_offset, lit(step))).alias("start")

    lowercase_bytes = lower_ascii(null_to_empty("text")).cast("binary")
    occurrences = (
        docs.select(*posting_position("doc_id"), lowercase_bytes.alias("data"))
        .select("*", explode_offsets(_WINDOW_BYTES))
        .select("block", "bit", substring(data, start, _WINDOW_BYTES + 2).alias("data"))
        .select("*", explode_offsets(1))
        .select(
            "block", "bit", substring(data, start, 3).cast("string").alias("trigram")
        )
    )
    if trigrams is not None:
        occurrences = occurrences.filter(col("trigram").isin(sorted(trigrams)))
    return occurrences.groupBy("trigram", "block").agg(bit_or("bit").alias("docs"))


def search(index: DataFrame, queries: Sequence[TrigramQuery]) -> DataFrame:
    """Return each candidate's ``block``, ``bit`` and ``hits``, a string with a 0 or 1 per query."""
    is_query_trigram = col("trigram").isin(sorted(collect_trigrams(queries)))
    postings = map_from_entries(collect_list(struct("trigram", "docs"))).alias(
        "postings"
    )
    bitmaps = ", ".join(query.as_sql("postings") for query in queries)
    return (
        index.filter(is_query_trigram)
        .groupBy("block")
        .agg(postings)
        .selectExpr("block", f"array({bitmaps}) AS bitmaps")
        .selectExpr("*", "explode(sequence(0, 63)) AS place")
        .selectExpr(
            "*",
            "concat_ws('', transform(bitmaps, b -> string(getbit(b, place)))) AS hits",
        )
        .filter(col("hits").contains("1"))
        .select("block", single_bit(col("place")).alias("bit"), "hits")
    )


def collect_trigrams(terms: Iterable[str | TrigramQuery]) -> set[str]:
    """Return all trigrams referenced by ``terms``, including those in nested queries."""
    return set().union(
        *({t} if isinstance(t, str) else collect_trigrams(t.terms) for t in terms)
    )


def _and_query(terms: Iterable[str | TrigramQuery]) -> TrigramQuery:
    return TrigramQuery(
        True, tuple(term for term in dict.fromkeys(terms) if term != MATCH_ALL)
    )


def _or_query(queries: Iterable[TrigramQuery]) -> TrigramQuery:
    alternatives = tuple(dict.fromkeys(queries))
    return MATCH_ALL if MATCH_ALL in alternatives else TrigramQuery(False, alternatives)


def _literals_query(literals: set[str]) -> TrigramQuery:
    return _or_query(
        _and_query(literal[start : start + 3] for start in range(len(literal) - 2))
        for literal in sorted(literals)
    )


def _sequence_query(items: Iterable[tuple]) -> TrigramQuery:
    """AND together the queries for each expandable segment and for the items between segments."""
    clauses, segment = [], {""}
    for item in items:
        expansions = _spellings(*item)
        extended = _concat_expansions([segment, expansions])
        if extended is None:
            clauses += [
                _literals_query(segment),
                MATCH_ALL if expansions else _item_query(*item),
            ]
        segment = extended or expansions or {""}
    return _and_query([*clauses, _literals_query(segment)])


def _item_query(opcode: int, operand) -> TrigramQuery:
    if opcode is syntax.SUBPATTERN or (opcode in _REPEAT_OPCODES and operand[0] > 0):
        return _sequence_query(operand[-1])
    if opcode is syntax.BRANCH:
        return _or_query(map(_sequence_query, operand[1]))
    return MATCH_ALL


def _spellings(opcode: int, operand) -> set[str] | None:
    """Expand an item to its lowercased matches; None if too many or not printable ASCII."""
    if opcode is syntax.LITERAL:
        return {chr(operand).lower()} if 0x20 <= operand < 0x7F else None
    if opcode in (syntax.AT, syntax.ASSERT, syntax.ASSERT_NOT):
        return {""}
    if opcode is syntax.SUBPATTERN:
        return _expand_sequence(operand[-1])
    if opcode is syntax.IN:
        return _union_expansions([_spellings(*member) for member in operand])
    if opcode is syntax.BRANCH:
        return _union_expansions([_expand_sequence(branch) for branch in operand[1]])
    if opcode in _REPEAT_OPCODES and operand[1] <= _MAX_EXPANSIONS:
        min_count = operand[0]
        max_count = operand[1]
        body = _expand_sequence(operand[2])
        return _union_expansions(
            [_concat_expansions([body] * n) for n in range(min_count, max_count + 1)]
        )
    return None


def _expand_sequence(items: Iterable[tuple]) -> set[str] | None:
    return _concat_expansions([_spellings(*item) for item in items])


def _concat_expansions(parts: list[set[str] | None]) -> set[str] | None:
    expansions = {""}
    for part in parts:
        if part is None or len(expansions) * len(part) > _MAX_EXPANSIONS:
            return None
        expansions = {prefix + suffix for prefix in expansions for suffix in part}
    return expansions


def _union_expansions(alternatives: list[set[str] | None]) -> set[str] | None:
    if None in alternatives:
        return None
    expansions = set().union(*alternatives)
    return expansions if len(expansions) <= _MAX_EXPANSIONS else None
