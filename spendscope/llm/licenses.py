"""Detect licence texts and notices using dictionary-based compression.

A candidate block is a span of a document with a high density of template bigrams. Each block is
compressed with each template as a raw Zstandard dictionary, and templates are ranked by bytes
saved. The top template is verified with a word-level diff, because compression barely
distinguishes version 2 from version 3 or detects an added "not". If verification fails, the next
template is tried. Every text is scanned within its partition, without a shuffle.

A full licence is detected by its beginning, and the text that follows is then compared with the
remainder of the licence.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from difflib import SequenceMatcher
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type

from spendscope.llm.columns import sanitize_utf8
from spendscope.llm.license_templates import SPDX_TAG, TEMPLATES, LicenseTemplate
from spendscope.workspace import register_pickle_by_value

register_pickle_by_value(__name__)

# Stop words, and words that change a licence's meaning or identify a different licence.
_ARTICLES = frozenset({"a", "an", "the"})
_DECISIVE = frozenset(
    """affero except lesser nc nd neither never no noderivatives non noncommercial nor not sa
    sharealike without""".split()
)
_WORD = re.compile(r"[0-9]+(?:\.[0-9]+)+|[^\W_]+")
# Matches a trailing negation followed by at most four words of the same clause.
_DENIAL = re.compile(
    r"""(?:\b(?:not|cannot|never|neither|nor|no\s+longer)|n['’]t)[\s*#]+
    (?:(?!(?:and|but|except|only|otherwise|unless)\b)\w+[\s*#]+){0,4}\Z""",
    re.IGNORECASE | re.VERBOSE,
)
_CLAUSE_CHARS = 100
_NEW_SENTENCE = re.compile(r"\n[\s*#]*[A-Z][a-z]\Z")
# Captures one term of an SPDX expression: the leading colon or operator, and the identifier.
_SPDX_TERM = re.compile(
    r"[ \t)]*(:|(?:AND|OR|WITH)\b)[ \t(]*([\w.-]*\w\+?)", re.IGNORECASE
)
_SPDX_RANGE = re.compile(r"(-only|-or-later|\+)$", re.IGNORECASE)
_MAX_GAP_WORDS = 8
_PHRASE_WORDS = 3
_SHORT_WORDS = 16
_FINDINGS = pa.list_(
    pa.struct(
        {
            "license": pa.string(),
            "start": pa.int64(),
            "end": pa.int64(),
            "saved_bytes": pa.int32(),
            "similarity": pa.float64(),
            "differences": pa.list_(pa.string()),
            "extent": pa.string(),
        }
    )
)

Words = tuple[str, ...]


class _LicenseMatch(NamedTuple):
    """A verified template match over the word range ``[first, last)``.

    ``merit`` is the match score: the number of matching words minus missing and added words.
    """

    first: int
    last: int
    license: str
    merit: int
    saved_bytes: int
    similarity: float
    differences: list[str]
    template: int
    extent: str = "notice"


def find_licenses(
    docs: DataFrame,
    templates: Sequence[LicenseTemplate] = TEMPLATES,
    min_similarity: float = 0.85,
) -> DataFrame:
    """Return ``doc_id`` and a ``findings`` array, sorted by position, for each input row.

    Each finding has the ``license``, its ``start`` and ``end`` offsets in code points,
    ``saved_bytes``, the ``similarity`` to the template and the ``differences`` from it (``-`` for
    missing words, ``+`` for added words). Case, punctuation, line breaks and articles are ignored.
    Templates are tried in descending order of bytes saved, with ties in input order, until one
    reaches ``min_similarity`` with no difference in version or in a keyword such as "not". The
    remainder of the block is then searched again. Notices negated by their clause are skipped. An
    SPDX tag yields one finding per licence in its expression; identifiers that match no template
    are reported as written.

    ``extent`` indicates what the span, similarity and differences cover: a ``notice``, the
    ``whole`` licence including all modifications, or only its ``beginning``. ``beginning`` means
    the remainder is unknown, absent, or modified enough that overall similarity falls below
    ``min_similarity``. A notice nested inside a whole licence is reported as a separate finding.

    Texts are never truncated. Null or empty texts have no findings, and duplicate rows are
    preserved. Other columns are ignored, and empty input produces an empty result.
    """
    if min(len(_tokenize(template.text)) for template in templates) < 2:
        raise ValueError("a template needs at least two words")

    @arrow_udf(from_arrow_type(_FINDINGS))
    def licenses(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        scanner = _LicenseScanner([*templates, SPDX_TAG], min_similarity)
        for texts in batches:
            yield pa.array([scanner.scan(text.as_py()) for text in texts], _FINDINGS)

    return docs.select("doc_id", licenses(sanitize_utf8("text")).alias("findings"))


class _LicenseScanner:
    """Per-task licence scanner that holds one compressor for each template."""

    def __init__(self, templates: Sequence[LicenseTemplate], min_similarity: float):
        self._min_similarity = min_similarity
        self._licenses = [template.license for template in templates]
        self._wordings = [_tokenize(template.text) for template in templates]
        self._rests = [None if t.rest is None else _tokenize(t.rest) for t in templates]
        self._word_counts = [Counter(tokens) for tokens in self._wordings]
        self._pairs = {
            bigram for tokens in self._wordings for bigram in pairwise(tokens)
        }
        self._anchors = {
            word for w in self._wordings for word in _anchors(w, min_similarity)
        }
        self._spellings = {license.lower(): license for license in self._licenses}
        self._plain = _compressor(None)
        self._compressors = [_compressor(" ".join(tokens)) for tokens in self._wordings]
        self._stride = 2 * max(map(len, self._wordings))
        self._matches = lru_cache(2**14)(self._find_matches)

    def scan(self, text: str) -> list[tuple]:
        words = _tokenize(text)
        if self._anchors.isdisjoint(words):
            return []
        matches = [
            match._replace(first=start + match.first, last=start + match.last)
            for start, end in self._blocks(words)
            for match in self._matches(words[start:end])
        ]
        if not matches:
            return []
        spans = [
            word.span()
            for word in _WORD.finditer(text)
            if word[0].lower() not in _ARTICLES
        ]
        findings, spdx_end = [], 0
        for first, last, license, _, *evidence, _, extent in self._completed(
            matches, words
        ):
            start, end = spans[first][0], spans[last - 1][1]
            if license == SPDX_TAG.license:
                for name, spdx_start, spdx_end in self._tagged(text, start, end):
                    findings.append((name, spdx_start, spdx_end, *evidence, extent))
            elif start >= spdx_end and not _is_negated(text, start):
                findings.append((license, start, end, *evidence, extent))
        return findings

    def _tagged(
        self, text: str, start: int, end: int
    ) -> Iterator[tuple[str, int, int]]:
        """Yield each licence in an SPDX expression and its span. The first includes the tag."""
        tag_end = end
        while (term := _SPDX_TERM.match(text, end)) and (term[1] == ":") == (
            end == tag_end
        ):
            name = _SPDX_RANGE.sub("", term[2])
            offset = start if end == tag_end else term.start(2)
            end = term.end()
            if term[1].upper() != "WITH":
                yield self._spellings.get(name.lower(), name), offset, end

    def _completed(
        self, matches: list[_LicenseMatch], words: Words
    ) -> list[_LicenseMatch]:
        """Remove overlaps and extend each full licence, at most to the start of the next one."""
        completed, end = [], len(words)
        for match in reversed(_remove_overlaps(matches)):
            if self._rests[match.template] is not None:
                match, end = self._with_rest(match, words, end), match.first
            completed.append(match)
        return completed[::-1]

    def _with_rest(self, match: _LicenseMatch, words: Words, end: int) -> _LicenseMatch:
        prefix = self._wordings[match.template]
        remainder = self._rests[match.template]
        n_words = len(prefix) + len(remainder)
        if self._min_similarity > 0:
            # A longer span cannot reach the threshold even if it contains every licence word.
            end = min(
                end, match.first + math.ceil(n_words * (2 / self._min_similarity - 1))
            )
        length, n_shared, differences = _compare_remainder(
            remainder, words[match.last : end]
        )
        n_compared = len(prefix) + match.last - match.first
        similarity = (match.similarity * n_compared + 2 * n_shared) / (
            n_compared + len(remainder) + length
        )
        if not n_shared or similarity < self._min_similarity:
            return match._replace(extent="beginning")
        return match._replace(
            last=match.last + length,
            similarity=similarity,
            differences=[*match.differences, *differences],
            extent="whole",
        )

    def _blocks(self, words: Words) -> Iterator[tuple[int, int]]:
        """Yield spans of template bigrams, splitting long runs into blocks with 50% overlap."""
        runs: list[list[int]] = []
        for pos in (
            i for i, bigram in enumerate(pairwise(words)) if bigram in self._pairs
        ):
            if not runs or pos > runs[-1][1] + _MAX_GAP_WORDS:
                runs.append([max(pos - 1, 0), pos])
            runs[-1][1] = pos + 2
        for first, last in runs:
            for start in range(
                first, max(last - self._stride, first + 1), self._stride
            ):
                yield start, min(start + 2 * self._stride, last)

    def _find_matches(self, block: Words) -> list[_LicenseMatch]:
        if self._anchors.isdisjoint(block):
            return []
        data = _pad_for_compression(" ".join(block))
        baseline = len(self._plain.compress(data))
        savings = {
            i: baseline - len(self._compressors[i].compress(data))
            for i in self._viable(block)
        }
        ranked = sorted(savings, key=savings.__getitem__, reverse=True)
        results = (self._confirm(block, i, savings[i]) for i in ranked)
        best = next(filter(None, results), None)
        if best is None:
            return []
        suffix_matches = (
            match._replace(first=best.last + match.first, last=best.last + match.last)
            for match in self._matches(block[best.last :])
        )
        return [*self._matches(block[: best.first]), best, *suffix_matches]

    def _viable(self, block: Words) -> Iterator[int]:
        """Yield indices of templates whose bag-of-words similarity bound meets the threshold."""
        block_counts = Counter(block)
        for template_idx, counts in enumerate(self._word_counts):
            n_shared = sum(
                min(counts[w], block_counts[w])
                for w in counts.keys() & block_counts.keys()
            )
            if (
                2 * n_shared / (len(self._wordings[template_idx]) + n_shared)
                >= self._min_similarity
            ):
                yield template_idx

    def _confirm(
        self, block: Words, template_idx: int, saved_bytes: int
    ) -> _LicenseMatch | None:
        template_words = self._wordings[template_idx]
        first, last = _find_aligned_span(template_words, block)
        candidate = block[first:last]
        matcher = SequenceMatcher(None, template_words, candidate, autojunk=False)
        if matcher.ratio() < self._min_similarity:
            return None
        differences, score = [], len(template_words)
        for opcode, a, a_end, b, b_end in matcher.get_opcodes():
            if opcode == "equal":
                continue
            missing = template_words[a:a_end]
            added = candidate[b:b_end]
            if _changes_meaning(missing, added, template_words):
                return None
            differences += _format_diff(missing, added)
            score -= 2 * len(missing) + len(added)
        license = self._licenses[template_idx]
        similarity = matcher.ratio()
        return _LicenseMatch(
            first,
            last,
            license,
            score,
            saved_bytes,
            similarity,
            differences,
            template_idx,
        )


def _tokenize(text: str) -> Words:
    """Split text into lowercase words, dropping articles and normalising versions (3.0 to 3)."""
    words = map(str.lower, _WORD.findall(text))
    return tuple([word.removesuffix(".0") for word in words if word not in _ARTICLES])


def _pad_for_compression(content: str) -> bytes:
    """Encode and pad text, since the compressor finds no matches in the last bytes of its input."""
    return f" {content} ".encode() + bytes(range(16))


def _compressor(dict_text: str | None) -> zstandard.ZstdCompressor:
    dict_type = zstandard.DICT_TYPE_RAWCONTENT
    dictionary = zstandard.ZstdCompressionDict(
        _pad_for_compression(dict_text or ""), dict_type=dict_type
    )
    return zstandard.ZstdCompressor(level=9, dict_data=dictionary)


def _find_aligned_span(template_words: Words, block: Words) -> tuple[int, int]:
    """Return the block span covering the longest matching run and the runs aligned with it."""
    *runs, _ = SequenceMatcher(
        None, template_words, block, autojunk=False
    ).get_matching_blocks()
    if not runs:
        return 0, 0
    longest = max(runs, key=lambda run: run.size)
    aligned = [
        run
        for run in runs
        if abs(run.b - run.a - longest.b + longest.a) <= _MAX_GAP_WORDS
    ]
    return aligned[0].b, aligned[-1].b + aligned[-1].size


def _compare_remainder(
    remainder: Words, following: Words
) -> tuple[int, int, list[str]]:
    """Align the following words with a licence's remainder.

    Return the aligned length, the number of matching words and the differences. The alignment ends
    at the remainder's last word or at the last shared phrase, because unrelated trailing text also
    matches isolated words.
    """
    if following[: len(remainder)] == remainder:
        return len(remainder), len(remainder), []
    *runs, _ = SequenceMatcher(
        None, remainder, following, autojunk=False
    ).get_matching_blocks()
    while (
        runs
        and runs[-1].size < _PHRASE_WORDS
        and runs[-1].a + runs[-1].size < len(remainder)
    ):
        runs.pop()
    differences, a, b = [], 0, 0
    for run in runs:
        differences += _format_diff(remainder[a : run.a], following[b : run.b])
        a, b = run.a + run.size, run.b + run.size
    return (
        b,
        sum(run.size for run in runs),
        differences + _format_diff(remainder[a:], ()),
    )


def _format_diff(missing: Words, added: Words) -> list[str]:
    return [
        f"{sign}{' '.join(words)}"
        for sign, words in (("-", missing), ("+", added))
        if words
    ]


def _changes_meaning(missing: Words, added: Words, template_words: Words) -> bool:
    """Check for any word missing from a short notice, a missing number or a changed keyword."""
    if missing and len(template_words) < _SHORT_WORDS:
        return True
    return any(word[0].isdigit() for word in missing) or not _DECISIVE.isdisjoint(
        missing + added
    )


def _remove_overlaps(matches: list[_LicenseMatch]) -> list[_LicenseMatch]:
    """Return the best disjoint matches in order, since overlapping blocks can yield duplicates."""
    selected, covered = [], set()
    for match in sorted(matches, key=lambda match: -match.merit):
        if covered.isdisjoint(range(match.first, match.last)):
            covered.update(range(match.first, match.last))
            selected.append(match)
    return sorted(selected)


def _anchors(template_words: Words, min_similarity: float) -> list[str]:
    """Return the longest words, one more than a match may omit, so every match contains one."""
    n_required = math.floor(len(template_words) * min_similarity / (2 - min_similarity))
    max_missing = (
        len(template_words) - n_required if len(template_words) >= _SHORT_WORDS else 0
    )
    return sorted(template_words, key=len, reverse=True)[: max_missing + 1]


def _is_negated(text: str, start: int) -> bool:
    window_start = max(start - _CLAUSE_CHARS, 0)
    starts_sentence = _NEW_SENTENCE.search(text, window_start, start + 2)
    return not starts_sentence and _DENIAL.search(text, window_start, start) is not None
