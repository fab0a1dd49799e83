"""Regex matching with prefix filters for Parquet predicate pushdown.

``rlike`` cannot be pushed down to the scan, but a required prefix lets it skip row groups.
"""

import re
from functools import reduce
from operator import or_

from pyspark.sql import Column

# Quoting, control escapes and flags change how other characters parse, so no prefix is extracted.
_SYNTAX_MODIFIER_RE = re.compile(r"\\[Qc]|\(\?(?![:=!<>])")
_ESCAPE_RE = re.compile(r"\\.", re.DOTALL)
_CHAR_CLASS_RE = re.compile(r"\[\^?+[^\[\]]+\]")
_GROUP_RE = re.compile(r"\([^()]*\)")
# A start anchor followed by literal or escaped characters, none of which is optional.
_LITERAL_PREFIX_RE = re.compile(
    r"(?:\^|\\A)((?:(?:[^\\.^$|?*+()\[\]{}]|\\[!-/:-@\[-`{-~])(?![?*{]))+)"
)


def matches_regex(text: Column, pattern: str) -> Column:
    """Return ``text.rlike(pattern)``, combined with a filter on any `literal_prefixes`."""
    prefix_filters = [text.startswith(prefix) for prefix in literal_prefixes(pattern)]
    return (
        reduce(or_, prefix_filters) & text.rlike(pattern)
        if prefix_filters
        else text.rlike(pattern)
    )


def literal_prefixes(pattern: str) -> list[str]:
    """Return prefixes such that every match starts with one, or ``[]`` if not guaranteed."""
    masked = _mask_construct(_CHAR_CLASS_RE, _mask_construct(_ESCAPE_RE, pattern))
    if _SYNTAX_MODIFIER_RE.search(pattern) or "[" in masked or "]" in masked:
        return []
    while _GROUP_RE.search(masked):
        masked = _mask_construct(_GROUP_RE, masked)
    branch_offsets = [0, *(separator.end() for separator in re.finditer(r"\|", masked))]
    matches = [_LITERAL_PREFIX_RE.match(pattern, offset) for offset in branch_offsets]
    return (
        [re.sub(r"\\(.)", r"\1", match[1]) for match in matches] if all(matches) else []
    )


def _mask_construct(construct_re: re.Pattern, pattern: str) -> str:
    return construct_re.sub(lambda match: "_" * len(match[0]), pattern)
