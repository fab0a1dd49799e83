"""Shared column expressions for strings and arrays."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_prepend,
    call_function,
    coalesce,
    element_at,
    flatten,
    greatest,
    length,
    lit,
    lower,
    make_valid_utf8,
    octet_length,
    sequence,
    size,
    transform,
    translate,
    when,
    zip_with,
)

_SCAN_BLOCK = 256


def null_to_empty(text: Column | str) -> Column:
    """Replace null with the empty string."""
    return coalesce(text, lit(""))


def sanitize_utf8(text: Column | str) -> Column:
    """Apply `null_to_empty` and replace invalid UTF-8, which Python cannot decode, with U+FFFD."""
    return make_valid_utf8(null_to_empty(text))


def lower_ascii(text: Column) -> Column:
    """Lowercase A-Z and leave all other characters unchanged."""
    is_ascii = octet_length(text) == length(text)
    translated = translate(text, ascii_uppercase, ascii_lowercase)
    return when(is_ascii, lower(text)).otherwise(translated)


def single_bit(position: Column) -> Column:
    """Return a 64-bit mask with only the bit at ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once even if ``func`` uses it inside a lambda."""
    return transform(array(value), func)[0]


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running aggregates of ``numbers`` under ``combine``, starting with a leading 0.

    ``combine`` must be associative with 0 as its identity. Appending to an array copies it, so the
    scan runs in blocks to avoid quadratic cost on long arrays.
    """
    zero = lit(0).cast("long")

    def scan(values: Column, initial: Column) -> Column:
        return aggregate(
            values,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(values: Column) -> Column:
        starts = sequence(lit(1), greatest(size(values), lit(1)), lit(_SCAN_BLOCK))
        return transform(starts, lambda start: F.slice(values, start, _SCAN_BLOCK))

    def scan_blocks(blocks: Column) -> Column:
        block_prefixes = scan(
            transform(blocks, lambda block: aggregate(block, zero, combine)), zero
        )
        scanned = zip_with(
            blocks,
            F.slice(block_prefixes, 1, size(blocks)),
            lambda block, prefix: F.slice(scan(block, prefix), 2, _SCAN_BLOCK),
        )
        return array_prepend(flatten(scanned), zero)

    return bind_once(bind_once(numbers, split_into_blocks), scan_blocks)
