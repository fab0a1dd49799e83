"""Lookups in small constant mappings, as column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql.functions import create_map, lit, try_element_at


def lookup_value(key: Column | str, mapping: Mapping[object, float]) -> Column:
    """Look up each row's ``key`` in ``mapping``, returning null if it is not found."""
    if not mapping:
        return lit(None).cast("double")
    map_col = create_map(*(lit(item) for pair in mapping.items() for item in pair))
    return try_element_at(map_col, key)
