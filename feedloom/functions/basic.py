"""Shared helpers for building column expressions."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F


def evaluate_once(expr: Column) -> Column:
    """Wrap an expression so that Spark does not re-evaluate it for each filter that references it.

    Predicate pushdown inlines a projection's expression into each filter, but cannot do so through a generator.
    """
    return F.explode(F.array(expr))


def lookup(mapping: Mapping[str, str | int], key: Column | str) -> Column:
    """Look up ``key`` in a small constant ``mapping``, returning null if it is missing."""
    if not mapping:
        return F.lit(None)
    return F.try_element_at(
        F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry)), key
    )
