"""Column expressions for transport modes."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.basic import lookup
from feedloom.functions.text import strip
from feedloom.rules import (
    DEFAULT_RULES,
    LOWEST_PRIORITY,
    ON_DEMAND_SUFFIX,
    UNKNOWN_MODE,
    Rules,
)


def _parse_code_ranges(code_ranges: str) -> list[int]:
    """Expand a string of codes and inclusive ranges, such as "2 100-117", into a list of integers."""
    ranges = [item.split("-") for item in code_ranges.split()]
    return [
        code for bounds in ranges for code in range(int(bounds[0]), int(bounds[-1]) + 1)
    ]


def route_mode(route_type: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Map a ``route_type`` code to its mode. Codes are compared as strings, so "03" and "3.0" are unknown."""
    entries = [
        f"{code}:{mode}"
        for mode, code_ranges in rules.mode_codes.items()
        for code in _parse_code_ranges(code_ranges)
    ]
    mode_by_code = F.str_to_map(F.lit(",".join(entries)))
    return F.coalesce(
        F.try_element_at(mode_by_code, strip(route_type)), F.lit(UNKNOWN_MODE)
    )


def label_on_demand(mode: Column | str, is_on_demand: Column) -> Column:
    """Append a suffix to the mode of a route that only runs on demand: "bus" becomes "bus TAD"."""
    return F.concat(mode, F.when(is_on_demand, ON_DEMAND_SUFFIX).otherwise(""))


def mode_priority(label: Column | str, rules: Rules = DEFAULT_RULES) -> Column:
    """Return a mode label's priority when several modes share a line name. The lowest value takes precedence."""
    return F.coalesce(lookup(rules.mode_priority, label), F.lit(LOWEST_PRIORITY))
