"""Column expressions for catalog document fields."""

import re
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.functions.basic import lookup
from feedloom.functions.text import null_if_empty, strip, strip_accents
from feedloom.rules import GEO_RANKS, REGION_CODES, UNKNOWN_GEO_RANK

# Prefixes that precede the region name in an aggregate's title, in priority order.
REGION_PREFIXES = ["interurbains des ", "de ", "du ", "d'"]


def coalesce_empty_array(items: Column | str) -> Column:
    """Replace null with an empty array."""
    return F.coalesce(items, F.array())


def array_contains_or_false(items: Column | str, value: str) -> Column:
    """Check whether an array contains a value, returning false instead of null."""
    return F.coalesce(F.array_contains(items, value), F.lit(False))


def is_gtfs(resource_format: Column | str) -> Column:
    return F.upper(strip(resource_format)) == "GTFS"


def is_available(flag: Column | str) -> Column:
    """Check whether a resource's variant availability flag is true or missing. A JSON null counts as unavailable."""
    return F.isnull(flag) | F.try_variant_get(flag, "$", "boolean").eqNullSafe(True)


def offer_ids(offers: Column) -> Column:
    return coalesce_empty_array(F.array_compact(offers["identifiant_offre"]))


def offer_names(offers: Column) -> Column:
    non_empty_names = F.filter(offers["nom_commercial"], lambda name: name != "")
    return coalesce_empty_array(F.transform(non_empty_names, lambda name: strip(name)))


def geo_level(areas: Column | str) -> Column:
    """Return a dataset's geographic level, taken from its first covered area."""
    return F.get(areas, 0)["type"]


def geo_rank(level: Column | str, ranks: Mapping[str, int] = GEO_RANKS) -> Column:
    """Rank a geographic level by extent. Unknown levels rank as the broadest."""
    return F.coalesce(lookup(ranks, level), F.lit(UNKNOWN_GEO_RANK))


def is_aggregate_title(title: Column | str) -> Column:
    return F.lower(title).rlike("agr[ée]gat")


def region_text(title: Column | str) -> Column:
    """Extract the text after the first matching prefix, normalized like ``REGION_CODES`` keys; null if none matches."""
    candidates = [
        null_if_empty(F.regexp_extract(title, f"(?s){re.escape(prefix)}(.+)", 1))
        for prefix in REGION_PREFIXES
    ]
    return strip_accents(
        F.translate(F.lower(F.coalesce(*candidates)), "-_", "  "), compatibility=False
    )


def region_code(
    region_name: Column | str, codes: Mapping[str, str] = REGION_CODES
) -> Column:
    return lookup(codes, region_name).cast("string")


def aggregate_file_name(title: Column | str) -> Column:
    """Build the file name used to store an aggregate's archive."""
    return F.concat(F.translate(F.lower(title), " ", "_"), F.lit(".zip"))
