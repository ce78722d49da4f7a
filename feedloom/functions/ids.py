"""Conversions between feed-local, globally unique, short and catalog identifiers."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.schemas import FEED_ID_COL


def with_feed_prefix(
    local_id: Column | str, feed: Column | str = FEED_ID_COL
) -> Column:
    """Prefix an id to make it unique across feeds. Null stays null, and an empty id returns just the prefix."""
    return F.concat(feed, F.lit("_"), local_id)


def short_id(full_id: Column | str, fallback: Column | str) -> Column:
    """Extract the trailing letters, digits and underscores of an id: "7_N:Q:463" returns "463"."""
    suffix_pattern = F.lit(r"(?<![\p{L}\p{N}_])[\p{L}\p{N}_]++\z")
    return F.coalesce(F.regexp_substr(full_id, suffix_pattern), fallback)


def resource_of_feed(feed: Column) -> Column:
    """Parse a feed's folder name as a catalog resource id. Returns null if the name is not a numeric id."""
    return F.when(feed.rlike(r"\A[0-9]{1,18}\z"), feed.cast("long"))


def resource_dataset_id(resource_id_col: str = "resources_id") -> Column:
    """Return the ``dataset_id`` under which a catalog resource is downloaded."""
    return F.col(resource_id_col).cast("string").alias(FEED_ID_COL)
