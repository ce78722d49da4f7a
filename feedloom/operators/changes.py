"""Detect changes between snapshots of the catalogue, feed archives and stops."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.geo import haversine_distance_metres
from feedloom.functions.text import reduce_name
from feedloom.operators.ingest import inspect_archives, get_latest_archives
from feedloom.operators.stops import deduplicate_stops, with_coordinates
from feedloom.rules import DEFAULT_RULES, NameRules
from feedloom.schemas import FEED_ID_COL, STOP_KEY

# A change in any of these columns starts a new version of the resource.
TRACKED_COLUMNS = ["title", "resources_url", "resources_updated"]


def build_resource_versions(
    snapshots: DataFrame, snapshot_dates: Sequence[date]
) -> DataFrame:
    """Build an SCD Type 2 history: one row per resource and span of consecutive snapshots with equal tracked values.

    ``snapshots`` has at most one row per resource and ``snapshot_date``, so window partitions are bounded by the
    number of snapshots. ``valid_to`` is the first snapshot after the version, or null for the current version.
    """
    sorted_dates = F.lit(sorted(snapshot_dates)).cast("array<date>")
    resource_window = Window.partitionBy("resources_id").orderBy("snapshot_date")
    tracked_values = F.struct(*TRACKED_COLUMNS)
    previous_snapshot_no = F.lag("snapshot_no").over(resource_window)
    change_type = (
        F.when(previous_snapshot_no.isNull(), "new")
        .when(previous_snapshot_no < F.col("snapshot_no") - 1, "returned")
        .when(F.lag(tracked_values).over(resource_window) != tracked_values, "changed")
    )
    return (
        snapshots.withColumn(
            "snapshot_no",
            F.array_position(sorted_dates, F.col("snapshot_date")).cast("int"),
        )
        .withColumn("change", change_type)
        .withColumn("version", F.count("change").over(resource_window))
        .groupBy("resources_id", "version", *TRACKED_COLUMNS)
        .agg(
            F.min("snapshot_date").alias("valid_from"),
            F.get(sorted_dates, F.max("snapshot_no")).alias("valid_to"),
            F.max("change").alias("change"),
        )
        .select("resources_id", "valid_from", "valid_to", "change", *TRACKED_COLUMNS)
    )


def detect_archive_changes(archives: DataFrame) -> DataFrame:
    """Compare each feed's archive for each date with its previous readable archive, and list the changed tables.

    Archives and their members are hashed with SHA-256 as they are read, so their content is never shuffled.
    """
    latest_archives = get_latest_archives(archives).select(
        FEED_ID_COL, "date_extraction", "archive_id", "content"
    )
    inventory = inspect_archives(
        latest_archives.withColumn("digest", F.sha2("content", 256)), digests=True
    )
    file_digests = "transform(filter(members, m -> m.error IS NULL), m -> struct(m.table_name AS name, m.digest))"
    fingerprint = F.expr(
        f"if(error IS NULL, struct(date_extraction, digest, {file_digests} AS files), NULL)"
    )
    preceding_window = (
        Window.partitionBy(FEED_ID_COL)
        .orderBy("date_extraction")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    changed_tables = "array_union(array_except(this.files, last.files).name, array_except(last.files, this.files).name)"
    change_type = """CASE WHEN this IS NULL THEN 'unreadable'
                     WHEN last IS NULL THEN 'first'
                     WHEN this.digest = last.digest THEN 'same bytes'
                     WHEN size(differing) = 0 THEN 'same tables'
                     ELSE 'changed' END"""
    return (
        inventory.select(
            FEED_ID_COL, "date_extraction", "archive_id", fingerprint.alias("this")
        )
        .withColumn("last", F.last("this", ignorenulls=True).over(preceding_window))
        .withColumn("differing", F.expr(changed_tables))
        .selectExpr(
            FEED_ID_COL,
            "date_extraction",
            "archive_id",
            "last.date_extraction AS previous_date",
            f"{change_type} AS change",
            "nullif(array_join(sort_array(differing), ','), '') AS changed_tables",
        )
    )


def detect_stop_changes(
    old_stops: DataFrame,
    new_stops: DataFrame,
    threshold_metres: float = 50.0,
    name_rules: NameRules = DEFAULT_RULES.names,
) -> DataFrame:
    """Return the stops that were added, removed, renamed or moved, for feeds present in both snapshots.

    A spelling change does not count as a rename if the normalized name is the same.
    """

    def prepare_snapshot(stops: DataFrame, alias: str) -> DataFrame:
        stop_struct = F.struct("stop_name", "latitude", "longitude", "located").alias(
            alias
        )
        return with_coordinates(deduplicate_stops(stops)).select(*STOP_KEY, stop_struct)

    common_feeds = (
        old_stops.select(FEED_ID_COL)
        .distinct()
        .join(new_stops.select(FEED_ID_COL).distinct(), FEED_ID_COL)
    )
    distance = haversine_distance_metres(
        "old.latitude", "old.longitude", "new.latitude", "new.longitude"
    )
    comparison_cols = {
        "metres": F.when(F.expr("old.located AND new.located"), distance),
        "renamed": ~reduce_name("old.stop_name", name_rules).eqNullSafe(
            reduce_name("new.stop_name", name_rules)
        ),
    }
    is_renamed = F.col("renamed")
    is_moved = F.col("metres") > threshold_metres
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .when(is_renamed & is_moved, "renamed and moved")
        .when(is_renamed, "renamed")
        .when(is_moved, "moved")
    )
    return (
        prepare_snapshot(old_stops, "old")
        .join(prepare_snapshot(new_stops, "new"), STOP_KEY, "full")
        .where("NOT old <=> new")
        .join(common_feeds, FEED_ID_COL, "left_semi")
        .withColumns(comparison_cols)
        .withColumn("change", change_type)
        .where("change IS NOT NULL")
        .selectExpr(
            *STOP_KEY,
            "change",
            "old.stop_name AS old_name",
            "new.stop_name AS new_name",
            "metres",
        )
    )
