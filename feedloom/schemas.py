"""Data model: table schemas, keys, and the container of feed tables passed to operators."""

from collections.abc import Callable
from dataclasses import dataclass, fields

from pyspark.sql import DataFrame

WEEKDAYS = [
    "monday",
    "tuesday",
    "wednesday",
    "thursday",
    "friday",
    "saturday",
    "sunday",
]

# Ingested GTFS files and their standard columns, all read as strings.
FEED_COLUMNS = {
    "agency": "agency_id agency_name agency_url agency_lang".split(),
    "stops": "stop_id stop_name stop_lat stop_lon location_type parent_station stop_desc".split(),
    "routes": "route_id agency_id route_short_name route_long_name route_type".split(),
    "trips": "trip_id route_id service_id direction_id trip_headsign".split(),
    "stop_times": "trip_id stop_id stop_sequence arrival_time departure_time pickup_type drop_off_type".split(),
    "calendar": ["service_id", *WEEKDAYS, "start_date", "end_date"],
    "calendar_dates": "service_id date exception_type".split(),
}
FEED_TABLES = list(FEED_COLUMNS)

# Tables deduplicated by keeping the first row per ID. Their ``row_no`` column increases in file order.
ORDERED_TABLES = ["agency", "stops", "routes"]

# Columns added during parsing: the record number and a map of non-standard fields. Normalized headers
# never start with an underscore, so these cannot collide with source columns.
LINE_NUMBER_COL = "_line"
EXTRA_FIELDS_COL = "_extra"

# Composite keys. GTFS IDs are only unique within a feed, so each key starts with the feed ID.
FEED_ID_COL = "dataset_id"
SERVICE_KEY = [FEED_ID_COL, "service_id"]
ROUTE = [FEED_ID_COL, "route_id"]
TRIP_KEY = [FEED_ID_COL, "trip_id"]
STOP_KEY = [FEED_ID_COL, "stop_id"]
STATION_KEY = [FEED_ID_COL, "station_id"]
STATION_ROUTE_KEY = [FEED_ID_COL, "station_id", "route_id"]
ROUTE_TRIP_KEY = [FEED_ID_COL, "route_id", "trip_id"]
CATALOG_ORDER = ["doc_no", "resource_pos"]


def _build_stored_schema(table: str) -> str:
    order_fields = ["row_no bigint"] if table in ORDERED_TABLES else []
    return ", ".join(
        [
            *order_fields,
            *(f"{name} string" for name in [FEED_ID_COL, *FEED_COLUMNS[table]]),
        ]
    )


STORED_SCHEMAS = {
    **{table: _build_stored_schema(table) for table in FEED_TABLES},
    "feed_headers": "dataset_id string, table_name string, column_names array<string>",
    "feed_archives": (
        "archive_id bigint, dataset_id string, date_extraction date, fetched_at timestamp_ntz, url string, "
        "content binary"
    ),
    "catalog_docs": "doc_no bigint, date_extraction date, fetched_at timestamp_ntz, body string",
    "authorities": "siren string, aom_name string, region_name string, region_code string",
}


@dataclass(frozen=True)
class FeedTables:
    """Eight DataFrames that hold any number of feeds and conform to ``STORED_SCHEMAS``. IDs are not prefixed.

    ``feed_headers`` records which files and columns each feed contains, since nulls alone cannot show this.
    """

    agency: DataFrame
    stops: DataFrame
    routes: DataFrame
    trips: DataFrame
    stop_times: DataFrame
    calendar: DataFrame
    calendar_dates: DataFrame
    feed_headers: DataFrame

    @classmethod
    def build(cls, load_table: Callable[[str], DataFrame]) -> "FeedTables":
        """Build an instance by calling ``load_table`` with each table name."""
        return cls(**{field.name: load_table(field.name) for field in fields(cls)})

    def by_name(self) -> dict[str, DataFrame]:
        return {field.name: getattr(self, field.name) for field in fields(self)}

    def only(self, feed_ids_df: DataFrame) -> "FeedTables":
        """Filter every table to the feeds whose ``dataset_id`` is in ``feed_ids_df``."""
        ids_df = feed_ids_df.select(FEED_ID_COL)
        return self.build(
            lambda name: getattr(self, name).join(ids_df, FEED_ID_COL, "left_semi")
        )
