"""Names of the tables that jobs write to the data folder."""

CATALOG = "catalog"
CATALOG_PAGES = "catalog_pages"
DUPLICATE_RESOURCES = "duplicate_resources"
CATALOG_SIGHTINGS = "catalog_sightings"
CATALOG_HISTORY = "catalog_history"

DOWNLOAD_STATUS = "download_status"
FAILED_DOWNLOADS = "failed_downloads"
INGEST_STATUS = "ingest_status"
READ_ERRORS = "read_errors"
ARCHIVE_ERRORS = "archive_errors"
RAW = "raw"
RAW_HEADERS = "raw/feed_headers"
RAW_SUPERSEDED = "raw/superseded"
INVENTORY = "raw/inventory"
CONSOLIDATED = "consolidated"
SNAPSHOT = "snapshot"
RELEASES = "releases"
CLEAN = "clean"
QUARANTINE = "quarantine"
CLEANING_OUTCOMES = "cleaning_outcomes"

FEED_STATUS = "feed_status"
NETWORK_SUMMARY = "network_summary"
STATION_ROUTES = "station_routes"
NATIONAL_STOPS = "national_stops"
LEGACY_NATIONAL_STOPS = "legacy_national_stops"
NATIONAL_CHANGES = "national_changes"
REFRESHED_ARCHIVES = "refreshed_archives"
FEED_COUNTS = "feed_counts"
RUN_SUMMARY = "run_summary"
MERGED_FEED = "merged_feed"
MERGED_TRIP_SOURCES = "merged_trip_sources"
MERGED_REJECTED_CALLS = "merged_rejected_calls"
OPERATOR_FEEDS = "operator_feeds"
ACCESSIBILITY = "accessibility_indicators"
CORRIDORS = "corridor_frequencies"

NETWORK_REPORT = "network_report"
NETWORK_REPORT_CSV = "network_report_csv"
WIDE_REPORT = "wide_network_info"

NARROW_CATALOG_CSV = "narrow_catalog_csv"
REGISTRY_CSV = "authorities_csv"
AGGREGATES = "aggregates"
MISSING_AUTHORITIES_CSV = "missing_authorities_csv"
MISSING_BY_REGION = "missing_authorities_by_region"
AUTHORITY_REPORT = "authority_service_report"

ROUTE_MODE_SCORES = "route_mode_scores"
HOP_SECONDS_SCORES = "hop_seconds_scores"
SCHOOL_FEED_SCORES = "school_feed_scores"
STATION_TYPE_CENTRES = "station_type_centres"
