"""Daily pipeline with the legacy rules, for reproducing older national tables.

Differences from the current pipeline:

- an added service runs even if it is also removed, and any other exception cancels a scheduled service;
- calendar bounds must be valid dates, and an ``exception_date`` column is an alias for ``exception_type``;
- a file with an unclosed quote is read with quoting disabled, and invalid UTF-8 bytes are dropped;
- a file with a duplicate column name fails its whole feed, with the status ``read error``;
- empty values are null whether quoted or not, and ``shape_id`` also gets the feed prefix;
- missing IDs are filled with "NA", so a route and an agency match when both IDs are blank;
- a route without a short name is kept, with no fallback to its long name;
- the main mode for a line name is selected per agency rather than per feed;
- among a line's routes at a station, the one with the lowest ID is kept rather than the most frequent;
- normalized names are transliterated to ASCII and stripped of Snowball French stopwords, and spaces within
  display names are collapsed;
- deduplication by grid cell runs before deduplication by ID;
- the output includes the mode priority and grid coordinates, and omits ``ligne_ad``.

Tables are written to the ``legacy`` subfolder of the data folder. Only landed archives are shared with the current pipeline.
"""

from datetime import date

from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.geo import grid_cell
from feedloom.functions.ids import with_feed_prefix
from feedloom.functions.modes import mode_priority
from feedloom.functions.text import null_if_empty
from feedloom.functions.times import parse_date_key
from feedloom.operators.ingest import Unpacked, unpack
from feedloom.operators.raw_tables import ID_COLUMNS
from feedloom.operators.validation import schema_result
from feedloom.plans import outputs
from feedloom.plans.daily import run_daily
from feedloom.plans.report import run_wide_report
from feedloom.rules import NameRules, Rules
from feedloom.schemas import EXTRA_FIELDS_COL, FEED_COLUMNS
from feedloom.sources.folder import DataFolder
from feedloom.sources.unzip import DUPLICATE_COLUMN_ERROR

SECTION = "legacy"
READ_ERROR = "read error"
MISSING_ID = "NA"

# Words for parts of a station, removed from normalized names along with the Snowball stopwords.
PLATFORM_WORDS = ["arrivee", "depart", "hall", "rer", "terminus"]

# ASCII transliterations for Latin letters that accent stripping does not handle.
ASCII_TRANSLITERATIONS = {
    "æ": "ae",
    "ð": "d",
    "đ": "d",
    "ł": "l",
    "ø": "o",
    "œ": "oe",
    "ß": "ss",
    "þ": "th",
}


def build_legacy_rules() -> Rules:
    """Build the legacy rules. Requires an active Spark session to load the Snowball stopword list."""
    snowball_stopwords = [
        word
        for word in StopWordsRemover.loadDefaultStopWords("french")
        if word != "est"
    ]
    return Rules(
        names=NameRules(
            stopwords=(*snowball_stopwords, *PLATFORM_WORDS),
            spellings=ASCII_TRANSLITERATIONS,
            lower_fallback=False,
            collapse_spaces=True,
        ),
        additions_win=True,
        main_mode_per_agency=True,
        nameless_routes=True,
        busiest_variant=False,
        dedup_steps=("same place", "same cell", "same ids"),
    )


def _legacy_result() -> Column:
    return F.when(
        F.array_contains("members.error", DUPLICATE_COLUMN_ERROR), READ_ERROR
    ).otherwise(schema_result())


def _apply_legacy_values(df: DataFrame, table: str) -> DataFrame:
    def clean_column(column: str) -> Column:
        cleaned = null_if_empty(F.replace(column, F.lit("\N{REPLACEMENT CHARACTER}")))
        default_id = F.when(F.array_contains("column_names", column), MISSING_ID)
        return F.coalesce(cleaned, default_id) if column in ID_COLUMNS else cleaned

    df = df.withColumns(
        {column: clean_column(column) for column in FEED_COLUMNS[table]}
    ).drop("column_names")
    if table == "calendar":
        date_columns = ["start_date", "end_date"]
        return df.withColumns(
            {
                name: F.when(parse_date_key(name).isNotNull(), F.col(name))
                for name in date_columns
            }
        )
    if table == "calendar_dates":
        return df.withColumn(
            "exception_type",
            F.coalesce(f"{EXTRA_FIELDS_COL}.exception_date", "exception_type"),
        )
    if table == "trips":
        prefixed_fields = F.transform_values(
            EXTRA_FIELDS_COL,
            lambda key, value: F.when(
                key == "shape_id", with_feed_prefix(value)
            ).otherwise(value),
        )
        return df.withColumn(EXTRA_FIELDS_COL, prefixed_fields)
    return df


def unpack_legacy(archives: DataFrame) -> Unpacked:
    """Unpack archives and parse their values with the legacy rules."""
    unpacked = unpack(
        archives, also=["column_names"], retry_unquoted=True, result=_legacy_result
    )
    has_misnamed_column = (
        "name = 'calendar_dates' AND array_contains(columns, 'exception_date')"
    )
    columns_sql = f"if({has_misnamed_column}, array_union(columns, array('exception_type')), columns)"
    headers = F.expr(f"transform_values(headers, (name, columns) -> {columns_sql})")
    inventory = unpacked.inventory.withColumn("headers", headers)
    return Unpacked(
        inventory,
        {name: _apply_legacy_values(df, name) for name, df in unpacked.tables.items()},
    )


def to_legacy_layout(national: DataFrame, rules: Rules) -> DataFrame:
    """Convert a national table to the legacy output schema."""
    scale = 10**rules.grid_decimals
    return national.drop("ligne_ad").withColumns(
        {
            "rang_route_type": mode_priority("route_type", rules),
            "arrond_lat": grid_cell(F.col("latitude"), rules.grid_decimals) / scale,
            "arrond_lon": grid_cell(F.col("longitude"), rules.grid_decimals) / scale,
        }
    )


def run_legacy(
    folder: DataFolder,
    run_date: date,
    *,
    catalog_docs: DataFrame | None = None,
    **options,
) -> DataFrame:
    """Call ``run_daily`` with the legacy rules and ``options``, then write the wide report and legacy-schema table."""
    rules = build_legacy_rules()
    legacy_folder = DataFolder(folder.spark, folder.root, SECTION)
    result = run_daily(
        legacy_folder,
        run_date,
        catalog_docs=catalog_docs,
        rules=rules,
        open_archives=unpack_legacy,
        **options,
    )
    if catalog_docs is not None:
        run_wide_report(legacy_folder, run_date, catalog_docs)
    return legacy_folder.write(
        outputs.LEGACY_NATIONAL_STOPS,
        run_date,
        to_legacy_layout(result.national, rules),
    )
