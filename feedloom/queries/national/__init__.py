"""Queries that build the national station-by-line table and its intermediate results from the stored feeds."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.functions.ids import resource_dataset_id
from feedloom.operators import calls, national, routes, services, stops, validation
from feedloom.plans import outputs
from feedloom.plans.daily import close_run, land_inputs, save_national_table
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_catalog,
    load_service_day,
    table,
)
from feedloom.session import together
from feedloom.sources.scratch import materialize
from feedloom.sources.transports import Mirror


def active_services(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the services active on the run date, based on weekly calendars and date exceptions."""
    calendars = [
        table(spark, tables_dir, name) for name in ["calendar", "calendar_dates"]
    ]
    return services.active_services(*calendars, run_date)


def active_services_add_wins(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the services active when additions override removals, flagging differences from the current rule."""
    calendars = [
        table(spark, tables_dir, name) for name in ["calendar", "calendar_dates"]
    ]
    return services.active_services_add_wins(*calendars, run_date)


def stop_stations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return every stop with the ID, name and coordinates of its station."""
    return stops.get_stop_stations(table(spark, tables_dir, "stops"))


def stop_name_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Map each distinct stop name to its normalized match key and its display name."""
    return stops.build_name_lookup(table(spark, tables_dir, "stops"))


def route_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return one row per route with its transport mode, filling in missing names."""
    return routes.route_directory(
        table(spark, tables_dir, "routes"), table(spark, tables_dir, "feed_headers")
    )


def route_agencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Resolve each route's agency, including in feeds that omit the agency file or agency IDs."""
    return routes.resolve_route_agencies(
        *(
            table(spark, tables_dir, name)
            for name in ["routes", "agency", "feed_headers"]
        )
    )


def day_calls(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return every call made by an active trip at a known stop on the run date."""
    (calls,) = load_service_day(spark, tables_dir, run_date).feed_by_feed(
        lambda service_day: {"calls": service_day.calls}
    )
    return calls


def on_demand_routes(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Flag routes that run fully or partly on demand."""
    return calls.flag_on_demand_routes(
        load_service_day(spark, tables_dir, run_date).platforms
    )


def peak_frequency(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count each route's calls at each station from 07:00 to 09:00, in its busiest direction."""
    return calls.compute_peak_frequency(
        load_service_day(spark, tables_dir, run_date).platforms
    ).drop("n_on_demand")


def main_mode_by_agency(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Rank each route's mode among routes with the same line name, within its feed and within its agency."""
    return routes.compare_mode_ranks(
        load_service_day(spark, tables_dir, run_date).lines()
    )


def feed_status(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Report whether each stored or catalogued feed can be processed on the run date, with the reason if not."""
    expected_feeds = load_catalog(spark, tables_dir, run_date).select(
        resource_dataset_id()
    )
    status = validation.add_missing_feeds(
        load_service_day(spark, tables_dir, run_date).status(), expected_feeds
    )
    return get_data_folder(spark, data_dir).write(outputs.FEED_STATUS, run_date, status)


def station_routes(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the lines serving each station in each feed, with their mode and morning peak frequency."""
    return load_service_day(spark, tables_dir, run_date).results().station_routes


def national_stops(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Build the national table with one row per station and line, deduplicated across feeds."""
    results = load_service_day(spark, tables_dir, run_date).results()
    return save_national_table(get_data_folder(spark, data_dir), run_date, results)


def dedup_audit(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """List the rows removed by national deduplication, with the reason and the row kept instead."""
    return national.build_dedup_audit(
        materialize(station_routes(spark, tables_dir, run_date), "station-routes")
    )


def run_summary(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Summarize a run by status: feeds, rows produced and kept, aggregate matches and failed downloads."""
    folder = get_data_folder(spark, data_dir)
    mirror = Mirror.of_date(table(spark, tables_dir, "feed_archives"), run_date)
    results, _ = together(
        spark,
        load_service_day(spark, tables_dir, run_date).results,
        lambda: land_inputs(
            folder, run_date, table(spark, tables_dir, "catalog_docs"), mirror
        ),
    )
    save_national_table(folder, run_date, results)
    return close_run(folder, run_date)
