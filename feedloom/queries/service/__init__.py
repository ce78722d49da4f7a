"""Queries for the timetable and service supply metrics."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.operators import horizon, supply, timetable
from feedloom.queries import national
from feedloom.queries.inputs import (
    RUN_DATE,
    load_catalog,
    load_service_day,
    load_stored_feeds,
)


def day_timetable(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return the run date's timetable, with each trip's calls deduplicated and sequenced and times in seconds."""
    return load_service_day(spark, tables_dir, run_date).timetable


def trip_hops(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Return each trip's hops between consecutive stations, with duration and distance."""
    return load_service_day(spark, tables_dir, run_date).hops()


def interpolated_times(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Interpolate times for untimed calls, which are excluded from the peak frequency."""
    return timetable.interpolate_times(
        load_service_day(spark, tables_dir, run_date).timetable
    )


def trip_patterns(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Extract each route's station sequences: its main pattern and its variants."""
    return supply.extract_trip_patterns(
        load_service_day(spark, tables_dir, run_date).timetable
    )


def daily_trip_counts(
    spark: SparkSession, tables_dir: str, year: int = RUN_DATE.year
) -> DataFrame:
    """Count each feed's trips, routes and services for every day of a year."""
    start_date = date(year, 1, 1)
    n_days = (date(year + 1, 1, 1) - start_date).days
    return horizon.count_daily_trips(
        load_stored_feeds(spark, tables_dir), start_date, n_days
    )


def feed_service_horizon(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE, n_days: int = 90
) -> DataFrame:
    """Flag feeds whose service is about to end, and report each feed's service gaps and busiest upcoming day."""
    return horizon.compute_service_horizon(
        load_stored_feeds(spark, tables_dir), run_date, n_days
    )


def weekly_peak_frequency(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute the morning peak frequency per station and route for the seven days starting on the run date."""
    return supply.compute_weekly_peak_frequency(
        load_stored_feeds(spark, tables_dir), run_date
    )


def hourly_station_calls(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Count calls per station and clock hour, including the previous day's trips that run past midnight."""
    return supply.count_hourly_station_calls(
        load_stored_feeds(spark, tables_dir), run_date
    )


def route_headways(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute headways and expected wait time per route, station and direction."""
    return supply.compute_route_headways(
        load_service_day(spark, tables_dir, run_date).timetable
    )


def approx_headway_quantiles(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate national headway quantiles by mode and hour."""
    service_day = load_service_day(spark, tables_dir, run_date)
    return supply.estimate_headway_quantiles(service_day.timetable, service_day.modes)


def approx_mode_reach(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Estimate distinct station and trip counts per mode, by hour and for the whole day."""
    service_day = load_service_day(spark, tables_dir, run_date)
    return supply.estimate_mode_reach(service_day.calls, service_day.modes)


def station_service_levels(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute each station's call and line counts, top-ranked mode, first and last call, and rank in its network."""
    service_day = load_service_day(spark, tables_dir, run_date)
    return supply.compute_station_service_levels(
        service_day.stop_timetable, service_day.modes, stops=service_day.feeds.stops
    )


def route_supply(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Compute vehicle kilometres, vehicle hours and commercial speed per route."""
    service_day = load_service_day(spark, tables_dir, run_date)
    return supply.compute_route_supply(service_day.hops(), service_day.modes)


def supply_by_level_and_mode(
    spark: SparkSession, tables_dir: str, run_date: date = RUN_DATE
) -> DataFrame:
    """Aggregate national counts of stations, lines and peak service by publisher level and mode."""
    national_df = national.national_stops(spark, tables_dir, run_date)
    return supply.aggregate_supply_by_level_and_mode(
        national_df, load_catalog(spark, tables_dir, run_date)
    )
