"""Service supply metrics at station, route and national level."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.functions.times import weekday_name
from feedloom.operators.calls import (
    join_station_ids,
    group_by_platform,
    get_run_calls,
    get_active_runs,
)
from feedloom.operators.catalog import key_catalog_by_feed
from feedloom.operators.ranking import with_rank, with_row_number
from feedloom.operators.services import mask_columns, runs_on, build_service_masks
from feedloom.operators.stops import map_stops_to_stations
from feedloom.operators.timetable import collect_ordered_calls, with_next_call
from feedloom.rules import DEFAULT_RULES, UNKNOWN_MODE, Rules
from feedloom.schemas import (
    FEED_ID_COL,
    ROUTE,
    ROUTE_TRIP_KEY,
    STATION_KEY,
    STATION_ROUTE_KEY,
    STOP_KEY,
    FeedTables,
)
from feedloom.sources.scratch import materialize

# The next station is used as a proxy for the direction of travel.
DIRECTION_KEY = [*ROUTE, "from_station", "to_station"]


def _get_period_calls(feeds: FeedTables, start_date: date, n_days: int) -> DataFrame:
    """Return ``get_run_calls`` output for a period: one row per call, with a bitmask of its service days."""
    service_masks = build_service_masks(
        feeds.calendar, feeds.calendar_dates, start_date, n_days
    )
    return get_run_calls(
        feeds.stop_times,
        get_active_runs(feeds.trips, feeds.routes, service_masks, mask_columns(n_days)),
    )


def compute_weekly_peak_frequency(
    feeds: FeedTables, start_date: date, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute the peak frequency per station and route for seven consecutive days, in one pass over the calls.

    A day's column is 0 if the route has only off-peak calls, and null if it has no calls.
    """
    day_columns = [
        f"freq_{weekday_name(start_date + timedelta(days=offset))[:3]}"
        for offset in range(7)
    ]
    peak_flag = F.col("in_peak").cast("int")
    peak_counts = [
        F.sum(F.when(runs_on(F.lit(offset), 7), peak_flag)).alias(name)
        for offset, name in enumerate(day_columns)
    ]
    return (
        join_station_ids(
            group_by_platform(_get_period_calls(feeds, start_date, 7), rules).agg(
                *peak_counts
            ),
            feeds.stops,
        )
        .groupBy(STATION_ROUTE_KEY)
        .agg(*(F.expr(f"max({name}) AS {name}") for name in day_columns))
        .withColumn("n_days", F.size(F.array_compact(F.array(*day_columns))))
    )


def count_hourly_station_calls(feeds: FeedTables, day: date) -> DataFrame:
    """Count regular calls per station and clock hour of ``day``, including the previous day's post-midnight calls."""
    stop_counts = (
        _get_period_calls(feeds, day - timedelta(days=1), 2)
        .where(
            F.expr("regular AND hour < 48") & runs_on(F.expr("if(hour < 24, 1, 0)"), 2)
        )
        .groupBy(*STOP_KEY, "route_id", "hour")
        .count()
    )
    return (
        join_station_ids(stop_counts, feeds.stops)
        .groupBy(*STATION_KEY, F.expr("hour % 24 AS clock_hour"))
        .agg(
            F.expr("sum(count) AS n_calls"),
            F.expr("sum(if(hour < 24, 0, count)) AS n_from_previous_day"),
            F.expr("count(DISTINCT route_id) AS n_routes"),
        )
    )


def departure_gaps(timetable: DataFrame) -> DataFrame:
    """Compute the ``gap`` in seconds between consecutive departures per route, station and direction.

    Simultaneous departures are deduplicated, so window size is bounded by the seconds in a day, not by traffic.
    """
    departures = (
        with_next_call(timetable, "station_id")
        .where("seconds IS NOT NULL")
        .selectExpr(
            *ROUTE,
            "station_id AS from_station",
            "to_station_id AS to_station",
            "seconds",
        )
        .distinct()
    )
    next_departure = F.lead("seconds").over(
        Window.partitionBy(DIRECTION_KEY).orderBy("seconds")
    )
    return departures.withColumn("gap", next_departure - F.col("seconds")).where(
        "gap IS NOT NULL"
    )


def compute_route_headways(timetable: DataFrame) -> DataFrame:
    """Compute headway statistics and the mean wait for random passenger arrivals, per route, station and direction."""
    return (
        departure_gaps(timetable)
        .groupBy(DIRECTION_KEY)
        .agg(
            F.expr("count(*) + 1 AS n_departures"),
            F.expr("min(gap) AS min_gap"),
            F.expr("median(gap) AS median_gap"),
            F.expr("max(gap) AS max_gap"),
            F.expr("sum(bigint(gap) * gap) / (2 * sum(gap)) AS mean_wait"),
        )
    )


def estimate_headway_quantiles(
    timetable: DataFrame, modes: DataFrame, accuracy: int = 1000
) -> DataFrame:
    """Estimate national headway quantiles by mode and hour, with a relative rank error of 1 / ``accuracy``."""
    return (
        departure_gaps(timetable)
        .join(modes, ROUTE)
        .groupBy("mode", F.expr("int(seconds div 3600) AS hour"))
        .agg(
            F.count("*").alias("n_gaps"),
            F.percentile_approx("gap", [0.5, 0.9, 0.99], accuracy).alias("at"),
        )
        .selectExpr(
            "mode", "hour", "n_gaps", "at[0] AS p50", "at[1] AS p90", "at[2] AS p99"
        )
    )


def estimate_mode_reach(
    calls: DataFrame, modes: DataFrame, precision: int = 15
) -> DataFrame:
    """Estimate distinct station and trip counts by mode and hour. Hour -1 holds the daily total.

    Daily totals merge the hourly HyperLogLog sketches, whose standard error is 0.6% at the default precision.
    """
    return (
        calls.where("hour IS NOT NULL")
        .join(modes, ROUTE)
        .groupBy("mode", "hour")
        .agg(
            F.count("*").alias("n_calls"),
            F.hll_sketch_agg(F.xxhash64(FEED_ID_COL, "station_id"), precision).alias(
                "stations"
            ),
            F.hll_sketch_agg(F.xxhash64(FEED_ID_COL, "trip_id"), precision).alias(
                "trips"
            ),
        )
        .withColumn("hour", F.explode(F.array("hour", F.lit(-1))))
        .groupBy("mode", "hour")
        .agg(
            F.expr("sum(n_calls) AS n_calls"),
            F.expr("hll_sketch_estimate(hll_union_agg(stations)) AS approx_stations"),
            F.expr("hll_sketch_estimate(hll_union_agg(trips)) AS approx_trips"),
        )
    )


def compute_station_service_levels(
    timetable: DataFrame,
    modes: DataFrame,
    rules: Rules = DEFAULT_RULES,
    stops: DataFrame | None = None,
) -> DataFrame:
    """Compute each station's call and route counts, best mode, service span, and rank by calls within its feed.

    ``stops`` is required if ``timetable`` comes from ``stop_timetable``.
    """
    mode_priority = F.lit([*rules.mode_codes, UNKNOWN_MODE])
    route_stats = timetable.groupBy(STATION_ROUTE_KEY).agg(
        F.count("*").alias("n_calls"),
        F.count_if(F.col("seconds").between(*rules.peak_seconds)).alias("n_peak_calls"),
        F.expr("min(seconds) AS first_seconds"),
        F.expr("max(seconds) AS last_seconds"),
        F.expr(
            "collect_set(int(seconds div 3600)) AS hours"
        ),  # Bounded: hours have at most three digits.
    )
    service_levels = (
        (route_stats if stops is None else map_stops_to_stations(route_stats, stops))
        .join(modes, ROUTE)
        .groupBy(STATION_KEY)
        .agg(
            F.expr("sum(n_calls) AS n_calls"),
            F.expr("sum(n_peak_calls) AS n_peak_calls"),
            F.expr("count(DISTINCT route_id) AS n_routes"),
            F.min_by("mode", F.array_position(mode_priority, F.col("mode"))).alias(
                "best_mode"
            ),
            F.expr("min(first_seconds) AS first_seconds"),
            F.expr("max(last_seconds) AS last_seconds"),
            F.expr("size(array_distinct(flatten(collect_set(hours)))) AS n_hours"),
        )
    )
    return with_rank(
        materialize(service_levels, "service-levels"),
        [FEED_ID_COL],
        "n_calls",
        "rank_in_feed",
    )


def compute_route_supply(
    hops: DataFrame, modes: DataFrame, max_hop_metres: float = 200_000.0
) -> DataFrame:
    """Compute vehicle kilometres, vehicle hours and speed per route, from hops with a valid distance and duration."""
    return (
        hops.withColumn(
            "usable", (F.col("metres") <= max_hop_metres) & (F.col("duration") >= 0)
        )
        .groupBy(ROUTE)
        .agg(
            F.expr("count_if(position = 1) AS n_trips"),
            F.expr("count(*) AS n_hops"),
            F.expr("count_if(usable) AS n_usable"),
            F.expr("sum(if(usable, metres, 0)) / 1000 AS vehicle_km"),
            F.expr("sum(if(usable, duration, 0)) / 3600 AS vehicle_hours"),
        )
        .join(modes, ROUTE)
        .select(
            *ROUTE,
            "mode",
            "n_trips",
            "n_hops",
            "n_usable",
            "vehicle_km",
            "vehicle_hours",
        )
        .withColumn("speed_kmh", F.try_divide("vehicle_km", "vehicle_hours"))
    )


def extract_trip_patterns(timetable: DataFrame) -> DataFrame:
    """Return the distinct station sequences of each route, numbered by descending trip count."""
    patterns = (
        timetable.groupBy(ROUTE_TRIP_KEY)
        .agg(collect_ordered_calls("station_id")["station_id"].alias("stations"))
        .groupBy(*ROUTE, "stations")
        .agg(F.expr("count(*) AS n_trips"), F.expr("min(trip_id) AS first_trip_id"))
    )
    ranked_patterns = with_row_number(
        patterns, ROUTE, [F.desc("n_trips"), "first_trip_id"], "pattern_no"
    )
    route_totals = ranked_patterns.groupBy(ROUTE).agg(F.expr("sum(n_trips) AS n_all"))
    return ranked_patterns.join(route_totals, ROUTE).selectExpr(
        *ROUTE,
        "pattern_no",
        "stations",
        "n_trips",
        "n_trips / n_all AS share",
        "first_trip_id",
    )


def aggregate_supply_by_level_and_mode(
    national: DataFrame, catalog: DataFrame
) -> DataFrame:
    """Aggregate the national table by the publisher's geographic level and by mode, with all subtotals."""
    # cube() returns no grand total for empty input. An all-null row guarantees one without affecting any measure.
    null_row = national.sparkSession.range(1).select()
    return (
        national.join(
            key_catalog_by_feed(catalog, F.expr("categorie_geo AS geo_level")),
            FEED_ID_COL,
            "left",
        )
        .fillna({"geo_level": "unknown"})
        .unionByName(null_row, allowMissingColumns=True)
        .cube("geo_level", "route_type")
        .agg(
            F.expr("elt(grouping_id() + 1, 'both', 'level', 'mode', 'total') AS scope"),
            F.expr("count(dataset_id) AS n_rows"),
            F.expr("count(DISTINCT dataset_id, stop_id) AS n_stations"),
            F.expr("count(DISTINCT dataset_id, route_id) AS n_routes"),
            F.expr("sum(freq_ppm_max) AS peak_calls"),
            F.expr("avg(int(freq_ppm_max = 0)) AS share_without_peak"),
        )
        .where("n_rows > 0 OR scope = 'total'")
        .selectExpr("scope", "* EXCEPT (scope)")
    )
