"""Calls of running trips at known stops, and how often they come in the morning peak.

``stop_times`` dwarfs every other table. It is read once, carries nothing but ids and codes, and is reduced to
counts before any name, position or agency is attached. Repeats are removed right after the join with trips, in
its partitions; if one trip is hot, adaptive execution splits it (see ``feedloom.session.TUNING``).
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from feedloom.functions.times import service_hour
from feedloom.operators.screening import split_matched_unmatched
from feedloom.operators.stops import station_ids
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import (
    FEED_ID_COL,
    ROUTE,
    ROUTE_TRIP_KEY,
    SERVICE_KEY,
    STATION_ROUTE_KEY,
    STOP_KEY,
    TRIP_KEY,
)

# Two stop_times rows that agree on these columns are the same call.
CALL_DEDUP_KEY = [
    *TRIP_KEY,
    "stop_id",
    "stop_sequence",
    "arrival_time",
    "pickup_type",
    "drop_off_type",
]

# A route's calls at one stop and one place in the sequence: in practice, one direction of travel.
PLATFORM_KEY = [FEED_ID_COL, "stop_id", "route_id", "stop_sequence"]


def get_active_runs(
    trips: DataFrame, routes: DataFrame, services: DataFrame, masks: Sequence[str] = ()
) -> DataFrame:
    """One row per run, that is per trip and known route, under any of ``services``.

    ``masks`` names day masks of the services; a run gets the days of all the services it is listed under.
    """
    listed = (
        trips.where("trip_id IS NOT NULL")
        .join(
            services.select(*SERVICE_KEY, *masks),
            SERVICE_KEY,
            "inner" if masks else "left_semi",
        )
        .join(routes.select(ROUTE).distinct(), ROUTE, "left_semi")
    )
    if not masks:
        return listed.select(ROUTE_TRIP_KEY).distinct()
    return listed.groupBy(ROUTE_TRIP_KEY).agg(
        *(F.bit_or(mask).alias(mask) for mask in masks)
    )


def join_stop_times_to_runs(stop_times: DataFrame, runs: DataFrame) -> DataFrame:
    """The stop times of ``runs``, repeats included, with the columns of their run."""
    return stop_times.select(CALL_DEDUP_KEY).join(runs, TRIP_KEY)


def _classify_calls(stop_times: DataFrame) -> DataFrame:
    """Give boarding codes their default, and add the ``hour`` and whether the call is ``regular``."""
    defaults = {
        code: F.coalesce(code, F.lit("0")) for code in ["pickup_type", "drop_off_type"]
    }
    regular = F.expr("pickup_type = '0' OR drop_off_type = '0'")
    return stop_times.withColumns(defaults).withColumns(
        {"regular": regular, "hour": service_hour("arrival_time")}
    )


def _deduplicate_calls(stop_times: DataFrame) -> DataFrame:
    """Boarding codes get their default only after repeats are removed, so null and "0" make two calls."""
    return _classify_calls(stop_times.distinct())


def _is_peak_call(rules: Rules) -> Column:
    return F.col("regular") & F.col("hour").between(*rules.peak_hours)


def filter_peak_stop_times(
    stop_times: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """The regular stop times of the morning peak, repeats included, whether their trips run or not."""
    return _classify_calls(stop_times).where(_is_peak_call(rules))


def get_run_calls(stop_times: DataFrame, runs: DataFrame) -> DataFrame:
    """The distinct calls of ``runs``, with their ``hour`` and whether they are ``regular``.

    ``stop_times`` may be a stream.
    """
    return _deduplicate_calls(join_stop_times_to_runs(stop_times, runs))


def get_condensed_calls(
    stop_times: DataFrame, runs: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """``run_calls`` in the peak hours; outside them, one untimed row per stop, route and drop-off code.

    Peak frequencies and on-demand flags come out the same, though not the numbers of calls. Most calls are off
    the peak, and these collapse in the tasks that read them instead of being deduplicated one by one.
    """
    details = ["stop_sequence", "arrival_time", "pickup_type"]
    timed = stop_times.withColumn(
        "in_peak_hours", service_hour("arrival_time").between(*rules.peak_hours)
    )
    blanked = timed.withColumns(
        {name: F.expr(f"if(in_peak_hours, {name}, NULL)") for name in details}
    )
    anonymous = F.expr("if(arrival_time IS NULL, NULL, trip_id)")
    return _deduplicate_calls(
        join_stop_times_to_runs(blanked, runs).withColumn("trip_id", anonymous)
    )


def join_station_ids(rows: DataFrame, stops: DataFrame) -> DataFrame:
    """Keep the rows whose stop is known, and add its ``station_id``."""
    return rows.join(station_ids(stops), STOP_KEY)


def day_calls(calls: DataFrame, stops: DataFrame) -> DataFrame:
    """The fact table of a day: ``run_calls`` at known stops."""
    return join_station_ids(calls, stops).select(
        *ROUTE_TRIP_KEY,
        "stop_id",
        "station_id",
        "stop_sequence",
        "arrival_time",
        "pickup_type",
        "drop_off_type",
        "regular",
        "hour",
    )


def group_by_platform(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> GroupedData:
    """Group calls by ``PLATFORM``, with ``in_peak`` marking the regular ones of the morning peak.

    Hours do not wrap: 31:00 is not in this day's peak. Only peak calls are counted by direction, so the others
    lose their sequence and make fewer groups.
    """
    marked = calls.withColumn("in_peak", _is_peak_call(rules).eqNullSafe(True))
    return marked.withColumn(
        "stop_sequence", F.expr("if(in_peak, stop_sequence, NULL)")
    ).groupBy(PLATFORM_KEY)


def count_platform_calls(calls: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Per ``PLATFORM``: the number of calls, of on-demand calls and of peak calls. All three add up."""
    return group_by_platform(calls, rules).agg(
        F.expr("count(*) AS n_calls"),
        F.expr("count_if(drop_off_type = '2') AS n_on_demand"),
        F.expr("count_if(in_peak) AS n_peak"),
    )


def compute_peak_frequency(platforms: DataFrame) -> DataFrame:
    """Per station and route served at any hour, from ``platform_counts`` that have their ``station_id``.

    ``freq_ppm_max`` is the peak count of the busiest platform, not the sum, so both directions are not added.
    """
    return platforms.groupBy(STATION_ROUTE_KEY).agg(
        F.expr("sum(n_calls) AS n_calls"),
        F.expr("sum(n_on_demand) AS n_on_demand"),
        F.expr("max(n_peak) AS freq_ppm_max"),
    )


def count_run_stop_times(
    stop_times: DataFrame, runs: DataFrame, stops: DataFrame
) -> DataFrame:
    """Per run: its stop times at known stops and the on-demand ones. Repeats count, so these only serve for flags.

    They are added up in the tasks that read them, and no call has to be shuffled.
    """
    counts = split_matched_unmatched(stop_times, stops, STOP_KEY)[0].groupBy(TRIP_KEY)
    counts = counts.agg(
        F.expr("count(*) AS n_calls"),
        F.expr("count_if(drop_off_type = '2') AS n_on_demand"),
    )
    return counts.join(runs, TRIP_KEY)


def flag_on_demand_routes(counts: DataFrame) -> DataFrame:
    """Whether all (``ligne_ad``) or only some (``ligne_ad_partiel``) of a route's calls must be booked."""
    totals = counts.groupBy(ROUTE).agg(
        F.expr("sum(n_calls) AS n_calls"), F.expr("sum(n_on_demand) AS n_on_demand")
    )
    return totals.selectExpr(
        "*",
        "n_on_demand = n_calls AS ligne_ad",
        "n_on_demand > 0 AND n_on_demand < n_calls AS ligne_ad_partiel",
    )
