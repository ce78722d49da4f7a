"""The clean timetable of a day, and the moves of vehicles between stations.

A *run* is a trip under one route: one journey of one vehicle. Windows over a run only ever see one call per
sequence number, because repeated and conflicting rows are thinned out before the shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from feedloom.functions.geo import haversine_distance_metres
from feedloom.functions.sets import set_fingerprint
from feedloom.functions.times import parse_stop_sequence, service_seconds
from feedloom.operators.ranking import first_per_key
from feedloom.operators.screening import split_matched_unmatched
from feedloom.rules import DEFAULT_RULES, Rules
from feedloom.schemas import (
    FEED_ID_COL,
    ROUTE_TRIP_KEY,
    STATION_KEY,
    STOP_KEY,
    TRIP_KEY,
)

TIMETABLE_COLUMNS = [
    *ROUTE_TRIP_KEY,
    "position",
    "sequence_no",
    "stop_id",
    "station_id",
    "seconds",
]

# The calls of a ride that cross a shuffle as one row, at most.
CALLS_PER_ROW = 64


def run_window() -> WindowSpec:
    """A run's calls in order. Every window uses this same order, so that one sort serves them all."""
    return Window.partitionBy(ROUTE_TRIP_KEY).orderBy("sequence_no")


def collect_ordered_calls(*columns: Column | str) -> Column:
    """Aggregate a run's calls into a list of structures of ``position`` and ``columns``, in order."""
    return F.sort_array(F.collect_list(F.struct("position", *columns)))


def deduplicate_runs(
    timetable: DataFrame, columns: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """The calls (``position``, station and ``columns``) of each distinct run, under a ``ride`` that equal runs share.

    ``within`` names columns that cut runs into parts. Calls are compared in short lists, which name their ride once.
    """
    call = ["position", *STATION_KEY, *columns]
    ride = set_fingerprint(*call, over=Window.partitionBy(*ROUTE_TRIP_KEY, *within))
    pieces = timetable.withColumn("ride", ride).groupBy(
        *ROUTE_TRIP_KEY, *within, "ride", F.expr(f"position div {CALLS_PER_ROW}")
    )
    pieces = (
        pieces.agg(collect_ordered_calls("station_id", *columns).alias("calls"))
        .select("ride", FEED_ID_COL, "calls")
        .distinct()
    )
    return pieces.select("ride", FEED_ID_COL, F.inline("calls")).select("ride", *call)


def build_day_timetable(
    stop_times: DataFrame, runs: DataFrame, stops: DataFrame, also: Sequence[str] = ()
) -> DataFrame:
    """Each run's calls at known stops, once each, with their ``position`` from 1 and arrival in ``seconds``.

    ``stops`` has one row per stop with its ``station_id``; its other columns come along, which is cheaper
    than joining them to the result, and so do the columns of ``stop_times`` named in ``also``. Calls without
    a numeric sequence are left out, and of several calls with one number the earliest counts.
    """
    return _order_run_calls(
        _parse_stop_times(stop_times, also).join(stops, STOP_KEY), runs, also
    )


def stop_timetable(
    stop_times: DataFrame, runs: DataFrame, stops: DataFrame
) -> DataFrame:
    """``day_timetable`` with every stop as its own station, which takes one shuffle of the calls instead of two.

    It serves where calls are reduced at once: ``stops.to_stations`` then has few rows to join.
    """
    known = split_matched_unmatched(stop_times, stops, STOP_KEY)[0]
    return _order_run_calls(_parse_stop_times(known), runs, station_id=F.col("stop_id"))


def _parse_stop_times(stop_times: DataFrame, also: Sequence[str] = ()) -> DataFrame:
    return stop_times.select(
        *TRIP_KEY,
        "stop_id",
        parse_stop_sequence(F.col("stop_sequence")).alias("sequence_no"),
        service_seconds("arrival_time").alias("seconds"),
        *also,
    ).where("sequence_no IS NOT NULL")


def _order_run_calls(
    numbered: DataFrame, runs: DataFrame, also: Sequence[str] = (), **derived: Column
) -> DataFrame:
    # Runs are joined last: the windows below work in the partitions that this join leaves.
    calls = numbered.join(runs, TRIP_KEY).withColumns(derived)
    once = first_per_key(
        calls,
        [*ROUTE_TRIP_KEY, "sequence_no"],
        [F.asc_nulls_last("seconds"), "stop_id", *also],
    )
    carried = [name for name in calls.columns if name not in TIMETABLE_COLUMNS]
    return once.withColumn("position", F.row_number().over(run_window())).select(
        *TIMETABLE_COLUMNS, *carried
    )


def with_next_call(timetable: DataFrame, *columns: str) -> DataFrame:
    """The calls that have a successor in their run, with its ``columns`` as ``to_<name>``."""
    following = {
        f"to_{name}": F.lead(name).over(run_window())
        for name in ["sequence_no", *columns]
    }
    return (
        timetable.withColumns(following)
        .where("to_sequence_no IS NOT NULL")
        .drop("to_sequence_no")
    )


def build_trip_hops(timetable: DataFrame) -> DataFrame:
    """Every move from one call to the next, from a timetable that carries the columns of ``stop_stations``.

    ``duration`` is as published, even if negative; ``metres`` is null unless both stations are located.
    """
    hops = with_next_call(
        timetable, "station_id", "seconds", "latitude", "longitude", "located"
    )
    metres = haversine_distance_metres(
        "latitude", "longitude", "to_latitude", "to_longitude"
    )
    return hops.withColumn(
        "metres", F.when(F.expr("located AND to_located"), metres)
    ).selectExpr(
        *ROUTE_TRIP_KEY,
        "position",
        "station_id AS from_station",
        "to_station_id AS to_station",
        "seconds AS from_seconds",
        "to_seconds",
        "to_seconds - seconds AS duration",
        "metres",
    )


def interpolate_times(timetable: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Estimate each untimed call by spacing calls evenly between the timed ones around it.

    There is no estimate at the ends of a run or where time runs backwards.
    """
    anchor = F.when(F.isnotnull("seconds"), F.struct("position", "seconds"))

    def nearest(order: WindowSpec) -> Column:
        return F.last(anchor, ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, 0)
        )

    # A frame that shrinks towards the end is aggregated anew for every row; a reversed sort is linear.
    backwards = Window.partitionBy(ROUTE_TRIP_KEY).orderBy(F.desc("sequence_no"))
    estimate = F.expr(
        """CASE WHEN later.seconds >= earlier.seconds THEN int(earlier.seconds
           + bigint(later.seconds - earlier.seconds) * (position - earlier.position)
             div (later.position - earlier.position)) END"""
    )
    peak = F.coalesce(
        F.col("estimated_seconds").between(*rules.peak_seconds), F.lit(False)
    )
    return (
        timetable.withColumns(
            {"earlier": nearest(run_window()), "later": nearest(backwards)}
        )
        .where("seconds IS NULL")
        .select(
            *ROUTE_TRIP_KEY,
            "position",
            "station_id",
            estimate.alias("estimated_seconds"),
        )
        .withColumn("in_peak", peak)
    )
