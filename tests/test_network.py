"""Tests that compare geometry, graph and journey operators with brute-force results on synthetic edge cases."""

import math
import random
from collections import Counter
from itertools import pairwise, product
from unittest import mock

import numpy as np
import pytest

from feedloom.operators import skew
from feedloom.operators.graph import connected_components
from feedloom.operators.hierarchy import resolve_station_roots
from tests import plain_network
from tests.compare import assert_rows_equal, tuples
from tests.samples import frame, stored

POINTS_SCHEMA = "node bigint, latitude double, longitude double"
TIMETABLE_SCHEMA = "dataset_id string, route_id string, trip_id string, position int, station_id string, seconds int"


def random_points(
    rng: random.Random, n_points: int, centre: tuple[float, float], spread_deg: float
) -> list[tuple]:
    """Generate random points around ``centre``, reflected at the poles and wrapped at the antimeridian."""
    lon_spread_deg = min(180, spread_deg / math.cos(math.radians(centre[0])))
    latitudes = [
        centre[0] + rng.uniform(-spread_deg, spread_deg) for _ in range(n_points)
    ]
    longitudes = [
        centre[1] + rng.uniform(-lon_spread_deg, lon_spread_deg)
        for _ in range(n_points)
    ]
    reflected_latitudes = [
        math.copysign(90 - abs(90 - abs(latitude)), latitude) for latitude in latitudes
    ]
    return list(
        zip(
            reflected_latitudes,
            [(longitude + 180) % 360 - 180 for longitude in longitudes],
        )
    )


def make_points_df(spark, coordinates):
    return frame(
        spark,
        POINTS_SCHEMA,
        [(node, *lat_lon) for node, lat_lon in enumerate(coordinates)],
    )


def timetable(spark, trips: list[list[tuple]]):
    """Build a timetable DataFrame from trips, each given as a list of (station number, seconds) tuples."""
    rows = [
        ("f", "r", str(trip_id), position, str(station_id), seconds)
        for trip_id, calls in enumerate(trips)
        for position, (station_id, seconds) in enumerate(calls, 1)
    ]
    return frame(spark, TIMETABLE_SCHEMA, rows).selectExpr(
        "*", "position AS sequence_no"
    )


def test_salted_join_distributes_hot_key_across_partitions(spark):
    left, right = (
        spark.range(60).selectExpr("0 AS key", f"id AS {name}") for name in ["a", "b"]
    )
    with mock.patch.object(skew, "ROWS_PER_SLICE", 5):
        joined = skew.grid_salted_join(
            left, right.union(spark.range(9).selectExpr("1", "id")), ["key"]
        )
    actual = tuples(joined.selectExpr("a", "b", "spark_partition_id()"))
    assert sorted(row[:2] for row in actual) == list(product(range(60), repeat=2))
    assert max(Counter(row[2] for row in actual).values()) < len(actual) / 4


def test_connected_components_with_small_edge_chunks(spark):
    rng = random.Random(3)
    shuffled_nodes = rng.sample(range(1000, 1300), 300)
    edges = [
        *pairwise(range(300)),
        *pairwise(shuffled_nodes),
        *((5000, leaf) for leaf in range(4000, 4300)),
        (9000, 9000),
    ]
    edges += [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(250)
    ]
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    try:
        actual = connected_components(
            frame(spark, "node bigint, to_node bigint", edges), edges_per_chunk=25
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    assert dict(tuples(actual)) == plain_network.components(edges)


def test_resolve_station_roots_handles_deep_dangling_and_cyclic_chains(spark):
    parents = {f"deep{i}": f"deep{i - 1}" for i in range(1, 140)} | {"deep0": "deep0"}
    parents |= {f"lost{i}": f"lost{i - 1}" for i in range(40)}
    parents |= {f"ring{i}": f"ring{(i + 1) % 8}" for i in range(8)} | {"tail": "ring3"}
    rows = [
        {"row_no": row_no, "dataset_id": "f", "stop_id": stop, "parent_station": parent}
        for row_no, (stop, parent) in enumerate(parents.items())
    ]
    expected_by_prefix = {
        "lost": ("dangling", None, None),
        "ring": ("cycle", None, None),
        "tail": ("cycle", None, None),
    }
    expected = [
        (
            "f",
            stop,
            *(expected_by_prefix.get(stop[:4]) or ("root", "deep0", int(stop[4:]))),
        )
        for stop in parents
    ]
    assert_rows_equal(resolve_station_roots(stored(spark, "stops", rows)), expected)


def assert_page_rank(actual_df, stations: list[tuple], edges: list[tuple]) -> None:
    expected_weights, expected_scores = plain_network.page_rank(len(stations), edges)
    actual_by_station = {row[:2]: row[2:] for row in tuples(actual_df)}
    assert len(actual_by_station) == len(stations)
    assert [actual_by_station[station][0] for station in stations] == list(
        expected_weights
    )
    assert [actual_by_station[station][1] for station in stations] == pytest.approx(
        expected_scores, rel=1e-3
    )


def random_trips(
    rng: random.Random, n_stations: int, trip_lengths: list[int]
) -> list[list[tuple]]:
    """Generate random trips that may contain loops, missing times and non-monotonic times."""
    trips = []
    for length in trip_lengths:
        seconds, calls = rng.randrange(25_000, 28_000), []
        for _ in range(length):
            seconds += rng.choice([0, 60, 120, 120, 300, 600, -60])
            calls.append(
                (rng.randrange(n_stations), None if rng.random() < 0.1 else seconds)
            )
        trips.append(calls)
    return trips
