"""Tests for timetable shuffle volume when no table is small enough to broadcast. The feed is synthetic."""

from collections import Counter
from dataclasses import replace
from unittest import mock

import pytest

from feedloom.operators import quality, screening, supply
from feedloom.operators.national import (
    build_dedup_audit,
    national_stops,
    build_national_stops_prefiltered,
)
from feedloom.operators.stops import station_ids
from feedloom.queries import network, service
from feedloom.queries.inputs import load_service_day
from feedloom.session import apply_default_conf
from feedloom.sources import scratch
from tests.compare import assert_rows_equal, tuples
from tests.samples import MONDAY, frame, stored, write_tables
from tests.test_network import timetable

N_TRIPS, N_STOPS = 100, 70
N_STOP_TIMES = N_TRIPS * N_STOPS


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return apply_default_conf(session)


@pytest.fixture(scope="module")
def line_dir(spark, tmp_path_factory) -> str:
    """Write a feed with a long bus line whose travel times vary by trip, a call at an unknown stop, and a train."""

    def make_rows(columns: str, values) -> list[dict]:
        return [
            {"dataset_id": "f", **dict(zip(columns.split(), row))} for row in values
        ]

    def make_call(trip: int, stop: int) -> tuple:
        seconds = 60 * stop + trip * (stop > 0) % 50
        return (
            f"t{trip}",
            f"q{stop}",
            str(stop),
            f"{7 + seconds // 3600}:{seconds // 60 % 60:02}:{seconds % 60:02}",
        )

    calls = [
        make_call(trip, stop) for trip in range(N_TRIPS) for stop in range(N_STOPS)
    ]
    calls += [
        ("t0", "nowhere", "99", None),
        ("train", "q9", "1", "6:40:00"),
        ("train", "q0", "2", "6:50:00"),
    ]
    stops = [(i, f"q{i}", f"s{i}", None, None) for i in range(N_STOPS)]
    stops += [
        (N_STOPS + i, f"s{i}", None, str(40 + i / 10), "2") for i in range(N_STOPS)
    ]
    trips = [
        *((f"t{trip}", "bus", "day") for trip in range(N_TRIPS)),
        ("train", "rail", "day"),
    ]
    tables = {
        "stop_times": make_rows("trip_id stop_id stop_sequence arrival_time", calls),
        "stops": make_rows("row_no stop_id parent_station stop_lat stop_lon", stops),
        "trips": make_rows("trip_id route_id service_id", trips),
        "routes": make_rows(
            "row_no route_id route_short_name route_type",
            [(0, "bus", "B", "3"), (1, "rail", "R", "2")],
        ),
        "calendar_dates": make_rows(
            "service_id date exception_type", [("day", "20260601", "1")]
        ),
    }
    return write_tables(tmp_path_factory.mktemp("line"), tables)


@pytest.fixture(scope="module")
def day(large, line_dir):
    return load_service_day(large, line_dir, MONDAY)


@pytest.fixture
def written(monkeypatch) -> Counter:
    """Count the rows written to scratch tables, by label."""
    row_counts = Counter()
    original_write = scratch._write

    def write_and_count(rows, label, partition_by) -> str:
        path = original_write(rows, label, partition_by)
        row_counts[label] += (
            rows.sparkSession.read.schema(rows.schema).parquet(path).count()
        )
        return path

    monkeypatch.setattr(scratch, "_write", write_and_count)
    return row_counts


def shuffled_rows(rows) -> int:
    """Execute a DataFrame's plan and return the total number of shuffle records written."""

    def count_shuffle_records(node) -> int:
        node_type = node.getClass().getSimpleName()
        children = node.children()
        if node_type == "AdaptiveSparkPlanExec":
            return count_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return count_shuffle_records(node.plan())
        records_written = (
            node.metrics().apply("shuffleRecordsWritten").value()
            if node_type == "ShuffleExchangeExec"
            else 0
        )
        return records_written + sum(
            count_shuffle_records(children.apply(index))
            for index in range(children.size())
        )

    execution = rows.select("*")._jdf.queryExecution()
    execution.toRdd().count()
    return count_shuffle_records(execution.executedPlan())


def test_split_matched_unmatched_preserves_duplicates_and_null_keys(large, monkeypatch):
    monkeypatch.setattr(screening, "MOST_WORD_BITS", 1)
    keys = [None, None, *range(200), *range(100)]
    lookup_df = frame(
        large, "key int", [(key,) for key in [None, 0, *range(0, 200, 2)]]
    )
    matched_df, unmatched_df = screening.split_matched_unmatched(
        frame(large, "key int", [(key,) for key in keys]), lookup_df, ["key"]
    )
    assert_rows_equal(
        matched_df, [(key,) for key in keys if key is not None and key % 2 == 0]
    )
    assert_rows_equal(unmatched_df, [(key,) for key in keys if key is None or key % 2])


def get_timetable_digest(query, spark, tables_dir):
    """Capture the timetable digest that a network query uses as its input."""
    with mock.patch.object(
        network, "_map_and", side_effect=InterruptedError
    ) as mock_map_and, pytest.raises(InterruptedError):
        query(spark, tables_dir)
    return mock_map_and.call_args.args[1]


def test_full_rows_are_compared_only_for_candidate_duplicate_keys(large, day):
    edge_cases = [
        ("1", "a"),
        ("1", "a"),
        ("1", "b"),
        ("01", "a"),
        ("65", "a"),
        ("x", None),
        ("x", ""),
        (None, "a"),
    ]
    rows = [
        {
            "dataset_id": "f",
            "trip_id": "odd",
            "stop_sequence": sequence,
            "stop_id": stop,
        }
        for sequence, stop in edge_cases
    ]
    stop_times_df = day.feeds.stop_times.union(stored(large, "stop_times", rows))
    conflicts_df = quality.find_key_conflicts(
        replace(day.feeds, stop_times=stop_times_df)
    )
    assert shuffled_rows(conflicts_df) < N_STOP_TIMES / 4
    assert_rows_equal(
        conflicts_df.where("table_name = 'stop_times'"),
        [("f", "stop_times", N_STOP_TIMES + 11, 1, N_STOP_TIMES + 7, 1, 2)],
    )


def test_service_levels_shuffle_calls_once(large, line_dir):
    with mock.patch.object(
        supply, "materialize", wraps=supply.materialize
    ) as materialize_spy:
        result_df = service.station_service_levels(large, line_dir)
    assert shuffled_rows(materialize_spy.call_args.args[0]) < 1.4 * N_STOP_TIMES
    assert_rows_equal(
        result_df.where("station_id = 's0'").select("n_calls", "n_routes", "n_hours"),
        [(N_TRIPS + 1, 2, 2)],
    )


def test_lines_are_flagged_without_shuffling_calls(day):
    with mock.patch(
        "feedloom.operators.service_day.materialize_all", wraps=scratch.materialize_all
    ) as materialize_spy:
        assert_rows_equal(
            day.lines().select("route_id", "ligne_ad"),
            [("bus", False), ("rail", False)],
        )
    assert (
        sum(map(shuffled_rows, materialize_spy.call_args.kwargs.values()))
        < N_STOP_TIMES / 4
    )


def test_dedup_audit_does_not_materialize_unique_rows(large, written):
    unique_exprs = [
        f"string(id) AS {name}"
        for name in ["dataset_id", "stop_id", "route_id", "agency_id", "agency_lang"]
    ]
    shared_exprs = [
        f"string(id % 999) AS {name}"
        for name in ["stop_name_red", "route_short_name", "route_type"]
    ]
    position_exprs = [
        "48D AS latitude",
        "double(if(id = 0, '-0.0', '0.0')) AS longitude",
    ]
    audit_df = build_dedup_audit(
        large.range(1000).selectExpr(
            *unique_exprs, *shared_exprs, *position_exprs, "id AS freq_ppm_max"
        )
    )
    assert_rows_equal(
        audit_df.select("stop_id", "reason", "winner_stop_id"),
        [("0", "same place", "999")],
    )
    assert written["kept-copies"] < 10


def test_national_table_shuffles_only_candidate_duplicates(large):
    def make_duplicate_id_expr(row_id: int, name: str) -> str:
        return f"string(if(id = {row_id}, {row_id - 990}, id)) AS {name}"

    # Rows 0, 1 and 2 each have one duplicate, matched by location, by IDs and by grid cell respectively.
    id_exprs = [
        make_duplicate_id_expr(991, name)
        for name in ["stop_id", "route_id", "agency_id"]
    ]
    line_exprs = [
        "string(id % 990) AS stop_name_red",
        "'A' AS route_short_name",
        "'bus' AS route_type",
    ]
    position_exprs = [
        "48D + if(id = 992, 0.0001, int(id > 990)) AS latitude",
        "double(if(id = 0, '-0.0', '0')) AS longitude",
    ]
    other_exprs = [
        "string(id) AS dataset_id",
        "'fr' AS agency_lang",
        "id AS freq_ppm_max",
    ]
    rows = large.range(1000).selectExpr(
        *id_exprs, *line_exprs, *position_exprs, *other_exprs
    )
    result_df = build_national_stops_prefiltered(rows)
    assert_rows_equal(result_df, tuples(national_stops(rows)))
    assert {row_id for (row_id,) in tuples(result_df.select("freq_ppm_max"))} == set(
        range(3, 1000)
    )
    assert shuffled_rows(result_df) < 200
