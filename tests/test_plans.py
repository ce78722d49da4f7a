"""Tests for the physical plan properties that determine whether the jobs scale."""

import re

import pytest

from feedloom.operators import calls, national, routes, stops, validation
from feedloom.operators.station_routes import COLUMNS, station_routes
from feedloom.queries.inputs import load_catalog, load_service_day
from feedloom.session import apply_default_conf
from tests.samples import MONDAY


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.maxMetadataStringLength", "1000")
    return session


@pytest.fixture(scope="module")
def day(large, tables_dir):
    return load_service_day(large, tables_dir, MONDAY)


@pytest.fixture
def plan(capsys):
    def explain(df) -> str:
        df.explain()
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return explain


def test_national_table_avoids_python_udfs_broadcasts_and_cross_joins(day, plan):
    frequency_df = calls.compute_peak_frequency(day.platforms)
    lines_df = routes.get_active_lines(
        routes.describe_routes(day.feeds), calls.flag_on_demand_routes(frequency_df)
    )
    station_routes_df = station_routes(
        frequency_df,
        routes.filter_main_mode_lines(lines_df),
        stops.normalize_stop_names(day.feeds.stops),
        MONDAY,
    )
    plan_text = plan(national.national_stops(station_routes_df)) + plan(
        validation.feed_status(day.feeds, day.services, frequency_df)
    )
    assert not re.search("Python|Arrow|Broadcast|Cartesian", plan_text)


def test_stop_times_is_scanned_once_with_column_pruning(day, plan):
    (scan,) = re.findall(
        r"FileScan.*stop_times\.parquet.*",
        plan(calls.compute_peak_frequency(day.platforms)),
    )
    assert "departure_time" not in scan and "IsNotNull(trip_id)" in scan


def test_call_deduplication_reuses_join_partitioning(day, plan):
    assert not re.search(
        r"Exchange hashpartitioning\([^)]*arrival_time", plan(day.platforms)
    )


def test_skewed_trip_is_split_across_tasks(spark, plan):
    session = apply_default_conf(spark.newSession())
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for size_key in [
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ]:
        session.conf.set(f"spark.sql.adaptive.{size_key}", "64k")
    session.conf.set("spark.sql.shuffle.partitions", "32")
    other_key_exprs = [
        f"string(hash(id, '{name}')) AS {name}" for name in calls.CALL_DEDUP_KEY[2:]
    ]
    single_feed_expr = "string(sign(id + 1)) AS dataset_id"
    skewed_trip_expr = "string(if(id % 3 = 0, 0, id)) AS trip_id"
    stop_times_df = session.range(60_000, numPartitions=8).selectExpr(
        single_feed_expr, skewed_trip_expr, *other_key_exprs
    )
    runs_df = session.range(60_000).selectExpr(
        single_feed_expr, "string(id) AS trip_id"
    )

    result_df = calls.get_run_calls(stop_times_df, runs_df)
    assert result_df.toArrow().num_rows == 60_000
    assert "skew=true" in plan(result_df)


def test_timetable_window_reuses_join_partitioning(day, plan):
    plan_above_join = plan(day.timetable).partition("SortMergeJoin")[0]
    assert "Window" in plan_above_join and "Exchange" not in plan_above_join


def test_partial_deduplication_precedes_each_shuffle(large, plan):
    df = large.range(9).selectExpr(
        *(f"hash(id, '{name}') AS {name}" for name in COLUMNS)
    )
    plan_text = plan(national.deduplicate(df))
    assert (
        len(re.findall(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan_text))
        == plan_text.count("Exchange")
        == 3
    )


def test_date_filters_are_pushed_down(large, day, tables_dir, plan):
    assert "EqualTo(date_extraction,2026-06-01)" in plan(
        load_catalog(large, tables_dir, MONDAY)
    )
    services_plan = plan(day.services)
    assert (
        "EqualTo(date,20260601)" in services_plan
        and "EqualTo(monday,1)" in services_plan
    )


def test_catalog_json_is_parsed_once(large, tables_dir, plan):
    assert plan(load_catalog(large, tables_dir, MONDAY)).count("from_json") == 1
