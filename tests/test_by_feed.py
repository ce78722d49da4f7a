"""Test steps that partition by feed, using synthetic feeds. Broadcast joins are disabled to simulate large tables."""

import re

import pytest

from feedloom.operators import by_feed
from feedloom.queries import national
from feedloom.queries.inputs import load_service_day
from feedloom.session import apply_default_conf
from feedloom.sources import scratch
from tests.compare import assert_rows_equal, tuples
from tests.samples import MONDAY, frame


@pytest.fixture(scope="module")
def large(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.shuffle.partitions", "2")
    return apply_default_conf(session)


@pytest.fixture
def shuffle_keys(monkeypatch) -> dict[str, set[str]]:
    """Record the shuffle keys in each scratch table's physical plan, grouped by label."""
    keys_by_label, original_write = {}, scratch._write

    def record_keys_and_write(df, label, partition_by) -> str:
        plan = re.sub(
            r"#\d+L?",
            "",
            df.select("*")._jdf.queryExecution().executedPlan().toString(),
        )
        keys_by_label.setdefault(label, set()).update(
            re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)
        )
        return original_write(df, label, partition_by)

    monkeypatch.setattr(scratch, "_write", record_keys_and_write)
    return keys_by_label


def test_calls_join_trips_and_stops_in_one_shuffle(large, dirty_dir, shuffle_keys):
    assert_rows_equal(
        national.day_calls(large, dirty_dir),
        tuples(load_service_day(large, dirty_dir, MONDAY).calls),
    )
    assert shuffle_keys["calls"] == {"dataset_id"}


def test_large_feed_is_not_shuffled_to_single_partition(
    large, shuffle_keys, monkeypatch
):
    monkeypatch.setattr(by_feed, "MOST_ROWS_TOGETHER", 4)
    row_counts = {"small": 4, "large": 5, None: 6}
    df = frame(
        large,
        "dataset_id string, key int",
        [(feed, i % 2) for feed in row_counts for i in range(row_counts[feed])],
    )

    def make_count_step(strategy: str) -> by_feed.Step:
        return lambda rows: {
            strategy: rows.groupBy("dataset_id", "key")
            .count()
            .selectExpr("*", f"'{strategy}' AS way")
        }

    (result_df,) = by_feed.feed_by_feed(
        {"rows": df}, make_count_step("together"), make_count_step("apart")
    )
    large_feed_rows = [
        ("large", 0, 3, "apart"),
        ("large", 1, 2, "apart"),
        (None, 0, 3, "apart"),
        (None, 1, 3, "apart"),
    ]
    assert_rows_equal(
        result_df,
        [("small", 0, 2, "together"), ("small", 1, 2, "together"), *large_feed_rows],
    )
    assert (shuffle_keys["together"], shuffle_keys["apart"]) == (
        {"dataset_id"},
        {"dataset_id, key"},
    )
    assert large.conf.get("spark.sql.requireAllClusterKeysForCoPartition") == "true"


def test_national_peak_frequency_aggregation_is_partitioned_by_feed(
    large, dirty_dir, shuffle_keys, monkeypatch
):
    service_day = load_service_day(large, dirty_dir, MONDAY)
    colocated_rows = tuples(service_day.results().station_routes)
    assert shuffle_keys["frequency"] == {"dataset_id"}
    monkeypatch.setattr(by_feed, "MOST_ROWS_TOGETHER", 0)
    assert_rows_equal(service_day.results().station_routes, colocated_rows)
