import pytest
from pyspark.sql import functions as F

from feedloom.operators.national import deduplicate, relabel_rare_unknown_mode
from feedloom.operators.ranking import with_rank, with_row_number
from feedloom.operators.screening import split_by_bloom_filter
from tests.compare import assert_rows_equal, tuples
from tests.samples import frame

ROW_SCHEMA = "dataset_id string, stop_id string, freq_ppm_max bigint, latitude double, longitude double"
SAME_ROUTE_EXPRS = [
    "'gare' AS stop_name_red",
    "'r' AS route_id",
    "'A' AS route_short_name",
    "'bus' AS route_type",
]


@pytest.mark.parametrize("n_rows, label", [(1000, "non renseigné"), (1001, "autres")])
def test_unknown_mode_is_relabeled_only_strictly_below_threshold(spark, n_rows, label):
    df = frame(
        spark,
        "route_type string",
        [("non renseigné",), ("non renseigné TAD",), *[("bus",)] * (n_rows - 2)],
    )
    assert_rows_equal(
        relabel_rare_unknown_mode(df, 0.001).distinct(),
        [(label,), ("non renseigné TAD",), ("bus",)],
    )


def test_unknown_mode_share_is_computed_per_date(spark):
    rows = [
        ("1", "non renseigné"),
        ("1", "bus"),
        ("2", "non renseigné"),
        *[("2", "bus")] * 3000,
    ]
    relabeled_df = relabel_rare_unknown_mode(
        frame(spark, "day string, route_type string", rows), 0.001, within=["day"]
    )
    assert_rows_equal(
        relabeled_df.where("route_type != 'bus'"),
        [("1", "non renseigné"), ("2", "autres")],
    )


def test_deduplicate_applies_each_rule_and_is_idempotent(spark):
    expected = [
        ("10", "a", 3, 48.0001, 2.0),
        ("2", "edge", 1, 48.0006, 2.0),
        ("2", "y", 2, 50.0, None),
    ]
    duplicates = [
        ("9", "same place", 3, 48.0001, 2.0),
        ("9", "a", 2, 10.0, 10.0),
        ("1", "same cell", 1, 48.0004, 2.0),
        ("1", "x", 1, 50.0, None),
    ]
    df = frame(spark, ROW_SCHEMA, expected + duplicates).selectExpr(
        "*", *SAME_ROUTE_EXPRS, "string(NULL) AS agency_id"
    )
    deduplicated_df = deduplicate(df)
    assert_rows_equal(deduplicated_df.select(deduplicated_df.columns[:5]), expected)
    assert_rows_equal(
        deduplicate(deduplicated_df.repartition(3)), tuples(deduplicated_df)
    )


def test_with_rank_assigns_equal_rank_to_ties(spark):
    df = frame(spark, "feed string, n bigint", [("a", 5), ("a", 5), ("a", 2), ("b", 1)])
    assert_rows_equal(
        with_rank(df, ["feed"], "n", "rank"),
        [("a", 5, 1), ("a", 5, 1), ("a", 2, 3), ("b", 1, 1)],
    )


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(1000).selectExpr("if(id < 990, 'hot', 'cold') AS feed", "id")
    expected = [
        ("hot", i, i + 1) if i < 990 else ("cold", i, i - 989) for i in range(1000)
    ]
    assert_rows_equal(with_row_number(df, ["feed"], ["id"], "place"), expected)


@pytest.mark.parametrize("n_known", [1000, None])
def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark, n_known):
    candidates, non_matches = map(
        tuples,
        split_by_bloom_filter(
            spark.range(20_000), spark.range(1000), F.xxhash64("id"), n_known
        ),
    )
    assert sorted(candidates + non_matches) == tuples(spark.range(20_000))
    assert min(non_matches) >= (1000,) and len(candidates) < 1300
