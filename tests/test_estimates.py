"""Tests that compare approximate aggregates with exact results and evaluate models on holdout feeds."""

from bisect import bisect_left, bisect_right
from collections import defaultdict

import numpy as np
import pytest

from feedloom.models import hop_seconds, route_mode, school_feeds, station_profiles
from feedloom.plans import outputs
from feedloom.queries import models, service
from feedloom.queries.inputs import load_service_day
from feedloom.sources.scratch import materialize_all
from tests.compare import assert_rows_equal, run_reference_query, tuples
from tests.samples import MONDAY, frame


@pytest.fixture(scope="module")
def modes(each_dir):
    return {
        row[:2]: row[-1]
        for row in tuples(run_reference_query(each_dir, "route_directory"))
    }


@pytest.fixture(scope="module")
def large_dir(data_root):
    """Return the sf0.1 dataset path, since holdout metrics are only meaningful with hundreds of feeds."""
    return str(data_root / "sf0.1")


@pytest.fixture(scope="module")
def hops_and_modes(spark, large_dir):
    service_day = load_service_day(spark, large_dir, MONDAY)
    return materialize_all(hops=service_day.hops(), modes=service_day.modes)


def test_approx_mode_reach_is_within_five_percent(spark, each_dir, modes):
    calls_by_group = defaultdict(list)
    for call in run_reference_query(each_dir, "day_calls").to_pylist():
        for hour in [] if call["hour"] is None else [call["hour"], -1]:
            calls_by_group[modes[call["dataset_id"], call["route_id"]], hour].append(
                call
            )
    actual = tuples(service.approx_mode_reach(spark, each_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(calls)) for key, calls in calls_by_group.items()
    )
    for mode, hour, _, *estimates in actual:
        group_calls = calls_by_group[mode, hour]
        exact_counts = [
            len({(call["dataset_id"], call[key]) for call in group_calls})
            for key in ["station_id", "trip_id"]
        ]
        assert estimates == pytest.approx(exact_counts, rel=0.05, abs=2)


def test_approx_headway_quantiles_have_rank_error_within_one_percent(
    spark, each_dir, modes
):
    gaps = defaultdict(list)
    for feed, route, _, _, seconds, gap in tuples(
        run_reference_query(each_dir, "departure_gaps").drop_null().sort_by("gap")
    ):
        gaps[modes[feed, route], seconds // 3600].append(gap)
    actual = tuples(service.approx_headway_quantiles(spark, each_dir))
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(values)) for key, values in gaps.items()
    )
    for mode, hour, n_gaps, *quantiles in actual:
        for probability, value in zip([0.5, 0.9, 0.99], quantiles):
            ranks = range(
                bisect_left(gaps[mode, hour], value) + 1,
                bisect_right(gaps[mode, hour], value) + 1,
            )
            assert (
                min(abs(rank - probability * n_gaps) for rank in ranks)
                <= 0.01 * n_gaps + 1
            )


def test_route_mode_model_is_accurate_and_independent_of_partitioning(hops_and_modes):
    hops, known_modes = hops_and_modes
    predictions = route_mode.predict_route_mode(hops, known_modes)
    routes = predictions.toArrow().to_pandas()
    holdout = routes[routes.held_out & routes.known_mode.notna()]
    is_correct = holdout.predicted_mode == holdout.known_mode
    recall = is_correct.groupby(holdout.known_mode).agg(["mean", "size"])

    assert routes.predicted_mode.notna().all()
    assert (
        is_correct.mean()
        >= (holdout.known_mode == routes[~routes.held_out].known_mode.mode()[0]).mean()
    )
    assert recall[recall["size"] >= 10]["mean"].mean() >= 0.55
    assert (None, len(holdout), pytest.approx(is_correct.mean())) in tuples(
        route_mode.held_out_scores(predictions)
    )
    assert_rows_equal(
        route_mode.predict_route_mode(hops.repartition(3), known_modes.repartition(5)),
        tuples(predictions),
    )


def test_route_mode_model_classifies_unlabeled_routes_with_two_classes(spark):
    routes = {
        f"{mode}{i}": (mode, metres)
        for mode, metres in [("bus", 400), ("train", 9000)]
        for i in range(20)
    }
    routes |= {
        "short": ("non renseigné", 450),
        "long": ("non renseigné", 8000),
        "lost": ("non renseigné", None),
    }
    schema = "dataset_id string, route_id string, position int, from_seconds int, duration int, metres double"
    hops = frame(
        spark,
        schema,
        [("1", route, 1, None, 0, metres) for route, (_, metres) in routes.items()],
    )
    labels = [("1", route, mode) for route, (mode, _) in routes.items()]
    predictions = route_mode.predict_route_mode(
        hops, frame(spark, "dataset_id string, route_id string, mode string", labels)
    )
    mode_by_route = dict(tuples(predictions.select("route_id", "predicted_mode")))
    assert (mode_by_route["short"], mode_by_route["long"]) == (
        "bus",
        "train",
    ) and mode_by_route["lost"] in ("bus", "train")


def test_hop_seconds_model_outperforms_median_baseline(hops_and_modes):
    predictions = hop_seconds.predict_hop_seconds(*hops_and_modes)
    hops = (
        predictions.select("known_seconds", "held_out", "predicted_seconds")
        .toArrow()
        .to_pandas()
    )
    holdout = hops[hops.held_out].dropna()
    model_mae = (holdout.predicted_seconds - holdout.known_seconds).abs().mean()
    baseline_mae = (
        (hops[~hops.held_out].known_seconds.median() - holdout.known_seconds)
        .abs()
        .mean()
    )

    assert len(hops) == hops_and_modes[0].where("metres IS NOT NULL").count()
    assert hops.predicted_seconds.between(0, 7200).all()
    assert model_mae <= 0.8 * baseline_mae
    assert_rows_equal(
        hop_seconds.evaluate_holdout(predictions),
        [(len(holdout), model_mae, baseline_mae)],
    )


def test_models_without_training_rows_predict_null(hops_and_modes):
    hops, known_modes = hops_and_modes
    holdout_hops = hops.where("md5(dataset_id) < '04'")
    for predict in [route_mode.predict_route_mode, hop_seconds.predict_hop_seconds]:
        predictions = predict(holdout_hops, known_modes)
        assert_rows_equal(
            predictions.select(predictions.colRegex("`predicted_.*`")).distinct(),
            [(None,)],
        )


def test_school_feed_model_meets_auc_threshold(spark, large_dir, folder):
    predictions = tuples(
        models.predict_school_feeds(spark, large_dir, data_dir=folder.root)
    )
    positive_scores = [
        score for _, label, held_out, score in predictions if held_out and label is True
    ]
    negative_scores = [
        score
        for _, label, held_out, score in predictions
        if held_out and label is False
    ]
    auc = (np.sign(np.subtract.outer(positive_scores, negative_scores)).mean() + 1) / 2
    assert all(0 <= score <= 1 for *_, score in predictions)
    assert auc >= 0.75
    reported_metrics = tuples(folder.read(outputs.SCHOOL_FEED_SCORES, MONDAY))
    assert reported_metrics == [
        (len(positive_scores), len(negative_scores), pytest.approx(auc))
    ]


def test_auc_is_exact_for_close_scores(spark):
    rows = [
        (True, 0.500002),
        (False, 0.500001),
        (False, 0.500002),
        (False, 0.1),
        (False, 0.9),
    ]
    predictions = frame(spark, "is_scolaire boolean, score double", rows).selectExpr(
        "*", "true AS held_out"
    )
    assert_rows_equal(school_feeds.held_out_scores(predictions), [(1, 4, 2.5 / 4)])


def test_school_scores_are_constant_when_a_class_is_missing(spark):
    features = frame(
        spark, "dataset_id string, evening double", [("1", 0.1), ("2", 0.9)]
    )
    labels = frame(spark, "dataset_id string, is_scolaire boolean", [("1", False)])
    assert_rows_equal(
        school_feeds.predict_school_feeds(features, labels).select("score"),
        [(0.5,), (0.5,)],
    )


def test_station_clusters_are_compact_and_converged(spark, each_dir, folder):
    hourly_counts = defaultdict(lambda: np.zeros(24))
    for call in run_reference_query(each_dir, "day_calls").to_pylist():
        if call["regular"] and call["hour"] is not None:
            hourly_counts[call["dataset_id"], call["station_id"]][
                call["hour"] % 24
            ] += 1
    actual = tuples(
        models.station_profile_clusters(spark, each_dir, data_dir=folder.root)
    )
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, n.sum()) for key, n in hourly_counts.items() if n.sum() >= 10
    )

    profiles = np.array([hourly_counts[row[:2]] / row[2] for row in actual])
    clusters = np.array([row[3] for row in actual])
    n_clusters = min(5, len(np.unique(profiles, axis=0)))
    assert set(clusters) == set(range(n_clusters))
    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(n_clusters)]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(actual)), clusters]
    assert [row[4] for row in actual] == pytest.approx(assigned_distances)
    assert (distances.argmin(axis=1) == clusters).mean() >= 0.95
    assert (assigned_distances**2).sum() <= 0.8 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    cluster_sizes = folder.read(outputs.STATION_TYPE_CENTRES, MONDAY).select(
        "cluster", "n_stations"
    )
    assert_rows_equal(cluster_sizes, list(enumerate(np.bincount(clusters).tolist())))


@pytest.mark.parametrize("n_distinct", [0, 2, 6])
def test_skewed_profiles_do_not_leave_empty_clusters(spark, n_distinct):
    peak_hours = [*range(n_distinct), *[0] * 100 * n_distinct]
    rows = [
        ("f", str(i), 10, [float(hour == peak_hour) for hour in range(24)])
        for i, peak_hour in enumerate(peak_hours)
    ]
    profiles = frame(
        spark,
        "dataset_id string, station_id string, n_calls bigint, profile array<double>",
        rows,
    )
    clusters = (
        station_profiles.cluster_profiles(profiles)
        .stations.select("cluster")
        .distinct()
    )
    assert clusters.count() == min(n_distinct, 5)
