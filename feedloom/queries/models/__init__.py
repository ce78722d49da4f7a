"""Queries that train models on the stored tables. Each also saves a table for evaluating the model."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from feedloom.models import hop_seconds, route_mode, school_feeds, station_profiles
from feedloom.operators.catalog import key_catalog_by_feed
from feedloom.plans import outputs
from feedloom.queries.inputs import (
    RUN_DATE,
    get_data_folder,
    load_catalog,
    load_service_day,
)


def predict_route_mode(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Predict every active route's mode from its service features, to impute unknown route types."""
    service_day = load_service_day(spark, tables_dir, run_date)
    predictions = route_mode.predict_route_mode(service_day.hops(), service_day.modes)
    get_data_folder(spark, data_dir).report(
        outputs.ROUTE_MODE_SCORES, run_date, route_mode.held_out_scores(predictions)
    )
    return predictions


def predict_hop_seconds(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Predict the travel time of every hop between stations with coordinates, to impute missing durations."""
    service_day = load_service_day(spark, tables_dir, run_date)
    predictions = hop_seconds.predict_hop_seconds(service_day.hops(), service_day.modes)
    get_data_folder(spark, data_dir).report(
        outputs.HOP_SECONDS_SCORES, run_date, hop_seconds.evaluate_holdout(predictions)
    )
    return predictions.drop("baseline_seconds")


def predict_school_feeds(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Score how likely each feed is to be a school network from its timetable, alongside the catalogue label."""
    features = school_feeds.feed_features(load_service_day(spark, tables_dir, run_date))
    labels = key_catalog_by_feed(
        load_catalog(spark, tables_dir, run_date), "is_scolaire"
    )
    predictions = school_feeds.predict_school_feeds(features, labels)
    scores = school_feeds.held_out_scores(predictions)
    get_data_folder(spark, data_dir).report(
        outputs.SCHOOL_FEED_SCORES, run_date, scores
    )
    return predictions


def station_profile_clusters(
    spark: SparkSession,
    tables_dir: str,
    run_date: date = RUN_DATE,
    data_dir: str | None = None,
) -> DataFrame:
    """Cluster stations into five types by their daily service profile."""
    profiles = station_profiles.build_station_profiles(
        load_service_day(spark, tables_dir, run_date).calls
    )
    clusters = station_profiles.cluster_profiles(profiles)
    get_data_folder(spark, data_dir).report(
        outputs.STATION_TYPE_CENTRES, run_date, clusters.centres
    )
    return clusters.stations
