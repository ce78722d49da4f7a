"""Tests for the merged national feed. All feeds defined here are synthetic."""

from datetime import date
from random import Random

import pytest
from feedloom.operators.catalog import flatten_catalog
from feedloom.plans import outputs
from feedloom.plans.publish import export_merged_feed
from feedloom.queries.network import merged_feed_export
from feedloom.schemas import WEEKDAYS
from feedloom.sources.folder import DataFolder
from feedloom.sources.tables import read_feeds
from tests.compare import assert_rows_equal, run_sql, tuples
from tests.plain_reader import tables_from_contents
from tests.samples import MONDAY, document, document_row, stored, write_tables, make_zip

OPERATOR_FEED = {
    "agency.txt": "agency_name,agency_url\nVille Bus,https://example.org\n",
    "stops.txt": "stop_id,stop_name,stop_lat,stop_lon\na,Gare,48,2\nb,Saint-Rémy,48.01,2\nunused,Stade,49,2\n",
    "routes.txt": "route_id,route_short_name,route_type\nr,5,3\nunused,6,3\n",
    "trips.txt": "trip_id,route_id,service_id\nt,r,s\n",
    "calendar_dates.txt": "service_id,date,exception_type\ns,20260601,1\n",
    "stop_times.txt": "trip_id,stop_id,stop_sequence,arrival_time\nt,a,1,7:00:00\nt,nowhere,2,\nt,b,9,7:05:00\n",
}

# Duplicates the OPERATOR_FEED route with different IDs, spellings and service date, plus one extra trip.
# Also contains an unrelated route with the same name in another location.
AGGREGATE_FEED = {
    "stops.txt": """stop_id,stop_name,stop_lat,stop_lon
A,GARE,48.0009,2
B,St Remy,48.01,2
C,Gare,44,2
D,St Remy,44.01,2
""",
    "routes.txt": "route_id,route_short_name,route_type\nR,5,700\nFAR,5,3\n",
    "trips.txt": "trip_id,route_id,service_id,direction_id,trip_headsign\nT1,R,S,1,St Remy\nT2,R,S,,\nT3,FAR,S,,\n",
    "calendar_dates.txt": "service_id,date,exception_type\nS,20261224,1\n",
    "stop_times.txt": """trip_id,stop_id,stop_sequence,arrival_time
T1,A,1,07:00:00
T1,B,2,07:05:00
T2,A,1,25:00:00
T2,B,2,25:05:00
T3,C,1,07:00:00
T3,D,2,07:05:00
""",
}


def town(longitude: int, **overrides: str | None) -> dict:
    """Return OPERATOR_FEED with file overrides, moved to ``longitude`` to separate it from other test feeds."""
    stops = f"stop_id,stop_name,stop_lat,stop_lon\na,Gare,48,{longitude}\nb,Saint-Rémy,48.01,{longitude}\n"
    return (
        OPERATOR_FEED
        | {"stops.txt": stops}
        | {f"{name}.txt": text for name, text in overrides.items()}
    )


def make_calendar_csv(*rows: str) -> str:
    return "\n".join([f"service_id,{','.join(WEEKDAYS)},start_date,end_date", *rows])


def make_feed_with_terminus(terminus: str) -> dict:
    return town(
        3,
        stops=f"{town(3)['stops.txt']}c,{terminus}\n",
        stop_times=OPERATOR_FEED["stop_times.txt"] + "t,c,10,7:09:00\n",
    )


def make_identical_stop_times(*trip_ids: str) -> str:
    rows = "".join(
        f"{trip_id},a,1,7:00:00\n{trip_id},b,2,7:05:00\n" for trip_id in trip_ids
    )
    return f"trip_id,stop_id,stop_sequence,arrival_time\n{rows}"


DEPARTURE_ONLY_STOP_TIMES = (
    "trip_id,stop_id,stop_sequence,departure_time\nt,a,1,7:00:00\nt,b,2,7:05:00\n"
)
TERMINUS_VARIANTS = {
    "e1": "Mairie,,",
    "e2": "Mairie,48.02,3",
    "e3": "Mairie,3,48.02",
    "e4": "Marie,48.0201,3",
    "e5": "Port,48.03,3",
}
FEEDS = {
    "1": AGGREGATE_FEED,
    "2": OPERATOR_FEED,
    **{
        feed: make_feed_with_terminus(terminus)
        for feed, terminus in TERMINUS_VARIANTS.items()
    },
    "modes": town(
        4,
        routes="route_id,route_short_name,route_type\nbus,5,3\ntram,T1,0\n",
        trips="trip_id,route_id,service_id\nb,bus,s\nb2,bus,s\nt,tram,s\nidle,bus,s\nx,gone,s\ny,bus,never\n,bus,s\n",
        stop_times=make_identical_stop_times("b", "b2", "t"),
    ),
    "d1": town(5, stop_times=DEPARTURE_ONLY_STOP_TIMES),
    "d2": town(5, stop_times=DEPARTURE_ONLY_STOP_TIMES),
    "unsequenced": town(
        6, stop_times="trip_id,stop_id,arrival_time\nt,a,7:05:00\nt,b,7:00:00\nt,a,\n"
    ),
    "y1": town(
        7,
        calendar=make_calendar_csv("s,1,1,1,1,1,0,0,20270701,20991231"),
        calendar_dates=None,
    ),
    "y2": town(
        7,
        calendar=make_calendar_csv("s,1,1,1,1,1,1,0,20200101,20271231"),
        calendar_dates=None,
    ),
}


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory) -> DataFolder:
    return DataFolder(spark, str(tmp_path_factory.mktemp("published")))


@pytest.fixture(scope="module")
def files(spark, published, tmp_path_factory):
    tables = tables_from_contents(
        {feed: make_zip(content) for feed, content in FEEDS.items()}
    )
    feeds = read_feeds(spark, write_tables(tmp_path_factory.mktemp("tables"), tables))
    documents = [
        document_row(1, document(1, tags=["agrégat_region"])),
        document_row(2, document(2)),
    ]
    return export_merged_feed(
        published,
        MONDAY,
        feeds,
        flatten_catalog(stored(spark, "catalog_docs", documents)),
    )


def filter_by_feed(df, id_column: str, feed_pattern: str):
    return df.where(df[id_column].rlike(f"^({feed_pattern}):"))


def test_duplicates_are_merged_under_operator_feed_ids(files):
    assert_rows_equal(
        filter_by_feed(files["stops"], "stop_id", "1|2").select("stop_id"),
        [("2:a",), ("2:b",), ("1:C",), ("1:D",)],
    )
    routes_with_agency = filter_by_feed(files["routes"], "route_id", "1|2").join(
        files["agency"], "agency_id"
    )
    assert_rows_equal(
        routes_with_agency.select("route_id", "agency_url"),
        [("2:r", "https://example.org"), ("1:FAR", None)],
    )
    trips = filter_by_feed(files["trips"], "trip_id", "1|2").join(
        files["calendar_dates"], "service_id"
    )
    assert_rows_equal(
        trips.select("trip_id", "route_id", "date", "direction_id", "trip_headsign"),
        [
            ("2:r:t", "2:r", "20260601", "1", "St Remy"),
            ("2:r:t", "2:r", "20261224", "1", "St Remy"),
            ("1:R:T2", "2:r", "20261224", None, None),
            ("1:FAR:T3", "1:FAR", "20261224", None, None),
        ],
    )
    overnight_calls = (
        files["stop_times"]
        .where("trip_id = '1:R:T2'")
        .select("stop_sequence", "stop_id", "departure_time")
    )
    assert_rows_equal(overnight_calls, [(1, "2:a", "25:00:00"), (2, "2:b", "25:05:00")])


def test_stations_with_bad_coordinates_or_typos_are_matched_via_shared_trip(files):
    termini = (
        files["stop_times"].where("stop_sequence = 3").select("trip_id", "stop_id")
    )
    assert_rows_equal(termini, [("e1:r:t", "e2:c"), ("e5:r:t", "e5:c")])


def test_trips_are_not_deduplicated_within_a_feed(files):
    expected = [
        ("modes:bus:b", "modes:bus"),
        ("modes:bus:b2", "modes:bus"),
        ("modes:tram:t", "modes:tram"),
    ]
    assert_rows_equal(
        filter_by_feed(files["trips"], "trip_id", "modes").select(
            "trip_id", "route_id"
        ),
        expected,
    )


def test_duplicate_trips_with_only_departure_times_are_merged(files):
    calls = filter_by_feed(files["stop_times"], "trip_id", "d1|d2").select(
        "trip_id", "arrival_time"
    )
    assert_rows_equal(calls, [("d1:r:t", "07:00:00"), ("d1:r:t", "07:05:00")])


def test_calls_without_stop_sequence_are_ordered_by_time(files):
    calls = filter_by_feed(files["stop_times"], "trip_id", "unsequenced").select(
        "stop_sequence", "stop_id"
    )
    assert_rows_equal(calls, [(1, "unsequenced:b"), (2, "unsequenced:a")])


def test_past_and_far_future_service_is_exported_as_date_ranges(files):
    trips = filter_by_feed(files["trips"], "trip_id", "y1|y2").join(
        files["calendar"], "service_id"
    )
    expected = [
        ("y1:r:t", "1", "20200101", "20271231"),
        ("y1:r:t:2", "0", "20280101", "20991231"),
    ]
    assert_rows_equal(
        trips.select("trip_id", "saturday", "start_date", "end_date"), expected
    )


@pytest.mark.usefixtures("files")
def test_rejected_trips_and_calls_have_a_reason(published):
    rejected_trips = published.read(outputs.MERGED_TRIP_SOURCES, MONDAY).where(
        "merged_trip_id IS NULL"
    )
    expected = [
        ("idle", "no usable call"),
        ("x", "unknown route"),
        ("y", "no service day"),
        (None, "no trip id"),
    ]
    assert_rows_equal(rejected_trips.select("trip_id", "reason"), expected)
    rejected_calls = (
        published.read(outputs.MERGED_REJECTED_CALLS, MONDAY)
        .select("stop_id", "reason")
        .distinct()
    )
    assert_rows_equal(
        rejected_calls,
        [("nowhere", "unknown stop"), ("a", "neither sequence nor time")],
    )


def test_export_has_unique_keys_referential_integrity_and_trip_lineage(
    spark, tables_dir, tmp_path
):
    n_calls = merged_feed_export(spark, tables_dir, data_dir=str(tmp_path)).count()
    current_version = DataFolder(spark, str(tmp_path)).current(MONDAY)

    def read_columns(table: str, *columns: str) -> list[tuple]:
        (table_path,) = current_version.paths(f"{outputs.MERGED_FEED}/{table}")
        csv_source = f"read_csv('{table_path.removeprefix('file:')}/*.csv', all_varchar = true, header = true, escape = '\"')"
        return tuples(
            run_sql(tables_dir, f"SELECT {', '.join(columns)} FROM {csv_source}")
        )

    for child_table, key, parent_table in [
        ("stop_times", "stop_id", "stops"),
        ("stop_times", "trip_id", "trips"),
        ("trips", "route_id", "routes"),
        ("routes", "agency_id", "agency"),
    ]:
        assert sorted(set(read_columns(child_table, key))) == sorted(
            read_columns(parent_table, key)
        )
    weekly_services = read_columns("calendar", "service_id")
    assert len(set(weekly_services)) == len(weekly_services)
    assert set(read_columns("trips", "service_id")) == {
        *weekly_services,
        *read_columns("calendar_dates", "service_id"),
    }
    assert (
        len(set(read_columns("stop_times", "trip_id", "stop_sequence"))) == n_calls > 0
    )

    lineage = tuples(current_version.read(outputs.MERGED_TRIP_SOURCES))
    source_trips = run_sql(
        tables_dir, "SELECT dataset_id, route_id, trip_id, service_id FROM trips"
    )
    assert {row[:4] for row in lineage} == set(tuples(source_trips))
    trip_ids = set(read_columns("trips", "trip_id"))
    assert all(
        ((merged_trip_id,) in trip_ids) != bool(reason)
        for *_, merged_trip_id, reason in lineage
    )
