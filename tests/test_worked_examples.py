"""Check queries on a small synthetic network against hand-computed results, covering both sides of every threshold."""

from datetime import date

import pytest

from feedloom.schemas import WEEKDAYS
from tests.ahead import running
from tests.compare import assert_rows_equal, tuples
from tests.plain_reader import tables_from_contents
from tests.samples import write_tables, make_zip

# The bus stop Parvis is 111.2 m, or 93 s on foot, from the rail station Gare. All others are over a kilometre apart.
STOPS = """stop_id,stop_name,stop_lat,stop_lon,parent_station
V,Ville,47,2,
G,Gare,48,2,
P,Parvis,48.001,2,
M,Mairie,48.02,2,
E,École,48.04,2,
L,Lac,48.06,2,
F,Forêt,48.08,2,
I,Île,48.10,2,
I,Îlot,48.10,2,
Q,Quai,48.12,2,GHOST
,Sans id,48.14,2,
"""
# Maps trip_id to (route_id, service_id, calls). A call listed without a time has no arrival_time.
TRIPS = {
    "train": ("T", "WK", "V 06:30:00, G 07:00:00"),
    "too_soon": ("A", "WK", "P 07:02:59, M 07:12:00"),
    "first": ("A", "WK", "P 07:03:00, M 07:13:00"),
    "last": ("A", "WK", "P 07:30:00, M 07:40:00"),
    "too_late": ("A", "WK", "P 07:30:01, M 07:41:00"),
    "missed": ("X", "WK", "P 07:01:32, M 07:05:00"),
    "onward": ("B", "WK", "M 07:12:00, E 09:00:00, L 09:00:01"),
    "back": ("C", "WK", "M 10:00:00, P 10:10:00"),
    "spaced": ("D", "WK", "F 08:59:58, L, E, M 09:00:02, I"),
    "night": ("N", "ALL", "F 23:59:59, I 24:00:00"),
    "saturday": ("A", "SAT", "P 08:59:59, M 09:00:00"),
}
ORPHAN_STOP_TIMES = ["ghost,1,P", "ghost,1,M"]
CALENDAR = f"""service_id,{",".join(WEEKDAYS)},start_date,end_date
WK,1,1,1,1,1,0,0,20260601,20260605
ALL,1,1,1,1,1,1,1,20260531,20260601
"""


def feed(trips: dict[str, tuple], last_date: str) -> bytes:
    calls = [
        f"{trip},{sequence},{call.replace(' ', ',')}"
        for trip, (_, _, trip_calls) in trips.items()
        for sequence, call in enumerate(trip_calls.split(", "), 1)
    ]
    files = {
        "stops": STOPS,
        "routes": "route_id,route_short_name,route_type\nT,T,2\n"
        + "".join(f"{name},{name},3\n" for name in "AXBCDN"),
        "trips": "trip_id,route_id,service_id\n"
        + "".join(
            f"{name},{route},{service}\n" for name, (route, service, _) in trips.items()
        ),
        "stop_times": "\n".join(
            [
                "trip_id,stop_sequence,stop_id,arrival_time",
                *calls,
                calls[0],
                *ORPHAN_STOP_TIMES,
            ]
        ),
        "calendar": CALENDAR,
        "calendar_dates": f"service_id,date,exception_type\nWK,20260603,2\nSAT,20260606,1\nWK,{last_date},1\n",
    }
    return make_zip({f"{name}.txt": text for name, text in files.items()})


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    # The second feed has no valid coordinates. It holds an exact duplicate of a trip and one that differs by a second.
    duplicate_trips = {
        "copy": TRIPS["onward"],
        "almost": ("B", "WK", "M 07:12:00, E 09:00:00, L 09:00:02"),
    }
    tables = tables_from_contents(
        {"1": feed(TRIPS, "20260614"), "2": feed(duplicate_trips, "20260615")}
    )
    for stop in tables["stops"]:
        stop["stop_lat"] = stop["stop_lat"] if stop["dataset_id"] == "1" else None
    query_names = [
        item.name.removeprefix("test_")
        for item in request.session.items
        if item.module is request.module
    ]
    with running(
        spark, query_names, write_tables(tmp_path_factory.mktemp("example"), tables)
    ) as futures:
        yield futures


@pytest.fixture
def result(request, results):
    """Return the result of the query that the current test is named after."""
    return results[request.node.name.removeprefix("test_")].result()


def select_town_rows(result, **filters) -> set[tuple]:
    """Return the first feed's rows that match the filters, with the filter columns dropped."""
    filters = {"dataset_id": "1", **filters}
    rows = [row for row in result.to_pylist() if filters.items() <= row.items()]
    return {
        tuple(value for name, value in row.items() if name not in filters)
        for row in rows
    }


def test_interpolated_times(result):
    expected = {(2, "L", 32_399, True), (3, "E", 32_400, False), (5, "I", None, False)}
    assert (
        select_town_rows(result, route_id="D", trip_id="spaced") == expected
        and len(result) == 3
    )


def test_route_headways(result):
    assert_rows_equal(
        result, [("1", "A", "P", "M", 4, 1, 1.0, 1620, (1 + 1620**2 + 1) / (2 * 1622))]
    )


def test_hourly_station_calls(result):
    assert select_town_rows(result, station_id="I") == {(0, 1, 1, 1)}
    assert select_town_rows(result, station_id="F") == {(8, 1, 0, 1), (23, 1, 0, 1)}
    assert select_town_rows(result, station_id="P") == {(7, 5, 0, 2), (10, 1, 0, 1)}


def test_weekly_peak_frequency(result):
    assert select_town_rows(result, route_id="A") == {
        ("P", 4, 4, None, 4, 4, 1, None, 5),
        ("M", 4, 4, None, 4, 4, 0, None, 5),
    }


def test_feed_service_horizon(result):
    june_dates = [date(2026, 6, day) for day in (1, 14, 15)]
    expiring_feed_row = (
        "1",
        6,
        june_dates[0],
        june_dates[1],
        june_dates[0],
        10,
        7,
        True,
    )
    assert_rows_equal(
        result,
        [
            expiring_feed_row,
            ("2", 5, june_dates[0], june_dates[2], june_dates[0], 2, 9, False),
        ],
    )


def test_orphan_references(result):
    assert select_town_rows(result) == {
        ("stop_times.trip_id", 29, 2, 1, "ghost"),
        ("stops.parent_station", 1, 1, 1, "GHOST"),
    }


def test_key_conflicts(result):
    assert {
        ("stops", 11, 1, 9, 0, 1),
        ("stop_times", 29, 0, 27, 1, 1),
        ("trips", 11, 0, 11, 0, 0),
    } <= select_town_rows(result)
    assert len(tuples(result)) == 12
