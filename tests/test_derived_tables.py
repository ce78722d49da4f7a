"""Tests for cleaned tables, operator extracts, corridors and the authority report, with hand-computed results."""

from datetime import date

import pytest
from feedloom.queries import coverage
from tests.compare import assert_rows_equal
from tests.plain_reader import tables_from_contents
from tests.samples import (
    DUPLICATE_FEED,
    TOWN_FEED,
    document,
    document_row,
    write_tables,
    make_zip,
)

DIRTY_FEED = {
    "agency.txt": "agency_id,agency_name\nA,First\nA,Second\n,Blank\n,Blank again\n",
    "stops.txt": """stop_id,stop_lat,stop_lon,parent_station
S,0,0,
S, 48.5,2,P
S,49,2,
P,48,2,FAR
FAR,91,2,
,48,2,
""",
    "routes.txt": 'route_id,agency_id\nR,A\nR,B\nQ,B\n"",A\n',
    "calendar.txt": "service_id,start_date,end_date\nW,20260101,20261231\nW,20260101,20261231\nBAD,20260230,20261231\n",
    "calendar_dates.txt": "service_id,date,exception_type\nD,20260601,1\nBAD,20260601,3\nBAD,2026-06-01,1\n",
    "trips.txt": "trip_id,route_id,service_id\nt,R,W\nt,Q,D\nlost,R,BAD\nt,NONE,W\n,R,W\n",
    "stop_times.txt": """trip_id,stop_id,stop_sequence,arrival_time
t,S,1,25:00:00
t,S,01,
t,FAR,2,26:00:00
t,S,2,
t,S,2,7h30
t,P,3,7:30:00
lost,S,1,07:00:00
lost,S,x,07:00:00
""",
}


def tables(
    tmp_path, feeds: dict[str, dict], documents: list[dict] = (), **extra_tables
) -> str:
    feed_tables = tables_from_contents(
        {feed: make_zip(files) for feed, files in feeds.items()}
    )
    catalog_rows = [document_row(row_no, body) for row_no, body in enumerate(documents)]
    return write_tables(
        tmp_path / "tables", feed_tables | {"catalog_docs": catalog_rows} | extra_tables
    )


def test_authority_report_aggregates_service_from_owned_feeds(spark, tmp_path):
    def make_owned_document(
        resource_id: int, *sirens: str, owner_type: str = "aom", **fields
    ) -> dict:
        return document(
            resource_id,
            legal_owners=[{"type": owner_type, "siren": siren} for siren in sirens],
            **fields
        )

    documents = [
        make_owned_document(1, "both", "town"),
        make_owned_document(2, "both"),
        make_owned_document(3, "lost"),
        make_owned_document(1, "silent", owner_type="region"),
    ]
    documents.append(make_owned_document(4, "region", tags=["agrégat_region"]))
    names = [
        ("both", "B"),
        ("both", "A"),
        ("town", None),
        ("lost", "L"),
        ("silent", "S"),
        ("region", "R"),
        (None, "N"),
    ]
    registry = [{"siren": siren, "aom_name": name} for siren, name in names]
    tables_dir = tables(
        tmp_path, {"1": TOWN_FEED, "2": DUPLICATE_FEED}, documents, authorities=registry
    )
    # TOWN_FEED has five rows with coordinates and four peak calls. At the avenue stop, deduplication
    # keeps the two tram calls from DUPLICATE_FEED over the single one from TOWN_FEED.
    assert_rows_equal(
        coverage.authority_service_report(spark, tables_dir),
        [
            ("town", None, "served", 1, 1, 0, 2, 3, 4),
            ("both", "A", "served", 2, 2, 0, 3, 4, 5),
            ("lost", "L", "unusable", 1, 0, 0, 0, 0, 0),
            ("silent", "S", "unpublished", 0, 0, 0, 0, 0, 0),
            ("region", "R", "in aggregate", 0, 0, 1, 0, 0, 0),
        ],
    )
