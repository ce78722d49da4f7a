"""End-to-end job tests on two small feeds with known results, and on malformed variants of those feeds."""

from dataclasses import replace
from pathlib import Path
from unittest import mock
from zipfile import ZIP_STORED

import pytest

from feedloom.operators.ingest import unpack
from feedloom.plans import outputs
from feedloom.plans.backfill import backfill
from feedloom.plans.daily import run_daily
from feedloom.plans.download import land_received
from feedloom.plans.editions import refresh_national_stops
from feedloom.plans.ingest import consolidate, in_progress, ingest_feeds, read_raw_table
from feedloom.plans.legacy import SECTION, run_legacy
from feedloom.plans.progress import process_archives
from feedloom.plans.report import run_network_report
from feedloom.rules import DEFAULT_RULES
from feedloom.sources.folder import DataFolder
from feedloom.sources.transports import Mirror
from feedloom.sources.versions import DraftVersion, VersionLog
from tests.compare import assert_rows_equal, tuples
from tests.plain_reader import get_latest_archives, read_archives
from tests.samples import (
    DUPLICATE_FEED,
    MONDAY,
    TOWN_FEED,
    WEDNESDAY,
    archive_row,
    document,
    document_row,
    stored,
    make_zip,
)
from tests.test_small_files import get_raw_file_writers


def national_row(
    feed,
    stop_id,
    route_id,
    stop_names,
    route_fields,
    agency,
    frequency,
    flags,
    coordinates,
    short_stop_id=None,
):
    ids = [f"{feed}_{stop_id}", f"{feed}_{route_id}"]
    short_ids = [short_stop_id or ids[0], ids[1]]
    return (
        feed,
        *ids,
        *stop_names,
        *route_fields,
        *agency,
        frequency,
        *flags,
        "2026-06-01",
        *coordinates,
        *short_ids,
    )


GARE = ("Gare De L'Est", "gare est")
AVENUE = ("Avenue Saint-Rémy", "av st remy")
AT_GARE = (48.8761, 2.3581)
AT_AVENUE = (48.9001, 2.4001)
BUS = ("bus", "5", "Ligne Cinq")
TRAM = ("tramway", "A", "Tram Nord")
SHUTTLE = ("bus TAD", "navette", "Navette")
AGENCY = ("101_AG", "Ville Bus", "FR")
NO_AGENCY = ("", None, None)
REGULAR = (False, False)
PARTLY = (False, True)
ON_DEMAND = (True, False)
EXPECTED_NATIONAL_ROWS = [
    national_row("101", "N:ST:1", "B5", GARE, BUS, AGENCY, 0, PARTLY, AT_GARE, "1"),
    national_row("101", "N:ST:1", "TA", GARE, TRAM, AGENCY, 2, REGULAR, AT_GARE, "1"),
    national_row("101", "S2", "B5", AVENUE, BUS, AGENCY, 1, PARTLY, AT_AVENUE),
    national_row("101", "S2", "OD", AVENUE, SHUTTLE, AGENCY, 0, ON_DEMAND, AT_AVENUE),
    national_row(
        "0102",
        "X",
        "R",
        ("Av. St Remy", "av st remy"),
        ("tramway", "A", "A"),
        NO_AGENCY,
        2,
        REGULAR,
        (48.9003, 2.4003),
    ),
]

RECEIVED_ARCHIVES = [
    archive_row(1, "101", b"a first try that the next one replaces"),
    archive_row(2, "101", make_zip(TOWN_FEED)),
    archive_row(3, "0102", make_zip(DUPLICATE_FEED)),
    archive_row(4, "empty", b""),
    archive_row(5, "partial", make_zip({"stops.txt": TOWN_FEED["stops.txt"]})),
    archive_row(6, "101", make_zip(TOWN_FEED), WEDNESDAY),
]
EXPECTED_STATUSES = [
    ("101", "success"),
    ("0102", "success"),
    ("empty", "failed extract"),
    ("partial", "missing routes,trips,stop_times"),
]


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


@pytest.fixture(scope="module")
def received(spark):
    return stored(spark, "feed_archives", RECEIVED_ARCHIVES)


@pytest.fixture(scope="module")
def finished(spark, received, tmp_path_factory):
    folder = DataFolder(spark, str(tmp_path_factory.mktemp("run")))
    documents_df = stored(
        spark, "catalog_docs", [document_row(1, document(101, 102, 999))]
    )
    run_daily(
        folder,
        MONDAY,
        catalog_docs=documents_df,
        received=received,
        transport=Mirror.of_date(received, MONDAY),
    )
    return folder


def test_national_table(finished):
    assert_rows_equal(
        finished.read(outputs.NATIONAL_STOPS, MONDAY), EXPECTED_NATIONAL_ROWS
    )


def test_auxiliary_tables(finished):
    assert_rows_equal(
        finished.read(outputs.FEED_STATUS, MONDAY),
        [*EXPECTED_STATUSES, ("102", "not found"), ("999", "not found")],
    )
    assert_rows_equal(
        finished.read(outputs.READ_ERRORS, MONDAY).select("dataset_id"), [("empty",)]
    )
    assert_rows_equal(
        finished.read(outputs.NETWORK_SUMMARY, MONDAY),
        [
            ("101", 101, "Ville Bus", "20260101", "20270101", False, 5, 4),
            ("0102", 102, None, "20260601", "20260601", False, 1, 1),
        ],
    )


def test_run_summary_counts_failed_downloads(finished):
    totals = tuples(finished.read(outputs.RUN_SUMMARY, MONDAY))
    assert {("not found", 2, 0, 0, 0, 2), ("total", 6, 7, 5, 0, 2)} <= set(totals)


def test_raw_tables_are_partitioned_by_feed(finished):
    partition_dirs = local(finished.path("raw/stops", MONDAY)).glob("part=*/feed=*")
    assert {path.name for path in partition_dirs} == {"feed=101", "feed=0102"}
    assert read_raw_table(finished, MONDAY, "stop_times", "101").count() == 12
    assert read_raw_table(finished, MONDAY, "stops", "partial").count() == 0
    stops_df = read_raw_table(finished, MONDAY, "stops", "0102")
    assert_rows_equal(
        stops_df.select("dataset_id", "stop_id", "date_extraction"),
        [("0102", "0102_X", "2026-06-01")],
    )


def test_consolidated_tables_merge_schemas_of_all_feeds(finished):
    stops_df = finished.read("consolidated/stops", MONDAY).where(
        "stop_id IN ('101_Q1', '0102_X')"
    )
    expected = [("101_Q1", "101_N:ST:1", None), ("0102_X", None, "3")]
    assert_rows_equal(
        stops_df.select("stop_id", "parent_station", "reseau_zone"), expected
    )


def test_consolidation_keeps_all_columns_of_wide_feed(spark, folder):
    extra_columns = [f"extra_{i}" for i in range(250)]
    stops_csv = f"stop_id,zone_id,{','.join(extra_columns)}\nX,Z{',value' * 250}\n"
    archive = archive_row(1, "", make_zip(DUPLICATE_FEED | {"stops.txt": stops_csv}))
    land_received(folder, MONDAY, stored(spark, "feed_archives", [archive]))
    ingest_feeds(folder, MONDAY)
    tables = consolidate(folder, MONDAY)
    assert set(tables) == {"stops", "routes", "trips", "stop_times", "calendar_dates"}
    assert_rows_equal(
        tables["stops"].select("stop_id", "zone_id", *extra_columns),
        [("_X", "Z", *["value"] * 250)],
    )
    assert read_raw_table(folder, MONDAY, "stops", "").count() == 1


def test_rerun_leaves_no_stale_rows_from_previous_feed_version(spark, folder):
    for feed_version in [TOWN_FEED, DUPLICATE_FEED]:
        received_df = stored(
            spark, "feed_archives", [archive_row(1, "101", make_zip(feed_version))]
        )
        land_received(folder, MONDAY, received_df, redownload=True)
        ingest_feeds(folder, MONDAY)
        tables = consolidate(folder, MONDAY)
    assert (tables["stops"].count(), tables["agency"].count()) == (1, 0)


def test_report(finished):
    columns = [
        "resource_transport_id",
        "agency_name",
        "start_date",
        "end_date",
        "service_dates_valid",
    ]
    assert_rows_equal(
        run_network_report(finished, MONDAY).select(columns),
        [
            (101, "Ville Bus", "01/01/2026", "01/01/2027", True),
            (102, None, "01/06/2026", "01/06/2026", True),
            (999, None, None, None, None),
        ],
    )


def test_report_requires_summary_but_not_catalog(finished, folder):
    with pytest.raises(FileNotFoundError, match="Run the main job for 2026-06-01"):
        run_network_report(folder, MONDAY)
    folder.write(
        outputs.NETWORK_SUMMARY, MONDAY, finished.read(outputs.NETWORK_SUMMARY, MONDAY)
    )
    assert_rows_equal(
        run_network_report(folder, MONDAY).select("resource_transport_id"),
        [(101,), (102,)],
    )


def edited(filename: str, old: str, new: str) -> bytes:
    assert old in TOWN_FEED[filename]
    return make_zip({**TOWN_FEED, filename: TOWN_FEED[filename].replace(old, new)})


def test_malformed_feeds_get_expected_status_without_affecting_others(spark):
    # Each archive is the town feed with one kind of defect deliberately introduced.
    messy_files = {
        f"export/{name}": text.replace("\n", "\r\n\r\n")
        for name, text in TOWN_FEED.items()
    }
    messy_files["export/calendars.txt"] = messy_files.pop("export/calendar.txt")
    ragged_stops = (
        TOWN_FEED["stops.txt"]
        .replace("stop_id", '"Stop ID"')
        .replace("GHOST", "GHOST,x")
    )
    messy_files["export/stops.txt"] = ragged_stops.encode("utf-8-sig")
    variants = {
        "page": (b"<html>", "failed extract"),
        "nested": (make_zip({"inner.zip": make_zip(TOWN_FEED)}), "failed extract"),
        "capital": (
            make_zip(
                {**TOWN_FEED, "stops.txt": None, "Stops.txt": TOWN_FEED["stops.txt"]}
            ),
            "missing stops",
        ),
        "quote": (edited("trips.txt", "t7,B5", 't7,"B5'), "missing trips"),
        "semicolons": (edited("stops.txt", ",", ";"), "invalid schema"),
        "header": (make_zip({**TOWN_FEED, "stops.txt": "stop_id\n"}), "no stops"),
        "undated": (
            make_zip({**TOWN_FEED, "calendar.txt": None, "calendar_dates.txt": None}),
            "no services",
        ),
        "calendar": (edited("calendar.txt", "end_date", "fin"), "processing error"),
        "latitude": (edited("stops.txt", "stop_lat", "y"), "processing error"),
        "sequence": (
            edited("stop_times.txt", "stop_sequence", "rang"),
            "processing error",
        ),
        "untimed": (
            edited("stop_times.txt", "stop_sequence,arrival_time", "rang,heure"),
            "success",
        ),
        "damaged": (
            make_zip(TOWN_FEED, ZIP_STORED).replace(b"31:00:00", b"32:00:00"),
            "failed extract",
        ),
        "101": (make_zip(messy_files), "success"),
    }
    rows = [
        archive_row(i, feed, content)
        for i, (feed, (content, _)) in enumerate(variants.items())
    ]
    results = process_archives(
        unpack(stored(spark, "feed_archives", rows).select("dataset_id", "content")),
        MONDAY,
    )
    assert_rows_equal(
        results.status, [(feed, status) for feed, (_, status) in variants.items()]
    )
    totals_df = results.station_routes.groupBy("dataset_id").agg(
        {"freq_ppm_max": "sum", "*": "count"}
    )
    assert_rows_equal(
        totals_df.select("dataset_id", "count(1)", "sum(freq_ppm_max)"),
        [("101", 6, 5), ("untimed", 6, 0)],
    )


def test_discards_rows_read_before_parse_error(spark):
    malformed_csv = "agency_id\n" + "A\n" * 1200 + '"never closed'
    files = TOWN_FEED | {
        "agency.txt": malformed_csv,
        "calendars.txt": "service_id\nIGNORED\n",
    }
    archives_df = stored(
        spark, "feed_archives", [archive_row(1, "1", make_zip(files))]
    ).select("dataset_id", "content")
    tables = unpack(archives_df).tables
    assert (tables["agency"].count(), tables["calendar"].count()) == (0, 2)
    assert unpack(archives_df, retry_unquoted=True).tables["agency"].count() == 1201


def test_run_without_input_produces_empty_tables(folder):
    assert run_daily(folder, MONDAY).national.count() == 0
    assert_rows_equal(
        folder.read(outputs.RUN_SUMMARY, MONDAY), [("total", 0, 0, 0, 0, 0)]
    )


def test_backfill_overwrites_only_requested_date(folder, received):
    def count_by_date(snapshots_df):
        return snapshots_df.groupBy("date_extraction").count()

    assert_rows_equal(
        count_by_date(backfill(folder, received)),
        [("2026-06-01", 5), ("2026-06-03", 1)],
    )
    rerun_df = backfill(folder, received.where("dataset_id != '101'"), [MONDAY])
    assert_rows_equal(count_by_date(rerun_df), [("2026-06-01", 1), ("2026-06-03", 1)])


def test_run_interrupted_before_commit_resumes_without_duplicates(
    spark, folder, received
):
    original_commit = VersionLog._commit

    def commit_first_batch_only(log: VersionLog, draft: DraftVersion) -> None:
        if any(len(table.parts) > 1 for table in draft.tables.values()):
            raise InterruptedError
        original_commit(log, draft)

    def get_published_tables() -> dict:
        return {
            name: table
            for name, table in folder.current(MONDAY).tables.items()
            if "@" not in name
        }

    def list_feed_files() -> set[Path]:
        return {
            file
            for table in ["*/stop_times", "station_routes"]
            for file in local(folder.root).glob(f"{table}/**")
        }

    with mock.patch.object(
        VersionLog, "_commit", commit_first_batch_only
    ), pytest.raises(InterruptedError):
        run_daily(folder, MONDAY, received=received, batches=2)
    committed_feeds = {
        feed
        for feed, *_ in tuples(folder.read(in_progress(outputs.FEED_STATUS), MONDAY))
    }
    assert 0 < len(committed_feeds) < len(EXPECTED_STATUSES) and not folder.has(
        outputs.NATIONAL_STOPS, MONDAY
    )

    expected_state = [
        (*status, *counts)
        for status, counts in zip(EXPECTED_STATUSES, [(12, 6), (2, 1), (0, 0), (0, 0)])
    ]
    resumed_run = run_daily(folder, MONDAY, received=received, batches=1)
    assert_rows_equal(
        resumed_run.feeds.state(),
        [(*row, row[0] in committed_feeds) for row in expected_state],
    )
    assert_rows_equal(resumed_run.national, EXPECTED_NATIONAL_ROWS)

    files_before = list_feed_files()
    assert_rows_equal(
        run_daily(folder, MONDAY, received=received, redownload=True).national,
        EXPECTED_NATIONAL_ROWS,
    )
    assert list_feed_files() == files_before
    tables_before = get_published_tables()

    # Only feeds whose archive changed are reprocessed, and their previous rows are superseded.
    local(f"{folder.root}/{MONDAY}/101/gtfs.zip").write_bytes(make_zip(DUPLICATE_FEED))
    expected_final_state = [
        ("101", "success", 2, 1, False),
        *((*row, True) for row in expected_state[1:]),
    ]
    with mock.patch(
        "feedloom.plans.daily.close_run", side_effect=InterruptedError
    ), pytest.raises(InterruptedError):
        run_daily(
            folder,
            MONDAY,
            catalog_docs=stored(
                spark, "catalog_docs", [document_row(1, document(101))]
            ),
        )
    assert (
        get_published_tables() == tables_before
        and read_raw_table(folder, MONDAY, "stop_times", "101").count() == 12
    )
    assert folder.read("consolidated/stop_times", MONDAY).count() == 14

    local(f"{folder.root}/{MONDAY}/101/gtfs.zip").write_bytes(
        make_zip(DUPLICATE_FEED, ZIP_STORED)
    )
    final_run = run_daily(folder, MONDAY, keep_versions=1)
    assert_rows_equal(final_run.feeds.state(), expected_final_state)
    assert read_raw_table(folder, MONDAY, "stop_times", "101").count() == 2
    stop_times_df = folder.read("consolidated/stop_times", MONDAY)
    assert stop_times_df.count() == 4 and "pickup_type" not in stop_times_df.columns
    assert (
        final_run.expired.removed and folder.read(outputs.CATALOG, MONDAY).count() == 1
    )


def test_archives_parsed_before_interruption_are_not_reopened(folder, received):
    with mock.patch(
        "feedloom.plans.progress.process_archives", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            run_daily(folder, MONDAY, received=received, batches=2)
    resumed_run = run_daily(
        folder, MONDAY, open_archives=mock.Mock(side_effect=AssertionError)
    )
    assert_rows_equal(
        resumed_run.feeds.state().select("dataset_id", "result", "reused"),
        [(*row, False) for row in EXPECTED_STATUSES],
    )
    assert_rows_equal(resumed_run.national, EXPECTED_NATIONAL_ROWS)

    evening_rules = replace(DEFAULT_RULES, peak_hours=(17, 18))
    evening_run = run_daily(
        folder,
        MONDAY,
        rules=evening_rules,
        open_archives=mock.Mock(side_effect=AssertionError),
    )
    assert_rows_equal(
        evening_run.national.select("freq_ppm_max"),
        [(0,)] * len(EXPECTED_NATIONAL_ROWS),
    )


def test_daily_job_reuses_ingest_job_output(folder, received):
    land_received(folder, MONDAY, received)
    ingest_feeds(folder, MONDAY)
    assert_rows_equal(
        run_daily(
            folder, MONDAY, open_archives=mock.Mock(side_effect=AssertionError)
        ).national,
        EXPECTED_NATIONAL_ROWS,
    )
    assert folder.read("consolidated/stop_times", MONDAY).count() == 14


def test_refresh_is_atomic_and_idempotent(spark, folder, received):
    backfill(folder, received, [MONDAY])
    update = archive_row(7, "101", make_zip(DUPLICATE_FEED))
    with mock.patch(
        "feedloom.plans.editions.national_changes", side_effect=InterruptedError
    ):
        with pytest.raises(InterruptedError):
            refresh_national_stops(
                folder, MONDAY, stored(spark, "feed_archives", [update])
            )
    assert_rows_equal(
        folder.read(outputs.NATIONAL_STOPS, MONDAY), EXPECTED_NATIONAL_ROWS
    )
    assert folder.read(outputs.STATION_ROUTES, MONDAY).count() == 7

    assert (
        refresh_national_stops(
            folder, MONDAY, stored(spark, "feed_archives", [update])
        ).count()
        == 4
    )
    # Processed archives are not reopened, so different content under the same ID must be a no-op.
    same_id_df = stored(
        spark, "feed_archives", [update | {"content": make_zip(TOWN_FEED)}]
    )
    assert refresh_national_stops(folder, MONDAY, same_id_df).count() == 0


def test_legacy_rules(spark, folder):
    files = {
        **TOWN_FEED,
        "routes.txt": TOWN_FEED["routes.txt"].replace("BA,AG", 'BA,"OTHER'),
        "stops.txt": TOWN_FEED["stops.txt"].replace(
            "avenue saint-rémy", "notre  cœur avec l'est"
        ),
        "stop_times.txt": TOWN_FEED["stop_times.txt"].replace("09:00:00", "08:00:00"),
        "calendar_dates.txt": TOWN_FEED["calendar_dates.txt"].replace(
            "exception_type", "exception_date"
        ),
    }
    blank_field_files = {
        "agency.txt": "agency_id,agency_name\n,Cars Bleus\n",
        "routes.txt": "route_id,agency_id,route_short_name,route_long_name,route_type\nR,,,,3\n",
    }
    duplicate_column_feed = DUPLICATE_FEED | {"agency.txt": "agency_name,Agency Name\n"}
    feeds = enumerate(
        [files, DUPLICATE_FEED | blank_field_files, duplicate_column_feed], 1
    )
    received_df = stored(
        spark,
        "feed_archives",
        [archive_row(i, str(i), make_zip(feed)) for i, feed in feeds],
    )
    documents_df = stored(spark, "catalog_docs", [document_row(1, document(1, 1))])
    national_df = run_legacy(
        folder, MONDAY, catalog_docs=documents_df, received=received_df, batches=1
    )
    legacy_folder = DataFolder(spark, folder.root, SECTION)

    # A service that is both removed and added stays active. The other agency's bus is kept, and its ID ranks it above the busier tram.
    route_a_df = national_df.where("dataset_id = '1' AND route_short_name = 'A'")
    assert_rows_equal(
        route_a_df.select(
            "route_id",
            "stop_name",
            "stop_name_red",
            "freq_ppm_max",
            "rang_route_type",
            "arrond_lat",
        ),
        [
            ("1_TA", "Gare De L'Est", "gare est", 3, 3, 48.876),
            ("1_BA", "Notre Cœur Avec L'Est", "coeur est", 1, 4, 48.9),
        ],
    )
    assert "ligne_ad" not in national_df.columns
    unnamed_route_df = national_df.where("dataset_id = '2'").select(
        "route_short_name", "agency_id", "agency_name"
    )
    assert_rows_equal(unnamed_route_df, [(None, "2_NA", "Cars Bleus")])
    assert ("3", "read error") in tuples(
        legacy_folder.read(outputs.FEED_STATUS, MONDAY)
    )
    assert_rows_equal(
        legacy_folder.read("consolidated/trips", MONDAY).select("shape_id").dropna(),
        [("2_s",)],
    )
    assert_rows_equal(
        legacy_folder.read(outputs.WIDE_REPORT, MONDAY).select(
            "resources_id", "nb_stops_observed"
        ),
        [(1, 5)],
    )
    assert {path.name for path in local(folder.root).iterdir()} == {
        str(MONDAY),
        SECTION,
    }


def test_legacy_rules_on_archives_from_older_tools(spark, folder, tables_dir):
    received_df = spark.read.parquet(f"{tables_dir}/legacy_archives.parquet")
    national_df = run_legacy(folder, MONDAY, received=received_df, batches=1)
    legacy_folder = DataFolder(spark, folder.root, SECTION)
    landed = get_latest_archives(
        read_archives(tables_dir, "legacy_archives"), date_extraction=MONDAY
    )
    status_by_feed = dict(tuples(legacy_folder.read(outputs.FEED_STATUS, MONDAY)))
    assert status_by_feed.keys() == landed.keys()
    accepted = {
        feed: archive["members"]
        for feed, archive in landed.items()
        if archive["result"] == "accepted"
    }
    row_counts_df = (
        read_raw_table(legacy_folder, MONDAY, "stop_times")
        .groupBy("dataset_id")
        .count()
    )
    assert_rows_equal(
        row_counts_df,
        [
            (feed, n)
            for feed, files in accepted.items()
            if (n := len(files["stop_times"].rows))
        ],
    )

    # The current rules would reject feeds whose exception_type column is misnamed.
    calendar_dates_columns = {
        feed: files["calendar_dates"].columns
        for feed, files in accepted.items()
        if "calendar_dates" in files
    }
    misnamed_statuses = {
        status_by_feed[feed]
        for feed, columns in calendar_dates_columns.items()
        if "exception_type" not in columns
    }
    assert (
        "success" in misnamed_statuses and "processing error" not in misnamed_statuses
    )
    assert {
        status_by_feed[feed] for (feed,) in tuples(national_df.select("dataset_id"))
    } == {"success"}


def test_daily_job_writes_raw_files_with_arrow_on_mounted_disk(finished):
    assert get_raw_file_writers(finished.root) == {"parquet-cpp-arrow"}
