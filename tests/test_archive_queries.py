"""Test queries on zipped feeds against the reference archive reader and reference SQL over its output."""

from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from feedloom.functions.times import format_date_key, weekday_name
from feedloom.queries import editions
from feedloom.queries.expected import build_expected_sql
from feedloom.schemas import FEED_COLUMNS, FEED_TABLES
from feedloom.sources.folder import DataFolder
from tests.ahead import running
from tests.compare import (
    assert_rows_equal,
    assert_tables_equal,
    run_reference_query,
    run_sql,
    tuples,
)
from tests.plain_network import metres
from tests.plain_reader import (
    tables_from_archives,
    get_latest_archives,
    read_archives,
    expected_release_sizes,
    find_unreadable_members,
)
from tests.samples import MONDAY, write_tables


@pytest.fixture(scope="module")
def results(request, spark, each_dir):
    selected = [item for item in request.session.items if "result" in item.fixturenames]
    with running(
        spark, [test.originalname.removeprefix("test_") for test in selected], each_dir
    ) as futures:
        yield futures


@pytest.fixture
def result(request, results):
    """Return the result of the query that the requesting test is named after."""
    return results[request.node.originalname.removeprefix("test_")].result()


@pytest.fixture(scope="module")
def archives(each_dir):
    return read_archives(each_dir)


@pytest.fixture(scope="module")
def landed(archives):
    return get_latest_archives(archives, date_extraction=MONDAY)


@pytest.fixture(scope="module")
def accepted(landed):
    return {
        feed: archive["members"]
        for feed, archive in landed.items()
        if archive["result"] == "accepted"
    }


@pytest.fixture(scope="module")
def upserted(each_dir, archives):
    """Return the stored tables after upserting each feed's latest accepted archive."""
    updates = get_latest_archives(archives, result="accepted")
    tables = tables_from_archives(updates)
    for name in [*FEED_TABLES, "feed_headers"]:
        stored_rows = pq.read_table(f"{each_dir}/{name}.parquet").to_pylist()
        tables[name] += [row for row in stored_rows if row["dataset_id"] not in updates]
    return tables


def expected_national_value(
    feed: str, table: str, column: str, value: str | None
) -> str | None:
    is_id = (
        column in FEED_COLUMNS[table]
        and column.endswith("_id")
        and column != "direction_id"
    )
    return (
        f"{feed}_{value}"
        if (is_id and value is not None) or (column == "parent_station" and value)
        else value
    )


def test_archive_manifest(result, archives):
    expected = [
        (
            archive["archive_id"],
            table,
            archive["dataset_id"],
            member.path,
            member.columns,
            len(member.rows),
        )
        for archive in archives
        for table, member in (archive["members"] or {}).items()
    ]
    assert_rows_equal(result, expected)


def test_archive_read_errors(result, archives):
    failed_archives = result.filter(result["member_path"].is_null()).select(
        ["archive_id"]
    )
    assert_rows_equal(
        failed_archives,
        [
            (archive["archive_id"],)
            for archive in archives
            if archive["members"] is None
        ],
    )
    expected = [
        (archive["archive_id"], archive["dataset_id"], path, reason)
        for archive in archives
        if archive["members"] is not None
        for path, reason in find_unreadable_members(archive["content"])
    ]
    assert_rows_equal(result.filter(result["member_path"].is_valid()), expected)


def test_ingest_feeds(result, landed, accepted):
    def count_tables_and_rows(members):
        core_tables = ["stops", "routes", "trips", "stop_times"]
        return (
            [len(members), *(len(members[table].rows) for table in core_tables)]
            if members
            else [0] * 5
        )

    expected = [
        (
            feed,
            row["archive_id"],
            row["result"],
            *count_tables_and_rows(accepted.get(feed)),
        )
        for feed, row in landed.items()
    ]
    assert_rows_equal(result, expected)


def test_consolidated_stops(result, accepted):
    core_columns = [
        "stop_id",
        "stop_name",
        "stop_lat",
        "stop_lon",
        "location_type",
        "parent_station",
    ]
    expected = [
        (
            feed,
            line_no,
            "2026-06-01",
            *(
                expected_national_value(feed, "stops", column, row.get(column))
                for column in core_columns
            ),
            sorted(
                f"{name}={value}"
                for name, value in row.items()
                if name not in core_columns and value is not None
            ),
        )
        for feed, members in accepted.items()
        for line_no, row in enumerate(members["stops"].rows, 1)
    ]
    assert_rows_equal(result, expected)


def test_consolidate_feed_tables(result, accepted):
    n_rows = Counter()
    n_feeds = Counter()
    values_by_column = defaultdict(list)
    for feed, members in accepted.items():
        for table, member in members.items():
            n_rows[table] += len(member.rows)
            for column in set(member.columns) - {"dataset_id", "date_extraction"}:
                n_feeds[table, column] += 1
                non_null = [
                    row[column] for row in member.rows if row.get(column) is not None
                ]
                values_by_column[table, column] += [
                    expected_national_value(feed, table, column, value)
                    for value in non_null
                ]
    expected = [
        (
            *key,
            n_feeds[key],
            n_rows[key[0]],
            len(values),
            len(set(values)),
            min(values or [None]),
            max(values or [None]),
        )
        for key, values in values_by_column.items()
    ]
    assert_rows_equal(result, expected)


def test_snapshot_retention(result, each_dir):
    assert_rows_equal(result, expected_release_sizes(each_dir, keep=2))


def test_daily_national_run(result, landed, tmp_path):
    expected = run_reference_query(
        write_tables(tmp_path, tables_from_archives(landed)), "national_stops"
    )
    assert_tables_equal(result, expected)


def test_backfill_snapshots(result, archives, tmp_path):
    snapshots = result
    expected = []
    for day in {archive["date_extraction"] for archive in archives}:
        sql = build_expected_sql("national_stops").replace("monday", weekday_name(day))
        sql = sql.replace("20260601", format_date_key(day)).replace(
            "2026-06-01", str(day)
        )
        day_dir = write_tables(
            tmp_path / str(day),
            tables_from_archives(get_latest_archives(archives, date_extraction=day)),
        )
        expected += tuples(run_sql(day_dir, sql).select(snapshots.column_names))
    assert_rows_equal(snapshots, expected)


def test_archive_changes(result, archives):
    expected, last_readable = [], {}
    for (feed, day), archive in {
        (row["dataset_id"], row["date_extraction"]): row for row in archives
    }.items():
        previous, changed_tables = last_readable.get(feed), None
        if archive["members"] is None:
            change = "unreadable"
        elif previous is None or previous["content"] == archive["content"]:
            change = "same bytes" if previous else "first"
        else:
            old, new = (
                {(name, member.data) for name, member in row["members"].items()}
                for row in (previous, archive)
            )
            changed_tables = ",".join(sorted({name for name, _ in old ^ new})) or None
            change = "changed" if changed_tables else "same tables"
        expected.append(
            (
                feed,
                day,
                archive["archive_id"],
                previous and previous["date_extraction"],
                change,
                changed_tables,
            )
        )
        last_readable[feed] = previous if change == "unreadable" else archive
    assert_rows_equal(result, expected)


def test_stop_changes(result, each_dir, landed, tmp_path):
    def load_feeds_and_stops(tables_dir):
        normalized_names = dict(
            tuples(
                run_reference_query(tables_dir, "stop_name_dictionary").select([0, 1])
            )
        )
        stops = run_reference_query(tables_dir, "first_stops").to_pylist()
        feeds = {
            feed
            for (feed,) in tuples(run_sql(tables_dir, "SELECT dataset_id FROM stops"))
        }
        return feeds, {
            (s["dataset_id"], s["stop_id"]): s
            | {"reduced": normalized_names.get(s["stop_name"])}
            for s in stops
        }

    (old_feeds, old), (new_feeds, new) = load_feeds_and_stops(
        each_dir
    ), load_feeds_and_stops(write_tables(tmp_path, tables_from_archives(landed)))
    expected = [
        (*key, "removed", old[key]["stop_name"], None, None)
        for key in old.keys() - new.keys()
    ]
    expected += [
        (*key, "added", None, new[key]["stop_name"], None)
        for key in new.keys() - old.keys()
    ]
    for key in old.keys() & new.keys():
        pair = [old[key], new[key]]
        has_coordinates = all(stop["located"] for stop in pair)
        distance = (
            metres(*((stop["latitude"], stop["longitude"]) for stop in pair))
            if has_coordinates
            else None
        )
        changes = ["renamed"] * (pair[0]["reduced"] != pair[1]["reduced"]) + [
            "moved"
        ] * ((distance or 0) > 50)
        if changes:
            expected.append(
                (
                    *key,
                    " and ".join(changes),
                    *(stop["stop_name"] for stop in pair),
                    distance,
                )
            )
    assert_rows_equal(
        result, [row for row in expected if row[0] in old_feeds & new_feeds]
    )


def test_upsert_feed_tables(result, each_dir, archives, upserted):
    existing_feeds = set(
        pq.read_table(f"{each_dir}/feed_headers.parquet")["dataset_id"].to_pylist()
    )
    upsert_actions = {
        feed: (
            "replaced" if feed in existing_feeds else "inserted",
            archive["archive_id"],
        )
        for feed, archive in get_latest_archives(archives, result="accepted").items()
    }
    row_counts = Counter(
        (row["dataset_id"], table) for table in FEED_TABLES for row in upserted[table]
    )
    expected = [
        (feed, table, *upsert_actions.get(feed, ("kept", None)), count)
        for (feed, table), count in row_counts.items()
    ]
    assert_rows_equal(result, expected)


def test_refresh_national_stops(spark, each_dir, upserted, tmp_path):
    rebuilt = run_reference_query(
        write_tables(tmp_path / "tables", upserted), "national_stops"
    )
    old, new = (
        {row[:3]: row[3:] for row in tuples(table.select([0, 1, 2, 5, 11]))}
        for table in (run_reference_query(each_dir, "national_stops"), rebuilt)
    )
    expected = []
    for key in old.keys() | new.keys():
        types, frequencies = zip(old.get(key, (None, None)), new.get(key, (None, None)))
        if old.get(key) != new.get(key):
            change = (
                "added"
                if key not in old
                else "removed" if key not in new else "changed"
            )
            expected.append((*key, change, *types, *frequencies))
    assert_rows_equal(
        editions.refresh_national_stops(
            spark, each_dir, data_dir=str(tmp_path / "data")
        ),
        expected,
    )
    assert_tables_equal(
        DataFolder(spark, str(tmp_path / "data")).read("national_stops", MONDAY),
        rebuilt,
    )
