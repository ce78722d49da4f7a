"""Character-by-character reference archive reader, used to verify the distributed reader."""

import io
import re
import unicodedata
import zipfile
from collections import defaultdict
from dataclasses import dataclass

import pyarrow.parquet as pq

from feedloom.schemas import FEED_TABLES


def split_csv(text: str) -> list[list[str | None]] | None:
    """Parse CSV text into records, dropping all double quotes. Return None if a quote is unclosed."""
    records = []
    record = []
    value = None
    state = "start"
    for char in text + "\n":
        if state == "quoted":
            state, value = ("closed", value) if char == '"' else (state, value + char)
        elif char == '"':
            state = "plain" if state == "plain" else "quoted"
            value = value or ""
        elif char in ",\r\n":
            record = [*record, value]
            value = None
            state = "start"
            if char != ",":
                records += [record] if record != [None] else []
                record = []
        else:
            state, value = "plain", (value or "") + char
    return None if state == "quoted" else records


def _clean_header(name: str | None) -> str:
    decomposed = unicodedata.normalize("NFKD", name or "")
    unaccented = "".join(
        char for char in decomposed if unicodedata.category(char) != "Mn"
    )
    return re.sub("[^a-z0-9]+", "_", unaccented.lower()).strip("_") or "col"


@dataclass
class ArchiveMember:
    path: str
    data: bytes
    columns: list[str]
    rows: list[dict]


def _extract_files(content: bytes) -> dict[str, tuple[str, bytes]]:
    files = {}
    try:
        with zipfile.ZipFile(io.BytesIO(content)) as archive:
            for table in [*FEED_TABLES, "calendars"]:
                for entry in archive.infolist():
                    if (
                        entry.filename.split("/")[-1] == f"{table}.txt"
                        and table not in files
                    ):
                        files[table] = entry.filename, archive.read(entry)
    except Exception:
        return {}
    return files


def find_unreadable_members(content: bytes) -> list[tuple[str, str]]:
    """Return the path and reason for each GTFS file that ``read_archive`` skips."""
    readable_paths = {member.path for member in read_archive(content).values()}
    errors = []
    for path, data in (
        file
        for file in _extract_files(content).values()
        if file[0] not in readable_paths
    ):
        records = split_csv(data.decode("utf-8-sig", "replace"))
        if not records:
            errors.append((path, "unclosed quote" if records is None else "no header"))
        elif len(set(map(_clean_header, records[0]))) < len(records[0]):
            errors.append((path, "repeated column name"))
        else:
            errors.append((path, "ignored for calendar.txt"))
    return errors


def read_archive(content: bytes) -> dict[str, ArchiveMember] | None:
    """Return the readable tables of an archive, or None if extraction fails."""
    files, members = _extract_files(content), {}
    for table, (path, data) in files.items():
        header, *records = split_csv(data.decode("utf-8-sig", "replace")) or [[]]
        columns = [_clean_header(name) for name in header]
        if columns and len(set(columns)) == len(columns):
            member = ArchiveMember(
                path, data, columns, [dict(zip(columns, record)) for record in records]
            )
            members.setdefault(table.replace("calendars", "calendar"), member)
    return members if files else None


def validate_members(members: dict[str, ArchiveMember] | None) -> str:
    if members is None:
        return "failed extract"
    if missing_tables := [
        table
        for table in ["stops", "routes", "trips", "stop_times"]
        if table not in members
    ]:
        return "missing " + ",".join(missing_tables)
    present_columns = {
        f"{table}.{column}"
        for table, member in members.items()
        for column in member.columns
    }
    key_columns = "stops.stop_id routes.route_id trips.trip_id trips.route_id stop_times.trip_id stop_times.stop_id"
    return (
        "accepted"
        if present_columns.issuperset(key_columns.split())
        else "invalid schema"
    )


def read_archives(tables_dir: str, table: str = "feed_archives") -> list[dict]:
    """Read an archive table, adding ``members`` and ``result`` to each row, and return the rows oldest first."""
    rows = pq.read_table(f"{tables_dir}/{table}.parquet").to_pylist()
    for row in rows:
        row["members"] = read_archive(row["content"])
        row["result"] = validate_members(row["members"])
    return sorted(rows, key=lambda row: (row["date_extraction"], row["archive_id"]))


def get_latest_archives(archives: list[dict], **filters) -> dict[str, dict]:
    """Return each feed's latest archive that matches the filters. ``archives`` must be sorted oldest first."""
    return {
        row["dataset_id"]: row for row in archives if filters.items() <= row.items()
    }


def tables_from_contents(contents: dict[str, bytes]) -> dict[str, list[dict]]:
    """Build stored table rows from the bytes of valid archives, keyed by feed."""
    return tables_from_archives(
        {
            feed: {"result": "accepted", "members": read_archive(contents[feed])}
            for feed in contents
        }
    )


def tables_from_archives(archives: dict[str, dict]) -> dict[str, list[dict]]:
    """Build stored table rows from the accepted archives."""
    tables = defaultdict(list)
    for feed, archive in archives.items():
        for table, member in (
            archive["members"].items() if archive["result"] == "accepted" else []
        ):
            tables["feed_headers"].append(
                {
                    "dataset_id": feed,
                    "table_name": table,
                    "column_names": member.columns,
                }
            )
            tables[table] += [
                {**row, "dataset_id": feed, "row_no": row_no}
                for row_no, row in enumerate(member.rows, 1)
            ]
    return tables


def expected_release_sizes(tables_dir: str, keep: int) -> list[tuple]:
    """Return the expected (version, table, date, state, row count, feed count) tuples.

    Each day's archives create one version, and only the latest ``keep`` versions are retained.
    """
    archives, sizes = read_archives(tables_dir), []
    days = [None, *sorted({archive["date_extraction"] for archive in archives})]
    for version, day in enumerate(days):
        updates = get_latest_archives(
            [row for row in archives if day and row["date_extraction"] <= day],
            result="accepted",
        )
        new_tables = tables_from_archives(updates)
        state = (
            "expired"
            if version < len(days) - keep
            else "current" if day == days[-1] else "retained"
        )
        for name in FEED_TABLES:
            stored_feeds = pq.read_table(f"{tables_dir}/{name}.parquet")[
                "dataset_id"
            ].to_pylist()
            feeds = [feed for feed in stored_feeds if feed not in updates] + [
                row["dataset_id"] for row in new_tables[name]
            ]
            counts = (
                (None, None) if state == "expired" else (len(feeds), len(set(feeds)))
            )
            sizes.append((version, name, day and str(day), state, *counts))
    return sizes
