"""Tests for ingesting landed files into raw and consolidated tables. All corrupt archives here are synthetic."""

import re
from pathlib import Path
from unittest import mock
from zipfile import ZIP_STORED

import pytest

from feedloom.operators import raw_tables
from feedloom.operators.ingest import build_manifest, unpack
from feedloom.plans.download import land_received
from feedloom.plans.ingest import ingest_feeds, read_raw_table
from tests.compare import assert_rows_equal
from tests.samples import (
    DUPLICATE_FEED,
    MONDAY,
    TOWN_FEED,
    archive_row,
    frame,
    stored,
    make_zip,
)


def place_archives_manually(folder, archives: dict[str, bytes]) -> Path:
    date_dir = Path(folder.root.removeprefix("file:"), str(MONDAY))
    for feed, content in archives.items():
        (date_dir / feed).mkdir(parents=True)
        (date_dir / feed / "gtfs.zip").write_bytes(content)
    return date_dir


def test_ingest_rewrites_only_changed_feeds(spark, folder):
    root = Path(folder.root.removeprefix("file:"))

    def ingest(**feeds: dict) -> set[str]:
        """Redownload and ingest the feeds, then return the feed partitions that received new raw files."""
        existing_files = set(root.glob("raw/*/*/*/feed=*/*"))
        rows = [
            archive_row(row_no, feed, make_zip(files))
            for row_no, (feed, files) in enumerate(feeds.items())
        ]
        land_received(
            folder, MONDAY, stored(spark, "feed_archives", rows), redownload=True
        )
        ingest_feeds(folder, MONDAY)
        return {
            file.parent.name
            for file in set(root.glob("raw/*/*/*/feed=*/*")) - existing_files
        }

    assert ingest(same=TOWN_FEED, changed=TOWN_FEED, gone=DUPLICATE_FEED) == {
        "feed=same",
        "feed=changed",
        "feed=gone",
    }
    (root / f"{MONDAY}/gone/gtfs.zip").unlink()
    assert ingest(same=TOWN_FEED, changed=DUPLICATE_FEED) == {"feed=changed"}
    assert ingest(same=TOWN_FEED, changed=DUPLICATE_FEED) == set()
    folder.versions(MONDAY).expire(keep=1)
    assert_rows_equal(
        read_raw_table(folder, MONDAY, "stops").groupBy("dataset_id").count(),
        [("same", 5), ("changed", 1)],
    )
    assert read_raw_table(folder, MONDAY, "agency", "changed").count() == 0


@pytest.mark.parametrize(
    "cells", [raw_tables.BROADCAST_CELLS, 0], ids=["by groups", "by searching"]
)
def test_widen_aligns_schemas_without_a_shuffle_join(spark, capsys, cells):
    stops_by_feed = {
        "1": "stop_id,b,a\nX,b1,a1\nY,,a2\n",
        "2": "stop_id,b,a\nX,b3\n",
        "3": 'a,dataset_id,stop_id,c\na4,not the feed,X,""\n',
        "4": "stop_id\nX\n",
    }
    archives = [
        (feed, make_zip(DUPLICATE_FEED | {"stops.txt": text}))
        for feed, text in stops_by_feed.items()
    ]
    unpacked = unpack(
        frame(spark, "dataset_id string, content binary", archives), ["stops"]
    )
    raw_df = raw_tables.to_raw_table(unpacked.tables["stops"], MONDAY)
    with mock.patch.object(raw_tables, "BROADCAST_CELLS", cells):
        wide_df = raw_tables.NationalColumns(unpacked.headers()).widen(raw_df, "stops")
    assert_rows_equal(
        wide_df.drop("date_extraction", "_line"),
        [
            ("1_X", "a1", "b1", None, "1"),
            ("1_Y", "a2", None, None, "1"),
            ("2_X", None, "b3", None, "2"),
            ("3_X", "a4", None, "", "3"),
            ("4_X", None, None, None, "4"),
        ],
    )
    wide_df.explain()
    plan = capsys.readouterr().out
    assert ("element_at" in plan) == (cells == 0) and not re.search(
        "SortMergeJoin|ShuffledHashJoin", plan
    )
