"""Tests for incremental merges and streams: late, duplicate or interrupted input must not change the result."""

from datetime import date

import pyarrow.parquet as pq
import pytest
from feedloom.plans.catalog import merge_catalog_history
from feedloom.plans.editions import FeedStore
from tests.compare import assert_rows_equal
from tests.plain_reader import tables_from_contents
from tests.samples import (
    MONDAY,
    TOWN_FEED,
    WEDNESDAY,
    document,
    document_row,
    stored,
    make_zip,
)

SUNDAY = date(2026, 6, 7)
TOWN_TABLES = tables_from_contents({"1": make_zip(TOWN_FEED)})


def test_history_merge_handles_out_of_order_and_replayed_snapshots(spark, folder):
    def merge(*rows):
        history = merge_catalog_history(
            folder, stored(spark, "catalog_docs", list(rows))
        )
        return history.select("resources_id", "valid_from", "valid_to", "change")

    snapshots = [
        document_row(1, document(1, 2), MONDAY),
        document_row(2, document(1, {"id": 2, "url": "new"}), SUNDAY),
    ]
    assert_rows_equal(
        merge(*snapshots),
        [
            (1, MONDAY, None, "new"),
            (2, MONDAY, SUNDAY, "new"),
            (2, SUNDAY, None, "changed"),
        ],
    )

    versions = [(MONDAY, WEDNESDAY, "new"), (SUNDAY, None, "returned")]
    expected_with_gap = [
        (resource_id, *version) for resource_id in (1, 2) for version in versions
    ]
    assert_rows_equal(merge(document_row(3, document(), WEDNESDAY)), expected_with_gap)
    assert_rows_equal(merge(snapshots[0]), expected_with_gap)
