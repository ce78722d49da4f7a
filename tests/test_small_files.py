"""Tests for tables partitioned by feed. The unusual feed names are synthetic."""

from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq

from feedloom.plans.download import land_received
from feedloom.plans.ingest import (
    ingest_feeds,
    parse_batch,
    plan_pending_batches,
    read_raw_table,
)
from feedloom.plans.legacy import SECTION, unpack_legacy
from feedloom.sources import small_files
from feedloom.sources.folder import DataFolder
from feedloom.sources.versions import DraftVersion
from tests.compare import assert_rows_equal, tuples
from tests.samples import (
    DUPLICATE_FEED,
    MONDAY,
    TOWN_FEED,
    archive_row,
    frame,
    stored,
    make_zip,
)

PARTITION_VALUES = [
    "007",
    "7",
    "a=b/c",
    "%41",
    "é 😀",
    "_x",
    "*?[]{}:#\\'\n",
    '^"\x7f\x01+|<>',
]


def local(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def get_raw_file_writers(root: str) -> set[str]:
    """Return the names of the libraries that wrote the Parquet files in the feed partitions."""
    return {
        pq.read_metadata(file).created_by.split()[0]
        for file in local(root).glob("**/feed=*/*")
    }


def make_two_feed_archives(spark):
    return stored(
        spark,
        "feed_archives",
        [
            archive_row(1, "town", make_zip(TOWN_FEED)),
            archive_row(2, "a:b", make_zip(DUPLICATE_FEED)),
        ],
    )


def test_ingest_writes_feed_partitions_with_pyarrow_on_local_filesystem(spark, folder):
    land_received(folder, MONDAY, make_two_feed_archives(spark))
    ingest_feeds(folder, MONDAY)
    assert get_raw_file_writers(folder.root) == {"parquet-cpp-arrow"}
    assert [
        read_raw_table(folder, MONDAY, "stops", feed).count()
        for feed in ["town", "a:b"]
    ] == [5, 1]


def test_legacy_job_writes_feed_partitions_with_pyarrow_on_local_filesystem(
    spark, folder
):
    legacy_folder = DataFolder(spark, folder.root, SECTION)
    land_received(legacy_folder, MONDAY, make_two_feed_archives(spark))
    (archives,) = plan_pending_batches(legacy_folder, MONDAY)
    parse_batch(legacy_folder, MONDAY, archives, unpack_legacy, consolidated=True)
    assert get_raw_file_writers(f"{legacy_folder.root}/{SECTION}") == {
        "parquet-cpp-arrow"
    }


def test_partition_directories_and_rows_match_spark_writer(spark, folder):
    rows = [
        (number, name)
        for name in PARTITION_VALUES
        for number in range(25_000 if name == "7" else 2)
    ]
    extra_expr = "if(n % 2 = 0, map('z', string(n), 'a', NULL), map()) AS extra"
    df = (
        frame(spark, "n int, feed string", rows[::-1])
        .selectExpr("n", extra_expr, "feed")
        .coalesce(1)
    )
    with folder.versions(MONDAY).drafting() as draft:
        paths = [
            draft.append_folders("ours", df, "feed", "n"),
            draft.save("sparks", df, ["feed"]),
        ]
    actual, expected = (
        {entry.name for entry in local(path).iterdir()} for path in paths
    )
    assert actual == expected and len(actual) == len(PARTITION_VALUES) + 1
    actual, expected = (
        draft.read(name).selectExpr("n", "to_json(extra)", "feed")
        for name in ["ours", "sparks"]
    )
    assert_rows_equal(actual, tuples(expected))
    (file,) = local(paths[0]).glob("feed=7/*")
    assert pq.ParquetFile(file).read()["n"].to_pylist() == list(range(25_000))


def test_retried_tasks_do_not_duplicate_rows(spark, folder):
    df = spark.range(0, 40, numPartitions=4).selectExpr("id", "string(id % 3) AS feed")
    path = f"{folder.root}/raw"
    for _ in range(2):
        small_files.write_partitioned(df, path, "feed", "id")
    assert_rows_equal(spark.read.schema(df.schema).parquet(path), tuples(df))


def test_empty_part_is_readable(spark, folder):
    with folder.versions(MONDAY).drafting() as draft:
        draft.append_folders("raw", frame(spark, "n int, feed string", []), "feed", "n")
    assert folder.read("raw", MONDAY).count() == 0


def test_remote_filesystems_fall_back_to_spark_writer(spark, folder):
    draft = DraftVersion(folder.current(MONDAY))
    with mock.patch.object(draft.log, "root", "hdfs://cluster/data"), mock.patch.object(
        draft, "save"
    ) as mock_save:
        draft.append_folders(
            "raw", frame(spark, "n int, feed string", [(1, "a")]), "feed", "n"
        )
    assert mock_save.call_args.kwargs == {"partition_by": ["feed"], "append": True}
