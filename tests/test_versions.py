"""Tests for table versioning: atomic commits under writer failures, snapshot isolation and version expiry."""

from collections import Counter
from contextlib import ExitStack, suppress
from itertools import count
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from feedloom.plans.releases import ReleaseStore
from feedloom.sources import filesystem, versions
from feedloom.sources.tables import read_feeds
from feedloom.sources.versions import (
    ConcurrentModificationError,
    ExpiryResult,
    VersionLog,
)
from tests.compare import assert_rows_equal
from tests.plain_reader import tables_from_contents
from tests.samples import (
    DUPLICATE_FEED,
    MONDAY,
    TOWN_FEED,
    WEDNESDAY,
    archive_row,
    frame,
    stored,
    write_tables,
    make_zip,
)

TABLES = ["first", "nested/second"]


@pytest.fixture
def log(spark, tmp_path) -> VersionLog:
    return VersionLog(spark, str(tmp_path), "scope")


def publish(log: VersionLog, value: int, tables: list[str] = TABLES) -> None:
    with log.drafting() as draft:
        for table in tables:
            draft.save(table, log.spark.range(value, value + 1, numPartitions=1))


def values(log: VersionLog, version_number: int | None = None) -> list[int]:
    """Return the table values visible to a new reader."""
    version = VersionLog(log.spark, log.root, "scope").version(version_number)
    paths = [
        path.removeprefix("file:") for table in TABLES for path in version.paths(table)
    ]
    return [value for path in paths for value in pq.read_table(path)["id"].to_pylist()]


def parts(root: str) -> set[str]:
    return {f"file:{path}" for path in Path(root.removeprefix("file:")).rglob("part=*")}


@pytest.mark.parametrize(
    "takes_effect", [False, True], ids=["before the step", "after the step"]
)
def test_commit_is_atomic_when_any_step_fails(spark, log, takes_effect):
    operations = [
        (filesystem, name)
        for name in ["_locate", "create_text", "read_text", "touch", "remove"]
    ]
    operations.append((type(spark.range(1).write), "parquet"))

    def inject_failure(operation, step_counter, failure_step: int):
        def wrapper(*args, **kwargs):
            # Simulate an application crash: every operation from failure_step onward fails, including cleanup.
            step = next(step_counter)
            result = (
                operation(*args, **kwargs)
                if step < failure_step + takes_effect
                else None
            )
            if step >= failure_step:
                raise InterruptedError
            return result

        return wrapper

    publish(log, current_value := -1)
    outcomes = Counter()
    for failure_step in count():
        step_counter = count()
        with ExitStack() as patches, suppress(InterruptedError):
            for target, name in operations[takes_effect:]:
                patches.enter_context(
                    mock.patch.object(
                        target,
                        name,
                        inject_failure(
                            getattr(target, name), step_counter, failure_step
                        ),
                    )
                )
            publish(log, failure_step)
            log.expire(keep=1)
        assert values(log) in ([current_value] * 2, [failure_step] * 2)
        current_value = values(log)[0]
        outcomes[current_value == failure_step] += 1
        if next(step_counter) <= failure_step:
            break
    assert (
        outcomes[False] >= 2
        and outcomes[True] >= 2
        and len(parts(log.root)) == len(TABLES)
    )


def test_truncated_commit_record_is_ignored(log, tmp_path):
    publish(log, 0)
    (tmp_path / "_versions/scope/.0123abcd.draft").write_text(
        '{"tables": {"fir'
    )  # Synthetic truncated record.
    assert (log.numbers(), values(log)) == (range(1), [0, 0])


def test_reader_snapshot_is_isolated_from_later_commits(log):
    publish(log, 0)
    snapshot = log.version()
    publish(log, 1)
    assert (
        [snapshot.read(table).first().id for table in TABLES]
        == values(log, 0)
        == [0, 0]
    )
    assert values(log) == [1, 1]


def test_concurrent_drafts_merge_for_different_tables_and_conflict_for_same_table(
    spark, log
):
    with log.drafting() as draft:
        draft.save("first", spark.range(1))
        publish(log, 7, ["nested/second"])
    assert values(log) == [0, 7]
    with pytest.raises(
        ConcurrentModificationError, match="first"
    ), log.drafting() as draft:
        draft.save("first", spark.range(1), append=True)
        publish(log, 8)
    assert values(log) == [8, 8]


def test_expiry_deletes_only_parts_unreferenced_by_retained_versions(log):
    publish(log, 0)
    for value in (1, 2):
        publish(log, value, ["first"])
    (oldest_part,) = log.version(0).paths("first")
    assert log.expire(keep=2) == ExpiryResult([oldest_part], [])
    assert (values(log, 1), values(log, 2)) == ([1, 0], [2, 0])
    with pytest.raises(FileNotFoundError, match="has expired"):
        log.version(0)
    assert log.expire(keep=2) == log.expire(keep=9) == ExpiryResult(
        [], []
    ) and log.numbers() == range(1, 3)
    with pytest.raises(ValueError):
        log.expire(keep=0)


def test_expiry_only_reports_parts_from_other_runs_and_preserves_open_drafts(
    spark, log, tmp_path
):
    with mock.patch.object(versions, "_made", set()):
        publish(log, 0)
    previous_run_parts = parts(log.root)
    untracked_dirs = [
        tmp_path / "first/scope" / name
        for name in ["notes", "0-mine", "part=0-mine", f"part=99-{32 * 'a'}"]
    ]
    for directory in untracked_dirs:
        directory.mkdir()
    with log.drafting() as draft:
        draft.save("third", spark.range(3))
        publish(log, 1)
        assert log.expire(keep=1) == ExpiryResult([], sorted(previous_run_parts))
    assert previous_run_parts < parts(log.root) and all(
        directory.exists() for directory in untracked_dirs
    )
    assert log.version().read("third").count() == 3


def test_remove_rows_rewrites_only_affected_parts(spark, log):
    with log.drafting() as draft:
        unaffected_part, _ = (
            draft.save("first", spark.range(start, start + 3), append=True)
            for start in (0, 10)
        )
    with log.drafting() as draft:
        draft.remove_rows("first", frame(spark, "id bigint", [(11,), (99,)]))
    assert unaffected_part in log.version().paths("first") and len(parts(log.root)) == 3
    assert_rows_equal(log.version().read("first"), [(0,), (1,), (2,), (10,), (12,)])
    assert log.version(0).read("first").count() == 6


def test_multiple_dates_are_saved_in_one_job(spark, folder):
    folder.save("numbers", WEDNESDAY, spark.range(5))
    folder.save_dates(
        "numbers",
        [MONDAY, WEDNESDAY],
        spark.range(2).selectExpr("id", f"'{MONDAY}' AS run_date"),
    )
    assert [folder.read("numbers", day).count() for day in folder.dates("numbers")] == [
        2,
        0,
    ]


def test_releases_share_unchanged_feeds_with_expired_versions(spark, tmp_path):
    releases = ReleaseStore(spark, str(tmp_path / "releases"))
    releases.load(
        read_feeds(
            spark,
            write_tables(
                tmp_path / "stored", tables_from_contents({"town": make_zip(TOWN_FEED)})
            ),
        )
    )
    original_paths = releases.log.version().paths("stop_times")
    archives = [
        archive_row(1, "copy", make_zip(DUPLICATE_FEED)),
        archive_row(2, "town", b"no zip", WEDNESDAY),
    ]
    for _ in range(2):
        releases.publish_all(stored(spark, "feed_archives", archives))
        releases.expire(keep=2)
    assert releases.log.version().paths("stop_times")[:1] == original_paths
    assert_rows_equal(
        releases.contents().where("table_name = 'stop_times'").drop("table_name"),
        [
            (0, None, "expired", None, None),
            (1, "2026-06-01", "retained", 14, 2),
            (2, "2026-06-03", "current", 14, 2),
        ],
    )
