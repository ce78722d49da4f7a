"""Tests for the persisted run state. The unusual feed name and the corrupt files are synthetic."""

from feedloom.plans.download import land_received
from feedloom.plans.progress import process_pending_archives
from tests.compare import assert_rows_equal
from tests.samples import MONDAY, TOWN_FEED, archive_row, stored, make_zip
from tests.test_small_files import local


def test_state_counts_saved_rows_without_listing_feeds_on_driver(spark, folder):
    archives = {
        "a:b/%": make_zip(TOWN_FEED),
        "lost": make_zip(TOWN_FEED),
        "broken": b"no zip",
    }
    rows = [
        archive_row(index, feed, content)
        for index, (feed, content) in enumerate(archives.items())
    ]
    land_received(folder, MONDAY, stored(spark, "feed_archives", rows))
    progress = process_pending_archives(folder, MONDAY, batches=1)
    assert not [file for file in progress.state().inputFiles() if "/feed=" in file]

    # Neither a partial file left by a killed task nor a missing file should be counted.
    (file,) = local(folder.path("raw/stop_times", MONDAY)).glob("part=*/feed=lost/*")
    file.with_name(".unfinished.part").write_bytes(file.read_bytes()[:20])
    file.unlink()
    assert_rows_equal(
        progress.state().select("dataset_id", "n_stop_times"),
        [("a:b/%", 12), ("lost", 0), ("broken", 0)],
    )
