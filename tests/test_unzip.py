"""The task-side helpers, without Spark. All damaged archives here are made up for the tests."""

import io
import tracemalloc
import zipfile
from unittest import mock
from urllib.error import HTTPError

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.schemas import FEED_TABLES
from feedloom.sources import transfer, unzip
from tests.plain_reader import split_csv
from tests.samples import TOWN_FEED, make_zip


def inventory(content: bytes, wanted=FEED_TABLES) -> dict:
    (row,) = unzip.unpack({"content": content}, wanted, [])
    return row


@pytest.mark.parametrize(
    "name, cleaned",
    [(" Stop ID ", "stop_id"), ("Libellé (fr)", "libelle_fr"), ("...", "col")],
)
def test_clean_header(name, cleaned):
    assert unzip.clean_header(name) == cleaned


@settings(max_examples=2000, deadline=None, database=None)
@given(
    st.text('aé,"\r\n ', max_size=30), st.integers(1, 9), st.sampled_from([1, 4, 100])
)
def test_records_depend_neither_on_where_reads_end_nor_on_their_length(
    text, read_bytes, look_ahead_from
):
    with mock.patch.multiple(
        unzip, READ_BYTES=read_bytes, LOOK_AHEAD_FROM=look_ahead_from
    ):
        try:
            blocks = list(
                unzip.read_records(lambda: io.BytesIO(text.encode("utf-8-sig")))
            )
        except unzip.UnclosedQuoteError:
            assert split_csv(text) is None
        else:
            assert [split_csv(record) for block in blocks for record in block] == [
                [row] for row in split_csv(text)
            ]


def test_first_member_of_a_name_wins_at_any_depth():
    found = inventory(
        make_zip(
            {
                "a/b/stops.txt": "first\n1\n",
                "stops.txt": "second\n",
                "Routes.txt": "x\n",
            }
        )
    )
    assert found["headers"] == [("stops", ["first"])]
    assert [
        (member["member_path"], member["n_rows"]) for member in found["members"]
    ] == [("a/b/stops.txt", 1)]


def test_all_text_members_can_be_selected():
    found = inventory(
        make_zip({"shapes.txt": "shape_id\n", "notes.md": "x"}), wanted=None
    )
    assert found["headers"] == [("shapes", ["shape_id"])]


@pytest.mark.parametrize(
    "text, error",
    [
        ("\n\n", "no header"),
        ("Stop ID,stop_id\n", "repeated column name"),
        ('a\n"b\n', "unclosed quote"),
    ],
)
def test_unreadable_member_is_absent_with_a_reason(text, error):
    found = inventory(make_zip({"stops.txt": text}))
    assert (found["headers"], found["members"][0]["error"]) == ([], error)


@pytest.mark.parametrize(
    "calendar, columns", [(None, ["alias"]), ("", ["alias"]), ("real\n", ["real"])]
)
def test_calendars_stands_in_for_an_absent_calendar(calendar, columns):
    found = inventory(make_zip({"calendars.txt": "alias\n", "calendar.txt": calendar}))
    assert found["headers"] == [("calendar", columns)]


def test_wrong_checksum_fails_the_archive_and_disowns_its_blocks():
    damaged = make_zip(TOWN_FEED, zipfile.ZIP_STORED).replace(b"31:00:00", b"32:00:00")
    *blocks, row = unzip.unpack({"content": damaged}, FEED_TABLES, FEED_TABLES)
    assert "CRC" in row["error"] and "members" not in row
    assert {block["reading"] for block in blocks} <= set(row["readings"])


def test_an_endless_quote_is_not_held_in_memory_and_its_checksum_still_counts():
    content = make_zip(
        {"stops.txt": 'a\n"' + 'open,""\n' * 500_000 + "END"}, zipfile.ZIP_STORED
    )
    with mock.patch.multiple(unzip, READ_BYTES=10_000, LOOK_AHEAD_FROM=20_000):
        tracemalloc.start()
        found = inventory(content)
        _, peak = tracemalloc.get_traced_memory()
        tracemalloc.stop()
        assert (
            found["members"][0]["error"] == "unclosed quote" and peak < len(content) / 4
        )
        assert "CRC" in inventory(content.replace(b"END", b"FIN"))["error"]


def test_each_member_is_inflated_once_and_hashed_only_on_request():
    content = make_zip(TOWN_FEED)
    with mock.patch.object(
        zipfile.ZipFile, "open", autospec=True, side_effect=zipfile.ZipFile.open
    ) as opened:
        *blocks, row = unzip.unpack({"content": content}, FEED_TABLES, FEED_TABLES)
    assert opened.call_count == len(blocks) == len(TOWN_FEED)
    assert not any(member["digest"] for member in row["members"])


def test_a_large_member_leaves_in_numbered_blocks():
    text = "n\n" + "".join(f"{number}\n" for number in range(1, 1202))
    *blocks, _ = unzip.unpack(
        {"content": make_zip({"stops.txt": text})}, FEED_TABLES, ["stops"]
    )
    assert [(block["first_line"], block["records"][0]) for block in blocks] == [
        (1, "1"),
        (501, "501"),
        (1001, "1001"),
    ]
    assert sum(len(block["records"]) for block in blocks) == 1201


def test_splits_follow_the_sizes_in_the_directory_and_inflate_nothing():
    sizes = {
        "agency": 10,
        "stop_times": 500,
        "calendars": 40,
        "stops": 70,
        "calendar": 40,
        "shapes": 900,
    }
    row = {
        "content": make_zip({f"{name}.txt": "x" * size for name, size in sizes.items()})
    }
    with mock.patch.object(zipfile.ZipFile, "open", side_effect=AssertionError):
        splits = [
            found["split"]
            for found in unzip.plan_splits(row, FEED_TABLES, split_bytes=100)
        ]
    assert splits == [["stop_times"], ["calendar"], ["stops", "agency"]]
    (calendars,) = unzip.unpack(row | {"split": ["calendar"]}, FEED_TABLES, [])
    assert [member["member_path"] for member in calendars["members"]] == [
        "calendars.txt",
        "calendar.txt",
    ]
    assert list(unzip.plan_splits({"content": b"<html>"}, FEED_TABLES, 100)) == [
        {"split": None}
    ]


class BrokenStream(io.BytesIO):
    def read(self, size=None):
        raise OSError("connection reset")


def test_a_storage_fault_fails_the_task_instead_of_blaming_the_feed():
    storage = mock.Mock(open_input_file=lambda path: BrokenStream(make_zip(TOWN_FEED)))
    with mock.patch.object(transfer, "locate", return_value=(storage, "gtfs.zip")):
        with pytest.raises(transfer.SourceReadError):
            list(unzip.unpack({"path": "gtfs.zip"}, FEED_TABLES, []))


class TruncatedResponse(io.BytesIO):
    length = 5


@pytest.mark.parametrize("answer", [BrokenStream, TruncatedResponse])
def test_an_interrupted_download_fails_and_leaves_no_file(tmp_path, answer):
    with mock.patch("urllib.request.urlopen", return_value=answer(b"PK")):
        assert not list(
            transfer.download(
                {"url": "https://example.org/a"}, f"file:{tmp_path}", ["https"], 1
            )
        )
    assert not list(tmp_path.iterdir())


@pytest.mark.parametrize(
    "codes, pauses, n_files",
    [([429, 503], [7, 7], 1), ([429] * 3, [7, 7], 0), ([404], [], 0)],
)
def test_an_overloaded_host_gets_the_pause_that_it_asks_for(
    tmp_path, codes, pauses, n_files
):
    answers = [
        *(HTTPError("", code, "", {"Retry-After": "7"}, None) for code in codes),
        io.BytesIO(b"PK"),
    ]
    with mock.patch("urllib.request.urlopen", side_effect=answers), mock.patch(
        "time.sleep"
    ) as sleep:
        saved = list(
            transfer.download(
                {"url": "https://example.org/a"},
                f"file:{tmp_path}",
                ["https"],
                1,
                retries=2,
            )
        )
    assert ([call.args[0] for call in sleep.call_args_list], len(saved)) == (
        pauses,
        n_files,
    )
