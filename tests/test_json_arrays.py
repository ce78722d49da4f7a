"""Tests for the streaming JSON array parser. These run without Spark."""

import io
import json
import tracemalloc
from unittest import mock

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from feedloom.sources import json_arrays

JSON_STRINGS = st.text('a"\\[]{},é😀\n', max_size=30)
JSON_VALUES = st.recursive(
    st.none()
    | st.booleans()
    | st.integers()
    | st.floats(allow_nan=False)
    | JSON_STRINGS,
    lambda children: st.lists(children, max_size=3)
    | st.dictionaries(JSON_STRINGS, children, max_size=3),
    max_leaves=6,
)


def cut(text: str, chunk_size: int) -> list[str]:
    with mock.patch.object(json_arrays, "READ_BYTES", chunk_size):
        return list(
            json_arrays.iter_array_elements(io.BytesIO(text.encode("utf-8-sig")))
        )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(JSON_VALUES, max_size=4),
    st.booleans(),
    st.sampled_from([None, 3]),
    st.integers(1, 40),
    st.data(),
)
def test_parsing_is_independent_of_chunk_boundaries(
    values, ensure_ascii, indent, chunk_size, data
):
    text = json.dumps(values, ensure_ascii=ensure_ascii, indent=indent)
    assert [json.loads(element) for element in cut(f" {text}\n", chunk_size)] == values
    with pytest.raises(json_arrays.MalformedArrayError):
        cut(text[: data.draw(st.integers(0, len(text) - 1))], chunk_size)


@pytest.mark.parametrize(
    "text",
    ['{"a": 1}', "<html>", "[1 2]", "[1,]", "[,1]", "[{'a': 1}]", "[" * 200_000],
    ids=len,
)
def test_split_page_rejects_invalid_json_arrays(text):
    assert list(json_arrays.split_page({"content": text.encode()}))[-1] == {}


@pytest.mark.parametrize("first", ['{"id": 0}', "{oops}"])
def test_split_page_uses_bounded_memory(first):
    page = f"[{first}{', {"title": "Réseau urbain", "id": 123456}' * 50_000}]".encode()
    with mock.patch.object(json_arrays, "READ_BYTES", 10_000):
        tracemalloc.start()
        n_rows = sum(1 for _ in json_arrays.split_page({"content": page}))
        _, peak_bytes = tracemalloc.get_traced_memory()
        tracemalloc.stop()
    assert n_rows == (1 if "oops" in first else 50_001) and peak_bytes < len(page) / 10
