import re
from itertools import combinations
from random import Random
from unittest import mock

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from feedloom.llm.gray_index import GrayIndex, gray_rank
from feedloom.llm.gray_pages import search_pages
from feedloom.llm.near_duplicates import drop_near_duplicates, near_duplicate_classes
from feedloom.llm.queries import near_duplicates
from feedloom.llm.simhash import to_hex
from tests.compare import assert_rows_equal, tuples
from tests.llm.plain_simhash import flip_random_bits, reference_clusters, signed
from tests.llm.samples import documents, edited, random_text, read_stored_rows
from tests.plain_network import components
from tests.samples import frame


def test_stored_documents_match_reference(spark, tables_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_stored_rows(tables_dir, "documents")
    ]
    assert_rows_equal(near_duplicates(spark, tables_dir), reference_clusters(rows))


def test_edge_case_rows(spark):
    rng = Random(1)
    text = random_text(rng, 400)
    rows = [(1, None), (2, ""), (3, " \t\n\x0b\x0c\r"), (4, "One"), (5, "oNE\n")]
    rows += [(6, "É b\xa0c\x1cd"), (7, "é b\xa0c\x1cd")]
    rows += [
        (8, "a b c d e"),
        (9, text),
        (9, text),
        (9, "the same id"),
        (None, text.upper()),
        (None, "no id at all"),
    ]
    rows += [
        (-(2**63), random_text(rng, 40_000)),
        *((10 + n, edited(rng, text, n)) for n in range(1, 9)),
    ]
    result_df = near_duplicate_classes(documents(spark, rows))
    assert_rows_equal(
        result_df.select("doc_id", to_hex("fingerprint"), "component_id"),
        reference_clusters(rows),
    )


def test_keeps_exactly_one_row_per_cluster(spark):
    rows = [
        (3, "a b"),
        (2, "A  B"),
        (2, "A  B"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (2, "d"),
        (5, None),
        (6, ""),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(2, "A  B"), (None, "c"), (2, "d"), (5, None)]
    assert_rows_equal(
        deduplicated_df.select("doc_id", "text", "key"),
        [(*row, "key") for row in expected],
    )


def test_texts_are_shuffled_once_after_partial_aggregation(spark, capsys):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    clusters_df = frame(
        session, "doc_id bigint, text_hash bigint, component bigint", [(1, 1, 1)] * 2
    )
    with mock.patch(
        "feedloom.llm.near_duplicates.near_duplicate_classes", return_value=clusters_df
    ):
        drop_near_duplicates(
            frame(session, "doc_id bigint, text string", [(1, "a")] * 2)
        ).explain("formatted")
    plan = capsys.readouterr().out
    shuffled_columns = re.findall(
        r"\b(doc|text|valueWithExtremumOrdering)#",
        " ".join(re.findall(r"Exchange\nInput.*", plan)),
    )
    assert (
        shuffled_columns == ["valueWithExtremumOrdering"]
        and plan.count("partial_min_by") == 1
    )


def test_empty_table(spark):
    assert drop_near_duplicates(documents(spark, [])).count() == 0


def test_multilevel_index_preserves_components_on_skewed_fingerprints(spark):
    rng = Random(2)
    centre = rng.getrandbits(64)
    fingerprints = {
        flip_random_bits(rng, centre, rng.randrange(3, 9), range(10, 50))
        for _ in range(250)
    }
    fingerprints |= {
        flip_random_bits(rng, bits, rng.choice([4, 5]))
        for bits in list(fingerprints)[:100]
    }
    fingerprints = sorted(map(signed, fingerprints))
    expected_edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= 4
    ]
    fingerprints_df = frame(
        spark, "fingerprint bigint", [(bits,) for bits in fingerprints]
    )
    assert components(
        tuples(GrayIndex(4, page_size=8, fan_out=4).links(fingerprints_df))
    ) == components(expected_edges)


@settings(max_examples=500, deadline=None, database=None)
@given(
    st.integers(0, 2**64 - 1),
    st.sets(st.integers(0, 63), min_size=1, max_size=8),
    st.integers(0, 7),
)
def test_rotations_find_every_pair_within_hamming_radius(
    fingerprint, flipped_bits, radius
):
    index = GrayIndex(radius)
    pair = [fingerprint, fingerprint ^ sum(1 << bit for bit in flipped_bits)]
    pages = [
        [signed((value << shift | value >> 64 - shift) % 2**64) for value in pair]
        for shift in index.shifts
    ]
    list_type = pa.list_(pa.int64())
    empty_lists = pa.array([[]] * len(pages), list_type)
    columns = {
        "rotation": range(radius + 1),
        "members": pa.array(pages, list_type),
        "others": empty_lists,
    }
    (edges,) = search_pages([pa.record_batch(columns)], index.shifts, index.prefixes)
    matched_pairs = {frozenset(row.values()) for row in edges.to_pylist()}
    assert matched_pairs == (
        {frozenset(map(signed, pair))} if len(flipped_bits) <= radius else set()
    )


def test_gray_rank_inverts_gray_code(spark):
    ranks = [0, 1, 2, 3, 12345, 2**63 - 1, 2**63, 2**64 - 1]
    codes_df = frame(
        spark, "code bigint", [(signed(rank ^ rank >> 1),) for rank in ranks]
    )
    assert_rows_equal(
        codes_df.select(gray_rank(F.col("code"))), [(signed(rank),) for rank in ranks]
    )
