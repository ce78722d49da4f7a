"""Weighted SimHash document fingerprints and near-duplicate search using permuted block tables.

Based on Manku, Jain and Das Sarma, "Detecting near-duplicates for web crawling" (2007). The bits are split into
radius + k blocks, so two fingerprints within the radius match on at least k whole blocks. Each combination of k
blocks is the key of one table, and only fingerprints in the same bucket (same table and key) are compared.

Oversized buckets are split into subtables: the bits outside the key are distributed over radius + 1 blocks, of which
two near-duplicates share at least one. Splitting recurses as long as it at least halves the number of comparisons.
Otherwise the bucket is a single dense cluster and is compared in slices.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.llm.arrays import lengths_to_offsets, map_texts, ranges, spans
from feedloom.llm.classes import assign_component_ids
from feedloom.llm.forests import union_components
from feedloom.llm.joins import lookup
from feedloom.llm.simhash import (
    BITS,
    to_signed_long,
    block_masks,
    distance,
    shingle_hashes,
    weighted_bit_majority,
)
from feedloom.operators.skew import salted_join
from feedloom.session import repartition_across_cluster
from feedloom.sources.scratch import materialize, materialize_with_metrics

_BUCKET_KEYS = ["table", "key"]
_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
)
_WEIGHT_UNIT = 16
_PAIR_BATCH_SIZE = 1 << 20


def term_simhash(text: Column | str, term_words: int = 2) -> Column:
    """Compute the 64-bit SimHash of a text, weighting each term by 1 + ln(term frequency).

    A term is a shingle of ``term_words`` consecutive words, or the whole text if it is shorter. Case, whitespace and
    ASCII punctuation are ignored. Returns 0 for null or for a text with no words.
    """

    def compute_fingerprint(lowercase_text: bytes) -> int:
        hashes = shingle_hashes(
            lowercase_text.translate(_PUNCTUATION_AS_SPACE).split(), term_words
        )
        terms, counts = np.unique(hashes, return_counts=True)
        return weighted_bit_majority(
            terms, np.rint(_WEIGHT_UNIT * (1 + np.log(counts))).astype(np.int32)
        )

    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                compute_fingerprint,
                pc.utf8_lower(texts).cast(pa.large_binary()).to_pylist(),
            ),
            pa.int64(),
        )

    return map_texts(text, fingerprint_batch, "bigint")


def simhash_similarity(left: Column | str, right: Column | str) -> Column:
    """Return the fraction of matching fingerprint bits: 1 for identical texts, about 0.5 for unrelated ones."""
    return 1 - distance(left, right) / BITS


class _TableTree(NamedTuple):
    """Top-level tables with key masks ``top`` and their subtables, numbered in level order as in a heap."""

    top: list[int]
    radius: int

    def below(self, table_id: int) -> range:
        first_child = len(self.top) + table_id * (self.radius + 1)
        return range(first_child, first_child + self.radius + 1)

    def masks_up_to(self, table_id: int) -> list[int]:
        """Return the key masks of the tables that take precedence for a matching pair, then this table's mask."""
        if table_id < len(self.top):
            return self.top[: table_id + 1]
        parent_id, block = divmod(table_id - len(self.top), self.radius + 1)
        *earlier_masks, parent_mask = self.masks_up_to(parent_id)
        free_bits = [1 << bit for bit in range(BITS) if not parent_mask >> bit & 1]
        return earlier_masks + [
            parent_mask | sum(free_bits[i :: self.radius + 1]) for i in range(block + 1)
        ]

    def prior_masks(self, tables: list[int]) -> np.ndarray:
        """Return one row of preceding key masks per table, padded with an all-ones mask that no pair matches on."""
        masks_by_table = [self.masks_up_to(table_id)[:-1] for table_id in tables]
        width = max(map(len, masks_by_table), default=0)
        return np.array(
            [
                masks + [(1 << BITS) - 1] * (width - len(masks))
                for masks in masks_by_table
            ],
            np.uint64,
        )


@dataclass(frozen=True)
class BlockTables:
    """Near-duplicate search within Hamming distance ``radius``. The other two settings only affect performance.

    Each key has ``key_blocks`` blocks; more blocks give smaller buckets but more tables. A bucket with more than
    ``slice_size`` distinct fingerprints is oversized. A task compares at most two slices of about that size at a time.
    """

    radius: int = 3
    key_blocks: int = 2
    slice_size: int = 1024

    def with_neighbours(self, fingerprints_df: DataFrame) -> DataFrame:
        """Add the neighbour count and connected component ID to each (``doc_id``, ``fingerprint``) row.

        ``n_links`` counts the other rows within the radius, including duplicate rows. ``class_id`` is the minimum
        ``doc_id`` in the connected component, ignoring null IDs. Both overwrite existing columns of the same name and
        are null for a null fingerprint. Empty input returns no rows. Document text is not used, so its length does
        not matter. ``fingerprints_df`` is read several times, so it should be materialized.
        """
        rows_df = fingerprints_df.select(
            F.struct(
                *(fingerprints_df[f"`{name}`"] for name in fingerprints_df.columns)
            ).alias("row"),
            "fingerprint",
        )
        non_null_df = fingerprints_df.select("doc_id", "fingerprint").where(
            "fingerprint IS NOT NULL"
        )
        distinct_df = non_null_df.groupBy("fingerprint").agg(
            F.count("*").alias("n_rows")
        )
        matches_df = materialize(self._compare(distinct_df), "neighbours")
        edges_df = matches_df.where("fingerprint != root").selectExpr(
            "fingerprint AS node", "root AS to_node"
        )
        counts_df = matches_df.select("fingerprint", "n_links").union(
            distinct_df.selectExpr("fingerprint", "n_rows - 1")
        )
        totals_df = counts_df.groupBy("fingerprint").agg(
            F.sum("n_links").alias("n_links")
        )
        components_df = assign_component_ids(non_null_df, edges_df).selectExpr(
            "fingerprint", "component_id AS class_id"
        )
        joined_df = salted_join(
            rows_df,
            totals_df.join(components_df, "fingerprint"),
            ["fingerprint"],
            F.col("row.doc_id"),
            "left",
        )
        passthrough_cols = [
            F.col("row")[c].alias(c)
            for c in fingerprints_df.columns
            if c.lower() not in ("n_links", "class_id")
        ]
        return joined_df.select(*passthrough_cols, "n_links", "class_id")

    @property
    def _tree(self) -> _TableTree:
        block_combinations = combinations(
            block_masks(self.radius + self.key_blocks), self.key_blocks
        )
        return _TableTree([sum(blocks) for blocks in block_combinations], self.radius)

    def _buckets_in(self, tables: Iterable[int]) -> Column:
        """Return an array of the (``table``, ``key``) buckets of ``fingerprint``, one per given table."""
        keys = {
            n: F.col("fingerprint").bitwiseAND(
                to_signed_long(self._tree.masks_up_to(n)[-1])
            )
            for n in tables
        }
        return F.array(
            *(
                F.struct(F.lit(n).cast("long").alias("table"), key.alias("key"))
                for n, key in keys.items()
            )
        )

    def _split_crowded(self, entries_df: DataFrame) -> DataFrame:
        """Recursively split oversized buckets where that halves the comparisons, and add ``n_slices`` per bucket."""
        sizes_df = (
            entries_df.groupBy(*_BUCKET_KEYS)
            .agg(F.count("*").alias("size"))
            .where(F.col("size") > self.slice_size)
        )
        oversized_df, metrics = materialize_with_metrics(
            sizes_df, "crowded", tables=F.collect_set("table")
        )
        if not metrics["tables"]:
            return entries_df.withColumn("n_slices", F.lit(1))
        sized_df = lookup(
            entries_df, oversized_df, _BUCKET_KEYS, F.col("fingerprint"), "left"
        )
        oversized_entries_df = materialize(
            sized_df.where("size IS NOT NULL"), "crowded-entries"
        )
        cases = (
            F.when(F.col("table") == n, self._buckets_in(self._tree.below(n)))
            for n in metrics["tables"]
        )
        child_buckets = F.coalesce(*cases)
        child_sizes_df = (
            oversized_entries_df.withColumn("below", F.explode(child_buckets))
            .groupBy(*_BUCKET_KEYS, "size", "below")
            .count()
        )
        split_flags_df = child_sizes_df.groupBy(*_BUCKET_KEYS).agg(
            F.expr("sum(pow(count, 2)) <= pow(max(size), 2) / 2 AS pays")
        )
        flagged_df = lookup(
            oversized_entries_df, split_flags_df, _BUCKET_KEYS, F.col("fingerprint")
        )

        unsplit_df = sized_df.where("size IS NULL").unionByName(
            flagged_df.where("NOT pays").drop("pays")
        )
        unsplit_df = unsplit_df.withColumn(
            "n_slices", F.ceil(F.coalesce("size", F.lit(1)) / self.slice_size)
        ).drop("size")
        child_entries_df = flagged_df.where("pays").select(
            "fingerprint", "n_rows", F.inline(child_buckets)
        )
        return unsplit_df.unionByName(self._split_crowded(child_entries_df))

    def _compare(self, distinct_df: DataFrame) -> DataFrame:
        """Return (``fingerprint``, ``n_links``, ``root``) for each slice pair in which a fingerprint has a match."""
        entries_df = self._split_crowded(
            distinct_df.select(
                "*", F.inline(self._buckets_in(range(len(self._tree.top))))
            )
        )
        grouped = entries_df.groupBy(
            *_BUCKET_KEYS,
            "n_slices",
            F.pmod(F.xxhash64("fingerprint"), "n_slices").alias("slice"),
        )
        slices_df = grouped.agg(
            F.collect_list(F.struct("fingerprint", "n_rows")).alias("members")
        )
        slices_df = materialize(
            slices_df.where("n_slices > 1 OR size(members) > 1"), "slices"
        )

        multi_slice_df = slices_df.where("n_slices > 1")
        later_slice = F.expr("explode(sequence(slice + 1, n_slices - 1))")
        left_df = multi_slice_df.where("slice < n_slices - 1").withColumn(
            "later", later_slice
        )
        pairs_df = left_df.join(
            multi_slice_df.selectExpr(
                *_BUCKET_KEYS, "slice AS later", "members AS others"
            ),
            [*_BUCKET_KEYS, "later"],
        )
        comparisons_df = repartition_across_cluster(
            pairs_df, *_BUCKET_KEYS, "slice", "later"
        ).select("table", "members", "others")
        comparisons_df = comparisons_df.union(
            slices_df.selectExpr("table", "members", "array()")
        )
        compare_fn = partial(_compare_slices, tree=self._tree)
        return comparisons_df.mapInArrow(
            compare_fn, "fingerprint bigint, n_links bigint, root bigint"
        )


def _compare_slices(
    batches: Iterator[pa.RecordBatch], tree: _TableTree
) -> Iterator[pa.RecordBatch]:
    """Compare ``members`` with ``others``, or with each other if ``others`` is empty. Emit match counts, not pairs.

    To avoid double counting, a pair is counted only in the first table where both fingerprints share a key.
    """
    for batch in batches:
        n_members, n_others = (
            batch[side].value_lengths().to_numpy() for side in ("members", "others")
        )
        entries = pa.concat_arrays(
            [batch["members"].flatten(), batch["others"].flatten()]
        )
        codes = entries.field("fingerprint").to_numpy()
        n_rows = entries.field("n_rows").to_numpy()
        row_idx = np.repeat(np.arange(len(batch)), n_members)
        member_idx = np.arange(len(row_idx))
        is_self_join = (n_others == 0)[row_idx]
        first_candidate = np.where(
            is_self_join,
            member_idx + 1,
            len(row_idx) + lengths_to_offsets(n_others)[row_idx],
        )
        n_candidates = np.where(
            is_self_join,
            lengths_to_offsets(n_members)[row_idx + 1] - member_idx - 1,
            n_others[row_idx],
        )
        table_ids, table_idx = np.unique(batch["table"].to_numpy(), return_inverse=True)
        prior_masks = tree.prior_masks(table_ids.tolist())

        n_links = np.zeros(len(codes), np.int64)
        roots = np.arange(len(codes))
        for start, end in spans(lengths_to_offsets(n_candidates), _PAIR_BATCH_SIZE):
            left = np.repeat(member_idx[start:end], n_candidates[start:end])
            right = ranges(first_candidate[start:end], n_candidates[start:end])
            diff_bits = (codes[left] ^ codes[right]).view(np.uint64)
            matches = np.flatnonzero(np.bitwise_count(diff_bits) <= tree.radius)
            matches = matches[
                (
                    diff_bits[matches, None]
                    & prior_masks[table_idx[row_idx[left[matches]]]]
                ).all(axis=1)
            ]
            np.add.at(n_links, left[matches], n_rows[right[matches]])
            np.add.at(n_links, right[matches], n_rows[left[matches]])
            union_components(roots, left[matches], right[matches])
        has_match = n_links > 0
        yield pa.record_batch(
            {
                "fingerprint": codes[has_match],
                "n_links": n_links[has_match],
                "root": codes[roots[has_match]],
            }
        )
