"""Hierarchical Gray-order index for finding all fingerprints within a Hamming radius of each other.

Based on Tang et al., "Efficient processing of Hamming-distance-based similarity-search queries over MapReduce" (2015).
Fingerprints are sorted by Gray code rank, so adjacent ones share most bits. Consecutive fingerprints are grouped into
nodes and consecutive nodes into parent nodes. Each node stores the bits common to all its members (a ``mask`` and
their ``pattern``). Masks gain bits towards the leaves, which tightens the lower bound on the distance between two
nodes. A node pair is pruned, along with its subtrees, once that bound exceeds the allowed distance.

Near the root, the allowed distance is less than the radius. Split the bits into radius + 1 blocks arranged in a ring.
By the cycle lemma, any two fingerprints within the radius have a starting block such that they differ in no bits of
the first block, at most one bit of the first two, and so on. The index therefore has one tree per rotation and
first-block value, and the cost per fingerprint barely grows with the number of fingerprints.

The upper levels are DataFrames joined by Spark. The lower levels are implemented in ``gray_pages``.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import accumulate
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.gray_pages import PAGE_SCHEMA, cut_pages, search_pages
from feedloom.llm.simhash import BITS, to_signed_long, block_widths
from feedloom.session import repartition_across_cluster
from feedloom.sources.scratch import materialize, materialize_with_metrics

_TREE_KEYS = ["rotation", "head"]


@dataclass(frozen=True)
class GrayIndex:
    """Index for matches within Hamming distance ``radius``. ``page_size`` and ``fan_out`` only affect performance."""

    radius: int
    page_size: int = 1024
    fan_out: int = 32

    def links(self, fingerprints_df: DataFrame) -> DataFrame:
        """Return edges (``node``, ``to_node``) between distinct values of the bigint column ``fingerprint``.

        Connected components are preserved exactly, but each page pair emits a spanning forest rather than every match.
        """
        pages_df = materialize(self._pages(fingerprints_df), "pages")
        self_pairs_df = pages_df.selectExpr(
            "rotation", "members", "array() AS others"
        ).where(F.size("members") > 1)
        members_df = pages_df.select(*_TREE_KEYS, "first_rank", "members")
        left_df = members_df.toDF(*_TREE_KEYS, "left", "members")
        right_df = members_df.toDF(*_TREE_KEYS, "right", "others")
        pairs_df = (
            self._page_pairs(pages_df)
            .join(left_df, [*_TREE_KEYS, "left"])
            .join(right_df, [*_TREE_KEYS, "right"])
        )
        comparisons_df = (
            repartition_across_cluster(pairs_df, *_TREE_KEYS, "left", "right")
            .select(*self_pairs_df.columns)
            .union(self_pairs_df)
        )
        search_fn = partial(search_pages, shifts=self.shifts, prefixes=self.prefixes)
        return comparisons_df.mapInArrow(search_fn, "node bigint, to_node bigint")

    @property
    def shifts(self) -> list[int]:
        """Left-rotation offset, in bits, for each rotation."""
        return [0, *accumulate(block_widths(self.radius + 1)[:-1])]

    @property
    def prefixes(self) -> list[int]:
        """Prefix masks valid for every rotation. Mask k covers the leading bits in which at most k bits may differ."""
        return [
            (1 << BITS) - (1 << (BITS - width))
            for width in accumulate(sorted(block_widths(self.radius + 1)))
        ]

    def _pages(self, fingerprints_df: DataFrame) -> DataFrame:
        """Build pages of at most ``page_size`` rotated fingerprints, consecutive in Gray order within one tree."""
        rotations = F.array(
            *(_rotate_left(F.col("fingerprint"), shift) for shift in self.shifts)
        )
        distinct_df = fingerprints_df.select("fingerprint").distinct()
        entries_df = distinct_df.select(
            F.posexplode(rotations).alias("rotation", "code")
        )
        head = F.col("code").bitwiseAND(to_signed_long(self.prefixes[0]))
        ranked_df = entries_df.withColumns(
            {"head": head, "rank": gray_rank(F.col("code"))}
        )
        sorted_df = ranked_df.repartitionByRange(
            "rotation", "rank"
        ).sortWithinPartitions("rotation", "rank")
        return sorted_df.mapInArrow(
            partial(cut_pages, page_size=self.page_size), PAGE_SCHEMA
        )

    def _page_pairs(self, pages_df: DataFrame) -> DataFrame:
        """Return pairs of distinct pages not pruned by the upper levels, as first ranks ``left`` and ``right``."""
        tree_window = Window.partitionBy(*_TREE_KEYS)
        numbered_df = pages_df.drop("members").withColumns(
            {
                "node": F.row_number().over(tree_window.orderBy("first_rank")) - 1,
                "n_pages": F.count("*").over(tree_window),
            }
        )
        leaves_df, metrics = materialize_with_metrics(
            numbered_df.where("n_pages > 1"), "leaves", most=F.max("n_pages")
        )
        levels = [leaves_df]
        while self.fan_out ** len(levels) < (metrics["most"] or 0):
            levels.append(self._upper_nodes(levels[-1]))

        pairs_df = (
            levels[-1]
            .where("node = 0")
            .selectExpr(*_TREE_KEYS, "0L AS left_node", "0L AS right_node")
        )
        diff_bits = F.expr("(left_pattern ^ right_pattern) & left_mask & right_mask")
        prefix_filters = [
            F.bit_count(diff_bits.bitwiseAND(to_signed_long(mask))) <= k
            for k, mask in enumerate(self.prefixes)
        ]
        for level_df in reversed(levels):
            pairs_df = pairs_df.selectExpr(
                *_TREE_KEYS, "left_node AS left_parent", "right_node AS right_parent"
            )
            for side in ("left", "right"):
                renames = {"first_rank": side} | {
                    c: f"{side}_{c}" for c in ("parent", "node", "mask", "pattern")
                }
                children_df = (
                    self._with_parent(level_df)
                    .select(*_TREE_KEYS, *renames)
                    .withColumnsRenamed(renames)
                )
                pairs_df = pairs_df.join(children_df, [*_TREE_KEYS, f"{side}_parent"])
            pairs_df = pairs_df.where(
                reduce(and_, prefix_filters, F.expr("left_node <= right_node"))
            )
        return pairs_df.where("left_node < right_node").select(
            *_TREE_KEYS, "left", "right"
        )

    def _with_parent(self, nodes_df: DataFrame) -> DataFrame:
        return nodes_df.withColumn("parent", F.expr(f"node div {self.fan_out}"))

    def _upper_nodes(self, nodes_df: DataFrame) -> DataFrame:
        grouped_by_parent = self._with_parent(nodes_df).groupBy(
            *_TREE_KEYS, F.col("parent").alias("node")
        )
        return grouped_by_parent.agg(
            F.expr("min(first_rank) AS first_rank"),
            F.expr("bit_and(mask) & ~(bit_and(pattern) ^ bit_or(pattern)) AS mask"),
            F.expr("bit_and(pattern) AS pattern"),
        )


def gray_rank(code: Column) -> Column:
    """Return the rank of a 64-bit code in the reflected Gray code, computed as a prefix XOR from the highest bit."""
    shifts = F.lit([1, 2, 4, 8, 16, 32])
    return F.aggregate(
        shifts,
        code,
        lambda acc, shift: acc.bitwiseXOR(
            F.call_function("shiftrightunsigned", acc, shift)
        ),
    )


def _rotate_left(code: Column, shift: int) -> Column:
    return (
        F.shiftleft(code, shift).bitwiseOR(F.shiftrightunsigned(code, BITS - shift))
        if shift
        else code
    )
