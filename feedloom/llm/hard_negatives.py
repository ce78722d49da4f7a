"""Hard negative mining for contrastive training: find rows of other labels that score close to an anchor's positives.

Every anchor is scored exactly against every row using ``four_russians``. Anchors are partitioned into groups and rows
into stripes, both of bounded size, and a task scores one tile (one group against one stripe). Each task emits only the
top-k rows per anchor, so the score matrix is never shuffled and nothing is broadcast or collected. The first pass finds
the positives, and the second finds the negatives whose scores fall in a band below each positive's score.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import ranges
from feedloom.llm.four_russians import (
    GROUP_SIZE,
    BitPlanes,
    SubsetSums,
    to_padded_matrix,
)
from feedloom.operators.ranking import first_per_key
from feedloom.session import get_shuffle_partitions, repartition_across_cluster
from feedloom.sources.scratch import materialize, materialize_with_metrics

# Number of vector components one task holds for candidate rows (stripe) and for anchors (group).
STRIPE_COMPONENTS = 1 << 22
GROUP_COMPONENTS = 1 << 20
# Rows and anchors scored at once within a task, sized so that their lookup tables and scores fit in the CPU cache.
PAGE_ROWS, PAGE_ANCHORS = 512, 256
# Maximum components per page after padding. Pages of long vectors hold fewer rows to stay within this limit.
PAGE_COMPONENTS = 1 << 18

# At and above this value, a double can no longer distinguish consecutive integers.
_MAX_COMPONENT = 2.0**53
_MAX_SCORE = 2**63 - 1
_RESULT_COLUMNS = ["anchor_id", "band", "vec_id", "score"]


@dataclass(frozen=True)
class HardNegativeConfig:
    """Settings for selecting each anchor's positives and negatives.

    A component x is quantised to floor(``scale`` * x). Each of the anchor's top ``n_positives`` same-label rows is
    paired with the top ``n_negatives`` rows of other labels that score from ``low_percent`` to ``high_percent`` of that
    positive's score. Lower-scoring rows are too easy, and higher-scoring rows may be mislabelled positives.
    """

    scale: int = 256
    n_positives: int = 5
    n_negatives: int = 10
    low_percent: int = 30
    high_percent: int = 90

    def __post_init__(self):
        if min(self.scale, self.n_positives, self.n_negatives) < 1:
            raise ValueError(
                "The scale and the numbers of positives and negatives start at 1."
            )
        if not 0 <= self.low_percent <= self.high_percent <= 100:
            raise ValueError("The band of negatives lies within 0 to 100 per cent.")


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    config: HardNegativeConfig = HardNegativeConfig(),
) -> DataFrame:
    """Return training triplets for the (``vec_id``, ``embedding``, ``label``) rows that match ``is_anchor``.

    The output columns are ``anchor_id``, ``positive_id``, ``rank`` (1-based), ``negative_id``, ``positive_score``,
    ``negative_score`` and ``positive_rank``. A score is the integer inner product with the anchor. Rows are ranked by
    descending score, with ties broken by the lower id. A positive scoring below zero has an empty band and no output.

    Rows with a null id, label or vector are dropped, as are rows with a component that is null, not finite, or
    2^53 or more after scaling. Vectors may have any length; shorter ones are zero-padded. Pairs whose score overflows
    64 bits are skipped. Rows are deduplicated by id, keeping the first when ordered by label and then vector.
    Empty input returns no rows, and other columns are read only by ``is_anchor``.
    """
    grid = _TileGrid(_quantise_embeddings(embeddings, is_anchor, config.scale))
    anchors = grid.rows.where("is_anchor").selectExpr(
        "vec_id AS anchor_id", "label", "vector"
    )
    unbounded_band = F.expr(
        f"array(named_struct('band', 0, 'low', {-_MAX_SCORE}L, 'high', {_MAX_SCORE}L))"
    )
    top_matches = grid.search(
        anchors.withColumn("bands", unbounded_band), config.n_positives, same_label=True
    )
    positives = top_matches.selectExpr(
        "anchor_id", "rank AS band", "vec_id AS positive_id", "score AS positive_score"
    )
    positives = materialize(positives.where("positive_score >= 0"), "positives")

    score = "cast(positive_score AS decimal(20, 0))"
    low = f"({config.low_percent} * {score} + 99) div 100"
    high = f"{config.high_percent} * {score} div 100"
    band = F.expr(f"struct(band, {low} AS low, {high} AS high)")
    bands = positives.groupBy("anchor_id").agg(F.collect_list(band).alias("bands"))
    negatives = grid.search(
        anchors.join(bands, "anchor_id"), config.n_negatives, same_label=False
    )
    return negatives.join(positives, ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "vec_id AS negative_id",
        "positive_score",
        "score AS negative_score",
        "int(band) AS positive_rank",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    """Return the valid rows, deduplicated by id, with each embedding quantised to an integer ``vector``."""
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("vec_id"),
        "label",
        F.col("embedding").cast("array<double>").alias("embedding"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    # Spark orders NaN above every number, and a null component makes the predicate null, so both are filtered out.
    in_range = F.forall("embedding", lambda x: F.abs(x * scale) < _MAX_COMPONENT)
    valid_rows = rows.dropna(subset=["vec_id", "label"]).where(in_range)
    vectors = valid_rows.withColumn(
        "vector", F.transform("embedding", lambda x: F.floor(x * scale))
    ).drop("embedding")
    return first_per_key(vectors, ["vec_id"], ["label", "vector", F.desc("is_anchor")])


class _TileGrid:
    """Materialized ``rows`` and their partitioning into (anchor group, row stripe) tiles for scoring."""

    def __init__(self, rows: DataFrame):
        padded_size = F.size("vector") + GROUP_SIZE
        terms = {
            "n_rows": F.lit(1),
            "components": padded_size,
            "of_anchors": F.when(F.col("is_anchor"), padded_size),
        }
        aggregates = {name: F.zeroifnull(F.sum(term)) for name, term in terms.items()}
        self.rows, metrics = materialize_with_metrics(rows, "vectors", **aggregates)
        self._n_groups = math.ceil(metrics["of_anchors"] / GROUP_COMPONENTS) or 1
        # Use more stripes than the memory limit requires when that improves parallelism.
        parallel_stripes = min(
            get_shuffle_partitions(rows) / self._n_groups,
            metrics["n_rows"] / (4 * PAGE_ROWS),
        )
        self._n_stripes = (
            math.ceil(max(metrics["components"] / STRIPE_COMPONENTS, parallel_stripes))
            or 1
        )

    def search(self, anchors: DataFrame, k: int, same_label: bool) -> DataFrame:
        """Return the top ``k`` rows, with their ``rank``, in each of an anchor's ``bands``, excluding the anchor."""
        grid_shape = {"group": self._n_groups, "stripe": self._n_stripes}

        def group_by_tile(
            rows: DataFrame, key: str, hash_axis: str, replica_axis: str
        ) -> GroupedData:
            bucket = f"int(pmod(xxhash64({key}), {grid_shape[hash_axis]}))"
            replicas = f"explode(sequence(0, {grid_shape[replica_axis] - 1}))"
            return repartition_across_cluster(
                rows.selectExpr(
                    "*", f"{bucket} AS {hash_axis}", f"{replicas} AS {replica_axis}"
                ),
                *grid_shape,
            ).groupBy(*grid_shape)

        def search_tile(tile_anchors: pa.Table, tile_rows: pa.Table) -> pa.Table:
            results = [
                np.empty((len(_RESULT_COLUMNS), 0), np.int64),
                *_search_tile(tile_anchors, tile_rows, k, same_label),
            ]
            return pa.table(list(np.hstack(results)), _RESULT_COLUMNS)

        candidates = self.rows.selectExpr(
            "vec_id", "label AS row_label", "vector AS row_vector"
        )
        tiles = group_by_tile(anchors, "anchor_id", "group", "stripe").cogroup(
            group_by_tile(candidates, "vec_id", "stripe", "group")
        )
        matches = tiles.applyInArrow(
            search_tile, ", ".join(f"{name} bigint" for name in _RESULT_COLUMNS)
        )
        rank = F.row_number().over(
            Window.partitionBy("anchor_id", "band").orderBy(F.desc("score"), "vec_id")
        )
        return matches.withColumn("rank", rank).where(F.col("rank") <= k)


def _search_tile(
    anchors: pa.Table, rows: pa.Table, k: int, same_label: bool
) -> Iterator[np.ndarray]:
    """Yield the ``_RESULT_COLUMNS`` of a stripe's top ``k`` rows per band, one page of anchors at a time."""
    if not (len(anchors) and len(rows)):
        return
    labels = anchors["label"].unique()

    def encode_labels(values: pa.Array) -> np.ndarray:
        return pc.index_in(values, labels).fill_null(-1).to_numpy()

    row_pages = [
        (
            page["vec_id"].to_numpy(),
            encode_labels(page["row_label"]),
            BitPlanes(to_padded_matrix(page["row_vector"])),
        )
        for page in _pages(rows.sort_by("vec_id"), "row_vector", PAGE_ROWS)
    ]
    for anchor_page in _pages(anchors, "vector", PAGE_ANCHORS):
        anchor_ids = anchor_page["anchor_id"].to_numpy()
        anchor_labels = encode_labels(anchor_page["label"])
        subset_sums = SubsetSums(to_padded_matrix(anchor_page["vector"]))
        top_k = _TopKPerBand(anchor_page["bands"], k)
        for ids, row_labels, planes in row_pages:
            scores, is_exact = subset_sums.scores(planes)
            eligible = (
                ((row_labels[:, None] == anchor_labels) == same_label)
                & (ids[:, None] != anchor_ids)
                & is_exact
            )
            top_k.offer(ids, scores, eligible)
        yield top_k.result(anchor_ids)


def _pages(table: pa.Table, vector_col: str, max_rows: int) -> Iterator[pa.RecordBatch]:
    (remaining,) = table.combine_chunks().to_batches()
    while len(remaining):
        widths = np.maximum.accumulate(
            pc.list_value_length(remaining[vector_col][:max_rows]).to_numpy()
        )
        n_rows = (
            np.count_nonzero(widths * np.arange(1, len(widths) + 1) <= PAGE_COMPONENTS)
            or 1
        )
        yield remaining[:n_rows]
        remaining = remaining[n_rows:]


class _TopKPerBand:
    """Running top ``k`` rows in each score band of a page of anchors. Rows must be offered in ascending id order.

    Once a band holds ``k`` rows, only rows that beat its lowest score are considered, so ties add no extra work.
    """

    def __init__(self, bands: pa.Array, k: int):
        n_bands = pc.list_value_length(bands).to_numpy()
        flat_bands = bands.flatten()
        self._k, self._n_anchors = k, len(bands)
        # A slot is one cell of these arrays, indexed by (band position, anchor). Unused slots match no score.
        slots = ranges(np.zeros_like(n_bands), n_bands), np.repeat(
            np.arange(len(bands)), n_bands
        )
        self._names, self._above, self._high = np.zeros(
            (3, n_bands.max(), len(bands)), np.int64
        )
        self._names[slots], self._high[slots] = (
            flat_bands.field("band").to_numpy(),
            flat_bands.field("high").to_numpy(),
        )
        self._above[slots] = flat_bands.field("low").to_numpy() - 1
        self._kept = np.empty((3, 0), np.int64)

    def offer(self, ids: np.ndarray, scores: np.ndarray, eligible: np.ndarray) -> None:
        entries = [self._kept]
        for band_index, (threshold, high) in enumerate(zip(self._above, self._high)):
            rows, anchors = np.nonzero(
                eligible & (scores > threshold) & (scores <= high)
            )
            entries.append(
                np.stack(
                    [
                        band_index * self._n_anchors + anchors,
                        scores[rows, anchors],
                        ids[rows],
                    ]
                )
            )
        entries = np.hstack(entries)
        slots, entry_scores, _ = entries = entries[
            :, np.lexsort((entries[2], -entries[1], entries[0]))
        ]
        ranks = np.arange(len(slots)) - np.searchsorted(slots, slots) + 1
        self._above.flat[slots[ranks == self._k]] = entry_scores[ranks == self._k]
        self._kept = entries[:, ranks <= self._k]

    def result(self, anchor_ids: np.ndarray) -> np.ndarray:
        slots, scores, ids = self._kept
        return np.stack(
            [anchor_ids[slots % self._n_anchors], self._names.flat[slots], ids, scores]
        )
