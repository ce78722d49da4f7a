"""Lookup tables that grow with the corpus, split into size-bounded shards and queried by blocks of words.

A shard is one row of list columns. The *key* of a word sequence consists of a shard id and a 32-bit fingerprint, both
derived from its hash. Blocks deduplicate keys for counts and lookups, so even a hot key reaches its shard only once
per block.

A table whose measured size is small enough is broadcast. For a larger one, requests are shuffled to its shards and
responses back to their blocks. Both strategies run the same code on the same shards and return the same result.
"""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedloom.llm.arrays import (
    pack_lists,
    flat,
    unpack_lists,
    to_single_list_array,
    segment_sums,
)
from feedloom.llm.word_blocks import Block, iter_blocks, map_blocks
from feedloom.session import get_shuffle_partitions

BROADCAST_BYTES = 64 << 20
FINGERPRINT_BITS = 32

# Limits on the blocks served by one shard replica: an absolute cap, and a cap that scales with the number of shards.
_BLOCKS_PER_COPY, _BLOCKS_PER_SHARD = 1 << 18, 4
# Number of counts to buffer before aggregating them.
_PENDING_COUNTS = 1 << 22
# Any odd number with well-mixed bits works. This is 2^64 divided by the golden ratio.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

Columns = dict[str, pa.Array]


def extend(hashes: np.ndarray, word_hashes: np.ndarray) -> np.ndarray:
    """Extend the rolling hash of each word sequence by one word."""
    return hashes * _HASH_MULTIPLIER + word_hashes


def as_keys(hashes: np.ndarray, n_shards: int) -> np.ndarray:
    """Convert hashes to unsigned keys, with the shard id in the high 32 bits and the fingerprint in the low 32."""
    keys = hashes >> FINGERPRINT_BITS
    keys *= np.uint64(n_shards)
    keys ^= hashes.astype(np.uint32)
    return keys


def split_keys(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Split keys into shard ids and fingerprints."""
    fingerprints, shards = (
        keys.astype("<u8", copy=False).view("<i4").reshape(-1, 2).T.copy()
    )
    return shards, fingerprints


def stable_argsort(values: np.ndarray) -> np.ndarray:
    """Return a stable argsort of 32-bit integers. Sorting packed (value, index) pairs is several times faster."""
    packed = values.astype(np.int64) << 32
    packed |= np.arange(len(values), dtype=np.uint32)
    packed.sort()
    return packed.astype(np.uint32)


def _is_run_start(values: np.ndarray) -> np.ndarray:
    return np.append(True, values[1:] != values[:-1])[: len(values)]


class LookupKeys:
    """Deduplicates keys for a lookup and maps the responses back to the original positions."""

    def __init__(self, keys: np.ndarray):
        # As in ``stable_argsort``, but using only the high key bits that fit next to the index. This still sorts by
        # shard. In the rare case that equal keys end up non-adjacent, the key is just looked up twice.
        index_bits = len(keys).bit_length()
        packed = (
            keys
            >> max(int(keys.max(initial=0)).bit_length() + index_bits - 64, 0)
            << index_bits
        )
        packed |= np.arange(len(keys), dtype=np.uint32)
        packed.sort()
        self._order = packed.astype(np.uint32) & (1 << index_bits) - 1
        sorted_keys = keys.take(self._order, out=packed, mode="clip")
        self._is_first = _is_run_start(sorted_keys)
        self._questions = split_keys(sorted_keys[self._is_first])

    def questions(self) -> tuple[np.ndarray, np.ndarray]:
        return self._questions

    def answered(self, responses: pa.Array) -> np.ndarray:
        """Return the response for each original key, in input order."""
        values = np.empty(len(self._order), responses.type.to_pandas_dtype())
        values[self._order] = responses.to_numpy()[
            np.cumsum(self._is_first, dtype=np.uint32) - 1
        ]
        return values


def pack_by_shard(
    **columns: tuple[np.ndarray, np.ndarray | pa.Array],
) -> pa.RecordBatch:
    """Pack columns given as (sorted shard ids, values) into one row of lists per ``shard``."""
    distinct_shards = np.unique(
        np.concatenate(
            [shards[np.diff(shards, prepend=-1) > 0] for shards, _ in columns.values()]
        )
    )
    list_columns = {
        name: pack_lists(
            values, np.append(np.searchsorted(shards, distinct_shards), len(shards))
        )
        for name, (shards, values) in columns.items()
    }
    return pa.record_batch({"shard": distinct_shards, **list_columns})


def group_by_shard(rows: DataFrame) -> GroupedData:
    """Group rows by ``shard``. Shards are similar in size, so they are partitioned round-robin instead of by hash."""
    return rows.repartitionById(get_shuffle_partitions(rows), "shard").groupBy("shard")


def build_shard_row(
    shard: pa.Scalar, **columns: np.ndarray | pa.Array
) -> pa.RecordBatch:
    """Build one row of a sharded table, with its in-memory size in ``n_bytes``."""
    row = pa.record_batch(
        {
            "shard": pa.array([shard]),
            **{name: to_single_list_array(values) for name, values in columns.items()},
        }
    )
    return row.append_column("n_bytes", pa.array([row.nbytes], pa.int64()))


class CountAccumulator:
    """Incrementally sums counts by word or fingerprint, using memory proportional to the number of distinct keys."""

    def __init__(self):
        self._keys: list[pa.Array] = []
        self._counts: list[np.ndarray] = []
        self._n_pending = 0

    def add(self, keys: pa.Array, counts: pa.Array) -> None:
        self._keys.append(keys)
        self._counts.append(counts.to_numpy())
        self._n_pending += len(keys)
        if self._n_pending > _PENDING_COUNTS:
            self._keys, self._counts = ([column] for column in self.result())
            self._n_pending = 0

    def result(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct keys and their total counts."""
        keys = pa.concat_arrays(self._keys)
        counts = np.concatenate(self._counts)
        key_codes = (
            keys.dictionary_encode().indices if pa.types.is_string(keys.type) else keys
        ).to_numpy()
        order = stable_argsort(key_codes)
        run_starts = np.flatnonzero(_is_run_start(key_codes[order]))
        return keys.take(order[run_starts]), segment_sums(
            counts[order], np.append(run_starts, len(order))
        )


class LookupRequest(Protocol):
    """Builds one block's lookup requests and computes its result from the responses."""

    def questions(self) -> pa.RecordBatch:
        """Return the request rows, in the format produced by ``pack_by_shard``."""

    def conclude(self, responses: Columns) -> pa.RecordBatch:
        """Compute the block's result. Each response column has the same name and order as its request column."""


@dataclass(frozen=True)
class LookupSpec:
    """DDL for the request (``questions``) and response (``answers``) list columns, and the per-shard lookup function.

    ``answer`` returns one response value for each request value.
    """

    questions: str
    answers: str
    answer: Callable[[Columns, Columns], dict[str, np.ndarray]]


@dataclass(frozen=True)
class ShardedTable:
    """Materialized ``rows`` from ``build_shard_row``, totalling ``n_bytes``. A shard with no row is empty."""

    rows: DataFrame
    n_shards: int
    n_bytes: int
    lookup: LookupSpec

    @property
    def is_small(self) -> bool:
        return self.n_bytes <= BROADCAST_BYTES

    def consult(
        self,
        blocks: DataFrame,
        build_request: Callable[[Block], LookupRequest],
        output_schema: StructType,
    ) -> DataFrame:
        """Run each block's lookup and return the results. Unless the table ``is_small``, blocks must be materialized."""
        return (self._by_broadcast if self.is_small else self._by_shuffle)(
            blocks, build_request, output_schema
        )

    def _by_broadcast(
        self,
        blocks: DataFrame,
        build_request: Callable[[Block], LookupRequest],
        output_schema: StructType,
    ) -> DataFrame:
        table = self.rows.toArrow().combine_chunks()
        shards = _BroadcastShards(
            blocks.sparkSession.sparkContext.broadcast(table), self.lookup
        )

        def process_block(block: Block) -> pa.RecordBatch:
            request = build_request(block)
            return request.conclude(shards.answers(request.questions()))

        return map_blocks(blocks, process_block, output_schema)

    def _by_shuffle(
        self,
        blocks: DataFrame,
        build_request: Callable[[Block], LookupRequest],
        output_schema: StructType,
    ) -> DataFrame:
        request_schema = StructType.fromDDL(
            f"block bigint, shard int, {self.lookup.questions}"
        )
        response_schema = StructType.fromDDL(
            f"block bigint, shard int, {self.lookup.answers}"
        )
        request_arrow_schema, response_arrow_schema, output_arrow_schema = map(
            to_arrow_schema, (request_schema, response_schema, output_schema)
        )
        lookup_fn = self.lookup.answer

        def emit_requests(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for block_id, block in zip(batch["block"], iter_blocks(batch)):
                    requests = build_request(block).questions()
                    yield requests.add_column(
                        0, "block", pa.repeat(block_id, len(requests))
                    ).cast(request_arrow_schema)

        def query_shard(shard: pa.Table, requests: pa.Table) -> pa.Table:
            columns = {name: requests[name] for name in ["block", "shard"]}
            for name, values in lookup_fn(
                _flatten_list_columns(shard), _flatten_list_columns(requests)
            ).items():
                columns[name] = pack_lists(values, unpack_lists(requests[name])[1])
            return pa.table(columns).cast(response_arrow_schema)

        def finalize_block(block_row: pa.Table, responses: pa.Table) -> pa.Table:
            (block,) = iter_blocks(block_row)
            return pa.table(
                build_request(block)
                .conclude(_flatten_list_columns(responses.sort_by("shard")))
                .cast(output_arrow_schema)
            )

        n_replicas = (
            math.ceil(
                blocks.count()
                / min(_BLOCKS_PER_COPY, _BLOCKS_PER_SHARD * self.n_shards)
            )
            or 1
        )
        replicas = self.rows.withColumn(
            "copy", F.explode(F.sequence(F.lit(0), F.lit(n_replicas - 1)))
        )
        requests = blocks.mapInArrow(emit_requests, request_schema).withColumn(
            "copy", F.pmod(F.hash("block"), F.lit(n_replicas))
        )
        cogrouped = replicas.groupBy("shard", "copy").cogroup(
            requests.groupBy("shard", "copy")
        )
        responses = cogrouped.applyInArrow(query_shard, response_schema)
        return (
            blocks.groupBy("block")
            .cogroup(responses.groupBy("block"))
            .applyInArrow(finalize_block, output_schema)
        )


class _BroadcastShards:
    """A broadcast sharded table, unpacked once per task."""

    def __init__(self, table: Broadcast, lookup: LookupSpec):
        self._table, self._answer = table, lookup.answer

    @cached_property
    def _shards(self) -> dict[int, Columns]:
        table = self._table.value
        columns_by_shard = {
            shard: _flatten_list_columns(table[row : row + 1])
            for row, shard in enumerate(table["shard"].to_pylist())
        }
        return defaultdict(lambda: _flatten_list_columns(table[:0]), columns_by_shard)

    def answers(self, requests: pa.RecordBatch) -> Columns:
        request_columns = {
            name: unpack_lists(requests[name])
            for name in requests.column_names
            if name != "shard"
        }
        responses = [
            self._answer(
                self._shards[shard],
                {
                    name: values[offsets[row] : offsets[row + 1]]
                    for name, (values, offsets) in request_columns.items()
                },
            )
            for row, shard in enumerate(requests["shard"].to_pylist())
        ] or [self._answer(self._shards[0], _flatten_list_columns(requests))]
        return {
            name: pa.array(np.concatenate([response[name] for response in responses]))
            for name in request_columns
        }


def _flatten_list_columns(rows: pa.Table | pa.RecordBatch) -> Columns:
    """Return the list columns of ``rows``, each flattened into a single array."""
    return {
        field.name: flat(rows[field.name])
        for field in rows.schema
        if pa.types.is_nested(field.type)
    }
