"""Frequent phrase mining using dynamic itemset counting (Brin, Motwani, Ullman and Tsur, 1997).

The corpus is split into a few parts, which are scanned round-robin. Single words are counted from the first scan. A
longer phrase becomes *active* in the scan after both its subphrases reach the threshold, even if their counts are
still incomplete, and stays active for one full cycle. One scan therefore counts phrases of several lengths, phrases
with an infrequent subphrase are pruned, and scanning stops when no phrase is active.

Phrases are counted by ``sharded_table`` hash key. Colliding phrases share a count, which can cause false positives
but never false negatives. A final scan recovers the text of the candidate phrases and verifies their exact counts.
"""

import math
from collections import deque
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedloom.llm.arrays import lengths_to_offsets, flat, packed_type
from feedloom.llm.sharded_table import (
    LookupKeys,
    Columns,
    LookupSpec,
    ShardedTable,
    CountAccumulator,
    as_keys,
    pack_by_shard,
    extend,
    build_shard_row,
    split_keys,
)
from feedloom.llm.word_blocks import (
    LARGE_ROW_CONF,
    Block,
    save_blocks,
    select_tagged_texts,
    hash_texts,
)
from feedloom.session import tuned_for_now
from feedloom.sources.scratch import materialize, materialize_with_metrics, release

# Phrases never span these characters.
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"
# More parts activate longer phrases sooner, at the cost of more, smaller jobs.
DEFAULT_N_PARTS = 3
# Corpus tokens per counter shard, which bounds the memory used by each shard.
SHARD_TOKENS = 2 << 20

# The low bits of a key encode the phrase length.
_LENGTH_MASK = MOST_WORDS = 15
# Sentinel ``since`` scan index for keys that are not known to be frequent.
_NEVER_FREQUENT = np.iinfo(np.int16).max

_SHORTS = packed_type("int16")
_INTS = packed_type("int32")
_PARTIAL_COUNTS_SCHEMA = f"shard int, keys {_INTS}, counts {_INTS}, activated int"
_FREQUENT_KEYS_SCHEMA = f"shard int, frequent {_INTS}, since {_SHORTS}, n_bytes bigint"
_PHRASES_SCHEMA = "group string, phrase string, n_words int, count bigint"


def find_frequent_phrases(
    docs_df: DataFrame,
    group: Column,
    min_count: int,
    max_words: int,
    n_parts: int = DEFAULT_N_PARTS,
) -> DataFrame:
    """Return each ``phrase`` of up to ``max_words`` words whose exact ``count`` in a ``group`` is at least ``min_count``.

    ``group`` is any non-null string column, such as a language. A phrase is ``n_words`` consecutive words of ``text``
    with no ``PHRASE_DELIMITERS`` between them, joined by single spaces. Occurrences may overlap. The count of the empty
    phrase is the group's total word count. Null text is treated as empty, long texts are not truncated, duplicate rows
    are all counted, and empty input returns no rows. The result is independent of ``n_parts`` and partitioning.
    """
    if (
        min_count < 1
        or not 1 <= max_words <= MOST_WORDS
        or not 1 <= n_parts * max_words < _NEVER_FREQUENT
    ):
        raise ValueError(
            f"Phrases need a count from 1, between 1 and {MOST_WORDS} words, and a few parts to scan."
        )
    parts = save_blocks(select_tagged_texts(docs_df, group), n_parts, PHRASE_DELIMITERS)
    corpus_df = reduce(DataFrame.union, parts)
    n_tokens = corpus_df.select(F.zeroifnull(F.sum("n_tokens"))).first()[0]
    n_shards = math.ceil(n_tokens / SHARD_TOKENS) or 1
    with tuned_for_now(docs_df.sparkSession, LARGE_ROW_CONF):
        frequent = _find_frequent_keys(parts, n_shards, min_count, max_words)
        make_request = partial(
            _ExactCountRequest, n_shards=n_shards, asked=range(1, max_words + 1)
        )
        counts_df = frequent.consult(
            corpus_df, make_request, StructType.fromDDL(_PHRASES_SCHEMA)
        )
        totals_df = counts_df.groupBy("group", "phrase", "n_words").agg(
            F.sum("count").alias("count")
        )
        return materialize(totals_df.where(F.col("count") >= min_count), "phrases")


def _find_frequent_keys(
    parts: Sequence[DataFrame], n_shards: int, min_count: int, max_words: int
) -> ShardedTable:
    """Return the keys that reach ``min_count``. ``since`` is the first scan in which each is known to be frequent."""
    lookup_spec = LookupSpec(f"keys {_INTS}", f"keys {_SHORTS}", _lookup_frequent_since)
    frequent = ShardedTable(
        parts[0].sparkSession.read.schema(_FREQUENT_KEYS_SCHEMA).parquet(),
        n_shards,
        0,
        lookup_spec,
    )
    # A key's total is the sum of its partial counts over a sliding window of one cycle, so no part is counted twice.
    count_window: deque[DataFrame] = deque()
    # For each phrase length, the scan by which all its active phrases will have been counted in every part.
    end_scans = {1: len(parts)}
    for scan in count():
        if not (
            active_lengths := sorted(
                length for length, end in end_scans.items() if scan < end
            )
        ):
            break
        oldest_scan = max(scan - len(parts) + 1, 0)
        count_window.append(
            _tally(
                parts[scan % len(parts)],
                frequent,
                active_lengths,
                activations=range(oldest_scan, scan + 1),
            )
        )
        if len(count_window) > len(parts):
            release(count_window.popleft())
        active_counts_df = (
            reduce(DataFrame.union, count_window)
            .where(F.col("activated") >= oldest_scan)
            .drop("activated")
        )
        frequent, new_lengths = _promote_frequent_keys(
            frequent, active_counts_df, min_count, since=scan + 1
        )
        end_scans |= {
            length + 1: scan + 1 + len(parts)
            for length in new_lengths
            if length < max_words
        }
    for counts_df in count_window:
        release(counts_df)
    return frequent


def _tally(
    blocks: DataFrame, frequent: ShardedTable, active: Sequence[int], activations: range
) -> DataFrame:
    """Run one scan, counting phrases of the ``active`` lengths per block and activation scan (``activated``)."""
    make_request = partial(
        _KeyCountRequest,
        n_shards=frequent.n_shards,
        active=active,
        activations=activations,
    )
    return materialize(
        frequent.consult(
            blocks, make_request, StructType.fromDDL(_PARTIAL_COUNTS_SCHEMA)
        ),
        "tallies",
        ["activated"],
    )


def _promote_frequent_keys(
    frequent: ShardedTable, counts_df: DataFrame, min_count: int, since: int
) -> tuple[ShardedTable, list[int]]:
    """Add the keys that have reached ``min_count``. Return the updated table and the new keys' phrase lengths."""

    def update_shard(
        key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        accumulator = CountAccumulator()
        known_keys = []
        known_since = []
        for batch in batches:
            accumulator.add(flat(batch["keys"]), flat(batch["counts"]))
            known_keys.append(flat(batch["frequent"]).to_numpy().copy())
            known_since.append(flat(batch["since"]).to_numpy().copy())
        keys, totals = accumulator.result()
        new_keys = np.setdiff1d(
            keys.to_numpy()[totals >= min_count], np.concatenate(known_keys)
        )
        keys = np.concatenate([*known_keys, new_keys])
        scans = np.concatenate([*known_since, np.full(len(new_keys), since, np.int16)])
        order = np.argsort(keys)
        row = build_shard_row(key[0], frequent=keys[order], since=scans[order])
        yield row.append_column(
            "new_lengths",
            pa.array(
                [np.bitwise_or.reduce(1 << (new_keys & _LENGTH_MASK))], pa.int32()
            ),
        )

    combined_df = counts_df.unionByName(
        frequent.rows.select("shard", "frequent", "since"), allowMissingColumns=True
    )
    shards_df, metrics = materialize_with_metrics(
        combined_df.groupBy("shard").applyInArrow(
            update_shard, f"{_FREQUENT_KEYS_SCHEMA}, new_lengths int"
        ),
        "frequent",
        n_bytes=F.zeroifnull(F.sum("n_bytes")),
        new_lengths=F.zeroifnull(F.bit_or("new_lengths")),
    )
    release(frequent.rows)
    lengths = [
        length
        for length in range(1, MOST_WORDS + 1)
        if metrics["new_lengths"] >> length & 1
    ]
    return (
        ShardedTable(shards_df, frequent.n_shards, metrics["n_bytes"], frequent.lookup),
        lengths,
    )


def _lookup_frequent_since(shard: Columns, asked: Columns) -> dict[str, np.ndarray]:
    frequent_keys = shard["frequent"].to_numpy()
    query_keys = asked["keys"].to_numpy()
    positions = np.searchsorted(frequent_keys, query_keys)
    since = np.append(shard["since"].to_numpy(), np.int16(_NEVER_FREQUENT))[positions]
    return {
        "keys": np.where(
            np.append(frequent_keys, np.int32(0))[positions] == query_keys,
            since,
            np.int16(_NEVER_FREQUENT),
        )
    }


class _PhraseRequest:
    """Lookup request for the phrases of the ``asked`` lengths that start at each token of a block."""

    def __init__(self, block: Block, n_shards: int, asked: Sequence[int]):
        self.block = block
        self.asked = asked
        self._n_shards = n_shards
        encoded_tags = block.tags.dictionary_encode()
        self.group_names = encoded_tags.dictionary
        self.groups = np.repeat(encoded_tags.indices.to_numpy(), block.lengths)
        self._words = extend(
            hash_texts(self.group_names)[self.groups],
            hash_texts(block.vocabulary)[block.tokens],
        )
        self._unbroken = {1: block.is_word}
        for length in range(2, max(asked, default=0) + 1):
            self._unbroken[length] = (
                self._unbroken[length - 1][:-1] & self._unbroken[length - 1][1:]
            )
        self._keys = LookupKeys(
            np.concatenate([np.empty(0, np.uint64), *map(self.keys, asked)])
        )

    def keys(self, length: int, mask: np.ndarray | None = None) -> np.ndarray:
        """Return the keys of all phrases of the given length, or only those selected by ``mask``."""
        starts = (
            slice(len(self._unbroken[length])) if mask is None else np.flatnonzero(mask)
        )
        hashes = reduce(
            extend, (self._words[offset:][starts] for offset in range(length))
        )
        keys = as_keys(
            hashes[self._unbroken[length]] if mask is None else hashes, self._n_shards
        )
        return keys & ~np.uint64(_LENGTH_MASK) | np.uint64(length)

    def questions(self) -> pa.RecordBatch:
        return pack_by_shard(keys=self._keys.questions())

    def since(self, responses: Columns) -> dict[int, np.ndarray]:
        """Return, per requested length and start token, the first scan in which the phrase is known to be frequent."""
        sizes = [np.count_nonzero(self._unbroken[length]) for length in self.asked]
        scans_per_length = np.split(
            self._keys.answered(responses["keys"]), lengths_to_offsets(sizes)[1:-1]
        )
        since = {
            length: np.full(len(self._unbroken[length]), _NEVER_FREQUENT, np.int16)
            for length in self.asked
        }
        for length, scans in zip(self.asked, scans_per_length):
            since[length][self._unbroken[length]] = scans
        return since


class _KeyCountRequest(_PhraseRequest):
    def __init__(
        self, block: Block, n_shards: int, active: Sequence[int], activations: range
    ):
        super().__init__(
            block, n_shards, asked=[length - 1 for length in active if length > 1]
        )
        self._activations = activations

    def conclude(self, responses: Columns) -> pa.RecordBatch:
        activation_scans = {
            length + 1: np.maximum(since[:-1], since[1:])
            for length, since in self.since(responses).items()
        }
        count_batches = []
        for scan in self._activations:
            activated_keys = (
                [
                    self.keys(length, scans == scan)
                    for length, scans in activation_scans.items()
                ]
                if scan
                else [self.keys(1)]
            )
            keys, counts = np.unique(
                np.concatenate([np.empty(0, np.uint64), *activated_keys]),
                return_counts=True,
            )
            shards, fingerprints = split_keys(keys)
            batch = pack_by_shard(
                keys=(shards, fingerprints), counts=(shards, counts.astype(np.int32))
            )
            count_batches.append(
                batch.append_column("activated", pa.repeat(scan, len(batch)))
            )
        return pa.concat_batches(count_batches)


class _ExactCountRequest(_PhraseRequest):
    def conclude(self, responses: Columns) -> pa.RecordBatch:
        """Count phrases with frequent keys by their exact words, encoding each as a (prefix, last word) pair."""
        block = self.block
        vocab_size = len(self.block.vocabulary)
        starts = np.flatnonzero(block.is_word)
        # Track the ID of the current phrase at each start position. The empty phrase uses its group's ID.
        phrase_ids = self.groups[starts]
        groups = self.group_names
        phrases = pa.repeat("", len(self.group_names))
        results = [
            (
                groups,
                phrases,
                pa.repeat(0, len(groups)),
                np.bincount(phrase_ids, minlength=len(groups)),
            )
        ]
        for length, since in self.since(responses).items():
            is_frequent = since[starts] != _NEVER_FREQUENT
            starts = starts[is_frequent]
            pairs = (
                phrase_ids[is_frequent] * np.int64(vocab_size)
                + block.tokens[starts + length - 1]
            )
            encoded_pairs = pa.array(pairs).dictionary_encode()
            phrase_ids, (
                prefix_ids,
                last_word_ids,
            ) = encoded_pairs.indices.to_numpy(), np.divmod(
                encoded_pairs.dictionary.to_numpy(), vocab_size
            )
            phrase_parts = phrases.take(prefix_ids), block.vocabulary.take(
                last_word_ids
            )
            groups = groups.take(prefix_ids)
            phrases = pc.binary_join_element_wise(
                *phrase_parts, " " if length > 1 else ""
            )
            results.append(
                (
                    groups,
                    phrases,
                    pa.repeat(length, len(groups)),
                    np.bincount(phrase_ids),
                )
            )
        column_names = ["group", "phrase", "n_words", "count"]
        return pa.concat_batches(
            [pa.record_batch(list(columns), column_names) for columns in results]
        )
