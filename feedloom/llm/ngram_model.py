"""Score texts with an n-gram language model that stores quantised counts in a log-frequency Bloom filter.

Tokens are the words from ``word_blocks``, plus one end token per text. Unigram counts are exact and give the *base*
probability (c + 1) / (N + V + 1). All higher-order training n-grams are stored in the filter without pruning, and each
order is interpolated with the next lower one as in Witten-Bell smoothing::

    P(w | h) = (c(h w) + s(h) * P(w | h without its first word)) / (c(h) + s(h))

Here s(h) is the number of distinct words seen after h. It is not stored, but estimated from c(h) using Heaps' law.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from feedloom.llm import log_frequency_filter
from feedloom.llm.arrays import flat, packed_type
from feedloom.llm.sharded_table import (
    LookupKeys,
    Columns,
    LookupSpec,
    ShardedTable,
    CountAccumulator,
    as_keys,
    pack_by_shard,
    extend,
    group_by_shard,
    build_shard_row,
    stable_argsort,
    split_keys,
)
from feedloom.llm.word_blocks import (
    SHUFFLE_CLEANUP_CONF,
    LARGE_ROW_CONF,
    Block,
    map_blocks,
    save_blocks,
    select_tagged_texts,
    hash_texts,
)
from feedloom.session import tuned_for_now
from feedloom.sources.scratch import materialize, materialize_with_metrics

# Bytes of training text per shard. This bounds each shard's memory use and fingerprint collision rate.
SHARD_TEXT_BYTES = 8 << 20
# If the model is too large to broadcast, score the texts in this many parts so that only one is shuffled at a time.
DEFAULT_N_PARTS = 4

_WORDS, _BYTES, _INTS, _LONGS = map(packed_type, ["words", "int8", "int32", "int64"])
_PARTIAL_COUNTS_SCHEMA = f"shard int, words {_WORDS}, word_counts {_INTS}, ngrams {_INTS}, ngram_counts {_INTS}"
_SIZE_FIELDS = "n_bytes bigint, n_words bigint, n_tokens bigint"
_SHARD_SCHEMA = (
    f"shard int, words {_WORDS}, word_counts {_LONGS}, filter {_LONGS}, {_SIZE_FIELDS}"
)
_SCORES_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"


@dataclass(frozen=True)
class NgramConfig:
    """Storage and smoothing parameters for an n-gram model.

    N-grams have up to ``order`` tokens. Successive quantisation levels differ by a factor of ``ratio``. With 14
    ``bits_per_entry``, the false positive rate is 0.7% per probe. A context seen c times is assumed to have
    ``novelty`` * c ** ``heaps`` distinct successors, so higher values give more weight to shorter contexts.
    """

    order: int = 3
    ratio: float = 2.0
    bits_per_entry: int = 14
    novelty: float = 8.0
    heaps: float = 0.75

    def __post_init__(self):
        if (
            self.order < 2
            or self.ratio < 1.5
            or self.bits_per_entry < 4
            or self.novelty <= 0
        ):
            raise ValueError(
                "A model needs an order from 2, a ratio from 1.5, 4 bits per entry and some novelty."
            )


@dataclass(frozen=True)
class NgramModel:
    """A sharded ``table`` of word counts and Bloom filters, trained on ``n_tokens`` tokens (``n_words`` distinct)."""

    table: ShardedTable
    n_tokens: int
    n_words: int
    design: NgramConfig


def fit_ngram_model(
    docs_df: DataFrame, design: NgramConfig = NgramConfig()
) -> NgramModel:
    """Fit a model on all n-grams in ``text``. Nothing is sampled or pruned, so the model grows with the corpus.

    A null text is treated as empty and contributes one end token. Duplicate rows are all counted, and other columns are
    not read. The model is independent of row order and partitioning. With empty input, all tokens get probability 1.
    """
    texts_df = select_tagged_texts(docs_df, F.lit(0))
    n_bytes = texts_df.select(F.zeroifnull(F.sum(F.octet_length("text") + 1))).first()[
        0
    ]
    n_shards = math.ceil(n_bytes / SHARD_TEXT_BYTES) or 1

    def merge_shard_counts(
        key: tuple[pa.Scalar, ...], count_batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        yield _build_shard(key[0], count_batches, design)

    partial_counts_df = map_blocks(
        texts_df,
        lambda block: _BlockNgrams(block, design, n_shards).tally(),
        StructType.fromDDL(_PARTIAL_COUNTS_SCHEMA),
    )
    size_metrics = {
        name: F.zeroifnull(F.sum(name)) for name in ["n_bytes", "n_words", "n_tokens"]
    }
    with tuned_for_now(docs_df.sparkSession, SHUFFLE_CLEANUP_CONF):
        shards_df, totals = materialize_with_metrics(
            group_by_shard(partial_counts_df).applyInArrow(
                merge_shard_counts, _SHARD_SCHEMA
            ),
            "ngram-model",
            **size_metrics,
        )
    lookup_spec = LookupSpec(
        f"words {_WORDS}, ngrams {_INTS}", f"words {_LONGS}, ngrams {_BYTES}", _answer
    )
    table = ShardedTable(shards_df, n_shards, totals["n_bytes"], lookup_spec)
    return NgramModel(table, totals["n_tokens"], totals["n_words"], design)


def score_texts(docs_df: DataFrame, model: NgramModel) -> DataFrame:
    """Compute the log10 probability and related statistics for each (``doc_id``, ``text``) row.

    Returns ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``base_score`` (unigrams only), ``score``
    and ``perplexity``. A null text is treated as empty, so only its end token is scored. Texts are never truncated.
    Null ids and duplicate rows are preserved, empty input returns no rows, and other columns are not read. The
    filter is broadcast if its measured size is small enough; the scores are the same either way.
    """
    texts_df = select_tagged_texts(docs_df, F.col("doc_id"))
    output_schema = StructType(
        [
            StructField("doc_id", texts_df.schema["tag"].dataType),
            *StructType.fromDDL(_SCORES_SCHEMA),
        ]
    )
    base_denominator = model.n_tokens + model.n_words + 1
    make_request = partial(
        _ScoringRequest,
        design=model.design,
        n_shards=model.table.n_shards,
        outcomes=base_denominator,
    )
    if model.table.is_small:
        scores_df = model.table.consult(texts_df, make_request, output_schema)
    else:
        part_dfs = [
            model.table.consult(blocks, make_request, output_schema)
            for blocks in save_blocks(texts_df, DEFAULT_N_PARTS)
        ]
        with tuned_for_now(docs_df.sparkSession, LARGE_ROW_CONF):
            scores_df = reduce(
                DataFrame.union,
                [materialize(part_df, "scores") for part_df in part_dfs],
            )
    return scores_df.withColumn("perplexity", F.expr("power(10, -score / n_tokens)"))


class _BlockNgrams:
    """A block's vocabulary sorted by shard, and the keys of the n-grams that end at each token."""

    def __init__(self, block: Block, design: NgramConfig, n_shards: int):
        self.block, self.design = block, design
        word_hashes = hash_texts(block.vocabulary)
        shards, _ = split_keys(as_keys(word_hashes, n_shards))
        self.word_order = stable_argsort(shards)
        self.word_shards, self.words = shards[self.word_order], block.vocabulary.take(
            self.word_order
        )

        self.keys = np.empty((design.order - 1, len(block.tokens)), np.uint64)
        ngram_hashes = token_hashes = word_hashes[block.tokens]
        for row, keys in enumerate(self.keys):
            ngram_hashes = extend(
                self.contexts(ngram_hashes, at_start=row + 1), token_hashes
            )
            keys[:] = as_keys(ngram_hashes, n_shards)

    def contexts(self, values: np.ndarray, at_start: float) -> np.ndarray:
        """Lag ``values`` by one token, filling the first position of each text with ``at_start``."""
        lagged = np.roll(values, 1)
        lagged[self.block.starts] = at_start
        return lagged

    def tally(self) -> pa.RecordBatch:
        keys, counts = np.unique(self.keys, return_counts=True)
        shards, fingerprints = split_keys(keys)
        return pack_by_shard(
            words=(self.word_shards, self.words),
            word_counts=(
                self.word_shards,
                np.bincount(self.block.tokens)[self.word_order].astype(np.int32),
            ),
            ngrams=(shards, fingerprints),
            ngram_counts=(shards, counts.astype(np.int32)),
        )


class _ScoringRequest(_BlockNgrams):
    def __init__(self, block: Block, design: NgramConfig, n_shards: int, outcomes: int):
        super().__init__(block, design, n_shards)
        self._outcomes, self._asked = outcomes, LookupKeys(self.keys.ravel())

    def questions(self) -> pa.RecordBatch:
        return pack_by_shard(
            words=(self.word_shards, self.words), ngrams=self._asked.questions()
        )

    def conclude(self, lookup_results: Columns) -> pa.RecordBatch:
        block, design = self.block, self.design
        word_counts = np.empty(len(self.words))
        word_counts[self.word_order] = lookup_results["words"].to_numpy()
        counts = token_counts = word_counts[block.tokens]
        probabilities = base_probabilities = (token_counts + 1) / self._outcomes
        n_texts = token_counts[-1]  # The end token occurs once per training text.
        for levels in self._asked.answered(lookup_results["ngrams"]).reshape(
            self.keys.shape
        ):
            context_counts = self.contexts(counts, at_start=n_texts)
            # Cap each n-gram's count at its prefix and suffix counts to correct many false positives and rounding errors.
            counts = np.minimum(
                log_frequency_filter.expected_counts(levels, design.ratio),
                np.minimum(counts, context_counts),
            )
            n_successors = (
                design.novelty * np.maximum(context_counts, 1) ** design.heaps
            )
            probabilities = (counts + n_successors * probabilities) / (
                context_counts + n_successors
            )
        token_metrics = {
            "n_known": (token_counts > 0) * 1,
            "base_score": np.log10(base_probabilities),
            "score": np.log10(probabilities),
        }
        text_totals = {
            name: np.add.reduceat(values, block.starts)
            for name, values in token_metrics.items()
        }
        return pa.record_batch(
            {"doc_id": block.tags, "n_tokens": block.lengths, **text_totals}
        )


def _build_shard(
    shard: pa.Scalar, count_batches: Iterator[pa.RecordBatch], design: NgramConfig
) -> pa.RecordBatch:
    word_totals = CountAccumulator()
    ngram_totals = CountAccumulator()
    for batch in count_batches:
        word_totals.add(flat(batch["words"]), flat(batch["word_counts"]))
        ngram_totals.add(flat(batch["ngrams"]), flat(batch["ngram_counts"]))
    (words, word_counts), (ngrams, ngram_counts) = (
        word_totals.result(),
        ngram_totals.result(),
    )
    levels = log_frequency_filter.quantise(ngram_counts, design.ratio)
    filter_bits = log_frequency_filter.build(
        ngrams.to_numpy(), levels, design.bits_per_entry
    )
    row = build_shard_row(
        shard, words=words, word_counts=word_counts, filter=filter_bits
    )
    return row.append_column("n_words", pa.array([len(words)])).append_column(
        "n_tokens", pa.array([word_counts.sum()])
    )


def _answer(shard: Columns, asked: Columns) -> dict[str, np.ndarray]:
    """Look up the count of each requested word and the quantisation level of each requested n-gram."""
    counts = (
        shard["word_counts"]
        .take(pc.index_in(asked["words"], shard["words"]))
        .fill_null(0)
    )
    levels = log_frequency_filter.read(
        shard["filter"].to_numpy(), asked["ngrams"].to_numpy()
    )
    return {"words": counts.to_numpy(), "ngrams": levels}
