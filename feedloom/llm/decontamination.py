"""Benchmark decontamination: find passages that match a benchmark item, using only native Spark expressions.

A *window* is a sequence of consecutive document words with the same length as an item. One starts at every word, for
every distinct item length. Windows and items get SimHash fingerprints of their weighted words, multi-index hashing
finds every item within the Hamming radius of a window (Norouzi, Punjani and Fleet, 2012), and an exact similarity
check verifies each candidate pair.

The similarity is a weighted Jaccard index in which a word counts as shared only if it is in a shingle common to both
sides. Shared words must therefore be in the same order, but an edit costs one word rather than five shingles.

Most windows are pruned before fingerprinting. A window cannot reach similarity t unless a fraction t of its words are
covered by shingles from items of the same length, so skipping the others does not affect results.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.arrays import sanitize_text
from feedloom.llm.joins import broadcast_if_small, lookup, pack_rows
from feedloom.llm.simhash import BITS, to_signed_long, block_masks, distance
from feedloom.operators.screening import split_by_bloom_filter
from feedloom.sources.scratch import materialize, materialize_with_metrics

_WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"
# Weight of a shingle that occurs in at most one item. Weights are integers, so SimHash votes and sums are exact.
_FULL_WEIGHT = 1024


@dataclass(frozen=True)
class Matching:
    """Match criteria for a window and an item: Hamming distance <= ``radius`` and similarity >= ``threshold``.

    At a similarity of exactly 0.8, fingerprints differ in at most 10 bits on average, and in more than 14 in about 5%
    of cases. The number of index ``blocks`` does not affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self):
        if self.shingle_words < 1 or self.radius < 0 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Matching needs a word per shingle, a radius from 0 and a threshold above 0 and up to 1."
            )

    @property
    def width(self) -> Column:
        """The shingle length in words for a passage of ``size`` words. A short passage is a single shingle."""
        return F.least("size", F.lit(self.shingle_words))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return one row per matching pair of document (``doc_id``, ``text``) and benchmark item (``item_id``, ``text``).

    The columns are ``doc_id``, ``item_id`` and, for the best window (the earliest on ties), ``first_word`` (0-based),
    ``n_words``, ``similarity`` and ``distance``. Words are lower-cased runs of letters and digits, so case,
    punctuation and spacing are ignored. A shingle that occurs in n distinct items has weight 1 / (1 + ln n), which
    down-weights common wording. Each word takes the weight of the shingle starting at it, or else of the last shingle.

    An item shorter than a shingle matches wherever it appears verbatim, even if it is a single word. Null texts and
    texts without words match nothing. Long texts are searched in full, in chunks of bounded size. Duplicate rows
    count once, null ids are preserved, other columns are not read, and empty input returns no rows.
    """
    items, matches = _find_best_matches(docs, benchmark, config)
    with_item_ids_df = lookup(
        matches,
        items.select("item", "item_id").distinct(),
        ["item"],
        spread_by=F.col("key"),
    )
    return with_item_ids_df.select(
        "key.doc_id", "item_id", "first_word", "n_words", "similarity", "distance"
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, config: Matching = Matching()
) -> DataFrame:
    """Return the rows that ``find_contamination`` does not report, preserving all columns and duplicates.

    A single match drops a document of any length. Null and empty texts are kept, as are all rows if the benchmark is
    empty. Empty input returns no rows.
    """
    contaminated_keys = (
        _find_best_matches(docs, benchmark, config)[1].select("key").distinct()
    )
    return (
        pack_rows(docs, key=_document_key())
        .join(broadcast_if_small(contaminated_keys, "leaking"), "key", "left_anti")
        .select("doc.*")
    )


def _document_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("text_hash"))


def _words(text: Column | str) -> Column:
    return F.regexp_extract_all(F.lower(sanitize_text(text)), F.lit(_WORD_PATTERN), 0)


def _passage_digest() -> Column:
    """Hash a passage's ``size`` and ``words`` into an id. At the end of a text, it has fewer than ``size`` words."""
    return F.unhex(F.md5(F.concat_ws(" ", F.col("size").cast("string"), "words")))


def _find_best_matches(
    docs: DataFrame, benchmark: DataFrame, config: Matching
) -> tuple[DataFrame, DataFrame]:
    """Return the items with their content digest (``item``), and the best window per document ``key`` and item."""
    items = benchmark.select("item_id", _words("text").alias("words")).withColumn(
        "size", F.size("words")
    )
    metric_exprs = {
        "longest": F.greatest(F.max("size"), F.lit(1)),
        "widths": F.collect_set(config.width),
    }
    items, metrics = materialize_with_metrics(
        items.withColumn("item", _passage_digest()), "items", **metric_exprs
    )
    distinct_items = items.where("size > 0").select("item", "size", "words").distinct()

    texts = docs.select(_document_key().alias("key"), "text")
    starts = _find_candidate_starts(
        texts,
        distinct_items,
        sorted({*metrics["widths"], config.shingle_words} - {0}),
        config,
    )
    windows = materialize(
        _extract_windows(texts, materialize(starts, "starts"), metrics["longest"]),
        "windows",
    )
    verified_df = _verify_matches(
        windows.select("window", "size", "words").distinct(), distinct_items, config
    )
    matches = lookup(
        windows.drop("words"), verified_df, ["window"], spread_by=F.col("key")
    )
    best_match = F.min(
        F.struct(
            -F.col("similarity"),
            "first_word",
            F.col("size").alias("n_words"),
            "similarity",
            "distance",
        )
    )
    return items, matches.groupBy("key", "item").agg(best_match.alias("best")).select(
        "key", "item", "best.*"
    )


def _shingle_hashes(
    df: DataFrame, width: Column, config: Matching, passthrough_col: str
) -> DataFrame:
    """Compute the shingle ``hash`` at each ``position`` of ``words``, using codegen and no intermediate strings."""
    last_start = F.size("words") - width
    positions_df = df.withColumn(
        "position", F.explode(F.when(last_start >= 0, F.sequence(F.lit(0), last_start)))
    )
    shingle = [
        F.when(width > i, F.get("words", F.col("position") + i))
        for i in range(config.shingle_words)
    ]
    return positions_df.select(
        passthrough_col, "position", F.xxhash64(*shingle).alias("hash")
    )


def _covered_length(spans: Column) -> Column:
    """Return the length of the union of (``start``, ``end``) spans, which must be sorted by both fields."""

    def make_state(length: Column, end: Column) -> Column:
        return F.struct(
            length.cast("long").alias("length"), end.cast("long").alias("end")
        )

    def merge_span(acc: Column, span: Column) -> Column:
        return make_state(
            acc["length"] + span["end"] - F.greatest(span["start"], acc["end"]),
            span["end"],
        )

    return F.aggregate(spans, make_state(F.lit(0), F.lit(0)), merge_span)["length"]


def _word_span(config: Matching) -> Column:
    return F.struct(
        F.col("position").alias("start"),
        (F.col("position") + config.width).alias("end"),
    )


def _find_candidate_starts(
    texts: DataFrame, items: DataFrame, widths: list[int], config: Matching
) -> DataFrame:
    """Return the document ``key``, ``size`` and ``first_word`` of windows with enough coverage by item shingles.

    Windows are grouped into buckets (``stretch``) of ``size`` start positions, so no array grows with the document.
    """
    item_shingles = (
        _shingle_hashes(items, config.width, config, "size")
        .select("hash", "size")
        .distinct()
    )
    tokenized_df = texts.select("key", _words("text").alias("words"))
    # Items shorter than a shingle require one extra scan per distinct length.
    scans = (
        split_by_bloom_filter(
            _shingle_hashes(tokenized_df, F.lit(width), config, "key"),
            item_shingles,
            F.col("hash"),
        )[0]
        for width in widths
    )
    hits = lookup(
        materialize(reduce(DataFrame.union, scans), "hits"),
        item_shingles,
        ["hash"],
        spread_by=F.col("key"),
    )
    buckets_df = (
        hits.withColumn(
            "stretch",
            F.expr(
                "explode(sequence(greatest(position div size - 1, 0), position div size))"
            ),
        )
        .groupBy("key", "size", F.expr("int(stretch * size) AS first"))
        .agg(F.sort_array(F.collect_set(_word_span(config))).alias("hits"))
    )
    min_coverage = F.col("size") * config.threshold - 1e-9
    hits_in_window = F.expr(
        "filter(hits, hit -> hit.start >= first_word AND hit.end <= first_word + size)"
    )
    return (
        buckets_df.where(_covered_length(F.col("hits")) >= min_coverage)
        .withColumn("first_word", F.expr("explode(sequence(first, first + size - 1))"))
        .where(_covered_length(hits_in_window) >= min_coverage)
        .select("key", "size", "first_word")
    )


def _extract_windows(
    texts: DataFrame, starts: DataFrame, max_item_size: int
) -> DataFrame:
    """Return each window's ``words`` and a digest (``window``) used to deduplicate passages across documents.

    Texts are first split into overlapping chunks of twice ``max_item_size`` words, so no window carries the full text.
    """
    candidate_texts = texts.join(
        broadcast_if_small(starts.select("key").distinct(), "suspects"),
        "key",
        "left_semi",
    )
    chunks_df = (
        candidate_texts.select("key", _words("text").alias("words"))
        .withColumn(
            "page", F.expr(f"explode(sequence(0, size(words), {max_item_size}))")
        )
        .select(
            "key",
            "page",
            F.expr(f"slice(words, page + 1, {2 * max_item_size}) AS words"),
        )
    )
    joined_df = starts.withColumn(
        "page", F.expr(f"first_word - first_word % {max_item_size}")
    ).join(chunks_df, ["key", "page"])
    windows = joined_df.selectExpr(
        "key",
        "size",
        "first_word",
        "slice(words, first_word - page + 1, size) AS words",
    )
    return windows.withColumn("window", _passage_digest())


def _extract_terms(passages: DataFrame, id_col: str, config: Matching) -> DataFrame:
    """Return one row per passage and ``position``, with the word's ``hash`` and the ``shingle`` that sets its weight.

    If the shingle starts at that position, ``nth`` is its occurrence number within the passage; otherwise it is null.
    """
    last_start = F.col("size") - config.width

    def build_term(position: Column) -> Column:
        shingle = F.array_join(
            F.slice("words", F.least(position, last_start) + 1, config.width), " "
        )
        word = F.coalesce(F.get("words", position), F.lit(""))
        return F.struct(
            position.alias("position"),
            F.xxhash64(word).alias("hash"),
            shingle.alias("shingle"),
        )

    terms = passages.select(
        id_col,
        "size",
        F.inline(F.transform(F.expr("sequence(0, size - 1)"), build_term)),
    )
    occurrence = F.row_number().over(
        Window.partitionBy(id_col, "shingle").orderBy("position")
    )
    return terms.withColumn("nth", F.when(F.col("position") <= last_start, occurrence))


def _compute_simhashes(terms: DataFrame, id_col: str) -> DataFrame:
    """Compute the SimHash (``<id_col>_print``) and total word weight (``<id_col>_mass``) of each passage."""
    votes = [
        F.expr(f"sum(weight * getbit(hash, {bit})) AS bit_{bit}") for bit in range(BITS)
    ]
    votes_df = terms.groupBy(id_col, "size").agg(F.sum("weight").alias("mass"), *votes)
    simhash_sql = " | ".join(
        f"if(2 * bit_{bit} > mass, shiftleft(1L, {bit}), 0L)" for bit in range(BITS)
    )
    return votes_df.selectExpr(
        id_col, "size", f"mass AS {id_col}_mass", f"{simhash_sql} AS {id_col}_print"
    )


def _verify_matches(
    windows: DataFrame, items: DataFrame, config: Matching
) -> DataFrame:
    """Return the matching (``window``, ``item``) pairs with their ``distance`` and ``similarity``."""
    item_terms = materialize(_extract_terms(items, "item", config), "item-terms")
    weight = F.ceil(_FULL_WEIGHT / (1 + F.ln(F.count("*")))).alias("weight")
    weights = item_terms.where("nth = 1").groupBy("shingle").agg(weight)
    item_terms = item_terms.join(weights, "shingle")
    window_terms = lookup(
        _extract_terms(windows, "window", config),
        weights,
        ["shingle"],
        F.col("window"),
        "left",
    )
    window_terms = materialize(
        window_terms.fillna({"weight": _FULL_WEIGHT}), "window-terms"
    )
    candidate_pairs = join_within_radius(
        _compute_simhashes(window_terms, "window"),
        _compute_simhashes(item_terms, "item"),
        config,
    )

    # Represent each shingle as a span on the cumulative sum of its item's word weights.
    item_window_spec = Window.partitionBy("item").orderBy("position")
    weight_sum = F.sum("weight")
    span_end = weight_sum.over(
        item_window_spec.rowsBetween(
            Window.unboundedPreceding, config.shingle_words - 1
        )
    )
    weight_span = F.struct(
        (weight_sum.over(item_window_spec) - F.col("weight")).alias("start"),
        span_end.alias("end"),
    )
    spans = item_terms.select(
        "item", "shingle", "nth", weight_span.alias("mass_span")
    ).where("nth IS NOT NULL")
    candidate_terms = candidate_pairs.join(window_terms.drop("size"), "window")
    overlaps_df = (
        lookup(candidate_terms, spans, ["item", "shingle", "nth"], F.col("window"))
        .groupBy("window", "item", "size", "item_mass", "distance")
        .agg(
            _covered_length(F.sort_array(F.collect_list(_word_span(config)))).alias(
                "n_shared"
            ),
            _covered_length(F.sort_array(F.collect_list("mass_span"))).alias("mass"),
        )
    )
    similarity_sql = f"least(mass, {_FULL_WEIGHT} * n_shared) / (item_mass + {_FULL_WEIGHT} * (size - n_shared))"
    scored_df = overlaps_df.selectExpr(
        "window", "item", "distance", f"{similarity_sql} AS similarity"
    )
    return scored_df.where(F.col("similarity") >= config.threshold)


def join_within_radius(
    windows: DataFrame, items: DataFrame, config: Matching
) -> DataFrame:
    """Join windows and items of equal ``size`` whose ``window_print`` and ``item_print`` are within the Hamming radius.

    Such a pair differs in at most radius // blocks bits in at least one block. Items are indexed under every value
    within that distance of each of their blocks, and each pair is emitted once, for its first matching block.
    """
    masks = block_masks(config.blocks)
    max_flips = config.radius // config.blocks

    def split_into_blocks(fingerprint: Column) -> Column:
        return F.array(
            *(fingerprint.bitwiseAND(to_signed_long(mask)) for mask in masks)
        )

    def build_flip_masks(mask: int) -> Column:
        bits = [
            -(1 << bit) if bit == BITS - 1 else 1 << bit
            for bit in range(BITS)
            if mask >> bit & 1
        ]
        flip_masks = [
            reduce(int.__or__, subset, 0)
            for n in range(max_flips + 1)
            for subset in combinations(bits, n)
        ]
        return F.from_json(F.lit(str(flip_masks)), "array<bigint>")

    probes = windows.select(
        "*",
        F.posexplode(split_into_blocks(F.col("window_print"))).alias("block", "value"),
    )
    index = items.select(
        "*",
        F.posexplode(split_into_blocks(F.col("item_print"))).alias("block", "exact"),
    )
    index = index.withColumn(
        "error", F.explode(F.array(*map(build_flip_masks, masks))[F.col("block")])
    )
    index = index.withColumn("value", F.expr("exact ^ error")).drop("exact", "error")

    candidate_pairs = lookup(
        probes, index, ["size", "block", "value"], spread_by=F.col("window_print")
    )
    differing_bits = F.expr("window_print ^ item_print")
    block_matches = F.array(
        *(
            F.bit_count(differing_bits.bitwiseAND(to_signed_long(mask))) <= max_flips
            for mask in masks
        )
    )
    with_distance_df = candidate_pairs.withColumn(
        "distance", distance("window_print", "item_print")
    )
    is_first_block = F.array_position(block_matches, True) == F.col("block") + 1
    unique_pairs = with_distance_df.where(
        (F.col("distance") <= config.radius) & is_first_block
    )
    return unique_pairs.drop("block", "value")
