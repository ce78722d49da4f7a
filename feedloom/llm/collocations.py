"""Collocation mining: find the phrases with the strongest word association in each language."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.frequent_phrases import DEFAULT_N_PARTS, find_frequent_phrases
from feedloom.llm.joins import lookup
from feedloom.session import get_shuffle_partitions
from feedloom.sources.scratch import materialize

UNKNOWN_LANGUAGE = "und"
# Number of buckets per language whose top phrases are merged in one task.
_FAN_IN = 64


@dataclass(frozen=True)
class CollocationConfig:
    """Settings for selecting, pruning and reporting candidate phrases.

    A candidate has 2 to ``max_words`` words and occurs at least ``min_count`` times. It is dropped if it is contained
    in a longer candidate, kept or not, that is at least ``absorbed_percent`` per cent as frequent. The ``top`` phrases
    of each language are reported. ``parts`` is the number of parts scanned sequentially and does not affect results.
    """

    min_count: int = 30
    max_words: int = 4
    absorbed_percent: int = 80
    top: int = 2000
    parts: int = DEFAULT_N_PARTS


def mine_collocations(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the highest-scoring collocations per ``lang`` from the ``text`` of all documents.

    The columns are ``lang``, ``rank`` (1-based), ``phrase``, its count ``a``, the counts ``l`` and ``r`` of its left
    and right parts, the language's total word count ``n``, and ``score``: the Dice coefficient 2a / (l + r) in
    millionths, rounded down. A phrase is scored by its lowest-scoring split, taking the first on ties. Phrases are
    ranked by score, then count, both descending, then by the phrase's bytes. All arithmetic is exact.

    A null language is treated as "und" and a null text as empty. Long texts are not truncated, duplicate rows are
    each counted, empty input returns no rows, and other columns are not read.
    """
    language = F.coalesce(F.col("lang").cast("string"), F.lit(UNKNOWN_LANGUAGE))
    counts = find_frequent_phrases(
        docs, language, config.min_count, config.max_words, config.parts
    )
    return rank_collocations(counts.withColumnRenamed("group", "lang"), config)


def rank_collocations(
    counts: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Rank ``find_frequent_phrases`` output, with ``group`` renamed to ``lang``, as in ``mine_collocations``."""
    candidates = counts.where("n_words >= 2").withColumnRenamed("count", "a")
    scored_df = _score_weakest_splits(
        materialize(_drop_subsumed_phrases(candidates, config), "candidates"), counts
    )
    ranked_df = materialize(
        _top_k_per_language(
            scored_df, [F.desc("score"), F.desc("a"), F.asc("phrase")], config.top
        ),
        "collocations",
    )
    word_totals_df = counts.where("n_words = 0").selectExpr("lang", "count AS n")
    with_totals_df = lookup(
        ranked_df, word_totals_df, ["lang"], spread_by=F.col("phrase")
    )
    return with_totals_df.selectExpr(
        "lang", "bigint(rank) AS rank", "phrase", "a", "l", "r", "n", "score"
    )


def _cast_to_decimal_sql(col_name: str) -> str:
    """Return SQL that casts a count column to decimal, so that multiplying it cannot overflow."""
    return f"cast({col_name} AS decimal(20, 0))"


def _drop_subsumed_phrases(
    candidates: DataFrame, config: CollocationConfig
) -> DataFrame:
    subphrases_df = (
        candidates.where("n_words >= 3")
        .selectExpr("*", "explode(sequence(2, n_words - 1)) AS length")
        .selectExpr("*", "explode(sequence(length, n_words)) AS last")
        .groupBy(
            "lang",
            F.expr(
                "substring_index(substring_index(phrase, ' ', last), ' ', -length) AS phrase"
            ),
        )
        .agg(F.max("a").alias("longer"))
    )
    keep_condition = f"longer IS NULL OR 100 * {_cast_to_decimal_sql('longer')} < {config.absorbed_percent} * {_cast_to_decimal_sql('a')}"
    return (
        candidates.join(subphrases_df, ["lang", "phrase"], "left")
        .where(keep_condition)
        .drop("longer")
    )


def _score_weakest_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with the ``score``, ``l`` and ``r`` of its lowest-scoring split.

    A subphrase is at least as frequent as its phrase, so every part is present in ``counts``.
    """
    stack_args = "true, substring_index(phrase, ' ', cut), false, substring_index(phrase, ' ', cut - n_words)"
    splits_df = candidates.selectExpr("*", "explode(sequence(1, n_words - 1)) AS cut")
    parts_df = splits_df.selectExpr(
        "lang", "phrase", "a", "cut", f"stack(2, {stack_args}) AS (is_first, part)"
    )
    # The join key is skewed: common words such as "the" appear in many phrases.
    part_counts_df = lookup(
        parts_df,
        counts.selectExpr("lang", "phrase AS part", "count"),
        ["lang", "part"],
        F.col("phrase"),
    )
    return (
        part_counts_df.groupBy("lang", "phrase", "a", "cut")
        .agg(
            F.expr("max(if(is_first, count, 0)) AS l"),
            F.expr("max(if(is_first, 0, count)) AS r"),
        )
        .withColumn(
            "score",
            F.expr(
                f"2000000 * {_cast_to_decimal_sql('a')} div ({_cast_to_decimal_sql('l')} + r)"
            ),
        )
        .groupBy("lang", "phrase", "a")
        .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest"))
        .select("lang", "phrase", "a", "weakest.*")
    )


def _top_k_per_language(
    scored_df: DataFrame, order_by: list[Column], k: int
) -> DataFrame:
    """Return the top ``k`` phrases per language with their ``rank``, merging in stages so no task sorts them all."""
    n_buckets = get_shuffle_partitions(scored_df)
    while True:
        bucket_window = Window.partitionBy(
            "lang", F.pmod(F.xxhash64("phrase"), F.lit(n_buckets))
        ).orderBy(*order_by)
        scored_df = scored_df.withColumn(
            "rank", F.row_number().over(bucket_window)
        ).where(F.col("rank") <= k)
        if n_buckets == 1:
            return scored_df
        n_buckets = -(-n_buckets // _FAN_IN)
