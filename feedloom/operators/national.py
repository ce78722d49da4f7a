"""Build the national table: station-by-line rows from all feeds, deduplicated across feeds.

These functions scan their input twice, once to compute the share of unknown modes, so pass a materialized table.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.geo import grid_cell
from feedloom.functions.text import null_if_empty
from feedloom.operators.ranking import first_per_key
from feedloom.operators.screening import split_by_bloom_filter
from feedloom.rules import DEFAULT_RULES, OTHER_MODE, UNKNOWN_MODE, Rules
from feedloom.schemas import FEED_ID_COL
from feedloom.sources.scratch import materialize, materialize_with_count

ROW_KEY = [FEED_ID_COL, "stop_id", "route_id"]


def normalize_lang(lang: Column | str) -> Column:
    """Uppercase a language code, mapping "FR-FR" to "FR" and empty strings to null."""
    return null_if_empty(F.regexp_replace(F.upper(lang), r"\AFR-FR\z", "FR"))


def relabel_rare_unknown_mode(
    rows: DataFrame, share: float, within: Sequence[str] = ()
) -> DataFrame:
    """Relabel the unknown mode as "other" if its share of rows is strictly below ``share``.

    The share is computed per group if ``within`` is given. At or above the threshold the label is kept, to signal
    that the mode code mapping needs updating.
    """
    is_unknown = F.col("route_type") == UNKNOWN_MODE
    is_rare = F.try_divide(F.count_if(is_unknown), F.count("*")) < share
    if within:
        rare_groups = (
            rows.groupBy(*within).agg(is_rare.alias("is_rare")).where("is_rare")
        )
        is_rare = F.array_contains(
            rare_groups.select(F.collect_list(F.struct(*within))).scalar(),
            F.struct(*within),
        )
    else:
        is_rare = rows.select(is_rare).scalar()
    return rows.withColumn(
        "route_type",
        F.when(is_unknown & is_rare, OTHER_MODE).otherwise(F.col("route_type")),
    )


def candidates(
    station_routes: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Return the input to deduplication: rows with a latitude, with language and mode labels normalized."""
    located = station_routes.where("latitude IS NOT NULL")
    normalized = located.withColumn("agency_lang", normalize_lang("agency_lang"))
    return relabel_rare_unknown_mode(normalized, rules.rare_unknown_share, within)


def get_dedup_keys(rules: Rules = DEFAULT_RULES) -> dict[str, list[Column | str]]:
    """Return the key columns of each deduplication step, in execution order.

    "same cell" matches on a grid cell, not a radius: nearby rows on opposite sides of a cell boundary are both kept.
    """
    stop_line_cols = ["stop_name_red", "route_short_name", "route_type"]
    cell_cols = [
        grid_cell(F.col(axis), rules.grid_decimals)
        for axis in ["latitude", "longitude"]
    ]
    keys = {
        "same place": [*stop_line_cols, "latitude", "longitude"],
        "same ids": ["stop_id", "stop_name_red", "route_id", "agency_id"],
        "same cell": [*stop_line_cols, *cell_cols],
    }
    return {step: keys[step] for step in rules.dedup_steps}


def best_copy(rows: DataFrame, keys: list[Column | str]) -> DataFrame:
    """Keep the row with the highest peak frequency per key, breaking ties by id for deterministic results."""
    return first_per_key(rows, keys, [F.desc("freq_ppm_max"), *ROW_KEY])


def deduplicate(
    rows: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    return reduce(
        best_copy, ([*within, *keys] for keys in get_dedup_keys(rules).values()), rows
    )


def national_stops(
    station_routes: DataFrame, rules: Rules = DEFAULT_RULES, within: Sequence[str] = ()
) -> DataFrame:
    """Return one national row per station and line.

    ``within`` lists low-cardinality columns, such as a date, whose groups are processed independently.
    """
    return deduplicate(candidates(station_routes, rules, within), rules, within)


def build_national_stops_prefiltered(
    station_routes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Compute ``national_stops``, first running a job to find possible duplicates. Only those are shuffled in full.

    A row whose key is unique at every step cannot be dropped or displace another row, so it skips the shuffle.
    """
    key_hashes = [
        F.xxhash64(F.lit(step), *keys) for step, keys in get_dedup_keys(rules).items()
    ]
    if not key_hashes:
        return national_stops(station_routes, rules)
    rows = candidates(station_routes, rules)
    hash_counts = (
        rows.select(F.explode(F.array(*key_hashes)).alias("copy_hash"))
        .groupBy("copy_hash")
        .count()
    )
    dup_hashes, n_dup_hashes = materialize_with_count(
        hash_counts.where("count > 1"), "contested"
    )
    possible_dup_dfs, unique_df = [], rows
    for copy_hash in key_hashes:
        # Oversize the Bloom filter, since a row can be a false positive on any of its keys.
        splits = split_by_bloom_filter(
            unique_df.withColumn("copy_hash", copy_hash),
            dup_hashes,
            F.col("copy_hash"),
            4 * n_dup_hashes,
        )
        possible_dup_df, unique_df = (df.select(rows.columns) for df in splits)
        possible_dup_dfs.append(possible_dup_df)
    return deduplicate(reduce(DataFrame.union, possible_dup_dfs), rules).union(
        unique_df
    )


def build_dedup_audit(
    station_routes: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each row that ``national_stops`` drops, with the ``reason`` and the row kept instead at that step."""
    audit_cols = [*ROW_KEY, "freq_ppm_max"]
    winner_cols = [
        "winner_dataset_id",
        "winner_stop_id",
        "winner_route_id",
        "winner_freq",
    ]
    match_cols = [
        "stop_name_red",
        "route_short_name",
        "route_type",
        "agency_id",
        "latitude",
        "longitude",
    ]

    audit = station_routes.where("latitude IS NULL").selectExpr(
        *audit_cols, "'no latitude' AS reason"
    )
    rows = candidates(station_routes, rules).select(*audit_cols, *match_cols)
    for step, keys in get_dedup_keys(rules).items():
        # Most rows have no duplicate at a given step, so shuffle only their key hashes to rule them out.
        hashed = rows.withColumn("copy_hash", F.xxhash64(*keys))
        dup_hashes = materialize(
            hashed.groupBy("copy_hash").count().where("count > 1"), "contested"
        )
        rows, unique_df = (
            df.drop("copy_hash")
            for df in split_by_bloom_filter(hashed, dup_hashes, F.col("copy_hash"))
        )
        deduped_df = materialize(best_copy(rows, keys), "kept-copies")
        dedup_key = F.struct(*keys).alias("copies")
        dropped_df = (
            rows.select(dedup_key, *audit_cols)
            .join(
                deduped_df.select(dedup_key, *audit_cols).toDF("copies", *winner_cols),
                "copies",
            )
            .where(" OR ".join(f"{key} != winner_{key}" for key in ROW_KEY))
            .select(*audit_cols, F.lit(step).alias("reason"), *winner_cols)
        )
        audit = audit.unionByName(dropped_df, allowMissingColumns=True)
        rows = deduped_df.unionByName(unique_df)
    return audit


def national_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """Diff two national tables, returning rows that were added, removed, or changed in mode or frequency."""

    def select_with_prefix(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.selectExpr(
            *ROW_KEY,
            f"route_type AS {prefix}_route_type",
            f"freq_ppm_max AS {prefix}_freq",
        )

    change_type = (
        F.when(F.isnull("old_freq"), "added")
        .when(F.isnull("new_freq"), "removed")
        .when(
            F.expr("old_freq != new_freq OR old_route_type != new_route_type"),
            "changed",
        )
    )
    return (
        select_with_prefix(old, "old")
        .join(select_with_prefix(new, "new"), ROW_KEY, "full")
        .select(
            *ROW_KEY,
            change_type.alias("change"),
            "old_route_type",
            "new_route_type",
            "old_freq",
            "new_freq",
        )
        .where("change IS NOT NULL")
    )
