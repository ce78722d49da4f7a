"""Sample a corpus to target mixture weights, using hierarchical token budgets (e.g. domain, language, source)."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from itertools import chain
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedloom.llm.joins import lookup, pack_rows
from feedloom.sources.scratch import materialize


@dataclass(frozen=True)
class MixtureLevel:
    """One level of the budget tree: the column that identifies its nodes, and their weights relative to siblings.

    Unlisted values, including null, use ``default``. A node with weight 0 is excluded along with its subtree.
    """

    column: Column | str
    weights: Mapping[str, float] = field(default_factory=dict)
    default: float = 1.0

    def __post_init__(self):
        if not all(
            isfinite(weight) and weight >= 0
            for weight in (*self.weights.values(), self.default)
        ):
            raise ValueError("Weights must be finite and not negative.")

    @property
    def name(self) -> Column:
        return (
            F.col(self.column) if isinstance(self.column, str) else self.column
        ).cast("string")

    def weight_of(self, name: Column) -> Column:
        pairs = chain.from_iterable(
            (F.lit(key), F.lit(float(weight))) for key, weight in self.weights.items()
        )
        weight_map = F.create_map(*pairs).cast("map<string, double>")
        return F.coalesce(
            F.try_element_at(weight_map, name), F.lit(float(self.default))
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Sampling target: ``total_tokens`` if set, else ``share`` of all non-excluded tokens, within ``max_epochs``."""

    levels: Sequence[MixtureLevel]
    total_tokens: int | None = None
    share: float = 1.0
    max_epochs: int = 1
    seed: int = 0

    def __post_init__(self):
        if (
            not self.levels
            or self.max_epochs < 1
            or self.share < 0
            or (self.total_tokens or 0) < 0
        ):
            raise ValueError(
                "A recipe needs a level, an epoch and a budget that is not negative."
            )

    @property
    def path(self) -> Column:
        return F.array(*(level.name for level in self.levels))

    def draw(self, epoch: Column | str) -> Column:
        """Return a document's seeded sort key for an epoch, hashed from ``identity`` into [0, 2^63)."""
        return F.shiftrightunsigned(
            F.xxhash64(F.lit(self.seed).cast("long"), epoch, "identity"), 1
        )


def count_words(text: Column | str) -> Column:
    """Count words separated by ASCII whitespace. This is the default token count."""
    return F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+"))


def sample_mixture(
    docs_df: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return one row per sampled document and epoch: ``doc`` (input columns), ``path``, ``n_tokens``, ``epoch``.

    Each leaf samples its documents in a new seeded order every epoch until it reaches its budget from
    ``plan_budgets``. Only the last document can exceed the budget. The sort key is returned as ``draw``; a row
    affects it only through ``doc_id`` and ``text``, so rows that share both are sampled together. Null is a valid
    node name. Documents without tokens are never sampled. ``tokens`` is the per-document token count and defaults
    to the word count.

    Each leaf's cutoff is computed from ids and counts only, so texts are neither sorted nor shuffled by leaf.
    """
    packed_df = _add_token_counts(docs_df, config, tokens)
    sizes_df = materialize(packed_df.drop("doc"), "sizes")
    budgets_df = materialize(_compute_leaf_budgets(sizes_df, config), "budgets")
    plan_df = budgets_df.join(
        _find_partial_epoch_cutoffs(sizes_df, budgets_df, config), "path", "left"
    ).select("path", "full_epochs", "last_draw")
    joined_df = lookup(packed_df, plan_df, ["path"], spread_by=F.col("identity"))
    in_partial_epoch = F.coalesce(
        config.draw("full_epochs") <= F.col("last_draw"), F.lit(False)
    )
    sampled_df = joined_df.withColumn(
        "n_epochs", F.col("full_epochs") + in_partial_epoch.cast("long")
    ).where("n_epochs > 0")
    exploded_df = sampled_df.withColumn(
        "epoch", F.explode(F.expr("sequence(0L, n_epochs - 1)"))
    )
    return exploded_df.select(
        "doc", "path", "n_tokens", "epoch", config.draw("epoch").alias("draw")
    )


def plan_budgets(
    docs_df: DataFrame, config: MixtureConfig, tokens: Column | None = None
) -> DataFrame:
    """Return each leaf's ``path``, ``n_docs``, ``supply`` and ``budget`` (both in tokens), and ``full_epochs``.

    Each node splits its budget among its children by weight. A child's shortfall is reallocated to its siblings, and
    to other branches only when all siblings are exhausted. Budgets are integers that sum to the requested total, or
    to the corpus capacity if that is lower.
    """
    return _compute_leaf_budgets(
        _add_token_counts(docs_df, config, tokens).drop("doc"), config
    )


def _add_token_counts(
    docs_df: DataFrame, config: MixtureConfig, tokens: Column | None
) -> DataFrame:
    n_tokens = (count_words("text") if tokens is None else tokens).cast("long")
    packed_df = pack_rows(
        docs_df,
        path=config.path,
        identity=F.xxhash64("doc_id", "text"),
        counted=F.array(n_tokens),
    )
    # The explode blocks predicate pushdown, which would otherwise evaluate the token count twice.
    return (
        packed_df.withColumn("n_tokens", F.explode("counted"))
        .where("n_tokens > 0")
        .drop("counted")
    )


def _compute_leaf_budgets(sizes_df: DataFrame, config: MixtureConfig) -> DataFrame:
    weights = [
        level.weight_of(F.col("path")[depth])
        for depth, level in enumerate(config.levels)
    ]
    supply_df = sizes_df.groupBy("path").agg(
        F.count("*").alias("n_docs"), F.sum("n_tokens").alias("supply")
    )
    leaves_df = materialize(
        supply_df.where(F.array_min(F.array(*weights)) > 0), "leaves"
    )

    def aggregate_supply(depth: int) -> DataFrame:
        return leaves_df.groupBy(F.slice("path", 1, depth).alias("path")).agg(
            F.sum("supply").alias("supply")
        )

    target_tokens = (
        F.round(F.col("supply") * config.share)
        if config.total_tokens is None
        else F.lit(config.total_tokens)
    )
    budgets_df = aggregate_supply(0).select(
        "path",
        F.least(target_tokens.cast("long"), F.col("supply") * config.max_epochs).alias(
            "budget"
        ),
    )
    for depth, weight in enumerate(weights):
        children_df = aggregate_supply(depth + 1).withColumns(
            {
                "parent": F.slice("path", 1, depth),
                "weight": weight,
                "capacity": F.col("supply") * config.max_epochs,
            }
        )
        budgets_df = _allocate_sibling_budgets(
            children_df.join(budgets_df.toDF("parent", "family_budget"), "parent")
        )
    return leaves_df.join(budgets_df, "path").withColumn(
        "full_epochs", F.expr("budget div supply")
    )


def _allocate_sibling_budgets(children_df: DataFrame) -> DataFrame:
    """Split each parent's budget by water-filling: a child gets min(``capacity``, level x ``weight``).

    Children saturate in order of capacity per weight. Each child gives a candidate level by assuming that all earlier
    ones are saturated, and the highest candidate is the level that uses up the budget. Rounding is applied to the
    running totals so that no tokens are lost.
    """
    parent_window = Window.partitionBy("parent")
    ordered_window = parent_window.orderBy(F.col("capacity") / F.col("weight"), "path")
    cumulative_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    reverse_window = parent_window.orderBy(
        (F.col("capacity") / F.col("weight")).desc(), F.desc("path")
    )
    remaining_budget = (
        F.col("family_budget")
        - F.sum("capacity").over(cumulative_window)
        + F.col("capacity")
    )
    levels_df = children_df.withColumn(
        "level", remaining_budget / F.sum("weight").over(reverse_window)
    )
    shares_df = levels_df.withColumn(
        "exact",
        F.least(
            F.col("capacity"), F.max("level").over(parent_window) * F.col("weight")
        ),
    )
    cumulative_df = shares_df.withColumn(
        "reached", F.round(F.sum("exact").over(cumulative_window)).cast("long")
    )
    budget = F.least(
        F.col("capacity"),
        F.col("reached") - F.lag("reached", 1, 0).over(ordered_window),
    )
    return cumulative_df.select("path", budget.alias("budget"))


def _find_partial_epoch_cutoffs(
    sizes_df: DataFrame, budgets_df: DataFrame, config: MixtureConfig
) -> DataFrame:
    """Return ``last_draw``, the highest sort key to sample, for each leaf that has a partial final epoch.

    A leaf of n documents is bucketed into about sqrt(n) key ranges. The bucket totals locate the cutoff, and only
    that bucket is sorted, so a task sorts only about sqrt(n) rows even for the largest leaf.
    """
    partial_leaves_df = budgets_df.where("budget % supply > 0").selectExpr(
        "path",
        "full_epochs",
        "budget % supply AS wanted",
        "63 - cast(log2(n_docs) / 2 AS int) AS shift",
    )
    candidates_df = lookup(
        sizes_df, partial_leaves_df, ["path"], spread_by=F.col("identity")
    )
    candidates_df = candidates_df.withColumn("draw", config.draw("full_epochs"))
    candidates_df = candidates_df.withColumn(
        "range", F.expr("shiftrightunsigned(draw, shift)")
    )
    cutoff_bucket_df = candidates_df.drop("wanted").join(
        _find_budget_cutoff(candidates_df, "range"), ["path", "range"]
    )
    return _find_budget_cutoff(cutoff_bucket_df, "draw").selectExpr(
        "path", "draw AS last_draw"
    )


def _find_budget_cutoff(candidates_df: DataFrame, order_col: str) -> DataFrame:
    """Return, per ``path``, the ``order_col`` value where cumulative tokens reach ``wanted``, and the budget left for it."""
    totals_df = candidates_df.groupBy("path", "wanted", order_col).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("path").orderBy(order_col)
    ) - F.col("n_tokens")
    remaining_df = totals_df.withColumn("wanted", F.col("wanted") - preceding_tokens)
    return remaining_df.where("wanted BETWEEN 1 AND n_tokens").select(
        "path", order_col, "wanted"
    )
