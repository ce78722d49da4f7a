"""Resolve parent station hierarchies of arbitrary depth."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedloom.operators.stops import station_ids
from feedloom.schemas import FEED_ID_COL, STOP_KEY
from feedloom.sources.scratch import materialize_with_metrics, release


def resolve_station_roots(stops: DataFrame) -> DataFrame:
    """Classify each stop's parent chain as ending at a ``root``, ``dangling`` at an unknown ID, or in a ``cycle``.

    Uses pointer jumping: in each iteration an unresolved stop takes its ancestor's state, doubling the distance
    covered, so the iteration count is logarithmic in the depth. As long as any unresolved chain terminates, each
    iteration resolves at least one stop, so the stops left after an iteration without progress lead to a cycle.
    """
    chains = station_ids(stops).selectExpr(
        *STOP_KEY,
        "station_id AS ancestor",
        "bigint(station_id != stop_id) AS depth",
        "if(station_id = stop_id, 'root', NULL) AS outcome",
    )
    previous_n_unresolved = None
    previous_chains = chains
    while True:
        chains, metrics = materialize_with_metrics(
            chains, "chains", n_open=F.count_if(F.isnull("outcome"))
        )
        release(previous_chains)
        previous_chains = chains
        if metrics["n_open"] in (0, previous_n_unresolved):
            break
        previous_n_unresolved = metrics["n_open"]
        ancestors = chains.selectExpr(
            FEED_ID_COL,
            "stop_id AS ancestor",
            "struct(ancestor, depth, outcome) AS above",
        )
        extended_chains = (
            chains.where("outcome IS NULL")
            .join(ancestors, [FEED_ID_COL, "ancestor"], "left")
            .selectExpr(
                *STOP_KEY,
                "above.ancestor",
                "depth + above.depth",
                "if(above IS NULL, 'dangling', above.outcome)",
            )
        )
        chains = chains.where("outcome IS NOT NULL").union(extended_chains)
    return chains.selectExpr(
        *STOP_KEY,
        "coalesce(outcome, 'cycle') AS outcome",
        "if(outcome = 'root', ancestor, NULL) AS root_id",
        "if(outcome = 'root', int(depth), NULL) AS depth",
    )
