"""Service metrics over a date range: daily trip counts and feed expiry."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedloom.operators.services import explode_days, mask_columns, build_service_masks
from feedloom.schemas import FEED_ID_COL, SERVICE_KEY, FeedTables

_DISTINCT_COUNT_COLUMNS = {
    "n_trips": "trip_id",
    "n_routes": "route_id",
    "n_services": "service_id",
}


def count_daily_trips(feeds: FeedTables, first_day: date, n_days: int) -> DataFrame:
    """Compute exact distinct counts of trips, routes and services for each feed and date in the period.

    Each ID is reduced to a bitmask of its active days, and IDs are counted per bitmask. Only the few distinct
    bitmasks are exploded into dates, never the trips themselves.
    """
    mask_cols = mask_columns(n_days)
    stack_args = ", ".join(
        f"'{metric}', {column}" for metric, column in _DISTINCT_COUNT_COLUMNS.items()
    )
    counts_by_mask = (
        feeds.trips.where("trip_id IS NOT NULL")
        .join(
            build_service_masks(
                feeds.calendar, feeds.calendar_dates, first_day, n_days
            ),
            SERVICE_KEY,
        )
        .selectExpr(
            FEED_ID_COL,
            *mask_cols,
            f"stack({len(_DISTINCT_COUNT_COLUMNS)}, {stack_args}) AS (counter, id)",
        )
        .where("id IS NOT NULL")
        .groupBy(FEED_ID_COL, "counter", "id")
        .agg(*(F.expr(f"bit_or({mask}) AS {mask}") for mask in mask_cols))
        .groupBy(FEED_ID_COL, *mask_cols)
        .agg(
            *(
                F.expr(f"count_if(counter = '{metric}') AS {metric}")
                for metric in _DISTINCT_COUNT_COLUMNS
            )
        )
    )
    return (
        explode_days(counts_by_mask, first_day, n_days)
        .groupBy(FEED_ID_COL, "service_date")
        .agg(
            *(
                F.expr(f"sum({metric}) AS {metric}")
                for metric in _DISTINCT_COUNT_COLUMNS
            )
        )
    )


def compute_service_horizon(
    feeds: FeedTables, first_day: date, n_days: int = 90, notice_days: int = 14
) -> DataFrame:
    """Summarize each feed's service days in the period: their count, the busiest day and the longest gap.

    ``expires_soon`` is true if the feed has no service in the period after the first ``notice_days`` days.
    """
    previous_day = F.lag("service_date").over(
        Window.partitionBy(FEED_ID_COL).orderBy("service_date")
    )
    service_summary = (
        count_daily_trips(feeds, first_day, n_days)
        .withColumn("gap", F.zeroifnull(F.datediff("service_date", previous_day) - 1))
        .groupBy(FEED_ID_COL)
        .agg(
            F.expr("int(count(*)) AS n_days"),
            F.expr("min(service_date) AS first_day"),
            F.expr("max(service_date) AS last_day"),
            F.expr(
                "min_by(service_date, struct(-n_trips, service_date)) AS busiest_day"
            ),
            F.expr("max(n_trips) AS busiest_trips"),
            F.expr("max(gap) AS longest_gap"),
        )
    )
    has_service_after_notice = F.col("last_day") >= first_day + timedelta(
        days=notice_days
    )
    return (
        feeds.trips.select(FEED_ID_COL)
        .distinct()
        .join(service_summary, FEED_ID_COL, "left")
        .fillna(0, ["n_days"])
        .withColumn("expires_soon", ~has_service_after_notice.eqNullSafe(True))
    )
