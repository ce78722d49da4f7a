"""Determine which services are active on each date, from weekly calendars and date exceptions.

Dates are compared as the published YYYYMMDD strings, so a malformed date never fails a job.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedloom.functions.times import format_date_key, weekday_name
from feedloom.schemas import SERVICE_KEY, WEEKDAYS

ADDED, REMOVED = "1", "2"
DAYS_PER_MASK = 63


def _get_calendar_flags(
    calendar: DataFrame, calendar_dates: DataFrame, day: date | Column
) -> DataFrame:
    """Return schedule and exception flags for each service that either calendar lists for ``day``.

    ``day`` may be a column that varies by feed.
    """
    if isinstance(day, date):
        date_key = F.lit(format_date_key(day))
        weekday_flag = F.col(weekday_name(day))
    else:
        date_key = F.date_format(day, "yyyyMMdd")
        weekday_flag = F.elt(F.weekday(day) + 1, *WEEKDAYS)
    weekly = calendar.where(date_key.between(F.col("start_date"), F.col("end_date")))
    weekly = weekly.where(weekday_flag == "1").selectExpr(
        *SERVICE_KEY, "true AS scheduled"
    )
    exceptions = calendar_dates.where(F.col("date") == date_key).select(
        *SERVICE_KEY, "exception_type"
    )
    return (
        weekly.unionByName(exceptions, allowMissingColumns=True)
        .where("service_id IS NOT NULL")
        .groupBy(SERVICE_KEY)
        .agg(
            F.expr("count(scheduled) > 0 AS scheduled"),
            F.expr("count(exception_type) > 0 AS excepted"),
            F.expr(f"count_if(exception_type = '{ADDED}') > 0 AS added"),
            F.expr(f"count_if(exception_type = '{REMOVED}') > 0 AS removed"),
        )
    )


def active_services(
    calendar: DataFrame, calendar_dates: DataFrame, day: date | Column
) -> DataFrame:
    """Return the services that are ``scheduled`` or ``added`` on ``day``. A removal takes precedence over both."""
    flags = _get_calendar_flags(calendar, calendar_dates, day)
    return flags.where("(scheduled OR added) AND NOT removed").select(
        *SERVICE_KEY, "scheduled", "added"
    )


def active_services_add_wins(
    calendar: DataFrame, calendar_dates: DataFrame, day: date | Column
) -> DataFrame:
    """Return the services active on ``day`` under the legacy rule.

    An addition takes precedence, and any other exception cancels the service. ``only_legacy`` flags the services
    that ``active_services`` excludes.
    """
    flags = _get_calendar_flags(calendar, calendar_dates, day)
    return flags.where("added OR (scheduled AND NOT excepted)").selectExpr(
        *SERVICE_KEY, "removed AS only_legacy"
    )


def mask_columns(n_days: int) -> list[str]:
    """Return the names of the bitmask columns that ``build_service_masks`` produces for a period of ``n_days``."""
    return [f"days_{offset}" for offset in range(0, n_days, DAYS_PER_MASK)]


def runs_on(day_index: Column, n_days: int) -> Column:
    """Check whether the bit for the 0-based ``day_index`` is set in a row's bitmask columns."""
    mask = F.get(
        F.array(*mask_columns(n_days)), F.floor(day_index / DAYS_PER_MASK).cast("int")
    )
    return F.getbit(mask, day_index % DAYS_PER_MASK) == 1


def explode_days(df: DataFrame, first_day: date, n_days: int) -> DataFrame:
    """Explode the bitmask columns into one row per active ``service_date``."""
    return (
        df.withColumn("day_no", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
        .where(runs_on(F.col("day_no"), n_days))
        .withColumn("service_date", F.date_add(F.lit(first_day), "day_no"))
        .drop("day_no", *mask_columns(n_days))
    )


def build_service_masks(
    calendar: DataFrame, calendar_dates: DataFrame, first_day: date, n_days: int
) -> DataFrame:
    """Encode each service's active days in a period as bitmasks, one bit per day, using the ``active_services`` rule.

    Joining trips and calls to the bitmasks avoids fanning out to one row per day. Services that are never active
    in the period are dropped.
    """
    if n_days < 1:
        raise ValueError("A period has at least one day.")
    date_keys = [
        format_date_key(first_day + timedelta(days=offset)) for offset in range(n_days)
    ]
    period_dates = F.split(F.lit(" ".join(date_keys)), " ")
    weekday_flag = F.elt((F.col("day_no") + first_day.weekday()) % 7 + 1, *WEEKDAYS)
    weekly = (
        calendar.where(
            (F.col("start_date") <= date_keys[-1]) & (F.col("end_date") >= date_keys[0])
        )
        .select("*", F.posexplode(period_dates).alias("day_no", "date"))
        .where(F.expr("date BETWEEN start_date AND end_date") & (weekday_flag == "1"))
        .select(*SERVICE_KEY, "day_no", F.lit(ADDED).alias("exception_type"))
    )
    exceptions = (
        calendar_dates.where(F.col("date").between(date_keys[0], date_keys[-1]))
        .withColumn(
            "day_no", (F.array_position(period_dates, F.col("date")) - 1).cast("int")
        )
        .where("day_no >= 0")
        .select(weekly.columns)
    )

    def bitmask_expr(mask_index: int, exception_type: str) -> str:
        condition = f"day_no div {DAYS_PER_MASK} = {mask_index} AND exception_type = '{exception_type}'"
        return f"bit_or(if({condition}, shiftleft(1L, day_no % {DAYS_PER_MASK}), 0L))"

    mask_cols = mask_columns(n_days)
    return (
        weekly.unionByName(exceptions)
        .where("service_id IS NOT NULL")
        .groupBy(SERVICE_KEY)
        .agg(
            *(
                F.expr(
                    f"{bitmask_expr(i, ADDED)} & ~{bitmask_expr(i, REMOVED)} AS {name}"
                )
                for i, name in enumerate(mask_cols)
            )
        )
        .where(" OR ".join(f"{name} != 0" for name in mask_cols))
    )
