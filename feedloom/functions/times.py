"""Parsing and formatting of GTFS dates and times.

GTFS times are measured from the start of the service day and can exceed 24:00, so they are never timestamps. Casts
are guarded by a regex because Spark accepts more formats than GTFS allows, and a failing ``try_cast`` is slow.
"""

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedloom.schemas import WEEKDAYS


def format_date_key(day: date) -> str:
    """Format a date as YYYYMMDD, the format used by GTFS calendars."""
    return day.strftime("%Y%m%d")


def weekday_name(day: date) -> str:
    """Return the calendar column name for a date's weekday."""
    return WEEKDAYS[day.weekday()]


def _when_matches(text: Column | str, pattern: str, value: Column) -> Column:
    return F.when(F.rlike(text, F.lit(pattern)), value)


def service_hour(time: Column | str) -> Column:
    """Extract the hour before the first colon: "7:05:00" returns 7, "25:10" returns 25 and "7h30" returns null."""
    return _when_matches(
        time, r"\A *[0-9]{1,9} *(?::|\z)", F.substring_index(time, ":", 1).cast("int")
    )


def service_seconds(time: Column | str) -> Column:
    """Convert an H:MM:SS time to seconds since the start of the service day."""
    hours = F.substring_index(time, ":", 1).cast("int")
    minutes = F.substring(F.substring_index(time, ":", -2), 1, 2).cast("int")
    seconds = F.substring_index(time, ":", -1).cast("int")
    return _when_matches(
        time,
        r"\A *[0-9]{1,3}:[0-5][0-9]:[0-5][0-9] *\z",
        hours * 3600 + minutes * 60 + seconds,
    )


def clock_text(total_seconds: Column) -> Column:
    """Format seconds since the start of the service day as HH:MM:SS."""
    parts = [
        F.floor(total_seconds / 3600),
        F.floor(total_seconds / 60) % 60,
        total_seconds % 60,
    ]
    hours, minutes, seconds = (
        F.concat(F.when(part < 10, "0").otherwise(""), part) for part in parts
    )
    return F.concat(hours, F.lit(":"), minutes, F.lit(":"), seconds)


def parse_stop_sequence(text: Column) -> Column:
    """Parse a ``stop_sequence`` as an integer. Returns null unless it contains only digits."""
    return _when_matches(text, r"\A[0-9]{1,9}\z", text.cast("int"))


def parse_date_key(text: Column | str) -> Column:
    """Parse a YYYYMMDD date, returning null if it is invalid."""
    return _when_matches(text, r"\A(?!0000)[0-9]{8}\z", F.try_to_date(text, "yyyyMMdd"))


def parse_iso_date(text: Column | str) -> Column:
    """Parse a YYYY-MM-DD date, returning null if it is invalid."""
    return _when_matches(
        text,
        r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z",
        F.try_to_date(text, "yyyy-MM-dd"),
    )


def display_date(text: Column | str) -> Column:
    """Reformat a YYYYMMDD date as DD/MM/YYYY."""
    return F.date_format(parse_date_key(text), "dd/MM/yyyy")


def out_of_period(day: date, start_date: Column, end_date: Column) -> Column:
    """Check whether a day is outside an inclusive YYYYMMDD range, compared as strings. True if either bound is null."""
    in_period = F.lit(format_date_key(day)).between(start_date, end_date)
    return ~F.coalesce(in_period, F.lit(False))
