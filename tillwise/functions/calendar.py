"""Date, period and time bucket expressions for wall-clock timestamps, independent of the session time zone."""

from calendar import monthrange
from collections.abc import Mapping
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F


def event_date() -> Column:
    """Return the calendar date of `time_stamp`."""
    return F.to_date("time_stamp")


def is_in_date_range(first_day: date, last_day: date) -> Column:
    """Check whether `time_stamp` is in the inclusive date range. Spark pushes this down as a timestamp range."""
    return event_date().between(first_day, last_day)


def date_block() -> Column:
    """Return the index of the 64-day block containing `time_stamp`."""
    return F.shiftright(F.unix_date(event_date()), 6)


def date_bit() -> Column:
    """Return the bitmask for the date of `time_stamp` within its `date_block`."""
    return F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.unix_date(event_date()).bitwiseAND(63)
    )


def month_start(date_col: Column | str = "time_stamp") -> Column:
    return F.trunc(date_col, "month")


def month_label(date_col: Column | str = "time_stamp") -> Column:
    """Return a row's warehouse partition value: 'yyyy-MM', or 'undated' for null."""
    return F.coalesce(
        F.substring_index(F.to_date(date_col).cast("string"), "-", 2), F.lit("undated")
    )


def in_month(label: str) -> Column:
    """Return a predicate for rows with the given `month_label` that Spark can push down to the scan."""
    if label == "undated":
        return F.col("time_stamp").isNull()
    first_day = date.fromisoformat(f"{label}-01")
    return is_in_date_range(
        first_day, first_day.replace(day=monthrange(first_day.year, first_day.month)[1])
    )


def week_number(date_col: Column | str = "time_stamp") -> Column:
    """Return the number of whole weeks since the Unix epoch, or 0 for null."""
    return F.coalesce(F.floor(F.unix_date(F.to_date(date_col)) / 7), F.lit(0))


def period_starts(date_col: Column | str) -> dict[str, Column]:
    """Truncate `date_col` to day, week (starting Monday) and month, keyed by grain."""
    return {
        "day": F.to_date(date_col),
        "week": F.trunc(date_col, "week"),
        "month": month_start(date_col),
    }


def label_parts(date_col: Column | str) -> dict[str, tuple[Column, Column]]:
    """Return the numeric parts of the published page-view tables' labels, such as '2016-9', '2016-53' and '10-3'.

    The week label combines the calendar year with the ISO week, and the day label has no year. Use `period_starts`
    for sortable keys that are unique across years.
    """
    return {
        "month": (F.year(date_col), F.month(date_col)),
        "week": (F.year(date_col), F.weekofyear(date_col)),
        "day": (F.month(date_col), F.dayofmonth(date_col)),
    }


def explode_grains(periods: Mapping[str, Column], output_col: str) -> Column:
    """Explode each row into one row per entry in `periods`, with a `grain` column and the key in `output_col`."""
    return F.inline(
        F.array(
            [
                F.struct(F.lit(grain).alias("grain"), key.alias(output_col))
                for grain, key in periods.items()
            ]
        )
    )


def time_bucket(timestamp: Column, width: timedelta) -> Column:
    """Return the index of the fixed-width bucket containing `timestamp`, at whole-second precision."""
    seconds = (timestamp - F.expr("TIMESTAMP_NTZ '0001-01-01 00:00:00'")).cast("bigint")
    return F.floor(seconds / width.total_seconds())


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds from `start` to `end`, including fractional seconds."""
    return (end - start).cast("decimal(18,6)")
