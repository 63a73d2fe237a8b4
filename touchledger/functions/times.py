"""Date and time arithmetic on timezone-naive timestamps (``timestamp_ntz``).

Several Spark datetime functions convert through the session time zone, which shifts timestamps
that fall in a daylight-saving gap. These expressions are independent of the session time zone.
"""

from datetime import date, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, trunc, when


def timestamp_literal(value: datetime | date) -> Column:
    """Return a ``timestamp_ntz`` literal. Dates are interpreted as midnight."""
    return lit(value.isoformat()).cast("timestamp_ntz")


def interval_literal(duration: timedelta) -> Column:
    """Return a day-time interval literal."""
    return lit(duration)


def seconds_between(start: Column, end: Column) -> Column:
    """Return the elapsed seconds as an exact decimal with microsecond precision."""
    return (end - start).cast("decimal(18,6)")


def period_start(timestamp: Column, duration: timedelta) -> Column:
    """Return the start of a timestamp's tumbling window. Use at most once per projection."""
    # Fill null timestamps, since F.window would otherwise drop those rows.
    filled_ts = coalesce(timestamp, timestamp_literal(date(1970, 1, 1)))
    window = F.window(
        filled_ts, f"{duration // timedelta(microseconds=1)} microseconds"
    )
    return when(timestamp.isNotNull(), window["start"])


def week_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the Monday of its week."""
    return trunc(date_col.cast("date"), "week")


def month_start(date_col: Column) -> Column:
    """Truncate a date or timestamp to the first day of its month."""
    return trunc(date_col.cast("date"), "month")


def is_in_dates(date_col: Column, dates_df: DataFrame) -> Column:
    """Build a null-safe IN predicate from a single-column DataFrame, suitable for pushdown.

    Collecting to the driver is safe because the number of distinct dates is bounded.
    """
    date_strings = [
        text
        for (text,) in dates_df.toDF("day")
        .selectExpr("string(day)")
        .distinct()
        .collect()
    ]
    predicate = date_col.isin([lit(text).cast("date") for text in date_strings if text])
    return predicate | date_col.isNull() if None in date_strings else predicate
