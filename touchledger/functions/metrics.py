"""Event predicates, aggregates and ratios shared by the reports."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    isnull,
    lit,
    rint,
    when,
    xxhash64,
)

from touchledger.schemas import MONEY, MONEY_TOTAL

PAGE_VIEW = "page_view"
SIGNUP = "signup"
PURCHASE = "purchase"


def is_conversion() -> Column:
    """Return whether the event is a signup or a purchase, by exact match on the event type."""
    return col("event_type").isin(SIGNUP, PURCHASE)


def is_signup() -> Column:
    """Return whether the event is a signup."""
    return col("event_type") == SIGNUP


def is_purchase() -> Column:
    """Return whether the event is a purchase."""
    return col("event_type") == PURCHASE


def is_trackable() -> Column:
    """Return whether the event has the user ID and timestamp needed to assign it to a journey."""
    return col("user_id").isNotNull() & col("event_ts").isNotNull()


def revenue() -> Column:
    """Return the event's revenue, or 0 if it is null."""
    return coalesce(col("revenue"), lit(0).cast(MONEY))


def money_sum(amount: Column | str) -> Column:
    """Sum monetary amounts as exact decimals, defaulting to 0."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_TOTAL)


def count_sum(count: Column | str) -> Column:
    """Sum counts, defaulting to 0."""
    return coalesce(F.sum(count), lit(0))


def credit_sum(credit: Column | str) -> Column:
    """Sum fractional credit, defaulting to 0."""
    return coalesce(F.sum(credit), lit(0.0))


def safe_divide(numerator: Column | str, denominator: Column | str) -> Column:
    """Divide as doubles, returning null unless the denominator is positive."""
    numerator_col, denominator_col = (
        (col(operand) if isinstance(operand, str) else operand).cast("double")
        for operand in (numerator, denominator)
    )
    return when(denominator_col > 0, numerator_col / denominator_col)


def roi_ratios(decimals: int | None = None) -> dict[str, Column]:
    """Compute cost per conversion, cost per customer and return on ad spend, optionally rounded."""
    ratios = {
        "cpa": safe_divide("cost", "conversions"),
        "cac": safe_divide("cost", "customers"),
        "roas": safe_divide("revenue", "cost"),
    }
    if decimals is None:
        return ratios
    return {
        name: rint(value * 10**decimals) / 10**decimals
        for name, value in ratios.items()
    }


def row_hash(columns: Sequence[str]) -> Column:
    """Hash a row's values, cast to decimal so that hashes can be summed without overflow."""
    # xxhash64 ignores nulls, so also hash a null flag for each column.
    return xxhash64(*columns, *map(isnull, columns)).cast("decimal(28,0)")


def checksum(columns: Sequence[str]) -> Column:
    """Return an aggregate checksum that is independent of row order and partitioning."""
    return concat_ws(":", F.count("*"), F.sum(row_hash(columns)))
