"""Aggregate attribution credit without joining conversions to their touches.

Each conversion emits the credit entries for its first and last touch. All of its middle touches
get the same share, so a touch's middle credit is a sum over later conversions. A touch becomes a
middle touch when the next touch starts, so that next step emits the sum on its behalf. The cost is
linear in the number of steps, even for a user with millions of sessions and conversions.

Credit is only added, never subtracted, so zero credit is exactly 0 with no floating-point residue.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    concat,
    inline,
    lit,
    posexplode,
    struct,
    when,
)

from touchledger.functions.metrics import credit_sum, is_purchase, revenue
from touchledger.operators.histories import Histories, Remaining
from touchledger.operators.journeys import (
    is_conversion_step,
    is_touch_step,
    through_last_conversion,
)
from touchledger.operators.models import POSITION_BASED, AttributionModel


@dataclass(frozen=True)
class Share:
    """A per-conversion amount and the attribution model that allocates it."""

    model: AttributionModel
    amount: Column

    @classmethod
    def of_conversion(cls, model: AttributionModel) -> "Share":
        return cls(model, lit(1.0))

    @classmethod
    def of_revenue(cls, model: AttributionModel) -> "Share":
        return cls(model, revenue().cast("double"))


Shares = Mapping[str, Share]


def roi_shares(
    model: AttributionModel = POSITION_BASED, prefix: str = ""
) -> dict[str, Share]:
    """Return the conversion, customer (purchase) and revenue shares for a model."""
    return {
        f"{prefix}conversions": Share.of_conversion(model),
        f"{prefix}customers": Share(model, is_purchase().cast("double")),
        f"{prefix}revenue": Share.of_revenue(model),
    }


def credit_shares(
    model: AttributionModel = POSITION_BASED, prefix: str = "credit_"
) -> dict[str, Share]:
    """Return the conversion and revenue shares for a model."""
    return {
        f"{prefix}conversions": Share.of_conversion(model),
        f"{prefix}revenue": Share.of_revenue(model),
    }


def touch_credit(journeys: Histories, shares: Shares) -> Histories:
    """Return entries that sum to each touch's credit across all of the user's conversions.

    Rows contain the journey keys, the touch labels, one column per share, and ``sessions``, which
    sums to the number of touches, credited or not. Aggregate them with ``sum_credit_by``.
    """
    steps = _with_middle_credit(journeys, shares)
    first_credit = _weighted_shares(shares, AttributionModel.opening)
    entries = array(
        _credit_entry(
            col("last_touch"), _previous_touch_credit(shares), sessions=lit(0)
        ),
        _credit_entry(
            coalesce("touch", "first_touch"),
            {
                name: when(is_conversion_step(), value)
                for name, value in first_credit.items()
            },
            sessions=is_touch_step().cast("int"),
        ),
    )
    return steps.map(
        lambda df: df.select(*journeys.keys, inline(entries))
        .where(col("touch").isNotNull())
        .select(*journeys.keys, "touch.*", "sessions", *shares)
    )


def daily_credit(journeys: Histories, shares: Shares) -> Histories:
    """Return entries that sum to each touch's credit per conversion ``date``.

    Rows contain the journey keys, ``date``, the touch labels and one column per share. Same-day
    middle credit is computed as in ``touch_credit``. Each later day contributes its full middle
    share, which is identical for all of the user's earlier middle touches. Touches are therefore
    counted per label and day first, then paired with at most one entry per calendar day.
    """
    dated_steps = through_last_conversion(journeys).with_columns(
        date=col("event_ts").cast("date")
    )
    day_share = when(col("touch").isNull(), struct("date", *shares))
    return (
        _with_middle_credit(dated_steps, shares, within=["date"])
        .map(lambda steps_df: _aggregate_daily_entries(steps_df, journeys.keys, shares))
        .attach(day_shares=collect_list(day_share))
        .map(lambda daily_df: _add_later_day_credit(daily_df, journeys.keys, shares))
    )


def sum_credit_by(
    entries_df: DataFrame, amount_cols: Iterable[str], *keys: str | Column
) -> DataFrame:
    """Group credit entries by ``keys`` and sum each of ``amount_cols``."""
    return entries_df.groupBy(*keys).agg(
        *[credit_sum(name).alias(name) for name in amount_cols]
    )


def _aggregate_daily_entries(
    steps_df: DataFrame, keys: Sequence[str], shares: Shares
) -> DataFrame:
    """Sum same-day credit and count new middle touches (``middles``) per user, day and touch label.

    The row with a null touch holds the credit that day's conversions give each earlier middle touch.
    """
    null_touch = lit(None).cast(steps_df.schema["touch"].dataType)
    zero = lit(0)
    conversion_entries = array(
        _credit_entry(
            col("last_touch"),
            _weighted_shares(shares, AttributionModel.closing),
            middles=zero,
        ),
        _credit_entry(
            col("first_touch"),
            _weighted_shares(shares, AttributionModel.opening),
            middles=zero,
        ),
        _credit_entry(
            null_touch, _weighted_shares(shares, AttributionModel.between), middles=zero
        ),
    )
    touch_entries = array(
        _credit_entry(col("last_touch"), _middle_credit(shares), middles=lit(1))
    )
    entries = when(is_conversion_step(), conversion_entries).when(
        col("touches") > 2, touch_entries
    )
    sums = [F.sum(name).alias(name) for name in ("middles", *shares)]
    entries_df = steps_df.select(*keys, "date", inline(entries))
    return entries_df.groupBy(*keys, "date", "touch").agg(*sums)


def _add_later_day_credit(
    daily_df: DataFrame, keys: Sequence[str], shares: Shares
) -> DataFrame:
    """Emit any same-day credit, plus every later day's credit for the day's new middle touches."""
    same_day = array(struct("date", *shares))
    entries = when(col("middles") > 0, concat(same_day, "day_shares")).otherwise(
        same_day
    )
    is_same_day = col("pos") == 0
    entry = col("col")
    has_credit = entry[next(iter(shares))].isNotNull()
    multiplier = when(is_same_day, 1).otherwise(col("middles"))
    return (
        daily_df.where(col("touch").isNotNull())
        .select(*keys, "date", "touch", "middles", posexplode(entries))
        .where(when(is_same_day, has_credit).otherwise(entry["date"] > col("date")))
        .select(
            *keys,
            entry["date"].alias("date"),
            "touch.*",
            *[(entry[name] * multiplier).alias(name) for name in shares],
        )
    )


def _weighted_shares(
    shares: Shares, weight_fn: Callable[[AttributionModel, Column], Column]
) -> dict[str, Column]:
    """Return each share's amount for the current conversion, weighted for one touch position."""
    models = {share.model for share in shares.values()}
    weights = {model: weight_fn(model, col("touches")) for model in models}
    return {name: weights[share.model] * share.amount for name, share in shares.items()}


def _with_middle_credit(
    journeys: Histories, shares: Shares, within: Sequence[str] = ()
) -> Histories:
    """Add the credit per middle touch, summed over the conversions at or after each step."""
    measures = {
        f"middle_{name}": Remaining(when(is_conversion_step(), value))
        for name, value in _weighted_shares(shares, AttributionModel.between).items()
    }
    return journeys.scan(within, **measures)


def _middle_credit(shares: Shares) -> dict[str, Column]:
    return {name: col(f"middle_{name}") for name in shares}


def _previous_touch_credit(shares: Shares) -> dict[str, Column]:
    """Return the credit that a step assigns to the preceding touch."""
    last_credit = _weighted_shares(shares, AttributionModel.closing)
    middle_credit = _middle_credit(shares)
    return {
        name: when(is_conversion_step(), last_credit[name]).when(
            col("touches") > 2, middle_credit[name]
        )
        for name in shares
    }


def _credit_entry(
    touch: Column, amounts: Mapping[str, Column], **counts: Column
) -> Column:
    fields = {"touch": touch, **counts, **amounts}
    return struct(*[value.alias(name) for name, value in fields.items()])
