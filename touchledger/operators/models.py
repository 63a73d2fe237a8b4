"""Attribution models that weight a touch by its position in the journey."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

WeightFunction = Callable[[Column], Column]


@dataclass(frozen=True)
class AttributionModel:
    """Weights for the first touch, each middle touch and the last touch of a journey.

    Each weight is a function of the touch count. ``first`` and ``last`` apply with two or more
    touches, and ``middle`` with three or more. A single touch always has weight 1. Single-touch
    models have no ``middle``, which avoids the cost of distributing credit.
    """

    name: str
    first: WeightFunction
    middle: WeightFunction | None
    last: WeightFunction

    def opening(self, touches: Column) -> Column:
        """Return the weight of the first touch, or 0 if it is also the last."""
        return when(touches > 1, self.first(touches)).otherwise(0.0)

    def between(self, touches: Column) -> Column:
        """Return the weight of each middle touch."""
        if self.middle is None:
            return lit(0.0)
        return when(touches > 2, self.middle(touches)).otherwise(0.0)

    def closing(self, touches: Column) -> Column:
        """Return the weight of the last touch."""
        return when(touches > 1, self.last(touches)).otherwise(1.0)

    def weight(self, position: Column, touches: Column) -> Column:
        """Return the weight of the touch at the 1-based ``position``."""
        return (
            when(position == touches, self.closing(touches))
            .when(position == 1, self.opening(touches))
            .otherwise(self.between(touches))
        )


def _constant_weight(weight: float) -> WeightFunction:
    return lambda touches: lit(weight)


def _equal_weight(touches: Column) -> Column:
    return 1.0 / touches


def position_based(
    first: float = 0.4, middle: float = 0.2, last: float = 0.4
) -> AttributionModel:
    """Build a model with fixed first and last weights, splitting ``middle`` evenly among the rest.

    With exactly two touches, ``first`` and ``last`` are normalized to sum to 1.
    """
    if min(first, middle, last) <= 0 or not math.isclose(first + middle + last, 1):
        raise ValueError("the three shares must be positive and add up to 1")

    def make_endpoint_weight(share: float) -> WeightFunction:
        return lambda touches: when(touches == 2, share / (first + last)).otherwise(
            share
        )

    return AttributionModel(
        "position_based",
        make_endpoint_weight(first),
        lambda touches: middle / (touches - 2),
        make_endpoint_weight(last),
    )


FIRST_TOUCH = AttributionModel(
    "first_touch", _constant_weight(1.0), None, _constant_weight(0.0)
)
LAST_TOUCH = AttributionModel(
    "last_touch", _constant_weight(0.0), None, _constant_weight(1.0)
)
POSITION_BASED = position_based()
LINEAR = AttributionModel("linear", _equal_weight, _equal_weight, _equal_weight)

# Not a true attribution model: every touch has weight 1, so the credit is a touch count.
EVERY_TOUCH = AttributionModel(
    "every_touch", _constant_weight(1.0), _constant_weight(1.0), _constant_weight(1.0)
)

MART_MODELS = (FIRST_TOUCH, LAST_TOUCH, POSITION_BASED)


def get_model(name: str) -> AttributionModel:
    """Look up a built-in attribution model by name."""
    models = {model.name: model for model in (*MART_MODELS, LINEAR)}
    if name not in models:
        raise ValueError(f"the model must be one of {', '.join(models)}")
    return models[name]
