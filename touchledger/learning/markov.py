"""Data-driven attribution that models journeys as a Markov chain with won/lost absorbing states."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, least, lit, to_json, when

from touchledger.functions.metrics import count_sum, credit_sum
from touchledger.learning.chains import (
    LOST,
    WON,
    compute_conversion_probabilities,
    estimate_conversions_through_states,
)
from touchledger.operators.histories import Next
from touchledger.operators.journeys import until_first_purchase
from touchledger.runtime import checkpoint
from touchledger.schemas import CHANNEL_KEY

MIN_REMOVAL_EFFECT = 1e-9


def count_transitions(events: DataFrame, state_columns: Sequence[str]) -> DataFrame:
    """Count journey transitions from each ``state`` (a JSON-encoded ``touch``) to each ``target``."""
    steps = (
        until_first_purchase(events, state_columns)
        .scan(following=Next(col("touch")))
        .rows()
    )
    absorbing_state = when(
        col("following").isNull(), when(col("buyer"), WON).otherwise(LOST)
    )
    transition_counts = steps.groupBy(
        "touch", "following", absorbing_state.alias("ending")
    ).count()
    return checkpoint(
        transition_counts.select(
            "touch",
            to_json("touch").alias("state"),
            coalesce("ending", to_json("following")).alias("target"),
            col("count").alias("moves"),
        )
    )


def compute_removal_effects(events: DataFrame) -> DataFrame:
    """Compute each source's removal effect and attribute buyers in proportion to it.

    The removal effect is the fraction of purchases that would be lost without the source.
    """
    transitions = count_transitions(events, ["utm_source"])
    states = _aggregate_states(transitions)
    num_buyers = states.agg(count_sum("direct_wins")).first()[0]
    lost_fraction = col("wins") / max(num_buyers, 1)
    effect = when(
        lost_fraction >= MIN_REMOVAL_EFFECT, least(lost_fraction, lit(1.0))
    ).otherwise(0.0)
    effects = estimate_conversions_through_states(transitions).select(
        "state", effect.alias("removal_effect")
    )
    total_effect = effects.agg(credit_sum("removal_effect")).first()[0]
    credit = col("removal_effect") * (
        num_buyers / total_effect if total_effect else 0.0
    )
    return states.join(effects, "state").select(
        "touch.utm_source", "removal_effect", credit.alias("credit_conversions")
    )


def compute_purchase_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability that a journey through each channel ends in a purchase."""
    transitions = count_transitions(events, CHANNEL_KEY)
    probability = col("chance").alias("purchase_probability")
    states = _aggregate_states(transitions).join(
        compute_conversion_probabilities(transitions), "state"
    )
    return states.select("touch.*", "sessions", "direct_wins", probability)


def _aggregate_states(transitions: DataFrame) -> DataFrame:
    conversions = when(col("target") == WON, col("moves"))
    return transitions.groupBy("state", "touch").agg(
        F.sum("moves").alias("sessions"), count_sum(conversions).alias("direct_wins")
    )
