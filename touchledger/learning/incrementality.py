"""Estimate the incremental purchases caused by each paid source.

A user is exposed at their first visit through the source. That visit is compared with unpaid visits
of users not yet exposed to it who share the same pre-exposure covariates: week, visit number, prior
purchases and customer profile (risk-set matching). The outcome is the number of purchases from the
visit to the end of the data, per day observed.

The estimate is observational. Confounding not captured by the strata is attributed to the source,
and controls who are exposed later cause the effect to be underestimated.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_list,
    count,
    datediff,
    explode,
    floor,
    lit,
    log2,
    sqrt,
    struct,
    to_json,
    when,
)

from touchledger.functions.channels import DIRECT
from touchledger.functions.metrics import (
    count_sum,
    credit_sum,
    is_purchase,
    safe_divide,
)
from touchledger.functions.text import normalise_text
from touchledger.functions.times import week_start
from touchledger.learning.segments import get_latest_profiles
from touchledger.operators import journeys
from touchledger.operators.joins import as_lookup
from touchledger.runtime import checkpoint

UNPAID_MEDIA = (DIRECT, "organic")

_AGE_BAND_YEARS = 20
_MIN_CONTROLS = 2
_Z_SCORE_95 = 1.96
# Aggregates over visits: visit count, purchases, squared purchases and days observed.
_SUM_COLUMNS = ("n", "y", "squares", "days")


def estimate_incremental_purchases(
    events: DataFrame, campaign_export: DataFrame
) -> DataFrame:
    """Return observed, counterfactual and incremental purchases per paid source.

    Estimates cover only ``matched_users``, the exposed users with enough unexposed controls.
    ``incremental_low`` and ``incremental_high`` bound a 95% confidence interval.
    """
    profiles = get_latest_profiles(campaign_export).withColumnRenamed(
        "customer_id", "user_id"
    )
    visits = _build_visit_features(events).join(as_lookup(profiles), "user_id", "left")
    is_exposure = col("source").isNotNull()
    purchases = col("purchases")
    # Count each unpaid visit under a null source to get the stratum's control totals, and under
    # each source the user was already exposed to, so it can be subtracted from that source's controls.
    source_keys = when(is_exposure, array("source")).otherwise(
        array_append("met", None)
    )
    agg_exprs = count("*"), F.sum(purchases), F.sum(purchases**2), F.sum("days")
    sums_struct = struct(
        *[expr.alias(name) for name, expr in zip(_SUM_COLUMNS, agg_exprs)]
    )
    stratum_sums = checkpoint(
        visits.withColumn("utm_source", explode(source_keys))
        .groupBy(
            _stratum_key().alias("stratum"),
            "utm_source",
            is_exposure.alias("is_exposure"),
        )
        .agg(sums_struct.alias("sums"))
    )

    def select_sums(condition: Column, name: str, *keys: str) -> DataFrame:
        return stratum_sums.where(condition).select(
            "stratum", *keys, col("sums").alias(name)
        )

    exposed = col("is_exposure")
    return _aggregate_strata(
        select_sums(exposed, "exposed", "utm_source")
        .join(select_sums(col("utm_source").isNull(), "unpaid"), "stratum", "left")
        .join(
            select_sums(~exposed, "met_before", "utm_source"),
            ["stratum", "utm_source"],
            "left",
        )
    )


def _build_visit_features(events: DataFrame) -> DataFrame:
    """Build covariates and outcomes for unpaid visits and first visits via each paid ``source``."""
    # Normalise source names so users exposed under another spelling are not treated as unexposed.
    paid_source = when(
        ~col("utm_medium").isin(*UNPAID_MEDIA), normalise_text(col("utm_source"))
    )
    # A click on another source's ad starts a new visit even if the campaign name is the same.
    tagged_events = events.withColumn("source", paid_source).withColumn(
        "utm_campaign", to_json(struct("source", "utm_campaign"))
    )
    last_day = events.agg(F.max("event_ts").cast("date")).first()[0]
    source = col("source")
    visit_number = col("touches")
    is_first_exposure = source.isNotNull() & (visit_number == col("first_number"))
    return (
        journeys.from_events(tagged_events, ["source"], converts=is_purchase())
        .where(journeys.is_touch_step())
        .with_columns(source=col("touch.source"))
        .attach(["source"], first_number=F.min(visit_number))
        .where(source.isNull() | is_first_exposure)
        .attach(
            firsts=collect_list(when(is_first_exposure, struct(source, visit_number)))
        )
        .rows()
        .select(
            "user_id",
            "event_ts",
            source,
            visit_number.alias("visit"),
            F.filter("firsts", lambda exposure: exposure["touches"] < visit_number)[
                "source"
            ].alias("met"),
            col("converted").alias("earlier_purchases"),
            (col("conversions") - col("converted")).alias("purchases"),
            (datediff(lit(last_day), col("event_ts").cast("date")) + 1).alias("days"),
        )
    )


def _stratum_key() -> Column:
    """Build the key that visits are matched on. A missing profile is its own category."""
    return struct(
        week_start(col("event_ts")).alias("week"),
        "visit",
        (col("earlier_purchases") > 0).alias("has_bought"),
        floor(col("age") / _AGE_BAND_YEARS).alias("age"),
        floor(log2("income")).alias("income"),
        (col("previous_purchases") > 0).alias("bought_before"),
    )


def _aggregate_strata(strata: DataFrame) -> DataFrame:
    """Aggregate stratum totals into an incrementality estimate per source."""
    exposed_n, exposed_y, exposed_sum_sq, exposed_days = (
        col("exposed")[name] for name in _SUM_COLUMNS
    )
    control_n, control_y, control_sum_sq, control_days = (
        col("unpaid")[name] - coalesce(col("met_before")[name], lit(0))
        for name in _SUM_COLUMNS
    )
    scale = exposed_days / control_days
    pooled_variance = (
        exposed_sum_sq
        + control_sum_sq
        - (exposed_y + control_y) ** 2 / (exposed_n + control_n)
    ) / (exposed_n + control_n - 1)

    def when_matched(value: Column) -> Column:
        return when(control_n >= _MIN_CONTROLS, value)

    source_totals = strata.groupBy("utm_source").agg(
        F.sum(exposed_n).alias("exposed_users"),
        count_sum(when_matched(exposed_n)).alias("matched_users"),
        count_sum(when_matched(exposed_y)).alias("purchases"),
        credit_sum(when_matched(control_y * scale)).alias("expected_purchases"),
        sqrt(
            credit_sum(
                when_matched(pooled_variance * (exposed_n + control_n * scale**2))
            )
        ).alias("error"),
    )
    incremental = col("purchases") - col("expected_purchases")
    margin = _Z_SCORE_95 * col("error")
    return source_totals.withColumns(
        {
            "incremental_purchases": incremental,
            "incremental_low": incremental - margin,
            "incremental_high": incremental + margin,
            "lift": safe_divide(incremental, "expected_purchases"),
        }
    ).drop("error")
