"""Measure how exposure to sources and campaigns is associated with purchasing."""

import math

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    collect_set,
    explode,
    size,
    sort_array,
    when,
)

from touchledger.functions.metrics import count_sum, is_purchase, is_trackable
from touchledger.operators.histories import Histories
from touchledger.operators.joins import as_lookup
from touchledger.operators.journeys import until_first_purchase
from touchledger.runtime import checkpoint, get_shuffle_partitions, create_small_df

COEFFICIENT_PENALTY = 0.0005
MIN_SUPPORT_PERCENT = 1
MIN_BUYERS = 3


def estimate_source_odds_ratios(
    events: DataFrame, penalty: float = COEFFICIENT_PENALTY
) -> DataFrame:
    """Estimate the purchase odds ratio of exposure to each source, controlling for the others.

    A logistic regression minimises the mean log loss plus ``penalty`` times the squared
    coefficients. Users with the same sources and outcome form one weighted example, so the fit
    runs over distinct journeys instead of all users.
    """
    users = until_first_purchase(events, ["utm_source"]).map(
        lambda df: df.groupBy("user_id", "buyer").agg(
            sort_array(collect_set("touch.utm_source")).alias("sources")
        )
    )
    examples = checkpoint(users.rows().groupBy("sources", "buyer").count())
    exposure = (
        examples.withColumn("utm_source", explode("sources"))
        .groupBy("utm_source")
        .agg(
            F.sum("count").alias("users"),
            count_sum(when(col("buyer"), col("count"))).alias("buyers"),
        )
        .toArrow()
        .sort_by("utm_source")
        .to_pydict()
    )
    coefficients = _fit_logistic(examples, exposure["utm_source"], penalty)
    schema = "utm_source string, users long, buyers long, odds_ratio double"
    return create_small_df(
        events.sparkSession, schema, **exposure, odds_ratio=np.exp(coefficients)
    )


def _fit_logistic(
    examples: DataFrame, sources: list[str], penalty: float
) -> np.ndarray:
    if not sources or examples.select("buyer").distinct().count() < 2:
        return np.zeros(len(sources))
    vectorizer = CountVectorizerModel.from_vocabulary(sources, "sources", "features")
    train_df = vectorizer.transform(examples).withColumn(
        "label", col("buyer").cast("double")
    )
    # Spark halves the L2 penalty, so regParam is doubled. The fit runs to the limit of double
    # precision, which the optimiser may log as a failed line search.
    estimator = LogisticRegression(
        regParam=2 * penalty,
        standardization=False,
        weightCol="count",
        tol=1e-14,
        maxIter=1000,
    )
    return estimator.fit(train_df).coefficients.toArray()


def find_frequent_campaign_sets(
    events: DataFrame,
    min_support_percent: float = MIN_SUPPORT_PERCENT,
    min_buyers: int = MIN_BUYERS,
) -> DataFrame:
    """Mine frequent itemsets from the campaigns that buyers saw up to their first purchase.

    A set must be shared by at least ``min_support_percent`` percent of all buyers and by at least
    ``min_buyers`` buyers.
    """
    exposures = checkpoint(_collect_pre_purchase_campaigns(events))
    num_buyers = exposures.select("user_id").distinct().count()
    min_count = max(min_buyers, math.ceil(num_buyers * min_support_percent / 100))
    # Keep only individually frequent campaigns to bound the basket size.
    frequent_campaigns = (
        exposures.groupBy("utm_campaign").count().where(col("count") >= min_count)
    )
    frequent_exposures = exposures.join(
        as_lookup(frequent_campaigns), "utm_campaign", "semi"
    )
    baskets = checkpoint(
        frequent_exposures.groupBy("user_id").agg(
            collect_list("utm_campaign").alias("items")
        )
    )
    fp_growth = FPGrowth(
        minSupport=(min_count - 0.5) / max(baskets.count(), min_count),
        numPartitions=get_shuffle_partitions(events.sparkSession),
    )
    return fp_growth.fit(baskets).freqItemsets.select(
        array_join(sort_array("items"), " + ").alias("campaigns"),
        size("items").alias("set_size"),
        col("freq").alias("buyers"),
        (col("freq") / max(num_buyers, 1)).alias("support"),
    )


def _collect_pre_purchase_campaigns(events: DataFrame) -> DataFrame:
    """Return each buyer's distinct campaigns up to their first purchase.

    Null campaigns are kept so that every buyer has a row.
    """
    event_ts = col("event_ts")
    relevant_events = events.where(
        is_trackable() & (col("utm_campaign").isNotNull() | is_purchase())
    )
    first_exposures = relevant_events.groupBy("user_id", "utm_campaign").agg(
        F.min(event_ts).alias("met"),
        F.min(when(is_purchase(), event_ts)).alias("bought"),
    )
    exposures = (
        Histories.of(checkpoint(first_exposures))
        .attach(first_purchase=F.min("bought"))
        .rows()
    )
    return exposures.where(col("met") <= col("first_purchase")).select(
        "user_id", "utm_campaign"
    )
