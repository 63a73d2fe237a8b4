"""Purchase propensity model for contacts in the campaign export."""

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, avg, col, concat_ws, count, count_if, lit

from touchledger.functions import channels
from touchledger.functions.text import field, normalise_text, read_flag, read_number
from touchledger.learning.evaluation import area_under_roc
from touchledger.learning.scaling import NO_LIMIT, compute_z_scores, clip_outliers
from touchledger.operators.canonical import contact_channel
from touchledger.runtime import checkpoint, repartition_small_scan

HOLD_OUT_EVERY = 5

NUMERIC_FEATURES = (
    "age",
    "income",
    "previous_purchases",
    "loyalty_points",
    "ad_spend_amount",
    "click_through_rate",
    "conversion_rate",
    "website_visits",
    "pages_per_visit",
    "time_on_site",
    "social_shares",
    "email_opens",
    "email_clicks",
)
RAW_CATEGORICAL_FEATURES = ("gender", "advertising_platform", "advertising_tool")
CATEGORICAL_FEATURES = ("source", "campaign", *RAW_CATEGORICAL_FEATURES)

# Regularisation carries the weight of this many rows, so its effect shrinks as the data grows.
_PRIOR_LINES = 30
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class HoldoutMetrics:
    """Evaluation metrics for the holdout set. Undefined metrics are None."""

    lines: int
    area_under_roc: float | None
    mean_score: float | None
    purchase_rate: float | None


def score_contacts(campaign_export: DataFrame) -> DataFrame:
    """Predict each row's purchase probability with a logistic regression.

    Every fifth row is marked ``held_out``: it is scored but excluded from training.
    """
    contacts = checkpoint(
        repartition_small_scan(campaign_export, "line_no").select(
            "line_no",
            (col("line_no") % HOLD_OUT_EVERY == 0).alias("held_out"),
            read_flag(col("conversion_flag")).alias("purchased"),
            *[read_number(col(name)).alias(name) for name in NUMERIC_FEATURES],
            channels.utm_source(contact_channel()).alias("source"),
            channels.utm_campaign(field("campaign_type")).alias("campaign"),
            *[
                normalise_text(field(name)).alias(name)
                for name in RAW_CATEGORICAL_FEATURES
            ],
        )
    )
    is_train = ~col("held_out")
    counts = contacts.where(is_train).agg(count("*"), count_if("purchased"))
    num_rows, num_purchases = counts.first()
    if num_purchases in (0, num_rows):
        scored_df = contacts.withColumn(
            "score", lit((num_purchases + 1) / (num_rows + 2))
        )
    else:
        features_df = checkpoint(_build_features(contacts, is_train))
        estimator = LogisticRegression(
            regParam=_PRIOR_LINES / num_rows,
            standardization=False,
            tol=_TOLERANCE,
            maxIter=NO_LIMIT,
        )
        predictions = estimator.fit(features_df.where(is_train)).transform(features_df)
        scored_df = predictions.withColumn("score", vector_to_array("probability")[1])
    return scored_df.select("line_no", "held_out", "purchased", "score")


def evaluate_holdout(scored_df: DataFrame) -> HoldoutMetrics:
    """Evaluate the output of ``score_contacts`` on the holdout set."""
    holdout_df = scored_df.where("held_out")
    rate_expr = avg(col("purchased").cast("int"))
    num_rows, mean_score, purchase_rate = holdout_df.agg(
        count("*"), avg("score"), rate_expr
    ).first()
    auc = area_under_roc(holdout_df, col("score"), col("purchased"))
    return HoldoutMetrics(num_rows, auc, mean_score, purchase_rate)


def _build_features(contacts: DataFrame, is_train: Column) -> DataFrame:
    """Build features and labels, mean-imputing numeric values and one-hot encoding categories."""
    clipped_df = contacts.withColumns(
        clip_outliers(contacts.where(is_train), NUMERIC_FEATURES)
    )
    scaled_df = clipped_df.withColumns(
        compute_z_scores(clipped_df.where(is_train), NUMERIC_FEATURES)
    )
    tags = array(*[concat_ws("=", lit(name), name) for name in CATEGORICAL_FEATURES])
    tagged_df = scaled_df.fillna(0.0, NUMERIC_FEATURES).withColumn("tags", tags)
    vectorizer = CountVectorizer(inputCol="tags", outputCol="kinds", vocabSize=NO_LIMIT)
    assembler = VectorAssembler(
        inputCols=[*NUMERIC_FEATURES, "kinds"], outputCol="features"
    )
    features_df = assembler.transform(
        vectorizer.fit(tagged_df.where(is_train)).transform(tagged_df)
    )
    label = col("purchased").cast("double").alias("label")
    return features_df.select("line_no", "held_out", "purchased", "features", label)
