"""K-means customer segmentation that is deterministic across runs and input partitionings.

MLlib initialises with k-means|| over all customers and iterates until the centroids converge. Its
sampling depends on row order, so the input is first repartitioned and sorted by customer id.
"""

import math
from functools import partial, reduce
from operator import add

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, lit, max_by, sqrt

from touchledger.functions.text import field, read_number
from touchledger.learning.scaling import NO_LIMIT, compute_z_scores
from touchledger.runtime import checkpoint, run_concurrently

PROFILE_COLUMNS = (
    "age",
    "income",
    "website_visits",
    "previous_purchases",
    "loyalty_points",
)
NUM_SEGMENTS = 4

_NUM_INITS = 4
# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 2e-3
_CUSTOMERS_PER_TASK = 500_000


def get_latest_profiles(export: DataFrame) -> DataFrame:
    """Return each customer's latest record in which all ``PROFILE_COLUMNS`` parse as numbers."""
    numeric_columns = [read_number(col(name)).alias(name) for name in PROFILE_COLUMNS]
    parsed = export.select(
        field("customer_id").alias("customer_id"), "line_no", *numeric_columns
    )
    latest = [max_by(name, "line_no").alias(name) for name in PROFILE_COLUMNS]
    return (
        parsed.dropna()
        .groupBy("customer_id")
        .agg(F.max("line_no").alias("line_no"), *latest)
    )


def segment_customers(export: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Return each customer's segment and their standardised profile's distance to its centroid."""
    profiles = checkpoint(get_latest_profiles(export))
    scaled = profiles.withColumns(compute_z_scores(profiles, PROFILE_COLUMNS))
    assigned = scaled.withColumn("segment", lit(0))
    if num_segments > 1 and (num_customers := profiles.count()):
        assigned = _assign_clusters(
            scaled, num_segments, math.ceil(num_customers / _CUSTOMERS_PER_TASK)
        )
    centroids = assigned.groupBy("segment").agg(
        array(*map(avg, PROFILE_COLUMNS)).alias("mean")
    )
    squared_diffs = [
        (col(name) - col("mean")[i]) ** 2 for i, name in enumerate(PROFILE_COLUMNS)
    ]
    distance = sqrt(reduce(add, squared_diffs)).alias("distance")
    return assigned.join(centroids, "segment").select(
        "customer_id", "line_no", "segment", distance
    )


def _assign_clusters(
    df: DataFrame, num_segments: int, num_partitions: int
) -> DataFrame:
    """Add a ``segment`` column using the lowest-cost model of several initialisations."""
    partitioned = df.repartition(num_partitions, "customer_id").sortWithinPartitions(
        "customer_id"
    )
    train_df = checkpoint(
        partitioned.withColumn("features", array_to_vector(array(*PROFILE_COLUMNS)))
    )
    # Each initialisation step finds another distinct point, even when one outlier dominates.
    params = {
        "k": num_segments,
        "initSteps": num_segments + 1,
        "tol": _TOLERANCE,
        "maxIter": NO_LIMIT,
    }
    estimators = [
        KMeans(seed=seed, predictionCol="segment", **params)
        for seed in range(_NUM_INITS)
    ]
    models = run_concurrently(
        df.sparkSession, *[partial(kmeans.fit, train_df) for kmeans in estimators]
    )
    # Equivalent solutions differ by rounding error, which must not decide the cluster numbering.
    best_model = min(
        models, key=lambda model: float(f"{model.summary.trainingCost + 1:.9e}")
    )
    return best_model.transform(train_df)
