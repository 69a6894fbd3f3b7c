"""User segmentation with k-means, as an alternative to rule-based segments."""

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelwise.models.als import is_learnable
from reelwise.schemas import SEED
from reelwise.scratch import materialize

_FEATURES = ["avg_rating", "rating_count"]


def kmeans_segments(features: DataFrame, k: int = 3, seed: int = SEED) -> DataFrame:
    """Add `cluster` by running k-means on the users' standardized `avg_rating` and `rating_count`.

    Users whose average is invalid for training (e.g. infinite) get a null cluster.
    """
    features = materialize(features)
    is_valid = is_learnable("avg_rating")
    invalid_users = features.filter(~is_valid).withColumn("cluster", F.lit(None))
    return _cluster(features.filter(is_valid), k, seed).unionByName(invalid_users)


def _cluster(features: DataFrame, k: int, seed: int) -> DataFrame:
    if features.select(_FEATURES).distinct().count() < 2:
        # Clustering needs at least two distinct points, and MLlib fails with a single centroid.
        return features.withColumn("cluster", F.lit(0))
    stages = [
        VectorAssembler(inputCols=_FEATURES, outputCol="point"),
        StandardScaler(inputCol="point", outputCol="standardized", withMean=True),
        # Use extra initialization steps: an extreme outlier, such as a shared account, consumes a whole step.
        KMeans(
            featuresCol="standardized",
            predictionCol="cluster",
            k=k,
            seed=seed,
            initSteps=5,
            maxIter=200,
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features)
        .transform(features)
        .select(*features.columns, "cluster")
    )
