"""Driver segmentation using k-means clustering on career statistics."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lapledger import scratch
from lapledger.functions import all_not_null
from lapledger.plans import facts
from lapledger.session import run_concurrently
from lapledger.sources.tables import Source, read_tables

N_RESTARTS = 3
"""K-means can converge to a poor local optimum, so the lowest-cost of this many runs is kept."""

# Effectively unlimited: every iteration lowers the cost, so the centroids always converge.
_KMEANS_MAX_ITER = 2**31 - 1


def driver_segments(
    spark: SparkSession, source: Source, n_segments: int = 5, seed: int = 42
) -> DataFrame:
    """Cluster drivers into ``n_segments`` segments by experience, success and reliability.

    K-means runs on the standardized podium rate, finish rate and logarithm of the number of
    results. Segments are numbered in ascending order of podium rate.
    """
    results, statuses = read_tables(spark, source, "results", "finish_statuses")
    n_results = F.count("*")
    career_stats = scratch.materialize(
        results.filter(all_not_null("driver_id"))
        .join(statuses, "status_id", "left")
        .groupBy("driver_id")
        .agg(
            n_results.alias("n_results"),
            (F.count_if(facts.is_podium(facts.position())) / n_results).alias(
                "podium_rate"
            ),
            (F.count_if(F.col("category") == "finished") / n_results).alias(
                "finish_rate"
            ),
        )
    )
    features = _standardize_features(
        career_stats, [F.col("podium_rate"), F.col("finish_rate"), F.log("n_results")]
    )
    centroids = _fit_centroids(
        career_stats.groupBy(F.array(features).alias("point")).count(), n_segments, seed
    )
    return career_stats.withColumn(
        "segment", _nearest_centroid_index(features, sorted(centroids))
    )


def _standardize_features(df: DataFrame, features: list[Column]) -> list[Column]:
    """Scale each feature to zero mean and unit variance; constant features become 0."""
    moments = df.select(
        [F.struct(F.avg(feature), F.stddev_pop(feature)) for feature in features]
    ).first()
    return [
        (feature - mean) / stddev if stddev else F.lit(0.0)
        for feature, (mean, stddev) in zip(features, moments, strict=True)
    ]


def _fit_centroids(points: DataFrame, k: int, seed: int) -> list[list[float]]:
    """Fit k-means to distinct points weighted by ``count`` and return the centroids.

    If there are at most ``k`` points, each is its own centroid.
    """
    sample_points = [row.point for row in points.take(k + 1)]
    if len(sample_points) <= k:
        return sample_points
    train_df = points.withColumn("features", array_to_vector("point"))

    def fit_model(run_index: int) -> KMeansModel:
        kmeans = KMeans(k=k, weightCol="count", seed=seed + run_index, initSteps=3)
        return kmeans.setMaxIter(_KMEANS_MAX_ITER).fit(train_df)

    models = run_concurrently(points.sparkSession, fit_model, range(N_RESTARTS))
    best_model = min(models, key=lambda model: model.summary.trainingCost)
    return [centroid.tolist() for centroid in best_model.clusterCenters()]


def _nearest_centroid_index(
    point: list[Column], centroids: list[list[float]]
) -> Column:
    squared_distances = (
        sum((a - b) ** 2 for a, b in zip(point, centroid, strict=True))
        for centroid in centroids
    )
    distances = F.array(*squared_distances).cast("array<double>")
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
