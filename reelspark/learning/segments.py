"""User segmentation by genre preference."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, avg, col, sqrt, when, zip_with

from reelspark.functions.numbers import array_sum
from reelspark.operators.joins import by_size, skew_join
from reelspark.sources.scratch import stage
from reelspark.sources.tables import create_literal_table


def cluster_user_tastes(tastes: DataFrame, k: int = 10, seed: int = 1) -> DataFrame:
    """Return each user's k-means ``cluster_id`` and ``distance`` to that cluster's centroid."""
    tastes = stage(tastes.select("user_id", "tag", "weight"))
    # One dimension per genre. The tag dictionary bounds their number, so collecting is safe.
    genres = sorted(row.tag for row in tastes.select("tag").distinct().collect())
    if not genres:
        schema = "user_id bigint, cluster_id int, distance double"
        return create_literal_table(tastes.sparkSession, [], schema)

    weights = (
        F.sum(when(col("tag") == tag, col("weight")).otherwise(0.0)) for tag in genres
    )
    by_user = by_size(tastes, "user_id").groupBy("user_id")
    points = stage(by_user.agg(array(*weights).alias("point")))
    points = points.withColumn("features", array_to_vector("point"))
    # The block solver fails when there are fewer than k distinct points.
    kmeans = KMeans(
        k=k, seed=seed, maxIter=20, tol=0.02, solver="row", predictionCol="cluster_id"
    )
    assignments = kmeans.fit(points).transform(points)

    dims = range(len(genres))
    centroid = array(*(avg(col("point")[dim]) for dim in dims))
    centroids = stage(assignments.groupBy("cluster_id").agg(centroid.alias("mean")))
    squared_diffs = zip_with("point", "mean", lambda x, y: (x - y) ** 2)
    distance = sqrt(array_sum(squared_diffs))
    with_centroids = skew_join(assignments, centroids, "cluster_id", "left")
    return with_centroids.select("user_id", "cluster_id", distance.alias("distance"))
