"""k-means with two guarantees that MLlib lacks: no empty clusters, and converged assignments."""

import json
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Point = Sequence[float]


class ClusteringResult(NamedTuple):
    """Points with `cluster`, `cluster_size` and `distance` to the centroid, plus each cluster's size and centroid."""

    points: DataFrame
    sizes: list[int]
    means: list[Point]


def _squared_distances(vector_col: str, centers: Sequence[Point]) -> Column:
    def squared_distance_to(center: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, center, lambda a, b: (a - b) * (a - b))
        return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)

    return F.transform(
        F.from_json(F.lit(json.dumps(centers)), "array<array<double>>"),
        squared_distance_to,
    )


def _assign_clusters(
    points: DataFrame, vector_col: str, centers: Sequence[Point]
) -> ClusteringResult:
    """Assign each point to its nearest center, dropping empty clusters."""
    assigned = points.withColumn(
        "_squares", _squared_distances(vector_col, centers)
    ).withColumn(
        "cluster", F.array_position("_squares", F.array_min("_squares")).cast("int") - 1
    )
    mean = F.array(*[F.avg(F.col(vector_col)[dim]) for dim in range(len(centers[0]))])
    cluster_stats = sorted(
        assigned.groupBy("cluster")
        .agg(F.count("*").alias("size"), mean.alias("mean"))
        .collect()
    )
    if len(cluster_stats) < len(centers):
        return _assign_clusters(
            points, vector_col, [centers[row.cluster] for row in cluster_stats]
        )
    sizes = [row.size for row in cluster_stats]
    means = [row.mean for row in cluster_stats]
    with_distances = (
        assigned.withColumn("_squares", _squared_distances(vector_col, means))
        .withColumn("cluster_size", F.get(F.lit(sizes), "cluster").cast("long"))
        .withColumn("distance", F.sqrt(F.get("_squares", "cluster")))
    )
    return ClusteringResult(with_distances, sizes, means)


def k_means(
    points: DataFrame,
    vector_col: str,
    k: int,
    *,
    tolerance: float = 0.005,
    seed: int = 0
) -> ClusteringResult:
    """Cluster the arrays in `vector_col` into `k` clusters, or one per distinct point if there are fewer.

    MLlib fits the initial centers. Refinement continues only while a cluster is missing or the fraction of
    points strictly closer to another centroid exceeds `tolerance`. A missing cluster is seeded with the point
    farthest from its centroid. Each iteration lowers the total squared distance, so the loop terminates.
    `points` is read many times and should be materialized.
    """
    if points.isEmpty():
        output_columns = {
            "cluster": F.lit(0),
            "cluster_size": F.lit(0).cast("long"),
            "distance": F.lit(0.0),
        }
        return ClusteringResult(points.withColumns(output_columns), [], [])
    features = points.select(array_to_vector(F.col(vector_col)).alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=100, tol=1e-3).fit(features)
    centers = [center.tolist() for center in model.clusterCenters()]
    while True:
        result = _assign_clusters(points, vector_col, centers)
        n_misassigned, (max_distance, farthest_point) = result.points.agg(
            F.count_if(F.sqrt(F.array_min("_squares")) < F.col("distance")),
            F.max(F.struct("distance", vector_col)),
        ).first()
        if len(result.means) < k and max_distance > 1e-12:
            centers = [*result.means, farthest_point]
        elif n_misassigned > tolerance * sum(result.sizes):
            centers = result.means
        else:
            return result._replace(points=result.points.drop("_squares"))
