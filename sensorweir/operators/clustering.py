"""K-means refined to convergence, with no empty clusters and distances to exact cluster means."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, sqrt, struct

from sensorweir.session import checkpointed

Centre = Sequence[float]

_DISTANCE_EPSILON = 1e-12


def with_clusters(
    df: DataFrame,
    features: Sequence[str],
    k: int,
    tolerance: float = 0.004,
    seed: int = 0,
) -> DataFrame:
    """Add each row's `cluster` and its `distance` to that cluster's mean.

    No other cluster's mean is nearer by more than twice the `tolerance`. All `k` clusters are
    non-empty unless there are fewer than `k` distinct feature vectors.
    """
    df = checkpointed(df)
    if df.isEmpty():
        centres = means = [[0.0] * len(features)]
    else:
        vectors = df.select(array_to_vector(array(*features)).alias("features"))
        model = KMeans(k=k, seed=seed, tol=tolerance, maxIter=100).fit(vectors)
        initial_centres = sorted(centre.tolist() for centre in model.clusterCenters())
        centres, means = _refine_centres(df, features, initial_centres, k, tolerance)
    distances = array(*[_euclidean_distance(features, mean) for mean in means])
    assigned = df.withColumn("cluster", _nearest_centre(features, centres).cluster)
    return assigned.withColumn("distance", distances[col("cluster")])


def _refine_centres(
    df: DataFrame,
    features: Sequence[str],
    centres: list[Centre],
    k: int,
    tolerance: float,
) -> tuple[list[Centre], list[Centre]]:
    """Run Lloyd's algorithm to convergence and return the centres and their cluster means.

    MLlib may stop early or leave a cluster empty. An empty cluster is reinitialised at the row
    farthest from its assigned centre. One iteration is usually enough to confirm convergence.
    """
    while True:
        assigned = df.withColumn("nearest", _nearest_centre(features, centres))
        clusters = assigned.groupBy("nearest.cluster").agg(
            array(*[avg(feature) for feature in features]).alias("mean"),
            F.max(struct("nearest.distance", array(*features).alias("row"))).alias(
                "farthest"
            ),
        )
        cluster_stats = sorted(clusters.take(k))
        means = [cluster.mean for cluster in cluster_stats]
        farthest = max(cluster.farthest for cluster in cluster_stats)
        if len(means) < k and farthest.distance > _DISTANCE_EPSILON:
            centres = [*means, farthest.row]
        elif (
            len(means) < len(centres) or max(map(math.dist, centres, means)) > tolerance
        ):
            centres = means
        else:
            return centres, means


def _euclidean_distance(features: Sequence[str], centre: Centre) -> Column:
    return sqrt(sum((col(name) - value) ** 2 for name, value in zip(features, centre)))


def _nearest_centre(features: Sequence[str], centres: Sequence[Centre]) -> Column:
    candidates = [
        struct(
            _euclidean_distance(features, centre).alias("distance"),
            lit(cluster_id).alias("cluster"),
        )
        for cluster_id, centre in enumerate(centres)
    ]
    return array_min(array(*candidates))
