"""Cluster sensors into operating regions with k-means on their current positions."""

import math
from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, avg, col, lit, struct

from lastknown.functions import sphere
from lastknown.functions.columns import SENSOR_ID
from lastknown.functions.sphere import AXES, point
from lastknown.operators.nearest import LATITUDE, LONGITUDE, filter_valid_positions
from lastknown.session import checkpoint_dataframe, create_small_dataframe
from lastknown.sources.folders import Folder

CENTROID_SCHEMA = "cluster_no int, centre_x double, centre_y double, centre_z double"
MAX_STEPS = 100

# Clustering has converged when every centroid is within this distance of its cluster's mean.
TOLERANCE = 5e-4

Centroid = tuple[float, float, float]


def fit_regions(table: DataFrame, num_regions: int, folder: Folder) -> DataFrame:
    """Save region centroids to ``folder`` and assign a ``cluster_no`` and centroid to sensors with valid positions.

    Positions are points on the unit sphere, so a region may span the antimeridian. No region is empty, and there
    are fewer than ``num_regions`` only if there are fewer distinct positions.
    """
    unit_coordinates = sphere.to_cartesian(col(LATITUDE), col(LONGITUDE), radius=1.0)
    points = checkpoint_dataframe(
        filter_valid_positions(table)
        .withColumns(unit_coordinates)
        .select(SENSOR_ID, *AXES)
    )
    centroids = (
        []
        if points.isEmpty()
        else _fill_empty_regions(points, _fit_k_means(points, num_regions), num_regions)
    )
    rows = [(cluster_no, *centroid) for cluster_no, centroid in enumerate(centroids)]
    create_small_dataframe(table.sparkSession, rows, CENTROID_SCHEMA).coalesce(
        1
    ).write.parquet((folder / "centres").path)
    return assign_regions(points, centroids).drop(*AXES)


def assign_regions(points: DataFrame, centroids: Sequence[Centroid]) -> DataFrame:
    """Add the cluster number and coordinates of the nearest centroid to each point."""
    candidates = [
        struct(
            sphere.euclidean_distance(
                point(), [lit(coordinate) for coordinate in centroid]
            ).alias("distance"),
            lit(cluster_no).alias("cluster_no"),
            *(
                lit(coordinate).alias(f"centre_{axis}")
                for axis, coordinate in zip(AXES, centroid)
            ),
        )
        for cluster_no, centroid in enumerate(centroids or [(0.0, 0.0, 0.0)])
    ]
    nearest = points.withColumn("_nearest", array_min(array(*candidates)))
    return nearest.select(*points.columns, "_nearest.*").drop("distance")


def _fit_k_means(points: DataFrame, num_regions: int) -> list[Centroid]:
    features = points.select(array_to_vector(array(*AXES)).alias("features"))
    model = KMeans(k=num_regions, seed=0, maxIter=MAX_STEPS, tol=TOLERANCE / 5).fit(
        features
    )
    return [tuple(centroid.tolist()) for centroid in model.clusterCenters()]


def _fill_empty_regions(
    points: DataFrame, centroids: list[Centroid], num_regions: int
) -> list[Centroid]:
    """Replace any empty clusters left by MLlib by splitting the widest ones, then iterate until convergence."""
    for _ in range(MAX_STEPS):
        clusters = (
            assign_regions(points, centroids)
            .groupBy("cluster_no")
            .agg(
                array(*map(avg, AXES)).alias("mean"),
                F.min(array(*AXES)).alias("one_end"),
                F.max(array(*AXES)).alias("other_end"),
            )
            .collect()
        )
        clusters.sort(
            key=lambda row: (-math.dist(row.one_end, row.other_end), row.cluster_no)
        )
        to_split = [
            row
            for row in clusters[: num_regions - len(clusters)]
            if row.one_end != row.other_end
        ]
        if not to_split and all(
            math.dist(row.mean, centroids[row.cluster_no]) <= TOLERANCE
            for row in clusters
        ):
            return [
                centroids[cluster_no]
                for cluster_no in sorted(row.cluster_no for row in clusters)
            ]
        centroids = [
            tuple(endpoint)
            for row in to_split
            for endpoint in (row.one_end, row.other_end)
        ]
        centroids += [tuple(row.mean) for row in clusters[len(to_split) :]]
    raise RuntimeError(f"the regions did not settle within {MAX_STEPS} steps")
