"""Cluster images by their dimensions to distinguish icons and profile pictures from ad creatives.

Shapes are clustered with weighted k-means on log width and log height. Centroids are initialised from the most
common shapes, since platforms prescribe a few sizes. Spark ML's KMeans does not accept initial centroids, and
its random initialisation depends on partitioning, so the algorithm is implemented with DataFrame aggregations.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adtrove.functions.names import IMAGE
from adtrove.functions.text import parse_height, parse_width
from adtrove.session import checkpoint

N_CLUSTERS = 8

# K-means has converged when no centroid moves further than this in log space, about 0.1% of its width or height.
TOLERANCE = 1e-3

Centroid = tuple[float, float]


def image_shapes(inventory: DataFrame) -> DataFrame:
    """Count the distinct image files for each width and height."""
    images = inventory.filter((F.col("type") == IMAGE) & F.col("file_name").isNotNull())
    return (
        images.groupBy(
            parse_width("dims").alias("width"), parse_height("dims").alias("height")
        )
        .agg(F.count_distinct("file_name").alias("n_files"))
        .filter((F.col("width") > 0) & (F.col("height") > 0))
    )


def cluster_shapes(shapes: DataFrame, n_clusters: int = N_CLUSTERS) -> DataFrame:
    """Add the cluster id and centroid, as (ln width, ln height), to each row of `image_shapes`."""
    points = checkpoint(shapes.withColumns({"x": F.ln("width"), "y": F.ln("height")}))
    most_common = points.orderBy(F.desc("n_files"), "width", "height").take(n_clusters)
    centroids = [(point.x, point.y) for point in most_common] or [(0.0, 0.0)]
    while True:
        clusters = points.groupBy(_nearest_centroid(centroids)["cluster_id"]).agg(
            _weighted_mean("x"), _weighted_mean("y")
        )
        # Empty clusters are dropped.
        new_centroids = [(x, y) for _, x, y in sorted(clusters.collect())] or centroids
        if (
            len(new_centroids) == len(centroids)
            and max(map(math.dist, new_centroids, centroids)) <= TOLERANCE
        ):
            return points.withColumn("nearest", _nearest_centroid(centroids)).select(
                *shapes.columns, "nearest.*"
            )
        centroids = new_centroids


def _nearest_centroid(centroids: list[Centroid]) -> Column:
    def build_candidate(centroid: Column, cluster_id: Column) -> Column:
        x, y = centroid[0], centroid[1]
        distance = F.hypot(F.col("x") - x, F.col("y") - y).alias("distance")
        return F.struct(
            distance,
            cluster_id.alias("cluster_id"),
            x.alias("centre_x"),
            y.alias("centre_y"),
        )

    # Pass the centroids as a single literal so that Spark need not recompile the stage when they change.
    candidates = F.transform(
        F.from_json(F.lit(json.dumps(centroids)), "array<array<double>>"),
        build_candidate,
    )
    return F.array_min(candidates).dropFields("distance")


def _weighted_mean(column: str) -> Column:
    # Decimal sums do not depend on row order, which keeps the clustering deterministic.
    total = F.sum(F.col(column).cast("decimal(14, 12)") * F.col("n_files"))
    return total.cast("double") / F.sum("n_files")
