"""K-means clustering of daily load shapes across all areas."""

from typing import NamedTuple

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from wattlake.analytics.generation import non_null_observations
from wattlake.catalog import TOTAL_CONSUMPTION
from wattlake.functions.sql import exprs
from wattlake.functions.time import HOURS_PER_DAY, hour_of_day
from wattlake.operators.versions import HOURS
from wattlake.session import materialize, write_table

_MAX_ITERATIONS = 200
_MAX_INIT_ATTEMPTS = 8


class Clustering(NamedTuple):
    """Cluster assignments per day and one centroid row per cluster."""

    days: DataFrame
    centres: DataFrame


def daily_shapes(observations: DataFrame) -> DataFrame:
    """Compute `avg_mw` and `shape` (the 24 hourly loads divided by it) for each complete day of positive load."""
    hourly_load_exprs = ", ".join(
        f"max(value) FILTER (WHERE hour = {hour})" for hour in HOURS
    )
    return (
        non_null_observations(observations, [TOTAL_CONSUMPTION])
        .where("value > 0")
        .selectExpr("*", f"{hour_of_day()} AS hour")
        .groupBy("area_id", "day")
        .agg(*exprs(f"array({hourly_load_exprs}) AS loads"))
        .where("forall(loads, load -> load IS NOT NULL)")
        .selectExpr(
            "*",
            f"aggregate(loads, 0D, (total, load) -> total + load) / {HOURS_PER_DAY} AS avg_mw",
        )
        .selectExpr(
            "area_id",
            "day",
            "avg_mw",
            "transform(loads, load -> load / avg_mw) AS shape",
        )
    )


def cluster_days(
    observations: DataFrame, centroids_path: str, num_clusters: int = 4, seed: int = 7
) -> Clustering:
    """Label each day with its `cluster` and Euclidean `distance` to the centroid, and write the centroids."""
    shapes = materialize(daily_shapes(observations))
    labelled = _assign_clusters(
        shapes, shapes.select("shape").distinct().limit(num_clusters).count(), seed
    )
    centroid_expr = f"array({', '.join(f'avg(shape[{hour}])' for hour in HOURS)})"
    centroids = write_table(
        labelled.groupBy("cluster").agg(
            *exprs("count(*) AS days", f"{centroid_expr} AS centre")
        ),
        centroids_path,
    )
    squared_distance = " + ".join(
        f"pow(shape[{hour}] - centre[{hour}], 2)" for hour in HOURS
    )
    assignments = labelled.join(broadcast(centroids), "cluster").selectExpr(
        "area_id", "day", "avg_mw", "cluster", f"sqrt({squared_distance}) AS distance"
    )
    return Clustering(assignments, centroids)


def _assign_clusters(shapes: DataFrame, num_clusters: int, seed: int) -> DataFrame:
    """Fit k-means and add `cluster`, retrying with a new seed and more init steps if any cluster is empty.

    Initialization samples the data, so a few outliers or heavily duplicated shapes can leave a cluster empty.
    """
    if num_clusters < 2:
        return shapes.selectExpr("*", "0 AS cluster")
    vectors = shapes.withColumn("features", array_to_vector("shape"))
    for attempt in range(_MAX_INIT_ATTEMPTS):
        model = KMeans(
            predictionCol="cluster",
            k=num_clusters,
            seed=seed + attempt,
            initSteps=2 + num_clusters * attempt,
            maxIter=_MAX_ITERATIONS,
        ).fit(vectors)
        if sum(size > 0 for size in model.summary.clusterSizes) == num_clusters:
            return model.transform(vectors).drop("features")
    raise RuntimeError(
        f"The daily shapes could not be split into {num_clusters} clusters."
    )
