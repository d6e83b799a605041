"""Shopper segmentation: k-means on each household's share of spend by product group.

MLlib's k-means initialisation depends on how the rows are partitioned, so the same panel could
produce different clusters from run to run. Here the initial centroids are sampled by hash, and
several initialisations (starts) are optimised together: each iteration of Lloyd's algorithm is a
single pass over all households that updates the centroids of every start.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from basketwave.operators.articles import with_product_group
from basketwave.operators.joins import disable_broadcast
from basketwave.operators.purchases import deduplicate_purchases
from basketwave.sources.folders import materialize, save

# Squared distances below this are floating-point noise caused by summation order.
_SQUARED_DISTANCE_EPSILON = 1e-22


@dataclass(frozen=True)
class ShopperClusters:
    """Household assignments (``hhkey``, ``cluster_no``, ``distance``) and the saved mean profile of each cluster."""

    households: DataFrame
    means: DataFrame


def build_spend_profiles(movements: DataFrame, articles: DataFrame) -> DataFrame:
    """Return one row per household with ``shares``, a map from product group to its fraction of total spend."""
    purchases = with_product_group(
        deduplicate_purchases(movements.filter("valuetot > 0")), articles
    )
    spend = purchases.groupBy("hhkey", "product_group").agg(
        F.sum("valuetot").alias("spend")
    )
    return (
        spend.withColumn(
            "share", F.col("spend") / F.sum("spend").over(Window.partitionBy("hhkey"))
        )
        .groupBy("hhkey")
        .agg(
            F.map_from_entries(
                F.collect_list(F.struct("product_group", "share"))
            ).alias("shares")
        )
    )


def shopper_types(
    profiles: DataFrame,
    output: str,
    clusters: int,
    *,
    num_starts: int = 8,
    tolerance: float = 1e-4,
) -> ShopperClusters:
    """Cluster the profiles from :func:`build_spend_profiles` and save the cluster means as the table ``output``.

    Iteration stops once the relative decrease in the sum of squared distances falls below ``tolerance``.
    """
    profiles = materialize(profiles, "profiles")
    product_groups = sorted(
        name
        for (name,) in profiles.select(F.explode(F.map_keys("shares")))
        .distinct()
        .collect()
    )
    shares = F.array(
        *(F.zeroifnull(F.col("shares")[name]) for name in product_groups)
    ).cast("array<double>")
    points = profiles.select("hhkey", shares.alias("point"))

    centroids = means = np.zeros((0, 0))
    if product_groups:
        centroids, means = _run_kmeans(
            points, _init_centroids(points, clusters, num_starts), tolerance
        )

    cluster_mean = F.element_at(_centroids_literal(means), F.col("cluster_no"))
    households = (
        points.withColumn(
            "distances", F.transform(_centroids_literal(centroids), _squared_distance)
        )
        .withColumn(
            "cluster_no", F.expr("int(array_position(distances, array_min(distances)))")
        )
        .select(
            "hhkey", "cluster_no", _squared_distance(cluster_mean).alias("distance")
        )
    )
    mean_profiles = pa.table(
        {
            "cluster_no": pa.array(
                np.repeat(np.arange(1, len(means) + 1), len(product_groups)), pa.int32()
            ),
            "product_group": pa.array(product_groups * len(means), pa.string()),
            "share": means.ravel(),
        }
    )
    return ShopperClusters(
        households, save(profiles.sparkSession.createDataFrame(mean_profiles), output)
    )


def to_household_axis(
    households: DataFrame, weights: DataFrame, id_axis: int
) -> DataFrame:
    """Convert cluster assignments to a household axis, with a row for each date on which a household has a weight."""
    snapshots = weights.selectExpr("hhkey", "dt_start AS dt_record").distinct()
    return snapshots.join(disable_broadcast(households), "hhkey").selectExpr(
        f"{id_axis}L AS id_axis",
        "bigint(cluster_no) AS position_number",
        "concat('Shopper type ', cluster_no) AS autolabel",
        "hhkey",
        "dt_record",
    )


def _centroids_literal(centroids: np.ndarray) -> Column:
    arrays_sql = ", ".join(
        f"array({', '.join(f'{value!r}D' for value in centroid)})"
        for centroid in centroids.tolist()
    )
    return F.expr(f"CAST(array({arrays_sql}) AS array<array<double>>)")


def _squared_distance(centre: Column) -> Column:
    squared_diffs = F.zip_with("point", centre, lambda a, b: (a - b) * (a - b))
    return F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)


def _init_centroids(points: DataFrame, clusters: int, num_starts: int) -> np.ndarray:
    """Run k-means++ over all households and return centroids indexed by (start, cluster, product group).

    Each pass adds one centroid to every start by weighted sampling. It picks the household with the smallest
    hash-derived exponential variate divided by its weight, the squared distance to the start's nearest centroid.
    """
    centroids: list[list[list[float]]] = [[] for _ in range(num_starts)]

    def sample_centroid(start_index: int) -> Column:
        selected = centroids[start_index]
        uniform = F.expr(
            f"(shiftrightunsigned(xxhash64(hhkey, {start_index}, {len(selected)}), 12) + 0.5D) / {1 << 52}"
        )
        weight = (
            F.array_min(
                F.transform(_centroids_literal(np.array(selected)), _squared_distance)
            )
            if selected
            else F.lit(1.0)
        )
        return F.min_by(
            "point",
            F.when(weight > _SQUARED_DISTANCE_EPSILON, -F.log(uniform) / weight),
        )

    for _ in range(clusters):
        sampled = points.agg(F.array(*map(sample_centroid, range(num_starts)))).first()[
            0
        ]
        if None in sampled:
            break
        centroids = [
            [*selected, point]
            for selected, point in zip(centroids, sampled, strict=True)
        ]
    return np.array(centroids)


def _run_kmeans(
    points: DataFrame, centroids: np.ndarray, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best start's final centroids and the mean profile of the households assigned to each."""
    best = (centroids[0], centroids[0])
    best_cost = np.inf
    while True:
        totals = _compute_cluster_totals(points, centroids)
        sizes = totals[..., -2:-1]
        costs = totals[..., -1].sum(axis=1)
        means = np.where(sizes > 0, totals[..., :-2] / np.maximum(sizes, 1), centroids)
        costs[(sizes == 0).any(axis=(1, 2))] = np.inf
        best_start = costs.argmin()
        if costs[best_start] >= best_cost * (1 - tolerance):
            break
        best = (centroids[best_start], means[best_start])
        best_cost = costs[best_start]
        if np.allclose(*best, rtol=0, atol=1e-9):
            break
        centroids = means
    # Sort the clusters, since starts that converge to the same solution may order them differently.
    order = np.lexsort(best[1].T)
    return best[0][order], best[1][order]


def _compute_cluster_totals(points: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Return the profile sum, household count and sum of squared distances for each start and cluster."""
    num_starts, clusters, num_groups = centroids.shape

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((num_starts, clusters, num_groups + 2))
        for batch in batches:
            profiles = batch["point"].flatten().to_numpy().reshape(-1, num_groups)
            for start_totals, start_centroids in zip(totals, centroids, strict=True):
                distances = ((profiles[:, None, :] - start_centroids) ** 2).sum(axis=2)
                membership = np.eye(clusters)[distances.argmin(axis=1)]
                start_totals += membership.T @ np.column_stack(
                    [profiles, np.ones(len(profiles)), distances.min(axis=1)]
                )
        yield pa.record_batch({"cell": np.arange(totals.size), "total": totals.ravel()})

    totals_df = (
        points.select("point")
        .mapInArrow(aggregate_partition, "cell bigint, total double")
        .groupBy("cell")
        .sum("total")
    )
    return np.array([total for _, total in sorted(totals_df.collect())]).reshape(
        num_starts, clusters, num_groups + 2
    )
