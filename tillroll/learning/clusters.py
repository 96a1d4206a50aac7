"""Customer clusters learned from purchase behaviour instead of fixed revenue thresholds."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.scratch import cached, materialize

RFM_COLUMNS = ("recency_days", "purchase_days", "total_amount")

_CELLS_PER_STDDEV = 10
_GRID_PARTITIONS = 4

# Floating-point sums vary slightly between runs, so round them for reproducibility.
_DECIMALS = 6


def cluster_customers(
    rfm_df: DataFrame, num_clusters: int = 5, num_restarts: int = 3
) -> DataFrame:
    """Add a k-means `cluster` to the `recency_frequency_revenue` output; 0 has the lowest spend.

    Features are the three RFM metrics, log-transformed and standardized. Centres are fitted to a
    fine grid weighted by customer count. The grid barely grows with the data, and the k-means
    iterations never scan the customer rows. Each customer is then assigned to the centre nearest
    their unbinned features.
    """
    rfm_df = materialize(rfm_df)
    features = _standardize_features(rfm_df)
    with cached(_build_grid(rfm_df, features)) as grid:
        centres = _fit_centres(grid, num_clusters, num_restarts)
    distances = F.array(
        *(
            sum(
                (feature - value) ** 2
                for feature, value in zip(features, centre, strict=True)
            )
            for centre in sorted(centres, key=lambda centre: centre[::-1])
        )
    )
    nearest_cluster = F.array_position(distances, F.array_min(distances)) - 1
    return rfm_df.withColumn("cluster", nearest_cluster.cast("int"))


def _standardize_features(rfm_df: DataFrame) -> list[Column]:
    log_cols = [F.log1p(name) for name in RFM_COLUMNS]
    stats = rfm_df.agg(
        *(F.array(F.avg(col), F.stddev_pop(col)) for col in log_cols)
    ).first()
    features = []
    for col, col_stats in zip(log_cols, stats, strict=True):
        mean, stddev = (round(stat or 0.0, _DECIMALS) for stat in col_stats)
        features.append((col - mean) / stddev if stddev else F.lit(0.0))
    return features


def _build_grid(rfm_df: DataFrame, features: list[Column]) -> DataFrame:
    """Return non-empty grid cells with their coordinates as `features` and a customer `count`."""
    binned_cols = [
        (F.rint(feature * _CELLS_PER_STDDEV) / _CELLS_PER_STDDEV).alias(name)
        for name, feature in zip(RFM_COLUMNS, features, strict=True)
    ]
    # Initial centres are sampled per partition, so fix partitioning and order for reproducibility.
    cells = (
        rfm_df.groupBy(*binned_cols)
        .count()
        .repartition(_GRID_PARTITIONS, *RFM_COLUMNS)
        .sortWithinPartitions(*RFM_COLUMNS)
    )
    return VectorAssembler(inputCols=list(RFM_COLUMNS), outputCol="features").transform(
        cells
    )


def _fit_centres(
    grid: DataFrame, num_clusters: int, num_restarts: int
) -> list[list[float]]:
    if grid.count() <= num_clusters:
        return [list(cell) for cell in grid.select(*RFM_COLUMNS).collect()] or [
            [0.0] * len(RFM_COLUMNS)
        ]

    @inheritable_thread_target(grid.sparkSession)
    def fit_kmeans(seed: int) -> KMeansModel:
        return KMeans(k=num_clusters, weightCol="count", tol=0.01, seed=seed).fit(grid)

    with ThreadPoolExecutor(num_restarts) as pool:
        models = list(pool.map(fit_kmeans, range(num_restarts)))
    best_model = min(models, key=lambda model: round(model.summary.trainingCost, 2))
    return [centre.round(_DECIMALS).tolist() for centre in best_model.clusterCenters()]
