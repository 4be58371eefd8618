"""Analogue wells: clustering by the gas production profile of the first six months."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wellspark.functions.numbers import sum_or_zero
from wellspark.plans.readings import aggregate_by_well_day
from wellspark.schemas import GAS
from wellspark.sources.scratch import materialize

PERIOD_DAYS = 30
SHARE_COLUMNS = [f"share_{period}" for period in range(1, 7)]

_INIT_MODES = ("k-means||", "random", "random", "random", "random")


def build_early_profiles(readings: DataFrame) -> DataFrame:
    """Compute each 30-day period's share of the gas produced in a well's first 180 days.

    Wells with a shorter production history are excluded.
    """
    well_window = Window.partitionBy("well_key")
    last_day_no = PERIOD_DAYS * len(SHARE_COLUMNS) - 1
    period = F.floor(F.col("day_no") / PERIOD_DAYS)
    return (
        aggregate_by_well_day(readings.filter(F.col(GAS) > 0), gas=F.sum(GAS))
        .withColumn(
            "day_no", F.datediff("reading_day", F.min("reading_day").over(well_window))
        )
        .withColumn("lasts_until", F.max("day_no").over(well_window))
        .filter(
            (F.col("day_no") <= last_day_no) & (F.col("lasts_until") >= last_day_no)
        )
        .groupBy("well_key")
        .agg(
            *(
                (
                    sum_or_zero(F.when(period == index, F.col("gas"))) / F.sum("gas")
                ).alias(name)
                for index, name in enumerate(SHARE_COLUMNS)
            )
        )
    )


def cluster_profiles(
    profiles: DataFrame, num_clusters: int = 4, seed: int = 1
) -> DataFrame:
    """Add a ``cluster_id`` using k-means. Cluster 0 has the highest first-period share."""
    features = array_to_vector(F.array(SHARE_COLUMNS))
    profiles = materialize(profiles)
    # Deduplicate profiles and weight by count, so duplicates cannot dominate the initial centroids.
    weighted_profiles = (
        profiles.groupBy(SHARE_COLUMNS).count().withColumn("features", features)
    )
    num_clusters = weighted_profiles.limit(num_clusters).count()
    if num_clusters < 2:
        return profiles.withColumn("cluster_id", F.lit(0))

    model = _fit_kmeans_with_retries(weighted_profiles, num_clusters, seed)
    centroids = model.clusterCenters()
    cluster_order = sorted(
        range(len(centroids)), key=lambda index: -centroids[index][0]
    )
    cluster_id = F.array_position(F.lit(cluster_order), F.col("prediction")) - 1
    clustered_df = model.transform(profiles.withColumn("features", features))
    return clustered_df.select(
        *profiles.columns, cluster_id.cast("int").alias("cluster_id")
    )


def _fit_kmeans_with_retries(
    train_df: DataFrame, num_clusters: int, seed: int
) -> KMeansModel:
    """Run k-means to convergence, retrying with a new initialization if any cluster is empty."""
    for attempt, init_mode in enumerate(_INIT_MODES):
        # The default solver fails when initialization finds fewer centroids than requested.
        kmeans = KMeans(
            k=num_clusters, weightCol="count", solver="row", maxIter=300, tol=1e-9
        )
        model = kmeans.setInitMode(init_mode).setSeed(seed + attempt).fit(train_df)
        if all(model.summary.clusterSizes):
            break
    return model
