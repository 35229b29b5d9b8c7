"""Behavioural segmentation of stays by lead time, length of stay, party size and rate."""

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    avg,
    col,
    count,
    floor,
    greatest,
    least,
    lit,
    log1p,
    stddev_pop,
    struct,
)

from innmart.functions.measures import party_size
from innmart.model.tables import Table
from innmart.operators.bookings import with_total_nights
from innmart.quality.run_report import store_summary
from innmart.sources.datasets import read_staged
from innmart.sources.scratch import materialized, create_scratch_warehouse
from innmart.sources.warehouse import Warehouse

SEGMENTED_STAYS = Table("segmented_stays")
SEGMENT_PROFILES = Table("segment_profiles")

CLUSTER_FEATURES = ("lead_time", "total_nights", "guests", "adr")

# Cell width and radius, in standard deviations, of the grid used to pre-aggregate stays.
CELL_WIDTH = 0.125
GRID_RADIUS = 4


def _fit_centroids(
    points_df: DataFrame, num_segments: int, seed: int
) -> list[np.ndarray]:
    """Fit k-means centroids on grid cells weighted by point count, so the input is scanned only once.

    Points are clipped to the grid so that a few data entry errors cannot get a centroid of their own.
    """
    clipped = {
        name: least(greatest(name, lit(-GRID_RADIUS)), lit(GRID_RADIUS))
        for name in points_df.columns
    }
    cells_df = points_df.groupBy(
        *(floor(coord / CELL_WIDTH) for coord in clipped.values())
    ).agg(count("*").alias("count"), array(*map(avg, clipped.values())).alias("mean"))
    kmeans = KMeans(k=num_segments, seed=seed, maxIter=50, tol=0.01, weightCol="count")
    with materialized(cells_df.select("count", "mean")) as training_df:
        return kmeans.fit(
            training_df.withColumn("features", array_to_vector(col("mean")))
        ).clusterCenters()


def _nearest_centroid(feature_cols: list[str], centroids: list[np.ndarray]) -> Column:
    """Return the index of the centroid closest to each row."""
    deltas = (
        [col(name) - coord for name, coord in zip(feature_cols, centroid.tolist())]
        for centroid in centroids
    )
    distances = array(*(sum(delta * delta for delta in vector) for vector in deltas))
    return array_position(distances, array_min(distances)).cast("int") - 1


def cluster_stays(
    staged_df: DataFrame, num_segments: int = 6, seed: int = 0
) -> DataFrame:
    """Return each non-cancelled, priced stay with its features and k-means `segment`.

    Features are log-transformed and standardised so that long tails and differing units do not dominate the distance.
    """
    valid_df = with_total_nights(
        staged_df.where("is_canceled = 0 AND lead_time IS NOT NULL AND adr > 0")
    )
    stays_df = valid_df.withColumn("guests", party_size()).select(
        "psa_row_id", *CLUSTER_FEATURES
    )
    moments = stays_df.agg(
        *(
            struct(avg(log1p(name)), stddev_pop(log1p(name)))
            for name in CLUSTER_FEATURES
        )
    ).first()
    scaled_cols = {
        f"{name}_axis": (log1p(name) - mean) / stddev
        for name, (mean, stddev) in zip(CLUSTER_FEATURES, moments)
        if stddev
    }
    if not scaled_cols:
        return stays_df.withColumn("segment", lit(0))
    points_df = stays_df.withColumns(scaled_cols)
    centroids = _fit_centroids(points_df.select(*scaled_cols), num_segments, seed)
    return points_df.withColumn(
        "segment", _nearest_centroid(list(scaled_cols), centroids)
    ).drop(*scaled_cols)


def segment_profiles(segmented_df: DataFrame) -> DataFrame:
    """Return each segment's stay count and feature means in their original units."""
    means = (
        avg(col(name).cast("double")).alias(f"mean_{name}") for name in CLUSTER_FEATURES
    )
    return segmented_df.groupBy("segment").agg(count("*").alias("stays"), *means)


def segment_stays(warehouse: Warehouse, staged_df: DataFrame) -> DataFrame:
    """Write the segment assignments and segment profiles to the warehouse."""
    segmented_df = warehouse.replace(SEGMENTED_STAYS, cluster_stays(staged_df))
    store_summary(warehouse, SEGMENT_PROFILES, segment_profiles(segmented_df))
    return segmented_df


def booking_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the staged stays into six behavioural segments."""
    return segment_stays(
        create_scratch_warehouse(spark), read_staged(spark, data_dir)
    ).select("psa_row_id", "segment")
