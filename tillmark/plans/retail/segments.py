"""K-means segmentation of evening and Sunday visits."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.sql import select_columns
from tillmark.models.kmeans import KMeans, RestartConfig, elbow_table
from tillmark.models.scaling import Scaler
from tillmark.models.silhouette import estimate_silhouettes
from tillmark.plans.retail import features
from tillmark.plans.retail.baskets import OUTLET_TYPES
from tillmark.plans.retail.features import LABEL, SEED
from tillmark.plans.retail.payments import with_station_group
from tillmark.plans.retail.scope import (
    CUSTOMER_NATURAL_KEY,
    PAYMENT_KEY,
    VISIT_KEY,
    Scope,
)
from tillmark.runtime import materialize
from tillmark.sources.tables import read_table

# Clustering features: loyalty, basket size and variety, and purchase location.
SEGMENT_FEATURES = [
    "prior_visits",
    "net_amount",
    "unique_items",
    "unique_categories",
    "bought_produce",
    "is_front_end",
    "retail_spend_cnt",
    "qsr_spend_cnt",
]
SCALED_FEATURES = [f"scaled_{name}" for name in SEGMENT_FEATURES]
# Number of clusters and the k-means restart configuration. Restarts are fitted on a small batch.
SEGMENTS = 3
STARTS = RestartConfig(100, SEED, batch_rows=4096)


@dataclass(frozen=True)
class Segmentation:
    """A fitted scaler for the segment features, and the k-means centroids in scaled units."""

    scaler: Scaler
    clusters: KMeans

    @classmethod
    def fit(cls, train: DataFrame) -> Segmentation:
        scaler = Scaler.fit(train, SEGMENT_FEATURES)
        scaled = scaler.transform(train, SCALED_FEATURES)
        return cls(
            scaler, KMeans.fit(scaled, SCALED_FEATURES, VISIT_KEY, SEGMENTS, STARTS)
        )

    def transform(self, visits: DataFrame) -> DataFrame:
        """Add `SCALED_FEATURES`, the `segment` and the `squared_distance` to its centroid."""
        return self.clusters.transform(
            self.scaler.transform(visits, SCALED_FEATURES), "segment"
        )

    def profile(self, visits: DataFrame) -> DataFrame:
        """Return each segment's size, return rate and inertia over `visits`, and its centroid in original units."""
        column_aliases = {
            "members": "visit_count",
            "positives": "repeat_count",
            "positive_pct": "repeat_pct",
        }
        return self.clusters.profile(
            self.transform(visits), "segment", LABEL, self.scaler
        ).withColumnsRenamed(column_aliases)


def build_segmentation_input(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    """Build the model set with only the segment features, which need neither best sellers nor store traffic."""
    total_columns = [
        "net_amount",
        *OUTLET_TYPES,
        "unique_items",
        "unique_categories",
        "produce_lines",
    ]
    visits = features.build_visits_with_totals(spark, data_dir, scope, total_columns)
    visits = with_station_group(visits, read_table(spark, data_dir, "pos_stations"))
    visits = features.with_relative_spend(
        materialize(visits.drop(*PAYMENT_KEY, *CUSTOMER_NATURAL_KEY))
    )
    visits = features.with_row_features(
        features.filter_opening_hours(visits), "bought_produce", "is_front_end"
    )
    return features.build_model_set(visits, SEGMENT_FEATURES)


def customer_segments(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Fit three segments on the training visits and assign every evening and Sunday visit to the nearest one."""
    model_set = build_segmentation_input(spark, data_dir, scope)
    segmented = Segmentation.fit(model_set.where("NOT is_test")).transform(model_set)
    return select_columns(
        segmented, [*VISIT_KEY, "is_test", "segment", "squared_distance"]
    )


def customer_segment_profile(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each segment's centroid in original units, with the count and return rate of its training visits."""
    train = build_segmentation_input(spark, data_dir, scope).where("NOT is_test")
    return Segmentation.fit(train).profile(train)


def customer_segment_elbow(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Compute inertia and centroids for k = 1 to 7 on the unscaled training visits, to choose k by the elbow method."""
    train = build_segmentation_input(spark, data_dir, scope).where("NOT is_test")
    return elbow_table(train, SEGMENT_FEATURES, VISIT_KEY, range(1, 8), STARTS)


def approx_segment_silhouette(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each segment's training visit count and estimated mean silhouette score."""
    train = build_segmentation_input(spark, data_dir, scope).where("NOT is_test")
    estimates = estimate_silhouettes(
        Segmentation.fit(train).transform(train),
        SCALED_FEATURES,
        VISIT_KEY,
        "segment",
        SEED,
    )
    return estimates.withColumnRenamed("members", "visit_count")
