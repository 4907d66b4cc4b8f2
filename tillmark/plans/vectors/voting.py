"""Multiclass classification of high-dimensional feature vectors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import knn
from tillmark.sources.tables import read_table

KNN_PARAMS = knn.Setting(k=9, p=1, weights="distance")


def vector_knn_weighted(
    spark: SparkSession, data_dir: str, width: int = 64
) -> DataFrame:
    """Classify each valid, labelled vector with leave-one-out k-NN (k=9), weighted by inverse Manhattan distance."""
    is_valid_expr = f"size(embedding) = {width} AND forall(embedding, value -> abs(value) < float('inf'))"
    vectors = read_table(spark, data_dir, "embeddings").where(
        f"label IS NOT NULL AND {is_valid_expr}"
    )
    points = vectors.selectExpr(
        "vec_id", "label", "CAST(embedding AS array<double>) AS point"
    )
    predictions = knn.leave_one_out(points, width, "label", "vec_id", KNN_PARAMS)
    return predictions.select("vec_id", "label", "prediction", "vote_share")
