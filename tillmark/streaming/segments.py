"""Mini-batch k-means over a stream of visits."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from tillmark.models.kmeans import KMeans, cluster_sums
from tillmark.models.scaling import Scaler
from tillmark.plans.retail.scope import VISIT_KEY
from tillmark.plans.retail.segments import SEGMENT_FEATURES, SEGMENTS, STARTS
from tillmark.runtime import materialize, create_local_df
from tillmark.sources.published import StoredTable
from tillmark.streaming.sink import StreamingTable, start_table_sink

SCALING_COLUMNS = ["scaled_centre", "feature_means", "feature_deviations"]
CENTRE_SCHEMA = ", ".join(
    [
        "segment int, visit_count bigint",
        *(f"{name} double" for name in SEGMENT_FEATURES),
        *(f"{name} array<double>" for name in SCALING_COLUMNS),
    ]
)


def start_segmentation_stream(
    visits: DataFrame, scaler: Scaler, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that maintains each segment's running visit count and its centre in original and scaled units.

    The first batch gets a full k-means fit. Each later visit is assigned to the nearest centre, which is updated
    to the running mean of all visits assigned to it (Sculley, 2010).
    `scaler` only initializes a new table. It is stored with the centres, and later batches and restarts use that copy.
    """
    spark = visits.sparkSession
    table = StoredTable(
        spark, f"{output_dir}/live_segments", CENTRE_SCHEMA, ["segment"]
    )

    def update_centres(batch: DataFrame, batch_label: str) -> None:
        stored_rows = sorted(table.read().take(SEGMENTS))
        centres = [segment.scaled_centre for segment in stored_rows]
        active_scaler = (
            Scaler(
                SEGMENT_FEATURES,
                stored_rows[0].feature_means,
                stored_rows[0].feature_deviations,
            )
            if stored_rows
            else scaler
        )
        batch = active_scaler.transform(batch)
        if len(centres) < SEGMENTS:
            batch = materialize(batch)
            centres = _fill_missing_centres(
                centres,
                KMeans.fit(
                    batch, SEGMENT_FEATURES, VISIT_KEY, SEGMENTS, STARTS
                ).centres,
            )
        if not centres:
            return
        (sums,) = cluster_sums(batch, SEGMENT_FEATURES, [np.array(centres)])
        counts = sums[:, 0] + np.pad(
            [segment.visit_count for segment in stored_rows],
            (0, len(centres) - len(stored_rows)),
        )
        updated_centres = (
            centres + sums[:, 2:] / np.maximum(counts, 1)[:, None]
        ).tolist()
        rows = (
            (
                i,
                int(counts[i]),
                *active_scaler.restore(centre),
                centre,
                active_scaler.means,
                active_scaler.deviations,
            )
            for i, centre in enumerate(updated_centres)
        )
        table.replace(create_local_df(spark, rows, CENTRE_SCHEMA), batch_label)

    return start_table_sink(visits, table, update_centres, "append", every)


def _fill_missing_centres(centres: list, candidates: list) -> list:
    """Extend `centres` to at most `SEGMENTS` entries with the candidates farthest from the existing centres.

    Very small initial batches can produce too few centres.
    """

    def min_distance(point: list[float]) -> float:
        return min(
            (float(np.linalg.norm(np.subtract(point, centre))) for centre in centres),
            default=np.inf,
        )

    return [
        *centres,
        *sorted(filter(min_distance, candidates), key=min_distance, reverse=True),
    ][:SEGMENTS]
