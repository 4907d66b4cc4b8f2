"""Streaming inference on patient CSV lines using a saved model."""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillmark.models.naive_bayes import NaiveBayes
from tillmark.models.scaling import Scaler
from tillmark.operators.cleaning import fill_nulls_as_double
from tillmark.plans.patients.load import FEATURES, LABEL, validate_patient_lines
from tillmark.plans.patients.preparation import nullify_unmeasured, prepare_model_input
from tillmark.runtime import materialize
from tillmark.sources.csv_lines import STATUS_OK, LINE_KEY, get_quarantined_lines
from tillmark.sources.files import Folder
from tillmark.sources.published import Output, StoredTable
from tillmark.streaming.sink import StreamingTable, start_table_sink

SCORE_SCHEMA = "file_name string, line_no bigint, probability double, prediction int"
QUARANTINE_SCHEMA = "file_name string, line_no bigint, status string, line_text string"


@dataclass(frozen=True)
class DiagnosisModel:
    """Scoring pipeline for raw screenings: median imputation, feature scaling and a naive Bayes classifier."""

    medians: dict[str, float]
    scaler: Scaler
    classifier: NaiveBayes

    @classmethod
    def fit(cls, patients: DataFrame) -> DiagnosisModel:
        prepared = prepare_model_input(patients)
        return cls(
            prepared.medians,
            prepared.scaler,
            NaiveBayes.fit(prepared.train, FEATURES, LABEL),
        )

    @classmethod
    def load(cls, source: Output) -> DiagnosisModel:
        params = json.loads(
            Folder(source.spark, source.folder()).read_text("model.json")
        )
        return cls(
            params["medians"],
            Scaler(**params["scaler"]),
            NaiveBayes(**params["classifier"]),
        )

    def save(self, target: Output) -> None:
        target.publish(
            lambda folder: Folder(target.spark, folder).write_text(
                "model.json", json.dumps(asdict(self))
            )
        )

    def transform(self, screenings: DataFrame) -> DataFrame:
        """Add `probability` and `prediction` columns for a positive diagnosis."""
        return self.classifier.transform(
            self.scaler.transform(
                fill_nulls_as_double(nullify_unmeasured(screenings), self.medians)
            )
        )


def get_quarantine_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """Return the quarantine table for malformed lines in `output_dir`."""
    return StoredTable(
        spark, f"{output_dir}/live_patient_quarantine", QUARANTINE_SCHEMA, LINE_KEY
    )


def start_diagnosis_scoring_stream(
    lines: DataFrame, stored_model: Output, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that scores valid lines and quarantines malformed ones (see `get_quarantine_table`)."""
    spark = lines.sparkSession
    model = DiagnosisModel.load(stored_model)
    quarantine_table = get_quarantine_table(spark, output_dir)
    scores_table = StoredTable(
        spark, f"{output_dir}/live_diagnosis_scores", SCORE_SCHEMA, LINE_KEY
    )

    def score_batch(batch: DataFrame, batch_label: str) -> None:
        validated_lines = materialize(batch)
        if quarantine_table.label() != batch_label:
            quarantine_table.append(get_quarantined_lines(validated_lines), batch_label)
        scores_table.append(
            model.transform(validated_lines.where(col("status") == STATUS_OK)),
            batch_label,
        )

    return start_table_sink(
        validate_patient_lines(lines), scores_table, score_batch, "append", every
    )
