"""The return study as a five-stage pipeline in which later stages read the published output of earlier ones."""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tillmark.models import forest
from tillmark.operators.stacking import union_by_name
from tillmark.plans.retail import features, traffic, visit_table
from tillmark.plans.retail.return_models import RETURN_FOREST_PARAMS, TrainingRun
from tillmark.plans.retail.scope import SOURCE_TABLES, Scope
from tillmark.plans.retail.visits import scale_partitions_for_history
from tillmark.runtime import SHUFFLE_CLEANUP_CONF, resolve_output_folder, scratch_space
from tillmark.session import session_settings
from tillmark.sources.published import Output, StoredTable
from tillmark.sources.tables import Tables, check_schemas


class Stage(NamedTuple):
    """A pipeline stage: its output, a function that writes it under a label, and a function that reads it back."""

    output: Output
    write: Callable[[Output, str], None]
    read: Callable[[Output], DataFrame]


class Study:
    """A resumable pipeline over the history in `data_dir`, with one output per stage in `output_dir`.

    A stage is complete once its output is published under a label derived from a hash of the study's arguments.
    """

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        output_dir: str,
        scope: Scope = Scope(),
        trees: forest.Setting = RETURN_FOREST_PARAMS,
    ):
        self.tables = tables = Tables(spark, data_dir)
        self.label = f"study-{hashlib.sha256(repr((data_dir, scope, trees)).encode()).hexdigest()[:16]}"
        visits = visit_table.get_visit_table(spark, output_dir)
        visit_export = visit_table.get_visit_export(spark, output_dir)
        hourly_counts = traffic.get_hourly_counts_export(spark, output_dir)
        feature_files = Output(spark, f"{output_dir}/visit_feature_table")
        training_output = Output(spark, f"{output_dir}/return_model_training")
        self.stages = {
            "customer_visit_table": Stage(
                visits,
                partial(visit_table.store_visit_table, tables, scope),
                StoredTable.read,
            ),
            "visit_extract_export": Stage(
                visit_export,
                partial(visit_table.export_visits, visits),
                visit_table.read_visit_export,
            ),
            "hourly_ticket_counts": Stage(
                hourly_counts,
                partial(traffic.export_hourly_counts, tables["tickets"], scope),
                traffic.read_hourly_counts,
            ),
            "visit_feature_table": Stage(
                feature_files,
                partial(features.export_features, visit_export, hourly_counts),
                features.read_features,
            ),
            "return_model_training": Stage(
                training_output,
                partial(_train_models, feature_files, trees),
                partial(Output.table, name="scores"),
            ),
        }

    def run(self, until: str | None = None, resume: bool = True) -> None:
        """Run the stages in order, stopping after stage `until` if given.

        With `resume`, start at the first incomplete or stale stage.
        """
        stage_names = list(self.stages)
        selected_names = (
            stage_names[: stage_names.index(until) + 1] if until else stage_names
        )
        tables, label = self.tables, self.label
        check_schemas(tables.spark, tables.data_dir, SOURCE_TABLES)
        for stage in map(self.stages.get, selected_names):
            if not resume or stage.output.label() != label:
                # Downstream stages read only published output, so shuffle and scratch files can be cleaned up.
                with session_settings(
                    tables.spark, SHUFFLE_CLEANUP_CONF
                ), scratch_space(), scale_partitions_for_history(tables):
                    stage.write(stage.output, label)
            # Each label includes the previous stage's version, so rerunning a stage invalidates all downstream stages.
            label = f"{self.label}-after-{stage.output.version()}"

    def result(self, name: str) -> DataFrame:
        """Read the published output of the named stage."""
        stage = self.stages[name]
        return stage.read(stage.output)

    def summary(self) -> DataFrame:
        """Return the row count, returning visit count and number of completed runs for each completed stage."""
        stage_summaries = []
        for stage_no, (name, stage) in enumerate(self.stages.items(), 1):
            if times_completed := stage.output.version():
                result = self.result(name)
                returning_count_expr = (
                    f"count_if({features.LABEL})"
                    if features.LABEL in result.columns
                    else "bigint(NULL)"
                )
                stage_summaries.append(
                    result.selectExpr(
                        f"{stage_no} AS stage_no",
                        f"'{name}' AS stage",
                        "count(1) AS row_count",
                        f"{returning_count_expr} AS returning_rows",
                        f"{times_completed} AS times_completed",
                    )
                )
        return union_by_name(stage_summaries)


def visit_feature_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Rerun the study through the feature stage: calendar, relative spend, store traffic and basket variety."""
    return _rerun_stage("visit_feature_table", spark, data_dir, output_dir, scope)


def return_model_training(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Rerun the whole study and return the test scores of the random forest and the lasso."""
    return _rerun_stage("return_model_training", spark, data_dir, output_dir, scope)


def return_study(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Run the study, or resume it from the first incomplete stage, and return a per-stage summary."""
    study = Study(spark, data_dir, resolve_output_folder(spark, output_dir), scope)
    study.run()
    return study.summary()


def _rerun_stage(
    stage_name: str,
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    scope: Scope,
) -> DataFrame:
    study = Study(spark, data_dir, resolve_output_folder(spark, output_dir), scope)
    study.run(until=stage_name, resume=False)
    return study.result(stage_name)


def _train_models(
    feature_files: Output, trees: forest.Setting, target: Output, label: str
) -> None:
    model_set = features.build_model_set(features.read_features(feature_files))
    target.publish_tables(TrainingRun.run(model_set, trees).reports(), label)
