"""Customer return models: a random forest for prediction and a lasso for feature selection."""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession

from tillmark.functions.sql import select_columns
from tillmark.models import forest, logistic
from tillmark.models.kmeans import KMeans
from tillmark.models.metrics import confusion_by_model, with_scores
from tillmark.models.scaling import Scaler
from tillmark.models.search import best_of, grid_search
from tillmark.models.validation import ValidationTrials
from tillmark.plans.retail.features import FEATURES, LABEL, SEED, off_hours_model_set
from tillmark.plans.retail.scope import VISIT_KEY, Scope
from tillmark.plans.retail.segments import Segmentation
from tillmark.runtime import (
    run_concurrently,
    materialize,
    resolve_output_folder,
    create_local_df,
)
from tillmark.sources.files import Folder
from tillmark.sources.published import Output, store

INPUT_COLUMNS = [*FEATURES, "segment"]
RETURN_FOREST_PARAMS = forest.Setting(trees=30, seed=SEED)
# Strong regularization, so that only clearly predictive features keep a nonzero coefficient.
SELECTION_LASSO_PARAMS = logistic.Setting("lasso", 0.001, "balanced")
# Candidate values of C for the grid search.
REGULARIZATION_GRID = np.linspace(1e-6, 1e6, 5).tolist()


@dataclass(frozen=True)
class ReturnModel:
    """Visit scoring pipeline: a segmentation followed by a random forest that uses the segment as a feature."""

    segmentation: Segmentation
    trees: forest.Forest

    @classmethod
    def fit(
        cls, train: DataFrame, trees: forest.Setting = RETURN_FOREST_PARAMS
    ) -> ReturnModel:
        segmentation = Segmentation.fit(train)
        return cls(segmentation, fit_forest(segmentation.transform(train), trees))

    @classmethod
    def load(cls, source: Output) -> ReturnModel:
        folder = source.folder()
        metadata = json.loads(Folder(source.spark, folder).read_text("model.json"))
        segmentation = Segmentation(
            Scaler(**metadata["scaler"]), KMeans(**metadata["clusters"])
        )
        return cls(
            segmentation,
            forest.Forest.load(source.spark, f"{folder}/forest", metadata["inputs"]),
        )

    def save(self, target: Output) -> None:
        """Publish the scaler, centroids and forest as a single version, so readers never see mixed versions."""

        def write_model(folder: str) -> None:
            self.trees.save(f"{folder}/forest")
            metadata = {**asdict(self.segmentation), "inputs": self.trees.features}
            Folder(target.spark, folder).write_text("model.json", json.dumps(metadata))

        target.publish(write_model)

    def transform(self, visits: DataFrame) -> DataFrame:
        """Add `segment` and the return `probability` and `prediction` to rows of the model set."""
        return self.trees.transform(self.segmentation.transform(visits))


def fit_forest(train: DataFrame, trees: forest.Setting) -> forest.Forest:
    """Fit the random forest on training visits, which must include `segment`."""
    return trees.fit(train, INPUT_COLUMNS, LABEL, VISIT_KEY)


def fit_lasso(
    train: DataFrame, params: logistic.Setting = SELECTION_LASSO_PARAMS
) -> logistic.LogisticModel:
    """Fit a lasso on the unscaled features of training visits, which must include `segment`."""
    return logistic.fit(train, INPUT_COLUMNS, LABEL, [params])[0]


def build_coefficient_table(
    spark: SparkSession, model: logistic.LogisticModel
) -> DataFrame:
    """Return one row per model term, with `selected` true when its coefficient is nonzero."""
    rows = (
        (term, coefficient, coefficient != 0) for term, coefficient in model.terms()
    )
    return create_local_df(
        spark, rows, "term string, coefficient double, selected boolean"
    )


@dataclass(frozen=True)
class TrainingRun:
    """The segmentation, random forest and lasso fitted on the training rows of a model set."""

    model_set: DataFrame
    model: ReturnModel
    lasso: logistic.LogisticModel

    @classmethod
    def run(
        cls, model_set: DataFrame, trees: forest.Setting = RETURN_FOREST_PARAMS
    ) -> TrainingRun:
        train = model_set.where("NOT is_test")
        segmentation = Segmentation.fit(train)
        segmented_train = materialize(
            select_columns(
                segmentation.transform(train), [*VISIT_KEY, *INPUT_COLUMNS, LABEL]
            )
        )
        forest_model, lasso_model = run_concurrently(
            train.sparkSession,
            lambda: fit_forest(segmented_train, trees),
            lambda: fit_lasso(segmented_train),
        )
        return cls(model_set, ReturnModel(segmentation, forest_model), lasso_model)

    def reports(self) -> dict[str, DataFrame]:
        """Return both models' test `scores`, the segment profiles, feature importances and lasso coefficients."""
        train = self.model_set.where("NOT is_test")
        test = self.model.segmentation.transform(self.model_set.where("is_test"))
        predictions = {
            "forest": self.model.trees.transform(test),
            "lasso": self.lasso.transform(test),
        }
        scores = with_scores(confusion_by_model(predictions, LABEL))
        train_count = train.selectExpr("count(1)").scalar().alias("train_rows")
        return {
            "scores": scores.select("model", train_count, *scores.columns[1:]),
            "segments": self.model.segmentation.profile(train),
            "forest_importances": self.model.trees.importances(),
            "lasso_coefficients": build_coefficient_table(
                train.sparkSession, self.lasso
            ),
        }

    def probabilities(self) -> DataFrame:
        """Return the model set with `segment`, `forest_probability` and `lasso_probability` added."""
        forest_scored = self.model.transform(self.model_set).withColumnRenamed(
            "probability", "forest_probability"
        )
        return self.lasso.transform(forest_scored).withColumnRenamed(
            "probability", "lasso_probability"
        )


def return_lasso_coefficients(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the coefficients of a strongly regularized, class-balanced lasso; `selected` marks predictive terms."""
    return build_coefficient_table(
        spark, fit_lasso(_build_segmented_training_set(spark, data_dir, scope))
    )


def return_forest_importances(
    spark: SparkSession,
    data_dir: str,
    scope: Scope = Scope(),
    trees: forest.Setting = RETURN_FOREST_PARAMS,
) -> DataFrame:
    """Fit the random forest and rank its features by importance."""
    return fit_forest(
        _build_segmented_training_set(spark, data_dir, scope), trees
    ).importances()


def return_logistic_grid(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    strengths: Sequence[float] = REGULARIZATION_GRID,
) -> DataFrame:
    """Grid search the lasso's C and class weight, returning each combination's mean accuracy on ten validation splits.

    Also refits with the best parameters and writes the resulting coefficients.
    """
    train = _build_segmented_training_set(spark, data_dir, scope)
    trials = ValidationTrials.draw(train, INPUT_COLUMNS, LABEL, VISIT_KEY, seed=SEED)
    scores = grid_search(trials, logistic.grid("lasso", strengths), "accuracy")
    best_params = best_of(scores)
    store(
        build_coefficient_table(spark, fit_lasso(train, best_params)),
        f"{resolve_output_folder(spark, output_dir)}/tuned_lasso",
    )
    rows = (
        (
            strengths.index(params.c),
            params.class_weight,
            params.c,
            accuracy,
            params == best_params,
        )
        for params, accuracy, _ in scores
    )
    return create_local_df(
        spark,
        rows,
        "c_no int, class_weight string, c double, mean_accuracy double, is_best boolean",
    )


def return_batch_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    trees: forest.Setting = RETURN_FOREST_PARAMS,
) -> DataFrame:
    """Fit and save the return model, then reload it and score every evening and Sunday visit."""
    output_dir = resolve_output_folder(spark, output_dir)
    visits = off_hours_model_set(spark, data_dir, scope)
    model_output = Output(spark, f"{output_dir}/return_model")
    ReturnModel.fit(visits.where("NOT is_test"), trees).save(model_output)
    scored = ReturnModel.load(model_output).transform(visits)
    predictions = scored.selectExpr(
        *VISIT_KEY, "is_test", LABEL, "probability", "boolean(prediction) AS prediction"
    )
    return store(predictions, f"{output_dir}/return_predictions")


def _build_segmented_training_set(
    spark: SparkSession, data_dir: str, scope: Scope
) -> DataFrame:
    train = off_hours_model_set(spark, data_dir, scope).where("NOT is_test")
    return select_columns(
        Segmentation.fit(train).transform(train), [*VISIT_KEY, *INPUT_COLUMNS, LABEL]
    )
