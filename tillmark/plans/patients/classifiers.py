"""Individual diagnosis classifiers, fitted on the training set and applied to the test set."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import exp

from tillmark.functions.sql import select_columns, double_array
from tillmark.models import forest, knn, logistic
from tillmark.models.baseline import majority_guess, stratified_guess
from tillmark.models.metrics import confusion_by_model, score_table
from tillmark.models.naive_bayes import NaiveBayes
from tillmark.models.neighbors import nearest_neighbors
from tillmark.plans.patients.load import FEATURES, KEY, LABEL, read_patients
from tillmark.plans.patients.preparation import (
    ModelInput,
    prepare_model_input,
    train_test_split,
)
from tillmark.runtime import run_concurrently, resolve_output_folder, create_local_df
from tillmark.sources.published import store

# The value of k for the k-NN classifier.
NUM_NEIGHBORS = 9
DIAGNOSIS_FOREST_PARAMS = forest.Setting(trees=40)
# Pruning cells beyond this fraction of the search radius avoids most of the work with little loss of recall.
# Each query then probes so few cells that they can be small.
APPROXIMATE_REACH = 0.6
APPROXIMATE_CELL_ROWS = 1024
PREDICTION_COLUMNS = [KEY, LABEL, "probability", "prediction"]


def predict_diagnosis_knn(
    df: DataFrame,
    features: Sequence[str] = FEATURES,
    params: knn.Setting = knn.Setting(NUM_NEIGHBORS),
) -> DataFrame:
    """Return the test rows with their training set `neighbors` and the k-NN `prediction`."""
    predictions = knn.predict(
        df.where("NOT is_test"), df.where("is_test"), features, LABEL, KEY, params
    )
    return predictions.fillna({"prediction": 0})


def predict_diagnosis_naive_bayes(
    df: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Fit naive Bayes on the training rows and return the test rows with `probability` and `prediction`."""
    return NaiveBayes.fit(df.where("NOT is_test"), features, LABEL).transform(
        df.where("is_test")
    )


def build_coefficient_table(
    spark: SparkSession,
    param_grid: Sequence[logistic.Setting],
    models: Sequence[logistic.LogisticModel],
) -> DataFrame:
    """Return one row per model and term, with its coefficient and odds ratio."""
    rows = (
        (params.penalty, params.class_weight, *term)
        for params, model in zip(param_grid, models)
        for term in model.terms()
    )
    coefficients = create_local_df(
        spark,
        rows,
        "penalty string, class_weight string, term string, coefficient double",
    )
    return coefficients.withColumn("odds_ratio", exp("coefficient"))


def stratified_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a random label for each test patient, following the class distribution of the training set."""
    split_df = train_test_split(spark, data_dir)
    return stratified_guess(
        split_df.where("NOT is_test"), split_df.where("is_test"), LABEL, [KEY]
    ).drop("is_test")


def knn_neighbors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each test patient's nine nearest neighbours in the training set using an exact search."""
    return _rank_neighbors(
        prepare_model_input(read_patients(spark, data_dir)).materialized(), reach=1.0
    )


def approx_knn_neighbors(
    spark: SparkSession,
    data_dir: str,
    reach: float = APPROXIMATE_REACH,
    cell_rows: int = APPROXIMATE_CELL_ROWS,
) -> DataFrame:
    """Find each test patient's nine nearest neighbours in the training set using a high-recall approximate search."""
    return _rank_neighbors(
        prepare_model_input(read_patients(spark, data_dir)).materialized(),
        reach,
        cell_rows,
    )


def knn_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test patient's diagnosis by unweighted majority vote of the nine nearest training patients."""
    predictions = predict_diagnosis_knn(
        prepare_model_input(read_patients(spark, data_dir)).materialized().rows
    )
    return predictions.selectExpr(
        KEY,
        LABEL,
        f"size(array_remove(neighbors.{LABEL}, 0)) AS positive_votes",
        "prediction",
    )


def naive_bayes_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test patient's diagnosis and probability with Gaussian naive Bayes."""
    return select_columns(
        predict_diagnosis_naive_bayes(
            prepare_model_input(read_patients(spark, data_dir)).rows
        ),
        PREDICTION_COLUMNS,
    )


def score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute accuracy, precision, recall and F1 for k-NN, naive Bayes and the majority-class baseline."""
    model_input = prepare_model_input(read_patients(spark, data_dir)).materialized()
    knn_df, bayes_df = run_concurrently(
        spark,
        lambda: predict_diagnosis_knn(model_input.rows),
        lambda: predict_diagnosis_naive_bayes(model_input.rows),
    )
    predictions = {
        "knn": knn_df,
        "naive_bayes": bayes_df,
        "majority": majority_guess(model_input.train, model_input.test, LABEL),
    }
    return score_table(confusion_by_model(predictions, LABEL), ["model"])


def logistic_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lasso and ridge coefficients and odds ratios at C = 1, with and without balanced class weights."""
    train = prepare_model_input(read_patients(spark, data_dir)).materialized().train
    param_grid = [*logistic.grid("lasso", [1.0]), *logistic.grid("ridge", [1.0])]
    return build_coefficient_table(
        spark, param_grid, logistic.fit(train, FEATURES, LABEL, param_grid)
    )


def ridge_logistic_predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each test patient's diagnosis and probability with ridge logistic regression at C = 1."""
    model_input = prepare_model_input(read_patients(spark, data_dir)).materialized()
    (model,) = logistic.fit(
        model_input.train, FEATURES, LABEL, [logistic.Setting("ridge")]
    )
    return select_columns(model.transform(model_input.test), PREDICTION_COLUMNS)


def diagnosis_forest_predict(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    trees: forest.Setting = DIAGNOSIS_FOREST_PARAMS,
) -> DataFrame:
    """Predict test diagnoses with a random forest (40 fully grown trees by default) and write feature importances."""
    model_input = prepare_model_input(read_patients(spark, data_dir)).materialized()
    model = trees.fit(model_input.train, FEATURES, LABEL, [KEY])
    store(
        model.importances(),
        f"{resolve_output_folder(spark, output_dir)}/diagnosis_forest_importances",
    )
    return select_columns(model.transform(model_input.test), PREDICTION_COLUMNS)


def diagnosis_forest_importances(
    spark: SparkSession, data_dir: str, trees: forest.Setting = DIAGNOSIS_FOREST_PARAMS
) -> DataFrame:
    """Rank features by their importance in the diagnosis random forest."""
    train = prepare_model_input(read_patients(spark, data_dir)).materialized().train
    return trees.fit(train, FEATURES, LABEL, [KEY]).importances()


def _rank_neighbors(
    model_input: ModelInput, reach: float, cell_rows: int | None = None
) -> DataFrame:
    test, train = (
        df.selectExpr(KEY, f"{double_array(FEATURES)} AS point")
        for df in (model_input.test, model_input.train)
    )
    neighbors = nearest_neighbors(
        test, train, KEY, len(FEATURES), NUM_NEIGHBORS, reach=reach, cell_rows=cell_rows
    )
    return neighbors.selectExpr(KEY, "posexplode(neighbors)").selectExpr(
        KEY,
        "pos + 1 AS neighbor_rank",
        "col.id AS neighbor_id",
        "col.distance AS distance",
    )
