"""Return models for production use: training without label leakage, and scoring customers after the study period."""

from __future__ import annotations

from dataclasses import replace
from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, max_by, struct

from tillmark.functions.sql import select_columns
from tillmark.models import forest
from tillmark.operators.ordering import with_surrogate_key
from tillmark.plans.retail import baskets, features
from tillmark.plans.retail.features import LABEL
from tillmark.plans.retail.return_models import (
    RETURN_FOREST_PARAMS,
    ReturnModel,
    TrainingRun,
)
from tillmark.plans.retail.scope import TICKET_KEY, VISIT_KEY, Scope
from tillmark.plans.retail.traffic import count_hourly_tickets
from tillmark.plans.retail.visit_table import build_enriched_visits
from tillmark.plans.retail.visits import scale_partitions_for_history
from tillmark.runtime import (
    materialize,
    materialize_compactly,
    materialize_evenly,
    materialize_result,
    resolve_output_folder,
    scratch_space,
)
from tillmark.session import bounded_tasks
from tillmark.sources.published import Output, store
from tillmark.sources.tables import Tables


def recompute_top_items_without_leakage(
    model_set: DataFrame, visit_baskets: DataFrame, top_n: int
) -> tuple[DataFrame, DataFrame]:
    """Recompute `top_item_lines` using best sellers ranked on the training rows only.

    `visit_baskets` must contain each visit's ticket key, `skus` and `sku_lines`.
    Returns the updated model set and the best sellers.
    """
    # Force a sort-merge join: Spark estimates table size from the compressed files and would otherwise
    # broadcast product arrays that are far larger in memory.
    products = select_columns(
        visit_baskets, [*VISIT_KEY, *TICKET_KEY, "skus", "sku_lines"]
    ).hint("merge")
    with bounded_tasks(
        visit_baskets.sparkSession,
        products.selectExpr("nvl(sum(array_size(skus)), 0)").first()[0],
    ):
        joined = materialize_compactly(model_set.join(products, VISIT_KEY))
        best_sellers = materialize(
            baskets.rank_best_sellers(joined.where("NOT is_test"), top_n)
        )
    recomputed = baskets.with_top_item_lines(joined, best_sellers).withColumn(
        "top_item_lines", expr("double(top_item_lines)")
    )
    return (
        materialize_evenly(select_columns(recomputed, model_set.columns), VISIT_KEY),
        best_sellers,
    )


def return_model_without_leak(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
    trees: forest.Setting = RETURN_FOREST_PARAMS,
) -> DataFrame:
    """Train both return models without test label leakage and score every evening and Sunday visit.

    Publishes the training set's best sellers, the test scores, segments, feature importances and coefficients.
    """
    tables = Tables(spark, data_dir)
    with scale_partitions_for_history(tables), scratch_space():
        visits = materialize_result(lambda: build_enriched_visits(tables, scope))
        visit_features = features.build_features(
            visits, count_hourly_tickets(tables["tickets"], scope)
        )
        model_set, best_sellers = recompute_top_items_without_leakage(
            features.build_model_set(visit_features), visits, scope.top_items
        )
    training = TrainingRun.run(model_set, trees)
    output = Output(
        spark, f"{resolve_output_folder(spark, output_dir)}/return_model_without_leak"
    )
    output.publish_tables({**training.reports(), "best_sellers": best_sellers})
    input_exprs = ["int(top_item_lines) AS top_item_lines", "segment"]
    scored = training.probabilities()
    return scored.selectExpr(
        *VISIT_KEY,
        "is_test",
        LABEL,
        *input_exprs,
        "forest_probability",
        "lasso_probability",
    )


def rank_customers(
    spark: SparkSession,
    data_dir: str,
    model_output: Output,
    date_range: tuple[date, date],
    output_path: str,
    scope: Scope = Scope(),
) -> DataFrame:
    """Score each customer's latest evening or Sunday visit in `date_range` with a saved model and write the ranking.

    Monthly means and store traffic are computed over `date_range`. The model is not refitted.
    """
    output_exprs = [
        "ticket_date",
        "retail_spend_cnt",
        "qsr_spend_cnt",
        "bigint(ticket_count) AS ticket_count",
        "segment",
    ]
    with scratch_space():
        visit_features = features.build_features_from_history(
            spark, data_dir, replace(scope, analysed=date_range), ["ticket_date"]
        )
        visits = features.select_off_hours_inputs(visit_features, also=["ticket_date"])
        latest_visits = visits.groupBy("customer_key").agg(
            max_by(struct("*"), "visit_number").alias("last")
        )
        scored = ReturnModel.load(model_output).transform(
            materialize_compactly(latest_visits.select("last.*"))
        )
        predictions = scored.selectExpr(
            *VISIT_KEY, *output_exprs, "probability", "-probability AS likeliest_first"
        )
        ranked = with_surrogate_key(
            predictions,
            ["likeliest_first", "customer_key"],
            "return_rank",
            compact=True,
        )
        return store(ranked.drop("likeliest_first"), output_path)


def customer_return_outlook(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Fit and save the return model, then rank customers seen after the study period by return probability."""
    output_dir = resolve_output_folder(spark, output_dir)
    model_output = Output(spark, f"{output_dir}/return_model")
    ReturnModel.fit(
        features.off_hours_model_set(spark, data_dir, scope).where("NOT is_test")
    ).save(model_output)
    post_study_range = scope.analysed[1] + timedelta(days=1), scope.loaded[1]
    return rank_customers(
        spark,
        data_dir,
        model_output,
        post_study_range,
        f"{output_dir}/customer_return_outlook",
        scope,
    )
