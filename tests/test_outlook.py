import pytest
from pyspark.sql.functions import expr

from tests.support import assert_tables_equal, run_sql
from tillmark import cli
from tillmark.models import forest
from tillmark.plans.retail import duckdb_sql as sql
from tillmark.plans.retail import features, outlook
from tillmark.plans.retail.scope import VISIT_KEY
from tillmark.sources.published import Output, read_stored_table

MODEL_SET_LINES = f"""(SELECT customer_key, visit_number, is_test, will_return FROM ({sql.OFF_HOURS_MODEL_SET}))
    JOIN ({sql.CUSTOMER_VISITS}) USING (customer_key, visit_number)
    JOIN ({sql.PAYMENT_LINES}) USING (db_key, bus_dat, doc_id, pmt_seq_no)"""
TRAINING_BEST_SELLERS = f"""
    SELECT sku, count(DISTINCT (bus_dat, doc_id)) AS ticket_count,
           row_number() OVER (ORDER BY ticket_count DESC, sku)::INT AS sales_rank
    FROM {MODEL_SET_LINES} WHERE will_return AND NOT is_test GROUP BY sku QUALIFY sales_rank <= 100"""
TOP_ITEM_LINES = f"""
    SELECT customer_key, visit_number, is_test, will_return, count(sales_rank)::INT AS top_item_lines
    FROM {MODEL_SET_LINES} LEFT JOIN ({TRAINING_BEST_SELLERS}) USING (sku) GROUP BY ALL"""


def test_models_beat_baseline_without_test_label_leakage(
    spark, medium_dir, tmp_path, monkeypatch
):
    result = outlook.return_model_without_leak(
        spark, medium_dir, str(tmp_path)
    ).toArrow()
    output = Output(spark, f"{tmp_path}/return_model_without_leak")
    assert_tables_equal(
        output.table("best_sellers"), run_sql(medium_dir, TRAINING_BEST_SELLERS)
    )
    assert_tables_equal(result.select(range(5)), run_sql(medium_dir, TOP_ITEM_LINES))

    train, test = (pdf for _, pdf in result.to_pandas().groupby("is_test"))
    assert ((train["forest_probability"] > 0.5) == train["will_return"]).mean() > 0.95
    for row in output.table("scores").collect():
        accuracy = (
            (test[f"{row.model}_probability"] > 0.5) == test["will_return"]
        ).mean()
        assert row.accuracy_pct == pytest.approx(100 * accuracy, abs=0.005)
        assert accuracy >= test["will_return"].value_counts(normalize=True).max() + 0.05

    original_build = features.build_model_set
    flipped_test_label = expr("will_return != is_test")
    monkeypatch.setattr(
        features,
        "build_model_set",
        lambda df: original_build(df).withColumn("will_return", flipped_test_label),
    )
    assert_tables_equal(
        outlook.return_model_without_leak(spark, medium_dir).withColumn(
            "will_return", flipped_test_label
        ),
        result,
    )


def test_saved_model_ranks_customers_from_later_period(
    spark, medium_dir, tmp_path, monkeypatch
):
    ranked_df = outlook.customer_return_outlook(spark, medium_dir, str(tmp_path))
    scoring_period_sql = sql.OFF_HOURS_MODEL_SET.replace(
        "2015-12-03", "2016-03-03"
    ).replace("2013-12-01", "2015-12-04")
    columns = [*VISIT_KEY, "retail_spend_cnt", "qsr_spend_cnt"]
    last_visits_sql = f"""SELECT {", ".join(columns)}, ticket_count::BIGINT AS ticket_count
                      FROM ({scoring_period_sql}) QUALIFY visit_number = max(visit_number) OVER (PARTITION BY customer_key)"""
    assert_tables_equal(
        ranked_df.select(*columns, "ticket_count"), run_sql(medium_dir, last_visits_sql)
    )

    ranked_pdf = ranked_df.toPandas().sort_values(
        ["probability", "customer_key"], ascending=[False, True]
    )
    assert ranked_pdf["return_rank"].tolist() == list(range(1, len(ranked_pdf) + 1))
    frequent_prob, first_time_prob = (
        ranked_pdf.query(condition)["probability"].mean()
        for condition in ("visit_number > 3", "visit_number == 1")
    )
    assert frequent_prob >= first_time_prob + 0.1

    monkeypatch.delattr(forest.Setting, "fit")
    path_args = [
        "--data",
        medium_dir,
        "--model",
        f"{tmp_path}/return_model",
        "--output",
        f"{tmp_path}/again",
    ]
    cli.main(["rank", *path_args, "--analysed", "2015-12-04", "2016-03-03"])
    assert_tables_equal(read_stored_table(spark, f"{tmp_path}/again"), ranked_df)
