"""Tests for the retail jobs' approximations, side outputs, query plans and data quality checks."""

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, size

from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    run_sql,
    count_shuffles,
    to_sorted_tuples,
)
from tillmark.plans.retail import (
    audits,
    baskets,
    lines,
    payments,
    sales,
    segments,
    traffic,
    visit_table,
    visits,
)
from tillmark.plans.retail import duckdb_sql as sql
from tillmark.plans.retail.scope import Scope
from tillmark.runtime import create_local_df
from tillmark.sources.published import read_stored_table
from tillmark.sources.tables import Tables, read_table


def test_approximate_quartiles_are_within_rank_error(spark, medium_dir):
    amounts = (
        read_table(spark, medium_dir, "ticket_lines")
        .select("max_category", "ext_prc")
        .toPandas()
        .dropna()
    )
    actual = sales.approx_line_quartiles(spark, medium_dir).collect()
    assert len(actual) == amounts["max_category"].nunique()
    for category, n, min_amount, *quartiles, max_amount in actual:
        values = amounts["ext_prc"][amounts["max_category"] == category]
        assert (n, min_amount, max_amount) == (len(values), values.min(), values.max())
        for quantile, amount in zip((0.25, 0.5, 0.75), quartiles):
            assert (values == amount).any()
            assert (values < amount).sum() <= (quantile + 0.001) * n + 1 and (
                values <= amount
            ).sum() >= (quantile - 0.001) * n - 1


def test_approximate_best_sellers_are_within_error_tolerance(spark, medium_dir):
    query = "SELECT db_key, str_id, item_no, count(DISTINCT (bus_dat, doc_id)) AS exact FROM ticket_lines GROUP BY ALL"
    joined_pdf = (
        run_sql(medium_dir, query)
        .to_pandas()
        .merge(sales.approx_best_sellers(spark, medium_dir).toPandas(), "left")
    )
    for _, store in joined_pdf.groupby(["db_key", "str_id"]):
        tolerance = (0.05 * store["exact"]).clip(lower=2)
        is_ranked = store["sales_rank"].notna()
        assert sorted(store["sales_rank"][is_ranked]) == list(
            range(1, min(100, len(store)) + 1)
        )
        assert ((store["ticket_count"] - store["exact"]).abs() <= tolerance)[
            is_ranked
        ].all()
        assert (store["exact"] <= store["ticket_count"].min() + tolerance)[
            ~is_ranked
        ].all()


def test_approximate_customer_counts(spark, medium_dir):
    query = """
        SELECT db_key, str_id, period,
               count(DISTINCT (right(cr_card_no_msk, 4), string_split(upper(trim(cr_card_nam, ' ')), ' ')[-1]))
        FROM (SELECT *, unnest([strftime(ticket_date_calc, '%Y-%m'), 'all']) AS period FROM card_payments)
        WHERE cr_card_no_msk IS NOT NULL AND cr_card_nam IS NOT NULL AND ticket_date_calc IS NOT NULL GROUP BY ALL"""
    approx = to_sorted_tuples(sales.approx_monthly_customers(spark, medium_dir))
    exact = to_sorted_tuples(run_sql(medium_dir, query))
    assert {row[:3]: row[3] for row in approx} == pytest.approx(
        {row[:3]: row[3] for row in exact}, rel=0.05, abs=2
    )


def test_segmentation_input_matches_model_set_features(spark, awkward_dir):
    df = segments.build_segmentation_input(spark, awkward_dir, Scope())
    assert_tables_equal(
        df, run_sql(awkward_dir, sql.OFF_HOURS_MODEL_SET).select(df.columns)
    )


def test_dropped_payments_are_written_with_exclusion_reason(
    spark, awkward_dir, tmp_path
):
    audits.payment_exclusion_audit(spark, awkward_dir, str(tmp_path))
    expected = run_sql(
        awkward_dir, f"FROM ({sql.PAYMENT_EXCLUSION_AUDIT}) WHERE outcome != 'kept'"
    )
    assert_tables_equal(
        read_stored_table(spark, f"{tmp_path}/dropped_payments"), expected
    )


def test_tickets_are_written_to_separate_tables_by_business_hours(
    spark, awkward_dir, tmp_path
):
    traffic.ticket_calendar_features(spark, awkward_dir, str(tmp_path))
    for name, condition in {
        "business_hours_tickets": "biz_hours",
        "other_hours_tickets": "NOT biz_hours",
    }.items():
        expected = run_sql(
            awkward_dir, f"FROM ({sql.TICKET_CALENDAR_FEATURES}) WHERE {condition}"
        )
        assert_tables_equal(read_stored_table(spark, f"{tmp_path}/{name}"), expected)


def test_ticket_header_uses_one_shuffle(spark, medium_dir, like_a_cluster):
    assert (
        count_shuffles(get_executed_plan(payments.ticket_header(spark, medium_dir)))
        == 1
    )


def test_payment_basket_join_does_not_rescan_or_reshuffle_lines(
    spark, medium_dir, like_a_cluster
):
    tables = Tables(spark, medium_dir)
    baskets_df = baskets.build_baskets(tables, Scope())
    baskets_plan = get_executed_plan(baskets_df)
    joined_plan = get_executed_plan(visits.visit_payments(tables, Scope(), baskets_df))
    assert count_shuffles(joined_plan) == count_shuffles(baskets_plan) + 1
    assert joined_plan.count("FileScan") == baskets_plan.count("FileScan") + len(
        ["card_payments", "tickets"]
    )


def test_visit_table_is_not_published_on_key_conflict(spark, awkward_dir, tmp_path):
    payments_df = read_table(spark, awkward_dir, "card_payments")
    table = visit_table.get_visit_table(spark, str(tmp_path))
    conflicting_df = payments_df.union(
        payments_df.withColumn("cr_card_no_msk", lit("9999"))
    )
    with pytest.raises(ValueError, match="key of customer_visit_table is not unique"):
        visit_table.store_visit_table(
            Tables(spark, awkward_dir, card_payments=conflicting_df), Scope(), table
        )
    assert table.version() == 0


def test_outlet_dimension_rejects_duplicate_keys(spark, awkward_dir, tmp_path):
    for name in ("outlet_lookup", "outlet_lookup", "sales_outlets", "stores"):
        read_table(spark, awkward_dir, name).write.parquet(
            f"{tmp_path}/{name}.parquet", mode="append"
        )
    with pytest.raises(PySparkException, match="key of outlet_dimension is not unique"):
        lines.outlet_dimension(spark, str(tmp_path)).collect()


def test_pack_lines_bounds_row_size_for_large_ticket_without_changing_basket(
    spark, awkward_dir
):
    tables = Tables(spark, awkward_dir)
    sample_df = (
        lines.get_store_lines(tables, Scope())
        .where("doc_id < 30 AND lin_seq_no < 9")
        .distinct()
    )
    exploded_df = sample_df.withColumn(
        "lin_seq_no",
        expr("explode(sequence(lin_seq_no * 500, lin_seq_no * 500 + 499))"),
    )
    bounded_df, unbounded_df = (
        baskets.pack_lines(exploded_df, lines.build_outlet_lookup(tables), limit)
        for limit in (9, 10**6)
    )
    assert bounded_df.agg(F.max(size("entries"))).first()[0] <= 19
    assert_tables_equal(
        *(
            baskets.summarize_baskets(packed_df).drop("skus", "sku_lines")
            for packed_df in (bounded_df, unbounded_df)
        )
    )


def test_lines_use_filter_pushdown_and_join_without_shuffle(
    spark, medium_dir, like_a_cluster
):
    tables = Tables(spark, medium_dir)
    plan = get_executed_plan(
        baskets.pack_lines(
            lines.get_store_lines(tables, Scope()), lines.build_outlet_lookup(tables)
        )
    )
    assert (
        "SortMergeJoin" not in plan
        and "qty_sold" not in plan
        and "PushedFilters: [IsNotNull" in plan
    )


@pytest.mark.parametrize("run", [1, 2, 3, 100])
def test_repeat_products_are_counted_across_chunk_boundaries(spark, run):
    skus_per_visit = [["a", "a", "b"], ["a", "b", "c"], ["c"], ["a"], ["a", "a"]]
    rows = [
        (1, visit_number, skus) for visit_number, skus in enumerate(skus_per_visit, 1)
    ] + [(2, 1, ["a"])]
    visits_df = create_local_df(
        spark, rows, "customer_key bigint, visit_number int, skus array<string>"
    )
    assert [
        row[-1]
        for row in to_sorted_tuples(
            baskets.with_repeat_products(visits_df, run).drop("skus")
        )
    ] == [0, 2, 1, 0, 1, 0]
