from tests.support import get_executed_plan, to_sorted_tuples
from tillmark.operators import keys
from tillmark.plans.retail import audits


def test_count_duplicates_scales_partitions_with_row_count(spark, monkeypatch):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    monkeypatch.setattr(keys, "COUNTED_ROWS_PER_TASK", 100)
    counts_df = keys.count_duplicates(
        spark.range(0, 600, 1, 2).selectExpr("nullif(id % 3, 0) AS key"), ["key"]
    )
    assert (
        to_sorted_tuples(counts_df) == [(None, 200), (1, 200), (2, 200)]
        and counts_df.rdd.getNumPartitions() == 6
    )


def test_audit_aggregates_by_ticket_before_join_and_preserves_line_counts(
    spark, like_a_cluster
):
    common_exprs = "1 AS db_key", "DATE '2015-01-02' AS bus_dat"
    ticket_date_expr = "if(id % 4 = 0, NULL, DATE '2015-01-01') AS ticket_date_calc"
    lines_df = spark.range(0, 30, 1, 2).selectExpr(
        *common_exprs,
        "id % 20 div 10 AS doc_id",
        "id % 10 AS lin_seq_no",
        ticket_date_expr
    )
    tickets_df = spark.range(1).selectExpr(*common_exprs, "id AS doc_id")
    audit_df = audits._audit_table(
        lines_df, [*tickets_df.columns, "lin_seq_no"], {"no_ticket": tickets_df}
    )
    assert to_sorted_tuples(audit_df) == [
        ("late", 15, 20),
        ("no_date", 5, 20),
        ("no_ticket", 10, 20),
        ("repeated", 10, 20),
    ]
    assert (
        "distinct_rows"
        in get_executed_plan(audit_df)
        .partition("SortMergeJoin")[2]
        .partition("== Initial Plan ==")[0]
    )
