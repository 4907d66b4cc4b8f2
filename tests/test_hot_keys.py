"""Skew join tests on a dataset where one ticket accounts for about a third of all payments or lines."""

import pytest
from pyspark.sql.functions import expr

from tests.support import get_executed_plan
from tillmark.plans.retail import audits, baskets, lines, payments, visits
from tillmark.plans.retail.scope import SOURCE_TABLES, TICKET_KEY, Scope
from tillmark.session import session_settings
from tillmark.sources.tables import Tables, read_table

SEQUENCE_COLUMNS = {"card_payments": "pmt_seq_no", "ticket_lines": "lin_seq_no"}
LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}
JOBS_BY_HOT_TABLE = [
    ("card_payments", payments.ticket_header),
    (
        "card_payments",
        lambda spark, data_dir: visits.visit_payments(Tables(spark, data_dir), Scope()),
    ),
    (
        "card_payments",
        lambda spark, data_dir: payments_with_products(Tables(spark, data_dir)),
    ),
    ("ticket_lines", lines.payment_lines),
    ("ticket_lines", audits.pos_key_audit),
]


def payments_with_products(tables):
    return visits.visit_payments(
        tables, Scope(), baskets.get_ticket_skus(tables, Scope())
    )


@pytest.fixture(scope="module")
def hot_dirs(spark, medium_dir, tmp_path_factory):
    """Map each table in `SEQUENCE_COLUMNS` to a copy of the dataset where that table is skewed on one ticket."""
    hot_ticket = (
        visits.visit_payments(Tables(spark, medium_dir), Scope())
        .orderBy(*TICKET_KEY)
        .first()
    )
    data_dirs = {
        hot_table: str(tmp_path_factory.mktemp(hot_table))
        for hot_table in SEQUENCE_COLUMNS
    }
    for hot_table, data_dir in data_dirs.items():
        for name in SOURCE_TABLES:
            df = read_table(spark, medium_dir, name)
            if name == hot_table:
                hot_row_df = df.where(
                    " AND ".join(
                        f"{key_col} = '{hot_ticket[key_col]}'" for key_col in TICKET_KEY
                    )
                ).limit(1)
                sequence_numbers = expr(
                    f"explode(sequence(100, {100 + df.count() // 2}))"
                )
                df = df.union(
                    hot_row_df.withColumn(SEQUENCE_COLUMNS[name], sequence_numbers)
                )
            df.write.parquet(f"{data_dir}/{name}.parquet")
    return data_dirs


@pytest.mark.parametrize(("hot_table", "job"), JOBS_BY_HOT_TABLE)
def test_hot_key_triggers_skew_join_optimization(
    spark, hot_dirs, like_a_cluster, hot_table, job
):
    with session_settings(spark, LOW_SKEW_THRESHOLD_CONF):
        result_df = job(spark, hot_dirs[hot_table])
        result_df.toArrow()
    assert "SortMergeJoin(skew=true)" in get_executed_plan(result_df)
