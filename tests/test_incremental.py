"""Tests for tables that are updated incrementally, one batch at a time."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    run_sql,
    to_sorted_tuples,
)
from tillmark.plans.retail import duckdb_sql as sql
from tillmark.plans.retail import traffic
from tillmark.plans.retail.audits import HISTORY_TABLES
from tillmark.plans.retail.incremental import IncrementalVisits, get_business_days
from tillmark.plans.retail.scope import CUSTOMER_NATURAL_KEY
from tillmark.runtime import create_local_df
from tillmark.sources.published import StoredTable
from tillmark.sources.tables import Tables, read_table


def filter_tables(history, **conditions):
    filtered_tables = {
        name: history[name].where(condition) for name, condition in conditions.items()
    }
    return Tables(history.spark, history.data_dir, **filtered_tables)


def filter_history(history, condition):
    return filter_tables(history, **dict.fromkeys(HISTORY_TABLES, condition))


def test_incremental_visits_match_full_build_with_partial_tickets(
    spark, awkward_dir, tmp_path
):
    history = Tables(spark, awkward_dir)
    visits = IncrementalVisits(spark, str(tmp_path), buckets=3)
    before_cutoff = col("bus_dat") < date(2015, 1, 1)
    first_batch = filter_tables(
        history,
        tickets=before_cutoff,
        card_payments="doc_id % 5 != 0",
        ticket_lines="lin_seq_no % 3 != 0",
    )
    visits.merge(first_batch, get_business_days(first_batch))
    visits.merge(history, get_business_days(history))
    assert_tables_equal(visits.read(), run_sql(awkward_dir, sql.CUSTOMER_VISIT_TABLE))

    files_before = set(visits.stored.read().inputFiles())
    visits.merge(history, get_business_days(history))
    assert set(visits.stored.read().inputFiles()) == files_before


def test_small_batch_touches_only_affected_days_and_customers(
    spark, medium_dir, tmp_path, monkeypatch
):
    history = Tables(spark, medium_dir)
    visits = IncrementalVisits(spark, str(tmp_path), buckets=32)
    day = date(2014, 6, 3)
    on_day = col("bus_dat") == day
    initial_load = filter_history(history, ~on_day)
    visits.merge(initial_load, get_business_days(initial_load))

    scanned_dirs = []
    original_scan = StoredTable._scan
    with monkeypatch.context() as patch:
        patch.setattr(
            StoredTable,
            "_scan",
            lambda table, *args: scanned_dirs.extend(args[0])
            or original_scan(table, *args),
        )
        visits.merge(filter_history(history, on_day), [day])
    assert_tables_equal(visits.read(), run_sql(medium_dir, sql.CUSTOMER_VISIT_TABLE))

    day_visits_df = visits.stored.read().where(on_day)
    buckets = {
        f"_partition={bucket_id}"
        for (bucket_id,) in day_visits_df.selectExpr(visits.stored.partition).collect()
    }
    change_dirs = visits.stored.record()["changes"]
    assert 0 < len(buckets) < 16
    assert (
        {path.split("/")[1] for path in scanned_dirs}
        == {path.split("/")[1] for path in change_dirs}
        == buckets
    )
    written_df = spark.read.parquet(
        *(f"{visits.stored.path}/{path}" for path in change_dirs)
    )
    assert written_df.join(day_visits_df, CUSTOMER_NATURAL_KEY, "left_anti").isEmpty()


def test_merged_counts_match_full_build_regardless_of_batch_order(
    spark, awkward_dir, tmp_path
):
    tickets = read_table(spark, awkward_dir, "tickets")
    counts = traffic.get_merged_counts_table(spark, str(tmp_path))
    applied = [
        traffic.merge_hourly_counts(
            counts, tickets.where(f"doc_id % 3 = {batch_id}"), batch_id
        )
        for batch_id in (2, 0, 2, 1)
    ]
    assert applied == [True, True, False, True]
    assert_tables_equal(
        counts.read().drop("first_batch", "last_batch"),
        run_sql(awkward_dir, sql.STORE_HOURLY_COUNTS),
    )
    assert counts.read().where("first_batch > last_batch").isEmpty()


def test_tickets_are_deduplicated_across_batches_after_crash(
    spark, awkward_dir, tmp_path, monkeypatch
):
    def failing_upsert(*_):
        raise OSError("power cut")

    tickets = read_table(spark, awkward_dir, "tickets")
    counts = traffic.get_merged_counts_table(spark, str(tmp_path))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="power cut"):
        patch.setattr(counts, "upsert", failing_upsert)
        traffic.merge_hourly_counts(counts, tickets.where("doc_id % 3 > 0"), 1)
    for batch_id, condition in [
        (2, "doc_id % 3 < 2"),
        (1, "doc_id % 3 > 0"),
        (3, "true"),
    ]:
        assert traffic.merge_hourly_counts(counts, tickets.where(condition), batch_id)
    assert_tables_equal(
        counts.read().drop("first_batch", "last_batch"),
        run_sql(awkward_dir, sql.STORE_HOURLY_COUNTS),
    )


def test_sku_arrays_are_aggregated_before_visits_are_shuffled(
    spark, tmp_path, like_a_cluster
):
    visits = IncrementalVisits(spark, str(tmp_path), buckets=1)
    # The card number and cardholder name are synthetic.
    visit = dict.fromkeys(visits.stored.schema.names) | {
        "cc4": "1234",
        "cc_last_name": "DOE",
        "visit_number": 1,
    }
    visit |= {
        "ticket_date": date(2014, 6, 3),
        "will_return": True,
        "skus": ["a", "b"],
        "sku_lines": [2, 1],
    }
    visits.stored.upsert(create_local_df(spark, [visit.values()], visits.stored.schema))
    result_df = visits.read().select("customer_key", "top_item_lines")
    assert "zip_with" in get_executed_plan(result_df).partition("SortMergeJoin")[2]
    assert to_sorted_tuples(result_df) == [(1, 3)]
