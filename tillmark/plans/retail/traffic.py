"""Store traffic: hourly ticket counts and per-ticket calendar and time-of-day features."""

from __future__ import annotations

from importlib import resources

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, month, year

from tillmark.functions.calendar import decimal_hour, month_decimal, iso_weekday
from tillmark.functions.sql import select_columns
from tillmark.operators.cleaning import split_by
from tillmark.operators.keys import deduplicate
from tillmark.plans.retail.scope import STORE_KEY, TICKET_KEY, Scope
from tillmark.runtime import (
    run_concurrently,
    materialize,
    materialize_compactly,
    resolve_output_folder,
)
from tillmark.session import bounded_tasks
from tillmark.sources.csv_files import read_csv, write_csv
from tillmark.sources.published import (
    PERIOD_DAYS,
    Output,
    StoredTable,
    period_partition_expr,
    store,
)
from tillmark.sources.tables import read_table

# Times are decimal hours and weekdays are ISO (Monday = 1). Saturday before 17:00 is neither business nor off hours.
OPEN_HOURS = "ticket_time BETWEEN 7 AND 23.5"
BUSINESS_HOURS = "ticket_time < 17 AND weekday_number < 6"
OFF_HOURS = "ticket_time >= 17 OR weekday_number = 7"

HOUR = ["ticket_date", "ticket_hour"]
STORE_HOUR = [*STORE_KEY, *HOUR]
HOURLY_SCHEMA = "ticket_date date, ticket_hour int, ticket_count bigint"
STORE_HOURLY_SCHEMA = f"db_key int, str_id string, {HOURLY_SCHEMA}"
# Hourly counts have few rows per store, so each partition covers a year.
HOURLY_PARTITION = period_partition_expr("ticket_date", 365)
CLAIM_SCHEMA = "db_key int, bus_dat date, doc_id bigint, batch int"
# Input bytes per counting task. A ticket takes about 10 bytes in a file or shuffle, but about 100 in a hash table.
COUNTED_BYTES = 1 << 22


def count_hourly_tickets(tickets: DataFrame, scope: Scope) -> DataFrame:
    """Count the store's tickets per hour in the analysis window using the packaged query, materialized as Parquet.

    Deduplication holds all of a task's ticket keys in memory, so the task count scales with the number of tickets.
    """
    query = (
        resources.files(__package__)
        .joinpath("hourly_ticket_counts.sql")
        .read_text(encoding="utf-8")
    )
    first_day, last_day = scope.analysed
    query_params = {
        "db_key": scope.db_key,
        "store": scope.store,
        "first_day": first_day,
        "last_day": last_day,
    }
    with bounded_tasks(tickets.sparkSession, tickets.count(), COUNTED_BYTES):
        return materialize_compactly(
            tickets.sparkSession.sql(query, query_params, tickets=tickets)
        )


def get_hourly_counts_export(spark: SparkSession, output_dir: str) -> Output:
    """The CSV export of one store's hourly counts in an output folder."""
    return Output(spark, f"{output_dir}/hourly_ticket_counts")


def export_hourly_counts(
    tickets: DataFrame, scope: Scope, target: Output, label: str = "run"
) -> None:
    """Publish the hourly ticket counts as CSV, superseding the previous version."""
    target.publish(
        lambda folder: write_csv(count_hourly_tickets(tickets, scope), folder), label
    )


def read_hourly_counts(export: Output) -> DataFrame:
    """Read the exported counts, mapping columns by position regardless of their names in the query."""
    return read_csv(export.spark, export.folder(), HOURLY_SCHEMA, by_position=True)


def count_tickets_by_store_hour(tickets: DataFrame) -> DataFrame:
    """Compute `ticket_count` per store and hour from a batch or streaming DataFrame of tickets."""
    dated_tickets = tickets.where("ticket_date_calc IS NOT NULL")
    ticket_hours = dated_tickets.selectExpr(
        *TICKET_KEY,
        "str_id",
        "ticket_date_calc AS ticket_date",
        "hour(tkt_dt) AS ticket_hour",
    )
    return (
        deduplicate(ticket_hours)
        .groupBy(*STORE_HOUR)
        .agg(count("*").alias("ticket_count"))
    )


def get_merged_counts_table(spark: SparkSession, output_dir: str) -> StoredTable:
    """The table of all stores' hourly counts, which deliveries are merged into, in an output folder."""
    schema = f"{STORE_HOURLY_SCHEMA}, first_batch int, last_batch int"
    return StoredTable(
        spark,
        f"{output_dir}/merged_hourly_counts",
        schema,
        STORE_HOUR,
        HOURLY_PARTITION,
    )


def merge_hourly_counts(
    counts: StoredTable, tickets: DataFrame, batch: int, days: int = PERIOD_DAYS
) -> bool:
    """Merge a batch of tickets into the stored counts. Return False if the batch number was already merged.

    A ticket is counted only in the first batch that contains it: each batch claims its new ticket keys in a
    deduplication table and skips keys claimed by other batches. The counts and the batch label are committed
    atomically, so a restart cannot lose or double-count a batch. Only the affected partitions are read; each
    partition of the deduplication table spans `days` days.
    """
    label = f"batch-{batch}"
    if counts.has(label):
        return False
    claims_table = StoredTable(
        counts.spark,
        f"{counts.path}/_tickets",
        CLAIM_SCHEMA,
        TICKET_KEY,
        period_partition_expr("bus_dat", days),
    )
    ticket_keys = select_columns(tickets, TICKET_KEY)
    existing_claims = claims_table.read_around(ticket_keys)
    claims_table.append(
        ticket_keys.distinct()
        .join(existing_claims, TICKET_KEY, "left_anti")
        .withColumn("batch", lit(batch)),
        label,
    )
    new_tickets = tickets.join(
        existing_claims.where(col("batch") != batch), TICKET_KEY, "left_anti"
    )
    batch_counts = materialize(
        count_tickets_by_store_hour(new_tickets).withColumnRenamed(
            "ticket_count", "added"
        )
    )
    merged_counts = batch_counts.join(
        counts.read_around(batch_counts), STORE_HOUR, "left"
    ).selectExpr(
        *STORE_HOUR,
        "added + coalesce(ticket_count, 0) AS ticket_count",
        f"least(first_batch, {batch}) AS first_batch",
        f"greatest(last_batch, {batch}) AS last_batch",
    )
    counts.upsert(merged_counts, label)
    return True


def with_calendar_features(
    df: DataFrame, day: str, hour: Column, minute: Column
) -> DataFrame:
    """Add the year, month, decimal month and weekday of `day`, `ticket_hour`, decimal `ticket_time` and hour flags."""
    calendar_columns = {
        "ticket_year": year(day),
        "ticket_month": month(day),
        "ticket_month_decimal": month_decimal(day),
        "weekday_number": iso_weekday(day),
        "ticket_hour": hour,
        "ticket_time": decimal_hour(hour, minute),
    }
    flag_columns = {
        "open_hours": expr(OPEN_HOURS),
        "biz_hours": expr(BUSINESS_HOURS),
        "off_hours": expr(OFF_HOURS),
    }
    return df.withColumns(calendar_columns).withColumns(flag_columns)


def hourly_ticket_counts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Count the store's tickets per day and hour, and publish the counts as CSV."""
    export = get_hourly_counts_export(spark, resolve_output_folder(spark, output_dir))
    export_hourly_counts(read_table(spark, data_dir, "tickets"), scope, export)
    return read_hourly_counts(export)


def ticket_calendar_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute calendar and time-of-day features per dated ticket; store business-hours and other tickets separately."""
    output_dir = resolve_output_folder(spark, output_dir)
    dated_tickets = read_table(spark, data_dir, "tickets").where(
        "ticket_date_calc IS NOT NULL"
    )
    tickets = materialize(
        select_columns(
            dated_tickets, [*TICKET_KEY, "ticket_date_calc", "tkt_dt"]
        ).distinct()
    )
    features = with_calendar_features(
        tickets, "ticket_date_calc", F.hour("tkt_dt"), F.minute("tkt_dt")
    )
    business_hours_df, other_hours_df = split_by(
        features.drop("ticket_date_calc", "tkt_dt"), col("biz_hours")
    )
    business_hours_df, other_hours_df = run_concurrently(
        spark,
        lambda: store(business_hours_df, f"{output_dir}/business_hours_tickets"),
        lambda: store(other_hours_df, f"{output_dir}/other_hours_tickets"),
    )
    return business_hours_df.unionByName(other_hours_df)
