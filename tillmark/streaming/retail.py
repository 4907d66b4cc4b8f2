"""Streaming point-of-sale jobs that handle late, duplicate and out-of-order rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_and, broadcast, col, expr, inline, lit

from tillmark.functions.sql import alias_expressions, select_columns, with_expressions
from tillmark.operators.cleaning import split_by
from tillmark.operators.joins import skew_join
from tillmark.operators.keys import MAX_BROADCAST_ROWS, content_hash_expr, deduplicate
from tillmark.operators.ordering import with_sequence_numbers
from tillmark.operators.stacking import union_by_name, union_with_source
from tillmark.plans.retail.baskets import BAG_REFUND_CODE, LINE_TYPES
from tillmark.plans.retail.payments import (
    HEADER_SCHEMA,
    IS_PACKED_PAYMENT,
    get_customer_tickets,
    identify_cardholders,
    get_store_payments,
    with_station_group,
)
from tillmark.plans.retail.scope import (
    CUSTOMER_NATURAL_KEY,
    PAYMENT_KEY,
    STORE_KEY,
    TICKET_KEY,
    Scope,
)
from tillmark.plans.retail.traffic import (
    HOURLY_PARTITION,
    STORE_HOUR,
    STORE_HOURLY_SCHEMA,
    count_tickets_by_store_hour,
)
from tillmark.plans.retail.visits import with_return_label
from tillmark.runtime import SHUFFLE_CLEANUP_CONF, materialize
from tillmark.session import bounded_tasks, session_settings
from tillmark.sources.published import (
    PERIOD_DAYS,
    StoredTable,
    bucket_partition_expr,
    period_partition_expr,
)
from tillmark.sources.tables import Tables
from tillmark.streaming.sink import StreamingTable, start_table_sink

BASKET_SCHEMA = """db_key int, bus_dat date, doc_id bigint, net_amount decimal(18,2), discount_amount decimal(18,2),
    sale_lines int, return_lines int, unique_items int, unique_categories int, returned_bags boolean"""
BLOCK_SCHEMA = """db_key int, bus_dat date, doc_id bigint, block int, lines array<struct<lin_seq_no: int,
    lin_typ: string, item_no: string, max_category: string, ext_prc: decimal(18,2), gross_ext_prc: decimal(18,2)>>"""
LABEL_SCHEMA = """db_key int, bus_dat date, doc_id bigint, pmt_seq_no int, str_id string, cc4 string,
    cc_last_name string, ticket_date date, tkt_dt timestamp_ntz, visit_number int, will_return boolean"""
WAITING_SCHEMA = f"{HEADER_SCHEMA}, kind string, batch string"
STORE_CUSTOMER = [*STORE_KEY, *CUSTOMER_NATURAL_KEY]
PAYMENT_ORDER = ["ticket_date", "tkt_dt", "bus_dat", "doc_id", "pmt_seq_no"]
BLOCK_LINES = 1024
# Stateful streams run in a separate session with adaptive query execution disabled. Re-enable it to split skewed keys.
BATCH_SETTINGS = {"spark.sql.adaptive.enabled": "true", **SHUFFLE_CLEANUP_CONF}


def keep_hourly_counts(
    tickets: DataFrame, output_dir: str, every: str | None = None
) -> StreamingTable:
    """Start a stream that counts tickets per store and hour, upserting only the hours each batch changes."""
    path = f"{output_dir}/live_hourly_counts"
    table = StoredTable(
        tickets.sparkSession, path, STORE_HOURLY_SCHEMA, STORE_HOUR, HOURLY_PARTITION
    )
    return start_table_sink(
        count_tickets_by_store_hour(tickets), table, table.upsert, "update", every
    )


def start_ticket_header_stream(
    tables: Tables,
    output_dir: str,
    scope: Scope = Scope(),
    every: str | None = None,
    days: int = PERIOD_DAYS,
) -> StreamingTable:
    """Start a stream that builds ticket headers by joining the payment and ticket streams in `tables`.

    Either side may arrive first, so both are buffered in a staging table partitioned into periods of `days` days. Each
    batch is joined only to the partitions it touches. This is much cheaper than a stateful stream-stream join, which
    reads and writes several state entries per row, and it lets Spark split skewed ticket keys. Streaming state is used
    only to deduplicate tickets and packed payments, so it holds a bounded number of keys per ticket.
    """
    table = StoredTable(
        tables.spark, f"{output_dir}/live_ticket_header", HEADER_SCHEMA, PAYMENT_KEY
    )
    payments, tickets = get_store_payments(tables, scope), get_customer_tickets(
        tables, scope
    )
    tickets = with_station_group(tickets, tables["pos_stations"])
    combined = union_with_source(
        {"payment": payments.where(IS_PACKED_PAYMENT), "ticket": tickets}, "kind"
    )
    deduped = deduplicate(
        with_expressions(combined, {"content": content_hash_expr(combined.columns)}),
        [*PAYMENT_KEY, "content"],
    )
    overflow_payments = payments.where(f"NOT {IS_PACKED_PAYMENT}").withColumn(
        "kind", lit("further")
    )

    def append_batch(batch: DataFrame, batch_label: str) -> None:
        spark = batch.sparkSession
        staging_table = StoredTable(
            spark,
            f"{table.path}/_waiting",
            WAITING_SCHEMA,
            partition=period_partition_expr("bus_dat", days),
        )
        with session_settings(spark, BATCH_SETTINGS):
            # A batch replayed after a restart may already be staged.
            if staging_table.label() != batch_label:
                batch = staging_table.append(
                    batch.withColumn("batch", lit(batch_label)), batch_label
                )
            staged = staging_table.read_around(batch).withColumn(
                "is_new", col("batch") == batch_label
            )
            row_count, new_row_count = staged.selectExpr(
                "count(1)", "count_if(is_new)"
            ).first()
            if new_row_count <= MAX_BROADCAST_ROWS:
                staged = staged.join(
                    broadcast(select_columns(staged.where("is_new"), TICKET_KEY)),
                    TICKET_KEY,
                    "left_semi",
                )
            with bounded_tasks(spark, row_count):
                table.append(
                    _join_pending_payments(staged, payments.columns, tickets.columns),
                    batch_label,
                )

    return start_table_sink(
        union_by_name([deduped.drop("content"), overflow_payments]),
        table,
        append_batch,
        "append",
        every,
    )


def keep_basket_totals(
    lines: DataFrame, output_dir: str, every: str | None = None, days: int = PERIOD_DAYS
) -> StreamingTable:
    """Start a stream that maintains each ticket's amounts, line counts and distinct item and category counts.

    The output is partitioned into periods of `days` days. Streaming state holds one row per block of line numbers, so
    a typical ticket is totalled from a single row, while a very large ticket is spread across many tasks. Tickets that
    span multiple blocks also have their blocks persisted to a separate table and are aggregated from there.
    """
    spark = lines.sparkSession
    partition_expr = period_partition_expr("bus_dat", days)
    table = StoredTable(
        spark,
        f"{output_dir}/live_basket_totals",
        BASKET_SCHEMA,
        TICKET_KEY,
        partition_expr,
    )
    blocks_table = StoredTable(
        spark,
        f"{table.path}/_long_tickets",
        BLOCK_SCHEMA,
        [*TICKET_KEY, "block"],
        partition_expr,
    )

    def upsert_batch(batch: DataFrame, batch_label: str) -> None:
        changed_blocks, totals = split_by(materialize(batch), col("is_long"))
        if not changed_blocks.isEmpty():
            blocks_table.upsert(changed_blocks, batch_label)
            ticket_blocks = skew_join(
                blocks_table.read_around(changed_blocks),
                changed_blocks.where("block = 0"),
                TICKET_KEY,
                "left_semi",
            )
            totals = _aggregate_ticket_totals(ticket_blocks).unionByName(
                totals, allowMissingColumns=True
            )
        table.upsert(totals, batch_label)

    block_totals = _with_block_totals(_group_lines_into_blocks(lines)).withColumn(
        "lines", expr("if(is_long, lines, NULL)")
    )
    return start_table_sink(block_totals, table, upsert_batch, "update", every)


def keep_return_labels(
    card_payments: DataFrame,
    output_dir: str,
    return_days: int = 90,
    every: str | None = None,
    buckets: int = 16,
) -> StreamingTable:
    """Start a stream that assigns visit numbers and return labels to all stores' payments, revising them for late data.

    The output table serves as the state, since a heavily used card's history would not fit in one state row. It is
    bucketed by customer into `buckets` partitions. Each batch reads only its customers' buckets, renumbers only those
    customers' visits, and upserts only new or changed visits.
    """
    path = f"{output_dir}/live_return_labels"
    table = StoredTable(
        card_payments.sparkSession,
        path,
        LABEL_SCHEMA,
        PAYMENT_KEY,
        bucket_partition_expr(STORE_CUSTOMER, buckets),
    )
    visit_columns = [*STORE_CUSTOMER, *PAYMENT_ORDER]

    def upsert_batch(batch: DataFrame, batch_label: str) -> None:
        new_visits = materialize(batch)
        customers = select_columns(new_visits, STORE_CUSTOMER).distinct()
        history = skew_join(
            table.read_around(new_visits), customers, STORE_CUSTOMER, "left_semi"
        )
        stored_value_aggs = alias_expressions(
            {"written_number": "max(visit_number)", "written_label": "max(will_return)"}
        )
        visits = (
            history.unionByName(new_visits, allowMissingColumns=True)
            .groupBy(*visit_columns)
            .agg(*stored_value_aggs)
        )
        numbered = with_sequence_numbers(
            visits, STORE_CUSTOMER, PAYMENT_ORDER, lead=["ticket_date"]
        )
        labelled = with_return_label(numbered, return_days).withColumnRenamed(
            "position", "visit_number"
        )
        table.upsert(
            labelled.where(
                "NOT (visit_number <=> written_number AND will_return <=> written_label)"
            ),
            batch_label,
        )

    return start_table_sink(
        select_columns(identify_cardholders(card_payments), visit_columns),
        table,
        upsert_batch,
        "append",
        every,
    )


def _join_pending_payments(
    staged: DataFrame, payment_columns: list[str], ticket_columns: list[str]
) -> DataFrame:
    """Join staged payments to their tickets, keeping pairs where either side is new.

    Only overflow payments (`kind = 'further'`) still need deduplicating at this point.
    """
    packed_payments = select_columns(
        staged.where("kind = 'payment'"), [*payment_columns, "is_new"]
    )
    overflow_payments = (
        staged.where("kind = 'further'")
        .groupBy(*payment_columns)
        .agg(bool_and("is_new").alias("is_new"))
    )
    tickets = staged.where("kind = 'ticket'").selectExpr(
        *ticket_columns, "is_new AS is_new_ticket"
    )
    return skew_join(
        packed_payments.unionByName(overflow_payments), tickets, TICKET_KEY
    ).where("is_new OR is_new_ticket")


def _group_lines_into_blocks(lines: DataFrame) -> DataFrame:
    """Collect the distinct lines for each ticket and block.

    Every line also emits a row for block 0, so `is_long` is set on all blocks of a multi-block ticket.
    """
    line_expr = "struct(lin_seq_no, lin_typ, item_no, max_category, ext_prc, gross_ext_prc) AS line"
    lines_with_block = lines.selectExpr(
        *TICKET_KEY, line_expr, f"int(floor(lin_seq_no / {BLOCK_LINES})) AS own"
    )
    exploded = lines_with_block.selectExpr(
        "*", "explode(if(own = 0, array(0), array(0, own))) AS block"
    )
    agg_exprs = {
        "lines": "collect_set(if(block = own, line, NULL))",
        "is_long": "bool_or(own != 0)",
    }
    return exploded.groupBy(*TICKET_KEY, "block").agg(*alias_expressions(agg_exprs))


def _with_block_totals(blocks: DataFrame) -> DataFrame:
    """Add per-block basket totals without a shuffle."""

    def sum_expr(amount_expr: str) -> str:
        merge_expr = f"(total, l) -> CAST(coalesce(total + ({amount_expr}), total, {amount_expr}) AS decimal(28,2))"
        return f"aggregate(lines, CAST(NULL AS decimal(28,2)), {merge_expr})"

    total_exprs = {
        "net_amount": sum_expr("l.ext_prc"),
        "discount_amount": sum_expr("l.gross_ext_prc - l.ext_prc"),
        **{
            name: f"size(filter(lines, l -> l.lin_typ = '{code}'))"
            for name, code in LINE_TYPES.items()
        },
        "unique_items": "size(array_except(lines.item_no, array(NULL)))",
        "unique_categories": "size(array_except(lines.max_category, array(NULL)))",
        "returned_bags": f"array_contains(lines.max_category, '{BAG_REFUND_CODE}') IS TRUE",
    }
    return with_expressions(blocks, total_exprs)


def _aggregate_ticket_totals(blocks: DataFrame) -> DataFrame:
    """Aggregate basket totals across all blocks of each ticket.

    Spark shuffles distinct counts by value, which spreads a large ticket across tasks.
    """
    total_exprs = {
        "net_amount": "sum(ext_prc)",
        "discount_amount": "sum(gross_ext_prc - ext_prc)",
        **{name: f"count_if(lin_typ = '{code}')" for name, code in LINE_TYPES.items()},
        "unique_items": "count(DISTINCT item_no)",
        "unique_categories": "count(DISTINCT max_category)",
        "returned_bags": f"bool_or(max_category <=> '{BAG_REFUND_CODE}')",
    }
    return (
        blocks.select(*TICKET_KEY, inline("lines"))
        .groupBy(*TICKET_KEY)
        .agg(*alias_expressions(total_exprs))
    )
