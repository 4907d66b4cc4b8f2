"""Card payments and cardholder identification.

The source feed contains duplicate rows. Inputs are projected to the required columns and deduplicated before
every join, so duplicates are dropped map-side. The pre-join steps also support streaming DataFrames.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillmark.functions.calendar import format_time_of_day
from tillmark.functions.sql import select_columns
from tillmark.functions.text import last_characters, last_word, normalized_name
from tillmark.operators.joins import cogroup_join, skew_join
from tillmark.operators.keys import prepare_lookup_table, deduplicate
from tillmark.plans.retail.scope import PAYMENT_KEY, STORE_KEY, TICKET_KEY, Scope
from tillmark.runtime import resolve_output_folder
from tillmark.sources.published import StoredTable
from tillmark.sources.tables import Tables

HEADER_SCHEMA = """db_key int, bus_dat date, doc_id bigint, pmt_seq_no int, str_id string, ticket_date date,
    ticket_time string, cc4 string, cc_full_name string, cc_last_name string, sta_id string, pos_seq_no int,
    station_group string, gift_card_lines int"""
PAYMENT_DETAILS = [
    "str_id",
    "ticket_date",
    "ticket_time",
    "cc4",
    "cc_full_name",
    "cc_last_name",
]
HAS_CARD = "cr_card_no_msk IS NOT NULL AND cr_card_nam IS NOT NULL"
STATION_KEY = [*STORE_KEY, "sta_id"]
# Payments with a higher sequence number are excluded from the per-ticket cogroup.
MAX_PACKED_PAYMENT_NO = 63
IS_PACKED_PAYMENT = f"pmt_seq_no BETWEEN 0 AND {MAX_PACKED_PAYMENT_NO}"


def is_employee() -> Column:
    """Return whether a ticket's account starts with EMP (case-insensitive), or null if it has no account."""
    return col("cust_no").rlike("(?i)^emp")


def identify_cardholders(card_payments: DataFrame) -> DataFrame:
    """Filter to payments with a card and a date, and add `ticket_date`, `cc4`, `cc_full_name` and `cc_last_name`."""
    full_name = normalized_name("cr_card_nam")
    return card_payments.where(
        f"{HAS_CARD} AND ticket_date_calc IS NOT NULL"
    ).withColumns(
        {
            "ticket_date": col("ticket_date_calc"),
            "cc4": last_characters("cr_card_no_msk", 4),
            "cc_full_name": full_name,
            "cc_last_name": last_word(full_name),
        }
    )


def get_customer_payments(
    tables: Tables,
    scope: Scope,
    columns: Sequence[str] = (),
    baskets: DataFrame | None = None,
) -> DataFrame:
    """Return the store's deduplicated customer card payments, with their station and the given header `columns`.

    Payments and tickets are cogrouped by ticket key, which deduplicates and joins them in one shuffle. The join to
    `baskets` (one row per ticket) reuses that partitioning. To bound the size of a cogrouped row, payments beyond
    `MAX_PACKED_PAYMENT_NO`, which a hot ticket key would have, go through a skew join that Spark can split.
    Parquet statistics make the check cheap when there are no such payments.
    """
    payments = get_store_payments(tables, scope, columns)
    tickets = get_customer_tickets(tables, scope)
    matched = cogroup_join(payments.where(IS_PACKED_PAYMENT), tickets, TICKET_KEY)
    tickets = tickets.distinct()
    if baskets is not None:
        matched = matched.join(baskets, TICKET_KEY)
        tickets = tickets.join(baskets, TICKET_KEY)
    overflow = payments.where(f"NOT {IS_PACKED_PAYMENT}")
    return (
        matched
        if overflow.isEmpty()
        else matched.unionByName(skew_join(overflow.distinct(), tickets, TICKET_KEY))
    )


def get_store_payments(
    tables: Tables, scope: Scope, columns: Sequence[str] = PAYMENT_DETAILS
) -> DataFrame:
    """Return the key and `columns` of the store's card payments in the loaded window. May contain duplicates."""
    raw_payments = tables["card_payments"].where(scope.in_store() & scope.is_loaded())
    return select_columns(
        identify_cardholders(raw_payments).withColumn(
            "ticket_time", format_time_of_day("tkt_dt")
        ),
        [*PAYMENT_KEY, *columns],
    )


def get_customer_tickets(tables: Tables, scope: Scope) -> DataFrame:
    """Return non-employee tickets from known stations. May contain duplicates."""
    tickets = tables["tickets"].where((col("db_key") == scope.db_key) & ~is_employee())
    station_tickets = tickets.join(
        prepare_lookup_table(tables["station_lookup"], STATION_KEY, "station_lookup"),
        STATION_KEY,
    )
    return station_tickets.selectExpr(
        *TICKET_KEY, "sta_id", "seq AS pos_seq_no", "svc_lins AS gift_card_lines"
    )


def with_station_group(payments: DataFrame, pos_stations: DataFrame) -> DataFrame:
    """Add `station_group`, which is null for stations missing from `pos_stations`."""
    join_keys = ["db_key", "sta_id", "pos_seq_no"]
    station_groups = pos_stations.selectExpr(
        "db_key", "bk_pos_station_id AS sta_id", "seq AS pos_seq_no", "station_group"
    )
    return payments.join(
        prepare_lookup_table(station_groups, join_keys, "pos_stations"),
        join_keys,
        "left",
    )


def build_header(tables: Tables, scope: Scope) -> DataFrame:
    """Build the `ticket_header` table."""
    payments = get_customer_payments(tables, scope, PAYMENT_DETAILS)
    return select_columns(
        with_station_group(payments, tables["pos_stations"]),
        StructType.fromDDL(HEADER_SCHEMA).names,
    )


def get_ticket_keys_with_lines(tables: Tables, scope: Scope) -> DataFrame:
    """Return the distinct keys of the store's tickets that have at least one line in the loaded window."""
    return select_columns(
        tables["ticket_lines"].where(scope.in_store() & scope.is_loaded()), TICKET_KEY
    ).distinct()


def ticket_header(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return one row per customer card payment at the store, with card digits, cardholder name and station group."""
    return build_header(Tables(spark, data_dir), scope)


def drop_empty_tickets(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    scope: Scope = Scope(),
) -> DataFrame:
    """Write the ticket header table, then delete payments whose ticket has no lines, such as gift-card sales."""
    tables = Tables(spark, data_dir)
    header = StoredTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/ticket_header",
        HEADER_SCHEMA,
        PAYMENT_KEY,
    )
    header.replace(build_header(tables, scope))
    header.replace(
        skew_join(
            header.read(),
            get_ticket_keys_with_lines(tables, scope),
            TICKET_KEY,
            "left_semi",
        )
    )
    return header.read()
