"""Customer keys, visit sequence numbers and return labels.

A customer is identified by card digits and last name, and a visit is one card payment. A shared identity,
such as a prepaid card, can cause heavy data skew, so nothing here is partitioned by customer alone.
"""

from __future__ import annotations

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, datediff, expr

from tillmark.functions.numbers import percent
from tillmark.functions.sql import select_columns
from tillmark.operators.ordering import with_sequence_numbers, with_surrogate_key
from tillmark.plans.retail.payments import (
    get_customer_payments,
    get_ticket_keys_with_lines,
)
from tillmark.plans.retail.scope import (
    CUSTOMER_NATURAL_KEY,
    PAYMENT_KEY,
    VISIT_KEY,
    Scope,
)
from tillmark.session import bounded_tasks
from tillmark.sources.tables import Tables

VISIT_ORDER = ["ticket_date", "ticket_time", "bus_dat", "doc_id", "pmt_seq_no"]


def scale_partitions_for_history(tables: Tables) -> AbstractContextManager[None]:
    """Return a context manager that scales the partition count to the size of the transaction history in `tables`."""
    return bounded_tasks(
        tables.spark,
        sum(map(tables.row_count, ("tickets", "card_payments", "ticket_lines"))),
    )


def visit_payments(
    tables: Tables, scope: Scope, baskets: DataFrame | None = None
) -> DataFrame:
    """Return the customer payments that count as visits: those whose ticket has lines, or is in `baskets` if given."""
    eligible_tickets = (
        get_ticket_keys_with_lines(tables, scope) if baskets is None else baskets
    )
    return get_customer_payments(
        tables,
        scope,
        ["ticket_date", "ticket_time", *CUSTOMER_NATURAL_KEY],
        eligible_tickets,
    )


def with_return_label(visits: DataFrame, return_days: int) -> DataFrame:
    """Derive `days_to_next` from `next_ticket_date`, and set `will_return` if it is less than `return_days`."""
    visits_with_gaps = visits.withColumn(
        "days_to_next", datediff("next_ticket_date", "ticket_date")
    )
    return visits_with_gaps.withColumn(
        "will_return", expr(f"coalesce(days_to_next < {return_days}, false)")
    )


def build_visits(
    tables: Tables, scope: Scope, baskets: DataFrame | None = None
) -> DataFrame:
    """Build the numbered visits in the loaded window, joined by ticket to `baskets` if given."""
    with scale_partitions_for_history(tables):
        return number_visits(visit_payments(tables, scope, baskets), scope)


def number_visits(payments: DataFrame, scope: Scope) -> DataFrame:
    """Assign customer keys, visit numbers and return labels from a single materialized sort.

    `payments` must contain all visits of each customer it includes.
    """
    numbered_visits = with_sequence_numbers(
        payments, CUSTOMER_NATURAL_KEY, VISIT_ORDER, lead=["ticket_date"], compact=True
    ).selectExpr(
        *payments.columns,
        "group_no AS customer_key",
        "int(position) AS visit_number",
        "int(group_size) AS visit_count",
        "int(position - 1) AS prior_visits",
        "next_ticket_date",
    )
    return with_return_label(numbered_visits, scope.return_days)


def count_visits_per_customer(tables: Tables, scope: Scope) -> DataFrame:
    """Return one row per customer with their `visit_count`."""
    return (
        visit_payments(tables, scope)
        .groupBy(*CUSTOMER_NATURAL_KEY)
        .agg(expr("int(count(1)) AS visit_count"))
    )


def customer_keys(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each customer's visit count and a gapless surrogate key assigned in order of card digits and last name."""
    customers = with_surrogate_key(
        count_visits_per_customer(Tables(spark, data_dir), scope),
        CUSTOMER_NATURAL_KEY,
        "customer_key",
    )
    return select_columns(
        customers, ["customer_key", *CUSTOMER_NATURAL_KEY, "visit_count"]
    )


def customer_visits(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each visit with its chronological number per customer and the customer's prior and total visit counts."""
    visits = build_visits(Tables(spark, data_dir), scope)
    return select_columns(
        visits,
        [
            *PAYMENT_KEY,
            *VISIT_KEY,
            "visit_count",
            "prior_visits",
            "ticket_date",
            "ticket_time",
        ],
    )


def return_label(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return each visit with the days until the customer's next visit and the `will_return` label."""
    visits = build_visits(Tables(spark, data_dir), scope)
    return select_columns(
        visits, [*PAYMENT_KEY, *VISIT_KEY, "ticket_date", "days_to_next", "will_return"]
    )


def visit_frequency(
    spark: SparkSession, data_dir: str, scope: Scope = Scope()
) -> DataFrame:
    """Return the distribution of customers by visit count.

    Each row includes its percentage of all customers and visits, and the percentage of customers with more visits.
    """
    customers = count_visits_per_customer(Tables(spark, data_dir), scope)
    frequencies = customers.groupBy("visit_count").agg(count("*").alias("customers"))
    cumulative_counts = with_sequence_numbers(
        frequencies, [], ["visit_count"], weight="customers"
    )
    total_visits = cumulative_counts.selectExpr("sum(visit_count * customers)").scalar()
    return cumulative_counts.select(
        "visit_count",
        "customers",
        percent("customers", "group_size").alias("pct_of_customers"),
        percent(expr("visit_count * customers"), total_visits).alias("pct_of_visits"),
        percent(expr("group_size - position"), "group_size").alias("pct_above"),
    )
