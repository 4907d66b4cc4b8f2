"""A customer visit table that is updated incrementally with each delivery.

Each visit is stored with its basket, bucketed by customer. A merge reads history only for the delivery's business
days, renumbers visits only for customers who paid on those days, and upserts only new or changed visits.

Two columns depend on the whole table: one new customer shifts the consecutive surrogate keys, and one ticket can
reorder the best sellers. They are therefore computed on read instead of stored, which needs no raw history.
"""

from __future__ import annotations

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from tillmark.functions.sql import select_columns
from tillmark.operators.changes import get_changed_rows
from tillmark.operators.joins import skew_join
from tillmark.operators.keys import check_unique
from tillmark.operators.ordering import with_surrogate_key
from tillmark.operators.stacking import union_by_name
from tillmark.plans.retail import baskets
from tillmark.plans.retail.audits import HISTORY_TABLES
from tillmark.plans.retail.payments import with_station_group
from tillmark.plans.retail.scope import CUSTOMER_NATURAL_KEY, PAYMENT_KEY, Scope
from tillmark.plans.retail.visit_table import VISIT_TABLE_SCHEMA
from tillmark.plans.retail.visits import number_visits, visit_payments
from tillmark.runtime import materialize, scratch_space
from tillmark.sources.published import StoredTable, bucket_partition_expr
from tillmark.sources.tables import Tables

CUSTOMER_BUCKETS = 16
GLOBAL_DERIVED_COLUMNS = ["customer_key", "top_item_lines"]
CUSTOMER_DERIVED_COLUMNS = [
    "visit_number",
    "visit_count",
    "prior_visits",
    "repeat_products",
    "will_return",
]
INCREMENTAL_STATE_SCHEMA = (
    "cc4 string, cc_last_name string, skus array<string>, sku_lines array<int>"
)


class IncrementalVisits:
    """Incremental visit table stored under `output_dir`. Set `buckets` once, so each holds at most a few gigabytes."""

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        scope: Scope = Scope(),
        buckets: int = CUSTOMER_BUCKETS,
    ):
        self.scope = scope
        self.columns = StructType.fromDDL(VISIT_TABLE_SCHEMA)
        fields = StructType.fromDDL(f"{VISIT_TABLE_SCHEMA}, {INCREMENTAL_STATE_SCHEMA}")
        stored_fields = [
            field for field in fields if field.name not in GLOBAL_DERIVED_COLUMNS
        ]
        self.stored = StoredTable(
            spark,
            f"{output_dir}/incremental_visits",
            StructType(stored_fields),
            PAYMENT_KEY,
            bucket_partition_expr(CUSTOMER_NATURAL_KEY, buckets),
        )

    @scratch_space()
    def merge(self, history: Tables, days: Collection[date]) -> None:
        """Merge the given business `days` from the updated `history` in a single commit.

        All rows of a ticket share its business day, so those days contain complete tickets even if a delivery does not.
        Merging the same days again is idempotent.
        """
        filtered_tables = {
            name: history[name].where(col("bus_dat").isin(*days))
            for name in HISTORY_TABLES
        }
        incoming = materialize(
            self._payments_with_baskets(
                Tables(history.spark, history.data_dir, **history | filtered_tables)
            )
        )
        check_unique(incoming, PAYMENT_KEY, "customer_visit_table")
        customers = select_columns(incoming, CUSTOMER_NATURAL_KEY).distinct()
        existing = materialize(
            skew_join(
                self.stored.read_around(incoming),
                customers,
                CUSTOMER_NATURAL_KEY,
                "left_semi",
            )
        )
        visits = select_columns(
            existing.join(incoming, PAYMENT_KEY, "left_anti"), incoming.columns
        ).union(incoming)
        recomputed = select_columns(
            baskets.with_repeat_products(number_visits(visits, self.scope)),
            self.stored.schema.names,
        )
        self.stored.upsert(get_changed_rows(recomputed, existing, PAYMENT_KEY))

    def read(self) -> DataFrame:
        """Return the same rows as a full rebuild of `customer_visit_table` over the days merged so far."""
        visits = self.stored.read()
        customers = with_surrogate_key(
            select_columns(visits.where("visit_number = 1"), CUSTOMER_NATURAL_KEY),
            CUSTOMER_NATURAL_KEY,
            "customer_key",
        )
        best_sellers = baskets.rank_best_sellers(visits, self.scope.top_items)
        analysed_visits = baskets.with_top_item_lines(
            visits.where(self.scope.is_analysed()), best_sellers
        )
        return select_columns(
            skew_join(analysed_visits, customers, CUSTOMER_NATURAL_KEY),
            self.columns.names,
        )

    def _payments_with_baskets(self, tables: Tables) -> DataFrame:
        payments = visit_payments(
            tables, self.scope, baskets.build_baskets(tables, self.scope)
        )
        base_columns = [
            name
            for name in self.stored.schema.names
            if name not in CUSTOMER_DERIVED_COLUMNS
        ]
        return select_columns(
            with_station_group(payments, tables["pos_stations"]), base_columns
        )


def get_business_days(delivery: Tables) -> list[date]:
    """Return the distinct business days across a delivery's tickets, payments and lines."""
    days = union_by_name(
        [delivery[name].select("bus_dat") for name in HISTORY_TABLES]
    ).distinct()
    return [day for (day,) in days.collect()]
