"""Study scope and key columns of the point-of-sale tables."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import col

STORE_KEY = ["db_key", "str_id"]
TICKET_KEY = ["db_key", "bus_dat", "doc_id"]
PAYMENT_KEY = [*TICKET_KEY, "pmt_seq_no"]
TICKET_LINE_KEY = [*TICKET_KEY, "lin_seq_no"]
CUSTOMER_NATURAL_KEY = ["cc4", "cc_last_name"]
VISIT_KEY = ["customer_key", "visit_number"]

SOURCE_TABLES = [
    "card_payments",
    "tickets",
    "ticket_lines",
    "station_lookup",
    "pos_stations",
    "outlet_lookup",
    "sales_outlets",
    "stores",
]


@dataclass(frozen=True)
class Scope:
    """The store and the two inclusive date ranges that a study covers.

    `loaded` extends beyond `analysed` on both sides, so that the earliest analysed visits have a lookback
    period and the latest have the full `return_days` in which to observe a return.
    """

    db_key: int = 1
    store: str = "1"
    loaded: tuple[date, date] = (date(2013, 9, 1), date(2016, 3, 3))
    analysed: tuple[date, date] = (date(2013, 12, 1), date(2015, 12, 3))
    return_days: int = 90
    top_items: int = 100

    def in_store(self) -> Column:
        return (col("db_key") == self.db_key) & (col("str_id") == self.store)

    def is_loaded(self) -> Column:
        return col("ticket_date_calc").between(*self.loaded)

    def is_analysed(self, date_column: str = "ticket_date") -> Column:
        return col(date_column).between(*self.analysed)
