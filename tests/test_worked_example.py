"""Tests on a transaction history small enough to verify by hand. All cards and names are synthetic.

Lee makes two payments on ticket 1 with the same card, returns after 89 days, and again 90 days later. Fox splits
Lee's second ticket half a second before midnight and has an earlier ticket that same day. Ticket 6 has no lines.
"""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest

from tests.support import to_sorted_tuples, write_table
from tillmark.plans.retail import baskets, payments, traffic, visit_table, visits

START = date(2014, 1, 6)
TICKETS = {
    1: (0, "18:00"),
    2: (89, "23:59:59.500"),
    3: (179, "09:30"),
    4: (89, "12:00:00.499"),
    6: (1, "12:00"),
}
PAYMENTS = [
    (1, 1, "Ann Lee"),
    (1, 2, " ANN LEE"),
    (2, 1, "a. lee"),
    (2, 2, "Bo Fox"),
    (3, 1, "Lee"),
    (4, 1, "Bo Fox"),
]
# Ticket 1 contains SKUs 000 to 100, with 050 appearing twice.
LINES = [
    *((1, f"{i:03d}") for i in [*range(101), 50]),
    (2, "100"),
    (2, "x"),
    (3, "099"),
    (3, "x"),
    (4, "098"),
]


@pytest.fixture(scope="module")
def history(spark, tmp_path_factory):
    def make_ticket(doc_id):
        day = START + timedelta(days=TICKETS[doc_id][0])
        timestamp = datetime.fromisoformat(f"{day}T{TICKETS[doc_id][1]}")
        return dict(
            db_key=1,
            bus_dat=day,
            doc_id=doc_id,
            str_id="1",
            ticket_date_calc=day,
            tkt_dt=timestamp,
        )

    quantity = Decimal(1)
    sale_fields = dict(
        lin_typ="S",
        max_category="MEAT",
        gross_ext_prc=Decimal("2.50"),
        ext_prc=Decimal(2),
    )
    tables = {
        "tickets": [
            dict(make_ticket(doc_id), sta_id="a", svc_lins=0, cust_no="WALKIN")
            for doc_id in [*TICKETS, 1]
        ],
        "card_payments": [
            dict(
                make_ticket(doc_id),
                pmt_seq_no=seq_no,
                cr_card_no_msk="XXXX1234",
                cr_card_nam=name,
            )
            for doc_id, seq_no, name in [*PAYMENTS, PAYMENTS[0], (6, 1, "Ann Lee")]
        ],
        "ticket_lines": [
            dict(
                make_ticket(doc_id),
                **sale_fields,
                lin_seq_no=seq_no,
                item_no=sku,
                qty_sold=quantity,
            )
            for seq_no, (doc_id, sku) in enumerate(LINES)
        ],
        "station_lookup": [(1, "1", "a", 1)],
        "pos_stations": [(1, 1, "a", 1, "Front End")],
        "outlet_lookup": [(1, "1", "MEAT", 1)],
        "sales_outlets": [(1, "Butcher", "Retail", 1)],
        "stores": [(1, "Harbour")],
    }
    data_dir = tmp_path_factory.mktemp("worked")
    for name, rows in tables.items():
        write_table(data_dir, name, rows)
    return str(data_dir)


def test_times_round_to_seconds_and_wrap_at_midnight_without_changing_date(
    spark, history
):
    header_df = payments.ticket_header(spark, history).where("cc_last_name = 'FOX'")
    assert to_sorted_tuples(
        header_df.select("doc_id", "ticket_date", "ticket_time")
    ) == [
        (2, date(2014, 4, 5), "00:00:00"),
        (4, date(2014, 4, 5), "12:00:00"),
    ]


def test_return_window_includes_day_89_and_excludes_day_90(spark, history):
    columns = ["customer_key", "visit_number", "doc_id", "days_to_next", "will_return"]
    assert to_sorted_tuples(visits.return_label(spark, history).select(columns)) == [
        (1, 1, 2, 0, True),
        (1, 2, 4, None, False),
        (2, 1, 1, 0, True),
        (2, 2, 1, 89, True),
        (2, 3, 2, 90, False),
        (2, 4, 3, None, False),
    ]


def test_tie_at_rank_100_is_broken_by_lowest_sku(spark, history):
    single_ticket_items = [(f"{i:03d}", 1, i + 2) for i in range(99)]
    assert to_sorted_tuples(baskets.best_sellers(spark, history)) == [
        *single_ticket_items,
        ("100", 2, 1),
    ]


def test_each_card_payment_is_a_visit_with_full_basket_totals(spark, history):
    columns = ["doc_id", "pmt_seq_no", "net_amount", "discount_amount"]
    columns += ["unique_items", "top_item_lines", "repeat_products"]
    assert to_sorted_tuples(
        visit_table.customer_visit_table(spark, history).select(columns)
    ) == [
        (1, 1, 204, 51, 101, 101, 0),
        (1, 2, 204, 51, 101, 101, 101),
        (2, 1, 4, 1, 2, 1, 1),
        (2, 2, 4, 1, 2, 1, 0),
        (3, 1, 4, 1, 2, 0, 1),
        (4, 1, 2, 0.5, 1, 1, 0),
    ]


def test_hourly_counts_truncate_to_hour_and_deduplicate_tickets(spark, history):
    counts = to_sorted_tuples(traffic.hourly_ticket_counts(spark, history))
    assert [((day - START).days, *rest) for day, *rest in counts] == [
        (0, 18, 1),
        (1, 12, 1),
        (89, 12, 1),
        (89, 23, 1),
        (179, 9, 1),
    ]
