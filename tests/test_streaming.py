"""Streaming tests for late data, duplicate rows and mid-batch failures. All card data is synthetic."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from tests.support import to_sorted_tuples
from tillmark.models.scaling import Scaler
from tillmark.plans.retail.segments import SEGMENT_FEATURES
from tillmark.runtime import create_local_df
from tillmark.session import session_settings
from tillmark.sources.published import Output, StoredTable
from tillmark.sources.tables import SCHEMAS, Tables, stream_table
from tillmark.streaming import retail
from tillmark.streaming.segments import start_segmentation_stream
from tillmark.streaming.sink import build_state_store_conf

DAY = date(2014, 5, 1)
NOON = datetime(2014, 5, 1, 12)


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with session_settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


@pytest.fixture
def deliver(spark, tmp_path):
    """Provide a helper that appends rows to a table's source directory and returns a stream reading from it."""

    def append_rows(name, rows):
        create_local_df(spark, rows, SCHEMAS[name]).coalesce(1).write.parquet(
            f"{tmp_path}/{name}", mode="append"
        )
        return stream_table(spark, f"{tmp_path}/{name}", name)

    return append_rows


def make_ticket(doc_id, timestamp=NOON, day=DAY, account="WALKIN"):
    return 1, DAY, doc_id, "1", "a", 0, account, day, timestamp


def make_payment(doc_id, day_offset=0, name="Ann Lee", number=1):
    return (
        1,
        DAY,
        doc_id,
        number,
        "1",
        DAY + timedelta(days=day_offset),
        NOON,
        "XXXX1234",
        name,
    )


def line(line_no, item, category, gross, net, line_type="S"):
    amounts = [*[Decimal(1)] * 3, gross and Decimal(gross), Decimal(net)]
    return 1, DAY, 1, line_no, line_type, "1", item, category, None, *amounts, DAY


@pytest.mark.parametrize("published", [False, True])
def test_hourly_counts_recover_from_crash_before_or_after_commit(
    deliver, tmp_path, monkeypatch, published
):
    original_commit = Output._commit

    def failing_commit(*args):
        if published:
            original_commit(*args)
        raise OSError("power cut")

    def run_stream(rows):
        return retail.keep_hourly_counts(
            deliver("tickets", rows), str(tmp_path)
        ).caught_up()

    run_stream([make_ticket(1), make_ticket(1), make_ticket(2, day=None)])
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Output, "_commit", failing_commit)
        run_stream([make_ticket(3)])
    late_ticket = make_ticket(
        5, datetime(2010, 1, 1, 9, 59, 59, 999_999), date(2010, 1, 1)
    )
    counts_df = run_stream(
        [make_ticket(1), make_ticket(3), make_ticket(4), late_ticket]
    )
    assert (
        not Output(counts_df.sparkSession, f"{tmp_path}/live_hourly_counts")
        .label()
        .startswith("None")
    )
    assert to_sorted_tuples(counts_df) == [
        (1, "1", date(2010, 1, 1), 9, 1),
        (1, "1", DAY, 12, 3),
    ]


def test_joins_payments_and_tickets_across_batches(
    spark, deliver, awkward_dir, tmp_path
):
    def run_stream(payments, tickets):
        streams = {
            "card_payments": deliver("card_payments", payments),
            "tickets": deliver("tickets", tickets),
        }
        header_df = retail.start_ticket_header_stream(
            Tables(spark, awkward_dir, **streams), str(tmp_path)
        ).caught_up()
        return to_sorted_tuples(
            header_df.select("doc_id", "cc_last_name", "station_group")
        )

    assert (
        run_stream(
            [make_payment(1), make_payment(3), make_payment(4)], [make_ticket(2)]
        )
        == []
    )
    actual = run_stream(
        [make_payment(1), make_payment(2)],
        [make_ticket(1), make_ticket(2), make_ticket(4, account="emp7")],
    )
    assert actual == [(1, "LEE", "Front End"), (2, "LEE", "Front End")]


def test_skewed_ticket_has_bounded_state_and_recovers_from_crash(
    spark, deliver, awkward_dir, tmp_path, monkeypatch
):
    def start_stream(payments, tickets):
        streams = {
            "card_payments": deliver("card_payments", payments),
            "tickets": deliver("tickets", tickets),
        }
        return retail.start_ticket_header_stream(
            Tables(spark, awkward_dir, **streams), str(tmp_path)
        )

    def fail_after_pending_commit(table, *args, original_commit=Output._commit):
        if not table.path.endswith("_waiting"):
            raise OSError("power cut")
        original_commit(table, *args)

    skewed_payments = [make_payment(1, number=number) for number in range(-5, 500)]
    stream = start_stream(skewed_payments * 2, [make_ticket(2)])
    assert stream.caught_up().isEmpty()
    assert (
        max(
            state.numRowsUpdated
            for state in stream.query.recentProgress[0].stateOperators
        )
        == 64 + 1
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Output, "_commit", fail_after_pending_commit)
        start_stream(
            [make_payment(2, number=99), make_payment(3, number=99)], [make_ticket(1)]
        ).caught_up()
    header_df = start_stream(
        [*skewed_payments, make_payment(1, number=500)],
        [make_ticket(1), make_ticket(2)],
    ).caught_up()
    expected = [
        *((1, number, "Front End") for number in range(-5, 501)),
        (2, 99, "Front End"),
    ]
    assert (
        to_sorted_tuples(header_df.select("doc_id", "pmt_seq_no", "station_group"))
        == expected
    )


@pytest.mark.parametrize("broadcast_rows", [0, 100])
def test_header_row_uses_one_state_entry_and_joins_exactly_once_after_crash(
    spark, deliver, awkward_dir, tmp_path, monkeypatch, broadcast_rows
):
    def run_stream(payments, tickets):
        streams = {
            "card_payments": deliver("card_payments", payments),
            "tickets": deliver("tickets", tickets),
        }
        stream = retail.start_ticket_header_stream(
            Tables(spark, awkward_dir, **streams), str(tmp_path)
        )
        header_rows = to_sorted_tuples(
            stream.caught_up().select("doc_id", "pmt_seq_no")
        )
        return header_rows, sum(
            state.numRowsUpdated
            for state in stream.query.recentProgress[0].stateOperators
        )

    def add_one_year(row):
        return row[0], row[1] + timedelta(days=365), *row[2:]

    def fail_after_pending_commit(table, *args, original_commit=Output._commit):
        original_commit(table, *args)
        raise OSError("power cut")

    monkeypatch.setattr(retail, "MAX_BROADCAST_ROWS", broadcast_rows, raising=False)
    initial_payments = [
        make_payment(1),
        make_payment(1),
        make_payment(2),
        add_one_year(make_payment(3)),
    ]
    assert run_stream(
        initial_payments, [make_ticket(1), make_ticket(1), make_ticket(3)]
    ) == ([(1, 1)], 5)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patch.setattr(Output, "_commit", fail_after_pending_commit)
        run_stream(
            [*initial_payments, make_payment(1, number=2)],
            [make_ticket(1), add_one_year(make_ticket(3))],
        )
    after_restart = run_stream(
        [make_payment(1, number=2)], [make_ticket(2), add_one_year(make_ticket(3))]
    )
    assert after_restart == ([(1, 1), (1, 2), (2, 1), (3, 1)], 2)


def test_basket_totals_accumulate_across_batches(deliver, tmp_path):
    def run_stream(rows):
        return (
            retail.keep_basket_totals(deliver("ticket_lines", rows), str(tmp_path))
            .caught_up()
            .first()[3:]
        )

    first_line = line(1, "7", None, None, "5.00")
    assert run_stream([first_line]) == (5, None, 1, 0, 1, 0, False)
    next_batch = [
        first_line,
        line(2, "7", "MEAT", "4.00", "3.00"),
        line(3, "007", "BAGREUSE", "-0.05", "-0.05", "R"),
    ]
    assert run_stream(next_batch) == (Decimal("7.95"), 1, 2, 1, 2, 2, True)


def test_large_basket_uses_one_state_row_per_block_and_aggregates_across_blocks(
    deliver, tmp_path
):
    def run_stream(rows):
        stream = retail.keep_basket_totals(deliver("ticket_lines", rows), str(tmp_path))
        (totals,) = to_sorted_tuples(stream.caught_up())
        return totals[3:], sum(
            state.numRowsUpdated
            for state in stream.query.recentProgress[0].stateOperators
        )

    small_batch = [
        line(number, str(number), "MEAT", None, "1.00") for number in range(10)
    ]
    assert run_stream(small_batch) == ((10, None, 10, 0, 10, 1, False), 1)
    large_batch = [
        line(number, str(number % 100), None, None, "1.00")
        for number in range(1024, 3024)
    ]
    assert run_stream(
        [*large_batch, *large_batch, line(-1, "7", "MEAT", "3.00", "1.00")]
    ) == ((2011, 2, 2011, 0, 100, 1, False), 4)
    refund = line(10, "bag", "BAGREUSE", None, "-1.00", "R")
    assert run_stream([refund, *small_batch]) == ((2010, 2, 2011, 1, 101, 2, True), 1)


@pytest.mark.parametrize(("history", "partitions"), [(0, 2), (10_000_000, 6)])
def test_state_partitions_scale_with_history_size(
    spark, deliver, tmp_path, monkeypatch, history, partitions
):
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", 2)
    with session_settings(spark, build_state_store_conf(spark, history)):
        stream = retail.keep_basket_totals(
            deliver("ticket_lines", [line(1, "7", None, None, "5.00")]), str(tmp_path)
        )
    assert stream.caught_up().first()[3:] == (5, None, 1, 0, 1, 0, False)
    assert (
        stream.query.recentProgress[0].stateOperators[0].numShufflePartitions
        == partitions
    )


def test_late_payment_updates_visit_numbers_and_labels(deliver, tmp_path):
    def run_stream(rows):
        labels_df = retail.keep_return_labels(
            deliver("card_payments", rows), str(tmp_path)
        ).caught_up()
        return to_sorted_tuples(
            labels_df.select("doc_id", "visit_number", "will_return")
        )

    first_batch = [
        make_payment(1),
        make_payment(2, 179),
        make_payment(8, name="Bo Fox"),
        make_payment(9, name=None),
    ]
    assert run_stream(first_batch) == [(1, 1, False), (2, 2, False), (8, 1, False)]
    late_batch = [make_payment(3, 89, " ann lee "), make_payment(2, 179)]
    assert run_stream(late_batch) == [
        (1, 1, True),
        (2, 3, False),
        (3, 2, False),
        (8, 1, False),
    ]


def test_payment_batch_scans_only_affected_customer_buckets(
    deliver, tmp_path, monkeypatch
):
    def run_stream(rows):
        retail.keep_return_labels(
            deliver("card_payments", rows), str(tmp_path)
        ).query.awaitTermination()

    run_stream([make_payment(i, name=f"Name{i}") for i in range(100)])
    scanned, original_scan = [], StoredTable._scan
    monkeypatch.setattr(
        StoredTable,
        "_scan",
        lambda table, *args: scanned.extend(args[0]) or original_scan(table, *args),
    )
    run_stream([make_payment(100, 1, "Name7")])
    assert len(scanned) == 1


def test_duplicates_are_dropped_before_reaching_state_store(deliver, tmp_path):
    stream = retail.keep_hourly_counts(
        deliver("tickets", [make_ticket(1)] * 5000), str(tmp_path)
    )
    assert to_sorted_tuples(stream.caught_up()) == [(1, "1", DAY, 12, 1)]
    (dedupe,) = (
        state
        for state in stream.query.recentProgress[0].stateOperators
        if state.operatorName == "dedupe"
    )
    assert dedupe.customMetrics["numDroppedDuplicateRows"] == 0


def test_segment_centroids_equal_visit_means_when_scaler_changes_on_restart(
    spark, tmp_path
):
    schema = ", ".join(
        [
            "customer_key bigint, visit_number int",
            *(f"{name} double" for name in SEGMENT_FEATURES),
        ]
    )
    for batch_id, values in enumerate([[0], [2, 100, 200], [4, 104, 106, 210]]):
        rows = ((batch_id, i, *[float(value)] * 8) for i, value in enumerate(values))
        create_local_df(spark, rows, schema).write.parquet(
            f"{tmp_path}/in", mode="append"
        )
        visits_df = spark.readStream.schema(schema).parquet(f"{tmp_path}/in")
        scaler = Scaler(
            SEGMENT_FEATURES, [5.0 + 40 * batch_id] * 8, [2.0 + batch_id] * 8
        )
        centroids_df = start_segmentation_stream(
            visits_df, scaler, str(tmp_path)
        ).caught_up()
    actual = sorted((row.net_amount, row.visit_count) for row in centroids_df.collect())
    assert np.array(actual) == pytest.approx(np.array([(2, 3), (310 / 3, 3), (205, 2)]))
