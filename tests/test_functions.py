import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction

from tillmark.functions.calendar import (
    parse_hour_minute,
    format_time_of_day,
    decimal_hour,
)
from tillmark.functions.numbers import truncate_to_tens, scaled_quantity
from tillmark.functions.text import last_word, extract_title, normalized_name, recode
from tillmark.runtime import create_local_df
from tillmark.session import session_settings


def evaluate(spark, column, data_type, cases):
    """Evaluate `column` with each key of `cases` as input `x` and return the results keyed by input."""
    df = create_local_df(spark, ((value,) for value in cases), f"x {data_type}")
    return dict(zip(cases, (row[0] for row in df.select(column).collect())))


def test_format_time_of_day_ignores_session_time_zone(spark):
    cases = {
        datetime(2014, 3, 9, 2, 30): "02:30:00",
        datetime(2014, 1, 1, 23, 59, 59, 500_000): "00:00:00",
        datetime(2014, 1, 1, 8, 0, 0, 499_999): "08:00:00",
    }
    with session_settings(spark, {"spark.sql.session.timeZone": "America/New_York"}):
        assert evaluate(spark, format_time_of_day("x"), "timestamp_ntz", cases) == cases


def test_decimal_hour(spark):
    cases = {"07:30:59": 7.5, "23:45": 23.75, "noon": None, None: None}
    assert (
        evaluate(spark, decimal_hour(*parse_hour_minute("x")), "string", cases) == cases
    )


def test_truncate_to_tens(spark):
    cases = {
        9.99: 0,
        10.0: 10,
        -9.0: 0,
        -11.0: -10,
        2147483649.0: 2147483640,
        2147483650.0: None,
        float("inf"): None,
    }
    assert evaluate(spark, truncate_to_tens("x"), "double", cases) == cases


def test_extracts_last_names_and_titles(spark):
    last_names = {
        " ann  m  lee ": "LEE",
        "lee/ann": "LEE/ANN",
        "a\tb": "A\tB",
        "jo strauß": "STRAUSS",
    }
    last_names |= {" ": "", None: None}
    assert (
        evaluate(spark, last_word(normalized_name("x")), "string", last_names)
        == last_names
    )
    titles = {
        "Lee, Mr. Bo": "Mr",
        "St. John,\tDr , x": "Dr",
        "Lee,": "",
        "Lee Mr. Bo": None,
    }
    assert evaluate(spark, extract_title("x"), "string", titles) == titles


def test_recode(spark):
    cases = {1: "yes", 0: "no", 2: "?", None: "?"}
    assert evaluate(spark, recode("x", {1: "yes", 0: "no"}, "?"), "int", cases) == cases


def test_scaled_quantity_matches_exact_arithmetic(spark):
    rng = random.Random(0)
    bounds = (rng.choices([10, 10, 10**5, 10**9, 10**18], k=3) for _ in range(3000))
    rows = [
        [Decimal(rng.randrange(1 - bound, bound)).scaleb(-4) for bound in row_bounds]
        for row_bounds in bounds
    ]
    df = create_local_df(
        spark, rows, "q decimal(18,4), n decimal(18,4), d decimal(18,4)"
    ).repartition(2)
    for q, n, d, actual in df.select("*", scaled_quantity("q", "n", "d")).collect():
        exact = Fraction(q) * Fraction(n) / Fraction(d) if d else 0
        unscaled = int(abs(exact) * 10_000 + Fraction(1, 2))
        expected = (
            Decimal(unscaled if exact > 0 else -unscaled).scaleb(-4)
            if d and unscaled < 10**18
            else None
        )
        assert actual == expected, (q, n, d)
