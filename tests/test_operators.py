import hashlib
import random
import statistics
from decimal import Decimal

import numpy as np
import pandas as pd
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, spark_partition_id

from tests.support import (
    assert_tables_equal,
    get_executed_plan,
    count_shuffles,
    to_sorted_tuples,
)
from tillmark.operators import blocks, ordering, sampling
from tillmark.operators.changes import classify_changes, update_from
from tillmark.operators.cleaning import split_by
from tillmark.operators.correlation import correlation_matrix
from tillmark.operators.joins import with_match_flag
from tillmark.operators.keys import deduplicate_strict, prepare_lookup_table
from tillmark.operators.ordering import add_row_index, with_sequence_numbers
from tillmark.operators.profiling import (
    describe,
    describe_by_condition,
    head,
    tail,
    transpose_head,
)
from tillmark.operators.quantiles import column_medians, group_median
from tillmark.operators.rates import (
    BinSpec,
    binned_rates,
    count_outcomes,
    build_rate_table,
)
from tillmark.operators.selection import order_statistics
from tillmark.runtime import create_local_df

NAN, INF = float("nan"), float("inf")


@pytest.mark.parametrize(
    "groups",
    [["hot"] * 12 + ["a", "b", "x", "", None], ["only"], list("abcdefghijklmnop")],
)
def test_sequence_numbers_match_window_functions(spark, like_a_cluster, groups):
    rng = random.Random(1)
    rows = [
        (rng.choice(groups), n, rng.randrange(1, 5), rng.choice(["p", "q", None]))
        for n in range(500)
    ]
    df = create_local_df(spark, rows, "g string, t int, w long, v string")
    expected = df.selectExpr(
        "*",
        "bigint(dense_rank() OVER (ORDER BY g)) AS group_no",
        "sum(w) OVER (PARTITION BY g ORDER BY t) AS position",
        "sum(w) OVER (PARTITION BY g) AS group_size",
        "lead(v) OVER (PARTITION BY g ORDER BY t) AS next_v",
    )
    assert_tables_equal(
        with_sequence_numbers(df, ["g"], ["t"], weight="w", lead=["v"]), expected
    )


def test_sequence_numbers_split_skewed_group_across_partitions(spark, like_a_cluster):
    numbered_df = with_sequence_numbers(
        spark.range(8000).withColumn("g", lit(NAN)), ["g"], ["id"]
    )
    assert numbered_df.where(
        "position != id + 1 OR group_size != 8000 OR group_no != 1"
    ).isEmpty()
    assert (
        numbered_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 5000
    )


def test_sequence_numbers_use_one_shuffle(spark, like_a_cluster, monkeypatch):
    plans = []
    original_materialize = ordering.materialize
    monkeypatch.setattr(
        ordering,
        "materialize",
        lambda df: plans.append(get_executed_plan(df)) or original_materialize(df),
    )
    numbered_df = with_sequence_numbers(
        spark.range(500).selectExpr("id", "id % 7 AS g"), ["g"], ["id"], lead=["id"]
    )
    assert [
        count_shuffles(plan) for plan in (*plans, get_executed_plan(numbered_df))
    ] == [1, 0]


def test_add_row_index_leaves_no_gaps(spark):
    skewed_df = spark.range(0, 300, numPartitions=7).where(
        "id % 3 = 0 AND id NOT BETWEEN 50 AND 150"
    )
    indexed_df, row_count = add_row_index(skewed_df, "n")
    assert (
        sorted(row.n for row in indexed_df.collect()) == list(range(row_count))
        and row_count == 66
    )


def test_order_statistics_handle_numeric_edge_cases(spark):
    rng = np.random.default_rng(0)
    columns = {
        "crowded": 1e9 + rng.uniform(size=900) * 1e-4,
        "wide": rng.choice([-1, 1], 900) * 10 ** rng.uniform(-30, 30, 900),
        "tied": rng.choice([-0.0, 0.0, 1.0, 2.5], 900),
        "holes": rng.choice([NAN, INF, -INF, 3, 4, 1.7e308, -1.7e308], 900),
    }
    df = spark.createDataFrame(pd.DataFrame(columns))
    for name, actual in order_statistics(
        df, list(columns), ["1", "n div 3", "n div 2", "n"]
    ).items():
        sorted_values = np.sort(columns[name][np.isfinite(columns[name])])
        n = len(sorted_values)
        assert [stat[:3] for stat in actual] == [
            (n, rank, sorted_values[rank - 1]) for rank in (1, n // 3, n // 2, n)
        ]
    assert column_medians(df.where("false"), ["tied"]) == {"tied": None}


def test_group_median_preserves_large_decimal_precision(spark, like_a_cluster):
    amounts = {
        "hot": [Decimal(n % 97) / 100 for n in range(600)],
        "big": [Decimal("9999999999999999.99"), Decimal("0.02")],
    }
    df = create_local_df(
        spark,
        ((g, a) for g, values in amounts.items() for a in [*values, None]),
        "g string, a decimal(18,2)",
    )
    expected = sorted(
        (group, len(values), statistics.median(values))
        for group, values in amounts.items()
    )
    assert to_sorted_tuples(group_median(df, ["g"], "a")) == expected


@pytest.mark.parametrize(
    ("rows", "share", "held", "digits"),
    [(1, 0.25, 1, 13), (30, 0.1, 3, 13), (1001, 0.25, 251, 1)],
)
def test_holdout_split_selects_exactly_the_lowest_hashes(
    spark, monkeypatch, rows, share, held, digits
):
    monkeypatch.setattr(sampling, "LEADING_DIGITS", digits)
    test_df = sampling.with_test_flag(spark.range(rows), ["id"], share, seed=3).where(
        "is_test"
    )
    expected = sorted(
        range(rows), key=lambda key: hashlib.md5(f"3:{key}".encode()).hexdigest()
    )[:held]
    assert {row.id for row in test_df.collect()} == set(expected)
    assert "Exchange" not in get_executed_plan(test_df)


def test_describe_keeps_columns_without_values(spark):
    rows = [(None, 1, NAN), (None, 2, None), (None, 4, INF), ("a", 5, 2.0)]
    df = create_local_df(spark, rows, "g string, x int, y double")
    assert to_sorted_tuples(
        describe_by_condition(df, expr("g = 'a'"), "is_a", ["x", "y"]).drop(
            "mean", "std"
        )
    ) == [
        (False, "x", 3, 1, 1.5, 2, 3, 4),
        (False, "y", 0, None, None, None, None, None),
        (True, "x", 1, 5, 5, 5, 5, 5),
        (True, "y", 1, 2, 2, 2, 2, 2),
    ]
    assert to_sorted_tuples(describe(df.limit(0), ["x"])) == [("x", 0, *[None] * 7)]
    assert [
        row.positive
        for row in describe_by_condition(df, expr("x > 0"), "positive", ["x"]).collect()
    ] == [True]
    assert describe(df, ["x"], exact=False).first()[-5:] == (1, 1, 2, 4, 5)


def test_head_and_tail_handle_fewer_rows_than_requested(spark):
    df = create_local_df(spark, [(2, NAN), (1, 0.0)], "id int, x double")
    assert (
        to_sorted_tuples(head(df, 5, ["id"]).drop("x"))
        == to_sorted_tuples(tail(df, 5, ["id"]).drop("x"))
        == [(1, 1), (2, 2)]
    )
    assert to_sorted_tuples(transpose_head(df, 3, ["id"], ["x"])) == [
        ("x", 0.0, None, None)
    ]


def test_correlations_match_pandas_with_large_offsets_and_missing_values(spark):
    rng = np.random.default_rng(1)
    x = rng.normal(size=300)
    pdf = pd.DataFrame(
        {
            "x": x,
            "offset": 1e9 + x + rng.normal(size=300),
            "holes": np.where(x > 0.5, x**2, NAN),
            "constant_beside_holes": np.where(x > 0.5, 0.1, x),
            "empty": NAN,
        }
    )
    actual = correlation_matrix(spark.createDataFrame(pdf), list(pdf)).toPandas()
    matrix = actual.pivot(index="column_a", columns="column_b", values="r").loc[
        list(pdf), list(pdf)
    ]
    assert matrix.to_numpy() == pytest.approx(
        pdf.corr().to_numpy(), abs=1e-6, nan_ok=True
    )


def test_rates_exclude_nulls_and_handle_unobserved_outcome(spark):
    rows = [("a", 0), ("a", 0), ("a", 0), ("b", 0), ("b", None), ("b", 2), (None, 1)]
    df = create_local_df(spark, rows, "g string, y int")
    assert to_sorted_tuples(build_rate_table(df, ["g"], "y")) == [
        ("a", 0, 3, 3, 0, 75, None, 75),
        ("b", 0, 1, 1, 0, 25, None, 25),
    ]
    assert to_sorted_tuples(count_outcomes(df, [], "y")) == [(1, 4, 5, 20)]


@pytest.mark.parametrize(
    "values", [[0, 2.5, 2.5000001, 10], [7, 7], [0, 0], [-3.3, 0.1, 0.2, 0.3, 1e6]]
)
def test_bins_match_pandas(spark, values):
    df = create_local_df(
        spark, ((float(value), True) for value in [*values, NAN]), "x double, y boolean"
    )
    bin_specs = [BinSpec(("x",), col("x"), 4), BinSpec(("nothing",), lit(None), 4)]
    actual = binned_rates(df, bin_specs, "y", ["name"]).orderBy("bin_no").collect()
    bins, edges = pd.cut(values, 4, retbins=True)
    assert [row.positives for row in actual] == bins.value_counts().tolist()
    assert [actual[0].lo, *(row.hi for row in actual)] == pytest.approx(edges)
    assert all(row.rate == (100 if row.positives else None) for row in actual)


def test_split_by_keeps_rows_with_null_condition(spark):
    df = create_local_df(spark, [(True,), (False,), (None,)], "flag boolean")
    assert [to_sorted_tuples(split_df) for split_df in split_by(df, col("flag"))] == [
        [(True,)],
        [(None,), (False,)],
    ]


def test_update_from_overwrites_with_null_and_rejects_duplicate_source_keys(spark):
    target = create_local_df(
        spark, [(1, "old"), (2, "old"), (None, "old")], "k int, v string"
    )
    source = create_local_df(
        spark, [(1, None), (None, "x"), (None, "y")], "k int, v string"
    )
    assert to_sorted_tuples(update_from(target, source, ["k"], ["v"])) == [
        (None, "old"),
        (1, None),
        (2, "old"),
    ]
    with pytest.raises((ValueError, PySparkException), match="not unique"):
        update_from(target, source.union(source), ["k"], ["v"]).collect()


def test_classify_changes(spark):
    old_df = create_local_df(
        spark, [(1, None, 1), (2, None, 2)], "k int, v string, rank int"
    )
    new_df = create_local_df(
        spark, [(1, None, 9), (2, "x", 2), (3, None, 3)], old_df.schema
    )
    classified = to_sorted_tuples(
        classify_changes(new_df, old_df, ["k"], ignore=["rank"])
    )
    assert [row[-1] for row in classified] == ["unchanged", "updated", "inserted"]


def test_deduplicate_strict_rejects_conflicting_rows_with_same_key(spark):
    rows = [(1, "a", None), (1, "a", None), (2, "a", None), (2, None, "a")]
    df = create_local_df(spark, rows, "k int, v string, w string")
    assert to_sorted_tuples(deduplicate_strict(df.where("k = 1"), ["k"], "t")) == [
        (1, "a", None)
    ]
    with pytest.raises(PySparkException, match="key of t is not unique"):
        deduplicate_strict(df, ["k"], "t").collect()


@pytest.mark.parametrize(
    ("max_rows", "join"), [(100, "BroadcastHashJoin"), (3, "SortMergeJoin")]
)
def test_lookup_is_broadcast_only_within_row_limit_and_always_rejects_duplicate_keys(
    spark, like_a_cluster, max_rows, join
):
    lookup_df = spark.range(5).selectExpr("id", "id * 2 AS twice")
    joined_df = spark.range(9).join(
        prepare_lookup_table(lookup_df, ["id"], "t", max_rows), "id"
    )
    assert to_sorted_tuples(joined_df) == to_sorted_tuples(
        lookup_df
    ) and join in get_executed_plan(joined_df)
    with pytest.raises((ValueError, PySparkException), match="key of t is not unique"):
        prepare_lookup_table(
            lookup_df.union(lookup_df), ["id"], "t", max_rows
        ).collect()


def test_with_match_flag_never_duplicates_rows_or_matches_null_keys(spark):
    df, keys_df = (
        create_local_df(spark, zip(values), "k int")
        for values in ([1, 2, None], [1, 1, None])
    )
    assert to_sorted_tuples(with_match_flag(df, keys_df, "found")) == [
        (None, False),
        (1, True),
        (2, False),
    ]


def test_partial_sums_use_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(blocks, "FAN_IN", 3)
    df = spark.range(0, 100, numPartitions=11)
    sums = blocks.sum_over_batches(
        df, lambda batch: np.array([len(batch), batch["id"].to_numpy().sum()]), (2,)
    )
    assert sums.tolist() == [100, 4950]
