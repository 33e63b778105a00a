"""Tests that slices (range partitions), running aggregates and joins stay correct and balanced under data skew."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    create_df,
    generate_random_trades,
    session_settings,
    values,
)
from tickloom.operators.joins import lookup_join, without_known
from tickloom.operators.ordered import (
    running_max,
    running_sum,
    top_n_per_key,
    with_row_number,
    with_running_aggregates,
)
from tickloom.operators.slices import IS_OVERLAP_COL, SLICE_COL, Slices
from tickloom.schemas import EVENT_TIME_ORDER


def test_slices_are_balanced_with_skewed_symbol_and_time(spark):
    df = spark.range(200_000).selectExpr(
        "IF(id % 10 < 8, 'HOT', string(id % 500)) AS symbol", "0 AS time", "id"
    )
    slices = Slices.of(df, ["symbol", "time", "id"], before=9)
    partitioned = slices.gather(slices.assign(df))
    partition_sizes = values(
        partitioned.groupBy(F.spark_partition_id()).count(), "count"
    )
    assert len(partition_sizes) >= 8
    assert max(partition_sizes) < 1.5 * 200_000 / len(partition_sizes)
    assert partitioned.filter(~F.col(IS_OVERLAP_COL)).count() == 200_000


def test_slice_boundaries_weight_duplicate_keys_by_row_count(spark):
    df = spark.range(200_000).selectExpr("IF(id % 2 = 0, id % 64, id) AS key")
    assert (
        max(
            values(
                Slices.of(df, ["key"]).assign(df).groupBy(SLICE_COL).count(), "count"
            )
        )
        < 200_000 / 5
    )


def test_slices_include_overlap_rows_on_both_sides(spark, many_slices):
    df = spark.range(5_000)
    slices = Slices.of(df, ["id"], before=9, after=4)
    assignments = values(slices.assign(df), SLICE_COL, IS_OVERLAP_COL, "id")
    assert slices.cut_count > 1
    for i in range(slices.cut_count + 1):
        all_ids = {row_id for slice_id, _, row_id in assignments if slice_id == i}
        non_overlap_ids = [
            row_id
            for slice_id, is_overlap, row_id in assignments
            if slice_id == i and not is_overlap
        ]
        assert all_ids >= set(
            range(max(0, non_overlap_ids[0] - 9), min(5_000, non_overlap_ids[-1] + 5))
        )


def test_distributed_sample_sort_preserves_slice_balance_and_overlap(
    spark, monkeypatch
):
    monkeypatch.setattr("tickloom.operators.slices.SAMPLED_KEYS_PER_TASK", 300)
    df = spark.range(50_000)
    slices = Slices.of(df, ["id"], before=9)
    lagged_id = F.lag("id", 9).over(Window.partitionBy(SLICE_COL).orderBy("id"))
    non_overlap_df = (
        slices.assign(df)
        .withColumn("neighbour", lagged_id)
        .filter(~F.col(IS_OVERLAP_COL))
    )
    assert non_overlap_df.filter("neighbour = id - 9").count() == 50_000 - 9
    assert max(values(non_overlap_df.groupBy(SLICE_COL).count(), "count")) < 50_000 / 3


def test_sort_order_is_preserved_across_thousands_of_slices(spark, many_slices):
    df = spark.range(60_000)
    with session_settings(spark, {"spark.sql.shuffle.partitions": "5000"}):
        slices = Slices.of(df, ["id"])
    assert slices.cut_count == 4_999
    assert values(slices.assign(df), "id", SLICE_COL) == [
        (row_id, row_id // 12) for row_id in range(60_000)
    ]


@pytest.mark.parametrize("key", [[], ["symbol"]])
def test_running_aggregates_match_native_window_functions(spark, many_slices, key):
    trades = create_df(spark, generate_random_trades(600))
    sparse_price = F.when(F.col("volume") == 0, F.col("price"))
    running_window = Window.partitionBy(*key).orderBy(*EVENT_TIME_ORDER)
    assert_same_table(
        with_running_aggregates(
            trades,
            EVENT_TIME_ORDER,
            key,
            shares=running_sum(F.col("volume")),
            peak=running_max(sparse_price),
        ),
        trades.withColumns(
            {
                "shares": F.sum("volume").over(running_window),
                "peak": F.max(sparse_price).over(running_window),
            }
        ),
    )


@pytest.mark.parametrize("count", [0, 1, 2, 40])
def test_duplicate_rows_get_distinct_row_numbers(spark, many_slices, count):
    df = spark.range(count).selectExpr("id DIV 15 AS value")
    assert values(with_row_number(df, "n", ["value"]), "n", "value") == [
        (n + 1, n // 15) for n in range(count)
    ]


def test_top_n_per_key_matches_native_window_function(spark):
    trades = create_df(spark, generate_random_trades(600)).repartition(7)
    row_no = F.row_number().over(
        Window.partitionBy("symbol").orderBy(*EVENT_TIME_ORDER)
    )
    expected = trades.withColumn("row_no", row_no).filter("row_no <= 30")
    assert_same_table(top_n_per_key(trades, ["symbol"], EVENT_TIME_ORDER, 30), expected)


def test_non_broadcast_lookup_join_distributes_hot_key_across_partitions(
    spark, no_broadcasts
):
    df = spark.range(30_000).selectExpr("IF(id % 2 = 0, 0, id % 1000) AS key", "id")
    lookup = spark.range(900).selectExpr("id AS key", "id * 2 AS twice")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        joined = lookup_join(df, lookup, "key")
        assert (
            max(values(joined.groupBy(F.spark_partition_id()).count(), "count"))
            < 30_000 / 3
        )
    assert_same_table(joined, df.join(lookup, "key"))


def test_lookup_join_distributes_duplicate_hot_key_rows_across_partitions(
    spark, no_broadcasts
):
    df = spark.range(0, 32_000, 1, 32).selectExpr("0L AS key")
    lookup = spark.range(1).toDF("key")
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        partition_sizes = values(
            lookup_join(df, lookup, "key").groupBy(F.spark_partition_id()).count(),
            "count",
        )
    assert sum(partition_sizes) == 32_000 and max(partition_sizes) < 16_000


@pytest.mark.parametrize("broadcast", [True, False])
def test_anti_join_returns_only_new_keys(spark, request, broadcast):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    existing_keys = spark.range(0, 100, 2).union(spark.range(0, 100, 4))
    assert values(without_known(spark.range(94, 103), existing_keys, "id"), "id") == [
        95,
        97,
        99,
        100,
        101,
        102,
    ]
    assert without_known(spark.range(0), existing_keys, "id").isEmpty()
