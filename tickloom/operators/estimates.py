"""Approximate quantiles and distinct counts using mergeable sketches, whose size does not grow with row count."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.times import HOUR, MICROS_PER_SECOND, MINUTE, floor_time
from tickloom.operators.ordered import RunningAggregate, with_running_aggregates
from tickloom.session import materialize

TRADE_PERCENTILES = (1, 5, 50, 95, 99)
LATENCY_PERCENTILES = (50, 95, 99)

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000

# 2^14 registers give distinct counts a standard error of about 0.8%.
SKETCH_BITS = 14


def _quantiles(column: Column | str, percentiles: Sequence[int]) -> Column:
    return F.percentile_approx(
        column, [pct / 100 for pct in percentiles], QUANTILE_ACCURACY
    )


def approx_trade_quantiles(
    trades: DataFrame, percentiles: Sequence[int] = TRADE_PERCENTILES
) -> DataFrame:
    """Estimate price, volume and total value quantiles per symbol. Every estimate is an observed value."""
    measures = ["price", "volume", "total_value"]
    symbol_quantiles = trades.groupBy("symbol").agg(
        F.count("*").alias("trade_count"),
        *[
            _quantiles(name, percentiles).cast("array<decimal(15,2)>").alias(name)
            for name in measures
        ],
    )
    return (
        symbol_quantiles.unpivot(
            ["symbol", "trade_count"], measures, "measure_name", "estimates"
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "symbol",
            "measure_name",
            "pct",
            "trade_count",
            F.get("estimates", "place").alias("estimate"),
        )
    )


def approx_ingest_latency(
    trades: DataFrame, slow_threshold_micros: int = MICROS_PER_SECOND
) -> DataFrame:
    """Estimate ingestion latency percentiles per hour of insertion. Counts and the maximum are exact."""
    latency = F.unix_micros("created_at") - F.unix_micros("trade_ts")
    quantiles = _quantiles(latency, LATENCY_PERCENTILES)
    return (
        trades.filter(F.col("created_at").isNotNull())
        .groupBy(floor_time("created_at", HOUR).alias("hour_start"))
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(latency > slow_threshold_micros).alias("slow_trades"),
            *[
                quantiles[index].alias(f"p{pct}_micros")
                for index, pct in enumerate(LATENCY_PERCENTILES)
            ],
            F.max(latency).alias("max_micros"),
        )
    )


def approx_distinct_activity(
    feed: DataFrame, period_seconds: int = 5 * MINUTE
) -> DataFrame:
    """Estimate distinct trade id and symbol counts, both per arrival period and cumulatively."""

    def build_sketch(name: str) -> Column:
        # HLL sketches ignore the empty string, which is a valid symbol, so hash the values first.
        return F.hll_sketch_agg(
            F.when(F.col(name).isNotNull(), F.xxhash64(name)), SKETCH_BITS
        )

    period_sketches = feed.groupBy(
        floor_time("arrived_at", period_seconds).alias("period_start")
    ).agg(
        F.count("*").alias("row_count"),
        build_sketch("trade_id").alias("distinct_trades"),
        build_sketch("symbol").alias("active_symbols"),
    )
    sketches = with_running_aggregates(
        materialize(period_sketches),
        ["period_start"],
        trades_so_far=RunningAggregate(
            F.col("distinct_trades"), F.hll_union_agg, F.hll_union
        ),
        symbols_so_far=RunningAggregate(
            F.col("active_symbols"), F.hll_union_agg, F.hll_union
        ),
    )
    sketch_cols = [
        "distinct_trades",
        "active_symbols",
        "trades_so_far",
        "symbols_so_far",
    ]
    return sketches.withColumns(
        {name: F.hll_sketch_estimate(name) for name in sketch_cols}
    )
