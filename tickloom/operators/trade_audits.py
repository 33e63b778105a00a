"""Data quality checks on stored trades: row counts, total values and price ranges."""

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.functions.money import notional_value
from tickloom.operators.joins import grand_total, lookup_join
from tickloom.operators.ordered import with_row_number
from tickloom.session import materialize

PRICE_BAND = Decimal("0.3")


def distinct_symbols(trades: DataFrame) -> DataFrame:
    return trades.select("symbol").distinct()


def trades_per_symbol(trades: DataFrame) -> DataFrame:
    return trades.groupBy("symbol").agg(F.count("*").alias("trade_count"))


def busiest_symbol(trades: DataFrame, among: DataFrame | None = None) -> str | None:
    """Return the symbol with the most trades, optionally limited to those in ``among``. Ties break alphabetically."""
    counts = trades_per_symbol(trades)
    if among is not None:
        counts = counts.join(among.select("symbol"), "symbol", "left_semi")
    top_row = counts.orderBy(F.desc("trade_count"), "symbol").first()
    return top_row.symbol if top_row else None


def trade_counts(trades: DataFrame) -> DataFrame:
    """Count trades per symbol and overall, ranking symbols by descending trade count."""
    counts = materialize(trades_per_symbol(trades))
    ranked = with_row_number(
        counts, "count_rank", [-F.col("trade_count"), "symbol"], as_type="int"
    )
    return ranked.select(
        "symbol",
        "trade_count",
        grand_total(counts, "trade_count").alias("all_trades"),
        "count_rank",
    )


def total_value_audit(trades: DataFrame) -> DataFrame:
    """Return trades whose reported ``total_value`` does not equal price times volume."""
    expected = notional_value()
    return trades.filter(F.col("total_value") != expected).select(
        "trade_id",
        "symbol",
        "price",
        "volume",
        "total_value",
        expected.cast("decimal(21,2)").alias("expected_value"),
        (F.col("total_value") - expected).cast("decimal(22,2)").alias("difference"),
    )


def price_band_breaches(
    trades: DataFrame, tracked_stocks: DataFrame, band: Decimal = PRICE_BAND
) -> DataFrame:
    """Count trades strictly outside ``band`` around each tracked stock's base price. Untraded stocks are included."""
    above_band = F.col("price") > F.col("base_price") * F.lit(1 + band)
    below_band = F.col("price") < F.col("base_price") * F.lit(1 - band)
    breach_time = F.when(above_band | below_band, F.col("trade_ts"))
    breach_stats = (
        lookup_join(
            trades.select("symbol", "trade_ts", "price"), tracked_stocks, "symbol"
        )
        .groupBy("symbol")
        .agg(
            F.count("*").alias("trade_count"),
            F.count_if(above_band).alias("above_band"),
            F.count_if(below_band).alias("below_band"),
            F.min(breach_time).alias("first_breach"),
            F.max(breach_time).alias("last_breach"),
        )
    )
    return tracked_stocks.join(breach_stats, "symbol", "left").fillna(
        0, ["trade_count", "above_band", "below_band"]
    )
