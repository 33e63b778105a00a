"""Anomaly detection: an isolation forest rule for unusual patterns, and z-score rules for price and volume."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickloom.functions.zscores import Z_SCORE_THRESHOLD, triggered_rule_names, z_score
from tickloom.operators import listings
from tickloom.operators.features import LOOKBACK_ROWS
from tickloom.operators.forest import score_isolation_forest
from tickloom.operators.joins import grand_total, lookup_join
from tickloom.operators.ordered import top_n_per_key
from tickloom.operators.trade_audits import distinct_symbols
from tickloom.schemas import BASELINE_FIELDS, METRIC_INPUT_FIELDS, EVENT_TIME_ORDER
from tickloom.session import materialize

SCORED_FIELDS = ("trade_id", *METRIC_INPUT_FIELDS)
OUTLIER_FIELDS = (
    "trade_id",
    "trade_ts",
    "symbol",
    "price",
    "volume",
    "price_z",
    "volume_z",
    "types",
)
FINDING_FIELDS = (
    "trade_id",
    "trade_ts",
    "symbol",
    "price",
    "volume",
    "score",
    "price_z",
    "volume_z",
    "types",
)
REPORTED_PER_SYMBOL = 5


def attach_model_params(
    trades: DataFrame, models: DataFrame, *params: str
) -> DataFrame:
    """Join the given model parameters onto trades by symbol, dropping trades without a model."""
    return lookup_join(trades, models.select("symbol", *params), "symbol")


def unmodelled_symbols(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Return the symbols that the detector skips because they have no model."""
    return distinct_symbols(trades).join(models.select("symbol"), "symbol", "left_anti")


def filter_models_for_trades(trades: DataFrame, models: DataFrame) -> DataFrame:
    """Keep only the models for symbols in ``trades``, so scoring a small batch does not shuffle every forest."""
    return models.join(distinct_symbols(trades), "symbol", "left_semi")


def is_pattern_anomaly() -> Column:
    return F.col("score") < F.col("threshold")


def _filter_anomalies(
    trades_with_baselines: DataFrame, z_threshold: float, **extra_rules: Column
) -> DataFrame:
    anomaly_types = triggered_rule_names(
        **extra_rules,
        price=F.col("price_z") > z_threshold,
        volume=F.col("volume_z") > z_threshold
    )
    return (
        trades_with_baselines.withColumns(
            {"price_z": z_score("price"), "volume_z": z_score("volume")}
        )
        .withColumn("types", anomaly_types)
        .filter(F.col("types") != "")
        .drop("threshold", *BASELINE_FIELDS)
    )


def zscore_outliers(
    trades: DataFrame, baselines: DataFrame, z_threshold: float = Z_SCORE_THRESHOLD
) -> DataFrame:
    """Return price or volume outliers relative to each symbol's baseline. Supports batch and streaming input."""
    return _filter_anomalies(
        attach_model_params(trades, baselines, *BASELINE_FIELDS), z_threshold
    )


def detect_anomalies(
    trades: DataFrame,
    models: DataFrame,
    order_by: Sequence[str] = EVENT_TIME_ORDER,
    newest_first: bool = False,
    row_count: int | None = None,
) -> DataFrame:
    """Return trades that trigger any rule, with ``score``, ``price_z``, ``volume_z`` and the triggered ``types``."""
    scored = score_isolation_forest(
        trades, models, order_by, newest_first, row_count=row_count
    )
    return _filter_anomalies(scored, Z_SCORE_THRESHOLD, pattern=is_pattern_anomaly())


def detect_incremental_anomalies(
    new_trades: DataFrame, history: DataFrame, models: DataFrame
) -> DataFrame:
    """Detect anomalies in ``new_trades``, computing features over their union with ``history`` in event-time order.

    Features need only the last ``LOOKBACK_ROWS`` trades before a symbol's earliest new trade. Older history is
    dropped map-side, so it is neither shuffled nor scored.
    """
    new_trades = new_trades.select(*SCORED_FIELDS)
    start_times = materialize(
        new_trades.groupBy("symbol").agg(F.min("trade_ts").alias("first_added"))
    )
    matched_history = lookup_join(history.select(*SCORED_FIELDS), start_times, "symbol")
    is_before_start = F.col("trade_ts") < F.col("first_added")
    lookback = listings.recent_trades_per_symbol(
        matched_history.filter(is_before_start), LOOKBACK_ROWS
    ).drop("row_no")
    context = lookback.unionByName(matched_history.filter(~is_before_start)).select(
        *SCORED_FIELDS, F.lit(False).alias("is_added")
    )
    combined = materialize(
        context.unionByName(new_trades.withColumn("is_added", F.lit(True)))
    )
    return detect_anomalies(combined, models).filter("is_added").select(*FINDING_FIELDS)


def analyze_every_symbol(
    trades: DataFrame, models: DataFrame, limit: int = listings.RECENT_LIMIT
) -> DataFrame:
    """Detect anomalies in each symbol's latest trades, computing features over only those trades, oldest first."""
    modelled_trades = attach_model_params(trades.select(*SCORED_FIELDS), models)
    recent_trades = materialize(
        listings.recent_trades_per_symbol(modelled_trades, limit).drop("row_no")
    )
    return detect_anomalies(recent_trades, models).select(*FINDING_FIELDS)


def anomaly_counts(findings: DataFrame) -> DataFrame:
    """Count findings per symbol and in total. Symbols without findings are omitted."""
    counts = materialize(
        findings.groupBy("symbol").agg(F.count("*").alias("symbol_findings"))
    )
    return counts.withColumn("all_findings", grand_total(counts, "symbol_findings"))


def anomaly_report(
    findings: DataFrame, limit_per_symbol: int = REPORTED_PER_SYMBOL
) -> DataFrame:
    """Return each symbol's latest findings, with counts computed before the limit. ``findings`` is read twice."""
    latest = top_n_per_key(
        findings, ["symbol"], listings.newest_first(), limit_per_symbol, "finding_no"
    )
    details = latest.select(
        "symbol",
        "finding_no",
        "trade_id",
        "price",
        "volume",
        "price_z",
        "volume_z",
        "types",
    )
    return details.join(anomaly_counts(findings), "symbol")
