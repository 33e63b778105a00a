"""Anomaly detection jobs: train models, analyse recent trades, scan history, and maintain the model store."""

import logging
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickloom.functions.zscores import exceeds_z_threshold
from tickloom.operators import detection, listings, training, upkeep
from tickloom.operators.detection import (
    FINDING_FIELDS,
    REPORTED_PER_SYMBOL,
    SCORED_FIELDS,
)
from tickloom.operators.filters import filter_symbol
from tickloom.operators.forest import (
    ForestSettings,
    filter_modelled_trades,
    score_isolation_forest,
)
from tickloom.operators.joins import lookup_join
from tickloom.operators.trade_audits import trades_per_symbol
from tickloom.schemas import BASELINE_FIELDS, EVENT_TIME_ORDER
from tickloom.session import materialize, new_workspace_path
from tickloom.sources.stores import ModelStore

log = logging.getLogger(__name__)

MAX_LOGGED_SYMBOLS = 1_000


class JobResult(NamedTuple):
    """A job's output ``rows`` and all the symbols it ``skipped``."""

    rows: DataFrame
    skipped: DataFrame


def _log_skipped_symbols(symbols: DataFrame, reason: str) -> DataFrame:
    """Log the count and names of skipped symbols. If there are too many, write them to Parquet and log the path."""
    symbols = symbols.select("symbol")
    names = [
        row.symbol for row in symbols.orderBy("symbol").take(MAX_LOGGED_SYMBOLS + 1)
    ]
    if len(names) > MAX_LOGGED_SYMBOLS:
        location = f"{new_workspace_path(symbols.sparkSession)}/skipped"
        symbols.write.parquet(location)
        symbols = symbols.sparkSession.read.parquet(location)
        log.warning(
            "Skipped %d symbols %s: see the table %s", symbols.count(), reason, location
        )
    elif names:
        log.warning("Skipped %d symbols %s: %s", len(names), reason, names)
    return symbols


def train(
    trades: DataFrame, model_location: str, settings: ForestSettings = ForestSettings()
) -> JobResult:
    """Train a model for each symbol with enough history, overwrite the store, and return the reloaded models.

    If ``trades`` is empty, log a warning and leave the store unchanged.
    """
    store = ModelStore(trades.sparkSession, model_location)
    skipped = _log_skipped_symbols(
        training.untrainable_symbols(trades), "for too few trades"
    )
    if trades.isEmpty():
        log.warning("There are no trades to train on.")
    else:
        store.save(training.train_models(trades, settings))
    return JobResult(store.load(), skipped)


def train_and_score(
    trades: DataFrame, model_location: str, settings: ForestSettings = ForestSettings()
) -> JobResult:
    """Run :func:`train`, then compute each trade's score and anomaly flags with the reloaded models."""
    models, skipped = train(trades, model_location, settings)
    cutoff_cols = ("last_trade_ts", "last_trade_id")
    scored = score_isolation_forest(
        trades, models, params=["threshold", *BASELINE_FIELDS, *cutoff_cols]
    ).select(
        "trade_id",
        "symbol",
        (F.struct(*EVENT_TIME_ORDER) <= F.struct(*cutoff_cols)).alias("in_training"),
        "score",
        "threshold",
        detection.is_pattern_anomaly().alias("pattern_flag"),
        exceeds_z_threshold("price").alias("price_flag"),
        exceeds_z_threshold("volume").alias("volume_flag"),
    )
    return JobResult(scored, skipped)


def scan_history(trades: DataFrame, model_location: str) -> JobResult:
    """Detect anomalies in all ``trades`` using the saved models.

    A single per-symbol count provides both the symbols to skip and the number of trades to score.
    """
    models = ModelStore(trades.sparkSession, model_location).load()
    modelled_symbols = models.select("symbol", F.lit(True).alias("has_model"))
    coverage = materialize(
        trades_per_symbol(trades).join(modelled_symbols, "symbol", "left")
    )
    skipped = _log_skipped_symbols(
        coverage.filter(F.col("has_model").isNull()), "for lack of a model"
    )
    trade_count = coverage.filter("has_model").agg(F.sum("trade_count")).first()[0] or 0
    findings = detection.detect_anomalies(
        filter_modelled_trades(trades, models), models, row_count=trade_count
    )
    return JobResult(findings.select(*FINDING_FIELDS), skipped)


def scan_new_trades(
    new_trades: DataFrame, history: DataFrame, model_location: str
) -> JobResult:
    """Detect anomalies in ``new_trades``, interleaving them with the existing ``history`` by event time."""
    models = ModelStore(new_trades.sparkSession, model_location).load()
    skipped = _log_skipped_symbols(
        detection.unmodelled_symbols(new_trades, models), "for lack of a model"
    )
    return JobResult(
        detection.detect_incremental_anomalies(new_trades, history, models), skipped
    )


@dataclass(frozen=True)
class AnalysisResult:
    """A run's ``findings``, numbered newest first per symbol, and the symbols ``skipped`` for having no model."""

    findings: DataFrame
    skipped: DataFrame

    def report(self) -> DataFrame:
        """Return the latest findings for each symbol, with per-symbol and total counts.

        The number of findings is bounded by the number of analysed trades.
        """
        with_counts = self.findings.select(
            "*",
            F.count("*").over(Window.partitionBy("symbol")).alias("symbol_findings"),
            self.findings.agg(F.count("*")).scalar().alias("all_findings"),
        )
        return with_counts.filter(F.col("finding_no") <= REPORTED_PER_SYMBOL).orderBy(
            "symbol", "finding_no"
        )


def analyze_recent(
    trades: DataFrame,
    model_location: str,
    symbol: str | None = None,
    limit: int = listings.RECENT_LIMIT,
    newest_first: bool = False,
) -> AnalysisResult:
    """Detect anomalies in the latest ``limit`` trades, market-wide or for one symbol, and log the result.

    Features are computed from those trades only, ordered oldest first as in training unless ``newest_first`` is set.
    """
    selected_trades = trades if symbol is None else filter_symbol(trades, symbol)
    recent = materialize(
        listings.recent_trades(selected_trades, limit).select(*SCORED_FIELDS)
    )
    if recent.isEmpty():
        log.warning(
            "There are no trades to analyse%s.",
            "" if symbol is None else f" for {symbol!r}",
        )

    models = ModelStore(trades.sparkSession, model_location).load()
    findings = detection.detect_anomalies(
        recent,
        detection.filter_models_for_trades(recent, models),
        EVENT_TIME_ORDER,
        newest_first,
        limit,
    )
    finding_no = F.row_number().over(
        Window.partitionBy("symbol").orderBy(*listings.newest_first())
    )
    analysis = AnalysisResult(
        findings=materialize(
            findings.select(*FINDING_FIELDS, finding_no.alias("finding_no"))
        ),
        skipped=_log_skipped_symbols(
            detection.unmodelled_symbols(recent, models), "for lack of a model"
        ),
    )
    _log_report(analysis.report(), limit)
    return analysis


def _log_report(report: DataFrame, limit: int) -> None:
    line = F.format_string(
        "%s (%d of %d): trade %s, price %s (z %.2f), volume %d (z %.2f): %s",
        *[
            "symbol",
            "finding_no",
            "symbol_findings",
            "trade_id",
            "price",
            "price_z",
            "volume",
            "volume_z",
            "types",
        ],
    )
    rows = report.select(line.alias("line"), "all_findings").take(limit)
    log.info(
        "\n".join(
            [
                f"Anomalies found: {rows[0].all_findings if rows else 0}",
                *[row.line for row in rows],
            ]
        )
    )


def recalibrate(trades: DataFrame, model_location: str, target: str) -> DataFrame:
    """Recalibrate thresholds on ``trades``, save the models to ``target``, and return the old and new thresholds."""
    spark = trades.sparkSession
    models = ModelStore(spark, model_location).load()
    thresholds = materialize(upkeep.recalibrated_thresholds(trades, models))
    new_thresholds = thresholds.select(
        "symbol", F.col("new_threshold").alias("threshold")
    )
    ModelStore(spark, target).save(
        lookup_join(models.drop("threshold", "flagged_rows"), new_thresholds, "symbol")
    )
    return thresholds


def refresh_models(
    trades: DataFrame,
    model_location: str,
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train missing models, retrain stale ones, and return the models reloaded from ``target``.

    ``target`` may be the same as ``model_location``.
    """
    spark = trades.sparkSession
    store = ModelStore(spark, target)
    store.save(
        upkeep.refreshed_models(
            trades, ModelStore(spark, model_location).load(), settings
        )
    )
    return store.load()
