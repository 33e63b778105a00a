"""Dashboard jobs: a one-off refresh, a refresh loop, and incremental summary updates."""

import logging
import time
from collections.abc import Callable, Hashable
from dataclasses import dataclass
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tickloom.functions.times import as_utc, utc_date
from tickloom.functions.totals import summary_total_aggs
from tickloom.operators import listings, summaries
from tickloom.operators.filters import (
    filter_labelled,
    filter_lookback,
    filter_symbol,
    lookback_start,
)
from tickloom.schemas import TRADE_FIELDS
from tickloom.session import materialize
from tickloom.sources.stores import SummaryStore
from tickloom.sources.tables import TradeTable
from tickloom.sources.versions import RECENT_VERSIONS, VersionedDirectory

log = logging.getLogger(__name__)

REFRESH_SECONDS = 2.0

PANEL_SCHEMA = (
    "panel string, item string, row_no bigint, active_symbols bigint, trade_count bigint, avg_price double, "
    "min_price decimal(10,2), max_price decimal(10,2), total_volume bigint, total_value decimal(25,2), "
    "anomaly_count bigint, last_trade timestamp"
)


@dataclass(frozen=True)
class DashboardSettings:
    """Filters and limits for the dashboard reports.

    ``hours`` is the lookback window for every report except recent trades. ``symbol`` is the symbol to chart and
    defaults to the one with the highest traded value.
    """

    hours: float | None = None
    symbol: str | None = None
    limit: int = listings.RECENT_LIMIT
    labelled_only: bool = False


@dataclass(frozen=True)
class Dashboard:
    """The four reports produced by a dashboard refresh."""

    overall: DataFrame
    summary: DataFrame
    series: DataFrame
    recent: DataFrame

    def as_panels(self) -> DataFrame:
        """Union all reports into one DataFrame. Each row aggregates the whole market, one symbol or a single trade."""
        overall = self.overall.withColumnsRenamed(
            {"total_trades": "trade_count", "last_update": "last_trade"}
        )
        price_bounds = {
            "min_price": self.summary.agg(F.min("min_price")).scalar(),
            "max_price": self.summary.agg(F.max("max_price")).scalar(),
        }
        summary = self.summary.withColumn("active_symbols", F.lit(1))
        panels = [
            _build_panel(
                "overall", overall.withColumns(price_bounds), F.lit("all"), F.lit(1)
            ),
            _build_panel("summary", summary, F.col("symbol"), F.col("value_rank")),
            _build_panel(
                "series",
                _to_single_trade_aggregates(self.series),
                F.col("trade_id"),
                F.col("point_no"),
            ),
            _build_panel(
                "recent",
                _to_single_trade_aggregates(self.recent),
                F.col("trade_id"),
                F.col("row_no"),
            ),
        ]
        return reduce(DataFrame.union, panels)


def _build_panel(name: str, df: DataFrame, item: Column, row_no: Column) -> DataFrame:
    return df.withColumns({"panel": F.lit(name), "item": item, "row_no": row_no}).to(
        StructType.fromDDL(PANEL_SCHEMA)
    )


def _to_single_trade_aggregates(trades: DataFrame) -> DataFrame:
    return trades.withColumns(
        {
            **dict.fromkeys(["active_symbols", "trade_count"], F.lit(1)),
            **dict.fromkeys(["avg_price", "min_price", "max_price"], F.col("price")),
            "total_volume": F.col("volume"),
            "anomaly_count": F.when(F.col("is_anomaly"), 1).otherwise(0),
            "last_trade": F.col("trade_ts"),
        }
    )


def refresh_dashboard(
    trades: DataFrame | TradeTable,
    settings: DashboardSettings = DashboardSettings(),
    as_of: datetime | None = None,
) -> Dashboard:
    """Build the four reports at ``as_of`` (default: now). A ``TradeTable`` is pruned to the day partitions needed."""
    now = as_utc(as_of)
    if isinstance(trades, TradeTable):
        trades, newest = trades.read(
            since=lookback_start(settings.hours, now)
        ), trades.read_last_days(settings.limit)
    else:
        newest = trades
    lookback_trades = filter_lookback(trades.select(*TRADE_FIELDS), settings.hours, now)

    def get_symbol_trades(symbol: str | None) -> DataFrame:
        return materialize(filter_symbol(lookback_trades, symbol))

    return _build_reports(
        summaries.symbol_totals(lookback_trades), get_symbol_trades, newest, settings
    )


def _build_reports(
    totals: DataFrame,
    get_symbol_trades: Callable[[str | None], DataFrame],
    newest: DataFrame,
    settings: DashboardSettings,
) -> Dashboard:
    totals = materialize(totals)
    symbol_count, symbol, point_count = _select_chart_symbol(totals, settings.symbol)
    recent = listings.recent_trades(newest.select(*TRADE_FIELDS), settings.limit)
    return Dashboard(
        overall=summaries.aggregate_market_totals(totals),
        summary=summaries.ranked_summary(totals, row_count=symbol_count),
        series=listings.symbol_series(get_symbol_trades(symbol), row_count=point_count),
        recent=filter_labelled(recent) if settings.labelled_only else recent,
    )


def _select_chart_symbol(
    totals: DataFrame, requested_symbol: str | None
) -> tuple[int, str | None, int]:
    """Return the symbol count, the symbol to chart, and that symbol's trade count."""
    is_eligible = (
        F.lit(True) if requested_symbol is None else F.col("symbol") == requested_symbol
    )
    sort_key = F.when(
        is_eligible, F.struct(-F.col("total_value"), "symbol", "trade_count")
    )
    symbol_count, top_row = totals.agg(F.count("*"), F.min(sort_key)).first()
    return (
        (symbol_count, top_row.symbol, top_row.trade_count)
        if top_row
        else (symbol_count, requested_symbol, 0)
    )


class _DayCache:
    """Cache of rows derived from each day's trades. A day is invalidated when its version changes."""

    def __init__(self, table: TradeTable):
        self._table = table
        self._versions = {}
        self._rows = None

    def rows(
        self, versions: dict[str, Hashable], transform: Callable[[DataFrame], DataFrame]
    ) -> DataFrame:
        """Return the derived rows, recomputing only the days whose version changed.

        ``transform`` receives the trades of those days with a ``day`` column, which it must preserve.
        """
        if self._rows is None or versions != self._versions:
            unchanged_days = [
                day
                for day, version in versions.items()
                if self._versions.get(day) == version
            ]
            changed_trades = self._table.read_days(
                sorted(versions.keys() - unchanged_days)
            )
            df = transform(
                changed_trades.select(
                    *TRADE_FIELDS, utc_date("trade_ts").cast("string").alias("day")
                )
            )
            if unchanged_days:
                df = df.union(
                    self._rows.filter(F.col("day").isin(unchanged_days))
                ).hint("rebalance")
            self._rows, self._versions = materialize(df), versions
        return self._rows


class LiveDashboard:
    """Incrementally refreshed dashboard over a growing trade table.

    Each refresh reads only the days that changed, plus the latest days for the recent trades report.
    """

    def __init__(
        self, trades: TradeTable, settings: DashboardSettings = DashboardSettings()
    ):
        self._trades, self._settings = trades, settings
        self._totals = _DayCache(trades)
        self._charted = _DayCache(trades)

    def refresh(self, as_of: datetime | None = None) -> Dashboard:
        now, hours = as_utc(as_of), self._settings.hours
        versions = self._trades.day_sizes()
        if start := lookback_start(hours, now):
            # The lookback start moves with the clock, so it is part of the first day's version.
            first_day = start.date().isoformat()
            versions = {
                day: (size, start if day == first_day else None)
                for day, size in versions.items()
                if day >= first_day
            }
        apply_lookback = partial(filter_lookback, hours=hours, as_of=now)

        def get_symbol_trades(symbol: str | None) -> DataFrame:
            symbol_versions = {
                day: (version, symbol) for day, version in versions.items()
            }
            return self._charted.rows(
                symbol_versions, lambda df: filter_symbol(apply_lookback(df), symbol)
            ).drop("day")

        daily_totals = self._totals.rows(
            versions, lambda df: summaries.symbol_totals(apply_lookback(df), "day")
        )
        newest = self._trades.read_last_days(self._settings.limit)
        return _build_reports(
            summaries.merge_symbol_totals(daily_totals),
            get_symbol_trades,
            newest,
            self._settings,
        )


def open_saved_panels(spark: SparkSession, location: str) -> VersionedDirectory:
    """Open the panels saved by :func:`run_dashboard_loop`, one version per refresh."""
    return VersionedDirectory(spark, location, PANEL_SCHEMA, RECENT_VERSIONS)


def run_dashboard_loop(
    trades: TradeTable,
    panels: VersionedDirectory,
    settings: DashboardSettings = DashboardSettings(),
    interval_seconds: float = REFRESH_SECONDS,
    keep_going: Callable[[], bool] = lambda: True,
) -> None:
    """Refresh the dashboard as of the current time and save its panels every ``interval_seconds``.

    One final refresh runs after ``keep_going`` returns false.
    """
    dashboard = LiveDashboard(trades, settings)
    while True:
        is_final_refresh = not keep_going()
        start_time = time.monotonic()
        panels.write(dashboard.refresh().as_panels())
        elapsed = time.monotonic() - start_time
        log.info("Refreshed the dashboard in %.1f s.", elapsed)
        if is_final_refresh:
            return
        time.sleep(max(0.0, interval_seconds - elapsed))


def apply_daily_loads(trades: DataFrame, summary: SummaryStore) -> DataFrame:
    """Merge stored trades into ``summary``, one load per insert date, and return its state after each ``load_day``.

    ``trades`` can be the full table or only the new trades. The summary tracks its latest insert time as a high-water
    mark, and only trades inserted after it are scanned and added, regardless of day. If the table has more trades up
    to that mark than the summary has counted, some inserts were backdated and the summary is rebuilt.
    """
    mark, processed_count = summary.progress()
    loads = _aggregate_loads_after(trades, mark)
    is_rebuild = False
    if (
        mark is not None
        and trades.count() - (loads.agg(F.sum("trade_count")).first()[0] or 0)
        > processed_count
    ):
        log.warning(
            "Trades were added under insert times that are already applied, so the summary is rebuilt."
        )
        loads = _aggregate_loads_after(trades, None)
        is_rebuild = True
    for day, day_mark in sorted(loads.groupBy("load_no").agg(F.max("mark")).collect()):
        totals = loads.filter(F.col("load_no") == day).drop("load_no", "mark")
        summary.revise_load(totals, day, day_mark, extend=not is_rebuild)
    load_day = F.date_from_unix_date(F.col("load_no").cast("int")).alias("load_day")
    return summary.history().select(load_day, "symbol", *summaries.SUMMARY_MEASURES)


def _aggregate_loads_after(trades: DataFrame, mark: int | None) -> DataFrame:
    """Aggregate the trades inserted after ``mark`` (epoch microseconds) by ``load_no`` and symbol."""
    inserted_at = F.coalesce("created_at", "trade_ts")
    if mark is not None:
        # Written without coalesce so that the predicate is pushed down to the scan.
        cutoff = F.timestamp_micros(F.lit(mark))
        created_at = F.col("created_at")
        trades = trades.filter(
            (created_at > cutoff) | (created_at.isNull() & (F.col("trade_ts") > cutoff))
        )
    loads = trades.groupBy(
        F.unix_date(utc_date(inserted_at)).alias("load_no"), "symbol"
    )
    return materialize(
        loads.agg(
            *summary_total_aggs(), F.max(F.unix_micros(inserted_at)).alias("mark")
        )
    )
