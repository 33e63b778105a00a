"""Command-line interface: ``python -m tickloom COMMAND``. Each command is a thin wrapper around one job."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from itertools import batched

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.jobs import dashboard, detector, ingest, store
from tickloom.operators.alerts import HIGH_VOLUME_THRESHOLD
from tickloom.operators.filters import filter_lookback
from tickloom.operators.forest import ForestSettings
from tickloom.operators.lateness import ALLOWED_LATENESS_SECONDS
from tickloom.operators.listings import RECENT_LIMIT, format_report
from tickloom.operators.metrics import (
    SLIDING_WINDOW_SECONDS,
    WINDOW_SECONDS,
    tumbling_metrics,
)
from tickloom.plans.catalog import named_queries
from tickloom.schemas import FEED_SCHEMA, MESSAGE_SCHEMA
from tickloom.session import build_session
from tickloom.sources.locations import (
    open_history,
    open_metrics_table,
    open_topic,
    read_metrics,
    read_trade_stream,
    read_trades,
)
from tickloom.sources.stores import CommitLog
from tickloom.sources.tables import TradeTable
from tickloom.sources.topics import LATEST_OFFSETS, ParquetTopic
from tickloom.streaming import alerts, windows
from tickloom.streaming import dashboard as streaming_dashboard
from tickloom.streaming import detector as streaming_detector
from tickloom.streaming import ingest as streaming_ingest
from tickloom.streaming.fan_out import JOBS, FanOut
from tickloom.streaming.order import MAX_LAG_SECONDS, ArrivalSorter
from tickloom.streaming.runner import await_all

Arguments = argparse.Namespace
Command = Callable[[SparkSession, Arguments], int | None]

# Exit code for Ctrl-C, which is the normal way to stop a long-running command.
EXIT_INTERRUPTED = 130

_ROWS_PER_PAGE = 1_000

_OPTIONS = {
    "store": {"help": "folder of the trade and metrics tables"},
    "trades": {"help": "trade table: a folder or jdbc:...#table"},
    "metrics": {"help": "metrics table: a folder or jdbc:...#table"},
    "topic": {"help": "trade topic: a folder or kafka://servers/name"},
    "alerts": {"help": "where alerts go: a folder or kafka://servers/name"},
    "feed": {
        "help": "Parquet file or folder of typed, unvalidated trades with their place in the topic"
    },
    "quarantine": {"help": "folder for refused messages"},
    "models": {"help": "folder of the model store"},
    "output": {"help": "folder for the results"},
    "commits": {"help": "folder of the saved reader positions"},
    "group": {"help": "the reader group to take over from"},
    "name": {
        "choices": sorted(named_queries()),
        "metavar": "name",
        "help": "see the queries command",
    },
    "data_dir": {"help": "dataset folder"},
    "--checkpoint": {
        "required": True,
        "help": "folder in which the job keeps its progress",
    },
    "--interval": {
        "help": "keep running, with a micro-batch this often (such as '2 seconds')"
    },
    "--from-newest": {
        "action": "store_const",
        "const": LATEST_OFFSETS,
        "help": "skip the backlog at the first start",
    },
    "--typed": {
        "action": "store_true",
        "help": "the topic folder holds typed trades, not JSON messages",
    },
    "--partitions": {"type": int, "help": "number of partitions of a topic folder"},
    "--max-lag": {
        "type": int,
        "default": MAX_LAG_SECONDS,
        "help": "seconds by which a partition may lag",
    },
    "--drain": {
        "action": "store_true",
        "help": "at the end, also release the rows that are held back",
    },
    "--checkpoints": {
        "nargs": "+",
        "default": (),
        "help": "checkpoints of further jobs, kept outside the store",
    },
    "--seconds": {"type": int, "default": WINDOW_SECONDS, "help": "window length"},
    "--length": {
        "type": int,
        "default": SLIDING_WINDOW_SECONDS,
        "help": "window length in seconds",
    },
    "--slide": {
        "type": int,
        "default": WINDOW_SECONDS,
        "help": "seconds between window starts",
    },
    "--allowance": {
        "type": int,
        "default": ALLOWED_LATENESS_SECONDS,
        "help": "seconds that a window waits for late trades",
    },
    "--threshold": {
        "type": int,
        "default": HIGH_VOLUME_THRESHOLD,
        "help": "alert above this many shares",
    },
    "--jobs": {
        "nargs": "+",
        "choices": JOBS,
        "default": JOBS,
        "help": "the jobs to run",
    },
    "--load-trades": {"help": "existing trades to load"},
    "--load-metrics": {"help": "existing metrics to load"},
    "--hours": {"type": float, "help": "look back this many hours"},
    "--as-of": {
        "type": datetime.fromisoformat,
        "help": "the current time (default: now)",
    },
    "--symbol": {"help": "the symbol to look at"},
    "--limit": {
        "type": int,
        "default": RECENT_LIMIT,
        "help": "number of newest trades",
    },
    "--labelled-only": {
        "action": "store_true",
        "help": "list only labelled anomalies among the newest trades",
    },
    "--every": {
        "type": float,
        "default": dashboard.REFRESH_SECONDS,
        "help": "seconds between refreshes",
    },
    "--contamination": {
        "type": float,
        "default": ForestSettings.contamination,
        "help": "share of rows to flag",
    },
    "--newest-first": {
        "action": "store_true",
        "help": "take the rolling features from the newest trade backwards",
    },
    "--save-to": {
        "help": "write the results as Parquet under this new folder instead of printing them"
    },
}
_STREAM_OPTIONS = ("--checkpoint", "--interval", "--from-newest")
_TRADE_STREAM_OPTIONS = ("--typed", *_STREAM_OPTIONS)
_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *options: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, options)
        return handler

    return register


def _open_message_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return open_topic(args.topic).subscribe(spark, args.checkpoint, args.from_newest)


def _open_trade_stream(spark: SparkSession, args: Arguments) -> DataFrame:
    return read_trade_stream(
        spark, args.topic, args.checkpoint, args.from_newest, args.typed
    )


def _get_stream_options(args: Arguments) -> dict[str, str | None]:
    return {"checkpoint": args.checkpoint, "interval": args.interval}


def _print_rows(df: DataFrame) -> None:
    """Print all rows as paginated tables, fetching one partition at a time."""
    string_df = df.select(
        *[F.coalesce(F.col(name).cast("string"), F.lit("NULL")) for name in df.columns]
    )
    for page in batched(string_df.toLocalIterator(), _ROWS_PER_PAGE):
        widths = [max(map(len, column)) for column in zip(df.columns, *page)]
        border = f"+{'+'.join('-' * width for width in widths)}+"
        header, *lines = (
            f"|{'|'.join(map(str.ljust, row, widths))}|" for row in (df.columns, *page)
        )
        print(border, header, border, *lines, border, sep="\n")


def _output_reports(args: Arguments, **reports: DataFrame) -> None:
    """Print each report in full, or write it as Parquet to ``<save_to>/<name>`` if ``--save-to`` is set."""
    for name, report_df in reports.items():
        if args.save_to:
            report_df.write.parquet(f"{args.save_to}/{name}")
        else:
            _print_rows(report_df)


@_register_command("setup", "store", "--load-trades", "--load-metrics", "--save-to")
def _setup(spark: SparkSession, args: Arguments) -> None:
    """Create the trade and metrics tables, and load existing history into them."""
    trades_df = read_trades(spark, args.load_trades) if args.load_trades else None
    metrics_df = read_metrics(spark, args.load_metrics) if args.load_metrics else None
    contents_df = store.create_trade_store(
        spark, args.store, trades_df, metrics_df
    ).contents()
    _output_reports(args, contents=contents_df.orderBy("table_name", "data_day"))


@_register_command("compact", "store", "--checkpoints")
def _compact(spark: SparkSession, args: Arguments) -> None:
    """Compact a store's small files and the state of its stopped jobs."""
    store.compact_store(spark, args.store, args.checkpoints)


@_register_command("check", "trades", "--save-to")
def _check(spark: SparkSession, args: Arguments) -> int:
    """Count the stored trades; fail if there are none."""
    check_result = store.check_trade_data(spark, args.trades)
    _output_reports(args, counts=check_result.counts.orderBy("count_rank"))
    return 0 if check_result.passed else 1


@_register_command("load", "feed", "trades", "quarantine", "--save-to")
def _load(spark: SparkSession, args: Arguments) -> None:
    """Load unvalidated typed trades into a trade folder, and report the outcome of every row."""
    tables = TradeTable(spark, args.trades), ingest.open_rejected_trades_table(
        spark, args.quarantine
    )
    _output_reports(
        args, outcomes=ingest.load_typed_trades(spark.read.parquet(args.feed), *tables)
    )


@_register_command("publish", "trades", "topic", "--partitions")
def _publish(spark: SparkSession, args: Arguments) -> None:
    """Publish stored trades as JSON messages, in time order."""
    ingest.publish_trades(read_trades(spark, args.trades), args.topic, args.partitions)


@_register_command("replay", "trades", "topic", "--partitions")
def _replay(spark: SparkSession, args: Arguments) -> None:
    """Publish stored trades to a new topic, and check that each partition reads back in time order."""
    ingest.replay_history(read_trades(spark, args.trades), args.topic, args.partitions)


@_register_command(
    "sort-arrivals", "topic", "output", "--max-lag", "--drain", *_TRADE_STREAM_OPTIONS
)
def _sort_arrivals(spark: SparkSession, args: Arguments) -> None:
    """Copy a topic with lagging partitions to a topic folder, writing batches in arrival order."""
    source_df, schema = (
        (_open_trade_stream(spark, args), FEED_SCHEMA)
        if args.typed
        else (_open_message_stream(spark, args), MESSAGE_SCHEMA)
    )
    sorter = ArrivalSorter(
        spark, ParquetTopic(args.output, schema), args.checkpoint, args.max_lag
    )
    await_all(sorter.start(source_df, args.interval))
    if args.drain:
        sorter.drain()


@_register_command("ingest", "topic", "trades", "quarantine", *_STREAM_OPTIONS)
def _ingest(spark: SparkSession, args: Arguments) -> None:
    """Deduplicate and store the trades from a topic, and quarantine invalid messages."""
    await_all(
        streaming_ingest.stream_ingest(
            _open_message_stream(spark, args),
            args.trades,
            args.quarantine,
            **_get_stream_options(args),
        )
    )


@_register_command(
    "resume",
    "topic",
    "commits",
    "group",
    "trades",
    "quarantine",
    "--checkpoint",
    "--interval",
)
def _resume(spark: SparkSession, args: Arguments) -> None:
    """Resume ingestion from a stopped consumer group's committed offsets."""
    source_args = (open_topic(args.topic), CommitLog(spark, args.commits), args.group)
    await_all(
        streaming_ingest.resume_ingest(
            spark,
            *source_args,
            args.trades,
            args.quarantine,
            **_get_stream_options(args),
        )
    )


@_register_command("count", "topic", "output", *_STREAM_OPTIONS)
def _count(spark: SparkSession, args: Arguments) -> None:
    """Maintain running counts of accepted, labelled and rejected messages."""
    await_all(
        streaming_ingest.stream_ingest_counters(
            _open_message_stream(spark, args), args.output, **_get_stream_options(args)
        )
    )


@_register_command(
    "tumbling", "topic", "metrics", "--seconds", "--allowance", *_TRADE_STREAM_OPTIONS
)
def _tumbling(spark: SparkSession, args: Arguments) -> None:
    """Upsert the metrics of each event-time window when it closes."""
    options = {
        "seconds": args.seconds,
        "allowance_seconds": args.allowance,
        **_get_stream_options(args),
    }
    await_all(
        windows.stream_tumbling_metrics(
            _open_trade_stream(spark, args), args.metrics, **options
        )
    )


@_register_command(
    "sliding",
    "topic",
    "metrics",
    "--length",
    "--slide",
    "--allowance",
    *_TRADE_STREAM_OPTIONS,
)
def _sliding(spark: SparkSession, args: Arguments) -> None:
    """Upsert the metrics of each sliding window when it closes."""
    options = {
        "seconds": args.length,
        "slide_seconds": args.slide,
        "allowance_seconds": args.allowance,
    }
    await_all(
        windows.stream_sliding_metrics(
            _open_trade_stream(spark, args),
            args.metrics,
            **options,
            **_get_stream_options(args),
        )
    )


@_register_command(
    "live-metrics",
    "topic",
    "metrics",
    "--seconds",
    "--allowance",
    *_TRADE_STREAM_OPTIONS,
)
def _live_metrics(spark: SparkSession, args: Arguments) -> None:
    """Incrementally update window metrics, including open windows."""
    options = {
        "seconds": args.seconds,
        "allowance_seconds": args.allowance,
        **_get_stream_options(args),
    }
    await_all(
        windows.stream_live_metrics(
            _open_trade_stream(spark, args), args.metrics, **options
        )
    )


@_register_command(
    "arrival-order", "topic", "metrics", "output", "--seconds", *_TRADE_STREAM_OPTIONS
)
def _arrival_order(spark: SparkSession, args: Arguments) -> None:
    """Maintain window metrics that assign late trades to the open window, and report closed windows."""
    options = {"seconds": args.seconds, **_get_stream_options(args)}
    await_all(
        windows.stream_arrival_order_metrics(
            _open_trade_stream(spark, args), args.metrics, args.output, **options
        )
    )


@_register_command(
    "unique-metrics", "topic", "metrics", "--seconds", *_TRADE_STREAM_OPTIONS
)
def _unique_metrics(spark: SparkSession, args: Arguments) -> None:
    """Maintain window metrics deduplicated by trade ID, with no lateness limit."""
    options = {"seconds": args.seconds, **_get_stream_options(args)}
    await_all(
        windows.stream_unique_trade_metrics(
            _open_trade_stream(spark, args), args.metrics, **options
        )
    )


@_register_command(
    "volume-alerts", "topic", "alerts", "--threshold", *_TRADE_STREAM_OPTIONS
)
def _volume_alerts(spark: SparkSession, args: Arguments) -> None:
    """Publish an alert for every high-volume trade."""
    options = {"threshold": args.threshold, **_get_stream_options(args)}
    await_all(
        alerts.stream_high_volume_alerts(
            _open_trade_stream(spark, args), args.alerts, **options
        )
    )


@_register_command("zscore-alerts", "topic", "models", "alerts", *_TRADE_STREAM_OPTIONS)
def _zscore_alerts(spark: SparkSession, args: Arguments) -> None:
    """Publish an alert for every trade that is a z-score outlier against its symbol's saved baseline."""
    await_all(
        alerts.stream_zscore_alerts(
            _open_trade_stream(spark, args),
            args.models,
            args.alerts,
            **_get_stream_options(args),
        )
    )


@_register_command(
    "enriched-alerts",
    "topic",
    "output",
    "--threshold",
    "--seconds",
    "--allowance",
    *_TRADE_STREAM_OPTIONS,
)
def _enriched_alerts(spark: SparkSession, args: Arguments) -> None:
    """Write each high-volume trade with its symbol's metrics for that window."""
    options = {
        "threshold": args.threshold,
        "seconds": args.seconds,
        "allowance_seconds": args.allowance,
    }
    await_all(
        alerts.stream_alerts_with_metrics(
            _open_trade_stream(spark, args),
            args.output,
            **options,
            **_get_stream_options(args),
        )
    )


@_register_command("features", "topic", "output", *_TRADE_STREAM_OPTIONS)
def _features(spark: SparkSession, args: Arguments) -> None:
    """Write the anomaly detection features for every incoming trade."""
    await_all(
        streaming_detector.stream_trade_features(
            _open_trade_stream(spark, args), args.output, **_get_stream_options(args)
        )
    )


@_register_command("detect", "topic", "models", "output", *_TRADE_STREAM_OPTIONS)
def _detect(spark: SparkSession, args: Arguments) -> None:
    """Run the full detector on every incoming trade."""
    feed_df = _open_trade_stream(spark, args)
    await_all(
        streaming_detector.stream_detect_anomalies(
            feed_df, args.models, args.output, **_get_stream_options(args)
        )
    )


@_register_command("fan-out", "topic", "store", "--jobs", "--interval", "--from-newest")
def _fan_out(spark: SparkSession, args: Arguments) -> None:
    """Run ingestion, minute metrics and volume alerts concurrently."""
    messages_df = open_topic(args.topic).subscribe(
        spark, f"{args.store}/checkpoints", args.from_newest
    )
    FanOut(args.store).run(messages_df, args.jobs, args.interval)


@_register_command("backfill", "trades", "metrics", "--seconds")
def _backfill(spark: SparkSession, args: Arguments) -> None:
    """Recompute window metrics from the stored trades and upsert them."""
    metrics_df = tumbling_metrics(read_trades(spark, args.trades), args.seconds)
    open_metrics_table(spark, args.metrics).upsert_metrics(metrics_df)


@_register_command(
    "dashboard",
    "trades",
    "--hours",
    "--as-of",
    "--symbol",
    "--limit",
    "--labelled-only",
    "--save-to",
)
def _dashboard(spark: SparkSession, args: Arguments) -> None:
    """Show the four dashboard reports."""
    settings = dashboard.DashboardSettings(
        args.hours, args.symbol, args.limit, args.labelled_only
    )
    reports = dashboard.refresh_dashboard(
        open_history(spark, args.trades), settings, args.as_of
    )
    summary_df = reports.summary.orderBy("value_rank")
    series_df = reports.series.orderBy("point_no")
    recent_df = format_report(reports.recent).orderBy("row_no")
    _output_reports(
        args,
        overall=reports.overall,
        summary=summary_df,
        series=series_df,
        recent=recent_df,
    )


@_register_command(
    "watch",
    "trades",
    "output",
    "--hours",
    "--symbol",
    "--limit",
    "--labelled-only",
    "--every",
)
def _watch(spark: SparkSession, args: Arguments) -> None:
    """Periodically save the dashboard reports for a trade folder until interrupted."""
    settings = dashboard.DashboardSettings(
        args.hours, args.symbol, args.limit, args.labelled_only
    )
    panels = dashboard.open_saved_panels(spark, args.output)
    dashboard.run_dashboard_loop(
        TradeTable(spark, args.trades), panels, settings, args.every
    )


@_register_command("live-summary", "topic", "trades", *_TRADE_STREAM_OPTIONS)
def _live_summary(spark: SparkSession, args: Arguments) -> None:
    """Maintain the symbol summary in the checkpoint folder, initialized from the stored trades."""
    history_df = read_trades(spark, args.trades)
    await_all(
        streaming_dashboard.stream_symbol_summary(
            _open_trade_stream(spark, args), history_df, **_get_stream_options(args)
        )
    )


@_register_command("live-recent", "topic", "--limit", *_TRADE_STREAM_OPTIONS)
def _live_recent(spark: SparkSession, args: Arguments) -> None:
    """Maintain the list of latest trades in the checkpoint folder."""
    await_all(
        streaming_dashboard.stream_recent_trades(
            _open_trade_stream(spark, args),
            limit=args.limit,
            **_get_stream_options(args),
        )
    )


@_register_command("train", "trades", "models", "--contamination", "--save-to")
def _train(spark: SparkSession, args: Arguments) -> None:
    """Train and save a model for every symbol with enough history."""
    models_df, skipped_df = detector.train(
        read_trades(spark, args.trades), args.models, ForestSettings(args.contamination)
    )
    _output_reports(
        args,
        models=models_df.select("symbol", "n_train", "threshold").orderBy("symbol"),
        skipped=_format_skipped_symbols(skipped_df),
    )


@_register_command(
    "analyze", "trades", "models", "--symbol", "--limit", "--newest-first", "--save-to"
)
def _analyze(spark: SparkSession, args: Arguments) -> None:
    """Report the anomalies among the latest trades."""
    trades = open_history(spark, args.trades)
    if isinstance(trades, TradeTable):
        trades = trades.read_last_days(args.limit, args.symbol)
    analysis = detector.analyze_recent(
        trades, args.models, args.symbol, args.limit, args.newest_first
    )
    _output_reports(
        args,
        findings=analysis.findings.orderBy("symbol", "finding_no"),
        skipped=_format_skipped_symbols(analysis.skipped),
    )


@_register_command("scan", "trades", "models", "--save-to")
def _scan(spark: SparkSession, args: Arguments) -> None:
    """Run the full detector over all stored trades."""
    findings_df, skipped_df = detector.scan_history(
        read_trades(spark, args.trades), args.models
    )
    _output_reports(
        args, findings=findings_df, skipped=_format_skipped_symbols(skipped_df)
    )


def _format_skipped_symbols(skipped_df: DataFrame) -> DataFrame:
    return skipped_df.orderBy("symbol").toDF("skipped_symbol")


@_register_command("recalibrate", "trades", "models", "--hours", "--as-of", "--save-to")
def _recalibrate(spark: SparkSession, args: Arguments) -> None:
    """Recalibrate the saved forests' thresholds on the stored trades."""
    trades_df = filter_lookback(read_trades(spark, args.trades), args.hours, args.as_of)
    _output_reports(
        args,
        thresholds=detector.recalibrate(trades_df, args.models, args.models).orderBy(
            "symbol"
        ),
    )


@_register_command("refresh-models", "trades", "models", "--contamination", "--save-to")
def _refresh_models(spark: SparkSession, args: Arguments) -> None:
    """Add models for new symbols and retrain stale ones."""
    trades_df = read_trades(spark, args.trades)
    settings = ForestSettings(args.contamination)
    models_df = detector.refresh_models(trades_df, args.models, args.models, settings)
    _output_reports(
        args, outcomes=models_df.select("symbol", "outcome").orderBy("symbol")
    )


@_register_command("queries")
def _list_queries(*_) -> None:
    """List the built-in queries with their descriptions."""
    for name, query in named_queries().items():
        print(f"{name:30}{query.__doc__}")


@_register_command("query", "name", "data_dir", "--save-to")
def _run_query(spark: SparkSession, args: Arguments) -> None:
    """Run a built-in query over a dataset folder."""
    result_df = named_queries()[args.name](spark, args.data_dir)
    if args.save_to:
        result_df.write.parquet(args.save_to)
    else:
        _print_rows(result_df)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tickloom", description="Trade analytics on Apache Spark."
    )
    parser.add_argument(
        "--spark-log", default="ERROR", metavar="LEVEL", help="Spark's own log level"
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, options) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for option in options:
            subparser.add_argument(option, **_OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        return args.run(spark, args) or 0
    except KeyboardInterrupt:
        return EXIT_INTERRUPTED
