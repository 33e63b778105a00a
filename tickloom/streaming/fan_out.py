"""Run ingestion, per-minute metrics and volume alerts concurrently on one topic."""

from collections.abc import Sequence
from contextlib import ExitStack
from dataclasses import dataclass
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickloom.operators.messages import decode_trades
from tickloom.sources.tables import MetricsTable, TradeTable
from tickloom.streaming.alerts import (
    VOLUME_ALERT_SCHEMA,
    read_alerts,
    stream_high_volume_alerts,
)
from tickloom.streaming.ingest import stream_ingest
from tickloom.streaming.runner import await_all
from tickloom.streaming.windows import stream_exact_metrics

JOBS = ("ingest", "metrics", "alerts")


@dataclass(frozen=True)
class FanOut:
    """Three streaming jobs that write under ``location``. Each has its own checkpoint and consumes every message."""

    location: str

    def start(
        self, job: str, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start or restart a single job."""
        checkpoint = f"{self.location}/checkpoints/{job}"
        match job:
            case "ingest":
                return stream_ingest(
                    messages,
                    self._output("trades"),
                    self._output("quarantine"),
                    checkpoint,
                    interval,
                )
            case "metrics":
                target = self._output("stock_metrics")
                return stream_exact_metrics(
                    decode_trades(messages), target, checkpoint, interval=interval
                )
            case "alerts":
                target = self._output("alerts")
                return stream_high_volume_alerts(
                    decode_trades(messages), target, checkpoint, interval=interval
                )
        raise ValueError(f"Unknown job {job!r}; choose from {JOBS}.")

    def run(
        self,
        messages: DataFrame,
        jobs: Sequence[str] = JOBS,
        interval: str | None = None,
    ) -> None:
        """Run the jobs concurrently until they terminate. If one fails or cannot start, all are stopped."""
        with ExitStack() as stack:
            queries = []
            for job in jobs:
                queries.append(self.start(job, messages, interval))
                stack.callback(queries[-1].stop)
            await_all(*queries)

    def summary(self, spark: SparkSession) -> DataFrame:
        """Return per-symbol totals for each output. Only the trade table is deduplicated, so the counts can differ."""
        trades = TradeTable(spark, self._output("trades")).read()
        metrics = MetricsTable(spark, self._output("stock_metrics")).read()
        alerts = read_alerts(spark, self._output("alerts"), VOLUME_ALERT_SCHEMA)
        outputs = [
            trades.selectExpr(
                "symbol", "1 AS stored_trades", "volume AS stored_volume"
            ),
            metrics.selectExpr(
                "symbol",
                "1 AS metric_windows",
                "trade_count AS metric_trades",
                "total_volume AS metric_volume",
            ),
            alerts.selectExpr("symbol", "1 AS alert_count"),
        ]
        combined_df = reduce(
            partial(DataFrame.unionByName, allowMissingColumns=True), outputs
        )
        return combined_df.groupBy("symbol").agg(
            *[F.zeroifnull(F.sum(name)).alias(name) for name in combined_df.columns[1:]]
        )

    def _output(self, name: str) -> str:
        return f"{self.location}/{name}"
