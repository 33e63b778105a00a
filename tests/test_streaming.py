"""Tests for streaming jobs across micro-batches, restarts, and crashes between writing and committing a batch."""

import math
from datetime import UTC, datetime
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from tests.support import (
    make_arrival_metadata,
    assert_same_table,
    at,
    make_feed_row,
    create_df,
    make_message,
    generate_random_trades,
    session_settings,
    make_stump_model,
    trade,
    values,
)
from tickloom.jobs.ingest import replay_history
from tickloom.operators import detection, listings, metrics, summaries
from tickloom.operators.features import trade_features
from tickloom.operators.filters import filter_complete
from tickloom.operators.messages import decode_trades, deduplicate_trades
from tickloom.schemas import (
    ARRIVAL_ORDER,
    COMMIT_SCHEMA,
    FEED_SCHEMA,
    MESSAGE_SCHEMA,
    METRIC_FIELDS,
    MODEL_SCHEMA,
    TRADE_FIELDS,
)
from tickloom.sources.stores import CommitLog, ModelStore
from tickloom.sources.tables import MetricsTable, TradeTable, open_quarantine_table
from tickloom.sources.topics import LATEST_OFFSETS, ParquetTopic
from tickloom.streaming import (
    alerts,
    dashboard,
    detector,
    ingest,
    order,
    runner,
    windows,
)
from tickloom.streaming.fan_out import FanOut
from tickloom.streaming.order import ArrivalSorter, OutOfOrderMonitor
from tickloom.streaming.runner import await_all
from tickloom.streaming.state import ClosedWindowStore, compact_state
from tickloom.streaming.throughput import measuring


class StreamHarness:
    """Manage the source topic, output paths and checkpoint path for a streaming job under test."""

    def __init__(self, spark, base_dir: Path, monkeypatch):
        self.spark, self._monkeypatch = spark, monkeypatch
        self.source, self.target, self.side, self.checkpoint = (
            str(base_dir / name) for name in ("topic", "target", "side", "checkpoint")
        )

    def publish(self, rows, schema=FEED_SCHEMA):
        topic = ParquetTopic(self.source, schema)
        topic.record(create_df(self.spark, rows, schema).coalesce(1))
        return topic

    def run(self, start_query, batches, schema=FEED_SCHEMA, crash_in=None):
        """Publish each batch and restart the query. The batch at index ``crash_in`` fails once and is replayed."""
        for batch_index, rows in enumerate(batches):
            stream_df = self.publish(rows, schema).subscribe(
                self.spark, self.checkpoint
            )
            if batch_index == crash_in:
                self.crash(start_query, stream_df)
            await_all(start_query(stream_df))

    def crash(self, start_query, stream_df):
        """Fail a micro-batch after all its writes complete, so that it is replayed on restart."""

        def start_failing_query(stream_df, process_batch, *args):
            def process_batch_and_fail(batch_df, batch_id):
                process_batch(batch_df, batch_id)
                raise RuntimeError("simulated crash")

            return runner.for_each_delivery(stream_df, process_batch_and_fail, *args)

        with self._monkeypatch.context() as patch:
            for module in (alerts, dashboard, detector, ingest, order, windows):
                patch.setattr(module, "for_each_delivery", start_failing_query)
            with pytest.raises(StreamingQueryException, match="simulated crash"):
                await_all(start_query(stream_df))

    def metrics(self):
        return MetricsTable(self.spark, self.target).read().select(*METRIC_FIELDS)


@pytest.fixture
def rig(spark, tmp_path, monkeypatch):
    return StreamHarness(spark, tmp_path, monkeypatch)


# Event times trend upward but are often out of order, IDs repeat across batches, and some rows are incomplete.
FEED = [
    {
        **row,
        **make_arrival_metadata(offset, partition=offset % 3),
        "trade_id": f"id{offset % 170}",
        "trade_ts": (
            None if offset % 41 == 0 else row["trade_ts"] + (at(3 * offset) - at(0))
        ),
    }
    for offset, row in enumerate(generate_random_trades(240, span_seconds=180))
]
BATCHES = [FEED[:115], FEED[115:120], FEED[120:]]


@pytest.fixture
def whole_feed(spark):
    return filter_complete(create_df(spark, FEED, FEED_SCHEMA))


def make_batches(*times_per_batch):
    offsets = iter(range(1_000))
    return [
        [make_feed_row(next(offsets), seconds) for seconds in batch_times]
        for batch_times in times_per_batch
    ]


def test_tumbling_window_closes_after_five_second_watermark_delay_and_drops_late_trades(
    rig,
):
    def start_query(feed_df):
        return windows.stream_tumbling_metrics(feed_df, rig.target, rig.checkpoint)

    rig.run(
        start_query,
        [
            [
                make_feed_row(0, 10),
                make_feed_row(1, 64.999),
                make_feed_row(2, 900, symbol=None),
            ]
        ],
    )
    assert rig.metrics().isEmpty()
    rig.run(start_query, make_batches([50, 65], [55, 70, 125]), crash_in=1)
    assert values(rig.metrics(), "window_start", "trade_count") == [
        (at(0), 2),
        (at(60), 3),
    ]


def test_late_trade_counts_in_open_sliding_windows(rig):
    def start_query(feed_df):
        return windows.stream_sliding_metrics(
            feed_df, rig.target, rig.checkpoint, 120, 60
        )

    rig.run(start_query, make_batches([10, 65], [20, 125]))
    assert values(rig.metrics(), "window_start", "trade_count") == [
        (at(-60), 1),
        (at(0), 3),
    ]


def test_live_metrics_upsert_open_windows_across_restart(rig):
    def start_query(feed_df):
        return windows.stream_live_metrics(feed_df, rig.target, rig.checkpoint)

    rig.run(start_query, make_batches([10, 70]))
    assert values(rig.metrics(), "window_start", "trade_count") == [
        (at(0), 1),
        (at(60), 1),
    ]
    rig.run(start_query, make_batches([20, 80]), crash_in=0)
    assert values(rig.metrics(), "window_start", "trade_count") == [
        (at(0), 1),
        (at(60), 2),
    ]


def test_pre_epoch_trades_are_assigned_to_windows(rig):
    timestamps = [
        datetime(1, 1, 2, tzinfo=UTC),
        datetime(1969, 12, 31, 23, 59, 59, tzinfo=UTC),
    ]
    pre_epoch_rows = [
        make_feed_row(offset, 0, trade_ts=ts, volume=60_000)
        for offset, ts in enumerate(timestamps)
    ]
    feed_df = rig.publish([*pre_epoch_rows, make_feed_row(9, 0)]).subscribe(
        rig.spark, rig.checkpoint
    )
    await_all(
        windows.stream_sliding_metrics(feed_df, rig.target, rig.checkpoint, 21, 7),
        alerts.stream_alerts_with_metrics(
            feed_df, rig.side, f"{rig.checkpoint}/alerts"
        ),
    )
    assert_same_table(
        rig.metrics(),
        metrics.sliding_metrics(create_df(rig.spark, pre_epoch_rows), 21, 7),
    )
    assert (
        values(
            alerts.open_enriched_alerts_table(rig.spark, rig.side).read(), "trade_ts"
        )
        == timestamps
    )


def get_partition_rows(partition, start, end):
    return [row for row in FEED[start:end] if row["partition_id"] == partition]


# Partition 0 goes idle, partition 1 lags, and partition 2 starts late.
SKEWED_BATCHES = [
    get_partition_rows(0, 0, 240) + get_partition_rows(1, 0, 60),
    get_partition_rows(1, 60, 150) + get_partition_rows(2, 0, 200),
    get_partition_rows(1, 150, 240) + get_partition_rows(2, 200, 240),
]


@pytest.mark.parametrize(
    "deliveries", [BATCHES, SKEWED_BATCHES], ids=["in step", "uneven"]
)
def test_arrival_order_metrics_are_independent_of_batch_boundaries(
    rig, whole_feed, many_slices, deliveries
):
    def start_query(feed_df):
        return windows.stream_arrival_order_metrics(
            feed_df, rig.target, rig.side, rig.checkpoint
        )

    rig.run(start_query, deliveries, crash_in=1)
    expected_df = metrics.arrival_order_metrics(whole_feed)
    assert_same_table(rig.metrics(), expected_df)
    closed_windows_df = metrics.window_totals(expected_df).filter(
        F.col("window_end") <= F.lit(max(values(whole_feed, "trade_ts")))
    )
    assert_same_table(ClosedWindowStore(rig.spark, rig.side).read(), closed_windows_df)


def test_counts_out_of_order_rows_from_lagging_partition(rig, caplog):
    batches = [
        [make_feed_row(5, 0)],
        [
            make_feed_row(3, 0, partition=1),
            make_feed_row(4, 0, partition=1),
            make_feed_row(6, 0),
        ],
    ]
    rig.run(
        lambda feed_df: detector.stream_trade_features(
            feed_df, rig.target, rig.checkpoint
        ),
        batches,
        crash_in=1,
    )
    assert OutOfOrderMonitor(rig.spark, rig.checkpoint).out_of_order() == 2
    assert "2 rows of delivery 1" in caplog.text


def test_features_downstream_of_sorter_are_independent_of_partition_lag(
    rig, whole_feed
):
    sorted_topic = ParquetTopic(rig.side, FEED_SCHEMA)
    sorter = ArrivalSorter(
        rig.spark, sorted_topic, f"{rig.checkpoint}/sorter", max_lag_seconds=100
    )
    batches = [
        get_partition_rows(0, 0, 100) + get_partition_rows(1, 0, 60),
        get_partition_rows(0, 100, 200)
        + get_partition_rows(1, 60, 120)
        + get_partition_rows(2, 0, 150),
        get_partition_rows(0, 200, 240)
        + get_partition_rows(1, 120, 240)
        + get_partition_rows(2, 150, 240),
    ]

    def compute_features():
        await_all(
            detector.stream_trade_features(
                sorted_topic.subscribe(rig.spark, ""), rig.target, rig.checkpoint
            )
        )
        return (
            detector.open_features_table(rig.spark, rig.target)
            .read()
            .drop("arrived_at")
        )

    rig.run(sorter.start, batches[:2], crash_in=1)
    assert not compute_features().isEmpty()
    rig.run(sorter.start, batches[2:])
    sorter.drain()
    rig.run(sorter.start, [[]])
    sorter.drain()
    expected_df = trade_features(whole_feed, ARRIVAL_ORDER).select(
        "partition_id", "msg_offset", "symbol", "features.*"
    )
    assert_same_table(compute_features(), expected_df)
    assert OutOfOrderMonitor(rig.spark, rig.checkpoint).out_of_order() == 0


def test_job_replays_last_batch_after_state_compaction(rig, whole_feed):
    def start_query(feed_df):
        return windows.stream_unique_trade_metrics(feed_df, rig.target, rig.checkpoint)

    rig.run(start_query, [FEED[:60], FEED[60:115]])
    rig.crash(
        start_query, rig.publish(FEED[115:120]).subscribe(rig.spark, rig.checkpoint)
    )
    ledger_stats, index_stats = compact_state(rig.spark, rig.checkpoint)
    assert (
        ledger_stats.rows_after < ledger_stats.rows_before
        and ledger_stats.files_after == index_stats.files_after == 1
    )
    rig.run(start_query, [FEED[120:]])
    assert_same_table(
        rig.metrics(), metrics.tumbling_metrics(deduplicate_trades(whole_feed))
    )


def test_history_replay_assigns_every_trade_to_its_event_time_window(rig, many_slices):
    trades_df = create_df(rig.spark, generate_random_trades(300)).repartition(4)
    replayed_df = replay_history(trades_df, rig.source, partitions=3)
    assert (
        replayed_df.count() == 300
        and len(set(values(replayed_df, "symbol", "partition_id"))) == 4
    )
    feed_df = decode_trades(
        ParquetTopic(rig.source).subscribe(rig.spark, rig.checkpoint)
    )
    assert "Repartition" not in feed_df._jdf.queryExecution().analyzed().toString()
    await_all(
        windows.stream_arrival_order_metrics(
            feed_df, rig.target, rig.side, rig.checkpoint
        )
    )
    assert_same_table(rig.metrics(), metrics.tumbling_metrics(trades_df))
    with pytest.raises(RuntimeError, match="follow a later trade"):
        replay_history(trades_df, rig.source, partitions=3)


def test_unique_metrics_deduplicate_trade_ids_across_batches(rig, whole_feed):
    rig.run(
        lambda feed_df: windows.stream_unique_trade_metrics(
            feed_df, rig.target, rig.checkpoint
        ),
        BATCHES,
        crash_in=1,
    )
    assert_same_table(
        rig.metrics(), metrics.tumbling_metrics(deduplicate_trades(whole_feed))
    )


def test_feature_state_persists_across_batch_smaller_than_window_frame(
    rig, whole_feed, many_slices
):
    rig.run(
        lambda feed_df: detector.stream_trade_features(
            feed_df, rig.target, rig.checkpoint
        ),
        BATCHES,
        crash_in=1,
    )
    expected_df = trade_features(whole_feed, ARRIVAL_ORDER).select(
        "partition_id", "msg_offset", "symbol", "features.*"
    )
    assert_same_table(
        detector.open_features_table(rig.spark, rig.target).read().drop("arrived_at"),
        expected_df,
    )


def test_streaming_anomaly_detection_matches_batch(rig, whole_feed):
    model = make_stump_model("HOT", price_std=1e9, volume_std=1e12)
    model["trees"][0] |= {
        "feature_index": [11, -1, -1],
        "split_value": [100.0, 0.0, 0.0],
    }
    models_df = create_df(rig.spark, [model], MODEL_SCHEMA)
    ModelStore(rig.spark, rig.side).save(models_df)
    rig.run(
        lambda feed_df: detector.stream_detect_anomalies(
            feed_df, rig.side, rig.target, rig.checkpoint
        ),
        BATCHES,
    )
    findings_df = detector.open_findings_table(rig.spark, rig.target).read()
    assert not findings_df.isEmpty()
    assert_same_table(
        findings_df,
        detection.detect_anomalies(whole_feed, models_df, ARRIVAL_ORDER).select(
            *findings_df.columns
        ),
    )


def test_live_summary_adds_only_new_trade_ids_to_history(rig, whole_feed):
    history_df = create_df(
        rig.spark,
        [
            trade("id7", symbol="OLD"),
            trade("id117", symbol="OLD"),
            trade("other", symbol="HOT"),
        ],
    )
    rig.run(
        lambda feed_df: dashboard.stream_symbol_summary(
            feed_df, history_df, rig.checkpoint
        ),
        BATCHES,
        crash_in=1,
    )
    new_trades_df = (
        deduplicate_trades(whole_feed)
        .join(history_df, "trade_id", "left_anti")
        .select(*TRADE_FIELDS)
    )
    expected_df = summaries.symbol_summary(history_df.union(new_trades_df)).drop(
        "value_rank"
    )
    assert_same_table(
        dashboard.live_summary(rig.spark, rig.checkpoint).read(), expected_df
    )


def test_recent_trades_stream_ignores_later_duplicates(rig, whole_feed):
    rig.run(
        lambda feed_df: dashboard.stream_recent_trades(
            feed_df, rig.checkpoint, limit=70
        ),
        BATCHES,
        crash_in=2,
    )
    expected_df = listings.recent_trades(
        deduplicate_trades(whole_feed).select(*TRADE_FIELDS), 70
    )
    assert_same_table(
        dashboard.open_recent_trades_store(rig.spark, rig.checkpoint).latest(),
        expected_df,
    )


def test_volume_alerts_preserve_nulls_and_duplicates_across_restarts(rig):
    high_volume_row = make_feed_row(1, 0.000001, volume=50_001)
    batches = [
        [high_volume_row, make_feed_row(2, 5, volume=50_000)],
        [high_volume_row, {**high_volume_row, "trade_ts": None, "symbol": None}],
        [],
    ]
    rig.run(
        lambda feed_df: alerts.stream_high_volume_alerts(
            feed_df, rig.target, rig.checkpoint
        ),
        batches,
    )
    published_df = alerts.read_alerts(rig.spark, rig.target, alerts.VOLUME_ALERT_SCHEMA)
    assert values(published_df, "trade_ts", "symbol") == [
        (None, None),
        *[(at(0.000001), "AAA")] * 2,
    ]


@pytest.mark.parametrize("broadcast", [True, False])
def test_zscore_alerts_preserve_infinity_and_null_in_json_round_trip(
    rig, request, broadcast
):
    if not broadcast:
        request.getfixturevalue("no_broadcasts")
    ModelStore(rig.spark, rig.side).save(
        create_df(rig.spark, [make_stump_model(volume_std=0.0)], MODEL_SCHEMA)
    )
    rows = [
        make_feed_row(1, 0),
        {**make_feed_row(2, 0, volume=101), "price": None},
        make_feed_row(3, 0, volume=101, symbol=None),
    ]
    rig.run(
        lambda feed_df: alerts.stream_zscore_alerts(
            feed_df, rig.side, rig.target, rig.checkpoint
        ),
        [rows[:2], rows[2:]],
    )
    published_df = alerts.read_alerts(rig.spark, rig.target, alerts.ZSCORE_ALERT_SCHEMA)
    assert values(published_df, "msg_offset", "price_z", "volume_z", "types") == [
        (2, None, math.inf, "volume")
    ]


def test_enriched_alert_is_buffered_across_restart_until_window_closes(rig):
    def start_query(feed_df):
        return alerts.stream_alerts_with_metrics(feed_df, rig.target, rig.checkpoint)

    table = alerts.open_enriched_alerts_table(rig.spark, rig.target)
    rig.run(start_query, [[make_feed_row(1, 10, volume=60_000)]])
    assert table.read().isEmpty()
    window_closing_batch = [
        make_feed_row(2, 20, volume=20_000),
        make_feed_row(3, 65, symbol="BBB"),
    ]
    rig.run(
        start_query,
        [
            window_closing_batch,
            [make_feed_row(4, 30, volume=99_000), make_feed_row(5, 70, volume=99_000)],
        ],
        crash_in=0,
    )
    assert values(table.read(), "msg_offset", "window_trades", "volume_share") == [
        (1, 2, 0.75)
    ]


# The malformed payload is synthetic test data.
MESSAGE_BATCHES = [
    [
        make_message(1, trade("a", price="1", is_anomaly=True)),
        make_message(2, "{broken"),
    ],
    [
        make_message(2, "{broken"),
        make_message(3, trade("a", 10**6, price="2", volume=60_000)),
        make_message(4, trade("b", -(10**6))),
    ],
]


def test_ingestion_stores_each_trade_once_across_restarts(rig):
    def start_query(source_df):
        return ingest.stream_ingest(source_df, rig.target, rig.side, rig.checkpoint)

    rig.run(start_query, MESSAGE_BATCHES, MESSAGE_SCHEMA, crash_in=0)
    assert values(TradeTable(rig.spark, rig.target).read(), "trade_id", "price") == [
        ("a", 1),
        ("b", 100),
    ]
    assert values(open_quarantine_table(rig.spark, rig.side).read(), "msg_offset") == [
        2
    ]


def test_ingest_counters_start_at_zero_and_are_idempotent_on_replay(rig):
    def start_query(source_df):
        return ingest.stream_ingest_counters(source_df, rig.target, rig.checkpoint)

    assert list(ingest.read_ingest_counters(rig.spark, rig.target).first()) == [
        0,
        0,
        0,
        0,
    ]
    rig.run(start_query, MESSAGE_BATCHES, MESSAGE_SCHEMA, crash_in=1)
    assert list(ingest.read_ingest_counters(rig.spark, rig.target).first()) == [
        5,
        3,
        1,
        2,
    ]


def test_consumer_group_resumes_from_committed_offsets_with_new_checkpoint(
    rig, tmp_path
):
    messages = [
        make_message(1, trade("a")),
        make_message(5, trade("b")),
        make_message(9, trade("c"), partition=1),
    ]
    topic = rig.publish(messages, MESSAGE_SCHEMA)
    commit_log = CommitLog(rig.spark, f"{tmp_path}/commits")
    initial_commit = {
        "group_name": "store",
        "partition_id": 0,
        "next_offset": 2,
        "committed_at": at(0),
    }
    commit_log.load_history(create_df(rig.spark, [initial_commit], COMMIT_SCHEMA))
    for run, expected in [("first", ["b"]), ("second", [])]:
        target = f"{rig.target}/{run}"
        checkpoint = f"{rig.checkpoint}/{run}"
        await_all(
            ingest.resume_ingest(
                rig.spark, topic, commit_log, "store", target, rig.side, checkpoint
            )
        )
        assert values(TradeTable(rig.spark, target).read(), "trade_id") == expected
        assert commit_log.positions("store") == {0: 6}


def test_latest_offsets_subscription_reads_messages_published_during_downtime(rig):
    for offset, trade_id in enumerate(["backlog", "while down"]):
        topic = rig.publish([make_message(offset, trade(trade_id))], MESSAGE_SCHEMA)
        source_df = topic.subscribe(rig.spark, rig.checkpoint, LATEST_OFFSETS)
        await_all(ingest.stream_ingest(source_df, rig.target, rig.side, rig.checkpoint))
    assert values(TradeTable(rig.spark, rig.target).read(), "trade_id") == [
        "while down"
    ]


def test_lagging_fan_out_job_catches_up_independently(rig):
    fan_out = FanOut(rig.target)
    fan_out.run(
        rig.publish(MESSAGE_BATCHES[0], MESSAGE_SCHEMA).subscribe(
            rig.spark, rig.checkpoint
        )
    )
    source_df = rig.publish(MESSAGE_BATCHES[1], MESSAGE_SCHEMA).subscribe(
        rig.spark, rig.checkpoint
    )
    fan_out.run(source_df, ["ingest", "alerts"])
    count_columns = ["stored_trades", "metric_trades", "alert_count"]
    assert values(fan_out.summary(rig.spark), *count_columns) == [(2, 1, 1)]
    fan_out.run(source_df, ["metrics"])
    assert values(fan_out.summary(rig.spark), *count_columns) == [(2, 3, 1)]


def test_jobs_handle_min_and_max_timestamps(rig):
    timestamps = [datetime.min.replace(tzinfo=UTC), datetime.max.replace(tzinfo=UTC)]
    messages = [
        make_message(i, trade(i, volume=60_000, trade_ts=ts), partition=i)
        for i, ts in enumerate(timestamps)
    ]
    source_df = rig.publish(messages, MESSAGE_SCHEMA).subscribe(
        rig.spark, rig.checkpoint
    )
    fan_out = FanOut(f"{rig.side}/fan_out")
    fan_out.run(source_df)
    assert values(
        fan_out.summary(rig.spark), "stored_trades", "metric_windows", "alert_count"
    ) == [(2, 2, 2)]
    assert (
        values(TradeTable(rig.spark, f"{rig.side}/fan_out/trades").read(), "trade_ts")
        == timestamps
    )
    await_all(
        windows.stream_arrival_order_metrics(
            decode_trades(source_df), rig.target, rig.side, rig.checkpoint
        )
    )
    assert rig.metrics().count() == 2


def test_fan_out_leaves_no_active_queries_when_job_fails_to_start(rig):
    source_df = rig.publish(MESSAGE_BATCHES[0], MESSAGE_SCHEMA).subscribe(
        rig.spark, rig.checkpoint
    )
    with pytest.raises(ValueError, match="Unknown job"):
        FanOut(rig.target).run(source_df, ["alerts", "misspelt"], interval="1 second")
    assert not rig.spark.streams.active


def test_throughput_report_counts_each_row_once(rig):
    feed_df = rig.publish(FEED).subscribe(rig.spark, rig.checkpoint)
    with measuring(rig.spark) as meter:
        queries = {
            "windows": windows.stream_tumbling_metrics(
                feed_df, rig.target, rig.checkpoint
            ),
            "alerts": alerts.stream_high_volume_alerts(
                feed_df, rig.side, f"{rig.checkpoint}/alerts"
            ),
        }
        await_all(*queries.values())
        report_df = meter.report(rig.spark, queries)
    positive_checks = [F.col("trades_per_second") > 0, F.col("write_delay_seconds") > 0]
    assert values(report_df, "job", "input_rows", *positive_checks) == [
        ("alerts", 240, True, None),
        ("windows", 240, True, True),
    ]


def test_throughput_report_includes_batches_evicted_from_recent_progress(rig):
    feed_df = rig.publish(FEED[:10]).subscribe(rig.spark, rig.checkpoint)
    low_progress_retention = session_settings(
        rig.spark, {"spark.sql.streaming.numRecentProgressUpdates": "2"}
    )
    with low_progress_retention, measuring(rig.spark) as meter:
        query = alerts.stream_high_volume_alerts(
            feed_df, rig.side, rig.checkpoint, interval="0 seconds"
        )
        with runner.stopping(query):
            for _ in range(5):
                rig.publish(FEED[:10])
                query.processAllAvailable()
        [(batch_count, row_count)] = values(
            meter.report(rig.spark, {"alerts": query}), "batches", "input_rows"
        )
    assert batch_count >= 5 and row_count == 60


@pytest.mark.parametrize(
    "job, state",
    [
        (windows.stream_tumbling_metrics, "progress/state"),
        (windows.stream_unique_trade_metrics, "seen_ids"),
        (windows.stream_exact_metrics, "ledger"),
    ],
)
def test_rejects_legacy_state_layout(spark, rig, job, state):
    for subdir in ("progress", state):
        Path(rig.checkpoint, subdir).mkdir(parents=True)
    feed_df = rig.publish([]).subscribe(spark, rig.checkpoint)
    with pytest.raises(ValueError, match="earlier version"):
        job(feed_df, rig.target, rig.checkpoint)
