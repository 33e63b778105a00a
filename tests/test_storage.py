"""Round-trip and idempotent write tests for tables, stores and topics."""

import json
import uuid
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support import (
    assert_same_table,
    at,
    make_feed_row,
    create_df,
    generate_trades_df,
    measured_work,
    make_message,
    generate_random_trades,
    collect_records,
    session_settings,
    make_stump_model,
    trade,
    values,
)
from tickloom.jobs import store
from tickloom.jobs.ingest import (
    ingest_messages,
    load_typed_trades,
    publish_trades,
    open_rejected_trades_table,
)
from tickloom.operators.messages import decode_trades
from tickloom.operators.metrics import tumbling_metrics
from tickloom.operators.summaries import symbol_totals
from tickloom.schemas import (
    FEED_SCHEMA,
    HISTORY_SCHEMA,
    MESSAGE_SCHEMA,
    MODEL_SCHEMA,
    TRADE_FIELDS,
)
from tickloom.sources import id_index, locations, topics
from tickloom.sources.datasets import Dataset
from tickloom.sources.stores import ModelStore, SummaryStore
from tickloom.sources.tables import (
    DayPartitionedTable,
    MetricsTable,
    TradeTable,
    open_quarantine_table,
)
from tickloom.sources.versions import VersionedDirectory

DAY = 86_400


@pytest.fixture(params=["folder", "database"])
def table_location(request, spark, tmp_path):
    """Return a table path or JDBC URL. The database is Spark's embedded Derby, running in memory in the test JVM."""
    if request.param == "folder":
        return str(tmp_path / "table")
    spark._jvm.System.setProperty(
        "derby.stream.error.file", str(tmp_path / "derby.log")
    )
    return f"jdbc:derby:memory:{uuid.uuid4().hex};create=true#stored"


def test_append_keeps_first_trade_per_id_across_day_partitions(spark, table_location):
    table = locations.open_trade_table(spark, table_location)
    assert table.read().isEmpty()
    first_batch = [
        make_feed_row(2, 5, trade_id="a", price="2"),
        make_feed_row(1, 9.000001, trade_id="a", price="1", is_anomaly=None),
    ]
    second_batch = [
        make_feed_row(3, 40 * DAY, trade_id="a", price="3"),
        make_feed_row(4, DAY, trade_id="A", price="4"),
    ]
    for batch in (first_batch, second_batch, second_batch):
        locations.open_trade_table(spark, table_location).append_trades(
            create_df(spark, batch, FEED_SCHEMA)
        )
    stored_df = locations.read_trades(spark, table_location)
    assert_same_table(
        stored_df.select(*TRADE_FIELDS),
        create_df(spark, [first_batch[1], second_batch[1]]),
    )


def test_trade_table_rejects_nulls_and_defaults_missing_label(spark, table_location):
    table = locations.open_trade_table(spark, table_location)
    table.append_trades(
        create_df(spark, [make_feed_row(1, 0)], FEED_SCHEMA).drop("is_anomaly")
    )
    with pytest.raises(Exception, match="volume"):
        table.append_trades(
            create_df(spark, [{**make_feed_row(2, 0), "volume": None}], FEED_SCHEMA)
        )
    table.append_trades(
        create_df(spark, [make_feed_row(2, 0, is_anomaly=None)], FEED_SCHEMA)
    )
    assert values(table.read(), "trade_id", "is_anomaly") == [
        ("t1", False),
        ("t2", None),
    ]


def test_typed_load_reports_outcome_per_row_and_is_idempotent(spark, tmp_path):
    trade_table = TradeTable(spark, f"{tmp_path}/trades")
    rejected_table = open_rejected_trades_table(spark, f"{tmp_path}/refused")
    trade_table.load_history(
        create_df(spark, [trade("old", price="9", is_anomaly=True)])
    )
    rows = [
        make_feed_row(1, 0, trade_id="new", symbol=None, trade_type=None),
        make_feed_row(2, 0, trade_id="new", price="-2", symbol=""),
        make_feed_row(3, 0, trade_id="new", price="3"),
        make_feed_row(4, 0, trade_id="old"),
        {**make_feed_row(5, 0), "trade_id": None},
    ]
    for outcome in ("inserted", "ignored"):
        result_df = load_typed_trades(
            create_df(spark, rows, FEED_SCHEMA).drop("is_anomaly"),
            trade_table,
            rejected_table,
        )
        assert values(
            result_df,
            "msg_offset",
            "outcome",
            "null_column",
            "stored_price",
            "stored_label",
        ) == [
            (1, "refused", "symbol", -2, False),
            (2, outcome, None, -2, False),
            (3, "ignored", None, -2, False),
            (4, "ignored", None, 9, True),
            (5, "refused", "trade_id", None, None),
        ]
        assert (
            values(rejected_table.read(), "msg_offset") == [1, 5]
            and trade_table.read().count() == 2
        )


def test_small_write_shuffle_is_proportional_to_batch_size(spark, tmp_path):
    partitioned_table = DayPartitionedTable(
        spark, f"{tmp_path}/plain", FEED_SCHEMA, "trade_ts", ["trade_id"]
    )
    metrics_table = MetricsTable(spark, f"{tmp_path}/metrics")
    stored_df, batch_df = (
        generate_trades_df(spark, 0, 300_000 + step, step) for step in (1, 301)
    )
    stored_df, batch_df = (
        df.withColumn("symbol", F.col("trade_id")) for df in (stored_df, batch_df)
    )
    partitioned_table.append(stored_df)
    metrics_table.load_history(tumbling_metrics(stored_df))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ), measured_work(spark) as io_stats:
        partitioned_table.append_new(batch_df)
        metrics_table.upsert_metrics(tumbling_metrics(batch_df))
    assert 1_000 < io_stats["shuffled"] < 5_000
    assert partitioned_table.read().count() == metrics_table.read().count() == 300_002


def test_append_scans_similar_row_count_with_10x_history(spark, tmp_path):
    rows_read = []
    for size in (60_000, 600_000):
        table = TradeTable(spark, f"{tmp_path}/{size}")
        table.load_history(generate_trades_df(spark, 0, size))
        table.append_trades(generate_trades_df(spark, size, size + 10))
        with measured_work(spark) as io_stats:
            table.append_trades(
                generate_trades_df(spark, size, size + 1_000).union(
                    generate_trades_df(spark, 7, size, size // 20)
                )
            )
        rows_read.append(io_stats["read"])
        assert table.read().count() == size + 1_000
    assert 0 < rows_read[1] < 1.5 * rows_read[0] < 60_000


def test_id_index_merges_segments_without_losing_ids(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(id_index, "MERGE_EVERY", 2)
    index = id_index.IdIndex(spark, str(tmp_path))
    ids = ["", "a", "A", "it's \\", "😀", "￮", "x" * 255, "x" * 254]
    for trade_id in ids:
        with index.adding(create_df(spark, [trade(trade_id)]), 1):
            assert not index.is_current()
    assert index.is_current() and len(list(tmp_path.iterdir())) == 2
    incoming_df = create_df(
        spark, [trade(trade_id) for trade_id in [*ids, "b", "x" * 253]]
    )
    assert values(index.without_known(incoming_df), "trade_id") == ["b", "x" * 253]
    assert index.without_known(incoming_df.limit(0)).isEmpty()


def test_id_lookup_uses_single_range_for_bulk_load_and_pages_for_small_batch(
    spark, tmp_path, no_broadcasts
):
    index = id_index.IdIndex(spark, str(tmp_path))
    duplicates_df = generate_trades_df(spark, 7, 60_000, 6_000)
    index.replace(generate_trades_df(spark, 0, 60_000))
    new_df = index.without_known(
        generate_trades_df(spark, 59_000, 65_000).union(duplicates_df)
    )
    assert values(new_df, "msg_offset") == list(range(60_000, 65_000))
    assert " OR " not in new_df._jdf.queryExecution().analyzed().toString()
    new_df = index.without_known(
        generate_trades_df(spark, 59_990, 60_100).union(duplicates_df)
    )
    with measured_work(spark) as io_stats:
        assert values(new_df, "msg_offset") == list(range(60_000, 60_100))
    assert io_stats["shuffled"] < 1_000


def test_id_index_compaction_rewrites_large_history_only_after_it_doubles(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(id_index, "_ROWS_PER_FILE", 1_000)
    index = id_index.IdIndex(spark, str(tmp_path))
    index.replace(generate_trades_df(spark, 0, 2_500))
    history_files = set(index.read().inputFiles())
    for start, end, file_count in [
        (2_500, 2_600, 4),
        (2_600, 2_700, 4),
        (2_700, 2_800, 4),
        (2_800, 5_000, 6),
    ]:
        with index.adding(generate_trades_df(spark, start, end)):
            pass
        assert index.compact()[3:] == (file_count, end) and index.is_current()
        assert (history_files <= set(index.read().inputFiles())) == (end < 5_000)
        assert values(index.read(), "trade_id") == values(
            generate_trades_df(spark, 0, end), "trade_id"
        )


def test_large_batch_written_by_one_task_is_read_in_multiple_partitions(
    spark, tmp_path
):
    topic = topics.ParquetTopic(str(tmp_path), FEED_SCHEMA)
    topic.record(generate_trades_df(spark, 0, 100_000).coalesce(1))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "256k"}):
        rows_per_partition = values(
            topic.read(spark).groupBy(F.spark_partition_id()).count(), "count"
        )
    assert sum(rows_per_partition) == 100_000 and max(rows_per_partition) <= 25_000


def test_append_deduplicates_ids_missing_from_index(spark, tmp_path, monkeypatch):
    table = TradeTable(spark, str(tmp_path))
    for end in (1, 2):
        table.append_trades(generate_trades_df(spark, 0, end))
    table.load_history(generate_trades_df(spark, 0, 3))
    table.append_trades(generate_trades_df(spark, 0, 4))
    with monkeypatch.context() as patch, pytest.raises(AttributeError):
        patch.delattr(id_index.IdIndex, "_confirm")
        table.append_trades(generate_trades_df(spark, 0, 5))
    table.append_trades(generate_trades_df(spark, 0, 6))
    assert values(table.read(), "msg_offset") == list(range(6))


def test_compaction_preserves_rows_when_interrupted_or_rerun(
    spark, tmp_path, monkeypatch
):
    tables = store.create_trade_store(
        spark, str(tmp_path), create_df(spark, [trade("old", row_id=7)], HISTORY_SCHEMA)
    )

    def write_batch(offset):
        batch_df = create_df(
            spark,
            [
                make_feed_row(offset, 1, price=offset),
                make_feed_row(9, 5 * DAY, trade_id="t1"),
            ],
            FEED_SCHEMA,
        )
        tables.trades.append_trades(batch_df)
        tables.metrics.upsert_metrics(tumbling_metrics(batch_df))

    def read_snapshot():
        trades_df = locations.read_trades(spark, f"{tmp_path}/trades")
        metrics_df = locations.read_metrics(spark, f"{tmp_path}/stock_metrics")
        return values(trades_df, *trades_df.columns), values(
            metrics_df, *metrics_df.columns
        )

    write_batch(1)
    write_batch(2)
    snapshot_before = read_snapshot()
    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="differ from the table"
    ):
        patch.setattr("tickloom.sources.tables._checksum", lambda df: object())
        store.compact_store(spark, str(tmp_path))
    assert read_snapshot() == snapshot_before
    trade_stats, index_stats, metrics_stats = (
        stats[1:] for stats in store.compact_store(spark, str(tmp_path))
    )
    assert trade_stats == index_stats == (3, 3, 1, 3) and metrics_stats == (3, 3, 2, 2)
    assert all(
        stats[1:3] == stats[3:] for stats in store.compact_store(spark, str(tmp_path))
    )
    assert read_snapshot() == snapshot_before

    write_batch(3)
    for _ in range(2):
        assert values(tables.trades.read(), "trade_id") == ["old", "t1", "t2", "t3"]
        assert values(tables.metrics.read(), "avg_price") == [3, 100]
        store.compact_store(spark, str(tmp_path))


def test_large_compacted_partition_is_rewritten_only_after_late_rows_double_it(
    spark, tmp_path, monkeypatch
):
    table = DayPartitionedTable(
        spark, str(tmp_path), FEED_SCHEMA, "trade_ts", ["trade_id"]
    )
    table.append(generate_trades_df(spark, 0, 5_000))
    assert table.compact()[1:] == (4, 5_000, 1, 5_000)
    [(_, size_bytes)], [compacted_file] = (
        table.day_sizes().values(),
        table.read().inputFiles(),
    )
    monkeypatch.setattr("tickloom.sources.tables.SMALL_FILE_BYTES", size_bytes - 1)
    for start, end, file_count in [
        (5_000, 5_020, 2),
        (5_020, 5_040, 2),
        (5_040, 11_000, 1),
    ]:
        table.append(generate_trades_df(spark, start, end))
        with monkeypatch.context() as patch, pytest.raises(
            OSError, match="differ from the table"
        ):
            patch.setattr("tickloom.sources.tables._checksum", lambda df: object())
            table.compact()
        assert table.compact()[2:] == (end, file_count, end)
        input_files = set(table.read().inputFiles())
        assert (compacted_file in input_files) == (file_count == 2)
        table.compact()
        assert set(table.read().inputFiles()) == input_files
        assert_same_table(table.read(), generate_trades_df(spark, 0, end))


def test_migrating_to_new_store_drops_superseded_revisions(spark, tmp_path):
    old_table = MetricsTable(spark, f"{tmp_path}/old")
    for price in ("1", "2", "3"):
        old_table.upsert_metrics(
            tumbling_metrics(create_df(spark, [trade(1, price=price)]))
        )
    store.create_trade_store(
        spark,
        f"{tmp_path}/new",
        metrics=locations.read_metrics(spark, f"{tmp_path}/old"),
    )
    assert values(
        spark.read.parquet(f"{tmp_path}/new/stock_metrics"), "avg_price", "revision"
    ) == [(3, 0)]


def test_upsert_overwrites_metrics_instead_of_accumulating(spark, table_location):
    table = locations.open_metrics_table(spark, table_location)
    trades = [trade(1, 1), trade(2, 2), trade(3, 3), trade(4, 60)]
    table.upsert_metrics(tumbling_metrics(create_df(spark, trades)))
    table.upsert_metrics(tumbling_metrics(create_df(spark, trades), 300))
    table.upsert_metrics(tumbling_metrics(create_df(spark, trades[:2])))
    expected = [(at(0), at(60), 2), (at(0), at(300), 4), (at(60), at(120), 1)]
    assert values(table.read(), "window_start", "window_end", "trade_count") == expected


def test_backfill_preserves_row_identity_and_rerun_writes_nothing(spark, tmp_path):
    table = MetricsTable(spark, str(tmp_path))
    trades_df = create_df(spark, [trade(1), trade(2, symbol="BBB")])
    created_at = F.when(F.col("symbol") == "AAA", F.lit(at(61)))
    stale_columns = {
        "row_id": F.ascii("symbol"),
        "created_at": created_at,
        "total_volume": F.lit(None),
    }
    table.load_history(tumbling_metrics(trades_df).withColumns(stale_columns))
    for _ in range(2):
        assert (
            values(store.backfill_window_metrics(trades_df, table), "outcome")
            == ["replaced"] * 2
        )
        assert values(table.read(), "row_id", "created_at", "total_volume") == [
            (65, at(61), 100),
            (66, None, 100),
        ]
        assert spark.read.parquet(str(tmp_path)).count() == 4


def test_backlog_ingestion_is_idempotent(spark, tmp_path):
    trade_table = TradeTable(spark, f"{tmp_path}/trades")
    quarantine_table = open_quarantine_table(spark, f"{tmp_path}/quarantine")
    trade_table.load_history(create_df(spark, [trade("old", row_id=7)], HISTORY_SCHEMA))
    # The truncated payload is synthetic test data.
    truncated = make_message(3, '{"trade_id"')
    backlog = [
        make_message(1, trade("old", price="1")),
        make_message(2, trade("new")),
        truncated,
        truncated,
        make_message(4, None),
    ]
    for _ in range(2):
        ingest_messages(
            create_df(spark, backlog, MESSAGE_SCHEMA), trade_table, quarantine_table
        )
    has_created_at = F.col("created_at").isNotNull()
    stored_rows = values(
        trade_table.read(), "trade_id", "price", "row_id", has_created_at
    )
    assert stored_rows == [("new", 100, None, True), ("old", 100, 7, False)]
    assert values(
        quarantine_table.read(), "msg_offset", "payload", "reject_reason"
    ) == [
        (3, '{"trade_id"', "bad_json"),
        (4, None, "bad_json"),
    ]


def test_range_read_prunes_day_partitions(spark, tmp_path):
    rows = generate_random_trades(200, span_seconds=5 * DAY)
    table = store.create_trade_store(
        spark, str(tmp_path), create_df(spark, rows + rows[:3], HISTORY_SCHEMA)
    ).trades
    assert table.read().count() == 200
    result_df = table.read(at(1.5 * DAY), at(2.5 * DAY), "HOT")
    expected_rows = [
        row
        for row in rows
        if at(1.5 * DAY) <= row["trade_ts"] < at(2.5 * DAY) and row["symbol"] == "HOT"
    ]
    assert values(result_df, "trade_id") == sorted(
        row["trade_id"] for row in expected_rows
    )
    assert {path.split("/")[-2] for path in result_df.inputFiles()} == {
        "day=2024-01-02",
        "day=2024-01-03",
    }


def test_orphaned_task_output_is_not_committed_by_next_application(spark, tmp_path):
    trades_df = create_df(spark, [trade("a")])
    TradeTable(
        spark, f"{tmp_path}/_temporary/0/task_202401010000_0001_m_000000"
    ).load_history(trades_df)
    table = TradeTable(spark, str(tmp_path))
    table.load_history(trades_df)
    assert values(table.read(), "trade_id") == ["a"]


def test_files_are_sorted_by_symbol_and_time(spark, tmp_path):
    TradeTable(spark, str(tmp_path)).load_history(
        create_df(spark, generate_random_trades(200)).coalesce(1)
    )
    [path] = tmp_path.rglob("*.parquet")
    keys = [
        tuple(row.values())
        for row in pq.read_table(path, columns=["symbol", "trade_ts"]).to_pylist()
    ]
    assert keys == sorted(keys)


def test_data_check_fails_on_missing_or_empty_table(spark, tmp_path):
    assert not store.check_trade_data(spark, f"{tmp_path}/trades").passed
    tables = store.create_trade_store(spark, str(tmp_path))
    assert not store.check_trade_data(spark, f"{tmp_path}/trades").passed
    tables.trades.load_history(create_df(spark, [trade(1)]))
    assert store.check_trade_data(spark, f"{tmp_path}/trades").passed


def test_model_store_round_trips_and_replaces_previous_models(
    spark, data_root, tmp_path
):
    models_df = Dataset(spark, f"{data_root}/sf0.001").read("symbol_models")
    model_store = ModelStore(spark, f"{tmp_path}/a/b")
    model_store.save(create_df(spark, [make_stump_model("EARLIER")], MODEL_SCHEMA))
    model_store.save(models_df)
    loaded_df = ModelStore(spark, f"{tmp_path}/a/b").load().select(*models_df.columns)
    assert (
        loaded_df.orderBy("symbol")
        .toArrow()
        .equals(models_df.orderBy("symbol").toArrow())
    )


def test_failed_write_preserves_latest_version(spark, tmp_path):
    versioned_dir = VersionedDirectory(spark, str(tmp_path), "id bigint")
    versioned_dir.write(spark.range(1))
    with pytest.raises(PySparkException):
        versioned_dir.write(
            spark.range(1).selectExpr("bigint(raise_error('lost')) AS id"), 1
        )
    assert values(versioned_dir.latest(), "id") == [0]
    versioned_dir.write(spark.range(5, 6), 1)
    versioned_dir.write(spark.range(9, 10), 1)
    assert (
        values(versioned_dir.latest(), "id"),
        values(versioned_dir.latest(before=1), "id"),
    ) == ([5], [0])


def test_writer_prunes_only_its_own_versions(spark, tmp_path):
    VersionedDirectory(spark, str(tmp_path), "id bigint").write(spark.range(1))
    versioned_dir = VersionedDirectory(spark, str(tmp_path), "id bigint", keep=2)
    for _ in range(4):
        versioned_dir.write(spark.range(1))
    assert list(versioned_dir.versions()) == [0, 3, 4]


def test_apply_load_is_idempotent_and_rejects_out_of_order_loads(spark, tmp_path):
    summary_store = SummaryStore(spark, str(tmp_path))
    for load_no, price in [(1, "1"), (3, "2"), (3, "2"), (1, "1")]:
        summary_store.apply_load(
            symbol_totals(create_df(spark, [trade(load_no, price=price)])), load_no
        )
    assert values(summary_store.read(), "trade_count", "avg_price", "total_value") == [
        (2, 1.5, Decimal(300))
    ]
    with pytest.raises(ValueError):
        summary_store.apply_load(symbol_totals(create_df(spark, [trade(2)])), 2)


def test_publish_assigns_new_offsets_and_partitions_by_key(spark, tmp_path):
    rows = generate_random_trades(60)
    location = f"{tmp_path}/topic"
    publish_trades(create_df(spark, rows[:30]).repartition(3), location)
    publish_trades(create_df(spark, rows[30:]), location)
    published_df = decode_trades(locations.open_topic(location).read(spark))
    assert_same_table(published_df.select(*TRADE_FIELDS), create_df(spark, rows))
    offsets = [offset for _, offset in values(published_df, "trade_id", "msg_offset")]
    assert len(set(offsets)) == 60 and max(offsets[:30]) < min(offsets[30:])
    assert len(set(values(published_df.filter("symbol = 'HOT'"), "partition_id"))) == 1


def test_kafka_url_maps_to_reader_and_writer_options(spark):
    topic = locations.open_topic(
        "kafka://one.example:9092,two.example:9092/trades?partitions=3&maxOffsetsPerTrigger=5"
    )
    options = topic.reader_options(spark, {1: 40})
    assert options["kafka.bootstrap.servers"] == "one.example:9092,two.example:9092"
    assert (options["subscribe"], options["maxOffsetsPerTrigger"]) == ("trades", "5")
    assert json.loads(options["startingOffsets"]) == {
        "trades": {"0": -1, "1": 40, "2": -1}
    }
    assert topic.reader_options(spark)["startingOffsets"] == "earliest"
    assert (
        topic.reader_options(spark, topics.LATEST_OFFSETS)["startingOffsets"]
        == "latest"
    )
    assert topic.writer_options()["kafka.acks"] == "all"


def test_kafka_records_map_to_messages_and_back(spark):
    record = {
        "key": "Ö".encode(),
        "value": b"{}",
        "partition": 2,
        "offset": 9,
        "timestamp": at(1),
    }
    schema = "key binary, value binary, partition int, offset long, timestamp timestamp"
    messages_df = topics.from_kafka(create_df(spark, [record], schema))
    expected = {
        "partition_id": 2,
        "msg_offset": 9,
        "arrived_at": at(1),
        "msg_key": "Ö",
        "payload": "{}",
    }
    assert_same_table(messages_df, create_df(spark, [expected], MESSAGE_SCHEMA))
    assert collect_records(topics.to_kafka(messages_df)) == [
        {"key": "Ö", "value": "{}"}
    ]
    assert collect_records(topics.to_kafka(messages_df.select("payload"))) == [
        {"key": None, "value": "{}"}
    ]
