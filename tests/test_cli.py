"""End-to-end CLI tests, from publishing trades to analysing them."""

import time
from types import SimpleNamespace

import pytest

from tests.support import (
    create_df,
    generate_trades_df,
    generate_random_trades,
    trade,
    values,
)
from tickloom.cli import EXIT_INTERRUPTED, main
from tickloom.jobs import dashboard
from tickloom.plans.catalog import named_queries
from tickloom.sources.stores import ModelStore
from tickloom.sources.tables import MetricsTable
from tickloom.sources.topics import ParquetTopic
from tickloom.streaming.dashboard import open_recent_trades_store, live_summary


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Create a directory with 120 historical trades, the topic they were published to, and models trained on them."""
    base_dir = tmp_path_factory.mktemp("cli")
    create_df(spark, generate_random_trades(120, symbols=["AAA", "BBB"])).coalesce(
        1
    ).write.parquet(f"{base_dir}/history")
    assert main(["publish", f"{base_dir}/history", f"{base_dir}/topic"]) == 0
    assert (
        main(
            [
                "train",
                f"{base_dir}/history",
                f"{base_dir}/models",
                "--contamination",
                "0.1",
            ]
        )
        == 0
    )
    return base_dir


def test_check_passes_after_trades_are_ingested(folder, tmp_path, capsys):
    trades_path = f"{tmp_path}/trades"
    assert main(["setup", str(tmp_path)]) == 0
    assert main(["check", trades_path]) == 1
    main(
        [
            "ingest",
            f"{folder}/topic",
            trades_path,
            f"{tmp_path}/quarantine",
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    assert main(["check", trades_path]) == 0
    capsys.readouterr()
    main(
        [
            "dashboard",
            trades_path,
            "--hours",
            "2",
            "--as-of",
            "2024-01-01T01:00",
            "--symbol",
            "BBB",
            "--limit",
            "3",
        ]
    )
    _, header, _, summary_row, *_ = capsys.readouterr().out.splitlines()
    assert [line.split("|")[1].strip() for line in (header, summary_row)] == [
        "total_trades",
        "120",
    ]


def test_commands_output_all_rows(spark, folder, tmp_path, capsys):
    symbols = [f"N{index:02d}" for index in range(50)]
    rows = [trade(f"of {symbol}", symbol=symbol) for symbol in symbols] + [
        trade(f"point {symbol}") for symbol in symbols
    ]
    history_path = f"{tmp_path}/history"
    create_df(spark, rows).coalesce(1).write.parquet(history_path)
    for command, *options in (
        ["check"],
        ["train", f"{tmp_path}/models"],
        ["dashboard", "--limit", "1"],
    ):
        main([command, history_path, *options])
        stdout = capsys.readouterr().out
        assert all(f"|{symbol}" in stdout for symbol in symbols)
    assert all(f"|point {symbol}" in stdout for symbol in symbols)
    for command in ("analyze", "scan"):
        main(
            [
                command,
                history_path,
                f"{folder}/models",
                "--save-to",
                f"{tmp_path}/{command}",
            ]
        )
        assert (
            values(
                spark.read.parquet(f"{tmp_path}/{command}/skipped"), "skipped_symbol"
            )
            == symbols
        )


def test_replayed_topic_can_be_sorted(spark, folder, tmp_path):
    main(["replay", f"{folder}/history", f"{tmp_path}/topic", "--partitions", "1"])
    main(
        [
            "sort-arrivals",
            f"{tmp_path}/topic",
            f"{tmp_path}/sorted",
            "--drain",
            "--checkpoint",
            f"{tmp_path}/held",
        ]
    )
    assert (
        values(ParquetTopic(f"{tmp_path}/sorted").read(spark), "partition_id")
        == [0] * 120
    )


def test_typed_loads_can_be_compacted(spark, tmp_path, capsys, caplog):
    for end in (2, 3):
        generate_trades_df(spark, 0, end).write.parquet(f"{tmp_path}/feed{end}")
        main(
            [
                "load",
                f"{tmp_path}/feed{end}",
                f"{tmp_path}/trades",
                f"{tmp_path}/refused",
            ]
        )
    assert capsys.readouterr().out.count("|inserted") == 3
    main(["compact", str(tmp_path)])
    assert "trades from 2 files with 3 rows to 1 files with 3 rows" in caplog.text


@pytest.mark.parametrize(
    "command",
    [
        "tumbling {topic} {out} --seconds 120",
        "sliding {topic} {out} --length 120",
        "live-metrics {topic} {out} --allowance 0",
        "arrival-order {topic} {out} {out}_finished",
        "volume-alerts {topic} {out} --threshold 10",
        "zscore-alerts {topic} {models} {out}",
        "detect {topic} {models} {out}",
        "count {topic} {out}",
        "unique-metrics {topic} {out}",
        "enriched-alerts {topic} {out} --threshold 10",
        "features {topic} {out}",
    ],
    ids=lambda command: command.split()[0],
)
def test_streaming_command_writes_output(folder, tmp_path, command):
    args = command.format(
        topic=f"{folder}/topic", models=f"{folder}/models", out=f"{tmp_path}/out"
    ).split()
    assert main([*args, "--checkpoint", f"{tmp_path}/checkpoint"]) == 0
    assert any(path.stat().st_size for path in (tmp_path / "out").rglob("part-*"))


def test_typed_feed_is_processed_without_decoding(spark, data_root, tmp_path):
    feed_path = f"{data_root}/sf0.001/trade_feed.parquet"
    main(
        [
            "volume-alerts",
            feed_path,
            f"{tmp_path}/alerts",
            "--typed",
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    assert (
        spark.read.text(f"{tmp_path}/alerts").count()
        == spark.read.parquet(feed_path).filter("volume > 50000").count()
    )


def test_live_reports_update_from_topic(spark, folder, tmp_path):
    main(
        [
            "live-summary",
            f"{folder}/topic",
            f"{folder}/history",
            "--checkpoint",
            f"{tmp_path}/summary",
        ]
    )
    main(
        [
            "live-recent",
            f"{folder}/topic",
            "--limit",
            "7",
            "--checkpoint",
            f"{tmp_path}/recent",
        ]
    )
    assert (
        sum(values(live_summary(spark, f"{tmp_path}/summary").read(), "trade_count"))
        == 120
    )
    assert open_recent_trades_store(spark, f"{tmp_path}/recent").latest().count() == 7


def test_models_can_be_analysed_recalibrated_and_refreshed_in_place(
    spark, folder, caplog
):
    for command in ("analyze", "recalibrate", "refresh-models"):
        assert main([command, f"{folder}/history", f"{folder}/models"]) == 0
    assert "Anomalies found" in caplog.text
    saved_models = ModelStore(spark, f"{folder}/models").load()
    assert sorted(saved_models.select("symbol", "contamination").collect()) == [
        ("AAA", 0.1),
        ("BBB", 0.1),
    ]


def test_backfill_covers_all_trades(spark, folder, tmp_path):
    main(["backfill", f"{folder}/history", str(tmp_path)])
    assert (
        MetricsTable(spark, str(tmp_path))
        .read()
        .groupBy()
        .sum("trade_count")
        .first()[0]
        == 120
    )


def test_fan_out_can_skip_backlog(folder, tmp_path):
    for name, options, exit_code in [
        ("all", [], 0),
        ("new", ["--from-newest", "--jobs", "ingest"], 1),
    ]:
        main(["fan-out", f"{folder}/topic", f"{tmp_path}/{name}", *options])
        assert main(["check", f"{tmp_path}/{name}/trades"]) == exit_code


def test_consumer_group_without_commits_resumes_from_latest_offset(folder, tmp_path):
    commits_path, trades_path, quarantine_path = (
        f"{tmp_path}/{name}" for name in ("commits", "trades", "quarantine")
    )
    main(
        [
            "resume",
            f"{folder}/topic",
            commits_path,
            "store",
            trades_path,
            quarantine_path,
            "--checkpoint",
            f"{tmp_path}/checkpoint",
        ]
    )
    assert main(["check", trades_path]) == 1


def test_watch_saves_panels_until_interrupted(spark, folder, tmp_path, monkeypatch):
    def raise_interrupt(seconds):
        raise KeyboardInterrupt

    monkeypatch.setattr(
        dashboard,
        "time",
        SimpleNamespace(monotonic=time.monotonic, sleep=raise_interrupt),
    )
    main(["setup", str(tmp_path), "--load-trades", f"{folder}/history"])
    assert (
        main(["watch", f"{tmp_path}/trades", f"{tmp_path}/panels"]) == EXIT_INTERRUPTED
    )
    panels = dashboard.open_saved_panels(spark, f"{tmp_path}/panels").latest()
    assert values(panels.filter("panel = 'overall'"), "trade_count") == [120]


def test_every_query_has_a_description(spark, capsys):
    main(["queries"])
    lines = capsys.readouterr().out.splitlines()
    assert len(lines) == len(named_queries())
    assert all(line.endswith(".") for line in lines)


def test_named_query_result_can_be_saved(spark, data_root, tmp_path):
    main(
        [
            "query",
            "recent_trades",
            f"{data_root}/sf0.001",
            "--save-to",
            f"{tmp_path}/out",
        ]
    )
    assert spark.read.parquet(f"{tmp_path}/out").count() == 100
