"""Tests for the CLI, invoked in-process."""

import pytest

from tests.support import at, candle, write_table
from tickloom.cli.commands import SERVICES
from tickloom.cli.main import main
from tickloom.market import SOURCES
from tickloom.plans.snapshot import NOW


@pytest.fixture
def run(spark, capsys):
    def invoke(*arguments, status=0):
        assert main(list(map(str, arguments))) == status
        return capsys.readouterr().out

    return invoke


def test_lists_queries_and_writes_query_output(spark, run, tiny_dir, tmp_path):
    assert "latest_positions" in run("list")
    run(
        "query",
        "candles_in_window",
        "--data",
        tiny_dir,
        "--start",
        "2026-11-03",
        "--output",
        tmp_path / "out",
    )
    assert (
        spark.read.parquet(str(tmp_path / "out"))
        .selectExpr("min(ts) >= timestamp'2026-11-03 00:00:00Z'")
        .first()[0]
    )


@pytest.mark.parametrize(
    "arguments",
    [["reconcile"], ["query", "latest_positions"], ["orders", "--limit", "unknown=1"]],
)
def test_missing_or_invalid_options_are_usage_errors(run, arguments):
    with pytest.raises(SystemExit, match="2"):
        run(*arguments)


def test_health_check_sets_exit_status(run, tmp_path):
    write_table(
        tmp_path, "market_candles", [candle(0, source=source) for source in SOURCES]
    )
    write_table(
        tmp_path,
        "market_ticks",
        [{"symbol": "TEST", "ts": at(50), "ingestion_timestamp": at(51)}],
    )
    write_table(
        tmp_path,
        "market_features",
        [{"bar_interval": "1m", "ts": at(0), "computed_at": at(60)}],
    )
    health_args = ("health", "--data", tmp_path, "--now")
    assert run(*health_args, at(70).isoformat()).endswith("PASS\n")
    assert run(*health_args, at(9000).isoformat(), status=1).endswith("FAIL\n")
    assert run(*health_args, at(9000).isoformat(), "--market-closed").endswith("PASS\n")

    old_invalid_candle = candle(-1440, volume=-1.0)
    candles_5m = [candle(0, source=source, bar_interval="5m") for source in SOURCES]
    write_table(tmp_path, "market_candles", [old_invalid_candle, *candles_5m])
    assert run(*health_args, at(70).isoformat(), status=1).endswith("FAIL\n")
    assert run(*health_args, at(70).isoformat(), "--start", "2026-01-05").endswith(
        "PASS\n"
    )
    assert run(
        "session-health", "--data", tmp_path, "--session", "2026-01-05"
    ).endswith("PASS\n")
    for session_args in ([], ["--session", "2026-01-06"]):
        assert run(
            "session-health", "--data", tmp_path, *session_args, status=1
        ).endswith("FAIL\n")


def test_full_pipeline_runs_from_source_tables(run, store, tiny_dir, tmp_path):
    """Only the vendor and broker source tables are provided; every other input is an earlier command's output."""
    for name in (
        "feed_messages",
        "fetched_bars",
        "watchlists",
        "backfill_requests",
        "market_trades",
        "market_positions",
    ):
        (tmp_path / f"{name}.parquet").symlink_to(f"{tiny_dir}/{name}.parquet")

    def run_command(*arguments, status=0):
        return run(
            *arguments,
            "--data",
            tmp_path,
            "--store",
            store.root,
            "--now",
            NOW.isoformat(),
            status=status,
        )

    assert "published 0" not in run_command("fetch", "--overlap", 10)
    assert "published 0" not in run_command(
        "backfill", "--symbols", "spy,qqq", "--start", "2026-11-01"
    )
    assert "refused requests" in run_command("backfill")
    downstream_services = ("indicator-keeper", "signal-archiver", "trading-archiver")
    for service in SERVICES:
        if service not in downstream_services:
            assert "input_rows=0" not in run_command(
                "serve", service, "--once"
            ), service
    assert "'coverage'" in run_command("reconcile", "--lookback", 30)
    assert "'coverage'" in run_command("reconcile-history")
    run_command("compact")
    assert "vwap_reversion" in run_command("signals", "vwap_reversion")
    for service in downstream_services[:2]:
        assert "input_rows=0" not in run_command("serve", service, "--once"), service

    assert "SPY" in run_command("quality", "--symbols", "SPY")
    assert "wrote 0" not in run_command("features")
    assert "features_written" in run_command("hourly")
    assert "coverage_change" in run_command("quality-trend")
    assert "SPY20261103" in run_command(
        "replay", "--start", "2026-11-03", "--rows", 1000
    )
    assert "PENDING" in run_command("orders", "--limit", "order_value=30000")
    assert "input_rows=0" not in run_command(
        "serve", "trading-archiver", "--once", "--files-per-batch", 2
    )
    assert "unknown_order" in run_command("audit-orders")
    assert "'win_rate'" in run_command("backtest", "--holding-bars", 5, "--stake", 500)
    assert "wrote 0" not in run_command(
        "backfill-features", "--only-intervals", "1m", "--history", 20
    )
    assert ".parquet" in run_command("merge-files", "--first-open", "2026-12-01")
    assert "saved" in run_command("train")
    assert "copies" in run_command("dedup-ticks")
    run_command("republish")
    assert "replaced" in run_command("merge-candles")
    assert run_command("health", status=1).endswith("FAIL\n")


def test_end_to_end_commands(run, tiny_dir, tmp_path):
    for name, expected in (("load", "'matched'"), ("catch-up", "rsi_14")):
        assert expected in run(
            name,
            "--data",
            tiny_dir,
            "--store",
            tmp_path / name,
            "--now",
            NOW.isoformat(),
        )
