"""Skew tests: no task sorts a large share of the rows, given a hot symbol or high symbol cardinality."""

import pytest

from tests.support import (
    assert_matches_reference_sql,
    at,
    candle,
    signal,
    tick,
    trade,
    write_table,
)
from tickloom.operators import running
from tickloom.plans.catalog import discover_queries
from tickloom.session import scoped_settings

ROWS = 4000


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    directory = tmp_path_factory.mktemp("crowded")
    symbols = ["SPY", *(f"S{i}" for i in range(ROWS))]
    ticks = [
        tick(n / 5 - n % 17, 100.0 + n % 7, ingestion_timestamp=at(n // 2 / 2.5))
        for n in range(ROWS)
    ]
    write_table(directory, "market_ticks", ticks)
    write_table(
        directory,
        "market_trades",
        [trade(i, "BUY", 1, 100, ts=at(400)) for i in range(ROWS)],
    )
    write_table(
        directory,
        "market_candles",
        [candle(n, 9.0 + n, symbol=symbol) for symbol in symbols for n in range(3)],
    )
    write_table(
        directory,
        "market_signals",
        [signal(200, symbol=symbol, event_id=symbol) for symbol in symbols],
    )
    write_table(directory, "market_positions", [])
    return str(directory)


@pytest.mark.parametrize(
    "name",
    ["late_ticks", "trade_slippage", "market_context_history", "risk_checked_orders"],
)
def test_running_totals_use_small_window_partitions(
    spark, crowded_dir, monkeypatch, name
):
    max_partition_sizes = []
    original_running = running.running

    def running_spy(df, keys, span, *args, **kwargs):
        sizes_df = (
            df.selectExpr(*keys, f"{span} AS piece").groupBy(*keys, "piece").count()
        )
        max_partition_sizes.append(
            sizes_df.selectExpr("coalesce(max(count), 0)").first()[0]
        )
        return original_running(df, keys, span, *args, **kwargs)

    for module in ("operators.running", "ticks.lateness", "trading.risk"):
        monkeypatch.setattr(f"tickloom.{module}.running", running_spy)
    with scoped_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        result_df = discover_queries()[name](spark, crowded_dir)
    assert 0 < max(max_partition_sizes) < ROWS / 3
    if name != "risk_checked_orders":
        assert_matches_reference_sql(result_df, name, crowded_dir)
