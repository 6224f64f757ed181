"""Check that physical plans have the properties needed to scale to large inputs."""

import re

import pytest

from tickloom.plans.catalog import discover_queries
from tickloom.session import scoped_settings

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "InPandas",
    "InArrow",
)


@pytest.fixture
def plan_of(spark, tiny_dir, capsys, monkeypatch):
    """Return a function that explains a query: its checkpoint plans (optional), followed by its final plan."""
    original_checkpoint = type(spark.range(0)).checkpoint

    def explain(name, include_checkpoints=True):
        if include_checkpoints:
            monkeypatch.setattr(
                type(spark.range(0)),
                "checkpoint",
                lambda df: df.explain() or original_checkpoint(df),
            )
        with scoped_settings(
            spark,
            {
                "spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.maxMetadataStringLength": "999",
            },
        ):
            discover_queries()[name](spark, tiny_dir).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize(
    "name",
    [
        "backfill_plan",
        "cross_interval_consistency",
        "health_gate",
        "market_context_history",
        "position_mark_to_market",
        "signal_features_as_of",
        "strategy_daily_pnl",
        "tick_feed_outages",
        "trade_slippage",
        "validate_ticks",
    ],
)
def test_plan_has_no_cartesian_or_nested_loop_joins_or_python_udfs(plan_of, name):
    plan = plan_of(name)
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def test_all_intervals_share_one_column_pruned_scan(plan_of):
    (columns,) = re.findall(
        r"ReadSchema: struct<(.*)>", plan_of("candles_all_intervals")
    )
    assert [column.partition(":")[0] for column in columns.split(",")] == [
        "symbol",
        "ts",
        "ingestion_timestamp",
        "price",
        "volume",
    ]


def test_reconciliation_shuffles_once_and_pushes_down_source_filter(plan_of):
    plan = plan_of("reconcile_discrepancies")
    assert plan.count("Exchange") == 1
    assert "PushedFilters: [In(source" in plan


def test_payloads_are_parsed_once(plan_of):
    assert plan_of("candle_sink_counts").count("parseJson") == 1


def test_latest_candles_applies_window_group_limit_before_each_shuffle(plan_of):
    plan = plan_of("latest_candles", include_checkpoints=False)
    exchange_children = re.findall(r"\bExchange.*\n(.*)", plan)
    assert len(exchange_children) == 2
    assert all(
        re.search("WindowGroupLimit.*Partial", operator)
        for operator in exchange_children
    )


@pytest.mark.parametrize(
    "name", ["momentum_feature_history", "macd_history", "signal_forward_returns"]
)
def test_history_is_hash_partitioned_by_chunk(plan_of, name):
    assert re.search(
        r"Exchange hashpartitioning\(symbol#\d+, bar_interval#\d+, _chunk#",
        plan_of(name),
    )


def test_health_gate_scans_ticks_twice_and_candles_once(plan_of):
    scanned_tables = re.findall(
        r"FileScan.*/(market_\w+)\.parquet", plan_of("health_gate")
    )
    assert sorted(scanned_tables) == [
        "market_candles",
        "market_features",
        "market_ticks",
        "market_ticks",
    ]
