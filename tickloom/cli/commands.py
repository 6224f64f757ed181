"""CLI command handlers. Each function's docstring is its help text, and its return value is the exit status."""

import inspect
import signal
from collections.abc import Callable
from dataclasses import fields
from datetime import timedelta
from threading import Event

from tickloom.candles.reads import get_trusted_minute_bars
from tickloom.cli.context import Context, UsageError
from tickloom.jobs import (
    analytics,
    chains,
    fetching,
    maintenance,
    reconciling,
    signalling,
)
from tickloom.market import (
    CALCULATED_TOPIC,
    ERROR_TOPIC,
    OFFICIAL_TOPIC,
    SIGNAL_TOPIC,
    TICK_TOPIC,
)
from tickloom.operators.reuse import materialize
from tickloom.plans.catalog import discover_queries
from tickloom.quality.health import VERDICT_CHECK_NAME, run_health_checks
from tickloom.quality.sessions import run_session_checks
from tickloom.streaming import archives, deduplication, ingestion, monitors
from tickloom.streaming.analytics import indicator_keeper, reconciler
from tickloom.streaming.candle_builder import candle_builder
from tickloom.streaming.service import StreamingService
from tickloom.trading.audits import reconcile_order_fills
from tickloom.trading.backtest import (
    TradingRules,
    compute_performance,
    simulate_positions,
)
from tickloom.trading.model import build_labelled_examples
from tickloom.trading.risk import RiskLimits

SERVICES: dict[str, Callable[[Context], StreamingService]] = {
    "tick-ingestor": lambda run: ingestion.tick_ingestor(
        run.store, run.stream("feed_messages")
    ),
    "bar-ingestor": lambda run: ingestion.bar_ingestor(
        run.store, run.stream("fetched_bars")
    ),
    "candle-builder": lambda run: candle_builder(
        run.store,
        run.messages(TICK_TOPIC, usual_files=None),
        run.options.intervals,
        run.options.lateness,
    ),
    "tick-archiver": lambda run: archives.tick_archiver(
        run.store, run.messages(TICK_TOPIC)
    ),
    "candle-archiver": lambda run: archives.candle_archiver(
        run.store, run.messages(OFFICIAL_TOPIC, CALCULATED_TOPIC)
    ),
    "signal-archiver": lambda run: archives.signal_archiver(
        run.store, run.messages(SIGNAL_TOPIC)
    ),
    "trading-archiver": lambda run: archives.trading_archiver(
        run.store, run.messages(*archives.TRADING_TOPICS)
    ),
    "tick-deduplicator": lambda run: deduplication.tick_deduplicator(
        run.store, run.messages(TICK_TOPIC)
    ),
    "portfolio-keeper": lambda run: deduplication.portfolio_keeper(
        run.store, run.stream("market_trades")
    ),
    "reconciler": lambda run: reconciler(
        run.store, run.messages(OFFICIAL_TOPIC, CALCULATED_TOPIC), run.tolerance
    ),
    "indicator-keeper": lambda run: indicator_keeper(
        run.store, run.stream("market_candles")
    ),
    "error-monitor": lambda run: monitors.error_monitor(
        run.store, run.messages(ERROR_TOPIC)
    ),
    "latency-monitor": lambda run: monitors.latency_monitor(
        run.store, run.stream("market_ticks")
    ),
    "freshness-monitor": lambda run: monitors.freshness_monitor(
        run.store, run.stream("market_ticks")
    ),
}


def serve(run: Context) -> None:
    """Run a streaming service until SIGINT or SIGTERM, flushing pending output before exiting."""
    service = SERVICES[run.options.service](run)
    if run.options.once:
        print(service.drain())
        return
    stop_event = Event()
    for signum in (signal.SIGINT, signal.SIGTERM):
        signal.signal(signum, lambda *_: stop_event.set())
    service.serve(stop_event, run.options.flush)


def query(run: Context) -> None:
    """Run a predefined query over the --data folder. Omitted time options default to the snapshot's."""
    if not run.options.data:
        raise UsageError("this command needs --data")
    query_fn = discover_queries()[run.options.query]
    time_kwargs = {
        name: value
        for name in ("now", "start", "end")
        if (value := getattr(run.options, name))
    }
    if (
        unsupported_options := time_kwargs.keys()
        - inspect.signature(query_fn).parameters.keys()
    ):
        raise UsageError(f"{run.options.query} takes no --{unsupported_options.pop()}")
    run.deliver(query_fn(run.spark, run.options.data, **time_kwargs))


def fetch(run: Context) -> None:
    """Publish the latest official candles for the watched symbols."""
    options = run.options
    result = fetching.fetch_recent(
        run.store,
        run.table("fetched_bars"),
        run.now,
        run.watched_symbols(),
        options.intervals,
        options.overlap,
    )
    print(f"published {result.published} candles, skipped {result.skipped} bars")


def backfill(run: Context) -> None:
    """Publish official candles for a historical range or, without --start, for all stored backfill requests."""
    options = run.options
    bars = run.table("fetched_bars")
    if options.start and options.symbols:
        result = fetching.backfill(
            run.store,
            bars,
            run.now,
            options.symbols,
            options.interval,
            options.start,
            options.end,
        )
    elif options.start or options.symbols:
        raise UsageError("a single backfill needs both --symbols and --start")
    else:
        result = fetching.run_backfills(
            run.store, run.table("backfill_requests"), bars, run.now
        )
    print(
        f"published {result.fetch.published} candles, skipped {result.fetch.skipped} bars; refused requests:"
    )
    run.deliver(result.refused.select("request_id", "reason"))


def reconcile(run: Context) -> None:
    """Reconcile the official and calculated candles in the lookback window."""
    candles = run.table("market_candles")
    options = run.options
    result = reconciling.reconcile_recent(
        run.store,
        candles,
        run.now,
        run.chosen_symbols(),
        options.intervals,
        options.lookback,
        run.tolerance,
    )
    print(result.summary)


def reconcile_history(run: Context) -> None:
    """Rerun reconciliation on the store's candle table. An empty store is first seeded with the --data candles."""
    if not run.store.candles.exists():
        run.store.import_candles(run.table("market_candles"))
    start, end = run.options.start, run.options.end
    print(
        reconciling.reconcile_stored(
            run.store, run.now, start, end, tolerance=run.tolerance
        ).summary
    )


def quality(run: Context) -> None:
    """Check the watched symbols' latest candles and record the report. Failed checks don't fail the run."""
    inputs = (
        run.table("market_candles"),
        run.watched_symbols(),
        run.now,
        run.options.interval,
    )
    run.deliver(analytics.record_quality(run.store, *inputs, run.quality_limits))


def quality_trend(run: Context) -> None:
    """Update the table of hourly quality counters."""
    run.deliver(
        analytics.record_quality_trend(run.store, run.table("market_candles"), run.now)
    )


def features(run: Context) -> None:
    """Append the features for each symbol's latest candle to the feature table."""
    inputs = (
        run.table("market_candles"),
        run.now,
        run.chosen_symbols(),
        run.options.interval,
    )
    result = analytics.generate_features(run.store, *inputs, run.feature_settings)
    print(
        f"wrote {result.written} features; {result.fallback_symbols.count()} symbols fell back to official candles:"
    )
    run.deliver(result.fallback_symbols)


def backfill_features(run: Context) -> None:
    """Backfill missing and stale features from reconciled candles. An empty store is first seeded from --data."""
    if not run.store.features.exists():
        run.store.features.append(run.table("market_features"))
    candles = run.table("market_candles")
    options = run.options
    result = analytics.backfill_features(
        run.store,
        candles,
        run.now,
        run.chosen_symbols(),
        options.only_intervals,
        options.history,
    )
    print(
        f"wrote {result.written} features; {result.left_out.count()} series have no reconciled candles:"
    )
    run.deliver(result.left_out)


def hourly(run: Context) -> None:
    """Check quality and then generate features for the watched symbols."""
    inputs = (
        run.table("market_candles"),
        run.watched_symbols(),
        run.now,
        run.options.interval,
    )
    run.deliver(
        analytics.run_hourly_analytics(
            run.store, *inputs, run.quality_limits, run.feature_settings
        )
    )


def health(run: Context) -> int:
    """Print the service-level checks and PASS or FAIL. Exits with status 1 on FAIL."""
    tables = (
        run.table(name)
        for name in ("market_ticks", "market_candles", "market_features")
    )
    check_results = run_health_checks(
        *tables, run.now, run.options.market_closed, run.options.start, run.options.end
    )
    checks = {row.check_name: row for row in check_results.collect()}
    overall_check = checks.pop(VERDICT_CHECK_NAME)
    for name, measured, passed in checks.values():
        print(
            f"{name:<22}{'n/a' if measured is None else f'{measured:.10g}':>16}  {'ok' if passed else 'failed'}"
        )
    return _to_exit_code(overall_check.passed)


def session_health(run: Context) -> int:
    """Print the metrics for --session, or all sessions, and PASS or FAIL. Exits with status 1 on FAIL or no data."""
    checks = materialize(
        run_session_checks(
            run.table("market_ticks"), run.table("market_candles"), run.options.session
        )
    )
    run.deliver(checks.orderBy(checks.session_date.desc(), "bar_interval"))
    return _to_exit_code(checks.selectExpr("bool_and(passed) IS TRUE").first()[0])


def replay(run: Context) -> None:
    """Rebuild the candles between --start and --end from the store's tick lake."""
    options = run.options
    if not options.start:
        raise UsageError("this command needs --start")
    run.deliver(
        maintenance.replay_candles(
            run.store, options.start, options.end or run.now, options.intervals
        )
    )


def compact(run: Context) -> None:
    """Rewrite the candle table without superseded versions. Pause other writers while this runs."""
    maintenance.compact_candles(run.store, run.table("market_candles"))


def merge_files(run: Context) -> None:
    """Compact small files in closed day and month partitions, and list the replaced files, which can then be expired."""
    for path, file_count in maintenance.compact_small_files(
        run.store, run.options.first_open or run.now.date()
    ).items():
        print(f"replaced {file_count} files in {path}")
    run.deliver(maintenance.replaced_files(run.store))


def merge_candles(run: Context) -> None:
    """Upsert the published candles into the candle table. Pause other writers while this runs."""
    messages = run.recorded_messages(OFFICIAL_TOPIC, CALCULATED_TOPIC)
    merged = maintenance.merge_candle_messages(
        run.store, run.table("market_candles"), messages
    )
    run.deliver(merged.groupBy("outcome").count())


def republish(run: Context) -> None:
    """Republish all current candles to their topics."""
    maintenance.republish_candles(run.store, run.table("market_candles"))


def dedup_ticks(run: Context) -> None:
    """Rebuild the deduplicated tick table from the tick archive."""
    run.deliver(maintenance.deduplicate_ticks(run.store, run.table("market_ticks")))


def signals(run: Context) -> None:
    """Publish a rule-based strategy's signals."""
    run.deliver(
        signalling.publish_signals(
            run.store, run.table("market_candles"), run.options.strategy
        )
    )


def orders(run: Context) -> None:
    """Apply the risk rules to the stored signals and publish the orders."""
    tables = (
        run.table(f"market_{name}")
        for name in ("signals", "positions", "trades", "candles")
    )
    decisions = signalling.publish_orders(
        run.store, *tables, RiskLimits(**dict(run.options.limit))
    )
    run.deliver(decisions.groupBy("status", "refusal").count())


def audit_orders(run: Context) -> None:
    """List the orders that don't match their executions."""
    run.deliver(
        reconcile_order_fills(
            run.table("market_orders"), run.table("market_trades")
        ).filter("finding <> 'ok'")
    )


def backtest(run: Context) -> None:
    """Backtest the stored signals on reconciled candles. Outputs the positions and each strategy's performance."""
    rules = TradingRules(
        **{
            field.name: getattr(run.options, field.name)
            for field in fields(TradingRules)
        }
    )
    positions = materialize(
        simulate_positions(
            run.table("market_signals"), run.table("market_candles"), rules
        )
    )
    run.deliver(positions)
    for row in (
        compute_performance(positions, rules).orderBy("strategy").toLocalIterator()
    ):
        print(row.asDict())


def train(run: Context) -> None:
    """Train and save the baseline model, validating it on the bars from --start (default: one day ago)."""
    validation_end = run.options.end or run.now
    examples = build_labelled_examples(
        get_trusted_minute_bars(run.table("market_candles"))
    )
    model_path = signalling.train_model(
        run.store,
        examples,
        run.options.start or validation_end - timedelta(days=1),
        validation_end,
    )
    print(f"saved {model_path}")
    run.deliver(signalling.load_model(run.store, model_path).drop("cells"))


def load(run: Context) -> None:
    """Load a recorded feed and vendor bars in one batch and produce reconciled candles."""
    feed_messages = run.table("feed_messages")
    bars = run.table("fetched_bars")
    print(chains.load_and_reconcile(run.store, feed_messages, bars, run.now).summary)


def catch_up(run: Context) -> None:
    """Process all new feed messages and bars through every stage, and output each watched symbol's feature vector."""
    feed_messages = run.stream("feed_messages")
    bars = run.stream("fetched_bars")
    run.deliver(
        chains.catch_up(run.store, feed_messages, bars, run.watched_symbols(), run.now)
    )


def _to_exit_code(passed: bool) -> int:
    print("PASS" if passed else "FAIL")
    return 0 if passed else 1
