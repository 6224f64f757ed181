"""CLI entry point: argument parsing and command dispatch."""

import logging
from argparse import ArgumentParser
from collections.abc import Sequence
from dataclasses import fields
from datetime import date, datetime, timedelta

from tickloom.candles.vendor import DEFAULT_OVERLAP
from tickloom.cli import commands
from tickloom.cli.context import Context, UsageError
from tickloom.features.indicators import HISTORY_BARS
from tickloom.functions.ohlc import DEFAULT_TOLERANCE
from tickloom.functions.sql import as_utc
from tickloom.jobs.reconciling import DEFAULT_LOOKBACK
from tickloom.market import ALLOWED_LATENESS_SECONDS, INTERVAL_MINUTES, LIVE_INTERVALS
from tickloom.plans.catalog import discover_queries
from tickloom.quality.report import DEFAULT_LIMITS
from tickloom.session import build_session
from tickloom.sources.tables import FILES_PER_BATCH
from tickloom.streaming.service import FLUSH_SECONDS
from tickloom.trading.backtest import DEFAULT_RULES
from tickloom.trading.risk import RiskLimits
from tickloom.trading.strategies import STRATEGIES


def instant(text: str) -> datetime:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no time zone."""
    return as_utc(datetime.fromisoformat(text))


def minutes(text: str) -> timedelta:
    """Parse a number of minutes into a ``timedelta``."""
    return timedelta(minutes=float(text))


def risk_limit(text: str) -> tuple[str, float]:
    """Parse ``name=value`` into a ``RiskLimits`` field name and its typed value."""
    name, _, value = text.partition("=")
    field_types = {field.name: field.type for field in fields(RiskLimits)}
    if name not in field_types:
        raise ValueError(f"no limit is called {name}")
    return name, field_types[name](value)


OPTIONS = {
    "--data": {"metavar": "FOLDER", "help": "folder of input tables"},
    "--store": {
        "metavar": "FOLDER",
        "help": "root of the store; also supplies inputs that --data lacks",
    },
    "--kafka": {
        "metavar": "SERVERS",
        "help": "keep topics on these Kafka servers instead of in the store",
    },
    "--starting-offsets": {
        "choices": ("earliest", "latest"),
        "default": "earliest",
        "help": "for a new service",
    },
    "--messages-per-batch": {
        "type": int,
        "help": "most Kafka messages in one micro-batch",
    },
    "--now": {"type": instant, "help": "time of the run; default: the clock"},
    "--output": {
        "metavar": "FOLDER",
        "help": "write the whole result to this new folder as Parquet",
    },
    "--rows": {"type": int, "default": 50, "help": "rows to print without --output"},
    "--symbols": {"nargs": "+", "help": "symbols, separated by spaces or commas"},
    "--interval": {"choices": INTERVAL_MINUTES, "default": "1m"},
    "--intervals": {
        "nargs": "+",
        "choices": INTERVAL_MINUTES,
        "default": LIVE_INTERVALS,
    },
    "--start": {"type": instant, "help": "start of the range, included"},
    "--end": {"type": instant, "help": "end of the range, excluded"},
    "--overlap": {
        "type": minutes,
        "default": DEFAULT_OVERLAP,
        "help": "minutes to fetch again",
    },
    "--lookback": {
        "type": minutes,
        "default": DEFAULT_LOOKBACK,
        "help": "minutes to reconcile",
    },
    "--lateness": {
        "type": int,
        "default": ALLOWED_LATENESS_SECONDS,
        "help": "seconds that a candle waits for ticks",
    },
    "--files-per-batch": {
        "type": int,
        "help": f"most files of a source in one micro-batch; default: {FILES_PER_BATCH}, for the candle builder all",
    },
    "--only-intervals": {
        "nargs": "+",
        "choices": INTERVAL_MINUTES,
        "help": "default: all that are stored",
    },
    "--price-tolerance": {
        "type": float,
        "default": DEFAULT_TOLERANCE.price,
        "help": "amount that prices may differ",
    },
    "--volume-tolerance": {
        "type": float,
        "default": DEFAULT_TOLERANCE.volume,
        "help": "share that volumes may differ",
    },
    "--expected-candles": {
        "type": int,
        "default": DEFAULT_LIMITS.expected_candles,
        "help": "least count to pass",
    },
    "--max-age": {
        "type": int,
        "default": DEFAULT_LIMITS.max_age_minutes,
        "help": "minutes until a symbol is stale",
    },
    "--history": {
        "type": int,
        "default": HISTORY_BARS,
        "help": "bars that a feature looks at",
    },
    "--reconciled-only": {
        "action": "store_true",
        "help": "never fall back to official candles",
    },
    "--session": {
        "type": date.fromisoformat,
        "help": "the UTC date to judge; default: all",
    },
    "--first-open": {
        "type": date.fromisoformat,
        "help": "the first UTC date to leave alone; default: today",
    },
    "--stake": {
        "type": float,
        "default": DEFAULT_RULES.stake,
        "help": "amount put into each position",
    },
    "--stop-loss": {
        "type": float,
        "default": DEFAULT_RULES.stop_loss,
        "help": "share of the entry price",
    },
    "--take-profit": {
        "type": float,
        "default": DEFAULT_RULES.take_profit,
        "help": "share of the entry price",
    },
    "--holding-bars": {
        "type": int,
        "default": DEFAULT_RULES.holding_bars,
        "help": "most candles to hold",
    },
    "--commission": {
        "type": float,
        "default": DEFAULT_RULES.commission,
        "help": "share of each traded amount",
    },
    "--slippage": {
        "type": float,
        "default": DEFAULT_RULES.slippage,
        "help": "share of each traded amount",
    },
    "--flush": {
        "type": int,
        "default": FLUSH_SECONDS,
        "help": "seconds between micro-batches",
    },
    "--once": {"action": "store_true", "help": "process what is waiting and exit"},
    "--market-closed": {
        "action": "store_true",
        "help": "waive the age and latency checks",
    },
    "--limit": {
        "type": risk_limit,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a risk limit",
    },
    "service": {"choices": commands.SERVICES},
    "strategy": {"choices": STRATEGIES},
    "query": {
        "choices": discover_queries(),
        "metavar": "QUERY",
        "help": "one of the names that 'list' prints",
    },
}

COMMON_OPTIONS = (
    "--data",
    "--store",
    "--now",
    "--output",
    "--rows",
    "--kafka",
    "--messages-per-batch",
)
STREAM_OPTIONS = ("--once", "--flush", "--files-per-batch", "--starting-offsets")
TOLERANCE_OPTIONS = ("--price-tolerance", "--volume-tolerance")
QUALITY_OPTIONS = ("--expected-candles", "--max-age")
FEATURE_OPTIONS = ("--history", "--reconciled-only")

COMMANDS = {
    commands.query: ("query", "--start", "--end"),
    commands.serve: (
        "service",
        *STREAM_OPTIONS,
        "--intervals",
        "--lateness",
        *TOLERANCE_OPTIONS,
    ),
    commands.load: (),
    commands.catch_up: ("--symbols", "--files-per-batch"),
    commands.fetch: ("--symbols", "--intervals", "--overlap"),
    commands.backfill: ("--symbols", "--interval", "--start", "--end"),
    commands.reconcile: ("--symbols", "--intervals", "--lookback", *TOLERANCE_OPTIONS),
    commands.reconcile_history: ("--start", "--end", *TOLERANCE_OPTIONS),
    commands.quality: ("--symbols", "--interval", *QUALITY_OPTIONS),
    commands.quality_trend: (),
    commands.features: ("--symbols", "--interval", *FEATURE_OPTIONS),
    commands.backfill_features: ("--symbols", "--only-intervals", "--history"),
    commands.hourly: ("--symbols", "--interval", *QUALITY_OPTIONS, *FEATURE_OPTIONS),
    commands.health: ("--market-closed", "--start", "--end"),
    commands.session_health: ("--session",),
    commands.replay: ("--start", "--end", "--intervals"),
    commands.compact: (),
    commands.merge_files: ("--first-open",),
    commands.merge_candles: (),
    commands.republish: (),
    commands.dedup_ticks: (),
    commands.signals: ("strategy",),
    commands.orders: ("--limit",),
    commands.audit_orders: (),
    commands.backtest: (
        "--stake",
        "--stop-loss",
        "--take-profit",
        "--holding-bars",
        "--commission",
        "--slippage",
    ),
    commands.train: ("--start", "--end"),
}


def build_parser() -> ArgumentParser:
    """Build the argument parser with one subparser per command."""
    parser = ArgumentParser(
        prog="tickloom", description="Market data jobs and services on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    subparsers.add_parser("list", help="Describe the ready-made queries.").set_defaults(
        command=None
    )
    for command, options in COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for option in (*options, *COMMON_OPTIONS):
            subparser.add_argument(option, **OPTIONS[option])
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    parser = build_parser()
    options = parser.parse_args(argv)
    if options.command is None:
        for name, query in discover_queries().items():
            print(f"{name:<30}{query.__doc__}")
        return 0
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tickloom").setLevel(logging.INFO)
    try:
        return options.command(Context(build_session(), options)) or 0
    except UsageError as error:
        parser.error(str(error))
