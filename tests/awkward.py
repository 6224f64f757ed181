"""Generate small input tables with a high rate of edge cases.

All data, including the malformed JSON, is synthetic. Values are sampled from short lists, so
ties, duplicates and exact boundary values are frequent.
"""

import json
import random
from datetime import UTC, datetime, timedelta, timezone
from pathlib import Path

from tests.support import write_table
from tickloom.features.indicators import FEATURE_NAMES
from tickloom.market import CALCULATED, OFFICIAL, RECONCILED
from tickloom.plans.snapshot import NOW

NAN, INF = float("nan"), float("inf")
UNIX_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
BASE_MIDNIGHT = datetime(2026, 11, 3, tzinfo=UTC)

SYMBOLS = ("SPY", "SPY", "SPY", "QQQ", "0050", "1E3", "A.B-C")
EDGE_CASE_SYMBOLS = ("spy", " SPY", "SPY\n", "", "A/B=%41", "ÄÖ", "X" * 300)
TIMESTAMP_STRINGS = (
    "2026-11-03",
    "2026-11-03 19:58:00",
    "2026-11-01T01:30:00",
    "1969-12-31T23:58:30.5Z",
    "1970-01-01T00:00:00Z",
    "1500-02-28T10:00:00+14:00",
    "2026-02-30T10:00:00Z",
    "2026-11-03T24:00:00Z",
    "2026-11-03T19:58Z",
    "2026-11-03T19:58:00.1234567Z",
    "2026-11-03T19:58:00Z\n",
    "2026-11-03Z",
    "2026-11-3",
    "now",
    "",
)
INVALID_VALUES = (
    None,
    "",
    "7",
    "MAYBE",
    7,
    -1,
    -0.0,
    1.5,
    1e300,
    10**30,
    True,
    [],
    {},
    {"a": [1]},
    "1e999",
)
PAYLOAD_MUTATORS = (
    lambda text: None,
    lambda text: "",
    lambda text: "null",
    lambda text: text[:-1],
    lambda text: f"[{text}]",
    lambda text: f"{text} x",
    lambda text: f"{text}{text}",
    lambda text: f"{text},{text}",
    lambda text: f'{text},{{"0":0}}]',
    lambda text: f" \n{text}\t\r\n",
    lambda text: text.replace('"', "'"),
    lambda text: text.replace("symbol", "symbo\\u006c"),
    lambda text: text[:-1] + ",}",
    lambda text: text[:-1] + ', "x": NaN}',
    lambda text: text[:-1] + ', "x": [-1e999]}',
    lambda text: text[:-1] + ', "x": 1e-999}',
    lambda text: text[:-1] + f', "x": {"9" * 310}}}',
    lambda text: text[:-1] + ', "x": 1, "x": 1}',
    lambda text: text[:-1] + ', "x": {"y": 1, "y": 2}}',
    lambda text: text[:-1] + ', "Price": 1, "é,": 2, "": 3}',
)


class EdgeCaseTableGenerator:
    """Generate rows for each input table. ``non_finite`` also injects NaN and infinities into numeric columns."""

    def __init__(self, seed: int, non_finite: bool = False) -> None:
        self.random = random.Random(seed)
        self.non_finite = non_finite

    def write(self, output_dir: Path) -> str:
        """Write all tables to ``output_dir`` and return its path."""
        row_generators = {
            "feed_messages": self.frames,
            "topic_messages": self.messages,
            "fetched_bars": self.bars,
            "watchlists": self.watchlists,
            "backfill_requests": self.requests,
            "market_ticks": self.ticks,
            "market_candles": self.candles,
            "market_features": self.features,
            "market_signals": self.signals,
            "market_orders": self.orders,
            "market_trades": self.trades,
            "market_positions": self.positions,
            "account_limits": self.accounts,
        }
        for table_name, generate_rows in row_generators.items():
            rows = generate_rows()
            self.random.shuffle(rows)
            write_table(output_dir, table_name, rows)
        return str(output_dir)

    def pick(self, *choices):
        return self.random.choice(choices)

    def rarely(self, probability: float = 0.1) -> bool:
        return self.random.random() < probability

    def number(self, *choices: float) -> float:
        return (
            self.pick(NAN, INF, -INF, 1e300)
            if self.non_finite and self.rarely(0.02)
            else self.pick(*choices)
        )

    def symbol(self) -> str:
        return self.pick(*(EDGE_CASE_SYMBOLS if self.rarely() else SYMBOLS))

    def price(self) -> float:
        if self.rarely(0.04):
            return self.pick(0.0, -3.0, 130.0, 900.0, 1e5)
        return self.number(100.0, 100.01, 100.02, 99.4)

    def moment(self) -> datetime:
        if self.rarely(0.03):
            return UNIX_EPOCH + timedelta(seconds=self.pick(-3700, -0.5, 0, 61))
        anchor = self.pick(
            NOW, NOW, BASE_MIDNIGHT + timedelta(minutes=10), NOW - timedelta(days=4)
        )
        return anchor - timedelta(
            seconds=10 * self.random.randrange(150),
            microseconds=self.pick(0, 0, 0, 1, 500_000),
        )

    def time_text(self, ts: datetime) -> str:
        if self.rarely():
            return self.pick(*TIMESTAMP_STRINGS)
        tz = timezone(timedelta(minutes=self.pick(0, 0, -300, 330)))
        return (
            ts.astimezone(tz)
            .isoformat(self.pick("T", " "))
            .replace("+00:00", self.pick("Z", "", "+00:00"))
        )

    def bar_start(self) -> datetime:
        return self.moment().replace(second=self.pick(0, 0, 0, 0, 7), microsecond=0)

    def bar_numbers(self, close: float) -> dict:
        return {
            "open": close + self.pick(0, 0, 0.01, -0.05),
            "high": close + self.number(0.1, 0.1, 0.1, 0.11, -0.2),
            "low": close - self.number(0.1, 0.1, 0.1, 0.11, -0.2),
            "close": close,
            "volume": self.number(100.0, 100.0, 95.0, 94.0, 0.0, -400.0),
        }

    def payload(self, fields: dict) -> str | None:
        names = list(fields)
        self.random.shuffle(names)
        fuzzed = {
            name: self.pick(*INVALID_VALUES) if self.rarely(0.02) else fields[name]
            for name in names
        }
        text = json.dumps(
            {name: value for name, value in fuzzed.items() if not self.rarely(0.01)}
        )
        return self.pick(*PAYLOAD_MUTATORS)(text) if self.rarely() else text

    def with_copies(self, rows: list[dict]) -> list[dict]:
        return rows + self.random.choices(rows, k=len(rows) // 8)

    def numbered(self, id_column: str, rows: list[dict]) -> list[dict]:
        row_ids = self.random.sample(range(-50, 10 * len(rows)), len(rows))
        return [
            {**row, id_column: row_id}
            for row, row_id in zip(rows, row_ids, strict=True)
        ]

    def frames(self) -> list[dict]:
        rows = []
        for _ in range(600):
            millis = int(self.moment().timestamp() * 1000)
            edge_case_times = (
                f"{millis}.25",
                millis + 0.5,
                f"{millis}.",
                "1e3",
                1e3,
                " 5",
                -0.0001,
                253402300800000,
                "0" * 40,
            )
            fields = {
                self.pick("id", "id", "symbol"): self.symbol()[:20],
                self.pick("symbol", "exchange"): self.symbol()[:20],
                "time": (
                    self.pick(*edge_case_times)
                    if self.rarely(0.2)
                    else self.pick(millis, str(millis))
                ),
                "price": self.pick(100, 100.01, 99.4, 0),
                "volume": self.pick(None, 50, 45),
                self.pick("bid", "ask"): self.pick(None, 99.5),
            }
            rows.append({"received_at": self.moment(), "payload": self.payload(fields)})
        return self.numbered("message_id", self.with_copies(rows))

    def messages(self) -> list[dict]:
        rows = []
        for _ in range(1500):
            topic, fields = self.message()
            published_at = self.moment()
            if topic == "market.ticks":
                fields["timestamp"] = self.time_text(
                    published_at - timedelta(seconds=self.pick(0, 5, 70, 400))
                )
            rows.append(
                {
                    "topic": topic,
                    "payload": self.payload(fields),
                    "published_at": published_at,
                }
            )
        return self.numbered("message_id", self.with_copies(rows))

    def message(self) -> tuple[str, dict]:
        symbol = self.symbol()[:20]
        ts = self.time_text(self.moment())
        price = self.pick(100, 100.01, 100.02, 0)
        common = {"symbol": symbol, "timestamp": ts}
        order = {
            **common,
            "order_id": "o",
            "side": self.pick("BUY", "SELL"),
            "quantity": 1,
        }
        tick = {
            **common,
            "event_id": "e",
            "ingestion_timestamp": ts,
            "price": price,
            "source": "s",
        }
        candle = {
            "event_id": self.pick("a", "b"),
            "symbol": self.pick("SPY", "0050", symbol),
            "interval": self.pick("1m", "1m", "5m", "1d"),
            "timestamp": self.time_text(
                NOW - timedelta(minutes=self.random.randrange(12))
            ),
            **dict.fromkeys(("open", "high", "low", "close"), price),
            "volume": self.pick(100, 95, 94),
            "source": self.pick(OFFICIAL, CALCULATED),
            "created_at": self.time_text(NOW + timedelta(seconds=self.pick(-1, 0, 1))),
            **self.pick({}, {"reconciliation_status": "matched"}),
        }
        signal = {
            **common,
            "event_id": "e",
            "strategy": 'é"\\',
            "signal": "HOLD",
            "price": price,
        }
        position = {
            "quantity": -1,
            "average_entry_price": 1,
            "current_price": 0,
            "unrealized_pnl": -1,
        }
        return self.pick(
            *[("market.ticks", {**tick, "volume": self.pick(None, 0, 5)})] * 4,
            *[
                (f"market.candles{suffix}", candle)
                for suffix in (".raw", ".raw", ".calculated", ".calculated", "X")
            ],
            (
                "market.signals",
                {
                    **signal,
                    "confidence": self.pick(0, 1, 1.01),
                    "features": {"a": {"b": None}},
                },
            ),
            (
                "market.orders",
                {
                    **order,
                    "order_type": "STOP",
                    "status": "FILLED",
                    "limit_price": None,
                    "strategy": "",
                },
            ),
            (
                "market.trades",
                {**order, "trade_id": "t", "price": price, "commission": None},
            ),
            ("market.positions", {**position, "symbol": symbol, "updated_at": ts}),
            (
                "market.errors",
                {
                    "timestamp": ts,
                    "reason": self.pick("a", "A", "a ", ""),
                    "original": {"reason": "x"},
                },
            ),
        )

    def bars(self) -> list[dict]:
        rows = []
        for _ in range(700):
            ohlcv = self.bar_numbers(self.price())
            rows.append(
                {
                    "symbol": self.symbol()[:20],
                    "bar_interval": self.pick("1m", "1m", "5m", "1d", "2m"),
                    "bar_time": (
                        None if self.rarely(0.02) else self.time_text(self.bar_start())
                    ),
                    **{
                        name: self.pick(None, NAN, INF) if self.rarely(0.02) else value
                        for name, value in ohlcv.items()
                    },
                    "fetched_at": NOW - timedelta(minutes=self.pick(0, 1)),
                }
            )
        return self.numbered("bar_id", rows)

    def watchlists(self) -> list[dict]:
        raw_symbols = (
            "spy",
            "\tSPY\v",
            "0050",
            "a.b-c",
            "äö",
            "straße",
            " QQQ",
            "GONE",
            " ",
            "",
            None,
        )
        return [
            {"list_name": name, "symbol": symbol}
            for name in ("a", "b")
            for symbol in raw_symbols
        ]

    def requests(self) -> list[dict]:
        symbol_lists = (None, "", " ,", "spy, SPY,,qqq\n", "0050,äö,GONE", "SPY")
        rows = [
            {
                **{
                    f"symbols_{origin}": self.pick(*symbol_lists)
                    for origin in ("param", "variable", "default")
                },
                "bar_interval": self.pick(None, "1m", "5m", "1h", "1d", "2m", ""),
                "start_date": self.pick(
                    None,
                    "x",
                    "2026-10-20T20:00:00Z",
                    "2025-01-01",
                    self.bar_start().isoformat(),
                ),
                "end_date": self.pick(None, "", " ", self.bar_start().isoformat()),
                "requested_at": NOW,
            }
            for _ in range(80)
        ]
        return self.numbered("request_id", rows)

    def ticks(self) -> list[dict]:
        rows = []
        for _ in range(1500):
            ts = self.moment()
            rows.append(
                {
                    "event_id": self.pick("a", "b"),
                    "symbol": self.symbol(),
                    "ts": ts,
                    "ingestion_timestamp": ts
                    + timedelta(seconds=self.pick(0, 0, 0.25, -1, 5, 10, 20, 70, 4000)),
                    "price": self.price(),
                    "volume": self.number(None, 0.0, 50.0),
                    "bid": self.pick(None, 99.0, 98.0),
                    "ask": self.pick(None, 101.0),
                    "source": self.pick("s", "t"),
                }
            )
        return self.with_copies(rows)

    def candles(self) -> list[dict]:
        rows = []
        for symbol in dict.fromkeys((*SYMBOLS, *EDGE_CASE_SYMBOLS)):
            for interval, minutes in (("1m", 1), ("5m", 5), ("1d", 1440), ("2m", 2)):
                sources = self.random.sample(
                    [OFFICIAL, CALCULATED, RECONCILED, "other"], 3
                )
                close = 100.0
                for anchor in (
                    UNIX_EPOCH + timedelta(minutes=3),
                    BASE_MIDNIGHT + timedelta(minutes=20),
                    NOW,
                ):
                    bar_counts = (
                        (0, 1, 12)
                        if minutes > 1
                        else (45, 70) if symbol == "SPY" else (1, 8, 45, 70)
                    )
                    for bars_ago in reversed(range(self.pick(*bar_counts))):
                        close = round(close + self.pick(0, 0, 0.3, -0.3), 2)
                        ts = anchor - timedelta(
                            minutes=bars_ago * minutes,
                            seconds=7 if self.rarely(0.05) else 0,
                        )
                        rows += [
                            self.candle(symbol, interval, ts, source, close)
                            for source in sources
                            if not self.rarely()
                        ]
        revised = self.random.choices(rows, k=len(rows) // 4)
        rows += [
            self.candle(
                row["symbol"],
                row["bar_interval"],
                row["ts"],
                row["source"],
                row["close"],
            )
            for row in revised
        ]
        return self.numbered("ingest_seq", self.with_copies(rows))

    def candle(
        self, symbol: str, interval: str, ts: datetime, source: str, close: float
    ) -> dict:
        return {
            "event_id": "" if self.rarely() else f"{ts:%H%M}",
            "symbol": symbol,
            "bar_interval": interval,
            "ts": ts,
            **self.bar_numbers(
                self.pick(0.0, -5.0) if self.rarely(0.02) else self.number(close)
            ),
            "source": source,
            "created_at": NOW + timedelta(microseconds=self.pick(-1500, 0, 1)),
            "reconciliation_status": self.pick(None, "matched"),
        }

    def features(self) -> list[dict]:
        rows = []
        for _ in range(900):
            ts = NOW - timedelta(minutes=self.pick(1, 2, 20, 6000))
            rows.append(
                {
                    "symbol": self.symbol(),
                    "ts": ts,
                    "bar_interval": self.pick("1m", "1m", "5m", "2m"),
                    "feature_name": self.pick(*FEATURE_NAMES, "VWAP", "é"),
                    "feature_value": self.pick(1.0, 2.0, 0.0, -7.5, NAN, INF, -INF),
                    "computed_at": ts + timedelta(seconds=self.pick(-600, 59, 60, 300)),
                }
            )
        return self.with_copies(rows)

    def signals(self) -> list[dict]:
        rows = [
            {
                "event_id": f"s{i}",
                "symbol": self.symbol(),
                "ts": self.moment(),
                "strategy": self.pick("a", "a", "é", ""),
                "signal": self.pick("BUY", "BUY", "SELL", "SELL", "HOLD", "buy"),
                "confidence": self.number(0.0, 0.5, 1.0),
                "price": self.price(),
                "features": "{}",
                "created_at": NOW,
            }
            for i in range(500)
        ]
        unpriced_signal = {
            **rows[0],
            "event_id": "unpriced",
            "symbol": "UNQUOTED",
            "signal": "BUY",
            "price": 0.0,
        }
        return [*self.with_copies(rows), unpriced_signal]

    def orders(self) -> list[dict]:
        rows = [
            {
                "order_id": f"o{self.random.randrange(200)}",
                "symbol": self.symbol(),
                "ts": self.moment(),
                "side": self.pick("BUY", "BUY", "SELL", "HOLD"),
                "quantity": self.number(0.0, 0.3, 1.0, 5.0),
                "order_type": "MARKET",
                "status": self.pick("FILLED", "PENDING"),
                "strategy": self.pick("a", "é", ""),
            }
            for _ in range(350)
        ]
        return self.numbered("ingest_seq", self.with_copies(rows))

    def trades(self) -> list[dict]:
        rows = [
            {
                "trade_id": f"t{i}",
                "order_id": f"o{self.random.randrange(220)}",
                "symbol": "UNQUOTED" if self.rarely() else self.symbol(),
                "ts": self.moment(),
                "side": self.pick("BUY", "BUY", "SELL", "SELL", "sell"),
                "quantity": self.number(0.1, 0.2, 0.3, 0.1 + 0.2, 1.0, 0.0, -1.0),
                "price": self.price(),
                "commission": self.number(None, 0.25),
            }
            for i in range(500)
        ]
        return self.with_copies(rows)

    def positions(self) -> list[dict]:
        rows = [
            {
                "symbol": self.symbol(),
                "quantity": self.number(0.0, 10.0, -2.5, 1e6),
                "average_entry_price": 100.0,
                "current_price": self.price(),
                "unrealized_pnl": 0.0,
                "updated_at": self.moment(),
            }
            for _ in range(200)
        ]
        return self.numbered("ingest_seq", self.with_copies(rows))

    def accounts(self) -> list[dict]:
        rows = [
            {
                "symbols": self.pick(
                    None,
                    [],
                    [None, ""],
                    *([self.symbol() for _ in range(n)] for n in (1, 4, 9)),
                ),
                "capital": self.number(50.0, 1e4, 1e6),
                "order_fraction": self.pick(0.0, 0.05, 0.5),
                **{
                    name: self.pick(None, 0.0, 900.0, 1e6)
                    for name in ("max_position_value", "max_exposure")
                },
                **{
                    name: self.pick(None, 0, 3, 60)
                    for name in ("max_open_positions", "max_daily_orders")
                },
                "max_daily_loss": self.pick(None, 0.0, 25.0),
                "cooldown_seconds": self.pick(None, 0, 60),
            }
            for _ in range(40)
        ]
        return self.numbered("account_id", rows)
