"""Timestamp arithmetic, parsing and formatting. All expressions use UTC, regardless of the session time zone."""

from datetime import datetime

from tickloom.functions.sql import all_of, literal, lookup
from tickloom.market import INTERVAL_MINUTES

# Durations in microseconds, the resolution of a Spark timestamp.
MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

ISO_TIMESTAMP_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d([T ]\d\d:\d\d:\d\d(\.\d{1,6})?(Z|[+-]([01]\d|2[0-3]):[0-5]\d)?)?\z"


def interval_length(interval: str = "bar_interval") -> str:
    """Return the length of a candle interval in microseconds. Unknown intervals default to one minute."""
    return lookup(
        interval,
        {
            name: minutes * MICROS_PER_MINUTE
            for name, minutes in INTERVAL_MINUTES.items()
        },
        MICROS_PER_MINUTE,
    )


def slot(ts: str, width_micros: int | str) -> str:
    """Return the index of the epoch-aligned time bucket containing the timestamp (negative before 1970)."""
    return f"((unix_micros({ts}) - pmod(unix_micros({ts}), {width_micros})) div ({width_micros}))"


def floor_time(ts: str, width_micros: int | str) -> str:
    """Truncate the timestamp to the start of its epoch-aligned time bucket."""
    return (
        f"timestamp_micros(unix_micros({ts}) - pmod(unix_micros({ts}), {width_micros}))"
    )


def add_micros(ts: str, micros: int | str) -> str:
    """Add a duration in microseconds to the timestamp."""
    return f"timestamp_micros(unix_micros({ts}) + {micros})"


def micros_between(start: str, end: str) -> str:
    """Return ``end - start`` in microseconds."""
    return f"(unix_micros({end}) - unix_micros({start}))"


def seconds_between(start: str, end: str) -> str:
    """Return ``end - start`` in fractional seconds."""
    return f"({micros_between(start, end)} / {MICROS_PER_SECOND})"


def minutes_between(start: str, end: str) -> str:
    """Return ``end - start`` in fractional minutes."""
    return f"({micros_between(start, end)} / {MICROS_PER_MINUTE})"


def in_range(ts: str, start: datetime | None, end: datetime | None) -> str:
    """Build the predicate ``start <= ts < end``. A ``None`` bound leaves that side unbounded."""
    conditions = [
        f"{ts} {op} {literal(bound)}"
        for op, bound in ((">=", start), ("<", end))
        if bound
    ]
    return all_of(conditions or ["TRUE"])


def utc_date(ts: str) -> str:
    """Return the UTC date of the timestamp."""
    return f"date_from_unix_date(int({slot(ts, MICROS_PER_DAY)}))"


def utc_month(ts: str) -> str:
    """Return the UTC year and month of the timestamp as a ``yyyyMM`` integer."""
    return f"(year({utc_date(ts)}) * 100 + month({utc_date(ts)}))"


def parse_timestamp(text: str) -> str:
    """Parse an ISO-8601 date or timestamp, assuming UTC if it has no offset. Invalid input yields null."""
    sign = f"substr({text}, -6, 1)"
    offset = f"if({sign} = '-', -1, 1) * (bigint(substr({text}, -5, 2)) * {MICROS_PER_HOUR} + bigint(right({text}, 2)) * {MICROS_PER_MINUTE})"

    def cast_as_utc(ts_text: str, suffix: str = "Z") -> str:
        return f"try_cast(concat({ts_text}, '{suffix}') AS TIMESTAMP)"

    return f"""CASE WHEN NOT {text} RLIKE {literal(ISO_TIMESTAMP_PATTERN)} THEN NULL
                    WHEN endswith({text}, 'Z') THEN {cast_as_utc(text, "")}
                    WHEN length({text}) = 10 THEN {cast_as_utc(text, "T00:00:00Z")}
                    WHEN {sign} NOT IN ('+', '-') THEN {cast_as_utc(text)}
                    ELSE {add_micros(cast_as_utc(f"left({text}, length({text}) - 6)"), f"-{offset}")} END"""


def _time_parts(ts: str) -> tuple[str, str, str]:
    """Return expressions for the hour, minute and second of the timestamp."""
    micros_of_day = f"pmod(unix_micros({ts}), {MICROS_PER_DAY})"
    return (
        f"({micros_of_day} div {MICROS_PER_HOUR})",
        f"({micros_of_day} div {MICROS_PER_MINUTE} % 60)",
        f"({micros_of_day} div {MICROS_PER_SECOND} % 60)",
    )


def format_iso_timestamp(ts: str) -> str:
    """Format the timestamp as ``yyyy-MM-ddTHH:mm:ssZ``, with six fractional digits if the microseconds are nonzero."""
    time_of_day = ", ':', ".join(
        f"lpad(string({part}), 2, '0')" for part in _time_parts(ts)
    )
    micros = f"pmod(unix_micros({ts}), {MICROS_PER_SECOND})"
    fraction = f"if({micros} = 0, '', concat('.', lpad(string({micros}), 6, '0')))"
    return f"concat(string({utc_date(ts)}), 'T', {time_of_day}, {fraction}, 'Z')"


def format_compact_timestamp(ts: str) -> str:
    """Format the timestamp as ``yyyyMMddHHmmss``."""
    hour, minute, second = _time_parts(ts)
    date = f"({utc_month(ts)} * 100L + day({utc_date(ts)}))"
    return f"lpad(string({date} * 1000000 + {hour} * 10000 + {minute} * 100 + {second}), 14, '0')"
