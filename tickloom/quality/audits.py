"""Data quality audits over the full history of the candle store."""

from pyspark.sql import DataFrame

from tickloom.candles.reads import (
    IS_OFFICIAL,
    IS_RECONCILED,
    get_current_candles,
    filter_by_intervals,
    get_version_columns,
)
from tickloom.functions.ohlc import HAS_OHLC_VIOLATION, VIOLATIONS, candles_agree
from tickloom.functions.sql import (
    ROWS_THROUGH_CURRENT,
    exprs,
    literal,
    aliased_columns,
    struct_of,
    window_spec,
)
from tickloom.functions.times import (
    MICROS_PER_DAY,
    MICROS_PER_MINUTE,
    floor_time,
    interval_length,
    micros_between,
    add_micros,
    slot,
)
from tickloom.market import (
    CANDLE_KEY,
    INTERVAL_MINUTES,
    OFFICIAL,
    OHLCV,
    RECONCILED,
    SERIES_KEY,
    SOURCE_SERIES_KEY,
)
from tickloom.operators.reuse import broadcast_if_small
from tickloom.operators.running import MergeableAggregate
from tickloom.operators.spans import (
    SLOTS_PER_SPAN,
    build_slot_bitmaps,
    slot_phase_expr,
    slot_time_expr,
)

INTRADAY_INTERVALS = ("1m", "5m", "15m", "30m", "1h")


def find_bound_violations(candles: DataFrame) -> DataFrame:
    """Return the current candles that violate OHLC constraints, with the names of the violated rules.

    Versions are resolved only for the few keys that have at least one invalid version.
    """
    candidate_keys = broadcast_if_small(
        candles.filter(HAS_OHLC_VIOLATION).select(*CANDLE_KEY).distinct()
    )
    violated_rules = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in VIOLATIONS.items()
    )
    count_expr = " + ".join(f"int({condition})" for condition in VIOLATIONS.values())
    return (
        get_current_candles(candles.join(candidate_keys, list(CANDLE_KEY), "left_semi"))
        .filter(HAS_OHLC_VIOLATION)
        .select(
            *CANDLE_KEY,
            "event_id",
            *aliased_columns(
                violations=f"concat_ws(',', {violated_rules})",
                violation_count=count_expr,
            ),
        )
    )


def audit_candle_keys(candles: DataFrame) -> DataFrame:
    """Summarise the versions of each candle key in a single aggregation.

    Each row has the number of versions (``inserts``) and flags for whether their OHLCV values differ (``revised``),
    the latest versions conflict (``ambiguous``), and the current version violates OHLC constraints (``unsound``).
    """
    ohlcv = struct_of(*OHLCV)
    max_latest_ohlcv = (
        f"max(struct(unix_micros(created_at), {ohlcv} AS content)).content"
    )
    min_latest_ohlcv = (
        f"min(struct(-unix_micros(created_at), {ohlcv} AS content)).content"
    )
    return candles.groupBy(*CANDLE_KEY).agg(
        *aliased_columns(
            inserts="count(*)",
            revised=f"min({ohlcv}) <> max({ohlcv})",
            ambiguous=f"{min_latest_ohlcv} <> {max_latest_ohlcv}",
            unsound=f"max_by({HAS_OHLC_VIOLATION}, {struct_of(*get_version_columns(candles))})",
        )
    )


def count_duplicate_keys(candles: DataFrame) -> DataFrame:
    """Count duplicate rows, revised keys and keys with conflicting latest versions, per series and source."""
    key_audit = audit_candle_keys(candles)
    return key_audit.groupBy(*SOURCE_SERIES_KEY).agg(
        *aliased_columns(
            row_count="sum(inserts)",
            key_count="count(*)",
            duplicates="sum(inserts) - count(*)",
            revised_keys="count_if(revised)",
            ambiguous_keys="count_if(ambiguous)",
            passed="sum(inserts) = count(*)",
        )
    )


def find_gaps(candles: DataFrame) -> DataFrame:
    """Return the gaps between intraday candles of the same UTC day, as time ranges to backfill."""
    interval_micros = interval_length()
    aligned_candles = filter_by_intervals(candles, INTRADAY_INTERVALS).withColumns(
        exprs(ts=floor_time("ts", interval_micros), day=slot("ts", MICROS_PER_DAY))
    )
    series_day_key = [*SOURCE_SERIES_KEY, "day"]
    previous_ts = f"lag(gap_end) OVER ({window_spec(series_day_key, ['gap_end'])})"
    return (
        build_slot_bitmaps(aligned_candles, series_day_key, interval_micros)
        .repartition(*series_day_key)
        .withColumns(exprs(position=f"explode(sequence(0, {SLOTS_PER_SPAN - 1}))"))
        .filter("getbit(_filled, position) = 1")
        .withColumns(exprs(gap_end=slot_time_expr("position", interval_micros)))
        .select(
            *SOURCE_SERIES_KEY,
            *aliased_columns(gap_start=add_micros(previous_ts, interval_micros)),
            "gap_end",
        )
        .filter("gap_start < gap_end")
        .withColumns(
            exprs(
                missing_count=f"{micros_between('gap_start', 'gap_end')} div {interval_micros}"
            )
        )
    )


def audit_source_selection(candles: DataFrame) -> DataFrame:
    """Report which source analytics reads for each series, and how many newer official candles that excludes."""
    interval_micros = interval_length()
    bitmaps = build_slot_bitmaps(candles, SOURCE_SERIES_KEY, interval_micros)
    last_reconciled = (
        candles.filter(IS_RECONCILED)
        .groupBy(*SERIES_KEY)
        .agg(*aliased_columns(last_reconciled="max(ts)"))
    )
    offset = micros_between(slot_time_expr("0", interval_micros), "last_reconciled")
    newer_bitmap = f"shiftright(_filled, if({offset} < 0, 0, int(least({offset} div {interval_micros} + 1, {SLOTS_PER_SPAN}))))"

    def count_slots_expr(bitmap: str, condition: str) -> str:
        return f"coalesce(sum(bit_count({bitmap})) FILTER (WHERE {condition}), 0)"

    source_expr = f"""CASE WHEN bool_or({IS_RECONCILED}) THEN {literal(RECONCILED)}
                      WHEN bool_or({IS_OFFICIAL}) THEN {literal(OFFICIAL)} END"""
    return (
        bitmaps.join(last_reconciled, list(SERIES_KEY), "left")
        .groupBy(*SERIES_KEY)
        .agg(
            *aliased_columns(
                reconciled_candles=count_slots_expr("_filled", IS_RECONCILED),
                raw_candles=count_slots_expr("_filled", IS_OFFICIAL),
                chosen_source=source_expr,
                fallback=f"{source_expr} <=> {literal(OFFICIAL)}",
                latest_ts=f"coalesce(max(last_reconciled), max(_newest) FILTER (WHERE {IS_OFFICIAL}))",
                hidden_newer=count_slots_expr(
                    newer_bitmap, f"{IS_OFFICIAL} AND _newest > last_reconciled"
                ),
            )
        )
    )


def check_interval_consistency(candles: DataFrame, interval: str = "5m") -> DataFrame:
    """Check that each candle of the interval matches the rollup of 1-minute candles from the same source."""
    interval_minutes = INTERVAL_MINUTES[interval]
    interval_candles = get_current_candles(
        filter_by_intervals(candles, [interval])
    ).withColumns(exprs(stored=struct_of(*OHLCV)))
    minute_candles = get_current_candles(filter_by_intervals(candles, ["1m"]))
    verdict = f"""CASE WHEN minute_count < {interval_minutes} THEN 'incomplete'
                       WHEN {candles_agree("stored", "rolled")} THEN 'consistent'
                       ELSE 'inconsistent' END"""
    return (
        _with_minute_rollup(
            interval_candles, minute_candles, interval_minutes * MICROS_PER_MINUTE
        )
        .withColumns(
            exprs(rolled="struct(earliest.open, high, low, latest.close, volume)")
        )
        .select(
            "symbol", "source", "ts", "minute_count", *aliased_columns(verdict=verdict)
        )
    )


def _with_minute_rollup(
    interval_candles: DataFrame, minute_candles: DataFrame, interval_micros: int
) -> DataFrame:
    """Aggregate the 1-minute candles within each interval candle, aligned or not, without a range join.

    A candle covers the rest of the aligned slot in which it starts and, if it is unaligned, the
    beginning of the next. Both parts are computed as running aggregates within a slot.
    """
    aggregates = {
        "minute_count": MergeableAggregate("sum", "1L"),
        "earliest": MergeableAggregate("min", "struct(ts, open)"),
        "high": MergeableAggregate("max", "high"),
        "low": MergeableAggregate("min", "low"),
        "latest": MergeableAggregate("max", "struct(ts, close)"),
        "volume": MergeableAggregate("sum", "volume"),
    }
    boundaries = interval_candles.selectExpr(
        "symbol",
        "source",
        "ts",
        "stored",
        f"stack(2, ts, TRUE, {add_micros('ts', interval_micros)}, FALSE) AS (at, is_start)",
    ).filter(f"is_start OR {slot_phase_expr(interval_micros)} > 0")
    minute_values = minute_candles.select(
        "symbol",
        "source",
        *aliased_columns(
            at="ts", **{name: agg.value for name, agg in aggregates.items()}
        ),
    )
    slot_key = ["symbol", "source", "slot"]
    desc_window, asc_window = (
        window_spec(slot_key, [f"at {direction}", f"isnull(is_start) {direction}"])
        for direction in ("DESC", "ASC")
    )

    def partial_agg_expr(agg_expr: str) -> str:
        suffix_agg, prefix_agg = (
            f"{agg_expr} OVER ({window} {ROWS_THROUGH_CURRENT})"
            for window in (desc_window, asc_window)
        )
        return f"if(is_start, {suffix_agg}, {prefix_agg})"

    return (
        boundaries.withColumns(exprs(minute_count="0L"))
        .unionByName(minute_values, allowMissingColumns=True)
        .withColumns(exprs(slot=slot("at", interval_micros)))
        .withColumns(
            exprs(
                **{
                    name: partial_agg_expr(f"{agg.function}({name})")
                    for name, agg in aggregates.items()
                }
            )
        )
        .filter("is_start IS NOT NULL")
        .groupBy("symbol", "source", "ts")
        .agg(
            *aliased_columns(
                stored="first(stored)",
                **{name: f"{agg.function}({name})" for name, agg in aggregates.items()},
            )
        )
    )
