"""Historical features for every bar, computed without lookahead. Input bars come from ``get_trusted_bars``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.features.indicators import HISTORY_BARS, ema_alpha, with_previous_close
from tickloom.functions.sql import exprs, literal, aliased_columns
from tickloom.market import BAR_KEY, SERIES_KEY
from tickloom.operators.chunks import (
    CHUNK_ROWS,
    WindowTransform,
    apply_chunked_window,
    ordinal,
)
from tickloom.operators.recurrences import add_decayed_sums


def compute_indicator_history(
    bars: DataFrame,
    transform: WindowTransform,
    columns: Sequence[str],
    chunk_rows: int = CHUNK_ROWS,
    history: int = HISTORY_BARS,
    tasks: int | None = None,
) -> DataFrame:
    """Apply an indicator transform and return ``columns`` for every bar except the first in each series."""

    def transform_chunk(chunk: DataFrame, series: str) -> DataFrame:
        return transform(with_previous_close(chunk, series), series)

    indicators = apply_chunked_window(
        bars,
        SERIES_KEY,
        history - 1,
        transform_chunk,
        chunk_rows=max(chunk_rows, history - 1),
        tasks=tasks,
    )
    return indicators.filter("bar_count >= 2").select(*BAR_KEY, *columns)


def macd(bars: DataFrame, fast: int = 12, slow: int = 26, signal: int = 9) -> DataFrame:
    """Compute the MACD line, signal line and histogram over the full history of each series.

    Let ``S(d)`` be the sum of all close-to-close changes, each weighted by ``d ** age``. An EMA with
    decay ``d`` lags the close by ``d * S(d)``, and smoothing ``S(d)`` again with decay ``g`` gives
    ``(1 - g) * (d * S(d) - g * S(g)) / (d - g)``. All outputs therefore follow from three decayed
    sums, computed in a single pass.
    """
    if signal in (fast, slow):
        raise ValueError("the signal period must differ from the other two")
    decays = {
        "fast": 1 - ema_alpha(fast),
        "slow": 1 - ema_alpha(slow),
        "signal": 1 - ema_alpha(signal),
    }
    ema_lags = {name: f"{literal(decay)} * {name}" for name, decay in decays.items()}

    def with_row_number(chunk: DataFrame, series: str) -> DataFrame:
        return with_previous_close(chunk, series).withColumns(
            exprs(place=ordinal([*SERIES_KEY, "_chunk"]))
        )

    def smoothed_ema_lag(name: str) -> str:
        weight = (
            decays[name] * (1 - decays["signal"]) / (decays[name] - decays["signal"])
        )
        return f"{literal(weight)} * ({ema_lags[name]} - {ema_lags['signal']})"

    change_columns = aliased_columns(change="coalesce(close - previous_close, 0D)")
    price_changes = apply_chunked_window(bars, SERIES_KEY, 1, with_row_number).select(
        *BAR_KEY, "place", *change_columns
    )
    return (
        add_decayed_sums(price_changes, SERIES_KEY, "place", "change", **decays)
        .filter(f"place >= {slow}")
        .select(
            *BAR_KEY,
            *aliased_columns(
                macd=f"{ema_lags['slow']} - {ema_lags['fast']}",
                signal_line=f"{smoothed_ema_lag('slow')} - {smoothed_ema_lag('fast')}",
            ),
        )
        .withColumns(exprs(histogram="macd - signal_line"))
    )
