"""Event-time windows whose bounds are ordinary columns."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tickloom.functions.times import MICROS_PER_SECOND


def clamp_to_initial_watermark(ts: str) -> str:
    """Return a SQL expression that clamps ``ts`` to no earlier than one second after the initial watermark (the Unix epoch)."""
    return f"greatest({ts}, timestamp_micros({MICROS_PER_SECOND}))"


def with_closing_time(
    df: DataFrame, window_end: str, event_time_column: str
) -> DataFrame:
    """Add ``closes_at``, a grouping column that finalizes its group once the watermark passes ``window_end``.

    Like ``window``, it inherits the watermark metadata of ``event_time_column``. Unlike ``window``, it
    allows the window length to vary by row and retains timestamps before 1970.
    """
    closes_at = expr(clamp_to_initial_watermark(window_end)).alias(
        "closes_at", metadata=df.schema[event_time_column].metadata
    )
    return df.select("*", closes_at)
