"""Top-N selection and deduplication per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tickloom.functions.sql import exprs, window_spec


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    limit: int,
    rank_column: str = "recency",
) -> DataFrame:
    """Return the first ``limit`` rows per key, with a 1-based row number in ``rank_column``.

    For limits up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task applies the
    limit before the shuffle, so a hot key shuffles at most ``limit`` rows per task.
    """
    ranked_df = df.withColumns(
        exprs(**{rank_column: f"row_number() OVER ({window_spec(keys, order)})"})
    )
    return ranked_df.filter(f"{rank_column} <= {limit}")


def latest_per_key(
    df: DataFrame, keys: Sequence[str], version_columns: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the row with the highest version. Null versions count as oldest."""
    newest_first = [f"{column} DESC" for column in version_columns]
    return top_n_per_key(df, keys, newest_first, 1, "_rank").drop("_rank")
