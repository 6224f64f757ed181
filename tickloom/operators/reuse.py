"""Checkpointing, caching and broadcast helpers that avoid recomputation."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tickloom.session import new_scratch_path, get_checkpoint_dir

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024
FIXED_WIDTH_TYPES = ("boolean", "int", "bigint", "double", "date", "timestamp")


def materialize(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint the DataFrame to shared storage, so that it survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage as Parquet and read it back.

    Unlike a checkpoint, Parquet supports column pruning and gives Spark the actual size instead of an
    estimate that grows with every join in a loop.
    """
    scratch_path = new_scratch_path(rows.sparkSession)
    rows.write.parquet(scratch_path, compression="zstd")
    return rows.sparkSession.read.schema(rows.schema).parquet(scratch_path)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache the DataFrame within a ``with`` block. Lineage is preserved, so lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def broadcast_if_small(
    rows: DataFrame, limit_bytes: int = BROADCAST_LIMIT_BYTES
) -> DataFrame:
    """Materialize one side of a join and add a broadcast hint if its measured size is within the limit.

    Spark overestimates the size of an aggregate of a large table, and shuffles the other side before runtime
    statistics correct it. Measuring first avoids that shuffle. Above the limit, a shuffle join is used.
    """
    materialized_df = materialize(rows)
    variable_width_columns = [
        name for name, dtype in materialized_df.dtypes if dtype not in FIXED_WIDTH_TYPES
    ]
    length_exprs = [
        f"coalesce(octet_length(string(`{name}`)), 0)"
        for name in variable_width_columns
    ]
    row_bytes = " + ".join(
        [f"{8 * (len(materialized_df.columns) + 1)}L", *length_exprs]
    )
    total_bytes = materialized_df.selectExpr(f"coalesce(sum({row_bytes}), 0)").first()[
        0
    ]
    return broadcast(materialized_df) if total_bytes <= limit_bytes else materialized_df


def evaluate_once(rows: DataFrame, **expressions: str) -> DataFrame:
    """Add expensive columns, such as parsed JSON, so that each is evaluated only once per row.

    The optimizer inlines an ordinary column's expression into every filter that references it.
    Emitting the columns from a generator prevents that inlining.
    """
    computed_df = rows.selectExpr(
        "*", *(f"{sql} AS `_once_{name}`" for name, sql in expressions.items())
    )
    struct_fields = ", ".join(f"`_once_{name}` AS `{name}`" for name in expressions)
    temp_columns = ", ".join(f"`_once_{name}`" for name in expressions)
    return computed_df.selectExpr(
        f"* EXCEPT ({temp_columns})", f"inline(array(struct({struct_fields})))"
    )
