"""Test helpers for building small input tables and comparing results with their reference SQL."""

import math
import uuid
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tickloom.market import RECONCILED
from tickloom.plans.definitions import load_sql_definition
from tickloom.schemas import TABLES

RELATIVE_TOLERANCE = 1e-9
ABSOLUTE_TOLERANCE = 1e-9
MAX_REPORTED_DIFFERENCES = 5

START = datetime(2026, 1, 5, 15, 0, tzinfo=UTC)

ARROW_TYPES = {
    "string": pa.string(),
    "array<string>": pa.list_(pa.string()),
    "double": pa.float64(),
    "bigint": pa.int64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the named input table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            {column: ARROW_TYPES[dtype] for column, dtype in TABLES[table_name].items()}
        ),
    )


def frame(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    """Build a DataFrame with the named input table's schema."""
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def collect_rows(df: DataFrame, *sort_columns: str) -> list[dict]:
    """Collect a DataFrame as dictionaries with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(column, "ascending") for column in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def at(seconds: float) -> datetime:
    """Return the timestamp ``seconds`` after ``START``."""
    return START + timedelta(seconds=seconds)


def candle(minute: int, close: float = 100.5, **overrides) -> dict:
    """Build a valid, reconciled 1-minute candle row."""
    return {
        "ingest_seq": minute,
        "event_id": f"bar-{minute}",
        "symbol": "TEST",
        "bar_interval": "1m",
        "ts": at(60 * minute),
        "open": close - 0.5,
        "high": close + 0.5,
        "low": close - 1.5,
        "close": close,
        "volume": 1000.0,
        "source": RECONCILED,
        "created_at": at(60 * minute + 5),
        **overrides,
    }


def tick(seconds: float, price: float = 1.0, **overrides) -> dict:
    """Build a tick row with zero ingestion latency."""
    return {
        "symbol": "TEST",
        "ts": at(seconds),
        "ingestion_timestamp": at(seconds),
        "price": price,
        **overrides,
    }


def signal(seconds: int, side: str = "BUY", **overrides) -> dict:
    """Build a signal row with a confidence of 1.0."""
    signal_fields = {
        "strategy": "test",
        "signal": side,
        "confidence": 1.0,
        "price": 1.0,
    }
    return {
        "event_id": f"signal-{seconds}",
        "symbol": "TEST",
        "ts": at(seconds),
        **signal_fields,
        **overrides,
    }


def trade(seconds: int, side: str, quantity: float, price: float, **overrides) -> dict:
    """Build a trade execution row with no commission."""
    trade_fields = {
        "order_id": "order",
        "side": side,
        "quantity": float(quantity),
        "price": float(price),
    }
    return {
        "trade_id": f"trade-{seconds:06d}",
        "symbol": "TEST",
        "ts": at(seconds),
        **trade_fields,
        **overrides,
    }


def write_table(data_dir: Path, table_name: str, rows: list[dict]) -> None:
    """Append the rows to an input table in ``data_dir`` as a new Parquet file."""
    path = data_dir / f"{table_name}.parquet"
    path.mkdir(parents=True, exist_ok=True)
    temp_path = path / f".{uuid.uuid4().hex}.parquet"
    pq.write_table(make_arrow_table(table_name, rows), temp_path)
    temp_path.rename(temp_path.with_name(temp_path.name[1:]))


def connect_duckdb(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table in ``data_dir``."""
    connection = duckdb.connect()
    connection.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = Path(data_dir, f"{name}.parquet")
        if path.exists():
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
    return connection


def assert_matches_reference_sql(
    result_df: DataFrame, query_name: str, data_dir: str | Path
) -> None:
    """Assert that a result matches the query's reference SQL run over the tables in ``data_dir``."""
    with connect_duckdb(str(data_dir)) as connection:
        expected = connection.sql(load_sql_definition(query_name)).to_arrow_table()
    assert expected.num_rows > 0
    differences = diff_tables(result_df.toArrow(), expected)
    assert not differences, "\n".join(differences)


def diff_tables(actual: pa.Table, expected: pa.Table) -> list[str]:
    """List the differences between two tables, ignoring row order and floating-point rounding. Empty if they match."""
    if actual.column_names != expected.column_names:
        return [f"columns {actual.column_names} instead of {expected.column_names}"]
    differences = []
    if actual.num_rows != expected.num_rows:
        differences.append(f"{actual.num_rows} rows instead of {expected.num_rows}")
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        if not all(map(_values_match, actual_row, expected_row)):
            differences.append(f"{actual_row} instead of {expected_row}")
            if len(differences) == MAX_REPORTED_DIFFERENCES:
                break
    return differences


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Return rows sorted by non-float columns first, so that rounding cannot reorder keyed rows."""
    sort_fields = sorted(
        table.schema, key=lambda field: pa.types.is_floating(field.type)
    )
    table = table.sort_by([(field.name, "ascending") for field in sort_fields])
    columns = [
        column.cast(pa.int64()) if pa.types.is_timestamp(column.type) else column
        for column in table.columns
    ]
    return list(zip(*(column.to_pylist() for column in columns), strict=True))


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(
            got, wanted, rel_tol=RELATIVE_TOLERANCE, abs_tol=ABSOLUTE_TOLERANCE
        )
    return got == wanted and type(got) is type(wanted)
