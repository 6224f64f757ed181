"""Read input tables from a directory, each stored as a Parquet file or directory named ``<name>.parquet``."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader

from tickloom.functions.sql import literal, aliased_columns
from tickloom.functions.symbols import parse_symbol_list, normalize_symbol
from tickloom.operators.reuse import broadcast_if_small
from tickloom.schemas import TABLES, Schema, to_ddl

FILES_PER_BATCH = 500


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return rebalance_payloads(
        spark.read.schema(to_ddl(TABLES[name])).parquet(f"{data_dir}/{name}.parquet")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Stream an input table, including both existing files and files added later."""
    reader = file_stream(spark, TABLES[name], files_per_batch)
    # The file source rejects a path to a single file but accepts a glob that matches it.
    return rebalance_payloads(reader.parquet(f"{data_dir}/{name}[.]parquet"))


def file_stream(
    spark: SparkSession, schema: Schema, files_per_batch: int | None
) -> DataStreamReader:
    """Create a reader that takes up to ``files_per_batch`` files per micro-batch, oldest first (``None``: no limit)."""
    reader = spark.readStream.schema(to_ddl(schema))
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def rebalance_payloads(df: DataFrame) -> DataFrame:
    """Repartition JSON messages evenly when the source partitioning would leave cores idle.

    Parsing a message costs far more than shuffling it. Streams are partitioned by message key, so a
    skewed partition may hold most of a micro-batch. Tables with enough input splits are left unchanged.
    """
    if "payload" not in df.columns:
        return df
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if df.isStreaming or 2 * df.rdd.getNumPartitions() <= num_cores:
        return df.repartition("message_id")
    return df


def get_watchlist_symbols(watchlists: DataFrame) -> DataFrame:
    """Return the distinct normalized symbols across all watchlists."""
    return (
        watchlists.select(*aliased_columns(symbol=normalize_symbol("symbol")))
        .filter("symbol <> ''")
        .distinct()
    )


def create_symbols_df(spark: SparkSession, symbols: Iterable[str]) -> DataFrame:
    """Create a DataFrame from an explicit list of symbols, in the same format as ``get_watchlist_symbols``."""
    symbols_expr = parse_symbol_list(literal(",".join(symbols)))
    return spark.range(1, numPartitions=1).select(
        *aliased_columns(symbol=f"explode(array_distinct({symbols_expr}))")
    )


def filter_symbols(df: DataFrame, symbols_df: DataFrame | None) -> DataFrame:
    """Keep rows whose symbol is in ``symbols_df``, or all rows if it is ``None``."""
    return (
        df
        if symbols_df is None
        else df.join(broadcast_if_small(symbols_df), "symbol", "left_semi")
    )
