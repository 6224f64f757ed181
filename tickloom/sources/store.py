"""Storage layout for all job output under a single root directory."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tickloom import schemas
from tickloom.functions.sql import exprs
from tickloom.market import (
    CANDLE_KEY,
    CANDLE_VERSION_COLUMNS,
    SNAPSHOT_VERSION_COLUMNS,
    TICK_DEDUP_KEY,
)
from tickloom.schemas import Schema
from tickloom.session import new_scratch_path
from tickloom.sources import files
from tickloom.sources.datasets import Dataset, KeyedTable, month_partitioning
from tickloom.sources.lake import (
    CANDLE_PARTITIONS,
    CANDLE_PREFIXES,
    DAY_PARTITIONS,
    TICK_PREFIX,
    LakeDataset,
)
from tickloom.sources.topics import FileTransport, TopicTransport

# Archived records keep their source message ID to distinguish a resent payload from a retried write.
LINEAGE_SCHEMA: Schema = {"message_id": "bigint"}


class Store:
    """The topics, data lake, tables, models and streaming checkpoints of one deployment."""

    def __init__(
        self, spark: SparkSession, root: str, topics: TopicTransport | None = None
    ) -> None:
        self.spark = spark
        self.root = root
        self.checkpoints = f"{root}/checkpoints"
        self.topics = topics or FileTransport(spark, f"{root}/topics")
        self.tick_lake = LakeDataset(
            spark,
            f"{root}/lake",
            TICK_PREFIX,
            {**schemas.TICKS, **LINEAGE_SCHEMA},
            DAY_PARTITIONS,
        )
        self.ticks = self.log("ticks", {**schemas.TICKS, **LINEAGE_SCHEMA})
        self.signals = self.log("signals", {**schemas.SIGNALS, **LINEAGE_SCHEMA})
        self.orders = self.log("orders", schemas.ORDERS)
        self.trades = self.log("trades", {**schemas.TRADES, **LINEAGE_SCHEMA})
        self.positions = KeyedTable(
            spark,
            f"{root}/tables/positions",
            schemas.POSITIONS,
            ["symbol"],
            SNAPSHOT_VERSION_COLUMNS,
        )
        self.features = self.log("features", schemas.FEATURES)
        self.unique_ticks = self.table(
            "unique_ticks", {**schemas.TICKS, "copies": "bigint"}, TICK_DEDUP_KEY, "ts"
        )
        self.candles = KeyedTable(
            spark,
            f"{root}/tables/candles",
            schemas.CANDLE_VERSIONS,
            CANDLE_KEY,
            CANDLE_VERSION_COLUMNS,
            "ts",
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the session's shared scratch directory."""
        return cls(spark, new_scratch_path(spark))

    def inputs(self) -> dict[str, Dataset | KeyedTable]:
        """Map input table names to the stored tables that can be used in their place."""
        return {
            "market_ticks": self.ticks,
            "market_candles": self.candles,
            "market_features": self.features,
            "market_signals": self.signals,
            "market_orders": self.orders,
            "market_trades": self.trades,
            "market_positions": self.positions,
        }

    def starting_point(self, service_name: str, from_latest: bool) -> datetime | None:
        """Return the time from which a service consumes its topics, or ``None`` to start at the earliest message.

        The starting point is fixed by the service's first run.
        """
        marker_path = f"{self.checkpoints}/{service_name}.since"
        if from_latest and not files.exists(
            self.spark, f"{self.checkpoints}/{{{service_name},{service_name}.since}}"
        ):
            files.create(self.spark, marker_path)
        return next(
            (
                entry.modified_at
                for entry in files.glob_entries(self.spark, marker_path)
            ),
            None,
        )

    def candle_lake(self, source: str) -> LakeDataset:
        """Return the lake dataset for candles from the given source."""
        schema = {**schemas.CANDLES, **LINEAGE_SCHEMA}
        return LakeDataset(
            self.spark,
            f"{self.root}/lake",
            CANDLE_PREFIXES[source],
            schema,
            CANDLE_PARTITIONS,
        )

    def lake_areas(self) -> list[LakeDataset]:
        """Return all lake datasets."""
        return [self.tick_lake, *map(self.candle_lake, CANDLE_PREFIXES)]

    def monthly_logs(self) -> list[Dataset]:
        """Return the append-only tables that services and scheduled jobs continually add files to."""
        return [self.ticks, self.signals, self.orders, self.trades, self.features]

    def log(self, name: str, schema: Schema, time_column: str = "ts") -> Dataset:
        """Return an append-only table of per-symbol records, partitioned by month."""
        path = f"{self.root}/tables/{name}"
        sort_columns = ("symbol", time_column)
        return Dataset(
            self.spark,
            path,
            schema,
            month_partitioning(time_column),
            sort_columns,
            time_column=time_column,
        )

    def table(
        self,
        name: str,
        schema: Schema,
        key_columns: Sequence[str],
        time_column: str | None = None,
    ) -> KeyedTable:
        """Return a last-write-wins keyed table, partitioned by month if ``time_column`` is given."""
        return KeyedTable(
            self.spark,
            f"{self.root}/tables/{name}",
            schema,
            key_columns,
            time_column=time_column,
        )

    def import_candles(self, candles: DataFrame) -> None:
        """Overwrite the candle table with ``candles``. Later writes take precedence when ``created_at`` is tied."""
        self.candles.replace(
            candles
            if "revision" in candles.columns
            else candles.withColumns(exprs(revision="NULL"))
        )
