"""Execution context for CLI commands: parsed options, the store and input tables."""

from argparse import Namespace
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tickloom.functions.ohlc import Tolerance
from tickloom.jobs.analytics import FeatureSettings
from tickloom.quality.report import QualityLimits
from tickloom.sources import files
from tickloom.sources.datasets import Dataset, KeyedTable
from tickloom.sources.store import Store
from tickloom.sources.tables import (
    FILES_PER_BATCH,
    get_watchlist_symbols,
    create_symbols_df,
    read_table,
    stream_table,
)
from tickloom.sources.topics import KafkaTransport, Subscription


class UsageError(Exception):
    """Raised when the command's options are missing or incompatible."""


@dataclass
class Context:
    """Resolves a command's settings and inputs, reading from ``--data`` first and falling back to the store."""

    spark: SparkSession
    options: Namespace

    @cached_property
    def now(self) -> datetime:
        """The run timestamp: ``--now`` if set, otherwise the current UTC time."""
        return self.options.now or datetime.now(UTC)

    @cached_property
    def store(self) -> Store:
        """The store that the command writes to."""
        options = self.options
        if not options.store:
            raise UsageError("this command needs --store")
        if not options.kafka:
            return Store(self.spark, options.store)
        transport = KafkaTransport(
            self.spark, options.kafka, options.messages_per_batch
        )
        return Store(self.spark, options.store, transport)

    @property
    def tolerance(self) -> Tolerance:
        """The price and volume tolerances for comparing candles."""
        return Tolerance(self.options.price_tolerance, self.options.volume_tolerance)

    @property
    def quality_limits(self) -> QualityLimits:
        """The per-symbol thresholds for the data quality report."""
        return QualityLimits(self.options.expected_candles, self.options.max_age)

    @property
    def feature_settings(self) -> FeatureSettings:
        """The lookback length and candle source settings for feature computation."""
        return FeatureSettings(self.options.history, self.options.reconciled_only)

    def table(self, name: str) -> DataFrame:
        """Read an input table as a batch DataFrame."""
        if self._is_given(name):
            return read_table(self.spark, self.options.data, name)
        dataset = self._stored(name)
        return dataset.versions() if isinstance(dataset, KeyedTable) else dataset.read()

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a stream with a bounded micro-batch size."""
        files_per_batch = self.options.files_per_batch or FILES_PER_BATCH
        if self._is_given(name):
            return stream_table(self.spark, self.options.data, name, files_per_batch)
        return self._stored(name).stream(files_per_batch)

    def messages(
        self, *topics: str, usual_files: int | None = FILES_PER_BATCH
    ) -> DataFrame:
        """Return the service's input stream for the given topics. It may also contain other topics."""
        files_per_batch = self.options.files_per_batch or usual_files
        from_latest = self.options.starting_offsets == "latest"
        if self._is_given("topic_messages"):
            if from_latest:
                raise UsageError(
                    "a recorded message log is always read from its beginning"
                )
            return stream_table(
                self.spark, self.options.data, "topic_messages", files_per_batch
            )
        start_position = self.store.starting_point(
            self.options.service.replace("-", "_"), from_latest
        )
        return self.store.topics.stream(
            *topics, subscription=Subscription(files_per_batch, start_position)
        )

    def recorded_messages(self, *topics: str) -> DataFrame:
        """Read the given topics as a batch DataFrame. It may also contain other topics."""
        return (
            self.table("topic_messages")
            if self._is_given("topic_messages")
            else self.store.topics.read(*topics)
        )

    def chosen_symbols(self) -> DataFrame | None:
        """Return the symbols in ``--symbols``, or ``None`` to select all symbols."""
        return (
            create_symbols_df(self.spark, self.options.symbols)
            if self.options.symbols
            else None
        )

    def watched_symbols(self) -> DataFrame:
        """Return the symbols in ``--symbols``, defaulting to the watchlist symbols."""
        symbols_df = self.chosen_symbols()
        return (
            get_watchlist_symbols(self.table("watchlists"))
            if symbols_df is None
            else symbols_df
        )

    def deliver(self, result: DataFrame) -> None:
        """Write the result as Parquet to the new ``--output`` directory, or print its first rows if unset."""
        if self.options.output:
            result.write.parquet(self.options.output)
        else:
            result.show(self.options.rows, truncate=False)

    def _is_given(self, name: str) -> bool:
        return bool(self.options.data) and files.exists(
            self.spark, f"{self.options.data}/{name}.parquet"
        )

    def _stored(self, name: str) -> Dataset | KeyedTable:
        datasets = self.store.inputs() if self.options.store else {}
        if name not in datasets:
            raise UsageError(f"this command needs {name}.parquet in the --data folder")
        return datasets[name]
