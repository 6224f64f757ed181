"""Parquet storage with a fixed schema: append-only datasets and keyed tables with upserts."""

import re
import secrets
import time
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from tickloom.functions.sql import (
    all_of,
    any_of,
    exprs,
    literal,
    aliased_columns,
    struct_of,
    window_spec,
)
from tickloom.functions.times import in_range, utc_month
from tickloom.operators.ranking import latest_per_key
from tickloom.operators.reuse import broadcast_if_small
from tickloom.schemas import Schema
from tickloom.session import scoped_settings, estimate_rows_per_task
from tickloom.sources import files, mounted
from tickloom.sources.folders import (
    FILE_METADATA_SCHEMA,
    WRITE_OPTIONS,
    WRITE_SETTINGS,
    PartitionedDirectory,
    conform_to_schema,
    create_empty_df,
)
from tickloom.sources.tables import FILES_PER_BATCH, file_stream

MONTH_COLUMN = "store_month"

# A lookup uses one time range predicate for each of its latest months, and a single range for all older months.
MAX_FILTER_RANGES = 16

# Rebalance before a write if tasks would, on average, produce more files or fewer rows per file than this.
FILES_PER_TASK = 4
ROWS_PER_FILE = 1_000


def month_partitioning(time_column: str = "ts") -> dict[str, str]:
    """Return the partition spec for a table partitioned by UTC month."""
    return {MONTH_COLUMN: utc_month(time_column)}


def filter_time_range(
    df: DataFrame, start: datetime | None, end: datetime | None, time_column: str = "ts"
) -> DataFrame:
    """Filter to the half-open range ``[start, end)``, pruning month partitions outside it."""
    df = df.filter(in_range(time_column, start, end))
    if MONTH_COLUMN in df.columns:
        for op, bound in ((">=", start), ("<=", end)):
            if bound:
                df = df.filter(f"{MONTH_COLUMN} {op} {utc_month(literal(bound))}")
    return df


@dataclass(frozen=True)
class Dataset:
    """An append-only Parquet dataset that supports one writer at a time.

    ``folders`` maps partition columns to their SQL expressions. Rows are sorted by ``order`` within
    each file, so that Parquet statistics allow data skipping. Each partition's rows are salted across
    up to ``lanes`` tasks, or more if those tasks get too large. Retries deduplicate on the ``identity``
    columns, or on all columns if there are none. ``time_column`` is used to prune lookups.
    ``many_folders`` indicates that the partition count grows with the data, so most files are small.
    """

    spark: SparkSession
    path: str
    schema: Schema
    folders: Mapping[str, str] = field(default_factory=dict)
    order: Sequence[str] = ()
    lanes: int = 64
    identity: Sequence[str] = ()
    settings: Mapping[str, str] = field(default_factory=dict)
    time_column: str | None = None
    many_folders: bool = False

    @cached_property
    def tree(self) -> PartitionedDirectory:
        """The partitioned directory that holds the dataset's files."""
        empty_df = create_empty_df(self.spark, self.schema).withColumns(
            exprs(**self.folders)
        )
        return PartitionedDirectory(
            self.spark,
            self.path,
            dict(empty_df.dtypes),
            list(self.folders),
            self.many_folders,
        )

    def append(
        self,
        df: DataFrame,
        retry_since: datetime | None = None,
        *,
        file_key: str | None = None,
        materialized: bool = False,
    ) -> None:
        """Append rows. When retrying an attempt started at ``retry_since``, skip the rows it already wrote.

        Rows with different values of the ``file_key`` expression never share a file. A ``materialized`` input is cheap
        to profile, and is written without a shuffle if its current partitioning already yields well-sized files.
        """
        df = (
            self.missing(df, retry_since)
            if retry_since
            else conform_to_schema(df, self.schema)
        )
        with_partition_cols = df.withColumns(exprs(**self.folders))
        if mount := self.tree.mount:
            output_df = (
                self._by_file(df, file_key)
                if file_key
                else self._in_lanes(with_partition_cols, materialized)
            )
            with scoped_settings(df.sparkSession, {**WRITE_SETTINGS, **self.settings}):
                mounted.write_partitions(
                    output_df,
                    mount,
                    list(self.folders),
                    self.order,
                    ["_key"] if file_key else [],
                )
            return
        output_df = (
            self._kept_apart(with_partition_cols, file_key)
            if file_key
            else self._in_lanes(with_partition_cols, materialized)
        )
        # Use a unique staging directory; sharing one would commit files left behind by a crashed write.
        options = {
            **WRITE_OPTIONS,
            "mapreduce.job.application.attempt.id": secrets.randbelow(2**31 - 1) + 1,
        }
        with scoped_settings(df.sparkSession, {**WRITE_SETTINGS, **self.settings}):
            output_df.write.options(**options).partitionBy(*self.folders).mode(
                "append"
            ).parquet(self.path)

    def exists(self) -> bool:
        """Return whether the dataset has ever been written to."""
        return files.exists(self.spark, self.path)

    def read(self, pattern: str = "") -> DataFrame:
        """Read all partitions, or those matching ``pattern``, with partition columns. Empty before the first write."""
        return self.tree.rows(pattern).drop(*FILE_METADATA_SCHEMA)

    def around(self, df: DataFrame, glob_prefix: str = "") -> DataFrame:
        """Read the stored rows in the partitions and time ranges of ``df``, with the ``FILE_METADATA_SCHEMA`` columns.

        No other partition is listed. ``glob_prefix`` matches directory levels above the dataset's own partitions.
        """
        # Spark escapes special characters in partition directory names, so match them with a wildcard.
        segment_exprs = (
            f"'{name}=' || regexp_replace({sql}, '[^A-Za-z0-9._~-]+', '*')"
            for name, sql in self.folders.items()
        )
        time_expr = self.time_column or "timestamp_micros(0)"
        month_stats_df = df.groupBy(*aliased_columns(month=utc_month(time_expr))).agg(
            *aliased_columns(
                folders=f"collect_set(concat_ws('/', array({', '.join(segment_exprs)})))",
                first=f"min(unix_micros({time_expr}))",
                last=f"max(unix_micros({time_expr}))",
            )
        )
        month_stats = month_stats_df.collect() if self.exists() else []
        if not month_stats:
            return create_empty_df(
                self.spark, {**self.tree.schema, **FILE_METADATA_SCHEMA}
            )
        partition_globs = ",".join(
            {partition for row in month_stats for partition in row.folders}
        )
        stored_df = self.tree.rows(
            glob_prefix + (partition_globs and f"{{{partition_globs}}}")
        )
        return stored_df.filter(
            _in_any_range_expr(
                time_expr, [(row.first, row.last) for row in month_stats if row.month]
            )
        )

    def missing(self, df: DataFrame, since: datetime) -> DataFrame:
        """Return the rows of ``df`` that were not written at or after ``since``.

        Rows are matched on ``identity`` if it is set. Otherwise each stored row cancels one identical input row.
        """
        df = conform_to_schema(df, self.schema)
        if not self.exists():
            return df
        written_df = conform_to_schema(
            self.around(df).filter(f"_written_at >= {literal(since)}"), self.schema
        )
        if not self.identity:
            return df.exceptAll(written_df)
        join_key = exprs(_identity=struct_of(*self.identity))
        return (
            df.withColumns(join_key)
            .join(written_df.withColumns(join_key), "_identity", "anti")
            .drop("_identity")
        )

    def stream(self, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
        """Stream all existing and future appends. Compacted files are not reprocessed."""
        reader = file_stream(self.spark, self.schema, files_per_batch)
        return reader.parquet(f"{self.path}/*=*", recursiveFileLookup=True)

    def merge_months(self, cutoff_date: date) -> int:
        """Compact small files in the months that end before ``cutoff_date``. Return the number of files replaced."""
        month_expr = (
            f"try_cast(regexp_extract(_folder, '{MONTH_COLUMN}=([0-9]+)', 1) AS INT)"
        )
        return self.tree.merge(
            f"{month_expr} < {cutoff_date.year * 100 + cutoff_date.month}", self.order
        )

    def _in_lanes(self, df: DataFrame, materialized: bool) -> DataFrame:
        if not self.order:
            return df
        if not (materialized and self._is_well_spread(df)):
            salt = exprs(_lane=f"pmod(xxhash64(*), {self.lanes})")
            df = (
                df.withColumns(salt)
                .hint("rebalance", *self.folders, "_lane")
                .drop("_lane")
            )
        return df.sortWithinPartitions(*self.folders, *self.order)

    def _is_well_spread(self, df: DataFrame) -> bool:
        """Return whether every Spark partition is small enough to sort and a write would avoid many small files."""
        file_row_counts = df.groupBy(
            *aliased_columns(task="spark_partition_id()"), *self.folders
        ).count()
        task_stats = file_row_counts.groupBy("task").agg(
            *aliased_columns(records="sum(count)", files="count(*)")
        )
        conditions = (
            f"max(records) <= {estimate_rows_per_task(df.sparkSession)}",
            f"count(*) <= {self.lanes} OR avg(files) <= {FILES_PER_TASK}",
            f"sum(records) >= {ROWS_PER_FILE} * sum(files)",
        )
        return bool(task_stats.selectExpr(all_of(conditions)).first()[0])

    def _by_file(self, df: DataFrame, file_key: str) -> DataFrame:
        """Repartition by partition columns and file key, deriving those columns after the shuffle to keep it small."""
        file_columns = exprs(**self.folders, _key=file_key)
        return (
            df.repartition(*file_columns.values())
            .withColumns(file_columns)
            .sortWithinPartitions(*file_columns, *self.order)
        )

    def _kept_apart(self, df: DataFrame, file_key: str) -> DataFrame:
        """Repartition so that each file key is written to its own file.

        Spark writes one file per task and output partition, so a partition's keys are numbered and
        assigned to consecutive tasks.
        """
        keyed_df = df.withColumns(exprs(_key=file_key))
        file_columns = [*self.folders, "_key"]
        row_number = f"row_number() OVER ({window_spec(list(self.folders), ['_key'])})"
        numbered_keys = broadcast_if_small(
            keyed_df.select(*file_columns)
            .distinct()
            .withColumns(exprs(_number=row_number))
        )
        shuffle_partitions = self.spark.conf.get("spark.sql.shuffle.partitions")
        num_tasks = numbered_keys.selectExpr(
            f"greatest(max(_number), {shuffle_partitions})"
        ).first()[0]
        task_id = expr(
            f"int(pmod(bigint(hash({', '.join(self.folders)})) + _number, {num_tasks}))"
        )
        repartitioned_df = (
            keyed_df.join(numbered_keys, file_columns)
            .repartitionById(num_tasks, task_id)
            .select(*df.columns)
        )
        return repartitioned_df.sortWithinPartitions(*self.folders, *self.order)


@dataclass(frozen=True)
class KeyedTable:
    """A merge-on-read table with one current row per key. Writes append versions and reads deduplicate them.

    This makes upserts idempotent and their cost independent of the table size. ``version`` lists the
    columns that order a key's versions; the ``revision`` column defaults to the write time unless
    the input provides it. Each writer has its own directory, so jobs can write concurrently.

    ``replace`` and ``compact`` write a new generation, which becomes visible to readers only once complete.
    Writers must be paused while they run. Older generations are left to the storage retention policy.
    """

    spark: SparkSession
    path: str
    schema: Schema
    key: Sequence[str]
    version: Sequence[str] = ("revision",)
    time_column: str | None = None

    def upsert(
        self, df: DataFrame, writer: str = "main", *, materialized: bool = False
    ) -> None:
        """Append rows as new versions of their keys. See ``Dataset.append`` for ``materialized``."""
        dataset = self._dataset(f"generation={self._generation()}/writer={writer}")
        dataset.append(_with_revision(df), materialized=materialized)

    def replace(self, df: DataFrame) -> None:
        """Atomically replace the table's contents with ``df``."""
        next_generation = max(self._generations(""), default=0) + 1
        self._dataset(f"generation={next_generation}/writer=base").append(
            _with_revision(df)
        )

    def compact(self) -> None:
        """Rewrite the table without its superseded versions."""
        self.replace(self._current(self.versions()))

    def is_fragmented(self) -> bool:
        """Return whether compaction is due: upserts have added at least as many files as the last rewrite produced."""
        generation_path = f"{self.path}/generation={self._generation()}"
        file_glob = "*/*.parquet" if self.time_column else "*.parquet"
        base_count, total_count = (
            len(
                files.glob_entries(
                    self.spark, f"{generation_path}/writer={writer}/{file_glob}"
                )
            )
            for writer in ("base", "*")
        )
        return total_count >= 2 * base_count

    def exists(self) -> bool:
        """Return whether the table has ever been written to."""
        return files.exists(self.spark, self.path)

    def version_log(self) -> Dataset:
        """Return the current generation as a dataset, for reading only."""
        return self._dataset(f"generation={self._generation()}")

    def versions(self) -> DataFrame:
        """Return all stored versions without deduplication."""
        return self.version_log().read().drop("writer")

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        return self._current(self.versions()).select(*self.schema)

    def stream(self, files_per_batch: int | None = FILES_PER_BATCH) -> DataFrame:
        """Stream all versions from the current generation onwards. A rewrite emits the current rows again."""
        versions = self._dataset("generation=*").stream(files_per_batch)
        generation_expr = "int(regexp_extract(_metadata.file_path, '.*/generation=([0-9]+)/writer=', 1))"
        return versions.filter(f"{generation_expr} >= {self._generation()}")

    def versions_of(self, keys: DataFrame) -> DataFrame:
        """Return all versions that match a row of ``keys``, reading only the months and time ranges it covers."""
        version_log = self.version_log()
        candidates = (
            version_log.around(keys, "writer=*/")
            if self.time_column
            else version_log.read()
        )
        return candidates.join(keys, keys.columns, "left_semi").select(
            *version_log.schema
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return the current row for each given key, including its ``revision``."""
        return self._current(self.versions_of(keys))

    def _current(self, versions: DataFrame) -> DataFrame:
        return latest_per_key(versions, self.key, self.version)

    def _dataset(self, subdir: str) -> Dataset:
        partitioning = month_partitioning(self.time_column) if self.time_column else {}
        schema = {**self.schema, "revision": "bigint"}
        return Dataset(
            self.spark,
            f"{self.path}/{subdir}",
            schema,
            partitioning,
            self.key,
            time_column=self.time_column,
        )

    def _generations(self, glob_suffix: str) -> list[int]:
        entries = files.glob_entries(
            self.spark, f"{self.path}/generation=*{glob_suffix}"
        )
        return [
            int(re.findall(r"generation=(\d+)", entry.path)[-1]) for entry in entries
        ]

    def _generation(self) -> int:
        return max(self._generations("/writer=base/_SUCCESS"), default=0)


def _with_revision(df: DataFrame) -> DataFrame:
    return (
        df
        if "revision" in df.columns
        else df.withColumns(exprs(revision=literal(time.time_ns())))
    )


def _in_any_range_expr(time_expr: str, ranges: list[tuple[int, int]]) -> str:
    """Build a predicate that matches null timestamps and those in any disjoint, closed range of epoch microseconds.

    Older ranges beyond ``MAX_FILTER_RANGES`` are merged into one, so timestamps between them also match.
    """
    ranges = sorted(ranges)
    if len(ranges) > MAX_FILTER_RANGES:
        ranges[:-MAX_FILTER_RANGES] = [
            (ranges[0][0], ranges[-MAX_FILTER_RANGES - 1][1])
        ]
    predicates = (
        f"{time_expr} BETWEEN timestamp_micros({start}) AND timestamp_micros({end})"
        for start, end in ranges
    )
    return any_of([f"{time_expr} IS NULL", *predicates])
