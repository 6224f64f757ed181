"""Read a partitioned Parquet directory and compact its small files without deleting any.

    <path>/<partitions>/...                    appended data files
    <path>/_merged/run=<id>/<partitions>/...   compacted files containing the same rows
    <path>/_replaced/run=<id>/                 manifest of the files replaced by the run

A compaction run is committed once its manifest is complete, so an interrupted run has no effect. Readers skip
replaced files, which storage retention policies may then expire. Files appended during a run are not in its
manifest and remain visible.
"""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, reduce
from itertools import chain, islice
from pathlib import Path

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, DataFrameReader, SparkSession

from tickloom.functions.sql import exprs, literal, aliased_columns, is_in
from tickloom.operators.reuse import broadcast_if_small, materialize
from tickloom.schemas import Schema, to_ddl
from tickloom.session import scoped_settings, get_target_task_bytes
from tickloom.sources import files, mounted

MERGED_FILE_BYTES = 256 * 1024 * 1024

# Up to this many top-level partitions, prefer Spark's native scan because it can prune columns and row groups.
SMALL_TABLE_PARTITION_LIMIT = 32

# Adaptive query execution splits oversized partitions in a rebalance, and TIMESTAMP_MICROS is
# needed for timestamp columns to get Parquet statistics.
WRITE_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}
WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}

# Without whole-stage codegen, a sort consumes all its input before the next operator starts. A task that reads,
# sorts and writes files then reuses one Python worker instead of holding two in memory.
MOUNTED_MERGE_SETTINGS = {**WRITE_SETTINGS, "spark.sql.codegen.wholeStage": "false"}

# A row's source file: its relative partition path (encoded as on disk), file name and modification time.
FILE_METADATA_SCHEMA: Schema = {
    "_folder": "string",
    "_file": "string",
    "_written_at": "timestamp",
}
FILE_LISTING_SCHEMA: Schema = {
    "path": "string",
    "length": "bigint",
    **FILE_METADATA_SCHEMA,
}


def conform_to_schema(df: DataFrame, schema: Schema) -> DataFrame:
    """Select and cast the schema's columns, filling missing ones with null and dropping extras."""
    existing_columns = set(df.columns)
    return df.selectExpr(
        *(
            f"CAST({f'`{name}`' if name in existing_columns else 'NULL'} AS {dtype}) AS `{name}`"
            for name, dtype in schema.items()
        )
    )


def create_empty_df(spark: SparkSession, schema: Schema) -> DataFrame:
    """Create an empty DataFrame with the given schema."""
    return conform_to_schema(spark.range(0), schema).limit(0)


@dataclass(frozen=True)
class PartitionedDirectory:
    """A directory of partitioned Parquet files at ``path``.

    ``schema`` includes the partition columns, which ``levels`` lists outermost first. If ``many_folders`` is set and
    the directory is on a local or mounted filesystem, file I/O is delegated to ``sources.mounted``.
    """

    spark: SparkSession
    path: str
    schema: Schema
    levels: Sequence[str]
    many_folders: bool = False

    @cached_property
    def mount(self) -> str | None:
        """The local path of the root directory if tasks should access files directly, otherwise ``None``."""
        return (
            files.get_mounted_path(self.spark, self.path) if self.many_folders else None
        )

    def rows(self, pattern: str = "") -> DataFrame:
        """Read each row once, with the ``FILE_METADATA_SCHEMA`` columns, listing only partitions matching the glob."""
        if not pattern and self._is_wide():
            return self._rows_of(
                self._files("", wide=True).filter("NOT replaced"), wide=True
            )
        if not self._runs():
            return self._scan(self.path, [f"{self.path}/{pattern}"])
        paths_expr = "if(bool_or(replaced), collect_list(path) FILTER (WHERE NOT replaced), array(directory))"
        directories = self._files(pattern).groupBy(
            "run", *aliased_columns(directory="regexp_replace(path, '/[^/]*$', '')")
        )
        return self._rows_of(
            directories.agg(*aliased_columns(paths=paths_expr)).selectExpr(
                "run", "explode(paths) AS path"
            )
        )

    def live_files(self) -> DataFrame:
        """List active files with the ``FILE_LISTING_SCHEMA`` columns and their compaction ``run`` (empty if none)."""
        return self._files("", self._is_wide()).filter("NOT replaced")

    def replaced_files(self) -> DataFrame:
        """Return the ``path`` of every file replaced by compaction and no longer needed by readers."""
        return self._files("", self._is_wide()).filter("replaced").select("path")

    def merge(
        self,
        partition_filter: str,
        sort_columns: Sequence[str],
        file_bytes: int = MERGED_FILE_BYTES,
    ) -> int:
        """Compact each ``_folder`` matching ``partition_filter`` and return the number of files replaced.

        A partition is skipped if it has no more files than its size requires, or no new files since it was compacted.
        """
        wide = self._is_wide()
        files_df = materialize(
            self._files("", wide).filter("NOT replaced").filter(partition_filter)
        )
        partition_stats_df = files_df.groupBy("_folder").agg(
            *aliased_columns(
                _pieces=f"ceil(sum(length) / {file_bytes})",
                crowded="count(*) > _pieces AND bool_or(run = '')",
            )
        )
        fragmented_df = broadcast_if_small(
            partition_stats_df.filter("crowded").drop("crowded")
        )
        replaced_df = files_df.join(fragmented_df, "_folder", "left_semi")
        if replaced_count := replaced_df.count():
            run = f"run={uuid.uuid4().hex}"
            bucketed_df = self._rows_by_piece(replaced_df, fragmented_df, wide)
            compacted_df = bucketed_df.select(*self.schema).sortWithinPartitions(
                *self.levels, *sort_columns
            )
            with scoped_settings(
                self.spark, MOUNTED_MERGE_SETTINGS if wide else WRITE_SETTINGS
            ):
                if self.mount:
                    mounted.write_partitions(
                        compacted_df,
                        f"{self.mount}/_merged/{run}",
                        self.levels,
                        sort_columns,
                    )
                else:
                    compacted_df.write.partitionBy(*self.levels).parquet(
                        f"{self.path}/_merged/{run}"
                    )
            replaced_df.select("_folder", "_file").write.options(
                **WRITE_OPTIONS
            ).parquet(f"{self.path}/_replaced/{run}")
        return replaced_count

    def _rows_by_piece(
        self, files_df: DataFrame, bucket_counts_df: DataFrame, wide: bool
    ) -> DataFrame:
        """Read the listed files, hashing each directory into ``_pieces`` buckets that never span Spark partitions.

        Buckets consist of whole files, so when tasks read files directly only the listing is shuffled, not the rows.
        """
        min_tasks = files_df.selectExpr(
            f"ceil(sum(length) / {get_target_task_bytes(self.spark)})"
        ).first()[0]
        num_tasks = max(
            min_tasks, int(self.spark.conf.get("spark.sql.shuffle.partitions"))
        )

        def repartition_by_bucket(df: DataFrame) -> DataFrame:
            bucketed_df = df.join(bucket_counts_df, "_folder").withColumns(
                exprs(_piece="pmod(xxhash64(_file), _pieces)")
            )
            return bucketed_df.repartition(num_tasks, "_folder", "_piece")

        return (
            self._rows_of(repartition_by_bucket(files_df), wide, dealt=True)
            if wide
            else repartition_by_bucket(self._rows_of(files_df))
        )

    def _runs(self) -> list[str]:
        return [
            entry.path.split("/")[-2]
            for entry in files.glob_entries(
                self.spark, f"{self.path}/_replaced/*/_SUCCESS"
            )
        ]

    def _is_wide(self) -> bool:
        """Return whether the directory is mounted and has enough partitions for tasks to list and read it directly."""
        if not self.mount:
            return False
        root = Path(self.mount)
        pattern = f"{self.levels[0]}=*"
        return any(
            islice(
                chain(root.glob(pattern), root.glob(f"_merged/run=*/{pattern}")),
                SMALL_TABLE_PARTITION_LIMIT,
                None,
            )
        )

    def _files(self, pattern: str, wide: bool = False) -> DataFrame:
        """List appended and compacted files with a ``replaced`` flag, using one snapshot of the committed runs."""
        runs = self._runs()
        if wide:
            files_df = mounted.list_files(
                self.spark,
                [self.mount, *(f"{self.mount}/_merged/{run}" for run in runs)],
            )
        else:
            reader = self.spark.read.format("binaryFile").option(
                "recursiveFileLookup", True
            )
            appended_df, compacted_df = (
                self._load(reader, [f"{root}/{pattern}"], FILE_LISTING_SCHEMA).select(
                    *FILE_LISTING_SCHEMA
                )
                for root in (self.path, f"{self.path}/_merged/run=*")
            )
            files_df = appended_df.union(compacted_df)
        manifest_reader = self.spark.read.schema("_folder string, _file string")
        replaced_df = manifest_reader.parquet(
            *(f"{self.path}/_replaced/{run}" for run in runs)
        ).withColumns(exprs(replaced="TRUE"))
        run_expr = f"regexp_extract(path, {literal(r'/_merged/(run=\w+)/')}, 1)"
        return (
            files_df.join(replaced_df, ["_folder", "_file"], "left")
            .withColumns(exprs(run=run_expr, replaced="replaced IS TRUE"))
            .filter(is_in("run", ["", *runs]))
        )

    def _rows_of(
        self, files_df: DataFrame, wide: bool = False, *, dealt: bool = False
    ) -> DataFrame:
        """Read the listed files and directories. Spark's native scan always needs the paths on the driver."""
        if wide:
            return mounted.read_files(
                files_df,
                self.schema,
                self.levels,
                list(FILE_METADATA_SCHEMA),
                dealt=dealt,
            )
        paths_by_base: dict[str, list[str]] = {}
        for path, run in files_df.select("path", "run").collect():
            paths_by_base.setdefault(
                f"{self.path}/_merged" if run else self.path, []
            ).append(files.escape_glob(path))
        output_schema = {**self.schema, **FILE_METADATA_SCHEMA}
        scans = (
            self._scan(base_path, paths).select(*output_schema)
            for base_path, paths in paths_by_base.items()
        )
        return reduce(
            DataFrame.union, scans, create_empty_df(self.spark, output_schema)
        )

    def _scan(self, base_path: str, paths: list[str]) -> DataFrame:
        reader = (
            self.spark.read.format("parquet")
            .schema(to_ddl(self.schema))
            .option("basePath", base_path)
        )
        return self._load(reader, paths, {**self.schema, **FILE_METADATA_SCHEMA})

    def _load(
        self, reader: DataFrameReader, paths: list[str], fallback_schema: Schema
    ) -> DataFrame:
        if not files.exists(self.spark, self.path):
            return create_empty_df(self.spark, fallback_schema)
        metadata_columns = aliased_columns(
            _folder=f"regexp_extract(_metadata.file_path, '/((?:[^/]+/){{{len(self.levels)}}})[^/]+$', 1)",
            _file="_metadata.file_name",
            _written_at="_metadata.file_modification_time",
        )
        # By default Spark starts one listing task per directory; one per core is enough.
        parallelism = str(self.spark.sparkContext.defaultParallelism)
        try:
            with scoped_settings(
                self.spark,
                {
                    "spark.sql.sources.parallelPartitionDiscovery.parallelism": parallelism
                },
            ):
                return reader.load(paths).select("*", *metadata_columns)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return create_empty_df(self.spark, fallback_schema)
