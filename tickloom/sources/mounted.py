"""Write, list and read large numbers of small Parquet files on a local or mounted filesystem.

On these filesystems, Hadoop spawns a ``chmod`` process for every file, checksum and directory unless its native
library is installed, and a single process moves and tracks all files. For small files this overhead far exceeds the
cost of processing the rows. Here Spark shuffles and sorts as usual, but tasks do the file I/O with Arrow, using the
same directory layout as ``partitionBy``.

Functions that run in tasks are nested so they are pickled by value and executors do not need this library installed.
"""

import os
import re
import shutil
import uuid
import zlib
from collections.abc import Iterator, Sequence
from functools import reduce
from itertools import batched, groupby, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tickloom.functions.sql import literal, aliased_columns
from tickloom.operators.reuse import materialize
from tickloom.schemas import Schema, to_ddl
from tickloom.sources.files import escape_glob

# Match Spark's encoding of partition values in directory names, and of directory names in ``_metadata.file_path``.
HIVE_DEFAULT_PARTITION = "__HIVE_DEFAULT_PARTITION__"
PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f\x7f"#%'*/:=?\\\[\]^{]""")
URI_ESCAPE_PATTERN = re.compile(r'[\x01-\x20\x7f"#%<>?\\\[\]^`{|}]')

ARROW_CODECS = {"uncompressed": "none", "lz4_raw": "lz4"}
BATCHES_PER_ROW_GROUP = 16
ROWS_PER_BATCH = 10_000
READ_TASKS_PER_CORE = 2
WRITE_BUFFER_BYTES = 64 * 1024

# Below this row count, building a dictionary for each column takes longer than writing the rows.
DICTIONARY_ENCODING_MIN_ROWS = 500


def write_partitions(
    df: DataFrame,
    base_path: str,
    partition_columns: Sequence[str],
    stats_columns: Sequence[str],
    file_key_columns: Sequence[str] = (),
) -> None:
    """Write one file under ``base_path`` for each group of consecutive rows with the same key.

    The key is ``partition_columns`` plus ``file_key_columns``. These columns are not stored in the files, and the
    input must be sorted by them within partitions. Files are staged first; once all tasks succeed, only those from
    committed task attempts are moved into place. Parquet statistics are written for ``stats_columns``.
    """
    spark = df.sparkSession
    key_exprs = {
        f"_key{index}": f"coalesce(string(`{name}`), '')"
        for index, name in enumerate([*partition_columns, *file_key_columns])
    }
    data_columns = [
        name
        for name in df.columns
        if name not in (*partition_columns, *file_key_columns)
    ]
    codec = spark.conf.get("spark.sql.parquet.compression.codec").lower()
    base_options = {
        "compression": ARROW_CODECS.get(codec, codec),
        "write_statistics": list(stats_columns),
        "store_schema": False,
    }
    staging_dir = f"{base_path}/_staging-{uuid.uuid4().hex}"

    def split_by_key(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[tuple[str, ...], pa.RecordBatch]]:
        for batch in filter(len, batches):
            key_changed = reduce(
                pc.or_,
                (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in key_exprs),
            )
            offsets = [
                0,
                *(index + 1 for index in pc.indices_nonzero(key_changed).to_pylist()),
            ]
            key_values, data_batch = zip(
                *(batch[key].take(offsets).to_pylist() for key in key_exprs)
            ), batch.select(data_columns)
            yield from zip(
                key_values,
                (
                    data_batch[start:end]
                    for start, end in pairwise([*offsets, len(batch)])
                ),
            )

    def stage_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt_id, moves = uuid.uuid4().hex, []
        os.mkdir(f"{staging_dir}/{attempt_id}")
        for file_index, (key_values, chunks) in enumerate(
            groupby(split_by_key(batches), key=lambda item: item[0])
        ):
            file_name = f"part-{file_index:05d}-{attempt_id}.parquet"
            row_groups = map(
                pa.Table.from_batches,
                batched((chunk for _, chunk in chunks), BATCHES_PER_ROW_GROUP),
            )
            row_group = next(row_groups)
            writer_options = {
                "use_dictionary": len(row_group) >= DICTIONARY_ENCODING_MIN_ROWS,
                **base_options,
            }
            with (
                pa.output_stream(
                    f"{staging_dir}/{attempt_id}/{file_name}", None, WRITE_BUFFER_BYTES
                ) as sink,
                pq.ParquetWriter(
                    sink, row_group.schema, write_page_checksum=True, **writer_options
                ) as writer,
            ):
                while row_group is not None:
                    writer.write_table(row_group)
                    row_group = next(row_groups, None)
            escaped_values = (
                PARTITION_ESCAPE_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}", value
                )
                for value in key_values
            )
            partition_path = "/".join(
                f"{column}={value or HIVE_DEFAULT_PARTITION}"
                for column, value in zip(partition_columns, escaped_values)
            )
            moves.append(
                {
                    "staged": f"{attempt_id}/{file_name}",
                    "target": f"{partition_path}/{file_name}",
                }
            )
        if moves:
            yield pa.RecordBatch.from_pylist(moves)

    def commit_file(move: Row) -> None:
        target_path = f"{base_path}/{move.target}"
        os.makedirs(os.path.dirname(target_path), exist_ok=True)
        try:
            os.rename(f"{staging_dir}/{move.staged}", target_path)
        except FileNotFoundError:
            # Another attempt of this task may have already moved the file.
            if not os.path.exists(target_path):
                raise

    os.makedirs(staging_dir)
    try:
        moves_df = df.select(*data_columns, *aliased_columns(**key_exprs)).mapInArrow(
            stage_files, "staged string, target string"
        )
        moves_df.write.parquet(f"file:{staging_dir}/moves")
        spark.read.schema(moves_df.schema).parquet(
            escape_glob(f"file:{staging_dir}/moves")
        ).foreach(commit_file)
    finally:
        shutil.rmtree(staging_dir, ignore_errors=True)
    Path(base_path, "_SUCCESS").touch()


def list_files(spark: SparkSession, base_paths: Sequence[str]) -> DataFrame:
    """List the ``path``, ``length``, ``_folder``, ``_file`` and ``_written_at`` of data files under ``base_paths``.

    Each task walks a subset of the subdirectories. The listing is built from an RDD and has no size estimate, so
    Spark never treats the rows read from it as small enough to broadcast.
    """
    num_tasks = spark.sparkContext.defaultParallelism

    def list_visible_entries(directory: str) -> list[os.DirEntry]:
        try:
            return [
                entry
                for entry in os.scandir(directory)
                if not re.search(r"^[_.]|\._COPYING_$", entry.name)
            ]
        except FileNotFoundError:
            return []

    def walk_files(task_index: int) -> Iterator[tuple]:
        for base_path in base_paths:
            stack = [
                entry
                for entry in list_visible_entries(base_path)
                if zlib.crc32(os.fsencode(entry.name)) % num_tasks == task_index
            ]
            while stack:
                entry = stack.pop()
                if entry.is_dir():
                    stack += list_visible_entries(entry.path)
                    continue
                try:
                    file_stat = entry.stat()
                except FileNotFoundError:
                    # Files replaced by compaction may expire at any time.
                    continue
                relative_path = URI_ESCAPE_PATTERN.sub(
                    lambda match: f"%{ord(match[0]):02X}",
                    entry.path[len(base_path) + 1 :],
                )
                partition_path, separator, file_name = relative_path.rpartition("/")
                yield f"file:{entry.path}", file_stat.st_size, partition_path + separator, file_name, file_stat.st_mtime_ns // 1_000_000

    files_rdd = spark.sparkContext.parallelize(range(num_tasks), num_tasks).flatMap(
        walk_files
    )
    schema_ddl = (
        "path string, length bigint, _folder string, _file string, millis bigint"
    )
    files_df = spark.createDataFrame(files_rdd, schema_ddl, verifySchema=False).where(
        "length > 0"
    )
    return files_df.select(
        "*", *aliased_columns(_written_at="timestamp_millis(millis)")
    ).drop("millis")


def read_files(
    files_df: DataFrame,
    schema: Schema,
    partition_columns: Sequence[str],
    metadata_columns: Sequence[str],
    *,
    dealt: bool = False,
) -> DataFrame:
    """Read the listed files, adding their partition values and the ``metadata_columns`` of ``files_df``.

    Set ``dealt`` if ``files_df`` is already partitioned. Its partitioning is then preserved, so co-located files are
    read by the same task.
    """
    data_schema = StructType.fromDDL(
        to_ddl(
            {
                name: dtype
                for name, dtype in schema.items()
                if name not in partition_columns
            }
        )
    )
    arrow_schema = to_arrow_schema(data_schema)
    partition_exprs = {
        name: _partition_value_expr(len(partition_columns) - depth, schema[name])
        for depth, name in enumerate(partition_columns)
    }
    if not dealt:
        files_df = files_df.repartition(
            READ_TASKS_PER_CORE * files_df.sparkSession.sparkContext.defaultParallelism,
            "path",
        )
    # Checkpointing pins the set of files to read and hides the listing's small size from adaptive query execution.
    snapshot_df = materialize(
        files_df.select("path", *aliased_columns(**partition_exprs), *metadata_columns)
    )

    def read_file(path: str) -> Iterator[pa.RecordBatch]:
        with pa.OSFile(path.removeprefix("file:")) as source:
            parquet_file = pq.ParquetFile(
                source,
                coerce_int96_timestamp_unit="us",
                page_checksum_verification=True,
            )
            for batch in parquet_file.iter_batches(
                ROWS_PER_BATCH, columns=arrow_schema.names, use_threads=False
            ):
                if batch.schema != arrow_schema:
                    columns_by_name = dict(zip(batch.schema.names, batch.columns))
                    batch = pa.record_batch(
                        {
                            name: columns_by_name.get(name, pa.nulls(len(batch)))
                            for name in arrow_schema.names
                        }
                    )
                    batch = batch.cast(arrow_schema)
                yield batch

    def concat_with_metadata(
        batches: list[pa.RecordBatch], file_indices: list[int], listing: pa.RecordBatch
    ) -> pa.RecordBatch:
        metadata = listing.drop_columns("path").take(
            np.repeat(file_indices, [len(batch) for batch in batches])
        )
        return pa.record_batch(
            pa.concat_batches(batches).columns + metadata.columns,
            arrow_schema.names + metadata.schema.names,
        )

    def read_partition(listings: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for listing in listings:
            batches, file_indices, buffered_rows = [], [], 0
            for file_index, path in enumerate(listing["path"].to_pylist()):
                for batch in read_file(path):
                    batches.append(batch)
                    file_indices.append(file_index)
                    buffered_rows += len(batch)
                    if buffered_rows >= ROWS_PER_BATCH:
                        yield concat_with_metadata(batches, file_indices, listing)
                        batches, file_indices, buffered_rows = [], [], 0
            if buffered_rows:
                yield concat_with_metadata(batches, file_indices, listing)

    return snapshot_df.mapInArrow(
        read_partition, StructType([*data_schema, *snapshot_df.drop("path").schema])
    ).select(*schema, *metadata_columns)


def _partition_value_expr(levels_up: int, dtype: str) -> str:
    """Build SQL that parses the partition value from the directory ``levels_up`` levels above the file at ``path``."""
    escaped_value = f"substring_index(split_part(path, '/', {-levels_up - 1}), '=', -1)"
    return f"CAST(url_decode(replace(nullif({escaped_value}, {literal(HIVE_DEFAULT_PARTITION)}), '+', '%2B')) AS {dtype})"
