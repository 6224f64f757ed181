"""Running numpy code in Spark tasks, on slices of bounded size."""

import ctypes
import io
import sys
import zipfile
from collections.abc import Callable, Iterator, Mapping, Sequence
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, col, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

from tickloom.session import new_scratch_path
from tickloom.sources import files

SLICE_BYTES = 1 << 20
ROW_OVERHEAD_BYTES = 256

# A batch is held several times over outside the executor's heap: on its way in and out, on both sides.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
MAX_BATCH_BYTES = 4_000_000

PACKAGE_DIR = Path(__file__).parents[1]
PACKAGE_ARCHIVE_NAME = f"{PACKAGE_DIR.name}-sources.zip"

# A result by column name. Each value is an Arrow array, a numpy array or a list.
Columns = Mapping[str, pa.Array | np.ndarray | Sequence]


def prepare_workers(spark: SparkSession) -> None:
    """Make the library available to Python workers, and keep their batches small unless the session says otherwise."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, str(MAX_BATCH_BYTES))
    _distribute_package(spark)


def release_memory() -> None:
    """Give freed memory back to the system. A reused worker would otherwise keep the peak of every job it has run."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def sanitize_text(column: str | Column = "text") -> Column:
    """A text as the operators see it: null is empty, and bytes that aren't UTF-8 are U+FFFD."""
    text = col(column) if isinstance(column, str) else column
    return make_valid_utf8(coalesce(text.cast("string"), lit("")))


def iter_batch_slices(
    columns: Sequence[pa.Array], slice_bytes: int = SLICE_BYTES
) -> Iterator[list[pa.Array]]:
    """Cut a batch into pieces that exceed ``slice_bytes`` by at most one row."""
    sizes = np.full(len(columns[0]), ROW_OVERHEAD_BYTES) + sum(map(_row_bytes, columns))
    firsts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // slice_bytes, prepend=-1)
    )
    for start, end in pairwise([*firsts, len(sizes)]):
        yield [column[start:end] for column in columns]


def sliced_udf(
    function: Callable[..., pa.Array | Columns],
    returns: str,
    slice_bytes: int = SLICE_BYTES,
) -> Callable[..., Column]:
    """A column function that applies ``function`` to slices of its arguments. Several columns become a struct."""
    prepare_workers(SparkSession.active())
    kind = to_arrow_type(DataType.fromDDL(returns))

    def typed(result: pa.Array | Columns) -> pa.Array:
        if isinstance(result, Mapping):
            return pa.record_batch(dict(result), pa.schema(kind)).to_struct_array()
        return result.cast(kind)

    def apply(*columns: pa.Array) -> pa.Array:
        results = [
            typed(function(*piece)) for piece in iter_batch_slices(columns, slice_bytes)
        ]
        release_memory()
        return pa.chunked_array(results, kind).combine_chunks()

    apply.__name__ = function.__name__
    return arrow_udf(apply, returns)


def map_slices(
    rows: DataFrame,
    function: Callable[..., Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Turn each slice of rows into any number of rows. ``function`` gets one Arrow array per column."""
    prepare_workers(rows.sparkSession)
    layout = arrow_schema(schema)

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in iter_batch_slices(batch.columns, slice_bytes):
                yield pa.record_batch(dict(function(*piece)), layout)
            release_memory()

    apply.__name__ = function.__name__
    return rows.mapInArrow(apply, schema)


def map_groups(
    rows: DataFrame,
    keys: Sequence[str],
    function: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Turn each group into any number of rows. The caller has bounded the groups' size."""
    prepare_workers(rows.sparkSession)
    layout = arrow_schema(schema)

    def apply(group: pa.Table) -> pa.Table:
        return pa.table(dict(function(group)), layout)

    apply.__name__ = function.__name__
    return rows.groupBy(*keys).applyInArrow(apply, schema)


def arrow_schema(schema: str) -> pa.Schema:
    """The Arrow form of a list of Spark columns."""
    return to_arrow_schema(DataType.fromDDL(schema))


def _distribute_package(spark: SparkSession) -> None:
    """Send the library's sources to the executors, once, so that it need not be installed there."""
    context = spark.sparkContext
    if not PACKAGE_DIR.is_dir() or any(
        name.endswith(PACKAGE_ARCHIVE_NAME) for name in context.listFiles
    ):
        return
    content = io.BytesIO()
    with zipfile.ZipFile(content, "w", zipfile.ZIP_DEFLATED) as archive:
        for source in PACKAGE_DIR.rglob("*.py"):
            archive.writestr(
                source.relative_to(PACKAGE_DIR.parent).as_posix(), source.read_bytes()
            )
    path = f"{new_scratch_path(spark)}/{PACKAGE_ARCHIVE_NAME}"
    files.create(spark, path, content.getvalue())
    context.addPyFile(path)


def _row_bytes(column: pa.Array) -> np.ndarray | int:
    if pa.types.is_list(column.type):
        return 8 * np.asarray(pc.list_value_length(column).fill_null(0), np.int64)
    if column.type in (pa.string(), pa.binary(), pa.large_string(), pa.large_binary()):
        return np.asarray(pc.binary_length(column).fill_null(0), np.int64)
    return 0
