"""Store a tokenized corpus as a directory of seekable shards sorted by ``doc_id``.

Each task attempt writes its shards under unique names. Only shards from successful attempts are listed in the
manifest, which Spark commits last. A lost executor can therefore leave orphaned files but cannot corrupt the corpus.
"""

import uuid
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tickloom.functions.sql import exprs
from tickloom.llm.shards import FRAME_BYTES, ShardReader, ShardWriter
from tickloom.llm.tasks import (
    arrow_schema,
    prepare_workers,
    release_memory,
    iter_batch_slices,
    sanitize_text,
)
from tickloom.llm.vocabulary import Vocabulary
from tickloom.operators.running import MergeableAggregate, running
from tickloom.sources.files import get_qualified_uri

MANIFEST_SCHEMA = "task int, part int, file string, first_doc_id bigint, last_doc_id bigint, n_docs bigint, n_tokens bigint"
DOCUMENT_SCHEMA = "doc_id bigint, start bigint, n_tokens bigint, ids binary"

MAX_SHARD_TOKENS = 1 << 27
MAX_SHARD_DOCUMENTS = 1 << 19
TASKS_PER_SPAN = 1024


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer_path: str,
    eos_id: int,
    *,
    frame_bytes: int = FRAME_BYTES,
    shard_tokens: int = MAX_SHARD_TOKENS,
) -> None:
    """Tokenize each text, append ``eos_id``, and write the token ids to a new directory accessible to all executors.

    Null text is treated as empty and produces only the EOS token. Rows with a duplicate ``doc_id`` are all written,
    ordered by text. Rows with a null ``doc_id`` are dropped because they could never be looked up. The write fails
    if the directory already contains a manifest.
    """
    spark = docs_df.sparkSession
    prepare_workers(spark)
    vocabulary = Vocabulary(spark, tokenizer_path)
    vocabulary.require_id(eos_id)
    uri = get_qualified_uri(spark, output_dir)
    output_schema = arrow_schema(MANIFEST_SCHEMA)

    def tokenize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[tuple[int, np.ndarray]]:
        for batch in batches:
            for doc_ids, texts in iter_batch_slices(batch.columns):
                token_ids = vocabulary.encoder.encode(texts).each_ending_with(eos_id)
                yield from zip(doc_ids.to_pylist(), token_ids, strict=True)
            release_memory()

    def write_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        partition_id = TaskContext.get().partitionId()
        documents = tokenize_batches(batches)
        for shard_index, first_doc in enumerate(documents):
            shard_path = (
                f"shards/{partition_id:06d}-{shard_index:04d}-{uuid.uuid4().hex}.zst"
            )
            fs.create_dir(f"{root}/shards")
            with fs.open_output_stream(
                f"{root}/{shard_path}", compression=None
            ) as stream:
                writer = ShardWriter(stream, vocabulary.id_type, frame_bytes)
                for doc_id, token_ids in chain([first_doc], documents):
                    writer.add(doc_id, token_ids)
                    if (
                        writer.n_tokens >= shard_tokens
                        or len(writer.documents) >= MAX_SHARD_DOCUMENTS
                    ):
                        break
                writer.finish()
            entry = (
                partition_id,
                shard_index,
                shard_path,
                first_doc[0],
                doc_id,
                len(writer.documents),
                writer.n_tokens,
            )
            yield pa.record_batch([[value] for value in entry], output_schema)

    (
        docs_df.select(col("doc_id").cast("bigint"), sanitize_text().alias("text"))
        .filter("doc_id IS NOT NULL")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_shards, MANIFEST_SCHEMA)
        .write.parquet(f"{output_dir}/manifest")
    )


def read_token_files(
    spark: SparkSession, input_dir: str, doc_ids: Iterable[int] | None = None
) -> DataFrame:
    """Read ``doc_id``, ``start``, ``n_tokens`` and ``ids`` for all documents, or only for those in ``doc_ids``.

    ``start`` is the document's token offset in the corpus, and ``ids`` holds little-endian unsigned 32-bit integers.
    Shards are pruned by ``doc_id`` range, and only frames that hold a requested document are decompressed. Unknown
    ids are ignored. A frame checksum mismatch fails the job.
    """
    prepare_workers(spark)
    uri = get_qualified_uri(spark, input_dir)
    output_schema = arrow_schema(DOCUMENT_SCHEMA)
    requested_ids = (
        None if doc_ids is None else np.unique(np.fromiter(doc_ids, np.int64))
    )

    def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, root = FileSystem.from_uri(uri)
        for entry in chain.from_iterable(batch.to_pylist() for batch in batches):
            ids_in_range = (
                None
                if requested_ids is None
                else _slice_sorted_range(
                    requested_ids, entry["first_doc_id"], entry["last_doc_id"]
                )
            )
            if ids_in_range is not None and not len(ids_in_range):
                continue
            with fs.open_input_file(f"{root}/{entry['file']}") as file:
                reader = ShardReader(file)
                is_requested = (
                    np.full(len(reader.doc_ids), True)
                    if ids_in_range is None
                    else np.isin(reader.doc_ids, ids_in_range)
                )
                for doc_indices, token_ids in reader.read(np.flatnonzero(is_requested)):
                    starts = entry["start"] + reader.starts[doc_indices]
                    yield pa.record_batch(
                        [
                            reader.doc_ids[doc_indices],
                            starts,
                            token_ids.lengths,
                            token_ids.to_bytes("<u4"),
                        ],
                        output_schema,
                    )

    manifest_df = spark.read.schema(MANIFEST_SCHEMA).parquet(f"{input_dir}/manifest")
    running_totals_df = running(
        manifest_df,
        [],
        f"task div {TASKS_PER_SPAN}",
        ["task", "part"],
        end=MergeableAggregate("sum", "n_tokens"),
    )
    shard_offsets_df = running_totals_df.withColumns(exprs(start="end - n_tokens"))
    return shard_offsets_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_shards, DOCUMENT_SCHEMA
    )


def _slice_sorted_range(sorted_ids: np.ndarray, min_id: int, max_id: int) -> np.ndarray:
    return sorted_ids[
        np.searchsorted(sorted_ids, min_id) : np.searchsorted(
            sorted_ids, max_id, side="right"
        )
    ]
