"""Read and write shards of token ids in the Zstandard seekable format.

    frame 0 | frame 1 | ... | document index | seek table

Each frame is compressed independently and holds whole documents. The index and the seek table are skippable frames,
so ``zstd -d`` outputs only the raw token ids. The seek table stores each frame's compressed size, decompressed size
and content checksum.
"""

import struct
from collections.abc import Iterator
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import xxhash
import zstandard

from tickloom.llm.ragged import RaggedArray, concat_ranges

# Magic numbers and binary layouts for the seekable format and the index, which uses an unused skippable-frame magic.
SEEK_TABLE_MAGIC = 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
INDEX_MAGIC = 0x184D2A51
CHECKSUM_FLAG = 0x80
SKIPPABLE_HEADER = struct.Struct("<II")
FOOTER = struct.Struct("<IBI")
INDEX_HEADER = struct.Struct("<IB")
FRAME_ENTRY_DTYPE = np.dtype(
    [("compressed", "<u4"), ("size", "<u4"), ("checksum", "<u4")]
)
DOCUMENT_ENTRY_DTYPE = np.dtype([("doc_id", "<i8"), ("n_tokens", "<u4")])

FRAME_BYTES = 64 << 10


class CorruptShardError(OSError):
    """Raised when a shard is truncated, cannot be decompressed or fails checksum validation."""


class ShardWriter:
    """Writes documents to a stream, flushing a frame at the first document boundary at or past ``frame_bytes``."""

    def __init__(
        self, stream: BinaryIO, token_dtype: np.dtype, frame_bytes: int = FRAME_BYTES
    ) -> None:
        self._stream = stream
        self._id_type = token_dtype
        self._frame_bytes = frame_bytes
        self._compressor = zstandard.ZstdCompressor(level=3)
        self._pending = bytearray()
        self._frames: list[tuple[int, int, int]] = []
        self.documents: list[tuple[int, int]] = []
        self.n_tokens = 0

    def add(self, doc_id: int, token_ids: np.ndarray) -> None:
        """Append one document."""
        self.documents.append((doc_id, len(token_ids)))
        self.n_tokens += len(token_ids)
        self._pending += token_ids.astype(self._id_type, copy=False).tobytes()
        if len(self._pending) >= self._frame_bytes:
            self._end_frame()

    def finish(self) -> None:
        """Flush the last frame, then write the document index and the seek table."""
        if self._pending:
            self._end_frame()
        index_entries = np.array(self.documents, DOCUMENT_ENTRY_DTYPE).tobytes()
        itemsize = self._id_type.itemsize
        index = _pack_skippable_frame(
            INDEX_MAGIC,
            INDEX_HEADER.pack(_compute_checksum(index_entries, seed=itemsize), itemsize)
            + index_entries,
        )
        seek_table = np.array(
            [*self._frames, (len(index), 0, _compute_checksum(b""))], FRAME_ENTRY_DTYPE
        )
        footer = FOOTER.pack(len(seek_table), CHECKSUM_FLAG, SEEKABLE_MAGIC)
        self._stream.write(
            index
            + _pack_skippable_frame(SEEK_TABLE_MAGIC, seek_table.tobytes() + footer)
        )

    def _end_frame(self) -> None:
        compressed = self._compressor.compress(self._pending)
        self._stream.write(compressed)
        self._frames.append(
            (len(compressed), len(self._pending), _compute_checksum(self._pending))
        )
        self._pending = bytearray()


class ShardReader:
    """Loads a shard's seek table and index on open, then reads only the frames that hold requested documents."""

    def __init__(self, file: pa.NativeFile) -> None:
        self._file = file
        self._frames = self._read_seek_table()
        self._frame_places = np.concatenate(
            [[0], np.cumsum(self._frames["compressed"], dtype=np.int64)]
        )
        index = self._read_stored(len(self._frames) - 1)[SKIPPABLE_HEADER.size :]
        checksum, itemsize = INDEX_HEADER.unpack_from(index)
        if _compute_checksum(index[INDEX_HEADER.size :], seed=itemsize) != checksum:
            raise CorruptShardError("the document index fails its checksum")
        index_entries = np.frombuffer(
            index, DOCUMENT_ENTRY_DTYPE, offset=INDEX_HEADER.size
        )
        self._id_type = np.dtype(f"<u{itemsize}")
        self._frame_starts = np.concatenate(
            [[0], np.cumsum(self._frames["size"], dtype=np.int64) // itemsize]
        )
        self.doc_ids = index_entries["doc_id"].astype(np.int64)
        self.lengths = index_entries["n_tokens"].astype(np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths

    def read(self, doc_indices: np.ndarray) -> Iterator[tuple[np.ndarray, RaggedArray]]:
        """Yield the requested documents' indices and token ids per frame. ``doc_indices`` must be sorted ascending."""
        frame_indices = (
            np.searchsorted(self._frame_starts, self.starts[doc_indices], side="right")
            - 1
        )
        unique_frames, counts = np.unique_counts(frame_indices)
        for frame_index, frame_docs in zip(
            unique_frames, RaggedArray.of_lengths(doc_indices, counts), strict=True
        ):
            token_indices = concat_ranges(
                self.starts[frame_docs] - self._frame_starts[frame_index],
                self.lengths[frame_docs],
            )
            yield frame_docs, RaggedArray.of_lengths(
                self._read_frame(frame_index)[token_indices], self.lengths[frame_docs]
            )

    def _read_seek_table(self) -> np.ndarray:
        footer_offset = self._file.size() - FOOTER.size
        num_frames, _, magic = (
            FOOTER.unpack(self._file.read_at(FOOTER.size, footer_offset))
            if footer_offset > 0
            else (0, 0, 0)
        )
        table_offset = footer_offset - num_frames * FRAME_ENTRY_DTYPE.itemsize
        if magic != SEEKABLE_MAGIC or table_offset < 0:
            raise CorruptShardError("the file doesn't end with a seek table")
        seek_table = np.frombuffer(
            self._file.read_at(footer_offset - table_offset, table_offset),
            FRAME_ENTRY_DTYPE,
        )
        if (
            seek_table["compressed"].sum(dtype=np.int64)
            != table_offset - SKIPPABLE_HEADER.size
        ):
            raise CorruptShardError("the seek table doesn't fit the size of the file")
        return seek_table

    def _read_stored(self, frame_index: int) -> bytes:
        return self._file.read_at(
            int(self._frames["compressed"][frame_index]),
            int(self._frame_places[frame_index]),
        )

    def _read_frame(self, frame_index: int) -> np.ndarray:
        try:
            content = zstandard.decompress(self._read_stored(frame_index))
        except zstandard.ZstdError as error:
            raise CorruptShardError(
                f"frame {frame_index} can't be decompressed"
            ) from error
        if _compute_checksum(content) != self._frames["checksum"][frame_index]:
            raise CorruptShardError(f"frame {frame_index} fails its checksum")
        return np.frombuffer(content, self._id_type)


def _pack_skippable_frame(magic: int, content: bytes) -> bytes:
    return SKIPPABLE_HEADER.pack(magic, len(content)) + content


def _compute_checksum(content: bytes | bytearray, seed: int = 0) -> int:
    return xxhash.xxh64_intdigest(content, seed) & 0xFFFFFFFF
