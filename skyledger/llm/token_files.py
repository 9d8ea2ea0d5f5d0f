"""Store a corpus in range-coded files as a single stream of token ids, sorted by ``doc_id``.

Each task writes one file under ``shards/`` as a sequence of *frames*. A frame contains whole
documents and has the following little-endian layout::

    "TKF1", document count u32, block count u32, CRC-32 of the two tables u32
    per document: doc_id i64, doc_id null flag u8, token count u32
    per block: size in bytes u32
    the blocks, as encoded by :mod:`skyledger.llm.range_coder`

``manifest`` is a Parquet table that records each frame's offset in its file and in the stream.
It lists only the output of committed tasks, so orphan files from a lost executor are never read.
"""

from __future__ import annotations

import struct
import uuid
import zlib
from collections.abc import Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyledger.llm.batches import (
    CHUNK_BYTES,
    Batches,
    sizes_to_offsets,
    broadcast,
    to_binary_array,
    chunk_by_size,
    iter_text_chunks,
    sanitize_text,
)
from skyledger.llm.range_coder import decode_blocks, encode_blocks
from skyledger.llm.tokens import WordEncoder
from skyledger.operators.ordering import with_running_totals
from skyledger.session import materialize, releasing_intermediates
from skyledger.sources import paths
from skyledger.sources.objects import open_root, whole_file

_MAGIC = b"TKF1"
_HEADER_FORMAT = "<4sIII"
_HEADER_BYTES = struct.calcsize(_HEADER_FORMAT)
_DOCUMENT_DTYPE = np.dtype([("doc_id", "<i8"), ("is_null", "?"), ("n_tokens", "<u4")])
_FRAME_INDEX_SCHEMA = (
    "shard int, file string, offset bigint, length bigint, n_tokens bigint"
)
_IDS_PER_DECODE_BATCH = 5_000_000


class TokenFiles:
    """Reads and writes the token stream in ``folder``, which must be accessible to executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)

    @property
    def manifest(self) -> DataFrame:
        """One row per frame; ``start`` is the frame's token offset in the stream."""
        return self.spark.read.schema(f"{_FRAME_INDEX_SCHEMA}, start bigint").parquet(
            f"{self.folder}/manifest"
        )

    def write(
        self,
        docs: DataFrame,
        encoder: WordEncoder,
        end_id: int,
        frame_ids: int = 4_000_000,
    ) -> None:
        """Tokenize ``docs`` and write a new stream, appending ``end_id`` to each document.

        Rows with a null ``doc_id`` sort last, and ties are broken by text hash. Each task buffers
        about ``frame_ids`` token ids at a time, or one document if that is longer.
        """
        texts = docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
        )
        # The last sort key only spreads identical rows across tasks, to avoid skew.
        sort_keys = [F.asc_nulls_last("doc_id"), F.xxhash64("text"), F.col("origin")]
        sorted_texts = (
            texts.withColumn("origin", F.spark_partition_id())
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        write_partition = partial(
            _write_shard, self.folder, broadcast(self.spark, encoder), end_id, frame_ids
        )
        with releasing_intermediates(self.spark):
            frames = materialize(
                sorted_texts.mapInArrow(write_partition, _FRAME_INDEX_SCHEMA), "frames"
            )
            totals = {"end": (F.sum, F.col("n_tokens"))}
            frame_index = with_running_totals(
                frames, [], ["offset"], F.col("shard"), totals
            )
            frame_index.withColumn("start", F.col("end") - F.col("n_tokens")).drop(
                "end"
            ).write.parquet(f"{self.folder}/manifest")

    def read(self, frames: DataFrame | None = None) -> DataFrame:
        """Return each document's ``doc_id``, ``start`` offset in the stream, and packed ``ids``.

        Reads all frames unless ``frames`` is a subset of :attr:`manifest`. Fails on corrupt data.
        """
        frames = self.manifest if frames is None else frames
        num_partitions = max(1, frames.select("shard").distinct().count())
        return frames.repartitionByRange(num_partitions, "shard", "offset").mapInArrow(
            partial(_read_frames, self.folder),
            "doc_id bigint, start bigint, ids binary",
        )


def _write_shard(
    folder: str, encoder: Broadcast, end_id: int, frame_ids: int, batches: Batches
) -> Batches:
    frames = _build_frames(encoder, end_id, frame_ids, batches)
    first_frame = next(frames, None)
    if first_frame is None:
        return
    shard = TaskContext.get().partitionId()
    file = f"shards/{shard:07d}-{uuid.uuid4().hex}.tok"
    file_system, base_path = open_root(folder)
    entries = []
    with whole_file(file_system, f"{base_path}/{file}") as stream:
        for frame, n_tokens in chain([first_frame], frames):
            entries.append(
                {"offset": stream.tell(), "length": len(frame), "n_tokens": n_tokens}
            )
            stream.write(frame)
    yield pa.RecordBatch.from_pylist(
        [{"shard": np.int32(shard), "file": file} | e for e in entries]
    )


def _build_frames(
    encoder: Broadcast, end_id: int, frame_ids: int, batches: Batches
) -> Iterator[tuple[bytes, int]]:
    doc_tables, id_chunks = [], []
    for batch in batches:
        for chunk in iter_text_chunks(batch["text"]):
            ids, offsets = encoder.value.encode_texts(batch["text"][chunk])
            doc_ids = batch["doc_id"][chunk]
            columns = [doc_ids.fill_null(0), doc_ids.is_null(), np.diff(offsets) + 1]
            doc_tables.append(np.rec.fromarrays(columns, dtype=_DOCUMENT_DTYPE))
            id_chunks.append(np.insert(ids, offsets[1:], end_id))
            if sum(map(len, id_chunks)) >= frame_ids:
                yield _serialize_frame(
                    np.concatenate(doc_tables), np.concatenate(id_chunks)
                )
                doc_tables, id_chunks = [], []
    if doc_tables:
        yield _serialize_frame(np.concatenate(doc_tables), np.concatenate(id_chunks))


def _serialize_frame(documents: np.ndarray, ids: np.ndarray) -> tuple[bytes, int]:
    blocks = encode_blocks(ids)
    tables = documents.tobytes() + np.array(list(map(len, blocks)), "<u4").tobytes()
    header = struct.pack(
        _HEADER_FORMAT, _MAGIC, len(documents), len(blocks), zlib.crc32(tables)
    )
    return b"".join([header, tables, *blocks]), len(ids)


def _parse_frame(frame: bytes) -> tuple[np.ndarray, list[bytes]]:
    magic, document_count, block_count, checksum = struct.unpack_from(
        _HEADER_FORMAT, frame
    )
    sizes_offset = _HEADER_BYTES + document_count * _DOCUMENT_DTYPE.itemsize
    blocks_offset = sizes_offset + 4 * block_count
    if magic != _MAGIC or zlib.crc32(frame[_HEADER_BYTES:blocks_offset]) != checksum:
        raise ValueError("A frame does not match its checksum")
    offsets = blocks_offset + sizes_to_offsets(
        np.frombuffer(frame, "<u4", block_count, sizes_offset)
    )
    blocks = [frame[start:end] for start, end in pairwise(offsets.tolist())]
    return np.frombuffer(frame, _DOCUMENT_DTYPE, document_count, _HEADER_BYTES), blocks


def _read_frames(folder: str, batches: Batches) -> Batches:
    """Read and decode frames, batching adjacent ones because more lanes lower the cost per id."""
    file_system, base_path = open_root(folder)

    def read_frame_bytes(frame: dict) -> bytes:
        with file_system.open_input_file(f"{base_path}/{frame['file']}") as source:
            return source.read_at(frame["length"], frame["offset"])

    for batch in batches:
        for chunk in chunk_by_size(batch["n_tokens"].to_numpy(), _IDS_PER_DECODE_BATCH):
            frames = batch[chunk].to_pylist()
            doc_tables, blocks = zip(
                *[_parse_frame(read_frame_bytes(frame)) for frame in frames]
            )
            ids = decode_blocks(list(chain.from_iterable(blocks)))
            ids_by_frame = np.split(
                ids, np.cumsum([frame["n_tokens"] for frame in frames])
            )
            for frame, documents, token_ids in zip(frames, doc_tables, ids_by_frame):
                yield from _iter_document_batches(documents, token_ids, frame["start"])


def _iter_document_batches(
    documents: np.ndarray, ids: np.ndarray, start: int
) -> Batches:
    offsets = sizes_to_offsets(documents["n_tokens"])
    batch = pa.record_batch(
        {
            "doc_id": pa.array(
                documents["doc_id"].copy(), mask=documents["is_null"].copy()
            ),
            "start": start + offsets[:-1],
            "ids": to_binary_array(ids, offsets),
        }
    )
    for chunk in chunk_by_size(np.diff(offsets) * ids.itemsize, CHUNK_BYTES):
        yield batch[chunk]
