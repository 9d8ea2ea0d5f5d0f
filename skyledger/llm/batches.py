"""Utilities for broadcasting models and processing text in size-bounded Arrow chunks."""

from __future__ import annotations

import pickle
from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

CHUNK_BYTES = 2 << 20

Batches = Iterator[pa.RecordBatch]


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words from a batch of texts.

    For each word occurrence, ``codes`` holds its index in ``distinct`` and ``owners`` holds the
    index of its source text.
    """

    distinct: pa.Array
    codes: np.ndarray
    owners: np.ndarray


class _PickleByValue:
    """Wrapper that unpickles to its value, without needing the value's class to be installed."""

    def __init__(self, value: object):
        self.value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self.value),)


def broadcast(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size to the workers, which cache it across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def sanitize_text(column: Column | str = "text") -> Column:
    """Coerce a text column to valid UTF-8, replacing nulls with empty strings."""
    return F.make_valid_utf8(F.coalesce(column, F.lit("")))


def with_updated_text(docs: DataFrame, new_text: Column) -> DataFrame:
    """Overwrite ``text`` where ``new_text`` is not null, and update ``n_chars`` if present."""
    updates = {"text": F.coalesce(new_text, docs["text"])}
    if "n_chars" in docs.columns:
        length = F.length(new_text).cast(docs.schema["n_chars"].dataType)
        updates["n_chars"] = F.coalesce(length, docs["n_chars"])
    return docs.withColumns(updates)


def sizes_to_offsets(sizes: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def find_run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def get_bytes_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of a string or binary array's bytes, and the value offsets."""
    values = values.cast(pa.large_binary())
    _, offset_buffer, data = values.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(items: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Split ``items`` at ``offsets`` and pack each slice into one binary value."""
    byte_offsets = np.ascontiguousarray(
        offsets if items.itemsize == 1 else offsets * items.itemsize, "i8"
    )
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(items)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield row slices whose ``sizes`` sum to less than ``limit`` plus the last row's size."""
    for start, stop in pairwise(
        find_run_offsets(sizes_to_offsets(sizes)[:-1] // limit).tolist()
    ):
        yield slice(start, stop)


def iter_text_chunks(texts: pa.Array) -> Iterator[slice]:
    """Yield slices of whole texts totalling about ``CHUNK_BYTES``, to bound memory usage."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), CHUNK_BYTES)


def per_text(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column
) -> Column:
    """Apply ``func`` as an Arrow UDF that maps a chunk of whole texts to one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[chunk]) for chunk in iter_text_chunks(texts)]
        )

    return F.arrow_udf(apply_in_chunks, return_type)(sanitize_text(text))


def replace_column(
    df: DataFrame, name: str, func: Callable[[pa.Array], Sequence], new_columns_ddl: str
) -> DataFrame:
    """Replace a non-null string or binary column with the columns that ``func`` derives from it.

    Unlike :func:`per_text`, this yields each chunk immediately, so it suits large outputs.
    """
    new_schema = StructType.fromDDL(new_columns_ddl)
    df = df.drop(*set(new_schema.names) - {name})
    schema = StructType([*df.drop(name).schema, *new_schema])
    column_idx = df.columns.index(name)

    def apply_in_chunks(batches: Batches) -> Batches:
        for batch in batches:
            for chunk in iter_text_chunks(batch.column(column_idx)):
                passthrough = batch[chunk].remove_column(column_idx).columns
                computed = func(batch.column(column_idx)[chunk])
                yield pa.record_batch([*passthrough, *computed], names=schema.names)

    # Rename columns by position because mapInArrow does not support names containing dots.
    return df.toDF(*map(str, range(len(df.columns)))).mapInArrow(
        apply_in_chunks, schema
    )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split on ASCII whitespace and dictionary-encode, so each distinct word is processed once."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.greater(pc.binary_length(words), 0)
    encoded = words.filter(is_nonempty).dictionary_encode()
    text_indices = pc.list_parent_indices(word_lists).filter(is_nonempty)
    return TokenizedTexts(
        encoded.dictionary, encoded.indices.to_numpy(), text_indices.to_numpy()
    )
