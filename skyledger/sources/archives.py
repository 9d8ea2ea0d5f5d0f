"""Decoder for hourly sensor archives stored as gzip-compressed classic NetCDF files."""

from __future__ import annotations

import gzip
import io
import math
import sys
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from skyledger.schemas import TABLE_SCHEMAS

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_ROWS_PER_BATCH = 10_000
_RECORD_SCHEMA = pa.schema(
    {
        "source_file": pa.string(),
        "rec_no": pa.int32(),
        "published_at": pa.timestamp("us", "UTC"),
        "station_id": pa.string(),
        "observation_time": pa.int64(),
        "temperature": pa.float64(),
        "units": pa.string(),
        "scale_factor": pa.float64(),
        "add_offset": pa.float64(),
        "error": pa.string(),
    }
)

# NumPy dtype for each NetCDF type code, and file offset width for each magic number.
_NETCDF_DTYPES = {1: ">i1", 2: "S1", 3: ">i2", 4: ">i4", 5: ">f4", 6: ">f8"}
_OFFSET_BYTES = {b"CDF\x01": 4, b"CDF\x02": 8}


class _NetCDFVariable(NamedTuple):
    shape: list[int]
    attributes: dict
    dtype: np.dtype
    size: int
    start: int


class _NetCDFHeader:
    """Parsed NetCDF header with the record count and each variable's layout and byte offset."""

    def __init__(self, content: bytes):
        self._stream = io.BytesIO(content)
        offset_bytes = _OFFSET_BYTES[self._stream.read(4)]
        self.records = self._number()
        dim_lengths = [self._number() for _ in self._names()]
        self._attributes()
        self.variables = {
            name: _NetCDFVariable(
                shape=[dim_lengths[self._number()] for _ in range(self._number())],
                attributes=self._attributes(),
                dtype=np.dtype(_NETCDF_DTYPES[self._number()]),
                size=self._number(),
                start=self._number(offset_bytes),
            )
            for name in self._names()
        }
        self.record_size = sum(
            v.size for v in self.variables.values() if v.shape[:1] == [0]
        )

    def _take(self, num_bytes: int) -> bytes:
        data = self._stream.read(num_bytes + -num_bytes % 4)
        if len(data) < num_bytes:
            raise ValueError("the header is cut off")
        return data[:num_bytes]

    def _number(self, width: int = 4) -> int:
        return int.from_bytes(self._take(width), "big")

    def _names(self) -> Iterator[str]:
        self._number()
        for _ in range(self._number()):
            yield self._take(self._number()).decode()

    def _attributes(self) -> dict:
        attributes = {}
        for name in self._names():
            dtype = np.dtype(_NETCDF_DTYPES[self._number()])
            data = self._take(self._number() * dtype.itemsize)
            attributes[name] = (
                data.rstrip(b"\0").decode()
                if dtype.kind == "S"
                else np.frombuffer(data, dtype)[0].item()
            )
        return attributes


def _read_variable(content: bytes, header: _NetCDFHeader, name: str) -> pa.Array:
    """Read a record variable as text or doubles, mapping fill values and empty strings to null."""
    variable = header.variables[name]
    is_text = variable.dtype.kind == "S"
    dtype = f"S{math.prod(variable.shape[1:])}" if is_text else variable.dtype
    if header.records == 0:
        return pa.nulls(0)
    values = np.ndarray(
        header.records, dtype, content, variable.start, header.record_size
    )
    if is_text:
        return pa.array(values, pa.binary(), mask=values == b"")
    fill_values = [
        variable.attributes[key]
        for key in ("_FillValue", "missing_value")
        if key in variable.attributes
    ]
    return pa.array(values.astype(float), mask=np.isin(values, fill_values))


def _decode_archive(compressed: bytes) -> dict:
    content = gzip.decompress(compressed)
    header = _NetCDFHeader(content)
    attributes = header.variables["temperature"].attributes
    return {
        "rec_no": pa.array(np.arange(header.records)),
        "station_id": _read_variable(content, header, "stationId"),
        "observation_time": _read_variable(content, header, "observationTime"),
        "temperature": _read_variable(content, header, "temperature"),
        **{
            name: attributes.get(name)
            for name in ("units", "scale_factor", "add_offset")
        },
    }


def _to_record_batch(values: dict) -> pa.RecordBatch:
    """Build a record batch from per-record arrays, repeating file-level scalars for every row."""
    num_rows = len(values["rec_no"]) if "rec_no" in values else 1
    columns = []
    for field in _RECORD_SCHEMA:
        value = values.get(field.name)
        if isinstance(value, pa.Array):
            columns.append(value.cast(field.type, safe=pa.types.is_string(field.type)))
        else:
            columns.append(pa.repeat(pa.scalar(value, field.type), num_rows))
    return pa.record_batch(columns, _RECORD_SCHEMA)


def _iter_decoded_archives(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for archive in batch.to_pylist():
            try:
                yield _to_record_batch(
                    {**archive, **_decode_archive(archive["content"])}
                )
            except (
                OSError,
                EOFError,
                zlib.error,
                LookupError,
                TypeError,
                ValueError,
            ) as error:
                yield _to_record_batch(
                    {**archive, "error": f"{type(error).__name__}: {error}"}
                )


def _decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Decode archives, combining small ones into larger batches to amortize per-batch overhead."""
    buffer, num_rows = [], 0
    for decoded_batch in _iter_decoded_archives(batches):
        buffer.append(decoded_batch)
        num_rows += len(decoded_batch)
        if num_rows >= _ROWS_PER_BATCH:
            yield pa.concat_batches(buffer)
            buffer, num_rows = [], 0
    if buffer:
        yield pa.concat_batches(buffer)


def decode_archives(archives: DataFrame) -> DataFrame:
    """Decode ``content`` into rows with the ``sensor_readings`` schema, one archive at a time.

    Temperatures remain encoded, with their unit attributes in separate columns. An unreadable
    archive produces a single row with ``error`` set instead of failing the job.
    """
    schema = f"{TABLE_SCHEMAS['sensor_readings']}, error string"
    return archives.select("source_file", "published_at", "content").mapInArrow(
        _decode_batches, schema
    )
