"""Read and write indexed WARC 1.1 archives.

An archive is a folder with ``records/*.warc.gz``, in which each record is a separate gzip member,
and ``index``, a Parquet table of each record's file, offset, length, URL and digest. Readers filter
the index like any table. The selected byte ranges are then sorted, and nearby ranges are coalesced
into a single read.

Each task attempt writes a uniquely named file, and Spark commits the index rows of only one
attempt. A lost executor can therefore leave an orphaned file, but never an incorrect index.
"""

from __future__ import annotations

import hashlib
import string
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain, groupby
from operator import itemgetter
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructField, StructType

from skyledger.llm.batches import (
    Batches,
    chunk_by_size,
    iter_text_chunks,
    sanitize_text,
)
from skyledger.llm.joins import join_groups
from skyledger.session import materialize, releasing_intermediates
from skyledger.sources import paths
from skyledger.sources.objects import open_root, whole_file

_INDEX_SCHEMA = """page_id bigint, url string, digest string, payload_bytes bigint, record_type string,
    file string, offset bigint, length bigint"""
_RECORD_TYPE = pa.struct(
    {
        "page_id": pa.int64(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload": pa.binary(),
    }
)
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_BLANK_LINE = b"\r\n\r\n"
_GZIP_WBITS = 16 + zlib.MAX_WBITS
# Reading through a gap of this size is cheaper than another object store request.
_MAX_GAP_BYTES = 64 << 10
_READ_BATCH_BYTES = 8 << 20

ByteRange = tuple[int, int]


class WarcArchive:
    """A WARC archive stored in ``folder``, which must be accessible from the executors."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = paths.qualify_path(spark, folder)

    @property
    def index(self) -> DataFrame:
        """The index, one row per record. ``digest`` and ``payload_bytes`` describe the full payload."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def write(
        self,
        pages: DataFrame,
        min_revisit_bytes: int = 100,
        captured_at: datetime | None = None,
    ) -> None:
        """Write a new archive with one record per row of ``page_id``, ``url`` and ``html``.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        smallest id is stored as a response and the others as revisits of it. Null ids sort last,
        and rows tied for the smallest id are all responses. Null html becomes an empty payload,
        and a null URL becomes ``about:blank``.
        """
        payloads = pages.select(
            F.col("page_id").cast("bigint"),
            "url",
            sanitize_text("html").cast("binary").alias("payload"),
        ).withColumns(
            {
                "digest": F.sha2("payload", 256),
                "payload_bytes": F.length("payload").cast("bigint"),
            }
        )
        duplicate_groups = (
            payloads.groupBy("digest", "payload_bytes")
            .agg(F.min("page_id").alias("first_id"), F.count("*").alias("group_size"))
            .where(
                (F.col("group_size") > 1)
                & (F.col("payload_bytes") >= min_revisit_bytes)
            )
            .drop("payload_bytes")
        )
        is_revisit = F.expr("first_id IS NOT NULL AND NOT page_id <=> first_id")
        record_type = F.when(is_revisit, "revisit").otherwise("response")
        date = (
            (captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        with releasing_intermediates(self.spark):
            joined = join_groups(
                payloads, materialize(duplicate_groups, "payloads"), "digest"
            )
            records = joined.withColumn("record_type", record_type)
            index = records.mapInArrow(
                partial(_write_file, self.folder, date), _INDEX_SCHEMA
            )
            index.write.parquet(f"{self.folder}/index")

    def read(self, selected: DataFrame | None = None) -> DataFrame:
        """Read records as ``page_id``, ``url``, ``record_type``, ``refers_to`` and ``payload``.

        Pass a subset of :attr:`index` as ``selected`` to read only those records. A revisit gets
        the payload of its response, even if that response is not selected. A corrupt record raises
        an error. Payloads are never truncated, and are read in batches of a few megabytes.
        """
        selected = self.index if selected is None else selected
        location = F.struct("file", "offset", "length")
        metadata_columns = ["url", "digest", "payload_bytes", "record_type"]
        index_rows = selected.select(*metadata_columns, location.alias("place"))
        revisits = index_rows.where("record_type = 'revisit'")
        originals = (
            self.index.where("record_type = 'response'")
            .groupBy("digest")
            .agg(F.min(location).alias("original"))
            .join(
                revisits.groupBy("digest").agg(F.count("*").alias("group_size")),
                "digest",
            )
        )
        revisits = join_groups(revisits, materialize(originals, "originals"), "digest")
        # Materialize, or range partitioning for the second fetch would run the first fetch twice.
        revisits = materialize(self._fetch(revisits, "place", "record"), "revisits")
        responses = self._fetch(
            index_rows.where("record_type = 'response'"), "place", "record"
        )
        columns = ["record.page_id", "url", "record.record_type", "record.refers_to"]
        return responses.select(*columns, "record.payload").union(
            self._fetch(revisits, "original", "response").select(
                *columns, "response.payload"
            )
        )

    def _fetch(self, df: DataFrame, place: str, name: str) -> DataFrame:
        """Add a column ``name`` with the record at the location in column ``place``.

        Each row's own location is a secondary partition key, so that rows referencing the same
        record can be spread across partitions.
        """
        sort_columns = list(dict.fromkeys([place, "place"]))
        schema = StructType(
            [*df.schema, StructField(name, from_arrow_type(_RECORD_TYPE))]
        )
        sorted_df = df.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
        return sorted_df.mapInArrow(
            partial(_read_records, self.folder, place, name), schema
        )


def coalesce_ranges(ranges: Iterable[ByteRange]) -> Iterator[list[ByteRange]]:
    """Group one file's sorted ``(offset, length)`` ranges so that each group takes a single read."""
    group: list[ByteRange] = []
    for offset, length in ranges:
        if group and (
            offset - sum(group[-1]) > _MAX_GAP_BYTES
            or offset - group[0][0] > _READ_BATCH_BYTES
        ):
            yield group
            group = []
        group.append((offset, length))
    if group:
        yield group


def _record_id(page_id: int | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_OID, f'{page_id}/{digest}').urn}>"


def _serialize_record(page: dict, date: str) -> bytes:
    """Serialize a page as one gzip member: WARC headers, then an HTTP response (no body in revisits)."""
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
    block += b"Content-Length: %d" % page["payload_bytes"] + _BLANK_LINE
    fields = {
        "WARC-Type": page["record_type"],
        "WARC-Record-ID": _record_id(page["page_id"], page["digest"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", safe=string.punctuation),
        "WARC-Payload-Digest": f"sha256:{page['digest']}",
        "Page-ID": page["page_id"],
    }
    if page["record_type"] == "revisit":
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(page["first_id"], page["digest"])
        fields["Refers-To-Page-ID"] = page["first_id"]
    else:
        block += page["payload"]
    fields |= {
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    header = "\r\n".join(["WARC/1.1", *lines]).encode()
    return zlib.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, level=3, wbits=_GZIP_WBITS
    )


def _parse_record(member: bytes) -> dict:
    header, _, rest = zlib.decompress(member, _GZIP_WBITS).partition(_BLANK_LINE)
    fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
    payload = rest[: int(fields["Content-Length"])].partition(_BLANK_LINE)[2]
    digest = f"sha256:{hashlib.sha256(payload).hexdigest()}"
    if fields["WARC-Type"] == "response" and fields["WARC-Payload-Digest"] != digest:
        raise ValueError(
            f"The payload of {fields['WARC-Record-ID']} does not match its digest"
        )
    page_id = fields.get("Page-ID")
    refers_to = fields.get("Refers-To-Page-ID")
    return {
        "page_id": page_id and int(page_id),
        "record_type": fields["WARC-Type"],
        "refers_to": refers_to and int(refers_to),
        "payload": payload,
    }


def _write_file(folder: str, date: str, batches: Batches) -> Batches:
    """Write a task's pages to one file, and yield their index rows."""
    first_batch = next(batches, None)
    if first_batch is None:
        return
    file_system, base_path = open_root(folder)
    file = f"records/{uuid.uuid4().hex}.warc.gz"
    with whole_file(file_system, f"{base_path}/{file}") as stream:
        for batch in chain([first_batch], batches):
            offsets = [stream.tell()]
            for row_slice in iter_text_chunks(batch["payload"]):
                members = [
                    _serialize_record(page, date)
                    for page in batch[row_slice].to_pylist()
                ]
                offsets += (offsets[-1] + np.cumsum(list(map(len, members)))).tolist()
                stream.write(b"".join(members))
            yield (
                batch.select(
                    ["page_id", "url", "digest", "payload_bytes", "record_type"]
                )
                .append_column("file", pa.repeat(file, len(batch)))
                .append_column("offset", pa.array(offsets[:-1], pa.int64()))
                .append_column("length", pa.array(np.diff(offsets), pa.int64()))
            )


def _read_records(folder: str, place: str, name: str, batches: Batches) -> Batches:
    file_system, base_path = open_root(folder)
    for batch in batches:
        # Budget for a full payload per row, even if its record is small or shared with other rows.
        sizes = (
            batch[place].field("length").to_numpy() + batch["payload_bytes"].to_numpy()
        )
        for row_slice in chunk_by_size(sizes, _READ_BATCH_BYTES):
            rows = batch[row_slice]
            locations = [tuple(fields.values()) for fields in rows[place].to_pylist()]
            records = {}
            for file, file_locations in groupby(
                dict.fromkeys(locations), itemgetter(0)
            ):
                with file_system.open_input_file(f"{base_path}/{file}") as source:
                    for group in coalesce_ranges(
                        location[1:] for location in file_locations
                    ):
                        start = group[0][0]
                        data = memoryview(source.read_at(sum(group[-1]) - start, start))
                        for offset, length in group:
                            records[file, offset, length] = _parse_record(
                                data[offset - start :][:length]
                            )
            yield rows.append_column(
                name,
                pa.array([records[location] for location in locations], _RECORD_TYPE),
            )
