"""Route requests to the shards of a data structure that is too large for a single machine."""

from __future__ import annotations

from collections.abc import Callable
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from skyledger.llm.batches import Batches, find_run_offsets
from skyledger.llm.joins import join_groups
from skyledger.session import materialize

RequestHandler = Callable[[pa.RecordBatch, pa.RecordBatch], Batches]


def streaming_cogroup(
    entries: DataFrame,
    requests: DataFrame,
    key: str,
    answer: RequestHandler,
    schema: StructType | str,
) -> DataFrame:
    """Call ``answer`` with all ``entries`` for a key and each batch of that key's ``requests``.

    Unlike a regular cogroup, this buffers only the entries in memory, so a key may have any number
    of requests. Requests whose key has no entries are dropped.
    """
    build_side = entries.select(key, F.struct("*").alias("entry"))
    stream_side = requests.select(key, F.struct("*").alias("request"))
    return (
        build_side.unionByName(stream_side, allowMissingColumns=True)
        .repartition(key)
        .sortWithinPartitions(key, F.isnull("entry"))
        .mapInArrow(partial(_cogroup_sorted_batches, key, answer), schema)
    )


def salted_streaming_cogroup(
    entries: DataFrame,
    requests: DataFrame,
    key: str,
    answer: RequestHandler,
    schema: StructType | str,
    requests_per_salt: int,
) -> DataFrame:
    """Run :func:`streaming_cogroup` with salted keys to handle skew.

    A key's entries are replicated once for roughly every ``requests_per_salt`` requests.
    """
    requests = materialize(requests, "requests")
    request_counts = materialize(
        requests.groupBy(key).agg(F.count("*").alias("group_size")), "demand"
    )
    num_salts = F.ceil(F.col("group_size") / requests_per_salt)

    def with_salted_key(df: DataFrame, salt: Column) -> DataFrame:
        salted = join_groups(df, request_counts, key).withColumn("_copy", salt)
        return salted.select(
            *df.columns, F.concat_ws("/", key, "_copy").alias("_address")
        )

    salted_entries = with_salted_key(
        entries, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted_requests = with_salted_key(
        requests, F.pmod(F.xxhash64(*requests.columns), num_salts)
    )
    return streaming_cogroup(
        salted_entries, salted_requests, "_address", answer, schema
    )


def _cogroup_sorted_batches(
    key: str, answer: RequestHandler, batches: Batches
) -> Batches:
    current_key, entry_batches = None, []
    for batch in batches:
        key_codes = batch[key].dictionary_encode().indices.to_numpy()
        is_request = np.asarray(batch["entry"].is_null())
        for start, stop in pairwise(
            find_run_offsets(2 * key_codes + is_request).tolist()
        ):
            if batch[key][start].as_py() != current_key:
                current_key = batch[key][start].as_py()
                entry_batches = []
            if not is_request[start]:
                entry_batches.append(
                    pa.RecordBatch.from_struct_array(batch["entry"][start:stop])
                )
            elif entry_batches:
                requests = pa.RecordBatch.from_struct_array(
                    batch["request"][start:stop]
                )
                yield from answer(pa.concat_batches(entry_batches), requests)
