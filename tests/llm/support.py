"""Small test corpora and helpers for order-independent result comparison."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """
    row_key row content fingerprint group_size count score ids piece length offset sequence_id size
    digest payload file cell shard vector root _rank _salt a.b
""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate synthetic text that is deterministic for a given seed."""
    rng = random.Random(seed)
    syllables = ["ka", "ren", "to", "mil", "sa", "nor", "ve", "lu", "dé", "pra"]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 3))) for _ in range(num_words)
    )


EDGE_CASE_ROWS = [
    (1, generate_text(1, 40)),
    (1, generate_text(1, 40)),
    (1, generate_text(2, 30)),
    (2, None),
    (3, ""),
    (4, " \t\r\n"),
    (None, generate_text(3, 25)),
    (None, generate_text(1, 40)),
    (-5, "Ünï 語 😀\x00 it's <|endoftext|>  END  "),
    (6, generate_text(4, 60_000)),
    (2**62, "one"),
]


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame of ``doc_id`` and ``text``, plus extra columns with conflicting names."""
    return with_conflicting_columns(
        spark.createDataFrame(list(rows), "doc_id bigint, text string").coalesce(3)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def to_multiset(rows: DataFrame | Iterable[tuple]) -> Counter:
    return Counter(map(tuple, rows.collect() if isinstance(rows, DataFrame) else rows))


def read_table_rows(tables_dir: Path, name: str, *columns: str) -> list[tuple]:
    table = pq.read_table(tables_dir / f"{name}.parquet", columns=list(columns))
    return list(zip(*table.to_pydict().values()))


def run_duckdb_query(query: str, **tables: pa.Table) -> list[tuple]:
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return connection.sql(query).fetchall()


def packed(ids: Iterable[int]) -> bytes:
    return np.array(list(ids), "<u4").tobytes()
