"""A five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes a session, the previous stage's output, and the data directory. The first four
preserve the input schema. Null texts are treated as empty, long texts are not truncated, rows with
null or duplicate ids are treated as separate rows, and an empty input produces an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from skyledger.llm import (
    exact_dedup,
    packing,
    queries,
    secret_scan,
    simhash,
    tokens,
    toxicity,
)
from skyledger.session import releasing_intermediates, make_run_path

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]

SEQUENCE_LENGTH = 2048
EOS_TOKEN_ID = 0


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity model on the labels in ``sf_dir`` and drop documents scoring 0.7 or more."""
    return toxicity.drop_toxic(docs, queries.train_toxicity_model(spark, sf_dir))


def drop_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts, ignoring whitespace differences and keeping the smallest id."""
    return exact_dedup.drop_exact_duplicates(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one row per cluster of SimHash fingerprints linked by a Hamming distance of up to 3."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace each credential with a placeholder, without dropping any rows."""
    return secret_scan.redact(
        docs, secret_scan.train(secret_scan.generate_labelled_samples(docs))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack tokenized documents into 2048-token sequences, returning one row per chunk."""
    encoder = tokens.HuggingFaceEncoder(tokens.Vocabulary())
    return packing.pack_documents(docs, encoder, SEQUENCE_LENGTH, EOS_TOKEN_ID)


STAGES: list[Stage] = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_copies),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scans", redact_secrets),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result as Parquet.

    Writes three new tables to ``output_dir``: the cleaned ``documents``, the ``placements`` (also
    returned), and the training ``sequences``, whose ``ids`` are little-endian 32-bit integers.
    """
    output_dir = output_dir or make_run_path(spark, "corpus")

    def write_and_reload(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{output_dir}/{name}.parquet")
        return queries.read_table(spark, output_dir, name)

    *cleaning_stages, (_, pack) = STAGES
    with releasing_intermediates(spark):
        docs = write_and_reload(
            _run_stages(cleaning_stages, spark, sf_dir), "documents"
        )
    with releasing_intermediates(spark):
        placements = write_and_reload(pack(spark, docs, sf_dir), "placements")
    encoder = tokens.HuggingFaceEncoder(tokens.Vocabulary())
    chunks = packing.chunk_documents(docs, encoder, SEQUENCE_LENGTH, EOS_TOKEN_ID)
    write_and_reload(packing.assemble_sequences(placements, chunks), "sequences")
    return placements


def _run_stages(stages: Sequence[Stage], spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run stages in order, deleting each one's input and intermediates once its result is saved."""
    if not stages:
        return queries.read_table(spark, sf_dir, "documents")
    *upstream_stages, (name, stage) = stages
    with releasing_intermediates(spark) as materialize_result:
        return materialize_result(
            stage(spark, _run_stages(upstream_stages, spark, sf_dir), sf_dir), name
        )
