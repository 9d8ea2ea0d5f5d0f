import zlib

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

import corpus_pipeline
from skyledger.session import materialize
from tests.llm.support import (
    EDGE_CASE_ROWS,
    to_multiset,
    documents,
    packed,
    generate_text,
)


def test_pipeline_applies_all_stages_end_to_end(
    spark, tmp_path, output, tokenizer, library_ids
):
    # The toxic term and the password are synthetic test data.
    texts = {n: generate_text(n, 20) + " snorfle" * (n % 4 == 0) for n in range(120)}
    texts |= {
        200: generate_text(200, 900),
        201: texts[1].replace(" ", "\n"),
        202: "password = hunter2hunter2",
    }
    texts[203] = texts[200].replace("ka", "KA")
    ids = list(range(120))
    pq.write_table(
        pa.table({"doc_id": list(texts), "text": list(texts.values())}),
        tmp_path / "documents.parquet",
    )
    pq.write_table(
        pa.table({"doc_id": ids, "toxic": [int(n % 4 == 0) for n in ids]}),
        tmp_path / "labels.parquet",
    )

    expected_texts = {n: texts[n] for n in ids if n % 4} | {
        202: "password = [REDACTED]"
    }
    placements_df = corpus_pipeline.run(spark, str(tmp_path), output)
    assert {row.doc_id for row in placements_df.collect()} == {*expected_texts, 200}
    expected_checksums = [
        (n, zlib.crc32(packed(library_ids(text) + [0])))
        for n, text in expected_texts.items()
    ]
    assert to_multiset(
        placements_df.filter("doc_id != 200").select("doc_id", "ids_crc32")
    ) == to_multiset(expected_checksums)

    expected_texts[200] = texts[200]
    assert (
        dict(spark.read.parquet(f"{output}/documents.parquet").collect())
        == expected_texts
    )
    sequences = dict(spark.read.parquet(f"{output}/sequences.parquet").collect())
    tokens_by_doc = {doc_id: [] for doc_id in expected_texts}
    for chunk in placements_df.orderBy("piece").collect():
        ids = np.frombuffer(sequences[chunk.sequence_id], "<u4")
        tokens_by_doc[chunk.doc_id] += ids[chunk.offset :][: chunk.length].tolist()
    assert {
        doc_id: tokenizer.decode(ids[:-1]) for doc_id, ids in tokens_by_doc.items()
    } == expected_texts
    assert sum(map(len, sequences.values())) == 4 * sum(
        map(len, tokens_by_doc.values())
    )


def test_pipeline_does_not_overwrite_raw_documents(spark, tmp_path, monkeypatch):
    pq.write_table(
        pa.table({"doc_id": [1], "text": ["raw"]}), tmp_path / "documents.parquet"
    )
    monkeypatch.setattr(corpus_pipeline, "STAGES", corpus_pipeline.STAGES[-1:])
    with pytest.raises(AnalysisException, match="already exists"):
        corpus_pipeline.run(spark, str(tmp_path), str(tmp_path))


@pytest.mark.parametrize(
    ("rows", "survivors"), [(EDGE_CASE_ROWS, [1, 1, 2, None, -5, 6, 2**62]), ([], [])]
)
def test_all_stages_handle_edge_case_rows(spark, sample_tables, rows, survivors):
    docs_df = input_df = documents(spark, rows)
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_df.dtypes
        docs_df = materialize(stage(spark, docs_df, str(sample_tables)), name)
    assert to_multiset(docs_df.filter("piece = 0").select("doc_id")) == to_multiset(
        zip(survivors)
    )
