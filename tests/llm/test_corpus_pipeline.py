"""The stages from raw documents to packed sequences."""

from __future__ import annotations

import pytest

import corpus_pipeline


@pytest.mark.parametrize("rows", [[], [(1, None), (2, ""), (3, "one text"), (4, "one text")]])
def test_stages_keep_the_columns_of_documents(spark, odd, make_documents, clashing, rows):
    documents = clashing(make_documents(rows))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, documents, odd).columns == documents.columns, name


def test_every_kept_document_is_packed_once(spark, odd):
    pieces = corpus_pipeline.run(spark, odd).collect()
    known = {r.doc_id for r in spark.read.parquet(f"{odd}/documents.parquet").select("doc_id").collect()}
    assert pieces and {p.doc_id for p in pieces} <= known
    assert len({(p.doc_id, p.piece) for p in pieces}) == len(pieces)
    filled = {}
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == filled.get(p.sequence_id, 0)
        filled[p.sequence_id] = p.offset + p.length
    assert max(filled.values()) <= 2048
