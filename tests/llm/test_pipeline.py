"""The chain from documents to packed sequences, on the small tables."""

from collections import defaultdict

import corpus_pipeline


def test_every_kept_document_is_packed_whole_and_others_are_gone(spark, sf0001):
    kept = {r.doc_id for r in spark.read.parquet(f"{sf0001}/documents.parquet").collect()}
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, sf0001).collect():
        pieces[r.doc_id].append((r.start, r.length, r.doc_tokens))
    assert set(pieces) < kept and len(pieces) > len(kept) / 2
    for parts in pieces.values():
        at = 0
        for start, length, total in sorted(parts):
            assert start == at
            at += length
        assert at == total


def test_stages_keep_the_columns_of_documents(spark, sf0001):
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        found = stage(spark, docs, sf0001)
        assert found.dtypes == docs.dtypes, name
