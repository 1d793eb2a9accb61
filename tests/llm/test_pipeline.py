"""The stages of the corpus pipeline work on what the ones before them kept."""

import hashlib

from tokenizers import Tokenizer

import corpus_pipeline
from salescope.llm import bpe, tables


def test_stages(spark, sf0001):
    docs = tables.read(spark, sf0001, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        kept = tables.stored(stage(spark, docs, sf0001), "stage")
        assert kept.dtypes == docs.dtypes
        assert 0 < kept.count() <= docs.count()
        docs = kept
    texts = {row.doc_id: row.text for row in docs.collect()}
    tokens = corpus_pipeline.run(spark, sf0001).collect()
    assert sorted(row.doc_id for row in tokens) == sorted(texts)
    library = Tokenizer.from_str(bpe.tokenizer_json())
    for row in tokens:
        assert row.ids == library.encode(texts[row.doc_id], add_special_tokens=False).ids
        assert row.decoded_sha256 == hashlib.sha256(library.decode(row.ids, skip_special_tokens=False).encode()).hexdigest()


def test_odd_rows_pass_every_stage(spark, sf0001, tmp_path):
    """Null texts, repeated rows and further columns, then an empty table."""
    docs = tables.read(spark, sf0001, "documents").limit(120)
    odd = docs.unionByName(docs.limit(30)).unionByName(
        spark.createDataFrame([(10**6, None, None, None, None), (10**6 + 1, "", "en", "x", 0)], docs.schema)).selectExpr("*", "1 AS item", "'x' AS size")
    for rows in (odd, odd.limit(0)):
        kept = rows
        for _, stage in corpus_pipeline.STAGES:
            kept = tables.stored(stage(spark, kept, sf0001), "stage")
        ids = [row.doc_id for row in kept.collect()]
        assert len(ids) == len(set(ids)) and bool(ids) == (rows is odd)
