"""The pipeline's stages one after the other on the smallest stored tables."""

import os

from corpus_pipeline import STAGES
from tidemark.llm.tables import read_table, stored
from tidemark.llm.token_blocks import read_corpus


def test_stages_hand_on_whole_documents(spark, tiny_dir):
    docs = read_table(spark, tiny_dir, "documents")
    columns, before = docs.columns, {r.doc_id for r in docs.select("doc_id").collect()}
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tiny_dir), "stage")
        assert docs.columns == columns
        kept = {r.doc_id for r in docs.select("doc_id").collect()}
        assert kept <= before and len(kept) > len(before) * 0.6, name
        before = kept
    segments = stored(STAGES[-1][1](spark, docs, tiny_dir), "tokens")
    assert read_corpus(segments).count() == docs.count()
