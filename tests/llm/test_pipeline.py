"""The corpus pipeline: every stage keeps the documents' columns, and its decisions take effect."""

from __future__ import annotations

import corpus_pipeline
from lookout.llm import simhash
from lookout.llm.tables import corpus_table
from tests.conftest import data_dir


def test_stages(spark):
    folder = data_dir("sf0.001")
    docs = corpus_table(spark, folder, "documents")
    first = docs.first()
    docs = docs.union(spark.createDataFrame([first], docs.schema))  # a repeated row
    columns = docs.columns
    counts = [docs.count()]
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == columns
        counts.append(docs.count())
        if stage is corpus_pipeline.drop_near_copies:
            assert docs.select("doc_id").distinct().count() == docs.count()
            groups = simhash.near_duplicates(docs)
            assert groups.where("doc_id != component_id").count() == 0
    assert counts[1] < counts[0] or counts[2] < counts[1]
    pieces = corpus_pipeline.pack(spark, docs, folder)
    assert pieces.select("doc_id").distinct().count() == docs.select("doc_id").distinct().count()
