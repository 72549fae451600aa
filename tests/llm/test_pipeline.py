"""All stages of the corpus pipeline, one after another, on the smallest tables."""

import corpus_pipeline
from tagflow.sources.tables import read_table


def test_every_stage_keeps_the_columns_but_the_last(spark, data_root):
    tables = f"{data_root}/sf0.001"
    docs = read_table(spark, tables, "documents")
    columns, left = docs.columns, docs.count()
    for k, (name, stage) in enumerate(corpus_pipeline.STAGES, 1):
        docs = stage(spark, docs, tables).checkpoint()
        if k < len(corpus_pipeline.STAGES):
            assert docs.columns == columns, name
            assert 0 < docs.count() <= left, name
            left = docs.count()
    assert docs.select("doc_id").distinct().count() <= left
    assert corpus_pipeline.run(spark, tables).count() == docs.count()
