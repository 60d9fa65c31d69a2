"""The whole preparation of a corpus."""

import corpus_pipeline


def test_stages_keep_columns_and_take_effect(spark, small_dir):
    docs = table = spark.read.parquet(f"{small_dir}/documents.parquet")
    sizes = []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        table = stage(spark, table, small_dir)
        assert table.columns == docs.columns
        sizes.append(table.select("doc_id").distinct().count())
    assert docs.count() > sizes[0] > sizes[1] > sizes[2] > 0


def test_run_encodes_every_document_of_the_mix(spark, odd_dir):
    rows = corpus_pipeline.run(spark, odd_dir).collect()
    assert rows and all(len(r.tokens) == r.n_tokens and r.tokens[-1] == 0 for r in rows)
    assert sum(r.n_tokens for r in rows) == max(r.start + r.n_tokens for r in rows)
