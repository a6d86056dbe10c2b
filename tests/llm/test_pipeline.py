"""The whole pipeline on small tables."""

import os

import corpus_pipeline


def test_every_stage_returns_the_columns_that_the_next_one_needs(spark, small):
    rows = corpus_pipeline.run(spark, small)
    documents = spark.read.parquet(os.path.join(small, "documents.parquet"))
    assert set(documents.columns) - {"text"} | {"token_ids", "n_tokens"} <= set(rows.columns)
    found = rows.select("doc_id", "n_tokens").toPandas()
    assert len(found) and (found["n_tokens"] > 0).all() and found["doc_id"].isin(documents.toPandas()["doc_id"]).all()


def test_empty_tables_give_an_empty_mix(spark, small, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(os.path.join(small, f"{name}.parquet")).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
