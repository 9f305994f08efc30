"""The pipeline's stages over the small tables."""

from __future__ import annotations

import corpus_pipeline
from tests.conftest import data_dir


def test_stages_run_and_keep_the_columns(spark):
    base = data_dir("sf0.001")
    documents = spark.read.parquet(f"{base}/documents.parquet")
    rows = corpus_pipeline.run(spark, base).collect()
    assert 0 < len(rows) < documents.count()
    assert len({r["doc_id"] for r in rows}) == len(rows)
    assert all(len(r["token_ids"]) == 4 * r["n_tokens"] for r in rows)
