"""Batch intake against an index of staged ids in buckets."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from topupflow.functions import written
from topupflow.operators import bucketed_ids
from topupflow.operators.bucketed_ids import BucketedIds
from topupflow.sources import new_run_dir


def _ids(spark, start, end):
    return spark.range(start, end).select(F.concat(F.lit("T"), "id").alias("transaction_id"))


def test_counts_are_exact_after_appends_and_merges(spark, monkeypatch):
    monkeypatch.setattr(bucketed_ids, "MAX_PARTS", 3)
    # One id holds most rows, and one row has none.
    rows = _ids(spark, 0, 20).unionAll(_ids(spark, 3, 4).withColumn("n", F.explode(F.sequence(F.lit(1), F.lit(90))))
                                       .drop("n")).unionAll(spark.createDataFrame([(None,)], "transaction_id string"))
    known, expected = BucketedIds.of(rows, "transaction_id", new_run_dir(spark, "ids")), Counter()
    expected.update(r[0] for r in rows.collect() if r[0])
    for k in range(3):
        added = _ids(spark, 15 * k, 15 * k + 10)
        expected.update(r[0] for r in added.collect())
        known = known.with_rows(added, new_run_dir(spark, "ids"))
    assert len(known.parts) == 2
    assert {r[0]: r[1] for r in known.counts(_ids(spark, 0, 60), "n").collect()} == expected


def test_a_merge_has_one_row_for_each_id(spark, monkeypatch):
    monkeypatch.setattr(bucketed_ids, "MAX_PARTS", 2)
    known = BucketedIds.of(_ids(spark, 0, 100), "transaction_id", new_run_dir(spark, "ids")) \
        .with_rows(_ids(spark, 50, 150), new_run_dir(spark, "ids"))
    rows = spark.read.parquet(*known.parts).collect()
    assert sorted(r["rows"] for r in rows) == [1] * 100 + [2] * 50


def test_only_the_new_ids_are_shuffled(spark):
    known = BucketedIds.of(_ids(spark, 0, 5000), "transaction_id", new_run_dir(spark, "ids")) \
        .with_rows(_ids(spark, 5000, 6000), new_run_dir(spark, "ids"))
    wanted = written(_ids(spark, 4990, 7000), "wanted")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = known.counts(wanted, "n")
        plan = found._jdf.queryExecution().executedPlan().toString()
        assert plan.count("Exchange hashpartitioning") == 1
        assert found.filter("n = 1").count() == 1010
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
