"""The index of known ids, and lookups that leave the large table where it is."""

from __future__ import annotations

from collections import Counter

import pytest
from pyspark.sql import functions as F

from topupflow.operators.keys import counts_of_keys, key_counts
from topupflow.sources import new_run_dir
from topupflow.streaming import known_ids
from topupflow.streaming.known_ids import KnownIds


def _ids(spark, start, end):
    return spark.range(start, end).select(F.concat(F.lit("T"), "id").alias("transaction_id"))


@pytest.fixture
def small_buckets(monkeypatch):
    monkeypatch.setattr(known_ids, "BUCKET_ROWS", 50)


def test_a_batch_reads_as_little_of_a_large_table_as_of_a_small_one(spark, small_buckets):
    batch = _ids(spark, 90, 95)
    for rows in (1_000, 20_000):
        known = KnownIds(spark, "transaction_id").with_rows(_ids(spark, 0, rows), rows, new_run_dir(spark, "known"))
        near = known.near(batch)
        assert near.join(batch, "transaction_id").count() == 5
        assert near.count() < 5 * 2 * 50


def test_many_batches_leave_few_runs_with_exact_counts(spark, small_buckets):
    known, expected = KnownIds(spark, "transaction_id"), Counter()
    for k in range(20):
        rows = _ids(spark, 30 * k, 30 * k + 40)
        expected.update(r[0] for r in rows.collect())
        known = KnownIds.from_json(spark, "transaction_id", known.to_json())
        known = known.with_rows(rows.unionByName(spark.createDataFrame([(None,)], "transaction_id string")), 41,
                                new_run_dir(spark, "known"))
    assert len(known.runs) < 8
    everything = _ids(spark, 0, 1000)
    assert {r[0]: r[1] for r in known.counts(everything, "n").collect()} == expected


def test_too_many_buckets_mean_a_whole_scan(spark, small_buckets, monkeypatch):
    monkeypatch.setattr(known_ids, "MAX_BUCKETS_READ", 3)
    known = KnownIds(spark, "transaction_id").with_rows(_ids(spark, 0, 900), 900, new_run_dir(spark, "known"))
    assert known.near(_ids(spark, 0, 100)).count() == 900
    assert KnownIds(spark, "transaction_id").near(_ids(spark, 0, 9)).collect() == []


def test_few_keys_are_sent_to_the_large_table(spark):
    table, wanted = _ids(spark, 0, 5000).unionAll(_ids(spark, 0, 10)), _ids(spark, 5, 20)
    found = counts_of_keys(table, wanted, "transaction_id", "n")
    assert {r[0]: r[1] for r in found.collect()} == {f"T{k}": 2 if k < 10 else 1 for k in range(5, 20)}
    plan = found._jdf.queryExecution().executedPlan().toString()
    # The join lies below the shuffle, so only its matches are shuffled.
    assert plan.index("Exchange hashpartitioning") < plan.index("LeftSemi")


def test_many_keys_fall_back_to_counting_the_table(spark, monkeypatch):
    monkeypatch.setattr("topupflow.operators.keys.FEW_KEYS", 3)
    table = _ids(spark, 0, 50)
    assert set(counts_of_keys(table, _ids(spark, 0, 9), "transaction_id", "n").collect()) \
        == set(key_counts(table, "transaction_id", "n").collect())
