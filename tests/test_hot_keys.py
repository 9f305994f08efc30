"""Joins back to per-key results when one key holds a third of the rows (made-up keys)."""

import contextlib
import io
from collections import Counter
from datetime import datetime
from decimal import Decimal

import pytest

from topupflow.functions import join_to_keys
from topupflow.operators import keys


@pytest.fixture(scope="module")
def rows(spark):
    data = ([("HOT", i) for i in range(1000)]
            + [(f"K{i}", 1000 + i) for i in range(1900)]
            + [(None, 3000 + i) for i in range(100)])
    return spark.createDataFrame(data, "k string, n long").repartition(6)


@pytest.fixture(scope="module")
def per_key(spark):
    # every key but K0..K99, plus one key that no row carries
    data = [("HOT", "h")] + [(f"K{i}", f"v{i}") for i in range(100, 1900)] + [("UNUSED", "u")]
    return spark.createDataFrame(data, "k string, v string")


def _bag(df):
    return Counter(tuple(r) for r in df.select("k", "n", "v").collect())


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_equals_plain_join(rows, per_key, how):
    assert _bag(join_to_keys(rows, per_key, "k", how)) == _bag(rows.join(per_key, "k", how))


@pytest.mark.parametrize("how", ["inner", "left"])
def test_spark_splits_a_hot_key(spark, rows, how):
    # thresholds low enough for a small table; automatic broadcasts off
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5"}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        per_key = rows.filter("k is not null").groupBy("k").count()
        joined = join_to_keys(rows.repartition(40), per_key, "k", how)
        joined.collect()
        out = io.StringIO()
        with contextlib.redirect_stdout(out):
            joined.explain()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in out.getvalue()


def _plain_join(monkeypatch, module):
    """Make ``module`` join in one plan, without writing the per-key rows first."""
    monkeypatch.setattr(module, "join_to_keys",
                        lambda rows, per_key, key, how="inner": rows.join(per_key, key, how))


def test_promotion_with_a_hot_id_equals_the_plain_join(spark, monkeypatch):
    from topupflow.operators import promotion as promo
    from topupflow.sources.schemas import LEDGER, STAGING

    # made-up staging: one id on a third of the rows, some refused (no account)
    t0 = datetime(2024, 1, 10, 9)
    def staged(i, tid, account="BA", status=None):
        return (i, tid, f"O{i}", account, t0, Decimal(10), status, "SOA", t0, None, None)
    rows = ([staged(i, "HOT", account=None if i % 7 == 0 else "BA") for i in range(1, 301)]
            + [staged(1000 + i, f"T{i % 450}", status="E" if i % 5 == 0 else None)
               for i in range(600)])
    staging = spark.createDataFrame(rows, STAGING).repartition(4)
    ledger_values = {f.name: None for f in LEDGER}
    ledger = spark.createDataFrame(
        [tuple({**ledger_values, "id_record": 5000 + i, "transaction_id": f"T{i}",
                "creation_date": t0, "created_by": 1}[f.name] for f in LEDGER)
         for i in range(0, 450, 9)], LEDGER)
    cols = ["id_record", "transaction_id", "outcome", "new_status"]
    plain = Counter(tuple(r) for r in promo.decide_promotion(
        promo.select_pending(staging), ledger).select(cols).collect())
    _plain_join(monkeypatch, promo)
    split = Counter(tuple(r) for r in promo.decide_promotion(
        promo.select_pending(staging), ledger).select(cols).collect())
    assert split == plain
    assert sum(1 for (_, tid, outcome, _) in split if tid == "HOT" and outcome == "inserted") == 1


def test_intake_with_a_hot_id_equals_the_plain_join(spark, monkeypatch):
    from topupflow.operators import intake as intake_ops
    from topupflow.sources.schemas import REQUESTS, STAGING

    # made-up requests: a replay storm of one id plus ordinary traffic
    t0 = datetime(2025, 11, 1, 8)
    reqs = ([(i, t0, "BA", "1/2/2024", "10", "HOT", "O") for i in range(1, 401)]
            + [(1000 + i, t0, "BA", "1/2/2024", "10", f"T{i % 300}", "O") for i in range(800)]
            + [(5000, t0, None, "1/2/2024", "10", "HOT", "O")])
    requests = spark.createDataFrame(reqs, REQUESTS).repartition(4)
    staging = spark.createDataFrame(
        [(9000 + i, f"T{i}", "O", "BA", t0, None, "S", "SOA", t0, None, None)
         for i in range(0, 300, 11)], STAGING)
    cols = ["arrival_seq", "reason", "accepted"]
    plain = Counter(tuple(r) for r in intake_ops.classify_intake(requests, staging)
                    .select(cols).collect())
    _plain_join(monkeypatch, intake_ops)
    split = Counter(tuple(r) for r in intake_ops.classify_intake(requests, staging)
                    .select(cols).collect())
    assert split == plain
    assert split[(1, None, True)] == 1 and split[(2, "duplicate", False)] == 1


def test_alignment_rewrite_with_a_hot_document_equals_the_plain_join(spark, monkeypatch):
    from topupflow.operators import alignment as align_ops

    # made-up lines: one document number on a third of the lines, some NULL numbers
    d = datetime(2024, 3, 5)
    lines = spark.createDataFrame(
        [(i, "DOC" if i % 3 == 0 else (None if i % 50 == 1 else f"N{i % 200}"), d, d, "T",
          "SRC" if i % 2 else "OTHER", None, Decimal(1)) for i in range(900)],
        "line_id long, trx_number string, trx_date timestamp_ntz, gl_date timestamp_ntz, "
        "cust_trx_type_name string, batch_source_name string, attribute5 string, "
        "amount decimal(38,10)").repartition(4)
    decisions = spark.createDataFrame(
        [("DOC", 2, datetime(2024, 3, 9))] + [(f"N{i}", 7, datetime(2024, 3, 20))
                                             for i in range(0, 200, 3)],
        "trx_number string, case_no int, new_date timestamp_ntz")
    plain = Counter(tuple(r) for r in align_ops.rewrite_lines(lines, decisions, "SRC").collect())
    _plain_join(monkeypatch, align_ops)
    split = Counter(tuple(r) for r in align_ops.rewrite_lines(lines, decisions, "SRC").collect())
    assert split == plain and sum(split.values()) == 900


def test_counts_of_many_keys_are_not_broadcast(rows, monkeypatch):
    monkeypatch.setattr(keys, "FEW_KEYS", 100)
    wanted = rows.filter("k is not null").select("k").distinct()
    counted = wanted.join(keys.counts_of_keys(rows, wanted, "k", "found"), "k", "left")
    assert {r.k: r.found for r in counted.collect()} == {"HOT": 1000, **{f"K{i}": 1 for i in range(1900)}}
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        counted.explain()
    assert "SortMergeJoin" in out.getvalue() and "BroadcastHashJoin" not in out.getvalue()
