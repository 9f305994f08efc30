"""Intake rules on small hand-built requests, including odd and dirty values.

All accounts, ids and amounts below are made up for the tests.
"""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from topupflow.operators.intake import classify_intake, stage_rows
from topupflow.operators.keys import in_sorted_ranges, number_consecutively
from topupflow.sources.schemas import REQUESTS, STAGING

T0 = datetime(2025, 11, 1, 8, 0, 0)


def _request(seq, account="BA1", date="1/2/2024", amount="10", tid=None, overall="O1"):
    tid = f"T{seq}" if tid is None else tid
    return (seq, T0, account, date, amount, tid, overall)


def _staged(id_record, tid):
    return (id_record, tid, "O", "BA", T0, None, "S", "SOA", T0, None, None)


CASES = [
    (_request(1, account="A" * 50, tid="T" * 30, overall="O" * 100), None),
    (_request(2, account=None), "account_missing"),
    (_request(3, account=""), "account_missing"),
    (_request(4, account=" "), None),
    (_request(5, account="A" * 51, date="x"), "account_too_long"),
    (_request(6, date=None), "date_missing"),
    (_request(7, date="31/02/2024"), "date_invalid"),
    (_request(8, date="29/02/2024"), None),
    (_request(9, date="01/02/2024"), None),
    (_request(10, date=" 1/2/2024"), "date_invalid"),
    (_request(11, date="2024-02-01"), "date_invalid"),
    (_request(12, amount=None), "amount_missing"),
    (_request(13, amount="abc"), "amount_invalid"),
    (_request(113, amount="25\n"), "amount_invalid"),
    (_request(213, amount="9" * 29), "amount_invalid"),   # more digits than the column holds
    (_request(114, date="1/2/2024\n"), "date_invalid"),
    (_request(14, amount="-5"), None),
    (_request(15, amount="0"), None),
    (_request(16, amount="1,50"), "amount_invalid"),
    (_request(17, amount="+5"), "amount_invalid"),
    (_request(18, tid=""), "transaction_id_missing"),
    (_request(19, tid="T" * 31), "transaction_id_too_long"),
    (_request(20, overall=None), "overall_id_missing"),
    (_request(21, overall="O" * 101), "overall_id_too_long"),
    # two valid requests with one id: the first wins
    (_request(30, tid="DUP"), None),
    (_request(31, tid="DUP"), "duplicate"),
    # a rejected request does not use up the id
    (_request(40, amount="bad", tid="LATE"), "amount_invalid"),
    (_request(41, tid="LATE"), None),
    # ids already staged once or twice; case and spaces matter
    (_request(50, tid="STAGED1"), "duplicate"),
    (_request(51, tid="STAGED2"), "duplicate_ambiguous"),
    (_request(52, tid="staged1"), None),
    (_request(53, tid="STAGED1 "), None),
]

STAGING_ROWS = [_staged(900, "STAGED1"), _staged(901, "STAGED2"), _staged(902, "STAGED2"),
                _staged(903, None)]


@pytest.fixture(scope="module")
def classified(spark):
    requests = spark.createDataFrame([c[0] for c in CASES], REQUESTS)
    staging = spark.createDataFrame(STAGING_ROWS, STAGING)
    return classify_intake(requests, staging)


def test_each_request_gets_its_first_failure(classified):
    got = {r.arrival_seq: r.reason for r in classified.collect()}
    assert got == {c[0][0]: c[1] for c in CASES}


def test_every_request_answered_once(classified):
    assert classified.count() == len(CASES)
    assert classified.select("arrival_seq").distinct().count() == len(CASES)


def test_ids_consecutive_in_arrival_order(classified):
    accepted = classified.filter("accepted")
    numbered = number_consecutively(accepted, "arrival_seq", 1000).collect()
    by_seq = sorted((r.arrival_seq, r.id_record) for r in numbered)
    assert [i for _, i in by_seq] == list(range(1001, 1001 + len(by_seq)))


def test_numbering_across_ranges_matches_a_plain_rank(spark):
    # sparse, unordered arrival numbers spread over many small ranges
    seqs = [7, 3, 1000, 55, 56, 999_999, 12, 400, 401, 402, 5_000_000, 9]
    df = spark.createDataFrame([(s,) for s in seqs], "arrival_seq long").repartition(5)
    got = {r.arrival_seq: r.id_record for r in number_consecutively(df, "arrival_seq", 10, ranges=6).collect()}
    assert got == {s: 10 + i + 1 for i, s in enumerate(sorted(seqs))}


def test_ranges_stay_even_when_arrival_numbers_cluster(spark):
    # a dense run, one huge gap, then a tight cluster: equal-width ranges would
    # put nearly every row into the first one
    seqs = list(range(1, 1201)) + [10**15 + i for i in range(300)]
    df = spark.createDataFrame([(s,) for s in seqs], "arrival_seq long").repartition(6)
    numbered = number_consecutively(df, "arrival_seq", 0, ranges=15)
    assert {r.arrival_seq: r.id_record for r in numbered.collect()} == {s: i + 1 for i, s in enumerate(sorted(seqs))}
    sizes = [r["count"] for r in in_sorted_ranges(df, "arrival_seq", 15).groupBy("_range").count().collect()]
    assert sum(sizes) == len(seqs) and max(sizes) <= 200


def test_readers_of_the_numbers_do_not_sort_again(spark):
    df = spark.range(1000).select(F.col("id").alias("arrival_seq"))
    plan = number_consecutively(df, "arrival_seq", 0).select("id_record")._jdf.queryExecution().executedPlan().toString()
    assert "rangepartitioning" not in plan and plan.count("Sort [arrival_seq") == 0


def test_rows_without_arrival_number_keep_a_null_id(spark):
    df = spark.createDataFrame([(3,), (None,), (1,)], "arrival_seq long")
    got = sorted((r.arrival_seq or 0, r.id_record or 0)
                 for r in number_consecutively(df, "arrival_seq", 5).collect())
    assert got == [(0, 0), (1, 6), (3, 7)]


def test_result_does_not_depend_on_partitioning(spark, classified):
    requests = spark.createDataFrame([c[0] for c in reversed(CASES)], REQUESTS).repartition(7)
    staging = spark.createDataFrame(STAGING_ROWS, STAGING).repartition(3)
    again = classify_intake(requests, staging)
    cols = ["arrival_seq", "reason", "accepted"]
    assert sorted(again.select(cols).collect()) == sorted(classified.select(cols).collect())


def test_staged_rows_keep_text_and_parse_fields(classified):
    numbered = number_consecutively(classified.filter("accepted"), "arrival_seq", 0)
    rows = {r.transaction_id: r for r in stage_rows(numbered).collect()}
    blank = rows["T4"]
    assert blank.billing_account == " "
    assert blank.status is None and blank.created_by == "SOA" and blank.creation_date == T0
    assert rows["T8"].refill_date == datetime(2024, 2, 29)
    assert rows["T14"].refill_amount == -5
    assert stage_rows(numbered).dtypes == [(f.name, f.dataType.simpleString()) for f in STAGING]


def test_amount_text_forms_compare_equal(spark):
    requests = spark.createDataFrame(
        [_request(1, amount="25"), _request(2, amount="25.0"), _request(3, amount="25.00")],
        REQUESTS)
    staging = spark.createDataFrame([], STAGING)
    amounts = classify_intake(requests, staging).select("refill_amount").distinct().collect()
    assert len(amounts) == 1 and amounts[0][0] == 25


def test_null_ids_never_collide(spark):
    staging = spark.createDataFrame([_staged(1, None), _staged(2, None)], STAGING)
    requests = spark.createDataFrame([_request(1, tid="NEW")], REQUESTS)
    got = classify_intake(requests, staging).filter(F.col("accepted")).count()
    assert got == 1
