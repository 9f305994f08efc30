"""Hand-worked answers for repeated assignments and the retry backlog; all rows are made up."""

from datetime import datetime
from decimal import Decimal

from topupflow.operators.alignment import AlignmentParams, posted_history
from topupflow.operators.analytics import promotion_retry_backlog
from topupflow.sources.schemas import (ERRORS, INVOICE_SOURCES, INVOICE_TYPES, POSTED_INVOICES,
                                       SEQUENCE_ASSIGNMENTS, STAGING)

DAY = datetime(2025, 1, 10)


def test_each_active_assignment_gives_a_posted_pair(spark):
    p = AlignmentParams(as_of=datetime(2025, 6, 1))
    frame = spark.createDataFrame
    history = posted_history(
        frame([(1, "N1", 7, 3, 5, DAY, Decimal(1))], POSTED_INVOICES), frame([(7, "TYPE", 5)], INVOICE_TYPES),
        frame([(3, 5, p.source)], INVOICE_SOURCES),
        frame([(90, "TYPE", p.method, p.book, datetime(2024, month, 1), None) for month in (1, 2)],
              SEQUENCE_ASSIGNMENTS), p)
    assert [tuple(r) for r in history.collect()] == [(1, 90, DAY)] * 2


def test_retry_backlog_counts_runs_and_takes_the_latest_code(spark):
    def staged(number, transaction, status="E", amount=10):
        return (number, transaction, "O", "BA", DAY, Decimal(amount), status, "SOA", DAY, None, None)

    def logged(code, transaction, run, day):
        key = f"TRANSACTION_ID = {transaction}"
        return ("P", "X", datetime(2025, 2, day), "T", "K", code, None, None, "E", key, run, DAY, 1)

    staging = [staged(1, "A"), staged(2, "A", amount=5), staged(3, "B"), staged(4, None), staged(5, ""),
               staged(6, "C", status="S"), staged(7, "a")]
    errors = [logged("E001", "A", 1, 1), logged("E002", "A", 2, 2), logged("E002", "A", 2, 2),
              logged("E001", "B", 3, 3), logged("E002", "B", 3, 3), logged("E004", "a", 4, 4),
              logged("E001", "", 5, 5)]
    rows = promotion_retry_backlog(spark.createDataFrame(staging, STAGING), spark.createDataFrame(errors, ERRORS))
    assert sorted(map(tuple, rows.collect()), key=str) == sorted(
        [("E002", 2, 2, Decimal(15)), ("E001", 1, 1, Decimal(10)), (None, 0, 3, Decimal(30))], key=str)
