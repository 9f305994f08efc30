"""Date alignment on a hand-worked table: one sequence per letter, one document per line.

Dates are month-day in 2024; all names and numbers are made up for the test.
"""

from dataclasses import replace
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from topupflow.operators.alignment import AlignmentParams, align_dates
from topupflow.sources.schemas import (INVOICE_LINES, INVOICE_SOURCES, INVOICE_TYPES,
                                       POSTED_INVOICES, SEQUENCE_ASSIGNMENTS)

P = AlignmentParams(as_of=datetime(2024, 6, 1, 12), source="SRC", method="A", book=1)
START = datetime(2020, 1, 1)


def d(month, day):
    return datetime(2024, month, day)


# sequence letter -> (type id, last posted date or "null" or None for no posted rows)
SEQUENCES = {"A": (1, d(3, 10)), "B": (2, d(3, 10)), "C": (3, d(3, 10)), "D": (4, "null"),
             "E": (5, None)}
# (sequence, line date, case, new date, attribute5 after; None = unchanged)
EXPECTED = [
    ("A", d(1, 5), 7, d(1, 5), "05/01/2024"),
    ("A", d(2, 3), 1, d(3, 10), None),
    ("A", d(2, 20), 1, d(3, 10), None),
    ("B", d(2, 7), 5, d(3, 15), "07/02/2024"),
    ("B", d(3, 2), 2, d(3, 15), "02/03/2024"),
    ("B", d(3, 15), 2, d(3, 15), "15/03/2024"),
    ("C", d(2, 7), 7, d(2, 7), "07/02/2024"),
    ("C", d(3, 2), 3, d(3, 10), "02/03/2024"),
    ("C", d(4, 1), 4, d(4, 9), "01/04/2024"),
    ("C", d(4, 9), 4, d(4, 9), "09/04/2024"),
    ("D", d(2, 3), 7, d(2, 20), "03/02/2024"),
    ("D", d(2, 20), 7, d(2, 20), "20/02/2024"),
    ("D", d(3, 1), 6, d(3, 4), "01/03/2024"),
    ("D", d(3, 4), 6, d(3, 4), "04/03/2024"),
    ("E", d(2, 3), None, d(2, 3), None),
]


def _inputs(spark, lines_rows):
    lines = spark.createDataFrame(lines_rows, INVOICE_LINES)
    types = spark.createDataFrame([(tid, f"TYPE-{s}", 1) for s, (tid, _) in SEQUENCES.items()],
                                  INVOICE_TYPES)
    sources = spark.createDataFrame([(50, 1, "SRC"), (51, 1, "OTHER")], INVOICE_SOURCES)
    assignments = spark.createDataFrame(
        [(100 + tid, f"TYPE-{s}", "A", 1, START, None) for s, (tid, _) in SEQUENCES.items()]
        # lapsed at midnight of the run day, manual, other book: all inactive
        + [(900, "TYPE-A", "A", 1, START, datetime(2024, 6, 1)), (901, "TYPE-A", "M", 1, START, None),
           (902, "TYPE-A", "A", 2, START, None)],
        SEQUENCE_ASSIGNMENTS)
    posted = []
    for s, (tid, last) in SEQUENCES.items():
        if last is None:
            continue
        date = None if last == "null" else last
        posted += [(tid * 10, f"P{s}1", tid, 50, 1, date, None),
                   (tid * 10 + 1, f"P{s}2", tid, 50, 1, None if date is None else d(1, 1), None),
                   # another source's later posting does not count
                   (tid * 10 + 2, f"P{s}3", tid, 51, 1, d(5, 30), None)]
    return lines, spark.createDataFrame(posted, POSTED_INVOICES), types, sources, assignments


def _lines():
    return [(i, f"N{i}", date, date, f"TYPE-{s}", "SRC", None, None)
            for i, (s, date, *_rest) in enumerate(EXPECTED)]


@pytest.fixture(scope="module")
def result(spark):
    return align_dates(*_inputs(spark, _lines()), P)


def test_cases_and_new_dates(result):
    rows = {r.line_id: r for r in result.lines.collect()}
    decisions = {r.trx_number: r for r in result.decisions.collect()}
    for i, (_s, date, case, new, saved) in enumerate(EXPECTED):
        line = rows[i]
        assert line.trx_date == new, (i, line)
        assert line.gl_date == new, (i, line)
        assert line.attribute5 == saved, (i, line)
        if case is None:
            assert f"N{i}" not in decisions
        else:
            assert decisions[f"N{i}"].case_no == case, (i, decisions[f"N{i}"])


def test_new_date_never_before_line_date(result):
    bad = result.classified.filter(F.col("new_date") < F.col("dx")).count()
    assert bad == 0


def test_rerun_drifts_by_case_five(spark, result):
    first = [(r.line_id, r.trx_number, r.trx_date, r.gl_date, r.cust_trx_type_name,
              r.batch_source_name, r.attribute5, r.amount)
             for r in result.lines.collect()]
    again = align_dates(*_inputs(spark, first), P)
    moved = {r.line_id: r.trx_date for r in again.lines.collect()}
    assert moved[0] == d(3, 10)
    case = {r.trx_number: r.case_no for r in again.decisions.collect()}
    assert case["N0"] == 5


def test_unposted_sequences_follow_rules_six_and_seven_when_included(spark):
    rows = [(i, f"N{i}", date, date, "TYPE-E", "SRC", None, None)
            for i, date in enumerate([d(1, 5), d(1, 9), d(2, 3), d(2, 20)])]
    result = align_dates(*_inputs(spark, rows), replace(P, include_unposted=True))
    got = {r.trx_number: (r.case_no, r.new_date) for r in result.decisions.collect()}
    assert got == {"N0": (7, d(1, 9)), "N1": (7, d(1, 9)), "N2": (6, d(2, 20)), "N3": (6, d(2, 20))}
    assert align_dates(*_inputs(spark, rows), P).decisions.count() == 0


def test_document_moves_together_and_other_sources_follow(spark):
    rows = [
        (1, "DOC", d(2, 3), d(2, 3), "TYPE-A", "SRC", None, None),
        (2, "DOC", d(2, 20), d(2, 20), "TYPE-A", "SRC", None, None),
        (3, "DOC", d(1, 1), d(1, 1), "TYPE-X", "ELSEWHERE", "kept", None),
        (4, None, d(1, 2), d(1, 2), "TYPE-A", "SRC", None, None),
        (5, "LONE", d(1, 3), d(1, 3), "TYPE-X", "ELSEWHERE", None, None),
    ]
    out = {r.line_id: r for r in align_dates(*_inputs(spark, rows), P).lines.collect()}
    assert out[1].trx_date == out[2].trx_date == out[3].trx_date == d(3, 10)
    assert out[3].gl_date == d(3, 10) and out[3].attribute5 == "kept"
    assert out[4].trx_date == d(1, 2) and out[4].gl_date == d(1, 2)
    assert out[5].trx_date == d(1, 3)
    assert len(out) == len(rows)
