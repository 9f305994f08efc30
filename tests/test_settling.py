"""Repeated alignment: settled on documents, it equals running the whole job again and again."""

from __future__ import annotations

import random
from dataclasses import replace
from datetime import datetime, timedelta
from decimal import Decimal

import pytest

from topupflow.plans import alignment
from topupflow.plans.alignment import ALIGNMENT_TABLES, DEFAULT_PARAMS, run_alignment, run_until_stable
from topupflow.sources import Tables, new_run_dir, write_table
from topupflow.sources.schemas import TABLES

START = datetime(2025, 10, 1)


def _tables(spark, lines, posted, sequences):
    """Made-up tables in which type ``Tk`` numbers its documents in sequence ``k``."""
    p = DEFAULT_PARAMS
    rows = {
        "invoice_lines": [(k, number, date, date, f"T{t}", source, None, Decimal(1))
                          for k, (number, date, t, source) in enumerate(lines)],
        "posted_invoices": [(k, f"P{k}", t, 1, 1, date, Decimal(1)) for k, (t, date) in enumerate(posted)],
        "invoice_types": [(t, f"T{t}", 1) for t in range(sequences)],
        "invoice_sources": [(1, 1, p.source)],
        "sequence_assignments": [(t, f"T{t}", p.method, p.book, START, None) for t in range(sequences)],
    }
    root = new_run_dir(spark, "settling")
    for name in ALIGNMENT_TABLES:
        write_table(spark.createDataFrame(rows[name], TABLES[name]), f"{root}/{name}.parquet")
    return Tables.from_dir(spark, root, ALIGNMENT_TABLES)


def _repeated(tables, p):
    runs = 0
    while True:
        runs += 1
        run = run_alignment(tables, p)
        tables = run.tables
        if not run.moved:
            return _dates(run.lines), runs


def _dates(lines):
    return {r.line_id: (r.trx_date, r.gl_date) for r in lines.collect()}


@pytest.mark.parametrize("seed, include_unposted", [(1, False), (2, True)])
def test_random_documents_settle_as_whole_runs_do(spark, seed, include_unposted):
    rng, source = random.Random(seed), DEFAULT_PARAMS.source
    day = lambda: None if rng.random() < 0.1 else START + timedelta(days=rng.randrange(110))
    lines = [(rng.choice([None, *(f"D{k}" for k in range(25))]), day(), rng.randrange(6),
              source if rng.random() < 0.8 else "OTHER") for _ in range(70)]
    tables = _tables(spark, lines, [(t, START + timedelta(days=rng.randrange(100))) for t in range(4)], 6)
    p = replace(DEFAULT_PARAMS, include_unposted=include_unposted)
    settled, runs = run_until_stable(tables, p)
    assert (_dates(settled), runs) == _repeated(tables, p)


def test_a_chain_of_documents_writes_the_lines_once(spark, monkeypatch):
    # Document k has lines in sequences k and k + 1, so the late date of the first travels one a run.
    links, source = 8, DEFAULT_PARAMS.source
    lines = [(f"D{k}", START + timedelta(days=1), t, source) for k in range(links) for t in (k, k + 1)]
    lines.append(("LATE", START + timedelta(days=20), 0, source))
    tables = _tables(spark, lines, [(t, START) for t in range(links + 1)], links + 1)
    written = []
    monkeypatch.setattr(alignment, "write_table", lambda df, path: written.append(path) or write_table(df, path))
    settled, runs = run_until_stable(tables)
    assert len(written) == 1 and runs == links + 1
    assert {dates for dates in _dates(settled).values()} == {(START + timedelta(days=20),) * 2}


def test_files_without_a_source_document_stay(spark):
    source, late = DEFAULT_PARAMS.source, START + timedelta(days=20)
    tables = _tables(spark, [("D1", START, 0, source), (None, late, 0, source)], [(0, late)], 1)
    # Three more files: the first has a line of the same document, the others do not.
    root = new_run_dir(spark, "other lines")
    for k, number in enumerate(["D1", "D2", None]):
        row = (10 + k, number, START, START, "T0", "OTHER", None, Decimal(1))
        spark.createDataFrame([row], TABLES["invoice_lines"]).coalesce(1).write.mode("append").parquet(root)
    tables = tables.appended("invoice_lines", root)
    run = run_alignment(tables)
    assert sum("other lines" in p for p in run.tables.paths["invoice_lines"]) == 2
    assert {r.line_id: (r.trx_date, r.case_no is not None) for r in run.lines.collect()} == {
        0: (late, True), 1: (late, False), 10: (late, True), 11: (START, False), 12: (START, False)}
