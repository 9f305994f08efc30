"""Chained and repeated jobs, checked against brute-force counts and fixed-point properties."""

import os
from collections import Counter
from datetime import date, datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from topupflow.operators import alignment as align_ops
from topupflow.plans import alignment, retention
from topupflow.plans.retention import run_catch_up, run_retention
from topupflow.sources import Tables
from topupflow.sources.schemas import INVOICE_LINES


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def base(request):
    path = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    if not os.path.isdir(path):
        pytest.skip(f"no {request.param} tables")
    return path


def _column(base, table, *columns):
    t = pq.read_table(os.path.join(base, f"{table}.parquet"), columns=list(columns))
    return list(zip(*(t.column(c).to_pylist() for c in columns)))


def test_one_month_catch_up_is_one_retention_run(spark, base):
    tables = Tables.from_dir(spark, base, retention.RETENTION_TABLES)
    results, _ = run_catch_up(tables, date(2025, 11, 1), date(2025, 11, 1), 12, 18)
    run = run_retention(tables, retention.DEFAULT_CONTEXT.at(datetime(2025, 11, 30, 23)), 12, 18)
    got = Counter(tuple(r) for r in results.drop("run_as_of").collect())
    want = Counter(tuple(r) for r in run.actions.select("table_name", "id_record", "action")
                   .collect())
    assert got == want
    assert {r.run_as_of for r in results.collect()} <= {datetime(2025, 11, 30, 23)}


def test_catch_up_never_removes_a_row_twice(spark, base):
    results = retention.retention_catch_up(spark, base).collect()
    removed = Counter((r.table_name, r.id_record) for r in results
                      if r.action in ("purged", "archived"))
    assert all(n == 1 for n in removed.values())
    keys = Counter((r.run_as_of, r.table_name, r.id_record) for r in results)
    assert all(n == 1 for n in keys.values())


def test_alignment_reruns_end_at_a_fixed_point(spark, base):
    result = alignment.align_until_stable(spark, base)
    runs = {r.runs for r in result.select("runs").distinct().collect()}
    assert len(runs) == 1 and runs.pop() >= 1
    tables = Tables.from_dir(spark, base, alignment.ALIGNMENT_TABLES)
    original = tables.df("invoice_lines")
    assert result.count() == original.count()
    final = (original.drop("trx_date", "gl_date")
             .join(result.select("line_id", "trx_date", "gl_date"), "line_id")
             .select(*[f.name for f in INVOICE_LINES.fields]))
    again = align_ops.align_dates(final, *(tables.df(n) for n in alignment.ALIGNMENT_TABLES[1:]),
                                  alignment.DEFAULT_PARAMS).lines
    moved = again.filter(~F.col("trx_date").eqNullSafe(F.col("orig_trx_date"))).count()
    assert moved == 0


def test_preview_matches_each_month_end_run(spark, base):
    preview = Counter()
    for r in retention.retention_preview(spark, base).collect():
        preview[(r.run_as_of, r.table_name, r.action)] = r.rows
    tables = Tables.from_dir(spark, base, retention.RETENTION_TABLES)
    expected = Counter()
    for as_of in retention.month_end_runs(retention.DEFAULT_FIRST_MONTH,
                                          retention.DEFAULT_LAST_MONTH):
        run = run_retention(tables, retention.DEFAULT_CONTEXT.at(as_of),
                            retention.DEFAULT_STAGING_MONTHS, retention.DEFAULT_LEDGER_MONTHS)
        for r in run.actions.collect():
            expected[(as_of, r.table_name, r.action)] += 1
    assert preview == expected
    assert sum(expected.values()) > 0


def test_repeated_orphans_count_the_catch_up_reports(spark, base):
    seen = {}
    for r in retention.retention_catch_up(spark, base).collect():
        if r.table_name == "staging" and r.action == "E004":
            seen.setdefault(r.id_record, []).append(r.run_as_of)
    want = {i: (len(v), min(v), max(v)) for i, v in seen.items() if len(v) >= 2}
    got = {r.id_record: (r.runs, r.first_run, r.last_run)
           for r in retention.repeated_orphans(spark, base).collect()}
    assert got == want
