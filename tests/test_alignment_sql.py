"""Alignment queries agree with their reference SQL on the sf0.01 tables."""

import pytest

from topupflow.plans import alignment as plan
from topupflow.plans import alignment_sql as sql
from tests.compare import assert_same_rows

CASES = [
    (plan.assign_sequence, sql.ACTIVE_SEQUENCE_PAIRS_SQL),
    (plan.posted_history, sql.POSTED_HISTORY_SQL),
    (plan.latest_pending_date, sql.LATEST_PENDING_DATE_SQL),
    (plan.latest_pending_date_by_month, sql.LATEST_PENDING_DATE_BY_MONTH_SQL),
    (plan.latest_posted_date, sql.LATEST_POSTED_DATE_SQL),
    (plan.date_context, sql.DATE_CONTEXT_SQL),
    (plan.classify_date_case, sql.DATE_CASES_SQL),
    (plan.document_date_decisions, sql.DOCUMENT_DECISIONS_SQL),
    (plan.lines_of_source_documents, sql.SOURCE_DOCUMENT_LINES_SQL),
    (plan.date_change_audit, sql.DATE_CHANGE_AUDIT_SQL),
    (plan.alignment_case_counts, sql.CASE_COUNTS_SQL),
    (plan.unassigned_invoice_lines, sql.UNASSIGNED_LINES_SQL),
    (plan.alignment_residue_by_sequence, sql.RESIDUE_BY_SEQUENCE_SQL),
    (plan.align_invoice_dates, sql.ALIGNED_LINES_SQL),
]


@pytest.mark.parametrize("query,reference", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, table_dir, query, reference):
    assert_same_rows(query(spark, table_dir), table_dir, reference)
