"""Reference SQL for the alignment queries, written for DuckDB.

Each constant states, as plain set-based SQL over the tables registered as
views under their own names, what the matching entry point in
``topupflow.plans.alignment`` returns with its default parameters (run time
2026-01-15 12:00:00, source TOPUP_AUTO, method A, book 1).  The tests compare
the Spark results with these.
"""

ALIGNMENT_CTES = """
WITH active AS (
  SELECT DISTINCT doc_sequence_id, category_code FROM sequence_assignments
  WHERE method_code = 'A' AND set_of_books_id = 1
    AND start_date <= TIMESTAMP '2026-01-15 12:00:00'
    AND (end_date IS NULL OR end_date >= TIMESTAMP '2026-01-15 12:00:00')
), pairs AS (
  SELECT l.line_id, a.doc_sequence_id, l.trx_number, l.trx_date
  FROM invoice_lines l JOIN active a ON l.cust_trx_type_name = a.category_code
  WHERE l.batch_source_name = 'TOPUP_AUTO'
), hist AS (
  SELECT p.customer_trx_id, a.doc_sequence_id, p.trx_date
  FROM posted_invoices p
  JOIN invoice_types t ON t.cust_trx_type_id = p.cust_trx_type_id
  JOIN active a ON a.category_code = t.name
  WHERE EXISTS (SELECT 1 FROM invoice_sources s
                WHERE s.batch_source_id = p.batch_source_id AND s.org_id = p.org_id
                  AND s.name = 'TOPUP_AUTO')
), dint AS (
  SELECT doc_sequence_id, max(trx_date) AS dint FROM pairs GROUP BY doc_sequence_id
), dmonth AS (
  SELECT doc_sequence_id, CAST(date_trunc('month', trx_date) AS DATE) AS month,
         max(trx_date) AS dint_month
  FROM pairs WHERE trx_date IS NOT NULL GROUP BY 1, 2
), dsys AS (
  SELECT doc_sequence_id, max(trx_date) AS dsys FROM hist GROUP BY doc_sequence_id
), ctx AS (
  SELECT d.doc_sequence_id, d.trx_number, d.dx, i.dint, m.dint_month, s.dsys
  FROM (SELECT DISTINCT doc_sequence_id, trx_number, trx_date AS dx FROM pairs
        WHERE trx_date IS NOT NULL) d
  JOIN dsys s ON s.doc_sequence_id = d.doc_sequence_id
  JOIN dint i ON i.doc_sequence_id = d.doc_sequence_id
  JOIN dmonth m ON m.doc_sequence_id = d.doc_sequence_id
               AND m.month = CAST(date_trunc('month', d.dx) AS DATE)
), months AS (
  SELECT *, date_trunc('month', dx) AS mx, date_trunc('month', dint) AS mint,
         date_trunc('month', dsys) AS msys FROM ctx
), cls AS (
  SELECT doc_sequence_id, trx_number, dx, dsys,
    CAST(CASE WHEN mx = mint AND mint < msys THEN 1
              WHEN mx = msys AND msys = mint THEN 2
              WHEN mx = msys AND msys < mint THEN 3
              WHEN msys < mx AND mx <= mint THEN 4
              WHEN mx < msys AND msys = mint THEN 5
              WHEN mx = mint THEN 6 ELSE 7 END AS INTEGER) AS case_no,
    CASE WHEN mx = mint AND mint < msys THEN dsys
         WHEN mx = msys AND msys = mint THEN greatest(dx, dsys, dint)
         WHEN mx = msys AND msys < mint THEN greatest(dx, dint_month, dsys)
         WHEN msys < mx AND mx <= mint THEN greatest(dx, dint_month)
         WHEN mx < msys AND msys = mint THEN greatest(dint, dsys)
         WHEN mx = mint THEN greatest(dx, dint)
         ELSE greatest(dx, dint_month) END AS new_date
  FROM months
), latest AS (
  SELECT trx_number, max(new_date) AS new_date FROM cls
  WHERE trx_number IS NOT NULL GROUP BY trx_number
), dec AS (
  SELECT l.trx_number, CAST(min(c.case_no) AS INTEGER) AS case_no, l.new_date
  FROM latest l JOIN cls c ON c.trx_number = l.trx_number AND c.new_date = l.new_date
  GROUP BY l.trx_number, l.new_date
), src AS (
  SELECT DISTINCT trx_number FROM invoice_lines
  WHERE batch_source_name = 'TOPUP_AUTO' AND trx_number IS NOT NULL
), audit AS (
  SELECT d.trx_number, d.case_no, min(l.trx_date) AS old_date, d.new_date,
         count(*) AS lines,
         count(*) FILTER (WHERE l.trx_date IS NULL OR l.trx_date <> d.new_date) AS moved,
         coalesce(d.new_date < (SELECT max(c.dsys) FROM cls c WHERE c.trx_number = d.trx_number),
                  false) AS before_posted
  FROM dec d JOIN invoice_lines l ON l.trx_number = d.trx_number
  GROUP BY d.trx_number, d.case_no, d.new_date
)
"""

ACTIVE_SEQUENCE_PAIRS_SQL = ALIGNMENT_CTES + "SELECT line_id, doc_sequence_id FROM pairs"

POSTED_HISTORY_SQL = ALIGNMENT_CTES + "SELECT customer_trx_id, doc_sequence_id, trx_date FROM hist"

LATEST_PENDING_DATE_SQL = ALIGNMENT_CTES + "SELECT doc_sequence_id, dint FROM dint"

LATEST_PENDING_DATE_BY_MONTH_SQL = ALIGNMENT_CTES + \
    "SELECT doc_sequence_id, month, dint_month FROM dmonth"

LATEST_POSTED_DATE_SQL = ALIGNMENT_CTES + "SELECT doc_sequence_id, dsys FROM dsys"

DATE_CONTEXT_SQL = ALIGNMENT_CTES + \
    "SELECT doc_sequence_id, trx_number, dx, dint, dint_month, dsys FROM ctx"

DATE_CASES_SQL = ALIGNMENT_CTES + \
    "SELECT doc_sequence_id, trx_number, dx, case_no, new_date FROM cls"

DOCUMENT_DECISIONS_SQL = ALIGNMENT_CTES + "SELECT trx_number, case_no, new_date FROM dec"

SOURCE_DOCUMENT_LINES_SQL = ALIGNMENT_CTES + """
SELECT l.line_id, l.trx_number FROM invoice_lines l JOIN src s ON s.trx_number = l.trx_number
"""

DATE_CHANGE_AUDIT_SQL = ALIGNMENT_CTES + """
SELECT trx_number, case_no, old_date, new_date, lines, moved, before_posted FROM audit
"""

CASE_COUNTS_SQL = ALIGNMENT_CTES + """
SELECT case_no, count(*) AS documents, CAST(sum(lines) AS BIGINT) AS lines,
       CAST(sum(moved) AS BIGINT) AS moved
FROM audit GROUP BY case_no
"""

RESIDUE_BY_SEQUENCE_SQL = ALIGNMENT_CTES + """
SELECT c.doc_sequence_id, count(*) AS documents, min(d.new_date) AS earliest_new_date,
       max(c.dsys) AS last_posted_date
FROM (SELECT DISTINCT doc_sequence_id, trx_number, dsys FROM ctx) c
JOIN dec d ON d.trx_number = c.trx_number
WHERE d.new_date < c.dsys
GROUP BY c.doc_sequence_id
"""

UNASSIGNED_LINES_SQL = ALIGNMENT_CTES + """
SELECT line_id, cust_trx_type_name, reason FROM (
  SELECT l.line_id, l.cust_trx_type_name,
    CASE WHEN NOT EXISTS (SELECT 1 FROM pairs p WHERE p.line_id = l.line_id) THEN 'no_sequence'
         WHEN l.trx_date IS NULL THEN 'no_date'
         WHEN NOT EXISTS (SELECT 1 FROM pairs p JOIN dsys s ON s.doc_sequence_id = p.doc_sequence_id
                          WHERE p.line_id = l.line_id) THEN 'unposted_sequence'
    END AS reason
  FROM invoice_lines l WHERE l.batch_source_name = 'TOPUP_AUTO'
) WHERE reason IS NOT NULL
"""

ALIGNED_LINES_SQL = ALIGNMENT_CTES + """
SELECT l.line_id, l.trx_number,
  CASE WHEN d.trx_number IS NOT NULL THEN d.new_date ELSE l.trx_date END AS trx_date,
  CASE WHEN s.trx_number IS NOT NULL
       THEN CASE WHEN d.trx_number IS NOT NULL THEN d.new_date ELSE l.trx_date END
       ELSE l.gl_date END AS gl_date,
  CASE WHEN d.case_no BETWEEN 2 AND 7 THEN strftime(l.trx_date, '%d/%m/%Y')
       ELSE l.attribute5 END AS attribute5
FROM invoice_lines l
LEFT JOIN dec d ON d.trx_number = l.trx_number
LEFT JOIN src s ON s.trx_number = l.trx_number
"""
