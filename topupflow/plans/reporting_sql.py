"""Reference SQL for the error-report queries, written for DuckDB.

Set-based statements of what ``topupflow.plans.reporting`` returns with its
default run (file stamp 2025-12-31 23:00:00, no program or owner filter).
"""

REPORT_CTES = """
WITH owners AS (
  SELECT lookup_code AS error_code, coalesce(attribute1, ' ') AS owner
  FROM owner_lookups WHERE lookup_type = 'TOPUP_ERROR_OWNER'
), assigned AS (
  SELECT o.owner, e.* FROM error_log e JOIN owners o ON o.error_code = e.error_code
), report AS (
  SELECT owner, program_name, current_procedure, start_date, current_table, current_key,
         error_code, error_descr, sql_code, event_table, event_key, request_id
  FROM assigned WHERE program_name IS NOT NULL
), per_owner AS (
  SELECT owner, min(program_name) AS program_name, count(*) AS rows FROM report GROUP BY owner
), positions AS (
  SELECT *, instr(program_name, '_') AS a,
         CASE WHEN instr(substr(program_name, 6), '_') = 0 THEN 0
              ELSE instr(substr(program_name, 6), '_') + 5 END AS b
  FROM per_owner
), tokens AS (
  SELECT owner, program_name, rows,
         CASE WHEN b - a - 1 >= 1 THEN substr(program_name, 5, b - a - 1) ELSE '' END AS token
  FROM positions
), manifest AS (
  SELECT owner, program_name, token, token || '_' || owner || '_20251231230000.txt' AS file_name,
         token || '_' || owner AS mail_type, rows
  FROM tokens
), book AS (
  SELECT mail_type, count(*) AS matches, min(mail_to) AS book_to, min(mail_cc) AS book_cc
  FROM mail_recipients GROUP BY mail_type
), recipients AS (
  SELECT m.owner, m.mail_type,
    CASE WHEN b.matches IS NULL THEN 'missing' WHEN b.matches >= 2 THEN 'ambiguous'
         WHEN b.book_to IS NULL AND b.book_cc IS NULL THEN 'no_address' ELSE 'ok' END AS routing,
    b.book_to, b.book_cc
  FROM manifest m LEFT JOIN book b ON b.mail_type = m.mail_type
), templates AS (
  SELECT lookup_code AS mail_type, count(*) AS matches, min(meaning) AS meaning,
         min(attribute1) AS t_header, min(attribute2) AS t_footer
  FROM owner_lookups WHERE lookup_type = 'TOPUP_PROGRAMS' GROUP BY lookup_code
), mails AS (
  SELECT m.owner, m.mail_type,
    CASE WHEN t.matches = 1 THEN t.meaning ELSE 'UNIDENTIFIED PROGRAM' END || ': Report errori'
      AS subject,
    CASE WHEN t.matches = 1 THEN t.t_header END AS header,
    CASE WHEN t.matches = 1 THEN t.t_footer END AS footer
  FROM manifest m LEFT JOIN templates t ON t.mail_type = m.mail_type
)
"""

REPORT_ROWS_SQL = REPORT_CTES + "SELECT * FROM report"

ERROR_OWNERS_SQL = REPORT_CTES + \
    "SELECT owner, program_name, error_code, start_date, event_key FROM assigned"

REPORT_MANIFEST_SQL = REPORT_CTES + \
    "SELECT owner, program_name, token, file_name, mail_type, rows FROM manifest"

REPORT_RECIPIENTS_SQL = REPORT_CTES + """
SELECT owner, mail_type, routing,
       CASE WHEN routing = 'ok' THEN book_to END AS mail_to,
       CASE WHEN routing = 'ok' THEN book_cc END AS mail_cc
FROM recipients
"""

REPORT_TEMPLATES_SQL = REPORT_CTES + "SELECT owner, mail_type, subject, header, footer FROM mails"

OUTBOX_SQL = REPORT_CTES + """
SELECT m.owner, m.mail_type,
  CASE WHEN r.routing = 'ok' THEN r.book_to END AS mail_to,
  CASE WHEN r.routing = 'ok' THEN r.book_cc END AS mail_cc,
  r.routing, t.subject, t.header, t.footer,
  regexp_replace(m.file_name, '\\.txt$', '.gz') AS attachment
FROM manifest m JOIN recipients r ON r.owner = m.owner JOIN mails t ON t.owner = m.owner
"""

UNROUTED_ERRORS_SQL = REPORT_CTES + """
SELECT program_name, error_code, start_date, event_key, reason FROM (
  SELECT *, CASE WHEN error_code NOT IN (SELECT error_code FROM owners) THEN 'unknown_code'
                 WHEN program_name IS NULL THEN 'no_program' END AS reason
  FROM error_log
) WHERE reason IS NOT NULL
"""

OWNER_DAILY_COUNTS_SQL = REPORT_CTES + """
SELECT owner, error_code, CAST(start_date AS DATE) AS day, count(*) AS errors,
       count(DISTINCT event_key) AS distinct_keys
FROM report GROUP BY owner, error_code, CAST(start_date AS DATE)
"""
