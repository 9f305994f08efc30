"""Reference SQL for the exact operational reports, written for DuckDB.

The approximate reports (distinct accounts, lag quantiles) have no exact
statement; their tests check the allowed error against exact counts instead.
"""

from topupflow.plans.intake_sql import INTAKE_CTES

SETTLEMENT_BY_MONTH_SQL = """
WITH rows AS (
  SELECT 'ledger' AS place, * FROM (SELECT creation_date, refill_amount, ar_status, mtfs_result,
                                           ko_ar_status, gl_status FROM topup_ledger)
  UNION ALL
  SELECT 'archive', * FROM (SELECT creation_date, refill_amount, ar_status, mtfs_result,
                                   ko_ar_status, gl_status FROM topup_archive)
)
SELECT place, CAST(date_trunc('month', creation_date) AS DATE) AS month, count(*) AS rows,
  count(*) FILTER (WHERE coalesce(ar_status = 'S', false) OR coalesce(mtfs_result = 'OK', false)
                   OR coalesce(ko_ar_status = 'S', false) OR coalesce(gl_status = 'S', false))
    AS settled,
  sum(refill_amount) AS amount
FROM rows GROUP BY 1, 2
"""

ACCOUNT_SUMMARY_SQL = """
WITH rows AS (
  SELECT id_record, billing_account, refill_amount, refill_date FROM topup_ledger
  UNION ALL
  SELECT id_record, billing_account, refill_amount, refill_date FROM topup_archive
  WHERE id_record NOT IN (SELECT id_record FROM topup_ledger)
)
SELECT billing_account, count(*) AS topups, sum(refill_amount) AS amount,
       min(refill_date) AS first_refill, max(refill_date) AS last_refill
FROM rows GROUP BY billing_account
"""

PROMOTION_LATENCY_SQL = """
SELECT CAST(date_trunc('month', s.creation_date) AS DATE) AS month, count(*) AS pairs,
  avg((epoch_us(l.creation_date) - epoch_us(s.creation_date)) / 3600000000.0) AS avg_hours,
  max((epoch_us(l.creation_date) - epoch_us(s.creation_date)) / 3600000000.0) AS max_hours
FROM topup_staging s JOIN topup_ledger l ON l.id_record = s.id_record
GROUP BY 1
"""

STAGED_AMOUNT_BY_DAY_SQL = """
SELECT CAST(refill_date AS DATE) AS refill_day, count(*) AS rows, sum(refill_amount) AS amount,
       count(DISTINCT billing_account) AS accounts
FROM topup_staging GROUP BY 1
"""

GL_PERIOD_SUMMARY_SQL = """
SELECT period_name, gl_status, count(*) AS rows, sum(refill_amount) AS amount,
       count(DISTINCT je_header_id) AS journals
FROM topup_ledger GROUP BY 1, 2
"""

LATE_REFILLS_SQL = INTAKE_CTES + """
SELECT arrival_seq, transaction_id, refill_date, received_at,
       CAST(date_diff('day', CAST(refill_date AS DATE), CAST(received_at AS DATE)) AS INTEGER)
         AS lag_days
FROM checked
WHERE check_reason IS NULL
  AND date_diff('day', CAST(refill_date AS DATE), CAST(received_at AS DATE)) >= 30
"""

PAYLOAD_CONFLICTS_SQL = INTAKE_CTES + """
, payloads AS (
  SELECT transaction_id, 1 AS is_request, billing_account, refill_date, refill_amount
  FROM checked WHERE check_reason IS NULL
  UNION ALL
  SELECT transaction_id, 0, billing_account, refill_date, refill_amount
  FROM topup_staging WHERE transaction_id IS NOT NULL
)
SELECT transaction_id, CAST(sum(is_request) AS BIGINT) AS requests,
       count(*) FILTER (WHERE is_request = 0) AS staged,
       count(DISTINCT {'a': billing_account, 'd': refill_date, 'm': refill_amount}) AS payloads
FROM payloads GROUP BY transaction_id
HAVING count(*) >= 2
   AND count(DISTINCT {'a': billing_account, 'd': refill_date, 'm': refill_amount}) > 1
"""

HOT_ACCOUNTS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY requests DESC, billing_account) AS INTEGER) AS rank,
       billing_account, requests,
       requests / (SELECT count(*) FROM topup_requests) AS share
FROM (SELECT billing_account, count(*) AS requests FROM topup_requests
      WHERE billing_account IS NOT NULL AND billing_account <> ''
      GROUP BY billing_account)
ORDER BY requests DESC, billing_account LIMIT 20
"""

STAGING_DUPLICATES_SQL = """
SELECT transaction_id, count(*) AS rows, count(*) FILTER (WHERE status = 'S') AS promoted,
       min(id_record) AS first_id, max(id_record) AS last_id
FROM topup_staging WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

LEDGER_DUPLICATES_SQL = """
SELECT transaction_id, count(*) AS rows, min(id_record) AS first_id, max(id_record) AS last_id,
       count(DISTINCT refill_amount) AS amounts
FROM topup_ledger WHERE transaction_id IS NOT NULL
GROUP BY transaction_id HAVING count(*) >= 2
"""

STAGING_LEDGER_FINDINGS_SQL = """
SELECT id_record, status, finding FROM (
  SELECT s.id_record, s.status,
    CASE WHEN s.status = 'S' AND l.id_record IS NULL
              AND s.id_record NOT IN (SELECT id_record FROM topup_archive) THEN 'promoted_missing'
         WHEN (s.status IS NULL OR s.status = 'E') AND l.id_record IS NOT NULL THEN 'status_lag'
         WHEN l.id_record IS NOT NULL
              AND (s.transaction_id IS DISTINCT FROM l.transaction_id
                   OR s.billing_account IS DISTINCT FROM l.billing_account
                   OR s.refill_date IS DISTINCT FROM l.refill_date
                   OR s.refill_amount IS DISTINCT FROM l.refill_amount) THEN 'payload_mismatch'
    END AS finding
  FROM topup_staging s LEFT JOIN topup_ledger l ON l.id_record = s.id_record
) WHERE finding IS NOT NULL
"""

PENDING_BACKLOG_SQL = """
SELECT status, bucket, count(*) AS rows, sum(refill_amount) AS amount FROM (
  SELECT status, refill_amount,
    CASE WHEN age <= 1 THEN '0-1' WHEN age <= 7 THEN '2-7' WHEN age <= 30 THEN '8-30'
         ELSE '31+' END AS bucket
  FROM (SELECT *, date_diff('day', CAST(creation_date AS DATE), DATE '2025-12-31') AS age
        FROM topup_staging WHERE status IS NULL OR status = 'E')
) GROUP BY status, bucket
"""

ARCHIVE_OVERLAP_SQL = """
SELECT l.id_record, l.creation_date AS ledger_created, a.creation_date_bck AS archived_at,
  (l.transaction_id IS NOT DISTINCT FROM a.transaction_id
   AND l.billing_account IS NOT DISTINCT FROM a.billing_account
   AND l.refill_date IS NOT DISTINCT FROM a.refill_date
   AND l.refill_amount IS NOT DISTINCT FROM a.refill_amount) AS same_payload
FROM topup_ledger l JOIN topup_archive a ON a.id_record = l.id_record
"""
