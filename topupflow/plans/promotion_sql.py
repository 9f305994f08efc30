"""Reference SQL for the promotion queries, written for DuckDB.

Set-based statements of what ``topupflow.plans.promotion`` returns with its
default run (2025-12-31 23:00:00, user 1, request 100, program XTU_TOPUP_PKG),
over the tables registered as views under their own names.
"""

PROMOTION_CTES = """
WITH pending AS (
  SELECT * FROM topup_staging WHERE status IS NULL OR status = 'E'
), ledger_counts AS (
  SELECT transaction_id, count(*) AS n FROM topup_ledger
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), winners AS (
  SELECT transaction_id, min(id_record) FILTER (WHERE billing_account IS NOT NULL) AS w
  FROM pending WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), decided AS (
  SELECT p.*, coalesce(l.n, 0) AS ledger_rows,
    CASE WHEN p.transaction_id IS NULL
              THEN CASE WHEN p.billing_account IS NOT NULL THEN 'inserted' ELSE 'E002' END
         WHEN coalesce(l.n, 0) >= 1 THEN 'E001'
         WHEN w.w IS NULL THEN 'E002'
         WHEN p.id_record < w.w THEN 'E002'
         WHEN p.id_record = w.w THEN 'inserted'
         ELSE 'E001' END AS outcome
  FROM pending p
  LEFT JOIN ledger_counts l ON l.transaction_id = p.transaction_id
  LEFT JOIN winners w ON w.transaction_id = p.transaction_id
)
"""

PROMOTION_OUTCOMES_SQL = PROMOTION_CTES + """
SELECT id_record, transaction_id, outcome,
       CASE WHEN outcome = 'inserted' THEN 'S' ELSE 'E' END AS new_status
FROM decided
"""

PENDING_ROWS_SQL = PROMOTION_CTES + "SELECT id_record, transaction_id, status FROM pending"

LEDGER_DUPLICATE_FLAGS_SQL = PROMOTION_CTES + """
SELECT id_record, transaction_id, CAST(ledger_rows AS BIGINT) AS ledger_rows,
       ledger_rows >= 1 AS in_ledger
FROM decided
"""

LEDGER_CONSTRAINT_SQL = PROMOTION_CTES + """
SELECT id_record, billing_account IS NOT NULL AS accepted,
       CASE WHEN billing_account IS NULL THEN 'billing_account_missing' END AS violation
FROM pending
"""

APPENDED_LEDGER_ROWS_SQL = PROMOTION_CTES + """
SELECT id_record, transaction_id, overall_id, billing_account, refill_date, refill_amount,
       TIMESTAMP '2025-12-31 23:00:00' AS creation_date, CAST(1 AS BIGINT) AS created_by,
       CAST(100 AS BIGINT) AS request_id
FROM decided WHERE outcome = 'inserted'
"""

PROMOTED_STAGING_STATUS_SQL = PROMOTION_CTES + """
SELECT s.id_record,
  CASE WHEN d.id_record IS NULL THEN s.status
       WHEN d.outcome = 'inserted' THEN 'S' ELSE 'E' END AS status,
  CASE WHEN d.id_record IS NULL THEN s.last_updated_by ELSE 1 END AS last_updated_by,
  CASE WHEN d.id_record IS NULL THEN s.last_update_date
       ELSE TIMESTAMP '2025-12-31 23:00:00' END AS last_update_date
FROM topup_staging s LEFT JOIN decided d ON d.id_record = s.id_record
"""

PROMOTION_ERROR_ROWS_SQL = PROMOTION_CTES + """
SELECT 'XTU_TOPUP_PKG' AS program_name, 'PROMOTE_STAGING' AS current_procedure,
  TIMESTAMP '2025-12-31 23:00:00' AS start_date, 'TOPUP_LEDGER' AS current_table,
  'TRANSACTION_ID = ' || coalesce(transaction_id, '') AS current_key, outcome AS error_code,
  CASE outcome WHEN 'E001' THEN 'Transaction id already in the ledger'
               WHEN 'E002' THEN 'Ledger refused the row' END AS error_descr,
  CAST(NULL AS INTEGER) AS sql_code, 'TOPUP_STAGING' AS event_table,
  'TRANSACTION_ID = ' || coalesce(transaction_id, '') AS event_key,
  CAST(100 AS BIGINT) AS request_id, TIMESTAMP '2025-12-31 23:00:00' AS creation_date,
  CAST(1 AS BIGINT) AS created_by
FROM decided WHERE outcome <> 'inserted'
"""

CLEARED_ERROR_LOG_SQL = """
SELECT * FROM error_log
WHERE NOT (program_name IS NOT DISTINCT FROM 'XTU_TOPUP_PKG'
           AND current_procedure IS NOT DISTINCT FROM 'PROMOTE_STAGING')
"""

PROMOTION_COUNTS_SQL = PROMOTION_CTES + """
SELECT count(*) AS attempted, count(*) FILTER (WHERE outcome = 'inserted') AS inserted,
       count(*) FILTER (WHERE outcome = 'E001') AS e001,
       count(*) FILTER (WHERE outcome = 'E002') AS e002
FROM decided
"""
