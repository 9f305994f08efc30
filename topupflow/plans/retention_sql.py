"""Reference SQL for the retention queries, written for DuckDB.

Set-based statements of what ``topupflow.plans.retention`` returns with its
default run: 2025-12-31 23:00:00, 12 staging months (last old day
2024-12-31) and 18 ledger months (last old day 2024-06-30), user 1,
request 100, program XTU_TOPUP_PKG.
"""

RETENTION_CTES = """
WITH expired AS (
  SELECT * FROM topup_staging
  WHERE status = 'S' AND creation_date < TIMESTAMP '2025-01-01 00:00:00'
), reconciled AS (
  SELECT e.id_record, e.creation_date,
         e.id_record IN (SELECT id_record FROM topup_ledger) AS in_ledger
  FROM expired e
), settled AS (
  SELECT * FROM topup_ledger
  WHERE creation_date < TIMESTAMP '2024-07-01 00:00:00'
    AND (coalesce(ar_status = 'S', false) OR coalesce(mtfs_result = 'OK', false)
         OR coalesce(ko_ar_status = 'S', false) OR coalesce(gl_status = 'S', false))
), candidates AS (
  SELECT s.*, CASE WHEN s.id_record IN (SELECT id_record FROM topup_archive)
                   THEN 'E003' ELSE 'archived' END AS action
  FROM settled s
), actions AS (
  SELECT 'staging' AS table_name, id_record,
         CASE WHEN in_ledger THEN 'purged' ELSE 'E004' END AS action
  FROM reconciled
  UNION ALL
  SELECT 'ledger', id_record, action FROM candidates
)
"""

RETENTION_ACTIONS_SQL = RETENTION_CTES + "SELECT table_name, id_record, action FROM actions"

EXPIRED_STAGING_SQL = RETENTION_CTES + "SELECT id_record, creation_date FROM expired"

SETTLED_LEDGER_SQL = RETENTION_CTES + "SELECT id_record, creation_date FROM settled"

STAGING_RECONCILIATION_SQL = RETENTION_CTES + """
SELECT id_record, in_ledger, CASE WHEN in_ledger THEN 'purge' ELSE 'E004' END AS action
FROM reconciled
"""

PURGED_STAGING_SQL = RETENTION_CTES + """
SELECT id_record, status, creation_date FROM topup_staging
WHERE id_record NOT IN (SELECT id_record FROM reconciled WHERE in_ledger)
"""

ARCHIVED_ROWS_SQL = RETENTION_CTES + """
SELECT id_record, transaction_id, refill_amount,
       TIMESTAMP '2025-12-31 23:00:00' AS creation_date_bck, CAST(1 AS BIGINT) AS created_by_bck,
       CAST(100 AS BIGINT) AS request_id_bck
FROM candidates WHERE action = 'archived'
"""

RETENTION_ERROR_ROWS_SQL = RETENTION_CTES + """
SELECT 'XTU_TOPUP_PKG' AS program_name, 'APPLY_RETENTION' AS current_procedure,
  TIMESTAMP '2025-12-31 23:00:00' AS start_date, current_table,
  'ID_RECORD = ' || id_record AS current_key, error_code, error_descr,
  CAST(NULL AS INTEGER) AS sql_code, event_table, 'ID_RECORD = ' || id_record AS event_key,
  CAST(100 AS BIGINT) AS request_id, TIMESTAMP '2025-12-31 23:00:00' AS creation_date,
  CAST(1 AS BIGINT) AS created_by
FROM (
  SELECT id_record, 'E004' AS error_code, 'Promoted staging row has no ledger row' AS error_descr,
         'TOPUP_LEDGER' AS current_table, 'TOPUP_STAGING' AS event_table
  FROM reconciled WHERE NOT in_ledger
  UNION ALL
  SELECT id_record, 'E003', 'Archive refused the row', 'TOPUP_ARCHIVE', 'TOPUP_LEDGER'
  FROM candidates WHERE action = 'E003'
)
"""

RETENTION_COUNTS_SQL = RETENTION_CTES + """
SELECT count(*) FILTER (WHERE action = 'purged') AS purged,
       count(*) FILTER (WHERE action = 'E004') AS e004,
       count(*) FILTER (WHERE action = 'archived') AS archived,
       count(*) FILTER (WHERE action = 'E003') AS e003
FROM actions
"""
