"""Reference SQL for the intake queries, written for DuckDB.

Set-based statements of what ``topupflow.plans.intake`` returns, over the
tables registered as views under their own names.  The tests compare the
Spark results with these.
"""

INTAKE_CTES = r"""
WITH raw AS (
  SELECT arrival_seq, received_at, billing_account, transaction_id, overall_id,
         nullif(billing_account, '') AS acc, nullif(refill_date_raw, '') AS date_text,
         nullif(refill_amount_raw, '') AS amount_text, nullif(transaction_id, '') AS tid,
         nullif(overall_id, '') AS oid
  FROM topup_requests
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(date_text, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
         THEN try_strptime(date_text, '%d/%m/%Y') END AS refill_date,
    CASE WHEN regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(amount_text AS DECIMAL(38,10)) END AS refill_amount
  FROM raw
), checked AS (
  SELECT *,
    CASE WHEN acc IS NULL THEN 'account_missing'
         WHEN length(acc) > 50 THEN 'account_too_long'
         WHEN date_text IS NULL THEN 'date_missing'
         WHEN refill_date IS NULL THEN 'date_invalid'
         WHEN amount_text IS NULL THEN 'amount_missing'
         WHEN NOT regexp_full_match(amount_text, '-?[0-9]+(\.[0-9]+)?') THEN 'amount_invalid'
         WHEN tid IS NULL THEN 'transaction_id_missing'
         WHEN length(tid) > 30 THEN 'transaction_id_too_long'
         WHEN oid IS NULL THEN 'overall_id_missing'
         WHEN length(oid) > 100 THEN 'overall_id_too_long'
    END AS check_reason
  FROM parsed
), staged_counts AS (
  SELECT transaction_id, count(*) AS n FROM topup_staging
  WHERE transaction_id IS NOT NULL GROUP BY transaction_id
), replays AS (
  SELECT c.*, coalesce(s.n, 0) AS staged_count,
    CASE WHEN coalesce(s.n, 0) >= 2 THEN 'duplicate_ambiguous'
         WHEN coalesce(s.n, 0) = 1 THEN 'duplicate' ELSE 'new' END AS replay_status
  FROM checked c LEFT JOIN staged_counts s ON s.transaction_id = c.transaction_id
  WHERE c.check_reason IS NULL
), fresh AS (
  SELECT *, arrival_seq = min(arrival_seq) OVER (PARTITION BY transaction_id) AS accepted
  FROM replays WHERE replay_status = 'new'
), watermark AS (
  SELECT coalesce(max(id_record), 0) AS last_id FROM (
    SELECT id_record FROM topup_staging UNION ALL SELECT id_record FROM topup_ledger
    UNION ALL SELECT id_record FROM topup_archive)
), numbered AS (
  SELECT f.*, CAST((SELECT last_id FROM watermark)
                   + row_number() OVER (ORDER BY arrival_seq) AS BIGINT) AS id_record
  FROM fresh f WHERE accepted
), responses AS (
  SELECT arrival_seq, CAST(1 AS INTEGER) AS result_code, check_reason AS reason,
         CAST(NULL AS BIGINT) AS id_record
  FROM checked WHERE check_reason IS NOT NULL
  UNION ALL
  SELECT arrival_seq, 1, replay_status, NULL FROM replays WHERE replay_status <> 'new'
  UNION ALL
  SELECT arrival_seq, 1, 'duplicate', NULL FROM fresh WHERE NOT accepted
  UNION ALL
  SELECT arrival_seq, 0, NULL, id_record FROM numbered
)
"""

REQUEST_CHECKS_SQL = INTAKE_CTES + "SELECT arrival_seq, check_reason AS reason FROM checked"

PARSED_FIELDS_SQL = INTAKE_CTES + "SELECT arrival_seq, refill_date, refill_amount FROM parsed"

REPLAY_STATUS_SQL = INTAKE_CTES + """
SELECT arrival_seq, transaction_id, CAST(staged_count AS BIGINT) AS staged_count, replay_status
FROM replays
"""

FIRST_REQUEST_WINS_SQL = INTAKE_CTES + "SELECT arrival_seq, transaction_id, accepted FROM fresh"

RECORD_IDS_SQL = INTAKE_CTES + "SELECT arrival_seq, id_record FROM numbered"

STAGED_ROWS_SQL = INTAKE_CTES + """
SELECT id_record, transaction_id, overall_id, billing_account, refill_date, refill_amount,
       CAST(NULL AS VARCHAR) AS status, 'SOA' AS created_by, received_at AS creation_date,
       CAST(NULL AS BIGINT) AS last_updated_by, CAST(NULL AS TIMESTAMP) AS last_update_date
FROM numbered
"""

RECORD_ID_WATERMARK_SQL = INTAKE_CTES + "SELECT CAST(last_id AS BIGINT) AS last_id FROM watermark"

INTAKE_RESPONSES_SQL = INTAKE_CTES + "SELECT arrival_seq, result_code, reason, id_record FROM responses"
