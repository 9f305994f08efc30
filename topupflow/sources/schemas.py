"""Declared schemas of every table the jobs read or write.

Amounts are ``decimal(38,10)``; times are zoneless ``timestamp_ntz``.  Tables
are always read with these schemas, never inferred, so a dirty file cannot
change a column's type.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampNTZType, DateType, BooleanType)

AMOUNT = DecimalType(38, 10)
TS = TimestampNTZType()
S = StringType()
L = LongType()


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


REQUESTS = _struct(
    ("arrival_seq", L), ("received_at", TS), ("billing_account", S), ("refill_date_raw", S),
    ("refill_amount_raw", S), ("transaction_id", S), ("overall_id", S),
)

STAGING = _struct(
    ("id_record", L), ("transaction_id", S), ("overall_id", S), ("billing_account", S),
    ("refill_date", TS), ("refill_amount", AMOUNT), ("status", S), ("created_by", S),
    ("creation_date", TS), ("last_updated_by", L), ("last_update_date", TS),
)

LEDGER = _struct(
    ("id_record", L), ("transaction_id", S), ("overall_id", S), ("billing_account", S),
    ("refill_date", TS), ("refill_amount", AMOUNT), ("cust_account_id", L),
    ("bill_to_site_use_id", L), ("mdp_type", S), ("receipt_method_id", L), ("bank_account_id", L),
    ("term_id", L), ("ar_status", S), ("trx_header_id", L), ("trx_date", TS), ("due_date", TS),
    ("customer_trx_id", L), ("program_name", S), ("card_type", S), ("cdc_expire_date", TS),
    ("cdc_num", S), ("mtfs_status", S), ("mtfs_id", S), ("mtfs_file", S), ("mtfs_due_date", TS),
    ("mtfs_result", S), ("ko_ar_status", S), ("ko_customer_trx_id", L), ("gl_reference", S),
    ("gl_status", S), ("je_header_id", L), ("je_line_num", L), ("period_name", S),
    ("creation_date", TS), ("created_by", L), ("last_update_date", TS), ("last_updated_by", L),
    ("etl_update_date", TS), ("request_id", L), ("flow_type", S), ("num_tranche", L),
)

ARCHIVE = StructType(LEDGER.fields + _struct(
    ("creation_date_bck", TS), ("created_by_bck", L), ("request_id_bck", L)).fields)

ERRORS = _struct(
    ("program_name", S), ("current_procedure", S), ("start_date", TS), ("current_table", S),
    ("current_key", S), ("error_code", S), ("error_descr", S), ("sql_code", IntegerType()),
    ("event_table", S), ("event_key", S), ("request_id", L), ("creation_date", TS),
    ("created_by", L),
)

LOOKUPS = _struct(("lookup_type", S), ("lookup_code", S), ("meaning", S), ("attribute1", S),
                  ("attribute2", S))

ADDRESS_BOOK = _struct(("mail_type", S), ("mail_to", S), ("mail_cc", S))

INVOICE_LINES = _struct(
    ("line_id", L), ("trx_number", S), ("trx_date", TS), ("gl_date", TS),
    ("cust_trx_type_name", S), ("batch_source_name", S), ("attribute5", S), ("amount", AMOUNT),
)

# Invoice lines after an alignment; files that it left alone have no case number.
ALIGNED_LINES = StructType(INVOICE_LINES.fields + _struct(("case_no", IntegerType())).fields)

POSTED_INVOICES = _struct(
    ("customer_trx_id", L), ("trx_number", S), ("cust_trx_type_id", L), ("batch_source_id", L),
    ("org_id", L), ("trx_date", TS), ("amount", AMOUNT),
)

INVOICE_TYPES = _struct(("cust_trx_type_id", L), ("name", S), ("org_id", L))

INVOICE_SOURCES = _struct(("batch_source_id", L), ("org_id", L), ("name", S))

SEQUENCE_ASSIGNMENTS = _struct(
    ("doc_sequence_id", L), ("category_code", S), ("method_code", S), ("set_of_books_id", L),
    ("start_date", TS), ("end_date", TS),
)

# Intake answers, one per request.
RESPONSES = _struct(("arrival_seq", L), ("result_code", IntegerType()), ("reason", S),
                    ("id_record", L))

# One row per report mail; nothing is sent, the outbox is the hand-off.
OUTBOX = _struct(
    ("owner", S), ("mail_type", S), ("mail_to", S), ("mail_cc", S), ("routing", S),
    ("subject", S), ("header", S), ("footer", S), ("attachment", S),
)

WATERMARK = _struct(("last_id", L))

# Intake outcomes per receipt day and reason (NULL reason: accepted).
INTAKE_COUNTS = _struct(("received_day", DateType()), ("reason", S), ("requests", L))

# Promotion outcomes of one micro-batch.
OUTCOME_COUNTS = _struct(("outcome", S), ("rows", L))

# A decided pending staging row: the staging columns plus the promotion decision.
PROMOTION_OUTCOMES = StructType(STAGING.fields + _struct(
    ("violation", S), ("accepted", BooleanType()), ("outcome", S), ("new_status", S)).fields)

TABLES: dict[str, StructType] = {
    "topup_requests": REQUESTS,
    "topup_staging": STAGING,
    "topup_ledger": LEDGER,
    "topup_archive": ARCHIVE,
    "error_log": ERRORS,
    "owner_lookups": LOOKUPS,
    "mail_recipients": ADDRESS_BOOK,
    "invoice_lines": INVOICE_LINES,
    "posted_invoices": POSTED_INVOICES,
    "invoice_types": INVOICE_TYPES,
    "invoice_sources": INVOICE_SOURCES,
    "sequence_assignments": SEQUENCE_ASSIGNMENTS,
}

__all__ = ["TABLES", "AMOUNT", "TS", "DateType", "BooleanType"] + [
    n for n in ("REQUESTS", "STAGING", "LEDGER", "ARCHIVE", "ERRORS", "LOOKUPS", "ADDRESS_BOOK",
                "INVOICE_LINES", "ALIGNED_LINES", "POSTED_INVOICES", "INVOICE_TYPES", "INVOICE_SOURCES",
                "SEQUENCE_ASSIGNMENTS", "RESPONSES", "OUTBOX", "WATERMARK", "INTAKE_COUNTS",
                "OUTCOME_COUNTS", "PROMOTION_OUTCOMES")]
