"""Invoice-date alignment jobs and their reports.

``run_alignment`` is the job: it realigns the lines, writes them and the
per-document audit to a new run folder, and returns both read back.  The
other functions expose each stage over a folder of tables, for inspection and
for tests; they all take ``(spark, base_dir)`` and use the default run
parameters below.
"""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.operators import alignment as ops
from topupflow.operators.alignment import AlignmentParams
from topupflow.sources import Tables, files_touched, new_run_dir, scan_table, write_table
from topupflow.sources.schemas import ALIGNED_LINES
from topupflow.sources.tables import STORED_FILE

# Default run time: mid-January 2026, after an assignment that ends at
# midnight on the 15th has lapsed.
DEFAULT_AS_OF = datetime(2026, 1, 15, 12, 0, 0)
DEFAULT_PARAMS = AlignmentParams(as_of=DEFAULT_AS_OF)

ALIGNMENT_TABLES = ["invoice_lines", "posted_invoices", "invoice_types", "invoice_sources",
                    "sequence_assignments"]



def _inputs(tables: Tables) -> tuple[DataFrame, ...]:
    return tuple(tables.df(n) for n in ALIGNMENT_TABLES)


def _align(tables: Tables, p: AlignmentParams) -> ops.AlignmentResult:
    return ops.align_dates(*_inputs(tables), p)


@dataclass
class AlignmentRun:
    lines: DataFrame   # every line after the run; ``case_no`` is set on those of decided documents
    audit: DataFrame   # one row per decided document, as written
    moved: int         # lines whose trx_date changed
    out_dir: str
    tables: Tables     # the input tables with the lines as the run left them


def _write_realigned(tables: Tables, decisions: DataFrame, source: str, path: str) -> Tables:
    """Rewrite the files that hold a line of a source document; the others stay where they are."""
    files = files_touched(ops.lines_of_source_documents(tables.with_stored_file("invoice_lines"), source, STORED_FILE))
    write_table(ops.rewrite_lines(tables.in_files("invoice_lines", files), decisions, source), path)
    return tables.with_files_rewritten("invoice_lines", files, path)


def run_alignment(tables: Tables, p: AlignmentParams = DEFAULT_PARAMS,
                  out_dir: str | None = None) -> AlignmentRun:
    """Realign the lines and write the files that change, with the audit, to a new location.

    The input lines are never overwritten; retry from the same input (a
    second run on the output is not the same as one run).
    """
    spark = tables.spark
    out_dir = out_dir or new_run_dir(spark, "align_invoice_dates")
    decisions_path = f"{out_dir}/document_decisions"
    lines_path, audit_path = f"{out_dir}/invoice_lines", f"{out_dir}/alignment_audit"
    # The decisions are one row per document; writing them first means the
    # sequence maxima and rules are computed once for both outputs below.
    write_table(_align(tables, p).decisions, decisions_path)
    decisions = spark.read.parquet(decisions_path)
    # The lines keep their original date and case number in two extra columns,
    # so the audit reads what was written and the lines are joined only once.
    after = _write_realigned(tables, decisions, p.source, lines_path)
    write_table(ops.date_change_audit(spark.read.parquet(lines_path), decisions), audit_path)
    audit = spark.read.parquet(audit_path)
    moved = audit.agg(F.sum("moved")).first()[0] or 0
    lines = scan_table(spark, after.paths["invoice_lines"], ALIGNED_LINES)
    return AlignmentRun(lines, audit, int(moved), out_dir, after)


def run_until_stable(tables: Tables, p: AlignmentParams = DEFAULT_PARAMS,
                     out_dir: str | None = None) -> tuple[DataFrame, int]:
    """The lines as repeated runs leave them, and the number of runs that takes.

    ``attribute5`` keeps the date that a line had before the first run.
    """
    path = f"{out_dir or new_run_dir(tables.spark, 'align_until_stable')}/invoice_lines"
    decisions, runs = ops.settle_documents(_align(tables, p), p)
    return _write_realigned(tables, decisions, p.source, path).df("invoice_lines"), runs


# ---- entry points over a folder of tables ---------------------------------

def _tables(spark: SparkSession, base_dir: str) -> Tables:
    return Tables.from_dir(spark, base_dir, ALIGNMENT_TABLES)


def assign_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.assign_sequence(t.df("invoice_lines"), t.df("sequence_assignments"),
                               DEFAULT_PARAMS).select("line_id", "doc_sequence_id")


def posted_history(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.posted_history(t.df("posted_invoices"), t.df("invoice_types"),
                              t.df("invoice_sources"), t.df("sequence_assignments"),
                              DEFAULT_PARAMS)


def latest_pending_date(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.latest_pending_date(ops.assign_sequence(
        t.df("invoice_lines"), t.df("sequence_assignments"), DEFAULT_PARAMS))


def latest_pending_date_by_month(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.latest_pending_date_by_month(ops.assign_sequence(
        t.df("invoice_lines"), t.df("sequence_assignments"), DEFAULT_PARAMS))


def latest_posted_date(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.latest_posted_date(posted_history(spark, base_dir))


def date_context(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _align(_tables(spark, base_dir), DEFAULT_PARAMS)
    return r.classified.select("doc_sequence_id", "trx_number", "dx", "dint", "dint_month",
                               "dsys")


def classify_date_case(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _align(_tables(spark, base_dir), DEFAULT_PARAMS)
    return r.classified.select("doc_sequence_id", "trx_number", "dx", "case_no", "new_date")


def document_date_decisions(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _align(_tables(spark, base_dir), DEFAULT_PARAMS)
    return r.decisions.select("trx_number", "case_no", "new_date")


def lines_of_source_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    return ops.lines_of_source_documents(t.df("invoice_lines"), DEFAULT_PARAMS.source)


def date_change_audit(spark: SparkSession, base_dir: str) -> DataFrame:
    return _align(_tables(spark, base_dir), DEFAULT_PARAMS).audit


def alignment_case_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    return ops.alignment_case_counts(_align(_tables(spark, base_dir), DEFAULT_PARAMS).audit)


def alignment_residue_by_sequence(spark: SparkSession, base_dir: str) -> DataFrame:
    r = _align(_tables(spark, base_dir), DEFAULT_PARAMS)
    return ops.alignment_residue_by_sequence(r.classified, r.decisions)


def unassigned_invoice_lines(spark: SparkSession, base_dir: str) -> DataFrame:
    t = _tables(spark, base_dir)
    r = _align(t, DEFAULT_PARAMS)
    return ops.unassigned_invoice_lines(t.df("invoice_lines"), r.pairs, r.posted_max,
                                        DEFAULT_PARAMS.source)


def align_invoice_dates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the job and returns the realigned lines it wrote."""
    run = run_alignment(_tables(spark, base_dir), DEFAULT_PARAMS)
    return run.lines.select("line_id", "trx_number", "trx_date", "gl_date", "attribute5")


def align_all_sequences(spark: SparkSession, base_dir: str) -> DataFrame:
    """Runs the job on all active sequences, also those that have nothing posted yet."""
    run = run_alignment(_tables(spark, base_dir), replace(DEFAULT_PARAMS, include_unposted=True))
    return run.lines.select("line_id", "trx_number", "trx_date", "gl_date", "attribute5", "case_no")


def align_until_stable(spark: SparkSession, base_dir: str) -> DataFrame:
    """Repeats alignment on its own result until no trx_date moves, then writes the lines once.

    It always ends, because the latest dates of a sequence never fall; a date
    may travel one linked sequence a run.  ``runs`` counts every run, the last
    unchanged one too.
    """
    lines, runs = run_until_stable(_tables(spark, base_dir))
    return lines.select("line_id", "trx_date", "gl_date", F.lit(runs).alias("runs"))
