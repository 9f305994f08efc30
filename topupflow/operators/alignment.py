"""Invoice-date alignment within document sequences.

Pending invoice lines of one batch source are numbered by document sequences
that must stay date-ordered after what is already posted.  For every
sequence the job finds the latest pending date overall (``dint``), per
calendar month (``dint_month``) and the latest posted date (``dsys``), picks
one of seven rules for each distinct document date, and moves every line of a
document to the latest date its rules give.  Lines whose document number also
occurs in the source then get ``gl_date = trx_date``.

Plan shape: the assignment, type and source tables are dimensions and are
broadcast behind a size check; the sequence-level maxima are partial/final
aggregations; the per-document decision is one aggregation on
``trx_number``; and the rewrite is one join of the lines to one row per
document, written first so that Spark can split the lines of a very large
document.  Lines with a NULL document number never enter a shuffle keyed on
it, so they cannot pile into one task.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from topupflow.functions import (DAY_MASK, broadcast_if_small, join_to_keys, month_of, null_safe_differs,
                                 ts_literal, written)

# The batch source, numbering method and set of books the alignment serves.
DEFAULT_SOURCE = "TOPUP_AUTO"
DEFAULT_METHOD = "A"
DEFAULT_BOOK = 1

LINE_COLUMNS = ["line_id", "trx_number", "trx_date", "gl_date", "cust_trx_type_name",
                "batch_source_name", "attribute5", "amount"]


@dataclass(frozen=True)
class AlignmentParams:
    """Run time and the source, method and book whose sequences are aligned.

    Sequences that have nothing posted yet are left alone unless
    ``include_unposted`` is set; rules 6 and 7 then apply to them.
    """

    as_of: datetime
    source: str = DEFAULT_SOURCE
    method: str = DEFAULT_METHOD
    book: int = DEFAULT_BOOK
    include_unposted: bool = False


def active_assignments(assignments: DataFrame, p: AlignmentParams,
                       repeats: bool = False) -> DataFrame:
    """Assignments in force at the run time (not the invoice date).

    End dates compare as timestamps, so one ending at midnight has lapsed
    once that day begins.  A NULL end date is open.  Assignments that differ only
    in their dates give one row, or with ``repeats`` one each.
    """
    now = ts_literal(p.as_of)
    active = assignments.filter(
        (F.col("method_code") == F.lit(p.method))
        & (F.col("set_of_books_id") == F.lit(p.book))
        & (F.col("start_date") <= now)
        & (F.col("end_date").isNull() | (F.col("end_date") >= now))
    ).select("doc_sequence_id", "category_code")
    return broadcast_if_small(active if repeats else active.distinct())


def source_lines(lines: DataFrame, source: str) -> DataFrame:
    return lines.filter(F.col("batch_source_name") == F.lit(source))


def assign_sequence(lines: DataFrame, assignments: DataFrame, p: AlignmentParams,
                    active: DataFrame | None = None) -> DataFrame:
    """Pairs of a source line and an active assignment of its type name.

    Returns ``line_id, doc_sequence_id, trx_number, trx_date``; a line with
    two active sequences appears twice, one with none not at all.  ``active``
    may pass in assignments already filtered by :func:`active_assignments`.
    """
    active = active if active is not None else active_assignments(assignments, p)
    return (source_lines(lines, p.source)
            .select("line_id", "trx_number", "trx_date", "cust_trx_type_name")
            .join(active, F.col("cust_trx_type_name") == F.col("category_code"))
            .select("line_id", "doc_sequence_id", "trx_number", "trx_date"))


def posted_history(posted: DataFrame, types: DataFrame, sources: DataFrame,
                   assignments: DataFrame, p: AlignmentParams,
                   active: DataFrame | None = None) -> DataFrame:
    """Posted invoices of the source, each paired with the sequences its type numbers under.

    Returns ``customer_trx_id, doc_sequence_id, trx_date``.  Repeated posted
    rows stay repeated.  The source must match on both ``batch_source_id`` and
    ``org_id``; types map to sequences through their name.
    """
    active = active if active is not None else active_assignments(assignments, p, repeats=True)
    type_sequences = broadcast_if_small(
        types.select("cust_trx_type_id", F.col("name").alias("category_code"))
        .join(active, "category_code")
        .select("cust_trx_type_id", "doc_sequence_id"))
    source_keys = broadcast_if_small(
        sources.filter(F.col("name") == F.lit(p.source))
        .select("batch_source_id", "org_id").distinct())
    return (posted.select("customer_trx_id", "cust_trx_type_id", "batch_source_id", "org_id",
                          "trx_date")
            .join(source_keys, ["batch_source_id", "org_id"])
            .join(type_sequences, "cust_trx_type_id")
            .select("customer_trx_id", "doc_sequence_id", "trx_date"))


def latest_pending_date(pairs: DataFrame) -> DataFrame:
    """``doc_sequence_id, dint``: latest pending date per sequence (NULL when all are NULL)."""
    return pairs.groupBy("doc_sequence_id").agg(F.max("trx_date").alias("dint"))


def latest_pending_date_by_month(pairs: DataFrame) -> DataFrame:
    """``doc_sequence_id, month, dint_month`` over lines with a date."""
    return (pairs.filter(F.col("trx_date").isNotNull())
            .groupBy("doc_sequence_id", month_of("trx_date").alias("month"))
            .agg(F.max("trx_date").alias("dint_month")))


def latest_posted_date(history: DataFrame) -> DataFrame:
    """``doc_sequence_id, dsys``: latest posted date per sequence with posted rows."""
    return history.groupBy("doc_sequence_id").agg(F.max("trx_date").alias("dsys"))


def sequence_maxima(by_month: DataFrame, posted_max: DataFrame,
                    include_unposted: bool = False) -> DataFrame:
    """One row per sequence and month: ``dint``, ``dint_month`` and ``dsys``.

    Sequences with no posted rows are skipped, or with ``include_unposted``
    have a NULL ``dsys``.  ``dint`` is derived from the monthly maxima, which
    equals the overall maximum whenever a dated line exists, so the lines are
    aggregated once.
    """
    overall = by_month.groupBy("doc_sequence_id").agg(F.max("dint_month").alias("dint"))
    return (by_month.join(overall, "doc_sequence_id")
            .join(posted_max, "doc_sequence_id", "left" if include_unposted else "inner"))


def date_context(pairs: DataFrame, maxima: DataFrame) -> DataFrame:
    """One row per distinct (sequence, number, date) with the three maxima of its month."""
    documents = (pairs.filter(F.col("trx_date").isNotNull())
                 .select("doc_sequence_id", "trx_number", F.col("trx_date").alias("dx"))
                 .distinct())
    return (documents.withColumn("month", month_of("dx"))
            .join(maxima, ["doc_sequence_id", "month"])
            .select("doc_sequence_id", "trx_number", "dx", "dint", "dint_month", "dsys"))


def case_rules(dx: Column, dint: Column, dint_month: Column, dsys: Column) -> tuple[Column, Column]:
    """The seven ordered rules; returns (case number, new date).

    Months are compared as first days of month; a comparison with NULL is
    false, so a sequence whose posted dates are all NULL falls through to
    rule 6 or 7.  ``greatest`` ignores NULL arguments.
    """
    mx, mint, msys = month_of(dx), month_of(dint), month_of(dsys)
    rules = [
        (1, (mx == mint) & (mint < msys), dsys),
        (2, (mx == msys) & (msys == mint), F.greatest(dx, dsys, dint)),
        (3, (mx == msys) & (msys < mint), F.greatest(dx, dint_month, dsys)),
        (4, (msys < mx) & (mx <= mint), F.greatest(dx, dint_month)),
        (5, (mx < msys) & (msys == mint), F.greatest(dint, dsys)),
        (6, mx == mint, F.greatest(dx, dint)),
    ]
    case_no = F.lit(7)
    new_date = F.greatest(dx, dint_month)
    for number, cond, value in reversed(rules):
        case_no = F.when(cond, F.lit(number)).otherwise(case_no)
        new_date = F.when(cond, value).otherwise(new_date)
    return case_no.cast("int"), new_date


def classify_date_case(context: DataFrame) -> DataFrame:
    """Adds ``case_no`` and ``new_date`` to each date-context row."""
    case_no, new_date = case_rules(F.col("dx"), F.col("dint"), F.col("dint_month"), F.col("dsys"))
    return context.withColumn("case_no", case_no).withColumn("new_date", new_date)


def document_date_decisions(classified: DataFrame) -> DataFrame:
    """One decision per non-NULL document number: the latest new date, then the lowest case.

    Also carries ``max_dsys``, the latest posted date among the number's
    context rows, for the audit.  A single partial/final aggregation.
    """
    best = F.max(F.struct(F.col("new_date"), (-F.col("case_no")).alias("neg_case")))
    return (classified.filter(F.col("trx_number").isNotNull())
            .groupBy("trx_number")
            .agg(best.alias("best"), F.max("dsys").alias("max_dsys"))
            .select("trx_number", (-F.col("best.neg_case")).cast("int").alias("case_no"),
                    F.col("best.new_date").alias("new_date"), "max_dsys"))


def lines_of_source_documents(lines: DataFrame, source: str, *extra: str) -> DataFrame:
    """``line_id, trx_number`` of every line whose number occurs on a source line.

    ``extra`` names more columns to keep.
    """
    # Written first, so that Spark can split a document that holds very many lines.
    numbers = written(source_lines(lines, source).filter(F.col("trx_number").isNotNull())
                      .select("trx_number").distinct(), "source_documents")
    return (lines.filter(F.col("trx_number").isNotNull())
            .join(numbers, "trx_number", "left_semi")
            .select("line_id", "trx_number", *extra))


def rewrite_lines(lines: DataFrame, decisions: DataFrame, source: str) -> DataFrame:
    """Applies the decisions to every line and syncs ``gl_date`` for source documents.

    Every line of a decided number moves to the new date; cases 2-7 save the
    line's own original date in ``attribute5``.  Every line whose number
    occurs in the source then gets ``gl_date = trx_date``.  The result keeps
    all lines plus ``orig_trx_date`` and ``case_no`` for the audit.  ``lines``
    may be part of the table, if it has all lines of the source.
    """
    numbers = (source_lines(lines, source).filter(F.col("trx_number").isNotNull())
               .select("trx_number").distinct().withColumn("in_source", F.lit(True)))
    documents = numbers.join(decisions.select("trx_number", "case_no", "new_date"),
                             "trx_number", "left")
    keyed = join_to_keys(lines.filter(F.col("trx_number").isNotNull()), documents, "trx_number",
                         "left")
    decided = F.col("case_no").isNotNull()
    new_trx = F.when(decided, F.col("new_date")).otherwise(F.col("trx_date"))
    saved = F.when(F.col("case_no").between(2, 7), F.date_format("trx_date", DAY_MASK)) \
        .otherwise(F.col("attribute5"))
    rewritten = keyed.select(
        "line_id", "trx_number", new_trx.alias("trx_date"),
        F.when(F.coalesce("in_source", F.lit(False)), new_trx).otherwise(F.col("gl_date"))
        .alias("gl_date"),
        "cust_trx_type_name", "batch_source_name", saved.alias("attribute5"), "amount",
        F.col("trx_date").alias("orig_trx_date"), "case_no")
    untouched = (lines.filter(F.col("trx_number").isNull())
                 .select(*LINE_COLUMNS, F.col("trx_date").alias("orig_trx_date"),
                         F.lit(None).cast("int").alias("case_no")))
    return rewritten.unionByName(untouched)


def date_change_audit(rewritten: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per decided document: rule, earliest original date, new date, line and move counts.

    ``before_posted`` flags a document left earlier than a posted date of one
    of its sequences, which rule 7 allows.
    """
    moved = F.col("orig_trx_date").isNull() | (F.col("orig_trx_date") != F.col("trx_date"))
    stats = (rewritten.filter(F.col("case_no").isNotNull())
             .groupBy("trx_number")
             .agg(F.min("orig_trx_date").alias("old_date"), F.count(F.lit(1)).alias("lines"),
                  F.count_if(moved).alias("moved")))
    return (decisions.join(stats, "trx_number", "left")
            .select("trx_number", "case_no", "old_date", "new_date",
                    F.coalesce("lines", F.lit(0)).cast("bigint").alias("lines"),
                    F.coalesce("moved", F.lit(0)).cast("bigint").alias("moved"),
                    F.coalesce(F.col("new_date") < F.col("max_dsys"), F.lit(False))
                    .alias("before_posted")))


def alignment_case_counts(audit: DataFrame) -> DataFrame:
    """Documents, lines and moved lines per rule that occurred."""
    return (audit.groupBy("case_no")
            .agg(F.count(F.lit(1)).alias("documents"), F.sum("lines").cast("bigint").alias("lines"),
                 F.sum("moved").cast("bigint").alias("moved")))


def alignment_residue_by_sequence(classified: DataFrame, decisions: DataFrame) -> DataFrame:
    """Per sequence, the decided documents still dated before its last posted date.

    A document moves to one date for all its sequences, and rule 7 may leave
    it before the last posted date of a sequence it is numbered in, which
    breaks date order there.  Returns ``doc_sequence_id, documents,
    earliest_new_date, last_posted_date`` for each sequence with such a
    document.  Both inputs hold one row per document (and sequence), so the
    join is even whatever the line counts.
    """
    documents = classified.select("doc_sequence_id", "trx_number", "dsys").distinct()
    return (documents.join(decisions.select("trx_number", "new_date"), "trx_number")
            .filter(F.col("new_date") < F.col("dsys"))
            .groupBy("doc_sequence_id")
            .agg(F.count(F.lit(1)).alias("documents"),
                 F.min("new_date").alias("earliest_new_date"),
                 F.max("dsys").alias("last_posted_date")))


def unassigned_invoice_lines(lines: DataFrame, pairs: DataFrame, posted_max: DataFrame,
                             source: str) -> DataFrame:
    """Source lines alignment cannot touch, with the first reason that applies.

    ``no_sequence`` (no active assignment for the type), ``no_date`` (NULL
    date) or ``unposted_sequence`` (none of its sequences has posted rows).
    """
    posted_sequences = broadcast_if_small(posted_max.select("doc_sequence_id")
                                          .withColumn("posted", F.lit(True)))
    per_line = (pairs.join(posted_sequences, "doc_sequence_id", "left")
                .groupBy("line_id")
                .agg(F.max(F.coalesce("posted", F.lit(False))).alias("any_posted")))
    reason = (F.when(F.col("any_posted").isNull(), F.lit("no_sequence"))
              .when(F.col("trx_date").isNull(), F.lit("no_date"))
              .when(~F.col("any_posted"), F.lit("unposted_sequence")))
    return (source_lines(lines, source).select("line_id", "cust_trx_type_name", "trx_date")
            .join(per_line, "line_id", "left")
            .select("line_id", "cust_trx_type_name", reason.alias("reason"))
            .filter(F.col("reason").isNotNull()))


def _maxima_changed(now: DataFrame, before: DataFrame) -> DataFrame:
    """Sequences for which any of their latest dates differs between two tables of maxima."""
    return (now.select(*before.columns).exceptAll(before).unionByName(before.exceptAll(now.select(*before.columns)))
            .select("doc_sequence_id").distinct())


def settle_documents(result: AlignmentResult, p: AlignmentParams) -> tuple[DataFrame, int]:
    """Repeat the alignment on its own result until no date moves, without rewriting lines.

    One run gives all lines of a document one date, so later runs work on a
    row per document and sequence.  They decide again only the documents that
    moved in the run before, and those of sequences whose latest dates did.
    Returns the last decision on each document, and the number of runs,
    including the last one, which moves nothing.
    """
    decisions = written(result.decisions, "settled_documents")
    lines = result.input_lines.filter(F.col("trx_number").isNotNull()).select("trx_number", "trx_date")
    moved = join_to_keys(lines, decisions.select("trx_number", "new_date"), "trx_number") \
        .filter(null_safe_differs(F.col("trx_date"), F.col("new_date")))
    runs = 1
    if not moved.limit(1).count():
        return decisions, runs
    # Lines without a number never move, but their dates count for the sequence.
    fixed = written(latest_pending_date_by_month(result.pairs.filter(F.col("trx_number").isNull())), "sequence_dates")
    numbered = result.pairs.select("doc_sequence_id", "trx_number").distinct()
    documents = written(numbered.join(decisions, "trx_number").select(
        "doc_sequence_id", "trx_number", "case_no", F.col("new_date").alias("trx_date"), F.lit(True).alias("moved")),
        "settled_documents")
    before = result.maxima
    while True:
        runs += 1
        by_month = latest_pending_date_by_month(documents).unionByName(fixed) \
            .groupBy("doc_sequence_id", "month").agg(F.max("dint_month").alias("dint_month"))
        maxima = written(sequence_maxima(by_month, result.posted_max, p.include_unposted), "sequence_dates")
        changed = broadcast_if_small(_maxima_changed(maxima, before).withColumn("changed", F.lit(True)))
        again = (documents.join(changed, "doc_sequence_id", "left").filter(F.col("moved") | F.col("changed"))
                 .select("trx_number").distinct())
        context = date_context(documents.join(again, "trx_number", "left_semi"), broadcast_if_small(maxima))
        decided = document_date_decisions(classify_date_case(context)) \
            .select("trx_number", F.col("case_no").alias("new_case"), "new_date")
        date = F.coalesce("new_date", "trx_date")
        documents = written(documents.join(decided, "trx_number", "left").select(
            "doc_sequence_id", "trx_number", F.coalesce("new_case", "case_no").alias("case_no"), date.alias("trx_date"),
            (date != F.col("trx_date")).alias("moved")), "settled_documents")
        if not documents.filter("moved").limit(1).count():
            settled = documents.groupBy("trx_number").agg(F.first("case_no").alias("case_no"),
                                                          F.first("trx_date").alias("new_date"))
            return settled, runs
        before = maxima


@dataclass
class AlignmentResult:
    decisions: DataFrame
    classified: DataFrame
    pairs: DataFrame
    posted_max: DataFrame
    maxima: DataFrame
    input_lines: DataFrame
    source: str

    @cached_property
    def lines(self) -> DataFrame:
        """Every input line, realigned (plus ``orig_trx_date`` and ``case_no``).

        Built on first use only, since the rewrite writes the decisions first.
        """
        return rewrite_lines(self.input_lines, self.decisions, self.source)

    @cached_property
    def audit(self) -> DataFrame:
        """One row per decided document."""
        return date_change_audit(self.lines, self.decisions)


def align_dates(lines: DataFrame, posted: DataFrame, types: DataFrame, sources: DataFrame,
                assignments: DataFrame, p: AlignmentParams) -> AlignmentResult:
    """The whole alignment as lazy DataFrames.

    The latest dates of each sequence are computed and written now.  They are
    few, so once their size is checked the documents join them without a
    shuffle on the sequence, which has few values.
    """
    active = active_assignments(assignments, p)
    pairs = assign_sequence(lines, assignments, p, active)
    history = posted_history(posted, types, sources, assignments, p, active)
    posted_max = written(latest_posted_date(history), "sequence_dates")
    by_month = written(latest_pending_date_by_month(pairs), "sequence_dates")
    maxima = broadcast_if_small(sequence_maxima(by_month, posted_max, p.include_unposted))
    classified = classify_date_case(date_context(pairs, maxima))
    decisions = document_date_decisions(classified)
    return AlignmentResult(decisions, classified, pairs, posted_max, maxima, lines, p.source)
