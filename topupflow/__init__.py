"""Spark jobs for top-up receivables and invoice-date alignment.

The package validates and stages incoming top-up requests (in batches or as a
stream), promotes staged rows to the ledger with row-level error tracking,
purges and archives old rows, aligns pending invoice dates within their
document sequences, and splits the error log into compressed per-owner
reports with a mail outbox.

Layout:

* ``functions``  column expressions shared by the operators (parsing, dates, keys)
* ``sources``    table schemas, readers and the run-folder layout for outputs
* ``operators``  DataFrame -> DataFrame building blocks, one module per job family
* ``plans``      end-to-end jobs that compose operators and write their outputs
* ``streaming``  Structured Streaming forms of intake and promotion
"""

from topupflow.context import RunContext

__all__ = ["RunContext"]
