"""Error-report rules and the per-owner files, on a small made-up error log."""

import csv
import glob
import gzip
import io
import os
from datetime import datetime

import pytest
from topupflow.sources import Tables, new_run_dir, write_table
from topupflow.sources.schemas import ADDRESS_BOOK, ERRORS, LOOKUPS, TABLES

AS_OF = datetime(2024, 4, 30, 12, 0, 0)
START = datetime(2024, 4, 29, 21, 0, 0)


def error(program, code, descr="d", key="ID_RECORD = 1"):
    return (program, "PROC", START, "T", key, code, descr, None, "E", key, 9, START, 1)


ERRORS_ROWS = [
    error("XTU_TOPUP_PKG", "E001", descr="tab\there and\nnew line"),
    error("XTU_TOPUP_PKG", "E001"),
    error("XTU_TOPUP_PKG", "E001"),                    # exact repeat stays
    error("APPS.XTU_TOPUP_PKG", "E002", descr="  padded  "),
    error("XTU_TOPUP_PKG", "E004"),                    # owner NULL -> blank owner
    error(None, "E001"),                               # no program: unrouted
    error("XTU_TOPUP_PKG", "e001"),                    # lower case: unknown code
    error("XTU_TOPUP_PKG", "E999"),
]
LOOKUP_ROWS = [
    ("TOPUP_ERROR_OWNER", "E001", "dup", "AR", None),
    ("TOPUP_ERROR_OWNER", "E002", "ref", "IT", None),
    ("TOPUP_ERROR_OWNER", "E004", "orphan", None, None),
    ("TOPUP_PROGRAMS", "TOPUP_AR", "Top-ups", "Hello", "Bye"),
    ("TOPUP_PROGRAMS", "_IT", "First", None, None),
    ("TOPUP_PROGRAMS", "_IT", "Second", None, None),
    ("OTHER_TYPE", "E002", "unrelated", "ZZ", None),
]
BOOK_ROWS = [("TOPUP_AR", "ar@mail.invalid", None), ("topup_ar", "lower@mail.invalid", None),
             ("_IT", None, None)]


def _tables(spark, errors, lookups=LOOKUP_ROWS):
    root = new_run_dir(spark, "test-input")
    paths = {}
    for name, rows, schema in (("error_log", errors, ERRORS), ("owner_lookups", lookups, LOOKUPS),
                               ("mail_recipients", BOOK_ROWS, ADDRESS_BOOK)):
        write_table(spark.createDataFrame(rows, schema), f"{root}/{name}")
        paths[name] = [f"{root}/{name}"]
    return Tables(spark, paths)


def _read_files(folder):
    rows = []
    for part in sorted(glob.glob(os.path.join(folder, "*.csv.gz"))):
        with gzip.open(part, "rt", encoding="utf-8") as fh:
            rows.append(fh.read())
    return rows


def _joined_rows(folder):
    """The records of an owner's parts, joined in the order of their names."""
    return list(csv.reader(io.StringIO("".join(_read_files(folder)), newline=""), delimiter="\t"))


def test_every_table_has_a_schema():
    assert set(TABLES) >= {"error_log", "owner_lookups", "mail_recipients"}
