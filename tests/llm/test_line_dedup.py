"""Common lines against a plain count; all texts are made up."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest

from tests.conftest import data_dir
from topupflow.llm import line_dedup
from topupflow.llm.line_dedup import BLANKS, LineRuns, find_common_lines, without_lines

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def line_key(line):
    return line.strip(BLANKS).translate(LOWER)


def plain_cut(texts, least):
    """What stays of each text when lines in ``least`` texts or more go."""
    count = Counter(k for t in texts for k in {line_key(x) for x in (t or "").split("\n")} if k)
    return [[x for x in (t or "").split("\n") if count[line_key(x)] < least] for t in texts]


def test_common_lines_go_and_the_rest_stays(spark, odd_documents):
    menu = ["Home | About", "\thome | ABOUT \r", "É stays", "é stays"]
    rows = [(k, f"{menu[k % 2]}\ntext {k}\n\n{menu[2 + k % 2]}\n{menu[0]}", "", "", 0, "", 0, "") for k in range(6)]
    documents = odd_documents.unionByName(spark.createDataFrame(rows, odd_documents.schema))
    texts = [r["text"] for r in documents.collect()]
    for least in (1, 2, 6):
        kept = without_lines(documents, find_common_lines([documents], least), dropped="gone")
        assert kept.columns == [*documents.columns, "gone"]
        expected = Counter(("\n".join(k), len((t or "").split("\n")) - len(k)) for t, k in zip(texts, plain_cut(texts, least)))
        assert Counter((r["text"] or "", r["gone"]) for r in kept.collect()) == expected


def test_batches_and_merges_give_the_same_lines(spark):
    documents = spark.range(600).selectExpr(
        "id as doc_id", "concat_ws('\n', 'all', concat('a', id % 61), concat('b', id % 59), concat('c', id % 200)) as text")
    whole = set(find_common_lines([documents], 10).collect())
    assert len(whole) == 1 + 51 + 59
    runs = LineRuns(spark, 10)
    for k in range(18):
        runs.add(documents.filter(f"doc_id % 18 = {k}"))
    assert len(runs.levels) == 3 and set(runs.common_lines().collect()) == whole
    runs.add(documents.filter("doc_id < 100"))
    assert set(runs.common_lines().collect()) > whole


def test_known_lines_are_left_out(spark):
    runs = LineRuns(spark, 1)
    documents = spark.createDataFrame([(1, "one\ntwo")], "doc_id long, text string")
    runs.add(documents)
    runs.common_lines()
    runs.add(spark.createDataFrame([(2, "two\nthree")], "doc_id long, text string"))
    assert runs.levels[0][0].count() == 1


def test_a_merge_adds_up_the_counts_of_its_runs(spark):
    runs = LineRuns(spark, 100)
    for k in range(line_dedup.RUNS_PER_LEVEL):
        runs.add(spark.range(50 * k, 50 * k + 100).selectExpr("id as doc_id", "concat('line ', id) as text"))
    [merged] = runs.levels[1]
    assert sorted(r["documents"] for r in merged.collect()) == [1] * 100 + [2] * 150


def test_no_documents_and_no_batches(spark, no_documents):
    assert without_lines(no_documents, find_common_lines([no_documents])).collect() == []
    with pytest.raises(ValueError):
        find_common_lines([])


@pytest.mark.parametrize("scale", ["odd", "sf0.01"])
def test_report_equals_a_plain_count(spark, scale):
    if not os.path.isdir(data_dir(scale)):
        pytest.skip(f"no {scale} tables")
    documents = spark.read.parquet(f"{data_dir(scale)}/documents.parquet").select("doc_id", "text").collect()
    expected = Counter()
    for row, kept in zip(documents, plain_cut([r["text"] for r in documents], 10)):
        lines = len((row["text"] or "").split("\n"))
        expected[row["doc_id"], lines, lines - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()] += 1
    assert Counter(map(tuple, line_dedup.line_report(spark, data_dir(scale)).collect())) == expected
