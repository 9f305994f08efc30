"""Removing long passages that repeat anywhere in a corpus.

A passage is long by its bytes or by its words.  Lengths in words find what
is quoted with other line breaks, and many short words that take few bytes.

Suffixes are put into buckets by their first bytes, and only crowded buckets
are refined further, as in bucket-pointer refinement of a suffix array:

* A bucket has a name.  One-byte buckets are named by a table, one-word
  buckets by a hash.  A bucket of twice the length is named by a pair: the name at an offset and the name at
  the later offset where that one ends.  Each round reuses the names of the
  round before, so names of 256 bytes take eight rounds.
* Buckets are compared across documents in three depths, by default 288, 386
  and 400 bytes.  Neighbouring 400-byte strings share their smallest
  288-byte name, so one row stands for a run of them.  A bucket with one
  suffix cannot repeat and is finished.
* In a crowded bucket, runs that are equal as a whole repeat as a whole.
  Only the others, at the edges of repeated passages, go to the next depth.

Words take the same way, by default in depths of 24, 48 and 51 words.

Names are 64-bit hashes.  Two suffixes count as equal when both the name of
their bucket and that of their run agree.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, staged, text_blocks, text_bytes, unused_name, with_memory_released

MIN_BYTES = 400
BUCKET_BYTES = 288
MIN_WORDS = 51
BUCKET_WORDS = 24

_BYTE_NAMES = np.random.default_rng(2024).integers(0, 1 << 64, 256, dtype=np.uint64)
_IN_WORD = ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
_STEP = 0x9E3779B97F4A7C15
RUN_SCHEMA = "bucket long, name long, row_key long, in_words boolean, start int, size int, suffixes int"


class Measure(NamedTuple):
    """From which length on a passage counts, and how long the first buckets' names are."""

    in_words: bool
    least: int
    bucket: int

    def depths(self) -> tuple[int, int, int]:
        return self.bucket, self.least - (self.least - self.bucket) // 8, self.least


def _pair_name(first: np.ndarray, later: np.ndarray) -> np.ndarray:
    """A name for each pair of names."""
    name = first * np.uint64(0x9E3779B97F4A7C15)
    name += later * np.uint64(0xC2B2AE3D27D4EB4F)
    name ^= name >> np.uint64(29)
    name *= np.uint64(0xBF58476D1CE4E5B9)
    name ^= name >> np.uint64(32)
    return name


def _word_places(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where words start and end in texts that start at ``starts``."""
    inside = np.zeros(len(data) + 2, bool)
    inside[1:-1] = _IN_WORD[data]
    border = np.zeros(len(data) + 1, bool)
    border[starts] = True
    return (np.flatnonzero(inside[1:-1] & (border[:-1] | ~inside[:-2])),
            np.flatnonzero(inside[1:-1] & (border[1:] | ~inside[2:])) + 1)


def _unit_names(data: np.ndarray, starts: np.ndarray, in_words: bool) -> tuple[np.ndarray, np.ndarray]:
    """A name for each byte or word, and where each text starts among them."""
    if not in_words:
        return _BYTE_NAMES[data], starts
    first, end = _word_places(data, starts)
    size = end - first
    place = np.arange(size.sum()) - np.repeat(np.cumsum(size) - size, size)
    powers = np.cumprod(np.full(size.max(initial=0), _STEP, np.uint64))
    sums = np.add.reduceat(_BYTE_NAMES[data[np.repeat(first, size) + place]] * powers[place], np.cumsum(size) - size)
    return _pair_name(sums, size.astype(np.uint64)), np.searchsorted(first, starts)


def _bucket_names(names: np.ndarray, depth: int) -> np.ndarray:
    """The name of the ``depth`` units at each offset, from those of single units; ``depth`` is a power of two."""
    reach = 1
    while reach < depth:
        names = _pair_name(names[:-reach], names[reach:])
        reach *= 2
    return names


def _sliding(choose: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The least or greatest of each ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = choose(values[:-reach], values[reach:])
        reach *= 2
    rest = width - reach
    return choose(values[:len(values) - rest], values[rest:]) if rest else values


def _close_repeats(at_depth: np.ndarray, least: np.ndarray, width: int) -> np.ndarray:
    """Names that are the least of some string at two of its offsets, as in periodic text."""
    if width == 1:
        return np.empty(0, np.uint64)
    highest = _sliding(np.maximum, np.pad(least, width - 1), width)
    chosen = np.flatnonzero(at_depth == highest)
    values = at_depth[chosen]
    return np.unique(values[:-1][(values[1:] == values[:-1]) & (np.diff(chosen) < width)])


def runs_of_suffixes(units: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int, min_units: int
                     ) -> tuple[np.ndarray, ...]:
    """Cut ranges of ``min_units``-long strings into runs that share a bucket.

    ``units`` has the names of the texts' bytes or words.  A range holds the strings that start from ``low`` to before ``high``.
    Returns for each run the index of its range, its start and size, the names
    of its bucket and of the whole run, and how many suffixes it puts into the
    bucket: one, or two where its text repeats within the run.
    """
    base = 1 << (depth.bit_length() - 1)
    if len(units) < min_units or not len(low):
        return tuple(np.empty(0, t) for t in ("i8", "i8", "i8", "u8", "u8", "i8"))
    names = _bucket_names(units, base)
    at_depth = _pair_name(names[:len(units) - depth + 1], names[depth - base:])
    most = min_units - depth + 1
    least = _sliding(np.minimum, at_depth, most)
    cut = np.ones(len(least) + 1, bool)
    np.not_equal(least[1:], least[:-1], out=cut[1:-1])
    cut[low] = cut[high] = True
    start = np.flatnonzero(cut)
    size = np.diff(start)
    start = start[:-1]
    owner = np.searchsorted(low, start, "right") - 1
    inside = (owner >= 0) & (start < high[owner])
    owner, start, size = owner[inside], start[inside], size[inside]
    # In periodic text one bucket can go on; a run is no longer than this, so that few names cover it.
    parts = -(-size // most)
    piece = np.arange(parts.sum()) - np.repeat(np.cumsum(parts) - parts, parts)
    owner, whole = np.repeat(owner, parts), np.repeat(size, parts)
    start, size = np.repeat(start, parts) + piece * most, np.minimum(whole - piece * most, most)
    name, last = names[start], start + size - 1 + min_units - base
    for reach in range(base, most - 1 + min_units, base):
        name = _pair_name(name, names[np.minimum(start + reach, last)])
    name += size.astype(np.uint64)
    suffixes = 1 + np.isin(least[start], _close_repeats(at_depth, least, most))
    return owner, start, size, least[start], name, suffixes


def _run_batch(bucket, name, key, in_words, start, size, suffixes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(bucket.view(np.int64)), pa.array(name.view(np.int64)), pa.array(key.astype(np.int64)),
         pa.array(np.full(len(key), in_words)), *(pa.array(x.astype(np.int32)) for x in (start, size, suffixes))],
        ["bucket", "name", "row_key", "in_words", "start", "size", "suffixes"])


def _corpus_runs(texts: DataFrame, measures: list[Measure]) -> DataFrame:
    """Runs over all of ``texts``, which has ``row_key`` and ``text`` bytes."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, text_starts in text_blocks(batches):
            for in_words, least, depth in measures:
                units, starts = _unit_names(data, text_starts, in_words)
                long_enough = np.flatnonzero(np.diff(starts) >= least)
                low, high = starts[long_enough], starts[long_enough + 1] - least + 1
                owner, start, size, bucket, name, suffixes = runs_of_suffixes(units, low, high, depth, least)
                key = rows.column(0).to_numpy()[long_enough]
                yield _run_batch(bucket, name, key[owner], in_words, start - low[owner], size, suffixes)

    return texts.select("row_key", "text").mapInArrow(with_memory_released(cut), RUN_SCHEMA)


def _refined_runs(texts: DataFrame, open_runs: DataFrame, measures: list[Measure], level: int) -> DataFrame:
    """Runs at a greater depth, within ``open_runs`` only."""
    ranges = open_runs.groupBy("row_key").agg(
        F.sort_array(F.collect_set(F.struct("start", "size", "in_words"))).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, text_starts in text_blocks(batches):
            lists = rows.column(2)
            flat = lists.flatten()
            counts = np.asarray(pa.compute.list_value_length(lists))
            row_of_range = np.repeat(np.arange(len(counts)), counts)
            range_in_words = flat.field(2).to_numpy(zero_copy_only=False)
            for measure in measures:
                chosen = np.flatnonzero(range_in_words == measure.in_words)
                if not len(chosen):
                    continue
                units, starts = _unit_names(data, text_starts, measure.in_words)
                row = row_of_range[chosen]
                low = starts[row] + flat.field(0).to_numpy()[chosen]
                owner, start, size, bucket, name, suffixes = runs_of_suffixes(
                    units, low, low + flat.field(1).to_numpy()[chosen], measure.depths()[level], measure.least)
                row = row[owner]
                yield _run_batch(bucket, name, rows.column(0).to_numpy()[row], measure.in_words, start - starts[row],
                                 size, suffixes)

    joined = texts.join(ranges, "row_key").select("row_key", "text", "ranges")
    return joined.mapInArrow(with_memory_released(cut), RUN_SCHEMA)


def _row_key() -> Column:
    """Tells rows apart; equal rows share a key and lose the same bytes."""
    return F.xxhash64("doc_id", "text")


def repeated_passages(documents: DataFrame, measures: list[Measure]) -> tuple[DataFrame, DataFrame]:
    """Find every string of a measure's least length that starts in two places.

    Returns the texts that may hold one, as ``(row_key, text)``, and where
    such strings start, as ``(row_key, in_words, start, size)``: ``size``
    strings from byte or word ``start`` on.
    """
    for measure in measures:
        if not 0 < measure.bucket < measure.least:
            raise ValueError(f"buckets of {measure.bucket} do not suit passages of {measure.least}")
    texts = documents.select(_row_key().alias("row_key"), text_bytes().alias("text"))
    found = []
    runs = _corpus_runs(texts, measures)
    for deeper in (1, 2, None):
        crowded = staged(runs.groupBy("bucket").agg(F.sum("suffixes").alias("suffixes"))
                         .filter("suffixes > 1").select("bucket"), "suffixes")
        members = staged(runs.drop("suffixes").join(crowded, "bucket"), "suffixes")
        if deeper == 1:
            texts = staged(texts.join(members.select("row_key").distinct(), "row_key"), "suffixes")
        names = staged(members.groupBy("bucket", "name").agg(
            F.count("*").alias("copies"), F.min(F.struct("row_key", "in_words", "start", "size")).alias("first")), "suffixes")
        repeated = names.filter("copies > 1")
        found.append(members.join(repeated.select("bucket", "name"), ["bucket", "name"])
                     .select("row_key", "in_words", "start", "size"))
        if deeper:
            # A run that is alone as a whole may still share strings with any other run of its bucket.
            alone = names.filter("copies = 1")
            partners = repeated.join(alone.select("bucket").distinct(), "bucket", "left_semi")
            open_runs = staged(alone.unionByName(partners).select("first.*"), "suffixes")
            # Both passes below read these few runs, so the texts are joined and cut only once.
            runs = staged(_refined_runs(texts, open_runs, measures, deeper), "suffixes")
    return texts, staged(found[0].unionAll(found[1]).unionAll(found[2]), "suffixes")


def _byte_ranges(text: bytes, runs: pa.StructArray, measures: list[Measure]) -> tuple[np.ndarray, np.ndarray]:
    """The bytes from where to where each run of strings covers."""
    low = runs.field(0).to_numpy().astype(np.int64)
    high, run_in_words = low + runs.field(1).to_numpy() - 1, runs.field(2).to_numpy(zero_copy_only=False)
    for in_words, least, _ in measures:
        chosen = run_in_words == in_words
        high[chosen] += least
        if in_words and chosen.any():
            first, end = _word_places(np.frombuffer(text, np.uint8), np.array([0, len(text)]))
            low[chosen], high[chosen] = first[low[chosen]], end[high[chosen] - 1]
    return low, high


def _merged(low: np.ndarray, high: np.ndarray) -> list[tuple[int, int]]:
    """The maximal ranges that these ranges cover together."""
    order = np.argsort(low)
    low, high = low[order], np.maximum.accumulate(high[order])
    new = np.flatnonzero(np.concatenate([[True], low[1:] > high[:-1]]))
    return list(zip(low[new].tolist(), high[np.append(new[1:], len(low)) - 1].tolist()))


def _kept_bytes(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    ends = [0, *(high for _, high in spans)]
    return b"".join(text[a:b] for a, b in zip(ends, [*(low for low, _ in spans), len(text)]))


def _changed_texts(documents: DataFrame, measures: list[Measure], whole_characters: bool = False) -> DataFrame:
    """What is left of each text with a repeated passage: ``(row_key, kept, n_spans)``.

    With ``whole_characters``, what is left of a character cut in two goes too.
    """
    texts, found = repeated_passages(documents, measures)
    runs = found.groupBy("row_key").agg(F.collect_set(F.struct("start", "size", "in_words")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, n_spans = [], []
            for text, runs_of_text in zip(batch.column(1), batch.column(2)):
                text = text.as_py()
                spans = _merged(*_byte_ranges(text, runs_of_text.values, measures))
                left = _kept_bytes(text, spans)
                kept.append(left.decode("utf-8", "ignore").encode() if whole_characters else left)
                n_spans.append(len(spans))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(n_spans, pa.int64())],
                                             ["row_key", "kept", "n_spans"])

    joined = texts.dropDuplicates(["row_key"]).join(runs, "row_key").select("row_key", "text", "runs")
    return joined.mapInArrow(with_memory_released(cut), "row_key long, kept binary, n_spans long")


def removal_report(documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """What removing repeated passages does to each document.

    Every byte covered by a ``min_bytes``-long string that starts anywhere
    else too goes, in all places.  Returns ``doc_id``, ``n_bytes``,
    ``n_removed``, ``n_spans`` (maximal removed ranges) and ``kept_sha256``
    of what is left.  NULL and empty texts have no bytes.  Repeated rows
    count as separate texts and each get a row.  Other columns are ignored.
    """
    changed = _changed_texts(documents, [Measure(False, min_bytes, bucket_bytes)]).select(
        "row_key", F.octet_length("kept").cast("long").alias("n_kept"), "n_spans", F.sha2("kept", 256).alias("sha"))
    whole = documents.select("doc_id", _row_key().alias("row_key"),
                             F.octet_length(text_bytes()).cast("long").alias("n_bytes"),
                             F.sha2(text_bytes(), 256).alias("whole_sha"))
    return whole.join(changed, "row_key", "left").select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.coalesce("n_kept", "n_bytes")).alias("n_removed"),
        F.coalesce("n_spans", F.lit(0).cast("long")).alias("n_spans"),
        F.coalesce("sha", "whole_sha").alias("kept_sha256"))


def drop_repeated_passages(documents: DataFrame, min_bytes: int = MIN_BYTES, bucket_bytes: int = BUCKET_BYTES,
                           min_words: int = MIN_WORDS, bucket_words: int = BUCKET_WORDS) -> DataFrame:
    """``documents`` without passages that repeat.

    A passage goes, in all places, if ``min_bytes`` bytes or ``min_words``
    words of it start anywhere else too.  Words are what stands between white
    space, and which white space that is does not matter to them.  Rows stay, even when nothing is left of a text.  A character cut in two
    goes as a whole.  ``n_chars``, where it exists, is counted anew for
    changed texts.
    """
    key, kept = unused_name(documents, "suffix_key"), unused_name(documents, "suffix_kept")

    measures = [Measure(False, min_bytes, bucket_bytes), Measure(True, min_words, bucket_words)]
    changed = _changed_texts(documents, measures, whole_characters=True)
    changed = staged(changed.select(F.col("row_key").alias(key), F.col("kept").cast("string").alias(kept)), "suffixes")
    joined = documents.withColumn(key, _row_key()).join(changed, key, "left")
    new = {"text": F.coalesce(kept, "text")}
    if "n_chars" in documents.columns:
        length = F.length(kept).cast(documents.schema["n_chars"].dataType)
        new["n_chars"] = F.coalesce(length, "n_chars")
    return joined.select(*[new[c].alias(c) if c in new else F.col(c) for c in documents.columns])


def repeated_passage_report(spark: SparkSession, base_dir: str) -> DataFrame:
    """Bytes and passages that repeat, for every document."""
    return removal_report(read_table(spark, base_dir, "documents"))
