"""Quality verdicts by fixed rules and gradient-boosted trees over document statistics.

The trees are trained in numpy and flattened into arrays of nodes, so one
indexing step moves every document a level down in every tree.  For chosen
statistics the score may only fall as they rise: more symbols or more
repetition never make a document look better.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import held_out, read_table, staged, text_bytes

MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
# Training takes at most so many labelled documents, chosen by a hash of their id.
TRAINING_ROWS = 20_000
TREES = 40
DEPTH = 3
BINS = 32
LEARNING_RATE = 0.2
KEEP_FROM = 0.5

_SYMBOLS = np.frombuffer(b"#*$%&|<>", np.uint8)
_SPACES = np.frombuffer(b" \t\n\r\v\f", np.uint8)
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
          "n_lines", "n_distinct_words", "n_upper", "n_lower", "n_digits", "n_points"]

# What the trees see, and whether the score may only fall (-1) as the value rises.
FEATURES = {"words": 0, "word length": 0, "symbols per word": -1, "repeated lines": -1, "repeated words": -1,
            "distinct words": 0, "upper case": -1, "digits per word": 0, "punctuation per word": 0}


def repeated_words(words: list[bytes]) -> int:
    """How many words lie in a window of three that occurs twice or more."""
    size = len(words)
    if size < 4:
        return 0
    number = dict(zip(words, range(size)))
    ids = np.fromiter(map(number.__getitem__, words), np.int64, size)
    _, pairs = np.unique(ids[:-1] * size + ids[1:], return_inverse=True)
    _, windows, counts = np.unique(pairs[:-1] * size + ids[2:], return_inverse=True, return_counts=True)
    again = counts[windows] > 1
    covered = np.zeros(size, bool)
    for shift in range(3):
        covered[shift:size - 2 + shift] |= again
    return int(covered.sum())


def text_counts(text: bytes) -> tuple[int, ...]:
    """The values of ``COUNTS`` for one text."""
    words = text.split()
    lines = [line for line in text.split(b"\n") if line and not line.isspace()]
    seen = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    characters = seen[:128].sum() + seen[192:].sum()
    return (len(words), int(characters - seen[_SPACES].sum()), int(seen[_SYMBOLS].sum()),
            len(lines) - len(set(lines)), repeated_words(words), len(lines), len(set(words)),
            int(seen[65:91].sum()), int(seen[97:123].sum()), int(seen[48:58].sum()),
            int(seen[[33, 44, 46, 58, 59, 63]].sum()))


def document_counts(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the counts of every whole text; NULL counts as empty."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            table = np.array([text_counts(t.as_py()) for t in batch.column(1)], np.int64).reshape(-1, len(COUNTS))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, table.T)], ["doc_id", *COUNTS])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_bytes().alias("text")).mapInArrow(
        count, ", ".join([f"doc_id {id_type}", *(f"{c} long" for c in COUNTS)]))


def features(counts: dict[str, np.ndarray]) -> np.ndarray:
    """One row per document and one column per entry of ``FEATURES``."""
    n = {name: np.asarray(counts[name], float) for name in COUNTS}
    words = np.maximum(n["n_words"], 1)
    return np.column_stack([
        np.log1p(n["n_words"]), n["word_chars"] / words, n["n_symbols"] / words,
        n["n_dup_lines"] / np.maximum(n["n_lines"], 1), n["n_repeat_words"] / words, n["n_distinct_words"] / words,
        n["n_upper"] / np.maximum(n["n_upper"] + n["n_lower"], 1), n["n_digits"] / words, n["n_points"] / words])


@dataclass
class FlatTrees:
    """All nodes of all trees in arrays; a leaf leads to itself."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    children: np.ndarray
    value: np.ndarray
    base: float

    def score(self, rows: np.ndarray) -> np.ndarray:
        """The chance of good quality of each row of features."""
        node = np.broadcast_to(self.roots, (len(rows), len(self.roots)))
        for _ in range(DEPTH):
            right = np.take_along_axis(rows, self.feature[node], 1) > self.threshold[node]
            node = self.children[node, right.astype(int)]
        return 1 / (1 + np.exp(-self.base - self.value[node].sum(1)))


def train_trees(rows: np.ndarray, good: np.ndarray, directions: list[int]) -> FlatTrees:
    """Boost trees on the logistic loss.

    A split on a feature with a direction must order its two sides that way,
    and the middle between them then bounds all leaves below.
    """
    share = np.clip(good.mean(), 1e-3, 1 - 1e-3)
    base = float(np.log(share / (1 - share)))
    cuts = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
    bins = np.column_stack([np.searchsorted(c, column) for c, column in zip(cuts, rows.T)])
    nodes: list[list] = []
    roots, total = [], np.full(len(rows), base)

    def grow(own: np.ndarray, slope: np.ndarray, bend: np.ndarray, depth: int, low: float, high: float) -> int:
        at = len(nodes)
        value = lambda g, h: np.clip(-g / (h + 1.0), low, high)
        nodes.append([0, np.inf, at, at, 0.0])
        g, h = slope[own], bend[own]
        gain_of = lambda g, h, v: -(g * v + 0.5 * (h + 1.0) * v * v)
        here, best = gain_of(g.sum(), h.sum(), value(g.sum(), h.sum())), (1e-6, None)
        for f, cut in enumerate(cuts if depth else []):
            if not len(cut):
                continue
            gl, hl = (np.cumsum(np.bincount(bins[own, f], w, len(cut) + 1))[:-1] for w in (g, h))
            gr, hr = g.sum() - gl, h.sum() - hl
            left, right = value(gl, hl), value(gr, hr)
            gain = gain_of(gl, hl, left) + gain_of(gr, hr, right) - here
            gain[(np.minimum(hl, hr) < 1.0) | (directions[f] * (right - left) < 0)] = -np.inf
            k = int(gain.argmax())
            if gain[k] > best[0]:
                best = (gain[k], f, k, (left[k] + right[k]) / 2)
        if best[1] is None:
            nodes[at][4] = LEARNING_RATE * float(value(g.sum(), h.sum()))
            total[own] += nodes[at][4]
            return at
        _, f, k, middle = best
        bounds = {0: ((low, high), (low, high)), -1: ((middle, high), (low, middle)),
                  1: ((low, middle), (middle, high))}[directions[f]]
        is_left = bins[own, f] <= k
        nodes[at][:2] = f, cuts[f][k]
        nodes[at][2] = grow(own[is_left], slope, bend, depth - 1, *bounds[0])
        nodes[at][3] = grow(own[~is_left], slope, bend, depth - 1, *bounds[1])
        return at

    for _ in range(TREES):
        chance = 1 / (1 + np.exp(-total))
        roots.append(grow(np.arange(len(rows)), chance - good, chance * (1 - chance), DEPTH, -4.0, 4.0))
    feature, threshold, left, right, value = zip(*nodes)
    return FlatTrees(np.array(roots), np.array(feature), np.array(threshold), np.column_stack([left, right]),
                     np.array(value), base)


def train_on_labels(counts: DataFrame, labels: DataFrame) -> FlatTrees | None:
    """Train on up to ``TRAINING_ROWS`` labelled documents that are not held out.

    Returns None unless there are labels of both classes; NULLs do not count.
    """
    known = labels.filter(F.col("quality").isin(0, 1) & ~held_out()).select("doc_id", "quality")
    rows = (counts.join(known, "doc_id").orderBy(F.xxhash64("doc_id"), *COUNTS, "quality")
            .limit(TRAINING_ROWS).toPandas())
    if rows["quality"].nunique() < 2:
        return None
    return train_trees(features(rows), rows["quality"].to_numpy(float), list(FEATURES.values()))


def quality_verdicts(counts: DataFrame, trees: FlatTrees | None) -> DataFrame:
    """Whether to keep each document, from its counts.

    Documents with fewer than 50 words, or with over half of their words in
    repeated windows, fail the fixed rules.  The others are kept if the trees
    score them at 0.5 or more, or if there are no trees.  Empty and NULL texts
    fail.  Each repeated row gets a row.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = features({c: batch.column(batch.schema.get_field_index(c)).to_numpy() for c in COUNTS})
            chance = trees.score(rows) if trees else np.ones(len(rows))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(chance)], [*batch.schema.names, "quality_score"])

    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in counts.schema)
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    return (counts.mapInArrow(score, schema + ", quality_score double").withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("quality_score") >= KEEP_FROM))
            .select("doc_id", *COUNTS[:5], "base_failed", "kept", "quality_score"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Counts and quality verdict of every document."""
    counts = staged(document_counts(read_table(spark, base_dir, "documents")), "quality")
    return quality_verdicts(counts, train_on_labels(counts, read_table(spark, base_dir, "labels")))
