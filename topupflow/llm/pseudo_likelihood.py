"""How likely a small bidirectional language model finds each document.

The model hides each word in turn and predicts it from the word on either
side.  The logarithms of these probabilities, summed over a document, are its
pseudo-likelihood.

Each frequent word is a unit of the model, and the other words share units by
their hash.  The network joins the embeddings of both neighbours and decides
its way through a tree of all units.  A word that shares its unit is then as
likely within it as the corpus has it.  These counts stay in a table that is
joined to the documents, however many different words there are.

Copies of the network train side by side, each on its part of the documents,
and their changes are averaged after each round.  Together they see every word.
"""

from __future__ import annotations

import copy
import heapq
import zlib
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, staged, text_bytes

# Frequent words with a unit each, and units that all others share.  Unit numbers fit into 16 bits.
VOCABULARY = 30_000
SHARED_UNITS = 4096
# Values of an embedding, and one for biases.
VALUES = 16
# Words that the network sees before each of its steps.
STEP_WORDS = 4096
RATE = 0.1
# Times that the copies are averaged, each after another part of the documents.
ROUNDS = 4
# Pieces that the changes are summed up in, each by a task of its own.
PIECES = 16
# A smaller corpus is read repeatedly until the network has seen this many words.
LEAST_WORDS = 2_000_000
# Different words that a task counts before it hands them on.
COUNTED_WORDS = 200_000


def words_of(text: bytes) -> list[bytes]:
    """Words between ASCII white space, A-Z in lower case, without punctuation around them."""
    return [w.strip(b".,;:!?\"'()") for w in text.lower().split()]


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word occurs in the corpus: ``(word, n)``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        hand_on = lambda: pa.RecordBatch.from_arrays(
            [pa.array(list(seen), pa.binary()), pa.array(list(seen.values()), pa.int64())], ["word", "n"])
        for batch in batches:
            for text in batch.column(0):
                seen.update(words_of(text.as_py()))
                if len(seen) > COUNTED_WORDS:
                    yield hand_on()
                    seen.clear()
        yield hand_on()

    return texts.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass
class Units:
    """Units of the model, the most frequent first.

    ``own`` has the units of frequent words and ``shared`` the unit of each
    hash.  ``counts`` says how often the corpus has each unit.  The number
    after the last unit marks the end of a text.
    """

    own: dict[bytes, int]
    shared: np.ndarray
    counts: np.ndarray

    def read(self, text: bytes) -> tuple[np.ndarray, list[bytes]]:
        """The units of a text with an end mark, and its words that share units."""
        words = words_of(text)
        units = np.fromiter(map(self.own.get, words, [-1] * len(words)), np.int64, len(words))
        at = np.flatnonzero(units < 0)
        rare = [words[k] for k in at.tolist()]
        units[at] = self.shared[[zlib.crc32(w) % SHARED_UNITS for w in rare]] if rare else 0
        return np.append(units, len(self.counts)).astype("<u2"), rare


def choose_units(counts: DataFrame) -> Units:
    """Give frequent words a unit each and let the others share units by hash."""
    top = counts.orderBy(F.desc("n"), "word").limit(VOCABULARY).collect()
    n = np.zeros(len(top) + SHARED_UNITS, np.int64)
    for row in counts.groupBy((F.crc32("word") % SHARED_UNITS).alias("hash")).agg(F.sum("n").alias("n")).collect():
        n[len(top) + row["hash"]] = row["n"]
    for k, row in enumerate(top):
        n[k] = row["n"]
        n[len(top) + zlib.crc32(row["word"]) % SHARED_UNITS] -= row["n"]
    order = np.argsort(-n, kind="stable")
    place = np.argsort(order)
    return Units({bytes(r["word"]): k for r, k in zip(top, place.tolist())}, place[len(top):], n[order][:np.count_nonzero(n)])


def _group_sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sums of neighbouring rows, in groups that begin at ``first``; two values are added at a time, as one complex number."""
    return np.add.reduceat(values.view(np.complex64), first, 0).view(np.float32)


class Network:
    """Predicts a unit from its neighbours by a way through a Huffman tree.

    At each node the network decides between two branches, and both neighbours
    bear on every decision.  ``weights`` has a row for each unit as left
    neighbour, as right neighbour, and for each node, so that looking one up
    reads memory in one place.  The last column holds the biases of nodes,
    which start at the frequencies of their branches.
    """

    def __init__(self, counts: np.ndarray):
        self.edge = size = len(counts)
        self.right, self.node = size + 1, 2 * size + 2
        self.weights = np.zeros((self.node + size, VALUES), np.float32)
        self.weights[:self.node, :-1] = np.random.default_rng(5).standard_normal((VALUES - 1, self.node)).T * 0.3
        heap = [(n, k) for k, n in enumerate(counts.tolist())]
        heapq.heapify(heap)
        parent = np.zeros(2 * size, np.int64)
        branch = np.zeros(2 * size, np.float32)
        for node in range(size, 2 * size - 1):
            (n, a), (m, b) = heapq.heappop(heap), heapq.heappop(heap)
            parent[[a, b]], branch[[a, b]] = node, (1, -1)
            self.weights[self.node + node - size, -1] = np.log(n / m)
            heapq.heappush(heap, (n + m, node))
        # The nodes above each unit and the branch taken there, one unit after the other.
        unit, at, steps = np.arange(size), np.arange(size), []
        while len(unit := unit[at < 2 * size - 2]):
            at = at[at < 2 * size - 2]
            steps.append((unit, parent[at] - size, branch[at]))
            at = parent[at]
        units, nodes, branches = map(np.concatenate, zip(*steps)) if steps else (np.zeros(0, int),) * 3
        order = np.argsort(units, kind="stable")
        self.nodes, self.branches = nodes[order].astype(np.int32), branches[order].astype(np.float32)
        self.first = np.searchsorted(units[order], np.arange(size + 1))

    def _decide(self, left: np.ndarray, own: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, ...]:
        """The hidden layer, and for each node on the ways to ``own``: word, node, branch, weights and score."""
        hidden = np.tanh(self.weights.take(left, 0) + self.weights.take(right + self.right, 0))
        hidden[:, -1] = 1
        length = self.first[own + 1] - self.first[own]
        word = np.repeat(np.arange(len(own)), length)
        at = np.arange(len(word)) + np.repeat(self.first[own] - np.cumsum(length) + length, length)
        nodes, branches = self.nodes[at], self.branches[at]
        weights = self.weights[self.node:].take(nodes, 0)
        return hidden, word, nodes, branches, weights, np.einsum("ij,ij->i", weights, hidden.take(word, 0)) * branches

    def log_chances(self, left: np.ndarray, own: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Log-probability of each unit between its neighbours."""
        _, word, _, _, _, scores = self._decide(left, own, right)
        return -np.bincount(word, np.log1p(np.exp(-scores)), len(own))

    def learn(self, left: np.ndarray, own: np.ndarray, right: np.ndarray, squares: np.ndarray) -> None:
        """One step by Adagrad, with ``squares`` of earlier gradients for each row of the weights."""
        if self.edge < 2:
            return
        hidden, word, nodes, branches, weights, scores = self._decide(left, own, right)
        missed = -branches / (1 + np.exp(scores))
        weights *= missed[:, None]
        back = _group_sums(weights, np.flatnonzero(np.diff(word, prepend=-1))) * (1 - hidden ** 2)

        def step(rows: np.ndarray, start: int, gradient: Callable[[np.ndarray], np.ndarray]) -> None:
            order = np.argsort(rows.astype(np.uint16), kind="stable")
            first = np.flatnonzero(np.diff(rows[order], prepend=-1))
            sums, at = _group_sums(gradient(order), first), rows[order[first]] + start
            squares[at] = seen = squares.take(at) + np.einsum("ij,ij->i", sums, sums) / VALUES
            self.weights[at] = self.weights.take(at, 0) - sums * (RATE / np.sqrt(seen))[:, None]

        step(nodes, self.node, lambda order: hidden.take(word[order], 0) * missed[order, None])
        step(left, 0, lambda order: back.take(order, 0))
        step(right, self.right, lambda order: back.take(order, 0))


def contexts(texts: list[bytes], edge: int, size: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Left neighbour, unit, right neighbour and text number of all words, ``size`` at a time."""
    units = np.frombuffer(np.array([edge], "<u2").tobytes() + b"".join(texts), "<u2")
    text = 0
    for start in range(1, len(units), size):
        ends = units[start:start + size] == edge
        at = np.flatnonzero(~ends)
        texts_of = text + np.cumsum(ends)[at]
        text += int(ends.sum())
        at += start
        if len(at):
            yield *(units[at + k].astype(np.int64) for k in (-1, 0, 1)), texts_of


def read_units(documents: DataFrame, units: Units) -> DataFrame:
    """Texts as units: ``(row, doc_id, units, rare)`` with a new number for each row."""
    broadcast = documents.sparkSession.sparkContext.broadcast(units)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                found = [broadcast.value.read(text.as_py()) for text in part.column(1)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(range(row, row + len(found)), pa.int64()), part.column(0),
                     pa.array([u.tobytes() for u, _ in found], pa.binary()), pa.array([r for _, r in found], pa.list_(pa.binary()))],
                    ["row", "doc_id", "units", "rare"])
                row += len(found)

    id_type = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", text_bytes().alias("text")).mapInArrow(
        read, f"row long, doc_id {id_type}, units binary, rare array<binary>")


def _mean_change(total: np.ndarray) -> np.ndarray:
    """The mean of summed changes of weights, over the copies that changed them."""
    rows = total.reshape(-1, VALUES + 1)
    return (rows[:, :-1] / np.maximum(rows[:, -1:], 1)).astype(np.float32)


def train(texts: DataFrame, counts: np.ndarray) -> Network:
    """Train a network on all texts, given as units."""
    network, context = Network(counts), texts.sparkSession.sparkContext
    repeats = -(-LEAST_WORDS // int(counts.sum()))
    for turn in range(ROUNDS):
        broadcast = context.broadcast(network)

        def learn(batches: Iterator[pa.RecordBatch], broadcast=broadcast) -> Iterator[pa.RecordBatch]:
            start = broadcast.value
            own = copy.copy(start)
            own.weights = start.weights.copy()
            squares = np.full(len(own.weights), 1e-6, np.float32)
            for batch in batches:
                for _ in range(repeats):
                    for left, unit, right, _ in contexts(batch.column(0).to_pylist(), own.edge, STEP_WORDS):
                        own.learn(left, unit, right, squares)
            change = own.weights - start.weights
            moved = change.any(1, keepdims=True)
            pieces = np.array_split(np.hstack([change, moved]), PIECES)
            yield pa.RecordBatch.from_arrays([pa.array(range(PIECES), pa.int32()), pa.array([p.tobytes() for p in pieces], pa.binary())],
                                             ["piece", "change"])

        # One copy for each core, so what they send does not grow with the corpus.
        part = texts.filter(F.col("row") % ROUNDS == turn).select("units").coalesce(context.defaultParallelism)
        changes = part.mapInArrow(learn, "piece int, change binary").rdd.map(
            lambda r: (r["piece"], np.frombuffer(r["change"], np.float32).astype(float)))
        # Only the averages come back here, a piece at a time.
        means = dict(changes.reduceByKey(np.add).mapValues(_mean_change).collect())
        broadcast.destroy()
        network = copy.copy(network)
        network.weights = network.weights + np.concatenate([means[k] for k in range(PIECES)])
    return network


def with_rare_words(scores: DataFrame, rare: DataFrame, counts: DataFrame) -> DataFrame:
    """Add the logarithms of the counts of ``rare`` words to the score of their row."""
    shares = (rare.select("row", F.explode("rare").alias("word")).join(counts, "word")
              .groupBy("row").agg(F.sum(F.log("n")).alias("shares")))
    total = F.col("log_likelihood") + F.coalesce("shares", F.lit(0.0))
    return scores.join(shares, "row", "left").select("doc_id", "n_words", total.alias("log_likelihood"))


def score_documents(documents: DataFrame) -> DataFrame:
    """Train the model on all documents and score each of them.

    Returns ``doc_id``, ``n_words``, ``log_likelihood`` and
    ``mean_log_likelihood`` per word, which is NULL for texts without words;
    their sum is 0.  NULL texts count as empty.  Each repeated row gets a row
    and counts in training.  Other columns are ignored.
    """
    counts = staged(word_counts(documents.select(text_bytes().alias("text"))), "pseudo-likelihood")
    units = choose_units(counts)
    texts = staged(read_units(documents, units), "pseudo-likelihood")
    network = train(texts, units.counts) if len(units.counts) else None
    # Words that share a unit are likely in it by their count, which is joined later, over that of the unit.
    shares = np.zeros(len(units.counts))
    used = units.shared[units.shared < len(shares)]
    shares[used] = -np.log(units.counts[used])
    broadcast = documents.sparkSession.sparkContext.broadcast((network, shares))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        network, shares = broadcast.value
        for batch in batches:
            n, sums = np.zeros(batch.num_rows, np.int64), np.zeros(batch.num_rows)
            for left, unit, right, text in contexts(batch.column(2).to_pylist(), len(shares), STEP_WORDS):
                n += np.bincount(text, minlength=len(n))
                sums += np.bincount(text, network.log_chances(left, unit, right) + shares[unit], len(n))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(n), pa.array(sums)],
                                             ["row", "doc_id", "n_words", "log_likelihood"])

    id_type = documents.schema["doc_id"].dataType.simpleString()
    scores = texts.select("row", "doc_id", "units").mapInArrow(
        score, f"row long, doc_id {id_type}, n_words long, log_likelihood double")
    return (with_rare_words(scores, texts, counts)
            .withColumn("mean_log_likelihood", F.try_divide("log_likelihood", "n_words")))


def document_likelihoods(spark: SparkSession, base_dir: str) -> DataFrame:
    """Pseudo-likelihood of every document under a model of the whole corpus."""
    return score_documents(read_table(spark, base_dir, "documents"))
