"""Language of a text by a small convolutional network over its bytes.

The network looks at fixed-length windows of bytes.  Filters of several widths
slide over the embedded bytes; each keeps its strongest response in the
window, and a softmax layer turns these into language probabilities.  The
probabilities of all windows of a text are averaged.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import held_out, read_table, text_blocks, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 16
EMBEDDING = 8
# Training takes at most about so many texts, and so many windows of each.
TRAINING_TEXTS = 4000
TRAINING_WINDOWS = 2
EPOCHS = 6
BATCH = 128
# So many windows at a time keep the arrays of the network in the processor's cache.
PREDICT_WINDOWS = 32
UNDETERMINED = "und"


@dataclass
class ByteNetwork:
    """Weights of the network; ``filters`` has one array (width, embedding, filter) per width."""

    languages: list[str]
    embedding: np.ndarray
    filters: list[np.ndarray]
    bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @classmethod
    def initial(cls, languages: list[str], seed: int = 7) -> "ByteNetwork":
        rng = np.random.default_rng(seed)
        normal = lambda scale, *shape: (rng.standard_normal(shape) * scale).astype(np.float32)
        features = FILTERS * len(WIDTHS)
        return cls(languages, normal(0.5, 256, EMBEDDING),
                   [normal((w * EMBEDDING) ** -0.5, w, EMBEDDING, FILTERS) for w in WIDTHS],
                   np.zeros(features, np.float32), normal(features ** -0.5, features, len(languages)),
                   np.zeros(len(languages), np.float32))

    def weights(self) -> list[np.ndarray]:
        return [self.embedding, *self.filters, self.bias, self.output, self.output_bias]

    def responses(self, windows: np.ndarray) -> Iterator[np.ndarray]:
        """What the filters of each width answer: an array (filter, window, offset) per width."""
        taps = np.concatenate([f.transpose(0, 2, 1).reshape(-1, EMBEDDING) for f in self.filters])
        answers = taps @ np.take(self.embedding.T, windows.ravel(), axis=1)
        for width in WIDTHS:
            own, answers = answers[:width * FILTERS], answers[width * FILTERS:]
            total = own[:FILTERS]
            for k in range(1, width):
                total[:, :-k] += own[k * FILTERS:(k + 1) * FILTERS, k:]
            yield total.reshape(FILTERS, *windows.shape)[:, :, :windows.shape[1] - width + 1]

    def features(self, windows: np.ndarray) -> np.ndarray:
        """The strongest response of each filter in each window."""
        return np.maximum(np.concatenate([r.max(2) for r in self.responses(windows)]).T + self.bias, 0)

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        scores = features @ self.output + self.output_bias
        scores = np.exp(scores - scores.max(1, keepdims=True))
        return scores / scores.sum(1, keepdims=True)

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        responses = list(self.responses(windows))
        where = np.concatenate([r.argmax(2) for r in responses]).T
        features = np.maximum(np.concatenate([r.max(2) for r in responses]).T + self.bias, 0)
        error = self.probabilities(features)
        error[np.arange(len(labels)), labels] -= 1
        error /= len(labels)
        back = (error @ self.output.T) * (features > 0)
        embedding, filters = np.zeros_like(self.embedding), []
        rows = np.arange(len(windows))[:, None]
        for k, width in enumerate(WIDTHS):
            own = slice(k * FILTERS, (k + 1) * FILTERS)
            gradient = np.zeros_like(self.filters[k])
            for tap in range(width):
                byte = windows[rows, where[:, own] + tap]
                gradient[tap] = np.einsum("nfe,nf->ef", self.embedding[byte], back[:, own])
                np.add.at(embedding, byte, back[:, own, None] * self.filters[k][tap].T)
            filters.append(gradient)
        return [embedding, *filters, back.sum(0), features.T @ error, error.sum(0)]


def cut_windows(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All windows of a block of texts and the text each belongs to.

    The last window of a text ends with it; a text shorter than a window is
    padded with zero bytes.
    """
    sizes = np.diff(starts)
    counts = np.maximum(-(-sizes // WINDOW), 1)
    text = np.repeat(np.arange(len(sizes)), counts)
    nth = np.arange(len(text)) - np.repeat(np.cumsum(counts) - counts, counts)
    begin = starts[:-1][text] + np.minimum(nth * WINDOW, np.maximum(sizes[text] - WINDOW, 0))
    at = begin[:, None] + np.arange(WINDOW)
    padded = np.append(data, np.uint8(0))
    return np.where(at < starts[1:][text, None], padded[np.minimum(at, len(data))], 0).astype(np.uint8), text


def train(windows: np.ndarray, labels: np.ndarray, languages: list[str]) -> ByteNetwork:
    """Fit the network by Adam on windows and the index of their language."""
    network = ByteNetwork.initial(languages)
    mean = [np.zeros_like(w) for w in network.weights()]
    square = [np.zeros_like(w) for w in network.weights()]
    rng, step = np.random.default_rng(11), 0
    for _ in range(EPOCHS):
        for batch in np.array_split(rng.permutation(len(labels)), -(-len(labels) // BATCH)):
            step += 1
            gradients = network.gradients(windows[batch], labels[batch])
            for weight, g, m, s in zip(network.weights(), gradients, mean, square):
                m += 0.1 * (g - m)
                s += 0.001 * (g * g - s)
                weight -= 0.004 * (m / (1 - 0.9 ** step)) / (np.sqrt(s / (1 - 0.999 ** step)) + 1e-8)
    return network


def train_on_documents(documents: DataFrame) -> ByteNetwork | None:
    """Train on up to ``TRAINING_TEXTS`` texts with a known language that are not held out.

    The texts are chosen by a hash of their id, so a rerun takes the same.
    Returns None when no text has a language.
    """
    known = documents.filter(~held_out() & F.col("lang").isNotNull() & (F.octet_length("text") > 0))
    order = F.xxhash64("doc_id", "lang")
    chosen = known.select(order.alias("order"), "lang", "doc_id").orderBy("order", "doc_id").limit(TRAINING_TEXTS)
    last = chosen.agg(F.max("order")).first()[0]
    if last is None:
        return None

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches):
            windows, text = cut_windows(data, starts)
            first = np.searchsorted(text, np.arange(rows.num_rows))
            count = np.bincount(text, minlength=rows.num_rows)
            pick = np.unique(np.concatenate([first + count * k // TRAINING_WINDOWS for k in range(TRAINING_WINDOWS)]))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0).take(pa.array(text[pick])), pa.array([w.tobytes() for w in windows[pick]])],
                ["lang", "window"])

    rows = (known.filter(order <= last).select("lang", text_bytes().alias("text"))
            .mapInArrow(sample, "lang string, window binary").orderBy("lang", "window").toArrow())
    languages = sorted(set(rows["lang"].to_pylist()))
    labels = np.searchsorted(languages, rows["lang"].to_pylist())
    windows = np.stack([np.frombuffer(w, np.uint8) for w in rows["window"].to_pylist()])
    return train(windows, labels, languages)


def predict_languages(documents: DataFrame, network: ByteNetwork | None) -> DataFrame:
    """The likeliest language of every whole text.

    Returns ``doc_id``, ``held_out``, ``lang_pred`` and ``score``, its
    probability.  Texts that are NULL, empty or without a letter give ``und``
    with score 0, and so does every text without a network.  Each repeated
    row gets a row; other columns are ignored.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, starts in text_blocks(batches, max_bytes=1 << 17):
            windows, text = cut_windows(data, starts)
            total = np.zeros((rows.num_rows, len(network.languages)))
            for part in range(0, len(windows), PREDICT_WINDOWS):
                chances = network.probabilities(network.features(windows[part:part + PREDICT_WINDOWS]))
                np.add.at(total, text[part:part + PREDICT_WINDOWS], chances)
            total /= np.bincount(text, minlength=rows.num_rows)[:, None]
            best = total.argmax(1)
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), rows.column(1), pa.array(np.array(network.languages, object)[best], pa.string()),
                 pa.array(total.max(1))], ["doc_id", "held_out", "lang", "p"])

    rows = documents.select("doc_id", held_out().alias("held_out"), F.coalesce("text", F.lit("")).alias("t"))
    has_letter = F.col("t").rlike(r"\p{L}")
    nothing = (F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score"))
    if network is None:
        return rows.select("doc_id", "held_out", *nothing)
    schema = f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, held_out boolean, lang_pred string, score double"
    scored = rows.filter(has_letter).select("doc_id", "held_out", F.col("t").cast("binary").alias("text"))
    return scored.mapInArrow(predict, schema).unionByName(
        rows.filter(~has_letter).select("doc_id", "held_out", *nothing))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """Predicted language of every document, by a network trained on those not held out."""
    documents = read_table(spark, base_dir, "documents")
    return predict_languages(documents, train_on_documents(documents))
