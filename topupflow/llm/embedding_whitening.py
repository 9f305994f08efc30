"""Whitens embeddings: uncorrelated components of variance one, strongest first.

The covariance matrix is never built.  Spark only multiplies it with a few
vectors at a time, as a sum over centred rows, and a Jacobi-Davidson search
finds the leading eigenvectors from such products:

* the best vectors of a growing subspace come from Rayleigh-Ritz;
* each is improved by a correction equation, projected off the vectors found
  so far and solved by MINRES, for all wanted vectors side by side;
* vectors whose residual has reached double precision are locked.

The driver holds some vectors of the embeddings' length, whatever their number.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from topupflow.llm.common import read_table, staged

COMPONENTS = 4
# Entries become whole multiples of 1 / SCALE, rounded down.
SCALE = 256

EPS = np.finfo(float).eps
START_BLOCKS = 4
MAX_SUBSPACE = 40
INNER_STEPS = 20
INNER_TOLERANCE = 1e-2
MAX_ROUNDS = 60

Product = Callable[[np.ndarray], np.ndarray]


def integer_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """``vec_id`` and ``x``, the vector in whole steps.

    A row goes if its vector is NULL or empty, or has an entry that is NULL
    or not finite.  Vectors of another length than most (the longer length
    if two are as frequent) cannot be compared and go too.
    """
    finite = F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) != float("inf")))
    steps = F.transform(vector, lambda c: F.floor(c.cast("double") * SCALE).cast("long"))
    rows = staged(embeddings.filter(F.col(vector).isNotNull() & finite & (F.size(vector) > 0))
                  .select("vec_id", steps.alias("x")), "vectors")
    usual = rows.groupBy(F.size("x").alias("d")).count().orderBy(F.desc("count"), F.desc("d")).first()
    return rows.filter(F.size("x") == (usual["d"] if usual else 0))


def _blocks(batches: Iterator[pa.RecordBatch], column: int = 0) -> Iterator[np.ndarray]:
    for batch in batches:
        if batch.num_rows:
            yield batch.column(column).flatten().to_numpy().reshape(batch.num_rows, -1)


def _total(vectors: DataFrame, of_block: Callable[[np.ndarray], np.ndarray], kind: str = "double") -> np.ndarray:
    """The sum of ``of_block`` over all rows; it returns a flat array of one length."""

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(of_block, _blocks(batches)))
        if np.ndim(total):
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "value"])

    cells = vectors.mapInArrow(partial, f"cell long, value {kind}").groupBy("cell").agg(F.sum("value").alias("value"))
    return np.array([r["value"] for r in sorted(cells.collect(), key=lambda r: r["cell"])])


def _orthonormal(new: np.ndarray, *others: np.ndarray) -> np.ndarray:
    """A basis of what ``new`` adds to the orthonormal columns of ``others``."""
    for _ in range(2):
        before = np.linalg.norm(new, axis=0)
        for other in others:
            new = new - other @ (other.T @ new)
        # What is left of a vector inside the others is only rounding.
        after = np.linalg.norm(new, axis=0)
        real = after > 1e3 * EPS * before
        basis, size, _ = np.linalg.svd(new[:, real] / after[real], full_matrices=False)
        new = basis[:, size > 1e-10]
    return new


def minres(product: Product, b: np.ndarray, steps: int, tolerance: float) -> np.ndarray:
    """Solve symmetric systems side by side, one for each column of ``b``.

    ``product`` applies each column's own matrix.  A column is left alone
    once its residual has shrunk by ``tolerance``.
    """
    beta = size = np.linalg.norm(b, axis=0)
    x, w, w_old, v_old = (np.zeros_like(b) for _ in range(4))
    v = b / np.where(beta, beta, 1)
    rest, beta = beta, np.zeros_like(beta)
    c, s, c_old, s_old = np.ones_like(size), np.zeros_like(size), np.ones_like(size), np.zeros_like(size)
    for _ in range(steps):
        active = np.abs(rest) > tolerance * size
        if not active.any():
            break
        # Lanczos step: the next column of the tridiagonal matrix.
        y = product(v) - beta * v_old
        alpha = (v * y).sum(0)
        y -= alpha * v
        beta_next = np.linalg.norm(y, axis=0)
        # Two earlier rotations, then one that removes the entry below the diagonal.
        far, near = s_old * beta, c_old * beta
        above, diagonal = c * near + s * alpha, c * alpha - s * near
        length = np.hypot(diagonal, beta_next)
        length = np.where(length, length, 1)
        c_old, s_old, c, s = c, s, diagonal / length, beta_next / length
        w, w_old = (v - above * w - far * w_old) / length, w
        x += np.where(active, c * rest, 0) * w
        rest = -s * rest
        v_old, v, beta = v, y / np.where(beta_next, beta_next, 1), beta_next
    return x


def leading_eigenpairs(product: Product, dimensions: int, wanted: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest eigenvalues, falling, and unit eigenvectors of a symmetric matrix known by its products."""
    wanted = min(wanted, dimensions)
    new = np.random.default_rng(1).standard_normal((dimensions, min(2 * wanted, dimensions)))
    locked = space = image = np.zeros((dimensions, 0))
    largest, blocks = 0.0, 1
    for _ in range(MAX_ROUNDS):
        new = _orthonormal(new, locked, space)
        if new.shape[1]:
            new_image = product(new)
            space, image = np.hstack([space, new]), np.hstack([image, new_image])
        if blocks < START_BLOCKS and new.shape[1]:
            blocks, new = blocks + 1, new_image
            continue
        inner = space.T @ image
        values, turn = np.linalg.eigh((inner + inner.T) / 2)
        values, turn = values[::-1], turn[:, ::-1]
        space, image = space @ turn, image @ turn
        largest = max(largest, values[0])
        left = wanted - locked.shape[1]
        residual = image[:, :left] - values[:left] * space[:, :left]
        good = np.linalg.norm(residual, axis=0) <= 16 * np.sqrt(dimensions) * EPS * largest
        done = left if good.all() else int(np.argmin(good))
        locked = np.hstack([locked, space[:, :done]])
        if done == left:
            break
        keep = slice(done, None if space.shape[1] < MAX_SUBSPACE else done + 3 * wanted)
        space, image, values, residual = space[:, keep], image[:, keep], values[keep], residual[:, done:]
        found = np.hstack([locked, space[:, :left - done]])
        shift = values[:left - done]

        def corrected(t: np.ndarray) -> np.ndarray:
            t = t - found @ (found.T @ t)
            t = product(t) - shift * t
            return t - found @ (found.T @ t)

        residual = residual - found @ (found.T @ residual)
        new = minres(corrected, -residual, INNER_STEPS, INNER_TOLERANCE)
    else:
        raise ArithmeticError("the eigenvectors did not reach double precision")
    inner = locked.T @ product(locked)
    values, turn = np.linalg.eigh((inner + inner.T) / 2)
    return values[::-1], (locked @ turn)[:, ::-1]


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening: ``components`` has a column for each component."""

    rows: int
    sums: np.ndarray
    components: np.ndarray
    variances: np.ndarray
    total_variance: float
    identity_error: float

    def apply(self, x: np.ndarray) -> np.ndarray:
        """Vectors, one a row, on the components and scaled to variance one."""
        return (x - self.sums / self.rows) @ self.components / np.sqrt(self.variances)


def fit_whitening(vectors: DataFrame, wanted: int = COMPONENTS) -> Whitening | None:
    """Fit on each distinct ``x`` once; None if there are no vectors.

    Components without variance cannot be scaled and are left out, so there
    may be fewer than ``wanted``.
    """
    fit = staged(vectors.select("x").distinct(), "distinct_vectors")
    counts = _total(fit, lambda x: np.concatenate([[len(x)], x.sum(0)]), "long")
    if not len(counts):
        return None
    rows, sums = int(counts[0]), counts[1:]
    mean, dimensions = sums / rows, len(sums)

    def product(v: np.ndarray) -> np.ndarray:
        def of_block(x: np.ndarray) -> np.ndarray:
            centred = x - mean
            return (centred.T @ (centred @ v)).ravel()

        return _total(fit, of_block).reshape(v.shape) / rows

    total = float(_total(fit, lambda x: np.array([np.square(x - mean).sum()]))[0]) / rows
    if total == 0:
        return Whitening(rows, sums, np.zeros((dimensions, 0)), np.zeros(0), total, 0.0)
    values, components = leading_eigenpairs(product, dimensions, wanted)
    real = values > 1e3 * EPS * total
    model = Whitening(rows, sums, components[:, real], values[real], total, 0.0)

    def squares(x: np.ndarray) -> np.ndarray:
        white = model.apply(x)
        return (white.T @ white).ravel()

    size = int(real.sum())
    error = np.abs(_total(fit, squares).reshape(size, size) / rows - np.eye(size)).max()
    return Whitening(rows, sums, model.components, model.variances, total, float(error))


def whitened_components(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """Every vector on every component, from 1 on.

    Also returns the model's size ``n``, the share of variance ``explained``
    by the component, the model's ``identity_error``, and ``deviation``: the
    squared distance from the mean in units of 1 / n, NULL if it exceeds a
    long.  Repeated rows each get their own.
    """

    def whiten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows or model is None or not len(model.variances):
                continue
            x, size = next(_blocks(iter([batch]), 1)), len(model.variances)
            off = model.rows * x - model.sums
            too_large = np.square(off.astype(float)).sum(1) >= 2.0 ** 63
            deviation = pa.array(np.square(off).sum(1), mask=too_large)
            each = np.repeat(np.arange(len(x)), size)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).take(pa.array(each)), pa.array(np.tile(np.arange(1, size + 1, dtype=np.int32), len(x))),
                 pa.array(np.full(len(each), model.rows)), deviation.take(pa.array(each)), pa.array(model.apply(x).ravel()),
                 pa.array(np.tile(model.variances / model.total_variance, len(x))),
                 pa.array(np.full(len(each), model.identity_error))],
                ["vec_id", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    id_type = vectors.schema["vec_id"].dataType.simpleString()
    return vectors.select("vec_id", "x").mapInArrow(
        whiten, f"vec_id {id_type}, component int, n long, deviation long, whitened double, explained double, "
                "identity_error double")


def whitened_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The four strongest whitened components of every embedding."""
    vectors = integer_vectors(read_table(spark, base_dir, "embeddings"))
    return whitened_components(vectors, fit_whitening(vectors))
