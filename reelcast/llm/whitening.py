"""Whitening of embeddings: projection on the leading principal components, each scaled to unit variance.

The components are eigenvectors of the covariance, found without ever forming it.
A Jacobi-Davidson solver keeps a small subspace, of which it takes the best
approximations (Rayleigh-Ritz). For each that is not exact yet, it solves the
correction equation approximately by a few steps of MINRES and adds the solution to
the subspace. Exact ones are locked. All it needs are products of the covariance
with a few vectors. One pass over the rows computes them for all
vectors at once, as sums over centred rows in each task. The driver holds matrices of the
subspace alone, whose size depends on the length of a vector and not on the number of rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelcast.llm.vectors import matrix, usable_vectors

#: Entries are rounded down to whole numbers of 1 / SCALE and moved by OFFSET, so that their sums are exact.
SCALE, OFFSET = 64, 1_000_000
#: Steps of MINRES for each correction, and most rounds of corrections.
INNER_STEPS, MOST_ROUNDS = 4, 200
#: The largest residual, relative to the greatest eigenvalue, that counts as exact.
EXACT = 1e-14
#: Components with less variance than this share of the first have none but for rounding.
NO_VARIANCE = 1e-12

Product = Callable[[np.ndarray], np.ndarray]


class Moments(NamedTuple):
    """What is known of the rows before their components."""

    n: int
    sums: np.ndarray  # of each dimension, exact

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows less the mean. The whole part of the mean is taken off first, which loses no digits."""
        whole = self.sums // self.n
        return (x - whole).astype(np.float64) - (self.sums - whole * self.n) / self.n


class Components(NamedTuple):
    values: np.ndarray  # variances, falling
    vectors: np.ndarray  # unit vectors, one in each column
    total: float  # variance of all dimensions together
    identity_error: float  # of the whitened rows' covariance


def _whole(vectors: pa.Array) -> np.ndarray:
    return np.floor(SCALE * matrix(vectors)).astype(np.int64) + OFFSET


def _sum_of_tasks(rows: DataFrame, part: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum of a matrix that every task computes from its rows."""
    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                own = part(_whole(batch.column("vector")))
                total = own if total is None else total + own
        if total is not None:
            i, j = np.indices(total.shape).reshape(2, -1)
            yield pa.RecordBatch.from_arrays([pa.array(i), pa.array(j), pa.array(total.ravel())], names=["i", "j", "x"])

    cells = rows.select("vector").mapInArrow(sums, f"i long, j long, x {kind}").groupBy("i", "j").agg(F.sum("x").alias("x")).toArrow()
    i, j, x = (cells.column(c).to_numpy() for c in "ijx")
    out = np.zeros((i.max() + 1, j.max() + 1) if len(i) else (0, 0), dtype=x.dtype)
    out[i, j] = x
    return out


def _orthonormal(new: np.ndarray, basis: np.ndarray) -> np.ndarray:
    """An orthonormal basis of what ``new`` adds to ``basis``."""
    for _ in range(2):
        new = new - basis @ (basis.T @ new)
        size = np.linalg.norm(new, axis=0)
        new = new[:, size > 0] / size[size > 0]
    left, size, _ = np.linalg.svd(new, full_matrices=False)
    left = left[:, size > 1e-10]
    left -= basis @ (basis.T @ left)
    return np.linalg.qr(left)[0]


def _corrections(product: Product, values: np.ndarray, vectors: np.ndarray, residuals: np.ndarray, exact: np.ndarray, steps: int) -> np.ndarray:
    """Approximate solutions t of (1 - QQ')(A - value)(1 - QQ') t = -residual, Q being a vector and all exact ones.

    MINRES for all vectors side by side: each step extends a Lanczos basis by one
    product, and the least residual over that basis is the solution.
    """
    def project(x: np.ndarray) -> np.ndarray:
        x = x - exact @ (exact.T @ x)
        return x - vectors * np.einsum("ij,ij->j", vectors, x)

    start = project(-residuals)
    norms = np.linalg.norm(start, axis=0)
    basis = [start / np.where(norms > 0, norms, 1)]
    images = []
    for _ in range(steps):
        images.append(project(product(basis[-1]) - values * basis[-1]))
        new = images[-1]
        for _ in range(2):
            for old in basis:
                new = new - old * np.einsum("ij,ij->j", old, new)
        size = np.linalg.norm(new, axis=0)
        basis.append(new / np.where(size > 1e-12 * values.max(initial=1e-300), size, np.inf))
    out = np.zeros_like(start)
    for k in range(start.shape[1]):
        weights = np.linalg.lstsq(np.stack([y[:, k] for y in images], axis=1), start[:, k], rcond=None)[0]
        out[:, k] = np.stack([q[:, k] for q in basis[:-1]], axis=1) @ weights
    return out


def leading_eigenvectors(product: Product, dimensions: int, wanted: int, steps: int = INNER_STEPS,
                         most_rounds: int = MOST_ROUNDS) -> tuple[np.ndarray, np.ndarray]:
    """The ``wanted`` greatest eigenvalues and their unit eigenvectors of a symmetric matrix given by its products.

    The residuals of all are at rounding error in the end; an error says if that is
    not reached.
    """
    wanted = min(wanted, dimensions)
    most = min(dimensions, 4 * wanted + 8)  # of the subspace, before it starts anew from its best vectors
    exact, exact_values = np.zeros((dimensions, 0)), np.zeros(0)
    start = np.random.default_rng(0).normal(size=(dimensions, min(dimensions, wanted + 4)))
    basis = _orthonormal(start, exact)
    images = product(basis)
    for _ in range(most_rounds):
        values, turns = np.linalg.eigh((basis.T @ images + images.T @ basis) / 2)
        values, turns = values[::-1], turns[:, ::-1]
        vectors, images = basis @ turns, images @ turns
        ahead = wanted - exact.shape[1]
        residuals = images[:, :ahead] - vectors[:, :ahead] * values[:ahead]
        residuals -= exact @ (exact.T @ residuals)
        scale = max(values[0], exact_values.max(initial=0))
        done = np.linalg.norm(residuals, axis=0) <= EXACT * max(scale, 0) * np.sqrt(dimensions)
        # Lock from the top on, so that no greater one is passed over.
        lock = int(np.argmin(done)) if not done.all() else len(done)
        exact, exact_values = np.hstack([exact, vectors[:, :lock]]), np.concatenate([exact_values, values[:lock]])
        if exact.shape[1] >= wanted:
            order = np.argsort(-exact_values, kind="stable")
            return exact_values[order], exact[:, order]
        vectors, images, values, residuals = vectors[:, lock:], images[:, lock:], values[lock:], residuals[:, lock:]
        open_ = ~done[lock:]
        if vectors.shape[1] + open_.sum() > most:
            keep = max(wanted - exact.shape[1], most // 2)
            vectors, images = vectors[:, :keep], images[:, :keep]
        new = _corrections(product, values[:len(open_)][open_], vectors[:, :len(open_)][:, open_], residuals[:, open_], exact, steps)
        new = _orthonormal(new, np.hstack([exact, vectors]))
        # Fresh products of the whole subspace keep rounding errors from adding up.
        basis = np.linalg.qr(np.hstack([vectors, new]))[0]
        images = product(basis)
    raise ArithmeticError(f"{wanted - exact.shape[1]} components are not exact after {most_rounds} rounds")


def principal_components(rows: DataFrame, moments: Moments, most: int) -> Components:
    """The first components of the rows' ``vector`` column, those with variance."""
    def product(directions: np.ndarray) -> np.ndarray:
        def part(x: np.ndarray) -> np.ndarray:
            centred = moments.centred(x)
            return centred.T @ (centred @ directions)
        return _sum_of_tasks(rows, part, "double") / moments.n

    total = float(_sum_of_tasks(rows, lambda x: np.square(moments.centred(x)).sum(axis=0, keepdims=True), "double").sum()) / moments.n
    values, vectors = leading_eigenvectors(product, len(moments.sums), most) if total > 0 else (np.zeros(0), np.zeros((len(moments.sums), 0)))
    values, vectors = values[keep := values > NO_VARIANCE * max(values, default=0)], vectors[:, keep]
    if not len(values):
        return Components(values, vectors, total, 0.0)
    covariance = vectors.T @ product(vectors) / np.sqrt(np.outer(values, values))
    return Components(values, vectors, total, float(np.abs(covariance - np.eye(len(values))).max()))


def whiten(rows: DataFrame, components: int = 32, id_col: str = "id", vector_col: str = "vector") -> DataFrame:
    """Whitened coordinates: the id column, ``n``, ``deviation``, ``whitened``, ``explained`` and ``identity_error``.

    ``whitened`` has one entry for each component, the first with the largest
    variance, ``explained`` their shares of all variance, and ``deviation`` is the sum over
    dimensions of (n x - sum)^2, exact; an error says if it exceeds 64 bits.

    Rows whose vector is null, not finite or of unusual length are left out. Every other row,
    repeated or without an id, counts and gives one row. Components without variance
    are left out, so ``whitened`` is empty if all vectors are equal. Other columns are ignored.
    """
    id_type = rows.schema[id_col].dataType.simpleString()
    rows = usable_vectors(rows.select(F.col(id_col).alias("id"), F.col(vector_col).alias("vector")), "vector")
    schema = f"id {id_type}, n long, deviation long, whitened array<double>, explained array<double>, identity_error double"
    sums = _sum_of_tasks(rows, lambda x: np.vstack([x.sum(axis=0), np.full(x.shape[1], len(x))]), "long")
    if not sums.size:
        return rows.sparkSession.createDataFrame([], schema).withColumnRenamed("id", id_col)
    moments = Moments(int(sums[1, 0]), sums[0])
    found = principal_components(rows, moments, components)
    scaled, explained = found.vectors / np.sqrt(found.values), found.values / found.total if found.total else found.values

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _whole(batch.column("vector"))
            off = moments.n * x - moments.sums
            if len(x) and float(np.abs(off).max()) ** 2 * x.shape[1] >= 2.0 ** 63:
                raise OverflowError("deviations of so many rows exceed 64 bits")
            whitened, bounds = moments.centred(x) @ scaled, np.arange(len(x) + 1, dtype=np.int32)
            lists = [pa.ListArray.from_arrays(bounds * len(explained), values.ravel()) for values in (whitened, np.tile(explained, (len(x), 1)))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(np.full(len(x), moments.n)), pa.array(np.square(off).sum(axis=1)), *lists,
                 pa.array(np.full(len(x), found.identity_error))], names=["id", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("id", id_col)


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """All embeddings on their first 32 components, a row for each embedding and component."""
    rows = whiten(spark.read.parquet(f"{data_dir.rstrip('/')}/embeddings.parquet"), 32, "vec_id", "embedding")
    return rows.select("vec_id", "n", "deviation", "identity_error", "explained", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), "n", "deviation", "whitened", F.get("explained", "at").alias("explained"), "identity_error")
