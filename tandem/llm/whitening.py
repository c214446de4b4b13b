"""Whitening vectors by their leading principal components.

The components are eigenvectors of the covariance matrix, found by contour
integration: solving with the matrix, shifted by points of a circle in the
complex plane, and adding up the solutions leaves of any vectors only their
parts in the eigenvectors whose eigenvalues lie inside the circle. A small
eigenproblem in what is left (Rayleigh-Ritz) gives the components, which are
then filtered again until they no longer improve. The signs of the pivots of
the shifted matrix (its inertia) count the eigenvalues above a shift, which
tells where to put the circle and that no component is missing.

Sums over vectors are made in parallel; only matrices as wide as a vector reach
Spark's driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_CONTOUR_POINTS = 8


def complete(vector: Column) -> Column:
    """Whether a vector is there and holds finite numbers only."""
    value = lambda x: x.cast("double")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(value(x)) & (F.abs(value(x)) < float("inf")))
    return vector.isNotNull() & finite


def count_above(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are above `shift`: the positive pivots of the shifted matrix."""
    a, above = matrix - shift * np.eye(len(matrix)), 0
    while len(a) and a.any():
        size = np.abs(a)
        i, (row, column) = int(size.diagonal().argmax()), divmod(int(size.argmax()), len(a))
        # A pair of rows is taken where every single pivot is too small; it has one eigenvalue of either sign.
        pivot = [i] if size[i, i] >= 0.64 * size[row, column] else [row, column]
        above += 1 if len(pivot) == 2 else int(a[i, i] > 0)
        rest = np.delete(np.arange(len(a)), pivot)
        a = a[np.ix_(rest, rest)] - a[np.ix_(rest, pivot)] @ np.linalg.solve(a[np.ix_(pivot, pivot)], a[np.ix_(pivot, rest)])
    return above


def eigenpairs(matrix: np.ndarray, low: float, high: float, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The `count` eigenvalues of a symmetric matrix from `low` to `high`, falling, and their unit eigenvectors as columns."""
    nodes, weights = np.polynomial.legendre.leggauss(_CONTOUR_POINTS)
    middle, radius = (low + high) / 2, (high - low) / 2
    turns = radius * np.exp(0.5j * np.pi * (1 + nodes))
    shifted = [(middle + turn) * np.eye(len(matrix)) - matrix for turn in turns]
    width, scale = min(len(matrix), 2 * count + 8), np.abs(matrix).max()
    while True:
        vectors = np.random.default_rng(7).normal(size=(len(matrix), width))
        best = np.inf
        while True:
            projected = sum(w / 2 * (turn * np.linalg.solve(s, vectors)).real for w, turn, s in zip(weights, turns, shifted))
            basis, _ = np.linalg.qr(projected)
            values, within = np.linalg.eigh(basis.T @ matrix @ basis)
            vectors, values = (basis @ within)[:, ::-1], values[::-1]
            inside = np.flatnonzero((values > low) & (values < high))
            found, at = vectors[:, inside], values[inside]
            off = np.abs(matrix @ found - found * at).max(initial=0) / scale
            slow = off > best / 10
            if len(inside) == count and (off < 1e-15 or slow and off < 1e-12):
                return at, found
            if slow:
                break
            best = min(best, off)
        if width == len(matrix):
            raise ArithmeticError(f"found {len(inside)} of {count} eigenvalues between {low} and {high}")
        width = min(len(matrix), 2 * width)


def leading_components(matrix: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest `count` eigenvalues of a covariance matrix, falling, and their unit eigenvectors as columns.

    Eigenvalues that rounding cannot tell from zero are left out.
    """
    high = 1.001 * np.abs(matrix).sum(axis=1).max(initial=0)  # above every eigenvalue
    low = len(matrix) * np.finfo(float).eps * high
    above = count_above(matrix, low)
    count = min(count, above)
    if not count:
        return np.zeros(0), np.zeros((len(matrix), 0))
    # Raise the lower end while it has more than a few components above it; equal ones cannot be parted.
    top = high
    while above > count + 4 and top - low > 1e-9 * high:
        middle = (low + top) / 2
        n = count_above(matrix, middle)
        if n >= count:
            low, above = middle, n
        else:
            top = middle
    # The end of the circle belongs between two eigenvalues, near neither.
    below, top = low, high
    for _ in range(8):
        middle = (below + top) / 2
        below, top = (middle, top) if count_above(matrix, middle) == above else (below, middle)
    values, vectors = eigenpairs(matrix, (low + below) / 2, high, above)
    return values[:count], vectors[:, :count]


def _added(vectors: DataFrame, column: str, dim: int, of: Callable[[np.ndarray], np.ndarray], kind: str) -> np.ndarray:
    """The sum over all vectors of the matrices that `of` gives for batches of them, added up by Spark cell by cell."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            if batch.num_rows:
                part = of(batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(-1, dim))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_pydict({"row": np.arange(len(total), dtype="i4"), "cells": list(total)})

    parts = vectors.select(column).mapInArrow(add, f"row int, cells array<{kind}>")
    cells = parts.select("row", F.posexplode("cells").alias("column", "cell")).groupBy("row", "column").agg(F.sum("cell").alias("cell")).toPandas()
    out = np.zeros((cells["row"].max() + 1 if len(cells) else 0, cells["column"].max() + 1 if len(cells) else 0), "i8" if kind == "long" else float)
    out[cells["row"], cells["column"]] = cells["cell"]
    return out


@dataclass
class Moments:
    """Number, sums and covariance matrix (divided by the number) of vectors; sums of integers are exact."""

    n: int
    sums: np.ndarray
    covariance: np.ndarray

    def centred(self, vectors: np.ndarray) -> np.ndarray:
        if self.sums.dtype.kind == "i":
            return (vectors * self.n - self.sums) / self.n
        return vectors - self.sums / self.n


def moments(vectors: DataFrame, column: str, dim: int) -> Moments:
    """Sum up the vectors in `column`, all with `dim` entries, then multiply what deviates from their mean."""
    whole = vectors.schema[column].dataType.elementType.typeName() in ("long", "integer", "short", "byte")
    kind = "long" if whole else "double"
    counted = lambda x: np.append(x.sum(axis=0, dtype="i8" if whole else float), len(x))[None]
    sums = _added(vectors, column, dim, counted, kind)
    if not sums.size:
        return Moments(0, np.zeros(dim, "i8" if whole else float), np.zeros((dim, dim)))
    out = Moments(int(sums[0, -1]), sums[0, :-1], np.zeros((dim, dim)))

    def product(x: np.ndarray) -> np.ndarray:
        x = out.centred(x.astype("i8" if whole else float))
        return x.T @ x

    out.covariance = _added(vectors, column, dim, product, "double") / out.n
    return out


@dataclass
class Whitening:
    """Components fitted to vectors, as columns, with their eigenvalues."""

    moments: Moments
    values: np.ndarray
    components: np.ndarray

    @property
    def explained(self) -> np.ndarray:
        """Each component's share of the variance."""
        return self.values / np.trace(self.moments.covariance) if len(self.values) else self.values

    def whitened(self) -> Callable[[str], Column]:
        """A function from a vector column to its whitened values, one for each component.

        Vectors of another length than the fitted ones, and those that `complete` rejects, give null.
        """
        fitted, scaled = self.moments, self.components / np.sqrt(self.values)

        @F.pandas_udf("array<double>")
        def project(vectors: pd.Series) -> pd.Series:
            if not len(vectors):
                return pd.Series([], dtype=object)
            return pd.Series(list(fitted.centred(np.stack(vectors.to_numpy())) @ scaled))

        def apply(column: str) -> Column:
            usable = complete(F.col(column)) & (F.size(column) == len(fitted.sums))
            filler = F.array_repeat(F.lit(0), len(fitted.sums))
            return F.when(usable, project(F.when(usable, F.col(column)).otherwise(filler)))

        return apply

    def identity_error(self, vectors: DataFrame, column: str) -> float:
        """How far the covariance of the whitened vectors is from the identity, in its worst entry."""
        count = len(self.values)
        if not count:
            return 0.0
        white = vectors.select(self.whitened()(column).alias("white")).where("white is not null")
        return float(np.abs(moments(white, "white", count).covariance - np.eye(count)).max())


def fit(vectors: DataFrame, column: str = "embedding", components: int = 8) -> Whitening:
    """Fit the leading principal components to all vectors of a column.

    Null vectors and those with a null or non-finite entry are left out. Where
    lengths differ, the most common one counts (of equally common ones the
    longest). Components of no variance are left out, so equal vectors, a
    single one, or none give no components. Repeated rows count each time.
    """
    rows = vectors.select(column).where(complete(F.col(column)) & (F.size(column) > 0))
    lengths = rows.groupBy(F.size(column).alias("dim")).count().orderBy(F.desc("count"), F.desc("dim")).first()
    dim = lengths["dim"] if lengths else 0
    found = moments(rows.where(F.size(column) == dim), column, dim)
    return Whitening(found, *leading_components(found.covariance, components))
