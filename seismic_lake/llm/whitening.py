"""Whitening of vectors: centred, turned to their main axes and scaled to unit variance.

Spark adds up the covariance; its few leading eigenvectors are then found by
spectrum slicing.  For a shift s, the factorisation V - sI = L D L' has as many
negative eigenvalues in D as V has eigenvalues below s (Sylvester's law of
inertia).  Such counts narrow an interval until it holds one eigenvalue of known
number, Rayleigh quotient iteration converges to it cubically, and two more
counts certify its number.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PIVOT = (1 + 17 ** 0.5) / 8  # bounds the growth of the factors (Bunch and Parlett)


@dataclass
class Whitening:
    """``n`` vectors with their ``sums`` per dimension, and the leading axes as rows, by falling eigenvalue."""

    n: int
    sums: np.ndarray
    axes: np.ndarray
    eigenvalues: np.ndarray
    trace: float


def _rows(vectors: pa.ListArray, d: int) -> np.ndarray:
    """Vectors as rows of ``d`` numbers; missing ones at their ends are zero."""
    lengths, values = np.diff(vectors.offsets.to_numpy()), vectors.flatten().to_numpy()
    if (lengths == d).all():
        return values.reshape(len(lengths), d)
    rows = np.zeros((len(lengths), d))
    rows[np.arange(d) < lengths[:, None]] = values
    return rows


def _added_up(vectors: DataFrame, parts) -> np.ndarray:
    """Sum, cell by cell, of the array that ``parts`` makes of each batch of vectors.

    Each task adds up its own batches; one number per cell reaches the driver.
    """
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0)
        for batch in batches:
            if batch.num_rows:
                part = parts(batch.column(0))
                small, total = sorted((total, part), key=len)
                total = total.copy()
                total[:len(small)] += small
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], ["cell", "part"])

    cells = vectors.mapInArrow(add, "cell long, part double").groupBy("cell").agg(F.sum("part").alias("total"))
    return np.array([r.total for r in sorted(cells.collect())])


def moments(vectors: DataFrame, column: str) -> tuple[int, np.ndarray, np.ndarray]:
    """Count, sums and covariance (divisor n) of an array column.

    The means come first, so every product is of centred values.
    """
    rows = vectors.select(F.col(column).cast("array<double>"))
    n = rows.count()
    longest = lambda column: int(np.diff(column.offsets.to_numpy()).max())
    sums = _added_up(rows, lambda column: _rows(column, longest(column)).sum(axis=0))

    def products(column: pa.ListArray) -> np.ndarray:
        centred = (_rows(column, len(sums)) * n - sums) / n
        return (centred.T @ centred).ravel()

    total = _added_up(rows, products) if len(sums) else np.zeros(0)
    return n, sums, total.reshape(len(sums), -1) / max(n, 1) if len(sums) else np.zeros((0, 0))


def count_below(matrix: np.ndarray, shift: float) -> int:
    """How many eigenvalues of a symmetric matrix are below ``shift``: the negative ones of D in L D L'.

    D has blocks of one or two rows, chosen by the largest remaining entries; a
    block of two always has one negative eigenvalue.
    """
    a = matrix - shift * np.eye(len(matrix))
    below = 0
    while len(a):
        diagonal = np.abs(np.diag(a))
        i = int(np.argmax(diagonal))
        off = np.abs(a - np.diag(np.diag(a)))
        r, c = divmod(int(np.argmax(off)), len(a))
        if diagonal[i] == 0 and off[r, c] == 0:
            break  # what is left is exactly at the shift
        block = [i] if diagonal[i] >= _PIVOT * off[r, c] else [r, c]
        below += 1 if len(block) == 2 else int(a[i, i] < 0)
        rest = np.delete(np.arange(len(a)), block)
        link = a[np.ix_(rest, block)]
        a = a[np.ix_(rest, rest)] - link @ np.linalg.solve(a[np.ix_(block, block)], link.T)
        a = (a + a.T) / 2
    return below


def _refine(matrix: np.ndarray, shift: float, found: np.ndarray, seed: int, scale: float) -> tuple[float, np.ndarray]:
    """Rayleigh quotient iteration from ``shift``, kept orthogonal to the vectors ``found``."""
    identity = np.eye(len(matrix))

    def clean(v: np.ndarray) -> np.ndarray:
        for _ in range(2):
            v = v - found.T @ (found @ v)
        return v / np.linalg.norm(v)

    v = clean(np.random.default_rng(seed).standard_normal(len(matrix)))
    value = shift
    for step in range(60):
        # Two steps at the fixed shift turn the start towards its eigenvector.
        at = shift if step < 2 else value
        try:
            v = clean(np.linalg.solve(matrix - at * identity, v))
        except np.linalg.LinAlgError:  # exactly an eigenvalue: next to it, the solution points along its vector
            v = clean(np.linalg.solve(matrix - (at + scale * 4e-16) * identity, v))
        value = float(v @ matrix @ v)
        if step > 2 and np.linalg.norm(matrix @ v - value * v) <= 1e-14 * scale:
            break
    return value, v


def leading_axes(matrix: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues of a covariance matrix and their unit vectors as rows, by falling eigenvalue.

    Eigenvalues that are zero up to rounding are left out.  Equal eigenvalues
    give any orthonormal vectors of their common space.
    """
    d = len(matrix)
    scale = float(np.abs(matrix).sum(axis=1).max(initial=0))  # no eigenvalue is larger
    least = scale * d * 4e-16
    values, axes = [], np.zeros((0, d))
    while scale > 0 and len(values) < min(k, d):
        number = len(values) + 1
        above = lambda shift: d - count_below(matrix, shift)
        low, high = least, scale * (1 + 1e-12)  # more than ``number - 1`` lie above low, at most that many above high
        if above(low) < number:
            break
        many = above(low)
        while True:
            while many > number and high - low > least:
                middle = (low + high) / 2
                n = above(middle)
                low, high, many = (middle, high, n) if n >= number else (low, middle, many)
            value, v = _refine(matrix, (low + high) / 2, axes, number, scale)
            # Certified: just as many eigenvalues lie above it as its number says.
            if above(value + least) < number <= above(value - least) or high - low <= least:
                break
            middle = (low + high) / 2
            n = above(middle)
            low, high, many = (middle, high, n) if n >= number else (low, middle, many)
        values.append(value)
        axes = np.vstack([axes, v])
    return np.array(values), axes


def fit_whitening(vectors: DataFrame, column: str, components: int) -> Whitening:
    """Learn a whitening of ``column`` with up to ``components`` axes from all rows of ``vectors``.

    Vectors must not be null or hold nulls; shorter ones end in zeros.  An empty
    table gives no axes, and directions without variance add none.
    """
    n, sums, covariance = moments(vectors, column)
    values, axes = leading_axes(covariance, components)
    return Whitening(n, sums, axes, values, float(np.trace(covariance)))


def with_whitened(vectors: DataFrame, column: str, model: Whitening, name: str) -> DataFrame:
    """``vectors`` with ``name``: the whitened ``column``, one double per axis.  A column of that name is replaced."""
    source = "_vector"
    kept = vectors.withColumn(source, F.col(column).cast("array<double>")).drop(name)
    axes = (model.axes / np.sqrt(model.eigenvalues)[:, None]).T if len(model.axes) else np.zeros((len(model.sums), 0))

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                at = batch.schema.get_field_index(source)
                white = (_rows(batch.column(at), len(model.sums)) * model.n - model.sums) / model.n @ axes
                offsets = np.arange(batch.num_rows + 1, dtype=np.int32) * axes.shape[1]
                column = pa.ListArray.from_arrays(pa.array(offsets), pa.array(white.ravel()))
                yield pa.RecordBatch.from_arrays([*batch.columns[:at], column], [*batch.schema.names[:at], name])

    schema = kept.drop(source).withColumn(name, F.array(F.lit(0.0))).schema
    return kept.mapInArrow(project, schema)


def identity_error(vectors: DataFrame, column: str) -> float:
    """How far the covariance of whitened vectors is from the identity: its largest deviation in any entry."""
    _, _, covariance = moments(vectors, column)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))
