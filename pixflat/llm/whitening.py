"""Whitening of embeddings: their principal components, each scaled to variance 1.

Spark reduces the centred vectors block by block to one small triangular factor (QR), which
has the same singular values as all rows together. Householder reflections turn it into a
bidiagonal matrix, the differential qd algorithm with shifts (dqds) finds that matrix's
singular values, and a twisted factorisation at each of them gives its direction. Only
sums, triangles and the model, all sized by the vectors' dimension, reach the driver.

Vectors are integers (see ``fixed_point``), so that sums are exact and every vector is
centred before anything is squared. Vectors that are null or hold nulls or non-finite entries
are left out, as are those whose length isn't the commonest one (of equally common ones, the
longest). Repeated rows count each. Directions in which the vectors don't vary are no
components, so a table with a single distinct vector gives no rows, like an empty one. Further
columns are ignored.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

EPS = np.finfo(float).eps
MERGED_BLOCKS = 32  # triangles that reach the driver, at most
CLOSE = 1e-3  # eigenvalues nearer than this share of the largest get their directions made orthogonal


@dataclass(frozen=True)
class Whitening:
    """``directions`` has one column for each component; ``sums`` are exact integers."""

    n: int
    sums: list[int]
    variances: np.ndarray
    directions: np.ndarray
    total_variance: float
    identity_error: float = math.nan

    def centred(self, x: np.ndarray) -> np.ndarray:
        return (self.n * x - np.array(self.sums, x.dtype)).astype(float) / self.n

    def apply(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.variances))


def fixed_point(vectors: DataFrame, column: str, scale: int, offset: int) -> DataFrame:
    """``vec_id, x``: each usable vector with its entries times ``scale``, rounded down, plus
    ``offset``, as integers."""
    v = vectors.select(F.col("vec_id"), F.col(column).cast("array<double>").alias("v"))
    unusable = F.exists("v", lambda c: c.isNull() | F.isnan(c) | (F.abs(c) == math.inf))
    whole = F.transform("v", lambda c: F.floor(c * scale) + offset)
    return v.where(F.col("v").isNotNull() & ~unusable).select("vec_id", whole.alias("x"))


def _matrices(batches: Iterator[pa.RecordBatch], size: int, top: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Each batch's vectors of length ``size`` as the rows of a matrix, as Python integers if
    ``top``, a bound on what they become, doesn't fit 64 bits."""
    for batch in batches:
        batch = batch.filter(pa.array([len(v) == size for v in batch["x"]], pa.bool_()))
        x = batch["x"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        yield batch, x if top < 2**62 else x.astype(object)


def _summed(rows: DataFrame, function: Callable, kind: str) -> dict[int, int | float]:
    """The sum by position of the arrays that ``function`` makes of each task's rows."""
    parts = rows.mapInArrow(function, f"part array<{kind}>")
    total = parts.select(F.posexplode("part").alias("at", "value")).groupBy("at").agg(F.sum("value").alias("value"))
    return {r["at"]: r["value"] for r in total.collect()}


def merge_triangles(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[pa.RecordBatch]:
    """The triangular factor of all rows in ``block``, which holds matrices row by row."""
    triangle = np.zeros((0, size))
    for batch in batches:
        rows = batch["block"].flatten().to_numpy(zero_copy_only=False).reshape(-1, size)
        triangle = np.linalg.qr(np.vstack([triangle, rows]), mode="r")
    yield pa.RecordBatch.from_arrays([pa.array([triangle.ravel()], pa.list_(pa.float64()))], ["block"])


def _reflector(x: np.ndarray) -> np.ndarray:
    """The unit vector whose reflection leaves only the first entry of ``x``."""
    u = x.copy()
    u[0] += math.copysign(np.linalg.norm(x), x[0])
    return u / (np.linalg.norm(u) or 1.0)


def bidiagonalise(r: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The diagonal and upper diagonal of a bidiagonal matrix with the singular values of
    ``r``, and the rotation that turns its directions into those of ``r``."""
    m, turn = r.copy(), np.eye(len(r))
    for k in range(len(m)):
        u = _reflector(m[k:, k])
        m[k:, k:] -= 2 * np.outer(u, u @ m[k:, k:])
        if k + 1 < len(m):
            w = _reflector(m[k, k + 1 :])
            m[k:, k + 1 :] -= 2 * np.outer(m[k:, k + 1 :] @ w, w)
            turn[:, k + 1 :] -= 2 * np.outer(turn[:, k + 1 :] @ w, w)
    return np.diag(m).copy(), np.diag(m, 1).copy(), turn


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> list[float]:
    """The squared singular values of a bidiagonal matrix, largest first, by dqds.

    Each sweep moves the spectrum down by Newton's bound on the smallest value, which never
    passes it. The last value splits off once its neighbour is negligible.
    """
    q, e = [float(a) ** 2 for a in diagonal], [float(b) ** 2 for b in upper] + [0.0]
    found: list[float] = []
    parts = [(0, len(q), 0.0)]  # begin, end and how far the part has been moved
    while parts:
        begin, end, moved = parts.pop()
        while end > begin:
            small = [i for i in range(begin, end - 1) if e[i] <= EPS**2 * (moved + q[i + 1])]
            if small and small[-1] + 1 < end - 1:
                parts.append((begin, small[-1] + 1, moved))
                begin = small[-1] + 1
                continue
            if small or end - begin == 1:
                end -= 1
                found.append(moved + q[end])
                continue
            shift = _newton_bound(q, e, begin, end)
            while not _sweep(q, e, begin, end, shift):
                shift = shift / 4 if shift > EPS * moved else 0.0
            moved += shift
    return sorted(found, reverse=True)


def _newton_bound(q: list[float], e: list[float], begin: int, end: int) -> float:
    column = total = 0.0
    for i in range(begin, end):
        if q[i] == 0:
            return 0.0
        column = (1 + (e[i - 1] * column if i > begin else 0.0)) / q[i]
        total += column
    return (1 - 8 * EPS) / total


def _sweep(q: list[float], e: list[float], begin: int, end: int, shift: float) -> bool:
    """One dqds transformation in place, or False and no change if ``shift`` is too large."""
    new_q, new_e, d = [], [], q[begin] - shift
    for i in range(begin, end - 1):
        if d < 0:
            return False
        new_q.append(d + e[i])
        ratio = q[i + 1] / new_q[-1]
        new_e.append(e[i] * ratio)
        d = d * ratio - shift
    if d < 0:
        return False
    q[begin:end], e[begin : end - 1] = [*new_q, d], new_e
    return True


def twisted_direction(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The right singular vector of a bidiagonal matrix for a squared singular value.

    Factorises from both ends and joins the two where the remainder is smallest.
    """
    size = len(diagonal)
    tiny = EPS * (float(np.abs(diagonal).max()) or 1.0)
    a = [float(x) if abs(x) > tiny else tiny for x in diagonal]
    b = [float(x) for x in upper]
    down, up = [0.0] * size, [0.0] * size
    from_top, from_bottom = [-value] * size, [0.0] * size
    for i in range(size - 1):
        down[i] = a[i] * b[i] / (from_top[i] + a[i] ** 2 or tiny**2)
        from_top[i + 1] = down[i] * b[i] / a[i] * from_top[i] - value
    from_bottom[-1] = a[-1] ** 2 - value
    for i in range(size - 2, -1, -1):
        ratio = a[i] ** 2 / (b[i] ** 2 + from_bottom[i + 1] or tiny**2)
        up[i] = b[i] / a[i] * ratio
        from_bottom[i] = from_bottom[i + 1] * ratio - value
    twist = min(range(size), key=lambda i: abs(from_top[i] + from_bottom[i] + value))
    z = np.zeros(size)
    z[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        z[i] = -down[i] * z[i + 1]
    for i in range(twist, size - 1):
        z[i + 1] = -up[i] * z[i]
    return z / np.linalg.norm(z)


def principal_directions(r: np.ndarray, components: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of ``r``, and their directions as columns."""
    diagonal, upper, turn = bidiagonalise(r)
    values = squared_singular_values(diagonal, upper)
    values = [v for v in values[:components] if v > len(r) * EPS * values[0]]
    bidiagonal = np.diag(diagonal) + np.diag(upper, 1)
    found: list[np.ndarray] = []
    for k, value in enumerate(values):
        close = np.array([found[i] for i in range(k) if values[i] - value <= CLOSE * values[0]]).reshape(-1, len(r))
        z = twisted_direction(diagonal, upper, value)
        z -= close.T @ (close @ z)
        start = 0
        while np.linalg.norm(z) < 0.1:  # an equal value took this direction: iterate from another
            z, start = np.eye(len(r))[start], start + 1
            z -= close.T @ (close @ z)
            for _ in range(3 if np.linalg.norm(z) > 1e-3 else 0):
                z = np.linalg.solve(bidiagonal.T @ bidiagonal - value * (1 + 4 * EPS) * np.eye(len(r)), z)
                z /= np.linalg.norm(z)
                z -= close.T @ (close @ z)
        z /= np.linalg.norm(z)
        found.append((z - close.T @ (close @ z)) / np.linalg.norm(z))
    return np.array(values), turn @ np.array(found).reshape(-1, len(r)).T


def fit_whitening(vectors: DataFrame, components: int = 32) -> Whitening | None:
    """The whitening of all ``vectors`` (``x``, integers), or None if there are none."""
    x = vectors.select("x")
    sizes = x.groupBy(F.size("x").alias("size")).agg(
        F.count("*").alias("n"), F.max(F.greatest(F.array_max("x"), -F.array_min("x"))).alias("top")
    )
    common = sizes.where("size > 0").orderBy(F.desc("n"), F.desc("size")).head()
    if common is None:
        return None
    size, n, top = common["size"], common["n"], common["top"]

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _matrices(batches, size, top * n):
            sums = [[int(s) for s in rows.sum(0)]] if len(rows) else []
            yield pa.RecordBatch.from_arrays([pa.array(sums, pa.list_(pa.decimal128(38, 0)))], ["part"])

    by_place = _summed(x, add, "decimal(38,0)")
    model = Whitening(n, [int(by_place[i]) for i in range(size)], np.zeros(0), np.zeros((size, 0)), 0.0)

    def reduce_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def centred() -> Iterator[pa.RecordBatch]:
            for _, rows in _matrices(batches, size, 2 * top * n):
                block = pa.array([model.centred(rows).ravel()], pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([block], ["block"])

        return merge_triangles(centred(), size)

    blocks = x.mapInArrow(reduce_rows, "block array<double>").repartition(MERGED_BLOCKS)
    blocks = blocks.mapInArrow(lambda batches: merge_triangles(batches, size), "block array<double>")
    stacked = np.vstack([np.zeros((size, size)), *(np.reshape(r["block"], (-1, size)) for r in blocks.collect())])
    triangle = np.linalg.qr(stacked, mode="r")
    values, directions = principal_directions(triangle, components)
    fitted = replace(model, variances=values / n, directions=directions, total_variance=float((triangle**2).sum()) / n)
    return replace(fitted, identity_error=_identity_error(x, fitted, 2 * top * n))


def _identity_error(x: DataFrame, model: Whitening, top: int) -> float:
    """How far the covariance of the whitened vectors is from the identity, at most."""
    size, k = model.directions.shape
    if k == 0:
        return 0.0

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, rows in _matrices(batches, size, top):
            white = model.apply(rows)
            part = np.concatenate([white.sum(0), (white.T @ white).ravel()])
            yield pa.RecordBatch.from_arrays([pa.array([part], pa.list_(pa.float64()))], ["part"])

    sums = _summed(x, add, "double")
    mean = np.array([sums[i] for i in range(k)]) / model.n
    products = np.array([sums[k + i] for i in range(k * k)]).reshape(k, k) / model.n
    return float(np.abs(products - np.outer(mean, mean) - np.eye(k)).max())


WHITENED = "vec_id long, component int, deviation long, whitened double, explained double"


def whiten(vectors: DataFrame, model: Whitening | None) -> DataFrame:
    """One row for each of ``vectors`` (``vec_id``, ``x``) and component: its coordinate there
    (``whitened``), the component's share of all variance, and the vector's squared distance
    from the mean times the squared number of vectors (``deviation``, exact; null if it
    exceeds 64 bits)."""
    rows = vectors.select(F.col("vec_id").cast("long"), "x")
    if model is None:
        return vectors.sparkSession.createDataFrame([], WHITENED)
    size, k = model.directions.shape
    numbers = np.arange(1, k + 1, dtype=np.int32)
    shares = model.variances / (model.total_variance or 1.0)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, x in _matrices(batches, size, 0):
            # differences may need more than 64 bits once multiplied, squared and added
            largest = max((abs(int(x.min())), abs(int(x.max())))) if len(x) else 0
            if largest * model.n >= 2**61:
                x = x.astype(object)
            gap = model.n * x - np.array(model.sums, x.dtype)
            if len(x) and size * int(np.abs(gap).max()) ** 2 >= 2**63:
                gap = gap.astype(object)
            deviation = [int(d) if d < 2**63 else None for d in (gap**2).sum(1)]
            columns = [
                pa.array(np.repeat(np.arange(len(x)), k)),
                pa.array(np.tile(numbers, len(x))),
                pa.array(model.apply(x).ravel()),
                pa.array(np.tile(shares, len(x))),
            ]
            ids, far = batch["vec_id"].take(columns[0]), pa.array(deviation, pa.int64()).take(columns[0])
            names = [part.split()[0] for part in WHITENED.split(", ")]
            yield pa.RecordBatch.from_arrays([ids, columns[1], far, columns[2], columns[3]], names)

    return rows.mapInArrow(project, WHITENED)
