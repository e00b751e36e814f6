"""Whiten embeddings: project them on their principal directions, each scaled to unit variance.

The directions come from singular values, never from a covariance matrix, so weak ones stay
accurate:

1. Every partition reduces its centred rows to a triangle by QR, block by block; triangles are
   merged in a tree of a few levels until one, as wide as an embedding, is left.
2. Householder reflections make that triangle bidiagonal.
3. The dqds algorithm finds the singular values of the bidiagonal matrix to full relative accuracy.
4. For each wanted one, factorisations from the top and from the bottom meet at a twist, which
   gives its direction without iteration.

Steps 2 to 4 work on a matrix whose size is the length of one embedding, whatever the table's size.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.scratch import Scratch

#: How many triangles a task merges.
MERGED = 16
#: Eigenvalues closer than this (relatively) get their directions together.
CLOSE = 1e-7


def bidiagonalize(triangle: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(diagonal, upper diagonal, right): the given square matrix is orthogonal @ bidiagonal @ right.T."""
    a, size = triangle.copy(), len(triangle)
    right = np.eye(size)

    def reflector(x: np.ndarray) -> np.ndarray | None:
        """The unit vector v for which x - 2 v (v.x) has only its first entry."""
        v = x.copy()
        v[0] += np.copysign(np.linalg.norm(x), x[0])
        length = np.linalg.norm(v)
        return v / length if length else None

    for k in range(size):
        if (v := reflector(a[k:, k])) is not None:
            a[k:, k:] -= 2 * np.outer(v, v @ a[k:, k:])
        if k + 2 < size and (v := reflector(a[k, k + 1:])) is not None:
            a[k:, k + 1:] -= 2 * np.outer(a[k:, k + 1:] @ v, v)
            right[:, k + 1:] -= 2 * np.outer(right[:, k + 1:] @ v, v)
    return np.diag(a).copy(), np.diag(a, 1).copy(), right


def squared_singular_values(diagonal: np.ndarray, upper: np.ndarray) -> np.ndarray:
    """The squares of a bidiagonal matrix's singular values, descending, by dqds.

    Each sweep subtracts a shift below the smallest value that is left. The sum of reciprocals a
    sweep meets gives the next shift; should it be too large, the sweep is repeated with less.
    """
    found, eps = [], np.finfo(float).eps
    # Values below this are rounding errors of the matrix itself.
    least = eps * eps * float(np.max(np.square(diagonal), initial=0) + np.max(np.square(upper), initial=0)) + np.finfo(float).tiny * 1e100
    tiny = eps * eps * least
    blocks = [(np.maximum(np.square(diagonal), tiny).tolist(), np.square(upper).tolist(), 0.0, 0.0)]
    while blocks:
        q, e, gone, shift = blocks.pop()
        while q:
            n = len(q)
            cut = next((i for i in range(n - 2, -1, -1) if e[i] <= eps * eps * (gone + max(min(q[i], q[i + 1]), least))), None)
            if cut == n - 2 or n == 1:
                found.append(gone + q.pop())
                if e:
                    e.pop()
                continue
            if cut is not None:
                blocks.append((q[: cut + 1], e[:cut], gone, 0.0))
                q, e, shift = q[cut + 1:], e[cut + 1:], 0.0
                continue
            for attempt in (shift, shift / 4, shift / 64, 0.0):
                new_q, new_e, d, reciprocals = [], [], q[0] - attempt, 0.0
                for i in range(n - 1):
                    if d < 0 or (d == 0 and attempt):
                        break
                    reciprocals += 1 / max(d, tiny)
                    new_q.append(max(d + e[i], tiny))
                    ratio = q[i + 1] / new_q[-1]
                    new_e.append(e[i] * ratio)
                    d = d * ratio - attempt
                else:
                    if d >= 0:
                        q, e, gone = [*new_q, max(d, tiny)], new_e, gone + attempt
                        shift = (1 - 4 * eps) / (reciprocals + 1 / max(d, tiny))
                        break
    return np.sort(found)[::-1]


def _twisted(diagonal: np.ndarray, upper: np.ndarray, value: float) -> np.ndarray:
    """The unit right singular vector of a bidiagonal matrix for one squared singular value."""
    size = len(diagonal)
    tiny = np.finfo(float).tiny * 1e20
    pivots = np.maximum(np.square(diagonal), tiny)
    ratios = upper / np.where(diagonal == 0, np.sqrt(tiny), diagonal)[:-1]
    down, above = np.zeros(size), np.zeros(max(size - 1, 0))
    up, below = np.zeros(size), np.zeros(max(size - 1, 0))
    down[0], up[-1] = -value, pivots[-1] - value
    for i in range(size - 1):
        pivot = pivots[i] + down[i] or tiny
        above[i] = ratios[i] * pivots[i] / pivot
        down[i + 1] = above[i] * ratios[i] * down[i] - value
    for i in range(size - 2, -1, -1):
        pivot = pivots[i] * ratios[i] ** 2 + up[i + 1] or tiny
        below[i] = ratios[i] * pivots[i] / pivot
        up[i] = up[i + 1] * pivots[i] / pivot - value
    twist = int(np.argmin(np.abs(down + up + value)))
    vector = np.zeros(size)
    vector[twist] = 1.0
    for i in range(twist - 1, -1, -1):
        vector[i] = -above[i] * vector[i + 1]
    for i in range(twist, size - 1):
        vector[i + 1] = -below[i] * vector[i]
    return vector / np.linalg.norm(vector)


def _together(diagonal: np.ndarray, upper: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Orthonormal right singular vectors for values too close to each other to be told apart one by one."""
    square = np.diag(np.square(diagonal)) + np.diag(np.append(0, np.square(upper)))
    square += np.diag(diagonal[:-1] * upper, 1) + np.diag(diagonal[:-1] * upper, -1)
    shifted = square - values.mean() * (1 + 1e-14) * np.eye(len(square))
    basis = np.linalg.qr(np.random.default_rng(0).standard_normal((len(square), len(values))))[0]
    for _ in range(4):
        basis = np.linalg.qr(np.linalg.solve(shifted, basis))[0]
    return basis @ np.linalg.eigh(basis.T @ square @ basis)[1][:, ::-1]


def principal_directions(triangle: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The largest squared singular values of a square matrix, at most ``most``, and their right vectors as columns.

    Values that are zero but for rounding are left out.
    """
    if not triangle.any():
        return np.empty(0), np.empty((len(triangle), 0))
    diagonal, upper, right = bidiagonalize(triangle)
    values = squared_singular_values(diagonal, upper)
    values = values[values > (len(values) * np.finfo(float).eps) ** 2 * values[0]]
    vectors, first = [], 0
    while first < min(most, len(values)):
        last = first + 1
        while last < len(values) and values[last - 1] - values[last] <= CLOSE * values[last - 1]:
            last += 1
        vectors.append(_twisted(diagonal, upper, values[first])[:, None] if last == first + 1 else _together(diagonal, upper, values[first:last]))
        first = last
    wanted = min(most, len(values))
    return values[:wanted], right @ np.concatenate(vectors, axis=1)[:, :wanted]


def _matrix(column: pa.Array) -> np.ndarray:
    """A list column whose lists are equally long, as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _triangle(blocks, size: int):
    """Reduce blocks of rows to one triangle, given as a list of its entries; no rows give none."""
    held = None
    for block in blocks:
        if len(block):
            held = np.linalg.qr(block if held is None else np.concatenate([held, block]), mode="r")
    if held is not None:
        entries = np.zeros((size, size))
        entries[: len(held)] = held
        yield pa.RecordBatch.from_arrays([pa.ListArray.from_arrays(pa.array([0, size * size], pa.int32()), pa.array(entries.ravel()))], names=["triangle"])


def whiten(vectors: DataFrame, key: str = "vec_id", vector: str = "embedding", components: int = 16, steps: int = 64, offset: int = 1_000_000) -> DataFrame:
    """Every vector on the ``components`` strongest principal directions, one row per vector and direction.

    Entries are first made whole numbers, floor(``steps`` * entry) + ``offset``. Directions and scales are fitted to the distinct vectors, so
    copies have no weight. Returns the key, ``component`` (from 1, strongest first), ``n`` (distinct
    vectors), ``deviation`` (the exact sum of (n * x - sum of all x)^2 over the entries; NULL beyond
    64 bits), ``whitened``, ``explained`` (the direction's share of all variance) and
    ``identity_error``: how far the covariance of the whitened distinct vectors is from the identity.

    Vectors that are NULL, empty, or hold NULL or non-finite entries take no part; nor do those
    that are not as long as most (of equally common lengths, the longest counts). Rows repeating a key, or having a NULL key, are whitened one by one.
    Directions without variance have no rows, so fewer distinct vectors give fewer components. Other columns are not read.
    """
    scratch = Scratch(vectors.sparkSession, "whitening")
    entry = F.col(vector)
    finite = F.forall(entry, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c) < float("inf")))
    rows = vectors.where(entry.isNotNull() & (F.size(entry) > 0) & F.coalesce(finite, F.lit(False))).select(
        F.col(key).alias("key"), F.transform(entry, lambda c: F.floor(c.cast("double") * steps) + offset).alias("x"))
    distinct = scratch.store(rows.select("x").distinct(), "distinct")
    kind = vectors.schema[key].dataType.simpleString()
    schema = f"key {kind}, component int, n long, deviation long, whitened double, explained double, identity_error double"
    lengths = distinct.groupBy(F.size("x").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    if lengths is None:
        return vectors.sparkSession.createDataFrame([], schema).withColumnRenamed("key", key)
    size, n = lengths
    fit, rows = distinct.where(F.size("x") == size), rows.where(F.size("x") == size)

    def added(batches):
        total = np.zeros(size, np.int64)
        for batch in batches:
            total += _matrix(batch.column(0)).sum(axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(size)), pa.array(total)], names=["at", "total"])

    totals = fit.mapInArrow(added, "at long, total long").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    total = np.array([r["total"] for r in totals], np.int64)

    triangles = scratch.store(fit.mapInArrow(lambda batches: _triangle(((_matrix(b.column(0)) * n - total) / n for b in batches), size), "triangle array<double>"), "triangles")
    tasks = triangles.count()
    while tasks > 1:
        tasks = -(-tasks // MERGED)
        triangles = triangles.repartition(tasks).mapInArrow(lambda batches: _triangle((_matrix(b.column(0)).reshape(-1, size) for b in batches), size), "triangle array<double>")
    triangle = np.array(triangles.first()["triangle"]).reshape(size, size)
    values, directions = principal_directions(triangle, components)
    count = len(values)
    scaled, explained = directions / np.sqrt(values / n), values / (np.square(triangle).sum() or 1)

    def moments(batches):
        out = np.zeros((count + 1, count + 1))
        for batch in batches:
            white = np.append((_matrix(batch.column(0)) * n - total) / n @ scaled, np.ones((batch.num_rows, 1)), axis=1)
            out += white.T @ white
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(out.size)), pa.array(out.ravel())], names=["at", "total"])

    summed = fit.mapInArrow(moments, "at long, total double").groupBy("at").agg(F.sum("total").alias("total")).orderBy("at").collect()
    summed = np.array([r["total"] for r in summed]).reshape(count + 1, count + 1) / n
    covariance = summed[:count, :count] - np.outer(summed[count, :count], summed[count, :count])
    error = float(np.abs(covariance - np.eye(count)).max(initial=0))

    def project(batches):
        for batch in batches:
            apart = _matrix(batch.column(1)) * n - total
            rough = np.square(apart.astype(float)).sum(axis=1)
            deviation = pa.array(np.square(apart).sum(axis=1), mask=rough >= 2.0 ** 63)
            row = pa.array(np.repeat(np.arange(batch.num_rows), count))
            yield pa.RecordBatch.from_arrays([
                batch.column(0).take(row), pa.array(np.tile(np.arange(1, count + 1, dtype=np.int32), batch.num_rows)),
                pa.array(np.full(len(row), n)), deviation.take(row), pa.array((apart / n @ scaled).ravel()),
                pa.array(np.tile(explained, batch.num_rows)), pa.array(np.full(len(row), error)),
            ], names=["key", "component", "n", "deviation", "whitened", "explained", "identity_error"])

    return rows.mapInArrow(project, schema).withColumnRenamed("key", key)
