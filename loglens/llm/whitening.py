"""Whitening of embeddings: principal components of unit variance, from exact statistics.

Entries become whole numbers x = floor(``SCALE`` * entry) + ``SHIFT``. Sums and products of whole
numbers do not depend on the order in which tasks add them, so the covariance is exact, and
with it the characteristic polynomial whose roots are the variances of the components.

The polynomial is found modulo many primes, one small job for each, and each component on its
own from its root, so both spread over tasks. What reaches the driver depends on the number
of dimensions only.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import log2

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loglens.llm.polynomials import FRACTION_BITS, join_remainders, kth_root, null_vectors, polynomial_modulo, primes_below
from loglens.llm.storage import Workspace

SCALE = 64
SHIFT = 1_000_000
#: Whole numbers up to this size are exact in a double.
_EXACT = 2**53
#: Sums travel in parts of so many bits, which Spark adds up without overflow.
_PART_BITS = 40
_ROWS = 4096

WHITENED = "vec_id long, component int, n long, deviation long, whitened double, explained double"


def _matrix(vectors: pa.Array, d: int) -> np.ndarray:
    """Stored vectors as rows of whole numbers, without the shift."""
    return np.frombuffer(b"".join(vectors.to_pylist()), "<i8").reshape(-1, d)


def _parts(total: int) -> Iterator[int]:
    """``total`` in parts of ``_PART_BITS`` bits, lowest first; the last one has the sign."""
    while not -(1 << _PART_BITS) < total < 1 << _PART_BITS:
        yield total & (1 << _PART_BITS) - 1
        total >>= _PART_BITS
    yield total


def whole_vectors(embeddings: DataFrame) -> DataFrame:
    """``vec_id`` and ``vector`` (little-endian 64-bit integers, x - ``SHIFT``) of the usable rows.

    Rows are dropped whose vector is null or empty, or holds a null, a non-finite entry or one
    beyond 2^53 when scaled, which a double cannot tell from its neighbours.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column("embedding")
            sizes = np.diff(vectors.offsets.to_numpy())
            entries = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64))
            bad = np.concatenate(([0], np.cumsum(~(np.abs(entries) < _EXACT))))
            at = np.concatenate(([0], np.cumsum(sizes)))
            kept = np.flatnonzero((bad[at[1:]] == bad[at[:-1]]) & (sizes > 0))
            stored = np.where(np.abs(entries) < _EXACT, entries, 0).astype("<i8").tobytes()
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(kept)),
                 pa.array([stored[8 * a:8 * b] for a, b in zip(at[kept].tolist(), at[kept + 1].tolist())], pa.binary())],
                ["vec_id", "vector"])

    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("embedding").isNotNull())
    return rows.mapInArrow(run, "vec_id long, vector binary")


def _scatter(fit: DataFrame, d: int) -> tuple[int, np.ndarray, np.ndarray]:
    """Number of vectors, their sum, and the exact sum of their outer products."""
    upper = np.triu_indices(d + 1)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((d + 1, d + 1), object)
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                y = _matrix(batch.column("vector").slice(first, _ROWS), d)
                y = np.concatenate([np.ones((len(y), 1), np.int64), y], axis=1)
                if int(np.abs(y).max()) ** 2 * len(y) < _EXACT:
                    total += (y.T.astype(np.float64) @ y).astype(np.int64)
                else:
                    total += y.T.astype(object) @ y.astype(object)
        if total[0, 0]:
            rows = [(cell, i, part) for cell, value in enumerate(total[upper]) for i, part in enumerate(_parts(int(value)))]
            yield pa.RecordBatch.from_pandas(pd.DataFrame(rows, columns=["cell", "part", "value"]), preserve_index=False)

    sums = fit.mapInArrow(run, "cell long, part long, value long").groupBy("cell", "part").agg(F.sum("value").alias("value"))
    table = np.zeros((d + 1, d + 1), object)
    for row in sums.collect():
        i, j = upper[0][row["cell"]], upper[1][row["cell"]]
        table[i, j] += row["value"] << _PART_BITS * row["part"]
        table[j, i] = table[i, j]
    return table[0, 0], table[0, 1:], table[1:, 1:]


def _components(fit: DataFrame, scatter: np.ndarray, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The roots of the scatter matrix's characteristic polynomial, largest first, as shares of
    their sum, and their vectors as columns; at most ``most``, and none for roots of zero."""
    spark, d = fit.sparkSession, len(scatter)
    trace = sum(int(scatter[i, i]) for i in range(d))
    # No coefficient is larger than that of (x + trace / d)^d at x = 1.
    primes = primes_below(2**31, int((d * log2(1 + trace / d) + d) / 30.9) + 2)

    def remainders(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield pd.DataFrame({"p": batch["p"], "c": [polynomial_modulo(scatter, p).tolist() for p in batch["p"].tolist()]})

    tasks = min(len(primes), spark.sparkContext.defaultParallelism)
    found = spark.createDataFrame([(p,) for p in primes], "p long").repartition(tasks).mapInPandas(
        remainders, "p long, c array<long>").collect()
    polynomial = join_remainders({row["p"]: row["c"] for row in found})
    # The lowest coefficients are zero as often as zero is a root.
    rank = d - next(i for i, c in enumerate(polynomial) if c)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k in batch["k"].tolist():
                root, repeated, number = kth_root(polynomial, k, trace + 1)
                share = root / (trace << FRACTION_BITS)
                rows.append((k, share, null_vectors(scatter, root, repeated)[:, number].tolist()))
            yield pd.DataFrame(rows, columns=["k", "share", "vector"])

    n = min(most, rank)
    solved = spark.createDataFrame([(k,) for k in range(1, n + 1)], "k int").repartition(max(n, 1), "k").mapInPandas(
        solve, "k int, share double, vector array<double>").orderBy("k").collect()
    return np.array([r["share"] for r in solved]), np.array([r["vector"] for r in solved]).T


def _identity_error(fit: DataFrame, d: int, centre: np.ndarray, axes: np.ndarray) -> float:
    """Largest entry of the whitened fit vectors' covariance minus the identity."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, n = np.zeros((axes.shape[1],) * 2), 0
        for batch in batches:
            white = (_matrix(batch.column("vector"), d) - centre) @ axes
            total += white.T @ white
            n += len(white)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(total.size + 1)), pa.array(np.append(total.ravel(), n))],
                                         ["cell", "value"])

    sums = fit.mapInArrow(run, "cell long, value double").groupBy("cell").agg(F.sum("value")).orderBy("cell").collect()
    *cells, n = (row[1] for row in sums)
    return float(np.abs(np.reshape(cells, (axes.shape[1],) * 2) / n - np.eye(axes.shape[1])).max())


def whiten(embeddings: DataFrame, most: int = 16) -> DataFrame:
    """Whitened components of ``embeddings`` (vec_id, embedding), one row per vector and component.

    Mean and covariance come from the distinct vectors, so copies do not count. Returns
    ``vec_id``, ``component`` (from 1, by falling variance, at most ``most``), ``n`` (distinct
    vectors), ``deviation`` (the sum over dimensions of (n x - sum of x)^2, exact, null beyond 64
    bits), ``whitened``, ``explained`` (the component's share of all variance) and
    ``identity_error``, which tells how far the whitened covariance is from the identity.

    Unusable vectors are left out (see ``whole_vectors``), as are those that do not have the most
    frequent number of dimensions, the larger one of equals. Components without variance do not
    exist, so equal vectors, a single one or an empty table give no rows. Rows that repeat a
    vec_id each have their own. Other columns are ignored.
    """
    work = Workspace(embeddings.sparkSession, "whitening")
    rows = work.store(whole_vectors(embeddings), "vectors")
    size = F.octet_length("vector")
    common = rows.groupBy(size.alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    nothing = embeddings.sparkSession.createDataFrame([], WHITENED + ", identity_error double")
    if common is None:
        return nothing
    rows, d = rows.where(size == common["size"]), common["size"] // 8
    fit = work.store(rows.select("vector").distinct(), "distinct")
    n, total, products = _scatter(fit, d)
    scatter = n * products - np.outer(total, total)
    if not scatter.any():
        return nothing
    shares, vectors = _components(fit, scatter, most)
    variance = shares * float(sum(scatter[i, i] for i in range(d))) / n**2
    centre, axes = (total / n).astype(np.float64), vectors / np.sqrt(variance)
    largest_total, k = max(abs(t) for t in total), len(shares)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, _ROWS):
                part = batch.slice(first, _ROWS)
                y = _matrix(part.column("vector"), d)
                if (n * int(np.abs(y).max()) + largest_total) ** 2 * d < 2**63:
                    deviation = ((n * y - total.astype(np.int64)) ** 2).sum(axis=1).tolist()
                else:
                    exact = ((n * y.astype(object) - total) ** 2).sum(axis=1)
                    deviation = [x if x < 2**63 else None for x in exact]
                row = pa.array(np.repeat(np.arange(len(y)), k))
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(row), pa.array(np.tile(np.arange(1, k + 1, dtype=np.int32), len(y))),
                     pa.array(np.full(len(row), n)), pa.array(deviation, pa.int64()).take(row),
                     pa.array(((y - centre) @ axes).ravel()), pa.array(np.tile(shares, len(y)))],
                    ["vec_id", "component", "n", "deviation", "whitened", "explained"])

    return rows.mapInArrow(run, WHITENED).withColumn("identity_error", F.lit(_identity_error(fit, d, centre, axes)))
