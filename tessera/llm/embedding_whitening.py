"""Whitening of embeddings: uncorrelated components of equal variance.

Entries count in steps of 1/64, so sums and means are exact.  Blocks of centred vectors are
reduced to one small triangular matrix that has their covariance, without ever forming the
covariance itself; its singular values and directions give the components.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.bidiagonal import bidiagonalise, right_directions, squared_singular_values
from tessera.llm.storage import settle

STEPS = 64
OFFSET = 1_000_000
# Entries beyond this many steps count as this many.
MOST_STEPS = 2.0**62
# Directions in which vectors differ by less than this part of the most are rounding.
SMALLEST = 1e-12
# Entries of vectors that are worked on at once, and tasks that first join the tasks' results.
BLOCK_ENTRIES = 1 << 21
JOINING_TASKS = 64


@dataclass
class Whitening:
    """How to whiten vectors of ``len(sums)`` entries, fitted to ``count`` of them."""

    count: int
    sums: list[int]  # of each dimension's steps
    directions: np.ndarray  # one column a component, scaled to variance 1
    explained: list[float]  # each component's share of the variance


def _vectors(batch: pa.RecordBatch, only: int | None = None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Row numbers and steps of a batch's usable vectors, in blocks of equal length."""
    column = batch.column("embedding")
    lengths = pc.list_value_length(column).fill_null(0).to_numpy(zero_copy_only=False)
    for length in np.unique(lengths[lengths > 0]) if only is None else [only]:
        every = np.flatnonzero(lengths == length)
        size = max(1, BLOCK_ENTRIES // int(length))
        for rows in (every[first:first + size] for first in range(0, len(every), size)):
            entries = column.take(pa.array(rows)).flatten().to_numpy(zero_copy_only=False).reshape(len(rows), length)
            usable = np.isfinite(entries).all(1)  # a null entry arrives as NaN
            if usable.any():
                steps = np.clip(np.floor(STEPS * entries[usable]), -MOST_STEPS, MOST_STEPS)
                yield rows[usable], steps.astype(np.int64) + OFFSET


def _spread(steps: np.ndarray, fit: Whitening) -> np.ndarray:
    """Exactly ``count`` times the distance of each entry from its dimension's mean."""
    if int(np.abs(steps).max()) * fit.count + max(map(abs, fit.sums)) < 2**63:
        return steps * fit.count - np.array(fit.sums, np.int64)
    return steps.astype(object) * fit.count - np.array(fit.sums, object)


def _squares(spread: np.ndarray) -> list[int | None]:
    """Exact sum of squares of each row, None where it does not fit in a long."""
    if float(np.abs(spread).max()) ** 2 * spread.shape[1] < 2**62:
        return (spread * spread).sum(1).tolist()
    sums = [sum(entry * entry for entry in row) for row in spread.tolist()]
    return [value if value < 2**63 else None for value in sums]


def _totals(vectors: DataFrame) -> Whitening | None:
    """Count and sums of the vectors of the commonest length, the shorter one on ties."""
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[int, int] = {}
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for rows, steps in _vectors(batch):
                wide = int(np.abs(steps).max()) * len(steps) >= 2**63
                length, own = steps.shape[1], (steps.astype(object) if wide else steps).sum(0)
                counts[length] = counts.get(length, 0) + len(rows)
                sums[length] = sums.get(length, 0) + own.astype(object)
        yield pa.RecordBatch.from_arrays(
            [pa.array(list(counts), pa.int32()), pa.array(list(counts.values()), pa.int64()),
             pa.array([[str(value) for value in own] for own in sums.values()], pa.list_(pa.string()))],
            names=["length", "vectors", "sums"])

    parts = settle(vectors.mapInArrow(add, "length int, vectors long, sums array<string>"))
    common = parts.groupBy("length").agg(F.sum("vectors").alias("vectors")).orderBy(F.desc("vectors"), "length").first()
    if common is None:
        return None
    sums = (parts.where(F.col("length") == common["length"]).select(F.posexplode("sums").alias("dimension", "sum"))
            .groupBy("dimension").agg(F.sum(F.col("sum").cast("decimal(38,0)")).alias("sum")).orderBy("dimension").collect())
    return Whitening(common["vectors"], [int(row["sum"]) for row in sums], np.zeros((len(sums), 0)), [])


def _triangle(vectors: DataFrame, rows_of: Callable[[pa.RecordBatch], Iterator[np.ndarray]], width: int) -> np.ndarray:
    """A triangular matrix R such that R'R is the sum of r'r over all rows r, by QR in blocks.

    Each task turns its rows into one triangle; a few tasks stack and reduce those of the
    others, and one reduces what these leave.
    """
    def reduce(blocks: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
        found = np.zeros((0, width))
        for block in blocks:
            found = np.linalg.qr(np.vstack([found, block]), mode="r")
        if len(found):
            yield pa.RecordBatch.from_arrays([pa.array([found.tobytes()], pa.binary())], names=["triangle"])

    def first(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reduce(block for batch in batches for block in rows_of(batch))

    def again(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from reduce(np.frombuffer(triangle.as_py()).reshape(-1, width) for batch in batches for triangle in batch.column(0))

    found = vectors.mapInArrow(first, "triangle binary")
    for tasks in (JOINING_TASKS, 1):
        found = found.repartition(tasks).mapInArrow(again, "triangle binary")
    square = np.zeros((width, width))
    for row in found.collect():  # one row
        rows = np.frombuffer(row["triangle"]).reshape(-1, width)
        square[:len(rows)] = rows
    return square


def _prepared(embeddings: DataFrame) -> DataFrame:
    return embeddings.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))


def fit_whitening(embeddings: DataFrame, components: int = 32) -> Whitening | None:
    """Fit a whitening to all usable vectors; None if there are none.

    Usable are vectors of the commonest length without null or non-finite entries.  Directions
    in which the vectors do not differ, up to rounding, are no components, so there can be
    fewer than asked for.  The driver and single tasks hold matrices of the vectors' length squared.
    """
    vectors = _prepared(embeddings)
    fit = _totals(vectors)
    if fit is None:
        return None
    width = len(fit.sums)
    centred = _triangle(vectors, lambda batch: (
        _spread(steps, fit).astype(float) / fit.count for _, steps in _vectors(batch, width)), width)
    diagonal, above, right = bidiagonalise(centred)
    values = squared_singular_values(diagonal, above)
    kept = values[values > SMALLEST**2 * values[0]][:components]
    if len(kept):
        fit.directions = right @ right_directions(diagonal, above, kept) * np.sqrt(fit.count / kept)
        fit.explained = (kept / values.sum()).tolist()
    return fit


def identity_error(embeddings: DataFrame, fit: Whitening) -> float:
    """How far the covariance of the whitened vectors is from the identity, at its worst entry."""
    size = fit.directions.shape[1]

    def whitened(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
        for _, steps in _vectors(batch, len(fit.sums)):
            rows = _spread(steps, fit).astype(float) / fit.count @ fit.directions
            yield np.hstack([np.ones((len(rows), 1)), rows])

    triangle = _triangle(_prepared(embeddings), whitened, size + 1)
    # The first column stands for the count, so what lies right of and below it is centred.
    centred = triangle[1:, 1:]
    return float(np.abs(centred.T @ centred / fit.count - np.eye(size)).max(initial=0))


def whiten(embeddings: DataFrame, fit: Whitening) -> DataFrame:
    """Whitened components of every usable vector: vec_id, deviation, whitened (array of double).

    ``deviation`` is the exact sum of (count * steps - sum)^2 over the dimensions, null where it
    does not fit in a long.  Other vectors are left out; repeated rows and ids are kept, and
    other columns are ignored.
    """
    def transform(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, steps in _vectors(batch, len(fit.sums)):
                spread = _spread(steps, fit)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("vec_id").take(pa.array(rows)), pa.array(_squares(spread), pa.int64()),
                     pa.array(list(spread.astype(float) / fit.count @ fit.directions), pa.list_(pa.float64()))],
                    names=["vec_id", "deviation", "whitened"])

    return _prepared(embeddings).mapInArrow(transform, "vec_id long, deviation long, whitened array<double>")


def whitening_report(embeddings: DataFrame, components: int = 32) -> DataFrame:
    """One row per usable vector and component, with the fit's own figures.

    Returns vec_id, component (from 1, by falling variance), n (vectors fitted), deviation,
    whitened, explained and identity_error.  A table without usable vectors, or of equal ones,
    gives no rows.
    """
    fit = fit_whitening(embeddings, components) or Whitening(0, [0], np.zeros((1, 0)), [])
    error = identity_error(embeddings, fit) if fit.explained else 0.0
    rows = whiten(embeddings, fit) if fit.explained else whiten(embeddings.limit(0), fit)
    explained = F.array(*map(F.lit, fit.explained)).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("place", "whitened")).select(
        "vec_id", (F.col("place") + 1).alias("component"), F.lit(fit.count).cast("long").alias("n"), "deviation", "whitened",
        F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"))
