"""Clusters of vectors around centroids, in exact integers, with zone maps along a space-filling curve.

Vectors are sorted along a Hilbert curve and stored in blocks, each with the smallest and largest
value of every component: its box. For two centroids the difference of the squared distances is
linear, so its smallest value over a box is known at once. A centroid that is further than another
from every place in the box is no candidate there. A block's vectors are compared with its
candidates only, all at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.llm.storage import stored

BLOCK = 128
# Components stay below this number, so that float64 products and their sums are exact.
LARGEST = 1 << 22
# The curve runs through the similarities to so many start centroids, in so many bits each.
_AXES, _BITS = 8, 7


def curve_positions(places: np.ndarray, bits: int) -> np.ndarray:
    """Where each row of ``places`` (integers below ``2 ** bits``) lies on the Hilbert curve through their space.

    From the highest bit down, a cube's halves tell how the smaller cubes in it are mirrored and
    turned; the bits of a position are then the Gray code of the halves taken.
    """
    axes = [column.astype(np.int64) for column in places.T]
    for bit in range(bits - 1, 0, -1):
        below = (1 << bit) - 1
        for axis in range(len(axes)):
            upper = axes[axis] >> bit & 1 == 1
            swapped = np.where(upper, 0, (axes[0] ^ axes[axis]) & below)
            axes[0] = axes[0] ^ np.where(upper, below, swapped)
            axes[axis] = axes[axis] ^ swapped
    position = np.zeros(len(places), np.int64)
    odd = np.zeros(len(places), np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            odd = odd ^ (axis >> bit & 1)
            position = position << 1 | odd
    return position


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """The numbers of the centroids that can be the nearest one to a vector between ``low`` and ``high``."""
    best = ((centroids - (low + high) / 2) ** 2).sum(axis=1).argmin()
    towards = centroids - centroids[best]
    furthest = np.where(towards > 0, towards * high, towards * low).sum(axis=1)
    return np.flatnonzero((centroids ** 2).sum(axis=1) - (centroids[best] ** 2).sum() <= 2 * furthest)


def _points(vectors: DataFrame, key: str, vector: str, size: int, scale: int) -> DataFrame:
    """``(key, point)``: the components of usable vectors as 32-bit integers."""
    rows = vectors.select(key, F.col(vector).cast("array<double>").alias("vector"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            batch = batch.filter(pa.compute.equal(pa.compute.list_value_length(batch["vector"]), size))
            values = batch["vector"].flatten().fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, size)
            with np.errstate(invalid="ignore", over="ignore"):
                values = np.floor(values * scale)
            usable = (np.abs(values) < LARGEST).all(axis=1)
            points = values[usable].astype("<i4")
            yield pa.RecordBatch.from_arrays([batch[key].filter(pa.array(usable)), pa.array(map(bytes, points), pa.binary())], [key, "point"])

    return rows.mapInArrow(run, f"`{key}` {rows.schema[key].dataType.simpleString()}, point binary")


def _matrix(points: pa.Array, size: int) -> np.ndarray:
    return np.frombuffer(b"".join(points.to_pylist()), "<i4").reshape(-1, size).astype(np.float64)


def _blocks(points: DataFrame, key: str, start: np.ndarray) -> DataFrame:
    """``(keys, points, low, high)``: runs of ``BLOCK`` vectors along the curve, with their boxes."""
    size = start.shape[1]
    axes = start[:_AXES] / np.maximum((start[:_AXES] ** 2).sum(axis=1, keepdims=True), 1)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = np.clip((_matrix(batch["point"], size) @ axes.T + 1) / 3, 0, 1)
            positions = curve_positions((near * ((1 << _BITS) - 1)).astype(np.int64), _BITS)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(positions)], [*batch.schema.names, "position"])

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matrix = _matrix(batch["point"], size)
            rows = []
            for begin in range(0, len(matrix), BLOCK):
                part = matrix[begin:begin + BLOCK].astype("<i4")
                rows.append({"keys": batch[key][begin:begin + BLOCK].to_pylist(), "points": part.tobytes(),
                             "low": part.min(axis=0).tobytes(), "high": part.max(axis=0).tobytes()})
            yield pa.RecordBatch.from_pylist(rows, schema=pa.schema({"keys": pa.list_(batch[key].type), "points": pa.binary(), "low": pa.binary(), "high": pa.binary()}))

    kind = points.schema[key].dataType.simpleString()
    # Equal vectors share a position; the hash of the key deals them to several partitions.
    placed = points.mapInArrow(place, f"`{key}` {kind}, point binary, position long")
    placed = placed.repartitionByRange("position", F.xxhash64(key)).sortWithinPartitions("position")
    return placed.mapInArrow(build, f"keys array<{kind}>, points binary, low binary, high binary")


def _nearest(batch: pa.RecordBatch, centroids: np.ndarray) -> Iterator[tuple[pa.Scalar, np.ndarray, np.ndarray, np.ndarray]]:
    """For each block: its keys, its vectors, their nearest centroids and the squared distances to these."""
    size = centroids.shape[1]
    for k in range(len(batch)):
        low, high, points = (np.frombuffer(batch[c][k].as_buffer(), "<i4").reshape(-1, size).astype(np.float64) for c in ("low", "high", "points"))
        near = candidates(low[0], high[0], centroids)
        away = (centroids[near] ** 2).sum(axis=1) - 2 * points @ centroids[near].T
        nearest = away.argmin(axis=1)
        yield batch["keys"][k], points, near[nearest], away[np.arange(len(points)), nearest] + (points ** 2).sum(axis=1)


def _totals(blocks: DataFrame, centroids: np.ndarray) -> list:
    """For each centroid with vectors: their number, the sum of their distances and those of their components."""
    count, size = centroids.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((count, size + 2), np.int64)
        for batch in batches:
            for _, points, nearest, distances in _nearest(batch, centroids):
                np.add.at(totals, nearest, np.column_stack([np.ones(len(points)), distances, points]).astype(np.int64))
        clusters = np.flatnonzero(totals[:, 0])
        yield pa.RecordBatch.from_arrays([pa.array(clusters), *map(pa.array, totals[clusters].T)], names)

    names = ["cluster", "n", "inertia", *(f"c{i}" for i in range(size))]
    partial = blocks.mapInArrow(run, ", ".join(f"{c} long" for c in names))
    return partial.groupBy("cluster").agg(*(F.sum(c).alias(c) for c in names[1:])).collect()


def cluster(vectors: DataFrame, count: int = 16, rounds: int = 3, size: int = 64, scale: int = 64, seed: int = 1,
            key: str = "vec_id", vector: str = "embedding") -> tuple[DataFrame, DataFrame]:
    """Assign vectors to the nearest of ``count`` centroids that ``rounds`` rounds have moved to the means.

    Each component x counts as the integer ``floor(scale * x)``. Centroids start as the vectors whose
    SHA-256 of ``seed:key`` is smallest and move to ``floor(sum / count)`` of their vectors; one
    without vectors stays. Of equally near centroids the first wins.

    Returns ``(key, cluster, distance)`` with squared distances, and ``(cluster, n, inertia,
    centroid)`` for the centroids. Vectors that are null, of another size or hold a null, NaN or
    infinite component are left out, as are those beyond 2 ** 22 after scaling, whose distances
    would not be exact. Repeated keys keep a row each, and null keys start no centroid before others.
    With fewer vectors than ``count`` there are fewer centroids.
    """
    points = _points(vectors, key, vector, size, scale)
    chance = F.sha2(F.concat(F.lit(f"{seed}:"), F.col(key).cast("string")), 256)
    first = points.orderBy(chance.asc_nulls_last(), "point").limit(count).collect()
    centroids = np.array([np.frombuffer(r["point"], "<i4") for r in first], np.float64).reshape(-1, size)
    spark, kind = vectors.sparkSession, points.schema[key].dataType.simpleString()
    about = "cluster int, n long, inertia long, centroid array<long>"
    if not first:
        return spark.createDataFrame([], f"`{key}` {kind}, cluster int, distance long"), spark.createDataFrame([], about)
    blocks = stored(_blocks(points, key, centroids), "vector-blocks")
    for _ in range(rounds):
        for total in _totals(blocks, centroids):
            centroids[total["cluster"]] = [s // total["n"] for s in total[3:]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = list(_nearest(batch, centroids))
            if found:
                columns = [np.concatenate([f[k] for f in found]) for k in (2, 3)]
                yield pa.RecordBatch.from_arrays([batch["keys"].flatten(), pa.array(columns[0], pa.int32()), pa.array(columns[1].astype(np.int64))], [key, "cluster", "distance"])

    last = {t["cluster"]: t for t in _totals(blocks, centroids)}
    rows = [(k, last[k]["n"] if k in last else 0, last[k]["inertia"] if k in last else 0, list(map(int, c))) for k, c in enumerate(centroids)]
    return blocks.mapInArrow(assign, f"`{key}` {kind}, cluster int, distance long"), spark.createDataFrame(rows, about)
