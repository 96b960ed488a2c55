"""Clusters of vectors around centroids, with bounds that spare most distances.

Vectors are laid on an integer grid and kept in blocks. In a block, each cluster
has a heap of its vectors, ordered by how much nearer their own centroid is than
the second nearest. Centroids that move eat into these gaps; what they have
moved so far is one number for a cluster, so that a round looks at the top of
each heap, pops the vectors whose gap is used up and compares only those with
all centroids. All sums are of integers, so results are exact and don't depend
on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.near_vectors import matrix, usable
from fieldpulse.llm.tables import saved

#: Grid components from here on would let squared distances outgrow a long.
LARGEST = 1 << 27

BLOCK = "ids array<long>, grid binary, width int, heaps array<struct<gaps:binary,rows:binary>>, moved array<struct<slot:int,n:long>>"

#: For each cluster the gaps of its vectors, in heap order, and their rows in the block.
Heaps = list[tuple[np.ndarray, np.ndarray]]


def _squared(grid: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Exact squared distances of all rows from all centroids."""
    peak = max(int(np.abs(grid).max(initial=0)), int(np.abs(centres).max(initial=0)))
    if grid.shape[1] * 4 * peak * peak < 1 << 53:  # floats hold such integers exactly
        x, c = grid.astype(np.float64), centres.astype(np.float64)
        return ((x * x).sum(axis=1)[:, None] - 2 * (x @ c.T) + (c * c).sum(axis=1)).astype(np.int64)
    return np.stack([((grid.astype(np.int64) - c) ** 2).sum(axis=1) for c in centres], axis=1)


def _nearest(grid: np.ndarray, centres: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each row's nearest centroid, the first of equals, and its gap to the second
    nearest, a little less for rounding."""
    far = _squared(grid, centres)
    own = far.argmin(axis=1)
    if len(centres) == 1:
        return own, np.full(len(grid), np.inf)
    near, second = np.sqrt(np.partition(far, 1, axis=1)[:, :2].astype(np.float64)).T
    return own, second - near - 1e-12 * (second + near)


def _reassign(grid: np.ndarray, heaps: Heaps, centres: np.ndarray, drift: np.ndarray) -> tuple[Heaps, np.ndarray]:
    """Pop the vectors whose gap their cluster's drift has used up, and place them anew.

    Returns the heaps and what each centroid's sums and count (last) gain.
    """
    opened: dict[int, list[tuple[float, int]]] = {}
    popped, before = [], []

    def heap(a: int) -> list[tuple[float, int]]:
        if a not in opened:
            opened[a] = list(zip(*(x.tolist() for x in heaps[a])))
        return opened[a]

    for a, (gaps, _) in enumerate(heaps):
        if len(gaps) and gaps[0] <= drift[a]:
            while heap(a) and heap(a)[0][0] <= drift[a]:
                popped.append(heapq.heappop(heap(a))[1])
                before.append(a)
    gained = np.zeros((len(centres), grid.shape[1] + 1), np.int64)
    if popped:
        rows, was = np.array(popped), np.array(before)
        now, gap = _nearest(grid[rows], centres)
        for row, a, x in zip(popped, now.tolist(), (gap + drift[now]).tolist()):
            heapq.heappush(heap(a), (x, row))
        left = now != was
        _add(gained, grid[rows[left]], now[left], 1)
        _add(gained, grid[rows[left]], was[left], -1)
    return [_arrays(opened[a]) if a in opened else x for a, x in enumerate(heaps)], gained


def _arrays(heap: list[tuple[float, int]]) -> tuple[np.ndarray, np.ndarray]:
    return np.array([x for x, _ in heap], np.float64), np.array([row for _, row in heap], np.int32)


def _add(sums: np.ndarray, grid: np.ndarray, cluster: np.ndarray, sign: int) -> None:
    """Add rows, and how many they are, to the sums of their clusters."""
    for a in np.unique(cluster):
        own = grid[cluster == a]
        sums[a] += sign * np.append(own.sum(axis=0, dtype=np.int64), len(own))


def _block(ids: pa.Array, grid: np.ndarray, heaps: Heaps, gained: np.ndarray) -> pa.RecordBatch:
    """One row of the table of blocks."""
    slots = np.flatnonzero(gained)
    row = {
        "ids": ids.to_pylist(), "grid": grid.tobytes(), "width": grid.itemsize,
        "heaps": [{"gaps": gaps.tobytes(), "rows": rows.tobytes()} for gaps, rows in heaps],
        "moved": [{"slot": s, "n": n} for s, n in zip(slots.tolist(), gained.ravel()[slots].tolist())],
    }
    kinds = pa.schema([
        ("ids", pa.list_(pa.int64())), ("grid", pa.binary()), ("width", pa.int32()),
        ("heaps", pa.list_(pa.struct([("gaps", pa.binary()), ("rows", pa.binary())]))),
        ("moved", pa.list_(pa.struct([("slot", pa.int32()), ("n", pa.int64())])))])
    return pa.RecordBatch.from_pylist([row], schema=kinds)


def _blocks(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.Array, np.ndarray, Heaps]]:
    """Ids, grid and heaps of the blocks in a table of them."""
    for batch in batches:
        for i in range(batch.num_rows):
            width, heaps = batch.column("width")[i].as_py(), batch.column("heaps")[i].as_py()
            grid = np.frombuffer(batch.column("grid")[i].as_py(), f"i{width}").reshape(-1, size)
            yield batch.column("ids")[i].values, grid, [
                (np.frombuffer(h["gaps"], np.float64), np.frombuffer(h["rows"], np.int32)) for h in heaps]


def clustered(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", size: int = 64,
              clusters: int = 16, rounds: int = 3, scale: int = 64, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids, after ``rounds`` of moving these.

    Components x become integers floor(scale * x). The first centroids are the
    vectors whose ids have the smallest hashes with ``seed``; in each round a
    centroid moves to the floored mean of its vectors, and one without vectors
    stays. Ties go to the smaller cluster number. Returns id, cluster, distance
    (squared, on the grid), cluster_inertia and inertia (distances summed over the
    cluster and over all) and centroid_sha256 (of the centroid's components,
    joined by commas).

    Vectors take no part if they are null, have another size than ``size``, hold
    a null or a value that is not finite, or reach 2**27 on the grid. Rows that
    repeat count each for itself; a null id starts a centroid only if there are
    too few others. With fewer vectors than ``clusters`` there are as many
    centroids as vectors; without any, no rows. Other columns are not read.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).where(
        usable(vector) & (F.size(vector) == size) & F.forall(vector, lambda x: F.abs(x) < LARGEST / scale))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(order.asc_nulls_last(), "vector").limit(clusters).select("vector").collect()
    chosen = np.floor(np.array([r.vector for r in first]).reshape(-1, size) * scale).astype(np.int64)

    def start(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            grid = np.floor(matrix(batch.column("vector"), size) * scale).astype(np.int64)
            peak = int(np.abs(grid).max())
            grid = grid.astype(np.int8 if peak < 1 << 7 else np.int16 if peak < 1 << 15 else np.int32)
            own, gap = _nearest(grid, chosen)
            gained = np.zeros((len(chosen), size + 1), np.int64)
            _add(gained, grid, own, 1)
            rank = np.argsort(gap, kind="stable")  # what is sorted is a heap
            heaps = [(gap[some], some.astype(np.int32)) for a in range(len(chosen)) for some in [rank[own[rank] == a]]]
            yield _block(batch.column("id"), grid, heaps, gained)

    blocks = saved(rows.mapInArrow(start, BLOCK))
    centres, drift, sums = chosen, np.zeros(len(chosen)), np.zeros(len(chosen) * (size + 1), object)
    for done in range(rounds):
        for r in blocks.select(F.explode("moved").alias("m")).groupBy("m.slot").agg(F.sum("m.n").alias("n")).collect():
            sums[r.slot] += r.n
        moved = np.array([[x // s[-1] for x in s[:-1]] if s[-1] else c for s, c in zip(sums.reshape(-1, size + 1), centres)], np.int64).reshape(-1, size)
        step = np.sqrt(((moved - centres) ** 2).sum(axis=1)) * (1 + 1e-12)
        # A vector's own centroid moves away by its step, others come nearer by the largest of theirs.
        drift = drift + step + [np.delete(step, a).max(initial=0) for a in range(len(step))]
        centres = moved
        if done < rounds - 1:
            blocks = saved(blocks.mapInArrow(_round(centres, drift), BLOCK))

    placed = saved(blocks.mapInArrow(_measured(centres, drift), "id long, cluster int, distance long"))
    inertia = {r.cluster: r.n for r in placed.groupBy("cluster").agg(F.sum("distance").alias("n")).collect()}
    codes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres.tolist()]
    about = F.array(*(F.struct(F.lit(inertia.get(a, 0)).cast("long").alias("inertia"), F.lit(code).alias("code")) for a, code in enumerate(codes or [""])))
    return placed.select(
        F.col("id").alias(id_column), "cluster", "distance", about[F.col("cluster")]["inertia"].alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"), about[F.col("cluster")]["code"].alias("centroid_sha256"))


def _round(centres: np.ndarray, drift: np.ndarray):
    """Reassign vectors in each block."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grid, heaps in _blocks(batches, centres.shape[1]):
            yield _block(ids, grid, *_reassign(grid, heaps, centres, drift))

    return run


def _measured(centres: np.ndarray, drift: np.ndarray):
    """Reassign vectors a last time and measure how far they are from their centroids."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, grid, heaps in _blocks(batches, centres.shape[1]):
            heaps, _ = _reassign(grid, heaps, centres, drift)
            own, far = np.zeros(len(grid), np.int32), np.zeros(len(grid), np.int64)
            for a, (_, rows) in enumerate(heaps):
                own[rows], far[rows] = a, _squared(grid[rows], centres[a:a + 1])[:, 0]
            yield pa.record_batch({"id": ids, "cluster": own, "distance": far})

    return run


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """All embeddings of 64 components in 16 clusters."""
    return clustered(spark.read.parquet(f"{folder}/embeddings.parquet"))
