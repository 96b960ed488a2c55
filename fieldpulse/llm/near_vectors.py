"""Near-duplicate vectors, retrieved by the reference points that they are nearest to.

Each vector is described by its nearest pivots. Vectors that share two of them
meet in an inverted list, where cosines decide; other pairs are never compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.tables import components, in_cells, saved

#: Reference points, chosen from four times as many vectors, the first by a hash.
PIVOTS = 256
#: Pivots with a larger cosine would split a group of near-duplicates between them.
APART = 0.7
#: Nearest pivots that describe a vector.
NEAREST = 6
#: Vectors of an inverted list that a task compares at a time.
GROUP = 1024


def usable(vector: Column) -> Column:
    """Whether a vector is there and holds neither nulls nor values that are not finite."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & (F.size(vector) > 0), F.lit(False))


def matrix(column: pa.Array, width: int) -> np.ndarray:
    """A column of number lists as rows; shorter lists end in zeros."""
    flat, size = column.flatten().to_numpy(zero_copy_only=False), np.diff(column.offsets.to_numpy())
    out = np.zeros((len(column), width))
    out[np.arange(width) < size[:, None]] = flat
    return out


def _compare(least: float):
    """Links of vectors in each cell: rows of node and n count a vector's links
    that no earlier list has counted, rows of node and other connect vectors."""

    def cell(node: np.ndarray, key: int, side: np.ndarray, copies: np.ndarray, near: np.ndarray, unit: np.ndarray) -> pa.RecordBatch:
        linked = unit @ unit.T >= least
        linked &= (side[:, None] == 0) | (side[:, None] != side)
        np.fill_diagonal(linked, False)
        a, b = np.nonzero(linked)
        links = np.zeros(len(node), np.int64)
        for at in range(0, len(a), 100_000):
            u, v = a[at:at + 100_000], b[at:at + 100_000]
            # The two first pivots that both have name the list in which the pair counts.
            both = np.where((near[u][:, :, None] == near[v][:, None, :]).any(axis=2), near[u], PIVOTS)
            both.sort(axis=1)
            # With a single pivot there is one list, and all pairs count in it.
            here = both[:, 0] * PIVOTS + both[:, min(1, both.shape[1] - 1)] == key
            links += np.bincount(u[here], copies[v[here]], len(node)).astype(np.int64)
        label = np.arange(len(node))
        while True:
            new = label.copy()
            np.minimum.at(new, a, label[b])
            new = new[new]
            if (new == label).all():
                break
            label = new
        some = np.flatnonzero(links)
        tied = np.flatnonzero(label != np.arange(len(node)))
        return pa.record_batch({"node": np.concatenate([node[some], node[tied]]),
                                "other": pa.array([None] * len(some) + node[label[tied]].tolist(), pa.int64()),
                                "n": np.concatenate([links[some], np.zeros(len(tied), np.int64)])})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = [batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "cell", "node", "side", "copies")]
            rows += [np.frombuffer(b"".join(batch.column(c).to_pylist()), kind).reshape(batch.num_rows, -1)
                     for c, kind in (("near", np.int64), ("unit", np.float64))]
            if rest:
                rows = [np.concatenate(x) for x in zip(rest, rows)]
            new = np.flatnonzero((np.diff(rows[0]) != 0) | (np.diff(rows[1]) != 0)) + 1
            ends = np.concatenate([[0], new])
            for i, j in zip(ends, ends[1:]):
                if j - i > 1:
                    yield cell(rows[2][i:j], rows[0][i], *(x[i:j] for x in rows[3:]))
            rest = [x[ends[-1]:] for x in rows]
        if rest and len(rest[0]) > 1:
            yield cell(rest[2], rest[0][0], *rest[3:])

    return run


def near_vectors(vectors: DataFrame, id_column: str = "vec_id", vector_column: str = "embedding", least: float = 0.95) -> DataFrame:
    """Link vectors whose cosine is at least ``least`` and group them by links.

    Returns a row for each input row: its id, n_links (other rows linked
    directly), component_id (the smallest id that links reach) and kept (whether
    that is its own id). A vector that is null, empty, zero or holds a null or a
    value that is not finite links with nothing. Equal vectors are compared once
    and all count; a shorter vector counts as padded with zeros. Links are exact
    where found; a pair with no two nearest pivots in common is missed. Other
    columns are not read.
    """
    vector = F.col("vector")
    rows = vectors.select(F.col(id_column).alias("id"), F.col(vector_column).cast("array<double>").alias("vector")).withColumn(
        "node", F.when(usable(vector) & F.exists(vector, lambda x: x != 0), F.xxhash64("vector")))
    copies = saved(rows.where("node is not null").groupBy("node").agg(F.count("*").alias("copies"), F.first("vector").alias("vector")))
    width = copies.agg(F.coalesce(F.max(F.size("vector")), F.lit(1))).first()[0]
    chosen = copies.orderBy(F.xxhash64("node"), "node").limit(4 * PIVOTS).select("vector").toArrow()["vector"].combine_chunks()
    shared = vectors.sparkSession.sparkContext.broadcast(_pivots(unit_rows(matrix(chosen, width))))

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            unit = unit_rows(matrix(batch.column("vector"), width))
            near = np.sort(np.argsort(-(unit @ shared.value.T), axis=1, kind="stable")[:, :NEAREST], axis=1)
            i, j = np.triu_indices(near.shape[1], 1) if near.shape[1] > 1 else (np.zeros(1, int), np.zeros(1, int))
            yield pa.record_batch({
                "node": batch.column("node"), "copies": batch.column("copies"),
                "lists": pa.array((near[:, i] * PIVOTS + near[:, j]).tolist(), pa.list_(pa.int64())),
                "near": pa.array([x.tobytes() for x in near], pa.binary()), "unit": pa.array([x.tobytes() for x in unit], pa.binary())})

    described = saved(copies.mapInArrow(describe, "node long, copies long, lists array<long>, near binary, unit binary"))
    posted = described.select("node", "copies", "near", "unit", F.explode("lists").alias("group"))
    sizes = described.select(F.explode("lists").alias("group")).groupBy("group").agg(F.ceil(F.count("*") / GROUP).cast("int").alias("parts"), F.count("*").alias("k"))
    found = saved(in_cells(posted.join(F.broadcast(sizes.where("k > 1").drop("k")), "group")).mapInArrow(
        _compare(least), "node long, other long, n long"))
    links = found.where("other is null").groupBy("node").agg(F.sum("n").alias("links"))
    roots = components(found.where("other is not null").select(F.col("node").alias("a"), F.col("other").alias("b")))
    placed = (rows.select("id", "node").join(copies.select("node", "copies"), "node", "left").join(links, "node", "left")
              .join(roots, "node", "left").withColumn("root", F.coalesce("root", "node")))
    first = placed.where("node is not null").groupBy("root").agg(F.min("id").alias("first"))
    return placed.join(first, "root", "left").select(
        F.col("id").alias(id_column), (F.coalesce("links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1).alias("n_links"),
        F.coalesce("first", "id").alias("component_id")).withColumn("kept", F.coalesce(F.col(id_column) == F.col("component_id"), F.lit(True)))


def _pivots(sample: np.ndarray) -> np.ndarray:
    """Vectors of the sample that lie apart from each other.

    With no more of them than describe a vector, all vectors would meet in every
    list; one pivot then gives one list, in which each pair is compared once.
    """
    kept: list[int] = []
    for i, near in enumerate(sample @ sample.T):
        if len(kept) < PIVOTS and (near[kept] < APART).all():
            kept.append(i)
    return sample[kept if len(kept) > NEAREST else kept[:1]]


def unit_rows(rows: np.ndarray) -> np.ndarray:
    """Rows scaled to length one, without overflow of their squares."""
    rows = rows / np.abs(rows).max(axis=1, keepdims=True, initial=1e-300)
    return rows / np.sqrt((rows * rows).sum(axis=1, keepdims=True))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Links and groups of all embeddings with cosines from 0.95."""
    return near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))
