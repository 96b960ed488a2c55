"""Exact search for the vectors with the largest inner products, by KD-trees."""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fieldpulse.llm.near_vectors import matrix, usable
from fieldpulse.llm.tables import saved

#: Vectors of one tree, of one leaf, and queries that go through a tree together.
SHARD, LEAF, BLOCK = 20_000, 256, 512


def tree(ids: np.ndarray, points: np.ndarray) -> dict[str, np.ndarray]:
    """A KD-tree: nodes split at the median of their widest side down to leaves.

    Points are put in the order of the leaves. Of each node it has the tight
    bounding box (low, high), the range of points, and the first of its two
    children, 0 for a leaf.
    """
    order, spans, child, k = np.arange(len(ids)), [(0, len(ids))], [0], 0
    low, high = [], []
    while k < len(spans):
        start, end = spans[k]
        own = points[order[start:end]]
        low.append(own.min(axis=0))
        high.append(own.max(axis=0))
        side = int(np.argmax(high[-1] - low[-1]))
        if end - start > LEAF and high[-1][side] > low[-1][side]:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(own[:, side], middle)]
            child[k] = len(spans)
            spans += [(start, start + middle), (start + middle, end)]
            child += [0, 0]
        k += 1
    return {"ids": ids[order], "points": points[order].astype(np.float64), "low": np.array(low), "high": np.array(high),
            "spans": np.array(spans), "child": np.array(child)}


def search(t: dict[str, np.ndarray], ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """Ids and scores of each query's ``k`` best points, ties to smaller ids.

    ``floor`` is the k-th score known from other trees. Nodes are taken by the
    largest score that their box allows, until that is below the k-th so far.
    """
    bounds = np.maximum(queries, 0) @ t["high"].T + np.minimum(queries, 0) @ t["low"].T
    spans, child, found = t["spans"].tolist(), t["child"].tolist(), []
    for own, query, bound, least in zip(ids.tolist(), queries, bounds.tolist(), floor.tolist()):
        names, scores, heap = np.zeros(0, np.int64), np.zeros(0), [(-bound[0], 0)]
        while heap and -heap[0][0] >= least:
            node = heapq.heappop(heap)[1]
            if child[node]:
                for c in (child[node], child[node] + 1):
                    if bound[c] >= least:
                        heapq.heappush(heap, (-bound[c], c))
                continue
            i, j = spans[node]
            new = t["points"][i:j] @ query
            good = np.flatnonzero((new >= least) & (t["ids"][i:j] != own))
            if len(good):
                names, scores = np.concatenate([names, t["ids"][i:j][good]]), np.concatenate([scores, new[good]])
                best = np.lexsort((names, -scores))[:k]
                names, scores = names[best], scores[best]
                if len(names) == k:
                    least = max(least, scores[-1])
        found.append((names, scores))
    return found


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: int = 256, id_column: str = "vec_id",
                    vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other rows with the largest inner product for each row where ``is_query`` holds.

    Components x count as floor(scale * x), so scores are whole and exact up to
    2**53. Returns query_id, rank (from 1), vec_id and score; equal scores go to
    the smaller id. Vectors that are null, empty or hold a null or a value that
    is not finite take no part. Rows that repeat id and vector count once, and a
    row never finds its own id. A shorter vector counts as padded with zeros.
    Other columns are not read.
    """
    rows = saved(
        vectors.select(F.col(id_column).cast("long").alias("id"), F.col(vector_column).cast("array<double>").alias("vector"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where(F.col("id").isNotNull() & usable(F.col("vector"))).dropDuplicates(["id", "vector"]))
    total, asked, width = rows.agg(F.count("*"), F.count_if("is_query"), F.coalesce(F.max(F.size("vector")), F.lit(1))).first()
    shards, parts = -(-total // SHARD) or 1, -(-asked // BLOCK) or 1

    def whole(column: pa.Array) -> np.ndarray:
        return np.floor(matrix(column, width) * scale)

    def plant(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        made = tree(group["id"].to_numpy(), whole(group["vector"].combine_chunks()))
        return pa.table({"shard": group["shard"][:1], "tree": pa.array([pickle.dumps(made)], pa.binary())})

    def gather(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        ids = group["id"].to_numpy()
        return pa.table({"part": group["part"][:1], "ids": pa.array([ids.tobytes()], pa.binary()),
                         "queries": pa.array([whole(group["vector"].combine_chunks()).tobytes()], pa.binary()),
                         "floor": pa.array([np.full(len(ids), -np.inf).tobytes()], pa.binary())})

    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, grown = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                shard, part, ids, queries, floor = (batch.column(c)[row].as_py() for c in ("shard", "part", "ids", "queries", "floor"))
                if shard != at:
                    at, grown = shard, pickle.loads(batch.column("tree")[row].as_py())
                ids = np.frombuffer(ids, np.int64)
                found = search(grown, ids, np.frombuffer(queries).reshape(len(ids), -1), np.frombuffer(floor), k)
                yield pa.record_batch({
                    "part": np.full(sum(len(x) for x, _ in found), part, np.int64),
                    "query_id": np.repeat(ids, [len(x) for x, _ in found]), "row": np.repeat(np.arange(len(ids)), [len(x) for x, _ in found]),
                    "vec_id": np.concatenate([x for x, _ in found]), "score": np.concatenate([y for _, y in found]).astype(np.int64)})

    def raised(key: tuple, left: pa.Table, right: pa.Table) -> pa.Table:
        """Queries with the k-th score of their first tree."""
        floor = np.frombuffer(left["floor"][0].as_py()).copy()
        row, score = right["row"].to_numpy(), right["score"].to_numpy()
        full = np.bincount(row, minlength=len(floor)) >= k
        least = np.full(len(floor), np.inf)
        np.minimum.at(least, row, score)
        floor[full] = least[full]
        return left.set_column(left.schema.get_field_index("floor"), "floor", pa.array([floor.tobytes()], pa.binary()))

    found = "part long, query_id long, row long, vec_id long, score long"
    kind = "part long, ids binary, queries binary, floor binary"
    trees = saved(rows.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards))).select("shard", "id", "vector")
                  .groupBy("shard").applyInArrow(plant, "shard long, tree binary"))
    blocks = saved(rows.where("is_query").withColumn("part", F.pmod(F.xxhash64("vector", "id"), F.lit(parts))).select("part", "id", "vector")
                   .groupBy("part").applyInArrow(gather, kind))
    home = F.pmod("part", F.lit(shards))
    first = saved(blocks.withColumn("shard", home).join(trees, "shard").mapInArrow(look, found))
    known = blocks.groupBy("part").cogroup(first.groupBy("part")).applyInArrow(raised, kind)
    others = known.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1)).cast("array<long>"))).where(F.col("shard") != home)
    rest = others.join(trees, "shard").mapInArrow(look, found)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return first.union(rest).select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").where(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest others of every fiftieth embedding, among all."""
    return nearest_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"), F.col("vec_id") % 50 == 0)
