"""Near-duplicate texts: a Jaccard join over word n-grams with parity sketches.

The n-grams of a text toggle bits of a sketch, so the Hamming distance of two
sketches never exceeds the symmetric difference of their n-gram sets. Texts of
similar size share a sketch layout with one segment more than the difference
that a link allows, so linked texts agree in at least one whole segment. Texts
that share a segment are compared by a folded sketch first and by their full
n-gram sets last: no link is missed and none is guessed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.blocks import blocks, scramble, shingles, words
from fieldpulse.llm.tables import all_columns_kept, components, in_cells, lean, saved, small, with_repeated_keys

#: Each size band reaches from one size to this many times it.
BAND = 1.5
#: Words of 64 bits in the folded sketch. It tells texts of up to some 5,000 n-grams apart.
FOLD = 32
#: Texts of one group that a task compares with each other at a time.
GROUP = 4096
#: N-grams that the texts of such a block may have together.
GROUP_GRAMS = 2_000_000


def _allowed(total: np.ndarray | int, percent: int):
    """The largest symmetric difference of two linked sets with ``total`` members together."""
    return total * (100 - percent) // (100 + percent)


def _segments(grams: np.ndarray, count: int) -> np.ndarray:
    """The sketch of ``count`` segments of 64 parity bits; ``grams`` are sorted."""
    sketch = np.zeros(count, np.uint64)
    if len(grams):
        place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
        first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        sketch[place[first]] = np.bitwise_xor.reduceat(np.uint64(1) << (grams & np.uint64(63)), first)
    return sketch


def _segment_codes(grams: np.ndarray, count: int) -> np.ndarray:
    """Codes of ``count`` segments with 2**32 parity bits each, so many that single
    n-grams of unrelated texts don't meet in one: the codes of the bits that are
    set, all combined. ``grams`` are sorted."""
    codes = np.zeros(count, np.uint64)
    place = ((grams >> np.uint64(32)) * np.uint64(count)) >> np.uint64(32)
    first = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    codes[place[first]] = np.bitwise_xor.reduceat(scramble((grams & np.uint64(0xFFFFFFFF)) + np.uint64(1)), first)
    return codes


def _keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """A key for each segment in the text's own band and in those bands above
    that hold partners within the allowed difference.

    Linked texts agree in all segments but those that their difference can reach.
    Where a text has fewer empty segments than that, one that agrees is not empty,
    and the empty ones, which unrelated texts share, give no keys.
    """
    n = len(grams)
    band = own = int(np.log(n) / np.log(BAND) + 1e-9)
    keys = []
    while band == own or n * 100 >= percent * int(BAND**band):
        different = _allowed(2 * int(BAND ** (band + 1)) + 2, percent)
        codes = _segment_codes(grams, different + different // 20 + 3)
        agree = len(codes) - min(different, _allowed(n + n * 100 // percent, percent))
        label = np.arange(len(codes), dtype=np.uint64) + np.uint64(band << 40)
        some = codes != 0 if np.count_nonzero(codes == 0) < agree else slice(None)
        keys.append(scramble(scramble(label) ^ codes)[some])
        band += 1
    return np.unique(np.concatenate(keys))


def _set_code(grams: np.ndarray) -> int:
    """One code for the whole set, equal for equal sets."""
    total = np.add.reduce(scramble(grams), dtype=np.uint64) if len(grams) else np.uint64(0)
    return int(scramble(np.array([total + np.uint64(len(grams))], np.uint64)).view(np.int64)[0])


def _sketch(size: int, percent: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """For rows of id, text and row_code: id, row_code, n (distinct n-grams), node
    (a code of the n-gram set, null without n-grams), keys, their number, and fold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in blocks(batch.column("text")):
                found, of = (w := words(block)).code, w.of
                n, node, keys, fold = [], [], [], []
                for i in range(len(of) - 1):
                    grams = shingles(found[of[i]:of[i + 1]], size)
                    n.append(len(grams))
                    node.append(_set_code(grams) if len(grams) else None)
                    keys.append(_keys(grams, percent).view(np.int64) if len(grams) else np.zeros(0, np.int64))
                    fold.append(_segments(grams, FOLD).tobytes())
                rows = batch.slice(block.first, block.last - block.first)
                ends = np.concatenate([[0], np.cumsum([len(k) for k in keys])])
                yield pa.record_batch({
                    "id": rows.column("id"), "row_code": rows.column("row_code"), "n": pa.array(n, pa.int64()),
                    "node": pa.array(node, pa.int64()),
                    "keys": pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(keys))),
                    "n_keys": np.diff(ends), "fold": pa.array(fold, pa.binary()),
                })

    return run


SKETCHED = "id long, row_code long, n long, node long, keys array<long>, n_keys long, fold binary"


def _close(rows: dict[str, np.ndarray], percent: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of rows of one group and cell whose sizes and folded sketches allow
    a link, nearest first. Rows come sorted by group and cell."""
    group, cell, side, node, n, fold = (rows[c] for c in ("group", "cell", "side", "node", "n", "fold"))
    found, near, lag = [np.zeros((3, 0), np.int64)], np.arange(len(group)), 1
    while near.size:
        near = near[near + lag < len(group)]
        far = near + lag
        same = (group[far] == group[near]) & (cell[far] == cell[near])
        near, far = near[same], far[same]
        total, least = n[near] + n[far], np.minimum(n[near], n[far])
        good = (least * 100 >= percent * (total - least)) & (node[near] != node[far])
        good &= (side[near] == 0) | (side[near] != side[far])
        u, v = near[good], far[good]
        bits = np.bitwise_count(fold[u] ^ fold[v]).sum(axis=1, dtype=np.int64)
        good = bits <= _allowed(n[u] + n[v], percent)
        found.append(np.stack([bits[good], u[good], v[good]]))
        lag += 1
    bits, u, v = np.concatenate(found, axis=1)
    order = np.argsort(bits, kind="stable")
    return u[order], v[order]


def _forest(rows: dict[str, np.ndarray], percent: int, check: bool) -> pa.RecordBatch:
    """Links that connect all rows that allowed pairs connect; with ``check``
    only pairs whose full n-gram sets are similar enough count."""
    up = list(range(len(rows["node"])))

    def top(x: int) -> int:
        while up[x] != x:
            up[x] = x = up[up[x]]
        return x

    kept = []
    for u, v in zip(*(x.tolist() for x in _close(rows, percent))):
        if (x := top(u)) != (y := top(v)):
            if check:
                both = np.sort(np.concatenate([rows["grams"][u], rows["grams"][v]]), kind="stable")
                shared = int(np.count_nonzero(both[1:] == both[:-1]))
                if 100 * shared < percent * (len(both) - shared):
                    continue
            up[x] = y
            kept.append((u, v))
    pairs = np.array(kept, np.int64).reshape(-1, 2)
    pairs = np.unique(np.sort(rows["node"][pairs], axis=1), axis=0)
    return pa.record_batch({"a": pairs[:, 0], "b": pairs[:, 1]})


def _linked(percent: int, check: bool):
    """Run ``_forest`` over whole groups of a partition sorted by group and cell."""

    def read(batch: pa.RecordBatch) -> dict[str, np.ndarray]:
        rows = {c: batch.column(c).to_numpy(zero_copy_only=False) for c in ("group", "cell", "side", "node", "n")}
        if check:
            rows["grams"] = np.fromiter((np.frombuffer(x, np.uint64) for x in batch.column("grams").to_pylist()), object, batch.num_rows)
            rows["fold"] = np.stack([_segments(x, FOLD) for x in rows["grams"]])
        else:
            rows["fold"] = np.frombuffer(b"".join(batch.column("fold").to_pylist()), np.uint64).reshape(-1, FOLD)
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest: dict[str, np.ndarray] = {}
        for batch in batches:
            if not batch.num_rows:
                continue
            rows = read(batch)
            if rest:
                rows = {c: np.concatenate([rest[c], rows[c]]) for c in rows}
            # The last group may go on in the next batch.
            other = np.flatnonzero((rows["group"] != rows["group"][-1]) | (rows["cell"] != rows["cell"][-1]))
            cut = int(other[-1]) + 1 if other.size else 0
            rest = {c: x[cut:] for c, x in rows.items()}
            if cut:
                yield _forest({c: x[:cut] for c, x in rows.items()}, percent, check)
        if rest:
            yield _forest(rest, percent, check)

    return run


def _row_code(id_column: str, text_column: str) -> Column:
    """A code of a row's id and text."""
    return F.xxhash64(F.col(id_column).cast("long"), F.col(text_column).cast("string"))


def _grouped(docs: DataFrame, id_column: str, text_column: str, size: int, percent: int) -> DataFrame:
    """For each row: id, row_code, n (distinct n-grams) and root, a code that
    linked rows have in common, null for texts without words."""
    texts = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"),
                        _row_code(id_column, text_column).alias("row_code"))
    sketch = _sketch(size, percent)
    # Keys take more room than texts, so they are worked out again where they are read.
    rows = saved(texts.mapInArrow(lean(sketch), SKETCHED).drop("keys"))
    filled = rows.where("node is not null")
    total = rows.agg(F.coalesce(F.sum("n_keys"), F.lit(0))).first()[0]
    sketches = saved(filled.groupBy("node").agg(F.first("n").alias("n"), F.first("fold").alias("fold"), F.min("row_code").alias("row_code")))
    different = texts.join(small(sketches.select("row_code")), "row_code", "left_semi").select("id", "text", "row_code")
    keyed = different.mapInArrow(lean(sketch), SKETCHED).select("node", "keys")
    members = (
        with_repeated_keys(keyed, "keys", total, (different, sketch))
        .groupBy("key", "node").agg(F.ceil(F.max("n") / GROUP).cast("int").alias("parts"))
        .join(sketches.drop("row_code"), "node").withColumnRenamed("key", "group")
    )
    # Groups that sketches allow hold every true group whole; n-gram sets then decide within each.
    maybe = components(in_cells(members).mapInArrow(lean(_linked(percent, False)), "a long, b long"))
    maybe = saved(maybe.union(maybe.select("root", "root").distinct()).join(sketches.select("node", "n", "row_code"), "node"))
    parts = maybe.groupBy("root").agg(F.ceil(F.greatest(F.count("*") / GROUP, F.sum("n") / GROUP_GRAMS)).cast("int").alias("parts"))
    chosen = small(saved(maybe.join(parts, "root").select("row_code", F.col("root").alias("group"), "parts", "node")))

    def full(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for b in blocks(batch.column("text")):
                w = words(b)
                grams = [shingles(w.code[i:j], size) for i, j in zip(w.of, w.of[1:])]
                rows = batch.slice(b.first, b.last - b.first)
                yield pa.record_batch({c: rows.column(c) for c in ("group", "parts", "node")} | {
                    "n": pa.array([len(g) for g in grams], pa.int64()), "grams": pa.array([g.tobytes() for g in grams], pa.binary())})

    sets = texts.join(chosen, "row_code").select("group", "parts", "node", "text").mapInArrow(
        lean(full), "group long, parts int, node long, n long, grams binary")
    roots = components(in_cells(sets).mapInArrow(lean(_linked(percent, True)), "a long, b long"))
    return rows.select("id", "row_code", "n", "node").join(roots, "node", "left").select(
        "id", "row_code", "n", F.coalesce("root", "node").alias("root"))


def near_texts(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", size: int = 5,
               percent: int = 80) -> DataFrame:
    """Group texts whose word n-gram sets have a Jaccard similarity of at least ``percent``.

    Returns a row for each input row: id, n (distinct n-grams) and component,
    the smallest id that links reach. Words are split at white space, A-Z
    lower-cased. A text of fewer than ``size`` words is one n-gram; a null,
    empty or blank text has none, links with nothing and has its own id as
    component. Rows with equal texts are linked, also when their ids repeat;
    null ids take part but never name a component unless all of its ids are
    null. Other columns are not read.
    """
    placed = _grouped(docs, id_column, text_column, size, percent)
    least = placed.where("root is not null").groupBy("root").agg(F.min("id").alias("least"))
    return placed.join(least, "root", "left").select(
        "id", "n", F.when(F.col("root").isNull(), F.col("id")).otherwise(F.col("least")).alias("component"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share at least nine tenths of their three-word n-grams."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = near_texts(docs, size=3, percent=90)
    return found.select(F.col("id").alias("doc_id"), F.col("n").alias("n_shingles"), F.col("component").alias("component_id"))


@all_columns_kept
def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each group of near-duplicates, that with the smallest id;
    null ids come last. Rows are told apart by id and text, so different texts
    stay when they share an id or have none. Texts without words all stay."""
    docs = docs.withColumn("row_code", _row_code("doc_id", "text"))
    rows = saved(_grouped(docs, "doc_id", "text", 5, 80).select("id", "row_code", "root"))
    first = rows.where("root is not null").groupBy("root").agg(F.min(F.struct(F.col("id").isNull(), "id", "row_code")).alias("x")).select("x.row_code")
    again = rows.where("root is not null").groupBy("row_code").agg(F.count("*").alias("n")).where("n > 1").select("row_code")
    first, again = saved(first), saved(again)
    once = first.join(again, "row_code", "left_anti").union(rows.where("root is null").select("row_code").distinct())
    repeated = docs.join(small(saved(first.join(again, "row_code", "left_semi"))), "row_code", "left_semi").dropDuplicates(["row_code"])
    return docs.join(small(saved(once)), "row_code", "left_semi").union(repeated).drop("row_code")
