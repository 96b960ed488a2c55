"""Intermediate tables, size-checked broadcasts, repeated keys and connected components."""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.session import checkpoint_dir

#: A table of a few numbers a row is broadcast up to this many rows, some 30 MB.
BROADCAST_ROWS = 1_000_000
#: Bits of the bitmap that holds back keys which occur once, 16 MB at any size of the input.
SIEVE_BITS = 2**27
#: Keys that one task counts at a time.
KEYS_PER_TASK = 2_000_000


#: Columns of a table of documents.
DOCUMENT = ("doc_id", "text", "lang", "source", "n_chars")


def lean(run: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Give back the memory that a task no longer needs when it ends. Workers live
    on for later tasks, and would otherwise keep as much as they ever used."""

    def go(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from run(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return go


def all_columns_kept(stage: Callable[[SparkSession, DataFrame, str], DataFrame]) -> Callable[[SparkSession, DataFrame, str], DataFrame]:
    """Put columns that documents don't usually have out of the way while a stage
    runs, so that none of their names can clash with those it uses."""

    @wraps(stage)
    def run(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
        extra = [c for c in docs.columns if c not in DOCUMENT]
        if not extra:
            return stage(spark, docs, folder)
        packed = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(extra))).alias("__extra")
        out = stage(spark, docs.select(*(c for c in docs.columns if c in DOCUMENT), packed), folder)
        return out.select(*(F.col(f"__extra.c{extra.index(c)}").alias(c) if c in extra else F.col(c) for c in docs.columns))

    return run


def saved(df: DataFrame) -> DataFrame:
    """The table computed once and kept in the shared checkpoint folder, so that
    lost executors cost no recomputation and every reader sees the same rows.

    Spark deletes shuffled rows and checkpoints that nothing refers to only when
    its driver collects garbage, which a large heap puts off until disks are full.
    So what earlier steps left behind goes first."""
    checkpoint_dir(df.sparkSession)
    gc.collect()
    df.sparkSession.sparkContext._jvm.System.gc()
    return df.checkpoint()


def small(df: DataFrame, rows: int = BROADCAST_ROWS) -> DataFrame:
    """Mark a saved, narrow table for broadcasting if it is small; a larger one
    is joined by a shuffle."""
    return F.broadcast(df) if df.count() <= rows else df


def attached(df: DataFrame, extra: DataFrame, key: str, others: dict[str, Column] | None = None) -> DataFrame:
    """Left join of wide rows with a saved table that has some of their keys, each
    once. Only the rows with such a key are shuffled while the keys are few.

    ``others`` gives columns of ``extra`` for rows without such a key. What only
    these need, such as a text, isn't shuffled."""
    keys = small(extra.select(key))
    with_extra = df.join(keys, key, "left_semi").join(extra, key)
    return with_extra.unionByName(df.join(keys, key, "left_anti").withColumns(others or {}), allowMissingColumns=True)


def _sieve(codes: DataFrame) -> np.ndarray:
    """A bitmap of SIEVE_BITS bits in which those given by the last bits of each code are set."""
    bits = codes.select(F.col("code").bitwiseAND(F.lit(SIEVE_BITS - 1)).alias("bit"))
    # Spark's bitmaps have 4,096 bytes.
    pieces = bits.select(F.shiftright("bit", 15).alias("piece"), F.col("bit").bitwiseAND(F.lit(32767)).alias("bit"))
    found = np.zeros((SIEVE_BITS >> 15, 4096), np.uint8)
    for piece, bitmap in pieces.repartition("piece").groupBy("piece").agg(F.bitmap_construct_agg("bit")).collect():
        found[piece] = np.frombuffer(bitmap, np.uint8)
    return found.ravel()


def _sifted(batch: pa.RecordBatch, column: str, sieve: np.ndarray) -> pa.RecordBatch:
    """The batch without those keys in its lists that the bitmap doesn't have."""
    lists = batch.column(column)
    keys = lists.flatten().to_numpy(zero_copy_only=False)
    bit = keys & (SIEVE_BITS - 1)
    some = (sieve[bit >> 3] >> (bit & 7)) & 1 == 1
    lengths = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    before = np.concatenate([[0], np.cumsum(some)])
    ends = before[np.concatenate([[0], np.cumsum(lengths)])]
    left = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys[some], pa.int64()))
    return pa.record_batch({c: left if c == column else batch.column(c) for c in batch.schema.names})


def with_repeated_keys(df: DataFrame, column: str, total: int, made: tuple[DataFrame, Callable] | None = None) -> DataFrame:
    """A row for each 64-bit key of array ``column`` that occurs at least twice:
    the other columns, key, and n, how often it occurs or a little more.

    ``total`` is the number of keys in all rows. They are first counted by 32 of
    their bits in each of many parts, so now and then a key that occurs once
    stays; n is never too small. Every batch counts its own keys before, so that
    a key of very many rows reaches its task once a batch. ``df`` is read twice.
    If it was ``made`` from a table by a function over batches, giving both lets
    one worker make and count the keys instead of two.
    """
    tasks = max(1, total // KEYS_PER_TASK, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, n = np.unique(batch.column(0).flatten().to_numpy(zero_copy_only=False), return_counts=True)
            part = (keys.view(np.uint64) >> np.uint64(20)) % np.uint64(4 * tasks)
            keys = keys.astype(np.uint32)
            order = np.argsort(part, kind="stable")
            cuts = np.searchsorted(part[order], np.arange(4 * tasks + 1, dtype=np.uint64))
            full = np.flatnonzero(np.diff(cuts))
            keys, n = keys[order], n[order].astype(np.int32)
            yield pa.record_batch({
                "part": pa.array(full, pa.int32()),
                "keys": pa.array([keys[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
                "n": pa.array([n[cuts[i]:cuts[i + 1]].tobytes() for i in full], pa.binary()),
            })

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[int, list[tuple[np.ndarray, np.ndarray]]] = {}
        for batch in batches:
            for part, keys, n in zip(*(batch.column(c).to_pylist() for c in ("part", "keys", "n"))):
                held.setdefault(part, []).append((np.frombuffer(keys, np.uint32), np.frombuffer(n, np.int32)))
        for part, found in held.items():
            keys, n = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(keys)
            keys, n = keys[order], n[order]
            first = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
            n = np.add.reduceat(n, first, dtype=np.int64)
            yield pa.record_batch({"code": (part << 32) + keys[first][n > 1].astype(np.int64), "n": n[n > 1]})

    rows, make = made or (df.select(column), iter)
    counted = rows.mapInArrow(lean(lambda b: count(x.select([column]) for x in make(b))), "part int, keys binary, n binary").repartition(tasks, "part").mapInArrow(
        lean(merge), "code long, n long")
    part = F.pmod(F.shiftrightunsigned("key", 20), F.lit(4 * tasks))
    code = F.shiftleft(part, 32) + F.col("key").bitwiseAND(F.lit(0xFFFFFFFF))
    # Few keys occur twice. They are broadcast while they are few enough; else a bitmap
    # of them, which has a fixed size, holds back most others before the shuffle.
    repeated = saved(counted)
    if repeated.count() > BROADCAST_ROWS:
        sieve = df.sparkSession.sparkContext.broadcast(_sieve(repeated))
        names, (rows, make) = df.columns, made or (df, iter)
        df = rows.mapInArrow(lean(lambda b: (_sifted(x.select(names), column, sieve.value) for x in make(b))), df.schema)
    return df.withColumn("key", F.explode(column)).drop(column).join(small(repeated), code == F.col("code")).drop("code")


def in_cells(df: DataFrame) -> DataFrame:
    """Cut groups of nodes into ``parts`` blocks; each pair of blocks, and each block with
    itself, is a cell that is compared by itself. In a cell of two blocks, column side tells
    them apart; in others it is 0. Partitions hold whole cells, sorted."""
    block = F.pmod(F.xxhash64("node"), F.col("parts")).cast("int")
    return (
        df.withColumn("block", block).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", (F.least("block", "other") * F.col("parts") + F.greatest("block", "other")).cast("long"))
        .withColumn("side", F.signum(F.col("block") - F.col("other")).cast("int"))
        .drop("block", "other", "parts").repartition("group", "cell").sortWithinPartitions("group", "cell")
    )


def components(links: DataFrame) -> DataFrame:
    """Connected components of undirected links between long ids.

    ``links`` has columns a and b. Returns node and root, the smallest id that
    links reach, for every linked node. Links turn into stars in a logarithmic
    number of rounds, each an aggregation and a join over the links left.
    """
    now = saved(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b").distinct())
    state = None
    while True:
        both = now.union(now.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small_star = large.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")),
        )).alias("x")).select("x.a", "x.b").where("a <> b").distinct()
        now = saved(small_star)
        new = now.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if new == state:
            return now.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = new
