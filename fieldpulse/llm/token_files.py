"""Token ids of documents in files that are ordered and can be read by document.

A file table has a row for each shard: the raw ids of consecutive documents, one
after another in ascending order of document id, and an index of them. The index
is a minimal perfect hash: every document id of the shard has a slot of its own
and no slot is free. A slot holds a fingerprint, which tells ids that the shard
doesn't have, and the place of the document. So a document is found without a
search, and ids are cut out of the payload as they are.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window
from tokenizers import AddedToken, Tokenizer

from fieldpulse.llm.blocks import SPACE, Block, blocks, range_codes, scramble
from fieldpulse.llm.lexicon import Lexicon, gathered
from fieldpulse.llm.tables import BROADCAST_ROWS, saved, small
from fieldpulse.session import work_dir

#: Ids from which on a shard is full.
SHARD = 1 << 22
#: Strings that the tokenizer takes as one text.
TOGETHER = 500
#: Parts these strings; no character of Unicode.
BREAK = "￿￾"
#: Bytes that may end a wide space, which belongs to the white space after it.
WIDE = np.isin(np.arange(256), [*range(0x80, 0x8B), 0x9F, 0xA0, 0xA8, 0xA9, 0xAF])

SHARDS = ("first long, last long, keys array<long>, levels array<int>, bits binary, ranks binary, "
          "slots binary, ends binary, n_ids long, width int, ids binary")
SLOT = np.dtype([("print", "<u4"), ("at", "<u4"), ("n", "<u4")])

_encoders: dict[int, Lexicon] = {}


class ChunkEncoder:
    """Encodes many strings at a time, each as if it stood alone."""

    def __init__(self, tokenizer: str) -> None:
        # Spark runs a task on every core, so the tokenizer needs no threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.plain, self.model = Tokenizer.from_str(tokenizer), Tokenizer.from_str(tokenizer)
        self.model.add_special_tokens([AddedToken(BREAK, normalized=False)])
        self.end = self.model.token_to_id(BREAK)

    def __call__(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        ids, sizes = [np.zeros(0, np.uint32)], []
        for i in range(0, len(found), TOGETHER):
            some = [x.decode() for x in found[i:i + TOGETHER]]
            text = BREAK.join([*some, ""])
            if text.count(BREAK) == len(some):
                got = np.array(self.model.encode(text, add_special_tokens=False).ids, np.uint32)
                ends = np.flatnonzero(got == self.end)
                ids.append(got[got != self.end])
                sizes.extend((np.diff(ends, prepend=-1) - 1).tolist())
            else:
                for x in some:
                    ids.append(np.array(self.plain.encode(x, add_special_tokens=False).ids, np.uint32))
                    sizes.append(len(ids[-1]))
        return np.concatenate(ids), np.array(sizes, np.int64)


def chunks(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of the parts of a block that are encoded by themselves, and each document's first part.

    A byte-level tokenizer never joins what stands before white space with that
    space, so texts are cut there.
    """
    space = SPACE[block.data]
    cut = np.zeros(len(block.data) + 1, bool)
    cut[1:-1] = space[1:] & ~space[:-1] & ~WIDE[block.data[:-1]]
    cut[block.bounds] = True
    bounds = np.flatnonzero(cut)
    return bounds, np.searchsorted(bounds, block.bounds)


def _encoder(tokenizer: str) -> Lexicon:
    """The worker's lexicon for a tokenizer."""
    if (key := zlib.crc32(tokenizer.encode())) not in _encoders:
        _encoders.clear()
        _encoders[key] = Lexicon(ChunkEncoder(tokenizer))
    return _encoders[key]


def _hashed(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    """Places of keys on a level of the hash."""
    mixed = scramble(keys.astype(np.int64).view(np.uint64) + np.uint64(0x9E3779B97F4A7C15 * (level + 1) % (1 << 64)))
    return (mixed % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Gives each of some distinct numbers a place of its own among 0, 1, 2, ...

    On each level, keys that no other key meets set a bit; those that meet go on
    to the next one. The place of a key is the number of bits set before its own.
    """

    def __init__(self, levels: list[int], bits: np.ndarray, ranks: np.ndarray) -> None:
        self.levels, self.bits, self.ranks = levels, bits, ranks

    @classmethod
    def of(cls, keys: np.ndarray) -> PerfectHash:
        levels, parts = [], [np.zeros(0, bool)]
        while len(keys):
            size = -(-2 * len(keys) // 64) * 64
            place = _hashed(keys, len(levels), size)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size)
            parts.append(alone)
            keys = keys[~alone[place]]
        bits = np.packbits(np.concatenate(parts), bitorder="little").view("<u8")
        ranks = np.concatenate([[0], np.cumsum(np.bitwise_count(bits), dtype=np.int64)[:-1]]) if len(bits) else np.zeros(0)
        return cls(levels, bits, ranks.astype("<u4"))

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Places of keys; other numbers get any place or -1."""
        found, open_, before = np.full(len(keys), -1), np.arange(len(keys)), 0
        for level, size in enumerate(self.levels):
            place = before + _hashed(keys[open_], level, size)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            here = (word >> bit) & np.uint64(1) == 1
            under = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            found[open_[here]] = (self.ranks[place >> 6] + under)[here]
            open_, before = open_[~here], before + size
        return found


def _prints(keys: np.ndarray) -> np.ndarray:
    """Fingerprints of document ids."""
    return (scramble(scramble(keys.astype(np.int64).view(np.uint64)) + np.uint64(1)) >> np.uint64(32)).astype(np.uint32)


def _shard(docs: list[np.ndarray], known: list[np.ndarray], ids: list[np.ndarray], sizes: list[np.ndarray], width: int) -> pa.RecordBatch:
    """A row of the file table. ``docs`` are ascending ids of documents, those that
    aren't ``known`` to have one last."""
    keys, first = np.unique(np.concatenate(docs)[np.concatenate(known)], return_index=True)
    n = np.diff(np.append(first, np.count_nonzero(np.concatenate(known))))
    index = PerfectHash.of(keys)
    slots = np.zeros(len(keys), SLOT)
    place = index(keys)
    slots["print"][place], slots["at"][place], slots["n"][place] = _prints(keys), first, n
    ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))])
    row = {
        "first": int(keys[0]) if len(keys) else None, "last": int(keys[-1]) if len(keys) else None,
        "keys": keys, "levels": index.levels, "bits": index.bits.tobytes(), "ranks": index.ranks.tobytes(),
        "slots": slots.tobytes(), "ends": ends.astype("<i8").tobytes(), "n_ids": int(ends[-1]), "width": width,
        "ids": b"".join(x.astype(f"<u{width}").tobytes() for x in ids),
    }
    kinds = {"keys": pa.list_(pa.int64()), "levels": pa.list_(pa.int32()), "width": pa.int32()}
    kinds |= {c: pa.binary() for c in ("bits", "ranks", "slots", "ends", "ids")}
    return pa.record_batch({c: pa.array([x], kinds.get(c, pa.int64())) for c, x in row.items()})


def write_ids(docs: DataFrame, path: str, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", end_id: int = 0) -> None:
    """Encode documents and write their ids to a new file table at ``path``, in
    ascending order of document id.

    ``tokenizer`` is the path of a byte-level tokenizers file; ``end_id`` ends each
    document. A null text is empty. Rows that share a document id are stored one
    after another, and are all found by it. Documents without an id are stored
    last, where nothing can ask for them. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = _encoder(vocabulary.value)
        width = 2 if max(lexicon.encode.plain.get_vocab_size(), end_id + 1) <= 1 << 16 else 4
        held, size = [[], [], [], []], 0
        for batch in batches:
            names, known = batch.column("doc_id").fill_null(0).to_numpy(), batch.column("doc_id").is_valid().to_numpy(zero_copy_only=False)
            for block in blocks(batch.column("text")):
                bounds, of = chunks(block)
                slot = lexicon.slots(block.data, bounds[:-1], bounds[1:], range_codes(block.data, bounds[:-1], bounds[1:]))
                ids, total = gathered(lexicon.ids, lexicon.ends[slot], lexicon.ends[slot + 1] - lexicon.ends[slot])
                ids = np.insert(ids, total[of[1:]], end_id)
                found = names[block.first:block.last], known[block.first:block.last], ids.astype(f"<u{width}"), np.diff(total[of]) + 1
                for column, x in zip(held, found):
                    column.append(x)
                size += len(ids)
                if size >= SHARD:
                    yield _shard(*held, width)
                    held, size = [[], [], [], []], 0
        if size:
            yield _shard(*held, width)

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    order = F.col("doc_id").asc_nulls_last(), F.col("row")
    sorted_rows = rows.repartitionByRange(*order).sortWithinPartitions(*order).select("doc_id", "text")
    # These numbers ascend over all partitions, and so with the document ids.
    numbered = sorted_rows.mapInArrow(encode, SHARDS).withColumn("shard", F.monotonically_increasing_id())
    # Readers take many rows of a file at once, so files have few of these large ones.
    numbered.write.options(compression="zstd", maxRecordsPerFile=16).parquet(path)


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up the document ids in column keys, each in the index of its shard."""
    for batch in batches:
        for row in range(batch.num_rows):
            cell = {c: batch.column(c)[row] for c in batch.schema.names}
            keys = cell["keys"].values.to_numpy()
            index = PerfectHash(cell["levels"].as_py(), np.frombuffer(cell["bits"].as_buffer(), "<u8"), np.frombuffer(cell["ranks"].as_buffer(), "<u4"))
            slots, ends = np.frombuffer(cell["slots"].as_buffer(), SLOT), np.frombuffer(cell["ends"].as_buffer(), "<i8")
            place = index(keys)
            keys, place = keys[place >= 0], place[place >= 0]
            same = slots["print"][place] == _prints(keys)
            keys, slot = keys[same], slots[place[same]]
            doc, _ = gathered(np.arange(len(ends)), slot["at"].astype(np.int64), slot["n"].astype(np.int64))
            ids = np.frombuffer(cell["ids"].as_buffer(), f"<u{cell['width'].as_py()}").astype("<u4").tobytes()
            start, end = ends[doc], ends[doc + 1]
            yield pa.record_batch({
                "doc_id": np.repeat(keys, slot["n"]), "start": start + cell["before"].as_py(), "n_tokens": end - start,
                "ids": pa.array([ids[4 * i:4 * j] for i, j in zip(start.tolist(), end.tolist())], pa.binary())})


def read_ids(spark: SparkSession, path: str, wanted: DataFrame | None = None, id_column: str = "doc_id") -> DataFrame:
    """Documents of a file table, found by their ids.

    Returns for each stored document with one of the ids in ``wanted`` (all that
    the files know, without it) its doc_id, start (ids of all documents before
    it), n_tokens and ids, little-endian and of 32 bits. Repeated and null ids in
    ``wanted`` add nothing, nor do ids that no document has, but for one in 2**32
    that shares a fingerprint.
    """
    shards = spark.read.parquet(path)
    before = F.coalesce(F.sum("n_ids").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    places = saved(shards.select("shard", "first", "last", before.alias("before")))
    if wanted is not None:
        # One row for each few million ids, so these bounds stay small.
        bounds = places.where("first is not null").orderBy("shard").select("shard", "first", "last").toPandas()
        numbers, first, last = (bounds[c].to_numpy(np.int64) for c in bounds)

        def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keys = batch.column("key").to_numpy()
                start = np.searchsorted(last, keys, "left")
                size = np.maximum(np.searchsorted(first, keys, "right") - start, 0)
                yield pa.record_batch({"shard": gathered(numbers, start, size)[0], "key": np.repeat(keys, size)})

        asked = saved(wanted.select(F.col(id_column).cast("long").alias("key")).where("key is not null").mapInArrow(
            route, "shard long, key long").groupBy("shard").agg(F.collect_set("key").alias("keys")))
        few = (asked.agg(F.sum(F.size("keys"))).first()[0] or 0) <= BROADCAST_ROWS
        shards = shards.drop("keys").join(F.broadcast(asked) if few else asked, "shard")
    return shards.drop("first", "last").join(small(places.select("shard", "before")), "shard").mapInArrow(
        _cut, "doc_id long, start long, n_tokens long, ids binary")


def document_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Write the token ids of all documents to files, and read each document back."""
    path = work_dir(spark, "token-ids")
    write_ids(spark.read.parquet(f"{folder}/documents.parquet"), path, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    return read_ids(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
