"""Pack tokenised documents into training sequences of fixed length."""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import AddedToken, Tokenizer

from fieldpulse.llm.blocks import Block, blocks, words
from fieldpulse.llm.lexicon import Lexicon, gathered
from fieldpulse.llm.tables import lean, saved

#: Windows that each task keeps open.
OPEN = 16
#: Left-over pieces that one task merges.
MERGED = 50_000

PIECES = ("doc_id long, row long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long, "
          "open boolean, ids binary")


#: Words that the tokenizer takes as one text.
TOGETHER = 500

_lexicons: dict[int, Lexicon] = {}


class WordEncoder:
    """Encodes many words at a time, each as if it stood alone.

    A line break is in no word. As a special token, it parts the words and then
    shows where the ids of each end.
    """

    def __init__(self, tokenizer: str) -> None:
        # Spark runs a task on every core, so the tokenizer needs no threads.
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.model = Tokenizer.from_str(tokenizer)
        self.model.add_special_tokens([AddedToken("\n", normalized=False)])
        self.end = self.model.token_to_id("\n")

    def __call__(self, found: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        texts = [(b"\n".join(found[i:i + TOGETHER]) + b"\n").decode() for i in range(0, len(found), TOGETHER)]
        ids = np.concatenate([np.array(x.ids, np.uint32) for x in self.model.encode_batch_fast(texts, add_special_tokens=False)])
        ends = np.flatnonzero(ids == self.end)
        return ids[ids != self.end], np.diff(ends, prepend=-1) - 1


def _lexicon(tokenizer: str) -> Lexicon:
    """The worker's lexicon of words for a tokenizer."""
    if (key := zlib.crc32(tokenizer.encode())) not in _lexicons:
        _lexicons.clear()
        _lexicons[key] = Lexicon(WordEncoder(tokenizer))
    return _lexicons[key]


def _ids(block: Block, known: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block's documents, one after another, and their bounds."""
    found = words(block, lower=False)
    slot = known.slots(block.data, found.start, found.end, found.code)
    ids, total = gathered(known.ids, known.ends[slot], known.ends[slot + 1] - known.ends[slot])
    return ids, total[found.of]


class Packer:
    """Places pieces of documents in a fixed number of open windows."""

    def __init__(self, length: int, merging: bool, keep_ids: bool) -> None:
        self.length, self.merging, self.keep_ids = length, merging, keep_ids
        self.windows: list[list[tuple]] = [[] for _ in range(OPEN)]
        self.filled = [0] * OPEN
        self.rows: list[tuple] = []
        self.next = (2 * TaskContext.get().partitionId() + merging) << 32

    def emit(self, window: list[tuple], final: bool = True) -> None:
        offset = 0
        for (doc, row), start, ids, tokens in window:
            crc = zlib.crc32(ids.astype("<u4").tobytes())
            raw = None if final and not self.keep_ids else ids.astype("<u2" if ids.max() < 1 << 16 else "<u4").tobytes()
            self.rows.append((doc, row, start, len(ids), crc, tokens, self.next, offset, not final, raw))
            offset += len(ids)
        self.next += 1

    def add(self, doc: tuple[int, int], start: int, ids: np.ndarray, tokens: int) -> None:
        """Whole windows first; then the fullest window that the rest fits in, or
        if there is none, the fullest of all is filled up and leaves."""
        while len(ids) >= self.length:
            self.emit([(doc, start, ids[:self.length], tokens)])
            start, ids = start + self.length, ids[self.length:]
        if not len(ids):
            return
        fits = [n if n + len(ids) <= self.length else -1 for n in self.filled]
        if (best := max(fits)) < 0:
            k = self.filled.index(max(self.filled))
            gap = self.length - self.filled[k]
            self.emit([*self.windows[k], (doc, start, ids[:gap], tokens)])
            self.windows[k], self.filled[k] = [(doc, start + gap, ids[gap:].copy(), tokens)], len(ids) - gap
            return
        k = fits.index(best)
        self.windows[k].append((doc, start, ids.copy(), tokens))
        self.filled[k] += len(ids)
        if self.filled[k] == self.length:
            self.emit(self.windows[k])
            self.windows[k], self.filled[k] = [], 0

    def finish(self) -> None:
        """Leave open windows for merging; the last merge cuts what is left into
        sequences of the full length and of powers of two, which need no padding."""
        if not self.merging:
            for window in self.windows:
                if window:
                    self.emit(window, final=False)
            return
        left, rest = [x for w in self.windows for x in w], sum(self.filled)
        while rest:
            room = min(self.length, 1 << (rest.bit_length() - 1)) if rest < self.length else self.length
            rest -= room
            window = []
            while room:
                doc, start, ids, tokens = left.pop(0)
                window.append((doc, start, ids[:room], tokens))
                if len(ids) > room:
                    left.insert(0, (doc, start + room, ids[room:], tokens))
                room -= min(room, len(ids))
            self.emit(window)

    def batch(self) -> pa.RecordBatch:
        kinds = [pa.int64()] * 8 + [pa.bool_(), pa.binary()]
        columns = list(zip(*self.rows)) or [()] * len(kinds)
        self.rows = []
        names = [x.split()[0] for x in PIECES.split(", ")]
        return pa.record_batch([pa.array(x, k) for x, k in zip(columns, kinds)], names)


def packed(docs: DataFrame, tokenizer: str, id_column: str = "doc_id", text_column: str = "text", length: int = 2048,
           end_id: int = 1, with_ids: bool = True) -> DataFrame:
    """Cut documents into pieces and lay these end to end in sequences of ``length`` tokens.

    ``tokenizer`` is the path of a tokenizers file whose tokens never span white
    space; every document ends with ``end_id``. Returns a row for each piece:
    doc_id, row (a number that tells documents apart whose ids repeat or are
    null), start (the document's ids before it), length, ids_crc32 (of
    little-endian 32-bit ids), doc_tokens (with the end), sequence_id, offset and,
    ``with_ids``, the piece's ids. Only sequences whose length is a power of two are shorter than ``length``.
    A null text is empty: its document is the end alone. Rows that repeat are
    packed each for itself. Other columns are not read.
    """
    with open(tokenizer, encoding="utf-8") as file:
        vocabulary = docs.sparkSession.sparkContext.broadcast(file.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = _lexicon(vocabulary.value)
        packer = Packer(length, False, with_ids)
        for batch in batches:
            names = list(zip(batch.column("doc_id").to_pylist(), batch.column("row").to_pylist()))
            for block in blocks(batch.column("text")):
                ids, bounds = _ids(block, known)
                for i, name in enumerate(names[block.first:block.last]):
                    own = np.append(ids[bounds[i]:bounds[i + 1]], np.uint32(end_id))
                    packer.add(name, 0, own, len(own))
                yield packer.batch()
        packer.finish()
        yield packer.batch()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = Packer(length, True, with_ids)
        for batch in batches:
            columns = (batch.column(c).to_pylist() for c in ("doc_id", "row", "start", "length", "doc_tokens", "ids"))
            for doc, row, start, size, tokens, ids in zip(*columns):
                packer.add((doc, row), start, np.frombuffer(ids, f"<u{len(ids) // size}"), tokens)
            yield packer.batch()
        packer.finish()
        yield packer.batch()

    rows = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).cast("string").alias("text"),
                       F.monotonically_increasing_id().alias("row"))
    first = saved(rows.mapInArrow(lean(pack), PIECES))
    left = first.where("open")
    tasks = -(-left.count() // MERGED) or 1
    pieces = first.where("not open").union(left.repartition(tasks).mapInArrow(merge, PIECES)).drop("open")
    return pieces.mapInArrow(_with_numbers, PIECES.replace("open boolean, ids binary", "ids array<int>")) if with_ids else pieces.drop("ids")


def _with_numbers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stored ids as lists of numbers."""
    for batch in batches:
        sizes, raw = batch.column("length").to_pylist(), batch.column("ids").to_pylist()
        ids = [np.frombuffer(x, f"<u{len(x) // n}").astype(np.int32) for x, n in zip(raw, sizes)]
        ends = pa.array(np.concatenate([[0], np.cumsum(sizes)]), pa.int32())
        lists = pa.ListArray.from_arrays(ends, pa.array(np.concatenate([np.zeros(0, np.int32), *ids])))
        yield pa.record_batch([*batch.columns[:-1], lists], batch.schema.names)


def _tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Where the pieces of all documents lie in sequences of 2,048 tokens."""
    return packed(spark.read.parquet(f"{folder}/documents.parquet"), _tokenizer(), with_ids=False)


def sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents as pieces of training sequences with their token ids, by the
    tokenizer in TOKENIZER_DIR. A null or empty text gives its end alone."""
    return packed(docs, _tokenizer())
