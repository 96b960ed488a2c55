"""Encoding with a SentencePiece model of merged pieces, and decoding.

Texts fall into units that no piece crosses. The new units of a block stand one
after another in a suffix array, in which binary search finds all places of
every piece at once. Each place is an edge from its first byte to its last; in
the order of their ends, an edge is taken if its piece and the one before it
are what merging would leave side by side.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from fieldpulse.llm.blocks import Block, blocks, range_codes, strings
from fieldpulse.llm.lexicon import Lexicon, flattened, gathered

SPACE, BREAK, GAP = 32, 10, 255
#: The model's sign for a space.
MARK = "▁"
#: No piece, and a character that is none.
NONE, OTHER = -1, -2


class Pieces(NamedTuple):
    """A model's pieces: bytes (a space for its sign), order of merging (-1: never
    merged), the two parts of each merge, all pairs that merge with the piece
    they make, ids of single bytes, and how runs of spaces merge."""

    text: list[bytes]
    order: np.ndarray
    left: np.ndarray
    right: np.ndarray
    pair: np.ndarray
    made: np.ndarray
    byte: np.ndarray
    runs: list[int]
    usable: np.ndarray


def read_pieces(path: str) -> Pieces:
    """Read the pieces of a SentencePiece BPE model with byte fallback."""
    model = SentencePieceProcessor(model_file=path)
    count = model.get_piece_size()
    names = [model.id_to_piece(i) for i in range(count)]
    plain = [not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i)) for i in range(count)]
    ids = {x: i for i, x in enumerate(names) if plain[i]}
    rank = np.full(count, -1)
    merged = [i for i in range(count) if plain[i] and len(names[i]) > 1]
    for k, i in enumerate(sorted(merged, key=lambda i: (-model.get_score(i), i))):
        rank[i] = k
    left, right, usable = np.arange(count), np.arange(count), np.array(plain)
    pairs: dict[int, int] = {}
    for i in merged:
        x = names[i]
        for cut in range(1, len(x)):
            if x[:cut] in ids and x[cut:] in ids:
                pairs[ids[x[:cut]] * count + ids[x[cut:]]] = i
    for i in merged:
        parts, last = [ids.get(c, NONE) for c in names[i]], None
        while len(parts) > 1:
            made = [(rank[m], k, m) for k in range(len(parts) - 1) if (m := pairs.get(parts[k] * count + parts[k + 1])) is not None]
            if not made:
                break
            _, k, m = min(made)
            last = parts[k:k + 2]
            parts[k:k + 2] = [m]
        usable[i] = parts == [i]
        if usable[i]:
            left[i], right[i] = last
    keys = np.array(sorted(pairs), np.int64)
    byte = np.zeros(256, np.int64)
    for i in range(count):
        if model.is_byte(i):
            byte[int(names[i][3:5], 16)] = i
    text = [bytes([int(x[3:5], 16)]) if model.is_byte(i) else x.replace(MARK, " ").encode() if plain[i] else b"" for i, x in enumerate(names)]
    runs = [0] * (max(len(x) for x in names if not x.strip(MARK)) + 1)
    for x in names:
        if x and not x.strip(MARK):
            runs[len(x)] = ids[x]
    return Pieces(text, rank, left, right, keys, np.array([pairs[k] for k in keys.tolist()], np.int64), byte, runs, usable)


def _keys(text: np.ndarray) -> np.ndarray:
    """Eight bytes from each position as one number, in the order of the bytes."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for k in range(8):
        key = (key << np.uint64(8)) | padded[k:k + len(text)]
    return key


def suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Positions in the order of the ``depth`` bytes that follow, or more."""
    order = np.argsort(key := _keys(text), kind="stable")
    width = 8
    while width < depth:
        rank = np.zeros(len(text) + width, np.uint64)
        rank[order] = np.cumsum(np.concatenate([[1], key[order][1:] != key[order][:-1]]))
        key = (rank[:len(text)] << np.uint64(32)) | rank[width:width + len(text)]
        order = np.argsort(key, kind="stable")
        width *= 2
    return order


class Encoder:
    """Finds the pieces of many short strings together."""

    def __init__(self, pieces: Pieces) -> None:
        self.pieces = pieces
        self.ids = np.flatnonzero(pieces.usable)
        texts = [pieces.text[i] for i in self.ids]
        self.size = np.array([len(x) for x in texts])
        self.depth = -(-int(self.size.max()) // 8) * 8
        low = np.frombuffer(b"".join(x.ljust(self.depth, b"\0") for x in texts), ">u8").reshape(len(texts), -1)
        high = np.frombuffer(b"".join(x.ljust(self.depth, b"\xff") for x in texts), ">u8").reshape(len(texts), -1)
        self.low, self.high = low.astype(np.uint64), high.astype(np.uint64)

    def places(self, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every place of every piece: its start and the piece."""
        order, key = suffix_array(text, self.depth), np.concatenate([_keys(text), np.zeros(self.depth, np.uint64)])
        first = key[order]
        start, end = np.searchsorted(first, self.low[:, 0]), np.searchsorted(first, self.high[:, 0], "right")
        for k in range(1, self.depth // 8):
            longer = np.flatnonzero((self.size > 8 * k) & (end > start))
            following = lambda at: key[order[np.minimum(at, len(order) - 1)] + 8 * k]
            ends = []
            for bound, after in ((self.low[longer, k], False), (self.high[longer, k], True)):
                a, b = start[longer], end[longer]
                while (a < b).any():
                    middle = (a + b) // 2
                    here = following(middle)
                    further = (a < b) & ((here <= bound) if after else (here < bound))
                    a, b = np.where(further, middle + 1, a), np.where((a < b) & ~further, middle, b)
                ends.append(a)
            start[longer], end[longer] = ends
        size = np.maximum(end - start, 0)
        return gathered(order, start, size)[0], np.repeat(self.ids, size)

    def apart(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether merging leaves pieces ``a`` and ``b`` side by side.

        Merges are undone from the last one back. The two pieces that then face
        each other must not merge before the one that was undone last.
        """
        p = self.pieces
        count, good, rows = len(p.text), np.ones(len(a), bool), np.flatnonzero((a >= 0) & (b >= 0))
        a, b, limit = a[rows], b[rows], np.full(len(rows), len(p.text))
        while len(rows):
            pair = a * count + b
            at = np.minimum(np.searchsorted(p.pair, pair), len(p.pair) - 1)
            merges = (p.pair[at] == pair) & (p.order[p.made[at]] < limit)
            good[rows[merges]] = False
            on = ~merges & ((p.order[a] >= 0) | (p.order[b] >= 0))
            rows, a, b = rows[on], a[on], b[on]
            later = p.order[a] > p.order[b]
            limit = np.where(later, p.order[a], p.order[b] + 1)
            a, b = np.where(later, p.right[a], a), np.where(later, b, p.left[b])
        return good

    def __call__(self, units: list[bytes]) -> Iterator[list[int]]:
        """The ids of each unit; a leading space that no piece takes is left as
        the first id, that of a single space."""
        size = np.array([len(x) for x in units])
        text = np.frombuffer(bytes([GAP]).join(units) + bytes([GAP]), np.uint8)
        begin = np.concatenate([[0], np.cumsum(size + 1)[:-1]])
        start, piece = self.places(text)
        width = np.array([len(x) for x in self.pieces.text])
        # Characters that are no piece stand alone.
        lead = np.flatnonzero(((text & 0xC0) != 0x80) & (text != GAP))
        length = np.diff(np.append(lead, len(text)))
        length = np.where(text[np.minimum(lead + length - 1, len(text) - 1)] == GAP, length - 1, length)
        single = np.zeros(len(text), bool)
        single[start[self.pieces.order[piece] < 0]] = True
        odd = ~single[lead]
        start, piece = np.concatenate([start, lead[odd]]), np.concatenate([piece, np.full(odd.sum(), OTHER)])
        end = start + np.concatenate([width[piece[:len(piece) - odd.sum()]], length[odd]])
        step = end - np.repeat(begin, size + 1)[start]
        order = np.argsort(step, kind="stable")
        start, end, piece, step = start[order], end[order], piece[order], step[order]
        last, back = np.full(len(text) + 1, NONE), np.zeros(len(text) + 1, np.int64)
        at_start = np.zeros(len(text) + 1, bool)
        at_start[begin] = True
        cuts = np.flatnonzero(np.diff(step, prepend=-1, append=-1))
        for i, j in zip(cuts, cuts[1:]):
            s, e, t = start[i:j], end[i:j], piece[i:j]
            before = last[s]
            good = at_start[s] | (before != NONE)
            s, e, t, before = s[good], e[good], t[good], before[good]
            good = self.apart(np.where(at_start[s], OTHER, before), t)
            last[e[good]], back[e[good]] = t[good], s[good]
        last, back, raw = last.tolist(), back.tolist(), text.tobytes()
        for a, n in zip(begin.tolist(), size.tolist()):
            ids, at = [], a + n
            while at > a:
                t, s = last[at], back[at]
                ids += [t] if t >= 0 else self.pieces.byte[list(raw[s:at])][::-1].tolist()
                at = s
            yield ids[::-1]


def _run_ids(count: int, runs: list[int]) -> list[int]:
    """How a run of spaces merges: the leftmost pair that makes a piece, again and again."""
    parts: list[int] = []
    for _ in range(count):
        parts.append(1)
        while len(parts) > 1 and parts[-1] + parts[-2] < len(runs) and runs[parts[-1] + parts[-2]]:
            parts[-2:] = [parts[-2] + parts[-1]]
    return [runs[x] for x in parts]


_lexicons: dict[int, Lexicon] = {}


def _encode(block: Block, pieces: Pieces, known: Lexicon) -> tuple[np.ndarray, np.ndarray]:
    """The ids of a block's documents, one after another, and their bounds."""
    some = np.diff(block.bounds) > 0
    text = np.insert(block.data, block.bounds[:-1][some], SPACE)
    bounds = block.bounds + np.concatenate([[0], np.cumsum(some)])
    n = len(text)
    edge = np.zeros(n + 1, bool)
    edge[bounds] = True
    before = np.where(edge[:-1], BREAK, np.concatenate([[BREAK], text[:-1]])) if n else text
    after = np.where(edge[1:], BREAK, np.concatenate([text[1:], [BREAK]])) if n else text
    space = text == SPACE
    start = np.flatnonzero(edge[:-1] | (text == BREAK) | (before == BREAK) | (space & ((before != SPACE) | (after != SPACE))))
    end = np.append(start[1:], n) if len(start) else start
    blank = space[start] & space[np.maximum(end - 1, 0)] if n else np.zeros(0, bool)
    slot = np.zeros(len(start), np.int64)
    slot[~blank] = known.slots(text, start[~blank], end[~blank], range_codes(text, start[~blank], end[~blank]))
    first, size = known.ends[slot], np.where(blank, 0, known.ends[slot + 1] - known.ends[slot] if len(known.ends) > 1 else 0)
    # A space that its word leaves alone joins the run of spaces before it.
    loose = ~blank & (size > 0) & (known.ids[np.minimum(first, max(0, len(known.ids) - 1))] == pieces.runs[1] if len(known.ids) else False)
    spaces = np.where(blank, end - start, loose.astype(np.int64))
    follows = np.concatenate([[False], blank[:-1] & (blank[1:] | loose[1:]) & ~edge[start[1:]]]) if len(start) else blank
    for i in np.flatnonzero(follows).tolist():
        spaces[i], spaces[i - 1] = spaces[i] + spaces[i - 1], 0
    kinds, which = np.unique(spaces, return_inverse=True)
    run_ids = [_run_ids(k, pieces.runs) for k in kinds.tolist()]
    run_size = np.array([len(x) for x in run_ids], np.int64)
    run_first = np.concatenate([[0], np.cumsum(run_size)[:-1]]) + len(known.ids) if len(kinds) else kinds
    values = np.concatenate([known.ids, np.array([y for x in run_ids for y in x], np.uint32)])
    both = np.stack([run_first[which], first + loose], axis=1).ravel(), np.stack([run_size[which], size - loose], axis=1).ravel()
    ids, total = gathered(values, *both)
    return ids, total[2 * np.searchsorted(start, bounds)]


def encoded(docs: DataFrame, model: str, text_column: str = "text") -> DataFrame:
    """Add column ids, the text's ids by the SentencePiece BPE model in file ``model``.

    Ids are those of the sentencepiece library for a model that normalises
    nothing, puts a space in front and falls back to bytes. A null or empty text
    has no ids. Other columns are kept; a column ids is replaced.
    """
    docs = docs.drop("ids")
    columns = docs.columns
    pieces = docs.sparkSession.sparkContext.broadcast(tuple(read_pieces(model)))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = Pieces(*pieces.value)
        if (key := zlib.crc32(b"\n".join(own.text))) not in _lexicons:
            _lexicons.clear()
            encoder = Encoder(own)
            _lexicons[key] = Lexicon(lambda units: flattened(encoder(units)))
        for batch in batches:
            for block in blocks(batch.column("__text")):
                ids, bounds = _encode(block, own, _lexicons[key])
                rows = batch.slice(block.first, block.last - block.first)
                yield pa.record_batch({c: rows.column(c) for c in columns} | {
                    "ids": pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), pa.array(ids.astype(np.int32)))})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    text = F.replace(F.col(text_column).cast("string"), F.lit(MARK), F.lit(" "))
    return docs.withColumn("__text", text).mapInArrow(run, f"{kinds}, ids array<int>")


def decoded(docs: DataFrame, model: str) -> DataFrame:
    """Add column decoded, the text that column ids stands for; null for null."""
    texts = read_pieces(model).text
    shared = docs.sparkSession.sparkContext.broadcast((np.frombuffer(b"".join(texts), np.uint8), np.array([len(x) for x in texts])))
    docs = docs.drop("decoded")
    columns = docs.columns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        data, size = shared.value
        first = np.cumsum(size) - size
        for batch in batches:
            for row in range(0, batch.num_rows, 256):
                rows = batch.slice(row, 256)
                column = rows.column("ids")
                ids, ends = column.flatten().to_numpy(zero_copy_only=False), np.concatenate([[0], np.cumsum(column.value_lengths().fill_null(0).to_numpy())])
                raw, total = gathered(data, first[ids], size[ids])
                raw, bounds = raw.tobytes(), total[ends].tolist()
                # The first space is the one that encoding put in front.
                found = [raw[i:j].removeprefix(b" ").decode(errors="replace") for i, j in zip(bounds, bounds[1:])]
                yield pa.record_batch({c: rows.column(c) for c in columns} | {
                    "decoded": pa.array(found, pa.string(), mask=column.is_null().to_numpy(zero_copy_only=False))})

    kinds = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(run, f"{kinds}, decoded string")


def document_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every document's ids by the model in TOKENIZER_DIR, and whether they read back as its text."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text")
    same = F.col("decoded") == F.coalesce("text", F.lit(""))
    return decoded(encoded(docs, model), model).select("doc_id", F.size("ids").alias("n_pieces"), same.alias("reads_back"), "ids")
