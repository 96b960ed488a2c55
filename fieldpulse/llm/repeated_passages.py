"""Passages that occur more than once in a corpus, found with suffix arrays.

Cut points chosen by the text around them fall in every passage of the wanted
length, and at the same places in each copy. A passage can repeat only where the
text around its first cut point does, so cut points whose surroundings occur
once go no further. Texts around the others, without the part that they share,
meet by that part and are sorted by suffix; a passage repeats where a neighbour
in that order begins with it. Passages are measured in bytes, in words or in
both; a word then stands for one symbol of the text, whatever its length.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.blocks import Block, blocks, scramble, words
from fieldpulse.llm.suffixes import suffix_order
from fieldpulse.llm.tables import all_columns_kept, attached, lean, saved, small, with_repeated_keys

#: Different texts around one shared part that a task sorts together.
GROUP = 4096
#: Symbols sorted at a time.
SORTED = 200_000
#: Texts whose parts a task holds at a time.
TEXTS = 256


class Unit(NamedTuple):
    """Symbols that passages are measured in: ``width`` is 1 for bytes and 8 for
    the codes of words, ``length`` the symbols of a passage, and ``gram`` the
    symbols whose hash makes a position a cut point or not."""

    width: int
    length: int
    gram: int

    @property
    def core(self) -> int:
        """Symbols that all passages with the same first cut point share."""
        return self.length - (self.length - self.gram) // 3

    def symbols(self, block: Block) -> tuple[np.ndarray, np.ndarray]:
        """The symbols of a block and the bounds of its documents in them."""
        if self.width == 1:
            return block.data, block.bounds
        found = words(block, lower=False)
        return found.code, found.of


def _sliding(x: np.ndarray, width: int, best) -> np.ndarray:
    """The least or largest value of every window."""
    done = 1
    while done * 2 <= width:
        x = best(x[:-done], x[done:])
        done *= 2
    return best(x[:len(x) - (width - done)], x[width - done:]) if width > done else x


def cut_points(data: np.ndarray, bounds: np.ndarray, unit: Unit) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cut points of a block: position, first start and end of the text around it.

    Every passage of the unit's length that starts from ``first`` to ``position``
    has this cut point as its first one, wherever the passage stands.
    """
    length, gram = unit.length, unit.gram
    window = (length - gram) // 3 + 1
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none
    h = (scramble(np.arange(256, dtype=np.uint64))[data] if unit.width == 1 else data).astype(np.uint32)
    step = 1
    while step < gram:
        h = (h[:-step] * np.uint32(0x9E3779B1)) ^ (h[step:] + (h[:-step] >> np.uint32(15)))
        step *= 2
    highest = _sliding(_sliding(h, window, np.minimum), window, np.maximum)
    at = np.flatnonzero(h[window - 1:window - 1 + len(highest)] == highest)
    doc = np.searchsorted(bounds, at, "right") - 1
    inside = at + 2 * (window - 1) + gram <= bounds[doc + 1]
    at, doc = at[inside], doc[inside]
    first = bounds[doc]
    again = np.flatnonzero(doc[1:] == doc[:-1]) + 1
    first[again] = at[again - 1] + 1
    some = first + length <= bounds[doc + 1]
    at, doc, first = at[some], doc[some], first[some]
    return at, first, np.minimum(at + length, bounds[doc + 1])


def _codes(raw: bytes, start: np.ndarray, end: np.ndarray, seed: np.ndarray, width: int) -> np.ndarray:
    """A code of the symbols in each range."""
    ranges = zip((start * width).tolist(), (end * width).tolist(), seed.tolist())
    return np.fromiter((xxhash.xxh3_64_intdigest(raw[i:j], k) for i, j, k in ranges), np.uint64, len(start)).view(np.int64)


def _rows_with_cuts(batches: Iterator[pa.RecordBatch], units: list[Unit], keep_text: bool) -> Iterator[pa.RecordBatch]:
    """Codes of the part that all passages of a cut point share; with
    ``keep_text`` only those listed in column wanted, with their surroundings."""
    for batch in batches:
        for block in blocks(batch.column("text")):
            rows = batch.slice(block.first, block.last - block.first)
            found = []
            for unit in units:
                data, bounds = unit.symbols(block)
                at, first, end = cut_points(data, bounds, unit)
                raw = data.tobytes()
                codes = _codes(raw, at, at + unit.core, np.zeros_like(at), unit.width)
                doc = np.searchsorted(bounds, at, "right") - 1
                if not keep_text:
                    found.append((doc, codes))
                    continue
                of = np.searchsorted(at, bounds)
                good = np.concatenate([np.zeros(0, bool), *(
                    np.isin(codes[i:j], w) for i, j, w in zip(of, of[1:], rows.column("wanted").to_pylist()))])
                at, first, end, codes, doc = at[good], first[good], end[good], codes[good], doc[good]
                around = _codes(raw, first, end, at - first, unit.width)
                start = bounds[doc]
                found.append((doc, codes, around, np.full(len(at), unit.width), at - start, first - start, end - start))
            doc, *columns = (np.concatenate(x) for x in zip(*found))
            order = np.argsort(doc, kind="stable")
            of = pa.array(np.searchsorted(doc[order], np.arange(len(rows) + 1)), pa.int32())
            columns = [pa.array(x[order], pa.int64()) for x in columns]
            if keep_text:
                cuts = pa.StructArray.from_arrays(columns, ["core", "around", "width", "at", "first", "end"])
                yield pa.record_batch({"row_code": rows.column("row_code"), "copies": rows.column("copies"), "text": rows.column("text"),
                                       "cuts": pa.ListArray.from_arrays(of, cuts)})
            else:
                yield pa.record_batch({"row_code": rows.column("row_code"), "cores": pa.ListArray.from_arrays(of, columns[0])})


def _repeats(groups: list[tuple[tuple, int, int, bytes, bytes]], units: dict[int, Unit]) -> pa.RecordBatch:
    """For (group, code, width, left, right) the farthest and nearest start, counted
    back from the cut point, of passages that another text of the group has too."""
    tails = sorted({(g, right) for g, _, _, _, right in groups})
    rank = {tail: i + 1 for i, tail in enumerate(tails)}
    lefts = [np.frombuffer(left, np.uint8 if width == 1 else np.uint64).astype(np.uint64) for _, _, width, left, _ in groups]
    size = np.array([len(x) + 1 for x in lefts])
    ends = np.cumsum(size) - 1
    owner = np.repeat(np.arange(len(groups)), size)
    back = ends[owner] - np.arange(len(owner))
    kinds, ranks = np.unique(np.concatenate(lefts), return_inverse=True)
    text = np.zeros(len(owner) + 1, np.int64)
    text[np.flatnonzero(back)] = ranks + 1
    text[ends] = [len(kinds) + rank[g, right] for g, _, _, _, right in groups]
    owner, back = owner.tolist(), back.tolist()
    order = suffix_order(text)[1:]
    far, near = [-1] * len(groups), [units[width].length for _, _, width, _, _ in groups]
    for p, q in zip(order, order[1:]):
        d = back[p]
        if d == back[q]:
            (g, _, width, left, right), (h, _, _, left2, right2) = groups[i := owner[p]], groups[j := owner[q]]
            rest = (units[width].length - d - units[width].core) * width
            if g == h and len(right) >= rest <= len(right2) and right[:max(rest, 0)] == right2[:max(rest, 0)] and (
                    left[len(left) - d * width:] == left2[len(left2) - d * width:]):
                for k in (i, j):
                    far[k], near[k] = max(far[k], d), min(near[k], d)
    found = [i for i, d in enumerate(far) if d >= 0]
    return pa.record_batch({"around": pa.array([groups[i][1] for i in found], pa.int64()),
                            "far": pa.array([far[i] for i in found], pa.int64()), "near": pa.array([near[i] for i in found], pa.int64())})


def _cut_texts(texts: DataFrame, units: list[Unit]) -> DataFrame:
    """Texts with cut points whose shared part occurs twice, each text once."""
    rows = saved(texts.mapInArrow(lean(lambda b: _rows_with_cuts(b, units, False)), "row_code long, cores array<long>"))
    total = rows.agg(F.coalesce(F.sum(F.size("cores")), F.lit(0))).first()[0]
    wanted = saved(with_repeated_keys(rows, "cores", total).groupBy("row_code").agg(F.collect_set("key").alias("wanted")))
    # A text goes on once, however many copies it has.
    chosen = texts.join(small(wanted.select("row_code")), "row_code", "left_semi").groupBy("row_code").agg(
        F.count("*").alias("copies"), F.first("text").alias("text"))
    return saved(chosen.join(wanted, "row_code").select("row_code", "copies", "text", "wanted").mapInArrow(
        lean(lambda b: _rows_with_cuts(b, units, True)),
        "row_code long, copies long, text string, cuts array<struct<core:long,around:long,width:long,at:long,first:long,end:long>>"))


def _repeated_parts(cut: DataFrame, cuts: DataFrame, units: list[Unit]) -> DataFrame:
    """The farthest and nearest start, counted back from the cut point, of repeated
    passages in each surroundings of a cut point."""
    of_width = {unit.width: unit for unit in units}
    length = F.coalesce(*(F.when(F.col("one.width") == unit.width, unit.length) for unit in units))
    # Equal surroundings are sorted once; two of them make every passage in them a repeated one.
    different = saved(cuts.groupBy("core", "around").agg(
        F.sum("copies").alias("n"), F.min(F.struct("row_code", "width", "at", "first", "end")).alias("one")))
    sizes = different.groupBy("core").agg(F.count("*").alias("k"))
    alone = different.where("n > 1").select(
        "around", (F.col("one.at") - F.col("one.first")).alias("far"),
        F.greatest(F.lit(0), F.col("one.at") + length - F.col("one.end")).alias("near"))
    parts = F.ceil(F.col("k") / GROUP).cast("int")
    to_sort = different.join(sizes.where("k > 1"), "core").select(
        F.col("one.row_code").alias("row_code"), F.struct(
            "core", "around", parts.alias("parts"), "one.width", "one.at", "one.first", "one.end").alias("c"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Surroundings take many times the room of their text, so a few texts go at a time.
        for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
            out = [[], [], [], [], [], []]
            for text, found in zip(batch.column("text").to_pylist(), batch.column("c").to_pylist()):
                whole = one_text(text)
                raw = {width: of_width[width].symbols(whole)[0].tobytes() for width in {c["width"] for c in found}}
                for c in found:
                    width, at = c["width"], c["at"]
                    before = raw[width][c["first"] * width:at * width]
                    after = raw[width][(at + of_width[width].core) * width:c["end"] * width]
                    for column, x in zip(out, (c["core"], c["around"], c["parts"], width, before, after)):
                        column.append(x)
            kinds = pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary(), pa.binary()
            yield pa.record_batch([pa.array(x, k) for x, k in zip(out, kinds)], ["core", "around", "parts", "width", "before", "after"])

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, last = [], 0, None
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("core", "cell", "around", "width", "before", "after"))):
                if row[:2] != last and size >= SORTED:
                    yield _repeats(held, of_width)
                    held, size = [], 0
                last = row[:2]
                held.append((last, *row[2:]))
                size += len(row[4]) // row[3] + 1
        if held:
            yield _repeats(held, of_width)

    block = F.pmod("around", F.col("parts")).cast("int")
    surroundings = (
        to_sort.groupBy("row_code").agg(F.collect_list("c").alias("c")).join(cut.select("row_code", "text"), "row_code")
        .select("text", "c").mapInArrow(lean(read), "core long, around long, parts int, width long, before binary, after binary")
        # Very many surroundings of one part are cut into blocks, and each pair of blocks is sorted by itself.
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .withColumn("cell", F.least(block, "other") * F.col("parts") + F.greatest(block, "other"))
        .select("core", "cell", "around", "width", "before", "after")
    )
    sorted_out = surroundings.repartition("core", "cell").sortWithinPartitions("core", "cell").mapInArrow(
        lean(sort), "around long, far long, near long")
    return saved(alone.union(sorted_out).groupBy("around").agg(F.max("far").alias("far"), F.min("near").alias("near")))


def repeated_spans(texts: DataFrame, units: list[Unit]) -> DataFrame:
    """For texts that have repeated passages of any unit, each once: row_code, text
    and spans, the ranges that passages cover, in symbols of ``width``."""
    cut = _cut_texts(texts, units)
    cuts = cut.select("row_code", "copies", F.explode("cuts").alias("c")).select("row_code", "copies", "c.*")
    # Broadcast where it is small, for one passage may be in very many texts.
    found = small(_repeated_parts(cut, cuts, units))
    length = F.coalesce(*(F.when(F.col("width") == unit.width, unit.length) for unit in units))
    pieces = cuts.join(found, "around").select("row_code", F.struct(
        "width", (F.col("at") - F.col("far")).alias("start"), (F.col("at") - F.col("near") + length).alias("end")).alias("s"))
    spans = pieces.groupBy("row_code").agg(F.collect_set("s").alias("spans"))
    return cut.select("row_code", "text").join(spans, "row_code")


def one_text(text: str) -> Block:
    """A block of a single text."""
    data = np.frombuffer(text.encode(), np.uint8)
    return Block(0, 1, data, np.array([0, len(data)]))


def _merged(ranges: list[tuple[int, int]]) -> list[list[int]]:
    """Ranges in order, those that touch as one."""
    merged: list[list[int]] = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], end)
        else:
            merged.append([start, end])
    return merged


def _remove(batches: Iterator[pa.RecordBatch], words_go: bool) -> Iterator[pa.RecordBatch]:
    """Take repeated bytes out, and repeated words with them if ``words_go``."""
    for batch in (b.slice(i, TEXTS) for b in batches for i in range(0, len(b), TEXTS)):
        out = [[], [], [], [], []]
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
            raw, gone = text.encode(), [(s["start"], s["end"]) for s in spans if s["width"] == 1]
            runs = _merged([(s["start"], s["end"]) for s in spans if s["width"] != 1])
            if runs and words_go:
                w = words(one_text(text), lower=False)
                gone += [(int(w.start[i]), int(w.end[j - 1])) for i, j in runs]
            gone = _merged(gone)
            ends = [0, *(x for s in gone for x in s), len(raw)]
            kept = b"".join(raw[i:j] for i, j in zip(ends[::2], ends[1::2]))
            row = len(raw) - len(kept), len(gone), sum(j - i for i, j in runs), hashlib.sha256(kept).hexdigest(), kept.decode(errors="ignore")
            for column, x in zip(out, row):
                column.append(x)
        kinds = pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string()
        yield pa.record_batch([batch.column("row_code"), *(pa.array(x, k) for x, k in zip(out, kinds))],
                              ["row_code", "n_removed", "n_spans", "n_repeated_words", "kept_sha256", "kept"])


def without_repeats(docs: DataFrame, text_column: str = "text", length: int = 400, n_words: int | None = None,
                    words_go: bool = True) -> DataFrame:
    """Take out every byte covered by ``length`` bytes that also start elsewhere.

    With ``n_words``, runs of that many words that also start elsewhere are found
    too, however short the words; white space between them may differ, case may
    not. They are counted, and unless ``words_go`` is false they go.
    Texts count as UTF-8 bytes. Matches may overlap and may lie in the same
    text, never across texts; they are judged on the texts as given. All columns
    are kept and six are added, replacing any of their names: n_removed and
    n_spans (bytes taken out and runs of them), n_repeated_words (words in
    repeated runs of words), kept_sha256 (of the bytes left),
    and kept (the text left, without characters that lost a part). A null text
    counts as empty. Rows that repeat a text repeat all of it, if it is long enough.
    """
    docs = docs.drop("n_removed", "n_spans", "n_repeated_words", "kept_sha256", "kept", "row_code")
    text = F.coalesce(F.col(text_column).cast("string"), F.lit(""))
    docs = docs.withColumn("row_code", F.xxhash64(text))
    texts = docs.select("row_code", text.alias("text"))
    units = [Unit(1, length, 16)] + ([Unit(8, n_words, 4)] if n_words else [])
    changed = saved(repeated_spans(texts, units).select("row_code", "text", "spans").mapInArrow(
        lean(lambda b: _remove(b, words_go)), "row_code long, n_removed long, n_spans long, n_repeated_words long, kept_sha256 string, kept string"))
    none = F.lit(0).cast("long")
    return attached(docs, changed, "row_code", {
        "n_removed": none, "n_spans": none, "n_repeated_words": none, "kept_sha256": F.sha2(text, 256), "kept": text}).drop("row_code")


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document once passages of 400 bytes that occur twice are gone,
    and how many of its words are in repeated passages of over 50 words."""
    n_bytes = F.octet_length(F.coalesce("text", F.lit(""))).cast("long")
    docs = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text", n_bytes.alias("n_bytes"))
    return without_repeats(docs, n_words=51, words_go=False).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256",
        "n_repeated_words")


@all_columns_kept
def repeats_removed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents without repeated passages of over 50 words, or of 400 bytes where
    words are long or not set apart; one of which nothing is left goes."""
    found = without_repeats(docs, n_words=51)
    changed = F.col("n_removed") > 0
    return found.where(~changed | (F.trim("kept") != "")).withColumns({
        "text": F.when(changed, F.col("kept")).otherwise(F.col("text")),
        "n_chars": F.when(changed, F.length("kept").cast("long")).otherwise(F.col("n_chars")),
    }).select(docs.columns)
