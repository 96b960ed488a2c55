"""A hidden Markov language model, trained on a whole corpus and scoring whole texts.

A state emits a symbol: a frequent word, the end of a text, or the class of all
other words with one ending. Within a class, words follow their counts over the
corpus. Counts, training and scoring run over every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fieldpulse.llm.blocks import LOWER, Block, blocks, scramble, words
from fieldpulse.llm.tables import saved

STATES = 8
ROUNDS = 6
#: The most frequent words, with a symbol of their own.
OWN = 16_384
#: The most frequent words whose counts go to every task; the counts of others are joined.
COUNTED = 131_072
#: Classes of words by their last three letters.
CLASSES = 1024
#: Training cuts texts into runs of so many words; scoring never cuts.
RUN = 256
#: Cells of one padded matrix of symbols.
CELLS = 1 << 18
#: Distinct words that a task counts before it passes them on.
HELD = 500_000

END, PAD = OWN + CLASSES, OWN + CLASSES + 1
#: The end of a text among the words' codes.
END_WORD = -1


class Model(NamedTuple):
    """Probabilities of the first state, of the next one, and of each symbol;
    ``start[1]`` holds for runs that go on within a text."""

    start: np.ndarray
    step: np.ndarray
    emit: np.ndarray


def _word_codes(block: Block) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all words, their class in the lowest bits, and the documents' bounds."""
    found = words(block)
    ending = np.zeros(len(found.code), np.uint64)
    for k in (1, 2, 3):
        at = found.end - k
        ending = ending * np.uint64(256) + np.where(at >= found.start, LOWER[block.data[np.maximum(at, 0)]], 0).astype(np.uint64)
    code = (found.code & np.uint64((1 << 63) - CLASSES)) | (scramble(ending) % np.uint64(CLASSES))
    return code.view(np.int64), found.of


def word_counts(texts: DataFrame) -> DataFrame:
    """How often each word, and the end of a text, occurs: columns word and n."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, n, ends = np.zeros(0, np.int64), np.zeros(0, np.int64), 0
        for batch in batches:
            ends += batch.num_rows
            for block in blocks(batch.column(0)):
                more, times = np.unique(_word_codes(block)[0], return_counts=True)
                keys, at = np.unique(np.concatenate([keys, more]), return_inverse=True)
                n = np.bincount(at, np.concatenate([n, times]), len(keys)).astype(np.int64)
                if len(keys) > HELD:
                    yield pa.record_batch({"word": keys, "n": n})
                    keys, n = keys[:0], n[:0]
        yield pa.record_batch({"word": np.append(keys, END_WORD), "n": np.append(n, ends)})

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).where("n > 0")


def _matrices(symbols: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of similar length side by side: their numbers and a matrix of
    symbols, a row for each place in the text."""
    size = np.array([len(x) for x in symbols], np.int64)
    order, first = np.argsort(-size, kind="stable"), 0
    while first < len(order):
        rows = max(1, CELLS // max(1, size[order[first]]))
        some = order[first:first + rows]
        matrix = np.full((len(some), size[some[0]]), PAD, np.int32)
        matrix[np.arange(matrix.shape[1]) < size[some][:, None]] = np.concatenate([symbols[i] for i in some])
        yield some, matrix.T
        first += rows


def _expected(model: Model, symbols: np.ndarray, later: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Expected counts of first states, steps and symbols by forward and backward recursion."""
    emit = model.emit[symbols]
    ahead, scale = np.empty_like(emit), np.empty((*symbols.shape, 1), emit.dtype)
    now = model.start[later]
    for t in range(len(symbols)):
        now = (now @ model.step if t else now) * emit[t]
        scale[t] = now.sum(axis=1, keepdims=True)
        ahead[t] = now = now / scale[t]
    back = np.ones_like(now)
    step, emitted = np.zeros_like(model.step, np.float64), np.empty_like(emit)
    for t in range(len(symbols) - 1, -1, -1):
        emitted[t] = ahead[t] * back
        if t:
            back = emit[t] * back / scale[t]
            step += ahead[t - 1].T @ (back * (symbols[t] != PAD)[:, None])
            back = back @ model.step.T
    start = np.stack([emitted[0][later == k].sum(axis=0, dtype=np.float64) for k in (0, 1)])
    flat = symbols.ravel()
    counts = np.stack([np.bincount(flat, emitted[:, :, k].ravel(), PAD + 1) for k in range(STATES)], axis=1)
    return start, step * model.step, counts


def _log_likelihoods(model: Model, symbols: np.ndarray) -> np.ndarray:
    """Natural log-probabilities of whole texts by the scaled forward recursion."""
    now, total = np.broadcast_to(model.start[0], (symbols.shape[1], STATES)), np.zeros(symbols.shape[1])
    for at in range(0, len(symbols), RUN):
        part = symbols[at:at + RUN]
        emit, scale = model.emit[part], np.empty(part.shape)
        for t in range(len(part)):
            now = (now @ model.step if at + t else now) * emit[t]
            scale[t] = now.sum(axis=1)
            now = now / scale[t][:, None]
        total += np.log(scale).sum(axis=0)
    return total


def trained(encoded: DataFrame, frequency: np.ndarray) -> Model:
    """Baum-Welch over all rows of column symbols; ``frequency`` counts each symbol."""
    noise = np.random.default_rng(0).normal(size=(PAD + 1, STATES))
    usual = (frequency + 1e-6) / (frequency + 1e-6).sum()
    emit = usual[:, None] * np.exp(noise)
    start, step = np.full((2, STATES), 1 / STATES), np.full((STATES, STATES), 0.1 / STATES) + 0.9 * np.eye(STATES)
    columns = [f"s{k}" for k in range(STATES)]
    context = encoded.sparkSession.sparkContext
    for _ in range(ROUNDS + 1):
        emit = emit / emit[:PAD].sum(axis=0)
        emit[PAD] = 1
        model = Model(start.astype(np.float32), step.astype(np.float32), emit.astype(np.float32))
        if _ == ROUNDS:
            break
        shared = context.broadcast(tuple(model))

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            total = None
            for batch in batches:
                texts = [np.frombuffer(x, np.uint16) for x in batch.column(0).to_pylist()]
                runs = [x[i:i + RUN] for x in texts for i in range(0, len(x), RUN)]
                later = np.array([i > 0 for x in texts for i in range(0, len(x), RUN)], int)
                for some, matrix in _matrices(runs):
                    new = _expected(Model(*shared.value), matrix, later[some])
                    total = new if total is None else tuple(x + y for x, y in zip(total, new))
            if total is not None:
                counts = np.concatenate([total[2][:PAD], total[0], total[1]])
                yield pa.record_batch({"row": np.arange(len(counts)), **{c: counts[:, k].copy() for k, c in enumerate(columns)}})

        counts = encoded.select("symbols").mapInArrow(expect, "row long, " + ", ".join(f"{c} double" for c in columns)).groupBy(
            "row").agg(*(F.sum(c).alias(c) for c in columns)).toPandas().sort_values("row")[columns].to_numpy()
        if not len(counts):
            break
        emit[:PAD] = counts[:PAD] + 100 * usual[:PAD, None]
        start = (counts[PAD:PAD + 2] + 1) / (counts[PAD:PAD + 2] + 1).sum(axis=1, keepdims=True)
        step = (counts[PAD + 2:] + 1) / (counts[PAD + 2:] + 1).sum(axis=1, keepdims=True)
    return model


def _most_frequent(counts: DataFrame) -> np.ndarray:
    """Up to ``COUNTED`` words and their counts, the most frequent first. A
    histogram of counts sets the limit, so that tasks pass on no other words."""
    size = F.floor(F.log("n") * 50).alias("size")
    least, total = 1 << 62, 0
    for row in sorted(counts.groupBy(size).agg(F.count("*").alias("k")).collect(), reverse=True):
        total += row.k
        if total > COUNTED:
            break
        least = row.size
    top = counts.where(size >= least).toPandas().to_numpy(np.int64).reshape(-1, 2)
    return top[np.lexsort((top[:, 0], -top[:, 1]))]


def scored(docs: DataFrame, held_out: Column, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score every text by a model of those where ``held_out`` is false.

    Returns for each row its id, held_out, n_tokens (words and one end), n_known
    (those that occur in training texts), train_tokens (all of these), base_score
    (the log10 probability by smoothed word counts) and score (that by the hidden
    Markov model). A null or empty text is its end alone. Rows that repeat are
    scored, and learned from, each for itself. Other columns are not read.
    """
    texts = docs.select(F.col(text_column).cast("string").alias("text"), F.col(id_column).alias("id"),
                        F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = saved(word_counts(texts.where("not held_out").select("text")))
    tokens, kinds = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    ends = counts.where(F.col("word") == END_WORD).agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    others = counts.where(F.col("word") != END_WORD)
    top = _most_frequent(others)
    in_class = np.ones(CLASSES)
    for row in others.groupBy(F.col("word").bitwiseAND(CLASSES - 1).alias("k")).agg(F.sum(F.col("n") + 1).alias("n")).collect():
        in_class[row.k] += row.n
    np.subtract.at(in_class, top[:OWN, 0] & (CLASSES - 1), top[:OWN, 1] + 1)
    symbol = np.minimum(np.arange(len(top)), OWN)
    order = np.argsort(top[:, 0])
    frequency = np.zeros(PAD + 1)
    frequency[:min(OWN, len(top))] = top[:OWN, 1]
    frequency[OWN:END], frequency[END] = in_class - 1, ends
    context = docs.sparkSession.sparkContext
    known = context.broadcast((top[order, 0], top[order, 1], symbol[order], np.log10(in_class)))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        word, n, own, share = known.value
        row = TaskContext.get().partitionId() << 40
        for batch in batches:
            for block in blocks(batch.column("text")):
                codes, of = _word_codes(block)
                at = np.minimum(np.searchsorted(word, codes), max(0, len(word) - 1))
                found = word[at] == codes if len(word) else np.zeros(len(codes), bool)
                kind = codes & (CLASSES - 1)
                count = np.log10(np.where(found, n[at] if len(word) else 0, 0) + 1.0)
                single = found & ((own[at] if len(word) else np.full(len(codes), OWN)) < OWN)
                symbols = np.where(single, own[at] if len(word) else 0, OWN + kind).astype(np.uint16)
                sums = [np.concatenate([[0], np.cumsum(x)])[of] for x in (found, count, np.where(single, 0, count - share[kind]))]
                rare = np.concatenate([[0], np.cumsum(~found)])[of]
                rows = batch.slice(block.first, block.last - block.first)
                size = len(of) - 1
                yield pa.record_batch({
                    "row": row + np.arange(size), "id": rows.column("id"), "held_out": rows.column("held_out"),
                    "n_tokens": np.diff(of) + 1, "n_known": np.diff(sums[0]) + int(ends > 0), "counted": np.diff(sums[1]), "within": np.diff(sums[2]),
                    "symbols": pa.array([np.append(symbols[i:j], np.uint16(END)).tobytes() for i, j in zip(of, of[1:])], pa.binary()),
                    "rare": pa.ListArray.from_arrays(pa.array(rare, pa.int32()), pa.array(codes[~found]))})
                row += size

    kind = texts.schema["id"].dataType.simpleString()
    encoded = saved(texts.mapInArrow(encode, f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, counted double, "
                                             "within double, symbols binary, rare array<long>"))
    model = context.broadcast(tuple(trained(encoded.where("not held_out"), frequency)))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [np.frombuffer(x, np.uint16) for x in batch.column("symbols").to_pylist()]
            total = np.zeros(len(texts))
            for some, matrix in _matrices(texts):
                total[some] = _log_likelihoods(Model(*model.value), matrix) / np.log(10)
            yield pa.record_batch({c: batch.column(c) for c in batch.schema.names if c != "symbols"} | {"chain": total})

    rare = encoded.select("row", F.explode("rare").alias("word")).join(others, "word").groupBy("row").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1)).alias("log"))
    chained = encoded.drop("rare").mapInArrow(score, f"row long, id {kind}, held_out boolean, n_tokens long, n_known long, counted double, "
                                                     "within double, chain double")
    log, end = F.coalesce("log", F.lit(0.0)), float(np.log10(ends + 1))
    return chained.join(rare, "row", "left").select(
        F.col("id").alias(id_column), "held_out", "n_tokens", (F.col("n_known") + F.coalesce("more", F.lit(0))).alias("n_known"),
        F.lit(int(tokens)).cast("long").alias("train_tokens"),
        (F.col("counted") + log + end - F.col("n_tokens") * float(np.log10(tokens + kinds + 1))).alias("base_score"),
        (F.col("chain") + F.col("within") + log).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Log-probabilities of all documents, a seventh of which the model never saw."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return scored(docs, F.crc32(F.col("doc_id").cast("string")) % 7 == 2)
