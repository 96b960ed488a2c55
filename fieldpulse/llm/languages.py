"""Languages of texts, inferred as a mixture over the languages of their words."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fieldpulse.llm.blocks import BLOCK_BYTES, Block, blocks
from fieldpulse.llm.tables import all_columns_kept, lean

#: Letter triples are counted in a table of two to this power.
BITS = 18
#: Rounds of expectation and maximisation for each language set.
ROUNDS = 8
#: A triple shares two letters with each neighbour, so each counts as a third of the evidence.
EVIDENCE = 1 / 3
#: What a further language must add to the log-likelihood, times the log of the number of words.
PENALTY = 1.5

#: A-Z to a-z; other ASCII characters to a space, for they say little of a language.
_LETTER = np.arange(256, dtype=np.uint32)
_LETTER[:128] = 32
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)


def _triples(block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed letter triples around each letter, the words' first ones among
    them, and the first word of each document."""
    n = len(block.data)
    text = np.full(n + 2, 32, np.uint32)
    text[1:-1] = _LETTER[block.data]
    edge = np.zeros(n + 1, bool)
    edge[block.bounds] = True
    left, right = np.where(edge[:-1], 32, text[:-2]), np.where(edge[1:], 32, text[2:])
    letter = text[1:-1] != 32
    code = ((left << np.uint32(16)) | (text[1:-1] << np.uint32(8)) | right)[letter]
    code = (code * np.uint32(0x9E3779B1)) >> np.uint32(32 - BITS)
    first = np.flatnonzero((left == 32)[letter])
    start = np.flatnonzero(letter & (left == 32))
    return code, first, np.searchsorted(start, block.bounds)


def learned(labelled: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and each triple's log-probability in them, from all rows of text and lang."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: dict[str, np.ndarray] = {}

        def rows() -> Iterator[pa.RecordBatch]:
            for lang, n in held.items():
                some = np.flatnonzero(n)
                yield pa.record_batch({"lang": pa.array([lang] * len(some), pa.string()), "triple": pa.array(some, pa.int64()), "n": n[some]})
            held.clear()

        for batch in batches:
            langs = np.array(batch.column("lang").to_pylist(), object)
            for block in blocks(batch.column("text")):
                code, first, of = _triples(block)
                size = np.diff(np.append(np.append(first, len(code))[of], len(code)))[:-1]
                owner = np.repeat(langs[block.first:block.last], size)
                for lang in set(langs[block.first:block.last]):
                    held[lang] = held.get(lang, 0) + np.bincount(code[owner == lang], minlength=1 << BITS)
                if len(held) > 32:
                    yield from rows()
        yield from rows()

    counts = labelled.where("lang is not null and text is not null").select("text", "lang").mapInArrow(
        lean(count), "lang string, triple long, n long").groupBy("lang", "triple").agg(F.sum("n").alias("n")).toPandas()
    names = sorted(counts["lang"].unique())
    table = np.full((1 << BITS, len(names)), 0.5)
    table[counts["triple"], counts["lang"].map({x: i for i, x in enumerate(names)}).astype(int)] += counts["n"]
    return names, (np.log(table / table.sum(axis=0)) * EVIDENCE).astype(np.float32)


def _mixtures(evidence: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Language shares of documents; document i has the words ``of[i]`` to
    ``of[i + 1]``, at least one, whose log-likelihoods are rows of ``evidence``."""
    docs, kinds = len(of) - 1, evidence.shape[1]
    size = np.diff(of)
    best = evidence.max(axis=1, keepdims=True)
    chance = np.exp(evidence - best)
    alone = np.add.reduceat(evidence - best, of[:-1], axis=0, dtype=np.float64)

    def fit(share: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        for _ in range(ROUNDS):
            part = chance * np.repeat(share, size, axis=0)
            total = part.sum(axis=1, keepdims=True)
            share = np.add.reduceat(part / total, of[:-1], axis=0) / size[:, None].astype(np.float32)
        return share, np.add.reduceat(np.log(total[:, 0]), of[:-1], dtype=np.float64)

    # The set grows by the language with the next largest share while that pays.
    full, _ = fit(np.full((docs, kinds), 1 / kinds, np.float32))
    rank = np.argsort(np.argsort(-full, axis=1, kind="stable"), axis=1)
    top = alone.max(axis=1)
    sure = np.exp(alone - top[:, None])
    chosen = np.where(alone == top[:, None], 1 / sure.sum(axis=1, keepdims=True), 0)
    chosen[np.arange(kinds) != alone.argmax(axis=1)[:, None]] = 0
    for k in range(2, kinds + 1):
        start = np.where(rank < k, np.maximum(full, 1e-3), 0).astype(np.float32)
        share, likelihood = fit(start / start.sum(axis=1, keepdims=True))
        likelihood = likelihood - PENALTY * (k - 1) * np.log(size + 1)
        better = likelihood > top
        top, chosen[better] = np.where(better, likelihood, top), share[better]
    return chosen


def with_languages(docs: DataFrame, labelled: DataFrame, text_column: str = "text") -> DataFrame:
    """Add lang_pred, score and languages to ``docs``, learning from text and lang of ``labelled``.

    ``languages`` lists the languages of the text with their shares, largest
    first; lang_pred is the first and score its share, or for a text in one
    language the probability of that one against each other alone. A text that
    is null, empty or without a letter has lang_pred ``und``, score 0 and no
    languages; so have all texts where nothing is labelled. Columns of those
    three names are replaced; others are kept.
    """
    docs = docs.drop("lang_pred", "score", "languages")
    names, table = learned(labelled)
    model = docs.sparkSession.sparkContext.broadcast(table)
    kept = docs.schema

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            text = batch.column("__text")
            found: list[list[dict]] = []
            for block in blocks(text, BLOCK_BYTES // 2):
                code, first, of = _triples(block)
                shares = np.zeros((len(of) - 1, len(names)))
                some = np.flatnonzero(np.diff(of))
                if len(some) and names:
                    evidence = np.add.reduceat(model.value[code], first, axis=0)
                    shares[some] = _mixtures(evidence, np.append(of[some], of[-1]))
                ascii_letter = np.concatenate([[0], np.cumsum((_LETTER[block.data] != 32) & (block.data < 128))])
                plain = np.diff(ascii_letter[block.bounds]) > 0
                for i, share in enumerate(shares.tolist()):
                    if not plain[i] and not any(c.isalpha() for c in text[block.first + i].as_py() or ""):
                        share = []
                    found.append(sorted(({"lang": names[k], "share": min(1.0, x)} for k, x in enumerate(share) if x > 0),
                                        key=lambda x: (-x["share"], x["lang"])))
            languages = pa.array(found, pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))
            columns = {c: batch.column(c) for c in kept.names}
            yield pa.record_batch(columns | {
                "lang_pred": pa.array([x[0]["lang"] if x else "und" for x in found], pa.string()),
                "score": pa.array([x[0]["share"] if x else 0.0 for x in found], pa.float64()), "languages": languages})

    out = T.StructType([*kept.fields, T.StructField("lang_pred", T.StringType()), T.StructField("score", T.DoubleType()),
                        T.StructField("languages", T.ArrayType(T.StructType([
                            T.StructField("lang", T.StringType()), T.StructField("share", T.DoubleType())])))])
    return docs.withColumn("__text", F.col(text_column).cast("string")).mapInArrow(lean(predict), out)


def held_out(id_column: str = "doc_id") -> Column:
    """A quarter of the documents, by id, that nothing is learned from."""
    return F.coalesce(F.crc32(F.col(id_column).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learned from the labels of three quarters of them."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    found = with_languages(docs.select("doc_id", "text"), docs.where(~held_out()))
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "languages")


@all_columns_kept
def in_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a main language; a missing lang is filled in, and texts
    without letters or without a language of at least half their words go."""
    found = with_languages(docs, docs.where(~held_out()))
    return found.where("lang_pred <> 'und' and score >= 0.5").withColumn("lang", F.coalesce("lang", "lang_pred")).select(docs.columns)
