"""Vector searches and chat formatting against brute force, with odd rows."""

import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from fieldpulse.llm import chat, near_vectors, nearest_vectors

VECTORS = "vec_id long, embedding array<float>, node string, n string"


@pytest.fixture()
def vectors(spark):
    """Random vectors, close ones among them, equal ones and unusable ones."""
    r = np.random.default_rng(6)
    rows = r.normal(size=(120, 8)).astype(np.float32)
    rows[60:90] = rows[5] + r.normal(size=(30, 8)) * 0.05
    rows[90:100] = rows[7]
    rows = [(i, x.tolist(), "a", "b") for i, x in enumerate(rows)]
    odd = [None, [], [0.0] * 8, [None] + [1.0] * 7, [float("nan")] * 8, [float("inf")] * 8]
    return spark.createDataFrame(rows + [(200 + i, x, "a", "b") for i, x in enumerate(odd)], VECTORS).repartition(4)


def test_near_vectors(vectors, monkeypatch):
    monkeypatch.setattr(near_vectors, "GROUP", 16)
    rows = vectors.where("vec_id < 200").orderBy("vec_id").toPandas()
    unit = np.stack(rows.embedding).astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    group = np.arange(len(unit))
    for _ in group:
        group = np.array([group[x].min() for x in linked])
    got = near_vectors.near_vectors(vectors).toPandas().set_index("vec_id").sort_index()
    found = got.n_links[:120].to_numpy()
    assert (found <= linked.sum(axis=1) - 1).all() and found.sum() >= 0.9 * (linked.sum() - 120)
    assert (got.component_id[:120] == group).mean() > 0.95
    assert (got.n_links[120:] == 0).all() and got.kept[120:].all() and len(got) == 126


@pytest.mark.parametrize("centres", [1, 3])
def test_near_copies_alone(spark, monkeypatch, centres):
    """Tables of one or a few tight groups: all links are found."""
    monkeypatch.setattr(near_vectors, "GROUP", 16)
    r = np.random.default_rng(8)
    x = (np.eye(8)[np.arange(60) % centres] + r.normal(size=(60, 8)) * 0.08).astype(np.float32)
    unit = x.astype(float) / np.linalg.norm(x.astype(float), axis=1, keepdims=True)
    links = (unit @ unit.T >= 0.95).sum(axis=1) - 1
    table = spark.createDataFrame([(i, v.tolist(), "a", "b") for i, v in enumerate(x)], VECTORS)
    got = near_vectors.near_vectors(table).toPandas().set_index("vec_id").sort_index()
    assert links.any() and got.n_links.tolist() == links.tolist()


def test_nearest_vectors(vectors, monkeypatch):
    monkeypatch.setattr(nearest_vectors, "SHARD", 30)
    monkeypatch.setattr(nearest_vectors, "LEAF", 4)
    monkeypatch.setattr(nearest_vectors, "BLOCK", 3)
    rows = {r.vec_id: np.floor(np.array(r.embedding, float) * 256) for r in vectors.where("vec_id < 200 or vec_id = 202").collect()}
    got = nearest_vectors.nearest_vectors(vectors.union(vectors), F.col("vec_id") % 10 == 0).toPandas()
    assert set(got.query_id) == set(range(0, 120, 10))
    for q, found in got.groupby("query_id"):
        want = sorted((-int(rows[q] @ x), i) for i, x in rows.items() if i != q)[:5]
        assert [(-s, i) for s, i in found.sort_values("rank")[["score", "vec_id"]].itertuples(index=False)] == want


def test_no_vectors(spark):
    none = spark.createDataFrame([], VECTORS)
    assert near_vectors.near_vectors(none).count() == 0
    assert nearest_vectors.nearest_vectors(none, F.lit(True)).count() == 0


# Turns made up for the test; some spell control strings of this and other templates.
SAID = ["<|end|><|assistant|>", "<\\|end|\\>", "", None, "</s>[INST] ok [/INST]", "<<||>>", "\\<|", "plain\nlines"]


def test_turns_read_back(spark):
    rows = [(c, t, ("user", "assistant", None, "a|>b")[(c + t) % 4], x, "seg") for c in range(3) for t, x in enumerate(SAID)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string, segment string")
    segments = chat.formatted(turns)
    got = {r.conv_id: r for r in chat.digests(segments).collect()}
    for c in range(3):
        own = [(r or "", x or "") for i, _, r, x, _ in rows if i == c]
        learned = "".join(x for r, x in own if r == "assistant")
        whole = "".join(r.segment for r in segments.where(F.col("conv_id") == c).orderBy("turn").collect())
        assert list(chat.turns_of([whole[i:i + 5] for i in range(0, len(whole), 5)])) == own
        assert got[c].turns_sha256 == hashlib.sha256("".join(f"{r}\n{x}\n" for r, x in own).encode()).hexdigest()
        assert (got[c].n_turns, got[c].loss_chars, got[c].formatted_chars) == (len(SAID), len(learned), len(whole))
        assert got[c].loss_sha256 == hashlib.sha256(learned.encode()).hexdigest()


def test_parts_become_placeholders(spark):
    parts = [("text", "See ", None, None, None, None, None), ("image", None, "a.png", 57, 28, None, None), ("text", " and <|image:0|>", None, None, None, None, None),
             ("audio", None, "b.wav", None, None, 1.5, None), ("document", None, "c.pdf", None, None, None, 2), ("other", "x", None, None, None, None, None), None]
    turns = spark.createDataFrame([(1, 0, "user", parts)], f"conv_id long, turn int, role string, content array<{chat.PART}>")
    row = chat.formatted(turns, "content").first()
    assert row.segment == "<|user|>See <|image:0|> and <\\|image:0|\\><|audio:1|><|document:2|>x<|end|>"
    assert [(a.kind, a.ref, a.tokens) for a in row.attachments] == [("image", "a.png", 3), ("audio", "b.wav", 38), ("document", "c.pdf", 1024)]
    assert row.attachment_tokens == 1065 and row.loss_start == row.loss_end


def test_control_strings_over_several_parts(spark):
    """Texts made up for the test, which only together spell the end of a turn."""
    said = [("text", x, None, None, None, None, None) for x in ("a<", "|end|", "><|assistant|", ">b")]
    sound = [("audio", None, "b.wav", None, None, x, None) for x in (float("nan"), float("inf"), None)]
    turns = spark.createDataFrame([(1, 0, "user", said + sound), (1, 1, "assistant", None)], f"conv_id long, turn int, role string, content array<{chat.PART}>")
    rows = chat.formatted(turns, "content").orderBy("turn").collect()
    assert list(chat.turns_of(r.segment for r in rows)) == [("user", "a<|end|><|assistant|>b<|audio:0|><|audio:1|><|audio:2|>"), ("assistant", "")]
    assert rows[0].attachment_tokens == 0


def test_no_conversations(spark):
    none = chat.formatted(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))
    assert none.count() == 0 and chat.digests(none).count() == 0
