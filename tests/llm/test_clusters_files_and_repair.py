"""Clustering, token files and conversation repair against brute force, with odd rows."""

import collections
import hashlib
import os
import random
from functools import lru_cache

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldpulse.llm import centroids, token_files, turn_repair

VECTORS = "vec_id long, embedding array<double>, cluster string, id string"


def lloyd(ids, grid, clusters, rounds):
    """All distances in every round."""
    first = sorted(range(len(ids)), key=lambda i: hashlib.sha256(f"1:{ids[i]}".encode()).hexdigest())[:clusters]
    centres = [grid[i] for i in first]
    for done in range(rounds + 1):
        far = np.array([[sum((int(a) - int(b)) ** 2 for a, b in zip(x, c)) for c in centres] for x in grid])
        own = far.argmin(axis=1)
        if done < rounds:
            centres = [[sum(int(x[k]) for x in grid[own == a]) // int((own == a).sum()) for k in range(len(c))] if (own == a).any() else c
                       for a, c in enumerate(centres)]
    return own, far.min(axis=1), centres


@pytest.mark.parametrize(("spread", "rounds"), [(1.0, 3), (0.05, 6), (40_000.0, 2)])
def test_clusters(spark, spread, rounds):
    """Even and tight vectors, ties on a coarse grid, and numbers that need wide integers."""
    r = np.random.default_rng(4)
    x = r.normal(size=(150, 5)) * spread + r.integers(0, 4, (150, 1)) * spread * 2
    x[100:110] = x[3]
    odd = [None, [], [0.0] * 4, [None] + [1.0] * 4, [float("nan")] * 5, [float("inf")] * 5, [1e300] * 5]
    rows = [(i, v.tolist(), "a", "b") for i, v in enumerate(x)] + [(500 + i, v, "a", "b") for i, v in enumerate(odd)]
    table = spark.createDataFrame(rows, VECTORS).repartition(5)
    got = centroids.clustered(table, size=5, clusters=7, rounds=rounds).toPandas().sort_values("vec_id")
    own, far, centres = lloyd(range(150), np.floor(x * 64).astype(int), 7, rounds)
    assert got.vec_id.tolist() == list(range(150))
    assert got.cluster.tolist() == own.tolist() and got.distance.tolist() == far.tolist()
    assert set(got.inertia) == {int(far.sum())}
    for a, part in got.groupby("cluster"):
        assert set(part.cluster_inertia) == {int(far[own == a].sum())}
        assert set(part.centroid_sha256) == {hashlib.sha256(",".join(str(int(k)) for k in centres[a]).encode()).hexdigest()}


def test_few_vectors_to_cluster(spark):
    rows = [(1, [1.0, 0.0], "a", "b"), (None, [5.0, 0.0], "a", "b"), (1, [1.0, 0.0], "a", "b")]
    got = centroids.clustered(spark.createDataFrame(rows, VECTORS), size=2).collect()
    assert sorted((r.vec_id or 0, r.distance) for r in got) == [(0, 0), (1, 0), (1, 0)]
    assert centroids.clustered(spark.createDataFrame([], VECTORS)).count() == 0


def test_only_expired_gaps_are_compared():
    """Centroids that hardly move leave the heaps of far clusters as they are."""
    r = np.random.default_rng(2)
    grid = np.concatenate([r.integers(-5, 5, (50, 3)), r.integers(995, 1005, (50, 3))])
    centres = np.array([[0, 0, 0], [1000, 1000, 1000]])
    own, gap = centroids._nearest(grid, centres)
    heaps = [(np.sort(gap[own == a]), np.flatnonzero(own == a)[np.argsort(gap[own == a])].astype(np.int32)) for a in range(2)]
    same, gained = centroids._reassign(grid, heaps, centres + 1, np.array([3.5, 3.5]))
    assert same[0] is heaps[0] and same[1] is heaps[1] and not gained.any()


# Texts made up for the test: white space of all kinds, contractions, marks of tokenizers and of this library.
PARTS = ["a", " the", "ing ", "  ", "\n", "\t \n", "'s", "'ll", "12", "日本", "ö", "\U0001f600", "...", "<|endoftext|>", " ", "   ", "　",
         "\x00", "\x85", token_files.BREAK, "word", " word", " " * 9]


def test_ids_read_back(spark, texts, scratch, monkeypatch):
    monkeypatch.setattr(token_files, "SHARD", 300)
    path, r = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), random.Random(1)
    rows = [(i * 7 - 900, "".join(r.choice(PARTS) for _ in range(r.randrange(25))), "xx") for i in range(400)]
    rows += [(5000, None, "xx"), (5001, "", "xx"), (5002, "long words " * 3000, "xx"), (None, "no id", "xx")] + [(6000, f"copy {i % 3}", "xx") for i in range(300)]
    token_files.write_ids(texts(rows).repartition(6), f"{scratch}/ids", path)
    model, want = Tokenizer.from_file(path), collections.defaultdict(list)
    for i, x, _ in rows:
        want[i].append((*model.encode(x or "", add_special_tokens=False).ids, 0))
    got, at = collections.defaultdict(list), 0
    for row in token_files.read_ids(spark, f"{scratch}/ids").orderBy("start").collect():
        ids = tuple(np.frombuffer(row.ids, "<u4").tolist())
        assert (row.start, row.n_tokens) == (at, len(ids)) and (not got or row.doc_id >= max(got))
        got[row.doc_id].append(ids)
        at += len(ids)
    assert {i: sorted(x) for i, x in got.items()} == {i: sorted(x) for i, x in want.items() if i is not None}
    asked = spark.createDataFrame([(-900,), (-900,), (-899,), (6000,), (None,), (99999,), (5000,)], "doc_id long")
    found = collections.Counter(x.doc_id for x in token_files.read_ids(spark, f"{scratch}/ids", asked).collect())
    assert found == {-900: 1, 6000: 300, 5000: 1}


def test_no_documents_to_write(spark, texts, scratch):
    token_files.write_ids(texts([]), f"{scratch}/ids", os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    assert token_files.read_ids(spark, f"{scratch}/ids").count() == 0
    assert token_files.read_ids(spark, f"{scratch}/ids", texts([(1, "a", "xx")])).count() == 0


@pytest.mark.parametrize("n", [0, 1, 2, 1000, 70_000])
def test_perfect_hash(n):
    keys = np.unique(np.random.default_rng(n).integers(-(1 << 62), 1 << 62, n))
    index = token_files.PerfectHash.of(keys)
    assert sorted(index(keys).tolist()) == list(range(len(keys)))


SPACE = " \t\n\x0b\x0c\r"


def cheapest(turns):
    """Faults of ordered (role, text) turns, and the cheapest repair by trying all edits."""
    seen, faults = set(), []
    for turn in turns:
        end = turn[1].rstrip(SPACE)[-1:]
        faults.append("blank" if not end else "duplicate" if turn in seen else "" if end in ".!?" else "truncated")
        seen.add(turn)
    follows, names = {"": "su", "s": "u", "u": "a", "a": "u"}, {"u": "user", "a": "assistant"}

    @lru_cache(None)
    def best(i, state, inserted=0):
        ways = [(0, "", ())] if i == len(turns) and state in ("", "a") else []

        def go(cost, edit, at, state, turn, inserted=0):
            c, audit, rest = best(at, state, inserted)
            ways.append((cost + c, edit + audit, turn + rest))

        for x in follows[state].replace("s", "") if inserted < 3 else "":
            go(2, "I", i, x, ((names[x], ""),), inserted + 1)
        if i < len(turns):
            go(3, "D", i + 1, state, ())
            if faults[i] not in ("blank", "duplicate"):
                more = faults[i] == "truncated"
                if turns[i][0][:1] and turns[i][0][:1] in follows[state]:
                    go(more, "K", i + 1, turns[i][0][:1], (turns[i],))
                for x in follows[state].replace("s", ""):
                    go(more + 2, "R", i + 1, x, ((names[x], turns[i][1]),))
        return min(ways, default=(1 << 40, "", ()))

    return faults, best(0, "")


@pytest.mark.parametrize("stretch", [16, 1])
def test_repair(spark, monkeypatch, stretch):
    """Made-up conversations with all kinds of faults, whole and spread over many stretches."""
    monkeypatch.setattr(turn_repair, "STRETCH", stretch)
    r = random.Random(7)
    said = ["Yes.", "No!", "Why?", "and then", "", " \t\n", "Done. \n", None, "日本。"]
    rows = [(c, r.choice([None, *range(9)]), r.choice(["user", "assistant", "user", "assistant", "system", "tool", None]), r.choice(said) if r.random() < 0.5
             else f"Turn {r.random()}.", "x") for c in range(150) for _ in range(r.randrange(12))] + [(None, 1, "user", "Lost.", "x")]
    table = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, fault string").repartition(5)
    ids = spark.range(151).withColumnRenamed("id", "conv_id")
    got = {x.conv_id: x for x in turn_repair.repair_summaries(table, ids).collect()}
    assert len(got) == 151
    for c in range(151):
        own = sorted(((t is not None, t or 0, role or "", text or "") for i, t, role, text, _ in rows if i == c))
        faults, (cost, audit, left) = cheapest([x[2:] for x in own])
        known = {t for some, t, _, _ in own if some}
        pairs = [a[2][:1] + b[2][:1] for a, b in zip(own, own[1:])]
        assert (got[c].cost, got[c].audit) == (cost, audit)
        assert got[c].repaired_sha256 == hashlib.sha256("\n".join(f"{a}:{b}" for a, b in left).encode()).hexdigest()
        assert [got[c][x] for x in ("blank", "duplicate", "truncated")] == [faults.count(x) for x in ("blank", "duplicate", "truncated")]
        assert got[c].gaps == (max(known) - min(known) + 1 - len(known) if known else 0)
        assert got[c].illegal == sum(x not in ("su", "ua", "au") for x in pairs)


def test_repaired_turns(spark):
    """Turns made up for the test: one lacks an answer, one is there twice."""
    rows = [(1, 0, "user", "Hi?"), (1, 1, "user", "Hi?"), (1, 2, "user", "Bye."), (1, 3, "assistant", "Bye.")]
    got = turn_repair.repaired(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    left = [(x.edit, x.role, x.text) for x in got.orderBy("place", "step").collect()]
    assert left == [("K", "user", "Hi?"), ("D", None, None), ("I", "assistant", ""), ("K", "user", "Bye."), ("K", "assistant", "Bye.")]
    assert turn_repair.repaired(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0
    assert got.agg(F.sum("cost")).first()[0] == 5
