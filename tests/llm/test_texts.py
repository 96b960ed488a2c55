"""Text operators against brute force, on small made-up texts with odd rows."""

import collections
import hashlib
import math
import os
import random
import zlib

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from fieldpulse.llm import hidden_markov, languages, near_texts, packing, pieces, repeated_passages, site_lines
from fieldpulse.llm.suffixes import suffix_order

WORDS = [a + b for a in ("ka", "lo", "mi", "tu", "re") for b in ("n", "s", "", "ra", "vel")]


def prose(seed, n):
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) for _ in range(n))


def odd_rows():
    """Nulls, blanks, repeated rows and ids, a long text and copies with changes."""
    base, long = prose(1, 150), prose(2, 6000)
    changed = base.split()
    changed[70] = "other"
    rows = [(1, base), (2, " ".join(changed)), (3, base.upper()), (3, base.upper()), (4, None), (5, ""), (6, " \n\t "), (7, "one"), (8, "ONE"),
            (9, long), (10, long + " end"), (11, prose(3, 90) + base[:700]), (12, "aaaa " * 300), (13, "é日 " * 200), (None, base), (14, "two words")]
    return [(i, x, "xx") for i, x in rows]


def tokens(text):
    return (text or "").encode().lower().split()


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_texts(texts, size, percent):
    rows = odd_rows()
    sets = []
    for _, x, _ in rows:
        w = tokens(x)
        sets.append({tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set())
    group = list(range(len(rows)))
    for _ in rows:
        for i, a in enumerate(sets):
            for j, b in enumerate(sets):
                if a and b and 100 * len(a & b) >= percent * len(a | b):
                    group[i] = group[j] = min(group[i], group[j])
    least = {g: min((rows[i][0] for i in range(len(rows)) if group[i] == g and rows[i][0] is not None), default=None) for g in group}
    want = sorted(((r[0] or -1, len(s), least[g]) for r, s, g in zip(rows, sets, group)), key=str)
    got = near_texts.near_texts(texts(rows), size=size, percent=percent).collect()
    assert sorted(((r.id or -1, r.n, r.component) for r in got), key=str) == want


def test_near_texts_in_blocks(texts, monkeypatch):
    """Groups larger than a block give the same result."""
    rows = [(i, prose(1, 200) + f" copy{i}", "xx") for i in range(40)] + [(99, prose(5, 200), "xx")]
    monkeypatch.setattr(near_texts, "GROUP", 7)
    got = {r.id: r.component for r in near_texts.near_texts(texts(rows)).collect()}
    assert got == {i: 0 for i in range(40)} | {99: 99}


def test_one_of_each_group_goes_by_row(spark, texts):
    """Null and repeated ids: each different text stays once, and blank texts all stay."""
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (5, a + " end"), (5, b), (None, c), (None, c + " end"), (None, a), (7, d), (7, d), (None, ""), (None, ""), (8, None)]
    got = near_texts.one_of_each_group(spark, texts([(i, x, "xx") for i, x in rows]), "").collect()
    assert sorted((r.text or "").removesuffix(" end") for r in got) == sorted([a, b, c, d, "", "", ""])
    assert {r.doc_id for r in got if r.text == a} == {1}


def test_suffix_order():
    r = np.random.default_rng(0)
    for _ in range(500):
        text = np.append(r.integers(1, r.integers(2, 5), r.integers(0, 30)), 0)
        assert suffix_order(text) == sorted(range(len(text)), key=lambda i: text.tolist()[i:])


@pytest.mark.parametrize("group", [4096, 2])
def test_repeated_passages(texts, monkeypatch, group):
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    shared = prose(9, 120)[:500]
    rows = odd_rows() + [(20 + k, prose(30 + k, 60) + shared + prose(50 + k, 60), "xx") for k in range(6)]
    raw = [(x or "").encode() for _, x, _ in rows]
    seen = collections.Counter(x[p:p + 400] for x in raw for p in range(len(x) - 399))
    want = []
    for (i, _, _), x in zip(rows, raw):
        gone = np.zeros(len(x) + 1, bool)
        for p in range(len(x) - 399):
            if seen[x[p:p + 400]] > 1:
                gone[p:p + 400] = True
        kept = bytes(np.frombuffer(x, np.uint8)[~gone[:-1]])
        want.append((i or -1, int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()))
    got = repeated_passages.without_repeats(texts(rows)).collect()
    assert sorted((r.doc_id or -1, r.n_removed, r.n_spans, r.kept_sha256) for r in got) == sorted(want)


def test_copies_of_a_text_are_cut_once(texts, monkeypatch):
    sizes, saved = [], repeated_passages.saved
    monkeypatch.setattr(repeated_passages, "saved", lambda df: sizes.append((df.columns, (out := saved(df)).count())) or out)
    text = prose(3, 120)
    got = repeated_passages.without_repeats(texts([(i, text, "xx") for i in range(20)] + [(20, prose(4, 120), "xx")])).collect()
    assert {r.doc_id: r.n_removed for r in got} == {i: len(text.encode()) if i < 20 else 0 for i in range(21)}
    assert [n for columns, n in sizes if {"text", "cuts"} <= set(columns)] == [1]


@pytest.mark.parametrize("group", [4096, 2])
def test_repeated_runs_of_words(texts, monkeypatch, group):
    """Runs of 51 short words go, runs of 50 stay, and long words still count by bytes."""
    monkeypatch.setattr(repeated_passages, "GROUP", group)
    run, short, long = prose(60, 53), prose(61, 50), prose(62, 120).replace(" ", "_")[:420]
    rows = [(k, f"{prose(70 + k, 40 + k)} w{k} {x} v{k} {prose(80 + k, 60)}", "xx") for k, x in enumerate(
        [run, run.replace(" ", "\n"), run, short, short, long, long, " ".join(run.split()[1:]), run.upper()])]
    split = [x.split() for _, x, _ in rows]
    seen = collections.Counter(tuple(w[p:p + 51]) for w in split for p in range(len(w) - 50))
    got = {r.doc_id: r for r in repeated_passages.without_repeats(texts(rows), n_words=51).collect()}
    for (i, x, _), w in zip(rows, split):
        gone = {q for p in range(len(w) - 50) if seen[tuple(w[p:p + 51])] > 1 for q in range(p, p + 51)}
        if long in x:
            assert long not in got[i].kept and not gone
        else:
            assert got[i].kept.split() == [t for q, t in enumerate(w) if q not in gone]
            assert bool(gone) == (i in (0, 1, 2, 7))


def test_repeats_removed_by_words(spark, texts):
    run = prose(60, 53)
    assert len(run) < 400
    rows = [(k, f"{prose(70 + k, 40)} w{k} {run} v{k} {prose(80 + k, 60)}", "xx") for k in range(2)]
    for r in repeated_passages.repeats_removed(spark, texts(rows), "").collect():
        assert run not in r.text and r.n_chars == len(r.text)


def test_packing_round_trip(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    rows = [r for r in odd_rows() if r[0] not in (None, 3)] + [(30, "A<|endoftext|>b <|ENDOFTEXT|> it's Σ", "xx")]
    model, got = Tokenizer.from_file(path), collections.defaultdict(list)
    out = packing.packed(texts(rows).repartition(3), path).toPandas()
    for r in out.sort_values("start").itertuples():
        got[r.doc_id].append(r)
    for i, text, _ in rows:
        ids = np.array([*model.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        at = 0
        for r in got[i]:
            assert (r.start, r.doc_tokens, r.ids_crc32) == (at, len(ids), zlib.crc32(ids[at:at + r.length].tobytes()))
            at += r.length
        assert at == len(ids)
    for _, s in out.sort_values("offset").groupby("sequence_id"):
        total = int(s.length.sum())
        assert s.offset.tolist() == [0, *np.cumsum(s.length)[:-1]]
        assert total <= 2048 and total & (total - 1) == 0


def test_pieces_match_the_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    model, r = sentencepiece.SentencePieceProcessor(model_file=path), random.Random(4)
    parts = ["a", "e", "the", "ing", " ", "  ", "\n", "\t", "1", "日", "ö", "\U0001f600", ".", "aaaa", "<s>", "\0", " " * 19]
    rows = [(i, "".join(r.choice(parts) for _ in range(r.randrange(30))), "xx") for i in range(2000)] + odd_rows()
    got = pieces.decoded(pieces.encoded(texts(rows), path), path).collect()
    assert len(got) == len(rows)
    for row in got:
        assert row.ids == model.encode(row.text or "")
        assert row.decoded == (row.text or "")


def test_scores(texts, monkeypatch):
    monkeypatch.setattr(hidden_markov, "COUNTED", 20)
    rows = [(i, x, "xx") for i, x in enumerate(x for _, x, _ in odd_rows())] + [(100 + i, prose(i, 80), "xx") for i in range(60)]
    out = {r.doc_id: r for r in hidden_markov.scored(texts(rows), F.col("doc_id") % 7 == 2).collect()}
    seen = collections.Counter(w for i, x, _ in rows if i % 7 != 2 for w in [*tokens(x), None])
    total = sum(seen.values())
    for i, x, _ in rows:
        w = [*tokens(x), None]
        base = sum(math.log10((seen[t] + 1) / (total + len(seen) + 1)) for t in w)
        got = out[i]
        assert (got.held_out, got.n_tokens, got.n_known, got.train_tokens) == (i % 7 == 2, len(w), sum(t in seen for t in w), total)
        assert math.isclose(got.base_score, base, rel_tol=1e-9)
        assert got.score < 0


def test_forward_recursion_sums_all_paths():
    r = np.random.default_rng(3)
    k = hidden_markov.STATES
    model = hidden_markov.Model(r.dirichlet(np.ones(k), 2), r.dirichlet(np.ones(k), k), r.random((hidden_markov.PAD + 1, k)))
    model.emit[hidden_markov.PAD] = 1
    text = np.array([3, 5, 3, hidden_markov.END])
    way = model.start[0] * model.emit[text[0]]
    for s in text[1:]:
        way = np.array([sum(way[i] * model.step[i, j] for i in range(k)) * model.emit[s, j] for j in range(k)])
    padded = np.append(text, [hidden_markov.PAD] * 3)[:, None]
    assert math.isclose(hidden_markov._log_likelihoods(model, padded)[0], math.log(way.sum()), rel_tol=1e-9)


def test_languages(texts):
    """Two made-up languages, a text in both, and texts without letters."""
    other = str.maketrans("aeioulmnrstkv", "yäuöeüpgbzfdw")
    rows = [(i, prose(i, 60), "aa") for i in range(20)] + [(100 + i, prose(i, 60).translate(other), "bb") for i in range(20)]
    asked = texts([(1, prose(90, 40), None), (2, prose(91, 40).translate(other), None), (3, prose(92, 90) + " " + prose(93, 40).translate(other), None),
                   (4, None, None), (5, "", None), (6, "12 -- 34 …", None)])
    got = {r.doc_id: r for r in languages.with_languages(asked, texts(rows)).collect()}
    assert [got[i].lang_pred for i in range(1, 7)] == ["aa", "bb", "aa", "und", "und", "und"]
    assert {x.lang for x in got[3].languages} == {"aa", "bb"} and abs(got[3].score - 90 / 130) < 0.1


def test_site_lines(texts):
    rows = [(i, f"{prose(i, 30)}\n Shared notice \n\n{prose(50 + i, 30)}", None) for i in range(12)]
    rows += [(20 + i, f"{prose(80 + i, 30)}\nrare notice", None) for i in range(9)] + [(40, None, None), (41, "", None), (42, "Shared notice", None)]
    got = {r.doc_id: r for r in site_lines.without_site_lines(texts(rows)).collect()}
    for i, x, _ in rows:
        assert got[i].kept == (x.replace(" Shared notice \n", "") if x and i < 12 else x)
        assert got[i].n_removed == (i < 12)


def test_site_lines_of_short_pages_and_copies(texts):
    """Short pages lose long boilerplate; a document copied to many sites keeps its lines."""
    notice, article = prose(1, 60), [prose(2, 50), prose(3, 40), prose(4, 30)]
    pages = [(i, f"{notice}\n{prose(10 + i, 5)} {i}", None) for i in range(12)]
    copies = [(20 + i, "\n".join([f"site {i}", *article]), None) for i in range(12)]
    with_notice = [(40 + i, "\n".join([notice, *article]), None) for i in range(3)]
    got = {r.doc_id: r for r in site_lines.without_site_lines(texts(pages + copies + with_notice)).collect()}
    for i, x, _ in pages + copies + with_notice:
        assert got[i].kept == x.replace(notice + "\n", "")
        assert got[i].n_removed == (notice in x)


@pytest.mark.parametrize("n", [2, 3])
def test_several_notices_on_short_pages(texts, n):
    notices = ["All rights reserved.", "Subscribe to our letter today", "Cookies help us to serve you"][:n]
    pages = [(i, "\n".join([*notices[:1], f"{prose(i, 4)} {i}", *notices[1:]]), None) for i in range(40)]
    same = [(50 + i, "\n".join(notices), None) for i in range(3)]
    got = {r.doc_id: r for r in site_lines.without_site_lines(texts(pages + same)).collect()}
    assert all(got[i].kept == f"{prose(i, 4)} {i}" and got[i].n_removed == n for i in range(40))
    assert all(got[i].kept == x for i, x, _ in same)


def test_words_in_repeated_runs_are_counted(texts):
    run = prose(60, 53)
    rows = [(k, f"{prose(70 + k, 40)} w{k} {run} v{k}", "xx") for k in range(2)] + [(9, prose(5, 200), "xx")]
    got = {r.doc_id: r for r in repeated_passages.without_repeats(texts(rows), n_words=51, words_go=False).collect()}
    assert {i: r.n_repeated_words for i, r in got.items()} == {0: 53, 1: 53, 9: 0}
    assert all(got[i].kept == x for i, x, _ in rows)


def test_empty_tables(texts):
    none = texts([])
    folder = os.environ["TOKENIZER_DIR"]
    for out in (near_texts.near_texts(none), repeated_passages.without_repeats(none), site_lines.without_site_lines(none),
                packing.packed(none, f"{folder}/word_bpe_49k.json"), pieces.encoded(none, f"{folder}/piece_bpe_32k.model"),
                languages.with_languages(none, none), hidden_markov.scored(none, F.lit(False))):
        assert out.count() == 0
