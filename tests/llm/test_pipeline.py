"""The corpus pipeline from start to end, on small made-up documents with odd rows."""

import os
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from test_texts import prose

#: Column names that stages use for themselves.
CLASHING = ["shared", "row_code", "kept", "score", "lang_pred", "languages", "text_code", "n_removed", "key", "node", "with.dot"]


@pytest.fixture()
def documents(spark):
    """Clean texts, near copies, a notice on many sites, a repeated passage, a text in no language and odd rows."""
    notice, passage = "Read more on our site", prose(500, 60)
    rows = [(i, f"{notice}\n{prose(i, 90)} {i}", "aa", f"site{i}") for i in range(20)]
    rows += [(30 + i, f"{prose(200 + i, 50)} {passage} x{i} {prose(300 + i, 50)}", "aa", "one") for i in range(2)]
    rows += [(40, prose(7, 90) + " 7", "aa", "one"), (41, "12 34 -- 56", None, "one"), (42, None, None, None), (43, "", "aa", None)]
    rows += [(None, prose(600, 80), None, "one"), (5, prose(601, 80), "aa", "one")]
    table = spark.createDataFrame([(*r, len(r[1] or "")) for r in rows], "doc_id long, text string, lang string, source string, n_chars long")
    return notice, passage, table


def test_stages_keep_clashing_columns(spark, documents):
    docs = documents[2].select("*", *(F.lit(c).alias(c) for c in CLASHING))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        out = stage(spark, docs, "")
        assert out.columns == docs.columns, name
        row = out.first()
        assert all(row[c] == c for c in CLASHING), name


def test_pipeline_gives_ids_of_cleaned_texts(spark, documents, scratch):
    notice, passage, docs = documents
    docs.write.parquet(f"{scratch}/documents.parquet")
    texts = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        texts = stage(spark, texts, scratch)
    left = [(r.doc_id, r.text) for r in texts.collect()]
    assert not any(notice in x or passage in x for _, x in left)
    assert {i for i, _ in left} == {*range(20), 30, 31, None}
    assert len(left) == 24  # two texts share an id

    model = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    want = sorted((str(i), [*model.encode(x, add_special_tokens=False).ids, 1]) for i, x in left)
    pieces = defaultdict(list)
    for r in corpus_pipeline.run(spark, scratch).orderBy("start").collect():
        pieces[r.doc_id, r.row] += r.ids
    assert sorted((str(i), ids) for (i, _), ids in pieces.items()) == want


def test_pipeline_of_no_documents(spark, documents, scratch):
    documents[2].limit(0).write.parquet(f"{scratch}/documents.parquet")
    assert corpus_pipeline.run(spark, scratch).count() == 0
