"""Stages of the corpus pipeline on invented rows that repeat or lack an id."""

import os

import pytest
import sentencepiece

import corpus_pipeline
from pitwall.llm import pieces, queries, toxicity

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def passage(name, n=60):
    return " ".join(f"{name}{i}" for i in range(n))


def documents(spark, rows):
    return spark.createDataFrame([(i, t, "en", "s", len(t or "")) for i, t in rows], SCHEMA)


def found(df):
    return sorted(((r.doc_id, r.text) for r in df.collect()), key=str)


def test_repeated_rows_leave_one_whole_text(spark):
    a, b, c = passage("a"), passage("b"), passage("c")
    docs = documents(spark, [(1, a), (1, a), (2, b), (3, b + " end"), (3, c), (None, a + " end"), (None, passage("d")), (4, None), (4, None)])
    once = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    want = sorted([(1, a), (2, b), (3, c), (None, passage("d")), (4, None)], key=str)
    assert found(once) == want
    assert found(corpus_pipeline.cut_repeats(spark, once, "")) == want


def test_passages_are_cut_from_rows_without_an_id(spark):
    docs = documents(spark, [(None, "one " + passage("a")), (None, "two " + passage("a")), (5, "three"), (5, "four " + passage("a"))])
    assert found(corpus_pipeline.cut_repeats(spark, docs, "")) == sorted([(None, "one"), (None, "two"), (5, "three"), (5, "four")], key=str)


def test_toxic_rows_without_an_id_are_dropped(spark, monkeypatch):
    # Invented texts: "blarg" stands for insults.
    texts = [passage("blarg" if i % 2 else "fine") for i in range(40)]
    model = toxicity.fit_toxicity(texts, [i % 2 for i in range(40)])
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: model)
    docs = documents(spark, [(None, texts[0]), (None, texts[1]), (7, texts[0]), (7, texts[1])])
    assert found(corpus_pipeline.drop_toxic(spark, docs, "")) == sorted([(None, texts[0]), (7, texts[0])], key=str)


@pytest.mark.parametrize("name", [name for name, _ in corpus_pipeline.STAGES])
def test_stages_take_no_rows_and_odd_rows(spark, monkeypatch, name):
    """Empty tables, missing values, repeats, and further columns named like those the operators add."""
    monkeypatch.setattr(queries, "toxicity_model", lambda *_: None)
    stage = dict(corpus_pipeline.STAGES)[name]
    rows = [(1, passage("a"), None, "s"), (1, passage("a"), None, "s"), (2, None, "en", None), (None, "", "en", ""), (3, passage("a") + " end", "en", "s")]
    docs = spark.createDataFrame([(*r, len(r[1] or ""), "x", "y", 5) for r in rows],
                                 SCHEMA + ", kept_text string, component_id string, score int")
    assert stage(spark, docs.limit(0), "").count() == 0
    out = stage(spark, docs, "")
    assert out.count() > 0
    if name != "encode pieces":
        assert out.columns == docs.columns and {r.kept_text for r in out.collect()} == {"x"}


def test_mix_repeats_small_sources(spark):
    docs = documents(spark, [(i, passage("w", 10)) for i in range(800)])
    docs = docs.withColumn("source", (docs.doc_id % 2).cast("string"))
    sizes = {r.source: r["count"] for r in corpus_pipeline.mix(spark, docs, "").groupBy("source").count().collect()}
    # Half of all words lie in each source; together they fill 150%, of which the first may take twice its own size.
    assert sizes["0"] == 800 and abs(sizes["1"] - 400) < 60


def test_encoded_documents_have_the_library_ids(spark):
    library = sentencepiece.SentencePieceProcessor(model_file=os.path.join(os.environ["TOKENIZER_DIR"], pieces.MODEL_FILE))
    texts = ["Some words.", None, "", "日本語 x"]
    got = corpus_pipeline.encode(spark, documents(spark, list(enumerate(texts))), "").collect()
    assert {r.doc_id: r.ids for r in got} == {i: library.encode(t or "") for i, t in enumerate(texts)}
    assert {r.doc_id: r.decoded for r in got} == {i: library.decode(library.encode(t or "")) for i, t in enumerate(texts)}
