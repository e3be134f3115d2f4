"""The pipeline's stages on a small made-up corpus with odd rows."""

from __future__ import annotations

import random

import corpus_pipeline
import pyarrow as pa

from tidemark.llm import packing
from tidemark.llm.queries import tokenizer

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def test_stages_keep_clean_documents_and_their_columns(spark, tmp_path):
    random.seed(3)
    said = {"aa": ["tharo", "wingath", "thesh", "owther"], "bb": ["lopia", "mirado", "cosala", "pidoro"]}
    texts = [(lang, " ".join(random.choice(said[lang]) + random.choice("abcdefgh") for _ in range(60))) for lang in said for _ in range(30)]
    near = texts[0][1].rsplit(" ", 1)[0] + " other"
    mail = texts[1][1] + " write to someone@mail.example"  # made up
    docs = [(i, t, lang, "s", len(t)) for i, (lang, t) in enumerate(texts)]
    docs += [(100, texts[0][1], None, None, None), (101, near, "aa", "s", 1), (102, None, "aa", "s", 0), (103, "12 !!", "bb", "s", 5), (104, mail, "aa", None, 1), docs[5]]
    at, kept = spark.createDataFrame(docs, SCHEMA), []
    at.write.parquet(f"{tmp_path}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        at = stage(spark, at, str(tmp_path))
        assert at.columns == ["doc_id", "text", "lang", "source", "n_chars"], name
        at.write.parquet(f"{tmp_path}/{name}")
        at = spark.read.parquet(f"{tmp_path}/{name}")
        kept.append({r["doc_id"]: r["text"] for r in at.collect()})
        assert at.count() == len(kept[-1]) or name == "language"
    clean = dict(enumerate(t for _, t in texts))
    assert set(kept[0]) == {*clean, 100, 101, 104}
    assert set(kept[1]) == {*clean, 101, 104}
    assert set(kept[2]) == set(clean), "the edited copies go with their originals"
    assert kept[3] == clean
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == set(clean)


def test_stages_take_an_empty_table(spark):
    docs = spark.createDataFrame([], SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, "").count() == 0


def test_texts_are_encoded_a_block_at_a_time(monkeypatch):
    monkeypatch.setattr(packing.F, "arrow_udf", lambda kind: lambda function: function)
    texts = pa.array(["made up " * 40_000] * 9)
    found = list(packing.pieces_of(iter([texts]), tokenizer("byte_bpe_50k.json"), 1024))
    assert sum(map(len, found)) == len(texts)
    assert len(found) > 1, "all results of a batch are held at once"
