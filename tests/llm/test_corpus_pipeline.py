"""The pipeline drops bad, toxic and copied documents and packs the rest."""

import os
import random
from collections import Counter

import pytest

import corpus_pipeline


def test_stages_keep_columns_and_drop_documents(spark, sf001):
    docs = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, sf001)
        assert kept.columns == docs.columns
        assert 0 < kept.count() <= docs.count()
        docs = kept
    pieces = corpus_pipeline.run(spark, sf001)
    assert {r["doc_id"] for r in pieces.select("doc_id").distinct().collect()} == {
        r["doc_id"] for r in docs.select("doc_id").collect()}


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory):
    """Texts made up for the test, in a folder: clean, full of symbols, or with made-up insults; and odd rows.

    Returns the folder and what each id's rows should come to: how many rows are clean.
    """
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefghijklmnop", k=6)) for _ in range(4_000)]
    insults = ["zorgblat", "quaxfump", "vrentick"]

    def text(kind):
        found = draw.choices(words, k=90)
        if kind == "bad":
            found = [w if i % 2 else "##$$" for i, w in enumerate(found)]
        if kind == "toxic":
            found[20:50] = draw.choices(insults, k=30)
        return " ".join(found)

    kinds = ["bad" if i % 4 == 0 else "toxic" if i % 5 == 0 else "clean" for i in range(900)]
    rows = [(i, text(kind)) for i, kind in enumerate(kinds)]
    clean = Counter(i for i, kind in enumerate(kinds) if kind == "clean")
    rows += [rows[1], rows[1]]  # one row repeated
    rows += [(None, text("toxic")), (None, text("clean")), (2_000, None), (2_001, ""), (2_002, rows[2][1] + " more")]
    clean[None] = 1
    folder = str(tmp_path_factory.mktemp("odd"))
    # Columns whose names the stages use themselves.
    table = [(i, t, "en", "x", 5, "as it was", "original", 7) for i, t in rows]
    spark.createDataFrame(table, "doc_id long, text string, lang string, source string, n_chars long, n_words string, "
                                 "kept string, component_id int").write.parquet(f"{folder}/documents.parquet")
    labels = [(i, int(kind != "bad"), int(kind == "toxic")) for i, kind in enumerate(kinds)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder, clean


def test_odd_rows_come_to_what_is_defined(spark, odd_corpus):
    folder, clean = odd_corpus
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.saved(stage(spark, docs, folder), name)
    rows = docs.collect()
    assert Counter(r["doc_id"] for r in rows) == clean
    assert {tuple(r)[2:] for r in rows} == {("en", "x", 5, "as it was", "original", 7)}
    pieces = corpus_pipeline.run(spark, folder).collect()
    assert {r["doc_id"] for r in pieces} == set(clean)


def test_an_empty_corpus_gives_no_pieces(spark, odd_corpus, tmp_path):
    for table in ("documents", "labels"):
        spark.read.parquet(f"{odd_corpus[0]}/{table}.parquet").limit(0).write.parquet(str(tmp_path / f"{table}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
