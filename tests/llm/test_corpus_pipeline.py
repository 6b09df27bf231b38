"""The whole way from documents to packed sequences, on small tables of made-up words."""

from __future__ import annotations

import corpus_pipeline

from gridclimate.session import fresh_path


def write_tables(spark, docs, items):
    """A folder with the tables that the pipeline reads. Without labels every document counts as good."""
    folder = fresh_path(spark, "pipeline-test")
    docs.write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(items, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    spark.createDataFrame([], "doc_id long, quality int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_takes_its_share(spark, make_docs, words):
    own = {i: " ".join(words[i * 60 : i * 60 + 60]) for i in range(20)}
    texts = {i: f"{text}\nAll pages of this site may be copied" for i, text in own.items()}
    item = " ".join(words[2000:2040])
    docs = make_docs([*texts.items(), (50, texts[3]), (51, f"{own[4]} {item}"), (52, None)])
    folder = write_tables(spark, docs, [(1, item)])
    pieces = corpus_pipeline.run(spark, folder).collect()
    # 50 copies 3, 51 holds a benchmark item; a document without text is an end mark alone.
    assert {p.doc_id for p in pieces} == {*range(20), 52}
    tokens = {p.doc_id: p.doc_tokens for p in pieces}
    assert tokens[52] == 1 and min(tokens[i] for i in range(20)) > 60

    kept = corpus_pipeline.drop_boilerplate(spark, docs, folder)
    assert {r.doc_id: r.text for r in kept.collect()} == {**own, 0: texts[0], 50: own[3], 51: f"{own[4]} {item}", 52: None}
    assert kept.columns == docs.columns


def test_long_notices_go_once(spark, make_docs, words):
    """Notices and the names in them are made up."""
    own = {i: " ".join(words[i * 60 : i * 60 + 60]) for i in range(12)}
    texts = {i: " ".join([f"{text}\nPlease ask", words[2000 + i], words[2100 + i], *words[2200:2230]]) for i, text in own.items()}
    docs = make_docs([*texts.items()])
    kept = corpus_pipeline.drop_boilerplate(spark, docs, write_tables(spark, docs, [(1, "a b c d")]))
    assert {r.doc_id: r.text for r in kept.collect()} == {**own, 0: texts[0]}


def test_no_documents(spark, make_docs):
    folder = write_tables(spark, make_docs([(1, "a")]).limit(0), [(1, "a b c d")])
    assert corpus_pipeline.run(spark, folder).count() == 0
