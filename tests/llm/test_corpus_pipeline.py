"""The stages one after another over a small corpus made up for the test."""

import os
import random

import pytest

import corpus_pipeline


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    pick = random.Random(9)
    words = [f"word{i}" for i in range(2000)]
    passage = " ".join(pick.choices(words, k=90))
    short = " ".join(pick.choices(["a", "to", "of", "is", "we", "on", "it", "I", "so", "up"], k=51))
    docs = []
    for i in range(160):
        text = " ".join(pick.choices(words, k=pick.randint(40, 150)))
        text += " grobian lummox dunderhead" if i % 4 == 0 else ""
        docs.append([i, f"{text} {passage}" if i in (1, 2) else text])
    for i in (6, 7):
        docs[i][1] += f" {short} end{i}"
    docs[5][1] += " password=abcdef123"
    docs += [[200, docs[3][1]], [201, docs[3][1] + " more"], [202, None], [203, ""], [204, ""], [3, docs[3][1]]]
    rows = [(i, t, "en", "s", len(t or "")) for i, t in docs]
    folder = str(tmp_path_factory.mktemp("corpus"))
    schema = "doc_id long, text string, lang string, source string, n_chars long"
    spark.createDataFrame(rows, schema).coalesce(1).write.parquet(os.path.join(folder, "documents.parquet"))
    labels = [(i, 1, int(i % 4 == 0)) for i in range(160)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))
    return folder, passage, short


def test_stages(spark, tables):
    folder, passage, short = tables
    docs = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    columns, seen = docs.columns, {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, folder).persist()
        assert docs.columns == columns
        seen[name] = sorted((r["doc_id"], r["text"]) for r in docs.collect() if r["text"] is not None)
        assert all(r["n_chars"] == len(r["text"]) for r in docs.collect() if r["text"] is not None)
        assert docs.filter("text is null").count() == 1
    kept = {i for i, _ in seen["toxicity"]}
    assert sum(i % 4 == 0 for i in kept if i < 160) <= 4 and sum(i % 4 != 0 for i in kept if i < 160) == 120
    assert sum(i in (3, 200, 201) for i, _ in seen["near duplicates"]) == 1
    assert sum(i in (203, 204) for i, _ in seen["near duplicates"]) == 2
    assert sum(passage in t for _, t in seen["near duplicates"]) == 2
    assert len(seen["repeated passages"]) == len(seen["near duplicates"])
    assert not any(passage in t for _, t in seen["repeated passages"])
    assert sum(short in t for _, t in seen["near duplicates"]) == 2
    assert not any(short in t for _, t in seen["repeated passages"])
    assert dict(seen["secrets"])[5].endswith("[secret]")


def test_near_duplicates_go_when_files_are_split_anew(spark, tmp_path, monkeypatch):
    pick = random.Random(2)
    texts = [" ".join(f"word{pick.randrange(2000)}" for _ in range(40)) for _ in range(40)]
    rows = [(i, texts[i % 40]) for i in range(80)]
    path = str(tmp_path / "documents.parquet")
    spark.createDataFrame(rows, "doc_id long, text string").repartition(9).write.parquet(path)
    find = corpus_pipeline.near_documents

    def find_and_split(*args, **kwargs):
        groups = find(*args, **kwargs)
        spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
        return groups

    monkeypatch.setattr(corpus_pipeline, "near_documents", find_and_split)
    try:
        kept = corpus_pipeline.drop_near_duplicates(spark, spark.read.parquet(path), "").collect()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert sorted(r["text"] for r in kept) == sorted(texts)


def test_run_packs_every_kept_document(spark, tables):
    pieces = corpus_pipeline.run(spark, tables[0]).collect()
    assert len({p["doc_id"] for p in pieces}) > 115
    assert all(len(p["ids"]) == 4 * p["length"] for p in pieces)
