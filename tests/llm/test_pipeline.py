"""All credentials in these tests are made up."""

import os
import random

import pytest

from tests.llm.cases import prose

pipeline = pytest.importorskip("corpus_pipeline")


def write_tables(spark, folder, documents, labels, benchmark):
    spark.createDataFrame(documents, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    spark.createDataFrame(benchmark, "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")


def test_every_stage_takes_effect_and_clean_documents_stay(spark, tmp_path):
    rng = random.Random(21)
    item = prose(rng, 25)
    texts = {i: prose(rng, 120) for i in range(40)}
    texts[40] = texts[3]
    texts[41] = f"{prose(rng, 60)} {item} {prose(rng, 60)}"
    texts[42] = texts[42 - 1 - 30].rstrip() + " token = '0123456789abcdef01234567'"
    texts[43], texts[44], texts[45] = "too short", None, "again and again " * 40
    del texts[11]
    rows = [(i, t, "en", "src0", len(t or "")) for i, t in texts.items()]
    write_tables(spark, str(tmp_path), rows, [(1, 1, 0), (2, 1, 0)], [(7, item)])
    got = {r.doc_id: r for r in pipeline.run(spark, str(tmp_path)).collect()}
    assert set(got) == {*range(40), 42} - {11}
    assert all(r.round_trip and r.n_tokens == len(r.token_ids) and r.n_chars == len(r.text) for r in got.values())
    assert got[42].text.endswith(" [secret]'") and all(got[i].text == texts[i] for i in got if i != 42)


def test_own_columns_come_out_unchanged(spark, tmp_path):
    rng = random.Random(22)
    own = {"n_words": 7, "hit_words": 8, "item_ids": 9, "secrets": "mine", "fingerprint": "fp", "statistics": 1}
    rows = [(i % 9, prose(rng, 150) + " token = '0123456789abcdef01234567'", "en", "src0", 3, *own.values()) for i in range(12)]
    write_tables(spark, str(tmp_path), [], [], [(1, "none of these words")])
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, n_words int, hit_words int, item_ids int, secrets string, fingerprint string, statistics int")
    for _, stage in pipeline.STAGES[:-1]:
        docs = stage(spark, docs, str(tmp_path))
        assert docs.columns[5:] == list(own)
    got = docs.collect()
    assert len(got) == len(rows) and sorted(r.doc_id for r in got) == sorted(i % 9 for i in range(12))
    assert all(r[5:] == tuple(own.values()) and r.text.endswith("[secret]'") for r in got)


def test_empty_tables(spark, tmp_path):
    write_tables(spark, str(tmp_path), [], [], [])
    assert pipeline.run(spark, str(tmp_path)).count() == 0
    assert os.listdir(tmp_path)
