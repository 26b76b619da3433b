import random

from loanlens.llm import license_scan
from tests.llm.cases import documents, odd_texts, prose
from tests.llm.test_winnowing import words


def holds(text, notice, share):
    """Whether a run of twice the notice's length, at any multiple of it, has enough of its words."""
    own, there = words(text), words(notice)
    blocks = [set(own[i : i + 2 * len(there)]) for i in range(0, max(1, len(own)), len(there))]
    return max(len(b & set(there)) / len(set(there)) for b in blocks) >= share - 1e-9


def test_finds_every_block_that_holds_enough_words(spark):
    rng = random.Random(8)
    notices = [(str(i), prose(rng, n)) for i, n in enumerate([5, 8, 12, 30, 60])]
    texts = odd_texts()
    for _ in range(80):
        cut = rng.choice(notices)[1].split(" ")
        changed = [w if rng.random() > rng.choice([0, 0.2, 0.4]) else "other" for w in cut]
        texts.append(f"{prose(rng, rng.randint(0, 80))} {' '.join(changed)} {prose(rng, rng.randint(0, 80))}")
    rows = license_scan.mark_licenses(documents(spark, texts), notices, {}).collect()
    assert len(rows) == len(texts) and sum(bool(r.notices) for r in rows) > 40
    for r in rows:
        matching = {label for label, notice in notices if holds(texts[r.doc_id] or "", notice, 0.8)}
        listed = {p.label for p in r.notices}
        assert listed <= matching and bool(listed) == bool(matching)
        assert r.n_words == len(words(texts[r.doc_id])) and all(0 <= p.start < p.end <= r.n_words for p in r.notices)


def test_labels_of_known_notices(spark, tmp_path):
    rng = random.Random(2)
    texts = {
        0: f"{prose(rng, 50)} This program is free software; you can redistribute it and/or modify it\n# under the terms of the GNU General Public License as published by the Free Software Foundation {prose(rng, 40)}",
        1: "Licensed under CC BY 4.0.",
        2: "Licensed under CC-BY-NC 4.0.",
        3: "the MIT license and the APACHE License, or the MIT\nLicense",
        4: "We license the software to the public under general terms of use; permission is granted by the author.",
        5: None,
    }
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    rows = {r.doc_id: r for r in license_scan.document_licenses(spark, str(tmp_path)).collect()}
    assert {i: r.labels for i, r in rows.items()} == {0: "gpl", 1: "cc-by", 2: "cc-by,cc-by-nc", 3: "apache,mit", 4: "", 5: ""}
    assert (rows[3].n_base, rows[3].first_word, rows[3].last_word, rows[3].base_labels) == (3, 1, 9, "apache,mit")
    assert (rows[5].n_words, rows[5].first_word, rows[5].score) == (0, None, 0.0) and rows[3].score == 1.0


def test_empty_tables(spark):
    docs = documents(spark, ["cc by", None])
    assert license_scan.mark_licenses(docs.limit(0)).count() == 0
    assert [len(r.named) for r in license_scan.mark_licenses(docs, notices=[("none", "...")]).orderBy("doc_id").collect()] == [1, 0]
