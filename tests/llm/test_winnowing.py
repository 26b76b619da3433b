import random
import re
import time

import pyarrow as pa

from loanlens.llm import winnowing
from tests.llm.cases import documents, odd_texts, prose

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def brute_force(text, items):
    own, hit, named = words(text), set(), set()
    for item_id, item in items:
        there = words(item)
        size = min(10, len(there))
        windows = {tuple(there[i : i + size]) for i in range(len(there) - size + 1)} if there else set()
        for i in range(len(own) - size + 1):
            if tuple(own[i : i + size]) in windows:
                hit.update(range(i, i + size))
                named.add("" if item_id is None else str(item_id))
    return len(own), sorted(hit), sorted(named)


def check(spark, texts, items):
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    rows = winnowing.mark_overlaps(documents(spark, texts), benchmark).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert (r.n_words, r.hit_words, r.item_ids) == brute_force(texts[r.doc_id], items)
    return rows


def test_matches_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    items = [(i, prose(rng, n)) for i, n in enumerate([4, 9, 10, 11, 15, 40, 40, 80])] + [(8, None), (9, ""), (None, prose(rng, 12)), (10, "one")]
    items.append((11, items[5][1]))
    texts = odd_texts()
    for _ in range(60):
        source = rng.choice(items)[1] or ""
        cut = source.split(" ")
        a = rng.randint(0, len(cut) // 3)
        texts.append(prose(rng, rng.randint(0, 30)) + " " + re.sub("[a-z]", lambda m: m[0].upper(), " ".join(cut[a : a + rng.randint(5, 30)])) + " " + prose(rng, rng.randint(0, 30)))
    rows = check(spark, texts, items)
    assert sum(bool(r.hit_words) for r in rows) > 20
    monkeypatch.setattr(winnowing, "BLOCK_BYTES", 600)  # the same result when the benchmark needs several passes
    check(spark, texts, items)


def test_empty_tables(spark):
    check(spark, ["some text", None], [(1, None)])
    benchmark = spark.createDataFrame([], "item_id long, text string")
    assert [r.item_ids for r in winnowing.mark_overlaps(documents(spark, ["a b"]), benchmark).collect()] == [[]]


def test_a_line_common_to_items_and_text_takes_time_in_proportion():
    line = "this line of exactly twelve words stands in every item and text"
    items = winnowing.Fingerprints(pa.table({"item_id": [str(i) for i in range(2000)], "text": [f"x{i} {line} y{i}" for i in range(2000)]}), 10, 5)
    seconds = []
    for repeats in (1000, 4000):
        texts = pa.array([" ".join(f"{line} z{i}" for i in range(repeats))])
        start = time.process_time()
        _, places, named = winnowing.find_overlaps(texts, items, 10, 5)
        seconds.append(time.process_time() - start)
        assert len(places[0]) == 12 * repeats and len(named[0]) == 2000
    assert seconds[1] < 8 * seconds[0] + 0.5


def test_copies_of_an_item_are_dealt_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(winnowing, "BLOCK_BYTES", 400)
    text = "one passage that many items of the benchmark repeat word for word"
    check(spark, [f"so {text}", "nothing here"], [(i, text) for i in range(20)])


def test_no_documents(spark):
    benchmark = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert winnowing.mark_overlaps(documents(spark, ["a b"]).limit(0), benchmark).count() == 0
