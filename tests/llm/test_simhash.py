import random
import re

import pytest
import xxhash

from loanlens.llm import simhash
from loanlens.llm.components import connect
from tests.llm.cases import documents, odd_texts, prose


def plain_fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << i for i in range(64) if 2 * sum(h >> i & 1 for h in hashes) > len(hashes))


def plain_groups(prints, distance=4):
    root = {i: i for i in prints}

    def find(i):
        while root[i] != i:
            i = root[i]
        return i

    ids = sorted(prints)
    for i in ids:
        for j in ids:
            if j < i and (prints[i] ^ prints[j]).bit_count() <= distance:
                a, b = sorted((find(i), find(j)))
                root[b] = a
    return {i: find(i) for i in prints}


@pytest.mark.parametrize("compared", [512, 2])
def test_groups_match_brute_force(spark, compared):
    rng = random.Random(9)
    texts = odd_texts()
    for n in (30, 300, 900):
        base = prose(rng, n).split(" ")
        for _ in range(25):
            copy = list(base)
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = "other"
            texts.append(" ".join(copy))
    got = simhash.group_near_duplicates(documents(spark, texts), compared=compared).collect()
    prints = {i: plain_fingerprint(t) for i, t in enumerate(texts)}
    assert {r.doc_id: r.fingerprint % (1 << 64) for r in got} == prints
    assert len(got) == len(texts)
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints)


def test_repeated_ids_and_empty_table(spark):
    rows = [(3, "a b c d e"), (3, "a b c d e"), (None, "a b c d e"), (None, "something else altogether here")]
    got = simhash.group_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id is None, r.component_id or -1) for r in got) == [(False, 3), (False, 3), (True, -1), (True, 3)]
    assert simhash.group_near_duplicates(documents(spark, ["x"]).limit(0)).count() == 0


def test_components_of_a_long_path_and_a_hub(spark):
    links = [(i, i + 1) for i in range(300)] + [(1000, i) for i in range(1001, 1300)] + [(5000, 5000)]
    random.Random(1).shuffle(links)
    got = {r.node: r.root for r in connect(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(1, 301)}, **{i: 1000 for i in range(1001, 1300)}}


def test_keeps_one_row_of_each_group_whatever_its_id(spark):
    rng = random.Random(12)
    one, two, three, four = (prose(rng, 80) for _ in range(4))
    rows = [(5, one, "a"), (5, two, "b"), (7, three, "c"), (7, three, "c"), (3, one, "d"), (9, two + "\n", "e"), (None, three, "f"), (None, four, "g"), (None, four, "g")]
    got = simhash.keep_first(spark.createDataFrame(rows, "doc_id long, text string, fingerprint string")).collect()
    assert sorted((r.doc_id or 0, r.text, r.fingerprint) for r in got) == sorted([(3, one, "d"), (5, two, "b"), (7, three, "c"), (0, four, "g")])
