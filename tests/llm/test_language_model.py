import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa

from loanlens.llm import language_model
from loanlens.llm.text import mix
from tests.llm.cases import documents, odd_texts


def tokens(text):
    return [*re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")), None]


def scores(spark, docs, train):
    return {r.doc_id: r for r in language_model.score_texts(docs, train).collect()}


def test_word_frequencies_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(language_model, "COMMON", 5)  # so that most words take the shuffle
    texts = odd_texts()
    docs = documents(spark, texts)
    got = scores(spark, docs, docs.where("doc_id % 2 = 0"))
    count = Counter(t for text in texts[::2] for t in tokens(text))
    total, distinct = sum(count.values()), len(count)
    assert len(got) == len(texts)
    for i, text in enumerate(texts):
        own = tokens(text)
        assert (got[i].n_tokens, got[i].n_known, got[i].train_tokens) == (len(own), sum(t in count for t in own), total)
        expected = sum(math.log10((count[t] + 0.5) / (total + 0.5 * (distinct + 1))) for t in own)
        assert math.isclose(got[i].base_score, expected, rel_tol=1e-9)
        assert got[i].score < 0


def chains(n, seed):
    """Texts in which each word has two likely followers."""
    rng, texts = random.Random(seed), []
    for _ in range(n):
        word, out = rng.randrange(300), []
        for _ in range(60):
            out.append(f"w{word}")
            word = (word * 7 + rng.choice([1, 1, 1, 5])) % 300
        texts.append(" ".join(out))
    return texts


def test_pairs_predict_held_out_texts_better_than_frequencies(spark, monkeypatch):
    docs = documents(spark, chains(400, 1))
    held = documents(spark, chains(50, 2))
    monkeypatch.setattr(language_model, "RANGE_WORDS", 3000)
    got = scores(spark, held, docs)
    assert sum(r.score for r in got.values()) > 0.4 * sum(r.base_score for r in got.values())
    monkeypatch.setattr(language_model, "BLOCK_BYTES", 600)  # the same scores when the filter needs several passes
    again = scores(spark, held, docs)
    assert all(math.isclose(r.score, again[i].score, rel_tol=1e-9) and r.n_tokens == again[i].n_tokens for i, r in got.items())


def test_a_pair_seen_once_counts(spark):
    got = scores(spark, documents(spark, ["a b", "a d"]), documents(spark, ["a b", "c d"]))
    assert got[0].score > got[1].score + 0.1 and math.isclose(got[0].base_score, got[1].base_score)


def test_scores_do_not_depend_on_how_many_words_are_common(spark, monkeypatch):
    docs, held = documents(spark, chains(100, 3)), documents(spark, [*chains(20, 4), "w1 unheard w2"])
    got = scores(spark, held, docs)
    monkeypatch.setattr(language_model, "COMMON", 20)
    again = scores(spark, held, docs)
    assert all(math.isclose(r.score, again[i].score, rel_tol=1e-6) for i, r in got.items())


def test_scores_match_brute_force_for_words_whose_hashes_begin_alike(spark, monkeypatch):
    words = np.array([f"w{i}" for i in range(20_000)])
    begin = mix(language_model.Tokens(pa.array([" ".join(words)])).hashes[:-1]) >> np.uint64(44)
    order = np.argsort(begin, kind="stable")
    alike = np.flatnonzero(np.diff(begin[order]) == 0)[:40]
    texts = [f"{words[order[i + k]]} {'xy'[k]}" for i in alike for k in (0, 1) for _ in range(1 + 2 * k)]
    own = [tokens(t) for t in texts]
    count, pairs = Counter(t for o in own for t in o), Counter(p for o in own for p in zip([None, *o], o, strict=False))
    size, kept, taken = sum(count.values()) + 0.5 * (len(count) + 1), {}, Counter()
    for (a, b), n in pairs.items():  # counts are known by the least one of their level
        kept[a, b] = max(x for x in language_model.LEVELS if x <= n) - 0.75
        taken[a] += kept[a, b]
    chance = lambda a, b: (kept[a, b] + (count[a] - taken[a]) * (count[b] + 0.5) / size) / count[a]
    for common in (5, 1000):
        monkeypatch.setattr(language_model, "COMMON", common)
        got = scores(spark, documents(spark, texts), documents(spark, texts))
        right = [math.isclose(got[i].score, sum(math.log10(chance(a, b)) for a, b in zip([None, *o], o, strict=False)), rel_tol=1e-6) for i, o in enumerate(own)]
        assert sum(right) > 0.9 * len(texts)  # the filter takes a few pairs for more frequent ones


def test_nothing_to_learn_from(spark):
    docs = documents(spark, ["a b", None])
    got = scores(spark, docs, docs.limit(0))
    assert [(got[i].n_tokens, got[i].n_known, got[i].train_tokens) for i in (0, 1)] == [(3, 0, 0), (1, 0, 0)]
