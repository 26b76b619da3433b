import random
import re
from collections import Counter

from pyspark.sql import functions as F

from loanlens.llm import quality_rules
from tests.llm.cases import documents, odd_texts, prose

BLANK = r"\x20\x09-\x0D"


def plain_counts(text):
    text = text or ""
    words = re.findall(f"[^{BLANK}]+", text)
    lines = [x for x in text.split("\n") if re.search(f"[^{BLANK}]", x)]
    windows = [tuple(words[i : i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {j for i, w in enumerate(windows) if often[w] > 1 for j in range(i, i + 8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(repeated)


def test_counts_match_brute_force(spark):
    rng = random.Random(4)
    texts = odd_texts()
    for _ in range(80):
        part = prose(rng, rng.randint(3, 15))
        texts.append(part * rng.randint(1, 4) + rng.choice(["\n", " # $|", ""]) + prose(rng, rng.randint(0, 30)) + "\n" + part)
    texts += ["a " * 50, "x\ny\nx\n \n \n\nx"]
    labels = spark.createDataFrame([], "doc_id long, quality int")
    got = quality_rules.judge_documents(documents(spark, texts), labels).collect()
    assert len(got) == len(texts)
    for r in got:
        expected = plain_counts(texts[r.doc_id])
        assert tuple(r[c] for c in quality_rules.COUNTS[:5]) == expected
        assert r.base_failed == (expected[0] < 20 or 100 * expected[4] > 30 * expected[0])
        assert r.kept == (not r.base_failed)  # nothing else to reject without labels


def labelled_documents(spark):
    """Plain prose is good here; texts full of symbols, or of shouted short words, are bad."""
    rng = random.Random(8)
    texts, labels = [], []
    for i in range(900):
        text, bad = prose(rng, rng.randint(30, 120)), i % 3 == 0
        if bad:
            text = re.sub(" ", " #$ " if i % 4 < 2 else "!! ", text)
        texts.append(text)
        labels.append((i, int(not bad)))
    return documents(spark, texts), spark.createDataFrame([*labels, (0, None), (5, labels[5][1]), (None, 0)], "doc_id long, quality int")


def test_learned_rules_hold_on_other_documents(spark):
    docs, labels = labelled_documents(spark)
    judged = quality_rules.judge_documents(docs, labels.where("doc_id % 2 = 0"))
    other = judged.join(labels.where("quality is not null").distinct(), "doc_id").where("doc_id % 2 = 1")
    right = other.agg(F.avg((F.col("kept") == (F.col("quality") == 1)).cast("int"))).first()[0]
    assert right > 0.97


def test_filter_keeps_whole_rows_of_good_documents(spark):
    docs, labels = labelled_documents(spark)
    kept = quality_rules.keep_good(docs, labels)
    assert kept.schema == docs.schema
    verdicts = quality_rules.judge_documents(docs, labels).where("kept")
    assert sorted(r.doc_id for r in kept.collect()) == sorted(r.doc_id for r in verdicts.collect())
    assert quality_rules.keep_good(docs.limit(0), labels).count() == 0
