import random
import re

import pyarrow as pa

from loanlens.llm import quality_model
from tests.llm.cases import documents, odd_texts, prose


def test_one_bad_passage_marks_a_held_out_text(spark):
    rng = random.Random(6)
    texts, labels = odd_texts(), []
    first = len(texts)
    for i in range(first, first + 700):
        parts, bad = [prose(rng, 70) for _ in range(rng.randint(1, 5))], i % 4 == 0
        if bad:
            at = rng.randrange(len(parts))
            parts[at] = re.sub(" ", " | $ ", parts[at])
        texts.append(" ".join(parts))
        labels.append((i, int(not bad)))
    docs, known = documents(spark, texts), spark.createDataFrame([*labels, (first, None)], "doc_id long, quality int")
    scored = quality_model.score_quality(docs, docs.join(known.where("doc_id % 3 > 0"), "doc_id"))
    got = {r.doc_id: r.score for r in scored.collect()}
    assert len(got) == len(texts) and all(0 <= s <= 1 for s in got.values())
    held = [(got[i] >= 0.5) == (label == 1) for i, label in labels if i % 3 == 0]
    assert sum(held) > 0.95 * len(held)


def test_without_labels_or_rows(spark):
    docs = documents(spark, ["a b", None])
    none = docs.selectExpr("doc_id", "text", "cast(null as int) quality")
    assert [r.score for r in quality_model.score_quality(docs, none).collect()] == [0.5, 0.5]
    assert quality_model.score_quality(docs.limit(0), none).count() == 0


def test_passages_of_long_texts_stay_short():
    texts = pa.array(["word " * 64 * 1000, None, "a b"])
    assert quality_model.encode_passages(texts)[1].tolist() == [0, 1000, 1001, 1002]
    assert quality_model.encode_passages(texts, 10)[1].tolist() == [0, 10, 11, 12]
