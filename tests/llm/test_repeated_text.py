import random

from loanlens.llm import repeated_text
from tests.llm.cases import documents, odd_texts, prose


def brute_force(rows):
    """Removed bytes of each row, from the smallest id that each 50-byte string starts in."""
    first = {}
    order = lambda i: float("inf") if i is None else i
    for doc_id, text in rows:
        data = (text or "").encode()
        for p in range(len(data) - 49):
            first[data[p : p + 50]] = min(order(doc_id), first.get(data[p : p + 50], float("inf")))
    out = []
    for doc_id, text in rows:
        data, gone = (text or "").encode(), set()
        for p in range(len(data) - 49):
            if first[data[p : p + 50]] < order(doc_id):
                gone.update(range(p, p + 50))
        out.append((doc_id, len(data), len(gone), bytes(b for i, b in enumerate(data) if i not in gone)))
    return out


def outcome(df):
    return [(r.doc_id, r.n_bytes, sum(s.end - s.start for s in r.spans), bytes(r.kept)) for r in df.collect()]


def by_row(rows):
    return sorted(rows, key=lambda r: (r[0] is None, r[0] or 0, r[1:]))


def sample_rows():
    rng = random.Random(17)
    passages = [prose(rng, rng.randint(4, 40)) for _ in range(12)] + ["ab" * 60, "=" * 130]
    texts = [t if t is None or len(t) < 9000 else t[:9000] for t in odd_texts()]
    for _ in range(150):
        parts = [rng.choice(passages) if rng.random() < 0.5 else prose(rng, rng.randint(1, 12)) for _ in range(rng.randint(1, 6))]
        cut = rng.randint(0, 20)
        texts.append("".join(parts)[cut:])
    rows = list(enumerate(texts))
    rng.shuffle(rows)
    return [*rows, rows[0], (rows[1][0], rows[2][1]), (None, texts[20]), (None, texts[21])]


def test_matches_brute_force(spark, monkeypatch):
    rows = sample_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    expected = by_row(brute_force(rows))
    assert by_row(outcome(repeated_text.remove_repeats(docs))) == expected
    monkeypatch.setattr(repeated_text, "RANGE_BYTES", 5000)
    assert by_row(outcome(repeated_text.remove_repeats(docs))) == expected


def test_merge_keeps_order_and_shared_lengths():
    rng = random.Random(2)
    width = repeated_text.WIDTH
    runs = [sorted({bytes(rng.choices(b"ab", k=6)).ljust(width, b"x") for _ in range(rng.randint(0, 30))}) for _ in range(7)]
    common = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b, strict=False)) if x != y), min(len(a), len(b)))
    coded = [iter([(common(a, b), b) for a, b in zip([b"", *run], run, strict=False)]) for run in runs]
    merged = list(repeated_text.merge_runs(coded))
    entries = [e for _, _, e in merged]
    assert entries == sorted(e for run in runs for e in run)
    assert [s for s, _, _ in merged] == [common(a, b) for a, b in zip([b"", *entries], entries, strict=False)]


def test_empty_table(spark):
    assert repeated_text.remove_repeats(documents(spark, ["x"]).limit(0)).count() == 0
    assert outcome(repeated_text.remove_repeats(documents(spark, [None]))) == [(0, 0, 0, b"")]
