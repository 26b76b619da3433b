"""All credentials in these tests are made up."""

import random
import re

from loanlens.llm import secret_scan
from tests.llm.cases import documents, odd_texts

ASSIGNED = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")


def brute_force(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [(secret_scan.KINDS[k], a, b) for a, k, b in sorted(found)]


def sample_texts():
    rng = random.Random(2)
    parts = ["é ", "password = ", "Api_Key:", "'", '"', "token", "=", "short", "0123456789abcdef" * 2, "AKIA", "ABCD1234" * 3, " ", "\n", "hunter2hunter", ":", "日"]
    return [*odd_texts(), *("".join(rng.choices(parts, k=rng.randint(1, 25))) for _ in range(400))]


def test_known_shapes_match_brute_force(spark):
    texts = sample_texts()
    rows = secret_scan.mark_secrets(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        assert [tuple(s) for s in r.secrets if s.kind != "novel"] == brute_force(texts[r.doc_id] or "")


def test_novelty_reports_random_keys_and_leaves_names(spark):
    key = "q9ZrT4vLx8Kp2NwYb7HsJd3F"
    texts = [f"the authorization header carries {key} here", "authorization getAuthorizationHeaderValue now", f"plain {key} text", f"bearer {key} and {key} again", "Secret: SGVsbG9Xb3JsZA"]
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secret_scan.mark_secrets(documents(spark, texts)).collect()}
    assert rows[0] == [("novel", key)] and rows[1] == [] and rows[2] == []
    assert rows[3] == [("novel", key)] * 2
    assert [k for k, _ in rows[4]] == ["assign"]


def test_values_of_sensitive_names_may_be_short_or_all_letters(spark):
    values = ["9f8a7b6c5d4e3f2a", "kQzXvBnMwTrYpLsDfGhJ", "x7Kq2mZp"]
    texts = [f"auth = {values[0]}", f'"private_key": "{values[1]}"', f"auth={values[2]};", "Author: Washington", "the authority of the government", "auth = authorization"]
    rows = {r.doc_id: [(s.kind, texts[r.doc_id][s.start : s.end]) for s in r.secrets] for r in secret_scan.mark_secrets(documents(spark, texts)).collect()}
    assert [rows[i] for i in range(6)] == [*([("novel", v)] for v in values), [], [], []]


def test_redaction_masks_every_secret_once(spark):
    texts = [*sample_texts(), "é token = 'abcdef0123456789abcdef0123' end"]
    docs = documents(spark, texts)
    out = secret_scan.redact(docs)
    assert out.columns == docs.columns
    got = {r.doc_id: r.text for r in out.collect()}
    assert got[len(texts) - 1] == "é [secret]' end"
    for i, text in enumerate(texts):
        if not brute_force(text or ""):
            assert got[i] == text or "[secret]" in got[i]
