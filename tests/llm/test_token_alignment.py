import hashlib
import os
from collections import Counter

import pytest

from loanlens.llm import token_alignment as ta
from tests.llm.cases import documents, odd_texts

STRANGE = [" ", "  a", "a  b", " \n x", "▁x y", "<s> </s> <|endoftext|> a", "ﬁ ①", "日本 語 x", "\x00 a", "é é", "a \x1c b", "I'm 's 't", "a\t b", "▁", "᠎ a  b"]


def models():
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (ta.BYTE_MODEL, ta.PIECE_MODEL)]


@pytest.fixture(scope="module")
def plain():
    """Groups and links of a text from the definition, with both tokenizers run on the whole text."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer

    a_model, b_model = models()
    a_side, b_side = Tokenizer.from_file(a_model), SentencePieceProcessor(model_file=b_model)
    a_side.encode_special_tokens = True
    letters = {c: bytes([b]) for c, b in ta.byte_letters().items()}

    def piece(i):
        name = b_side.id_to_piece(i)
        return bytes([int(name[3:5], 16)]) if b_side.is_byte(i) else name.replace("▁", " ").encode()

    def groups(text):
        if not text:
            return []
        a, b = a_side.encode(" " + text, add_special_tokens=False).ids, b_side.encode(text)
        spelled = [b"".join(letters[c] for c in a_side.id_to_token(i)) for i in a], [piece(i) for i in b]
        if any(b"".join(x) != (" " + text).encode() for x in spelled):
            return []
        out, i, j, x, y, own = [], 0, 0, 0, 0, ([], [])
        while i < len(a) or j < len(b):
            if x <= y:
                own[0].append(a[i])
                x, i = x + len(spelled[0][i]), i + 1
            else:
                own[1].append(b[j])
                y, j = y + len(spelled[1][j]), j + 1
            if x == y:
                out.append(own)
                own = ([], [])
        return out

    return groups


def test_matches_whole_text_alignment(spark, plain, tmp_path):
    texts = odd_texts() + STRANGE
    spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    wanted = [plain(t) for t in texts]
    count = Counter((a[-1], b[-1]) for groups in wanted for a, b in groups)
    highest = Counter()
    for (_, b), n in count.items():
        highest[b] = max(highest[b], n)
    rows = ta.aligned_documents(spark, str(tmp_path)).collect()
    assert sorted(r.doc_id for r in rows) == list(range(len(texts)))
    for r in rows:
        groups = wanted[r.doc_id]
        links = [(a[-1], b[-1]) for a, b in groups]
        listed = ";".join(f"{','.join(map(str, a))}|{','.join(map(str, b))}" for a, b in groups)
        assert (r.n_a, r.n_b) == (sum(len(a) for a, _ in groups), sum(len(b) for _, b in groups))
        assert r.n_groups == r.n_links == len(groups)
        assert r.n_best == sum(count[x] == highest[x[1]] for x in links) and r.count_sum == sum(count[x] for x in links)
        assert r.groups_sha256 == (hashlib.sha256(listed.encode()).hexdigest() if groups else "")


def test_other_columns_stay_and_an_empty_table_gives_none(spark):
    docs = documents(spark, ["some words", None])
    rows = ta.add_alignment(docs.withColumnRenamed("n_words", "pairs"), *models()).orderBy("doc_id").collect()
    assert rows[0].decoded == "clash" and rows[0].groups.count("|") == rows[0].n_groups and sum(rows[0].times) == rows[0].n_groups
    assert (rows[1].n_a, rows[1].groups, rows[1].pairs) == (0, "", [])
    assert ta.score_links(ta.add_alignment(docs.limit(0), *models())).count() == 0
