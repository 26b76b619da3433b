import base64
import os

import pytest
import tiktoken

from loanlens.llm import byte_pair
from tests.llm.cases import documents, odd_texts

PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], byte_pair.RANK_FILE)


def test_encodes_like_the_public_library_and_decodes_back(spark, rank_file):
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(rank_file, "rb"))}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = [*odd_texts(), "don't 'start ''s '", "it'll we've I'd\n\n  x", "<|endoftext|>", "a" * 5000, "１２ ³ ٣x", "'", "' s", "x  'd"]
    got = byte_pair.encode_texts(documents(spark, texts), rank_file)
    assert got.columns == ["doc_id", "text", "lang", "source", "n_chars", "n_words", "token_ids", "decoded"]
    rows = {r.doc_id: r for r in got.collect()}
    for i, text in enumerate(texts):
        assert rows[i].token_ids == library.encode_ordinary(text or "")
        assert bytes(rows[i].decoded) == (text or "").encode()
    again = byte_pair.decode_ids(got.select("doc_id", "token_ids"), rank_file)
    assert {r.doc_id: bytes(r.decoded) for r in again.collect()} == {i: (t or "").encode() for i, t in enumerate(texts)}


def test_empty_table(spark, rank_file):
    assert byte_pair.encode_texts(documents(spark, ["x"]).limit(0), rank_file).count() == 0
