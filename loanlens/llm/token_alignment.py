"""Alignment of two tokenizers' ids over the same text.

A byte-level BPE (A) and a piece BPE with byte fallback (B) cut a text, with one
space before it, into different tokens. The byte offsets at which tokens end are
kept in a dictionary for each side, from end to token index. The ends that both
dictionaries hold, in order, slice both id lists into groups of tokens that
cover the same bytes, and the tokens that end a group together are linked.

No token of either side reaches over a space that follows another character and
precedes a word, so texts are cut there first, and each task aligns a repeated
word only once.
"""

from __future__ import annotations

import os
from collections.abc import Iterable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.functions.joins import broadcast_if_small
from loanlens.llm.text import append_text_columns, read_documents, row_of, text_bytes
from loanlens.session import cut_lineage

BYTE_MODEL, PIECE_MODEL = "byte_bpe_50k.json", "piece_bpe_32k.model"

#: First bytes of characters that are no white space in any tokenizer's view.
_BEGINS = np.array([0x21 <= b <= 0x7E or 0xC3 <= b <= 0xF4 and b not in (0xE1, 0xE2, 0xE3) for b in range(256)])
#: Words that a worker remembers between batches, and the longest of them in bytes.
REMEMBERED, LONGEST = 100_000, 64
#: Words that one call of a tokenizer encodes, which bounds its memory.
AT_ONCE = 2000


def byte_letters() -> dict[str, int]:
    """The characters that stand for bytes in a byte-level vocabulary: printable ones for themselves, the others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {**{chr(b): b for b in shown}, **{chr(0x100 + i): b for i, b in enumerate(hidden)}}


class Tokenizers:
    """A worker's two tokenizers, the bytes of each of their ids, and the words aligned so far."""

    loaded: dict[int, Tokenizers] = {}

    def __init__(self, byte_model: str, piece_model: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from sentencepiece import SentencePieceProcessor
        from tokenizers import Tokenizer

        self.bytes, self.pieces = Tokenizer.from_str(byte_model), SentencePieceProcessor(model_proto=piece_model)
        self.bytes.encode_special_tokens = True
        letters = byte_letters()
        names = [self.bytes.id_to_token(i) for i in range(self.bytes.get_vocab_size())]
        self.a_bytes = [bytes(letters[c] for c in name) for name in names]
        self.b_bytes = [
            bytes([int(self.pieces.id_to_piece(i)[3:5], 16)]) if self.pieces.is_byte(i) else self.pieces.id_to_piece(i).replace("▁", " ").encode()
            for i in range(self.pieces.get_piece_size())
        ]
        self.known: dict[str, tuple] = {}

    @classmethod
    def of(cls, byte_model: str, piece_model: bytes) -> Tokenizers:
        key = hash((byte_model, piece_model))
        if key not in cls.loaded:
            cls.loaded[key] = cls(byte_model, piece_model)
        return cls.loaded[key]

    def align(self, texts: list[str]) -> list[tuple]:
        """:func:`align` for each text; remembers short ones."""
        if len(self.known) > REMEMBERED:
            self.known = {}
        out = [self.known.get(t, ()) for t in texts]
        new = [i for i, found in enumerate(out) if found == ()]
        for first in range(0, len(new), AT_ONCE):
            part = new[first : first + AT_ONCE]
            words = [texts[i] for i in part]
            a = [e.ids for e in self.bytes.encode_batch([" " + t for t in words], add_special_tokens=False)]
            b = self.pieces.encode(words, num_threads=1)
            for i, t, x, y in zip(part, words, a, b, strict=True):
                out[i] = align(x, y, self.a_bytes, self.b_bytes, " " + t)
                if len(t) <= LONGEST:
                    self.known[t] = out[i]
        return out


def align(a: list[int], b: list[int], a_bytes: list[bytes], b_bytes: list[bytes], text: str) -> tuple | None:
    """Tokens of each side, groups as text, number of groups, and links as ``a << 32 | b``; None unless both sides spell ``text``."""
    a_parts, b_parts = [a_bytes[i] for i in a], [b_bytes[i] for i in b]
    if not b"".join(a_parts) == b"".join(b_parts) == text.encode():
        return None
    a_ends = {end: i for i, end in enumerate(accumulate(map(len, a_parts)), 1)}
    b_ends = {end: i for i, end in enumerate(accumulate(map(len, b_parts)), 1)}
    groups, links, i, j = [], [], 0, 0
    for end in sorted(a_ends.keys() & b_ends.keys()):
        k, m = a_ends[end], b_ends[end]
        one = k - i == m - j == 1
        groups.append(f"{a[i]}|{b[j]}" if one else f"{','.join(map(str, a[i:k]))}|{','.join(map(str, b[j:m]))}")
        links.append(a[k - 1] << 32 | b[m - 1])
        i, j = k, m
    return len(a), len(b), ";".join(groups), len(groups), links


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Texts cut at each space between a character other than a space and a word, without that space; also where each text's words begin."""
    data, offsets = text_bytes(texts)
    cut = np.zeros(len(data), bool)
    cut[1:-1] = (data[1:-1] == 32) & (data[:-2] != 32) & _BEGINS[data[2:]]
    edges = offsets[(offsets > 0) & (offsets < len(data))]
    cut[edges], cut[edges - 1] = False, False
    at = np.flatnonzero(cut)
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    starts = np.sort(np.concatenate([filled, at + 1]))
    shift = np.searchsorted(at, starts)
    bounds = np.append(starts - shift, len(data) - len(at)).astype(np.int32)
    words = pa.StringArray.from_buffers(len(starts), pa.py_buffer(bounds), pa.py_buffer(data[~cut]))
    return words, np.searchsorted(starts, offsets)


def align_texts(texts: pa.Array, tokenizers: Tokenizers) -> list[pa.Array]:
    """Columns of :func:`add_alignment` for an array of texts."""
    words, first = split_words(texts)
    coded = words.dictionary_encode()
    found = tokenizers.align(coded.dictionary.to_pylist())
    index = np.asarray(coded.indices)
    row = np.repeat(np.arange(len(texts)), np.diff(first))
    # Where a tokenizer changes some characters, the whole text decides.
    strange = np.array([x is None for x in found], bool)
    whole = sorted({int(r) for r in row[strange[index]]}) if len(found) else []
    if whole:
        keep = ~np.isin(row, whole)
        index, row = index[keep], row[keep]
        again = tokenizers.align([texts[r].as_py() for r in whole])
        right = [i for i, x in enumerate(again) if x is not None]
        row = np.append(row, np.array(whole, np.int64)[right])
        index = np.append(index, len(found) + np.array(right, np.int64))
        order = np.argsort(row, kind="stable")
        index, row, found = index[order], row[order], found + again
    empty = (0, 0, "", 0, [])
    columns = list(zip(*[x or empty for x in found], strict=True)) or [(), (), (), (), ()]
    bounds = np.searchsorted(row, np.arange(len(texts) + 1))
    total = lambda values: np.diff(np.append(0, np.cumsum(np.array(values, np.int64)[index]))[bounds])
    groups = pa.array(columns[2], pa.string()).take(pa.array(index))
    joined = pc.binary_join(pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), groups), ";")
    links = pa.array(columns[4], pa.list_(pa.int64())).take(pa.array(index))
    owner = np.repeat(row, np.asarray(pc.list_value_length(links), np.int64))
    pairs, counts, ends = count_by_row(owner, np.asarray(links.flatten()), len(texts))
    lists = [pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(x)) for x in (pairs, counts)]
    return [pa.array(total(columns[0])), pa.array(total(columns[1])), pa.array(total(columns[3])), joined, *lists]


def count_by_row(row: np.ndarray, value: np.ndarray, rows: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct values of each row, how often each occurs, and where each row's begin."""
    order = np.lexsort((value, row))
    row, value = row[order], value[order]
    new = np.ones(len(row), bool)
    new[1:] = (row[1:] != row[:-1]) | (value[1:] != value[:-1])
    at = np.flatnonzero(new)
    return value[at], np.diff(np.append(at, len(row))).astype(np.int32), np.searchsorted(row[at], np.arange(rows + 1))


def add_alignment(docs: DataFrame, byte_model: str, piece_model: str, text: str = "text", keep: Iterable[str] | None = None) -> DataFrame:
    """Add how two tokenizers' tokens of each text align.

    ``n_a``, ``n_b`` and ``n_groups`` count tokens and groups; ``groups`` lists
    the groups as ``a1,a2|b1;a3|b2,b3``; ``pairs`` holds each distinct pair of
    linked ids as ``a << 32 | b``, and ``times`` how often the text has it. Null and
    empty texts, and those that either side doesn't spell exactly, have none. An
    input column with one of these names is replaced.
    """
    with open(byte_model, encoding="utf-8") as a, open(piece_model, "rb") as b:
        models = docs.sparkSession.sparkContext.broadcast((a.read(), b.read()))

    def start():
        tokenizers = Tokenizers.of(*models.value)
        return lambda texts: align_texts(texts, tokenizers)

    schema = "n_a bigint, n_b bigint, n_groups bigint, groups string, pairs array<bigint>, times array<int>"
    return append_text_columns(docs, start, schema, text, None if keep is None else list(keep))


def count_links(aligned: DataFrame) -> DataFrame:
    """Each linked pair with its ``total`` over all texts, and whether it is the ``best`` of its B id (ties included)."""
    pairs = aligned.select(F.explode(F.arrays_zip("pairs", "times")).alias("link")).groupBy("link.pairs").agg(F.sum("link.times").alias("total"))
    pairs = cut_lineage(pairs.withColumnRenamed("pairs", "pair"))
    b = F.col("pair").bitwiseAND(F.lit(0xFFFFFFFF))
    highest = pairs.groupBy(b.alias("b")).agg(F.max("total").alias("highest"))
    return pairs.withColumn("b", b).join(highest, "b").select("pair", "total", (F.col("total") == F.col("highest")).alias("best"))


def score_links(aligned: DataFrame) -> DataFrame:
    """Add ``n_links``, ``n_best`` and ``count_sum`` to written, aligned rows.

    ``n_best`` counts a row's links whose pair is the commonest of its B id in
    all rows, ``count_sum`` adds up how common each link's pair is. The table of
    pairs is broadcast if it is small, and else shuffled.
    """
    numbered = aligned.withColumn("__id", F.monotonically_increasing_id())
    links = numbered.select("__id", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select("__id", F.col("link.pairs").alias("pair"), F.col("link.times").alias("n"))
    scored = links.join(broadcast_if_small(cut_lineage(count_links(aligned))), "pair").groupBy("__id")
    sums = scored.agg(F.sum("n").alias("n_links"), F.sum(F.when(F.col("best"), F.col("n")).otherwise(0)).alias("n_best"), F.sum(F.col("n") * F.col("total")).alias("count_sum"))
    zero = {c: F.coalesce(c, F.lit(0)) for c in ("n_links", "n_best", "count_sum")}
    return numbered.join(sums, "__id", "left").withColumns(zero).drop("__id")


def aligned_documents(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers align in every document."""
    models = [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in (BYTE_MODEL, PIECE_MODEL)]
    aligned = add_alignment(read_documents(spark, folder), *models, keep=["doc_id"])
    digest = F.when(F.col("n_groups") > 0, F.sha2(F.col("groups").cast("binary"), 256)).otherwise("")
    written = cut_lineage(aligned.withColumn("groups_sha256", digest).drop("groups"))
    return score_links(written).select("doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
