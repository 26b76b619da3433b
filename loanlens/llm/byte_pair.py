"""Byte-level BPE encoding and decoding with recursive queries in each partition.

A rank file lists the vocabulary: token bytes in base64 and their rank, which
is also the id. A text is first cut into pieces by the split pattern of that
vocabulary family. Every task then encodes its distinct pieces with one
recursive DuckDB query: each step lists the token positions of all unfinished
pieces, joins neighbouring tokens to the merge table and contracts the leftmost
pair of the lowest rank, until no pair can merge. Decoding joins token
positions to the vocabulary and concatenates them in order.
"""

from __future__ import annotations

import base64
import heapq
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.llm.text import append_text_columns, read_documents, text_bytes
from loanlens.session import ship_package

RANK_FILE = "byte_bpe_multi_50k.tiktoken"

ENCODE_SQL = """
WITH RECURSIVE step(w, ids, live) AS (
    SELECT w, ids, true FROM pieces
    UNION ALL
    SELECT s.w,
           CASE WHEN best IS NULL THEN ids
                ELSE ids[:(best & 4095) - 1] || [(best >> 12)::INTEGER] || ids[(best & 4095) + 2:] END,
           best IS NOT NULL
    FROM step s LEFT JOIN (
        SELECT w, min(rank * 4096 + position) AS best
        FROM (SELECT w, unnest(ids[:-2]) AS a, unnest(ids[2:]) AS b, unnest(range(1, len(ids))) AS position
              FROM step WHERE live) AS pairs
        JOIN merges ON merges.pair = pairs.a::BIGINT * 4294967296 + pairs.b
        GROUP BY w
    ) AS lowest USING (w)
    WHERE live
)
SELECT ids FROM step WHERE NOT live ORDER BY w
"""

DECODE_SQL = """
SELECT coalesce(string_agg(letters, '' ORDER BY position), '') AS letters
FROM (SELECT w, unnest(CASE WHEN len(ids) = 0 THEN [NULL] ELSE ids END) AS id,
             unnest(range(greatest(len(ids), 1))) AS position FROM sequences) AS tokens
LEFT JOIN vocabulary USING (id)
GROUP BY w ORDER BY w
"""

#: A longer piece (a run of one letter, say) would need as many steps as it has
#: merges, so it is merged with a heap instead; the result is the same.
LONGEST_PIECE = 400
#: Encoded pieces that a worker remembers between batches.
REMEMBERED = 600_000

LETTER, NUMBER, SPACE = 1, 2, 3


def read_ranks(path: str) -> bytes:
    """The content of a rank file on the driver."""
    with open(path, "rb") as f:
        return f.read()


class Vocabulary:
    """A worker's DuckDB tables of one vocabulary, and the pieces encoded so far."""

    loaded: dict[int, Vocabulary] = {}

    def __init__(self, content: bytes) -> None:
        import duckdb

        self.ranks = {base64.b64decode(a): int(b) for a, b in (line.split() for line in content.splitlines() if line)}
        pairs = [
            (left, right, rank)
            for token, rank in self.ranks.items()
            for cut in range(1, len(token))
            if (left := self.ranks.get(token[:cut])) is not None and (right := self.ranks.get(token[cut:])) is not None
        ]
        self.merges = {(a, b): rank for a, b, rank in pairs}
        self.of_byte = np.array([self.ranks[bytes([b])] for b in range(256)], np.int32)
        self.db = duckdb.connect(config={"threads": 1, "memory_limit": "400MB"})
        keys = np.array(pairs, np.int64).reshape(-1, 3)
        self._table("merges", pair=pa.array((keys[:, 0] << 32) + keys[:, 1]), rank=pa.array(keys[:, 2]))
        letters = pa.array([token.decode("latin-1") for token in self.ranks])
        self._table("vocabulary", id=pa.array(self.ranks.values(), pa.int32()), letters=letters)
        self.whole = pa.array(self.ranks.keys(), pa.binary())
        self.whole_ids = pa.array(self.ranks.values(), pa.int32())
        self.known = pa.array([], pa.binary())
        self.known_ids = pa.array([], pa.list_(pa.int32()))
        self.known_bytes = pa.array([], pa.binary())

    @classmethod
    def of(cls, content: bytes) -> Vocabulary:
        key = hash(content)
        if key not in cls.loaded:
            cls.loaded[key] = cls(content)
        return cls.loaded[key]

    def _table(self, name: str, **columns: pa.Array) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"CREATE OR REPLACE TABLE {name} AS SELECT * FROM incoming")
        self.db.unregister("incoming")

    def encode(self, pieces: pa.Array) -> pa.Array:
        """Ids of each distinct piece (binary, not empty) as a list array."""
        found = pc.index_in(pieces, value_set=self.whole)
        single = pc.take(self.whole_ids, found)
        size = pc.binary_length(pieces)
        rest = pieces.filter(pc.and_(pc.is_null(found), pc.less_equal(size, LONGEST_PIECE)))
        long = pieces.filter(pc.and_(pc.is_null(found), pc.greater(size, LONGEST_PIECE)))
        data, offsets = text_bytes(rest)
        starts = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(self.of_byte[data]))
        self._table("pieces", w=pa.array(np.arange(len(rest))), ids=starts)
        merged = self.db.sql(ENCODE_SQL).to_arrow_table().column("ids").combine_chunks()
        parts = [
            pa.ListArray.from_arrays(pa.array(np.arange(len(pieces) - found.null_count + 1, dtype=np.int32)), single.drop_null()),
            merged.cast(pa.list_(pa.int32())),
            pa.array([self.merge_long(piece) for piece in long.to_pylist()], pa.list_(pa.int32())),
        ]
        missing = np.asarray(pc.is_null(found))
        is_long = missing & np.asarray(pc.greater(size, LONGEST_PIECE))
        order = np.argsort(missing.astype(np.int8) + is_long, kind="stable")
        back = np.empty(len(order), np.int64)
        back[order] = np.arange(len(order))
        return pa.concat_arrays(parts).take(pa.array(back))

    def merge_long(self, piece: bytes) -> list[int]:
        """The same merges for one long piece, lowest rank first and then leftmost."""
        ids = self.of_byte[np.frombuffer(piece, np.uint8)].tolist()
        left, right = list(range(-1, len(ids) - 1)), list(range(1, len(ids) + 1))
        heap = [(rank, i, ids[i], ids[i + 1]) for i in range(len(ids) - 1) if (rank := self.merges.get((ids[i], ids[i + 1]))) is not None]
        heapq.heapify(heap)
        while heap:
            rank, i, a, b = heapq.heappop(heap)
            j = right[i]
            if ids[i] != a or j >= len(ids) or ids[j] != b:
                continue
            ids[i], ids[j], right[i] = rank, -1, right[j]
            if right[j] < len(ids):
                left[right[j]] = i
            for k, m in ((left[i], i), (i, right[i])):
                if k >= 0 and m < len(ids) and (r := self.merges.get((ids[k], ids[m]))) is not None:
                    heapq.heappush(heap, (r, k, ids[k], ids[m]))
        return [i for i in ids if i >= 0]

    def decode(self, sequences: pa.Array) -> pa.Array:
        """The bytes of each list of ids; an id outside the vocabulary adds nothing."""
        self._table("sequences", w=pa.array(np.arange(len(sequences))), ids=sequences)
        letters = self.db.sql(DECODE_SQL).to_arrow_table().column("letters").combine_chunks()
        return narrow(letters)

    def encode_and_decode(self, pieces: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Ids of each distinct piece, and the bytes those ids decode to."""
        at = pc.index_in(pieces, value_set=self.known)
        new = pieces.filter(pc.is_null(at))
        if len(new):
            if len(self.known) + len(new) > REMEMBERED:
                self.known, self.known_ids, self.known_bytes = self.known[:0], self.known_ids[:0], self.known_bytes[:0]
                new = pieces
            ids = self.encode(new)
            self.known = pa.concat_arrays([self.known, new])
            self.known_ids = pa.concat_arrays([self.known_ids, ids])
            self.known_bytes = pa.concat_arrays([self.known_bytes, self.decode(ids)])
            at = pc.index_in(pieces, value_set=self.known)
        return self.known_ids.take(at), self.known_bytes.take(at)


def narrow(letters: pa.Array) -> pa.Array:
    """Binary values from texts that hold one character below U+0100 for each byte."""
    data, offsets = text_bytes(letters)
    lead = data >= 0xC0
    after = np.zeros_like(lead)
    after[1:] = lead[:-1]
    out = np.where(after, data | ((np.roll(data, 1) & 3) << 6), data)[~lead]
    shift = np.concatenate([[0], np.cumsum(lead)])[offsets]
    return pa.BinaryArray.from_buffers(pa.binary(), len(letters), [None, pa.py_buffer((offsets - shift).astype(np.int32)), pa.py_buffer(out)])


def character_classes() -> np.ndarray:
    """Letter, number, white space or other, by code point."""
    classes = np.zeros(0x110000, np.uint8)
    valid = np.r_[0:0xD800, 0xE000:0x110000].astype(np.uint32)
    everything = valid.tobytes().decode("utf-32-le")
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for run in regex.finditer(pattern, everything):
            classes[valid[run.start() : run.end()]] = kind
    return classes


def split_pieces(texts: pa.Array, classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Cut texts into pieces; also how many pieces begin before each text ends.

    The pieces are the successive matches of the pattern
    ``'s|'t|'re|'ve|'m|'ll|'d| ?\\p{L}+| ?\\p{N}+| ?[^\\s\\p{L}\\p{N}]+|\\s+(?!\\S)|\\s+``.
    """
    data, offsets = text_bytes(texts)
    at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    points = np.frombuffer(data.tobytes().decode("utf-8").encode("utf-32-le"), np.uint32)
    n = len(points)
    kind = classes[points]
    first = np.zeros(n + 2, bool)
    first[np.searchsorted(at, offsets)] = True
    cut = first.copy()
    cut[1:n] |= kind[1:] != kind[:-1]
    # The last of some white space stands alone, or goes with what follows if it is a space.
    last = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~first[1:n]) if n else np.zeros(0, np.int64)
    cut[last] = True
    cut[last[points[last] == 32] + 1] = False
    # An apostrophe that begins a piece takes a contraction's letters with it.
    marks = np.flatnonzero((points == 39) & cut[:n])
    ahead = np.append(points, [0, 0])
    one, two = np.where(first[marks + 1], 0, ahead[marks + 1]), np.where(first[marks + 1] | first[np.minimum(marks + 2, n)], 0, ahead[marks + 2])
    short = np.isin(one, [ord(c) for c in "stmd"])
    double = ((one == ord("r")) | (one == ord("v"))) & (two == ord("e")) | (one == ord("l")) & (two == ord("l"))
    cut[marks[short | double] + 1] = False
    cut[marks[short] + 2] = True
    cut[np.minimum(marks[double] + 3, n)] = True
    starts = np.flatnonzero(cut[:n])
    bounds = np.append(at[starts], len(data)).astype(np.int32)
    pieces = pa.BinaryArray.from_buffers(pa.binary(), len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))])
    return pieces, np.searchsorted(bounds[:-1], offsets)


def encode_texts(docs: DataFrame, rank_file: str, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``token_ids`` (array of int) and ``decoded`` (binary) to every row.

    ``decoded`` is what the ids decode to, so a caller can check or store the
    round trip. A null or empty text has no ids. Any text is encoded whole;
    strings that look like special tokens are ordinary text.
    """
    content = docs.sparkSession.sparkContext.broadcast(read_ranks(rank_file))

    def start():
        vocabulary, classes = Vocabulary.of(content.value), character_classes()

        def encode(texts: pa.Array) -> list[pa.Array]:
            pieces, ends = split_pieces(texts, classes)
            coded = pieces.dictionary_encode()
            ids, decoded = vocabulary.encode_and_decode(coded.dictionary)
            ids, decoded = ids.take(coded.indices), decoded.take(coded.indices)
            tokens = np.append(0, np.cumsum(np.asarray(pc.list_value_length(ids)), dtype=np.int64))[ends]
            data, bounds = text_bytes(decoded)
            return [
                pa.ListArray.from_arrays(pa.array(tokens.astype(np.int32)), ids.flatten()),
                pa.BinaryArray.from_buffers(pa.binary(), len(texts), [None, pa.py_buffer(bounds[ends].astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]),
            ]

        return encode

    return append_text_columns(docs, start, "token_ids array<int>, decoded binary", text, keep)


def decode_ids(rows: DataFrame, rank_file: str, ids: str = "token_ids") -> DataFrame:
    """Add ``decoded`` (binary) to rows that hold a column of token ids; null ids decode to nothing."""
    ship_package(rows.sparkSession)
    content = rows.sparkSession.sparkContext.broadcast(read_ranks(rank_file))
    kept = [c for c in rows.columns if c.lower() != "decoded"]
    at = kept.index(ids)

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vocabulary = Vocabulary.of(content.value)
        for batch in batches:
            for first in range(0, batch.num_rows, 500):
                part = batch.slice(first, 500)
                lists = pa.array([x or [] for x in part.column(at).to_pylist()], pa.list_(pa.int32()))
                yield pa.RecordBatch.from_arrays([*part.columns, vocabulary.decode(lists)], names=[*kept, "decoded"])

    schema = StructType([rows.schema[c] for c in kept]).add("decoded", "binary")
    return rows.select(*kept).mapInArrow(decode, schema)


def token_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Length and digests of every document's token ids and of the text they decode to."""
    docs = read_documents(spark, folder)
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE), keep=["doc_id"])
    return encoded.select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("token_ids", ",").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
