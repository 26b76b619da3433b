"""Benchmark decontamination by winnowed word fingerprints.

Documents and benchmark items are lower-cased (A-Z) and cut into words of ASCII
letters, digits and non-ASCII characters. Both sides keep the smallest hash of
``GRAM`` consecutive words in every sliding window, so that any shared span of
``WINDOW`` words leaves one common fingerprint on both. The fingerprints are
joined and each hit is extended to the windows around it; those that an item
holds are reported. An item of fewer words is one fingerprint of its own length.

Equal fingerprints and equal windows of the benchmark are kept once, with the
items that hold them, so that a line in thousands of items is compared once for
each of its places in a document and not once for each pair of places.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import ALPHANUMERIC, LOWER, RangeHash, append_text_columns, find_words, hash_words, read_documents, row_of, set_names_aside, text_bytes

WINDOW = 10
GRAM = 5
#: Benchmark text that one pass over the documents holds in each worker.
BLOCK_BYTES = 16 << 20


class Words:
    """The words of some texts: a hash for each, the text it lies in, and where texts begin."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends = find_words(data, offsets, ALPHANUMERIC)
        self.hashes = hash_words(data, starts, ends)
        self.row = row_of(offsets, starts)
        self.first = np.searchsorted(self.row, np.arange(len(texts) + 1))
        self.ranges = RangeHash(self.hashes)

    def grams(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions where ``size`` words follow within one text, and their hashes."""
        starts = np.arange(len(self.hashes) - size + 1)
        starts = starts[self.row[starts] == self.row[starts + size - 1]] if len(starts) else starts
        return starts, self.ranges(starts, starts + size)

    def winnow(self, window: int, gram: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and hashes of the grams that are smallest in some window of ``window`` words."""
        n, span = len(self.hashes) - gram + 1, window - gram + 1
        if n < span:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        all_grams = self.ranges(np.arange(n), np.arange(n) + gram)
        least = all_grams[: n - span + 1].copy()
        for i in range(1, span):
            np.minimum(least, all_grams[i : n - span + 1 + i], out=least)
        whole = self.row[: len(least)] == self.row[window - 1 : window - 1 + len(least)]
        kept = np.zeros(n, bool)
        for i in range(span):
            kept[i : i + len(least)] |= whole & (all_grams[i : i + len(least)] == least)
        at = np.flatnonzero(kept)
        return at, all_grams[at]


class Passages:
    """Distinct passages of some benchmark items, by hash, and the items that hold each."""

    def __init__(self, hashes: np.ndarray, rows: np.ndarray) -> None:
        order = np.lexsort((rows, hashes))
        hashes, rows = hashes[order], rows[order]
        new = np.ones(len(hashes), bool)
        new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
        self.rows = rows[new]
        self.keys, first = np.unique(hashes[new], return_index=True)
        self.first = np.append(first, len(self.rows))
        self.likely = np.zeros(1 << 20, bool)
        self.likely[self.keys >> np.uint64(44)] = True

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Indexes into ``hashes`` of what is known here, and which passage each is."""
        at = np.flatnonzero(self.likely[hashes >> np.uint64(44)])
        passage = np.searchsorted(self.keys, hashes[at])
        known = passage < len(self.keys)
        known[known] = self.keys[passage[known]] == hashes[at][known]
        return at[known], passage[known]

    def holders(self, text: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For texts that hold passages, every pair of a text and an item row."""
        if not len(text):
            return text, passage
        text, passage = np.unique(np.stack([text, passage], 1), axis=0).T
        count = self.first[passage + 1] - self.first[passage]
        steps = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
        return np.repeat(text, count), self.rows[np.repeat(self.first[passage], count) + steps]


class Fingerprints:
    """Fingerprints, windows and short items of a block of the benchmark, ready to be joined."""

    def __init__(self, items: pa.Table, window: int, gram: int) -> None:
        self.ids = np.array(["" if x is None else x for x in items.column("item_id").to_pylist()], object)
        words = Words(items.column("text").combine_chunks())
        at, hashes = words.winnow(window, gram)
        self.marks = Passages(hashes, np.zeros(len(at), np.int64))
        at, hashes = words.grams(window)
        self.windows = Passages(hashes, words.row[at])
        self.short = {}
        sizes = np.diff(words.first)
        for n in np.unique(sizes[(sizes > 0) & (sizes < window)]).tolist():
            rows = np.flatnonzero(sizes == n)
            self.short[n] = Passages(words.ranges(words.first[rows], words.first[rows] + n), rows)


def extend(words: Words, at: np.ndarray, window: int, gram: int) -> np.ndarray:
    """Starts of all windows within one text that hold a gram at one of the positions ``at``."""
    starts = np.unique(at[:, None] - np.arange(window - gram + 1))
    starts = starts[(starts >= 0) & (starts <= len(words.hashes) - window)]
    return starts[words.row[starts] == words.row[starts + window - 1]]


def find_overlaps(texts: pa.Array, items: Fingerprints, window: int, gram: int) -> list[pa.Array]:
    words = Words(texts)
    change = np.zeros(len(words.hashes) + 1, np.int64)
    named: dict[int, set[str]] = {}

    def report(starts: np.ndarray, size: int, known: Passages) -> None:
        index, passage = known.find(words.ranges(starts, starts + size))
        np.add.at(change, starts[index], 1)
        np.add.at(change, starts[index] + size, -1)
        for text, row in zip(*(x.tolist() for x in known.holders(words.row[starts[index]], passage)), strict=True):
            named.setdefault(text, set()).add(items.ids[row])

    at, hashes = words.winnow(window, gram)
    report(extend(words, at[items.marks.find(hashes)[0]], window, gram), window, items.windows)
    for n, known in items.short.items():
        report(words.grams(n)[0], n, known)
    hit = np.flatnonzero(np.cumsum(change[:-1]) > 0)
    bounds = np.searchsorted(hit, words.first)
    places = (hit - words.first[words.row[hit]]).astype(np.int32)
    return [
        pa.array(np.diff(words.first)),
        pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(places)),
        pa.array([sorted(named[i]) if i in named else [] for i in range(len(texts))], pa.list_(pa.string())),
    ]


def mark_overlaps(
    docs: DataFrame, benchmark: DataFrame, text: str = "text", keep: list[str] | None = None, window: int = WINDOW, gram: int = GRAM
) -> DataFrame:
    """Add ``n_words``, ``hit_words`` and ``item_ids`` to every document.

    ``hit_words`` lists the positions of words inside any occurrence of
    ``window`` consecutive words of an item (``item_id``, ``text``), or of a
    whole shorter item; ``item_ids`` names these items as sorted strings.
    Null or empty texts have no words and no hits; items without words match
    nothing; repeated items count once; a null item id reads as an empty
    string. A benchmark of more than ``BLOCK_BYTES`` of text is dealt into
    blocks by hash, and the documents pass them one after another.
    """
    items = benchmark.select(F.col("item_id").cast("string"), F.coalesce(F.col("text"), F.lit("")).alias("text")).distinct()
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = -(-total // BLOCK_BYTES) or 1
    out = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        shared = docs.sparkSession.sparkContext.broadcast(part.toArrow())

        def start(shared=shared):
            fingerprints = Fingerprints(shared.value, window, gram)
            return lambda texts: find_overlaps(texts, fingerprints, window, gram)

        if out is None:
            kept = [c for c in (keep or docs.columns) if c.lower() not in ("n_words", "hit_words", "item_ids")]
            carried = kept if blocks == 1 else [*kept, *({text} - set(kept))]
            out = append_text_columns(docs, start, "n_words bigint, hit_words array<int>, item_ids array<string>", text, carried)
        else:
            out = append_text_columns(out, start, "__n bigint, __hits array<int>, __items array<string>", text)
            out = out.withColumn("hit_words", F.array_sort(F.array_union("hit_words", "__hits")))
            out = out.withColumn("item_ids", F.array_sort(F.array_union("item_ids", "__items"))).drop("__n", "__hits", "__items")
    return out.select(*kept, "n_words", "hit_words", "item_ids")


def drop_overlapping(docs: DataFrame, benchmark: DataFrame, text: str = "text") -> DataFrame:
    """The rows of ``docs`` without any word inside a benchmark passage, with all their columns as they are."""
    aside, own = set_names_aside(docs)
    marked = mark_overlaps(aside, benchmark, f"__{docs.columns.index(text)}")
    return marked.where(F.size("hit_words") == 0).select(*own)


def benchmark_overlaps(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats benchmark items, and which."""
    marked = mark_overlaps(read_documents(spark, folder), read_documents(spark, folder, "benchmark"), keep=["doc_id"])
    return marked.select(
        "doc_id",
        "n_words",
        F.size("hit_words").cast("long").alias("n_hit"),
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hit_words") > 0).alias("contaminated"),
    )
