"""Language-model scores from a log-frequency Bloom filter.

The model is a bigram model over lower-cased words with an end token for each
text. Pairs of words are kept, however rare, with their count on a logarithmic
scale: a pair with level q is put into a Bloom filter as (pair, 1) to (pair, q),
and a reader probes level after level until one is missing. Absolute
discounting leaves the rest of the probability to word frequencies.

The filter is built in segments by hash range and broadcast in blocks of
bounded size; a corpus whose filter needs several blocks is read once for each.
Pairs after a common word are dealt out by the pair, all others by the word
before, so that a segment also holds the totals of its rare contexts. Counts of
common words are broadcast (a bounded number of them); the frequencies of all
other words are joined by a shuffle in which no word is frequent.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import BLANK_SEPARATED, LOWER, append_text_columns, find_words, from_planes, hash_words, mix, pack, planes, read_documents, row_of, text_bytes, unpack
from loanlens.session import cut_lineage

#: The hash that stands for the end of a text.
END = np.uint64(0x5EED0FE2D)
#: Words whose count is broadcast.
COMMON = 1 << 17
#: A pair keeps the upper 40 bits of its second word's hash.
WORD_SHIFT = np.uint64(24)
#: Words of text for each hash range; a task holds the pairs of one range.
RANGE_WORDS = 2_000_000
BLOCK_BYTES = 96 << 20
BITS, PROBES, DISCOUNT = 12, 6, 0.75
#: The least count of each level.
LEVELS = np.unique(np.append(1, 2 * 1.5 ** np.arange(60)).astype(np.int64))


class Tokens:
    """Hashes of the tokens of some texts, with an end token after each text's words."""

    def __init__(self, texts: pa.Array) -> None:
        data, offsets = text_bytes(texts)
        data = LOWER[data]
        starts, ends = find_words(data, offsets, BLANK_SEPARATED)
        rows = row_of(offsets, starts)
        self.count = np.bincount(rows, minlength=len(texts)) + 1
        self.last = np.cumsum(self.count) - 1
        self.hashes = np.empty(len(starts) + len(texts), np.uint64)
        self.hashes[np.arange(len(starts)) + rows] = hash_words(data, starts, ends)
        self.hashes[self.last] = END
        self.row = np.repeat(np.arange(len(texts)), self.count)
        # The end of one text is the context of the next one's first word.
        self.context = np.roll(self.hashes, 1)
        self.pairs = pair_of(self.context, self.hashes >> WORD_SHIFT)


def pair_of(contexts: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A hash of each pair of a word before and the upper bits of a word's hash."""
    return mix(contexts + words)


def look_up(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in sorted keys, and whether it is one of them."""
    at = np.minimum(np.searchsorted(keys, values), len(keys) - 1)
    return at, keys[at] == values


def range_of(pairs: np.ndarray, contexts: np.ndarray, common: np.ndarray, ranges: int) -> np.ndarray:
    """The hash range of each pair; it never falls as the hash of a rare context grows."""
    return ((np.where(common, pairs, contexts) >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)


def count_tokens(train: DataFrame) -> DataFrame:
    """``token``, ``n``: how often each token's hash occurs."""

    def counts(texts: pa.Array) -> list[pa.Array]:
        values, n = np.unique(Tokens(texts).hashes, return_counts=True)
        whole = [{"token": a, "n": b} for a, b in zip(values.view(np.int64).tolist(), n.tolist(), strict=True)]
        return [pa.array([whole, *[None] * (len(texts) - 1)], pa.list_(pa.struct([("token", pa.int64()), ("n", pa.int64())])))]

    lists = append_text_columns(train, lambda: counts, "counts array<struct<token:bigint,n:bigint>>", keep=[])
    return lists.select(F.inline("counts")).groupBy("token").agg(F.sum("n").alias("n"))


def count_pairs(train: DataFrame, ranges: int, common: Broadcast[np.ndarray]) -> DataFrame:
    """For each hash range: its segment of the filter, its rare contexts, and the probability it takes from each common one."""

    def blobs(texts: pa.Array) -> list[pa.Array]:
        tokens = Tokens(texts)
        pairs, first, n = np.unique(tokens.pairs, return_index=True, return_counts=True)
        contexts = tokens.context[first]
        place = range_of(pairs, contexts, look_up(common.value, contexts)[1], ranges)
        order = np.lexsort((contexts, place))
        contexts, words, n = contexts[order], tokens.hashes[first[order]] >> WORD_SHIFT, n[order].astype(np.int32)
        edges = np.searchsorted(place[order], np.arange(ranges + 1))
        out = []
        for i in np.flatnonzero(np.diff(edges)).tolist():
            part = slice(edges[i], edges[i + 1])
            out.append({"range": i, "contexts": pack(contexts[part]), "words": planes(words[part]), "n": planes(n[part])})
        kind = pa.list_(pa.struct([("range", pa.int32()), ("contexts", pa.binary()), ("words", pa.binary()), ("n", pa.binary())]))
        return [pa.array([out, *[None] * (len(texts) - 1)], kind)]

    def segment(key: tuple, table: pa.Table) -> pa.Table:
        contexts = np.concatenate([unpack(x) for x in table.column("contexts").to_pylist()])
        words, n = (np.concatenate([from_planes(x, kind) for x in table.column(c).to_pylist()]) for c, kind in (("words", np.uint64), ("n", np.int32)))
        values, first, index = np.unique(pair_of(contexts, words), return_index=True, return_inverse=True)
        total = np.bincount(index, n).astype(np.int64)
        level = np.searchsorted(LEVELS, total, "right")
        bits = np.zeros(max(64, -(-int(level.sum()) * BITS // 64) * 64), bool)
        for q in range(1, int(level.max(initial=0)) + 1):
            for place in places(values[level >= q], q, np.uint64(len(bits))):
                bits[place] = True
        contexts, at = np.unique(contexts[first], return_inverse=True)
        mass, totals = np.bincount(at, LEVELS[level - 1] - DISCOUNT), np.bincount(at, total)
        often = look_up(common.value, contexts)[1]
        taken = [{"context": a, "mass": b} for a, b in zip(contexts[often].view(np.int64).tolist(), mass[often].tolist(), strict=True)]
        rare = contexts[~often], totals[~often].astype(np.uint32), (1 - mass / totals)[~often].astype(np.float32)
        kind = pa.list_(pa.struct([("context", pa.int64()), ("mass", pa.float64())]))
        columns = {"segment": np.packbits(bits), "contexts": rare[0], "totals": rare[1], "rest": rare[2]}
        return pa.table({"range": pa.array([key[0].as_py()], pa.int32()), **{k: [v.tobytes()] for k, v in columns.items()}, "mass": pa.array([taken], kind)})

    lists = append_text_columns(train, lambda: blobs, "blobs array<struct<range:int,contexts:binary,words:binary,n:binary>>", keep=[])
    schema = "range int, segment binary, contexts binary, totals binary, rest binary, mass array<struct<context:bigint,mass:double>>"
    return lists.select(F.inline("blobs")).groupBy("range").applyInArrow(segment, schema)


def places(pairs: np.ndarray, level: int, size: np.ndarray) -> Iterator[np.ndarray]:
    """The bits that stand for each pair at a level, in a segment of ``size`` bits."""
    first = mix(pairs + np.uint64(level * 0x9E3779B97F4A7C15 % (1 << 64)))
    step = mix(first) | np.uint64(1)
    for i in range(PROBES):
        yield (first + np.uint64(i) * step) % size


class PairFilter:
    """A block of filter segments with their rare contexts, for the hash ranges from ``first`` on."""

    def __init__(self, first: int, segments: list[bytes], contexts: bytes, totals: bytes, rest: bytes) -> None:
        self.contexts = np.frombuffer(contexts or bytes(8), np.uint64)
        self.totals, self.rest = np.frombuffer(totals or bytes(4), np.uint32), np.frombuffer(rest or bytes(4), np.float32)
        sizes = np.array([len(s) for s in segments], np.int64)
        self.first, self.last = first, first + len(segments)
        self.start, self.bits = (np.cumsum(sizes) - sizes) * 8, (sizes * 8).astype(np.uint64)
        self.data = np.frombuffer(b"".join(segments), np.uint8)

    def counts(self, pairs: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The least count of each pair's level; zero for pairs that the filter doesn't hold."""
        level = np.zeros(len(pairs), np.int64)
        left = np.flatnonzero(self.bits[place - self.first] > 0)
        q = 0
        while len(left):
            q += 1
            here, found = place[left] - self.first, np.ones(len(left), bool)
            for bit in places(pairs[left], q, self.bits[here]):
                at = self.start[here] + bit.astype(np.int64)
                found &= (self.data[at >> 3] >> (7 - (at & 7)).astype(np.uint8) & 1).astype(bool)
            left = left[found]
            level[left] = q
        return np.where(level > 0, LEVELS[np.minimum(level, len(LEVELS)) - 1], 0)

    def after(self, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How often each rare context occurs, and the probability it leaves to word frequencies."""
        at, found = look_up(self.contexts, contexts)
        return np.where(found, self.totals[at], 0), np.where(found, self.rest[at], 1)


def score_block(texts: pa.Array, block: PairFilter, ranges: int, common: tuple[np.ndarray, np.ndarray, np.ndarray], size: float, smooth: float) -> list[pa.Array]:
    """Sums over the tokens of one block, and the tokens whose frequency isn't known yet."""
    tokens = Tokens(texts)
    keys, counts, left = common
    at, known = look_up(keys, tokens.hashes)
    near, often = np.roll(at, 1), np.roll(known, 1)
    place = range_of(tokens.pairs, tokens.context, often, ranges)
    own = (place >= block.first) & (place < block.last)
    row, hashes, at, known, near, often = (x[own] for x in (tokens.row, tokens.hashes, at, known, near, often))
    total, rest = counts[near], left[near]
    total[~often], rest[~often] = block.after(tokens.context[own][~often])
    seen = block.counts(tokens.pairs[own], place[own])
    # Nothing is known to follow a word that training lacks, whatever the filter says.
    pair = np.where(total > 0, np.maximum(seen - DISCOUNT, 0) / np.maximum(total, 1), 0)
    frequency = (np.where(known, counts[at], 0) + smooth) / size
    n = len(texts)
    base = np.bincount(row, np.where(known, np.log10(frequency), 0), n)
    score = np.bincount(row, np.where(known, np.log10(np.minimum(1, pair + rest * frequency)), 0), n)
    # The frequency of a rare word is added to its pair's share before the logarithm is taken, so both parts go along.
    rare = np.flatnonzero(~known)
    bounds = pa.array(np.searchsorted(row[rare], np.arange(n + 1)).astype(np.int32))
    listed = [hashes[rare].view(np.int64), pair[rare].astype(np.float32), rest[rare].astype(np.float32)]
    sums = [np.bincount(row, minlength=n), np.bincount(row, known, n).astype(np.int64), base, score]
    return [*[pa.array(x) for x in sums], *[pa.ListArray.from_arrays(bounds, pa.array(x)) for x in listed]]


def score_texts(docs: DataFrame, train: DataFrame, smooth: float = 0.5) -> DataFrame:
    """Score every row of ``docs`` by a model of the texts of ``train``.

    Adds ``n_tokens``, ``n_known`` (tokens that occur in training),
    ``train_tokens``, ``base_score`` (log10 probability from smoothed word
    frequencies alone) and ``score`` (that of the model). A null or empty text
    is its end token; without training texts every token is equally unlikely.
    """
    spark = docs.sparkSession
    counts = cut_lineage(count_tokens(train))
    total, distinct = (int(x or 0) for x in counts.agg(F.sum("n"), F.count("*")).first())
    size = total + smooth * (distinct + 1)
    ranges = max(1, -(-total // RANGE_WORDS))
    top = counts.orderBy(F.desc("n"), "token").limit(COMMON).toArrow()
    keys = np.append(top.column("token").to_numpy().view(np.uint64), [np.uint64(0)] * (top.num_rows == 0))
    often = np.append(top.column("n").to_numpy(), [0] * (top.num_rows == 0))[np.argsort(keys)]
    keys = np.sort(keys)

    segments = cut_lineage(count_pairs(train, ranges, spark.sparkContext.broadcast(keys)))
    held_in = ("segment", "contexts", "totals", "rest")
    sizes = {r["range"]: r["size"] for r in segments.select("range", sum(F.octet_length(c) for c in held_in).alias("size")).collect()}
    # A word stands before a token as often as it occurs, and an end token before every text.
    mass = np.zeros(len(keys))
    for r in segments.select(F.inline("mass")).groupBy("context").agg(F.sum("mass").alias("mass")).toArrow().to_batches():
        mass[look_up(keys, r.column("context").to_numpy().view(np.uint64))[0]] = r.column("mass").to_numpy()
    rest = np.maximum(1 - mass / np.maximum(often, 1), 0)

    blocks, first, held = [], 0, 0
    for i in range(ranges):
        if held and held + sizes.get(i, 0) > BLOCK_BYTES:
            blocks.append((first, i))
            first, held = i, 0
        held += sizes.get(i, 0)
    blocks.append((first, ranges))

    sums, rows = ("n_tokens", "n_known", "base_score", "score"), docs.withColumn("__id", F.monotonically_increasing_id())
    tables = spark.sparkContext.broadcast((keys, often, rest))
    parts = []
    for low, high in blocks:
        found = {r["range"]: r for r in segments.where(F.col("range").between(low, high - 1)).select("range", *held_in).toLocalIterator()}
        bits, *rare = ([bytes(found[i][c]) if i in found else b"" for i in range(low, high)] for c in held_in)
        block = spark.sparkContext.broadcast(PairFilter(low, bits, *map(b"".join, rare)))

        def start(block=block):
            return lambda texts: score_block(texts, block.value, ranges, tables.value, size, smooth)

        schema = "n_tokens bigint, n_known bigint, base_score double, score double, __token array<bigint>, __pair array<float>, __rest array<float>"
        parts.append(append_text_columns(rows, start, schema, keep=["__id", *[c for c in docs.columns if c != "text"]]))
    scored = cut_lineage(reduce(DataFrame.unionAll, parts))

    rare = scored.select("__id", F.inline(F.arrays_zip("__token", "__pair", "__rest")))
    rare = rare.join(counts.select(F.col("token").alias("__token"), F.col("n").alias("known")), "__token", "left")
    frequency = (F.coalesce("known", F.lit(0)) + smooth) / F.lit(size)
    added = rare.select(
        "__id",
        F.lit(0).cast("long").alias("n_tokens"),
        F.col("known").isNotNull().cast("long").alias("n_known"),
        F.log10(frequency).alias("base_score"),
        F.log10(F.least(F.lit(1.0), F.col("__pair") + F.col("__rest") * frequency)).alias("score"),
    )
    summed = scored.select("__id", *sums).unionAll(added).groupBy("__id").agg(*[F.sum(c).alias(c) for c in sums])
    carried = [c for c in docs.columns if c != "text" and c not in (*sums, "train_tokens")]
    own = scored.select("__id", *carried) if len(blocks) == 1 else scored.select("__id", *carried).dropDuplicates(["__id"])
    return own.join(summed, "__id").select(*carried, *sums[:2], F.lit(total).cast("long").alias("train_tokens"), *sums[2:])


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents by a model of four fifths of them; the rest is held out by its id."""
    docs = read_documents(spark, folder).select("doc_id", "text", (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1).alias("held_out"))
    docs = docs.withColumn("held_out", F.coalesce("held_out", F.lit(False)))
    return score_texts(docs, docs.where(~F.col("held_out")))
