"""Removal of repeated passages by a distributed merge sort of suffixes.

A passage of ``SPAN`` bytes repeats if it also starts in a document with a
smaller id. Not every suffix has to be sorted for that: each window of ``SPAN``
bytes elects one anchor, the last smallest hash of its ``GRAM``-byte strings, so
equal windows elect the same anchor. Anchors whose gram occurs in one document
only are dropped. For the others each task sorts the suffixes (with what stands
before them, read backwards) into front-coded runs: an entry holds what it
doesn't share with the one before. Runs are exchanged by hash range and merged
by a loser tree that knows how much each entry shares with the last winner and
compares only what follows.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import BYTE_VALUES, RangeHash, from_planes, mix, pack, planes, read_documents, row_of, split_batch, text_bytes, unpack
from loanlens.session import ship_package

SPAN, GRAM = 50, 16
#: Bytes before an anchor that a window can reach.
BEFORE = SPAN - GRAM
WIDTH = SPAN + BEFORE
#: Stands for what lies outside of a document; it never occurs in UTF-8.
OUTSIDE = 0xFF
#: Text for each hash range; a task merges the runs of one range.
RANGE_BYTES = 24 << 20
#: Text that is hashed at a time (it takes some 60 times as much memory).
HASHED_BYTES = 2 << 20
#: Text whose suffixes are sorted into one set of runs.
RUN_BYTES = 16 << 20


def anchors(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions that some window within one text elects, and the hashes of their grams."""
    n = len(data) - GRAM + 1
    windows = n - BEFORE
    if windows <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.arange(n)
    grams = RangeHash(BYTE_VALUES[data])(at, at + GRAM)
    # The low bits give way to the distance to the end, so that the last of equal grams is the smallest.
    keyed = (grams & np.uint64(~63 & (1 << 64) - 1))
    least, size = keyed, 1
    while size * 2 <= BEFORE + 1:
        least, size = np.minimum(least[:-size], least[size:]), size * 2
    rest = BEFORE + 1 - size
    least = np.minimum(least[: len(least) - rest], least[rest:])
    texts = np.diff(offsets)
    inside = np.repeat(offsets[1:], texts)[:windows] - np.arange(windows) >= SPAN
    elected = np.zeros(n, bool)
    open_windows = inside.copy()
    for i in range(BEFORE, -1, -1):
        won = open_windows & (keyed[i : i + windows] == least)
        elected[i : i + windows] |= won
        open_windows &= ~won
    at = np.flatnonzero(elected)
    return at, grams[at]


def list_anchors(docs: DataFrame, ranges: int) -> DataFrame:
    """All anchors by hash range, packed: 40 bits of their grams' hashes, their positions, and where which rows begin."""
    columns = ("grams", "at", "begins", "keys")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (p for batch in batches for p in split_batch(batch, 1, HASHED_BYTES)):
            data, offsets = text_bytes(part.column("text"))
            at, grams = anchors(data, offsets)
            row = row_of(offsets, at)
            place = (mix(grams) % np.uint64(ranges)).astype(np.int64)
            order = np.argsort(place, kind="stable")
            edges = np.searchsorted(place[order], np.arange(ranges + 1))
            filled, keys = np.flatnonzero(np.diff(edges)), np.asarray(part.column("key"))
            packed = []
            for r in filled.tolist():
                own = order[edges[r] : edges[r + 1]]
                used = np.unique(row[own])
                packed.append((planes(grams[own])[: 5 * len(own)], pack(at[own].astype(np.uint64)), pack(offsets[used].astype(np.uint64)), keys[used].tobytes()))
            yield pa.RecordBatch.from_arrays([pa.array(filled.astype(np.int32)), *(pa.array([x[i] for x in packed], pa.binary()) for i in range(4))], names=["range", *columns])

    return docs.select("key", "text").mapInArrow(run, "range int, " + ", ".join(f"{c} binary" for c in columns))


def shared_anchors(listed: DataFrame, ranges: int) -> DataFrame:
    """``key``, ``places``: the anchors of each row whose gram occurs in other rows, too."""

    def find(table: pa.Table) -> pa.Table:
        grams, keys, at = [], [], []
        for g, a, b, k in zip(*(table.column(c).to_pylist() for c in ("grams", "at", "begins", "keys")), strict=True):
            grams.append(from_planes(g + bytes(len(g) // 5 * 3), np.uint64))
            places, begins = unpack(a).astype(np.int64), unpack(b).astype(np.int64)
            row = row_of(begins, places)
            keys.append(np.frombuffer(k, np.int64)[row])
            at.append((places - begins[row]).astype(np.int32))
        grams, keys, at = (np.concatenate(x) for x in (grams, keys, at))
        order = np.argsort(grams)
        first = np.flatnonzero(np.diff(grams[order], prepend=~grams[order[:1]]) != 0)
        low, high = np.minimum.reduceat(keys[order], first), np.maximum.reduceat(keys[order], first)
        kept = order[np.repeat(low < high, np.diff(np.append(first, len(order))))]
        bucket = (mix(keys[kept].view(np.uint64)) % np.uint64(ranges)).astype(np.int64)
        order = np.lexsort((keys[kept], bucket))
        kept, bucket = kept[order], bucket[order]
        parts = [(r, kept[slice(*np.searchsorted(bucket, (r, r + 1)))]) for r in np.unique(bucket).tolist()]
        return pa.table(
            {
                "bucket": pa.array([r for r, _ in parts], pa.int32()),
                "keys": pa.array([keys[own].tobytes() for _, own in parts], pa.binary()),
                "at": pa.array([planes(at[own]) for _, own in parts], pa.binary()),
            }
        )

    def gather(table: pa.Table) -> pa.Table:
        keys = np.concatenate([np.frombuffer(k, np.int64) for k in table.column("keys").to_pylist()])
        at = np.concatenate([from_planes(a, np.int32) for a in table.column("at").to_pylist()])
        order = np.argsort(keys, kind="stable")
        heads = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
        lists = pa.ListArray.from_arrays(pa.array(np.append(heads, len(order)).astype(np.int32)), pa.array(at[order]))
        return pa.table({"key": pa.array(keys[order][heads]), "places": lists})

    found = listed.groupBy("range").applyInArrow(find, "bucket int, keys binary, at binary")
    return found.groupBy("bucket").applyInArrow(gather, "key bigint, places array<int>")


def contexts(text: bytes, places: np.ndarray) -> np.ndarray:
    """A row of bytes for each place: what follows it, then what stands before it, backwards."""
    framed = np.full(len(text) + BEFORE + SPAN, OUTSIDE, np.uint8)
    framed[BEFORE : BEFORE + len(text)] = np.frombuffer(text, np.uint8)
    steps = np.concatenate([np.arange(SPAN), -1 - np.arange(BEFORE)])
    return framed[places[:, None] + BEFORE + steps]


def sorted_runs(docs: DataFrame, ranges: int) -> DataFrame:
    """Front-coded runs of the suffixes at ``places`` of each text whose ``id`` is its ``first``, by hash range.

    A run holds for each different suffix the length it shares with the one
    before, the bytes that follow, and how many places have it; then the rows
    and positions of these places, and the ids and keys of the rows.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (p for whole in batches for p in split_batch(whole, 2, RUN_BYTES)):
            rows, owner, at = [], [], []
            texts = batch.column("text").cast(pa.binary())
            for i in np.flatnonzero(np.asarray(batch.column("id")) == np.asarray(batch.column("first"))).tolist():
                places = np.array(batch.column("places")[i].values, np.int64)
                rows.append(contexts(texts[i].as_py() or b"", places))
                owner.append(np.full(len(places), i))
                at.append(places)
            if not rows:
                continue
            rows, owner, at = (np.concatenate(x) for x in (rows, owner, at))
            ids, keys = (np.asarray(batch.column(c)) for c in ("id", "key"))
            words = np.ascontiguousarray(rows[:, :GRAM]).view(np.uint64)
            place = (mix(words[:, 0] ^ mix(words[:, 1])) % np.uint64(ranges)).astype(np.int64)
            entries = rows.view(f"V{WIDTH}").ravel().tolist()
            order = np.array(sorted(range(len(entries)), key=entries.__getitem__), np.int64)
            order = order[np.argsort(place[order], kind="stable")]
            out: dict[str, list] = {c: [] for c in ("range", "shared", "tails", "times", "rows", "ids", "keys", "at")}
            edges = np.searchsorted(place[order], np.arange(ranges + 1))
            for r in np.flatnonzero(np.diff(edges)).tolist():
                own = order[edges[r] : edges[r + 1]]
                table = rows[own]
                differs = table[1:] != table[:-1]
                shared = np.append(0, np.where(differs.any(1), differs.argmax(1), WIDTH))
                new = np.flatnonzero(shared < WIDTH)
                tail = np.arange(WIDTH) >= shared[new][:, None]
                used, index = np.unique(owner[own], return_inverse=True)
                for name, value in (
                    ("range", r), ("shared", shared[new].astype(np.uint8).tobytes()), ("tails", table[new][tail].tobytes()),
                    ("times", planes(np.diff(np.append(new, len(own))).astype(np.int32))), ("rows", planes(index.astype(np.int32))),
                    ("ids", ids[used].tobytes()), ("keys", keys[used].tobytes()), ("at", planes(at[own].astype(np.int32))),
                ):
                    out[name].append(value)
            yield pa.RecordBatch.from_arrays([pa.array(out["range"], pa.int32()), *(pa.array(out[c], pa.binary()) for c in list(out)[1:])], names=list(out))

    return docs.select("id", "key", "text", "places", "first").mapInArrow(run, "range int, shared binary, tails binary, times binary, rows binary, ids binary, keys binary, at binary")


def read_run(shared: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
    """Entries of a front-coded run, each with the length it shares with the one before."""
    entry, at = b"", 0
    for same in shared:
        entry = entry[:same] + tails[at : at + WIDTH - same]
        at += WIDTH - same
        yield same, entry


def merge_runs(runs: list[Iterator[tuple[int, bytes]]]) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs; yields what an entry shares with the one before, its run, and the entry.

    Each inner node of the tree keeps the loser of its match and how much it
    shares with the winner. The entry that follows a winner knows what it shares
    with it, as do the losers on its way up, so the longer one wins a match and
    only equal ones are compared, from there on.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    done = (-1, b"")
    heads = [next(r, done) for r in runs] + [done] * (size - len(runs))
    entries, same = [h[1] for h in heads], [h[0] for h in heads]
    losers = [0] * size

    def play(a: int, b: int) -> tuple[int, int]:
        if same[a] != same[b]:
            return (a, b) if same[a] > same[b] else (b, a)
        known = same[a]
        if known < 0:
            return a, b
        x, y = entries[a][known:], entries[b][known:]
        if x == y:
            same[b] = WIDTH
            return a, b
        common = len(x) - ((int.from_bytes(x) ^ int.from_bytes(y)).bit_length() + 7) // 8
        if x < y:
            same[b] = known + common
            return a, b
        same[a] = known + common
        return b, a

    winners = list(range(size))
    node = size
    while node > 1:
        node //= 2
        nexts = []
        for i in range(node):
            won, losers[node + i] = play(winners[2 * i], winners[2 * i + 1])
            nexts.append(won)
        winners = nexts
    top = winners[0]
    while same[top] >= 0:
        yield same[top], top, entries[top]
        same[top], entries[top] = next(runs[top], done)
        node = (top + size) // 2
        while node:
            top, losers[node] = play(top, losers[node])
            node //= 2


def repeated_windows(rows: np.ndarray, group: np.ndarray, ids: np.ndarray, times: np.ndarray) -> np.ndarray:
    """For each place a bit for every window around it that starts in a text with a smaller id, too.

    ``rows`` are different contexts with ``times`` places each; bit i stands
    for the window that begins i bytes before the place.
    """
    of_place = np.repeat(np.arange(len(rows)), times)
    least = np.minimum.reduceat(ids, np.cumsum(times) - times)
    text = np.concatenate([rows[:, :SPAN - 1 : -1], rows[:, :SPAN]], 1)
    base = 0x9E3779B97F4A7C15 | 1
    back, ahead = np.uint64(pow(base, -1, 1 << 64)), np.uint64(pow(base, SPAN - 1, 1 << 64))
    value = np.zeros(len(rows), np.uint64)
    for i in range(SPAN - 1, -1, -1):
        value = value * np.uint64(base) + BYTE_VALUES[text[:, i]]
    bits = np.zeros(len(ids), np.uint64)
    for i in range(BEFORE + 1):
        if i:
            value = (value - BYTE_VALUES[text[:, i - 1]]) * back + BYTE_VALUES[text[:, i + SPAN - 1]] * ahead
        valid = np.flatnonzero((text[:, i] != OUTSIDE) & (text[:, i + SPAN - 1] != OUTSIDE))
        keys = mix(value[valid]) ^ group[valid]
        order = np.argsort(keys)
        first = np.flatnonzero(np.diff(keys[order], prepend=~keys[order[:1]]) != 0)
        if len(first):
            smallest = np.full(len(rows), np.iinfo(np.int64).max)
            smallest[valid[order]] = np.repeat(np.minimum.reduceat(least[valid[order]], first), np.diff(np.append(first, len(order))))
            bits |= (smallest[of_place] < ids).astype(np.uint64) << np.uint64(BEFORE - i)
    return bits


def merge_range(table: pa.Table) -> pa.Table:
    """Merge the runs of one hash range and find the windows that repeat a smaller id's."""
    columns = {c: table.column(c).to_pylist() for c in table.column_names}
    times = [from_planes(t, np.int32) for t in columns["times"]]
    starts = [np.cumsum(t) - t for t in times]
    merged, run_of, shared = [], [], []
    for same, run, entry in merge_runs([read_run(s, t) for s, t in zip(columns["shared"], columns["tails"], strict=True)]):
        run_of.append(run)
        shared.append(same)
        if same < WIDTH:
            merged.append(entry)
    run_of, shared = np.array(run_of), np.array(shared)
    # The places of all merged entries, in their new order.
    index = np.empty(len(run_of), np.int64)
    for r in range(len(times)):
        index[run_of == r] = np.arange(len(times[r]))
    base = np.cumsum([0, *(int(t.sum()) for t in times)])
    begin = np.array([starts[r][i] for r, i in zip(run_of.tolist(), index.tolist(), strict=True)], np.int64) + base[run_of]
    count = np.array([times[r][i] for r, i in zip(run_of.tolist(), index.tolist(), strict=True)], np.int64)
    places = np.repeat(begin - (np.cumsum(count) - count), count) + np.arange(count.sum())
    rows = [from_planes(x, np.int32) for x in columns["rows"]]
    ids, keys = (np.concatenate([np.frombuffer(x, np.int64)[r] for x, r in zip(columns[c], rows, strict=True)])[places] for c in ("ids", "keys"))
    at = np.concatenate([from_planes(x, np.int32) for x in columns["at"]])[places]
    new = shared < WIDTH
    total = np.add.reduceat(count, np.flatnonzero(new))
    group = np.cumsum(shared[new] < GRAM).astype(np.uint64)
    rows = np.frombuffer(b"".join(merged), np.uint8).reshape(-1, WIDTH)
    bits = repeated_windows(rows, group, ids, total)
    hit = np.flatnonzero(bits)
    return pa.table({"key": keys[hit], "at": at[hit], "windows": bits[hit].view(np.int64)})


def covered_spans(size: int, at: np.ndarray, windows: np.ndarray) -> list[tuple[int, int]]:
    """Maximal runs of bytes that the marked windows cover."""
    change = np.zeros(size + 1, np.int64)
    for i in range(BEFORE + 1):
        first = at[(windows >> i & 1).astype(bool)] - i
        np.add.at(change, first, 1)
        np.add.at(change, first + SPAN, -1)
    inside = np.diff((np.cumsum(change) > 0).astype(np.int8), prepend=0)
    return list(zip(np.flatnonzero(inside > 0).tolist(), np.flatnonzero(inside < 0).tolist(), strict=True))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` and ``kept`` (binary) of every row.

    ``spans`` lists the removed runs of bytes (start, end), judged on the whole
    input; the first document with a passage keeps it. Null and short texts
    lose nothing. Rows without an id come after all others and don't affect
    each other, nor do rows with the same id.
    """
    ship_package(docs.sparkSession)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn("key", F.xxhash64("text"))
    order = F.coalesce("doc_id", F.lit((1 << 63) - 1))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    ranges = max(1, -(-size // RANGE_BYTES))
    # Of equal texts only the first takes part; it says all about the others.
    first = rows.groupBy("key").agg(F.min(order).alias("first"))
    places = shared_anchors(list_anchors(rows, ranges), ranges).join(first, "key")
    # The tasks leave out later copies: as a condition here it would join by other keys and shuffle the texts again.
    candidates = rows.join(places, "key").withColumn("id", order)
    merged = sorted_runs(candidates, ranges).groupBy("range").applyInArrow(merge_range, "key bigint, at int, windows bigint")
    marks = merged.groupBy("key").agg(F.collect_set(F.struct("at", "windows")).alias("marks"))
    marked = rows.join(first.join(marks, "key", "left"), "key").select("doc_id", "text", "marks", (order > F.col("first")).alias("copy"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, marks, copy in zip(batch.column("text").cast(pa.binary()), batch.column("marks"), batch.column("copy").to_pylist(), strict=True):
                text, found = text.as_py(), []
                if copy:
                    found = [(0, len(text))] if len(text) >= SPAN else []
                elif marks.is_valid:
                    own = marks.values
                    found = covered_spans(len(text), np.asarray(own.field("at")).astype(np.int64), np.asarray(own.field("windows")))
                edges = [0, *(x for span in found for x in span), len(text)]
                sizes.append(len(text))
                spans.append([{"start": a, "end": b} for a, b in found])
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2], strict=True)))
            kind = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(spans, kind), pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "spans", "kept"])

    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes bigint, spans array<struct<start:int,end:int>>, kept binary"
    return marked.mapInArrow(cut, schema)


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier ones, and a digest of what is left."""
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return remove_repeats(read_documents(spark, folder)).select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
