"""SimHash near-duplicates by pigeonhole blocks.

A fingerprint has a bit for each of the 64 bits of its shingles' XXH64 hashes,
set where over half of the hashes have it set. Two fingerprints that differ in
at most ``distance`` bits agree on at least ``BLOCKS - distance`` of ``BLOCKS``
blocks of bits. So every distinct fingerprint is listed under each choice of
that many blocks, and only fingerprints listed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loanlens.llm.components import connect
from loanlens.llm.text import append_text_columns, read_documents, set_names_aside
from loanlens.session import cut_lineage, ship_package

SHINGLE_WORDS = 4
DISTANCE = 4
BLOCKS = 7
#: Fingerprints under one key that are compared with each other; larger groups
#: are linked through fingerprints half way between them, at a cost that grows
#: with the group and not with its pairs.
COMPARED = 512


def fingerprint(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's shingles of ``size`` words; zero if it has no word."""
    import xxhash

    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    n = max(1, len(words) - size + 1)
    starts, stops = np.append(0, ends[: n - 1]), ends[min(size, len(words)) - 1 :] - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), stops.tolist(), strict=True)], ">u8")
    count = np.zeros(64, np.int64)
    for i in range(0, n, 1 << 16):
        count += np.unpackbits(hashes[i : i + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * count > n).view(">u8")[0])


def add_fingerprints(docs: DataFrame, size: int = SHINGLE_WORDS, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``fingerprint`` (its 64 bits as a long) to every row; null reads as an empty text."""

    def values(texts: pa.Array) -> list[pa.Array]:
        prints = [fingerprint(t or b"", size) for t in texts.cast(pa.binary()).to_pylist()]
        return [pa.array(np.array(prints, np.uint64).view(np.int64))]

    return append_text_columns(docs, lambda: values, "fingerprint bigint", text, keep)


def block_keys(value: Column, distance: int, blocks: int) -> Column:
    """An array with the part of a fingerprint under each choice of blocks, and which choice it is."""
    cuts = np.linspace(0, 64, blocks + 1).astype(int).tolist()
    masks = [((1 << (b - a)) - 1) << a for a, b in zip(cuts, cuts[1:], strict=False)]
    chosen = [sum(c) for c in combinations(masks, blocks - distance)]
    signed = [m - (1 << 64) if m >= 1 << 63 else m for m in chosen]
    return F.array(*[F.struct(F.lit(i).cast("short").alias("choice"), value.bitwiseAND(F.lit(m)).alias("part")) for i, m in enumerate(signed)])


def link_listed(groups: DataFrame, distance: int) -> DataFrame:
    """Links that join all fingerprints of a list which are close, without a row for every pair."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = [], []
            for members in batch.column(0).to_pylist():
                values = np.array(members, np.int64).view(np.uint64)
                waiting = np.ones(len(values), bool)
                while waiting.any():
                    front = np.flatnonzero(waiting)[:1]
                    waiting[front] = False
                    while len(front) and waiting.any():
                        rest = np.flatnonzero(waiting)
                        near = np.bitwise_count(values[rest][:, None] ^ values[front][None, :]) <= distance
                        found = near.any(1)
                        a.append(values[rest[found]])
                        b.append(values[front[near[found].argmax(1)]])
                        front = rest[found]
                        waiting[front] = False
            ends = [np.concatenate(x).view(np.int64) if x else np.zeros(0, np.int64) for x in (a, b)]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in ends], names=["a", "b"])

    return groups.mapInArrow(run, "a bigint, b bigint")


def link_through_middles(prints: DataFrame, distance: int) -> DataFrame:
    """Links among many close fingerprints: two are close if changing half as many bits in each can make them equal."""
    flips = [0]
    for n in range(1, distance // 2 + 1):
        flips += [sum(1 << i for i in c) for c in combinations(range(64), n)]
    changes = F.lit(np.array(flips, np.uint64).view(np.int64))
    middles = prints.select("fingerprint", F.explode(changes).alias("flip")).select("fingerprint", F.col("fingerprint").bitwiseXOR(F.col("flip")).alias("middle"))
    hubs = middles.groupBy("middle").agg(F.min("fingerprint").alias("b"), F.count("*").alias("n")).where("n > 1")
    return middles.join(hubs, "middle").select(F.col("fingerprint").alias("a"), "b").where("a <> b").distinct()


def link_close(prints: DataFrame, distance: int = DISTANCE, blocks: int = BLOCKS, compared: int = COMPARED) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints such that close ones are always connected."""
    ship_package(prints.sparkSession)
    listed = prints.select("fingerprint", F.explode(block_keys(F.col("fingerprint"), distance, blocks)).alias("key"))
    together = listed.withColumn("n", F.count("*").over(Window.partitionBy("key"))).where("n > 1")
    together = cut_lineage(together)
    groups = together.where(F.col("n") <= compared).groupBy("key").agg(F.collect_list("fingerprint").alias("members")).select("members")
    crowded = together.where(F.col("n") > compared).select("fingerprint").distinct()
    return link_listed(groups, distance).union(link_through_middles(crowded, distance)).distinct()


def find_groups(marked: DataFrame, distance: int, compared: int) -> DataFrame:
    """``fingerprint``, ``least`` (its smallest doc_id) and ``root`` of every distinct fingerprint.

    ``root`` is the smallest such pair (``least``, ``fingerprint``) in the group,
    pairs without an id last, so no group has to be gathered to find its smallest id.
    """
    distinct = cut_lineage(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("least")))
    node = F.struct(F.col("least").isNull().alias("nameless"), F.coalesce("least", F.lit(0).cast(marked.schema["doc_id"].dataType)).alias("least"), "fingerprint")
    nodes = distinct.select("fingerprint", node.alias("node"))
    links = link_close(distinct.select("fingerprint"), distance, compared=compared)
    for end in ("a", "b"):
        links = links.join(nodes.select(F.col("fingerprint").alias(end), F.col("node").alias(f"{end}_node")), end)
    roots = connect(links.select(F.col("a_node").alias("a"), F.col("b_node").alias("b")))
    rooted = nodes.join(roots, "node", "left").select("fingerprint", F.coalesce("root", "node").alias("root"))
    return distinct.join(rooted, "fingerprint")


def check_distance(distance: int) -> None:
    if distance % 2:
        raise ValueError("distance must be even")


def group_near_duplicates(
    docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = DISTANCE, text: str = "text", compared: int = COMPARED
) -> DataFrame:
    """``doc_id``, ``fingerprint`` and ``component_id`` of every row.

    Documents belong together if a chain of fingerprints connects them in which
    neighbours differ in at most ``distance`` bits (an even number);
    ``component_id`` is the smallest doc_id of such a group. Texts without a
    word have fingerprint zero and are grouped like any other. Repeated rows
    stay. A group without any doc_id has a null component.
    """
    check_distance(distance)
    marked = cut_lineage(add_fingerprints(docs, size, text, keep=["doc_id"]))
    smallest = F.when(~F.col("root.nameless"), F.col("root.least")).alias("component_id")
    return marked.join(find_groups(marked, distance, compared).select("fingerprint", smallest), "fingerprint").select("doc_id", "fingerprint", "component_id")


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    groups = group_near_duplicates(read_documents(spark, folder))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def keep_first(docs: DataFrame, size: int = SHINGLE_WORDS, distance: int = DISTANCE, text: str = "text") -> DataFrame:
    """One row of each group of near-duplicates, with its own columns as they are.

    That with the smallest doc_id stays. Ids may repeat: different texts that
    share one are judged by their text, and equal rows count once. A row without an id stays
    only if its whole group has none.
    """
    check_distance(distance)
    aside, own = set_names_aside(docs)
    doc_id, body = (F.col(f"__{docs.columns.index(c)}") for c in ("doc_id", text))
    digest = F.xxhash64(F.coalesce(body, F.lit(""))).alias("digest")
    marked = cut_lineage(add_fingerprints(aside.select(doc_id.alias("doc_id"), digest, body.alias("text")), size, keep=["doc_id", "digest"]))
    groups = find_groups(marked, distance, COMPARED)
    first = groups.where(F.col("root.fingerprint") == F.col("fingerprint")).select("fingerprint", "least")
    chosen = marked.join(first, (marked["fingerprint"] == first["fingerprint"]) & marked["doc_id"].eqNullSafe(first["least"]), "left_semi")
    # Rows of one id and fingerprint are near-duplicates too: the smallest digest stands for them.
    chosen = chosen.groupBy("doc_id", "fingerprint").agg(F.min("digest").alias("digest")).select("doc_id", "digest")
    with_digest = aside.withColumn("digest", digest)
    kept = with_digest.join(chosen, doc_id.eqNullSafe(chosen["doc_id"]) & (with_digest["digest"] == chosen["digest"]), "left_semi")
    return kept.withColumn("__id", doc_id).dropDuplicates(["__id", "digest"]).select(*own)
