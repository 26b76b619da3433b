"""Gradient-boosted classification trees, fitted from histograms (Friedman, 2001).

The trees are those of Spark ML's ``GBTClassifier`` with logistic loss: each one
is a regression tree on the gradients of the trees before it, its splits lower
the weighted variance most, and the result is a ``GBTClassificationModel``.

Fitting reads all rows once for each level of each tree, so a pass has to be
cheap. Every feature is cut once into at most ``N_BINS`` bins, and the bins of
several features share one number. A task adds up weights and gradients per bin
and returns only these sums. Gradients are rounded to a fixed step, which makes
the sums exact: they don't depend on how the rows are spread or ordered.

A pass over few rows costs little more than its start. Models that are needed
together, such as those of all folds, therefore share their passes. Rows that
are too few for a second task need no passes: the sums of their only task are
complete, so it grows all trees itself.
"""

from __future__ import annotations

import gc
import json
import math
import pickle
import struct
import tempfile
import uuid
from collections.abc import Generator
from functools import cache, partial, reduce
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

N_BINS = 32
BLOCK_ROWS = 65_536
# Rows of one task. Fewer (30 MB of codes) are fitted sooner in it than in a job for each level;
# more would make the cached parts too large.
TASK_ROWS = (1_000_000, 4_000_000)
# Trees after which the rows' margins are stored anew, and after which they are computed
# from the first tree on, so that a lost part never needs a long chain of older ones.
STORE_TREES, RESTART_TREES = 5, 50
# Bits of a line of codes: two features of N_BINS bins each, or ten two-valued ones.
LINE_BITS = 10
_STEP = 2.0 ** -20


class Slot(NamedTuple):
    """Where the bin of a feature stands: in which line of codes, and in which of its bits."""

    line: int
    shift: int
    bits: int


class Block(NamedTuple):
    """Some rows of one model: lines of bin codes, label -1 or 1, weight and margin."""

    model: int
    codes: np.ndarray
    label: np.ndarray
    weight: np.ndarray
    margin: np.ndarray


class Split(NamedTuple):
    """Rows go right if their bits ``mask`` in ``line`` are over ``code``."""

    line: int
    mask: int
    code: int
    feature: int
    threshold: float


class Tree(NamedTuple):
    """Splits by level (None: the node is a leaf), the value of each node below them, and
    by level every node's weight, sum of gradients and gain."""

    levels: list[list[Split | None]]
    values: np.ndarray
    nodes: list[np.ndarray]


def _features(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)


def _pickled(value) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({"data": [pickle.dumps(value, protocol=5)]}, schema=pa.schema([("data", pa.binary())]))


def _distinct_values(batches):
    """The number of rows and each feature's distinct values, None if there are more than ``N_BINS``."""
    n, seen = 0, None
    for batch in batches:
        if batch.num_rows:
            x = _features(batch)
            n += len(x)
            seen = _merged(seen, [np.unique(c) for c in x.T])
    if n:
        yield _pickled((n, seen))


def _merged(a: list | None, b: list) -> list:
    both = b if a is None else [None if x is None or y is None else np.union1d(x, y) for x, y in zip(a, b, strict=True)]
    return [None if v is None or len(v) > N_BINS else v for v in both]


def _cut_points(frame: DataFrame) -> tuple[int, list[np.ndarray]]:
    """The number of rows and each feature's thresholds: between all its values if they are few, else quantiles."""
    parts = [pickle.loads(r["data"]) for r in frame.select("features").mapInArrow(_distinct_values, "data binary").collect()]
    values = reduce(_merged, [p[1] for p in parts], None)
    cuts = [None if v is None else (v[1:] + v[:-1]) / 2 for v in values]
    many = [i for i, c in enumerate(cuts) if c is None]
    if many:
        columns = frame.select(*[F.get("features", F.lit(i)).alias(f"f{i}") for i in many])
        found = columns.approxQuantile(columns.columns, [k / N_BINS for k in range(1, N_BINS)], 0.001)
        for i, q in zip(many, found, strict=True):
            cuts[i] = np.unique(q)
    return sum(p[0] for p in parts), cuts


def _slots(cuts: list[np.ndarray]) -> list[Slot | None]:
    """A place for each feature in the first line with enough free bits; constant ones need none."""
    used, slots = [], []
    for c in cuts:
        bits = len(c).bit_length()
        line = next((i for i, u in enumerate(used) if u + bits <= LINE_BITS), len(used))
        if bits and line == len(used):
            used.append(0)
        slots.append(Slot(line, used[line], bits) if bits else None)
        if bits:
            used[line] += bits
    return slots


def _splits(cuts: list[np.ndarray]) -> list[Split]:
    """Every split, in the order of ``_left_sums``."""
    return [Split(s.line, (1 << s.bits) - 1 << s.shift, code << s.shift, i, float(t))
            for i, (s, c) in enumerate(zip(_slots(cuts), cuts, strict=True)) if s for code, t in enumerate(c)]


def _blocks(model: int, cuts: list[np.ndarray], batches):
    """Rows as blocks of bin codes."""
    slots = _slots(cuts)
    n_lines = max((s.line + 1 for s in slots if s), default=0)

    def block(parts: list[tuple]) -> pa.RecordBatch:
        codes, label, weight = (np.concatenate(p, axis=-1) for p in zip(*parts, strict=True))
        return _pickled(Block(model, codes, label, weight, np.zeros(len(label))))

    parts, n = [], 0
    for batch in batches:
        x = _features(batch)
        codes = np.zeros((n_lines, len(x)), np.uint16)
        for i, s in enumerate(slots):
            if s:
                codes[s.line] |= np.searchsorted(cuts[i], x[:, i]).astype(np.uint16) << s.shift
        label = np.where(batch.column("label").to_numpy(zero_copy_only=False) == 1, 1, -1).astype(np.int8)
        weight = np.rint(batch.column("weight").to_numpy(zero_copy_only=False) / _STEP) * _STEP
        parts.append((codes, label, weight))
        n += batch.num_rows
        if n >= BLOCK_ROWS:
            yield block(parts)
            parts, n = [], 0
    if n:
        yield block(parts)


def _nodes(codes: np.ndarray, levels: list[list[Split | None]]) -> np.ndarray:
    """The node of the level below ``levels`` that each row reaches; rows of a leaf keep to the left."""
    node = np.zeros(codes.shape[1], np.uint8)
    for splits in levels:
        right = np.zeros(len(node), bool)
        for k, s in enumerate(splits):
            if s is not None:
                right |= (node == k) & (codes[s.line] & s.mask > s.code)
        node = 2 * node + right
    return node


def _advanced(trees: list[list[Tree]], block: Block) -> Block:
    """The block with these trees of its model added to its margins."""
    margin = block.margin
    for tree in trees[block.model]:
        margin = margin + tree.values[_nodes(block.codes, tree.levels)]
    return block._replace(margin=margin)


@cache
def _freeze_modules() -> None:
    """A Python worker collects garbage after each task. Looking through all imported modules would take longer than a small task."""
    gc.freeze()


def _left_sums(cuts: list[list[np.ndarray]], first: bool, trees: list[list[Tree]], asked: dict[int, tuple], blocks):
    """By model, weights and weighted gradients of the rows left of every split, and last those of all
    rows, for the nodes of a level that have a place (others: -1)."""
    _freeze_modules()
    bins = {}
    for block in blocks:
        if block.model not in asked:
            continue
        levels, places = asked[block.model]
        n = places.max() + 1
        codes, place = block.codes, places[_nodes(block.codes, levels)]
        y, weight, margin = block.label, block.weight, None if first else _advanced(trees, block).margin
        rows = np.flatnonzero(place >= 0)
        if len(rows) < len(place):
            codes, place, y, weight = codes.take(rows, axis=1), place[rows], y[rows], weight[rows]
            margin = None if first else margin[rows]
        gradient = y if first else 4 * y / (1 + np.exp(2 * y * margin))
        stats = (weight, np.rint(weight * gradient / _STEP) * _STEP)
        total = bins.setdefault(block.model, np.zeros((2, len(codes) + 1, n << LINE_BITS)))
        place = place << LINE_BITS
        for line, key in enumerate([*(place + c for c in codes), place]):
            for out, v in zip(total, stats, strict=True):
                out[line] += np.bincount(key, v, n << LINE_BITS)
    yield {model: _sums_of_bins(cuts[model], total) for model, total in bins.items()}


def _sums_of_bins(cuts: list[np.ndarray], bins: np.ndarray) -> np.ndarray:
    """Sums left of every split and those of all rows, from sums for each value of a line."""
    bins = bins.reshape(*bins.shape[:2], -1, 1 << LINE_BITS)
    left = [bins[:, s.line].reshape(2, bins.shape[2], -1, 1 << s.bits, 1 << s.shift).sum((2, 4)).cumsum(2)[..., :len(c)]
            for s, c in zip(_slots(cuts), cuts, strict=True) if s]
    return np.concatenate([*left, bins[:, -1].sum(2, keepdims=True)], axis=2)


def _best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each node's best split and by how much it lowers the node's variance."""
    w, g = sums[..., :-1]
    all_w, all_g = sums[..., -1:]
    with np.errstate(divide="ignore", invalid="ignore"):
        gain = (g ** 2 / w + (all_g - g) ** 2 / (all_w - w) - all_g ** 2 / all_w) / all_w
    gain = np.where((w > 0) & (w < all_w), gain, 0.0)
    best = gain.argmax(1)
    return best, gain[np.arange(len(best)), best]


def _grow(splits: list[Split], depth: int) -> Generator[tuple, np.ndarray, Tree]:
    """One tree. For each level it yields the splits above and the places of the nodes to sum up, and is sent
    their sums. Of two sibling nodes only the lighter one is summed up; the other has the rest of their parent."""
    levels, nodes = [], []
    totals, sums, places = None, None, np.zeros(1, np.int64)
    while True:
        found = yield levels, places
        if sums is None:
            sums, totals = found, found[..., -1]
        else:
            parents, sums = sums, np.zeros((2, len(places), found.shape[2]))
            for k in np.flatnonzero(places >= 0):
                sums[:, k] = found[:, places[k]]
                sums[:, k ^ 1] = parents[:, k // 2] - found[:, places[k]]
        best, gain = _best_splits(sums) if splits else (np.zeros(1, int), np.zeros(1))
        chosen = [splits[b] if g > 1e-12 else None for b, g in zip(best, gain, strict=True)]
        nodes.append(np.column_stack([*totals, gain]))
        if not any(chosen):
            break
        levels = [*levels, chosen]
        left = sums[:, np.arange(len(best)), best]
        totals = np.stack([left, totals - left], axis=2).reshape(2, -1)
        if len(levels) == depth:
            nodes.append(np.column_stack([*totals, np.zeros(len(totals[0]))]))
            break
        places = np.full(len(totals[0]), -1)
        lighter = [2 * k + int(totals[0, 2 * k + 1] < totals[0, 2 * k]) for k, s in enumerate(chosen) if s]
        places[lighter] = np.arange(len(lighter))
    values = np.zeros(2 ** len(levels))
    for level, k in _leaves(levels):
        weight, gradient, _ = nodes[level][k]
        values[k << len(levels) - level] = gradient / weight
    return Tree(levels, values, nodes)


def _leaves(levels: list[list[Split | None]], level: int = 0, k: int = 0):
    """Level and number of each leaf."""
    if level == len(levels) or levels[level][k] is None:
        yield level, k
    else:
        yield from _leaves(levels, level + 1, 2 * k)
        yield from _leaves(levels, level + 1, 2 * k + 1)


def _grow_together(sums_of, splits: dict[int, list[Split]], depth: int) -> dict[int, Tree]:
    """The next tree of every model, all grown in the same passes over the rows."""
    growing = {model: _grow(s, depth) for model, s in splits.items()}
    asked, trees = {model: next(tree) for model, tree in growing.items()}, {}
    while asked:
        parts = sums_of(asked)
        for model in list(asked):
            try:
                asked[model] = growing[model].send(sum(p[model] for p in parts if model in p))
            except StopIteration as grown:
                trees[model] = grown.value
                del asked[model]
    return trees


def _shrunk(tree: Tree, t: int, rate: float) -> Tree:
    """The tree of round ``t`` with its share in the margin; the first one counts in full."""
    return tree._replace(values=tree.values * (rate if t else 1.0))


def _fit_in_task(cuts: list[list[np.ndarray]], n_trees: int, depth: int, rate: float, blocks):
    """The number and all trees of the model whose rows these are; no other task has any of them."""
    blocks = list(blocks)
    if not blocks:
        return
    model, trees, none = blocks[0].model, [], [[] for _ in cuts]
    splits = {model: _splits(cuts[model])}
    for t in range(n_trees):
        grown = _grow_together(lambda asked, t=t: list(_left_sums(cuts, t == 0, none, asked, blocks)), splits, depth)
        trees.append(_shrunk(grown[model], t, rate))
        blocks = [_advanced({model: trees[-1:]}, b) for b in blocks]
    yield model, trees


def _fit_in_passes(base: RDD, cuts: list[list[np.ndarray]], models: list[int], n_trees: int, depth: int, rate: float) -> dict[int, list[Tree]]:
    """All trees of these models, whose rows are spread over tasks."""
    base = base.persist(StorageLevel.MEMORY_AND_DISK)
    splits = {model: _splits(cuts[model]) for model in models}
    state, stored, trees = base, 0, [[] for _ in cuts]
    for t in range(n_trees):
        old = state
        if t and t % STORE_TREES == 0:
            source, since = (base, 0) if t % RESTART_TREES == 0 else (state, stored)
            state, stored = source.map(partial(_advanced, _slim(trees, since))).persist(StorageLevel.MEMORY_AND_DISK), t
        sums = partial(_left_sums, cuts, t == 0, _slim(trees, stored))
        grown = _grow_together(lambda asked, rows=state, sums=sums: rows.mapPartitions(partial(sums, asked)).collect(), splits, depth)
        for model, tree in grown.items():
            trees[model].append(_shrunk(tree, t, rate))
        if old is not state and old is not base:
            old.unpersist()
    for rdd in {state, base}:
        rdd.unpersist()
    return {model: trees[model] for model in models}


def fit_boosted(frame: DataFrame, n_trees: int, depth: int, rate: float) -> GBTClassificationModel:
    """Fit boosted trees to ``features`` (array<double>), ``label`` (0 or 1) and ``weight``."""
    return fit_all_boosted([frame], n_trees, depth, rate)[0]


def fit_all_boosted(frames: list[DataFrame], n_trees: int, depth: int, rate: float) -> list[GBTClassificationModel]:
    """Fit one model to each frame; all of them take as many passes as a single one, and small ones none."""
    from loanlens.session import concurrently, ship_package

    spark = frames[0].sparkSession
    sc = spark.sparkContext
    ship_package(spark)
    sizes, cuts = zip(*concurrently(_cut_points, frames), strict=True)
    task_rows = min(max(sum(sizes) / sc.defaultParallelism, TASK_ROWS[0]), TASK_ROWS[1])
    coded = [frame.select("features", "label", "weight").coalesce(max(1, round(n / task_rows))).mapInArrow(partial(_blocks, i, cuts[i]), "data binary").rdd.map(_unpickled)
             for i, (frame, n) in enumerate(zip(frames, sizes, strict=True))]
    small = [i for i, (rows, n) in enumerate(zip(coded, sizes, strict=True)) if n <= task_rows and rows.getNumPartitions() == 1]
    large = [i for i in range(len(frames)) if i not in small]
    # A union of data frames would put those of one partition each into a single one.
    trees = {}
    if small:
        trees.update(sc.union([coded[i] for i in small]).mapPartitions(partial(_fit_in_task, cuts, n_trees, depth, rate)).collect())
    if large:
        trees.update(_fit_in_passes(sc.union([coded[i] for i in large]), cuts, large, n_trees, depth, rate))
    shares = [1.0] + [rate] * (n_trees - 1)
    return concurrently(lambda i: _as_model(spark, trees[i], shares, len(cuts[i])), list(range(len(cuts))))


def _slim(trees: list[list[Tree]], since: int) -> list[list[Tree]]:
    """The later trees of each model as tasks need them."""
    return [[t._replace(nodes=[]) for t in of_model[since:]] for of_model in trees]


def _unpickled(row) -> Block:
    return pickle.loads(row["data"])


def _as_model(spark: SparkSession, trees: list[Tree], weights: list[float], n_features: int) -> GBTClassificationModel:
    """The trees as Spark ML's model. Its nodes' own impurity, which needs sums of squares, is left open.

    The model is loaded from files as Spark ML saves them on the driver: to build
    it node by node would take a call to the JVM for each.
    """
    version = spark.version

    def described(name: str, **more) -> str:
        return json.dumps({"class": f"org.apache.spark.ml.{name}", "timestamp": 0, "sparkVersion": version,
                           "uid": f"{name.split('.')[-1]}_{uuid.uuid4().hex[:12]}", "paramMap": {}, "defaultParamMap": {"impurity": "variance"}, **more})

    def nodes_of(t: int, tree: Tree) -> list[bytes]:
        rows, out = np.vstack(tree.nodes).tolist(), []

        def add(level: int, k: int) -> int:
            number = len(out)
            out.append(b"")
            weight, gradient, gain = rows[2 ** level - 1 + k]
            split = tree.levels[level][k] if level < len(tree.levels) else None
            if split is None:
                rest = struct.pack(">diiiii", -1.0, -1, -1, -1, 0, -1)
            else:
                rest = struct.pack(">diiiidi", gain, add(level + 1, 2 * k), add(level + 1, 2 * k + 1), split.feature, 1, split.threshold, -1)
            out[number] = struct.pack(">iiddidddq", t, number, gradient / weight, math.nan, 3, weight, gradient, math.nan, round(weight)) + rest
            return number

        add(0, 0)
        return out

    def described_tree(t: int, weight: float) -> bytes:
        text = described("regression.DecisionTreeRegressionModel").encode()
        return struct.pack(">iH", t, len(text)) + text + struct.pack(">d", weight)

    nodes = [n for t, tree in enumerate(trees) for n in nodes_of(t, tree)]
    with tempfile.TemporaryDirectory() as folder:
        for name, data in (("metadata", described("classification.GBTClassificationModel", numFeatures=n_features, numTrees=len(trees)).encode()),
                           ("treesMetadata", struct.pack(">i", len(trees)) + b"".join(map(described_tree, range(len(trees)), weights))),
                           ("data", struct.pack(">i", len(nodes)) + b"".join(nodes))):
            Path(folder, name).write_bytes(data)
        return GBTClassificationModel(spark.sparkContext._jvm.org.apache.spark.ml.classification.GBTClassificationModel.read().loadFromLocal(folder))
