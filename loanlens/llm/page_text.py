"""HTML extraction with a recurrent block labeller.

A page is a sequence of leaf blocks. Each is described by vectors of its tag
path and of its hashed words, its length and how much of it is linked. A
bidirectional LSTM in numpy reads the whole sequence and decides for every
block whether it belongs to the article, so that one block's verdict depends on
all the others. The model is small and is trained on invented pages, whose
labels are known, when the first page is to be read.
"""

from __future__ import annotations

import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.page_blocks import Block, invent_page, leaf_blocks
from loanlens.llm.text import append_text_columns, read_documents

BUCKETS, WIDTH, HIDDEN = 4096, 12, 16
TRAINING_PAGES, STEPS, BATCH = 1500, 500, 16

Weights = dict[str, np.ndarray]
Sequences = tuple[np.ndarray, np.ndarray, list[np.ndarray], np.ndarray]


def describe(block: Block) -> tuple[list[int], list[int], list[float]]:
    """Hash buckets of the path and of all words, and a few measures."""
    words = block.text.split(" ")
    size = len(block.text)
    return (
        [zlib.crc32(p.encode()) % BUCKETS for p in block.path] or [0],
        [zlib.crc32(w.lower().encode("utf-8", "replace")) % BUCKETS for w in words],
        [np.log1p(len(words)) / 4, block.linked / size, sum(block.text.count(c) for c in ".,;:!?") / len(words)],
    )


def vectors(blocks: list[tuple[list[int], list[int], list[float]]], table: np.ndarray) -> np.ndarray:
    """The input of each block: mean path vector, mean word vector, measures."""
    means = []
    for part in (0, 1):
        sizes = np.array([len(b[part]) for b in blocks])
        flat = np.fromiter((i for b in blocks for i in b[part]), np.int64, sizes.sum())
        means.append(np.add.reduceat(table[flat], np.cumsum(sizes) - sizes) / sizes[:, None])
    return np.concatenate([*means, np.array([b[2] for b in blocks])], 1)


def lstm(x: np.ndarray, mask: np.ndarray, w: np.ndarray, trace: list | None = None) -> np.ndarray:
    """States of an LSTM over (step, page, input); masked steps leave a page's state alone.

    What the gradient needs of each step is added to ``trace``, if there is one.
    """
    n = w.shape[1] // 4
    h = c = np.zeros((x.shape[1], n))
    states = np.zeros((len(x), x.shape[1], n))
    one = np.ones((x.shape[1], 1))
    for t in range(len(x)):
        joined = np.concatenate([x[t], h, one], 1)
        gates = joined @ w
        i, f, o = (1 / (1 + np.exp(-np.clip(gates[:, k * n : (k + 1) * n], -30, 30))) for k in range(3))
        g = np.tanh(gates[:, 3 * n :])
        m = mask[t][:, None]
        new = f * c + i * g
        if trace is not None:
            trace.append((joined, i, f, o, g, c, np.tanh(new), m))
        c = m * new + (1 - m) * c
        h = m * o * np.tanh(new) + (1 - m) * h
        states[t] = h
    return states


def lstm_gradient(above: np.ndarray, trace: list, w: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = w.shape[1] // 4
    size = w.shape[0] - n - 1
    dh = dc = np.zeros(above.shape[1:])
    dw, dx = np.zeros_like(w), np.zeros((*above.shape[:2], size))
    for t in range(len(trace) - 1, -1, -1):
        joined, i, f, o, g, c, squashed, m = trace[t]
        dh = dh + above[t]
        own, new = dh * m, dc * m + dh * m * o * (1 - squashed**2)
        gates = np.concatenate([new * g * i * (1 - i), new * c * f * (1 - f), own * squashed * o * (1 - o), new * i * (1 - g**2)], 1)
        dw += joined.T @ gates
        back = gates @ w.T
        dx[t] = back[:, :size]
        dh = dh * (1 - m) + back[:, size : size + n]
        dc = dc * (1 - m) + new * f
    return dx, dw


def pad(lengths: np.ndarray, flat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lay consecutive sequences side by side as (step, sequence, value), with a mask."""
    mask = np.arange(lengths.max())[:, None] < lengths[None, :]
    x = np.zeros((*mask.shape, flat.shape[1]))
    x.transpose(1, 0, 2)[mask.T] = flat
    return x, mask.astype(float)


def predict(weights: Weights, x: np.ndarray, mask: np.ndarray, traces: tuple[list, list] | tuple[None, None] = (None, None)) -> tuple[np.ndarray, np.ndarray]:
    """Probability that each block belongs to the article, and the states it was read from."""
    ahead = lstm(x, mask, weights["ahead"], traces[0])
    back = lstm(x[::-1], mask[::-1], weights["back"], traces[1])
    states = np.concatenate([ahead, back[::-1], np.ones((*mask.shape, 1))], 2)
    return 1 / (1 + np.exp(-np.clip(states @ weights["out"], -30, 30))), states


@lru_cache(maxsize=1)
def train(pages: int = TRAINING_PAGES, steps: int = STEPS, seed: int = 7) -> Weights:
    """Fit the labeller to invented pages by Adam; the same arguments give the same weights."""
    rng, draw = random.Random(seed), np.random.default_rng(seed)
    examples = []
    while len(examples) < pages:
        page, labels = invent_page(rng)
        blocks = leaf_blocks(page)
        if len(blocks) == len(labels):
            examples.append(([describe(b) for b in blocks], np.array(labels, float)))
    inputs = 2 * WIDTH + 3
    shapes = {"table": (BUCKETS, WIDTH), "ahead": (inputs + HIDDEN + 1, 4 * HIDDEN), "back": (inputs + HIDDEN + 1, 4 * HIDDEN), "out": (2 * HIDDEN + 1,)}
    weights = {k: draw.normal(0, 0.5 if k == "table" else 0.15, s) for k, s in shapes.items()}
    mean, square = ({k: np.zeros(s) for k, s in shapes.items()} for _ in range(2))
    for step in range(1, steps + 1):
        chosen = rng.sample(examples, BATCH)
        lengths = np.array([len(c[0]) for c in chosen])
        blocks = [b for c in chosen for b in c[0]]
        x, mask = pad(lengths, vectors(blocks, weights["table"]))
        labels, _ = pad(lengths, np.concatenate([c[1] for c in chosen])[:, None])
        a, b = [], []
        found, states = predict(weights, x, mask, (a, b))
        error = (found - labels[:, :, 0]) * mask / mask.sum()
        above = error[:, :, None] * weights["out"]
        dx, ahead = lstm_gradient(above[:, :, :HIDDEN], a, weights["ahead"])
        dx_back, back = lstm_gradient(above[::-1, :, HIDDEN : 2 * HIDDEN], b, weights["back"])
        each = (dx + dx_back[::-1]).transpose(1, 0, 2)[mask.T > 0]
        table = np.zeros_like(weights["table"])
        for part in (0, 1):
            sizes = np.array([len(b[part]) for b in blocks])
            flat = np.fromiter((i for b in blocks for i in b[part]), np.int64, sizes.sum())
            np.add.at(table, flat, np.repeat(each[:, part * WIDTH : (part + 1) * WIDTH] / sizes[:, None], sizes, 0))
        for name, slope in (("table", table), ("ahead", ahead), ("back", back), ("out", np.einsum("tb,tbh->h", error, states))):
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            rate = 0.02 * min(1, 2 * (1 - step / (steps + 1)))
            weights[name] = weights[name] - rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return weights


def label_pages(pages: list[list[Block]], weights: Weights, steps: int = 40_000) -> list[np.ndarray]:
    """For each page, which of its blocks belong to the article."""
    out = [np.zeros(0, bool)] * len(pages)
    order = sorted((i for i, p in enumerate(pages) if p), key=lambda i: len(pages[i]))
    while order:
        # Pages of like length go together; the longest sets the padding.
        size = max(1, steps // len(pages[order[-1]]))
        group, order = order[-size:], order[:-size]
        lengths = np.array([len(pages[i]) for i in group])
        x, mask = pad(lengths, vectors([describe(b) for i in group for b in pages[i]], weights["table"]))
        found, _ = predict(weights, x, mask)
        for k, i in enumerate(group):
            out[i] = found[: lengths[k], k] > 0.5
    return out


def extract_text(pages: DataFrame, html: str = "html", keep: list[str] | None = None) -> DataFrame:
    """Add ``text`` to every page: the article's blocks, joined by an empty line.

    A null or empty page, or one without an article, has an empty text. An
    input column named ``text`` is replaced.
    """
    weights = pages.sparkSession.sparkContext.broadcast(train())

    def texts(raw: pa.Array) -> list[pa.Array]:
        blocks = [leaf_blocks(page or "") for page in raw.to_pylist()]
        kept = label_pages(blocks, weights.value)
        return [pa.array(["\n\n".join(b.text for b, k in zip(own, ks, strict=True) if k) for own, ks in zip(blocks, kept, strict=True)], pa.string())]

    return append_text_columns(pages, lambda: texts, "text string", html, keep)


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    extracted = extract_text(read_documents(spark, folder, "pages"), keep=["page_id", "url"])
    return extracted.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
