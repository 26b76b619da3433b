"""A quality classifier by attention-based multiple-instance learning.

A text is a bag of passages and only the bag has a label. Every passage is
encoded from the make-up of its characters, its words and what it repeats from
earlier passages. Gated attention weighs the passages by what the labels taught
it to look for, and the weighted mean is scored. The model is fitted on the
driver to a bounded sample of labelled texts; all texts are scored whole.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import BLANK_SEPARATED, LOWER, RangeHash, append_text_columns, find_words, hash_words, read_documents, row_of, text_bytes

#: Labelled texts to learn from at most, drawn by a hash of their id.
TRAINING_TEXTS = 4000
#: Words in a passage.
PASSAGE_WORDS = 64
#: Passages that a text may add to the fit; longer texts are cut into longer ones there, not when they are scored.
FITTED_PASSAGES = 256
ENCODED, ATTENDED = 24, 12
#: Steps of the fit, and the labelled texts that each step looks at.
STEPS, STEP_TEXTS = 800, 250
THRESHOLD = 0.3

#: Each ASCII sign is a kind of its own; letters, digits, blanks, control and non-ASCII bytes are kinds together.
_SIGNS = [b for b in range(33, 127) if not chr(b).isalnum()]
_KIND = np.array(
    [
        _SIGNS.index(b) if b in _SIGNS else len(_SIGNS) + (0 if 97 <= b <= 122 else 1 if 65 <= b <= 90 else 2 if 48 <= b <= 57 else 3 if b == 10 else 4 if b <= 32 else 5 if b < 0xC0 else 6)
        for b in range(256)
    ]
)
_KINDS = int(_KIND.max()) + 1
FEATURES = _KINDS + 3

Weights = dict[str, np.ndarray]


def encode_passages(texts: pa.Array, limit: int | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Features of all passages of some texts, and where each text's passages begin.

    With a ``limit``, texts that would have more passages are cut into that many longer ones.
    """
    data, offsets = text_bytes(texts)
    starts, ends = find_words(data, offsets, BLANK_SEPARATED)
    row = row_of(offsets, starts)
    first = np.searchsorted(row, np.arange(len(texts) + 1))
    count = np.diff(first)
    size = np.maximum(PASSAGE_WORDS, -(-count // (limit or count.sum() + 1)))
    bags = np.maximum(1, -(-count // size))
    begin = np.append(0, np.cumsum(bags))
    if not len(starts):
        return np.zeros((begin[-1], FEATURES), np.float32), begin
    of_word = begin[row] + (np.arange(len(starts)) - first[row]) // size[row]
    # A passage's characters run from its first word to the next passage's.
    edges = np.flatnonzero(np.diff(of_word, prepend=-1))
    marks = np.append(starts[edges], len(data))
    of_byte = np.repeat(of_word[edges], np.diff(marks))
    kinds = np.bincount(of_byte * _KINDS + _KIND[data[marks[0] :]], minlength=begin[-1] * _KINDS).reshape(-1, _KINDS).astype(np.float32)
    words = np.maximum(1, np.bincount(of_word, minlength=begin[-1]))
    hashes = hash_words(LOWER[data], starts, ends)
    triples = RangeHash(hashes)(np.arange(len(starts)), np.minimum(np.arange(len(starts)) + 3, len(starts))) ^ row.astype(np.uint64)
    order = np.argsort(triples, kind="stable")
    again = np.zeros(len(starts), bool)
    again[order[1:]] = triples[order[1:]] == triples[order[:-1]]
    shares = np.sqrt(kinds / np.maximum(1, kinds.sum(1, keepdims=True)))
    more = [np.bincount(of_word, again, begin[-1]) / words, np.bincount(of_word, ends - starts, begin[-1]) / words / 10, np.log1p(words) / 5]
    return np.concatenate([shares, np.stack(more, 1)], 1).astype(np.float32), begin


def forward(weights: Weights, x: np.ndarray, begin: np.ndarray) -> tuple[np.ndarray, tuple]:
    """Score of each bag: encode, attend and weigh its passages."""
    encoded = np.tanh(x @ weights["encode"] + weights["encode_bias"])
    value, gate = np.tanh(encoded @ weights["value"]), 1 / (1 + np.exp(-encoded @ weights["gate"]))
    strength = (value * gate) @ weights["attend"]
    sizes = np.diff(begin)
    strength = np.exp(strength - np.repeat(np.maximum.reduceat(strength, begin[:-1]), sizes))
    share = strength / np.repeat(np.add.reduceat(strength, begin[:-1]), sizes)
    bag = np.add.reduceat(share[:, None] * encoded, begin[:-1])
    return 1 / (1 + np.exp(-np.clip(bag @ weights["score"] + weights["bias"], -30, 30))), (encoded, value, gate, share, bag)


def fit(x: np.ndarray, begin: np.ndarray, labels: np.ndarray, steps: int = STEPS, seed: int = 3) -> Weights:
    """Minimise the log loss by Adam; each step takes the next ``STEP_TEXTS`` bags, which come in random order."""
    draw = np.random.default_rng(seed)
    shapes = {"encode": (FEATURES, ENCODED), "encode_bias": (ENCODED,), "value": (ENCODED, ATTENDED), "gate": (ENCODED, ATTENDED), "attend": (ATTENDED,), "score": (ENCODED,), "bias": (1,)}
    weights = {k: draw.normal(0, 0.3, s).astype(np.float32) for k, s in shapes.items()}
    mean, square = ({k: np.zeros(s, np.float32) for k, s in shapes.items()} for _ in range(2))
    edges = np.linspace(0, len(labels), -(-len(labels) // STEP_TEXTS) + 1).astype(int)
    parts = [(x[begin[a] : begin[b]], begin[a : b + 1] - begin[a], labels[a:b].astype(np.float32)) for a, b in pairwise(edges)]
    for step in range(1, steps + 1):
        x, begin, labels = parts[step % len(parts)]
        sizes = np.diff(begin)
        found, (encoded, value, gate, share, bag) = forward(weights, x, begin)
        error = (found - labels) / np.float32(len(labels))
        to_bag = np.repeat(error[:, None] * weights["score"], sizes, 0)
        toward = (to_bag * encoded).sum(1)
        strength = share * (toward - np.repeat(np.add.reduceat(share * toward, begin[:-1]), sizes))
        inner = strength[:, None] * weights["attend"]
        to_value, to_gate = inner * gate * (1 - value**2), inner * value * gate * (1 - gate)
        to_encoded = (share[:, None] * to_bag + to_value @ weights["value"].T + to_gate @ weights["gate"].T) * (1 - encoded**2)
        slopes = {
            "encode": x.T @ to_encoded, "encode_bias": to_encoded.sum(0), "value": encoded.T @ to_value, "gate": encoded.T @ to_gate,
            "attend": (value * gate).T @ strength, "score": bag.T @ error, "bias": error.sum(keepdims=True),
        }
        for name, slope in slopes.items():
            slope = slope + 1e-5 * weights[name]
            mean[name] = 0.9 * mean[name] + 0.1 * slope
            square[name] = 0.99 * square[name] + 0.01 * slope**2
            rate = 0.02 * (1 - step / (steps + 1))
            weights[name] = weights[name] - rate * mean[name] / (1 - 0.9**step) / (np.sqrt(square[name] / (1 - 0.99**step)) + 1e-8)
    return weights


def draw(labels: DataFrame, limit: int = TRAINING_TEXTS) -> DataFrame:
    """At most ``limit`` rows with a ``quality``, the same ones at every run."""
    return labels.where("quality is not null").orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(limit)


def learn(labelled: DataFrame, limit: int = TRAINING_TEXTS) -> Weights | None:
    """Fit the model to at most ``limit`` rows with ``doc_id``, ``text`` and a 0/1 ``quality``; nothing without rows."""

    def features(texts: pa.Array) -> list[pa.Array]:
        x, begin = encode_passages(texts, FITTED_PASSAGES)
        return [pa.array([x[a:b].tobytes() for a, b in zip(begin[:-1], begin[1:], strict=True)], pa.binary())]

    rows = append_text_columns(draw(labelled, limit), lambda: features, "passages binary", keep=["quality"]).toArrow()
    if not rows.num_rows:
        return None
    bags = [np.frombuffer(b, np.float32).reshape(-1, FEATURES) for b in rows.column("passages").to_pylist()]
    return fit(np.concatenate(bags), np.append(0, np.cumsum([len(b) for b in bags])), rows.column("quality").to_numpy().astype(float))


def score_quality(docs: DataFrame, labelled: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``score``, the probability that a text is good, learned from ``labelled``.

    Null and empty texts are one passage without characters. Without any label
    every text scores 0.5. An input column named ``score`` is replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learn(labelled))

    def scores(texts: pa.Array) -> list[pa.Array]:
        if shared.value is None:
            return [pa.array(np.full(len(texts), 0.5))]
        return [pa.array(forward(shared.value, *encode_passages(texts))[0].astype(float))]

    return append_text_columns(docs, lambda: scores, "score double", text, keep)


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document; a fifth of the labels, by id, is held out of learning."""
    held_out = F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0, F.lit(False))
    docs = read_documents(spark, folder).select("doc_id", "text", held_out.alias("held_out"))
    # The labels are drawn before they meet the texts, so that only a bounded table is sent out and no text is shuffled.
    labels = draw(read_documents(spark, folder, "labels").select("doc_id", "quality").where("crc32(cast(cast(doc_id as string) as binary)) % 5 != 0"))
    scored = score_quality(docs, docs.where("not held_out").join(F.broadcast(labels), "doc_id"), keep=["doc_id", "held_out"])
    return scored.select("doc_id", "held_out", "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
