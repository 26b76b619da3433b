"""Secret scans: known credential shapes, and strings that zstandard finds novel.

Three patterns catch assigned passwords and tokens, cloud access keys and long
hexadecimal strings. Beyond them, every longer run of key characters that
follows a sensitive word is compressed with a dictionary made of identifiers
that are common in code and of the text around it, without other copies of
the string. A name adds a few bytes to that; a random key adds most of its own length and is
reported. So is a shorter one, or one of letters only, that is the value of a
sensitive name. Elsewhere a string without a digit is taken for a name, since
ordinary words are as novel as keys.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import append_text_columns, find_words, read_documents, row_of, set_names_aside, text_bytes

ASSIGNED = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS_KEY = re.compile(rb"AKIA[A-Z0-9]+")
SENSITIVE = re.compile(rb"passw|secret|token|api.?key|credential|private|bearer|auth|signature|access.?key", re.IGNORECASE)
#: A value given to a sensitive name; the name may go on after an underscore or hyphen.
GIVEN = re.compile(
    rb"""(?:passw(?:or)?d|passphrase|secret|token|credential|signature|bearer|auth(?:orization)?|(?:api|private|access)[_-]?key)s?(?:[_-]\w{1,30})?["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_=-]+)""",
    re.IGNORECASE,
)

MIN_ASSIGNED, MIN_ACCESS_KEY, MIN_HEX = 6, 20, 24
#: A novel string has at least so many characters, of which at least so large a share stays after compression.
MIN_NOVEL, NOVELTY = 20, 0.8
#: The same for the value of a sensitive name, which may be all letters.
MIN_GIVEN = 8
#: How far before a string a sensitive word may stand, and how much text around it counts as known.
CONTEXT, SURROUNDINGS = 40, 400

KINDS = ("assign", "access", "hex", "novel")

#: Names and values that are common in source code and settings.
IDENTIFIERS = b"""
import export return function class const static public private protected final void string integer boolean float double
self this null none true false undefined default value values index length count size name names type types key keys
username password passwd secret token access_token refresh_token api_key apikey client_id client_secret credential
authorization bearer signature session cookie header request response url https http www com org net localhost
config configuration settings options parameters arguments environment production development example test sample
abcdefghijklmnopqrstuvwxyz ABCDEFGHIJKLMNOPQRSTUVWXYZ 0123456789 0000000000000000 xxxxxxxxxxxxxxxx your_key_here changeme
"""

_HEX = np.array([chr(b) in "0123456789abcdef" for b in range(256)])
_KEY = np.array([b < 0x80 and (chr(b).isalnum() or chr(b) in "+/_=-") for b in range(256)])
_HINT = np.array([chr(b) in ":=" for b in range(256)])


def novelty(candidate: bytes, surroundings: bytes) -> float:
    """Bytes that a string adds to what is known, as a share of its length; letter case is ignored."""
    import zstandard

    candidate = candidate.lower()
    known = zstandard.ZstdCompressionDict((IDENTIFIERS + surroundings).lower(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=known, write_checksum=False, write_content_size=False, write_dict_id=False)
    return (len(compressor.compress(candidate)) - len(compressor.compress(b""))) / len(candidate)


def surroundings(text: bytes, start: int, end: int) -> bytes:
    """The text around a string without other copies of it, also those that the edge would cut: a key is no less secret for standing there twice."""
    size, own = end - start, text[start:end].lower()
    before, after = text[max(0, start - SURROUNDINGS - size) : start].lower(), text[end : end + SURROUNDINGS + size].lower()
    return before.replace(own, b" " * size)[-SURROUNDINGS:] + after.replace(own, b" " * size)[:SURROUNDINGS]


class Covered:
    """Tells whether a stretch of text overlaps any of some spans, by binary search."""

    def __init__(self, spans: list[tuple[int, int, int]]) -> None:
        spans = sorted(spans)
        self.starts = [a for a, _, _ in spans]
        self.reach = list(accumulate((b for _, _, b in spans), max))

    def __call__(self, a: int, b: int) -> bool:
        before = bisect_left(self.starts, b)
        return before > 0 and self.reach[before - 1] > a


def find_secrets(text: bytes, hex_runs: list[tuple[int, int]], key_runs: list[tuple[int, int]]) -> list[tuple[int, int, int]]:
    """Start, kind and end of each secret in one text, in order."""
    found = [(m.start(), 0, m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= MIN_ASSIGNED]
    found += [(m.start(), 1, m.end()) for m in ACCESS_KEY.finditer(text) if len(m[0]) >= MIN_ACCESS_KEY]
    found += [(a, 2, b) for a, b in hex_runs]
    covered = Covered(found)
    for a, b in (m.span(1) for m in GIVEN.finditer(text)):
        if b - a >= MIN_GIVEN and not covered(a, b) and novelty(text[a:b], surroundings(text, a, b)) >= NOVELTY:
            found.append((a, 3, b))
    covered = Covered(found)
    for a, b in key_runs:
        if not re.search(rb"[0-9]", text[a:b]) or not SENSITIVE.search(text, max(0, a - CONTEXT), a) or covered(a, b):
            continue
        if novelty(text[a:b], surroundings(text, a, b)) >= NOVELTY:
            found.append((a, 3, b))
    return sorted(found)


def scan_texts(texts: pa.Array) -> list[pa.Array]:
    """The secrets of each text as lists of kind, start and end (code points)."""
    data, offsets = text_bytes(texts)
    runs = {}
    for name, member, least in (("hex", _HEX, MIN_HEX), ("key", _KEY, MIN_NOVEL)):
        starts, ends = find_words(data, offsets, member)
        long = ends - starts >= least
        runs[name] = starts[long], ends[long]
    hints = np.flatnonzero(_HINT[data])
    rows = np.unique(np.concatenate([row_of(offsets, x) for x in (hints, runs["hex"][0], runs["key"][0])]))
    buffer = data.tobytes()
    out: list[list[dict]] = [[] for _ in range(len(texts))]
    for row in rows.tolist():
        first, last = int(offsets[row]), int(offsets[row + 1])
        own = {}
        for name, (starts, ends) in runs.items():
            part = slice(*np.searchsorted(starts, (first, last)))
            own[name] = list(zip((starts[part] - first).tolist(), (ends[part] - first).tolist(), strict=True))
        if not (spans := find_secrets(buffer[first:last], own["hex"], own["key"])):
            continue
        cuts = sorted({x for a, _, b in spans for x in (a, b)})
        point, seen = {cuts[0]: len(buffer[first : first + cuts[0]].decode())}, 0
        for a, b in pairwise(cuts):
            seen = point[a] + len(buffer[first + a : first + b].decode())
            point[b] = seen
        out[row] = [{"kind": KINDS[kind], "start": point[a], "end": point[b]} for a, kind, b in spans]
    return [pa.array(out, pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])))]


def mark_secrets(docs: DataFrame, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add ``secrets`` to every row: kind, start and end of each, by start and then kind.

    Offsets count code points and ends are exclusive. Kinds are ``assign``,
    ``access``, ``hex`` and ``novel``; secrets of the first three kinds may
    overlap each other, novel ones overlap none of them. Null and empty texts
    have no secrets.
    """
    return append_text_columns(docs, lambda: scan_texts, "secrets array<struct<kind:string,start:int,end:int>>", text, keep)


def redact(docs: DataFrame, text: str = "text", mask: str = "[secret]") -> DataFrame:
    """Replace every secret in a text by ``mask``; other texts and all other columns stay as they are."""
    aside, own = set_names_aside(docs)
    at = docs.columns.index(text)
    body = F.col(f"__{at}")
    marked = mark_secrets(aside, f"__{at}")
    cut = F.aggregate(
        "secrets",
        F.struct(F.lit("").alias("done"), F.lit(0).alias("at")),
        lambda out, s: F.when(
            s["start"] >= out["at"],
            F.struct(F.concat(out["done"], F.substring(body, out["at"] + 1, s["start"] - out["at"]), F.lit(mask)).alias("done"), s["end"].alias("at")),
        ).otherwise(F.struct(out["done"].alias("done"), F.greatest(out["at"], s["end"]).alias("at"))),
        lambda out: F.concat(out["done"], F.substring(body, out["at"] + 1, F.length(body))),
    )
    own[at] = F.when(F.size("secrets") > 0, cut).otherwise(body).alias(text)
    return marked.select(*own)


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Counts, digest and list of the secrets in every document."""
    marked = mark_secrets(read_documents(spark, folder), keep=["doc_id"])
    listed = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")
    return marked.select(
        "doc_id",
        *[count(kind).alias(f"n_{kind}") for kind in KINDS[:3]],
        F.sha2(listed(F.filter("secrets", lambda s: s["kind"] != KINDS[3])).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("secrets")).alias("spans"),
    )
