"""Shared text plumbing: Arrow batches in, numpy views of the UTF-8 bytes out.

Row-wise operators go through :func:`append_text_columns`. It streams Arrow
batches through a function, cuts them so that one call never sees much more
than a few megabytes of text (a longer single text stays whole), and appends
the computed columns to the rows, whatever other columns they carry.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from loanlens.session import ship_package
from loanlens.sources.tables import table_path

CHUNK_BYTES = 6 << 20

BLANKS = b" \t\n\x0b\x0c\r"
#: Bytes of words that end at white space.
BLANK_SEPARATED = np.array([b not in BLANKS for b in range(256)])
#: Bytes of words made of ASCII letters and digits and any non-ASCII character.
ALPHANUMERIC = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
#: Maps the bytes A-Z to a-z and every other byte to itself.
LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)

TextFunction = Callable[[pa.Array], Sequence[pa.Array]]


def append_text_columns(
    df: DataFrame, start: Callable[[], TextFunction], schema: str, text: str = "text", keep: Sequence[str] | None = None
) -> DataFrame:
    """Rows of ``df`` with columns computed from a text column.

    ``start`` runs once per task and returns the function that turns an array
    of texts into one array per column of ``schema``. ``keep`` names the input
    columns to carry along (default: all); an input column whose name a
    computed one takes is replaced. Rows with a null text are passed on as
    nulls for the function to define.
    """
    ship_package(df.sparkSession)
    added = StructType.fromDDL(schema)
    taken = {f.name.lower() for f in added}
    kept = [c for c in (df.columns if keep is None else keep) if c.lower() not in taken]
    fields = [df.schema[c] for c in kept]
    source = df.select(*[F.col(f"`{c}`") for c in kept], F.col(f"`{text}`").cast("string").alias("__text"))
    names = [*kept, *added.names]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        function = start()
        for batch in batches:
            for part in split_batch(batch, batch.num_columns - 1):
                columns = part.columns
                yield pa.RecordBatch.from_arrays([*columns[:-1], *function(columns[-1])], names=names)

    return source.mapInArrow(run, StructType([*fields, *added.fields]))


def set_names_aside(df: DataFrame) -> tuple[DataFrame, list[Column]]:
    """The same rows under numbered column names, which no computed column takes, and the columns under their own names again."""
    return df.toDF(*[f"__{i}" for i in range(len(df.columns))]), [F.col(f"__{i}").alias(c) for i, c in enumerate(df.columns)]


def split_batch(batch: pa.RecordBatch, column: int, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """Consecutive slices of a batch with at most ``limit`` bytes of text, or one row."""
    if not batch.num_rows:
        return
    sizes = np.asarray(pc.fill_null(pc.binary_length(batch.column(column)), 0)).astype(np.int64)
    ends = np.cumsum(sizes)
    first = 0
    while first < batch.num_rows:
        base = ends[first] - sizes[first]
        last = max(first + 1, int(np.searchsorted(ends, base + limit, "right")))
        yield batch.slice(first, last - first)
        first = last


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of an array of texts, and the offset of each text; null reads as empty."""
    texts = pc.fill_null(texts, "")
    wide = pa.types.is_large_string(texts.type) or pa.types.is_large_binary(texts.type)
    _, offsets, data = texts.buffers()
    if not len(texts) or data is None:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    offsets = np.frombuffer(offsets, np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def row_of(offsets: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """The text that each byte position lies in."""
    return np.searchsorted(offsets, positions, "right") - 1


def find_words(data: np.ndarray, offsets: np.ndarray, member: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of every maximal run of ``member`` bytes; no run crosses two texts."""
    inside = member[data]
    filled = offsets[:-1][offsets[:-1] < offsets[1:]]
    before = np.empty_like(inside)
    before[:1], before[1:] = False, inside[:-1]
    before[filled] = False
    starts = np.flatnonzero(inside & ~before)
    after = np.empty_like(inside)
    after[-1:], after[:-1] = False, inside[1:]
    after[filled[1:] - 1] = False
    return starts, np.flatnonzero(inside & ~after) + 1


_BASE = 0x9E3779B97F4A7C15 | 1
#: A random 64-bit value for each byte.
BYTE_VALUES = np.random.default_rng(20260101).integers(1, 1 << 63, 256, dtype=np.uint64)


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every bit depends on all others."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def powers(base: int, n: int) -> np.ndarray:
    """``base`` to the powers 0 to n - 1, modulo 2**64."""
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class RangeHash:
    """64-bit hashes of any ranges of a sequence of 64-bit values, from running polynomial sums."""

    def __init__(self, values: np.ndarray) -> None:
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers(_BASE, len(values)), out=self.sums[1:])
        self.inverse = powers(pow(_BASE, -1, 1 << 64), len(values) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.inverse[starts] + (ends - starts).astype(np.uint64))


def planes(values: np.ndarray) -> bytes:
    """Numbers as bytes, all first bytes before all second ones, which compresses well if they are small."""
    return values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes()


def from_planes(packed: bytes, kind: type) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def pack(sorted_values: np.ndarray) -> bytes:
    """Sorted unsigned 64-bit values by their differences."""
    return planes(np.diff(sorted_values, prepend=np.uint64(0)))


def unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(from_planes(packed, np.uint64), dtype=np.uint64)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each word of a buffer."""
    return RangeHash(BYTE_VALUES[data])(starts, ends)


def read_documents(spark: SparkSession, folder: str, name: str = "documents") -> DataFrame:
    """A text table of a folder, with whatever columns it has."""
    return spark.read.parquet(table_path(folder, name))
