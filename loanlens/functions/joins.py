"""Join helpers: NULL-safe keys and broadcasts behind a size check."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# One side of a join is broadcast only if its rows, written as text, take at most this many bytes.
BROADCAST_MAX_BYTES = 64 << 20


def join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where NULL matches NULL; the key columns appear once.

    ``<=>`` is still an equi-join key for Spark, so hash and sort-merge joins apply.
    """
    keys = list(keys)
    if not keys:
        return left.crossJoin(right) if how == "inner" else left.join(right, how=how)
    renamed = right.withColumnsRenamed({k: f"__r_{k}" for k in keys})
    cond = [left[k].eqNullSafe(renamed[f"__r_{k}"]) for k in keys]
    out = left.join(renamed, cond, how)
    if how in ("left_semi", "left_anti", "semi", "anti", "leftsemi", "leftanti"):
        return out
    if how in ("right", "right_outer", "full", "full_outer", "outer"):
        out = out.withColumns({k: F.coalesce(F.col(k), F.col(f"__r_{k}")) for k in keys})
    return out.drop(*[f"__r_{k}" for k in keys])


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring all of it.

    Above ``max_bytes`` it is returned unchanged and the planner chooses a
    shuffle join, so a dimension that grows never overwhelms executors.
    """
    size = df.agg(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0]
    return F.broadcast(df) if (size or 0) <= max_bytes else df


def small_side(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """The small side of a join that has to be computed first, such as an
    aggregate per group that is joined back to its rows.

    It is computed once, measured and broadcast, so the rows it is joined to
    are never shuffled on a key with a handful of values.
    """
    from loanlens.session import cut_lineage

    return broadcast_if_small(cut_lineage(df), max_bytes)
