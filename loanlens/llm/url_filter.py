"""URL filters that judge every capture by the lists of its own time.

List entries are dated events: a host or a path below it is blocked, allowed or
taken off the list. Each event holds until the next one for the same pattern,
which makes validity intervals. A capture looks up its host, the domains above
it and the paths that lead to it, and the most specific entry that was active
when it was fetched decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Of several events for one pattern at one time, the last of these counts.
ACTIONS = ("remove", "allow", "block")


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``pattern``, ``action``, ``since`` and ``until`` of every entry while it is listed.

    ``entries`` holds ``pattern`` (``example.com`` or ``example.com/shop``),
    ``action`` and ``at``; ``until`` is exclusive and null for entries that
    still hold. Rows without a pattern, a time or a known action say nothing.
    """
    weight = F.array_position(F.array(*map(F.lit, ACTIONS)), F.col("action"))
    pattern = F.lower(F.rtrim(F.col("pattern"), F.lit("/")))
    events = entries.select(pattern.alias("pattern"), "at", weight.alias("weight")).where("pattern <> '' and at is not null and weight > 0")
    events = events.groupBy("pattern", "at").agg(F.max("weight").alias("weight"))
    until = F.lead("at").over(Window.partitionBy("pattern").orderBy("at"))
    action = F.get(F.array(*map(F.lit, ACTIONS)), (F.col("weight") - 1).cast("int"))
    return events.select("pattern", action.alias("action"), F.col("at").alias("since"), until.alias("until")).where("action <> 'remove'")


def patterns_of(url: Column) -> Column:
    """Everything that a list could name a URL by: its host, all domains above it, and each path prefix."""
    host = F.rtrim(F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#]+)", 1)), F.lit("."))
    path = F.lower(F.regexp_extract(url, r"^[^:]+://[^/?#]*/+([^?#]*)", 1))
    labels, steps = F.split(host, r"\."), F.array_remove(F.split(path, "/+"), "")
    domains = F.transform(labels, lambda _, i: F.array_join(F.slice(labels, i + 1, F.size(labels)), "."))
    paths = F.transform(steps, lambda _, i: F.concat_ws("/", host, F.array_join(F.slice(steps, F.lit(1), i + 1), "/")))
    return F.when(host != "", F.array_distinct(F.concat(domains, paths)))


def judge_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched_at") -> DataFrame:
    """Add ``blocked``, ``listed_as`` and ``listed_since`` to every capture.

    The longest active pattern decides; a capture that no entry names, or one
    without a host or a time, isn't blocked and has nulls in the other two
    columns. Captures of one URL at one time are looked up once.
    """
    added = ("blocked", "listed_as", "listed_since")
    kept = [F.col(f"`{c}`") for c in captures.columns if c not in added]
    asked = captures.select(F.col(f"`{url}`").alias("__url"), F.col(f"`{fetched}`").alias("__at")).where("__url is not null and __at is not null").distinct()
    named = asked.select("__url", "__at", F.explode(patterns_of(F.col("__url"))).alias("pattern"))
    active = named.join(validity_intervals(entries), "pattern").where("since <= __at and (until is null or __at < until)")
    best = F.max(F.struct(F.length("pattern").alias("n"), "pattern", "action", "since")).alias("best")
    verdicts = active.groupBy("__url", "__at").agg(best)
    joined = captures.join(verdicts, (F.col(f"`{url}`") == F.col("__url")) & (F.col(f"`{fetched}`") == F.col("__at")), "left")
    return joined.select(
        *kept,
        F.coalesce(F.col("best.action") == "block", F.lit(False)).alias("blocked"),
        F.col("best.pattern").alias("listed_as"),
        F.col("best.since").alias("listed_since"),
    )
