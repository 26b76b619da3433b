"""License scans: text blocks that hold most words of a license notice.

A notice is the set of its words. It is found in a block of text that holds at
least ``SHARE`` of them. Blocks are overlapping runs of twice the notice's length, so
that no place where it could stand is cut in two. This is an exact set-similarity
join: the words of all notices are ordered by how often the whole corpus has them,
and

* a block can only match if it holds one of the notice's rarest words, as many as
  it may lack plus one (prefix filter), so only blocks around these are looked at;
* a block with too few of the words of any notice is passed over (length filter);
* so is one whose first common word leaves too few words after it on either side
  (positional filter).

Besides, short phrases that name a license are found wherever their words follow
each other.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import append_text_columns, read_documents
from loanlens.llm.winnowing import Words

SHARE = 0.8

#: Phrases that name a license, and its label.
PHRASES = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}

#: Labels and the customary notices of licenses.
NOTICES = [
    ("agpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation"),
    ("all-rights-reserved", "All rights reserved. No part of this publication may be reproduced, distributed, or transmitted in any form or by any means without the prior written permission of the publisher"),
    ("apache", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file except in compliance with the License. You may obtain a copy of the License at"),
    ("bsd", "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met"),
    ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License"),
    ("cc-by", "Licensed under CC BY 4.0"),
    ("cc-by-nc", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License"),
    ("cc-by-nc", "Licensed under CC BY-NC 4.0"),
    ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License"),
    ("cc-by-sa", "Licensed under CC BY-SA 4.0"),
    ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work"),
    ("gpl", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation"),
    ("isc", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies"),
    ("lgpl", "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation"),
    ("mit", "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the Software), to deal in the Software without restriction"),
    ("mpl", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not distributed with this file, You can obtain one at"),
    ("unlicense", "This is free and unencumbered software released into the public domain. Anyone is free to copy, modify, publish, use, compile, sell, or distribute this software"),
]

Notices = Sequence[tuple[str, str]]


def vocabulary(notices: Notices) -> np.ndarray:
    """The hashes of all words of some notices, in order."""
    return np.unique(Words(pa.array([text for _, text in notices], pa.string())).hashes)


class Lookup:
    """Finds the words of a small vocabulary in a long sequence of word hashes."""

    def __init__(self, hashes: np.ndarray) -> None:
        self.hashes = hashes
        self.likely = np.zeros(1 << 20, bool)
        self.likely[hashes >> np.uint64(44)] = True

    def __call__(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Positions of known words, and which they are."""
        at = np.flatnonzero(self.likely[words >> np.uint64(44)])
        found = np.searchsorted(self.hashes, words[at])
        found[found == len(self.hashes)] = 0
        same = self.hashes[found] == words[at]
        return at[same], found[same]


def count_words(docs: DataFrame, hashes: np.ndarray, text: str = "text") -> np.ndarray:
    """How often all texts together have each word of a vocabulary."""

    def start():
        lookup = Lookup(hashes)

        def count(texts: pa.Array) -> list[pa.Array]:
            words = Words(texts)
            at, found = lookup(words.hashes)
            # One list for the whole batch, on its first row.
            totals = np.bincount(found, minlength=len(hashes)).tolist()
            return [pa.array([totals] + [None] * (len(texts) - 1), pa.list_(pa.int64()))]

        return count

    counted = append_text_columns(docs, start, "totals array<bigint>", text, keep=[])
    totals = counted.select(F.posexplode("totals").alias("word", "n")).groupBy("word").agg(F.sum("n").alias("n"))
    out = np.zeros(len(hashes), np.int64)
    for r in totals.collect():  # one row for each word of the notices
        out[r["word"]] = r["n"]
    return out


class Matcher:
    """Notices ready to be joined with the blocks of a text."""

    def __init__(self, notices: Notices, hashes: np.ndarray, totals: np.ndarray, share: float) -> None:
        order = np.argsort(totals, kind="stable")
        self.rank = np.empty(len(order), np.int64)
        self.rank[order] = np.arange(len(order))
        words = Words(pa.array([text for _, text in notices], pa.string()))
        self.lookup = Lookup(hashes)
        self.labels = [label for label, _ in notices]
        self.length = np.diff(words.first)
        self.sets = [np.unique(self.rank[np.searchsorted(hashes, words.hashes[a:b])]) for a, b in zip(words.first, words.first[1:], strict=False)]
        self.needed = [math.ceil(share * len(s) - 1e-9) for s in self.sets]
        self.starters: dict[int, list[int]] = {}
        for notice, (ranks, needed) in enumerate(zip(self.sets, self.needed, strict=True)):
            for rank in ranks[: len(ranks) - needed + 1].tolist():
                self.starters.setdefault(rank, []).append(notice)
        self.starts = np.zeros(len(hashes) + 1, bool)
        self.starts[list(self.starters)] = True

    def find(self, hashes: np.ndarray) -> list[tuple[int, int, int, float]]:
        """Start, end, notice and share of words of the best notices in one text; of those that overlap only the best and then the longest stay."""
        at, found = self.lookup(hashes)
        ranks = self.rank[found]
        blocks = set()
        for place in np.flatnonzero(self.starts[ranks]).tolist():
            position = int(at[place])
            for notice in self.starters[int(ranks[place])]:
                step = int(self.length[notice])
                blocks.update((notice, n * step) for n in (position // step - 1, position // step) if n >= 0)
        matches: list[tuple[int, int, int, float]] = []
        for notice, start in sorted(blocks):
            first, last = np.searchsorted(at, (start, start + 2 * int(self.length[notice])))
            if (share := self.verify(notice, ranks[first:last])) is None:
                continue
            own = np.flatnonzero(np.isin(ranks[first:last], self.sets[notice])) + first
            match = int(at[own[0]]), int(at[own[-1]]) + 1, notice, share
            if matches and matches[-1][2] == notice and match[0] < matches[-1][1]:  # the same place, seen in two blocks
                matches[-1] = max(matches[-1], match, key=lambda m: m[3])
            else:
                matches.append(match)
        best = np.zeros(len(hashes) if matches else 0)
        strength = lambda m: m[3] + 1e-6 * len(self.sets[m[2]])
        kept = []
        for match in sorted(matches, key=strength, reverse=True):
            place = best[match[0] : match[1]]
            if place.max() <= strength(match):
                kept.append(match)
                np.maximum(place, strength(match), out=place)
        return sorted(kept)

    def verify(self, notice: int, ranks: np.ndarray) -> float | None:
        """The share of a notice's words in a block, if it is large enough."""
        own, needed = self.sets[notice], self.needed[notice]
        if len(ranks) < needed:
            return None
        block = np.unique(ranks)
        if len(block) < needed:
            return None
        common = np.isin(own, block)
        first = int(common.argmax())
        if min(len(own) - first, len(block) - int(np.searchsorted(block, own[first]))) < needed:
            return None
        n = int(common.sum())
        return n / len(own) if n >= needed else None


def find_phrases(words: Words, phrases: dict[str, str]) -> list[tuple[np.ndarray, str]]:
    """Where each phrase begins, and its label."""
    out = []
    for phrase, label in phrases.items():
        wanted = Words(pa.array([phrase])).hashes
        at = np.flatnonzero(words.hashes[: max(0, len(words.hashes) - len(wanted) + 1)] == wanted[0])
        for i, word in enumerate(wanted[1:], 1):
            at = at[words.hashes[at + i] == word]
        out.append((at[words.row[at] == words.row[at + len(wanted) - 1]], label))
    return out


PLACE = pa.struct([("label", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("share", pa.float64())])


def mark_licenses(
    docs: DataFrame, notices: Notices = NOTICES, phrases: dict[str, str] = PHRASES, share: float = SHARE, text: str = "text", keep: list[str] | None = None
) -> DataFrame:
    """Add ``n_words``, ``named`` and ``notices`` to every row.

    ``named`` lists the label and the word positions of every phrase,
    ``notices`` those of every license notice of which a block holds at least
    ``share`` of the words, with that share. Of notices that overlap only the one with the
    highest share is listed, of equal ones the one with the most words. Words are lower-cased (A-Z) runs of ASCII
    letters, digits and non-ASCII characters; ends are exclusive. Null and
    empty texts have none. An input column with one of these names is replaced.
    """
    notices = [(label, body) for label, body in notices if len(Words(pa.array([body], pa.string())).hashes)]
    hashes = vocabulary(notices)
    totals = count_words(docs, hashes, text) if notices else np.zeros(0, np.int64)

    def start():
        matcher = Matcher(notices, hashes, totals, share)

        def scan(texts: pa.Array) -> list[pa.Array]:
            words = Words(texts)
            named: list[list[dict]] = [[] for _ in range(len(texts))]
            for (at, label), phrase in zip(find_phrases(words, phrases), phrases, strict=True):
                size = len(phrase.split())
                for row, place in zip(words.row[at].tolist(), (at - words.first[words.row[at]]).tolist(), strict=True):
                    named[row].append({"label": label, "start": place, "end": place + size, "share": 1.0})
            found: list[list[dict]] = [[] for _ in range(len(texts))]
            at, which = matcher.lookup(words.hashes)
            for row in np.unique(words.row[at[matcher.starts[matcher.rank[which]]]]).tolist():
                own = words.hashes[words.first[row] : words.first[row + 1]]
                found[row] = [{"label": matcher.labels[n], "start": a, "end": b, "share": s} for a, b, n, s in matcher.find(own)]
            ordered = [sorted(x, key=lambda p: (p["start"], p["label"])) for x in named]
            return [pa.array(np.diff(words.first)), pa.array(ordered, pa.list_(PLACE)), pa.array(found, pa.list_(PLACE))]

        return scan

    place = "array<struct<label:string,start:int,end:int,share:double>>"
    return append_text_columns(docs, start, f"n_words bigint, named {place}, notices {place}", text, keep)


def document_licenses(spark: SparkSession, folder: str) -> DataFrame:
    """Which licenses every document names or quotes, and where."""
    marked = mark_licenses(read_documents(spark, folder), keep=["doc_id"])
    labels = lambda places: F.array_join(F.array_sort(F.array_distinct(places["label"])), ",")
    both = F.concat("named", "notices")
    return marked.select(
        "doc_id",
        "n_words",
        F.size("named").cast("long").alias("n_base"),
        F.array_min(F.col("named.start")).cast("long").alias("first_word"),
        F.array_max(F.col("named.start")).cast("long").alias("last_word"),
        labels(F.col("named")).alias("base_labels"),
        labels(both).alias("labels"),
        F.coalesce(F.array_max(both["share"]), F.lit(0.0)).alias("score"),
        F.transform("notices", lambda p: F.concat_ws(":", p["label"], p["start"], p["end"])).alias("notices"),
    )
