"""Quality rules: a decision list that is learned from labelled statistics.

Every text is described by a few counts and shares, computed by Spark's own
functions. Sequential covering then learns rules that reject texts: a rule
grows by the threshold that best separates labelled bad from good texts among
those it still covers, loses the conditions that held-back labels don't
support, and is kept if it is precise on these. The learned list is an ordered
conditional expression that any DataFrame with the statistics can evaluate.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loanlens.llm.text import read_documents
from loanlens.session import cut_lineage

SYMBOLS = "#*$%&|<>"
WINDOW = 8
MIN_WORDS = 20
MAX_REPEATED_PERCENT = 30

#: What rules may test, computed from the counts.
SHARES = {
    "n_words": "n_words",
    "word_length": "word_chars / n_words",
    "symbol_share": "n_symbols / word_chars",
    "mark_share": "n_marks / word_chars",
    "capital_share": "n_capitals / word_chars",
    "digit_share": "n_digits / word_chars",
    "repeated_line_share": "n_dup_lines / n_lines",
    "repeated_word_share": "n_repeat_words / n_words",
}
COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_capitals", "n_digits", "n_lines")

#: Thresholds to try for each share, rules in a list, conditions in a rule.
THRESHOLDS, MAX_RULES, MAX_CONDITIONS = 32, 12, 3
#: A rule covers so many labelled texts at least, and so large a part of what it rejects is bad.
MIN_COVERED, PRECISION = 8, 0.9


@dataclass(frozen=True)
class Condition:
    share: str
    above: bool
    threshold: float

    def column(self) -> Column:
        value = F.col(self.share)
        return value > self.threshold if self.above else value <= self.threshold


Rule = tuple[Condition, ...]


def covers(rule: Rule) -> Column:
    out = F.lit(True)
    for condition in rule:
        out &= condition.column()
    return F.coalesce(out, F.lit(False))


def verdict(rules: list[Rule]) -> Column:
    """The decision list as one expression: the first rule that covers a text rejects it, else it is kept."""
    out = F.when(F.lit(False), False)
    for rule in rules:
        out = out.when(covers(rule), False)
    return out.otherwise(True)


def _removed(text: Column, characters: str) -> Column:
    return F.length(text) - F.length(F.translate(text, characters, ""))


def _repeated_words(windows: Column) -> Column:
    """Words inside windows whose hash occurs twice or more, from the hashes in order."""
    placed = F.array_sort(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    same = lambda all_, other, one: F.coalesce(F.get(all_, other)["h"] == one["h"], F.lit(False))
    # A one-element array binds the sorted windows to a name, so that they are sorted once.
    repeated = F.transform(
        F.array(placed), lambda s: F.array_sort(F.transform(F.filter(s, lambda x, k: same(s, k - 1, x) | same(s, k + 1, x)), lambda x: x["i"]))
    )[0]
    zero = F.struct(F.lit(0).alias("words"), F.lit(0).alias("end"))
    return F.aggregate(
        repeated,
        zero,
        lambda out, i: F.struct((out["words"] + WINDOW - F.greatest(F.lit(0), out["end"] - i)).alias("words"), (i + WINDOW).alias("end")),
        lambda out: out["words"],
    )


def add_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the struct ``statistics`` with the counts of a text and the shares that rules test.

    Words end at white space. Null and empty texts count as having no words,
    for which all shares are null.
    """
    body = F.coalesce(F.col(f"`{text}`"), F.lit(""))
    names = [F.col(f"`{c}`") for c in docs.columns if c != "statistics"]
    split = docs.select(*names, F.array_remove(F.split(body, r"[ \t\n\x0B\f\r]+"), "").alias("__words"))
    lines = F.filter(F.split(body, "\n"), lambda line: F.length(F.btrim(line, F.lit(" \t\x0b\f\r"))) > 0)
    n = F.size("__words")
    hashed = split.select(
        *names,
        "__words",
        lines.alias("__lines"),
        F.when(n < WINDOW, F.array().cast("array<bigint>"))
        .otherwise(F.transform(F.sequence(F.lit(1), F.greatest(n - WINDOW + 1, F.lit(1))), lambda i: F.xxhash64(F.slice("__words", i, WINDOW))))
        .alias("__windows"),
    )
    counts = {
        "n_words": F.size("__words"),
        "word_chars": F.length(F.array_join("__words", "")),
        "n_symbols": _removed(body, SYMBOLS),
        "n_dup_lines": F.size("__lines") - F.size(F.array_distinct("__lines")),
        "n_repeat_words": F.when(F.size("__windows") > F.size(F.array_distinct("__windows")), _repeated_words(F.col("__windows"))).otherwise(0),
        "n_marks": _removed(body, "!?"),
        "n_capitals": _removed(body, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"),
        "n_digits": _removed(body, "0123456789"),
        "n_lines": F.size("__lines"),
    }
    return hashed.select(*names, F.struct(*[c.cast("long").alias(name) for name, c in counts.items()]).alias("statistics"))


def with_shares(counted: DataFrame) -> DataFrame:
    """Add the shares that rules test to rows with the counts as columns; no share where a text has no words."""
    shares = {name: F.when(F.col("n_words") > 0, F.expr(share)).cast("double") for name, share in SHARES.items() if name != "n_words"}
    return counted.withColumns(shares)


def base_failed() -> Column:
    """Texts that are too short or repeat themselves too much, whatever the rules say."""
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))


def learn_rules(labelled: DataFrame, label: str = "quality") -> list[Rule]:
    """Learn a decision list from rows with shares and a 0/1 label (0: reject).

    All labelled rows count; only sums for each share and threshold reach the
    driver. A third of the rows, by hash of the shares, is held back to prune.
    Without both labels there is nothing to learn and the list is empty.
    """
    names = list(SHARES)
    cuts = labelled.agg(*[F.percentile_approx(c, [i / THRESHOLDS for i in range(1, THRESHOLDS)], 2000).alias(c) for c in names]).first()
    thresholds = {c: sorted({t for t in cuts[c] or [] if t is not None and not math.isnan(t)}) for c in names}
    rank = lambda c: F.size(F.filter(F.array(*[F.lit(float(t)) for t in thresholds[c]]).cast("array<double>"), lambda t: t < F.col(c)))
    places = [F.struct(F.lit(c).alias("share"), rank(c).alias("place")) for c in names]
    held = F.pmod(F.xxhash64(*names), F.lit(3)) == 0
    left = cut_lineage(labelled.select(*names, (F.col(label) == 0).alias("bad"), held.alias("held"), F.array(*places).alias("places")).where("bad is not null"))
    rules: list[Rule] = []
    while len(rules) < MAX_RULES and (rule := _prune(left, _grow(left, thresholds))):
        rules.append(rule)
        left = left.where(~covers(rule))
    return rules


def _grow(rows: DataFrame, thresholds: dict[str, list[float]]) -> Rule:
    rule: Rule = ()
    while len(rule) < MAX_CONDITIONS:
        tallies: dict[str, dict[int, tuple[int, int]]] = {}
        counted = rows.where(~F.col("held") & covers(rule)).select("bad", F.explode("places").alias("p")).groupBy("p.share", "p.place")
        for r in counted.agg(F.count_if("bad").alias("bad"), F.count_if(~F.col("bad")).alias("good")).collect():
            tallies.setdefault(r.share, {})[r.place] = (r.bad, r.good)
        if not tallies:
            return rule
        bad, good = (sum(x[i] for x in next(iter(tallies.values())).values()) for i in (0, 1))
        if not bad or not good:
            return rule
        before, best, chosen = math.log2(bad / (bad + good)), 1e-9, None
        for share in sorted(tallies):
            below = [0, 0]
            for place, threshold in enumerate(thresholds[share]):
                b, g = tallies[share].get(place, (0, 0))
                below[0] += b
                below[1] += g
                for above, (p, n) in ((False, below), (True, (bad - below[0], good - below[1]))):
                    gain = p * (math.log2(p / (p + n)) - before) if p and p + n >= MIN_COVERED else 0
                    if gain > best:
                        best, chosen = gain, Condition(share, above, threshold)
        if chosen is None:
            return rule
        rule += (chosen,)
    return rule


def _prune(rows: DataFrame, rule: Rule) -> Rule:
    """The leading conditions of a rule that do best on held-back labels; nothing if these don't support it."""
    if not rule:
        return ()
    sizes = range(1, len(rule) + 1)
    tallies = rows.where("held").agg(
        *[F.count_if(F.col("bad") & covers(rule[:n])).alias(f"bad{n}") for n in sizes], *[F.count_if(~F.col("bad") & covers(rule[:n])).alias(f"good{n}") for n in sizes]
    ).first()
    worth = lambda n: (tallies[f"bad{n}"] - tallies[f"good{n}"]) / (tallies[f"bad{n}"] + tallies[f"good{n}"] + 1)
    best = max(sizes, key=worth)
    bad, good = tallies[f"bad{best}"], tallies[f"good{best}"]
    return rule[:best] if bad + good >= MIN_COVERED // 2 and bad >= PRECISION * (bad + good) else ()


def labelled_statistics(counted: DataFrame, labels: DataFrame) -> DataFrame:
    """Rows with counts and shares joined to their label; of several labels for one id the best counts."""
    best = labels.where("doc_id is not null and quality is not null").groupBy("doc_id").agg(F.max("quality").alias("quality"))
    return with_shares(counted).join(best, "doc_id")


def judge_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, the counts, ``base_failed`` and ``kept`` for every row of ``docs``.

    The rules are learned from ``labels`` (``doc_id``, ``quality`` 0 or 1). A
    text without words fails the base rules. Repeated rows are judged alike.
    """
    counted = cut_lineage(add_statistics(docs.select("doc_id", "text")).select("doc_id", "statistics.*"))
    rules = learn_rules(labelled_statistics(counted, labels))
    return with_shares(counted).select("doc_id", *COUNTS, base_failed().alias("base_failed"), (~base_failed() & verdict(rules)).alias("kept"))


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The rows of ``docs``, with their own columns, that the base and the learned rules keep."""
    # Written once: otherwise each share and rule would repeat the expressions that count words.
    whole = F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("__row")
    counted = cut_lineage(add_statistics(docs.select(whole, F.col("text"))).select("__row", "statistics.*"))
    rules = learn_rules(labelled_statistics(counted.withColumn("doc_id", F.col("__row.doc_id")).drop("__row"), labels))
    judged = with_shares(counted)
    return judged.where(~base_failed() & verdict(rules)).select("__row.*")


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Text statistics of every document and whether to keep it."""
    judged = judge_documents(read_documents(spark, folder), read_documents(spark, folder, "labels"))
    return judged.select("doc_id", *COUNTS[:5], "base_failed", "kept")
