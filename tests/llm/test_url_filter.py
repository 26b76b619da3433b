import random
from datetime import datetime, timedelta
from urllib.parse import urlsplit

from loanlens.llm import url_filter

START = datetime(2026, 1, 1)
HOSTS = ["a.example", "shop.a.example", "x.shop.a.example", "b.example", "other.example"]


def brute_force(url, at, events):
    if url is None or at is None or "://" not in url:
        return False, None, None
    parts = urlsplit(url.lower())
    best = None
    for pattern in {p for p, _, _ in events if p}:
        host, _, path = pattern.lower().strip("/").partition("/")
        own = [s for s in parts.path.split("/") if s]
        wanted = path.split("/") if path else []
        if not (parts.hostname == host or not wanted and parts.hostname.endswith("." + host)) or own[: len(wanted)] != wanted:
            continue
        past = [(t, url_filter.ACTIONS.index(a), a) for p, a, t in events if p == pattern and t and t <= at and a in url_filter.ACTIONS]
        if past and max(past)[2] != "remove":
            best = max(best or (0,), (len(pattern), pattern, max(past)[2], max(past)[0]))
    return (best[2] == "block", best[1], best[3]) if best else (False, None, None)


def test_matches_brute_force(spark):
    rng = random.Random(11)
    when = lambda: START + timedelta(days=rng.randrange(60))
    patterns = [*HOSTS, "example", "a.example/news", "a.example/news/old", "b.example/x"]
    events = [(rng.choice(patterns), rng.choice(url_filter.ACTIONS), when()) for _ in range(60)]
    events += [(None, "block", START), ("b.example", None, START), ("b.example", "block", None), ("b.example", "odd", START), events[0]]
    rows = [(i, rng.choice(["http://", "HTTPS://u:p@"]) + rng.choice(HOSTS) + rng.choice(["", "/", ":80/news", "/news/old/1?q=/x", "/x#y", "/News/"]), when(), "clash") for i in range(400)]
    rows += [(400, None, START, ""), (401, "http://a.example", None, ""), (402, "no url", START, ""), (403, "", START, ""), rows[0], (None, *rows[1][1:])]
    captures = spark.createDataFrame(rows, "page_id long, url string, fetched_at timestamp, blocked string")
    entries = spark.createDataFrame(events, "pattern string, action string, at timestamp")
    got = url_filter.judge_captures(captures, entries)
    assert got.columns == ["page_id", "url", "fetched_at", "blocked", "listed_as", "listed_since"]
    found = got.collect()
    assert len(found) == len(rows) and sum(r.blocked for r in found) > 20
    for r in found:
        assert (r.blocked, r.listed_as, r.listed_since) == brute_force(r.url, r.fetched_at, events)


def test_empty_tables(spark):
    captures = spark.createDataFrame([("http://a.example", START)], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "pattern string, action string, at timestamp")
    assert [r.blocked for r in url_filter.judge_captures(captures, entries).collect()] == [False]
    assert url_filter.judge_captures(captures.limit(0), entries).count() == 0
