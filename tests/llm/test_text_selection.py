"""Resampling, main texts and periodic runs against brute force. All texts and pages are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from logweave.llm import importance, main_text, periodic_runs, queries

SCHEMA = "doc_id long, text string, rank string, score string, runs string, _eligible string"


def _docs(spark, texts):
    return spark.createDataFrame([(i, t, "x", None, "y", None) for i, t in enumerate(texts)], SCHEMA).repartition(3)


def _features(text, pairs):
    words = re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, words + ([f"{a} {b}" for a, b in zip(words, words[1:])] if pairs else [])


@pytest.mark.parametrize("pairs,head", [(False, 20_000), (True, 5), (True, 0)])
def test_resampling_equals_brute_force(spark, pairs, head):
    draw = random.Random(3)
    words = ["the", "THE", "naïve", "x1", "two-part", "ß", "日本", *"abcdefgh"]
    texts = [None, "", "...", "one", *[" ".join(draw.choices(words, k=draw.randint(15, 60))) for _ in range(80)]]
    texts += [texts[-1], "long " * 30_000]
    target = ["the naïve a b a b", None, "x1 " * 40]
    buckets = 50
    counted = [Counter(crc32(f.encode()) % buckets for t in part for f in _features(t, pairs)[1]) for part in (texts, target)]
    s, t = (sum(c.values()) for c in counted)
    gains = [math.floor(1000 * math.log((counted[1][b] + 1) * (s + buckets) / ((counted[0][b] + 1) * (t + buckets)))) for b in range(buckets)]
    expected, eligible = {}, []
    for i, text in enumerate(texts):
        plain, features = _features(text, pairs)
        weight = sum(gains[crc32(f.encode()) % buckets] for f in features) // len(features) if features else 0
        uniform = (int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16) + 0.5) / 2**32
        expected[i] = [len(features), weight, weight + math.floor(-1000 * math.log(-math.log(uniform))), None]
        eligible += [(-expected[i][2], i)] if len(plain) >= 20 else []
    for position, (_, i) in enumerate(sorted(eligible)[:len(eligible) * 30 // 100], 1):
        expected[i][3] = position
    found = importance.resample(_docs(spark, texts), _docs(spark, target), 30, 20, pairs, buckets, head=head)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert {r[0]: list(r[1:]) for r in found.collect()} == expected


def test_resampling_empty_tables(spark):
    none = _docs(spark, ["x"]).where("false")
    assert importance.resample(none, none).count() == 0
    assert importance.resample(_docs(spark, ["word " * 30] * 10), none).where("rank = 1").count() == 1


ARTICLE = "<h1>A title &amp; more</h1><p><b>First  paragraph,\n left open.<br><p>Short.</p><ul><li>One item</li></ul>"
TEXT = "A title & more First paragraph, left open. Short. One item"
LONG = "This paragraph goes on for a good while, so that its line holds much text for its tags. "


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<p>", ""), ("just words", "just words"), ("a &lt; b &#x41;&nbsp;&unknown; c <", "a < b A &unknown; c <"),
    (f"<head><title>T</title><style>p{{}}</style></head><nav><a href=/>Home</a></nav><div class='ad'>Buy now!</div><article>{ARTICLE}"
     "<script>var t='</p>';</script><form>Your mail <input></form></article><footer>&copy; Someone</footer>", TEXT),
    (f"<header><h1>Site</h1></header><main><article><header><h1>Title</h1><p>By someone</p></header><p>{LONG}</p>"
     f"<section id=comments><p>{LONG}</p></section></article><aside>{LONG}</aside></main>", f"Title {LONG.strip()}"),
    (f"<article><p>{LONG}<span class=advert>Buy</span> and on</p><div role=navigation>Next</div></article>", f"{LONG.strip()} and on"),
    (f"<div><a href=1>Home</a></div><div><a href=2>News</a></div><div><a href=3>About</a></div><div class=has-sidebar><h2>Title</h2>"
     f"<p>{LONG}</p><p>Short.</p><p>{LONG}</p></div>", f"Title {LONG.strip()} Short. {LONG.strip()}"),
    ("<article><p>Never closed " + "x" * 100_000, "Never closed " + "x" * 100_000),
    ("<![if IE]><article>Text<![endif]></article><!-- <p>gone</p> -->", "Text"),
])
def test_main_text(html, text):
    assert main_text.page_text(html or "") == text


def test_main_text_of_tables(spark):
    pages = spark.createDataFrame([(1, None, f"<article>{ARTICLE}</article>", "x"), (1, "u", None, "y"), (None, "v", "text", None)],
                                  "page_id long, url string, html string, text string")
    assert {tuple(r) for r in main_text.main_text(pages).collect()} == {(1, None, TEXT), (1, "u", ""), (None, "v", "text")}
    assert main_text.main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize("page", ["<b>" * 30_000 + "<p>x" * 2_000, "<div>" * 50_000 + "<li>x" * 2_000, "<" * 100_000, "<a>x" * 30_000])
def test_deeply_nested_pages_end(page):
    main_text.page_text(page)


def _runs(words):
    """All runs, by trying every period at every place."""
    found = {}
    for q in range(1, len(words) // 3 + 1):
        start = 0
        for at in range(len(words) - q + 1):
            if at == len(words) - q or words[at] != words[at + q]:
                if at > start and at - start + q >= max(24, 3 * q):
                    found.setdefault((start, at + q), q)
                start = at + 1
    return sorted((a, b - a, q) for (a, b), q in found.items())


def _repetitive(draw):
    letters = draw.choice([1, 2, 3, 5, 50])
    some = lambda n: [draw.randrange(letters) for _ in range(n)]
    words = some(draw.randint(0, 50))
    for _ in range(draw.randint(0, 3)):
        passage = some(draw.randint(1, 30)) * draw.randint(1, 5) + some(draw.randint(0, 3))
        words += (passage * draw.randint(2, 7))[:draw.randint(1, 400)] + some(draw.randint(0, 30))
    return words


def test_runs_equal_brute_force():
    draw, total = random.Random(7), 0
    for _ in range(150):
        texts = [_repetitive(draw) for _ in range(draw.randint(1, 4))]
        found = list(zip(*periodic_runs.runs_of(np.array(sum(texts, []), np.int64), np.array([len(t) for t in texts]))))
        for k, text in enumerate(texts):
            expected = _runs(text)
            total += len(expected)
            assert [tuple(r[1:]) for r in found if r[0] == k] == expected
    assert total > 300


def test_run_report(spark):
    draw = random.Random(11)
    texts = [None, "", " \t", "a " * 23, "a " * 24, " ".join(f"w{k}" for k in range(3_000)), "é　b " * 12 + "end",
             *[" ".join(map(str, _repetitive(draw))) for _ in range(40)]]
    texts.append(texts[-1])
    found = {r["doc_id"]: r for r in queries.document_runs(_docs(spark, texts)).collect()}
    for i, text in enumerate(texts):
        words = re.findall("[^\x20\x09-\x0D]+", text or "")
        runs = _runs(words)
        repeats = {k for start, length, q in runs for k in range(start + q, start + length)}
        best = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        kept = " ".join(w for k, w in enumerate(words) if k not in repeats)
        assert tuple(found[i]) == (
            i, len(runs), *(best or (None,) * 3), 1000 * best[1] // best[2] if best else None,
            hashlib.sha256("".join(f"{a},{b},{q}\n" for a, b, q in runs).encode()).hexdigest(), hashlib.sha256(kept.encode()).hexdigest())
    assert queries.document_runs(_docs(spark, ["x"]).where("false")).count() == 0
