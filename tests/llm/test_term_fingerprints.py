"""Fingerprints by lexicon subsets against counts of shared words. All texts are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from carestar.llm import term_fingerprints
from carestar.llm.term_fingerprints import add_fingerprints, band_lexicon, likeness

RARE = [f"w{i}" for i in range(4000)]


def text(rng: random.Random, n: int) -> list[str]:
    return [rng.choice(RARE) if rng.random() < 0.7 else f"common{rng.randrange(9)}" for _ in range(n)]


@pytest.fixture(scope="module")
def pairs(spark):
    """Texts with a copy whose last quarter is new; a third of all texts are one and the same."""
    rng, rows = random.Random(1), []
    same = text(rng, 150)
    for i in range(240):
        words = same if i % 3 == 0 else text(rng, rng.choice([40, 150, 700]))
        keep = len(words) * 3 // 4
        rows.append((i, ", ".join(words).title(), " ".join(words[:keep] + text(rng, len(words) - keep)), "kept", "x"))
    return spark.createDataFrame(rows, "doc_id long, text string, edited string, _row string, _terms0 string").cache()


def test_lexicon_holds_the_words_of_the_band(spark, pairs):
    held = Counter(w for r in pairs.collect() for w in {w.lower() for w in re.findall(r"\w+", r["text"])})
    words = spark.createDataFrame([(w,) for w, n in held.items() if 240 * 0.01 <= n <= 240 * 0.1], "word string")
    want = {r[0] for r in words.select(F.xxhash64("word")).collect()}
    assert want and {r["term"] for r in band_lexicon(pairs, rarest=0.01, commonest=0.1).collect()} == want


def test_edited_texts_stay_alike_and_others_are_unlike(pairs, monkeypatch):
    prints = {"one": "text", "two": "edited"}
    found = add_fingerprints(pairs, band_lexicon(pairs), prints)
    assert found.columns == ["doc_id", "_row", "_terms0", "one", "two"]
    monkeypatch.setattr(term_fingerprints, "BROADCAST_TERMS", -1)  # the lexicon is joined by shuffling
    shuffled = {r["doc_id"]: r["one"] for r in add_fingerprints(pairs, band_lexicon(pairs), prints).collect()}
    other = found.select((F.col("doc_id") - 1).alias("doc_id"), F.col("one").alias("next"))
    rows = found.join(other, "doc_id").select("*", likeness("one", "two").alias("near"), likeness("one", "next").alias("far")).collect()
    assert len(rows) == 239
    for r in rows:
        assert r["near"] > 0.25 and r["_row"] == "kept" and shuffled[r["doc_id"]] == r["one"]
        assert r["far"] < 0.25
    assert sum(r["near"] for r in rows) / len(rows) > 0.55
    assert len({r["one"] for r in rows if r["doc_id"] % 3 == 0}) == 1


def test_odd_and_missing_rows(spark):
    texts = [None, "", "!?", "??", "a", "A", "É ñ 漢字 \U0001f600", "long " + " ".join(RARE) * 20]
    docs = spark.createDataFrame([(i if i else None, t) for i, t in enumerate([*texts, "a"])], "doc_id long, text string")
    docs = docs.union(docs.where("doc_id = 4"))
    found = {}
    rows = add_fingerprints(docs, band_lexicon(docs), {"print": "text"}).collect()
    for r in rows:
        found.setdefault(r["doc_id"], set()).add(r["print"])
    assert len(rows) == 10 and all(len(p) == 1 for p in found.values())
    assert found[None] == found[1] and found[4] == found[5] == found[8]
    assert len({*found[1], *found[2], *found[3], *found[4], *found[6], *found[7]}) == 6
    none = docs.limit(0)
    assert add_fingerprints(none, band_lexicon(none), {"print": "text"}).collect() == []
    empty = spark.createDataFrame([(found[1].pop(), found[4].pop())], "a string, b string")
    assert tuple(empty.select(likeness("a", "a"), likeness("a", "b"), likeness("b", "b")).first()) == (1.0, 0.0, 1.0)
