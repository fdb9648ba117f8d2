"""Spelling variants against comparing all words with each other. All words are made up for the tests."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np
import pytest

from carestar.llm import spelling
from carestar.llm.spelling import spelling_variants, words_of


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def expected(words: list[str], length: int, count: int, times: int):
    n = {w: c for w, c in Counter(words).items() if len(w) >= length and c >= count}
    like = {w: [v for v in n if near(w, v)] for w in n}
    form = {}
    for w in n:
        best = min(like[w], key=lambda v: (-n[v], v), default=None)
        form[w] = best if best and n[best] >= times * n[w] else None

    def root(w: str) -> str:
        return root(form[w]) if form[w] else w

    return {(w, form[w], root(w), n[w], len(like[w]), n[form[w]] if form[w] else None) for w in n}


@pytest.mark.parametrize("filter_words", [1 << 22, 90])
def test_equals_comparing_all_words(spark, monkeypatch, filter_words):
    rng = random.Random(1)
    letters = "aabbcdeéßÀ"
    words = []
    for _ in range(60):
        word = "".join(rng.choices(letters, k=rng.randrange(3, 9)))
        for times in (300, 60, 14, 3, 2, 1):
            words += [word] * rng.choice([times, 2])
            i = rng.randrange(len(word))
            word = word[:i] + rng.choice(["", rng.choice(letters), word[i] + rng.choice(letters)]) + word[i + 1 :] or "a"
    words += ["x" * 300_000, "x" * 299_999, "x" * 300_000, "x" * 299_999]
    rng.shuffle(words)
    monkeypatch.setattr(spelling, "FILTER_WORDS", filter_words)
    docs = spark.createDataFrame([(w, "x", "y") for w in [*words, None]], "word string, near string, n string").repartition(3)
    found = spelling_variants(docs, least_length=4, times=4)
    assert found.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    got = {tuple(r) for r in found.collect()}
    assert got == expected(words, 4, 2, 4)
    assert any(r[2] not in (r[0], r[1]) for r in got)  # some chains have several steps


def test_no_words(spark):
    assert spelling_variants(spark.createDataFrame([], "word string")).collect() == []


def test_words_are_runs_of_latin_letters(spark):
    texts = ["The CAFÉ's Ünïcode—naïve x2y", None, "", "漢字 \U0001f600ab×Cd÷", "Ω ÀÖ"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    lower = {c: c + 32 for c in range(65, 91)}
    want = [(i, w.translate(lower)) for i, t in enumerate(texts) for w in re.findall("[A-Za-zÀ-ÿ]+", t or "")]
    assert [tuple(r) for r in words_of(docs).collect()] == want


def test_filters_let_every_word_pass():
    codes = np.random.default_rng(1).integers(97, 123, (5000, 9)).astype(np.uint64)
    hashes = (codes * spelling._powers(9)).sum(axis=1)
    block, bits = spelling._places(hashes[:2500], 2048)
    blocks = np.zeros(2048, np.uint64)
    np.bitwise_or.at(blocks, block, bits)
    assert spelling._passes(blocks, hashes[:2500]).all()
    assert spelling._passes(blocks, hashes[2500:]).mean() < 0.01
