"""Fill-in-the-middle texts against a plain version that cuts with regular expressions.

All texts are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np

from carestar.llm import infilling
from carestar.llm.infilling import Marks, fill_in_middle, line_end_marks, original_text
from carestar.llm.queries import rearrange_corpus

SCHEMA = "doc_id long, text string, n string, output string, _text string"


def expected(doc_id, text, percent=100, suffix_first=50):
    units = re.findall(r"[^\n]*\n|[^\n]+", text or "")
    drawn = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h1, h2, h3, h4 = (int(drawn[i : i + 8], 16) for i in (0, 8, 16, 24))
    a, b = sorted((h1 % (len(units) + 1), h2 % (len(units) + 1)))
    prefix, middle, suffix = ("".join(u) for u in (units[:a], units[a:b], units[b:]))
    if not text or re.search("<[PSM]>", text) or h3 % 100 >= percent:
        return len(units), "plain", None, None, text or ""
    if h4 % 100 < suffix_first:
        return len(units), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(units), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def odd_texts():
    rng = random.Random(1)
    pieces = ["\n", "\n\n", "a", "é", "漢字", "\U0001f600", "\r\n", "word ", "<P", "x" * 40, "\x8a", "Ċ"]
    made = ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(400)]
    long = "".join(rng.choices(["line é\n", "\n", "no end "], k=60_000))
    return [None, "", "\n", "one", "no <P> here\nplease", "<M>", *made, long, made[0]]


def test_equals_the_plain_version_and_restores_every_text(spark, monkeypatch):
    rows = [(i if i % 50 else None, t, "x", "y", "z") for i, t in enumerate(odd_texts())]
    monkeypatch.setattr(infilling, "BLOCK_BYTES", 500)
    docs = spark.createDataFrame([*rows, rows[9]], SCHEMA).repartition(3)
    for percent, suffix_first in ((100, 50), (40, 100)):
        found = fill_in_middle(docs, percent=percent, suffix_first_percent=suffix_first)
        got = [tuple(r) for r in found.select("doc_id", "n", "form", "prefix_chars", "middle_chars", "output").collect()]
        want = [(r[0], *expected(r[0], r[1], percent, suffix_first)) for r in [*rows, rows[9]]]
        assert sorted(got, key=repr) == sorted(want, key=repr)
        restored = found.select("doc_id", original_text("output", "form").alias("t")).collect()
        assert sorted((repr(r[0]), r[1]) for r in restored) == sorted((repr(r[0]), r[1] or "") for r in [*rows, rows[9]])
    assert fill_in_middle(docs.limit(0)).collect() == []


def test_marks_find_and_count_every_line_end():
    data = np.random.default_rng(3).choice(np.array([10, 11, 138, 0, 255, 65], np.uint8), 800)
    marks, at = Marks(line_end_marks(data.view("<u8"))), np.flatnonzero(data == 10)
    assert marks.position(np.arange(1, len(at) + 1)).tolist() == at.tolist()
    assert marks.before(np.arange(801)).tolist() == np.searchsorted(at, np.arange(801)).tolist()


def test_query_carries_checksums_of_both_texts(spark, tmp_path):
    rows = [(i, t) for i, t in enumerate(odd_texts())]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = rearrange_corpus(spark, str(tmp_path))
    assert found.columns == ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output_sha256", "restored_sha256"]
    got = {r["doc_id"]: r for r in found.collect()}
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for i, text in rows:
        assert got[i]["output_sha256"] == digest(expected(i, text)[-1])
        assert got[i]["restored_sha256"] == digest(text or "")
