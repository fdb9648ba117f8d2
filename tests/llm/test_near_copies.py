"""Large groups of near copies. All texts are made up for the tests."""

from __future__ import annotations

import random

from carestar.llm.near_dedup import near_duplicates


def test_many_copies_with_additions_of_their_own_are_one_group(spark):
    rng = random.Random(9)
    page = " ".join(f"w{rng.randrange(10_000)}" for _ in range(200))
    texts = [(i, f"{page} {' '.join(f'own{rng.randrange(10**9)}' for _ in range(12))}") for i in range(3000)]
    found = near_duplicates(spark.createDataFrame(texts, "doc_id long, text string"))
    assert {r["component_id"] for r in found.collect()} == {0}
