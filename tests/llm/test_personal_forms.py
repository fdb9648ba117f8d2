"""Ways to write personal numbers and dates. All of them are made up for the tests."""

from __future__ import annotations

from carestar.llm.pseudonyms import pseudonymise


def test_numbers_beside_a_card_and_short_forms(spark):
    texts = ["4111111111111111 12/27", "4111 1111 1111 1111 12/27", "4111 1111 1111 1111 123", "4111111111111111-123",
             "born 3/7/1980", "born 03/07/1980", "born 7.3.1980", "call 9885552485", "call 988-555-2485", "at 1700000000"]
    rows = pseudonymise(spark.createDataFrame([*enumerate(texts)], "doc_id long, text string"), "key").collect()
    got = [r["text"] for r in sorted(rows, key=lambda r: r["doc_id"])]
    card = got[0].split()[0]
    assert card != "4111111111111111" and got[0] == f"{card} 12/27" and got[3] == f"{card}-123"
    spaced = " ".join(card[i : i + 4] for i in range(0, 16, 4))
    assert got[1:3] == [f"{spaced} 12/27", f"{spaced} 123"]
    month, day, year = got[5].split()[1].split("/")
    assert got[5] != texts[5] and got[4] == f"born {int(month)}/{int(day)}/{year}"
    assert got[6] == f"born {int(day)}.{int(month)}.{year}"
    assert got[7] != texts[7] and got[7] == got[8].replace("-", "") and got[9] == texts[9]
