"""Short fingerprints of texts that stay alike when part of a text changes.

Only terms within a band of inverse document frequency count: common words say nothing
about a text, and the rarest are often mistakes. The lexicon of the band is dealt into
random subsets. For each subset the fingerprint has one hash of the text's sorted distinct
terms in it, so a changed word changes the hash of its own subset and leaves the others.

A subset should hold no more than about one term of a text, so a long text is given finer
subsets than a short one. Each fingerprint has two finenesses; texts of like length have one
in common.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.session import stager

SUBSETS = 64  # hashes in each half of a fingerprint
RAREST, COMMONEST = 1 / 2048, 1 / 16  # share of texts that hold a term of the band
FEWEST = 1 / 3  # share of a text's terms in the band below which all its terms count
BROADCAST_TERMS = 1 << 20  # at most so many terms, of eight bytes each, are sent to every task


def term_hashes(text: Column) -> Column:
    """64-bit hashes of a text's distinct words, lower-cased; a text without words is one term."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    hashes = F.array_distinct(F.transform(words, lambda w: F.xxhash64(w)))
    return F.when(text == "", F.array().cast("array<bigint>")).when(F.size(words) == 0, F.array(F.xxhash64(text))).otherwise(hashes)


def band_lexicon(docs: DataFrame, text_column: str = "text", rarest: float = RAREST, commonest: float = COMMONEST) -> DataFrame:
    """(term) for every term that between ``rarest`` and ``commonest`` of all texts hold.

    A term of a single text counts as rare enough, however few texts there are.
    """
    texts = docs.count()
    held = docs.select(F.explode(term_hashes(F.col(text_column))).alias("term")).groupBy("term").agg(F.count("*").alias("_n"))
    return held.where(F.col("_n").between(texts * rarest, max(1.0, texts * commonest))).select("term")


def _dealt(terms: Column, bits: Column) -> Column:
    """(number, term) for each term in one of a fingerprint's subsets, in order.

    There are 2 to the power of ``bits`` subsets. Where that is fewer than a fingerprint has,
    the lexicon is dealt several times, each time by other bits of the terms.
    """
    subsets = F.call_function("shiftleft", F.lit(1), bits)

    def deal(number: Column) -> Column:
        return F.transform(terms, lambda t: F.struct((number * subsets + F.call_function(
            "shiftrightunsigned", t, number * bits).bitwiseAND(subsets - 1)).cast("int").alias("number"), t.alias("term")))

    deals = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor(F.lit(SUBSETS) / subsets).cast("int") - 1))
    return F.array_sort(F.filter(F.flatten(F.transform(deals, deal)), lambda d: d["number"] < SUBSETS))


def _hashes(dealt: Column) -> Column:
    """Number and hash of each subset that holds a term, two and three hexadecimal digits."""
    def digits(number: Column) -> Column:
        held = F.transform(F.filter(dealt, lambda d: d["number"] == number), lambda d: d["term"])
        low = F.xxhash64(held).bitwiseAND(F.lit(0xFFF))
        return F.substring(F.hex(low + (number + 256).cast("bigint") * 4096), 2, 5)

    return F.array_join(F.transform(F.array_distinct(F.transform(dealt, lambda d: d["number"])), digits), " ")


def _bits(size: Column) -> Column:
    """How finely a lexicon is dealt for a text of so many terms: a subset has half a term to one."""
    return F.floor(F.log2(F.greatest(size, F.lit(1)) + 0.5)).cast("int") + 1


def add_fingerprints(docs: DataFrame, lexicon: DataFrame, columns: dict[str, str], id_column: str = "doc_id") -> DataFrame:
    """``docs`` with a fingerprint in place of each text column.

    ``columns`` leads from the new names to the text columns; all other columns stay. Equal
    texts have equal fingerprints. An empty or missing text has one of its own, and a text of
    which under a third of the terms are in the band, such as one that a large share of the
    corpus copies, is known by all its terms. Repeated rows are kept, a missing id too. Of a
    long text only the terms of its subsets go on, so it costs no more than a short one.

    The lexicon is sent to every task if it has at most ``BROADCAST_TERMS`` terms; a larger
    one is joined by shuffling.
    """
    lexicon = stager(docs.sparkSession, "lexicon")(lexicon.select(F.col("term").alias("_term"), F.lit(True).alias("_known")))
    if lexicon.count() <= BROADCAST_TERMS:
        lexicon = F.broadcast(lexicon)
    others = [c for c in docs.columns if c not in (id_column, *columns.values())]
    rows = docs.select(
        F.col(id_column).alias("_id"), F.monotonically_increasing_id().alias("_row"),
        F.struct(F.lit(0).alias("_"), *others).alias("_others"),
        *(term_hashes(F.coalesce(F.col(c), F.lit(""))).alias(f"_terms{i}") for i, c in enumerate(columns.values())))
    rows = rows.select("_id", "_row", "_others", *(
        F.struct(_bits(F.size(f"_terms{i}")).alias("bits"), F.col(f"_terms{i}").alias("terms")).alias(f"_text{i}")
        for i in range(len(columns))))

    def sampled(i: int) -> Column:
        bits, last = F.col(f"_text{i}.bits"), F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(f"_text{i}.bits")) - 1
        kept = F.filter(f"_text{i}.terms", lambda t: t.bitwiseAND(last) < SUBSETS)
        return F.transform(kept, lambda t: F.struct(F.lit(i).alias("text"), t.alias("term")))

    sizes = F.array(*(F.col(f"_text{i}.bits") for i in range(len(columns))))
    terms = rows.select("_id", "_row", "_others", sizes.alias("_bits"), F.explode_outer(
        F.concat(*map(sampled, range(len(columns))))).alias("_t")).select(
        "_id", "_row", "_others", "_bits", F.col("_t.text").alias("_text"), F.col("_t.term").alias("_term"))
    marked = terms.join(lexicon, "_term", "left").groupBy("_id", "_row").agg(
        F.any_value("_others").alias("_others"), F.any_value("_bits").alias("_bits"),
        F.collect_list(F.when(F.col("_text").isNotNull(), F.struct(
            "_text", F.coalesce("_known", F.lit(False)).alias("_known"), "_term"))).alias("_found"))

    def chosen(i: int) -> Column:
        own = F.filter("_found", lambda t: t["_text"] == i)
        known = F.filter(own, lambda t: t["_known"])
        return F.array_sort(F.transform(
            F.when(F.size(known) >= FEWEST * F.size(own), known).otherwise(own), lambda t: t["_term"]))

    texts = range(len(columns))
    bits = [F.get("_bits", F.lit(i)) for i in texts]
    marked = marked.select("_id", "_others", "_bits", *(chosen(i).alias(f"_terms{i}") for i in texts)).select(
        "_id", "_others", "_bits", *(_dealt(F.col(f"_terms{i}"), bits[i]).alias(f"_coarse{i}") for i in texts),
        *(_dealt(F.col(f"_terms{i}"), bits[i] + 1).alias(f"_fine{i}") for i in texts))
    prints = [F.concat_ws(":", F.lpad(bits[i].cast("string"), 2, "0"), _hashes(F.col(f"_coarse{i}")), _hashes(F.col(f"_fine{i}")))
              for i in texts]
    return marked.select("_id", "_others", F.array(*prints).alias("_prints")).select(
        F.col("_id").alias(id_column), *(F.col("_others")[c].alias(c) for c in others),
        *(F.get("_prints", F.lit(i)).alias(name) for i, name in enumerate(columns)))


def likeness(one: Column | str, other: Column | str) -> Column:
    """How alike two fingerprints are, from 0 to 1: twice the equal hashes by all hashes.

    Equal fingerprints give 1. Texts of very unlike length have no fineness in common and give 0.
    """
    one, other = (F.split(F.col(c) if isinstance(c, str) else c, ":") for c in (one, other))
    finer = one[0].cast("int") - other[0].cast("int")
    a, b = (F.array_remove(F.split(F.when(finer == step, print_[2]).otherwise(print_[1]), " "), "")
            for print_, step in ((one, -1), (other, 1)))
    share = F.coalesce(F.try_divide(2.0 * F.size(F.array_intersect(a, b)), F.size(a) + F.size(b)), F.lit(0.0))
    return F.when(one == other, 1.0).when(F.abs(finer) <= 1, share).otherwise(0.0)
