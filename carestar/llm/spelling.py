"""Groups spelling variants of words: each rare word leads to a like word that is far more common.

Two words are near if one inserted, deleted or replaced character makes them equal. All
single deletions and replacements of every word are tried against Bloom filters of the
vocabulary, one filter for each word length, which fit into every task. Only edits that a
filter lets pass are shuffled, to an exact join with the vocabulary that removes the false
ones. An insertion needs no trial of its own: it is the deletion of the longer word.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carestar.llm.word_hash import mix
from carestar.operators.graph import chain_ends
from carestar.session import stager

LETTERS = "[A-Za-zÀ-ÿ]+"
FILTER_BITS = 32  # bits of a filter for each word in it
FILTER_WORDS = 1 << 22  # words whose filters are sent to the tasks at once: 16 MB
CELLS = 1 << 18  # letters that are worked on at once; a longer word is worked on alone
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))


def words_of(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(id, word) for every run of Latin letters in the texts, with A to Z in lower case."""
    word = F.col("word")
    plain = F.octet_length(word) == F.char_length(word)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return docs.select(id_column, F.explode(F.regexp_extract_all(text_column, F.lit(LETTERS), F.lit(0))).alias("word")).select(
        id_column, F.when(plain, F.lower(word)).otherwise(F.translate(word, upper, upper.lower())).alias("word"))


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, _BASE)])


def _codes(words: list[str]) -> np.ndarray:
    """Code points of words of one length, one row each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _places(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block of each hash in a filter, and its four bits there. ``blocks`` is a power of two."""
    h = mix(hashes)
    bits = np.zeros(len(h), np.uint64)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << (h >> np.uint64(shift) & np.uint64(63))
    return (h & np.uint64(blocks - 1)).astype(np.int64), bits


def _passes(blocks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    block, bits = _places(hashes, len(blocks))
    return blocks[block] & bits == bits


def _by_length(words: list[str]) -> Iterator[tuple[int, list[int]]]:
    """Runs of positions of words that have one length and about CELLS letters together."""
    for length, at in groupby(sorted(range(len(words)), key=lambda i: len(words[i])), lambda i: len(words[i])):
        at, rows = list(at), max(1, CELLS // max(1, length))
        yield from ((length, at[i : i + rows]) for i in range(0, len(at), rows))


def passing_edits(words: list[str], filters: dict[int, np.ndarray], letters: list[int]) -> Iterator[tuple[int, str]]:
    """(position of the word, edit) for every edit that a filter lets pass.

    Edits are deletions, and replacements by a later letter: the other way round, the other
    word finds the pair. In a run of equal letters only the last is deleted, so none comes twice.
    """
    for length, members in _by_length(words):
        if not length or filters.keys().isdisjoint((length, length - 1)):
            continue
        codes, powers = _codes([words[i] for i in members]), _powers(length)
        terms = codes * powers
        whole = terms.sum(axis=1)[:, None]
        if length - 1 in filters:
            before = np.cumsum(terms, axis=1) - terms
            row, at = np.nonzero(np.diff(codes.astype(np.int64), axis=1, append=-1))
            hit = _passes(filters[length - 1], (before + (whole - before - terms) * _INVERSE)[row, at])
            for r, i in zip(row[hit].tolist(), at[hit].tolist()):
                word = words[members[r]]
                yield members[r], word[:i] + word[i + 1 :]
        if length in filters:
            rest = whole - terms
            for letter in letters:
                row, at = np.nonzero(codes < letter)
                hit = _passes(filters[length], rest[row, at] + np.uint64(letter) * powers[at])
                for r, i in zip(row[hit].tolist(), at[hit].tolist()):
                    word = words[members[r]]
                    yield members[r], f"{word[:i]}{chr(letter)}{word[i + 1 :]}"


def _filters(words: DataFrame, blocks: dict[int, int]) -> dict[int, np.ndarray]:
    """A filter for each word length, put together from the bits that each task sets."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            of_batch = batch.column(0).to_pylist()
            for length, members in _by_length(of_batch):
                codes = _codes([of_batch[i] for i in members])
                block, bits = _places((codes * _powers(length)).sum(axis=1), blocks[length])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(block), length)), pa.array(block), pa.array(bits.view(np.int64))],
                    names=["length", "block", "bits"])

    found = words.select("word").mapInArrow(run, "length long, block long, bits long").groupBy("length", "block").agg(
        F.bit_or("bits").alias("bits")).toArrow()
    length, block, bits = (found.column(c).to_numpy() for c in ("length", "block", "bits"))
    filters = {}
    for size in np.unique(length).tolist():
        filters[size] = np.zeros(blocks[size], np.uint64)
        filters[size][block[length == size]] = bits[length == size].view(np.uint64)
    return filters


def near_words(vocabulary: DataFrame) -> DataFrame:
    """(word, n, near, near_n) for every pair of words one edit apart, once per pair.

    ``vocabulary`` has each ``word`` once with its ``n``, and is read several times. The filters
    hold ``FILTER_WORDS`` words at most; a larger vocabulary is searched in several parts, each
    with filters of its own, so their size doesn't grow with the corpus.
    """
    spark = vocabulary.sparkSession
    sizes = {r["length"]: r["words"] for r in vocabulary.groupBy(F.char_length("word").alias("length")).agg(
        F.count("*").alias("words")).collect()}
    letters = sorted(ord(r[0]) for r in vocabulary.select(F.explode(F.split("word", ""))).distinct().collect() if r[0])
    parts = max(1, -(-sum(sizes.values()) // FILTER_WORDS))
    blocks = {length: 1 << max(0, (words * FILTER_BITS // 64 // parts).bit_length()) for length, words in sizes.items()}

    def trial(part: int) -> DataFrame:
        of_part = vocabulary.where(F.pmod(F.xxhash64("word"), F.lit(parts)) == part)
        filters = spark.sparkContext.broadcast(_filters(of_part, blocks))

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                found = [*passing_edits(batch.column(0).to_pylist(), filters.value, letters)]
                rows = batch.take(pa.array([i for i, _ in found], pa.int64()))
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array([e for _, e in found], pa.string())], names=["word", "n", "near"])

        tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
        return vocabulary.select("word", "n").repartition(tasks, "word").mapInArrow(run, "word string, n long, near string")

    edits = trial(0)
    for part in range(1, parts):
        edits = edits.unionByName(trial(part))
    return edits.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select(
        "word", "n", "near", "near_n")


def spelling_variants(
    words: DataFrame, word_column: str | Column = "word", least_length: int = 7, least_count: int = 2, times: int = 10
) -> DataFrame:
    """One row per word: the more common word that it is a variant of, if any.

    ``words`` has a row for each occurrence. Words of at least ``least_length`` characters and
    ``least_count`` occurrences count. Columns: ``word``, ``form`` (the near word with most
    occurrences, of equal ones the first by code point, if it has ``times`` as many), ``root``
    (where following forms ends; a word without a form is its own), ``n`` (occurrences),
    ``n_near`` (near words) and ``form_n``. Missing words don't count, other columns are
    ignored. A word of any length is compared whole.
    """
    stage = stager(words.sparkSession, "spelling")
    word = F.col(word_column) if isinstance(word_column, str) else word_column
    vocabulary = stage(words.select(word.alias("word")).where(F.char_length("word") >= least_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= least_count))
    both = F.explode(F.array(
        F.struct("word", "n", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("near_n").alias("n"), F.col("word").alias("near"), F.col("n").alias("near_n"))))
    best = near_words(vocabulary).select(both.alias("_p")).select("_p.*").groupBy("word").agg(
        F.count("*").alias("n_near"), F.max("n").alias("_n"), F.min(F.struct((-F.col("near_n")).alias("n"), "near")).alias("_best"))
    common = -F.col("_best.n") >= times * F.col("_n")
    near = stage(best.select("word", "n_near", F.when(common, F.col("_best.near")).alias("form"), F.when(
        common, -F.col("_best.n")).alias("form_n")))
    roots = chain_ends(near.where("form is not null").select(F.col("word").alias("node"), F.col("form").alias("to")), stage).toDF("word", "root")
    return vocabulary.join(near, "word", "left").join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        "form_n")
