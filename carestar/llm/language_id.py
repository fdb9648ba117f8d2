"""Language identification by multinomial naive Bayes over hashed character n-grams.

Every task counts the n-grams of its texts by language; the counts are summed by Spark,
and the table of log probabilities, whose size is fixed by the number of buckets and
languages, is broadcast. Texts are scored in batches with array lookups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BUCKETS = 1 << 15
LENGTHS = (1, 2, 3)
SMOOTHING = 0.5
UNKNOWN = "und"
BLOCK_CHARS = 1 << 18
# ASCII characters other than letters count as one space.
_ASCII = np.array([c if chr(c).isalpha() else 32 for c in range(128)], np.uint32)
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


def hashed_ngrams(text: str) -> Iterator[np.ndarray]:
    """Buckets of the text's character n-grams, a bounded stretch at a time."""
    for at in range(0, len(text), BLOCK_CHARS):
        part = text[at : at + BLOCK_CHARS].lower()
        chars = np.frombuffer(f" {part} ".encode("utf-32-le", "surrogatepass"), np.uint32).copy()
        ascii_ = chars < 128
        chars[ascii_] = _ASCII[chars[ascii_]]
        for n in LENGTHS:
            h = np.full(len(chars) - n + 1, n, np.uint32)
            for i in range(n):
                h = (h ^ chars[i : len(chars) - n + 1 + i]) * _FACTORS[i]
                h ^= h >> np.uint32(15)
            yield h % np.uint32(BUCKETS)


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            total = counts.setdefault(lang, np.zeros(BUCKETS + 1, np.int64))
            total[BUCKETS] += 1
            for buckets in hashed_ngrams(text):
                total[:BUCKETS] += np.bincount(buckets, minlength=BUCKETS)
    for lang, total in counts.items():
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict(
            {"lang": pa.array([lang] * len(used), pa.string()), "bucket": pa.array(used), "n": pa.array(total[used])})


def train(examples: DataFrame) -> tuple[list[str], np.ndarray]:
    """Languages and their log probabilities by bucket (the last row holds the priors).

    ``examples`` has ``lang`` and ``text``; all of them are counted. Only one count per
    language and bucket reaches the driver.
    """
    counted = examples.select("lang", "text").where("lang is not null and text is not null").mapInArrow(
        _counted, "lang string, bucket long, n long").groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    langs = sorted(counted["lang"].unique())
    table = np.zeros((BUCKETS + 1, len(langs)))
    np.add.at(table, (counted["bucket"].to_numpy(np.int64), np.searchsorted(langs, counted["lang"])), counted["n"])
    priors, grams = table[BUCKETS:], table[:BUCKETS] + SMOOTHING
    return langs, np.vstack([np.log(grams / grams.sum(axis=0)), np.log(priors / max(1, priors.sum()))]).astype(np.float32)


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        langs, table = model.value
        for batch in batches:
            found, scores = [], []
            for text in batch.column("_text").to_pylist():
                if not langs or not text or not any(map(str.isalpha, text)):
                    found.append(UNKNOWN)
                    scores.append(0.0)
                    continue
                logs = table[BUCKETS].astype(np.float64)
                for buckets in hashed_ngrams(text):
                    logs = logs + np.bincount(buckets, minlength=BUCKETS) @ table[:BUCKETS] if len(
                        buckets) > 4 * BUCKETS else logs + table.take(buckets, axis=0).sum(axis=0, dtype=np.float64)
                best = int(logs.argmax())
                found.append(langs[best])
                scores.append(float(1 / np.exp(logs - logs[best]).sum()))
            rest = batch.drop_columns(["_text"])
            yield pa.RecordBatch.from_arrays(
                [*rest.columns, pa.array(found), pa.array(scores)], names=[*rest.schema.names, "lang_pred", "score"])

    return run


def identify_languages(docs: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id, ``lang_pred`` and ``score`` (posterior probability) of every row of ``docs``.

    ``examples`` (lang, text) are learned from. A missing text and one without a letter get
    'und' and 0, as does every text if there is no example. Ties go to the first language
    in alphabetical order. Repeated rows get equal results.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(examples))
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column).alias("_text")).mapInArrow(
        _scorer(model), f"`{id_column}` {kind}, lang_pred string, score double")
