"""Toxicity scores by non-negative positive-unlabelled learning.

Only confirmed toxic texts count as labelled; everything else is unlabelled and may hold
toxic texts too. The risk of a classifier on clean texts is the risk on unlabelled texts
less the share that toxic ones add to it (by the class prior), and is kept from falling
below zero. Several linear classifiers over hashed words are trained in tasks of their
own, each on a bounded sample of its own, and their mean scores every text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.word_hash import PLAIN, hashed_words

BUCKETS = 1 << 18
STEM_BYTES = 5
MEMBERS = 3
# Texts that one classifier is trained on, or all if there are fewer.
MOST_TOXIC = 4_000
MOST_UNLABELLED = 12_000
# A word counts if its share of toxic texts is this many standard errors from its share
# of unlabelled ones, and if so many texts have it.
LEAST_DIFFERENCE = 5.0
LEAST_TEXTS = 3


def word_features(texts: list[bytes | None]) -> Iterator[np.ndarray]:
    """Distinct buckets of each text's words and of the words' first bytes."""
    runs = zip(hashed_words(texts, PLAIN), hashed_words(texts, PLAIN, STEM_BYTES))
    for (_, words, offsets), (_, stems, _) in runs:
        words = (words % np.uint64(BUCKETS // 2)).astype(np.int64)
        stems = (stems % np.uint64(BUCKETS // 2)).astype(np.int64) + BUCKETS // 2
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield np.unique(np.concatenate([words[a:b], stems[a:b]]))


def telling_features(toxic: list[np.ndarray], unlabelled: list[np.ndarray]) -> np.ndarray:
    """Which buckets are clearly more, or less, common among the toxic texts."""
    known = np.bincount(np.concatenate(toxic), minlength=BUCKETS)
    rest = np.bincount(np.concatenate(unlabelled or [np.empty(0, np.int64)]), minlength=BUCKETS)
    n_known, n_rest = len(toxic), max(1, len(unlabelled))
    share = (known + rest + 1) / (n_known + n_rest + 2)
    error = np.sqrt(share * (1 - share) * (1 / n_known + 1 / n_rest))
    return (np.abs(known / n_known - rest / n_rest) >= LEAST_DIFFERENCE * error) & (known + rest >= LEAST_TEXTS)


def fit(toxic: list[np.ndarray], unlabelled: list[np.ndarray], prior: float, seed: int = 0,
        epochs: int = 20, batch: int = 256, rate: float = 0.3, decay: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and bias of a linear classifier under the non-negative risk estimate.

    The loss is the sigmoid loss. Step sizes adapt to each word, so that rare ones learn as
    fast as common ones.
    """
    rng = np.random.default_rng(seed)
    telling = telling_features(toxic, unlabelled)
    texts = [t[telling[t]] for t in [*toxic, *unlabelled]]
    weights, steps = np.zeros(BUCKETS), np.full(BUCKETS, 1e-8)
    bias, bias_steps = float(np.log(prior / (1 - prior))), 1e-8
    for _ in range(epochs):
        order = len(toxic) + rng.permutation(len(unlabelled))
        for at in range(0, len(order), batch):
            rest = order[at : at + batch]
            known = rng.integers(0, len(toxic), max(1, batch // 4))
            rows = [texts[i] for i in (*known, *rest)]
            columns, row = np.concatenate(rows), np.repeat(np.arange(len(rows)), [len(t) for t in rows])
            p = 1 / (1 + np.exp(-np.clip(bias + np.bincount(row, weights[columns], len(rows)), -30, 30)))
            is_known = np.arange(len(rows)) < len(known)
            slope = p * (1 - p) / np.where(is_known, len(known), len(rest))
            if p[~is_known].mean() >= prior * p[is_known].mean():
                slope *= np.where(is_known, -2 * prior, 1)
            else:  # the risk on clean texts fell below zero: take that part back
                slope *= np.where(is_known, prior, -1)
            gradient = np.bincount(columns, slope[row], BUCKETS)
            touched = np.flatnonzero(gradient)
            g = gradient[touched] + decay * weights[touched]
            steps[touched] += g * g
            weights[touched] -= rate * g / np.sqrt(steps[touched])
            bias_steps += slope.sum() ** 2
            bias -= rate * slope.sum() / np.sqrt(bias_steps)
    return weights, bias


def _member(prior: float):
    def run(key: tuple, pdf: pd.DataFrame) -> pd.DataFrame:
        features = [*word_features(pdf["text"].tolist())]
        toxic = [f for f, t in zip(features, pdf["toxic"]) if t]
        if not toxic:
            return pd.DataFrame({"weights": [], "bias": []})
        weights, bias = fit(toxic, [f for f, t in zip(features, pdf["toxic"]) if not t], prior, int(key[0]))
        return pd.DataFrame({"weights": [weights.astype("<f4").tobytes()], "bias": [bias]})

    return run


def train(examples: DataFrame, members: int = MEMBERS) -> tuple[np.ndarray, float] | None:
    """Mean weights and bias of the classifiers; None without a toxic example.

    ``examples`` has ``text`` and ``toxic`` (1, 0 or missing). The labels give the class
    prior; beyond that only the toxic texts are told from the rest. Each classifier gets
    about MOST_TOXIC and MOST_UNLABELLED texts, spread over the corpus by their hash.
    """
    known = examples.where("text is not null").select("text", F.col("toxic").cast("int").alias("toxic"))
    counts = known.agg(
        F.count(F.when(F.col("toxic") == 1, 1)), F.count("toxic"), F.count("*")).first()
    if not counts[0]:
        return None
    prior = min(0.9, max(1e-4, counts[0] / counts[1]))
    is_toxic = F.coalesce(F.col("toxic") == 1, F.lit(False))
    rows = known.select(
        "text", is_toxic.cast("int").alias("toxic"), F.explode(F.sequence(F.lit(1), F.lit(members))).alias("member"))
    share = F.when(F.col("toxic") == 1, MOST_TOXIC / counts[0]).otherwise(MOST_UNLABELLED / max(1, counts[2] - counts[0]))
    sample = rows.where(F.pmod(F.xxhash64("text", "member"), F.lit(1_000_000)) / 1_000_000 < share).select(
        "member", F.col("text").cast("binary").alias("text"), "toxic")
    fitted = sample.groupBy("member").applyInPandas(_member(prior), "weights binary, bias double").toPandas()
    weights = np.mean([np.frombuffer(w, "<f4") for w in fitted["weights"]], axis=0)
    return weights, float(fitted["bias"].mean())


def _scorer(model):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = model.value or (None, 0.0)
        for batch in batches:
            logits = [bias + float(weights[f].sum()) if weights is not None else -np.inf
                      for f in word_features(batch.column("_text").to_pylist())]
            scores = 1 / (1 + np.exp(-np.clip(np.array(logits, float), -700, 700)))
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores)], names=[batch.schema.names[0], "score"])

    return run


def score_toxicity(docs: DataFrame, examples: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and toxicity ``score`` (0 to 1) of every row of ``docs``.

    ``examples`` (text, toxic) are learned from. A missing or empty text gets the score of a
    text without words. Without a toxic example all scores are 0. Repeated rows get equal
    scores.
    """
    model = docs.sparkSession.sparkContext.broadcast(train(examples))
    kind = docs.schema[id_column].dataType.simpleString()
    return docs.select(F.col(id_column), F.col(text_column).cast("binary").alias("_text")).mapInArrow(
        _scorer(model), f"`{id_column}` {kind}, score double")
