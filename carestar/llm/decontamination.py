"""Finds benchmark passages in documents by edit distance over words.

Texts are sequences of hashed words. The CGK embedding walks through a sequence and, after
writing a word, moves on or stays by a coin that depends on the step and the word. Two
sequences a few edits apart soon walk in step again, so their embeddings differ in few
places. Sampling a few places, many times over, gives keys that a passage and its edited
copy very likely share. Every key match is then checked by exact edit distance.

Windows grow with the items: an item uses the longest that is at most a third of it, or
else the shortest, so that several windows of a passage line up. Benchmark items are embedded
at every word. So are documents for short windows; long ones line up often enough at every
eighth word. Items shorter than any window are looked up as a whole, word for word. The items
are taken in blocks of fixed size, which bounds what is broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.word_hash import PLAIN, hashed_words, mix

STRIDE = 8
TABLES = 8
SAMPLES = 6
LEAST_EDITED = 8  # words of an item from which on edited copies are searched
BLOCK_STARTS = 1 << 15  # starts that are embedded at a time
BLOCK_ITEMS = 5_000
FILTER_BITS = 22
SIMILARITY = 0.8
# Lengths of window, in words.
WINDOWS = (4, 8, 16, 32)
EVERY_WORD = 8  # the longest window for which documents are embedded at every word
_COIN = np.uint64(0xC2B2AE3D27D4EB4F)


def _sampled_steps() -> np.ndarray:
    """For each window length and table, the steps of the walk that make up a key."""
    rng = np.random.default_rng(3)
    # A walk of n steps never leaves a window of n words, so that half of the tables finds
    # every exact copy; one of 2n steps covers n words on average and forgives more edits.
    # The shortest windows have fewer steps than samples and read some of them twice.
    return np.array([[np.sort(np.resize(rng.choice(n if t % 2 else 2 * n, min(n, SAMPLES), replace=False), SAMPLES))
                      for t in range(TABLES)] for n in WINDOWS])


STEPS = _sampled_steps()


def embedding_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, windows: list[int]) -> np.ndarray:
    """Keys of the walks from ``starts``, by (window length, table, start).

    ``ends`` is where each start's text ends; beyond it a walk reads zeros.
    """
    keys = np.zeros((len(windows), TABLES, len(starts)), np.uint64)
    steps = STEPS[windows]
    padded, at = np.append(words, np.uint64(0)), starts.copy()
    for step in range(int(steps.max()) + 1):
        word = padded[np.where(at < ends, at, len(words))]
        for w, table, _ in np.argwhere(steps == step):
            keys[w, table] = (keys[w, table] ^ word) * np.uint64(0x9E3779B97F4A7C15) + np.uint64(1)
            keys[w, table] ^= keys[w, table] >> np.uint64(29)
        at += ((word * (_COIN + np.uint64(2 * step))) >> np.uint64(63)).astype(at.dtype)
    salt = (np.array(windows, np.uint64)[:, None] * np.uint64(TABLES) + np.arange(TABLES, dtype=np.uint64))[:, :, None]
    return mix(keys ^ (salt * np.uint64(0xD6E8FEB86659FD93)))


def whole_keys(words: np.ndarray, starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Keys of the runs of ``length`` words from ``starts``; runs over a text's end read zeros."""
    padded, keys = np.append(words, np.uint64(0)), np.full(len(starts), length, np.uint64)
    for at in range(length):
        keys = (keys ^ padded[np.where(starts + at < ends, starts + at, len(words))]) * np.uint64(0x9E3779B97F4A7C15)
        keys ^= keys >> np.uint64(29)
    return mix(keys)


def closest_passage(item: list[int], text: list[int]) -> tuple[int, int]:
    """(least edits, end) of the stretch of ``text`` closest to ``item``, by words.

    The bit-parallel form of the edit distance table: one column is two integers.
    """
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    full, top = (1 << len(item)) - 1, 1 << (len(item) - 1)
    up, down, edits = full, 0, len(item)
    best = edits, 0
    for end, word in enumerate(text, 1):
        same = places.get(word, 0)
        diagonal = (((same & up) + up) ^ up) | same | down
        right, left = down | ~(diagonal | up) & full, up & diagonal
        edits += bool(right & top) - bool(left & top)
        right, left = right << 1, left << 1
        up, down = (left | ~(diagonal | right)) & full, right & diagonal & full
        if edits < best[0]:
            best = edits, end
    return best


class ItemIndex:
    """The keys of one block of benchmark items, with a bitmap that rules most keys out."""

    def __init__(self, ids: list, texts: list[bytes | None], similarity: float = SIMILARITY):
        self.ids, self.words, self.similarity = ids, [], similarity
        for _, words, offsets in hashed_words(texts, PLAIN):
            self.words += [words[a:b] for a, b in zip(offsets[:-1], offsets[1:])]
        # Per item its window, or -1 for one that is looked up as a whole.
        fits = [max(0, sum(len(w) >= 3 * n for n in WINDOWS) - 1) if len(w) >= LEAST_EDITED else -1 for w in self.words]
        self.windows = sorted({w for w in fits if w >= 0})
        self.lengths = sorted({len(w) for w in self.words if 0 < len(w) < LEAST_EDITED})
        keys, owners = [np.empty(0, np.uint64)], [np.empty((0, 2), np.int64)]
        for i, (words, window) in enumerate(zip(self.words, fits)):
            if window >= 0:
                starts = np.arange(len(words) - WINDOWS[window] + 1)
                keys.append(embedding_keys(words, starts, np.full(len(starts), len(words)), [window])[0].ravel())
                owners.append(np.column_stack([np.full(TABLES * len(starts), i), np.tile(starts, TABLES)]))
            elif len(words):
                keys.append(whole_keys(words, np.array([0]), np.array([len(words)]), len(words)))
                owners.append(np.array([[i, 0]]))
        keys, owners = np.concatenate(keys), np.concatenate(owners)
        order = np.argsort(keys, kind="stable")
        self.keys, self.owners = keys[order], owners[order]
        self.seen = np.zeros(1 << FILTER_BITS, bool)
        self.seen[self.keys >> np.uint64(64 - FILTER_BITS)] = True

    def hits(self, words: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Rows of (text, item, rough first word in the text), one or more per shared key."""
        longest = int(np.diff(offsets).max(initial=0)) + 1
        short = [w for w in self.windows if WINDOWS[w] <= EVERY_WORD]
        codes = [np.empty(0, np.int64)]
        for stride, windows, lengths in ((1, short, self.lengths), (STRIDE, self.windows[len(short) :], [])):
            if not windows and not lengths:
                continue
            first = [np.arange(a, b, stride) for a, b in zip(offsets[:-1], offsets[1:])]
            text = np.repeat(np.arange(len(first)), [len(f) for f in first])
            first = np.concatenate(first)
            for at in range(0, len(first), BLOCK_STARTS):
                starts, texts = first[at : at + BLOCK_STARTS], text[at : at + BLOCK_STARTS]
                ends = offsets[1:][texts]
                keys = [whole_keys(words, starts, ends, n) for n in lengths]
                if windows:
                    keys.append(embedding_keys(words, starts, ends, windows).ravel())
                place, item, shift = self._met(np.concatenate(keys), len(starts))
                start = np.maximum(0, starts[place] - offsets[texts[place]] - shift) // STRIDE
                codes.append(np.unique((texts[place] * len(self.ids) + item) * longest + start))
        code = np.unique(np.concatenate(codes))
        pair, start = np.divmod(code, longest)
        text, item = np.divmod(pair, len(self.ids))
        likely = np.zeros(len(code), bool)
        for i in np.unique(item):
            own = np.flatnonzero(item == i)
            likely[own] = self._enough_words(i, words, offsets[text[own]] + start[own] * STRIDE, offsets[text[own] + 1])
        return np.column_stack([text, item, start * STRIDE])[likely]

    def _met(self, keys: np.ndarray, starts: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(start, item, word of the item) wherever one of ``keys``, in rows of ``starts``, is an item's."""
        maybe = np.flatnonzero(self.seen[keys >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(self.keys, keys[maybe], side) for side in ("left", "right"))
        place, low, many = maybe[high > low] % starts, low[high > low], (high - low)[high > low]
        owner = np.repeat(low, many) + np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
        return np.repeat(place, many), self.owners[owner, 0], self.owners[owner, 1]

    def _enough_words(self, item: int, words: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Whether so many of the words near each start are the item's that it may be there."""
        most = self.most_edits(item)
        at = starts[:, None] + np.arange(-most - STRIDE, len(self.words[item]) + most + 2 * STRIDE)
        own = np.zeros(1 << 16, bool)
        own[self.words[item] >> np.uint64(48)] = True
        near = own[words[np.clip(at, 0, len(words) - 1)] >> np.uint64(48)] & (at < ends[:, None]) & (at >= 0)
        return near.sum(axis=1) >= len(self.words[item]) - most

    def most_edits(self, item: int) -> int:
        return int((1 - self.similarity) * len(self.words[item]) + 1e-9)


def _matcher(index):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items = index.value
        for batch in batches:
            best: dict[tuple[int, int], tuple[int, int]] = {}
            for first, words, offsets in hashed_words(batch.column(1).to_pylist(), PLAIN):
                for text, i, start in items.hits(words, offsets).tolist():
                    item, own = items.words[i], words[offsets[text] : offsets[text + 1]]
                    most = items.most_edits(i)
                    known = best.get((first + text, i))
                    if known and known[0] == 0:
                        continue
                    low = max(0, start - most - STRIDE)
                    edits, end = closest_passage(item.tolist(), own[low : start + len(item) + most + 2 * STRIDE].tolist())
                    if edits <= most and (not known or edits < known[0]):
                        best[first + text, i] = edits, low + end
            rows = list(best)
            yield pa.RecordBatch.from_pydict({
                "_id": batch.column(0).take(pa.array([r for r, _ in rows], pa.int64())),
                "item": pa.array([i for _, i in rows], pa.int64()),
                "edits": pa.array([best[r][0] for r in rows], pa.int64()),
                "item_words": pa.array([len(items.words[i]) for _, i in rows], pa.int64()),
                "end_word": pa.array([best[r][1] for r in rows], pa.int64())})

    return run


def benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    item_id_column: str = "item_id",
    item_text_column: str = "text",
    similarity: float = SIMILARITY,
) -> DataFrame:
    """One row per document and benchmark item that it holds, word for word or edited.

    Columns: both ids, ``edits`` (words inserted, deleted or replaced), ``item_words`` and
    ``end_word`` (the document's word after the passage). At most 1 - ``similarity`` of the
    item's words may be edited; items of under eight words must occur word for word. These
    occur in ordinary prose too, so a caller who drops documents may want to look at
    ``item_words``. Case and punctuation don't count. Missing texts and items without words
    match nothing. Of equally close places in a long text one is given. Repeated rows of
    documents or items are matched as often as they occur.
    """
    spark = docs.sparkSession
    kind = docs.schema[id_column].dataType.simpleString()
    item_type = benchmark.schema[item_id_column].dataType
    texts = docs.where(F.col(text_column).isNotNull()).select(
        F.col(id_column).alias("_id"), F.lower(text_column).cast("binary").alias("_text"))
    rows = benchmark.where(F.col(item_text_column).isNotNull()).select(
        F.col(item_id_column), F.lower(item_text_column).cast("binary")).toLocalIterator()
    found, more = None, True
    while more:
        block = [row for _, row in zip(range(BLOCK_ITEMS), rows)]
        more = len(block) == BLOCK_ITEMS
        if found is not None and not block:
            break
        ids = [row[0] for row in block]
        index = spark.sparkContext.broadcast(ItemIndex(ids, [bytes(row[1]) for row in block], similarity))
        matches = texts.mapInArrow(
            _matcher(index), f"_id {kind}, item long, edits long, item_words long, end_word long")
        names = spark.createDataFrame(list(enumerate(ids)), f"item long, _item {item_type.simpleString()}")
        matches = matches.join(names, "item").select(
            F.col("_id").alias(id_column), F.col("_item").alias(item_id_column), "edits", "item_words", "end_word")
        found = matches if found is None else found.unionByName(matches)
    return found
