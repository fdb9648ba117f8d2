"""Near-duplicate groups by MinHash and an LSH forest.

Texts become sets of word shingles. Texts with one and the same set are one class, and
only one text of each class goes on. Its MinHash signature is sorted in several orders,
the trees of the forest. Texts that share a prefix in an order are neighbours. A sketch of
each set tells how alike neighbours are, and likely pairs are confirmed on the full sets.

A first search takes each text's closest neighbours. In a crowded region of an order it
looks for them among texts with a longer common prefix, and links every text with one that
stands for those like it, whatever their prefixes. A second search takes every pair of
neighbours that the first left in different groups, so nothing that the regions hold goes
untested, and no group's pairs are listed in full.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.llm.word_hash import SPACED, hashed_words, mix
from carestar.operators.graph import linked_components
from carestar.session import stager

HASHES = 64
TREES = 16
LONGEST = 32  # signature values that an order sorts by
DEPTH = 4  # common values that make two texts neighbours in an order
CROWDED = 512  # texts in a region beyond which the closest ones have a longer common prefix
CLOSEST = 3
BINS = 512  # places of a sketch, four bits each
# A sketch's estimate may fall short of the true similarity by this much, over three deviations.
SLACK = 0.06
_SEEDS = np.random.default_rng(20_11).integers(1, 1 << 63, HASHES, np.uint64) | np.uint64(1)


def _orders() -> np.ndarray:
    """Signature positions by tree: each order starts with values of its own."""
    rng = np.random.default_rng(7)
    own = [np.arange(t * DEPTH, (t + 1) * DEPTH) for t in range(TREES)]
    return np.array([np.r_[o, rng.permutation(np.setdiff1d(np.arange(HASHES), o))][:LONGEST] for o in own])


ORDERS = _orders()


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of runs of ``size`` words; fewer words are one run."""
    if not len(words):
        return words
    runs = max(1, len(words) - size + 1)
    h = np.full(runs, min(size, len(words)), np.uint64)
    for i in range(min(size, len(words))):
        h = (h ^ words[i : i + runs]) * np.uint64(0x9E3779B97F4A7C15)
        h ^= h >> np.uint64(31)
    return np.unique(mix(h))


def signature(shingles: np.ndarray) -> bytes:
    """MinHash values of a set, 16 bits each, high byte first."""
    least = np.full(HASHES, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(shingles), 4096):
        least = np.minimum(least, np.multiply.outer(shingles[at : at + 4096], _SEEDS).min(axis=0))
    return (mix(least) >> np.uint64(48)).astype(">u2").tobytes()


def sketch(shingles: np.ndarray) -> bytes:
    """Four bits of the least hash in each range of hashes, as four planes; 0 is an empty range.

    ``shingles`` are sorted, so the cost doesn't depend on the number of ranges.
    """
    ranges = (shingles >> np.uint64(64 - BINS.bit_length() + 1)).astype(np.int64)
    first = np.flatnonzero(np.diff(ranges, prepend=-1))
    values = np.zeros(BINS, np.uint8)
    values[ranges[first]] = 1 + shingles[first] % np.uint64(15)
    return np.packbits([values >> plane & 1 for plane in range(4)], axis=1).tobytes()


def likeness(sketches: np.ndarray, one: np.ndarray) -> np.ndarray:
    """Estimated similarity of each set to one set, from their sketches as 64-bit words."""
    apart, used = sketches ^ one, sketches | one
    apart, used = (p[:, 0] | p[:, 1] | p[:, 2] | p[:, 3] for p in (apart, used))
    equal = 1 - np.bitwise_count(apart).sum(axis=1) / np.bitwise_count(used).sum(axis=1)
    return (equal - 1 / 15) * 15 / 14  # unequal hashes have equal bits once in 15 times


def _text_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    for _, words, offsets in hashed_words(texts.to_pylist(), SPACED):
        for a, b in zip(offsets[:-1], offsets[1:]):
            yield shingle_set(words[a:b], size)


def _marker(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, digests, signatures, sketches = [], [], [], []
            for s in _text_sets(batch.column(1), size):
                sizes.append(len(s))
                digests.append(hashlib.blake2b(s.tobytes(), digest_size=16).digest() if len(s) else None)
                signatures.append(signature(s) if len(s) else None)
                sketches.append(sketch(s) if len(s) else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(signatures, pa.binary()), pa.array(sketches, pa.binary())],
                names=["_id", "_n", "_digest", "_signature", "_sketch"])

    return run


def _full_sets(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = pa.array([s.tobytes() for s in _text_sets(batch.column(1), size)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), sets], names=["_id", "_set"])

    return run


def _placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per text and tree: the signature in the tree's order, then the sketch."""
    for batch in batches:
        trees = batch.column("_trees").to_pylist()
        row = np.repeat(np.arange(len(trees)), [len(t) for t in trees])
        tree = np.array([t for of_text in trees for t in of_text], np.int32)
        values = np.frombuffer(b"".join(batch.column("_signature").to_pylist()), ">u2").reshape(-1, HASHES)
        ordered = np.take_along_axis(values[row], ORDERS[tree], axis=1)
        sketches = batch.column("_sketch").to_pylist()
        rows = batch.select(["_id", "_n", "_group"]).take(pa.array(row))
        yield pa.RecordBatch.from_arrays(
            [*rows.columns, pa.array(tree),
             pa.array([o.tobytes() + sketches[r] for o, r in zip(ordered, row)], pa.binary())],
            names=["_id", "_n", "_group", "_tree", "_order"])


def _regions(values: np.ndarray, low: int, high: int, depth: int) -> Iterator[tuple[int, int]]:
    """Ranges of sorted signatures with a common prefix, longer where it is crowded."""
    if high - low <= CROWDED:
        if high - low > 1:
            yield low, high
        return
    if depth == values.shape[1]:  # equal signatures and sketches: ranges that overlap by one keep them linked
        for at in range(low, high - 1, CROWDED - 1):
            yield at, min(high, at + CROWDED)
        return
    cuts = low + 1 + np.flatnonzero(np.diff(values[low:high, depth]))
    for a, b in zip([low, *cuts], [*cuts, high]):
        yield from _regions(values, a, b, depth + 1)


def _likely(sketches: np.ndarray, sizes: np.ndarray, one: np.ndarray, size: int, least: float) -> np.ndarray:
    """Which sets may be linked with one set of ``size``."""
    fits = np.minimum(sizes, size) >= (least + SLACK) * np.maximum(sizes, size) - 1e-9
    return fits & (likeness(sketches, one) >= least)


def _stars(sketches: np.ndarray, sizes: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links of every text with the first one that stands for texts like it."""
    rest = np.arange(len(sizes))
    while len(rest) > 1:
        near = _likely(sketches[1:], sizes[1:], sketches[0], sizes[0], least)
        if near.any():
            yield np.full(near.sum(), rest[0]), rest[1:][near]
            rest, sketches, sizes = rest[1:][~near], sketches[1:][~near], sizes[1:][~near]
        else:
            rest, sketches, sizes = rest[1:], sketches[1:], sizes[1:]


def _between(sketches: np.ndarray, sizes: np.ndarray, groups: np.ndarray, least: float
             ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """All likely links between groups; the largest group comes last and is compared with nothing more."""
    _, group, many = np.unique(groups, return_inverse=True, return_counts=True)
    order = np.lexsort((group, many[group]))
    sketches, sizes, group = sketches[order], sizes[order], group[order]
    ends = np.append(1 + np.flatnonzero(np.diff(group)), len(group))
    for start, end in zip([0, *ends], ends[:-1]):
        for i in range(start, end):
            found = end + np.flatnonzero(_likely(sketches[end:], sizes[end:], sketches[i], sizes[i], least))
            if len(found):
                yield np.full(len(found), order[i]), order[found]


def _neighbours(values, sizes, groups, least: float, closest: int | None) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Positions of likely links in one sorted run of signatures with sketches."""
    sketches = np.ascontiguousarray(values[:, LONGEST:]).view(np.uint64).reshape(len(values), 4, -1)
    cuts = 1 + np.flatnonzero((values[1:, :DEPTH] != values[:-1, :DEPTH]).any(axis=1))
    for start, end in zip([0, *cuts], [*cuts, len(values)]):
        if end - start > CROWDED:
            whole = sketches[start:end], sizes[start:end]
            for left, right in _between(*whole, groups[start:end], least) if closest is None else _stars(*whole, least):
                yield start + left, start + right
            if closest is None:
                continue
        for low, high in _regions(values, start, end, DEPTH) if end - start > 1 else ():
            own, n, group = sketches[low:high], sizes[low:high], groups[low:high]
            for i in range(len(own) - 1) if closest is None or len(own) <= closest + 1 else range(len(own)):
                others = slice(0 if closest is not None and len(own) > closest + 1 else i + 1, None)
                alike = likeness(own[others], own[i])
                fits = np.minimum(n[others], n[i]) >= (least + SLACK) * np.maximum(n[others], n[i]) - 1e-9
                found = np.flatnonzero((alike >= least) & fits & (group[others] != group[i]))
                if closest is not None and len(found) > closest:
                    found = found[np.argsort(-alike[found], kind="stable")[:closest]]
                if len(found):
                    yield np.full(len(found), low + i), low + found + (others.start or 0)


def _candidates(least: float, closest: int | None):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None

        def pairs(table: pa.Table) -> pa.RecordBatch:
            values = np.frombuffer(b"".join(table["_order"].to_pylist()), np.uint16).reshape(len(table), -1)
            ids = table["_id"].combine_chunks()
            sizes, groups = table["_n"].to_numpy(), np.unique(table["_group"].to_pandas(), return_inverse=True)[1]
            found = [*_neighbours(values, sizes, groups, least, closest)]
            left = np.concatenate([f[0] for f in found]) if found else np.empty(0, np.int64)
            right = np.concatenate([f[1] for f in found]) if found else np.empty(0, np.int64)
            return pa.RecordBatch.from_arrays([ids.take(pa.array(left)), ids.take(pa.array(right))], names=["_a", "_b"])

        for batch in batches:
            table = pa.Table.from_batches([batch])
            table = pa.concat_tables([held, table]) if held is not None else table
            # The last region may go on in the next batch.
            region = np.array([o[: 2 * DEPTH] for o in table["_order"].to_pylist()])
            tail = np.flatnonzero((region != region[-1]) | (table["_tree"].to_numpy() != table["_tree"][-1].as_py()))
            cut = tail[-1] + 1 if len(tail) else 0
            held = table.slice(cut)
            if cut:
                yield pairs(table.slice(0, cut))
        if held is not None and len(held):
            yield pairs(held)

    return run


def _confirmed(percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for a, b in zip(batch.column("_set").to_pylist(), batch.column("_other").to_pylist()):
                a, b = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
                common = len(np.intersect1d(a, b, assume_unique=True))
                keep.append(100 * common >= percent * (len(a) + len(b) - common))
            yield batch.select(["_a", "_b"]).filter(pa.array(keep, pa.bool_()))

    return run


def near_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    shingle: int = 5,
    percent: int = 80,
) -> DataFrame:
    """One row per document with its group of near duplicates.

    Columns: the id, ``n_shingles``, ``component_id`` (smallest id reachable over links) and
    ``kept`` (the id is the component's). Two documents are linked where the common
    shingles are at least ``percent`` per cent of all their shingles. Empty and missing
    texts link with nothing. Repeated rows get equal results. A row without an id is in the
    group of its text, but stays only where no row of equal shingles has an id.
    """
    stage = stager(docs.sparkSession, "near-duplicates")
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).cast("binary").alias("_text"))
    marks = stage(texts.mapInArrow(
        _marker(shingle), f"_id {kind}, _n long, _digest binary, _signature binary, _sketch binary"))
    classes = marks.where("_id is not null and _digest is not null").groupBy("_digest").agg(
        F.min("_id").alias("_id"), F.first("_n").alias("_n"), F.first("_signature").alias("_signature"),
        F.first("_sketch").alias("_sketch"))
    classes = stage(classes)

    prefix = F.array(*[F.substring("_signature", 2 * DEPTH * t + 1, 2 * DEPTH) for t in range(TREES)])
    keys = classes.select("_id", F.posexplode(prefix).alias("_tree", "_prefix"))
    shared = keys.groupBy("_tree", "_prefix").agg(F.count("*").alias("_many")).where("_many > 1")
    trees = keys.join(shared, ["_tree", "_prefix"]).groupBy("_id").agg(F.collect_list("_tree").alias("_trees"))
    forest = stage(classes.join(trees, "_id").select("_id", "_n", "_trees", "_signature", "_sketch"))

    # Merge joins at every size: texts and sets are too large to send to all executors, and
    # the ids they are joined with grow with the input.
    sets = stage(texts.join(forest.select("_id").hint("merge"), "_id").dropDuplicates(["_id"]).mapInArrow(
        _full_sets(shingle), f"_id {kind}, _set binary"))

    def linked(groups: DataFrame | None, closest: int | None, tested: DataFrame | None) -> tuple[DataFrame, DataFrame]:
        rows = forest.withColumn("_group", F.col("_id"))
        if groups is not None:
            rows = forest.join(groups, forest["_id"] == groups["node"], "left").select(
                *forest.columns, F.coalesce("component", "_id").alias("_group"))
        rows = rows.mapInArrow(_placed, f"_id {kind}, _n long, _group {kind}, _tree int, _order binary")
        rows = rows.repartitionByRange("_tree", "_order").sortWithinPartitions("_tree", "_order")
        pairs = rows.mapInArrow(_candidates(percent / 100 - SLACK, closest), f"_a {kind}, _b {kind}")
        pairs = pairs.select(F.least("_a", "_b").alias("_a"), F.greatest("_a", "_b").alias("_b")).distinct()
        if tested is not None:
            pairs = pairs.join(tested, ["_a", "_b"], "left_anti")
        pairs = stage(pairs)
        both = pairs.join(sets.withColumnRenamed("_id", "_a").hint("merge"), "_a").join(
            sets.select(F.col("_id").alias("_b"), F.col("_set").alias("_other")).hint("merge"), "_b")
        return pairs, stage(both.mapInArrow(_confirmed(percent), f"_a {kind}, _b {kind}"))

    tested, links = linked(None, CLOSEST, None)
    groups = linked_components(links, stage)
    _, more = linked(groups, None, tested)
    if not more.isEmpty():
        groups = linked_components(links.union(more), stage)

    known = classes.select("_digest", F.col("_id").alias("_class"))
    known = known.join(groups, known["_class"] == groups["node"], "left").select(
        "_digest", F.coalesce("component", "_class").alias("_component"))
    found = marks.join(known, "_digest", "left").select(
        F.col("_id").alias(id_column), F.col("_n").alias("n_shingles"),
        F.coalesce("_component", "_id").alias("component_id"))
    return found.withColumn("kept", F.col(id_column).eqNullSafe(F.col("component_id")))
