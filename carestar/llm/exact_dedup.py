"""Exact de-duplication by composable polynomial fingerprints.

White space is removed first. A text is cut into chunks that are hashed apart from each
other; a chunk's hash is shifted by the number of bytes after it, so that the sum of the
shifted hashes is the hash of the whole text, in whatever order the chunks are done.
Texts with equal fingerprints are then compared chunk by chunk with the text that would
stay. A text that differs from it goes into another round with its own kind, so equality
never rests on a hash.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carestar.session import stager

CHUNK_BYTES = 1 << 16
# Two prime moduli under 2^31: products of residues fit in 64 bits.
MODULI = (2147483647, 2147483629)
BASE = 1_000_003
_WHITE_SPACE = " \t\n\x0b\x0c\r"


def _powers(modulus: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    filled = 1
    while filled < n:
        step = min(filled, n - filled)
        out[filled : filled + step] = out[:step] * np.uint64(pow(BASE, filled, modulus)) % np.uint64(modulus)
        filled += step
    return out


def chunk_hash(chunk: bytes, powers: np.ndarray, modulus: int) -> int:
    """Polynomial hash of one chunk; its last byte has power 0."""
    values = np.frombuffer(chunk, np.uint8).astype(np.uint64) + np.uint64(1)
    # At most 2^16 terms under 2^40: the sum can't overflow.
    return int((values * powers[: len(chunk)][::-1]).sum() % np.uint64(modulus))


def _shifted_hashes(moduli: tuple[int, int]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = [_powers(m, CHUNK_BYTES) for m in moduli]
        for batch in batches:
            chunks, after = batch.column("_chunk").to_pylist(), batch.column("_after").to_pylist()
            rest = batch.drop_columns(["_chunk", "_after"])
            hashes = [
                pa.array([chunk_hash(c, powers, m) * pow(BASE, a, m) % m for c, a in zip(chunks, after)], pa.int64())
                for m, powers in zip(moduli, tables)
            ]
            yield pa.RecordBatch.from_arrays([*rest.columns, *hashes], names=[*rest.schema.names, "_h0", "_h1"])

    return run


def _chunks(texts: DataFrame) -> DataFrame:
    """Every text's chunks with their positions; an empty text has one empty chunk."""
    size = F.octet_length("_norm")
    return texts.select(
        "*",
        F.posexplode(F.transform(
            F.sequence(F.lit(0), F.greatest(size - 1, F.lit(0)), F.lit(CHUNK_BYTES)),
            lambda at: F.substring("_norm", at + 1, F.lit(CHUNK_BYTES)),
        )).alias("_part", "_chunk"),
    )


def _normalised(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = F.coalesce(F.col(text_column), F.lit(""))
    return docs.select(
        F.col(id_column).alias("_id"),
        F.char_length(text).alias("_n"),
        F.translate(text, _WHITE_SPACE, "").cast("binary").alias("_norm"),
    )


def fingerprints(docs: DataFrame, id_column: str, text_column: str, moduli: tuple[int, int] = MODULI) -> DataFrame:
    """(_id, _n, _size, _sha, _f0, _f1) per row: code points, normalised bytes, digests."""
    rows = _normalised(docs, id_column, text_column).select(
        F.monotonically_increasing_id().alias("_row"), "*",
        F.octet_length("_norm").alias("_size"), F.sha2("_norm", 256).alias("_sha"))
    chunks = _chunks(rows).select(
        "_row", "_id", "_n", "_size", F.when(F.col("_part") == 0, F.col("_sha")).alias("_sha"), "_chunk",
        (F.col("_size") - F.col("_part") * CHUNK_BYTES - F.octet_length("_chunk")).alias("_after"))
    kind = chunks.schema["_id"].dataType.simpleString()
    hashed = chunks.mapInArrow(
        _shifted_hashes(moduli),
        f"_row long, _id {kind}, _n int, _size int, _sha string, _h0 long, _h1 long")
    return hashed.groupBy("_row").agg(
        F.max("_id").alias("_id"), F.max("_n").alias("_n"), F.max("_size").alias("_size"),
        F.max("_sha").alias("_sha"),
        (F.sum("_h0") % moduli[0]).alias("_f0"), (F.sum("_h1") % moduli[1]).alias("_f1"))


def _differing(docs: DataFrame, claimed: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """(_id, _sha) of the ``claimed`` rows whose text isn't that of the row that stays."""
    kept = claimed.select(F.col("_keep").alias("_id"), F.col("_keep_sha").alias("_sha"), "_keep", "_keep_sha")
    wanted = claimed.select("_id", "_sha", "_keep", "_keep_sha").union(kept).distinct()
    texts = docs.select(F.col(id_column).alias("_id"), F.col(text_column).alias("_text")).join(
        wanted.select("_id").distinct().hint("merge"), "_id")
    texts = _normalised(texts, "_id", "_text").withColumn("_sha", F.sha2("_norm", 256)).join(wanted, ["_id", "_sha"])
    chunks = _chunks(texts).select("_id", "_sha", "_keep", "_keep_sha", "_part", "_chunk")
    stays = (F.col("_id") == F.col("_keep")) & (F.col("_sha") == F.col("_keep_sha"))
    key = ["_keep", "_keep_sha", "_part"]
    other = chunks.where(stays).select(*key, F.col("_chunk").alias("_other"))
    return chunks.where(~stays).join(other, key).where(F.col("_chunk") != F.col("_other")).select(
        "_id", "_sha").distinct()


def exact_duplicates(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", moduli: tuple[int, int] = MODULI
) -> DataFrame:
    """One row per document: which row of its group of equal texts stays.

    Columns: the id, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` (of the text
    without white space). Of equal texts the one with most code points, then the smallest
    id, stays. A missing text counts as empty. Repeated rows are rows of one group with one
    ``keep_id``. A row without an id stays only where its whole group has none.
    """
    stage = stager(docs.sparkSession, "exact-duplicates")
    prints = stage(fingerprints(docs, id_column, text_column, moduli))
    rest, settled = prints, []
    print_key = ["_size", "_f0", "_f1"]
    while True:
        best = F.min(F.struct(
            (-F.col("_n")).alias("n"), F.col("_id").isNull().alias("none"), F.col("_id").alias("id"), F.col("_sha").alias("sha")))
        groups = rest.groupBy(*print_key).agg(best.alias("_best"), F.count("*").alias("_many"))
        named = rest.join(groups, print_key).select("*", F.col("_best.id").alias("_keep"), F.col("_best.sha").alias("_keep_sha"))
        unequal = stage(_differing(
            docs, named.where((F.col("_many") > 1) & (F.col("_id") != F.col("_keep"))), id_column, text_column))
        if unequal.isEmpty():
            settled.append(named.select("_id", "_keep", "_sha"))
            break
        settled.append(named.join(unequal, ["_id", "_sha"], "left_anti").select("_id", "_keep", "_sha"))
        rest = stage(rest.join(unequal, ["_id", "_sha"], "left_semi"))
    found = settled[0]
    for more in settled[1:]:
        found = found.unionByName(more)
    sizes = found.groupBy("_sha", "_keep").agg(F.count("*").alias("group_size")).select(
        F.col("_sha").alias("_s"), F.col("_keep").alias("_k"), "group_size")
    return found.join(sizes, (F.col("_sha") == F.col("_s")) & F.col("_keep").eqNullSafe(F.col("_k"))).select(
        F.col("_id").alias(id_column), F.col("_keep").alias("keep_id"), "group_size",
        F.col("_id").eqNullSafe(F.col("_keep")).alias("kept"), F.col("_sha").alias("text_sha256"))
