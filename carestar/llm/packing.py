"""Packing tokenised documents into training windows by best-fit decreasing.

A document longer than a window is first cut into full windows. What is left of every
document goes, longest first, into the open window with the least room that still takes
it; a segment tree over the remaining room finds that window. Packing runs inside the
scan's own tasks, block by block, so no token is ever shuffled.
"""

from __future__ import annotations

import base64
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RANKS_FILE = "byte_bpe_50k.tiktoken"
END_OF_TEXT = 1
# The vocabulary's one special token: its text is one id wherever it stands.
SPECIAL_TEXT, SPECIAL_ID = "<|endoftext|>", 50256
BLOCK_TOKENS = 1 << 23
CACHED_WORDS = 400_000
# Byte-level BPE splits a text by this pattern before it merges bytes.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Unicode white space, as the split pattern's \s has it.
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_CHUNK = re.compile(rf" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")


class WordIds(dict):
    """Token ids (little-endian unsigned 32-bit) of text chunks, worked out on first use.

    Byte-level BPE never merges over the start of a space-led word, so a text's ids are
    those of its chunks in a row. The cache starts anew when it is full.
    """

    def __init__(self, ranks: dict[bytes, int]):
        import tiktoken

        super().__init__()
        self._encode = tiktoken.Encoding(
            "ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}).encode_ordinary

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = np.array(self._encode(chunk), "<u4").tobytes()
        if len(chunk) <= 64:
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> bytes:
        special = np.array([SPECIAL_ID], "<u4").tobytes()
        return special.join(b"".join(map(self.__getitem__, _CHUNK.findall(part))) for part in text.split(SPECIAL_TEXT))


def read_ranks(path: str) -> dict[bytes, int]:
    """Ranks file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class OpenWindows:
    """Open windows by remaining room, in a segment tree over the amounts of room."""

    def __init__(self, size: int):
        self._leaves = 1 << size.bit_length()
        self._count = [0] * (2 * self._leaves)
        self._windows: list[list[int]] = [[] for _ in range(size + 1)]

    def _add(self, room: int, change: int) -> None:
        node = self._leaves + room
        while node:
            self._count[node] += change
            node >>= 1

    def put(self, window: int, room: int) -> None:
        self._windows[room].append(window)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Remove and return (window, room) of the tightest window with that much room."""
        node = self._leaves + length
        if not self._count[node]:
            while node > 1 and (node & 1 or not self._count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self._leaves:
                node = 2 * node if self._count[2 * node] else 2 * node + 1
        room = node - self._leaves
        self._add(room, -1)
        return self._windows[room].pop(), room


def best_fit_decreasing(lengths: list[int], size: int) -> tuple[list[int], list[int], int]:
    """Window and offset of each piece, and the number of windows."""
    windows, offsets, opened = [0] * len(lengths), [0] * len(lengths), 0
    free = OpenWindows(size)
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        found = free.take(lengths[i])
        if found is None:
            found = opened, size
            opened += 1
        window, room = found
        windows[i], offsets[i] = window, size - room
        if room > lengths[i]:
            free.put(window, room - lengths[i])
    return windows, offsets, opened


def _packer(size: int, end_id: int, ranks_name: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = WordIds(read_ranks(SparkFiles.get(ranks_name)))
        end, first = np.array([end_id], "<u4").tobytes(), TaskContext.get().partitionId() << 33
        keys, starts, ids, totals, held = [], [], [], [], 0

        def packed(name: str, kind: pa.DataType) -> tuple[int, pa.RecordBatch]:
            lengths = [len(p) // 4 for p in ids]
            windows, offsets, opened = best_fit_decreasing(lengths, size)
            return opened, pa.RecordBatch.from_pydict({
                name: pa.array(keys, kind), "start": pa.array(starts, pa.int64()),
                "length": pa.array(lengths, pa.int64()), "ids": pa.array(ids, pa.binary()),
                "doc_tokens": pa.array(totals, pa.int64()),
                "sequence_id": pa.array(np.array(windows, np.int64) + first),
                "offset": pa.array(offsets, pa.int64())})

        field = None
        for batch in batches:
            field = batch.schema.field(0)
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                tokens = words.encode(text) + end
                for at in range(0, len(tokens), 4 * size):
                    keys.append(key)
                    starts.append(at // 4)
                    ids.append(tokens[at : at + 4 * size])
                    totals.append(len(tokens) // 4)
                held += len(tokens) // 4
                if held >= BLOCK_TOKENS:
                    opened, out = packed(field.name, field.type)
                    yield out
                    first, held = first + opened, 0
                    keys, starts, ids, totals = [], [], [], []
        if keys:
            yield packed(field.name, field.type)[1]

    return run


def pack_documents(
    docs: DataFrame,
    tokenizer_dir: str | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
    size: int = 2048,
    end_id: int = END_OF_TEXT,
) -> DataFrame:
    """Pieces of tokenised documents, each with its place in a training window.

    Columns: the id, ``start`` (tokens of the document before the piece), ``length``,
    ``ids`` (little-endian unsigned 32-bit token ids), ``doc_tokens``, ``sequence_id`` and
    ``offset``. Every document ends with ``end_id``; a missing or empty text is that id
    alone. Repeated rows are packed as often as they occur; a missing id stays missing.
    ``tokenizer_dir`` defaults to the environment variable TOKENIZER_DIR.
    """
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs.sparkSession.sparkContext.addFile(os.path.join(folder, RANKS_FILE))
    kind = docs.schema[id_column].dataType.simpleString()
    texts = docs.select(F.col(id_column), F.coalesce(F.col(text_column), F.lit("")).alias("_text"))
    return texts.mapInArrow(
        _packer(size, end_id, RANKS_FILE),
        f"`{id_column}` {kind}, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")
