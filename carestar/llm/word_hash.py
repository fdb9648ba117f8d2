"""Vectorised word hashing: one 64-bit hash for every word of many texts at once.

A polynomial prefix sum over the bytes gives the hash of any byte range in constant
time, so words are hashed without a Python loop over words. Texts are worked through in
blocks of about one megabyte, which bounds the memory of a task whatever a text's length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

BLOCK_BYTES = 1 << 20
_BASE = 0x9E3779B97F4A7C15 | 1
_ASCII_SPACE = b" \t\n\x0b\x0c\r"


def split_table(separators: bytes) -> bytes:
    """A byte table that lower-cases A-Z and turns each separator into a space."""
    table = bytearray(range(256))
    for upper in range(65, 91):
        table[upper] = upper + 32
    for b in separators:
        table[b] = 32
    return bytes(table)


# Words are runs of anything but ASCII white space.
SPACED = split_table(_ASCII_SPACE)
# Words are runs of ASCII letters and digits and of non-ASCII characters.
PLAIN = split_table(bytes(b for b in range(128) if not chr(b).isalnum()))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.ones(n, np.uint64)
    out[1:] = base
    return np.multiply.accumulate(out)


class _Tables:
    """Powers of the base and of its inverse, made once per Python process."""

    size = 0
    up = down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > cls.size:
            cls.up, cls.down = _powers(_BASE, n), _powers(pow(_BASE, -1, 1 << 64), n)
            cls.size = n
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the entropy of 64-bit values over all bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _hash_block(data: bytes, prefix: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Hashes and start positions of the words of one translated block."""
    raw = np.frombuffer(data, np.uint8)
    edge = np.diff((raw != 32).astype(np.int8), prepend=0, append=0)
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    if not len(start):
        return np.empty(0, np.uint64), start
    up, down = _Tables.upto(max(len(raw), BLOCK_BYTES))
    sums = np.empty(len(raw) + 1, np.uint64)
    sums[0] = 0
    np.cumsum((raw.astype(np.uint64) + np.uint64(1)) * up[: len(raw)], out=sums[1:])
    if prefix is not None:
        end = np.minimum(end, start + prefix)
    return mix((sums[end] - sums[start]) * down[start]), start


def _pieces(data: bytes) -> Iterator[bytes]:
    """Cut a long translated text at spaces into pieces of about one block."""
    at = 0
    while len(data) - at > BLOCK_BYTES:
        cut = data.rfind(b" ", at, at + BLOCK_BYTES)
        cut = cut if cut > at else data.find(b" ", at + BLOCK_BYTES)
        if cut < 0:
            break
        yield data[at:cut]
        at = cut
    yield data[at:]


def hashed_words(
    texts: list[bytes | None], table: bytes = SPACED, prefix: int | None = None
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (index of first text, word hashes, offsets) for successive runs of texts.

    Text ``first + i`` of a run owns the hashes ``offsets[i]:offsets[i + 1]``; a missing
    text has none. With ``prefix`` only so many leading bytes of each word are hashed.
    """
    first, block, used = 0, [], 0
    for i, text in enumerate([*texts, None]):
        data = (text or b"").translate(table)
        last = i == len(texts)
        if block and (last or used + len(data) > BLOCK_BYTES):
            starts = np.cumsum([0] + [len(b) + 1 for b in block])
            hashes, at = _hash_block(b" ".join(block), prefix)
            yield first, hashes, np.searchsorted(at, starts)
            first, block, used = i, [], 0
        if last:
            return
        if len(data) > BLOCK_BYTES:
            hashes = np.concatenate([_hash_block(p, prefix)[0] for p in _pieces(data)])
            yield i, hashes, np.array([0, len(hashes)])
            first = i + 1
        else:
            block.append(data)
            used += len(data) + 1
