"""Secret scan that also looks inside encoded text.

Every text is searched for assignments, access keys and long hexadecimal runs. Then a
worklist unwraps what is percent-encoded, escaped as Unicode, base64 or compressed, and
searches each layer in turn, until no new layer appears. A layer seen before at the same
place is skipped, so encodings that lead back to themselves end. Each decoded character
remembers the stretch of the original text that it came from.
"""

from __future__ import annotations

import base64
import binascii
import bz2
import lzma
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN, ACCESS, HEX = KINDS = ("assign", "access", "hex")
LEAST_VALUE = 8
# Decompressed bytes that are searched at a time; a longer stream goes on in further layers.
LAYER_BYTES = 1 << 22
_OVERLAP = 1 << 12

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
_HEX = re.compile(r"[0-9a-f]{32,}")
_WORDS = ("passw", "secret", "token", "api")

_PERCENT = re.compile(r"(?:%[0-9A-Fa-f]{2})+")
_ESCAPE = re.compile(r"(?:\\u[0-9A-Fa-f]{4}|\\x[0-9A-Fa-f]{2})+")
_BASE64 = re.compile(r"[A-Za-z0-9+/_-]{16,}={0,2}")
_OPENERS = {b"\x1f\x8b": lambda: zlib.decompressobj(31), b"\x78": zlib.decompressobj,
            b"BZh": bz2.BZ2Decompressor, b"\xfd7zXZ": lzma.LZMADecompressor}

Span = tuple[int, int, int]  # start, end, position of the kind in KINDS


def plain_secrets(text: str) -> list[Span]:
    """Secrets that stand in the text itself, in order."""
    found = []
    low = text.lower()
    if any(w in low for w in _WORDS):
        found += [(m.start(), m.end(), 0) for m in _ASSIGN.finditer(text) if len(m[2]) >= LEAST_VALUE]
    if "AKIA" in text:
        found += [(m.start(), m.end(), 1) for m in _ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in _HEX.finditer(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


class Layer:
    """A text with the original stretch (start, end) of each of its characters."""

    def __init__(self, text: str, starts, ends):
        self.text, self.starts, self.ends = text, starts, ends

    def span(self, start: int, end: int) -> tuple[int, int]:
        return self.starts[start], self.ends[end - 1]

    def part(self, text: str, start: int, end: int) -> Layer:
        """Text decoded from a stretch as a whole."""
        a, b = self.span(start, end)
        return Layer(text, [a] * len(text), [b] * len(text))


def _replaced(layer: Layer, pattern: re.Pattern, decode) -> Layer | None:
    """The layer's whole text with every match decoded in place."""
    parts, starts, ends, at = [], [], [], 0
    for m in pattern.finditer(layer.text):
        text = decode(m[0])
        a, b = layer.span(m.start(), m.end())
        parts += [layer.text[at : m.start()], text]
        starts += [*layer.starts[at : m.start()], *[a] * len(text)]
        ends += [*layer.ends[at : m.start()], *[b] * len(text)]
        at = m.end()
    if not parts:
        return None
    return Layer("".join([*parts, layer.text[at:]]), [*starts, *layer.starts[at:]], [*ends, *layer.ends[at:]])


def _from_percent(text: str) -> str:
    return bytes.fromhex(text.replace("%", "")).decode("utf-8", "replace")


def _from_escapes(text: str) -> str:
    units = [int(x, 16) for x in re.findall(r"\\[ux]([0-9A-Fa-f]+)", text)]
    return b"".join(u.to_bytes(2, "little") for u in units).decode("utf-16-le", "replace")


def _readable(data: bytes) -> str | None:
    """The bytes as text, unless they are mere noise."""
    try:
        text = data.decode()
    except UnicodeDecodeError:
        return None
    return text if text and all(c.isprintable() or c.isspace() for c in text) else None


def _unpacked(data: bytes) -> Iterator[str]:
    """Text of a compressed stream, in overlapping stretches of bounded size."""
    for magic, opener in _OPENERS.items():
        if not data.startswith(magic):
            continue
        stream, tail = opener(), b""
        try:
            piece = stream.decompress(data, LAYER_BYTES)
            while piece:
                yield (tail + piece).decode("utf-8", "replace")
                tail = piece[-_OVERLAP:]
                rest = getattr(stream, "unconsumed_tail", b"")
                piece = b"" if stream.eof else stream.decompress(rest, LAYER_BYTES)
        except (zlib.error, OSError, lzma.LZMAError, EOFError):
            return


def _decoded(layer: Layer) -> Iterator[Layer]:
    """Every layer that one step of decoding finds."""
    for sign, pattern, decode in (("%", _PERCENT, _from_percent), ("\\", _ESCAPE, _from_escapes)):
        if sign in layer.text and (found := _replaced(layer, pattern, decode)):
            yield found
    for m in _BASE64.finditer(layer.text):
        run = m[0].rstrip("=").replace("-", "+").replace("_", "/")
        if len(run) % 4 == 1:
            continue
        try:
            data = base64.b64decode(run + "=" * (-len(run) % 4))
        except binascii.Error:
            continue
        text = _readable(data)
        for text in [text] if text else _unpacked(data):
            yield layer.part(text, m.start(), m.end())


def hidden_secrets(text: str, plain: list[Span]) -> list[Span]:
    """Secrets in decoded layers, as stretches of the original text that ``plain`` lacks."""
    found, seen = set(), {(text, 0, len(text))}
    # Positions map to themselves in the original text.
    work = [Layer(text, range(len(text)), range(1, len(text) + 1))]
    while work:
        for layer in _decoded(work.pop()):
            place = (layer.text, *layer.span(0, len(layer.text))) if layer.text else None
            if place is None or place in seen:
                continue
            seen.add(place)
            work.append(layer)
            for start, end, kind in plain_secrets(layer.text):
                a, b = layer.span(start, end)
                if not any(k == kind and s < b and a < e for s, e, k in plain):
                    found.add((a, b, kind))
    return sorted(found, key=lambda s: (s[0], s[2], s[1]))


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def column(rows: list[list[Span]]) -> pa.Array:
        return pa.array([[{"kind": KINDS[k], "start": s, "end": e} for s, e, k in row] for row in rows], kind)

    for batch in batches:
        texts = [t or "" for t in batch.column(1).to_pylist()]
        plain = [plain_secrets(t) for t in texts]
        hidden = [hidden_secrets(t, p) for t, p in zip(texts, plain)]
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), column(plain), column(hidden)], names=[batch.schema.names[0], "plain", "hidden"])


def find_secrets(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The id and the secrets of every row, as arrays of (kind, start, end) in code points.

    ``plain`` has those in the text itself, ``hidden`` those that only show once the stretch
    is decoded. Both are in order and empty for a missing or empty text. Repeated rows get
    equal results.
    """
    kind = docs.schema[id_column].dataType.simpleString()
    spans = "array<struct<kind: string, start: long, end: long>>"
    return docs.select(F.col(id_column), F.col(text_column).alias("_text")).mapInArrow(
        _scan, f"`{id_column}` {kind}, plain {spans}, hidden {spans}")
