"""Fill-in-the-middle training texts: documents cut into three parts and put in a new order.

A text is cut between lines. The UTF-8 bytes of many texts are read eight at a time, as
64-bit words. Arithmetic marks the bytes that end a line, the marks of each word are
counted, and a search in the running count finds the word that holds the n-th line end; a
running count inside that word gives its byte. So neither lines nor characters are looped over.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
BLOCK_BYTES = 16 << 20  # text that is worked on at once; a longer text is a block of its own

_ONES = np.uint64(0x0101010101010101)
_LOW = np.uint64(0x7F7F7F7F7F7F7F7F)
_HIGH = np.uint64(0x8080808080808080)


def line_end_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that is a line feed."""
    apart = words ^ (_ONES * np.uint64(10))
    return ~(((apart & _LOW) + _LOW) | apart | _LOW)


def continuation_marks(words: np.ndarray) -> np.ndarray:
    """The high bit of every byte that continues a character of several bytes."""
    return words & ~(words << np.uint64(1)) & _HIGH


class Marks:
    """Marked bytes of a buffer: how many stand before a position, and where the n-th stands."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.upto = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, position: np.ndarray) -> np.ndarray:
        """Number of marks before each byte position."""
        word, byte = np.divmod(position, 8)
        inside = np.append(self.marks, np.uint64(0))[word] & ((np.uint64(1) << (byte * 8).astype(np.uint64)) - np.uint64(1))
        return self.upto[word] + np.bitwise_count(inside)

    def position(self, number: np.ndarray) -> np.ndarray:
        """Byte position of each mark by its number, from 1."""
        word = np.searchsorted(self.upto, number) - 1
        left = (number - self.upto[word]).astype(np.uint64)
        running = (self.marks[word] >> np.uint64(7)) * _ONES  # marks up to and including each byte
        reached = ((running | _HIGH) - left * _ONES) & _HIGH
        return 8 * word + 8 - np.bitwise_count(reached)


def cut_texts(data: np.ndarray, offsets: np.ndarray, draws: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lines of each text, its two cuts as byte positions, and the characters of its first two parts.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]`` in UTF-8. ``draws`` has two numbers for
    each text; their remainders by the number of possible cuts say after which lines to cut.
    """
    padded = np.zeros(len(data) // 8 * 8 + 8, np.uint8)
    padded[: len(data)] = data
    words = padded.view("<u8")
    ends, continued = Marks(line_end_marks(words)), Marks(continuation_marks(words))
    start, stop = offsets[:-1], offsets[1:]
    before = ends.before(start)
    complete = ends.before(stop) - before
    lines = complete + ((stop > start) & (padded[stop - 1] != 10))
    after = np.sort(draws % (lines + 1)[:, None], axis=1)
    cuts = np.where(after > complete[:, None], stop[:, None], start[:, None])
    row, cut = np.nonzero((after > 0) & (after <= complete[:, None]))
    cuts[row, cut] = ends.position(before[row] + after[row, cut]) + 1
    bounds = np.column_stack([start, cuts])
    return lines, cuts, np.diff(bounds - continued.before(bounds), axis=1)


def _blocks(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Slices of a batch with about BLOCK_BYTES of text each."""
    sizes = np.cumsum(pc.binary_length(batch.column("_text")).to_numpy(), dtype=np.int64)
    first = 0
    while first < batch.num_rows:
        done = sizes[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(sizes, done + BLOCK_BYTES, "right")))
        yield batch.slice(first, last - first)
        first = last


def _rearranger(names: list[str], sentinels: tuple[str, str, str]):
    prefix_mark, suffix_mark, middle_mark = (s.encode() for s in sentinels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in (b for batch in batches for b in _blocks(batch)):
            texts = block.column("_text").cast(pa.large_binary())
            offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
            data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
            offsets = offsets - offsets[0]
            draws = np.column_stack([block.column(c).to_numpy() for c in ("_first", "_second")])
            lines, cuts, chars = cut_texts(data, offsets, draws)
            whole, forms, out = data.tobytes(), block.column("_form").to_pylist(), []
            for form, a, (b, c), d in zip(forms, offsets[:-1], cuts, offsets[1:]):
                if form == "plain":
                    out.append(whole[a:d])
                elif form == "psm":
                    out.append(b"".join((prefix_mark, whole[a:b], suffix_mark, whole[c:d], middle_mark, whole[b:c])))
                else:
                    out.append(b"".join((suffix_mark, whole[c:d], prefix_mark, whole[a:b], middle_mark, whole[b:c])))
            plain = np.array([f == "plain" for f in forms], bool)
            yield pa.RecordBatch.from_arrays(
                [block.column(0), pa.array(lines, pa.int64()), block.column("_form"),
                 *(pa.array(chars[:, i], pa.int64(), mask=plain) for i in (0, 1)),
                 pa.array(out, pa.binary()).cast(pa.string())], names=names)

    return run


def fill_in_middle(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    seed: int = 7,
    percent: int = 100,
    suffix_first_percent: int = 50,
    sentinels: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE),
) -> DataFrame:
    """One training text per document, with its middle part moved to the end.

    Columns: the id, ``n`` (lines), ``form``, ``prefix_chars``, ``middle_chars`` and
    ``output``. ``percent`` of the documents are rearranged, as ``psm`` (prefix, suffix,
    middle) or, in ``suffix_first_percent`` of cases, as ``spm``; a sentinel stands before
    each part. The others keep their text (``plain``), as do empty texts and those that
    already hold a sentinel; the two lengths are null there.

    Seed and id alone decide form and cuts, so a repeated id is cut after lines drawn alike;
    repeated rows give repeated results. A missing id draws like an empty one, a missing text
    counts as empty. Long texts are cut like short ones and stay whole.
    """
    drawn = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_column).cast("string"), F.lit(""))), 256)
    first, second, whether, which = (F.conv(F.substring(drawn, at, 8), 16, 10).cast("long") for at in (1, 9, 17, 25))
    text = F.coalesce(F.col(text_column), F.lit(""))
    plain = (text == "") | (whether % 100 >= percent)
    for sentinel in sentinels:
        plain |= F.contains(text, F.lit(sentinel))
    form = F.when(plain, "plain").when(which % 100 < suffix_first_percent, "spm").otherwise("psm")
    kind = docs.schema[id_column].dataType.simpleString()
    names = [id_column, "n", "form", "prefix_chars", "middle_chars", "output"]
    return docs.select(
        F.col(id_column), text.alias("_text"), form.alias("_form"), first.alias("_first"), second.alias("_second"),
    ).mapInArrow(
        _rearranger(names, sentinels),
        f"`{id_column}` {kind}, n long, form string, prefix_chars long, middle_chars long, output string")


def original_text(output: Column | str, form: Column | str, sentinels: tuple[str, str, str] = (PREFIX, SUFFIX, MIDDLE)) -> Column:
    """The document's text, put together again from a training text and its form."""
    output, form = (F.col(c) if isinstance(c, str) else c for c in (output, form))
    parts = F.split(output, "|".join(f"\\Q{s}\\E" for s in sentinels), -1)
    order = {"psm": (1, 3, 2), "spm": (2, 3, 1)}
    restored = {f: F.concat(*(F.get(parts, F.lit(i)) for i in places)) for f, places in order.items()}
    return F.when(form == "psm", restored["psm"]).when(form == "spm", restored["spm"]).otherwise(output)
