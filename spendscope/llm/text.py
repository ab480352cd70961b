"""Words of many texts at once, as flat arrays.

The operators of this package read texts in Arrow batches. Splitting and hashing
word by word in Python would cost more than the work itself, so words are found
and hashed over the raw UTF-8 bytes of a whole slice of documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of text handled at once; a longer document is handled alone.
SLICE_BYTES = 2_000_000

#: The six ASCII white-space characters that separate words.
SPACES = b" \t\n\x0b\x0c\r"

#: For every byte: whether it belongs to a white-space separated word.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[list(SPACES)] = False

#: Bytes of words made of ASCII letters, digits and anything beyond ASCII.
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

#: Maps A-Z to a-z and leaves every other byte.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[0x41:0x5B] += 0x20


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every output bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def slices(table: pa.Table | pa.RecordBatch, column: str = "text", limit: int = SLICE_BYTES) -> Iterator:
    """Cut a batch into runs of whole rows with at most ``limit`` bytes of text each.

    A row that is longer than ``limit`` comes alone, whole.
    """
    sizes = pc.fill_null(pc.binary_length(table.column(column)), 0).to_numpy(zero_copy_only=False)
    ends = np.cumsum(sizes.astype(np.int64))
    at = 0
    while at < len(sizes):
        before = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, before + limit, "right")))
        yield table.slice(at, to - at)
        at = to


def rest_of(docs: DataFrame, text: str = "text") -> tuple[Column, str]:
    """All columns but the text as one struct, ``rest``, and its type: they travel beside the text untouched.

    Its fields may be null, whatever the input declares, as the results of Python functions always may.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != text])
    kind = docs.select(rest.alias("rest")).schema["rest"].dataType.simpleString()
    return rest.cast(kind).alias("rest"), kind


def with_text(done: DataFrame, columns: list[str]) -> DataFrame:
    """Rows with a ``rest`` and a new ``text`` as ``columns`` again; ``n_chars`` follows the text."""
    made = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return done.select(*[made.get(c, F.col("rest").getField(c)).alias(c) for c in columns])


def flat(texts: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of ``texts`` in one array, and where each text begins (one more entry than texts).

    A null counts as an empty text.
    """
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if isinstance(texts, pa.ChunkedArray):
        texts = pa.concat_arrays(texts.chunks) if texts.num_chunks else pa.array([], texts.type)
    texts = pc.fill_null(texts.cast(pa.large_binary()), b"")
    if not len(texts):
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    _, offsets, data = texts.buffers()
    starts = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    held = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return held[starts[0] : starts[-1]], starts - starts[0]


@dataclass
class Words:
    """The words of several documents, in order: the document's index, the byte range, a 64-bit name."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    name: np.ndarray


def words(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray = NOT_SPACE) -> Words:
    """Split the texts that lie in ``data`` into maximal runs of bytes for which ``inside`` holds.

    Equal words have equal names on every machine.
    """
    if not len(data):
        none = np.zeros(0, np.int64)
        return Words(none, none, none, np.zeros(0, np.uint64))
    held = inside[data]
    first = held.copy()
    first[1:] &= ~held[:-1]
    heads = offsets[:-1][offsets[1:] > offsets[:-1]]
    first[heads] = held[heads]
    last = held.copy()
    last[:-1] &= ~held[1:]
    tails = offsets[1:][offsets[1:] > offsets[:-1]] - 1
    last[tails] = held[tails]
    start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
    doc = np.repeat(np.arange(len(offsets) - 1), np.diff(np.searchsorted(start, offsets)))
    return Words(doc, start, end, _names(data, start, end))


def _names(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A hash of each word's length and bytes, taking eight bytes at a time."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    eights = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))  # the eight bytes from every place on
    size = end - start
    out = mix(size.astype(np.uint64) + np.uint64(1))
    some, at = slice(None), start
    while len(at):
        left = size[some] if isinstance(some, np.ndarray) else size
        value = eights[at] & MASKS[np.minimum(left - (at - (start[some])), 8)]
        out[some] = mix(out[some] * np.uint64(0x9E3779B97F4A7C15) + value)
        more = np.flatnonzero(at + 8 < end[some])
        at = at[more] + 8
        some = more if isinstance(some, slice) else some[more]
    return out


#: Keeps the first n of eight bytes.
MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


def runs(name: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit name for every stretch of ``size`` consecutive entries of ``name``.

    Stretches of doubling length are put together from their halves.
    """
    n = len(name) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out, done, part, width, factor = np.zeros(n, np.uint64), 0, name, 1, 0x9E3779B97F4A7C15
    while True:
        if size & width:
            out = out * np.uint64(factor) + part[done : done + n]
            done += width
        if 2 * width > size:
            return mix(out)
        part = part[:-width] * np.uint64(factor) + part[width:]
        width, factor = 2 * width, factor * factor % 2**64


def covered(at: np.ndarray, size: int, total: int) -> np.ndarray:
    """Which of ``total`` places lie in a stretch of ``size`` places that begins at one of ``at``."""
    steps = np.zeros(total + 1, np.int32)
    np.add.at(steps, at, 1)
    np.add.at(steps, np.minimum(at + size, total), -1)
    return np.cumsum(steps[:-1]) > 0
