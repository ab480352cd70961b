"""Finding and cutting benchmark passages in training documents with FM-indexes.

Each slice of the training documents gets an index of its own: the words that occur
in the benchmark, as numbers, in the order of the suffixes behind them (the
Burrows-Wheeler transform), with a wavelet matrix that counts any word up to any
place. A phrase is then searched from its last word to its first, all phrases at
once, in time that doesn't depend on the slice's size. The places of what was found
come from every eighth position, which the index keeps, and merge into spans.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.text import ALPHANUMERIC, LOWER, flat, rest_of, slices, words

#: Training text in one index.
SLICE_BYTES = 6_000_000

#: Benchmark text that travels to the tasks at once; a larger benchmark takes several passes.
PHRASE_BYTES = 32_000_000

#: Windows that are searched at once.
WINDOWS = 200_000

#: The index keeps the position of every so many words.
SAMPLED = 8


class FMIndex:
    """Counts and finds phrases in a sequence of numbers from 1 to ``letters - 1``; 0 parts texts."""

    def __init__(self, text: np.ndarray, letters: int) -> None:
        text, letters = np.append(text + 1, 0), letters + 1  # the end is a letter of its own
        order = _suffixes(text)
        self.last = text[order - 1]
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=letters))])
        self.kept = np.where(order % SAMPLED == 0, order, -1)
        self.levels, now = [], self.last
        for bit in reversed(range(max(1, (letters - 1).bit_length()))):
            ones = now >> bit & 1
            self.levels.append((bit, np.concatenate([[0], np.cumsum(ones)]), int(len(ones) - ones.sum())))
            now = np.concatenate([now[ones == 0], now[ones == 1]])

    def rank(self, letter: np.ndarray, upto: np.ndarray) -> np.ndarray:
        """How often each letter stands before each place of the transform."""
        low = np.zeros_like(upto)
        for bit, ones, zeros in self.levels:
            one = letter >> bit & 1 == 1
            low, upto = (np.where(one, zeros + ones[x], x - ones[x]) for x in (low, upto))
        return upto - low

    def search(self, phrases: np.ndarray, length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The range of suffixes that begin with each phrase; phrases fill their rows from the right."""
        low, high = np.zeros(len(phrases), np.int64), np.full(len(phrases), len(self.last))
        for k in range(1, phrases.shape[1] + 1):
            i = np.flatnonzero((length >= k) & (high > low))
            letter = phrases[i, -k] + 1
            low[i], high[i] = (self.before[letter] + self.rank(letter, x[i]) for x in (low, high))
        return low, high

    def locate(self, place: np.ndarray) -> np.ndarray:
        """Where in the text the suffixes at these places of the order begin."""
        steps, out, rest = 0, np.zeros(len(place), np.int64), np.arange(len(place))
        while len(rest):
            known = self.kept[place] >= 0
            out[rest[known]] = self.kept[place[known]] + steps
            rest, place, steps = rest[~known], place[~known], steps + 1
            place = self.before[self.last[place]] + self.rank(self.last[place], place)
        return out


def _suffixes(text: np.ndarray) -> np.ndarray:
    """All places in the order of their suffixes: sorted by one word, then two, four and so on."""
    n, width = len(text), 1
    rank = text.astype(np.int64)
    while True:
        key = rank * (n + int(text.max()) + 2)
        key[: n - width if width < n else 0] += rank[width:] + 1
        order = np.argsort(key, kind="stable")
        new = np.concatenate([[0], np.cumsum(key[order][1:] != key[order][:-1])])
        rank = np.empty(n, np.int64)
        rank[order] = new
        if new[-1] == n - 1:
            return order
        width *= 2


class Phrases:
    """All windows of benchmark items, kept as the items' words and where each window begins in them."""

    def __init__(self, items: list[tuple[str | None, str | None]], size: int) -> None:
        data, offsets = flat(pa.array([t for _, t in items], pa.string()))
        found = words(LOWER[data], offsets, ALPHANUMERIC)
        self.names = np.unique(found.name)
        self.words = (np.searchsorted(self.names, found.name) + 1).astype(np.int32)
        held = np.bincount(found.doc, minlength=len(items))
        windows = np.where(held > 0, np.maximum(held - size + 1, 1), 0)
        self.item = np.repeat(np.arange(len(items), dtype=np.int32), windows)
        nth = np.arange(len(self.item)) - np.repeat(np.cumsum(windows) - windows, windows)
        self.start = (np.repeat(np.cumsum(held) - held, windows) + nth).astype(np.int32)
        self.length = np.minimum(held, size).astype(np.int16)[self.item]
        self.size = size
        self.ids = [i for i, _ in items]

    def rows(self, begin: int, end: int) -> np.ndarray:
        """The words of some windows; shorter ones fill their rows from the right."""
        place = np.arange(self.size) - (self.size - self.length[begin:end, None])
        return np.where(place >= 0, self.words[np.maximum(self.start[begin:end, None] + place, 0)], 0)

    def number(self, name: np.ndarray) -> np.ndarray:
        """The benchmark's number of each word, 0 for words that it doesn't have."""
        if not len(self.names):
            return np.zeros(len(name), np.int64)
        at = np.minimum(np.searchsorted(self.names, name), len(self.names) - 1)
        return np.where(self.names[at] == name, at + 1, 0)

    def occurrences(self, number: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The window and the first word of everything that occurs in the documents."""
        none = np.zeros(0, np.int64)
        if not len(self.start) or not len(number):
            return none, none
        # Only stretches of benchmark words that are long enough for a window can hold one.
        part = np.concatenate([[True], (doc[1:] != doc[:-1]) | (number[1:] == 0) | (number[:-1] == 0)])
        at = np.flatnonzero(part)
        size = np.diff(at, append=len(number))
        long = (size >= self.length.min()) & (number[at] > 0)
        if not long.any():
            return none, none
        at, size = at[long], size[long] + 1  # and a 0 behind each
        begin = np.cumsum(size) - size
        source = np.repeat(at - begin, size) + np.arange(size.sum())
        text = number[np.minimum(source, len(number) - 1)]
        text[begin + size - 1] = 0
        index = FMIndex(text, len(self.names) + 1)
        windows, places = [none], [none]
        for i in range(0, len(self.start), WINDOWS):
            low, high = index.search(self.rows(i, i + WINDOWS), self.length[i : i + WINDOWS])
            hit = np.flatnonzero(high > low)
            low, n = low[hit], (high - low)[hit]
            place = np.repeat(low - np.cumsum(n) + n, n) + np.arange(n.sum())
            windows.append(np.repeat(hit + i, n))
            places.append(source[index.locate(place)])
        return np.concatenate(windows), np.concatenate(places)


MARKED = "text string, hit binary, items array<string>"
RESULT = "n_words long, n_hit long, n_items long, items_sha256 string, contaminated boolean, items array<string>, text string"


def cut_benchmark_passages(docs: DataFrame, benchmark: DataFrame, size: int = 10) -> DataFrame:
    """Find all benchmark windows in ``docs`` and cut them out.

    ``docs`` needs ``doc_id`` and ``text``, ``benchmark`` ``item_id`` and ``text``. Words
    are runs of ASCII letters (in lower case), digits and characters beyond ASCII. A window is ``size``
    consecutive words of an item, or a shorter item's words. A document word inside any occurrence of a window is hit.

    One row per input row: ``doc_id``, ``n_words``, ``n_hit``, ``n_items`` (items with a window that occurs),
    ``items_sha256`` (of their ids, sorted as text and joined by commas), ``contaminated``, ``items`` and
    ``text`` without the stretches from the first to the last hit word (null stays null) and ``rest`` (all other
    columns of ``docs``). Null texts have no
    words; items that repeat an id count once, those without an id only hit words. Empty tables give no rows
    or no hits. Nothing is shuffled.
    """
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(1, math.ceil(total / PHRASE_BYTES))
    items = benchmark.select(F.col("item_id").cast("string").alias("item_id"), "text")
    kind, (rest, rest_kind) = docs.schema["doc_id"].dataType.simpleString(), rest_of(docs)
    none = F.lit(None)
    found = docs.select("doc_id", rest, "text", none.cast("binary").alias("hit"), F.array().cast("array<string>").alias("items"))
    for i in range(parts):
        some = items.where(F.pmod(F.xxhash64("text"), F.lit(parts)) == i) if parts > 1 else items
        phrases = Phrases([tuple(r) for r in some.collect()], size)
        last = i == parts - 1
        found = found.mapInArrow(_marker(phrases, last), f"doc_id {kind}, {RESULT if last else MARKED}, rest {rest_kind}")
    return found


def _marker(phrases: Phrases, last: bool):
    """Mark the words that ``phrases`` hit, on top of earlier marks; at ``last``, sum up and cut."""

    def mark(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, limit=SLICE_BYTES):
                data, offsets = flat(part.column("text"))
                found = words(LOWER[data], offsets, ALPHANUMERIC)
                window, at = phrases.occurrences(phrases.number(found.name), found.doc)
                steps = np.zeros(len(found.name) + 1, np.int32)
                np.add.at(steps, at, 1)
                np.add.at(steps, at + phrases.length[window], -1)
                hit = np.cumsum(steps[:-1]) > 0
                ends = np.searchsorted(found.doc, np.arange(len(part) + 1))
                occurring: dict[int, set[str]] = {}
                for doc, w in set(zip(found.doc[at].tolist(), window.tolist(), strict=True)):
                    occurring.setdefault(doc, set()).update({phrases.ids[phrases.item[w]]} - {None})
                rows = []
                earlier = zip(part.column("hit").to_pylist(), part.column("items").to_pylist(), strict=True)
                for i, (marks, ids) in enumerate(earlier):
                    a, b = ends[i], ends[i + 1]
                    own = hit[a:b]
                    if marks:
                        own = own | np.frombuffer(marks, bool)
                    ids = sorted(occurring.get(i, set()) | set(ids))
                    text, given = data[offsets[i] : offsets[i + 1]].tobytes(), part.column("text")[i].is_valid
                    if not last:
                        rows.append((text.decode() if given else None, own.tobytes(), ids))
                        continue
                    n = int(np.count_nonzero(own))
                    if n:
                        text = _cut(text, found.start[a:b] - offsets[i], found.end[a:b] - offsets[i], own)
                    sha = hashlib.sha256(",".join(ids).encode()).hexdigest()
                    rows.append((int(b - a), n, len(ids), sha, n > 0, ids, text.decode() if given else None))
                yield _batch([part.column("doc_id"), part.column("rest")], rows, RESULT if last else MARKED)

    return mark


def _cut(text: bytes, start: np.ndarray, end: np.ndarray, hit: np.ndarray) -> bytes:
    """``text`` without its stretches of hit words."""
    first = start[hit & ~np.concatenate([[False], hit[:-1]])]
    last = end[hit & ~np.concatenate([hit[1:], [False]])]
    kept = zip([0, *last.tolist()], [*first.tolist(), len(text)], strict=True)
    return b"".join([text[a:b] for a, b in kept])


TYPES = {"long": pa.int64(), "string": pa.string(), "boolean": pa.bool_(), "binary": pa.binary(), "array<string>": pa.list_(pa.string())}


def _batch(same: list[pa.Array], rows: list[tuple], schema: str) -> pa.RecordBatch:
    fields = [f.split() for f in schema.split(", ")]
    columns = [pa.array(c, TYPES[kind]) for c, (_, kind) in zip(zip(*rows, strict=True), fields, strict=True)]
    doc_id, rest = same
    return pa.RecordBatch.from_arrays([doc_id, *columns, rest], ["doc_id", *(name for name, _ in fields), "rest"])
