"""Packing documents into training sequences of a fixed length with almost no padding.

Documents become token ids; only documents longer than a sequence are cut. The
pieces are then packed by minimum bin slack: each bin opens with the longest
piece left, and a subset-sum over bit sets finds the combination of remaining
lengths that fills it best. Pieces of one length are interchangeable, so the
search runs on the table of lengths alone (at most one row per possible length,
however many documents there are), and a combination is used as often as the
counts allow before the next search. The plan is a small table of "the n-th to
m-th piece of this length go here", which Spark applies to all pieces.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.token_counts import byte_letters
from spendscope.session import materialize

#: Words whose ids a Python worker remembers, and their longest; a full memory starts anew.
REMEMBERED, LONGEST = 500_000, 64

#: Words that it may still remember after a task.
KEPT = 100_000

PIECES = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


class PieceIds(dict):
    """Token ids of letter runs, digits and punctuation runs, as little-endian 32-bit numbers."""

    def __init__(self, tokenizer) -> None:
        self.merge = tokenizer.model.tokenize
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})

    def __missing__(self, piece: str) -> bytes:
        written = piece if piece.isascii() else piece.encode().decode("latin-1").translate(self.letters)
        if len(self) >= REMEMBERED:
            self.clear()
        out = b"".join([t.id.to_bytes(4, "little") for t in self.merge(written)])
        if len(written) <= LONGEST:
            self[piece] = out
        return out


class WordIds(dict):
    """Token ids of white-space separated words, as little-endian 32-bit numbers.

    Made for lower-casing BPE vocabularies with word ends, where white space only
    separates: a text's ids are those of its words, one after the other.
    """

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.known = PieceIds(self.tokenizer)
        self.ids = self.known.__getitem__
        self.pieces = regex.compile(PIECES).findall
        self.plain = regex.compile(r"[\x21-\x7e\xa1-\xac\xae-įı-ſ]+").fullmatch

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isalpha() and text.isascii():
            found = self.ids(text.lower())
        elif self.plain(text) and "<|" not in text:
            found = b"".join(map(self.ids, self.pieces(text.lower())))
        else:  # special tokens, combining marks and rare scripts: by the library's own steps
            encoded = self.tokenizer.encode(text, add_special_tokens=False).ids
            found = b"".join([i.to_bytes(4, "little") for i in encoded])
        if len(self) >= REMEMBERED:
            self.clear()
        if len(word) <= LONGEST:
            self[word] = found
        return found


    def forget(self) -> None:
        """Free what a large task has filled: the worker may go on with other work."""
        for known in (self, self.known):
            if len(known) > KEPT:
                known.clear()


_ids: dict[str, WordIds] = {}


def cut_documents(docs: DataFrame, definition: str, capacity: int, end_id: int, keep_ids: bool) -> DataFrame:
    """One row per piece of at most ``capacity`` tokens, numbered by length within its task.

    ``task`` and ``nth`` say: this is the task's ``nth`` piece of that length. They only mean
    something once the rows are written down, as a later run may divide the input otherwise.
    """
    end = end_id.to_bytes(4, "little")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if definition not in _ids:
            _ids[definition] = WordIds(definition)
        ids, task, seen = _ids[definition].__getitem__, TaskContext.get().partitionId(), Counter()
        for batch in batches:
            rows = []
            for i, text in enumerate(batch.column("text").cast(pa.binary())):
                held = b"".join(map(ids, (text.as_py() or b"").split())) + end
                for n, at in enumerate(range(0, len(held), 4 * capacity)):
                    part = held[at : at + 4 * capacity]
                    length = len(part) // 4
                    rows.append((i, n, at // 4, length, zlib.crc32(part), task, seen[length], part if keep_ids else None))
                    seen[length] += 1
            columns = list(zip(*rows, strict=True)) if rows else [()] * 8
            kinds = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.binary()]
            which, *rest = map(pa.array, columns, kinds)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(which), *rest], NAMES)
        _ids[definition].forget()

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(
        cut,
        f"doc_id {kind}, piece int, start long, length long, ids_crc32 long, task int, nth long, ids binary",
    )


NAMES = ["doc_id", "piece", "start", "length", "ids_crc32", "task", "nth", "ids"]


def fullest(counts: dict[int, int], room: int) -> list[int]:
    """The available lengths (each at most as often as it is there) whose sum comes closest to ``room``.

    Bit s of a set says that the sum s can be reached. Long pieces are offered first and
    the search ends as soon as the room can be filled exactly.
    """
    reach, steps = 1, []
    mask = (1 << (room + 1)) - 1
    for length in sorted((x for x in counts if x <= room), reverse=True):
        left, take = min(counts[length], room // length), 1
        while left:
            take = min(take, left)
            steps.append((reach, length, take))
            reach |= (reach << (length * take)) & mask
            left, take = left - take, take * 2
        if reach >> room:
            break
    at, chosen = reach.bit_length() - 1, []
    for before, length, take in reversed(steps):
        if not before >> at & 1:
            chosen += [length] * take
            at -= length * take
    return chosen


def plan_sequences(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Where the pieces of each length go: (length, first, times, sequence, offset).

    The ``first``-th piece of ``length`` and the ``times - 1`` after it take the place ``offset``
    in ``sequence`` and the sequences after it.
    """
    counts, used, plan, sequence = {k: v for k, v in counts.items() if v}, Counter(), [], 0
    while counts:
        longest = max(counts)
        rest = dict(counts)
        rest[longest] -= 1
        chosen = [longest, *fullest({k: v for k, v in rest.items() if v}, capacity - longest)]
        need = Counter(chosen)
        times = min(counts[k] // n for k, n in need.items())
        offset = 0
        for length in chosen:
            plan.append((length, used[length], times, sequence, offset))
            used[length] += times
            offset += length
        for length, n in need.items():
            counts[length] -= n * times
            if not counts[length]:
                del counts[length]
        sequence += times
    return plan


def pack(
    docs: DataFrame, definition: str, capacity: int = 2048, end_id: int = 0, keep_ids: bool = False
) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as the search finds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``definition`` is the JSON
    text of a lower-casing BPE tokenizer with word ends. A document's tokens are the ids of its
    text followed by ``end_id``; only documents longer than ``capacity`` are cut, into pieces of
    ``capacity`` tokens and a shorter last one.

    One row per piece: ``doc_id`` (null stays null), ``piece`` from 0, ``start`` (the document's
    tokens before it), ``length``, ``ids_crc32`` of its little-endian 32-bit ids, ``sequence_id``,
    ``offset`` within the sequence (from 0, without gaps), and with ``keep_ids`` the ``ids``.
    A null text counts as empty: one piece that holds ``end_id``. Repeated rows are packed each.
    An empty table gives no rows.
    """
    columns = [c for c in NAMES if keep_ids or c != "ids"]
    pieces = materialize(cut_documents(docs, definition, capacity, end_id, keep_ids).select(*columns))
    held = materialize(pieces.groupBy("length", "task").agg(F.count("*").alias("n")))
    counts = {r["length"]: r["n"] for r in held.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    firsts = held.select("length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("first"))
    numbered = pieces.join(firsts, ["length", "task"]).withColumn("nth", F.col("nth") + F.col("first"))

    places: dict[int, list[tuple[int, int, int]]] = {}
    for length, first, _, sequence, offset in plan_sequences(counts, capacity):
        places.setdefault(length, []).append((first, sequence, offset))
    tables = {length: np.array(rows, np.int64) for length, rows in places.items()}

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, nth = (batch.column(c).to_numpy() for c in ("length", "nth"))
            sequence, offset = np.zeros((2, len(nth)), np.int64)
            order = np.argsort(length, kind="stable")
            for rows in np.split(order, np.flatnonzero(np.diff(length[order])) + 1) if len(order) else []:
                table = tables[int(length[rows[0]])]
                at = table[np.searchsorted(table[:, 0], nth[rows], "right") - 1]
                sequence[rows], offset[rows] = at[:, 1] + nth[rows] - at[:, 0], at[:, 2]
            kept = [c for c in batch.schema.names if c != "nth"]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in kept), pa.array(sequence), pa.array(offset)], [*kept, "sequence_id", "offset"]
            )

    kept = [c for c in columns if c != "task"]
    fields = ", ".join(f"{c} {numbered.schema[c].dataType.simpleString()}" for c in kept if c != "nth")
    return numbered.select(*kept).mapInArrow(place, f"{fields}, sequence_id long, offset long")
