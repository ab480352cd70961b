"""Removing repeated passages by recompression.

A text's words are its first symbols. Each round gives one name to every run of an
equal symbol, and then to every pair of neighbours whose first belongs to the left
half of all names and whose second to the right half. Names are hashes of what
they stand for, so all machines agree on them without asking. What becomes of a
symbol depends only on its neighbours; so wherever a passage stands, the inner
part of it is cut into the same symbols. A passage that repeats therefore shows up
as a repeated high-level symbol, and a symbol that occurs once rules out all windows
around it. Only windows at repeated symbols are then compared by the name of all
their words.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendscope.llm.blocks import (
    by_shard,
    deal,
    in_order,
    joined,
    member,
    ranks,
    rows_of,
    shared_keys,
    squeeze,
    unsqueeze,
)
from spendscope.llm.text import Words, covered, flat, mix, rest_of, runs, words

#: Rounds of naming. More rounds give longer symbols, which fewer windows of 50 words hold.
ROUNDS = 3

NOTHING = np.uint64(2**64 - 1)

#: The whole binary logarithm of every number of symbols that a window can hold; -1 for none.
POWERS = np.array([n.bit_length() - 1 for n in range(4097)], np.int8)


def levels(name: np.ndarray, doc: np.ndarray, rounds: int = ROUNDS) -> list[tuple[np.ndarray, ...]]:
    """The symbols after each round, from the words up: (name, lo, hi).

    The words from ``lo`` to ``hi`` determine the symbol: it appears in every text that holds them.
    Symbols that also depend on where a text begins or ends have the name ``NOTHING``.
    """
    lo = np.arange(len(name), dtype=np.int32)
    hi, sure = lo + 1, np.ones(len(name), bool)
    out = [(name, lo, hi)]
    for _ in range(rounds):
        if len(name) < 2:
            break
        # Runs: whether a symbol is alone or part of one depends on both neighbours.
        same = doc[1:] == doc[:-1]
        equal = same & (name[1:] == name[:-1])
        lo, hi, sure = _wider(lo, hi, sure, same, same, same)
        sure[0] = sure[-1] = False
        sure[1:] &= same
        sure[:-1] &= same
        if equal.any():
            at = np.flatnonzero(np.concatenate([[True], ~equal]))
            length = np.diff(at, append=len(name))
            sure = np.logical_and.reduceat(sure, at)
            name, doc, lo, hi = name[at], doc[at], lo[at], hi[at + length - 1]
            many = np.flatnonzero(length > 1)
            name[many] = mix(name[many] ^ mix(length[many].astype(np.uint64)))
            same = doc[1:] == doc[:-1]

        # Pairs: a left and a right symbol join; one that stays alone depends on the neighbour it didn't find.
        right = (name * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(63)).astype(bool)
        joins = same & right[1:] & ~right[:-1]
        pair = np.flatnonzero(joins)
        alone = same & ~joins
        ends = hi[pair + 1], sure[pair] & sure[pair + 1]
        lo, hi, sure = _wider(lo, hi, sure, same, alone & right[1:], alone & ~right[:-1])
        hi[pair], sure[pair] = ends
        edge = np.flatnonzero(~same)
        sure[edge] &= right[edge]
        sure[edge + 1] &= ~right[edge + 1]
        name = name.copy() if name is out[0][0] else name
        name[pair] = mix(name[pair] * np.uint64(3) + name[pair + 1])
        keep = np.ones(len(name), bool)
        keep[pair + 1] = False
        name, doc, lo, hi, sure = (x[keep] for x in (name, doc, lo, hi, sure))
        out.append((np.where(sure, name, NOTHING), lo, hi))
    return out


def _wider(lo: np.ndarray, hi: np.ndarray, sure: np.ndarray, same: np.ndarray, left: np.ndarray, right: np.ndarray):
    """Let symbols depend on the one before them (from the second on, where ``left``) and after them."""
    new_lo, new_hi, new_sure = lo.copy(), hi.copy(), sure.copy()
    np.copyto(new_lo[1:], lo[:-1], where=left)
    np.copyto(new_hi[:-1], hi[1:], where=right)
    new_sure[1:] &= sure[:-1] | ~left
    new_sure[:-1] &= sure[1:] | ~right
    return new_lo, new_hi, new_sure


def window_keys(found: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where windows of ``size`` words begin, and for each the least name among its highest symbols.

    A window's words alone decide its key, so equal windows have equal keys.
    """
    n = len(found.name) - size + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    at = np.flatnonzero(found.doc[:n] == found.doc[size - 1 :])
    key, rest = np.full(len(at), NOTHING), slice(None)
    for name, lo, hi in reversed(levels(found.name, found.doc)):
        begin = at[rest]
        a = np.cumsum(np.bincount(lo + 1, minlength=len(found.name) + 1))[begin]
        b = np.cumsum(np.bincount(hi, minlength=len(found.name) + 1))[begin + size]
        power = POWERS[np.maximum(b - a, 0)]
        found_here, least = np.full(len(begin), NOTHING), name
        for p in range(int(power.max(initial=-1)) + 1):
            i = np.flatnonzero(power == p)
            found_here[i] = np.minimum(least[a[i]], least[b[i] - (1 << p)])
            least = np.minimum(least[: max(0, len(least) - (1 << p))], least[1 << p :])
        key[rest] = found_here
        rest = np.flatnonzero(key == NOTHING)
        if not len(rest):
            break
    return at, key


def _steps(key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """Each key once for every row of windows of one document that have it."""
    return key[np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])]))] if len(key) else key


ASKED = "block int, shard int, names binary, firsts binary, lasts binary"
KNOWN = "block int, names binary, firsts binary"


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every passage of at least ``size`` words that a document with a smaller id has too.

    ``docs`` needs an integer ``doc_id`` and ``text``. Words are runs without ASCII white space. A word goes if any ``size`` consecutive words around it also stand in a document
    with a smaller ``doc_id``; that is judged on the input, so the first document of each passage
    keeps it whole.

    One row per input row: ``doc_id``, ``n_words``, ``n_removed``, ``kept_sha256`` (of the kept words joined by
    one space) and ``text``, the input with the removed words and the white space before them cut
    out (null stays null), and ``rest`` (all other input columns). Rows with the same ``doc_id`` don't remove from each other; a null ``doc_id`` counts
    as larger than all others. An empty table gives no rows. Windows are compared by 64-bit names.
    """
    dealt, blocks = deal(docs)

    def keys_of(table: pa.Table) -> np.ndarray:
        found = words(*flat(table.column("text")))
        at, key = window_keys(found, size)
        return _steps(key, found.doc[at])

    shared = shared_keys(dealt, blocks, keys_of, 1 << 60)

    def ask(table: pa.Table, known: pa.Table) -> pa.Table:
        """The names of all windows with a shared key, with the first and last document that has each."""
        if not len(table):
            return rows_of([], ASKED)
        table = in_order(table)
        found = words(*flat(table.column("text")))
        at, key = window_keys(found, size)
        at = at[member(key, joined(known, "keys"))]
        name, doc = runs(found.name, size)[at], ranks(table)[found.doc[at]]
        order = np.argsort(name, kind="stable")  # documents are in order, so they stay so within a name
        name, doc = name[order], doc[order]
        first = np.flatnonzero(np.concatenate([[True], name[1:] != name[:-1]])) if len(name) else order
        name, last = name[first], doc[np.append(first[1:], len(doc)) - 1] if len(first) else doc
        doc, block = doc[first], table.column("block")[0].as_py()
        return rows_of(
            [
                (block, shard, squeeze(name[part]), doc[part].tobytes(), (last[part] - doc[part]).tobytes())
                for shard, part in by_shard(name, blocks)
            ],
            ASKED,
        )

    def answer(table: pa.Table) -> pa.Table:
        """For every block, the names that a smaller document than its last one has, with that document."""
        names = [unsqueeze(x) for x in table.column("names").to_pylist()]
        firsts, spans = ([np.frombuffer(x, np.int64) for x in table.column(c).to_pylist()] for c in ("firsts", "lasts"))
        every, doc = np.concatenate(names), np.concatenate(firsts)
        order = np.argsort(every)
        every = every[order]
        at = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        every, least = every[at], np.minimum.reduceat(doc[order], at)
        rows = []
        for block, name, first, span in zip(table.column("block").to_pylist(), names, firsts, spans, strict=True):
            smallest = least[np.searchsorted(every, name)]
            hit = smallest < first + span
            rows.append((block, squeeze(name[hit]), smallest[hit].tobytes()))
        return rows_of(rows, KNOWN)

    known = (
        dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(ask, ASKED).groupBy("shard").applyInArrow(answer, KNOWN)
    )

    def remove(table: pa.Table, known: pa.Table) -> pa.Table:
        if not len(table):
            return rows_of([], RESULT).append_column("rest", table.column("rest"))
        table = in_order(table)
        data, offsets = flat(table.column("text"))
        found = words(data, offsets)
        name = runs(found.name, size)
        gone = np.zeros(len(found.name), bool)
        packed = known.column("names").to_pylist()
        names = np.concatenate([np.zeros(0, np.uint64), *map(unsqueeze, packed)])
        if len(names) and len(name):
            least = np.concatenate([np.frombuffer(x, np.int64) for x in known.column("firsts").to_pylist()])
            order = np.argsort(names)
            names, least = names[order], least[order]
            place = np.minimum(np.searchsorted(names, name), len(names) - 1)
            same = (names[place] == name) & (found.doc[: len(name)] == found.doc[size - 1 :])
            same &= least[place] < ranks(table)[found.doc[: len(name)]]
            gone = covered(np.flatnonzero(same), size, len(gone))
        ends = np.searchsorted(found.doc, np.arange(len(table) + 1))
        removed = np.concatenate([[0], np.cumsum(gone)])[ends]
        raw, rows = data.tobytes(), []
        for i, doc_id in enumerate(table.column("doc_id").to_pylist()):
            a, b = ends[i], ends[i + 1]
            text = raw[offsets[i] : offsets[i + 1]]
            kept = text.split()
            n = int(removed[i + 1] - removed[i])
            if n:
                kept = [w for w, x in zip(kept, gone[a:b].tolist(), strict=True) if not x]
                text = _without(raw, int(offsets[i]), int(offsets[i + 1]), found.start[a:b], found.end[a:b], gone[a:b])
            sha = hashlib.sha256(b" ".join(kept)).hexdigest()
            given = table.column("text")[i].is_valid
            rows.append((doc_id, int(b - a), n, sha, text.decode(errors="replace") if given else None))
        return rows_of(rows, RESULT).append_column("rest", table.column("rest"))

    result = f"{RESULT}, rest {rest_of(docs)[1]}"
    return dealt.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(remove, result)


RESULT = "doc_id long, n_words long, n_removed long, kept_sha256 string, text string"


def _without(raw: bytes, begin: int, end: int, start: np.ndarray, stop: np.ndarray, gone: np.ndarray) -> bytes:
    """The text from ``begin`` to ``end`` without the words that are ``gone`` and the space before them."""
    first = np.flatnonzero(gone & ~np.concatenate([[False], gone[:-1]]))
    last = np.flatnonzero(gone & ~np.concatenate([gone[1:], [False]]))
    parts, at = [], begin
    for i, j in zip(first, last, strict=True):
        parts.append(raw[at : stop[i - 1] if i else begin])
        at = stop[j]
    return b"".join([*parts, raw[at:end]])
