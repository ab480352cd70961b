"""Removing repeated byte strings with suffix arrays.

Most of a corpus occurs once. A 50-byte window is therefore first known by the least
hash among the 16-byte strings in it, and only windows whose least hash occurs
elsewhere go on, as pieces of text that hold all consecutive windows of one hash.
Equal windows meet in the same shard, where the pieces are put in suffix order in
two stages: suffixes smaller than the one after them are sorted directly, and all
others follow from scanning the order by first byte. Neighbours in that order with
a common prefix of 50 bytes are the repeats.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spendscope.llm.blocks import deal, in_order, joined, member, ranks, rows_of, shared_keys
from spendscope.llm.text import flat, mix

#: Bytes in the strings whose hashes stand for a window.
GRAM = 16

#: A hash that occurs more often than this has its windows dealt out one by one.
OFTEN = 2_000


def _eights(data: np.ndarray, more: int = 0) -> np.ndarray:
    """The eight bytes from every place on as one number, first byte highest; zeros follow the end."""
    padded = np.concatenate([data, np.zeros(8 + more, np.uint8)])
    return np.ndarray(len(data) + more, ">u8", padded, strides=(1,)).astype(np.uint64)


def window_keys(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """For every place: whether ``size`` bytes of one text begin there, and the least hash in them."""
    n = len(data)
    inside = np.zeros(n + 1, np.int32)
    fits = np.flatnonzero(np.diff(offsets) >= size)
    np.add.at(inside, offsets[fits], 1)
    np.add.at(inside, offsets[fits + 1] - size + 1, -1)
    eight = _eights(data, size)
    key = (eight[:-8] * np.uint64(0x9E3779B97F4A7C15)) ^ (eight[8:] * np.uint64(0xD6E8FEB86659FD93))
    key = mix(key)
    span, width = size - GRAM + 1, 1
    while 2 * width <= span:
        key = np.minimum(key[:-width], key[width:])
        width *= 2
    if span > width:
        key = np.minimum(key[: width - span], key[span - width :])
    return np.cumsum(inside[:-1]) > 0, key[:n]


def pieces(data: np.ndarray, offsets: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one key: where the first window begins, how many there are, their key."""
    valid, key = window_keys(data, offsets, size)
    if not len(valid):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    change = np.ones(len(valid), bool)
    change[1:] = (key[1:] != key[:-1]) | (valid[1:] != valid[:-1])
    heads = offsets[:-1]
    change[heads[heads < len(valid)]] = True
    at = np.flatnonzero(change)
    n = np.diff(at, append=len(valid))
    keep = valid[at]
    return at[keep], n[keep], key[at[keep]]


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """All places of ``text`` in the order of the suffixes that begin there, compared up to ``depth`` bytes.

    Stage one sorts the suffixes that are smaller than the next one. Stage two goes through the
    order byte by byte: every other suffix comes right after those before it whose next suffix is
    smaller, so the scan itself finds their order.
    """
    n = len(text)
    if not n:
        return np.zeros(0, np.int64)
    step = np.diff(text.astype(np.int16), append=-1)
    other = np.where(step != 0, np.arange(n), n)
    smaller = step[np.minimum.accumulate(other[::-1])[::-1]] > 0  # than the next suffix
    sorted_ = _sort(np.flatnonzero(smaller), _eights(text, depth), depth)
    first = text[sorted_]
    bounds = np.searchsorted(first, np.arange(257))
    waiting: list[list[np.ndarray]] = [[] for _ in range(256)]
    waiting[text[-1]].append(np.array([n - 1]))
    out = []
    for c in range(256):
        layer = np.concatenate(waiting[c]) if waiting[c] else np.zeros(0, np.int64)
        bucket = []
        while len(layer):
            bucket.append(layer)
            layer = layer[layer > 0] - 1
            layer = layer[text[layer] == c]
        bucket = np.concatenate([*bucket, sorted_[bounds[c] : bounds[c + 1]]])
        out.append(bucket)
        before = bucket[bucket > 0] - 1
        before = before[text[before] > c]
        byte = text[before]
        before = before[np.argsort(byte, kind="stable")]
        cuts = np.concatenate([[0], np.cumsum(np.bincount(byte, minlength=256))])
        for b in np.flatnonzero(np.diff(cuts)):
            waiting[b].append(before[cuts[b] : cuts[b + 1]])
    return np.concatenate(out)


def _sort(at: np.ndarray, eight: np.ndarray, depth: int) -> np.ndarray:
    """``at`` in the order of the ``depth`` bytes from each place on; only ties are looked at again."""
    at = at[np.argsort(eight[at])]
    group = np.concatenate([[0], np.cumsum(eight[at][1:] != eight[at][:-1])]) if len(at) else at
    for k in range(8, depth, 8):
        tied = np.zeros(len(at), bool)
        tied[1:] = group[1:] == group[:-1]
        tied[:-1] |= tied[1:]
        i = np.flatnonzero(tied)
        if not len(i):
            break
        next_ = eight[at[i] + k]
        order = np.lexsort((next_, group[i]))
        at[i], next_ = at[i][order], next_[order]
        new = np.zeros(len(at), np.int64)
        new[i[1:]] = (group[i][1:] == group[i][:-1]) & (next_[1:] != next_[:-1])
        group = group + np.cumsum(new)
    return at


def equal_strings(text: np.ndarray, at: np.ndarray, size: int) -> np.ndarray:
    """A number for each place in ``at``, the same where the ``size`` bytes from there on are equal."""
    valid = np.zeros(len(text), bool)
    valid[at] = True
    order = suffix_order(text, size)
    order = order[valid[order]]
    eight = _eights(text, size)
    common = np.arange(1, len(order))  # neighbours whose prefixes are equal so far
    for k in [*range(0, size - 8, 8), size - 8]:
        common = common[eight[order[common] + k] == eight[order[common - 1] + k]]
    new = np.ones(len(order), np.int64)
    new[common] = 0
    group = np.zeros(len(text), np.int64)
    group[order] = np.cumsum(new) - 1
    return group[at]


PIECES = "block int, shard int, texts binary, windows binary, docs binary, starts binary"
SPANS = "block int, starts binary, windows binary"
RESULT = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string, kept binary"


def remove_repeats(docs: DataFrame, size: int = 50) -> DataFrame:
    """Remove every string of at least ``size`` bytes that a document with a smaller id has too.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. A byte of the UTF-8 text
    goes if any ``size`` bytes around it also stand in a document with a smaller ``doc_id``; that is
    judged on the input, so the first document of each string keeps it whole. ``size`` is 24 or more.

    One row per input row: ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches), ``kept_sha256`` and
    ``kept``, the remaining bytes (a cut may split a character). A null text counts as empty. Rows
    with the same ``doc_id`` don't remove from each other; a null ``doc_id`` counts as larger than all
    others. An empty table gives no rows.
    """
    dealt, blocks = deal(docs)

    def keys_of(table: pa.Table) -> np.ndarray:
        return pieces(*flat(table.column("text")), size)[2]

    shared = shared_keys(dealt, blocks, keys_of, OFTEN)

    def send(table: pa.Table, known: pa.Table) -> pa.Table:
        """The pieces of text with shared keys, to the shard of their key."""
        if not len(table):
            return rows_of([], PIECES)
        table = in_order(table)
        data, offsets = flat(table.column("text"))
        start, n, key = pieces(data, offsets, size)
        keep = member(key, joined(known, "keys"))
        start, n, key = start[keep], n[keep], key[keep]
        many = member(key, joined(known, "often"))
        if many.any():  # one window each, at a shard of its own text
            ones = np.repeat(start[many] - np.cumsum(n[many]) + n[many], n[many]) + np.arange(n[many].sum())
            eight, name = _eights(data, size), np.zeros(len(ones), np.uint64)
            for k in [*range(0, size - 8, 8), size - 8]:
                name = mix(name * np.uint64(3) + eight[ones + k])
            start, n = np.concatenate([start[~many], ones]), np.concatenate([n[~many], np.ones(len(ones), np.int64)])
            key = np.concatenate([key[~many], name])
        doc = np.searchsorted(offsets, start, "right") - 1
        shard = ((mix(key) >> np.uint64(32)) * np.uint64(blocks) >> np.uint64(32)).astype(np.int64)
        order = np.argsort(shard, kind="stable")
        cuts = np.searchsorted(shard[order], np.arange(blocks + 1))
        raw, rank, block, rows = data.tobytes(), ranks(table), table.column("block")[0].as_py(), []
        ends = start + n + size - 1
        for s in np.flatnonzero(np.diff(cuts)):
            i = order[cuts[s] : cuts[s + 1]]
            text = b"".join([raw[a:b] for a, b in zip(start[i].tolist(), ends[i].tolist(), strict=True)])
            rows.append((block, int(s), text, n[i].astype("<i4").tobytes(), rank[doc[i]].tobytes(), start[i].tobytes()))
        return rows_of(rows, PIECES)

    def find(table: pa.Table) -> pa.Table:
        """Windows of the shard that a smaller document has too, as stretches of each block's text."""
        columns = {c: table.column(c).to_pylist() for c in ("texts", "windows", "docs", "starts")}
        n = np.concatenate([np.frombuffer(x, "<i4") for x in columns["windows"]]).astype(np.int64)
        doc, start = (np.concatenate([np.frombuffer(x, np.int64) for x in columns[c]]) for c in ("docs", "starts"))
        source = np.repeat(np.arange(len(table)), [len(x) // 4 for x in columns["windows"]])
        raw, cuts = b"".join(columns["texts"]), np.concatenate([[0], np.cumsum(n + size - 1)]).tolist()
        seen: dict[bytes, int] = {}
        which = np.array([seen.setdefault(raw[a:b], len(seen)) for a, b in zip(cuts, cuts[1:], strict=False)])

        # Equal pieces are sorted once, for the smallest document that has them.
        least = np.full(len(seen), np.iinfo(np.int64).max)
        np.minimum.at(least, which, doc)
        own = np.array([len(x) - size + 1 for x in seen])
        begin = np.cumsum(own + size - 1) - own - size + 1
        first = np.cumsum(own) - own
        at = np.repeat(begin - first, own) + np.arange(own.sum())
        group = equal_strings(np.frombuffer(b"".join(seen), np.uint8), at, size)
        smallest = np.full(group.max() + 1, np.iinfo(np.int64).max)
        np.minimum.at(smallest, group, np.repeat(least, own))
        smallest = smallest[group]

        head = np.cumsum(n) - n
        inner = np.arange(n.sum()) - np.repeat(head, n)
        hit = smallest[np.repeat(first[which], n) + inner] < np.repeat(doc, n)
        edge = np.flatnonzero(hit & ~(np.concatenate([[False], hit[:-1]]) & (inner > 0)))
        last = np.flatnonzero(hit & ~(np.concatenate([hit[1:], [False]]) & np.concatenate([inner[1:] > 0, [False]])))
        piece = np.searchsorted(head, edge, "right") - 1
        blocks_, rows = table.column("block").to_pylist(), []
        bounds = np.searchsorted(source[piece], np.arange(len(table) + 1))
        for b, i, j in zip(blocks_, bounds, bounds[1:], strict=False):
            if j > i:
                p = piece[i:j]
                place = start[p] + edge[i:j] - head[p]
                rows.append((b, place.tobytes(), (last[i:j] - edge[i:j] + 1).astype("<i4").tobytes()))
        return rows_of(rows, SPANS)

    found = dealt.groupBy("block").cogroup(shared.groupBy("block")).applyInArrow(send, PIECES).groupBy("shard").applyInArrow(find, SPANS)

    def remove(table: pa.Table, spans: pa.Table) -> pa.Table:
        if not len(table):
            return rows_of([], RESULT)
        table = in_order(table)
        data, offsets = flat(table.column("text"))
        start, windows = (
            np.concatenate([np.zeros(0, kind), *(np.frombuffer(x, kind) for x in spans.column(c).to_pylist())])
            for c, kind in (("starts", np.int64), ("windows", "<i4"))
        )
        steps = np.zeros(len(data) + 1, np.int32)
        np.add.at(steps, start, 1)
        np.add.at(steps, start + windows + size - 1, -1)
        gone = np.cumsum(steps[:-1]) > 0
        rows, ids = [], table.column("doc_id").to_pylist()
        for doc_id, a, b in zip(ids, offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
            own = gone[a:b]
            n = int(np.count_nonzero(own))
            spans_here = int(np.count_nonzero(own[1:] & ~own[:-1])) + int(own[0]) if n else 0
            kept = data[a:b][~own].tobytes() if n else data[a:b].tobytes()
            rows.append((doc_id, b - a, n, spans_here, hashlib.sha256(kept).hexdigest(), kept))
        return rows_of(rows, RESULT)

    return dealt.groupBy("block").cogroup(found.groupBy("block")).applyInArrow(remove, RESULT)
