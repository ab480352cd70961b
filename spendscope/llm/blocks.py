"""Finding what documents have in common when no machine can hold them all.

Documents are dealt into blocks of a few megabytes. A block names the stretches of
its texts by 64-bit keys and asks, for all its different keys at once, which of
them other blocks know too. The questions are sorted by key and cut into shards,
so a shard sees every key of its range at most once per block, however often a
stretch repeats. Both ways only packed arrays travel, and the texts themselves are
shuffled once: every step over the blocks reads the same exchange.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.text import rest_of

#: Text in a block. More makes fewer, larger messages and takes more memory in each task.
BLOCK_BYTES = 4_000_000

ASKED = "block int, shard int, keys binary, counts binary"
SHARED = "block int, keys binary, often binary"

NONE = np.zeros(0, np.uint64)


def deal(docs: DataFrame, block_bytes: int = BLOCK_BYTES) -> tuple[DataFrame, int]:
    """``doc_id``, ``text``, ``rest`` and ``block`` of all documents, and the number of blocks."""
    size = F.octet_length("text")
    total = docs.agg(F.sum(size)).first()[0] or 0
    n = max(1, math.ceil(total / block_bytes))
    block = F.pmod(F.xxhash64("doc_id", "text"), F.lit(n)).cast("int")
    return docs.select("doc_id", "text", rest_of(docs)[0], block.alias("block")), n


def in_order(table: pa.Table) -> pa.Table:
    """A block's documents by ``doc_id``, a null last: shuffled rows arrive in any order."""
    return table.sort_by([("doc_id", "ascending"), ("text", "ascending")])


def ranks(table: pa.Table) -> np.ndarray:
    """``doc_id`` as numbers to compare; a null is larger than all others."""
    return table.column("doc_id").cast(pa.int64()).fill_null(np.iinfo(np.int64).max).to_numpy()


def squeeze(keys: np.ndarray) -> bytes:
    """Sorted 64-bit numbers as the first one and the steps between them, in as few bytes each as all need."""
    steps = np.diff(keys).astype("<u8")
    width = max(1, (int(steps.max(initial=0)).bit_length() + 7) // 8)
    return bytes([width]) + keys[:1].astype("<u8").tobytes() + steps.view(np.uint8).reshape(-1, 8)[:, :width].tobytes()


def unsqueeze(packed: bytes) -> np.ndarray:
    if len(packed) == 1:
        return NONE
    held = np.frombuffer(packed, np.uint8, offset=9).reshape(-1, packed[0])
    steps = np.zeros((len(held) + 1, 8), np.uint8)
    steps[0] = np.frombuffer(packed, np.uint8, 8, 1)
    steps[1:, : packed[0]] = held
    return np.cumsum(steps.view("<u8").ravel(), dtype=np.uint64)


def distinct(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different keys in order, and how often each occurs."""
    keys = np.sort(keys)
    at = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    return keys[at], np.diff(at, append=len(keys))


def by_shard(keys: np.ndarray, shards: int) -> Iterator[tuple[int, slice]]:
    """Cut sorted keys where a new shard's range begins."""
    shard = ((keys >> np.uint64(32)) * np.uint64(shards)) >> np.uint64(32)
    cuts = [0, *(np.flatnonzero(shard[1:] != shard[:-1]) + 1), len(keys)]
    for a, b in zip(cuts, cuts[1:], strict=False):
        if b > a:
            yield int(shard[a]), slice(a, b)


def member(values: np.ndarray, of: np.ndarray) -> np.ndarray:
    """Which values occur in the sorted array ``of``."""
    if not len(of):
        return np.zeros(len(values), bool)
    return of[np.minimum(np.searchsorted(of, values), len(of) - 1)] == values


def shared_keys(dealt: DataFrame, shards: int, keys_of: Callable[[pa.Table], np.ndarray], often: int) -> DataFrame:
    """For every block, those of its keys that occur twice or more among all documents.

    ``keys_of`` gives the keys of a block's documents with repeats. ``often`` lists the keys among
    them that occur more than ``often`` times.
    """

    def ask(table: pa.Table) -> pa.Table:
        keys, counts = distinct(keys_of(in_order(table)))
        rows = [
            (shard, squeeze(keys[part]), np.minimum(counts[part], 255).astype(np.uint8).tobytes())
            for shard, part in by_shard(keys, shards)
        ]
        block = table.column("block")[0].as_py()
        return rows_of([(block, *r) for r in rows], ASKED)

    def answer(table: pa.Table) -> pa.Table:
        asked = [unsqueeze(x) for x in table.column("keys").to_pylist()]
        counts = [np.frombuffer(x, np.uint8) for x in table.column("counts").to_pylist()]
        every, n = np.concatenate(asked), np.concatenate(counts)
        order = np.argsort(every)
        every, n = every[order], n[order].astype(np.int64)
        at = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
        total = np.add.reduceat(n, at)
        known, many = every[at][total > 1], every[at][total > often]
        rows = [
            (block, squeeze(k[member(k, known)]), squeeze(k[member(k, many)]))
            for block, k in zip(table.column("block").to_pylist(), asked, strict=True)
        ]
        return rows_of(rows, SHARED)

    return dealt.groupBy("block").applyInArrow(ask, ASKED).groupBy("shard").applyInArrow(answer, SHARED)


TYPES = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary(), "string": pa.string()}


def rows_of(rows: list[tuple], schema: str) -> pa.Table:
    """An Arrow table of ``rows`` with the columns of ``schema``."""
    fields = [f.split() for f in schema.split(", ")]
    columns = list(zip(*rows, strict=True)) if rows else [()] * len(fields)
    return pa.table({name: pa.array(c, TYPES[kind]) for (name, kind), c in zip(fields, columns, strict=True)})


def joined(table: pa.Table, column: str) -> np.ndarray:
    """All keys of the packed arrays in ``column``, sorted."""
    return np.sort(np.concatenate([NONE, *(unsqueeze(x) for x in table.column(column).to_pylist() if x is not None)]))
