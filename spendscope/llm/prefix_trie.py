"""The trie of everything that conversations have in common from their first turn on.

A conversation's first turns are named by a running digest, so a node of the trie is a
digest and its conversations are those that have it. Most turns lie in tails that only
one conversation has. A count-min sketch of all digests never counts too few, so where
it says one, that is proof: what follows is written out where it lies. Only the first
turns that may be shared are shuffled and counted exactly.

A node belongs to its smallest conversation. A conversation owns an unbroken rest of its
own path, so what a subtree adds up to is a sum over the conversations that pass its top.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.operators.joins import split_hot_join, tasks
from spendscope.session import materialize

#: Counters for each digest, and most places of a counter row. The sketch takes at most 48 MB, whatever its input.
COUNTERS, WIDEST = 3, 1 << 24

#: Counters that travel together.
PART = 1 << 16

#: Most characters of conversation numbers in one row.
LIST_CHARS = 1_000_000

PATHS = "conv_id long, depth long, prefix binary, parent binary, n_bytes long, last boolean"


def _chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Name every turn by the turns up to it. Turns come in order, so one row at a time is held back."""
    names = [f.split()[0] for f in PATHS.split(", ")]
    held = None
    for batch in batches:
        rows = []
        for conv_id, turn, n_bytes in zip(*(batch.column(c).to_pylist() for c in ("conv_id", "name", "n_bytes")), strict=True):
            same = held is not None and held[0] == conv_id
            if held is not None:
                rows.append((*held, not same))
            depth, parent = (held[1], held[2]) if same else (0, b"")
            held = (conv_id, depth + 1, hashlib.blake2b(parent + turn, digest_size=16).digest(), parent, n_bytes)
        if rows:
            yield _batch(rows, names)
    if held is not None:
        yield _batch([(*held, True)], names)


def _batch(rows: list[tuple], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows, strict=True)], names)


def _places(digests: pa.Array, width: int) -> np.ndarray:
    """A place in each row of counters for every digest."""
    raw = np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 2)
    rows = np.arange(COUNTERS, dtype=np.uint64)[:, None]
    return ((raw[:, 0] + rows * (raw[:, 1] | np.uint64(1))) % np.uint64(width) + rows * np.uint64(width)).astype(np.int64)


def _sketch(paths: DataFrame, width: int) -> np.ndarray:
    """How often each place is taken by a digest of ``paths``, up to 255 times."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros(COUNTERS * width, np.uint8)
        for batch in batches:
            place, n = np.unique(_places(batch.column("prefix"), width), return_counts=True)
            seen[place] = np.minimum(seen[place] + n, 255)
        for i in range(0, len(seen), PART):
            if seen[i : i + PART].any():
                yield _batch([(i, seen[i : i + PART].tobytes())], ["part", "counts"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts").to_pylist(), strict=True):
                counts = np.frombuffer(counts, np.uint8).astype(np.int16)
                total[part] = np.minimum(total.get(part, np.int16(0)) + counts, 255)
        for part, counts in total.items():
            yield _batch([(part, counts.astype(np.uint8).tobytes())], ["part", "counts"])

    kind = "part long, counts binary"
    out = np.zeros(COUNTERS * width, np.uint8)
    for part, counts in paths.select("prefix").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind).collect():
        out[part : part + len(counts)] = np.frombuffer(counts, np.uint8)
    return out


def _screened(paths: DataFrame) -> DataFrame:
    """``paths`` with ``alone``: whether the sketch proves that no other conversation has the turns before this one."""
    width = min(WIDEST, max(PART, 1 << (4 * paths.count()).bit_length()))
    sketch = _sketch(paths, width)

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parent, alone = batch.column("parent"), np.zeros(len(batch), bool)
            deep = np.flatnonzero(batch.column("depth").to_numpy() > 1)
            if len(deep):
                alone[deep] = sketch[_places(parent.take(pa.array(deep)), width)].min(0) == 1
            yield batch.append_column("alone", pa.array(alone))

    return paths.mapInArrow(screen, f"{PATHS}, alone boolean")


def _lists(ends: DataFrame) -> DataFrame:
    """``prefix`` and ``ends_sha256``, of its conversations' numbers in order, joined by commas.

    Numbers are first joined in ranges over all tasks, so that a node where very many conversations end is a few rows.
    """

    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, first, held, size = None, None, [], 0
        for batch in batches:
            for p, conv_id in zip(batch.column("prefix").to_pylist(), batch.column("conv_id").to_pylist(), strict=True):
                if held and (p != prefix or size > LIST_CHARS):
                    yield _batch([(prefix, first, ",".join(held))], ["prefix", "first", "ids"])
                    held, size = [], 0
                if not held:
                    prefix, first = p, conv_id
                held.append(str(conv_id))
                size += len(held[-1]) + 1
        if held:
            yield _batch([(prefix, first, ",".join(held))], ["prefix", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prefix, sha = None, None
        for batch in batches:
            rows = []
            for p, ids in zip(batch.column("prefix").to_pylist(), batch.column("ids").to_pylist(), strict=True):
                if sha is not None and p == prefix:
                    sha.update(b",")
                else:
                    if sha is not None:
                        rows.append((prefix, sha.hexdigest()))
                    prefix, sha = p, hashlib.sha256()
                sha.update(ids.encode())
            if rows:
                yield _batch(rows, ["prefix", "ends_sha256"])
        if sha is not None:
            yield _batch([(prefix, sha.hexdigest())], ["prefix", "ends_sha256"])

    order = ["prefix", "conv_id"]
    joined = ends.select(*order).repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(join, "prefix binary, first long, ids string")
    return joined.repartition("prefix").sortWithinPartitions("prefix", "first").mapInArrow(digest, "prefix binary, ends_sha256 string")


def _subtrees(nodes: DataFrame, shared: DataFrame) -> DataFrame:
    """``prefix``, ``n_leaves`` and ``saved_bytes`` of whole subtrees.

    Every node's own part stands at its owner; each conversation adds up what it owns from a turn on.
    """
    own = nodes.select("conv_id", "depth", "leaf", "saved", F.lit(None).cast("binary").alias("prefix"))
    passing = shared.select("conv_id", "depth", F.lit(0).alias("leaf"), F.lit(0).alias("saved"), "prefix")
    from_here = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    summed = own.unionByName(passing).select(
        "prefix", F.sum("leaf").over(from_here).alias("leaf"), F.sum("saved").over(from_here).alias("saved")
    )
    return summed.where("prefix is not null").groupBy("prefix").agg(F.sum("leaf").alias("n_leaves"), F.sum("saved").alias("saved_bytes"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The trie of the turns that conversations begin with.

    ``turns`` has an integer ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored. A conversation's turns are
    ordered by ``turn``, a missing one first; of several with one number, their content decides. A null role or text is an
    empty one. Turns without a ``conv_id`` belong to no conversation and are left out. ``conversations`` lists the
    ``conv_id`` of all conversations, so that those without turns count too; repeats don't matter.

    Every different sequence of first turns, equal in role and text, is a node; the root is the empty sequence. One row per node:
    ``conv_id``, the smallest conversation that begins so; ``depth``, its turns; ``parent_conv_id``, the parent node's
    ``conv_id`` (null at the root); ``n_convs``, the conversations that begin so; ``n_children``; ``n_leaves``, the
    nodes without children in its subtree, itself included; ``saved_bytes``, the text of last turns that need not be read again in
    the subtree; and ``ends_sha256``, of the conversations that end there. Without conversations there are no rows.
    """
    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    name = F.unhex(F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(" "), role, text), 256))
    named = turns.where("conv_id is not null").select(
        F.col("conv_id").cast("long"), "turn", name.alias("name"), F.octet_length(text).cast("long").alias("n_bytes")
    )
    ordered = named.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "name")
    paths = materialize(ordered.select("conv_id", "name", "n_bytes").mapInArrow(_chain, PATHS))
    screened = materialize(_screened(paths))

    shared = screened.where("not alone")
    ended = F.sum(F.col("last").cast("long")).alias("ended")
    counted = materialize(
        shared.groupBy("prefix", "parent", "depth", "n_bytes").agg(F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs"), ended)
    )
    children = materialize(counted.where("depth > 1").groupBy("parent").agg(F.count("*").alias("n_children")))
    parents = counted.select(F.col("prefix").alias("parent"), F.col("conv_id").alias("parent_conv_id"), F.col("n_convs").alias("parent_n"))
    hot = children.where(F.col("n_children") * tasks(turns) > counted.count()).select("parent")
    # The root is known: nodes right below it look for no parent.
    below = F.when(F.col("depth") > 1, F.col("parent"))
    placed = split_hot_join(counted.withColumn("parent", below), parents, "parent", "left", hot)
    alone = F.col("n_convs") == 1
    found = placed.drop("parent").join(children.withColumnRenamed("parent", "prefix"), "prefix", "left")
    found = found.withColumn("n_children", F.when(alone, 1 - F.col("ended")).otherwise(F.coalesce("n_children", F.lit(0))))
    # A conversation's own tail holds one leaf; it counts where the tail begins.
    leaf = F.when(alone, (F.col("depth") == 1) | (F.coalesce("parent_n", F.lit(0)) > 1)).otherwise(F.col("n_children") == 0)
    nodes = materialize(found.withColumns({"leaf": leaf.cast("long"), "saved": (F.col("n_convs") - 1) * F.col("n_bytes")}))

    starts = paths.where("depth = 1").select("conv_id")
    every = (starts if conversations is None else conversations.where("conv_id is not null").select(F.col("conv_id").cast("long")).union(starts)).distinct()
    silent = every.join(starts, "conv_id", "left_anti").select(F.lit(b"").alias("prefix"), "conv_id")
    lists = materialize(_lists(shared.where("last").select("prefix", "conv_id").union(silent)))

    nothing = F.sha2(F.lit(""), 256)
    ends = F.coalesce("ends_sha256", nothing).alias("ends_sha256")
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256"]
    all_convs, first = every.agg(F.count("*"), F.min("conv_id")).first()
    top = nodes.agg(
        F.count(F.when(F.col("depth") == 1, 1)).alias("n_children"),
        F.greatest(F.coalesce(F.sum("leaf"), F.lit(0)), F.lit(1)).alias("n_leaves"),
        F.coalesce(F.sum("saved"), F.lit(0)).alias("saved_bytes"),
    )
    root = top.withColumns(
        {"conv_id": F.lit(first), "depth": F.lit(0), "parent_conv_id": F.lit(None), "n_convs": F.lit(all_convs), "prefix": F.lit(b"")}
    ).where(F.col("n_convs") > 0).join(lists, "prefix", "left").select(*columns[:-1], ends)
    inner = nodes.join(_subtrees(nodes, shared), "prefix").join(lists, "prefix", "left").select(
        "conv_id",
        "depth",
        F.when(F.col("depth") == 1, F.lit(first)).otherwise(F.coalesce("parent_conv_id", "conv_id")).alias("parent_conv_id"),
        "n_convs",
        "n_children",
        F.when(alone, 1).otherwise(F.col("n_leaves")).alias("n_leaves"),
        "saved_bytes",
        ends,
    )
    tails = screened.where("alone").select(
        "conv_id",
        "depth",
        F.col("conv_id").alias("parent_conv_id"),
        F.lit(1).alias("n_convs"),
        (~F.col("last")).cast("long").alias("n_children"),
        F.lit(1).alias("n_leaves"),
        F.lit(0).alias("saved_bytes"),
        F.when(F.col("last"), F.sha2(F.col("conv_id").cast("string"), 256)).otherwise(nothing).alias("ends_sha256"),
    )
    out = root.union(inner).union(tails)
    return out.select(*[F.col(c).cast("long") for c in columns[:-1]], "ends_sha256")
