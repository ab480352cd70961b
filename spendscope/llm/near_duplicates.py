"""Near-duplicate documents by weighted MinHash.

A document is a bag of five-word shingles that knows how often each occurs. Two
documents are near-duplicates if the bags' common part holds at least a threshold of
their union. Signatures come from BagMinHash: every shingle runs a random process
whose points fall into the signature's registers, more of them the more often the
shingle occurs, and a register keeps its earliest point. Equal registers are then
as likely as the bags are similar. A document stops as soon as no later point can win a
register, so the work hardly depends on the signature's length.

Documents that agree in a band of registers are compared exactly, but never all with
all: equal texts count once, each bucket first compares its members with one of them, and members
that are already linked, directly or through others, need no comparison. Of the rest, only those are
compared that share a shingle so rare that similar documents must have one in common.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from spendscope.llm.text import Words, flat, mix, runs, slices, words
from spendscope.session import materialize

#: Words in a shingle.
SHINGLE = 5

#: Registers, and how many of them make a band. Bags of similarity 0.8 share a band with a chance of 0.99995.
REGISTERS, BAND = 128, 5

#: Rounds in which a bucket's members meet one of them before the rest meets by rare shingles.
TURNS = 2

#: Ratio of the sizes at which a class of bag sizes ends and begins.
SIZE_STEP = 1.05

#: Pairs whose registers agree less often than the threshold by this are not compared: four standard deviations.
MARGIN = 0.15

#: Next rarer shingles that a document's shingle knows, so that a pair sharing many of them meets once, not at each.
RARER = 8

#: Documents handled at once.
ROWS = 2_000


def bags(found: Words, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, shingle and count of all different shingles. Shorter texts are one shingle."""
    name, doc = runs(found.name, SHINGLE), found.doc
    whole = doc[: len(name)] == doc[SHINGLE - 1 :]
    name, doc = name[whole], doc[: len(whole)][whole]
    size = np.bincount(found.doc, minlength=n)
    short = np.flatnonzero((size > 0) & (size < SHINGLE))
    if len(short):
        ends = np.searchsorted(found.doc, short)
        own = [runs(found.name[a : a + s], int(s))[0] for a, s in zip(ends, size[short], strict=True)]
        name, doc = np.append(name, np.array(own, np.uint64)), np.append(doc, short)
    key = np.sort((doc.astype(np.uint64) << np.uint64(48)) | (name >> np.uint64(16)))
    at = np.flatnonzero(np.diff(key, prepend=~key[:1]) != 0)
    return (key[at] >> np.uint64(48)).astype(np.int64), key[at] & np.uint64((1 << 48) - 1), np.diff(at, append=len(key))


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n: int) -> np.ndarray:
    """The earliest point in every register of every document; infinity without shingles.

    A count of c covers the weights up to c. They are cut at 1, 2, 4, ...: each stretch has a process
    of its own whose rate is its length, and a point counts if its weight lies within c. So two
    documents see the same points wherever both counts reach.
    """
    stretch, top = [np.arange(len(doc))], [np.zeros(len(doc), np.int64)]
    high = 1
    while len(more := np.flatnonzero(count > high)):
        stretch.append(more)
        top.append(np.full(len(more), high))
        high *= 2
    which, begin = np.concatenate(stretch), np.concatenate(top)
    doc, count, state = doc[which], count[which], mix(shingle[which] * np.uint64(2) + np.uint64(1) + mix(begin.astype(np.uint64)))
    rate, time = np.maximum(begin, 1), np.zeros(len(which))
    registers = np.full(n * REGISTERS, np.inf)
    while len(doc):
        state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        time = time - np.log(((state >> np.uint64(11)) + np.uint64(1)) * 2.0**-53) / rate
        place = doc * REGISTERS + (state & np.uint64(REGISTERS - 1)).astype(np.int64)
        wide = np.flatnonzero(begin > 1)
        fits = np.ones(len(doc), bool)
        fits[wide] = begin[wide] + (mix(state[wide]) % begin[wide].astype(np.uint64)).astype(np.int64) < count[wide]
        np.minimum.at(registers, place[fits], time[fits])
        last = registers.reshape(n, REGISTERS).max(axis=1)
        rest = np.flatnonzero(time < last[doc])
        doc, count, state, rate, time, begin = (x[rest] for x in (doc, count, state, rate, time, begin))
    return registers.reshape(n, REGISTERS)


def bands(registers: np.ndarray) -> np.ndarray:
    """A key for each band of each document."""
    n = REGISTERS // BAND
    part = registers[:, : n * BAND].copy().view(np.uint64).reshape(len(registers), n, BAND)
    key = np.tile(mix(np.arange(1, n + 1, dtype=np.uint64)), (len(registers), 1))
    for k in range(BAND):
        key = mix(key * np.uint64(3) + part[:, :, k])
    return key


def _signed(docs: DataFrame) -> DataFrame:
    """Name of the whole text, band keys and a byte of each register for every document; null without words."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for part in slices(batch.slice(at, ROWS), limit=4_000_000):
                    found = words(*flat(part.column("text")))
                    n = part.num_rows
                    registers = signatures(*bags(found, n), n)
                    key = bands(registers).view(np.int64)
                    marks = (mix(registers.view(np.uint64)) >> np.uint64(56)).astype(np.uint8)
                    ends = np.searchsorted(found.doc, np.arange(n + 1))
                    place = (np.arange(len(found.doc)) - ends[found.doc]).astype(np.uint64)
                    sums = [np.concatenate([[np.uint64(0)], np.cumsum(mix(found.name + mix(place + np.uint64(s))))]) for s in (1, 2**40)]
                    name = np.stack([(s[ends[1:]] - s[ends[:-1]]).astype("<u8") for s in sums], axis=1)
                    some = ends[1:] > ends[:-1]
                    yield pa.RecordBatch.from_arrays(
                        [
                            part.column("doc_id"),
                            pa.array([x.tobytes() if s else None for x, s in zip(name, some, strict=True)], pa.binary()),
                            pa.array([x if s else None for x, s in zip(key, some, strict=True)], pa.list_(pa.int64())),
                            pa.array([x.tobytes() if s else None for x, s in zip(marks, some, strict=True)], pa.binary()),
                        ],
                        ["doc_id", "name", "bands", "marks"],
                    )

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(sign, "doc_id long, name binary, bands array<long>, marks binary")


def occurrences(texts: pa.Array) -> list[np.ndarray]:
    """Each text's bag as a sorted set: the k-th time that a shingle occurs has a name of its own."""
    doc, shingle, count = bags(words(*flat(texts)), len(texts))
    nth = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    name = mix(np.repeat(shingle, count) + mix(nth.astype(np.uint64)))
    return [np.sort(x) for x in np.split(name, np.searchsorted(np.repeat(doc, count), np.arange(1, len(texts))))]


def similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Common part of two bags by their union, exactly."""
    both = np.sort(np.concatenate([a, b]))
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common / max(1, len(both) - common)


def _bags_of(docs: DataFrame) -> DataFrame:
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, ROWS):
                for part in slices(batch.slice(at, ROWS), limit=4_000_000):
                    held = pa.array([x.tobytes() for x in occurrences(part.column("text"))], pa.binary())
                    yield pa.RecordBatch.from_arrays([part.column("doc_id"), held], ["doc_id", "bag"])

    return docs.select("doc_id", "text").mapInArrow(read, "doc_id long, bag binary")


def _alike(pairs: DataFrame, marks: DataFrame, least: float) -> DataFrame:
    """Those ``pairs`` whose registers agree often enough to be worth a comparison."""

    def estimate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            a, b = (flat(batch.column(c))[0].reshape(-1, REGISTERS) for c in ("ma", "mb"))
            yield batch.select(["a", "b"]).filter(pa.array((a == b).mean(axis=1) >= least))

    left, right = (marks.select(F.col("doc_id").alias(x), F.col("marks").alias(f"m{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "ma", "mb").mapInArrow(estimate, "a long, b long")


def _linked(pairs: DataFrame, bags: DataFrame, threshold: float) -> DataFrame:
    """Those ``pairs`` (a, b) whose bags are similar enough."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bags = ([np.frombuffer(x, np.uint64) for x in batch.column(c).to_pylist()] for c in ("xa", "xb"))
            near = [similarity(a, b) >= threshold for a, b in zip(*bags, strict=True)]
            yield batch.select(["a", "b"]).filter(pa.array(near, pa.bool_()))

    left, right = (bags.select(F.col("doc_id").alias(x), F.col("bag").alias(f"x{x}")) for x in "ab")
    return pairs.join(left, "a").join(right, "b").select("a", "b", "xa", "xb").mapInArrow(compare, "a long, b long")


def components(links: DataFrame) -> DataFrame:
    """The smallest member of each connected group, for all members but itself: (doc_id, class_id).

    Each round, all larger neighbours of a member, and then all smaller ones, are tied to the smallest neighbour, until
    every member is tied to the smallest of its group alone. The number of links never grows.
    """
    links = materialize(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    while not _settled(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
        large = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        links = materialize(small.where("a != b").distinct())
    return links.toDF("doc_id", "class_id")


def _settled(links: DataFrame) -> bool:
    """Whether every member has one link, to a member that has none."""
    if not links.groupBy("a").count().where("count > 1").isEmpty():
        return False
    return links.join(links.select(F.col("b").alias("a")).distinct(), "a", "left_semi").isEmpty()


def classes(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Group documents that are near-duplicates, directly or through others.

    ``docs`` needs an integer ``doc_id`` and ``text``; other columns are ignored. Words are runs without ASCII
    white space; a text of fewer than five is one shingle. One row per input row: ``doc_id`` and ``class_id``, the
    smallest ``doc_id`` of its class, its own if it has no near-duplicates. Texts without words (null too) are alone. A
    null ``doc_id`` joins the class of an equal text, else its class is null. Empty tables give no rows.
    """
    signed = materialize(_signed(docs))
    first = signed.where("name is not null").groupBy("name").agg(F.min("doc_id").alias("first"))
    first = materialize(first)
    alone = signed.join(first.select(F.col("first").alias("doc_id")), "doc_id", "left_semi")
    keys = alone.dropDuplicates(["doc_id"]).select("doc_id", F.explode("bands").alias("key"))
    crowded = keys.groupBy("key").count().where("count > 1").select("key")
    members = materialize(keys.join(crowded, "key").withColumn("g", F.col("doc_id")))
    some = members.select("doc_id").distinct()
    texts = docs.select(F.col("doc_id").cast("long"), "text").dropna().join(some, "doc_id", "left_semi")
    contents = materialize(_bags_of(texts.dropDuplicates(["doc_id"])))
    marks = materialize(alone.select("doc_id", "marks").join(some, "doc_id", "left_semi").dropDuplicates(["doc_id"]))

    # Each turn compares the members of a bucket with one of them; what is still apart then meets by rare shingles.
    known = members.limit(0).select("doc_id", F.col("doc_id").alias("class_id"))
    for turn in range(TURNS + 1):
        if members.isEmpty():
            break
        if turn < TURNS:
            asked, members = _hubs(members, turn)
            asked = _alike(_apart(asked, known), marks, threshold - MARGIN)
        else:
            asked, members = _strangers(members, contents, threshold), members.limit(0)
        new = materialize(_linked(asked, contents, threshold))
        if not new.isEmpty():
            known = _merged(known, new)
        members = materialize(_open(members, known))
    joined = first.join(_group_of("first", known, "class_id"), "first", "left")
    group = F.coalesce("class_id", "first").alias("class_id")
    return signed.select("doc_id", "name").join(joined.select("name", group), "name", "left").select(
        "doc_id", F.coalesce("class_id", "doc_id").alias("class_id")
    )


def _pair(a: str, b: str) -> list[Column]:
    return [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]


def _hubs(members: DataFrame, turn: int) -> tuple[DataFrame, DataFrame]:
    """Pairs of each bucket's members with one of them, and the other members.

    The choice is the smallest id at first and then by a hash of bucket and member, so that a document
    meets another one in each of its buckets.
    """
    by = F.xxhash64("key", "doc_id") if turn else F.col("doc_id")
    hub = members.groupBy("key").agg(F.min(F.struct(by.alias("by"), "doc_id"))["doc_id"].alias("hub"))
    others = members.join(hub, "key").where("doc_id != hub")
    return others.select(*_pair("doc_id", "hub")).distinct(), others.select("key", "doc_id", "g")


def _strangers(members: DataFrame, contents: DataFrame, threshold: float) -> DataFrame:
    """Pairs of members of different groups that share one of their rarest shingles, as all similar ones do.

    Rank the shingles of a bag from the most frequent to the rarest, in one order for all bags. The rarest that two
    bags share then ranks, in both, at least as high as the number that they share. So only shingles of a rank that
    similar bags need are keys, and a passage that many documents have brings none of them together. As larger
    partners need more in common, bags meet separately for each class of partner sizes. Two bags that share several
    rare shingles have the rarest of them as a key too, so they needn't meet at one if they share a slightly rarer one.
    """
    least, step = threshold / (1 + threshold), np.log(SIZE_STEP)
    each = _shingles(contents.join(members.select("doc_id", "g").distinct(), "doc_id"))
    shared = each.groupBy("shingle").count().where("count > 1")
    order = Window.partitionBy("doc_id").orderBy(F.desc("count"), "shingle")
    ranked = each.join(shared, "shingle").withColumns(
        {"rank": F.row_number().over(order), "rarer": F.collect_list("shingle").over(order.rowsBetween(1, RARER))}
    )
    rare = ranked.where(F.col("rank") >= F.col("size") * threshold - 1e-6)
    size_class = [F.floor(F.log(F.col("size") * x) / step + slack) for x, slack in ((threshold, -1e-9), (1 / threshold, 1e-9))]
    met = rare.withColumn("own", F.floor(F.log("size") / step)).withColumn("other", F.explode(F.sequence(*size_class)))
    met = met.where(F.col("rank") >= (F.col("size") + F.exp(F.col("other") * step)) * least - 1e-6)
    met = materialize(met.withColumn("small", F.least("own", "other")).withColumn("large", F.greatest("own", "other")))
    key = ["shingle", "small", "large"]
    left, right = (
        met.where(f"own = {side}").select(*key, *[F.col(c).alias(c + x) for c in ("doc_id", "g", "size", "rank", "rarer")])
        for side, x in (("small", "_a"), ("large", "_b"))
    )
    enough = F.least("rank_a", "rank_b") >= (F.col("size_a") + F.col("size_b")) * least - 1e-6
    once = "g_a != g_b and (small < large or doc_id_a < doc_id_b) and not arrays_overlap(rarer_a, rarer_b)"
    return left.join(right, key).where(once).where(enough).select(*_pair("doc_id_a", "doc_id_b")).distinct()


def _shingles(bags: DataFrame) -> DataFrame:
    """One row for each shingle of each bag."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "bag", limit=4_000_000):
                data, offsets = flat(part.column("bag"))
                size = np.diff(offsets) // 8
                rows = pa.array(np.repeat(np.arange(len(size)), size))
                sizes = pa.array(np.repeat(size, size))
                held = pa.array(np.frombuffer(data.tobytes(), np.int64))
                columns = [part.column("doc_id").take(rows), part.column("g").take(rows), sizes, held]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "g", "size", "shingle"])

    return bags.select("doc_id", "g", "bag").mapInArrow(spread, "doc_id long, g long, size long, shingle long")


def _group_of(doc: str, known: DataFrame, name: str) -> DataFrame:
    return known.select(F.col("doc_id").alias(doc), F.col("class_id").alias(name))


def _grouped(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """``pairs`` with the groups of both documents, ``ga`` and ``gb``."""
    found = pairs.join(_group_of("a", known, "ga"), "a", "left").join(_group_of("b", known, "gb"), "b", "left")
    return found.select("a", "b", F.coalesce("ga", "a").alias("ga"), F.coalesce("gb", "b").alias("gb"))


def _apart(pairs: DataFrame, known: DataFrame) -> DataFrame:
    """Pairs whose documents aren't in one group yet."""
    return _grouped(pairs, known).where("ga != gb").select("a", "b")


def _merged(known: DataFrame, new: DataFrame) -> DataFrame:
    """The groups after ``new`` links. Only whole groups are connected, so earlier links aren't followed again."""
    joined = components(_grouped(new, known).select(F.col("ga").alias("a"), F.col("gb").alias("b")))
    moved = known.join(_group_of("class_id", joined, "now"), "class_id", "left")
    return materialize(moved.select("doc_id", F.coalesce("now", "class_id").alias("class_id")).union(joined))


def _open(members: DataFrame, known: DataFrame) -> DataFrame:
    """Members of the buckets that still hold more than one group."""
    grouped = members.drop("g").join(_group_of("doc_id", known, "g"), "doc_id", "left").withColumn("g", F.coalesce("g", "doc_id"))
    mixed = grouped.groupBy("key").agg(F.min("g").alias("x"), F.max("g").alias("y")).where("x != y").select("key")
    return grouped.join(mixed, "key").select("key", "doc_id", "g")
