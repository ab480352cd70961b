"""Grouping the spelling variants of a corpus's words.

Two words differ by one inserted, deleted or replaced character exactly if their common
prefix and common suffix together reach the longer word's length minus one. One of the
two then covers half of the longer word, so only words that share a half are compared:
as tiles of padded matrices of code points, all rows of a tile with all others at once.
A half that very many words share is cut into blocks, and each pair of blocks is a tile.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from spendscope.session import materialize

#: Maximal runs of Latin letters.
LETTERS = r"[A-Za-zÀ-ÿ]"

#: Most words of one half in a block.
BLOCK = 2000

#: Words that a task compares at once, about.
TABLE_WORDS = 100_000

#: Pairs that are held as matrices at once.
CELLS = 2_000_000

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

NEAR = "word string, n_near long, form string, form_n long"


def words_of(docs: DataFrame, shortest: int = 7) -> DataFrame:
    """``doc_id`` and ``word`` for every run of at least ``shortest`` Latin letters, with A-Z in lower case."""
    found = F.regexp_extract_all("text", F.lit(f"{LETTERS}{{{shortest},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(found).alias("word")).withColumn("word", F.translate("word", UPPER, LOWER))


def _halves(words: DataFrame) -> DataFrame:
    """Every word under the halves it may share with a near word: ``longer`` is the length of the longer of both.

    A pair with that length shares the first ``longer div 2`` characters or else the rest, counted from the end.
    """
    longer = words.withColumn("longer", F.explode(F.array(F.length("word"), F.length("word") + 1)))
    head = F.expr("left(word, longer div 2)")
    tail = F.expr("right(word, longer - longer div 2)")
    sides = F.array(F.struct(F.lit(True).alias("head"), head.alias("half")), F.struct(F.lit(False).alias("head"), tail.alias("half")))
    return longer.select("word", "n", "longer", F.inline(sides))


def _tiles(halves: DataFrame, tables: int) -> DataFrame:
    """The words of every tile. ``side`` tells the two blocks of a tile apart; it is 0 if a tile has only one."""
    same = Window.partitionBy("longer", "head", "half")
    sized = halves.withColumn("size", F.count("*").over(same)).where("size > 1")
    blocks = sized.withColumn("blocks", F.expr(f"cast(ceil(size / {BLOCK}) as int)")).withColumn(
        "own", F.expr("cast(pmod(xxhash64(word), blocks) as int)")
    )
    dealt = blocks.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tile = F.concat_ws(" ", F.least("own", "other"), F.greatest("own", "other"), "half")
    side = F.when(F.col("own") == F.col("other"), 0).when(F.col("own") < F.col("other"), 1).otherwise(2)
    return dealt.select(
        "word", "n", "longer", "head", tile.alias("tile"), side.cast("int").alias("side"), F.pmod(F.xxhash64("half", tile), F.lit(tables)).alias("table")
    )


def _matrices(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The words' code points aligned at the left and at the right, padded with zeros, and their lengths."""
    text = np.array(words)
    left = text.view(np.uint32).reshape(len(words), -1)
    left = left.astype(np.min_scalar_type(int(left.max(initial=0))))
    length = np.char.str_len(text)
    at = np.arange(left.shape[1])[None, :] - (left.shape[1] - length)[:, None]
    return left, np.where(at >= 0, np.take_along_axis(left, np.maximum(at, 0), 1), 0), length


def _common(matrix: np.ndarray, rows: np.ndarray, columns: Iterator[int]) -> np.ndarray:
    """How many of ``columns``, from the first on, each pair of ``rows`` of a tile has in common."""
    held = matrix[rows]
    total = np.zeros((*rows.shape, rows.shape[1]), np.int16)
    equal = np.ones(total.shape, bool)
    for c in columns:
        equal &= held[:, :, None, c] == held[:, None, :, c]
        if not equal.any():
            break
        total += equal
    return total


def _near(table: pa.Table) -> pa.Table:
    """For the words of several tiles: the near words in their tile, counted, and the most frequent of them."""
    table = table.sort_by([("tile", "ascending"), ("n", "descending"), ("word", "ascending")])
    longer, head = table.column("longer")[0].as_py(), table.column("head")[0].as_py()
    left, right, length = _matrices(table.column("word").to_pylist())
    side = table.column("side").to_numpy()
    tile = table.column("tile").combine_chunks().dictionary_encode()
    tile = (tile.combine_chunks() if isinstance(tile, pa.ChunkedArray) else tile).indices.to_numpy()
    start = np.flatnonzero(np.concatenate([[True], tile[1:] != tile[:-1]]))
    size = np.diff(start, append=len(tile))
    half, width = longer // 2, left.shape[1]
    count, best = np.zeros(len(tile), np.int64), np.zeros(len(tile), np.int64)
    for power in range(1, int(size.max()).bit_length() + 1):
        alike = np.flatnonzero((size > 1 << power - 1) & (size <= 1 << power))
        if not len(alike):
            continue
        place = np.arange(size[alike].max())
        step = max(1, CELLS // len(place) ** 2)
        for i in range(0, len(alike), step):
            some = alike[i : i + step]
            real = place[None, :] < size[some][:, None]
            rows = np.where(real, start[some][:, None] + place[None, :], start[some][:, None])
            # What a tile's words share by its half is not compared again. A pair that shares both halves counts at the head.
            prefix = _common(left, rows, range(half, min(longer, width)) if head else range(half))
            suffix = _common(right, rows, (width - 1 - c for c in range(0 if head else longer - half, min(longer - half if head else longer, width))))
            near = prefix + suffix >= (longer - 1 - half if head else half - 1)
            if not head:
                near &= prefix < half
            near &= (length[rows][:, :, None] == longer) | (length[rows][:, None, :] == longer)
            near &= real[:, :, None] & real[:, None, :] & (place[:, None] != place[None, :])
            sides = side[rows]
            near &= (sides[:, :, None] == 0) | (sides[:, :, None] != sides[:, None, :])
            count[rows[real]] = near.sum(2)[real]
            best[rows[real]] = np.take_along_axis(rows, near.argmax(2), 1)[real]
    found = np.flatnonzero(count)
    form = table.take(best[found])
    return pa.table(
        {"word": table.column("word").take(found), "n_near": count[found], "form": form.column("word"), "form_n": form.column("n")}
    )


def spelling_variants(words: DataFrame, shortest: int = 7, least: int = 2, ratio: int = 10) -> DataFrame:
    """For every word, the far more frequent one that it is probably a misspelling of.

    ``words`` has a ``word`` for each occurrence; nulls and other columns are ignored. Words of fewer than
    ``shortest`` characters or ``least`` occurrences are left out. Two words are near if they differ by exactly
    one inserted, deleted or replaced character.

    One row per different word: ``word``; ``form``, its most frequent near word (of equally frequent ones the
    first in code point order) if that occurs at least ``ratio`` (2 or more) times as often, else null;
    ``root``, the last word on the way from form to form, or the word itself; ``n``, its occurrences;
    ``n_near``, its near words; and ``form_n``, the occurrences of the form. An empty table gives no rows.
    """
    if ratio < 2:
        raise ValueError("ratio must be 2 or more, or forms could lead in a circle")
    counted = materialize(words.where(F.length("word") >= shortest).groupBy("word").agg(F.count("*").alias("n")).where(F.col("n") >= least))
    tables = 1 + counted.count() // TABLE_WORDS
    compared = _tiles(_halves(counted), tables).groupBy("longer", "head", "table").applyInArrow(_near, NEAR)
    best = F.min(F.struct((-F.col("form_n")).alias("minus"), F.col("form").alias("form"))).alias("best")
    near = compared.groupBy("word").agg(F.sum("n_near").alias("n_near"), best)
    frequent = -F.col("best.minus") >= ratio * F.col("n")
    judged = materialize(
        counted.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(frequent, F.col("best.form")).alias("form"),
            F.when(frequent, -F.col("best.minus")).alias("form_n"),
        )
    )
    roots = _roots(judged.where("form is not null").select("word", "form"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root`` for every word with a form.

    Each form is ``ratio`` times as frequent as its word, so only a few rounds are needed.
    """
    link = forms.select(F.col("word").alias("root"), F.col("form").alias("next"))
    roots = forms.select("word", F.col("form").alias("root"))
    while True:
        step = materialize(roots.join(link, "root", "left"))
        roots = step.select("word", F.coalesce("next", "root").alias("root"))
        if step.where("next is not null").isEmpty():
            return roots
