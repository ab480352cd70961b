"""Exact token counts for length limits and budgets, without encoding most of the text.

Byte-level BPE first cuts a text into pieces (a word with its leading space, a
number, a run of punctuation) and then merges the bytes of each piece. Most
pieces of real text are vocabulary entries that encode to exactly one token.
Which entries do is proven beforehand by encoding each alone; such a piece
counts as one, and only the others are merged, once for every distinct piece.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How byte-level BPE of this family cuts a text into pieces. White space is Unicode's property.
PIECES = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+"
    r"|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
)

#: Merged pieces remembered by a Python worker, and their longest; a full memory starts anew.
REMEMBERED, LONGEST = 400_000, 64


def byte_letters() -> dict[int, str]:
    """The printable character that byte-level vocabularies write for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {b: chr(b) for b in shown} | {b: chr(256 + i) for i, b in enumerate(hidden)}


class PieceCounts(dict):
    """Tokens of each piece: 1 for the proven whole tokens, else by merging when first asked."""

    def __init__(self, definition: str) -> None:
        from tokenizers import Tokenizer

        self.model = Tokenizer.from_str(definition).model
        self.letters = str.maketrans({chr(b): c for b, c in byte_letters().items()})
        back = {c: b for b, c in byte_letters().items()}
        for entry in json.loads(definition)["model"]["vocab"]:
            if all(c in back for c in entry) and len(self.model.tokenize(entry)) == 1:
                try:
                    self[bytes(back[c] for c in entry).decode()] = 1
                except UnicodeDecodeError:
                    continue  # part of a character: never a whole piece
        self.whole = len(self)

    def __missing__(self, piece: str) -> int:
        written = piece.encode().decode("latin-1").translate(self.letters)
        n = len(self.model.tokenize(written))
        if len(written) <= LONGEST and len(self) < self.whole + REMEMBERED:
            self[piece] = n
        return n


_counts: dict[str, PieceCounts] = {}


def counter(definition: str) -> Callable[[str], int]:
    """A function that gives a text's number of tokens, for the tokenizer in ``definition``.

    Strings of special tokens inside a text count as one token each, as the
    tokenizer itself treats them.
    """
    if definition not in _counts:
        _counts[definition] = PieceCounts(definition)
    counts = _counts[definition]
    special = [t["content"] for t in json.loads(definition)["added_tokens"]]
    cut = regex.compile("|".join(map(regex.escape, sorted(special, key=len, reverse=True)))) if special else None
    pieces = regex.compile(PIECES).findall

    def count(text: str) -> int:
        if len(counts) >= counts.whole + REMEMBERED:
            for piece in list(counts)[counts.whole :]:
                del counts[piece]
        if cut and cut.search(text):
            parts = cut.split(text)
            return len(parts) - 1 + sum(sum(map(counts.__getitem__, pieces(p))) for p in parts)
        return sum(map(counts.__getitem__, pieces(text)))

    return count


def token_counts(docs: DataFrame, definition: str, limit: int = 1024) -> DataFrame:
    """Size of every document in bytes and tokens, and whether it exceeds ``limit`` tokens.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored. ``definition`` is the
    JSON text of a byte-level BPE tokenizer. One row per input row: ``doc_id`` (as it is, null
    too), ``n_bytes``, ``n_tokens``, ``over_limit``. A null text counts as empty: 0 bytes, 0
    tokens. Repeated rows give repeated results, an empty table none. No data is shuffled.
    """

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        count = counter(definition)
        for batch in batches:
            n = [count(t.as_py()) if t.is_valid else 0 for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("n_bytes"), pa.array(n, pa.int64())], ["doc_id", "n_bytes", "n_tokens"]
            )

    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("long")
    counted = docs.select("doc_id", size.alias("n_bytes"), "text").mapInArrow(
        count_batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"
    )
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
