"""Quality rules: measured text rules and a trained classifier decide which documents stay.

The rules reject texts that are too short or repeat themselves. For the rest, two
logistic regressions on hashed features, one for low quality and one for abusive
language, are trained on labelled documents and calibrated to probabilities; a
document goes if either exceeds its threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from spendscope.llm.text import ALPHANUMERIC, LOWER, SPACES, covered, flat, mix, rest_of, runs, slices, words

#: Hashed features: the first half for words, the second for four bytes in a row.
FEATURES = 1 << 17

#: Labelled documents that the classifiers are fitted on, at most.
TRAINING_ROWS = 6_000

#: Highest calibrated probability of low quality, and of abusive language, that a kept document has.
MOST_BAD = 0.5
MOST_ABUSIVE = 0.5

SYMBOLS = b"#*$%&|<>"


def features(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which features each document has: (document, feature) without repeats, in order.

    Letter case of ASCII doesn't matter. Nothing spans two documents.
    """
    half = FEATURES // 2
    data = LOWER[data]
    found = words(data, offsets, ALPHANUMERIC)
    keys = [found.doc * FEATURES + (found.name % np.uint64(half)).astype(np.int64)]
    if len(data) > 3:
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        four = data[:-3].astype(np.uint32)
        for k in (1, 2, 3):
            four = (four << np.uint32(8)) | data[k : len(data) - 3 + k]
        bucket = (four * np.uint32(2654435761)) >> np.uint32(33 - half.bit_length())
        keys.append((doc[:-3] * FEATURES + half + bucket)[doc[:-3] == doc[3:]])
    key = np.sort(np.concatenate(keys))
    key = key[np.diff(key, prepend=-1) != 0]
    return key // FEATURES, key % FEATURES


@dataclass
class Classifier:
    """A linear score over features and the line that turns it into a probability."""

    weights: np.ndarray
    slope: float
    shift: float

    def probability(self, doc: np.ndarray, feature: np.ndarray, n: int) -> np.ndarray:
        return _sigmoid(self.slope * np.bincount(doc, self.weights[feature], n) + self.shift)


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


def fit(doc: np.ndarray, feature: np.ndarray, label: np.ndarray, rounds: int = 12) -> Classifier:
    """Logistic regression by adaptive gradient steps on four fifths of the documents.

    The others calibrate it: on them, a one-dimensional logistic regression maps scores to
    probabilities. Features of fewer than five documents are left out. With labels of one kind
    only, every probability is 0.
    """
    weights = np.zeros(FEATURES)
    if len(label) < 10 or label.min() == label.max():
        return Classifier(weights, 0.0, -30.0)
    often = np.bincount(feature, minlength=FEATURES) >= 5
    doc, feature = doc[often[feature]], feature[often[feature]]
    ends = np.searchsorted(doc, np.arange(len(label) + 1))
    held_out = np.arange(len(label)) % 5 == 0
    order, squares, bias, random = np.flatnonzero(~held_out), np.full(FEATURES, 1e-6), 0.0, np.random.default_rng(0)
    for _ in range(rounds):
        random.shuffle(order)
        for some in np.array_split(order, max(1, len(order) // 32)):
            at = np.concatenate([np.arange(ends[i], ends[i + 1]) for i in some])
            row = np.repeat(np.arange(len(some)), ends[some + 1] - ends[some])
            used = feature[at]
            error = _sigmoid(np.bincount(row, weights[used], len(some)) + bias) - label[some]
            slope = np.bincount(used, error[row], FEATURES) / len(some)
            touched = np.flatnonzero(slope)
            squares[touched] += slope[touched] ** 2
            weights[touched] -= 0.05 * slope[touched] / np.sqrt(squares[touched])
            bias -= 0.05 * error.mean()
    score, y = np.bincount(doc, weights[feature], len(label))[held_out], label[held_out]
    spread = score.std() or 1.0
    x = np.stack([score / spread, np.ones(len(score))])
    line = np.zeros(2)
    for _ in range(50):  # Newton's steps, held back a little so that separable scores stay finite
        p = _sigmoid(line @ x)
        line -= np.linalg.solve((x * (p * (1 - p))) @ x.T + 0.01 * np.eye(2), x @ (p - y) + 0.01 * line)
    return Classifier(weights, line[0] / spread, line[1])


def train(docs: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> tuple[Classifier, Classifier]:
    """Fit the classifiers for low quality and for abuse on at most ``rows`` labelled documents.

    They are chosen by a hash of ``doc_id``. ``labels`` has ``doc_id``, ``quality`` and ``toxic``, each
    1 or 0; rows with a null in any of them are left out.
    """
    known = labels.select("doc_id", "quality", "toxic").dropna()
    sample = known.orderBy(F.xxhash64("doc_id"), *known.columns).limit(rows)

    def seen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                doc, feature = features(*flat(part.column("text")))
                each = np.split(feature.astype("<i4"), np.searchsorted(doc, np.arange(1, len(part))))
                held = pa.array([x.tobytes() for x in each], pa.binary())
                yield pa.RecordBatch.from_arrays(
                    [part.column("id"), *(part.column(c).cast(pa.int32()) for c in ("quality", "toxic")), held],
                    ["id", "quality", "toxic", "features"],
                )

    def learn(table: pa.Table) -> pa.Table:
        table = table.sort_by([(c, "ascending") for c in table.column_names])  # rows arrive in any order
        each = [np.frombuffer(x, "<i4") for x in table.column("features").to_pylist()]
        doc, feature = np.repeat(np.arange(len(each)), [len(x) for x in each]), np.concatenate(each)
        fitted = [
            fit(doc, feature, label)
            for label in (1 - table.column("quality").to_numpy(), table.column("toxic").to_numpy())
        ]
        return pa.table({
            "weights": pa.array([m.weights.astype("<f4").tobytes() for m in fitted], pa.binary()),
            "slope": [float(m.slope) for m in fitted],
            "shift": [float(m.shift) for m in fitted],
        })

    labelled = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id")
    chosen = labelled.select(F.col("doc_id").cast("string").alias("id"), "text", "quality", "toxic").mapInArrow(
        seen, "id string, quality int, toxic int, features binary"
    )
    found = chosen.groupBy().applyInArrow(learn, "weights binary, slope double, shift double").collect()
    models = [Classifier(np.frombuffer(r["weights"], "<f4"), r["slope"], r["shift"]) for r in found]
    never = Classifier(np.zeros(FEATURES, np.float32), 0.0, -30.0)
    return (models[0], models[1]) if models else (never, never)


def _measures(text: bytes) -> tuple[int, int, int, int]:
    """Words, code points in words, symbols, and lines equal to an earlier one."""
    found = text.split()
    lines = [x for x in text.split(b"\n") if x.strip()]
    points = len(text.translate(None, SPACES).decode(errors="replace"))
    return len(found), points, len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))


def _repeated_words(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Words of each text that lie in five consecutive words found twice or more in it."""
    n, found = len(offsets) - 1, words(data, offsets)
    name = runs(found.name, 5)
    if not len(name):
        return np.zeros(n, np.int64)
    at = np.flatnonzero(found.doc[:-4] == found.doc[4:])
    key = mix(name[at] ^ mix(found.doc[at].astype(np.uint64) + np.uint64(1)))
    order = np.argsort(key)
    same = key[order][1:] == key[order][:-1]
    twice = np.zeros(len(at), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    return np.bincount(found.doc[covered(at[twice], 5, len(found.doc))], minlength=n)


def apply_quality_rules(
    docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS, keep_text: bool = False
) -> DataFrame:
    """Measure and judge every document of ``docs`` (needs ``doc_id`` and ``text``).

    One row per input row: ``doc_id``, ``n_words`` (runs without ASCII white space), ``word_chars`` (code
    points in them), ``n_symbols`` (any of ``#*$%&|<>``), ``n_dup_lines`` (lines with a word, equal to an
    earlier line), ``n_repeat_words`` (words in five consecutive words that the text has twice or
    more), ``base_failed`` (under 10 words, or over a fifth of them repeated), ``bad`` and ``abusive``
    (the classifiers' probabilities) and ``kept``; with ``keep_text`` also ``text`` and ``rest`` (all other input columns). A null text has no words, so it fails. Repeated rows
    are judged alike; an empty table gives no rows. Without usable labels the rules decide alone.
    """
    models = train(docs, labels, training_rows)
    (rest, rest_kind), carried = rest_of(docs), ["rest", "text"] if keep_text else []
    names = ["doc_id", *carried, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "bad", "abusive"]

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts = part.column("text").cast(pa.binary()).to_pylist()
                counts = np.array([_measures(t or b"") for t in texts], np.int64).T
                data, offsets = flat(part.column("text"))
                doc, feature = features(data, offsets)
                chances = [m.probability(doc, feature, len(texts)) for m in models]
                columns = [*counts, _repeated_words(data, offsets), *chances]
                yield pa.RecordBatch.from_arrays(
                    [*(part.column(c) for c in ("doc_id", *carried)), *map(pa.array, columns)], names
                )

    kind = docs.schema["doc_id"].dataType.simpleString()
    types = {"doc_id": kind, "rest": rest_kind, "text": "string", "bad": "double", "abusive": "double"}
    judged = docs.select("doc_id", "text", *([rest] if keep_text else [])).mapInArrow(
        judge, ", ".join(f"{c} {types.get(c, 'long')}" for c in names)
    )
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    kept = ~F.col("base_failed") & (F.col("bad") <= MOST_BAD) & (F.col("abusive") <= MOST_ABUSIVE)
    return judged.withColumn("base_failed", failed).withColumn("kept", kept)
