"""Scores texts with a factorisation machine.

Inputs are the text's words, hashed to slots, and a few measures of its
structure. Every input has a weight and a short vector; each pair of inputs
adds the product of their vectors. The sum over all pairs is half of the
squared sum minus the sum of squares, so a text is scored in time proportional
to its words.

The model is fitted on at most ``SAMPLE`` labelled rows, taken in order of a
hash of their id; their slots and measures (not their texts) come to the
driver. Rows without a label are not learned from. If the labels
hold one class or none, every text scores the share of that class, or 0.5.

Null texts count as empty; these have no words and are scored by their
structure alone. Repeated rows get equal scores, other columns pass through,
and an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import documents

SAMPLE = 10_000
SLOTS = 1 << 13
FACTORS = 4
EPOCHS = 12
LEAST_STEPS = 900
BATCH = 128
REMEMBERED = 150_000
LETTERS = bytes(range(65, 91)), bytes(range(97, 123))
MARKS = (*LETTERS, b"0123456789", b"#*$%&", b"|<>{}", b"!?", b".,;:", b"\n", bytes(range(128, 256)))
MEASURES = len(MARKS) + 5


class Slots(dict):
    """Slots of words, remembered within a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word) % SLOTS
        return found


_slots = Slots()


def forget_words() -> None:
    """Free the memory at the end of a task: workers live on, and later stages
    need it."""
    _slots.clear()


def inputs(text: str | None) -> tuple[np.ndarray, np.ndarray]:
    """Numbers and values of a text's inputs: its word slots, valued by the
    root of their share, then its measures."""
    raw = (text or "").encode("utf-8", "replace")
    words = raw.lower().split()
    n = len(words)
    slots = np.fromiter(map(_slots.__getitem__, words), np.int32, n)
    counts = np.bincount(slots, minlength=SLOTS)
    used = np.flatnonzero(counts)
    shares = [(len(raw) - len(raw.translate(None, marks))) / max(1, len(raw)) for marks in MARKS]
    more = [
        np.log1p(n) / 10,
        len(raw) / max(1, n) / 20,
        len(used) / max(1, min(n, SLOTS)),
        float((slots[1:] == slots[:-1]).mean()) if n > 1 else 0.0,
        1.0 if n < 10 else 0.0,
    ]
    index = np.concatenate([used, np.arange(SLOTS, SLOTS + MEASURES)]).astype(np.int32)
    return index, np.concatenate([2 * np.sqrt(counts[used] / max(1, n)), np.minimum(shares + more, 2.0)]).astype(np.float32)


class Machine:
    """A factorisation machine for two classes."""

    def __init__(self, prior: float = 0.5):
        self.bias = float(np.log(prior / (1 - prior)))
        self.weights = np.zeros(SLOTS + MEASURES, np.float32)
        self.vectors = np.random.default_rng(7).normal(0, 0.05, (SLOTS + MEASURES, FACTORS)).astype(np.float32)
        self.flat = True

    def margins(self, index: np.ndarray, value: np.ndarray, starts: np.ndarray):
        scaled = self.vectors[index] * value[:, None]
        sums = np.add.reduceat(scaled, starts)
        pairs = (sums**2 - np.add.reduceat(scaled**2, starts)).sum(axis=1) / 2
        return self.bias + np.add.reduceat(self.weights[index] * value, starts) + pairs, sums, scaled

    def fit(self, rows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray) -> Machine:
        """Minimise the log loss in small batches; each weight's step shrinks
        with its own past gradients."""
        self.flat = False
        rng = np.random.default_rng(11)
        past = np.full(len(self.weights), 1e-3), np.full(self.vectors.shape, 1e-3)
        for _ in range(max(EPOCHS, LEAST_STEPS * BATCH // len(rows))):
            order = rng.permutation(len(rows))
            for at in range(0, len(rows), BATCH):
                batch = order[at : at + BATCH]
                sizes = np.array([len(rows[k][0]) for k in batch])
                index, value = (np.concatenate([rows[k][part] for k in batch]) for part in (0, 1))
                margin, sums, scaled = self.margins(index, value, np.cumsum(sizes) - sizes)
                error = 1 / (1 + np.exp(-np.clip(margin, -30, 30))) - labels[batch]
                each = np.repeat(error / len(batch), sizes) * value
                used, place = np.unique(index, return_inverse=True)
                slope = np.bincount(place, each) + 1e-5 * self.weights[used]
                past[0][used] += slope**2
                self.weights[used] -= 0.15 * slope / np.sqrt(past[0][used])
                pull = each[:, None] * (np.repeat(sums, sizes, axis=0) - scaled)
                slope = np.stack([np.bincount(place, pull[:, f]) for f in range(FACTORS)], axis=1)
                slope += 1e-4 * self.vectors[used]
                past[1][used] += slope**2
                self.vectors[used] -= 0.03 * slope / np.sqrt(past[1][used])
                self.bias -= 0.05 * float(error.mean())
        return self

    def scores(self, texts: Iterator[str | None]) -> np.ndarray:
        """Probability of class 1 for each text."""
        rows = [inputs(t) for t in texts]
        if self.flat or not rows:
            return np.full(len(rows), 1 / (1 + np.exp(-self.bias)))
        sizes = np.array([len(index) for index, _ in rows])
        index, value = (np.concatenate([r[part] for r in rows]) for part in (0, 1))
        return 1 / (1 + np.exp(-np.clip(self.margins(index, value, np.cumsum(sizes) - sizes)[0], -30, 30).astype(float)))


def fitted(docs: DataFrame, labels: DataFrame, label: Column, sample: int = SAMPLE) -> Machine:
    """Learn ``label`` (0 or 1, over columns of ``labels``) from the texts of
    labelled documents."""
    chosen = (
        labels.select("doc_id", label.cast("int").alias("_label"))
        .filter("doc_id IS NOT NULL AND _label IN (0, 1)")
        .orderBy(F.xxhash64("doc_id"), "doc_id", "_label")
        .limit(sample)
    )

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [inputs(t) for t in batch["text"]]
            packed = [(i.tobytes(), v.tobytes()) for i, v in rows]
            out = pd.DataFrame(packed, columns=["i", "v"])
            yield pd.concat([batch[["doc_id", "_label"]].reset_index(drop=True), out], axis=1)

    learned = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), "doc_id")
        .mapInPandas(run, "doc_id long, _label int, i binary, v binary")
        .toPandas()
        .sort_values(["doc_id", "_label"], kind="stable")
    )
    known = learned["_label"].to_numpy(float)
    if not len(known) or known.min() == known.max():
        return Machine(float(np.clip(known.mean(), 0.001, 0.999)) if len(known) else 0.5)
    rows = [(np.frombuffer(i, np.int32), np.frombuffer(v, np.float32)) for i, v in zip(learned["i"], learned["v"])]
    return Machine(known.mean()).fit(rows, known)


def scored(docs: DataFrame, machine: Machine, score: str = "score") -> DataFrame:
    """Add the probability of class 1."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for texts in batches:
            parts = [machine.scores(texts.iloc[k : k + 256]) for k in range(0, len(texts), 256)]
            yield pd.Series(np.concatenate([*parts, np.zeros(0)]))
        forget_words()

    return docs.withColumn(score, F.pandas_udf(run, "double")(F.col("text")))


def held_out(doc_id: Column) -> Column:
    """A fifth of all documents, chosen by a checksum of the id, to test on."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the whole ``documents`` table by a model of ``labels.quality``
    that has not seen the held-out documents."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(~held_out(F.col("doc_id")))
    machine = fitted(docs, labels, F.col("quality"))
    return scored(docs, machine).select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.3).cast("int").alias("predicted"),
    )
