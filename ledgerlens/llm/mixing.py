"""Document rates that bring a corpus to target shares of its domains.

No document belongs wholly to a domain: models fitted on the labelled rows
give each one posterior probabilities, and its words count towards every
domain in these proportions. Nonnegative rates (how often a document is used
on average) are then found by projected-gradient least squares, so that the
expected words of each domain meet their targets. A step needs only the
domain totals and their curvature, one aggregate over the corpus; a document's
rate follows from the gradients of all steps so far, which are a few numbers,
so no rates are kept between steps.

Null and empty texts have no words; they get a rate like any other but don't
count. Without labelled rows all domains are equally likely. Repeated rows
count each, other columns pass through, and an empty table gives an empty
result.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.quality_classifier import Machine, fitted, forget_words
from ledgerlens.llm.text import documents
from ledgerlens.session import checkpointed

STEPS = 25
TOLERANCE = 1e-6

#: Domains as conditions on the labels, and their target shares of all words.
DOMAINS = {"civil": "toxic = 0", "toxic": "toxic = 1"}
TARGETS = {"civil": 0.95, "toxic": 0.05}


def with_posteriors(docs: DataFrame, machines: list[Machine]) -> DataFrame:
    """Add ``n_words`` and ``posteriors``, which sum to 1."""

    def run(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            parts = []
            for k in range(0, len(texts), 256):
                some = texts.iloc[k : k + 256]
                first = machines[0].scores(some)
                each = [first, 1 - first] if len(machines) == 1 else [first, *(m.scores(some) for m in machines[1:])]
                parts.append(np.stack(each, axis=1))
            shares = np.concatenate([*parts, np.zeros((0, max(2, len(machines))))])
            shares = shares / np.maximum(shares.sum(axis=1, keepdims=True), 1e-12)
            yield pd.DataFrame({"n_words": [len((t or "").split()) for t in texts], "posteriors": list(shares)})
        forget_words()

    # Nondeterministic, so that Spark runs it once and not again for each use of its fields.
    found = F.pandas_udf(run, "n_words long, posteriors array<double>").asNondeterministic()
    return docs.withColumn("_found", found(F.col("text"))).select(*docs.columns, "_found.n_words", "_found.posteriors")


def rate(start: float, steps: list[np.ndarray]) -> Column:
    """A document's rate after the given steps."""
    out = F.lit(start)
    for step in steps:
        pull = sum(F.get("posteriors", F.lit(j)) * float(g) for j, g in enumerate(step))
        out = F.greatest(F.lit(0.0), out - pull)
    return out


def fit_rates(members: DataFrame, targets: list[float], words: float | None = None) -> tuple[Column, np.ndarray, np.ndarray]:
    """The rate column for ``members`` (``n_words``, ``posteriors``), and the
    wanted and reached words of each domain.

    Without ``words`` the total is chosen so that the domain with the largest
    target is used once.
    """
    n, shares = len(targets), np.array(targets) / sum(targets)
    p = [F.get("posteriors", F.lit(j)) for j in range(n)]
    total = [F.sum(F.col("n_words") * x) for x in p]
    have = np.array([x or 0.0 for x in members.agg(*[t.alias(f"t{j}") for j, t in enumerate(total)]).first()])
    main = int(shares.argmax())
    want = shares * (words if words is not None else have[main] / shares[main])
    start = float(want.sum() / have.sum()) if have.sum() else 1.0
    steps: list[np.ndarray] = []
    for _ in range(STEPS):
        now = members.withColumn("_rate", rate(start, steps))
        moving = F.when(F.col("_rate") > 0, F.col("n_words")).otherwise(0)
        row = now.agg(
            *[F.sum(F.col("n_words") * F.col("_rate") * x).alias(f"t{j}") for j, x in enumerate(p)],
            *[F.sum(moving * p[j] * p[k]).alias(f"c{j}_{k}") for j in range(n) for k in range(n)],
        ).first()
        figures = np.array([x or 0.0 for x in row])
        reached, curvature = figures[:n], figures[n:].reshape(n, n)
        if np.abs(reached - want).max() <= TOLERANCE * max(1.0, want.sum()):
            break
        steps.append(np.linalg.pinv(curvature, rcond=1e-9, hermitian=True) @ (reached - want))
    return rate(start, steps), want, reached


def domain_machines(docs: DataFrame, labels: DataFrame, domains: dict[str, str]) -> list[Machine]:
    """A model for each domain; one is enough for two."""
    conditions = [F.expr(c) for c in domains.values()]
    return [fitted(docs, labels, c) for c in (conditions[:1] if len(conditions) == 2 else conditions)]


def with_rates(
    docs: DataFrame, labels: DataFrame, domains: dict[str, str] | None = None, targets: dict[str, float] | None = None
) -> DataFrame:
    """Add ``n_words``, ``posteriors`` (in the order of ``domains``) and
    ``rate`` to ``docs``. Posteriors are kept without the texts while the
    rates are fitted, and worked out again for the result."""
    domains, targets = domains or DOMAINS, targets or TARGETS
    machines = domain_machines(docs, labels, domains)
    members = checkpointed(with_posteriors(docs.select("doc_id", "text"), machines).drop("text"))
    found, _, _ = fit_rates(members, [targets[d] for d in domains])
    return with_posteriors(docs, machines).withColumn("rate", found)


def whole_copies() -> Column:
    """``rate`` rounded up or down by a hash of the id, so that whole copies
    meet the targets too."""
    chance = F.pmod(F.xxhash64("doc_id", F.lit("copies")), F.lit(1 << 30)) / (1 << 30)
    return F.floor(F.col("rate") + chance).cast("int")


def document_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rates that bring the ``documents`` table to five per cent of toxic
    words, by the posteriors learned from ``labels``. ``copies`` is the rate
    rounded up or down by a hash of the id, so that whole copies meet the
    targets too."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    machines = domain_machines(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"), DOMAINS)
    members = checkpointed(with_posteriors(docs, machines).drop("text"))
    found, _, _ = fit_rates(members, [TARGETS[d] for d in DOMAINS])
    return members.withColumn("rate", found).withColumn("copies", whole_copies())
