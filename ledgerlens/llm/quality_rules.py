"""Quality rules with a ledger of failure bits.

Every rule is evaluated once per document. The ledger keeps the measurements
and one bit per failed rule, so that a policy (a named, versioned choice of
rules) is a bit mask applied later, and the effect of adding or removing a
rule is an aggregate over the bits instead of another pass over the texts.

Null and empty texts have no words and fail ``too_few_words``. Repeated rows
are judged one by one. Columns of the input other than the text are kept by
:func:`ledger` unless they carry the name of a measurement, which replaces
them. An empty table gives an empty ledger.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import documents, let, shingle_hashes, words

WINDOW = 5
SYMBOLS = "#*$%&|<>"


def _repeat_words(w: Column) -> Column:
    """Words inside a window of five that occurs at least twice in ``w``.

    Windows are compared by 64-bit hash. Only texts with a repeated hash pay
    for sorting the windows and measuring what they cover.
    """
    def starts(h: Column) -> Column:
        ranked = F.sort_array(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        return let(
            ranked,
            lambda p: F.sort_array(
                F.array_compact(
                    F.transform(
                        p,
                        lambda x, k: F.when(
                            (x["h"] == F.get(p, k - 1)["h"]) | (x["h"] == F.get(p, k + 1)["h"]), x["i"]
                        ),
                    )
                )
            ),
        )

    def covered(s: Column) -> Column:
        steps = F.transform(s, lambda x, k: F.least(F.lit(WINDOW), F.get(s, k + 1) - x))
        return F.aggregate(steps, F.lit(0), lambda total, x: total + x)

    return let(
        shingle_hashes(w, WINDOW),
        lambda h: F.when(F.size(F.array_distinct(h)) == F.size(h), F.lit(0)).otherwise(let(starts(h), covered)),
    )


def _dup_lines(text: Column) -> Column:
    """Lines with a word that equal an earlier line."""
    lines = F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    return let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x)))


def measure(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the measurements that the rules read."""
    body = F.coalesce(F.col(text), F.lit(""))
    counted = let(
        words(F.col(text)),
        lambda w: F.struct(
            F.size(w).cast("long").alias("n_words"),
            F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
            _repeat_words(w).cast("long").alias("n_repeat_words"),
        ),
    )
    names = ("n_words", "word_chars", "n_repeat_words")
    return docs.withColumns(
        {
            "_counted": counted,
            "n_symbols": F.length(F.regexp_replace(body, f"[^{SYMBOLS}]+", "")).cast("long"),
            "n_dup_lines": _dup_lines(body).cast("long"),
        }
    ).withColumns({n: F.col("_counted")[n] for n in names}).drop("_counted")


#: Rules in bit order: name and the condition under which a document fails. New rules go to the end, so that old ledgers stay readable.
RULES: tuple[tuple[str, Column | str], ...] = (
    ("too_few_words", "n_words < 10"),
    ("repeated_windows", "100 * n_repeat_words > 20 * n_words"),
    ("many_symbols", "10 * n_symbols > 3 * n_words"),
    ("repeated_lines", "n_dup_lines >= 4 AND 20 * n_dup_lines > n_words"),
    ("word_length", "n_words > 0 AND (word_chars < 2 * n_words OR word_chars > 20 * n_words)"),
)
BASE_RULES = ("too_few_words", "repeated_windows")


def mask(names: tuple[str, ...]) -> int:
    order = [name for name, _ in RULES]
    return sum(1 << order.index(n) for n in set(names))


@dataclass(frozen=True)
class Policy:
    """A versioned choice of rules; a document that fails any of them goes."""

    version: str
    rules: tuple[str, ...]

    @property
    def mask(self) -> int:
        return mask(self.rules)


BASE = Policy("base-1", BASE_RULES)
STANDARD = Policy("standard-1", tuple(name for name, _ in RULES))


def ledger(docs: DataFrame, text: str = "text") -> DataFrame:
    """Measurements and ``failures``, the bits of all failed rules."""
    bits = [F.when(F.expr(rule), F.lit(1 << i)).otherwise(0).cast("long") for i, (_, rule) in enumerate(RULES)]
    total = bits[0]
    for b in bits[1:]:
        total = total.bitwiseOR(b)
    return measure(docs, text).withColumn("failures", total)


def passes(policy: Policy, failures: str = "failures") -> Column:
    return F.col(failures).bitwiseAND(F.lit(policy.mask)) == 0


def ablation(led: DataFrame, policy: Policy) -> DataFrame:
    """For each rule of the policy: documents failing it, documents only it
    removes, and documents that stay when the rule is left out. Documents are
    first counted per distinct bit pattern, of which there are few."""
    patterns = led.groupBy(F.col("failures").bitwiseAND(F.lit(policy.mask)).alias("f")).count()
    rules = led.sparkSession.createDataFrame([(r, mask((r,))) for r in policy.rules], "rule string, bit bigint")
    hit = F.col("f").bitwiseAND(F.col("bit")) != 0
    rest = F.col("f").bitwiseAND(F.bitwise_not(F.col("bit"))) == 0
    n = F.col("count")
    return (
        patterns.join(F.broadcast(rules), F.lit(True), "right")
        .groupBy("rule")
        .agg(
            F.coalesce(F.sum(F.when(hit, n)), F.lit(0)).alias("failed"),
            F.coalesce(F.sum(F.when(hit & rest, n)), F.lit(0)).alias("only_by_this"),
            F.coalesce(F.sum(F.when(rest, n)), F.lit(0)).alias("kept_without"),
        )
    )


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ledger of the whole ``documents`` table with the verdicts of the
    base and the standard policy."""
    led = ledger(documents(spark, tables_dir).select("doc_id", "text"))
    return led.select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        (~passes(BASE)).alias("base_failed"),
        passes(STANDARD).alias("kept"),
        "failures",
    )


def rule_ablation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each rule of the standard policy removes from the ``documents``
    table, alone and among the others."""
    return ablation(ledger(documents(spark, tables_dir).select("text")), STANDARD)
