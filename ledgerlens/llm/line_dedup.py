"""Removes passages that repeat across documents, by hashing their lines.

Lines are normalised (case and white space) and hashed. Of all lines with the
same digest the first one stays, ranked by document id and then by position;
the others are repeats. Neighbouring repeats form a passage, which is removed
if it has enough words, so that short phrases that recur by chance stay.
Passages may also begin and end inside of lines. What the lines leave is
therefore cut into short runs of words, of which each text keeps those with the
smallest hashes among their neighbours. Texts that share a passage keep the same
runs inside of it, and these overlap or touch, so together they cover the
passage but for up to 12 words at either end. Of equal runs, too, the first one
stays. The removed stretches are reported by their offsets in the original text.

Null and empty texts have no lines and stay as they are; documents without an
id rank last. Rows that repeat in full, id included, are one document. Other
columns pass through, and an empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import documents
from ledgerlens.session import checkpointed

MIN_WORDS = 25
#: Words of a run, and neighbouring runs of which the smallest stays.
RUN = 13
WORD = re.compile(r"\S+")
SPANS = "array<struct<start:int,end:int,n_words:int>>"

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def line_digests(docs: DataFrame) -> DataFrame:
    """One row per line with a word: ``digest``, ``n_words`` and the offsets
    ``start`` and ``end`` (code points, end exclusive)."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"]):
                at = number = 0
                for line in (text or "").split("\n"):
                    words = line.lower().split()
                    if words:
                        digest = hashlib.blake2b(" ".join(words).encode(), digest_size=16).digest()
                        rows.append((k, number, digest, len(words), at, at + len(line)))
                        number += 1
                    at += len(line) + 1
            lines = pd.DataFrame(rows, columns=["k", "line", "digest", "n_words", "start", "end"])
            ids = batch[["doc_id", "text_hash"]].iloc[lines.pop("k").to_numpy(dtype=int)].reset_index(drop=True)
            yield pd.concat([ids, lines], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, line int, digest binary, n_words int, start int, end int"
    return docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text").mapInPandas(run, schema)


def repeated_passages(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``removed`` per document that repeats passages of earlier ones: their
    offsets and numbers of words, in order."""
    lines = line_digests(docs)
    rank = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "text_hash", "line")
    repeated = (
        lines.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    )
    later = lines.join(repeated, "digest").filter(rank > F.col("first"))
    # Neighbouring repeats have the same difference between line number and
    # rank. Rows that repeat in full are counted once.
    document = ["doc_id", "text_hash"]
    run = F.col("line") - F.dense_rank().over(Window.partitionBy(*document).orderBy("line"))
    n_lines = F.max("line") - F.min("line") + 1
    return (
        later.select(*document, "line", "start", "end", "n_words", run.alias("run"))
        .groupBy(*document, "run")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            (F.sum("n_words") * n_lines / F.count("*")).cast("int").alias("n_words"),
        )
        .filter(F.col("n_words") >= min_words)
        .groupBy(*document)
        .agg(F.sort_array(F.collect_list(F.struct("start", "end", "n_words"))).alias("removed"))
    )


def words_outside(text: str | None, spans: list) -> list[re.Match]:
    """Words of a text that lie in none of ``spans`` (ordered stretches)."""
    found, at = [], 0
    for start, end in [*((s["start"], s["end"]) for s in spans), (None, None)]:
        found += WORD.finditer(text or "", at, len(text or "") if start is None else start)
        at = end
    return found


def run_hashes(words: list[re.Match], length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` neighbouring words, in order."""
    n = len(words) - length + 1
    if n <= 0:
        return np.array([], np.uint64)
    hashes = np.fromiter((xxhash.xxh3_64_intdigest(w[0].lower()) for w in words), np.uint64, len(words))
    up, down = (np.cumprod(np.append(np.uint64(1), np.full(len(words) - 1, x))) for x in (BASE, UNBASE))
    sums = np.append(np.uint64(0), np.cumsum(hashes * up))
    runs = (sums[length:] - sums[:-length]) * down[:n]
    return (runs ^ (runs >> np.uint64(32))) * BASE


def chosen_runs(hashes: np.ndarray, among: int) -> np.ndarray:
    """Places of the smallest of every ``among`` neighbouring hashes."""
    if len(hashes) <= among:
        return np.array([hashes.argmin()]) if len(hashes) else np.array([], int)
    windows = np.lib.stride_tricks.sliding_window_view(hashes, among)
    return np.unique(windows.argmin(axis=1) + np.arange(len(windows)))


def word_runs(docs: DataFrame) -> DataFrame:
    """The chosen runs of words outside of ``removed``: ``digest``, the number
    ``line`` of the first word, and the offsets ``start`` and ``end``."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            parts = []
            for k, (text, removed) in enumerate(zip(batch["text"], batch["removed"], strict=True)):
                words = words_outside(text, removed)
                hashes = run_hashes(words, RUN)
                places = chosen_runs(hashes, RUN)
                starts = [words[p].start() for p in places]
                ends = [words[p + RUN - 1].end() for p in places]
                parts.append((np.full(len(places), k), hashes[places].view("i8"), places, starts, ends))
            columns = [np.concatenate(x).astype(np.int64) for x in zip(*parts, strict=True)] or [np.array([], int)] * 5
            found = pd.DataFrame(dict(zip(["k", "digest", "line", "start", "end"], columns, strict=True)))
            ids = batch[["doc_id", "text_hash"]].iloc[found.pop("k").to_numpy()].reset_index(drop=True)
            yield pd.concat([ids, found], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, text_hash long, digest long, line int, start int, end int"
    return docs.select("doc_id", "text_hash", "text", "removed").mapInPandas(run, schema)


def with_removed(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` (with ``text_hash``) joined to the documents in ``found``."""
    found = found.withColumnsRenamed({"doc_id": "found_id", "text_hash": "found_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("text_hash") == F.col("found_hash"))
    return docs.join(found, same, how).drop("found_id", "found_hash")


def repeated_runs(docs: DataFrame, min_words: int) -> DataFrame:
    """``runs`` per document: offsets of stretches outside of ``removed``, of
    at least ``min_words``, that consist of runs that occur earlier."""
    document = ["doc_id", "text_hash"]
    runs = checkpointed(word_runs(docs))
    rank = F.struct(F.col("doc_id").isNull().alias("last"), *document, "line")
    first = runs.groupBy("digest").agg(F.min(rank).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = runs.join(first, "digest").filter(rank > F.col("first")).select(*document, "line", "start", "end").distinct()
    in_order = Window.partitionBy(*document).orderBy("line")
    apart = F.coalesce(F.col("line") - F.lag("line").over(in_order) > RUN, F.lit(True)).cast("int")
    return (
        later.withColumn("apart", apart)
        .withColumn("stretch", F.sum("apart").over(in_order))
        .groupBy(*document, "stretch")
        .agg(F.min("start").alias("start"), F.max("end").alias("end"), (F.max("line") - F.min("line") + RUN).alias("n"))
        .filter(F.col("n") >= min_words)
        .groupBy(*document)
        .agg(F.collect_list(F.struct("start", "end")).alias("runs"))
    )


def merged_spans(text: Column, removed: Column, runs: Column) -> Column:
    """All stretches in order, those that meet as one, with their words."""

    def run(texts: pd.Series, lines: pd.Series, others: pd.Series) -> pd.Series:
        merged = []
        for text, *found in zip(texts, lines, others, strict=True):
            spans: list[list[int]] = []
            for start, end in sorted((s["start"], s["end"]) for part in found if part is not None for s in part):
                if spans and start <= spans[-1][1] + 1:
                    spans[-1][1] = max(end, spans[-1][1])
                else:
                    spans.append([start, end])
            merged.append([{"start": s, "end": e, "n_words": len((text or "")[s:e].split())} for s, e in spans])
        return pd.Series(merged, dtype=object)

    return F.pandas_udf(run, SPANS)(text, removed, runs)


def without_passages(text: Column, removed: Column) -> Column:
    """``text`` without the stretches in ``removed`` and the line ends after
    them."""
    edges = F.concat(F.array(F.lit(0)), F.transform(removed, lambda p: p["end"] + 1))
    kept = F.transform(
        edges,
        lambda start, k: F.substring(
            text, start + 1, F.greatest(F.coalesce(F.get(removed, k)["start"], F.length(text)) - start, F.lit(0))
        ),
    )
    return F.array_join(kept, "")


def deduplicate(docs: DataFrame, min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and listed in
    ``removed`` (empty where nothing was)."""
    texts = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
    none = F.array().cast(SPANS)
    # Written first, so that their true sizes decide how they are joined to the texts.
    lines = checkpointed(repeated_passages(docs, min_words))
    left = with_removed(texts, lines, "left").withColumn("removed", F.coalesce("removed", none))
    runs = checkpointed(repeated_runs(left, min_words))
    kept = [c for c in docs.columns if c not in ("text", "removed")]
    rows = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text", F.xxhash64("text").alias("text_hash"))
    found = with_removed(with_removed(rows, lines, "left"), runs, "left")
    removed = F.coalesce("removed", none)
    spans = F.when(F.col("runs").isNotNull(), merged_spans(F.col("text"), removed, F.col("runs"))).otherwise(removed)
    found = found.select("row", "text", spans.alias("removed"))
    text = F.when(F.size("removed") == 0, F.col("text")).otherwise(without_passages(F.col("text"), F.col("removed")))
    return found.select(*[F.col("row")[c].alias(c) for c in kept], text.alias("text"), "removed")


def deduplicated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The whole ``documents`` table without passages that repeat."""
    return deduplicate(documents(spark, tables_dir).select("doc_id", "text"))
