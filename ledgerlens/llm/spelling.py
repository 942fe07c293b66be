"""Groups the spelling variants of a vocabulary.

Two words are near if one inserted, deleted or replaced character turns one
into the other. Each word's possible neighbours are generated as changed
hashes, not as strings, and probed against Bloom filters of the vocabulary.
There is one filter per word length. A filter is made of 64-bit blocks, and a
word sets a few bits of one block, so a probe reads a single number. Only
neighbours that a filter knows are spelled out and joined to the vocabulary,
which removes the filters' false positives.

The filters together never take more than ``FILTER_BYTES``, whatever the
vocabulary's size: beyond some fifty million words they let more false
positives through to the join, and the result stays exact.

Null texts have no words. Repeated documents count again, an empty table gives
an empty vocabulary, and ties go to the smallest word. Words of any length are
compared in whole.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import checkpointed

#: Runs of Latin letters, accented ones included.
LETTERS = r"[A-Za-zÀ-ÿ]+"

FILTER_BYTES = 64 << 20
BITS_PER_WORD = 12
#: Words of this length and above share a filter.
LAST_LENGTH = 64
PROBES_AT_ONCE = 1 << 20

BASE = np.uint64(0x9E3779B97F4A7C15)
UNBASE = np.uint64(pow(int(BASE), -1, 1 << 64))


def words_of(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``word`` for every run of letters; A-Z become a-z."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    return docs.select("doc_id", F.explode(F.regexp_extract_all(lower, F.lit(LETTERS), F.lit(0))).alias("word"))


def vocabulary(words: DataFrame, shortest: int = 5, least: int = 3) -> DataFrame:
    """``word`` and ``n``, its occurrences, for words of at least ``shortest``
    characters that occur ``least`` times."""
    long_enough = words.filter(F.length("word") >= shortest)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= least)


def characters(words: pd.Series) -> np.ndarray:
    """Code points of words of one length, one row per word."""
    codes = np.frombuffer("".join(words).encode("utf-32-le"), "<u4")
    return codes.reshape(len(words), -1).astype(np.uint64)


def powers(length: int) -> np.ndarray:
    return np.cumprod(np.append(np.uint64(1), np.full(length - 1, BASE))) if length else np.array([], np.uint64)


def slots(sums: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """Block and bits of words in a filter of ``blocks`` (a power of two),
    from the sums of their characters times powers of a base."""
    mixed = (sums ^ (sums >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    bits = np.zeros_like(mixed)
    for shift in (40, 46, 52, 58):
        bits |= np.uint64(1) << (mixed >> np.uint64(shift) & np.uint64(63))
    return (mixed ^ (mixed >> np.uint64(31))) & np.uint64(blocks - 1), bits


def shard(length: int) -> int:
    return min(length, LAST_LENGTH)


def filter_sizes(words: DataFrame) -> dict[int, int]:
    """Blocks of each length's filter, a power of two."""
    per_length = words.groupBy(F.least(F.length("word"), F.lit(LAST_LENGTH)).alias("length")).count().collect()
    total = max(1, sum(row["count"] for row in per_length))
    most = FILTER_BYTES // 8
    wanted = {row["length"]: min(row["count"] * BITS_PER_WORD / 64, most * row["count"] / total) for row in per_length}
    # Rounded down to a power of two where the sum would pass the limit, else up.
    up = int(2 * sum(wanted.values()) <= most)
    return {length: 1 << max(0, int(np.log2(max(blocks, 1))) + up) for length, blocks in wanted.items()}


def filters(words: DataFrame) -> dict[int, np.ndarray]:
    """The Bloom filters of a vocabulary by word length."""
    sizes = filter_sizes(words)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, same in batch["word"].groupby(batch["word"].str.len()):
                block, bits = slots(characters(same) @ powers(length), sizes[shard(length)])
                yield pd.DataFrame({"length": shard(length), "block": block.view("i8"), "bits": bits.view("i8")})

    set_bits = words.select("word").mapInPandas(place, "length int, block long, bits long")
    merged = set_bits.groupBy("length", "block").agg(F.bit_or("bits").alias("bits")).toPandas()
    found = {length: np.zeros(blocks, np.uint64) for length, blocks in sizes.items()}
    for length, rows in merged.groupby("length"):
        found[length][rows["block"]] = rows["bits"].to_numpy().view("u8")
    return found


def known(sums: np.ndarray, of_length: np.ndarray | None) -> np.ndarray:
    if of_length is None:
        return np.zeros(sums.shape, bool)
    block, bits = slots(sums, len(of_length))
    return of_length[block] & bits == bits


def likely_neighbours(words: pd.Series, alphabet: np.ndarray, bloom: dict[int, np.ndarray]) -> Iterator[tuple[int, str]]:
    """For words of one length: the place of a word and a neighbour that the
    filters know, either shorter by one character or later in the alphabet, so
    that each pair of near words comes up once."""
    codes, texts = characters(words), words.tolist()
    length = codes.shape[1]
    power = powers(length)
    terms = codes * power
    sums = terms.sum(axis=1)
    before = np.zeros(len(texts), np.uint64)
    shorter, same = bloom.get(shard(length - 1)), bloom.get(shard(length))
    step = max(1, PROBES_AT_ONCE // (len(texts) * len(alphabet) or 1))
    for first in range(0, length, step):
        at = np.arange(first, min(first + step, length))
        upto = np.cumsum(terms[:, at], axis=1) + before[:, None]
        cut = upto - terms[:, at] + (sums[:, None] - upto) * UNBASE
        # Of equal characters in a row, leaving out any gives the same word.
        new = np.ones(cut.shape, bool)
        new[:, at > 0] = codes[:, at[at > 0]] != codes[:, at[at > 0] - 1]
        for word, k in np.argwhere(known(cut, shorter) & new):
            yield word, texts[word][: at[k]] + texts[word][at[k] + 1 :]
        here = codes[:, at, None]
        changed = sums[:, None, None] + (alphabet - here) * power[at][:, None]
        for word, k, letter in np.argwhere(known(changed, same) & (alphabet > here)):
            yield word, texts[word][: at[k]] + chr(alphabet[letter]) + texts[word][at[k] + 1 :]
        before = upto[:, -1]


def near_words(words: DataFrame) -> DataFrame:
    """Pairs of near words of a vocabulary, each once: ``word``, ``n``,
    ``near`` and ``near_n``."""
    spark = words.sparkSession
    letters = words.select(F.explode(F.array_distinct(F.split("word", ""))).alias("letter")).distinct().collect()
    alphabet = np.array(sorted(ord(row.letter) for row in letters if row.letter), np.uint64)
    bloom = spark.sparkContext.broadcast(filters(words))

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for _, same in batch.groupby(batch["word"].str.len()):
                found = list(likely_neighbours(same["word"], alphabet, bloom.value))
                if found:
                    places, near = zip(*found, strict=True)
                    yield same.iloc[list(places)].assign(near=near)

    likely = words.select("word", "n").mapInPandas(probe, "word string, n long, near string")
    return likely.join(words.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near").select(
        "word", "n", "near", "near_n"
    )


def roots(forms: DataFrame) -> DataFrame:
    """``word`` and ``root``, the last form reached from it. Each step doubles
    the number of forms passed, and a form is at least twice as frequent."""
    found = checkpointed(forms.select("word", F.col("form").alias("root")))
    while True:
        later = found.select(F.col("word").alias("root"), F.col("root").alias("later"))
        step = checkpointed(found.join(later, "root", "left").select("word", "root", "later"))
        if step.filter("later IS NOT NULL").isEmpty():
            return found
        found = step.select("word", F.coalesce("later", "root").alias("root"))


def spelling_variants(words: DataFrame, times: float = 2) -> DataFrame:
    """Per word of a vocabulary (``word``, ``n``) its near words and its form:
    the most frequent of them, if at least ``times`` as frequent as the word."""
    words = checkpointed(words.select("word", "n"))
    pair = F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )
    both = near_words(words).select(F.inline(pair))
    best = F.min(F.struct((-F.col("near_n")).alias("order"), F.col("near"), F.col("near_n"))).alias("best")
    near = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best)
    is_form = F.col("best.near_n") >= F.lit(times) * F.col("n")
    found = checkpointed(
        words.join(near, "word", "left").select(
            "word",
            "n",
            F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
            F.when(is_form, F.col("best.near")).alias("form"),
            F.when(is_form, F.col("best.near_n")).alias("form_n"),
        )
    )
    return found.join(roots(found.filter("form IS NOT NULL")), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
