"""Groups near-duplicate documents by SetSketch registers.

A document is the set of its runs of three (or another number of) words. Its sketch has 168 registers
that hold exponentially spaced, truncated minima of hashes: the register of a
union is the larger one, and two registers agree about as often as the sets
share elements. The work goes in steps:

1. Documents with equal sets form a class, and one of them stands for it.
2. Bands of up to seven registers are hashed, fewer for a lower similarity, so
   that pairs at the threshold are hardly ever missed. Classes that meet in any band are
   candidates; each is tied to the first one of its band, not to all others,
   and connected candidates form a cluster.
3. Within a cluster, a joint likelihood of the registers and the set sizes
   estimates each similarity. Pairs that may reach the threshold and aren't
   connected yet are confirmed on the full sets. Clusters with many words are
   cut into blocks, and every pair of blocks is a task of its own.
4. The confirmed links give the groups.

Null, empty and blank texts have no words and are linked with nothing.
Documents of fewer words than a run has are one run. Rows that share an id count as one
document when groups are formed; a row without an id is alone and its group is
null. An empty table gives an empty result.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.functions.components import connected_components
from ledgerlens.llm.text import documents
from ledgerlens.session import checkpointed

RUN = 3
SIMILARITY = 0.85
REGISTERS, BAND = 168, 7
#: Largest chance that a pair at the threshold meets in no band.
MISSED = 1 / 4000
BASE, RATE, TOP = 1.001, 20.0, (1 << 16) - 1
#: How far an estimate may fall short of the threshold before the pair is given up, in standard errors.
MARGIN = 4
BLOCK_ELEMENTS = 100_000
REMEMBERED = 150_000

_random = np.random.default_rng(20240101)
FACTORS = _random.integers(0, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
PLACES = _random.integers(0, 1 << 63, (3, BAND), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


class WordHashes(dict):
    """64-bit hashes of words, remembered within a bound."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxhash.xxh3_64_intdigest(word)
        return found


_hashes = WordHashes()


def mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(31))) * np.uint64(0x9E3779B97F4A7C15)
    return x ^ (x >> np.uint64(29))


def word_runs(text: str | None, length: int = RUN) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` (up to seven) words."""
    words = (text or "").encode("utf-8", "replace").lower().split()
    hashes = np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))
    if 0 < len(words) < length:
        hashes = np.concatenate([hashes, np.zeros(length - len(words), np.uint64)])
    n = max(0, len(hashes) - length + 1)
    return np.unique(mixed(sum(hashes[k : k + n] * PLACES[0, k] for k in range(length)))) if n else hashes


def registers(elements: np.ndarray) -> np.ndarray:
    """SetSketch of a set of 64-bit hashes."""
    least = np.full(REGISTERS, np.iinfo(np.uint64).max, np.uint64)
    for at in range(0, len(elements), 512):
        part = FACTORS[:, None] * elements[None, at : at + 512]
        np.minimum(least, part.min(axis=1), out=least)
    spread = -np.log1p(-np.clip((least.astype(float) + 1) / 2.0**64, 2.0**-64, 1 - 2.0**-53)) / RATE
    return np.clip(np.floor(1 - np.log(spread) / np.log(BASE)), 0, TOP).astype("<u2")


def band_width(similarity: float) -> int:
    """Registers in a band: the most with which pairs of this similarity meet."""
    fits = (w for w in range(BAND, 1, -1) if (1 - similarity**w) ** (REGISTERS // w) <= MISSED)
    return next(fits, 1)


def sketches(docs: DataFrame, length: int = RUN, similarity: float = SIMILARITY) -> DataFrame:
    """``n_shingles``, ``set_id``, ``registers`` and ``bands`` per document."""
    width = band_width(similarity)
    n_bands = REGISTERS // width

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                elements = word_runs(text, length)
                if len(elements):
                    found = registers(elements)
                    bands = mixed((found[: n_bands * width].reshape(n_bands, width).astype(np.uint64) * PLACES[1, :width]).sum(axis=1))
                    bands = (bands * PLACES[2, 0] + np.arange(n_bands, dtype=np.uint64)).view(np.int64)
                    set_id = hashlib.blake2b(elements.tobytes(), digest_size=16).digest()
                    rows.append((len(elements), set_id, found.tobytes(), bands))
                else:
                    rows.append((0, f"empty {doc_id}".encode(), None, None))
            out = pd.DataFrame(rows, columns=["n_shingles", "set_id", "registers", "bands"])
            yield pd.concat([batch[["doc_id", "text_hash"]].reset_index(drop=True), out], axis=1)
        _hashes.clear()  # workers live on; later stages need the memory

    schema = "doc_id long, text_hash long, n_shingles long, set_id binary, registers binary, bands array<long>"
    return docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text").mapInPandas(run, schema)


def estimated(one: np.ndarray, others: np.ndarray, size: int, sizes: np.ndarray) -> np.ndarray:
    """Most likely similarities of one set and others, from the numbers of
    registers that are greater, less and equal, and from the set sizes."""
    more, less = (one > others).sum(axis=1), (one < others).sum(axis=1)
    equal = REGISTERS - more - less
    u = size / (size + sizes)
    v = 1 - u
    low, high = np.zeros(len(others)), np.minimum(u / v, v / u)
    for _ in range(12):
        j = (low + high) / 2
        rising = equal / j > more * v / np.maximum(u - v * j, 1e-12) + less * u / np.maximum(v - u * j, 1e-12)
        low, high = np.where(rising, j, low), np.where(rising, high, j)
    return high


def confirmed_links(members: pd.DataFrame, similarity: float, length: int = RUN) -> list[tuple[int, int]]:
    """Links that connect all documents of a block (or of two) which similar
    pairs connect; pairs that earlier links connect are passed over."""
    sets = [word_runs(t, length) for t in members["text"]]
    margin = MARGIN * (similarity * (1 - similarity) / REGISTERS) ** 0.5
    ids, blocks = members["doc_id"].tolist(), members["block"].to_numpy()
    sketch = np.frombuffer(b"".join(members["registers"]), "<u2").reshape(-1, REGISTERS)
    sizes = np.array([len(s) for s in sets], float)
    across = len(np.unique(blocks)) > 1
    root, links = np.arange(len(ids)), []
    for i in range(len(ids) - 1):
        rest = np.arange(i + 1, len(ids))
        fits = np.minimum(sizes[i], sizes[rest]) >= similarity * np.maximum(sizes[i], sizes[rest])
        rest = rest[fits & (root[rest] != root[i]) & ((blocks[rest] != blocks[i]) | (not across))]
        if not len(rest):
            continue
        likely = estimated(sketch[i], sketch[rest], sizes[i], sizes[rest])
        for j in rest[np.argsort(-likely, kind="stable")][: int((likely >= similarity - margin).sum())]:
            if root[i] != root[j]:
                common = len(np.intersect1d(sets[i], sets[j], assume_unique=True))
                if 100 * common >= round(100 * similarity) * (len(sets[i]) + len(sets[j]) - common):
                    root[root == root[j]] = root[i]
                    links.append((ids[i], ids[j]))
    return links


def links_in_clusters(docs: DataFrame, members: DataFrame, similarity: float, length: int = RUN) -> DataFrame:
    """Confirmed links ``a``, ``b`` between ``members`` (``doc_id``,
    ``text_hash``, ``registers``, ``n_shingles``, ``cluster``)."""
    blocks = members.groupBy("cluster").agg(F.ceil(F.sum("n_shingles") / BLOCK_ELEMENTS).cast("int").alias("n"))
    block = F.pmod(F.xxhash64("doc_id"), F.col("n")).cast("int")
    dealt = (
        members.join(blocks, "cluster")
        .withColumn("block", block)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n") - 1)))
        .select(
            "doc_id",
            "text_hash",
            "registers",
            "cluster",
            "block",
            F.least("block", "other").alias("p"),
            F.greatest("block", "other").alias("q"),
        )
    )
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_hash"), "text")

    def run(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(confirmed_links(group, similarity, length), columns=["a", "b"])

    return texts.join(dealt, ["doc_id", "text_hash"]).groupBy("cluster", "p", "q").applyInPandas(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, similarity: float = SIMILARITY, length: int = RUN) -> DataFrame:
    """``n_shingles`` and ``component_id``, the smallest id that links reach,
    for every row of ``docs`` (``doc_id``, ``text``). Documents are linked whose
    runs of ``length`` words are at least as similar as ``similarity``."""
    sketched = checkpointed(sketches(docs, length, similarity))
    known = sketched.filter("doc_id IS NOT NULL")
    first = F.min(F.struct("doc_id", "text_hash"))
    classes = known.groupBy("set_id").agg(first.alias("f")).select("set_id", "f.*")
    classes = checkpointed(classes)
    standing = known.filter("n_shingles > 0").join(classes, ["set_id", "doc_id", "text_hash"], "left_semi")
    bands = standing.select("doc_id", F.explode("bands").alias("band"))
    leaders = bands.groupBy("band").agg(F.min("doc_id").alias("a"), F.max("doc_id").alias("z")).filter("a < z")
    met = bands.join(leaders, "band").select("a", F.col("doc_id").alias("b"))
    clusters = connected_components(met).withColumnsRenamed({"node": "doc_id", "component": "cluster"})
    members = checkpointed(standing.drop("bands", "set_id").join(clusters, "doc_id"))
    groups = connected_components(links_in_clusters(docs, members, similarity, length))
    of_class = classes.join(groups, F.col("doc_id") == F.col("node"), "left").select(
        "set_id", F.coalesce("component", "doc_id").alias("component_id")
    )
    return sketched.select("doc_id", "text_hash", "n_shingles", "set_id").join(of_class, "set_id", "left").select(
        "doc_id", "n_shingles", F.when(F.col("doc_id").isNotNull(), F.col("component_id")).alias("component_id")
    )


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The group of every document of the ``documents`` table and whether it
    is the one to keep."""
    groups = near_duplicate_groups(documents(spark, tables_dir).select("doc_id", "text"))
    return groups.withColumn("kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))
