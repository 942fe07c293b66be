"""Document fingerprints by one-permutation MinHash.

Each run of five words is hashed once. The top bits of a hash choose its bin
and the smallest hash of a bin stands for it. A bin without hashes borrows
from the first occupied bin in a pseudo-random order of its own (optimal
densification), so that equal texts stay equal and unlike texts don't agree
by chance of emptiness. Only the low eight bits of each bin are stored; the
likeness of two fingerprints is corrected for the agreement that so few bits
bring about by accident.

Null texts count as empty. Texts of one to four words count as one run. All
empty texts share one fingerprint. Documents with equal ids are ordered by
their text. An empty table gives an empty result. Other columns are not read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.text import documents, words

SHINGLE = 5
BIN_BITS = 7
BINS = 1 << BIN_BITS
STORED_BITS = 8
PROBES = 8


def bin_minima(texts: DataFrame, keys: list[str], text: str) -> DataFrame:
    """``minima``: per row of ``texts`` a map from occupied bin to its least
    hash. ``keys`` must tell the rows apart."""
    runs = (
        texts.select(*keys, words(F.col(text)).alias("_w"))
        .select(*keys, "_w", F.explode(F.sequence(F.lit(0), F.greatest(F.size("_w") - SHINGLE, F.lit(0)))).alias("_at"))
        .select(*keys, F.xxhash64(*[F.get("_w", F.col("_at") + k) for k in range(SHINGLE)]).alias("_hash"))
    )
    return (
        runs.groupBy(*keys, F.shiftrightunsigned("_hash", 64 - BIN_BITS).cast("int").alias("_bin"))
        .agg(F.min("_hash").alias("_hash"))
        .groupBy(*keys)
        .agg(F.map_from_entries(F.collect_list(F.struct("_bin", "_hash"))).alias("minima"))
    )


def densified(minima: Column) -> Column:
    """The stored bits of all bins; empty bins borrow from occupied ones.

    A bin looks at a few bins in its own order first; where all of them are
    empty, it ranks the occupied ones by that order's continuation.
    """

    def borrowed(i: Column) -> Column:
        ranked = F.array_min(
            F.transform(F.map_entries(minima), lambda e: F.struct(F.xxhash64(i, e["key"]).alias("r"), e["value"].alias("h")))
        )
        tries = [minima[F.pmod(F.xxhash64(i, F.lit(-1 - k)), F.lit(BINS)).cast("int")] for k in range(PROBES)]
        return F.coalesce(minima[i], *tries, ranked["h"])

    return F.transform(
        F.sequence(F.lit(0), F.lit(BINS - 1)),
        lambda i: borrowed(i).bitwiseAND(F.lit((1 << STORED_BITS) - 1)).cast("int"),
    )


def packed(bins: Column) -> Column:
    """The stored bits as lower-case hex text, two digits a bin."""
    return F.lower(F.array_join(F.transform(bins, lambda b: F.lpad(F.hex(b), 2, "0")), ""))


def likeness(a: Column, b: Column) -> Column:
    """Estimated share of common word runs of two texts, from 0 to 1."""
    agree = F.aggregate(F.zip_with(a, b, lambda x, y: (x == y).cast("int")), F.lit(0), lambda n, x: n + x) / BINS
    chance = 1.0 / (1 << STORED_BITS)
    return F.greatest(F.lit(0.0), (agree - chance) / (1 - chance))


def in_slices(docs: DataFrame, slices: int) -> DataFrame:
    """Deal documents to slices of neighbouring ids, in ``_slice``. The rows
    with a slice's first id also go to the end of the slice before it, marked
    ``_guest``, so that every row finds its successor within its own slice;
    the first slice's go to the end of the last."""
    steps = [k / slices for k in range(1, slices)]
    row = docs.agg(F.percentile_approx("doc_id", steps, 10_000).alias("q")).first()
    bounds = F.lit(sorted(set(row["q"] or []))).cast("array<bigint>")
    placed = docs.withColumn("_slice", F.coalesce(F.size(F.filter(bounds, lambda b: b <= F.col("doc_id"))), F.lit(0)))
    first = [
        (r["_slice"], r["id"])
        for r in placed.groupBy("_slice").agg(F.when(F.count("doc_id") == F.count("*"), F.min("doc_id")).alias("id")).collect()
    ]
    first.sort(key=lambda x: x[0])
    starts, before = [None] * (max([k for k, _ in first], default=0) + 1), {}
    for k, (here, start) in enumerate(first):
        starts[here], before[here] = start, first[k - 1][0]
    start = F.get(F.lit(starts).cast("array<bigint>"), F.col("_slice"))
    own = F.struct(F.col("_slice").alias("s"), F.lit(False).alias("g"))
    guest = F.struct(
        F.get(F.lit([before.get(k, 0) for k in range(len(starts))]), F.col("_slice")).alias("s"), F.lit(True).alias("g")
    )
    places = F.when(F.col("doc_id").eqNullSafe(start), F.array(own, guest)).otherwise(F.array(own))
    return placed.select(*docs.columns, F.inline(places).alias("_slice", "_guest"))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint each document and an edited version of it, whose second
    half gives way to the beginning of the next document by id, and estimate
    how like the document both the edited version and its successor are."""
    docs = documents(spark, tables_dir).select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    slices = 2 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = Window.partitionBy("_slice").orderBy("_guest", F.col("doc_id").asc_nulls_first(), "text")
    following = F.lead("text").over(order)
    half = F.floor(F.length("text") / 2).cast("int")
    paired = in_slices(docs, slices).select(
        "_slice", F.row_number().over(order).alias("_row"), "_guest", "doc_id", "text", following.alias("_next")
    )
    edited = paired.withColumn(
        "edited",
        F.concat(
            F.substring("text", F.lit(1), F.length("text") - half),
            F.substring(F.coalesce("_next", F.lit("")), F.lit(1), half),
        ),
    )
    keys = ["_slice", "_row", "_edited"]
    both = edited.select("_slice", "_row", F.posexplode(F.array("text", "edited")).alias("_edited", "text"))
    bins = bin_minima(both, keys, "text").select(*keys, densified(F.col("minima")).alias("bins"))
    pairs = bins.groupBy("_slice", "_row").agg(
        F.max(F.when(F.col("_edited") == 0, F.col("bins"))).alias("a"),
        F.max(F.when(F.col("_edited") == 1, F.col("bins"))).alias("b"),
    )
    successor = F.lead("a").over(Window.partitionBy("_slice").orderBy("_row"))
    about = edited.filter(~F.col("_guest")).select(
        "_slice", "_row", "doc_id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256")
    )
    return about.join(pairs.withColumn("_successor", successor), ["_slice", "_row"]).select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        packed(F.col("a")).alias("fingerprint"),
        packed(F.col("b")).alias("edited_fingerprint"),
        likeness(F.col("a"), F.col("b")).alias("near_edited"),
        likeness(F.col("a"), F.col("_successor")).alias("near_next"),
    )
