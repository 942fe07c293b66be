"""Finds personal data and the words that give it away.

E-mail addresses, IP addresses, card and phone numbers are found by pattern.
Each distinct value is a protected entity. Other words of its texts may reveal
it even when the value itself is masked, so the corpus is asked how much a word
tells: the pointwise mutual information of word and entity, as a share of the
information in the entity. A word that tells nearly all is reported as a
``term`` wherever it occurs. One that is never seen without the entity tells
all, however rare it is; one that is must be seen with it often enough for a
confidence bound. All frequencies count surroundings that are equal on either
side once, so that edited copies of one text aren't taken for independent
evidence.

Null and empty texts have no spans. Rows that repeat in full get equal results
and count as one text. A row without an id is searched like any other. An
empty table gives an empty result, and other columns pass through.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import documents
from ledgerlens.session import checkpointed

KINDS = ("email", "ip", "card", "phone", "term")
DISCLOSED = 0.9
#: Standard errors of a one-sided bound of 95%.
CERTAIN = 1.645
LEAST_SLOTS, MOST_SLOTS = 1 << 22, 1 << 29
ROWS_AT_ONCE = 100_000
REMEMBERED = 150_000
SPANS = "array<struct<start:int,kind:int,end:int>>"

LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
DOTTED = re.compile(r"[0-9]++(?:\.[0-9]++){3,}+")
DIGITS = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
WORD = re.compile(r"[^\W\d_]+")


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Each address begins where its characters do, or after the one before."""
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in LOCAL:
            start -= 1
        domain = DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
            done = domain.end()
        at = text.find("@", max(at + 1, done))


def addresses(text: str) -> Iterator[tuple[int, int]]:
    """Four numbers joined by dots at a time; longer chains hold several."""
    for chain in DOTTED.finditer(text):
        parts, at = chain[0].split("."), chain.start()
        for k in range(0, len(parts) - 3, 4):
            four = parts[k : k + 4]
            end = at + sum(map(len, four)) + 3
            if all(len(p.lstrip("0")) <= 3 and int(p.lstrip("0") or 0) <= 255 for p in four):
                yield at, end
            at = end + 1


def cards(text: str) -> Iterator[tuple[int, int]]:
    for run in DIGITS.finditer(text):
        digits = [int(c) for c in run[0] if c.isdigit()] if run.end() - run.start() <= 40 else []
        if 14 <= len(digits) <= 19:
            doubled = [d * 2 - 9 * (d > 4) for d in digits[-2::-2]]
            if (sum(digits[::-2]) + sum(doubled)) % 10 == 0:
                yield run.span()


def phones(text: str) -> Iterator[tuple[int, int]]:
    for run in PHONE.finditer(text):
        if 10 <= sum(c.isdigit() for c in run[0]) <= 15:
            yield run.span()


def personal_spans(text: str | None) -> list[tuple[int, int, int]]:
    """``(start, kind, end)`` of all personal data in a text, in order."""
    text = text or ""
    found = [(s, 0, e) for s, e in emails(text)]
    if DIGITS.search(text) or "." in text:
        found += [(s, 1, e) for s, e in addresses(text)]
        found += [(s, 2, e) for s, e in cards(text)]
    if "+" in text:
        found += [(s, 3, e) for s, e in phones(text)]
    return sorted(found)


def spelled(text: str) -> list[str]:
    """Words of a text in lower case, in order."""
    lower = text.lower()
    return WORD.findall(lower) if len(lower) == len(text) else [w.lower() for w in WORD.findall(text)]


def around(before: list[str], after: list[str]) -> tuple[int, int]:
    """Hashes of the two closest words on each side."""
    return xxhash.xxh32_intdigest(" ".join(before[-2:])) >> 1, xxhash.xxh32_intdigest(" ".join(after[:2])) >> 1


def ways(which: Column | None = None) -> Column:
    """Numbers of different surroundings on each side; an edit beside a word
    changes one of them, another text both."""
    sides = [F.col(c) if which is None else F.when(which, F.col(c)) for c in ("before", "after")]
    return F.struct(*[F.countDistinct(c).alias(n) for c, n in zip(sides, ("before", "after"), strict=True)])


def fewer(counts: Column) -> Column:
    return F.least(counts["before"], counts["after"])


def companions(docs: DataFrame) -> DataFrame:
    """Entities and the other words of their texts: ``text_hash``, ``entity``
    or ``term`` (the other is null) and hashes of the words ``before`` and
    ``after`` its first place in the text."""
    columns = ["text_hash", "entity", "term", "before", "after"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows: list[tuple[int, int | None, str | None, int, int]] = []

        def table() -> pd.DataFrame:
            return pd.DataFrame(rows, columns=columns).astype({"entity": "Int64"})

        for batch in batches:
            for number, text in zip(batch["text_hash"], batch["text"], strict=True):
                entities, rest, done = {}, [], 0
                for start, _, end in personal_spans(text):
                    entity = xxhash.xxh3_64_intdigest(text[start:end].lower()) >> 1
                    sides = around(spelled(text[max(0, start - 100) : start]), spelled(text[end : end + 100]))
                    entities.setdefault(entity, sides)
                    rest.append(text[done:start])
                    done = max(done, end)
                if not entities:
                    continue
                words = spelled(text)
                first = {w: k for k, w in reversed(list(enumerate(words)))}
                outside = first.keys() & set(spelled(" ".join([*rest, text[done:]])))
                places = [(w, *around(words[max(0, (k := first[w]) - 2) : k], words[k + 1 : k + 3])) for w in outside]
                rows += [(number, entity, None, *sides) for entity, sides in entities.items()]
                rows += [(number, None, *place) for place in places]
                if len(rows) >= ROWS_AT_ONCE:
                    yield table()
                    rows.clear()
        yield table()

    kept = docs.select(F.xxhash64("text").alias("text_hash"), "text").filter(F.col("text").rlike("[0-9@]")).distinct()
    return kept.mapInPandas(run, "text_hash long, entity long, term string, before int, after int")


def occurrences(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """Where ``terms`` occur: ``doc_id``, ``text_hash``, ``term``, ``start``,
    ``end`` and hashes of the words ``before`` and ``after`` its first place in
    the text. Texts are searched by a table of hash slots, a bit each and sixteen or more
    for a term; a word has two, and a join then removes those that only share them."""
    terms = checkpointed(terms.select("term").distinct())
    slots = min(MOST_SLOTS, max(LEAST_SLOTS, 1 << (16 * terms.count()).bit_length()))

    def places_of(term: str) -> list[int]:
        digest = xxhash.xxh3_64_intdigest(term)
        return [digest % slots, (digest >> 32) % slots]

    slot = F.explode(F.udf(lambda t: places_of(t), "array<int>")("term"))
    used = terms.select(slot.alias("slot")).distinct().toPandas()["slot"].to_numpy(np.int32)
    table = np.zeros(slots >> 3, np.uint8)
    np.bitwise_or.at(table, used >> 3, (128 >> (used & 7)).astype(np.uint8))
    marked = table.tobytes() if len(used) else b""

    def is_marked(term: str) -> bool:
        return all(marked[at >> 3] & (128 >> (at & 7)) for at in places_of(term))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: set[str] = set()
        wanted: set[str] = set()
        for batch in batches:
            rows = []
            for k, text in enumerate(batch["text"] if marked else []):
                words = spelled(text or "")
                distinct = set(words)
                new = distinct - seen
                if len(seen) > REMEMBERED:
                    seen.clear()
                    wanted.clear()
                    new = distinct
                wanted.update(filter(is_marked, new))
                seen.update(new)
                if not distinct.isdisjoint(wanted):
                    # Offsets are those of the text, whose length lower case may change.
                    first: dict[str, tuple[int, int]] = {}
                    for at, (word, place) in enumerate(zip(words, WORD.finditer(text), strict=False)):
                        if word in wanted:
                            if word not in first:
                                first[word] = around(words[max(0, at - 2) : at], words[at + 1 : at + 3])
                            rows.append((k, word, *place.span(), *first[word]))
            hits = pd.DataFrame(rows, columns=["k", "term", "start", "end", "before", "after"])
            ids = batch[["doc_id", "text_hash"]].iloc[hits.pop("k").to_numpy(dtype=int)].reset_index(drop=True)
            yield pd.concat([ids, hits], axis=1)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .mapInPandas(run, f"doc_id {id_type}, text_hash long, term string, start int, end int, before int, after int")
        .join(terms, "term")
    )


def discloses(together: Column, apart: Column, with_entity: Column, texts: float, disclosed: float) -> Column:
    """Whether a word tells the share ``disclosed`` of an entity's information,
    from the surroundings in which it is seen with and without it. The bound
    must reach the same frequency, or one half where that is less."""
    n = together + apart
    p, z = together / n, CERTAIN**2 / n
    least = (p + z / 2 - CERTAIN * F.sqrt(p * (1 - p) / n + z / (4 * n))) / (1 + z)
    needed = F.pow(F.least(with_entity / texts, F.lit(1.0)), F.lit(1 - disclosed))
    return (apart == 0) | ((p >= needed) & (least >= F.least(needed, F.lit(0.5))))


def rare_words(words: DataFrame, held: DataFrame, texts: float, disclosed: float) -> DataFrame:
    """Each ``term`` that may disclose an entity by bounds that are cheap to
    gather: it is seen with one in no more texts than hold it, and in at least
    as many surroundings as set bits of 64."""
    most = held.groupBy("text_hash").agg(F.max("holding").alias("most"))
    bits = [F.bit_count(F.bit_or(F.expr(f"shiftleft(1L, {side} % 64)"))) for side in ("before", "after")]
    seen = words.join(most, "text_hash").groupBy("term")
    seen = seen.agg(F.max("most").alias("most"), F.count("*").alias("n"), F.least(*bits).alias("ways"))
    apart = F.greatest(F.col("ways") - F.col("most"), (F.col("n") > F.col("most")).cast("int"))
    return checkpointed(seen.filter(discloses(F.col("most"), apart, F.lit(1), texts, disclosed)).select("term"))


def disclosing_terms(docs: DataFrame, disclosed: float = DISCLOSED) -> DataFrame:
    """Spans of the terms that reveal an entity: ``doc_id``, ``text_hash`` and
    ``terms``, one row per text that has any."""
    texts = float(max(2, docs.count()))
    near = checkpointed(companions(docs))
    holders, words = near.filter("entity IS NOT NULL").drop("term"), near.filter("term IS NOT NULL").drop("entity")
    entities = checkpointed(
        holders.groupBy("entity").agg(fewer(ways()).alias("with_entity"), F.count("*").alias("holding"))
    )
    held = checkpointed(holders.select("entity", "text_hash").join(entities, "entity"))
    rare = words.join(rare_words(words, held, texts, disclosed), "term", "left_semi")
    pairs = rare.join(held, "text_hash").groupBy("entity", "term", "with_entity")
    pairs = pairs.agg(ways().alias("together"), F.count("*").alias("texts"))
    every = rare.groupBy("term").agg(ways().alias("all"), F.count("*").alias("all_texts"))
    # Texts without any entity can only add surroundings in which a word stands apart.
    apart = F.greatest(
        F.least(*[F.col("all")[side] - F.col("together")[side] for side in ("before", "after")]),
        (F.col("all_texts") > F.col("texts")).cast("int"),
    )
    likely = checkpointed(
        pairs.join(every, "term")
        .filter(discloses(fewer(F.col("together")), apart, F.col("with_entity"), texts, disclosed))
        .select("entity", "term", "with_entity")
    )
    found = checkpointed(occurrences(docs, likely))
    held = held.select("entity", "text_hash", F.lit(True).alias("held"))
    seen = found.select("term", "text_hash", "before", "after").distinct().join(likely, "term").join(held, ["entity", "text_hash"], "left")
    telling = (
        seen.groupBy("entity", "term", "with_entity")
        .agg(
            fewer(ways(F.col("held"))).alias("together"),
            fewer(ways(F.col("held").isNull())).alias("apart"),
        )
        .filter(discloses(F.col("together"), F.col("apart"), F.col("with_entity"), texts, disclosed))
        .select("term")
        .distinct()
    )
    span = F.struct("start", F.lit(KINDS.index("term")).alias("kind"), "end")
    return found.join(telling, "term").groupBy("doc_id", "text_hash").agg(F.collect_set(span).cast(SPANS).alias("terms"))


def with_terms(docs: DataFrame) -> DataFrame:
    """Add ``_terms``, the spans of disclosing terms; null where there are none."""
    # Written first, so that its true size decides how it is joined to the texts.
    terms = checkpointed(disclosing_terms(docs)).withColumnsRenamed({"doc_id": "_id", "text_hash": "_hash", "terms": "_terms"})
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.col("_text_hash") == F.col("_hash"))
    hashed = docs.withColumn("_text_hash", F.xxhash64("text"))
    return hashed.join(terms, same, "left").select(*docs.columns, "_terms")


def with_spans(docs: DataFrame) -> DataFrame:
    """Add ``spans``: start, kind (a place in ``KINDS``) and end of personal
    data and disclosing terms, in order."""

    def run(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"start": s, "kind": k, "end": e} for s, k, e in personal_spans(t)] for t in texts])

    # Found before the terms are joined, so that callers who need no texts shuffle none.
    found = docs.withColumn("_found", F.pandas_udf(run, SPANS)(F.col("text")))
    spans = F.sort_array(F.concat("_found", F.coalesce("_terms", F.array().cast(SPANS))))
    return with_terms(found).select(*docs.columns, spans.alias("spans"))


def masked(text: str | None, spans: list[tuple[int, int, int]]) -> str | None:
    """``text`` with each span (start, kind, end; in order) replaced by the name of
    its kind; of spans that overlap, the first names the whole stretch."""
    if not text:
        return text
    parts, at = [], 0
    for start, kind, end in spans:
        if start >= at:
            parts += [text[at:start], f"<{KINDS[kind]}>"]
        at = max(at, end)
    return "".join(parts) + text[at:]


def with_masked_text(docs: DataFrame) -> DataFrame:
    """Add ``masked_text``, without personal data and disclosing terms. One
    Python function finds and replaces them, so each task needs one worker."""

    def run(texts: pd.Series, terms: pd.Series) -> pd.Series:
        out = []
        for text, places in zip(texts, terms, strict=True):
            found = [(p["start"], p["kind"], p["end"]) for p in places] if places is not None else []
            out.append(masked(text, sorted(personal_spans(text) + found)))
        return pd.Series(out, dtype=object)

    text = F.pandas_udf(run, "string").asNondeterministic()(F.col("text"), F.col("_terms"))
    return with_terms(docs).withColumn("masked_text", text).drop("_terms")


def listed(spans: Column) -> Column:
    """Spans as text, ``kind:start:end``, joined by commas."""
    names = F.array(*[F.lit(k) for k in KINDS])
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", F.get(names, s["kind"]), s["start"], s["end"])), ",")


def number_of(kind: int) -> Column:
    """How many spans are of a kind (a place in ``KINDS``)."""
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{KINDS[kind]}")


def document_personal_data(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data and disclosing terms in the whole ``documents`` table."""
    found = with_spans(documents(spark, tables_dir).select("doc_id", "text"))
    patterned = F.filter("spans", lambda s: s["kind"] < KINDS.index("term"))
    counts = [number_of(k) for k in range(KINDS.index("term"))]
    return found.select(
        "doc_id", *counts, F.sha2(listed(patterned), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans")
    )
