"""Text operators against plain Python versions, on small made-up texts."""

from __future__ import annotations

import itertools
import json
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F

import corpus_pipeline
from ledgerlens.functions import components
from ledgerlens.llm import (
    disclosure,
    fingerprints,
    line_dedup,
    mixing,
    near_duplicates,
    quality_classifier,
    quality_rules,
    sentencepiece_bpe,
    token_packing,
    warc_derivatives,
)

random.seed(4)
WORDS = ["".join(random.choices("abcdefghij", k=random.randint(2, 7))) for _ in range(3000)]


def prose(n: int, seed: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) for _ in range(n))


LONG = prose(300, 1)
EDITED = " ".join([*LONG.split()[:150], "changed", *LONG.split()[151:]])
#: Made up: copies, an edited copy, nulls, an empty and a blank text, a very long word, a row without id and one that repeats.
ODD = [
    (1, LONG),
    (2, LONG),
    (3, EDITED),
    (4, None),
    (5, ""),
    (6, " \n\t "),
    (7, "x" * 50_000 + "@"),
    (8, "Ünïcode ▁ 𝒳 \x00 \r\n two"),
    (9, prose(300, 2)),
    (9, prose(300, 2)),
    (None, prose(40, 3)),
    (10, "one"),
]


@pytest.fixture(scope="module")
def docs(spark):
    """The rows above, with columns named like results of the operators."""
    rows = [(i, t, "clash", -1, "clash") for i, t in ODD]
    return spark.createDataFrame(rows, "doc_id long, text string, spans string, n_words int, removed string").cache()


@pytest.fixture(scope="module")
def nothing(docs):
    return docs.limit(0)


def test_quality_rules_count_like_plain_python(spark):
    texts = [t for _, t in ODD] + ["a b c d e f g\n" * 3 + "a b c d e", "# | x\n\n# | x\n# | x y z & %"]
    led = quality_rules.ledger(spark.createDataFrame(enumerate(texts), "doc_id long, text string"))
    for row in led.collect():
        text = row.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[k : k + 5]) for k in range(len(words) - 4)]
        often = Counter(windows)
        covered = {k + j for k, w in enumerate(windows) if often[w] > 1 for j in range(5)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert (row.n_symbols, row.n_dup_lines) == (sum(c in "#*$%&|<>" for c in text), len(lines) - len(set(lines)))
        assert bool(row.failures & 1) == (len(words) < 10)


def test_ablation_counts_what_each_rule_removes(spark, nothing):
    led = spark.createDataFrame([(0,), (1,), (2,), (3,), (3,)], "failures long")
    found = {r.rule: tuple(r)[1:] for r in quality_rules.ablation(led, quality_rules.BASE).collect()}
    assert found == {"too_few_words": (3, 1, 2), "repeated_windows": (3, 1, 2)}
    empty = quality_rules.ablation(quality_rules.ledger(nothing), quality_rules.BASE)
    assert {r.failed for r in empty.collect()} == {0}


def test_codec_equals_the_library_and_round_trips(docs):
    model = sentencepiece.SentencePieceProcessor(model_file=sentencepiece_bpe.default_model())
    codec = sentencepiece_bpe.Codec(sentencepiece_bpe.Vocabulary(sentencepiece_bpe.default_model()))
    pieces, rng = list(codec.pieces), random.Random(5)
    texts = ["".join(rng.choices(pieces, k=rng.randint(1, 5))) for _ in range(3000)]
    texts += ["".join(rng.choices(" aeinrst.\n", k=rng.randint(1, 25))) for _ in range(3000)]
    for text in texts + [t or "" for _, t in ODD if len(t or "") < 5000]:
        ids = codec.encode(text)
        assert np.frombuffer(ids, "<u4").tolist() == model.encode(text), text
        assert codec.decode(ids) == model.decode(model.encode(text))
    encoded = sentencepiece_bpe.encode_documents(docs)
    again = Counter((r.doc_id, r.text) for r in sentencepiece_bpe.decode_documents(encoded).collect())
    assert again == Counter((i, (t or "").replace("▁", " ")) for i, t in ODD)


def test_packed_rows_hold_every_token_once(docs, nothing):
    rows = token_packing.pack(docs.filter("doc_id < 9"), row_tokens=64, block_tokens=1000).collect()
    parts = {}
    for row in rows:
        ids, positions = (np.frombuffer(x, "<u2") for x in (row.input_ids, row.position_ids))
        for (start, end), doc, at in zip(itertools.pairwise(row.cu_seqlens), row.doc_ids, row.doc_offsets, strict=True):
            assert positions[start:end].tolist() == list(range(end - start))
            assert (doc, at) not in parts
            parts[doc, at] = ids[start:end].tolist()
    ranks = token_packing.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    token = {rank: text for text, rank in ranks.items()}
    for doc, text in ODD[:8]:
        ids = [i for key in sorted(k for k in parts if k[0] == doc) for i in parts[key]]
        assert ids[-1] == 50256 and b"".join(token[i] for i in ids[:-1]).decode() == (text or "")
    assert token_packing.pack(nothing).count() == 0


def test_best_fit_takes_the_fullest_row_that_has_room():
    assert token_packing.best_fit(np.array([5, 7, 3, 4, 1]), 10) == [[1, 2], [0, 3, 4]]


def test_repeated_passages_go_from_later_documents(spark, nothing):
    passage, own = prose(60, 8), [prose(30, k) for k in (9, 10, 11)]
    rows = [(1, f"{own[0]}\n{passage}"), (2, f"{passage.upper()}\n{own[1]}"), (3, f"{own[2]}\nhi"), (4, "hi"), (5, None)]
    found = {r.doc_id: r for r in line_dedup.deduplicate(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found[2].text == own[1] and [(r.start, r.end, r.n_words) for r in found[2].removed] == [(0, len(passage), 60)]
    assert all(found[k].text == t and not found[k].removed for k, t in rows if k != 2)
    assert line_dedup.deduplicate(nothing).count() == 0


def test_repeated_rows_are_one_document_to_line_dedup(docs):
    found = line_dedup.deduplicate(docs).filter("doc_id = 9").collect()
    assert len(found) == 2 and all(r.text == prose(300, 2) for r in found)


def test_derivatives_refer_to_their_response(spark):
    page = "<title>A &amp; B</title><script>no</script><p>One<br>two</p><a href='/x'>link</a>"
    headers = {"WARC-Type": "response", "WARC-Record-ID": "<urn:uuid:1>", "WARC-Payload-Digest": "sha1:abc"}
    rows = [(headers, f"HTTP/1.1 200 OK\r\nX-A: b\r\n\r\n{page}"), ({"WARC-Type": "request"}, "GET /"), (None, None)]
    made = warc_derivatives.derivatives(spark.createDataFrame(rows, "warc_headers map<string,string>, block string")).collect()
    assert [r.warc_type for r in made] == ["metadata", "conversion"] * 2
    about, text = made[0], made[1]
    assert text.block == "A & B\nOne\ntwo\nlink" and made[3].block == ""
    assert json.loads(about.block)["links"] == ["/x"] and json.loads(about.block)["http_headers"] == [["X-A", "b"]]
    for record in (about, text):
        assert record.warc_headers["WARC-Refers-To"] == "<urn:uuid:1>"
        assert record.warc_headers["WARC-Payload-Digest"] == "sha1:abc"
    assert about.warc_headers["WARC-Record-ID"] != text.warc_headers["WARC-Record-ID"]


def test_sum_of_squares_identity():
    machine = quality_classifier.Machine()
    index, value = quality_classifier.inputs("some words make some pairs")
    fast = machine.margins(index, value, np.array([0]))[0][0]
    v = machine.vectors[index] * value[:, None]
    assert fast == pytest.approx(sum(float(v[i] @ v[j]) for i in range(len(v)) for j in range(i)), rel=1e-4)


def test_classifier_learns_on_part_and_scores_the_rest(spark, docs):
    rows = [(k, prose(40, k) if k % 2 else " ".join([f"{w}$$" for w in prose(40, k).split()])) for k in range(400)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    labels = texts.select("doc_id", (F.col("doc_id") % 2).alias("quality"))
    machine = quality_classifier.fitted(texts, labels.filter("doc_id < 300"), F.col("quality"))
    right = quality_classifier.scored(texts, machine).filter("doc_id >= 300 AND (score >= 0.5) = (doc_id % 2 = 1)")
    assert right.count() >= 97
    scores = quality_classifier.scored(docs, machine).select("score").collect()
    assert len(scores) == len(ODD) and all(0 <= r.score <= 1 for r in scores)
    flat = quality_classifier.fitted(docs, labels.limit(0), F.col("quality"))
    assert {r.score for r in quality_classifier.scored(docs, flat).collect()} == {0.5}


def test_components_of_a_path_a_star_and_a_ring(spark):
    edges = [(k, k + 1) for k in range(20)] + [(50, k) for k in range(30, 40)] + [(60, 61), (61, 62), (62, 60), (70, 70)]
    found = components.connected_components(spark.createDataFrame(edges, "a long, b long"))
    groups = {r.node: r.component for r in found.collect()}
    assert groups == {k: 0 for k in range(21)} | {k: 30 for k in [*range(30, 40), 50]} | {k: 60 for k in (60, 61, 62)}


@pytest.mark.parametrize(("length", "percent"), [(3, 85), (5, 80)])
def test_near_duplicates_equal_an_exact_search(spark, monkeypatch, length, percent):
    rng, rows = random.Random(6), []
    for group in range(12):
        base = prose(rng.randint(60, 200), 100 + group).split()
        for _ in range(8):
            copy = list(base)
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = rng.choice(WORDS)
            rows.append((len(rows), " ".join(copy)))
    sets = {i: {tuple(t.split()[k : k + length]) for k in range(len(t.split()) - length + 1)} for i, t in rows}
    parent = {i: i for i in sets}
    for _ in range(8):
        for i, j in itertools.combinations(sets, 2):
            if 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                parent[i] = parent[j] = min(parent[i], parent[j])
    monkeypatch.setattr(near_duplicates, "BLOCK_ELEMENTS", 500)
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = near_duplicates.near_duplicate_groups(docs, percent / 100, length).collect()
    assert {r.doc_id: r.component_id for r in found} == parent
    assert all(r.n_shingles == len(sets[r.doc_id]) for r in found)


def test_near_duplicates_of_odd_rows(docs, nothing):
    found = Counter((r.doc_id, r.component_id) for r in near_duplicates.near_duplicate_groups(docs).collect())
    expected = [(i, 1 if i in (1, 2, 3) else i) for i, _ in ODD]
    assert found == Counter(expected)
    assert near_duplicates.near_duplicate_groups(nothing).count() == 0


def test_pairs_of_a_low_similarity_are_found(spark):
    rows = []
    for k in range(30):
        words = prose(170, 3000 + k).split()
        rows += [(2 * k, " ".join(words[:100])), (2 * k + 1, " ".join(words[:70] + words[100:130]))]
    found = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), 0.5).collect()
    assert {r.doc_id: r.component_id for r in found} == {i: i - i % 2 for i, _ in rows}


def test_mixing_keeps_clean_documents_and_some_toxic_ones(spark, tmp_path):
    rows = [(k, prose(40, k) if k % 8 else " ".join([f"{w}$$" for w in prose(40, k).split()])) for k in range(800)]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    texts.select("doc_id", (F.col("doc_id") % 8 == 0).cast("int").alias("toxic")).write.parquet(str(tmp_path / "labels.parquet"))
    ids = [r.doc_id for r in corpus_pipeline.mix_to_targets(spark, texts, str(tmp_path)).collect()]
    assert sorted(i for i in ids if i % 8) == [k for k in range(800) if k % 8]
    assert sum(i % 8 == 0 for i in ids) / len(ids) == pytest.approx(0.05, abs=0.015)


def test_rates_meet_the_targets(spark):
    rows = [(100, [0.9, 0.1]), (50, [0.2, 0.8]), (200, [0.5, 0.5]), (0, [0.5, 0.5])]
    members = spark.createDataFrame(rows, "n_words long, posteriors array<double>")
    rate, want, reached = mixing.fit_rates(members, [0.6, 0.4], words=300)
    rates = [r.rate for r in members.select(rate.alias("rate")).collect()]
    totals = [sum(n * p[j] * r for (n, p), r in zip(rows, rates, strict=True)) for j in (0, 1)]
    assert totals == pytest.approx([180, 120], rel=1e-4) and min(rates) >= 0 and reached == pytest.approx(want, rel=1e-4)
    assert members.limit(0).select(mixing.fit_rates(members.limit(0), [0.6, 0.4])[0]).count() == 0


def test_personal_data_equals_the_patterns():
    """Addresses and numbers here are made up from single characters."""
    patterns = [
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        r"[0-9]([\x20-]?[0-9])+",
        r"\+[0-9][\x20().0-9-]+[0-9]",
    ]

    def valid(kind: int, text: str) -> bool:
        digits = [int(c) for c in text if c.isdigit()]
        doubled = sum(sum(divmod(2 * d, 10)) if k % 2 else d for k, d in enumerate(reversed(digits)))
        return [
            True,
            all(int(x) <= 255 for x in text.split(".")) if kind == 1 else True,
            14 <= len(digits) <= 19 and doubled % 10 == 0,
            10 <= len(digits) <= 15,
        ][kind]

    rng = random.Random(7)
    parts = ["@", "a", "b.c", ".", "1", "23", "0", "-", " ", "+", "(", "255", "4111111111111111", "_", "é"]
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 25)))
        found = [(m.start(), k, m.end()) for k, p in enumerate(patterns) for m in re.finditer(p, text) if valid(k, m[0])]
        assert disclosure.personal_spans(text) == sorted(found), text


def test_words_that_give_an_address_away_are_masked(spark, docs):
    """The name and the address are made up."""
    rows = [(k, f"{prose(12, k)} Zorblax {prose(1, k + 50)} z@q.example {prose(12, k + 99)}") for k in range(12)]
    rows += [(20, f"only Zorblax {prose(30, 77)}"), *((100 + k, prose(30, 200 + k)) for k in range(40))]
    found = disclosure.with_masked_text(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.masked_text for r in found.collect()}
    assert texts[20].startswith("only <term> ") and "<email>" in texts[3] and "Zorblax" not in texts[3]
    assert all(texts[k] == t for k, t in rows if k >= 100)
    assert disclosure.with_spans(docs.drop("spans")).count() == len(ODD)


def test_names_far_from_a_rare_address_and_among_copies_are_masked(spark):
    """The names and addresses are made up."""
    rows = [(0, f"Quibbert {prose(30, 1)} q@one.example"), *((100 + k, prose(60, 200 + k)) for k in range(300))]
    letters = [f"{prose(12, k)} Zorblax {prose(12, k + 50)} z@q.example {prose(12, k + 99)}" for k in range(1, 7)]
    copies = [f"{letters[0]} {prose(1, 900 + k)}" for k in range(100)]
    rows += [(1000 + k, t) for k, t in enumerate([*letters, *copies])] + [(1, f"only Zorblax {prose(30, 77)}")]
    found = disclosure.with_masked_text(spark.createDataFrame(rows, "doc_id long, text string"))
    texts = {r.doc_id: r.masked_text for r in found.collect()}
    assert texts[0].startswith("<term> ") and texts[0].endswith(" <email>")
    assert not any("Zorblax" in t for t in texts.values())
    assert all(texts[k] == t for k, t in rows if 100 <= k < 1000)


def test_fingerprints_estimate_likeness(spark):
    rows = [(1, LONG), (2, LONG), (3, EDITED), (4, prose(300, 2)), (5, None), (6, ""), (7, "one"), (8, "one two")]
    texts = spark.createDataFrame(rows, "doc_id long, text string")
    made = fingerprints.bin_minima(texts, ["doc_id"], "text").select("doc_id", fingerprints.densified(F.col("minima")).alias("f"))
    a, b = made.toDF("a", "fa"), made.toDF("b", "fb")
    near = {(r.a, r.b): r.n for r in a.join(b, F.col("a") < F.col("b")).withColumn("n", fingerprints.likeness(F.col("fa"), F.col("fb"))).collect()}
    assert near[1, 2] == near[5, 6] == 1
    assert near[1, 3] == pytest.approx(291 / 301, abs=0.08)
    assert max(near[1, 4], near[4, 7], near[7, 8], near[5, 7]) < 0.1


def test_every_row_meets_its_successor(spark):
    ids = [*range(0, 300, 3), 1000, 5000, None]
    table = spark.createDataFrame([(i,) for i in ids], "doc_id long")
    rows = fingerprints.in_slices(table, 7).collect()
    own = [r for r in rows if not r._guest]
    assert len(own) == len(ids)
    order = sorted(ids, key=lambda i: -1 if i is None else i)
    place = {r.doc_id: r._slice for r in own}
    inside = {(r.doc_id, r._slice) for r in rows}
    assert all((after, place[i]) in inside for i, after in zip(order, [*order[1:], order[0]], strict=True))


def test_pipeline_keeps_columns_and_passes_odd_rows(spark, docs, tmp_path):
    spark.createDataFrame([(9, 0), (1, 0)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    for table in (docs, docs.limit(0)):
        rows = table
        for name, stage in corpus_pipeline.STAGES[:-1]:
            rows = stage(spark, rows, str(tmp_path))
            assert rows.columns == docs.columns, name
            rows = rows.cache()
        ids = sorted([r.doc_id or -1 for r in rows.collect()])
        assert ids == ([-1, 1, 9] if table is docs else [])
