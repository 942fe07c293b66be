"""Spelling variants against a plain search over all pairs."""

from __future__ import annotations

import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from ledgerlens.llm import spelling

random.seed(11)
#: Made up: words over few letters, so that many are near each other, with runs of equal letters and accents.
POOL = ["".join(random.choices("abé", k=random.randint(1, 8))) for _ in range(400)] + ["a" * 200, "a" * 201, "b" + "a" * 200]
TEXTS = [" ".join(random.choices(POOL, k=300)) for _ in range(20)]
TEXTS += [None, "", " \n", "Éclair ÉCLAIR éclair x1y", TEXTS[0], f"{'a' * 200} {'a' * 201} b{'a' * 200} " * 4]


def near(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted([a, b], key=len)
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_variants_equal_a_search_over_all_pairs(spark):
    lower = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    counts = Counter(w for t in TEXTS for w in re.findall(spelling.LETTERS, (t or "").translate(lower)))
    words = {w: n for w, n in counts.items() if len(w) >= 3 and n >= 2}
    close = {w: [x for x in words if near(w, x)] for w in words}
    form = {}
    for word, others in close.items():
        best = min(others, key=lambda x: (-words[x], x), default=None)
        if best and words[best] >= 2 * words[word]:
            form[word] = best

    def root(word):
        return root(form[word]) if word in form else word

    expected = {(w, form.get(w), root(w), n, len(close[w]), words.get(form.get(w))) for w, n in words.items()}
    docs = spark.createDataFrame([(i, t, "x") for i, t in enumerate(TEXTS)], "doc_id long, text string, word string")
    vocabulary = spelling.vocabulary(spelling.words_of(docs), shortest=3, least=2)
    found = [tuple(row) for row in spelling.spelling_variants(vocabulary).collect()]
    assert len(found) == len(expected) and set(found) == expected
    assert any(f for _, f, *_ in found) and "Éclair" in close


def test_filters_stay_small_and_know_every_word(spark, monkeypatch):
    monkeypatch.setattr(spelling, "FILTER_BYTES", 1 << 10)
    words = spark.createDataFrame([(w,) for w in sorted({*POOL, *(str(k) for k in range(2000))})], "word string")
    bloom = spelling.filters(words)
    assert sum(x.nbytes for x in bloom.values()) <= 1 << 10
    for length, same in words.toPandas()["word"].pipe(lambda w: w.groupby(w.str.len())):
        sums = spelling.characters(same) @ spelling.powers(length)
        assert np.all(spelling.known(sums, bloom[spelling.shard(length)]))


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_no_words_give_no_variants(spark, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert spelling.spelling_variants(spelling.vocabulary(spelling.words_of(docs))).count() == 0
