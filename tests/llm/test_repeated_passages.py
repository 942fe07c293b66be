"""Repeated passages inside of lines against a plain search for runs of words."""

from __future__ import annotations

import random
import re

import pytest

from ledgerlens.llm import line_dedup

random.seed(3)
LENGTH = 25


def words(n: int) -> list[str]:
    return ["".join(random.choices("abcdefgh", k=5)) for _ in range(n)]


#: Made up: passages of 60 words that start and end inside of lines, in copies with other case and white space, repeated rows, odd texts.
PASSAGES = [words(60) for _ in range(3)]
DOCS = [(k, " ".join([*words(30), *PASSAGES[k % 3], *words(40)])) for k in range(12)]
DOCS += [(20, "\n".join([" ".join(words(9)), "  ".join(w.upper() for w in PASSAGES[0]), " ".join(words(5))]))]
DOCS += [(21, None), (22, ""), (3, DOCS[3][1]), (None, " ".join([*PASSAGES[1], "end"])), (23, " ".join([*words(30), *PASSAGES[2][:24]]))]


def repeated_words(docs):
    """Per row which words lie in a run that an earlier text holds."""
    order = sorted({(d is None, d or 0, t) for d, t in docs if t})
    seen, marks = {}, {}
    for key in order:
        text = key[2].lower().split()
        marks[key] = [False] * len(text)
        for k in range(len(text) - LENGTH + 1):
            run = tuple(text[k : k + LENGTH])
            if seen.setdefault(run, (key, k)) != (key, k):
                marks[key][k : k + LENGTH] = [True] * LENGTH
    return marks


def test_passages_inside_of_lines_are_removed_once(spark):
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, text_hash string")
    found = line_dedup.deduplicate(docs).collect()
    assert len(found) == len(DOCS) and {r.text_hash for r in found} == {"x"}
    marks = repeated_words(DOCS)
    texts = {}
    for doc_id, text in DOCS:
        texts.setdefault(doc_id, text)
    for row in found:
        text = texts[row.doc_id]
        if not text:
            assert row.text == text and not row.removed
            continue
        gone = marks[row.doc_id is None, row.doc_id or 0, text]
        offsets = [w.start() for w in re.finditer(r"\S+", text)]
        removed = [any(s.start <= at < s.end for s in row.removed) for at in offsets]
        assert row.text.split() == [w for w, cut in zip(text.split(), removed, strict=True) if not cut]
        assert sum(s.n_words for s in row.removed) == sum(removed)
        # Of each repeated stretch at most 12 words stay at either end, and nothing else goes.
        assert not any(cut and not repeat for cut, repeat in zip(removed, gone, strict=True))
        assert not any(not removed[k] and all(gone[max(0, k - 12) : k + 13]) for k in range(12, len(gone) - 12))
    assert sum(bool(r.removed) for r in found) == 12


@pytest.mark.parametrize("shared", [25, 26, 80])
def test_texts_that_share_enough_words_share_a_chosen_run(shared):
    for _ in range(200):
        common = words(shared)
        sides = []
        for _ in range(2):
            text = " ".join([*words(random.randint(0, 60)), *common, *words(random.randint(0, 60))])
            hashes = line_dedup.run_hashes(line_dedup.words_outside(text, []), line_dedup.RUN)
            places = line_dedup.chosen_runs(hashes, line_dedup.RUN)
            assert all(b - a <= line_dedup.RUN for a, b in zip(places, places[1:], strict=False))
            sides.append(set(hashes[places].tolist()))
        assert sides[0] & sides[1]


def test_no_documents_give_no_rows(spark):
    assert line_dedup.deduplicate(spark.createDataFrame([], "doc_id long, text string")).count() == 0
