"""Aligned tokens against a walk over both token lists, byte by byte."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from ledgerlens.llm import token_alignment
from ledgerlens.llm.byte_bpe import LONG_GAP, ByteEncoder, read_ranks

random.seed(13)
WORDS = ["the", "thing", "Übergröße", "naïve", "don't", "12345", "x" * 70, "日本", "😀", "\t", "\n\n", "  ", "<s>", "<|endoftext|>"]
#: Made up: copies, nulls, a repeated id, a text that the second tokenizer changes, and more documents than one block holds.
DOCS = [(k, " ".join(random.choices(WORDS, k=random.randint(1, 12)))) for k in range(200)]
DOCS += [(1, DOCS[1][1]), (None, "the the thing"), (300, None), (301, ""), (302, "a ▁ b"), (303, "the " * 5000)]


def folder(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def encoder():
    return ByteEncoder(read_ranks(folder("byte_bpe_50k.tiktoken")))


def expected(docs):
    a_tokens = {i: t for t, i in read_ranks(folder("byte_bpe_50k.tiktoken")).items()}
    first = Tokenizer.from_file(folder("byte_bpe_50k.json"))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=folder("piece_bpe_32k.model"))

    def b_bytes(i):
        piece = second.id_to_piece(i)
        return bytes([int(piece[3:5], 16)]) if second.is_byte(i) else piece.replace("▁", " ").encode()

    rows, held = [], Counter()
    for doc_id, text in docs:
        a = [(i, a_tokens[i]) for i in first.encode(f" {text}", add_special_tokens=False).ids] if text else []
        b = [(i, b_bytes(i)) for i in second.encode(text)] if text else []
        if {b"".join(t for _, t in side) for side in (a, b)} != {f" {text}".encode()}:
            rows.append((doc_id, 0, 0, [], []))
            continue
        owner = [[i for i, (_, token) in enumerate(side) for _ in token] for side in (a, b)]
        links = sorted(set(zip(*owner, strict=True)))
        groups, seen = [([], [])], (-1, -1)
        for i, j in links:
            if seen != (-1, -1) and i != seen[0] and j != seen[1]:
                groups.append(([], []))
            if i != seen[0]:
                groups[-1][0].append(a[i][0])
            if j != seen[1]:
                groups[-1][1].append(b[j][0])
            seen = i, j
        pairs = [(a[i][0], b[j][0]) for i, j in links]
        held.update(set(pairs))
        rows.append((doc_id, len(a), len(b), groups, pairs))
    best = Counter()
    for (a, _), n in held.items():
        best[a] = max(best[a], n)
    for doc_id, n_a, n_b, groups, pairs in rows:
        text = ";".join("|".join(",".join(map(str, side)) for side in group) for group in groups)
        yield (
            doc_id,
            n_a,
            n_b,
            len(groups),
            len(pairs),
            sum(held[p] == best[p[0]] for p in pairs),
            sum(held[p] for p in pairs),
            hashlib.sha256(text.encode()).hexdigest() if groups else "",
        )


@pytest.mark.parametrize("block", [2048, 7])
def test_links_equal_a_walk_over_both_lists(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_LINKS", 50 if block == 7 else 3_000_000)
    docs = spark.createDataFrame([(i, t, "x") for i, t in DOCS], "doc_id long, text string, block string")
    found = [tuple(row) for row in token_alignment.align(docs).collect()]
    assert sorted(found, key=repr) == sorted(expected(DOCS), key=repr)


def test_no_documents_give_no_rows(spark):
    assert token_alignment.align(spark.createDataFrame([], "doc_id long, text string")).count() == 0


@pytest.mark.parametrize("gap", [" " * LONG_GAP, " \n" * LONG_GAP, "\t" * (LONG_GAP + 1)])
@pytest.mark.parametrize("after", ["", "word", "\n"])
def test_long_gaps_are_encoded_as_by_the_splitter(encoder, gap, after):
    text = f"two words{gap}{after}"
    assert encoder.encode(text).tolist() == encoder.split.encode_ordinary(text)


def test_gaps_beyond_the_splitter_keep_every_byte(encoder):
    text = f"a{' ' * 1_500_000}b"
    assert encoder.split.decode(encoder.encode(text).tolist()) == text
