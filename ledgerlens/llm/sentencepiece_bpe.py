"""SentencePiece BPE encoding and decoding with a last-token table.

A BPE encoding is valid exactly when each two neighbouring tokens are what
BPE makes of their joint text. So every prefix of a text has one possible last
token: the vocabulary piece ending there that is compatible with the last
token of the prefix before it. An automaton over the vocabulary finds the
pieces ending at each character, the table keeps the one that fits, and the tokens are read off backwards from the end.

The table is filled per stretch of text that no piece can cross (usually a
word with the spaces before it). Stretches repeat, so a task remembers the ids
of those it met last; the memory is bounded and only saves time.

Null texts count as empty and have no ids of their own. Repeated rows are
encoded one by one, other columns are not read, and an empty table gives an
empty result.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerlens.llm.text import documents

SPACE = "▁"
REMEMBERED = 150_000
LONGEST_REMEMBERED = 40
WHOLE = re.compile(r"[\s\S]+")


class Vocabulary:
    """The pieces of a SentencePiece BPE model with byte fallback, as plain
    lists that travel to the tasks (tens of thousands of short strings)."""

    def __init__(self, model_file: str):
        sp = sentencepiece.SentencePieceProcessor(model_file=model_file)
        ids = range(sp.get_piece_size())
        special = [sp.is_control(i) or sp.is_unknown(i) or sp.is_byte(i) for i in ids]
        self.size = len(special)
        self.bos, self.eos = sp.bos_id(), sp.eos_id()
        self.pieces = {sp.id_to_piece(i): (i, sp.get_score(i)) for i in ids if not special[i]}
        self.bytes = [sp.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.text_of = [sp.id_to_piece(i).replace(SPACE, " ").encode() for i in ids]
        for i in ids:
            if sp.is_control(i):
                self.text_of[i] = b""
            elif sp.is_unknown(i):
                self.text_of[i] = " ⁇ ".encode()
        for b, i in enumerate(self.bytes):
            self.text_of[i] = bytes([b])


class Words(dict):
    """Ids of words with ``before`` in front, found when first asked for."""

    def __init__(self, codec: Codec, before: str):
        self.codec, self.before = codec, before

    def __missing__(self, word: str) -> bytes:
        first, *lines = word.split("\n")
        if lines:
            line_end, starts = self.codec.line_end, self.codec.line_starts
            return self[first] + b"".join([line_end + (starts[x] if x else b"") for x in lines])
        ids = self.codec.stretch_ids(self.before + word)
        if len(word) <= LONGEST_REMEMBERED:
            if len(self) >= REMEMBERED:
                self.clear()
            self[word] = ids
        return ids


class Codec:
    """Encodes and decodes texts with a :class:`Vocabulary`."""

    def __init__(self, vocabulary: Vocabulary):
        self.vocabulary = vocabulary
        self.pieces = vocabulary.pieces
        self.automaton = ahocorasick.Automaton()
        for piece in self.pieces:
            if len(piece) > 1:
                self.automaton.add_word(piece, piece)
        self.automaton.make_automaton()
        self.packed = {p: i.to_bytes(4, "little") for p, (i, _) in self.pieces.items()}
        self.compatible: dict[tuple[str, str], bool] = {}
        self.stretches = self._stretches()
        self.words = Words(self, SPACE) if self.stretches is not WHOLE else None
        self.line_starts, self.line_end = Words(self, ""), self.stretch_ids("\n")

    def _stretches(self) -> re.Pattern:
        """Splits text where no piece crosses: before a space that follows
        another character, and around line breaks."""
        joined = [p for p in self.pieces if len(p) > 1]
        if any(re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in joined):
            return WHOLE
        return re.compile(f"{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n")

    def merged(self, text: str) -> list[str]:
        """What BPE makes of a short text: the best-scored neighbours join
        first, the leftmost of equals."""
        parts = list(text)
        while len(parts) > 1:
            best, at = None, -1
            for i in range(len(parts) - 1):
                found = self.pieces.get(parts[i] + parts[i + 1])
                if found and (best is None or found[1] > best):
                    best, at = found[1], i
            if best is None:
                break
            parts[at : at + 2] = [parts[at] + parts[at + 1]]
        return parts

    def fits(self, left: str, right: str) -> bool:
        found = self.compatible.get((left, right))
        if found is None:
            if len(self.compatible) >= REMEMBERED:
                self.compatible.clear()
            expected = [left, right] if left else [right]
            found = self.compatible[left, right] = self.merged(left + right) == expected
        return found

    def tokens(self, text: str) -> list[str]:
        """The pieces and single characters that ``text`` is encoded as.

        ``last[n]`` is the last token of the first n characters: the character
        itself unless a longer piece ending there fits what stands before it.
        """
        last, compatible = ["", *text], self.compatible
        for end, piece in self.automaton.iter(text):
            before = last[end + 1 - len(piece)]
            fits = compatible.get((before, piece))
            if fits or fits is None and self.fits(before, piece):
                last[end + 1] = piece
        out, n = [], len(text)
        while n:
            out.append(last[n])
            n -= len(last[n])
        return out[::-1]

    def stretch_ids(self, text: str) -> bytes:
        ids_of = self.packed
        return b"".join([ids_of.get(token) or self.spelled(token) for token in self.tokens(text)])

    def spelled(self, character: str) -> bytes:
        """The ids of a character that has no piece: those of its bytes."""
        return np.array([self.vocabulary.bytes[b] for b in character.encode()], "<u4").tobytes()

    def encode(self, text: str) -> bytes:
        """The ids of ``text`` without begin and end, as little-endian
        unsigned 32-bit integers."""
        if not text:
            return b""
        if self.words is not None and text[0] != " " and "  " not in text and SPACE not in text:
            return b"".join(map(self.words.__getitem__, text.split(" ")))
        return b"".join(map(self.stretch_ids, self.stretches.findall(SPACE + text.replace(" ", SPACE))))

    def decode(self, ids: bytes) -> str:
        """The text of ids packed as by :meth:`encode`; begin and end ids have
        none, and the space put before the text is taken off."""
        table = self.vocabulary.text_of
        text = b"".join([table[i] for i in np.frombuffer(ids, "<u4").tolist()]).decode("utf-8", "replace")
        return text[1:] if text.startswith(" ") else text


_codecs: dict[str, Codec] = {}


def codec(vocabulary: Vocabulary, key: str) -> Codec:
    """One codec per worker process and vocabulary."""
    if key not in _codecs:
        _codecs.clear()
        _codecs[key] = Codec(vocabulary)
    return _codecs[key]


def default_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def encode_documents(docs: DataFrame, model_file: str | None = None, with_ids: bool = True) -> DataFrame:
    """Per document the number of ids, begin and end included, digests of the
    ids and of the text decoded from them, and ``token_ids`` (binary,
    little-endian unsigned 32-bit) unless the digests are enough."""
    path = model_file or default_model()
    vocabulary = Vocabulary(path)
    first, last = (np.array([i], "<u4").tobytes() for i in (vocabulary.bos, vocabulary.eos))
    names = ["n_tokens", "ids_sha256", "decoded_sha256", "token_ids"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = codec(vocabulary, path)
        for batch in batches:
            rows = []
            for text in batch["text"]:
                ids = first + c.encode(text or "") + last
                digests = [hashlib.sha256(x).hexdigest() for x in (ids, c.decode(ids).encode())]
                rows.append((len(ids) // 4, *digests, ids if with_ids else None))
            out = pd.DataFrame(rows, columns=names)
            out.insert(0, "doc_id", batch["doc_id"].array)
            yield out if with_ids else out.drop(columns="token_ids")

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, n_tokens long, ids_sha256 string, decoded_sha256 string"
    return docs.select("doc_id", "text").mapInPandas(run, schema + ", token_ids binary" * with_ids)


def decode_documents(encoded: DataFrame, model_file: str | None = None) -> DataFrame:
    """Add ``text``, decoded from ``token_ids``."""
    path = model_file or default_model()
    vocabulary = Vocabulary(path)

    def run(ids: pd.Series) -> pd.Series:
        c = codec(vocabulary, path)
        return ids.map(lambda x: None if x is None else c.decode(x))

    return encoded.withColumn("text", F.pandas_udf(run, "string")(F.col("token_ids")))


def document_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every text of the ``documents`` table."""
    return encode_documents(documents(spark, tables_dir), with_ids=False)
