"""Aligns the tokens of two tokenizers and weighs each link by how many
documents share it.

Both tokenizers cut the same bytes. Where a token of each ends at the same
byte, a group of tokens ends; tokens that share bytes are linked. To count the
documents that hold a link of two ids, every task turns blocks of documents
into an inverted index: for each pair of ids a compressed bitmap of the block's
documents, and further bitmaps (planes) with the binary digits of how often a
document repeats the link. Bits that fall into one byte are merged by OR, and
popcounts, summed over blocks, give the documents of each pair. The counts then
go back along the same bitmaps: a block adds up, for each of its documents, the
counts of the links it holds.

A bitmap belongs to one block, so even a pair that occurs in all documents is
spread over as many rows as there are blocks.

Null and empty texts, and texts that one of the tokenizers changes (it may
replace characters), have no tokens. Repeated rows count as separate documents,
a null id stays null, an empty table gives an empty result, and only the id and
the text are read. Long texts are never cut; a task holds the links of one
block of documents, or of one very long text, at a time.
"""

from __future__ import annotations

import hashlib
import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerlens.llm.byte_bpe import ByteEncoder, read_ranks
from ledgerlens.llm.text import documents
from ledgerlens.session import checkpointed

#: A block's bitmaps have 256 bytes: one byte names the place, one holds the bits of eight documents.
BLOCK_DOCUMENTS = 2048
BLOCK_LINKS = 3_000_000

#: A link is one number: an id of A, an id of B and the place of the document in its block.
PLACE_BITS, ID_BITS = 11, 21

MEASURES = "n_a long, n_b long, n_groups long, n_links long"
DOCUMENT = ["doc_id", "place", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]
ARROW = {
    "block": pa.int64(),
    "doc_id": None,
    "place": pa.int32(),
    **dict.fromkeys(["n_a", "n_b", "n_groups", "n_links"], pa.int64()),
    "groups_sha256": pa.string(),
    "weight": pa.int64(),
    "a": pa.int32(),
    "b": pa.int32(),
    "n_docs": pa.int64(),
    "bits": pa.binary(),
}


class TokenPair:
    """Tokenizer A (byte-level ranks) beside tokenizer B (SentencePiece)."""

    def __init__(self, rank_file: str, model_file: str):
        ranks = read_ranks(rank_file)
        self.a = ByteEncoder(ranks)
        self.b = sentencepiece.SentencePieceProcessor(model_file=model_file)
        bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            bytes_a[rank] = token
        bytes_b = []
        for i in range(self.b.get_piece_size()):
            piece = self.b.id_to_piece(i)
            bytes_b.append(bytes([int(piece[3:5], 16)]) if self.b.is_byte(i) else piece.replace("▁", " ").encode())
        self.bytes = bytes_a, bytes_b
        self.lengths = [np.array([len(x) for x in table]) for table in self.bytes]
        # Each id followed by what stands between tokens of a group, or after its last.
        after = [(bytes_a, ",|"), (bytes_b, ",;")]
        self.written = np.array([f"{i}{c}" for table, ends in after for i in range(len(table)) for c in ends], object)

    def encoded(self, text: str | None) -> tuple[np.ndarray, np.ndarray] | None:
        """Ids of both tokenizers, if B keeps the text as it is; byte-level
        tokens such as A's always do."""
        if not text:
            return None
        b = self.b.encode(text, num_threads=1)
        if b"".join(map(self.bytes[1].__getitem__, b)) != b" " + text.encode():
            return None
        return self.a.encode(" " + text), np.array(b, np.int64)

    def aligned(self, a: np.ndarray, b: np.ndarray) -> tuple[int, str, np.ndarray, np.ndarray]:
        """Number and text of the groups, and both ids of every link."""
        ends_a, ends_b = (np.cumsum(size[ids]) for size, ids in zip(self.lengths, (a, b), strict=True))
        is_end = np.zeros((2, ends_a[-1] + 1), bool)
        is_end[0, ends_a] = is_end[1, ends_b] = True
        ends, shared = np.flatnonzero(is_end.any(axis=0)), np.flatnonzero(is_end.all(axis=0))
        # Between two neighbouring ends lie bytes of exactly one token on each side.
        at_a, at_b = np.searchsorted(ends_a, ends), np.searchsorted(ends_b, ends)
        group = np.concatenate([2 * np.searchsorted(shared, ends_a), 2 * np.searchsorted(shared, ends_b) + 1])
        order = np.argsort(group, kind="stable")
        last = np.append(np.diff(group[order]) > 0, True)
        ids = np.concatenate([a, b + len(self.bytes[0])])[order]
        text = "".join(self.written[2 * ids + last].tolist())[:-1]
        return len(shared), text, a[at_a], b[at_b]


_pairs: dict[tuple[str, str], TokenPair] = {}


def token_pair(*files: str) -> TokenPair:
    """One pair of tokenizers per worker process."""
    if files not in _pairs:
        _pairs.clear()
        _pairs[files] = TokenPair(*files)
    return _pairs[files]


def runs(sorted_values: np.ndarray) -> np.ndarray:
    """Where each run of equal values starts."""
    return np.flatnonzero(np.append(True, sorted_values[1:] != sorted_values[:-1])) if len(sorted_values) else np.array([], int)


def plane(links: np.ndarray, weight: int) -> tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Bitmaps of sorted, distinct links: the plane's weight, the pairs, the
    documents of each (by popcount), where its bytes start, and all bytes."""
    places = runs(links >> 3)
    bits = np.bitwise_or.reduceat(1 << (links & 7), places)
    held = links[places]
    starts = runs(held >> PLACE_BITS)
    found = np.add.reduceat(np.bitwise_count(bits), starts, dtype=np.int64)
    packed = ((held >> 3 & 255) << 8 | bits).astype("<u2")
    return weight, held[starts] >> PLACE_BITS, found, np.append(starts, len(held)), packed


def planes(links: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """First the documents of each pair, then one plane per binary digit of how
    often a document repeats the pair beyond the first time."""
    links = np.sort(links)
    starts = runs(links)
    repeats = np.diff(np.append(starts, len(links))) - 1
    links, digit = links[starts], 0
    if len(links):
        yield plane(links, 1)
    while (repeats >> digit).any():
        chosen = links[(repeats >> digit & 1) == 1]
        if len(chosen):
            weight, pairs, found, offsets, packed = plane(chosen, 1 << digit)
            yield weight, pairs, np.zeros_like(found), offsets, packed
        digit += 1


class Block:
    """Documents whose links are indexed together."""

    def __init__(self, number: int, id_type: pa.DataType):
        self.number, self.id_type = number, id_type
        self.rows: list[tuple] = []
        self.links: list[np.ndarray] = []
        self.n_links = 0

    def add(self, doc_id: object, text: str | None, pair: TokenPair) -> None:
        place, ids = len(self.rows), pair.encoded(text)
        if ids is None:
            self.rows.append((doc_id, place, 0, 0, 0, 0, ""))
            return
        n_groups, groups, a, b = pair.aligned(*ids)
        self.links.append((a.astype(np.int64) << ID_BITS | b) << PLACE_BITS | place)
        self.n_links += len(a)
        digest = hashlib.sha256(groups.encode()).hexdigest()
        self.rows.append((doc_id, place, *map(len, ids), n_groups, len(a), digest))

    def full(self) -> bool:
        return len(self.rows) == BLOCK_DOCUMENTS or self.n_links >= BLOCK_LINKS

    def batches(self, schema: pa.Schema) -> Iterator[pa.RecordBatch]:
        if self.rows:
            columns = dict(zip(DOCUMENT, zip(*self.rows, strict=True), strict=True))
            yield self.batch(schema, len(self.rows), columns)
        for weight, pairs, found, offsets, packed in planes(np.concatenate([*self.links, np.array([], np.int64)])):
            buffers = [None, pa.py_buffer((2 * offsets).astype(np.int32)), pa.py_buffer(packed)]
            columns = {
                "weight": np.full(len(pairs), weight),
                "a": pairs >> ID_BITS,
                "b": pairs & ((1 << ID_BITS) - 1),
                "n_docs": found,
                "bits": pa.Array.from_buffers(pa.binary(), len(pairs), buffers),
            }
            yield self.batch(schema, len(pairs), columns)

    def batch(self, schema: pa.Schema, n: int, columns: dict) -> pa.RecordBatch:
        columns = {"block": np.full(n, self.number)} | columns
        arrays = [
            columns[f.name] if isinstance(columns.get(f.name), pa.Array)
            else pa.array(columns[f.name], f.type) if f.name in columns
            else pa.nulls(n, f.type)
            for f in schema
        ]
        return pa.RecordBatch.from_arrays(arrays, schema=schema)


def indexed_blocks(docs: DataFrame, rank_file: str, model_file: str) -> DataFrame:
    """One row per document (``place`` is set) and one per block, plane and
    pair of ids (``weight`` is set)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, first, block = token_pair(rank_file, model_file), TaskContext.get().partitionId() << 32, None
        for batch in batches:
            id_type = batch.schema.field("doc_id").type
            schema = pa.schema([pa.field(n, id_type if t is None else t) for n, t in ARROW.items()])
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                block = block or Block(first, id_type)
                block.add(doc_id, text.as_py(), pair)
                if block.full():
                    yield from block.batches(schema)
                    first, block = first + 1, None
        if block is not None:
            yield from block.batches(schema)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        f"block long, doc_id {id_type}, place int, {MEASURES}, groups_sha256 string, "
        "weight long, a int, b int, n_docs long, bits binary"
    )
    return docs.select("doc_id", "text").mapInArrow(run, schema)


def link_counts(links: DataFrame) -> DataFrame:
    """Per pair of linked ids the documents that hold it, and whether no other
    pair of its first id has more."""
    counts = links.groupBy("a", "b").agg(F.sum("n_docs").alias("count"))
    return counts.withColumn("is_best", F.col("count") == F.max("count").over(Window.partitionBy("a")))


def weighed_documents(docs: pa.Table, links: pa.Table) -> pa.Table:
    """The documents of one block with the sums that its bitmaps return."""
    packed = np.frombuffer(b"".join(links["bits"].to_pylist()), "<u2")
    sizes = pc.binary_length(links["bits"]).to_numpy() // 2
    weight = links["weight"].to_numpy()
    returned = [weight * links["is_best"].to_numpy(), weight * links["count"].to_numpy()]
    returned = [np.repeat(x, sizes) for x in returned]
    sums = np.zeros((2, BLOCK_DOCUMENTS))
    for bit in range(8):
        held = (packed >> bit & 1).astype(bool)
        places = (packed[held] >> 8).astype(np.int64) * 8 + bit
        for total, value in zip(sums, returned, strict=True):
            total += np.bincount(places, value[held], BLOCK_DOCUMENTS)
    n_best, count_sum = sums[:, docs["place"].to_numpy()].astype(np.int64)
    kept = docs.select(["doc_id", "n_a", "n_b", "n_groups", "n_links"])
    return (
        kept.append_column("n_best", pa.array(n_best))
        .append_column("count_sum", pa.array(count_sum))
        .append_column("groups_sha256", docs["groups_sha256"])
    )


def align(docs: DataFrame, rank_file: str | None = None, model_file: str | None = None) -> DataFrame:
    """Per document its tokens by both tokenizers, groups and links; how many
    links are the most widespread of their first id, the sum over links of the
    documents that hold them, and a digest of the groups."""
    folder = os.environ.get("TOKENIZER_DIR", "")
    rank_file = rank_file or os.path.join(folder, "byte_bpe_50k.tiktoken")
    model_file = model_file or os.path.join(folder, "piece_bpe_32k.model")
    # Written once: a block's number and its documents' places must stay together.
    index = checkpointed(indexed_blocks(docs, rank_file, model_file))
    found = index.filter("place IS NOT NULL").select("block", *DOCUMENT)
    links = index.filter("weight IS NOT NULL").select("block", "weight", "a", "b", "n_docs", "bits")
    counts = checkpointed(link_counts(links))
    scored = links.join(counts, ["a", "b"]).select(F.col("block").alias("of"), "weight", "is_best", "count", "bits")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {MEASURES}, n_best long, count_sum long, groups_sha256 string"
    return found.groupBy("block").cogroup(scored.groupBy("of")).applyInArrow(weighed_documents, schema)


def aligned_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Align the tokens of every text of the ``documents`` table."""
    return align(documents(spark, tables_dir))
