"""Packs token ids of many documents into rows of equal length.

Documents are encoded, ended with the id after the vocabulary's last, and cut into segments of at most
one row. Each task collects segments up to a fixed number of tokens and places
them longest first, each into the row with the least room that still takes it.
A segment tree over the possible amounts of room finds that row. Nothing is
shuffled, and no id is lost: every segment names its document and the position
it starts at, so the documents can be put together again.

A null or empty text is a single end id. Repeated rows are packed as separate
documents, a null id stays null, and an empty table gives no rows. Only the id
and the text column are read.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.byte_bpe import ByteEncoder, read_ranks
from ledgerlens.llm.text import documents

ROW_TOKENS = 2048
BLOCK_TOKENS = 4_000_000


class Room:
    """Open rows by the room they have left."""

    def __init__(self, most: int):
        self.leaves = 1 << most.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: dict[int, list[int]] = defaultdict(list)

    def add(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._change(room, 1)

    def _change(self, room: int, by: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += by
            node >>= 1

    def take(self, least: int) -> tuple[int, int] | None:
        """The row with the smallest room of at least ``least``, taken out."""
        node = least + self.leaves
        if not self.count[node]:
            while node > 1 and (node & 1 or not self.count[node + 1]):
                node >>= 1
            if node <= 1:
                return None
            node += 1
            while node < self.leaves:
                node = 2 * node if self.count[2 * node] else 2 * node + 1
        room = node - self.leaves
        self._change(room, -1)
        return room, self.rows[room].pop()


def best_fit(lengths: np.ndarray, row_tokens: int) -> list[list[int]]:
    """Rows of segment numbers, filled best-fit-decreasing."""
    room, rows = Room(row_tokens), []
    for k in np.argsort(-lengths, kind="stable").tolist():
        size = int(lengths[k])
        free, row = room.take(size) or (row_tokens, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(k)
        if free > size:
            room.add(free - size, row)
    return rows


def packed_rows(segments: list[tuple[object, int, np.ndarray]], row_tokens: int, pad: int) -> pd.DataFrame:
    steps = np.arange(row_tokens, dtype="<u4")
    out = []
    for row in best_fit(np.array([len(ids) for _, _, ids in segments]), row_tokens):
        parts = [segments[k] for k in row]
        ends = np.cumsum([0, *(len(ids) for _, _, ids in parts)])
        ids = np.full(row_tokens, pad, parts[0][2].dtype)
        positions = np.zeros(row_tokens, ids.dtype)
        for (_, _, segment), start, end in zip(parts, ends[:-1], ends[1:], strict=True):
            ids[start:end] = segment
            positions[start:end] = steps[: end - start]
        out.append(
            (ids.tobytes(), positions.tobytes(), ends.tolist(), [d for d, _, _ in parts], [at for _, at, _ in parts])
        )
    return pd.DataFrame(out, columns=["input_ids", "position_ids", "cu_seqlens", "doc_ids", "doc_offsets"])


def pack(
    docs: DataFrame, rank_file: str | None = None, row_tokens: int = ROW_TOKENS, block_tokens: int = BLOCK_TOKENS
) -> DataFrame:
    """One result row per packed row.

    ``input_ids`` and ``position_ids`` hold ``row_tokens`` little-endian
    unsigned integers (16 bits if vocabulary and row length allow, else 32);
    positions start at 0 with every segment. ``cu_seqlens`` are the cumulative
    segment lengths, starting with 0; ids after the last are padding.
    ``doc_ids`` and ``doc_offsets`` say which tokens of which document each
    segment holds.
    """
    ranks = read_ranks(rank_file or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    end = max(ranks.values()) + 1
    dtype = "<u2" if max(end + 1, row_tokens) <= 1 << 16 else "<u4"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = ByteEncoder(ranks)
        segments, held = [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype(object), batch["text"], strict=True):
                ids = np.append(encoder.encode(text or ""), end).astype(dtype)
                doc_id = None if pd.isna(doc_id) else doc_id
                segments += [(doc_id, at, ids[at : at + row_tokens]) for at in range(0, len(ids), row_tokens)]
                held += len(ids)
                if held >= block_tokens:
                    yield packed_rows(segments, row_tokens, end)
                    segments, held = [], 0
        if segments:
            yield packed_rows(segments, row_tokens, end)

    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = (
        "input_ids binary, position_ids binary, cu_seqlens array<int>, "
        f"doc_ids array<{id_type}>, doc_offsets array<bigint>"
    )
    return docs.select("doc_id", "text").mapInPandas(run, schema)


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack the whole ``documents`` table into rows of 2,048 tokens."""
    return pack(documents(spark, tables_dir))
