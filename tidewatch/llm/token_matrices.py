"""Token ids packed into fixed-width matrices for training, in binary form.

Documents are encoded, ended by ``END_ID``, and split without loss if they are
longer than a row.  Pieces go longest first into the row with the least
sufficient room (best-fit decreasing); a segment tree over the possible amounts
of room finds that row.  Each row carries its ids, the cumulative lengths of its
segments and position ids that restart at every segment.

Every task packs its own documents in shards of about ``SHARD_TOKENS`` tokens, so
memory is bounded and tasks need no exchange.

Defined cases: a NULL or empty text is the end token alone.  Rows are padded with
``END_ID`` beyond their last cumulative length.  An empty table has no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame

from tidewatch.llm.byte_bpe import encode, encoding

WIDTH = 1024
END_ID = 2
SHARD_TOKENS = 1 << 22
ROWS = ("shard long, row int, doc_ids array<long>, starts array<long>, cu_seqlens array<int>, input_ids binary, "
        "position_ids binary")


class RoomTree:
    """Segment tree over amounts of room: which rows have exactly that much left."""

    def __init__(self, width: int):
        self.leaves = 1 << width.bit_length()
        self.count = [0] * (2 * self.leaves)
        self.rows: list[list[int]] = [[] for _ in range(width + 1)]

    def _add(self, room: int, change: int) -> None:
        node = room + self.leaves
        while node:
            self.count[node] += change
            node //= 2

    def put(self, room: int, row: int) -> None:
        self.rows[room].append(row)
        self._add(room, 1)

    def take(self, length: int) -> tuple[int, int] | None:
        """Removes and returns ``(room, row)`` with the least room of at least ``length``."""
        node = length + self.leaves
        while not self.count[node]:
            while node & 1:
                node //= 2
            if not node:
                return None
            node += 1
        while node < self.leaves:
            node = 2 * node + (not self.count[2 * node])
        room = node - self.leaves
        self._add(room, -1)
        return room, self.rows[room].pop()


def best_fit_decreasing(lengths: list[int], width: int = WIDTH) -> list[list[int]]:
    """Rows of piece numbers; no row is longer than ``width``."""
    tree, rows = RoomTree(width), []
    for piece in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        room, row = tree.take(lengths[piece]) or (width, len(rows))
        if row == len(rows):
            rows.append([])
        rows[row].append(piece)
        tree.put(room - lengths[piece], row)
    return rows


def _matrix(pieces: list[tuple[int | None, int, np.ndarray]], shard: int, width: int) -> pd.DataFrame:
    out = []
    for row, members in enumerate(best_fit_decreasing([len(ids) for _, _, ids in pieces], width)):
        ids, positions = np.full(width, END_ID, dtype="<u2"), np.zeros(width, dtype="<u2")
        ends = np.cumsum([0, *(len(pieces[i][2]) for i in members)], dtype=np.int32)
        for i, a, b in zip(members, ends, ends[1:]):
            ids[a:b], positions[a:b] = pieces[i][2], np.arange(b - a)
        out.append((shard, row, [pieces[i][0] for i in members], [pieces[i][1] for i in members], ends,
                    ids.tobytes(), positions.tobytes()))
    return pd.DataFrame(out, columns=[c.split()[0] for c in ROWS.split(", ")])


def token_matrices(docs: DataFrame, tokenizer_dir: str, width: int = WIDTH,
                   shard_tokens: int = SHARD_TOKENS) -> DataFrame:
    """One row per packed sequence.

    ``doc_ids`` and ``starts`` name the document of each segment and its first
    token there; ids and positions are little-endian unsigned 16-bit integers.
    """

    def packed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, pieces, held = encoding(tokenizer_dir), [], 0
        shard = TaskContext.get().partitionId() << 32
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = np.array([*encode(text or "", bpe), END_ID], dtype="<u2")
                name = None if pd.isna(doc_id) else int(doc_id)
                pieces += [(name, k, ids[k:k + width]) for k in range(0, len(ids), width)]
                held += len(ids)
                if held >= shard_tokens:
                    yield _matrix(pieces, shard, width)
                    shard, pieces, held = shard + 1, [], 0
        if pieces:
            yield _matrix(pieces, shard, width)

    return docs.select("doc_id", "text").mapInPandas(packed, ROWS)
