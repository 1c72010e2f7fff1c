"""Packing of tokenised documents into few sequences of fixed capacity.

Documents are encoded, ended by ``END_ID`` and cut if they exceed the capacity.
How many pieces of each length exist is all that decides the packing, and there
are at most ``capacity`` lengths, so the plan is made on that histogram:

1. Large lengths are divided into groups of equal cardinality and rounded up to
   the longest of their group, which leaves few sizes (linear grouping).
2. Configurations of these sizes that fill a sequence best are chosen, each
   used as often as the groups allow.
3. Actual lengths take the places of the rounded ones; the room that this frees
   is known exactly.
4. Small pieces go, longest first, where they leave the least room.

The plan is a list of runs: pieces of one length, numbered across the corpus,
go to consecutive sequences.  Every task looks up its own pieces in it.

Defined cases: a NULL or empty text is the end token alone.  Rows that repeat
are packed each.  Only documents above the capacity are cut; their first piece
takes the remainder.  An empty table gives an empty result.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewatch.llm.byte_bpe import encode, encoding
from tidewatch.llm.tables import stored

CAPACITY = 1024
END_ID = 2
SIZE_GROUPS = 512
SMALL_SHARE = 3
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long, part int, nth long"


def cut(n_ids: int, capacity: int = CAPACITY) -> list[tuple[int, int]]:
    """``(start, length)`` of the pieces of a document: the remainder first, then full ones."""
    first = n_ids % capacity or capacity
    return [(0, first), *((start, capacity) for start in range(first, n_ids, capacity))]


class Plan:
    """Runs of equally long pieces that go to consecutive sequences, one each."""

    def __init__(self, capacity: int):
        self.capacity, self.sequences, self.runs = capacity, 0, []
        self.used: dict[int, int] = defaultdict(int)
        # Free room -> stretches of sequences with that room: (first sequence, how many, places taken).
        self.room: dict[int, list[tuple[int, int, int]]] = defaultdict(list)

    def open(self, n: int) -> int:
        self.sequences += n
        return self.sequences - n

    def place(self, length: int, n: int, sequence: int, slot: int) -> None:
        self.runs.append((length, self.used[length], n, sequence, slot))
        self.used[length] += n


def _fullest(room: int, sizes: list[int], left: list[int]) -> list[int]:
    """Groups whose sizes add up to as much of ``room`` as possible, larger sizes preferred.

    Bit i of ``sums`` tells whether some choice adds up to i.
    """
    sums, before, within = 1, [], (1 << room + 1) - 1
    for size, n in zip(sizes, left):
        before.append(sums)
        for _ in range(min(n, room // size)):
            sums |= sums << size & within
    total, chosen = sums.bit_length() - 1, []
    for g in range(len(sizes) - 1, -1, -1):
        while not before[g] >> total & 1:
            total -= sizes[g]
            chosen.append(g)
    return chosen[::-1]


def _linear_groups(lengths: list[tuple[int, int]], n_groups: int) -> list[list[list[int]]]:
    """Lengths with their counts, longest first, in groups of about equal cardinality."""
    share = max(1, -(-sum(n for _, n in lengths) // n_groups))
    groups, free = [], 0
    for length, n in lengths:
        while n:
            if not free:
                groups.append([])
                free = share
            took = min(n, free)
            groups[-1].append([length, took])
            n, free = n - took, free - took
    return groups


def _substitute(plan: Plan, chosen: list[int], groups: list[list[list[int]]], n: int) -> None:
    """Fill ``n`` sequences with the next actual pieces of the chosen groups."""
    first, done = plan.open(n), 0
    queues = []
    for g in chosen:
        taken, need = [], n
        while need:
            head = groups[g][0]
            took = min(need, head[1])
            taken.append([head[0], took])
            head[1], need = head[1] - took, need - took
            if not head[1]:
                groups[g].pop(0)
        queues.append(taken)
    while done < n:
        step = min(q[0][1] for q in queues)
        room = plan.capacity
        for slot, q in enumerate(queues):
            plan.place(q[0][0], step, first + done, slot)
            room -= q[0][0]
            q[0][1] -= step
            if not q[0][1]:
                q.pop(0)
        plan.room[room].append((first + done, step, len(queues)))
        done += step


def _best_fit(plan: Plan, length: int, n: int) -> None:
    """Put ``n`` small pieces of one length where they leave the least room."""
    while n:
        room = min((r for r in plan.room if r >= length), default=None)
        if room is None:
            room = plan.capacity
            new = max(1, n // (room // length))
            plan.room[room].append((plan.open(new), new, 0))
        first, have, slot = plan.room[room].pop()
        if not plan.room[room]:
            del plan.room[room]
        each = min(room // length, n)
        filled = min(have, n // each)
        for k in range(each):
            plan.place(length, filled, first, slot + k)
        plan.room[room - each * length].append((first, filled, slot + each))
        if filled < have:
            plan.room[room].append((first + filled, have - filled, slot))
        n -= each * filled


def plan_packing(counts: dict[int, int], capacity: int = CAPACITY, size_groups: int = SIZE_GROUPS) -> Plan:
    """Plan for ``counts`` pieces of each length from 1 to ``capacity``."""
    plan = Plan(capacity)
    if full := counts.get(capacity, 0):
        plan.place(capacity, full, plan.open(full), 0)
    rest = sorted(((length, n) for length, n in counts.items() if length < capacity and n), reverse=True)
    small = capacity // SMALL_SHARE
    groups = _linear_groups([x for x in rest if x[0] > small], size_groups)
    sizes, left = [g[0][0] for g in groups], [sum(n for _, n in g) for g in groups]
    for g in range(len(groups)):
        while left[g]:
            left[g] -= 1
            chosen = [g, *_fullest(capacity - sizes[g], sizes, left)]
            left[g] += 1
            times = min(left[k] // chosen.count(k) for k in set(chosen))
            for k in chosen:
                left[k] -= times
            _substitute(plan, chosen, groups, times)
    for length, n in rest:
        if length <= small:
            _best_fit(plan, length, n)
    return plan


def document_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int = CAPACITY) -> DataFrame:
    """Pieces of all documents, numbered per task and length (``part``, ``nth``), stored once."""

    def pieces(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        bpe, part, seen = encoding(tokenizer_dir), TaskContext.get().partitionId(), defaultdict(int)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].astype("object"), batch["text"]):
                ids = np.array([*encode(text or "", bpe), END_ID], dtype="<u4")
                for k, (start, length) in enumerate(cut(len(ids), capacity)):
                    crc = zlib.crc32(ids[start:start + length].tobytes())
                    rows.append((None if pd.isna(doc_id) else int(doc_id), k, start, length, crc, part, seen[length]))
                    seen[length] += 1
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PIECES.split(", ")]).astype({"doc_id": "Int64"})

    return stored(docs.select("doc_id", "text").mapInPandas(pieces, PIECES), "packing")


def pack(pieces: DataFrame, capacity: int = CAPACITY, size_groups: int = SIZE_GROUPS) -> DataFrame:
    """Adds ``sequence_id`` and ``offset`` to stored pieces.

    The histogram of lengths (at most ``capacity`` rows) goes to the driver and
    the plan back to the tasks.  A piece's number among all of its length is its
    number in its task plus the pieces of earlier tasks.
    """
    per_task = pieces.groupBy("part", "length").agg(F.count(F.lit(1)).alias("n"))
    counts = {r["length"]: r["n"] for r in per_task.groupBy("length").agg(F.sum("n").alias("n")).collect()}
    runs = np.array(sorted(plan_packing(counts, capacity, size_groups).runs), dtype=np.int64).reshape(-1, 5)
    keys = runs[:, 0] << 48 | runs[:, 1]

    @F.pandas_udf("sequence_id long, slot long")
    def places(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        run = runs[np.searchsorted(keys, length.to_numpy() << 48 | rank.to_numpy(), "right") - 1]
        return pd.DataFrame({"sequence_id": run[:, 3] + rank.to_numpy() - run[:, 1], "slot": run[:, 4]})

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = per_task.select("part", "length", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    placed = (pieces.join(before, ["part", "length"])
              .withColumn("place", places("length", F.col("nth") + F.col("before"))))
    ahead = Window.partitionBy("place.sequence_id").orderBy("place.slot").rowsBetween(Window.unboundedPreceding, -1)
    return placed.select("doc_id", "piece", "start", "length", "ids_crc32", "place.sequence_id",
                         F.coalesce(F.sum("length").over(ahead), F.lit(0)).alias("offset"))


def pack_documents(docs: DataFrame, tokenizer_dir: str) -> DataFrame:
    """One row per piece of each document: where it starts there, and its place in the packed sequences."""
    return pack(document_pieces(docs, tokenizer_dir))
