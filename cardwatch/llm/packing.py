"""Packing of tokenized documents into training sequences by minimum bin slack.

Each document becomes its token ids and an end id. Full windows are cut off first; what
remains of each document waits in a pool. A sequence starts with the longest waiting piece, and
a subset-sum search over bit sets finds the pieces whose lengths fill the rest best. Every
task packs its own part of the table, so nothing is shuffled and a pool has a fixed size;
only the last sequence of a task may stay partly empty.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict, deque
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches

WINDOW = 1024
POOL = 8192
END_ID = 0
#: How a byte-level vocabulary splits text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PIECE_SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, "
                "sequence_id long, offset long")


#: A run of white space on which the splitting pattern would run out of room for backtracking.
LONG_GAP = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{50000}")


def byte_level_encoder(path: str, added_tokens: bool = False) -> tuple[Callable[[str], np.ndarray], list[bytes]]:
    """A function from a text to its ids by a byte-level BPE vocabulary file (JSON), and the bytes of each id.

    With ``added_tokens`` a text that holds one of the file's added tokens gets that token's id there;
    otherwise it is ordinary text. Texts with very long gaps are encoded by ``tokenizers``, which
    gives the same ids more slowly.
    """
    import tiktoken
    import tokenizers
    with open(path, encoding="utf-8") as file:
        model = json.load(file)
    special = {t["content"]: t["id"] for t in model.get("added_tokens", [])}
    # bytes that don't print are written as the characters from U+0100 on
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    byte_of = {chr(b): b for b in printed}
    byte_of |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in set(printed))}
    ranks = {bytes(byte_of[c] for c in token): rank
             for token, rank in model["model"]["vocab"].items() if token not in special}
    fast = tiktoken.Encoding("byte-level", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens=special)
    slow = tokenizers.Tokenizer.from_file(path)
    slow.encode_special_tokens = not added_tokens
    allowed = "all" if added_tokens else set()

    def encode(text: str) -> np.ndarray:
        if LONG_GAP.search(text):
            return np.array(slow.encode(text, add_special_tokens=False).ids, np.uint32)
        return fast.encode_to_numpy(text, allowed_special=allowed, disallowed_special=())

    entries = {**{i: e for e, i in ranks.items()}, **{i: t.encode() for t, i in special.items()}}
    return encode, [entries.get(i, b"") for i in range(max(entries) + 1)]


def fill(counts: list[int], room: int) -> list[int]:
    """Lengths, as often as ``counts`` allows, whose sum comes closest to ``room`` from below.

    Bit s of a set says that the sum s can be reached. The search ends as soon as the room
    can be filled exactly; then the sets are walked back to the lengths used.
    """
    reach, steps = 1, []
    everything, full = (1 << (room + 1)) - 1, 1 << room
    for length in range(room, 0, -1):
        left, batch = counts[length], 1
        while left > 0 and batch * length <= room:
            batch = min(batch, left)
            steps.append((length, batch, reach))
            reach |= (reach << (length * batch)) & everything
            left -= batch
            batch *= 2
        if reach & full:
            break
    total = reach.bit_length() - 1
    used = []
    for length, batch, before in reversed(steps):
        if not (before >> total) & 1:
            used += [length] * batch
            total -= length * batch
    return used


class Pool:
    """Pieces that wait for a sequence, by length."""

    def __init__(self, window: int):
        self.window, self.size = window, 0
        self.counts = [0] * (window + 1)
        self.waiting: dict[int, deque] = defaultdict(deque)

    def add(self, length: int, piece) -> None:
        self.counts[length] += 1
        self.waiting[length].append(piece)
        self.size += 1

    def _take(self, length: int):
        self.counts[length] -= 1
        self.size -= 1
        return self.waiting[length].popleft()

    def next_sequence(self, cut: bool = False) -> list:
        """The pieces of one sequence. With ``cut``, a gap that no piece fits is filled with the
        front of the shortest piece left, for when the pool runs out of choice."""
        longest = max(length for length, pieces in self.waiting.items() if pieces)
        parts = [self._take(longest)]
        used = fill(self.counts, self.window - longest)
        parts += [self._take(length) for length in used]
        gap = self.window - longest - sum(used)
        if cut and gap and self.size:
            doc, start, ids, total = self._take(next(k for k, n in enumerate(self.counts) if n))
            parts.append((doc, start, ids[:gap], total))
            self.add(len(ids) - gap, (doc, start + gap, ids[gap:], total))
        return parts


def pack_sequences(documents: DataFrame, tokenizer_path: str, id_column: str = "doc_id",
                   text_column: str = "text", window: int = WINDOW, pool_size: int = POOL) -> DataFrame:
    """One row per piece: its document, place there, ids (little-endian 32-bit), sequence and offset.

    A missing or empty text has the end id only. Rows that share an id are packed
    separately. An empty table gives no pieces. ``tokenizer_path`` must be readable by every worker.
    """
    bound_arrow_batches(documents.sparkSession)

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, _ = byte_level_encoder(tokenizer_path, added_tokens=True)
        pool, number, out, held = Pool(window), TaskContext.get().partitionId() << 40, [], 0

        def sequence(parts: list) -> None:
            nonlocal number, held
            offset = 0
            for doc, start, ids, total in parts:
                out.append((doc, start, len(ids), ids.tobytes(), total, number, offset))
                offset += len(ids)
            held += offset
            number += 1

        for batch in batches:
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = np.append(encode(text or ""), END_ID).astype("<u4")
                whole = len(ids) - len(ids) % window
                for start in range(0, whole, window):
                    sequence([(doc, start, ids[start:start + window], len(ids))])
                if whole < len(ids):
                    pool.add(len(ids) - whole, (doc, whole, ids[whole:].copy(), len(ids)))
                if pool.size >= pool_size:
                    while pool.size > pool_size // 2:
                        sequence(pool.next_sequence())
                if held > 1_000_000:
                    yield _batch(out)
                    out, held = [], 0
        while pool.size:
            sequence(pool.next_sequence(cut=True))
            if held > 1_000_000:
                yield _batch(out)
                out, held = [], 0
        if out:
            yield _batch(out)

    return (documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))
            .mapInArrow(pieces, PIECE_SCHEMA))


def _batch(rows: list[tuple]) -> pa.RecordBatch:
    columns = list(zip(*rows))
    kinds = [pa.int64()] * 3 + [pa.binary()] + [pa.int64()] * 3
    names = ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)
