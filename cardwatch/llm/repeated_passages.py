"""Removal of passages that an earlier document already holds, by suffix sorting.

A passage is any string of ``length`` bytes. A byte goes when such a string covers it
and the same string starts in a document with a smaller id. Documents are judged as
they came in, so the outcome doesn't depend on the order of the work.

Sorting the suffixes of a whole corpus would send every byte to every task, so the
work is cut by anchors. In each window of ``length`` bytes the ``SEED``-byte string
with the smallest hash is the window's anchor: equal windows have equal anchors, and
neighbouring windows mostly share one. The windows of one anchor form a stretch of text.

1. Stretches that stand whole in several documents are found by their hash alone.
2. Where one anchor has different stretches, only their parts can be equal. Those
   stretches travel as text and a bucket sorts all their suffixes (``sort_suffixes``);
   suffixes that share their first ``length`` bytes then stand side by side.
3. An anchor with over ``WIDE`` different stretches would gather without bound. Its
   windows go out one by one to buckets of their own, each once for every block.

Documents without an id count as earlier than all others; an empty or missing text
loses nothing; rows that share an id don't repeat each other.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cardwatch.llm import blocks as B
from cardwatch.llm.text_arrays import PrefixHashes, mix

LENGTH = 50
SEED = 16
WIDE = 50_000
#: What a bucket says of a stretch.
NEW, REPEATED, SEND_TEXT, SEND_WINDOWS = range(4)

RESULT_SCHEMA = ("doc_id long, n_bytes long, spans array<struct<start:long,end:long>>, kept binary")


def common_extension(hashes: PrefixHashes, a: np.ndarray, b: np.ndarray, limit: int) -> np.ndarray:
    """How many bytes the suffixes at ``a`` and ``b`` share, up to ``limit``: a binary
    search over prefix hashes."""
    low = np.zeros(len(a), np.int64)
    step = 1 << (limit.bit_length() - 1)
    while step:
        longer = low + step
        fits = longer <= limit
        test = np.where(fits, longer, 0)
        same = fits & (hashes.of(a, a + test) == hashes.of(b, b + test))
        low = np.where(same, longer, low)
        step >>= 1
    return low


def may_repeat(hashes: PrefixHashes, starts: np.ndarray, length: int) -> np.ndarray:
    """Places of the windows whose hash occurs more than once, and of a few others: no other window can have an equal."""
    text_hash = mix(hashes.of(starts, starts + length))
    in_order = np.sort(text_hash)
    bits = max(len(starts), 1).bit_length() + 3
    seen_twice = np.zeros(1 << bits, bool)
    seen_twice[in_order[1:][in_order[1:] == in_order[:-1]] >> np.uint64(64 - bits)] = True
    return np.flatnonzero(seen_twice[text_hash >> np.uint64(64 - bits)])


def sort_suffixes(data: np.ndarray, starts: np.ndarray, limit: int, hashes: PrefixHashes | None = None) -> np.ndarray:
    """Order suffixes by their first ``limit`` bytes; each start has so many bytes after it.

    Suffixes are dealt by their first 24 bytes, then every class is merge-sorted, all
    classes at once. A merge finds each suffix's place in the neighbouring run by binary
    search, and a comparison looks only at the first byte after the common extension.
    """
    hashes = hashes or PrefixHashes(data)
    padded = np.concatenate([data, np.zeros(24, np.uint8)])
    words = np.zeros(len(padded) - 7, np.uint64)  # eight bytes from each place, as a number
    for k in range(8):
        words = (words << np.uint64(8)) | padded[k:len(padded) - 7 + k]
    heads = [words[starts + k] for k in (0, 8, 16)]
    order = np.lexsort(heads[::-1])
    starts = starts[order]
    fresh = np.ones(len(starts), bool)
    fresh[1:] = False
    for head in heads:
        fresh[1:] |= head[order][1:] != head[order][:-1]
    first = np.flatnonzero(fresh)
    size = np.diff(np.append(first, len(starts)))
    low, high = np.repeat(first, size), np.repeat(first + size, size)
    width = 1
    while width < (size.max() if len(size) else 0):
        at = np.flatnonzero(high - low > width)
        inside = at - low[at]
        run = inside // width
        right = (run & 1).astype(bool)
        begin = np.minimum(low[at] + (run ^ 1) * width, high[at])
        end = np.minimum(begin + width, high[at])
        left, stop, mine = begin.copy(), end.copy(), starts[at]
        while True:
            open_ = np.flatnonzero(left < stop)
            if len(open_) == 0:
                break
            middle = (left[open_] + stop[open_]) // 2
            other, own = starts[middle], mine[open_]
            shared = common_extension(hashes, other, own, limit)
            tie = shared >= limit
            shift = np.minimum(shared, limit - 1)
            before = np.where(tie, right[open_], data[other + shift] < data[own + shift])
            left[open_] = np.where(before, middle + 1, left[open_])
            stop[open_] = np.where(before, stop[open_], middle)
        pair = low[at] + (run >> 1) * 2 * width
        place = pair + (inside - run * width) + (left - begin)
        starts[place] = mine
        order[place] = order[at]
        width *= 2
    return order


def repeats_among(data: np.ndarray, starts: np.ndarray, ids: np.ndarray, length: int) -> np.ndarray:
    """Which windows also start in a document with a smaller id, from the sorted suffixes.
    Neighbours count as equal only if all their bytes are."""
    found = np.zeros(len(starts), bool)
    hashes = PrefixHashes(data)
    asked = may_repeat(hashes, starts, length)  # sorting is the costly part, so windows without an equal stay out
    if len(asked) == 0:
        return found
    starts, ids = starts[asked], ids[asked]
    order = sort_suffixes(data, starts, length, hashes)
    sorted_starts = starts[order]
    windows = np.lib.stride_tricks.sliding_window_view(data, length)
    fresh = np.ones(len(order), bool)
    for k in range(1, len(order), 1 << 18):
        part = sorted_starts[k - 1:k + (1 << 18)]
        text = windows[part]
        fresh[k:k + len(part) - 1] = (text[1:] != text[:-1]).any(axis=1)
    first = np.flatnonzero(fresh)
    smallest = np.minimum.reduceat(ids[order], first)
    found[asked[order]] = ids[order] > np.repeat(smallest, np.diff(np.append(first, len(order))))
    return found


class Stretches:
    """The windows of a block, gathered by anchor.

    Stretch ``i`` has the windows that start in [low[i], high[i]). Of equal stretches in
    the block the one with the smallest document id stands for all: ``entry`` has them,
    ``of`` names each stretch's entry.
    """

    def __init__(self, block: B.Block, length: int):
        data, bounds = block.data, block.bounds
        self.low = self.high = self.doc = self.entry = self.of = np.zeros(0, np.int64)
        self.key = self.hash = np.zeros(0, np.uint64)
        if len(data) < length:
            return
        hashes = PrefixHashes(data)
        sums, shift = hashes.sums, hashes.shift
        seed = (sums[SEED:] - sums[:-SEED]) * shift[:len(data) - SEED + 1]
        seed ^= seed >> np.uint64(32)
        seed *= np.uint64(0xD6E8FEB86659FD93)
        least = (seed & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(seed), dtype=np.uint64)
        width, done = length - SEED + 1, 1
        while done * 2 <= width:
            least = np.minimum(least[:-done], least[done:])
            done *= 2
        if done < width:
            least = np.minimum(least[:done - width], least[width - done:])
        anchor = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        edge = np.zeros(len(data) + 1, np.int64)  # windows must not reach into the next text
        np.add.at(edge, np.maximum(bounds[:-1], bounds[1:] - length + 1), 1)
        np.add.at(edge, bounds[1:], -1)
        start = np.flatnonzero(np.cumsum(edge[:len(anchor)]) == 0)
        if len(start) == 0:
            return
        mine = anchor[start]
        fresh = np.ones(len(start), bool)
        fresh[1:] = (mine[1:] != mine[:-1]) | (start[1:] != start[:-1] + 1)
        first = np.flatnonzero(fresh)
        self.low = start[first]
        self.high = start[np.append(first[1:], len(start)) - 1] + 1
        self.key = mix(seed[mine[first]] + np.uint64(1))  # anchors have small hashes: spread them again
        self.hash = mix(hashes.of(self.low, self.high + length - 1) + (self.high - self.low).astype(np.uint64))
        self.doc = np.searchsorted(bounds, self.low, side="right") - 1
        # texts stand in the order of their ids, so the first of equal stretches has the smallest
        _, entry, of = np.unique(self.hash, return_index=True, return_inverse=True)
        rank = np.argsort(entry)
        place = np.empty(len(rank), np.int64)
        place[rank] = np.arange(len(rank))
        self.entry, self.of = entry[rank], place[of]


FIRST = np.dtype([("key", "<u4"), ("hash", "<u8"), ("id", "<i8")])


def _columns(payloads: list[bytes], dtype: np.dtype) -> tuple[list[np.ndarray], np.ndarray]:
    """Payloads hold column after column, which compresses better than row after row."""
    sizes = [len(p) // dtype.itemsize for p in payloads]
    out = []
    at = np.zeros(len(payloads), np.int64)
    for name in dtype.names:
        kind = dtype[name]
        out.append(np.concatenate([np.frombuffer(p, kind, n, int(a)) for p, n, a in zip(payloads, sizes, at)]))
        at += np.array(sizes, np.int64) * kind.itemsize
    return out, np.concatenate([[0], np.cumsum(sizes)])


def _judge_stretches(payloads: list[bytes], wide: int) -> list[bytes]:
    """For each stretch: new, whole in a smaller document, or in need of comparison."""
    (key, text_hash, ids), bounds = _columns(payloads, FIRST)
    order = np.lexsort((ids, text_hash))
    fresh = np.ones(len(order), bool)
    fresh[1:] = text_hash[order][1:] != text_hash[order][:-1]
    first = np.flatnonzero(fresh)
    smallest = np.empty(len(order), np.int64)
    smallest[order] = np.repeat(ids[order][first], np.diff(np.append(first, len(order))))
    _, of, counts = np.unique(key[order][first], return_inverse=True, return_counts=True)
    kinds = np.empty(len(order), np.int64)
    kinds[order] = np.repeat(counts[of], np.diff(np.append(first, len(order))))
    says = np.where(ids > smallest, REPEATED,
                    np.where(kinds > wide, SEND_WINDOWS, np.where(kinds > 1, SEND_TEXT, NEW))).astype(np.uint8)
    return [says[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


class Passages:
    """What a block asks, and how it reads the answers; both follow from its text alone."""

    def __init__(self, block: B.Block, buckets: int, length: int):
        self.block, self.buckets, self.length = block, buckets, length
        self.stretches = Stretches(block, length)

    def first_question(self) -> list[tuple[int, bytes]]:
        s = self.stretches
        order, bounds = B.by_bucket(s.key[s.entry], self.buckets)
        rows = s.entry[order]
        key, ids = (s.key[rows] & np.uint64(0xFFFFFFFF)).astype("<u4"), self.block.ids[s.doc[rows]]
        return [(b, key[i:j].tobytes() + s.hash[rows[i:j]].tobytes() + ids[i:j].tobytes())
                for b, (i, j) in enumerate(zip(bounds, bounds[1:])) if j > i]

    def verdicts(self, answers: dict[int, bytes]) -> np.ndarray:
        s = self.stretches
        order, bounds = B.by_bucket(s.key[s.entry], self.buckets)
        says = np.zeros(len(order), np.uint8)
        for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if j > i:
                says[order[i:j]] = np.frombuffer(answers[b], np.uint8)
        return says

    def parts(self, says: np.ndarray) -> tuple[np.ndarray, ...]:
        """Pieces that go out as text, by bucket: first window, number of windows, entry (-1 for
        single windows) and the bounds of the buckets."""
        s = self.stretches
        asked = np.flatnonzero(says == SEND_TEXT)
        whole = s.entry[asked]
        wide = np.flatnonzero(says == SEND_WINDOWS)
        count = (s.high - s.low)[s.entry[wide]]
        single = np.repeat(s.low[s.entry[wide]] - np.cumsum(count) + count, count) + np.arange(count.sum())
        route = s.key[whole]
        if len(single):
            text_hash = mix(PrefixHashes(self.block.data).of(single, single + self.length))
            _, keep = np.unique(text_hash, return_index=True)  # the first has the smallest id
            self.single, self.single_hash, self.single_entry = single, text_hash, np.repeat(wide, count)
            single, route = single[keep], np.concatenate([route, text_hash[keep]])
        order, bounds = B.by_bucket(route, self.buckets)
        low = np.concatenate([s.low[whole], single])[order]
        windows = np.concatenate([(s.high - s.low)[whole], np.ones(len(single), np.int64)])[order]
        entry = np.concatenate([asked, np.full(len(single), -1)])[order]
        return low, windows, entry, bounds

    def second_question(self, answers: dict[int, bytes]) -> list[tuple[int, bytes]]:
        low, windows, _, bounds = self.parts(self.verdicts(answers))
        doc = np.searchsorted(self.block.bounds, low, side="right") - 1
        ids, size = self.block.ids[doc], windows + self.length - 1
        out = []
        for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if j > i:
                ends = np.cumsum(size[i:j])
                at = np.repeat(low[i:j] - ends + size[i:j], size[i:j]) + np.arange(ends[-1])
                out.append((b, np.int64(j - i).tobytes() + ids[i:j].tobytes()
                            + windows[i:j].astype(np.uint8).tobytes() + self.block.data[at].tobytes()))
        return out

    def removed(self, first: dict[int, bytes], second: dict[int, bytes]) -> np.ndarray:
        """Which bytes go."""
        s, block, length = self.stretches, self.block, self.length
        goes = np.zeros(len(block.data) + 1, np.int64)
        if len(s.low) == 0:
            return goes[:-1].astype(bool)
        says = self.verdicts(first)
        ids = block.ids[s.doc]
        whole = (says[s.of] == REPEATED) | (ids > ids[s.entry][s.of])
        np.add.at(goes, s.low[whole], 1)
        np.add.at(goes, s.high[whole] + length - 1, -1)
        low, windows, entry, bounds = self.parts(says)
        masks = np.zeros(len(low), np.uint64)
        for b, (i, j) in enumerate(zip(bounds, bounds[1:])):
            if j > i:
                masks[i:j] = np.frombuffer(second[b], np.uint64)
        by_entry = np.zeros(len(says), np.uint64)
        by_entry[entry[entry >= 0]] = masks[entry >= 0]
        if (says == SEND_WINDOWS).any():
            # a window that went out once speaks for its equals in this block
            text_hash, first_at = np.unique(self.single_hash, return_index=True)
            sent = np.flatnonzero(entry < 0)
            flag = np.zeros(len(block.data), bool)
            flag[low[sent[masks[sent] == 1]]] = True
            of = np.searchsorted(text_hash, self.single_hash)
            leader = self.single[first_at][of]
            of_doc = block.ids[np.searchsorted(block.bounds, self.single, side="right") - 1]
            hit = flag[leader] | (of_doc > of_doc[first_at][of])
            owner = self.single_entry[hit]
            number = (self.single[hit] - s.low[s.entry[owner]]).astype(np.uint64)
            np.bitwise_or.at(by_entry, owner, np.uint64(1) << number)
        # an entry's mask holds for every stretch with its text
        mine = by_entry[s.of]
        for k in range(length - SEED + 1):
            hit = s.low[(mine >> np.uint64(k)) & np.uint64(1) == 1] + k
            np.add.at(goes, hit, 1)
            np.add.at(goes, hit + length, -1)
        return np.cumsum(goes[:-1]) > 0


def _compare_texts(payloads: list[bytes], length: int) -> list[bytes]:
    """For each piece a bit mask of its windows that a smaller document holds too."""
    ids, windows, texts, counts = [], [], [], []
    for p in payloads:
        n = int(np.frombuffer(p, np.int64, 1)[0])
        counts.append(n)
        ids.append(np.frombuffer(p, np.int64, n, 8))
        windows.append(np.frombuffer(p, np.uint8, n, 8 + 8 * n).astype(np.int64))
        texts.append(np.frombuffer(p, np.uint8, -1, 8 + 9 * n))
    ids, windows, data = np.concatenate(ids), np.concatenate(windows), np.concatenate(texts)
    piece = np.repeat(np.arange(len(ids)), windows)
    number = np.arange(len(piece)) - np.repeat(np.cumsum(windows) - windows, windows)
    size = windows + length - 1
    starts = (np.cumsum(size) - size)[piece] + number
    found = repeats_among(data, starts, ids[piece], length)
    masks = np.zeros(len(ids), np.uint64)
    np.bitwise_or.at(masks, piece[found], np.uint64(1) << number[found].astype(np.uint64))
    bounds = np.concatenate([[0], np.cumsum(counts)])
    return [masks[a:b].tobytes() for a, b in zip(bounds, bounds[1:])]


def remove_repeated_passages(documents: DataFrame, id_column: str = "doc_id",
                             text_column: str = "text", length: int = LENGTH,
                             wide: int = WIDE) -> DataFrame:
    """One row per document: id, size in bytes, removed spans and the bytes that stay.
    ``length`` is from 17 to 79. ``wide`` only decides how text travels, not what goes."""
    blocks = B.pack(documents, id_column, text_column)
    buckets = B.bucket_count(blocks)
    first = B.saved(B.ask(blocks, lambda b, _: Passages(b, buckets, length).first_question(),
                          lambda payloads: _judge_stretches(payloads, wide)),
                    "stretch-answers")
    second = B.ask(B.with_answers(blocks, first),
                   lambda b, said: Passages(b, buckets, length).second_question(said),
                   lambda payloads: _compare_texts(payloads, length))
    # answers of both questions come back under one block: the second's buckets follow the first's
    both = first.unionByName(second.withColumn("bucket", second["bucket"] + buckets))

    def results(batches):
        for batch in batches:
            for row in range(batch.num_rows):
                block, said = B.opened(batch, row), B.answers_of(batch, row)
                goes = Passages(block, buckets, length).removed(
                    said, {k - buckets: v for k, v in said.items() if k >= buckets})
                yield _result(block, goes)

    return B.with_answers(blocks, both).mapInArrow(results, RESULT_SCHEMA)


def _result(block: B.Block, goes: np.ndarray) -> pa.RecordBatch:
    bounds = block.bounds
    change = np.diff(np.concatenate([[False], goes, [False]]).astype(np.int8))
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    # a run that crosses texts is cut at their bounds
    inner = bounds[1:-1]
    inner = np.unique(inner[(inner > 0) & (inner < len(goes))])
    cut = inner[goes[inner - 1] & goes[inner]] if len(inner) else inner
    start, end = np.sort(np.concatenate([start, cut])), np.sort(np.concatenate([end, cut]))
    doc = np.searchsorted(bounds, start, side="right") - 1
    offsets = np.searchsorted(doc, np.arange(len(bounds)))
    spans = pa.StructArray.from_arrays(
        [pa.array(start - bounds[doc]), pa.array(end - bounds[doc])], ["start", "end"])
    stays = ~goes
    kept = block.data[stays].tobytes()
    cuts = np.concatenate([[0], np.cumsum(stays)])[bounds]
    return pa.RecordBatch.from_pydict({
        "doc_id": pa.array(block.ids, mask=block.ids == B.NO_ID),
        "n_bytes": pa.array(np.diff(bounds)),
        "spans": pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), spans),
        "kept": pa.array([kept[a:b] for a, b in zip(cuts, cuts[1:])], pa.binary())})
