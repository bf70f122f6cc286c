"""Documents that hold benchmark items, also edited or paraphrased ones.

The n-grams of the items are seeds, however many items share them, so whether an item is found
depends on no other item. A document with a seed is aligned with each of the seed's items by
the Smith-Waterman algorithm over words, near every place where seeds of the item meet. The
score is the alignment's share of a perfect one. Common seeds bring many places that only look
alike; those with too few of the item's words to reach the score are left out before.

Items go to all workers in slices of at most ``SLICE_WORDS`` words, so a benchmark of any
size is compared with every document, slice by slice.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches
from cardwatch.llm.text_arrays import flat_bytes, run_hashes, word_hashes

WORDS = 4
SHARE = 0.5
MATCH, MISMATCH, GAP = 2, -1, -1
SLICE_WORDS = 2_000_000
CHUNK = 1_000_000
#: Seeds found in a chunk, and words of windows, that are worked on at once.
HITS = 1_000_000
CELLS = 500_000
LEAK_SCHEMA = "doc_id long, item_id long, score double, start long, end long"


def align(items: np.ndarray, item_length: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Smith-Waterman scores of padded word rows against padded windows, and where in the
    window the best alignment ends.

    All pairs advance together, one item word at a time. Gaps along the window follow from a
    running maximum, so a step is a few vector operations.
    """
    pairs, width = windows.shape
    score = np.zeros((pairs, width + 1), np.int32)
    slope = -GAP * np.arange(width + 1, dtype=np.int32)
    best, end = np.zeros(pairs, np.int32), np.zeros(pairs, np.int64)
    for k in range(items.shape[1]):
        same = windows == items[:, k:k + 1]
        new = np.zeros_like(score)
        new[:, 1:] = np.maximum(score[:, :-1] + np.where(same, MATCH, MISMATCH), score[:, 1:] + GAP)
        np.maximum(new, 0, out=new)
        new = np.maximum.accumulate(new + slope, axis=1) - slope
        new[k >= item_length] = 0
        at = new.argmax(axis=1)
        top = new[np.arange(pairs), at]
        end = np.where(top > best, at, end)
        best = np.maximum(best, top)
        score = new
    return best, end


class Items:
    """Benchmark items as word hashes, with their seeds. Items with equal texts are one, with all their ids."""

    def __init__(self, ids: list[int | None], texts: pa.Array, words: int):
        same: dict[str, list] = {}
        for item, text in zip(ids, texts.to_pylist()):
            same.setdefault(text, []).append(item)
        data, bounds = flat_bytes(pa.array(list(same), pa.string()))
        self.ids, self.words, self.size = list(same.values()), word_hashes(data, bounds), words
        self.hashes, _, self.bounds = self.words
        self.length = np.diff(self.bounds)
        owner = np.repeat(np.arange(len(self.ids)), self.length)
        place = np.arange(len(owner)) - self.bounds[:-1][owner]
        left = self.length[owner] - place
        short = self.length < words
        keep = (left >= words) | (short[owner] & (place == 0))
        seed = run_hashes(self.hashes, left, words)[keep]
        owner, place = owner[keep], place[keep]
        order = np.lexsort((place, owner, seed))
        self.owner, self.place = owner[order], place[order]
        self.seed, self.of = np.unique(seed[order], return_inverse=True)
        self.key = self.of * len(self.ids) + self.owner  # ascending
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[self.seed >> np.uint64(44)] = True

    def portions(self, seeds: np.ndarray) -> Iterator[tuple[int, int]]:
        """Ranges of items that have about ``HITS`` of the seeds found, or a single item."""
        found = np.bincount(seeds, minlength=len(self.seed))
        total = np.cumsum(np.bincount(self.owner, found[self.of], len(self.ids)))
        first = 0
        while first < len(self.ids):
            before = total[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(total, before + HITS, side="right")))
            yield first, last
            first = last

    def leaks(self, data: np.ndarray, bounds: np.ndarray, share: float) -> list[tuple]:
        """(text, item, score, first word, last word + 1) of the texts that hold items."""
        words, _, cuts = word_hashes(data, bounds)
        text = np.repeat(np.arange(len(bounds) - 1), np.diff(cuts))
        left = cuts[1:][text] - np.arange(len(words))
        value = run_hashes(words, left, self.size)
        at = np.flatnonzero(self.maybe[value >> np.uint64(44)])
        seeds = np.minimum(np.searchsorted(self.seed, value[at]), len(self.seed) - 1)
        known = self.seed[seeds] == value[at]
        at, seeds = at[known], seeds[known]
        found: list[tuple] = []
        if len(at):
            for first, last in self.portions(seeds):
                low, high = (np.searchsorted(self.key, seeds * len(self.ids) + k) for k in (first, last))
                found += self._aligned(words, cuts, text, at, low, high, share)
        return found

    def _aligned(self, words: np.ndarray, cuts: np.ndarray, text: np.ndarray, at: np.ndarray, low: np.ndarray,
                 high: np.ndarray, share: float) -> list[tuple]:
        """The leaks of the seeds [low, high) found at the words ``at``."""
        count = high - low
        at = np.repeat(at, count)
        hit = np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())
        item, begin = self.owner[hit], at - self.place[hit]
        # seeds of one item that begin near each other belong to one copy
        order = np.lexsort((begin, item, text[at]))
        item, begin, doc = item[order], begin[order], text[at][order]
        fresh = np.ones(len(item), bool)
        fresh[1:] = (item[1:] != item[:-1]) | (doc[1:] != doc[:-1]) | (begin[1:] - begin[:-1] > self.length[item[1:]] // 4 + 1)
        first = np.flatnonzero(fresh)
        last = np.append(first[1:], len(item))[:len(first)] - 1
        found: dict[tuple, tuple] = {}
        sizes = self.length[item[first]]
        start = np.maximum(begin[first] - sizes // 4 - 1, cuts[:-1][doc[first]])
        stop = np.minimum(begin[last] + sizes + sizes // 4 + 1, cuts[1:][doc[first]])
        by_width = np.argsort(stop - start, kind="stable")
        done = 0
        while done < len(first):
            group = by_width[done:done + 512]
            group = group[:max(1, int(np.searchsorted((stop - start)[group] * np.arange(1, len(group) + 1), CELLS)))]
            done += len(group)
            who = item[first[group]]
            width, longest = int((stop - start)[group].max()), int(self.length[who].max())
            column = start[group][:, None] + np.arange(width)
            windows = np.where(column < stop[group][:, None], words[np.minimum(column, len(words) - 1)], 0)
            column = self.bounds[who][:, None] + np.arange(longest)
            inside = np.arange(longest) < self.length[who][:, None]
            rows = np.where(inside, self.hashes[np.minimum(column, len(self.hashes) - 1)], 1)
            # an alignment scores no more than the item's words that the window has, in any order
            has, line = np.zeros((len(group), 1024), bool), np.arange(len(group))[:, None]
            has[line, windows & np.uint64(1023)] = True
            likely = (has[line, rows & np.uint64(1023)] & inside).sum(axis=1) / self.length[who] >= share
            if not likely.any():
                continue
            group, who, rows, windows = group[likely], who[likely], rows[likely], windows[likely]
            best, end = align(rows, self.length[who], windows)
            score = best / (MATCH * self.length[who])
            for g in np.flatnonzero(score >= share):
                d, i = int(doc[first[group[g]]]), int(who[g])
                stop_word = int(start[group[g]] + end[g] - cuts[d])
                row = (d, i, float(score[g]), max(0, stop_word - int(self.length[i])), stop_word)
                if row[2] > found.get((d, i), (0, 0, 0.0))[2]:
                    found[d, i] = row
        return list(found.values())

    def rows(self, ids: pa.Array, texts: pa.Array, share: float) -> list[tuple]:
        """The leaks of a batch, worked through in portions of bounded size."""
        data, bounds = flat_bytes(texts)
        first, found = 0, []
        while first < len(texts) and len(self.seed):
            last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK)))
            last = min(last, len(texts))
            found += [(ids[first + d].as_py(), item, *rest) for d, i, *rest in self.leaks(
                data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first], share) for item in self.ids[i]]
            first = last
        return found


def item_slices(benchmark: DataFrame, text_column: str = "text", item_column: str = "item_id",
                words: int = WORDS) -> Iterator[Items]:
    """The benchmark in slices that every worker can hold."""
    items = (benchmark.select(F.col(item_column).cast("long").alias("item"), F.col(text_column).cast("string").alias("text"))
             .where("trim(text) <> ''"))
    total = items.agg(F.sum(F.size(F.split("text", r"\s+")))).first()[0] or 0
    slices = int(total // SLICE_WORDS) + 1
    for k in range(slices):
        part = items.where(F.pmod(F.xxhash64("text"), F.lit(slices)) == k).toArrow()
        yield Items(part.column(0).to_pylist(), part.column(1), words)


def find_leaks(documents: DataFrame, benchmark: DataFrame, id_column: str = "doc_id", text_column: str = "text",
               words: int = WORDS, share: float = SHARE) -> DataFrame:
    """One row per document and item it holds: score from ``share`` to 1, and the words it spans.

    Clean documents have no row. Missing and empty texts or items match nothing; items
    shorter than ``words`` words must occur whole. Rows that share an id are judged one by one.
    """
    bound_arrow_batches(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long"), F.col(text_column).cast("string"))

    def leaks_of(items: Items):
        def leaks(batches):
            for batch in batches:
                columns = list(zip(*items.rows(batch.column(0), batch.column(1), share))) or [()] * 5
                kinds = [pa.int64(), pa.int64(), pa.float64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, kinds)],
                                                 names=["doc_id", "item_id", "score", "start", "end"])
        return texts.mapInArrow(leaks, LEAK_SCHEMA)

    return reduce(DataFrame.unionByName, map(leaks_of, item_slices(benchmark, words=words)))


def without_leaks(documents: DataFrame, benchmark: DataFrame, text_column: str = "text", words: int = WORDS,
                  share: float = SHARE) -> DataFrame:
    """The documents that hold no benchmark item, with all their columns; nothing is shuffled."""
    bound_arrow_batches(documents.sparkSession)
    for items in item_slices(benchmark, words=words):
        def clean(texts, items=items):
            place = pa.array(range(len(texts)))
            leaked = {row[0] for row in items.rows(place, texts, share)}
            return pa.array([k not in leaked for k in range(len(texts))])

        documents = documents.where(F.arrow_udf(clean, "boolean")(F.col(text_column).cast("string")))
    return documents
