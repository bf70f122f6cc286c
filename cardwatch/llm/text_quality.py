"""Text quality by histogram gradient-boosted trees over document statistics.

A document is reduced to counts that add up over its pieces: bytes by class, words by form,
words that repeat inside a short window, lines. Their ratios are the features, so a text of any
length is read whole in bounded memory. Trees are grown from histograms of binned features
on a bounded sample of marked documents. All trees are complete and lie in three arrays, which
NumPy walks level by level for a whole batch of documents at once.

Only the marks of training rows are used; a score depends on the text alone.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches
from cardwatch.llm.text_arrays import SPACE, flat_bytes, word_hashes

SAMPLE = 20_000
PIECE_BYTES = 1_000_000
REPEAT_WINDOW = 64
BINS = 64

#: Byte classes whose shares are features.
CLASSES = {
    "lower": range(0x61, 0x7B), "upper": range(0x41, 0x5B), "digit": range(0x30, 0x3A), "other_letter": range(0xC2, 0xF5),
    "stop": b".!?", "pause": b",;:", "quote": b"'\"()-", "bar": b"|", "sign": b"#$%&*+/<=>@[\\]^_`{}~", "newline": b"\n",
    "control": [*range(0x09), 0x0B, 0x0C, *range(0x0E, 0x20), 0x7F],
}
COUNTS = ["bytes", *CLASSES, "words", "word_bytes", "word_bytes_squared", "capital_words", "shouted_words",
          "signs_after_words", "plain_words", "repeated_words", "doubled_words", "one_letter_words"]
FEATURES = [*COUNTS[1:], "log_bytes", "log_words", "stops_per_word", "words_per_line"]


def _table(members) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(members)] = True
    return table


_CLASS_TABLES = [_table(members) for members in CLASSES.values()]
_UPPER, _LOWER, _SIGN = (_table(CLASSES[name]) for name in ("upper", "lower", "sign"))
_SIGN |= _table(b"!?|")
_LETTER = _LOWER | _UPPER | _table(range(0x80, 0x100))


def _pieces(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Bounds of pieces of at most ``PIECE_BYTES``, cut after white space where there is any, and
    the text that each piece belongs to."""
    if len(bounds) < 2 or np.diff(bounds).max() <= PIECE_BYTES:
        return bounds, np.arange(len(bounds) - 1)
    cuts, owner = [], []
    for k, (start, end) in enumerate(zip(bounds, bounds[1:])):
        while True:
            cuts.append(start)
            owner.append(k)
            if end - start <= PIECE_BYTES:
                break
            spaces = np.flatnonzero(SPACE[data[start + PIECE_BYTES // 2:start + PIECE_BYTES]])
            start += PIECE_BYTES // 2 + spaces[-1] + 1 if len(spaces) else PIECE_BYTES
    return np.array([*cuts, bounds[-1]], np.int64), np.array(owner)


def _counts(data: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """The additive counts of each text, in the order of ``COUNTS``."""
    def per_text(positions: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(positions, bounds))

    columns = [np.diff(bounds)] + [per_text(np.flatnonzero(table[data])) for table in _CLASS_TABLES]
    words, starts, word_bounds = word_hashes(data, bounds)
    if len(words) == 0:
        return np.column_stack(columns + [np.zeros(len(bounds) - 1)] * (len(COUNTS) - len(columns))).astype(np.float64)

    def in_words(table: np.ndarray) -> np.ndarray:
        """How many bytes of a class each word has."""
        return np.add.reduceat(table[data], starts, dtype=np.int64)

    def total(values: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(values, dtype=np.float64)])[word_bounds])

    size = in_words(~SPACE)
    letters = in_words(_LETTER)
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(word_bounds))
    place = np.arange(len(words)) - word_bounds[:-1][owner]
    # words by window; each that stands there before is a repetition
    window = np.cumsum(place % REPEAT_WINDOW == 0)
    order = np.lexsort((words, window))
    same = (words[order][1:] == words[order][:-1]) & (window[order][1:] == window[order][:-1])
    repeated = np.zeros(len(words), bool)
    repeated[order[1:]] = same
    doubled = np.zeros(len(words), bool)
    doubled[1:] = (words[1:] == words[:-1]) & (place[1:] > 0)
    return np.column_stack(columns + [
        np.diff(word_bounds), total(size), total(size.astype(np.float64) ** 2), total(_UPPER[data[starts]]),
        total((in_words(_UPPER) > 1) & (in_words(_LOWER) == 0)), total((in_words(_SIGN) > 0) & (letters > 0)),
        total(letters == size), total(repeated), total(doubled), total(letters == 1)]).astype(np.float64)


def statistics(column: pa.Array) -> np.ndarray:
    """The features of each text. A missing text counts as empty, with zeros throughout."""
    data, bounds = flat_bytes(column)
    cuts, owner = _pieces(data, bounds)
    counts = np.zeros((len(bounds) - 1, len(COUNTS)))
    first = 0
    while first < len(owner):
        last = max(first + 1, int(np.searchsorted(cuts, cuts[first] + PIECE_BYTES, side="right")) - 1)
        last = min(last, len(owner))
        part = _counts(data[cuts[first]:cuts[last]], cuts[first:last + 1] - cuts[first])
        np.add.at(counts, owner[first:last], part)
        first = last
    at = {name: counts[:, k] for k, name in enumerate(COUNTS)}
    size, words = np.maximum(at["bytes"], 1), np.maximum(at["words"], 1)
    by_bytes = [at[name] / size for name in [*CLASSES, "words"]]
    mean = at["word_bytes"] / words
    spread = np.sqrt(np.maximum(at["word_bytes_squared"] / words - mean ** 2, 0))
    by_words = [at[name] / words for name in COUNTS[COUNTS.index("capital_words"):]]
    return np.column_stack([*by_bytes, mean, spread, *by_words, np.log1p(at["bytes"]), np.log1p(at["words"]),
                            at["stop"] / words, at["words"] / (at["newline"] + 1)]).astype(np.float32)


@dataclass
class Trees:
    """Complete trees of one depth. Node k of a tree has the children 2k + 1 and 2k + 2."""

    feature: np.ndarray    # [trees, inner nodes]
    threshold: np.ndarray  # [trees, inner nodes]; a larger value goes right
    leaf: np.ndarray       # [trees, leaves]
    base: float            # log odds before the first tree

    def score(self, x: np.ndarray, rows: int = 4096) -> np.ndarray:
        """Probability of the mark 1 for each row of features."""
        trees, inner = self.feature.shape
        depth, offset = (inner + 1).bit_length() - 1, np.arange(trees) * inner
        feature, threshold = self.feature.ravel(), self.threshold.ravel()
        out = np.empty(len(x))
        for a in range(0, len(x), rows):
            part = x[a:a + rows]
            row = np.arange(len(part))[:, None]
            node = np.zeros((len(part), trees), np.int64)
            for _ in range(depth):
                at = node + offset
                node = 2 * node + 1 + (part[row, feature[at]] > threshold[at])
            total = self.leaf[np.arange(trees), node - inner].sum(axis=1) + self.base
            out[a:a + rows] = 1 / (1 + np.exp(-np.clip(total, -30, 30)))
        return out


def boost(x: np.ndarray, mark: np.ndarray, trees: int = 150, depth: int = 4, rate: float = 0.1,
          ridge: float = 2.0, least: float = 3.0) -> Trees:
    """Grow trees on the logistic loss. Each level takes, for every node at once, the split with
    the largest gain over the histograms of gradients; a node needs curvature ``least`` on both
    sides. With one class only, every score is near that class."""
    rows, width = x.shape
    edges = [np.unique(np.quantile(x[:, f], np.linspace(0, 1, BINS + 1)[1:-1], method="lower")) if rows else np.zeros(0)
             for f in range(width)]
    binned = np.column_stack([np.searchsorted(e, x[:, f], side="left") for f, e in enumerate(edges)]).astype(np.int64)
    cut = np.full((width, BINS), np.inf, np.float32)
    for f, e in enumerate(edges):
        cut[f, :len(e)] = e
    share = (mark.sum() + 0.5) / (rows + 1)
    base = float(np.log(share / (1 - share)))
    inner = 2 ** depth - 1
    model = Trees(np.zeros((trees, inner), np.int64), np.full((trees, inner), np.inf, np.float32),
                  np.zeros((trees, inner + 1)), base)
    if rows == 0 or mark.min() == mark.max():
        return model
    total, slot = np.full(rows, base), binned + np.arange(width) * BINS
    for t in range(trees):
        p = 1 / (1 + np.exp(-total))
        slope, curve = mark - p, p * (1 - p)
        node = np.zeros(rows, np.int64)  # place in the level
        for level in range(depth):
            n = 2 ** level
            key = (slot + node[:, None] * (width * BINS)).ravel()
            g, h = (np.bincount(key, np.repeat(v, width), n * width * BINS).reshape(n, width, BINS).cumsum(axis=2)
                    for v in (slope, curve))
            g_all, h_all = g[:, :, -1:], h[:, :, -1:]
            gain = g ** 2 / (h + ridge) + (g_all - g) ** 2 / (h_all - h + ridge) - g_all ** 2 / (h_all + ridge)
            gain = np.where((h >= least) & (h_all - h >= least), gain, 0).reshape(n, -1)
            best = gain.argmax(axis=1)
            splits = gain[np.arange(n), best] > 1e-6
            f, b = best // BINS, best % BINS
            at = 2 ** level - 1 + np.arange(n)
            model.feature[t, at] = np.where(splits, f, 0)
            model.threshold[t, at] = np.where(splits, cut[f, b], np.inf)
            right = splits[node] & (binned[np.arange(rows), f[node]] > b[node])
            node = 2 * node + right
        g, h = np.bincount(node, slope, inner + 1), np.bincount(node, curve, inner + 1)
        model.leaf[t] = rate * g / (h + ridge)
        total += model.leaf[t][node]
    return model


def train(documents: DataFrame, marks: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          mark_column: str = "quality", sample: int = SAMPLE) -> Trees:
    """Fit the trees to marked documents. ``marks`` has one row per id with 1 for good, else 0; rows
    without an id or a mark are ignored. At most ``sample`` marks are used, those with the
    smallest hash of their id. Without any mark every score is 0.5."""
    bound_arrow_batches(documents.sparkSession)
    marks = (marks.select(F.col(id_column).alias("_id"), F.col(mark_column).cast("int").alias("_mark"))
             .where("_id IS NOT NULL AND _mark IS NOT NULL").orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = (documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("_text"))
            .join(F.broadcast(marks), "_id").select("_id", "_mark", "_text"))  # at most ``sample`` short rows

    def described(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({
                "id": batch.column(0).cast(pa.string()), "mark": batch.column(1),
                "features": [row.tobytes() for row in statistics(batch.column(2))]})

    found = rows.mapInArrow(described, "id string, mark int, features binary").toArrow().sort_by("id")
    x = np.frombuffer(b"".join(found.column("features").to_pylist()), np.float32).reshape(-1, len(FEATURES))
    return boost(x, found.column("mark").to_numpy().astype(np.float64) == 1)


def quality_of(text: Column, model: Trees) -> Column:
    """The score of each text, from 0 to 1."""
    return F.arrow_udf(lambda texts: pa.array(model.score(statistics(texts))), "double")(text.cast("string"))


def score_quality(documents: DataFrame, model: Trees, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and score. Missing and empty texts are scored as texts without
    any word."""
    bound_arrow_batches(documents.sparkSession)
    return documents.select(F.col(id_column).alias("doc_id"), quality_of(F.col(text_column), model).alias("score"))
