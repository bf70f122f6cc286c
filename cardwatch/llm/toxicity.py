"""Toxicity scores by weak supervision.

Voters are simple patterns: a document has a certain word, or a word with a certain
beginning, which covers a lexicon's inflected forms. They are mined from marked documents.
A generative label model estimates how often each voter speaks in toxic and in clean
documents and how strongly voters repeat each other; the mark itself is one more voter, as
marks can be wrong. A linear classifier is trained on the model's posterior labels.

Only the mark of training rows is used; scores depend on the text alone. Training takes
at most ``sample`` marked rows, those with the smallest hash of their id.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwatch.llm.blocks import bound_arrow_batches
from cardwatch.llm.text_arrays import LOWER, PrefixHashes, flat_bytes, mix

SAMPLE = 20_000
VOTERS = 400
BEGINNINGS = (4, 5, 6, 7)
LETTER = np.zeros(256, dtype=bool)
LETTER[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True
CHUNK = 500_000
#: A text in which no voter speaks scores at most 0.05: without evidence it isn't toxic.
SILENT = float(np.log(0.05 / 0.95))


def patterns(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, with the number of their text.
    Words are runs of ASCII letters, digits and bytes of other letters; A-Z are lower-cased."""
    letter = LETTER[data]
    edge = np.zeros(len(data) + 1, bool)
    edge[bounds] = True
    before = np.concatenate([[False], letter[:-1]]) & ~edge[:-1]
    after = np.concatenate([letter[1:], [False]]) & ~edge[1:]
    start, end = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    if len(start) == 0:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    hashes = PrefixHashes(LOWER[data])
    text = np.searchsorted(bounds, start, side="right") - 1
    found, owner = [mix(hashes.of(start, end))], [text]
    for size in BEGINNINGS:
        long_ = end - start >= size
        found.append(mix(hashes.of(start[long_], start[long_] + size) + np.uint64(size)))
        owner.append(text[long_])
    return np.concatenate(found), np.concatenate(owner)


def hits(column: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of the wanted patterns (hashes, ascending) occur in which text, each pair once."""
    data, bounds = flat_bytes(column)
    maybe = np.zeros(1 << 16, bool)
    maybe[wanted >> np.uint64(48)] = True
    texts, which, first = [], [], 0
    while first < len(bounds) - 1 and len(wanted):
        last = max(first + 1, int(np.searchsorted(bounds, bounds[first] + CHUNK)))
        last = min(last, len(bounds) - 1)
        found, owner = patterns(data[bounds[first]:bounds[last]], bounds[first:last + 1] - bounds[first])
        near = maybe[found >> np.uint64(48)]
        found, owner = found[near], owner[near]
        at = np.minimum(np.searchsorted(wanted, found), len(wanted) - 1)
        same = wanted[at] == found
        pair = np.unique(owner[same] * len(wanted) + at[same])
        texts.append(pair // len(wanted) + first)
        which.append(pair % len(wanted))
        first = last
    none = [np.zeros(0, np.int64)]
    return np.concatenate(texts or none), np.concatenate(which or none)


def label_model(votes: np.ndarray, mark: np.ndarray, rounds: int = 100) -> np.ndarray:
    """Posterior probability that a row is toxic, from binary votes [rows, voters].

    Expectation maximisation estimates the class of each row together with how often every
    voter speaks in toxic and in clean rows, so both speech and silence are evidence. Voters that
    repeat each other share their evidence: each is divided by the sum of its correlations,
    measured within the classes, as good voters agree across them by being right. ``mark`` is one
    more voter, expected to be right on 95 of 100 rows until the votes say otherwise.
    """
    votes, mark = votes.astype(np.float64), np.asarray(mark, np.float64)
    overall = votes.mean(axis=0)
    posterior = np.where(mark == 1, 0.95, 0.05)
    for _ in range(rounds):
        speaks, marked, together = [], [], 0
        for share, expected in ((1 - posterior, 0.05), (posterior, 0.95)):
            rate = (share @ votes + overall) / (share.sum() + 1)
            rest = (votes - rate) * np.sqrt(share)[:, None]
            together = together + rest.T @ rest
            speaks.append(np.clip(rate, 1e-4, 1 - 1e-4))
            marked.append((share @ mark + 20 * expected) / (share.sum() + 20))
        spread = np.sqrt(np.diag(together)) + 1e-9
        repeated = together / spread[:, None] / spread
        np.fill_diagonal(repeated, 1)
        weight = 1 / np.where(repeated > 0.1, repeated, 0).sum(axis=1)
        speech, silence = np.log(speaks[1] / speaks[0]), np.log((1 - speaks[1]) / (1 - speaks[0]))
        prior = (posterior.sum() + 1) / (len(votes) + 2)
        evidence = (np.log(prior / (1 - prior)) + votes @ (weight * (speech - silence)) + weight @ silence
                    + np.where(mark == 1, np.log(marked[1] / marked[0]), np.log((1 - marked[1]) / (1 - marked[0]))))
        new = 1 / (1 + np.exp(-np.clip(evidence, -30, 30)))
        if np.abs(new - posterior).max() < 1e-4:
            return new
        posterior = new
    return posterior


def linear_classifier(x: np.ndarray, target: np.ndarray, ridge: float = 0.5, steps: int = 25) -> np.ndarray:
    """Logistic regression on soft targets by Newton steps; the last weight is the intercept."""
    x = np.column_stack([x, np.ones(len(x))]).astype(np.float64)
    weights, penalty = np.zeros(x.shape[1]), np.full(x.shape[1], ridge)
    penalty[-1] = 1e-3
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        slope = x.T @ (p - target) + penalty * weights
        curve = (x * np.maximum(p * (1 - p), 1e-6)[:, None]).T @ x + np.diag(penalty)
        step = np.linalg.solve(curve, slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return weights


@dataclass
class ToxicityModel:
    voters: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, column: pa.Array) -> np.ndarray:
        text, which = hits(column, self.voters)
        total = np.bincount(text, self.weights[which], len(column)) + self.intercept
        return 1 / (1 + np.exp(-np.clip(total, -30, 30)))


def train(documents: DataFrame, marks: DataFrame, id_column: str = "doc_id", text_column: str = "text",
          mark_column: str = "toxic", sample: int = SAMPLE) -> ToxicityModel:
    """Fit the model to marked documents. ``marks`` has one row per id with 1 for toxic, else 0;
    rows without a mark are ignored. Without toxic examples every score is near 0."""
    bound_arrow_batches(documents.sparkSession)
    marks = (marks.select(F.col(id_column).alias("_id"), F.col(mark_column).cast("int").alias("_mark"))
             .where("_id IS NOT NULL AND _mark IS NOT NULL").orderBy(F.xxhash64("_id"), "_id").limit(sample))
    rows = (documents.select(F.col(id_column).alias("_id"), F.col(text_column).cast("string").alias("text"))
            .join(F.broadcast(marks), "_id").select("_mark", "text"))  # at most ``sample`` short rows

    def common(batches):
        """Patterns of toxic texts with the number of texts that have them, by task."""
        known = np.zeros(0, np.uint64)
        counts = np.zeros(0, np.int64)
        for batch in batches:
            data, bounds = flat_bytes(batch.column(1))
            found, owner = patterns(data, bounds)
            order = np.lexsort((found, owner))
            found, owner = found[order], owner[order]
            fresh = np.ones(len(found), bool)
            fresh[1:] = (found[1:] != found[:-1]) | (owner[1:] != owner[:-1])
            merged, of = np.unique(np.concatenate([known, found[fresh]]), return_inverse=True)
            counts = np.bincount(of, np.concatenate([counts, np.ones(fresh.sum())]), len(merged)).astype(np.int64)
            known = merged
        yield pa.RecordBatch.from_pydict({"pattern": known.view(np.int64), "n": counts})

    frequent = (rows.where("_mark = 1").mapInArrow(common, "pattern long, n long")
                .groupBy("pattern").agg(F.sum("n").alias("n")).where("n >= 4")
                .orderBy(F.desc("n"), "pattern").limit(50_000).toPandas())
    wanted = np.sort(frequent["pattern"].to_numpy(np.int64).view(np.uint64))

    def votes(batches):
        for batch in batches:
            text, which = hits(batch.column(1), wanted)
            cuts = np.searchsorted(text, np.arange(batch.num_rows + 1))
            yield pa.RecordBatch.from_pydict({
                "mark": batch.column(0), "votes": [which[a:b].astype("<u2").tobytes() for a, b in zip(cuts, cuts[1:])]})

    found = rows.mapInArrow(votes, "mark int, votes binary").toArrow()
    mark = found.column("mark").to_numpy().astype(np.int64)
    spoken = [np.frombuffer(v, "<u2") for v in found.column("votes").to_pylist()]
    toxic = np.bincount(np.concatenate([v for v, m in zip(spoken, mark) if m == 1] or [np.zeros(0, int)]).astype(int),
                        minlength=len(wanted))
    clean = np.bincount(np.concatenate([v for v, m in zip(spoken, mark) if m != 1] or [np.zeros(0, int)]).astype(int),
                        minlength=len(wanted))
    n_toxic, n_clean = max(int((mark == 1).sum()), 1), max(int((mark != 1).sum()), 1)
    # log likelihood of so many toxic rows against the share of toxic rows; more than chance
    # would give the best of all patterns
    share, base = (toxic + 1e-9) / (toxic + clean + 2e-9), n_toxic / (n_toxic + n_clean)
    gain = toxic * np.log(share / base) + clean * np.log((1 - share).clip(1e-12) / (1 - base))
    gain = np.where((share > 2 * base) & (gain > np.log(len(wanted) + 1)), gain, 0)
    best = np.sort(np.argsort(-gain, kind="stable")[:VOTERS])
    best = best[gain[best] > 0]
    column = np.full(len(wanted) + 1, -1)
    column[best] = np.arange(len(best))
    x = np.zeros((len(mark), len(best)), np.float32)
    for k, v in enumerate(spoken):
        c = column[v]
        x[k, c[c >= 0]] = 1
    posterior = label_model(x, mark == 1) if len(mark) else None
    weights = linear_classifier(x, posterior) if len(mark) else np.array([-5.0])
    return ToxicityModel(wanted[best], weights[:-1], min(float(weights[-1]), SILENT))


def toxicity_of(text: Column, model: ToxicityModel) -> Column:
    """The score of each text, from 0 to 1."""
    return F.arrow_udf(lambda texts: pa.array(model.score(texts)), "double")(text.cast("string"))


def score_toxicity(documents: DataFrame, model: ToxicityModel, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """One row per document: doc_id and score. Missing and empty texts get the score of a text
    in which no voter speaks."""
    bound_arrow_batches(documents.sparkSession)
    return documents.select(F.col(id_column).alias("doc_id"), toxicity_of(F.col(text_column), model).alias("score"))
