"""Duplicate removal against brute force on small, awkward tables."""

from __future__ import annotations

import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import repeated_passages
from cardwatch.llm.exact_dedup import exact_duplicates
from cardwatch.llm.jaccard_join import near_duplicate_components
from cardwatch.llm.repeated_passages import remove_repeated_passages
from tests.llm.texts import SCHEMA, documents

FIRST = -(1 << 63)


def number(doc_id):
    return FIRST if doc_id is None else doc_id


def kept_by_hand(rows: list[tuple], length: int = 50) -> list[tuple]:
    first: dict[bytes, int] = {}
    texts = [(number(i), (t or "").encode()) for i, t, _ in rows]
    for i, t in texts:
        for p in range(len(t) - length + 1):
            first[t[p:p + length]] = min(i, first.get(t[p:p + length], i))
    out = []
    for i, t in texts:
        stays = np.ones(len(t), bool)
        for p in range(len(t) - length + 1):
            if first[t[p:p + length]] < i:
                stays[p:p + length] = False
        out.append((i, bytes(np.frombuffer(t, np.uint8)[stays])))
    return sorted(out)


@pytest.mark.parametrize("wide", [repeated_passages.WIDE, 1])
def test_repeated_passages_go_and_first_ones_stay(spark, wide):
    rows = documents()
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).repartition(3), wide=wide).collect()
    assert sorted((number(r.doc_id), bytes(r.kept)) for r in got) == kept_by_hand(rows)
    for r in got:
        assert len(r.kept) == r.n_bytes - sum(s.end - s.start for s in r.spans)


@pytest.mark.parametrize("wide", [repeated_passages.WIDE, 1])
def test_a_passage_that_a_document_repeats_goes_everywhere(spark, wide):
    r = np.random.default_rng(7)
    text = lambda n: bytes(r.integers(97, 123, n).astype(np.uint8)).decode()
    line = text(90)
    again = text(40) + line + text(40)  # the same surroundings each time
    rows = [(1, text(60) + line + text(60), 0), (2, again + text(80) + again + text(80) + again, 0), (3, text(30) + line, 0)]
    got = remove_repeated_passages(spark.createDataFrame(rows, SCHEMA).coalesce(1), wide=wide).collect()
    assert sorted((r.doc_id, bytes(r.kept)) for r in got) == kept_by_hand(rows)


def test_suffixes_are_sorted_with_many_ties():
    r = np.random.default_rng(0)
    text = b"".join(b"thonin " * r.integers(5, 12) + bytes(r.integers(97, 101, 3).astype(np.uint8)) for _ in range(20))
    data, starts = np.frombuffer(text, np.uint8), r.permutation(len(text) - 50)[:400]
    order = repeated_passages.sort_suffixes(data, starts, 50)
    windows = [text[s:s + 50] for s in starts[order]]
    assert windows == sorted(windows) and sorted(order) == list(range(400))


def groups_by_hand(rows: list[tuple], words: int, percent: int) -> list[tuple]:
    sets = []
    for _, text, _ in rows:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        full = [tuple(w[k:k + words]) for k in range(len(w) - words + 1)] or ([tuple(w)] if w else [])
        sets.append(set(full))
    parent = list(range(len(rows)))

    def root(k):
        while parent[k] != k:
            k = parent[k]
        return k

    for a in range(len(rows)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                parent[root(a)] = root(b)
    smallest = defaultdict(list)
    for k, (i, _, _) in enumerate(rows):
        smallest[root(k)].append(i)
    return [(i, len(s), min((x for x in smallest[root(k)] if x is not None), default=None))
            for k, ((i, _, _), s) in enumerate(zip(rows, sets))]


@pytest.mark.parametrize("words,percent", [(4, 85), (5, 80)])
def test_near_duplicates_lose_no_link(spark, words, percent):
    rows = documents(120, seed=4)
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA).repartition(3), words=words, percent=percent)
    assert sorted(map(tuple, got.collect()), key=str) == sorted(groups_by_hand(rows, words, percent), key=str)


def test_large_clusters_fall_into_parts_and_stay_together(spark, monkeypatch):
    from cardwatch.llm import jaccard_join
    r = random.Random(12)
    words = [f"w{k}" for k in range(300)]
    rows = []
    for cluster in range(3):  # near copies of one text, in chains: each differs in a word from some earlier one
        texts = [r.sample(words, 60)]
        for _ in range(70):
            text = r.choice(texts).copy()
            text[r.randrange(60)] = r.choice(words)
            texts.append(text)
        rows += [(len(rows) + k, " ".join(t), None) for k, t in enumerate(texts)]
    monkeypatch.setattr(jaccard_join, "GROUP_TOKENS", 300)
    got = near_duplicate_components(spark.createDataFrame(rows, SCHEMA).repartition(3))
    assert sorted(map(tuple, got.collect()), key=str) == sorted(groups_by_hand(rows, 5, 80), key=str)


def test_comparing_a_cluster_grows_with_its_size_only():
    import time

    from cardwatch.llm.jaccard_join import _Group, group_links
    random_tokens = np.random.default_rng(2).integers(1, 2**62, (20_000, 21)).astype(np.uint64)
    tokens = np.repeat(random_tokens[:1, :20], 20_000, axis=0)
    tokens[np.arange(20_000), np.arange(20_000) % 20] = random_tokens[:, 20]
    group = _Group([{"node": k, "label": k, "n_shingles": 20, "tokens": t.tobytes()} for k, t in enumerate(tokens)])
    start = time.process_time()
    assert len(group_links(group, group, 80)) == 19_999
    assert time.process_time() - start < 10  # all pairs would take minutes


@pytest.mark.parametrize("table_bytes", [64_000_000, 500])
def test_exact_duplicates_with_and_without_spilling(spark, table_bytes):
    rows = documents(seed=2)
    groups = defaultdict(list)
    for i, text, _ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), number(i)))
    want = sorted((i, min(g)[1], len(g)) for g in groups.values() for _, i in g)
    got = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(3), table_bytes=table_bytes).collect()
    assert sorted((number(r.doc_id), number(r.keep_id), r.group_size) for r in got) == want
    assert sum(r.kept for r in got) == len(groups)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    for operator in (remove_repeated_passages, near_duplicate_components, exact_duplicates):
        assert operator(empty).count() == 0
    assert near_duplicate_components(spark.range(3).select(
        F.col("id").alias("doc_id"), F.lit(None).cast("string").alias("text"))).where("component_id = doc_id").count() == 3


def test_only_windows_with_an_equal_are_sorted():
    from cardwatch.llm.repeated_passages import may_repeat
    from cardwatch.llm.text_arrays import PrefixHashes
    data = np.random.default_rng(5).integers(0, 256, 20_000).astype(np.uint8)
    data[15_000:15_200] = data[3_000:3_200]
    starts = np.arange(len(data) - 49)
    asked = set(may_repeat(PrefixHashes(data), starts, 50).tolist())
    assert asked >= {*range(3_000, 3_151), *range(15_000, 15_151)}
    assert len(asked) < 400
