"""Text quality against held-out marks, and token alignment against a plain comparison of all tokens."""

from __future__ import annotations

import hashlib
import os
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers
from pyspark.sql import functions as F

from cardwatch.llm import packing, text_quality, token_alignment
from cardwatch.llm.corpus_jobs import aligned_tokens, quality_scores
from tests.conftest import folder
from tests.llm.texts import SCHEMA, documents

BYTE_LEVEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")
PIECES = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def test_quality_tells_held_out_marks_apart(spark):
    data_dir = folder("sf0.1")
    marks = spark.read.parquet(f"{data_dir}/labels.parquet").where("quality IS NOT NULL")
    rows = quality_scores(spark, data_dir).where("held_out").join(marks, "doc_id").collect()
    bad = [r.predicted for r in rows if r.quality == 0]
    good = [r.predicted for r in rows if r.quality == 1]
    assert len(bad) > 50 and sum(bad) / len(bad) < 0.1 and sum(good) / len(good) > 0.98


def test_statistics_do_not_depend_on_how_a_text_is_cut(monkeypatch):
    texts = pa.array([t for _, t, _ in documents(80, 4)])
    whole = text_quality.statistics(texts)
    monkeypatch.setattr(text_quality, "PIECE_BYTES", 300)
    cut = text_quality.statistics(texts)
    same = [text_quality.FEATURES.index(n) for n in text_quality.FEATURES if n not in ("repeated_words", "doubled_words")]
    short = np.array([len((t or "").encode()) <= 300 for t in texts.to_pylist()])
    assert np.array_equal(whole[short], cut[short])
    spaced = np.array(["a" * 301 not in (t or "") for t in texts.to_pylist()])  # a word without a gap is cut itself
    assert np.allclose(whole[spaced][:, same], cut[spaced][:, same], rtol=1e-5)


def test_trees_walk_as_they_were_grown():
    r = np.random.default_rng(5)
    x = r.normal(size=(600, 3)).astype(np.float32)
    mark = (x[:, 0] > 0.3) ^ (x[:, 1] > -0.2)
    model = text_quality.boost(x, mark, trees=30, depth=3)
    assert ((model.score(x, rows=7) > 0.5) == mark).mean() > 0.95

    def one(row):
        total = model.base
        for f, cut, leaf in zip(model.feature, model.threshold, model.leaf):
            node = 0
            while node < len(f):
                node = 2 * node + 1 + (row[f[node]] > cut[node])
            total += leaf[node - len(f)]
        return 1 / (1 + np.exp(-total))
    assert np.allclose(model.score(x[:50]), [one(row) for row in x[:50]])


def test_quality_of_odd_rows(spark):
    table = spark.createDataFrame(documents(40), SCHEMA)
    marks = spark.createDataFrame([(0, 1), (3, 0), (6, 1), (9, None), (None, 1)], "doc_id long, quality int")
    model = text_quality.train(table, marks)
    rows = text_quality.score_quality(table, model).collect()
    assert len(rows) == table.count() and all(0 <= r.score <= 1 for r in rows)
    empty = text_quality.train(table, marks.limit(0))
    assert {r.score for r in text_quality.score_quality(table, empty).collect()} == {0.5}
    assert text_quality.score_quality(table.limit(0), model).count() == 0


def expected_alignment(texts):
    """Every pair of tokens of a text compared with every other."""
    decode = {}
    printed = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    decode |= {chr(b): b for b in printed}
    decode |= {chr(0x100 + k): b for k, b in enumerate(b for b in range(256) if b not in printed)}
    slow, model = tokenizers.Tokenizer.from_file(BYTE_LEVEL), sentencepiece.SentencePieceProcessor(model_file=PIECES)
    slow.encode_special_tokens = True
    rows, counts = [], Counter()
    for text in texts:
        if not text:
            rows.append(None)
            continue
        found = slow.encode(" " + text, add_special_tokens=False)
        a = [(i, len(bytes(decode[c] for c in t))) for i, t in zip(found.ids, found.tokens)]
        b, joined = [], b""
        for i in model.encode(text):
            piece = model.id_to_piece(i)
            raw = bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
            b.append((i, len(raw)))
            joined += raw
        if joined != b" " + text.encode():
            rows.append(None)
            continue
        spans = []
        for side in (a, b):
            at, out = 0, []
            for i, n in side:
                out.append((i, at, at + n))
                at += n
            spans.append(out)
        links = [(x[0], y[0]) for x in spans[0] for y in spans[1] if x[1] < y[2] and y[1] < x[2]]
        ends = sorted({x[2] for x in spans[0]} & {y[2] for y in spans[1]})
        groups = [[",".join(str(i) for i, _, e in side if lo < e <= hi) for side in spans] for lo, hi in zip([0, *ends], ends)]
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, ";".join("|".join(g) for g in groups)))
    best = {}
    for (_, b), n in counts.items():
        best[b] = max(best.get(b, 0), n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(counts[p] == best[p[1]] for p in r[3]), sum(counts[p] for p in r[3]), r[4]) for r in rows]


def test_long_texts_are_aligned_in_parts(monkeypatch):
    texts = [t for _, t, _ in documents(60, 8) if t] + ["it's 12 o'clock , isn't it ? " * 9, "word  gap  " * 20]
    aligner = token_alignment.Aligner(BYTE_LEVEL, PIECES)
    whole = [token_alignment._joined(aligner.align([t])) for t in texts]
    monkeypatch.setattr(token_alignment, "PART", 40)
    parts = [token_alignment.parts_of(t) for t in texts]
    assert max(map(len, parts)) > 5
    assert [token_alignment._joined(aligner.align(p)) for p in parts] == whole


@pytest.mark.parametrize("block", [1_000_000, 50])
def test_alignment_equals_comparing_all_tokens(spark, monkeypatch, block):
    monkeypatch.setattr(token_alignment, "BLOCK_PAIRS", block)
    r = random.Random(2)
    texts = [t for _, t, _ in documents(30)] + [
        "plain <|endoftext|> and <s> here", " two  gaps   and more ", "tabs\tand\r\nlines\n\n", "a▁b", "漢字 and \U0001f600!",
        "The same <0x41> words, the same words. " * 5] + ["".join(r.choices("ab é'.0\n", k=60)) for _ in range(20)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    rows = token_alignment.with_link_counts(token_alignment.align_tokens(table, BYTE_LEVEL, PIECES)).orderBy("doc_id").collect()
    got = [(x.n_a, x.n_b, x.n_groups, x.n_links, x.n_best, x.count_sum, x.groups) for x in rows]
    assert got == expected_alignment(texts)


def test_alignment_digests_and_empty_tables(spark, tmp_path):
    texts = ["some words here", None, ""]
    spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    rows = {r.doc_id: r for r in aligned_tokens(spark, str(tmp_path)).collect()}
    want = expected_alignment(texts)[0]
    assert rows[0].groups_sha256 == hashlib.sha256(want[-1].encode()).hexdigest()
    assert rows[1].groups_sha256 == rows[2].groups_sha256 == "" and rows[1].n_a == rows[2].count_sum == 0
    none = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.with_link_counts(token_alignment.align_tokens(none, BYTE_LEVEL, PIECES)).count() == 0


def test_very_long_gaps_are_encoded_and_packed(spark):
    encode, _ = packing.byte_level_encoder(BYTE_LEVEL, added_tokens=True)
    slow = tokenizers.Tokenizer.from_file(BYTE_LEVEL)
    texts = ["start" + " " * 2_000_000 + "end", "x" + "\n" * 2_000_000, "a" + " " * 49_999 + "b"]
    for text in texts:
        assert encode(text).tolist() == slow.encode(text, add_special_tokens=False).ids
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    sizes = packing.pack_sequences(table, BYTE_LEVEL).groupBy("doc_id").agg(F.sum("length").alias("n")).collect()
    assert {r.doc_id: r.n for r in sizes} == {k: len(encode(t)) + 1 for k, t in enumerate(texts)}
