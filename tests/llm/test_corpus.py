"""Sharding, archives, filters, personal data, packing and the pipeline."""

from __future__ import annotations

import os
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from cardwatch.llm import decontamination, packing, personal_data, resharding, toxicity, url_reputation, warc
from cardwatch.llm.decontamination import find_leaks, without_leaks
from tests.llm.texts import SCHEMA, documents

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def test_resharding_moves_little_and_keeps_every_row(spark, tmp_path):
    rows = documents(300)
    path = str(tmp_path / "table")
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(path)
    got, report = resharding.reshard(spark, path, 4)
    back = got.collect()
    assert sorted(map(str, ((r.doc_id, r.text, r.component) for r in back))) == sorted(map(str, rows))
    sizes = [sum(len((r.text or "").encode()) + 1 for r in back if r.shard == k) for k in range(4)]
    assert max(sizes) - min(sizes) < 0.01 * sum(sizes)
    for k in range(4):
        slots = sorted(r.slot for r in back if r.shard == k)
        assert slots == list(range(len(slots)))
    # the four shards laid out before need no move; a fifth one only takes rows
    laid = got.inputFiles()[0].removeprefix("file:").rsplit("/shard=", 1)[0]
    same, again = resharding.reshard(spark, laid, [float(s) for s in sizes])
    assert again["moved_bytes"] <= 0.01 * sum(sizes) and same.count() == len(rows)
    _, grown = resharding.reshard(spark, laid, 5)
    assert grown["moved_bytes"] < 0.25 * sum(sizes)


def test_flow_costs_no_more_than_any_other_plan():
    cost = [[4, 1, 3], [2, 5, 1]]
    flow = resharding.min_cost_flow([5, 4], [3, 4, 2], cost)
    best = min(4 * a + b + 3 * (5 - a - b) + 2 * (3 - a) + 5 * (4 - b) + (2 - 5 + a + b)
               for a in range(4) for b in range(5) if 3 <= a + b <= 5)
    assert (flow * cost).sum() == best and flow.sum(axis=1).tolist() == [5, 4]


def test_flows_with_many_files_are_as_cheap_as_the_best():
    r = np.random.default_rng(7)
    for _ in range(30):
        supply = r.integers(0, 20, r.integers(1, 9))
        cost = r.integers(0, 4, (3, 4))[r.integers(0, 3, len(supply))]
        share = r.multinomial(supply.sum(), np.ones(4) / 4)
        flow = resharding.cheapest_flow(supply, share, cost)
        assert flow.sum(axis=1).tolist() == supply.tolist() and flow.sum(axis=0).tolist() == share.tolist()
        assert (flow * cost).sum() == (resharding.min_cost_flow(supply.tolist(), share.tolist(), cost) * cost).sum()
    many = np.full(100_000, 1000)
    flow = resharding.cheapest_flow(many, np.full(8, many.sum() // 8), np.arange(100_000)[:, None] != np.arange(8))
    assert flow.sum() == many.sum() and (flow[np.arange(8), np.arange(8)] == 1000).all()


def test_resharding_with_clashing_names_and_an_empty_table(spark, tmp_path):
    names = ["text", "_row", "first_slot", "_file", "_block", "shard", "own", "a.b"]
    rows = [tuple(f"{n} {k}" for n in names) for k in range(40)]
    schema = ", ".join(f"`{n}` string" for n in names)
    spark.createDataFrame(rows, schema).repartition(3).write.parquet(str(tmp_path / "t"))
    got, _ = resharding.reshard(spark, str(tmp_path / "t"), 3)
    kept = [n for n in names if n != "shard"]
    assert sorted(tuple(r[n] for n in kept) for r in got.collect()) == sorted(tuple(r[k] for k, n in enumerate(names) if n != "shard") for r in rows)
    spark.createDataFrame([], schema).write.parquet(str(tmp_path / "none"))
    assert resharding.reshard(spark, str(tmp_path / "none"), 3)[0].count() == 0


def test_leaks_are_found_when_edited_and_clean_texts_stay(spark):
    r = np.random.default_rng(3)
    words = ["".join(r.choice(list("abcdefgh"), r.integers(3, 8))) for _ in range(3000)]
    text = lambda n: list(r.choice(words, n))
    items = [text(30) for _ in range(20)]
    edited = items[3].copy()
    edited[10:12] = text(3)
    docs = [(1, " ".join(text(50) + items[0] + text(40)), 0), (2, " ".join(text(20) + edited), 0),
            (3, " ".join(text(300)), 0), (4, None, 0), (5, "", 0), (None, " ".join(items[7]), 0)]
    table = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(items)] + [(99, None)], "item_id long, text string")
    found = {(x.doc_id, x.item_id): x for x in find_leaks(table, benchmark).collect()}
    assert set(found) == {(1, 0), (2, 3), (None, 7)}
    assert found[1, 0].score == 1 and (found[1, 0].start, found[1, 0].end) == (50, 80) and found[2, 3].score < 1
    assert sorted(x.doc_id for x in without_leaks(table, benchmark).collect()) == [3, 4, 5]


def test_items_that_share_their_words_are_found_too(spark, monkeypatch):
    r = np.random.default_rng(8)
    text = lambda n: ["".join(r.choice(list("abcdefgh"), 6)) for _ in range(n)]
    often, form = text(20), text(12)
    items = [(k, " ".join(often)) for k in range(5)]  # one question in five splits
    items += [(10 + k, " ".join(form[:6] + text(1) + form[6:])) for k in range(4)]  # a form with one word to fill in
    docs = [(1, " ".join(text(30) + often + text(30)), 0), (2, " ".join(text(9)) + " " + items[7][1], 0),
            (3, " ".join(text(50) + form[:5] + text(50)), 0)]
    table = spark.createDataFrame(docs, SCHEMA)
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {(x.doc_id, x.item_id): x.score for x in find_leaks(table, benchmark).collect()}
    assert set(found) == {(1, k) for k in range(5)} | {(2, 10 + k) for k in range(4)}
    assert [k for k, score in found.items() if score == 1] == [k for k in found if k[0] == 1 or k == (2, 12)]
    assert [x.doc_id for x in without_leaks(table, benchmark).collect()] == [3]
    # work in small portions finds the same
    monkeypatch.setattr(decontamination, "HITS", 5)
    index = decontamination.Items([k for k, _ in items], pa.array([t for _, t in items]), 4)
    rows = index.rows(pa.array([d for d, *_ in docs]), pa.array([t for _, t, _ in docs]), 0.5)
    assert {(d, k): score for d, k, score, *_ in rows} == found


def test_urls_follow_rules_then_reputation(spark):
    rules = {"com/": "allow", "bad.com/en/": "block", "www.bad.com/en/": "allow"}
    urls = ["http://x.com/a", "https://BAD.com/en/1?q", "http://www.bad.com/en/#a", "http://notbad.com/en/", None, "nourl",
            "http://far.org/en/x", *[f"http://h.bad.com/en/{k}" for k in range(40)]]
    rows = url_reputation.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), rules)
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in rows.collect()}
    assert got[1] == ("bad.com", "/en/1", "bad.com/en/", "block") and got[2][2:] == ("www.bad.com/en/", "allow")
    assert got[3][2:] == ("com/", "allow") and got[4] == got[5] and got[4][:3] == ("", "", None) and got[6][2] is None
    hosts = spark.createDataFrame([("a.x.net", 50, 50), ("b.x.net", 0, 0), ("c.y.org", 50, 0), ("d.y.org", 1, 1)],
                                  "host string, n long, bad long")
    rate = {r.host: r.rate for r in url_reputation.host_reputation(hosts).collect()}
    assert rate["a.x.net"] > rate["b.x.net"] > 0.5 > rate["d.y.org"] > rate["c.y.org"]
    # sites under a suffix of two labels are unrelated: a new host follows its own site
    hosts = spark.createDataFrame([("a.x.co.uk", 50, 50), ("new.x.co.uk", 0, 0), ("a.y.co.uk", 50, 0), ("new.y.co.uk", 0, 0)],
                                  "host string, n long, bad long")
    rate = {r.host: r.rate for r in url_reputation.host_reputation(hosts).collect()}
    assert rate["new.x.co.uk"] > 0.5 > rate["new.y.co.uk"]


def test_archives_read_back_as_written(spark):
    body = "<p>" + "long enough to be stored once " * 60
    pages = [(k, f"http://a.example/{k}?x=ü y\n", f"<html>{k} " + "some text " * (k % 50)) for k in range(200)]
    pages += [(900, "http://a.example/a%20b%2Fc?q=%0D\"x\"", "escapes stay")]
    pages += [(500, None, body), (501, "http://b", body), (None, "http://c", body), (502, "http://d", None), (503, "", "")]
    table = spark.createDataFrame(pages, "page_id long, url string, html string").repartition(3)
    got = {r.page_id: r for r in warc.archive_pages(table).collect()}
    assert len(got) == len(pages)
    for page, url, html in pages:
        r = got[page]
        if html == body and page != 501:
            assert (r.record_type, r.refers_to, r.payload, r.payload_bytes) == ("revisit", 501, None, len(body))
        else:
            assert (r.record_type, bytes(r.payload).decode(), r.url) == ("response", html or "", url)
    assert warc.archive_pages(table.limit(0)).count() == 0


def test_archives_of_failed_tries_are_not_read(spark, tmp_path):
    table = spark.createDataFrame([(k, "http://a", f"page {k}") for k in range(30)], "page_id long, url string, html string")
    first = warc.write_archives(table.repartition(3), str(tmp_path))
    again = warc.write_archives(table.orderBy(F.desc("page_id")), str(tmp_path))  # the same pages in another order
    for listed in (first, again):
        assert sorted(r.page_id for r in warc.read_archives(listed, str(tmp_path)).collect()) == list(range(30))


def test_personal_data_patterns_and_field():
    # all addresses and numbers are invented
    text = "mail a.b@c-d.example or .@x.y, 10.0.0.255 not 1.2.3.256; 4111 1111-1111 1111 and +1 (017) 555-7713."
    found = [(personal_data.KINDS[k], text[a:b]) for k, a, b in personal_data.exact_spans(text)]
    assert found == [("email", "a.b@c-d.example"), ("email", ".@x.y"), ("ip", "10.0.0.255"),
                     ("card", "4111 1111-1111 1111"), ("phone", "+1 (017) 555-7713")]
    field = personal_data.train_field()
    texts = ['so token = "77aa8b9c0d1e2f3041a5b6c7d8e9f0a1b8c9d0e1" it is', "in 2019 we sold 14 chairs", None, "", "+" * 5000,
             "9" * 5000, "@" * 5000]
    spans = personal_data.find_personal_data(texts, field)
    assert [personal_data.KINDS[k] for k, *_ in spans[0]] == ["secret"]
    assert spans[1:5] == [[], [], [], []]


def test_personal_data_model_on_patterns_it_has_not_seen():
    patterns = [p for p in personal_data.PATTERNS.split("\n") if p]
    hits = {kind: [0, 0, 0] for kind in personal_data.LABELS[1:]}  # found rightly, found, there
    for part in range(4):
        lines = [personal_data.labelled_lines("\n".join(p for k, p in enumerate(patterns) if (k % 4 == part) == held), 3, seed=part + 5)
                 for held in (False, True)]
        field = personal_data.train_field(lines[0])
        for line in lines[1]:
            text, marks = personal_data.unmarked(line)
            found = personal_data.find_personal_data([text], field)[0]
            for number, start, end, _ in found:
                kind = personal_data.KINDS[number]
                hits[kind][1] += 1
                hits[kind][0] += any(personal_data.LABELS[k] == kind and a < end and start < b for a, b, k in marks)
            for *_, k in marks:
                hits[personal_data.LABELS[k]][2] += 1
    right, found, there = map(sum, zip(*hits.values()))
    assert right / found > 0.8 and right / there > 0.8, hits


@pytest.mark.skipif(not os.path.exists(VOCABULARY), reason="no vocabulary file")
def test_packing_is_a_round_trip_with_little_padding(spark):
    from tokenizers import Tokenizer
    tokenizer = Tokenizer.from_file(VOCABULARY)
    rows = [r for r in documents(200) if r[0] is not None]
    rows = list({r[0]: r for r in rows}.values())
    # made-up texts that hold the vocabulary's added token
    rows += [(20_000 + k, t, 0) for k, t in enumerate(
        ["a<|endoftext|>b", "<|endoftext|>", "one  <|endoftext|>  two\n<|endoftext|><|endoftext|> <|endoftext", "é<|ENDOFTEXT|>"])]
    pieces = packing.pack_sequences(spark.createDataFrame(rows, SCHEMA).repartition(2), VOCABULARY, window=256).collect()
    for doc, text, _ in rows:
        mine = sorted((p for p in pieces if p.doc_id == doc), key=lambda p: p.start)
        ids = np.frombuffer(b"".join(p.ids for p in mine), "<u4").tolist()
        assert ids == tokenizer.encode(text or "", add_special_tokens=False).ids + [0]
    sequences: dict = {}
    for p in sorted(pieces, key=lambda p: p.offset):
        assert p.offset == sequences.get(p.sequence_id, 0)
        sequences[p.sequence_id] = p.offset + p.length
    assert max(sequences.values()) <= 256 and sum(n < 256 for n in sequences.values()) <= 2


def test_subset_sum_fills_best():
    counts = [0] * 101
    for n in (60, 35, 35, 22, 9):
        counts[n] += 1
    assert sorted(packing.fill(counts, 100)) == [9, 22, 60] or sum(packing.fill(counts, 100)) == 95
    assert packing.fill([0] * 101, 100) == []


@pytest.mark.parametrize("share", [0.5, 0.1])
def test_label_model_corrects_wrong_marks(share):
    r = np.random.default_rng(4)
    truth = r.random(4000) < share
    votes = r.random((4000, 12)) < np.where(truth, 0.6, 0.1)[:, None]
    marks = truth ^ (r.random(4000) < 0.05)
    wrong = (marks != truth).sum()
    assert ((toxicity.label_model(votes, marks) > 0.5) != truth).sum() < wrong / 4
    # one voter's copies count once: a voter that is often wrong doesn't win by being repeated
    weak = r.random(4000) < np.where(truth, 0.6, 0.4)
    copies = np.column_stack([votes, *[weak] * 30])
    assert ((toxicity.label_model(copies, marks) > 0.5) != truth).sum() < wrong / 4


def test_toxicity_on_held_out_texts(spark):
    # an invented lexicon: toxic texts have a word that begins with "grobu"
    r = np.random.default_rng(5)
    words = ["".join(r.choice(list("abcdefgh"), 6)) for _ in range(500)]
    rows = []
    for k in range(900):
        w = list(r.choice(words, 60))
        if k % 8 == 0:
            w[r.integers(60)] = "Grobu" + "".join(r.choice(list("xyz"), 3))
        rows.append((k, " ".join(w), int(k % 8 == 0)))
    table = spark.createDataFrame(rows + [(5000, None, None), (5001, "", None)], SCHEMA)
    marks = table.where("doc_id < 600").select("doc_id", F.col("component").alias("toxic"))
    scores = {x.doc_id: x.score for x in toxicity.score_toxicity(table, toxicity.train(table, marks)).collect()}
    assert all((scores[k] >= 0.3) == bool(toxic) for k, _, toxic in rows[600:]) and scores[5000] == scores[5001] < 0.3


def test_pipeline_on_an_awkward_table(spark, tmp_path):
    pipeline = pytest.importorskip("corpus_pipeline")
    rows = documents(150)
    folder = str(tmp_path)
    clashing = {name: F.lit(name) for name in ("_id", "_row", "row", "_group", "_own", "_text", "_number", "_digest")}
    spark.createDataFrame(rows, SCHEMA).withColumns(clashing).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(0, 0), (3, 1)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    leak = next(t for _, t, _ in rows if t and len(re.findall(r"\S+", t)) > 60)
    spark.createDataFrame([(1, leak[:200])], "item_id long, text string").write.parquet(f"{folder}/benchmark.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns, name
        assert {tuple(r) for r in kept.select(*clashing).distinct().collect()} == {tuple(clashing)}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    packed = {r.doc_id for r in pipeline.run(spark, folder).select("doc_id").collect()}
    assert packed and packed <= {i for i, _, _ in rows}


def test_near_copies_go_without_other_rows_of_their_id(spark):
    pipeline = pytest.importorskip("corpus_pipeline")
    r = np.random.default_rng(9)
    one, two, three = (" ".join("".join(r.choice(list("abcdefgh"), 6)) for _ in range(60)) for _ in range(3))
    rows = [(1, one, 0), (5, one + " more", 1), (5, two, 2), (6, two + " more", 3), (7, three, 4), (7, three + " more", 5),
            (None, one + " again", 6)]
    kept = sorted(x.component for x in pipeline.drop_near_copies(spark, spark.createDataFrame(rows, SCHEMA), "").collect())
    assert kept in ([0, 2, 4, 6], [0, 2, 5, 6])


def test_personal_data_job_counts_and_lists_spans(spark, tmp_path):
    from cardwatch.llm.corpus_jobs import personal_data_spans
    # all addresses are invented
    rows = [(1, "a@b.example and 10.0.0.1 or c@d.example"), (2, None)]
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in personal_data_spans(spark, str(tmp_path)).collect()}
    assert (got[1].n_email, got[1].n_ip, got[1].n_card, got[1].n_phone) == (2, 1, 0, 0)
    assert got[1].spans == "email:0:11,email:28:39,ip:16:24" and got[2].spans == ""
