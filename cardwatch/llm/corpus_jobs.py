"""Ready-to-run corpus jobs of (spark, data_dir): each applies one operator to a whole table
and returns a digest of its result, so that two runs can be compared."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.llm.decontamination import find_leaks
from cardwatch.llm.exact_dedup import exact_duplicates
from cardwatch.llm.jaccard_join import near_duplicate_components
from cardwatch.llm.packing import pack_sequences
from cardwatch.llm.personal_data import KINDS, personal_data
from cardwatch.llm.repeated_passages import remove_repeated_passages
from cardwatch.llm.resharding import reshard
from cardwatch.llm import text_quality
from cardwatch.llm.token_alignment import align_tokens, with_link_counts
from cardwatch.llm.toxicity import score_toxicity, train
from cardwatch.llm.url_reputation import judge_urls
from cardwatch.llm.warc import archive_pages

#: Listed hosts and path beginnings; the longest that fits decides.
URL_RULES = {"com/": "allow", "example.com/en/": "block", "www.example.com/en/": "allow",
             "net/es/": "block", "net/fr/": "block"}
TOXIC_FROM = 0.3
GOOD_FROM = 0.3


def vocabulary_file(name: str = "byte_bpe_50k.json") -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def even_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents resharded into eight shards of near equal bytes, read back from their files."""
    rows, _ = reshard(spark, f"{data_dir}/documents.parquet", 8)
    return rows.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def repeated_passage_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of each document once passages of 50 bytes that an earlier one holds are gone."""
    return remove_repeated_passages(documents(spark, data_dir)).select(
        "doc_id", "n_bytes", (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with its group of near duplicates: 85 % of four-word shingles in common."""
    return near_duplicate_components(documents(spark, data_dir), words=4, percent=85)


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document with the one that stays of all with its text, white space aside."""
    return exact_duplicates(documents(spark, data_dir)).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item, the score and the words it spans."""
    return find_leaks(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each page allowed or blocked by the listed rules or else by its host's reputation."""
    return judge_urls(spark.read.parquet(f"{data_dir}/pages.parquet"), URL_RULES)


def page_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages written to web archives and read back; sizes and digests come from the payloads
    read, for revisits from the record."""
    rows = archive_pages(spark.read.parquet(f"{data_dir}/pages.parquet"))
    return rows.select(
        "page_id", F.coalesce(F.length("payload").cast("long"), "payload_bytes").alias("payload_bytes"),
        F.coalesce(F.sha1("payload"), "payload_digest").alias("payload_digest"), "record_type", "refers_to")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per document the number of exact findings of each kind, a digest of them, and all spans."""
    rows = personal_data(documents(spark, data_dir))

    def text(spans: Column) -> Column:
        return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(
            ":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))))

    exact = F.filter("spans", lambda s: s["exact"])
    found = F.transform(exact, lambda s: s["kind"])
    counts = [F.size(F.array_remove(found, k)) for k in KINDS[:4]]
    counts = [(F.size(found) - n).cast("long").alias(f"n_{k}") for k, n in zip(KINDS[:4], counts)]
    return rows.select("doc_id", *counts, F.sha2(text(exact), 256).alias("base_sha256"), text(F.col("spans")).alias("spans"))


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 1024 tokens: where each piece went."""
    pieces = pack_sequences(documents(spark, data_dir), vocabulary_file())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def held_out(doc_id: str = "doc_id") -> Column:
    """A quarter of all documents, by id, whose marks are never used for training."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % 4 == 2


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity by a model trained on the marks of three quarters."""
    texts = documents(spark, data_dir)
    model = train(texts, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return score_toxicity(texts, model).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's quality by trees trained on the marks of four fifths, chosen by id."""
    texts, marks = documents(spark, data_dir), spark.read.parquet(f"{data_dir}/labels.parquet")
    fifth = F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")) % 5 == 0
    model = text_quality.train(texts, marks.where(~fifth))
    return text_quality.score_quality(texts, model).select(
        "doc_id", fifth.alias("held_out"), "score", (F.col("score") >= GOOD_FROM).cast("int").alias("predicted"))


def aligned_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's tokens by two vocabularies: how they group, and how usual their links are."""
    rows = align_tokens(documents(spark, data_dir), vocabulary_file(), vocabulary_file("piece_bpe_32k.model"))
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    return with_link_counts(rows.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
