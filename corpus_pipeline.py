"""From raw documents to packed training sequences.

``STAGES`` names the steps in order. Each takes (spark, docs, data_dir), works on all that its
predecessor kept and returns a DataFrame, which is written as Parquet and read back as the next
step's documents. All but the last return the columns of the documents.

Missing texts count as empty. Documents without an id are kept unless their text is rejected.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cardwatch.llm.blocks import saved
from cardwatch.llm.corpus_jobs import TOXIC_FROM, held_out, vocabulary_file
from cardwatch.llm.decontamination import without_leaks
from cardwatch.llm.exact_dedup import SPACES, exact_duplicates
from cardwatch.llm.jaccard_join import near_duplicate_components
from cardwatch.llm.packing import pack_sequences
from cardwatch.llm.toxicity import toxicity_of, train
from cardwatch.plans.storage import new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents whose toxicity score stays below the threshold."""
    model = train(docs, spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out()))
    return docs.where(toxicity_of(F.col("text"), model) < TOXIC_FROM)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each text, white space aside: the longest, then the one with the smallest id."""
    kept = exact_duplicates(docs).where("kept").select(F.col("doc_id").alias("_id"), F.col("digest").alias("_digest"))
    content = F.translate(F.coalesce("text", F.lit("")), SPACES.decode(), "")
    # the row as a whole, so that no column of its own can clash with the names used here
    joined = docs.select(F.struct("*").alias("row"), F.unhex(F.sha2(content, 256)).alias("_own")).join(
        kept, F.col("row.doc_id").eqNullSafe(F.col("_id")) & (F.col("_own") == F.col("_digest")))
    # rows that repeat both id and text; of texts that differ in white space the longest stays
    number = F.row_number().over(Window.partitionBy("_id", "_digest").orderBy(F.desc(F.length("row.text")), "row.text"))
    return joined.withColumn("_number", number).where("_number = 1").select("row.*")


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near duplicates, the one with the smallest id. Rows that share
    an id are told apart by their texts."""
    key = F.when(F.col("doc_id").isNotNull(), F.xxhash64("doc_id", "text"))
    rows = docs.select(F.struct("*").alias("row"), key.alias("_row"), F.col("doc_id").alias("_own_id"), F.col("text").alias("_text"))
    groups = near_duplicate_components(rows, "_row", "_text").selectExpr("doc_id AS _row", "component_id AS _group", "NULL AS _id")
    ids = rows.selectExpr("_row", "NULL AS _group", "_own_id AS _id")
    members = saved(groups.unionByName(ids).where("_row IS NOT NULL").groupBy("_row").agg(
        F.max("_group").alias("_group"), F.max("_id").alias("_id")), "near-copy-groups")
    stay = members.groupBy("_group").agg(F.min(F.struct("_id", "_row")).alias("first")).select("first._row")
    copies = members.select("_row").join(stay, "_row", "left_anti")
    return rows.join(copies, "_row", "left_anti").select("row.*")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet"))


def pack(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token sequences for training, one row per piece of a document."""
    return pack_sequences(docs, vocabulary_file())


STAGES = [
    ("toxicity", drop_toxic),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        path = new_work_dir(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
