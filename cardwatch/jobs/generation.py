"""Synthetic bank data: seeding, generation, repeatable samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardwatch.jobs.common import GENERATION_AS_OF, GENERATION_SEED, payments, table, work_dir
from cardwatch.operators import generate as gen
from cardwatch.operators.sampling import id_pool as collect_id_pool
from cardwatch.operators.sampling import random_rows as pick_random_rows
from cardwatch.plans.storage import child_folders, read_partitioned, write_parquet


def seed_dimensions_if_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """card_types unchanged when it has rows, else the four standard products.
    (``operators.generate.seed_merchants`` does the same for merchants.)"""
    return gen.seed_card_types(spark, table(spark, data_dir, "card_types"))


def _run(seed: int, as_of: str) -> gen.GenerationRun:
    return gen.GenerationRun(seed=seed, as_of=as_of)


def generate_clients(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = GENERATION_SEED,
                     as_of: str = GENERATION_AS_OF) -> DataFrame:
    """n numbered clients after the highest bank_clients id."""
    after = gen.high_water(table(spark, data_dir, "bank_clients"))
    return gen.generate_clients(spark, _run(seed, as_of), n, after)


def generate_cards(spark: SparkSession, data_dir: str, n: int = 1000, seed: int = GENERATION_SEED,
                   as_of: str = GENERATION_AS_OF) -> DataFrame:
    """Two cards for each of n newly generated clients."""
    run = _run(seed, as_of)
    clients = generate_clients(spark, data_dir, n, seed, as_of)
    types = gen.seed_card_types(spark, table(spark, data_dir, "card_types"))
    return gen.generate_cards(run, clients, types, gen.high_water(table(spark, data_dir, "cards")))


def generate_transactions(spark: SparkSession, data_dir: str, n: int = 1000, multiplier: int = 5,
                          seed: int = GENERATION_SEED, as_of: str = GENERATION_AS_OF) -> DataFrame:
    """n * multiplier payments on the newly generated cards."""
    run = _run(seed, as_of)
    cards = generate_cards(spark, data_dir, n, seed, as_of)
    merchants = gen.seed_merchants(spark, table(spark, data_dir, "merchants"))
    after = gen.high_water(table(spark, data_dir, "payment_stream"))
    return gen.generate_transactions(spark, run, n * multiplier, after, cards, merchants)


def generate_details(spark: SparkSession, data_dir: str, n: int = 1000, multiplier: int = 5,
                     seed: int = GENERATION_SEED, as_of: str = GENERATION_AS_OF) -> DataFrame:
    """One detail row per newly generated payment."""
    pays = generate_transactions(spark, data_dir, n, multiplier, seed, as_of)
    after = gen.high_water(table(spark, data_dir, "payment_details"))
    return gen.generate_details(_run(seed, as_of), pays, after)


def bank_data_generation(spark: SparkSession, data_dir: str, n: int = 1000, multiplier: int = 5,
                         seed: int = GENERATION_SEED, as_of: str = GENERATION_AS_OF,
                         output_dir: str | None = None) -> DataFrame:
    """Generate a batch for all six bank tables, append it, report the counts.

    ``output_dir`` holds the generated rows of each table, one folder for each batch. A run
    starts after the highest ids of the bank tables and of earlier batches and leaves those as they
    are. Empty dimensions get their seed rows, which count as new.
    """
    run = _run(seed, as_of)
    out = work_dir(spark, output_dir, "generation")
    number = len(child_folders(spark, f"{out}/bank_clients"))
    existing, new = {}, {}

    def known(name: str, source: DataFrame) -> DataFrame:
        earlier = read_partitioned(spark, f"{out}/{name}", source.schema).select(*source.columns)
        existing[name] = source.unionByName(earlier)
        return existing[name]

    def append(name: str, rows: DataFrame) -> DataFrame:
        path = f"{out}/{name}/batch={number}"
        write_parquet(rows, path)
        new[name] = spark.read.schema(rows.schema).parquet(path)
        return new[name]

    dimensions = {}
    for name, seeded in (("card_types", gen.seed_card_types), ("merchants", gen.seed_merchants)):
        before = known(name, table(spark, data_dir, name))
        dimensions[name] = append(name, seeded(spark, before)) if before.isEmpty() else before
    clients_after = gen.high_water(known("bank_clients", table(spark, data_dir, "bank_clients")))
    clients = append("bank_clients", gen.generate_clients(spark, run, n, clients_after))
    cards_after = gen.high_water(known("cards", table(spark, data_dir, "cards")))
    cards = append("cards", gen.generate_cards(run, clients, dimensions["card_types"], cards_after))
    # deleted payments are gone from the table, but their ids are not used again
    log_after = gen.high_water(table(spark, data_dir, "payment_stream"))
    payments_after = max(log_after, gen.high_water(known("payments", payments(spark, data_dir))))
    pays = append("payments", gen.generate_transactions(spark, run, n * multiplier, payments_after, cards,
                                                        dimensions["merchants"]))
    details_after = gen.high_water(known("payment_details", table(spark, data_dir, "payment_details")))
    append("payment_details", gen.generate_details(run, pays, details_after))

    report = None
    for name, before in existing.items():
        added = new[name].count() if name in new else 0
        row = before.agg(F.count(F.lit(1)).alias("n")).select(
            F.lit(name).alias("table_name"), F.lit(added).cast("bigint").alias("new_rows"),
            (F.col("n") + added).cast("bigint").alias("total_rows"))
        report = row if report is None else report.unionByName(row)
    return report


def random_rows(spark: SparkSession, data_dir: str, k: int = 100, seed: int = GENERATION_SEED,
                table_name: str = "cards") -> DataFrame:
    """k whole rows of a table picked by a seeded hash of their id."""
    return pick_random_rows(table(spark, data_dir, table_name), k, seed)


def id_pool(spark: SparkSession, data_dir: str, table_name: str = "card_types") -> DataFrame:
    """The sorted distinct ids of a small dimension, as one array."""
    return collect_id_pool(table(spark, data_dir, table_name))

