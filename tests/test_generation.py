"""Generated data: the stated shape, and the same rows whatever the partitioning."""

from __future__ import annotations

from datetime import date, datetime, timedelta
from decimal import Decimal as D

import pytest
from pyspark.sql import functions as F

from cardwatch.operators import generate as gen
from cardwatch.operators.sampling import dense_index, id_pool, random_rows

RUN = gen.GenerationRun(seed=42, as_of="2026-09-01 04:30:00")


@pytest.fixture(scope="module")
def batch(spark):
    clients = gen.generate_clients(spark, RUN, 1000, after_id=500)
    cards = gen.generate_cards(RUN, clients, spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 6)], "id long"), after_id=900)
    merchants = spark.createDataFrame(gen.SEED_MERCHANTS, "id long, name string, category string, country string")
    pays = gen.generate_transactions(spark, RUN, 5000, 10_000, cards, merchants)
    details = gen.generate_details(RUN, pays, 70)
    return clients.cache(), cards.cache(), pays.cache(), details.cache()


def test_clients(batch):
    clients = batch[0].collect()
    assert [r.id for r in sorted(clients, key=lambda r: r.id)] == list(range(501, 1501))
    r = next(c for c in clients if c.id == 777)
    assert (r.last_name, r.first_name) == ("LastName777", "FirstName777")
    no_middle = sum(c.middle_name is None for c in clients) / len(clients)
    rus = sum(c.country == "RUS" for c in clients) / len(clients)
    assert 0.15 < no_middle < 0.25 and 0.86 < rus < 0.94
    assert {c.country for c in clients} <= {"RUS", "USA", "CHN", "JPN"}
    assert {c.created_date for c in clients} == {date(2026, 9, 1)}


def test_cards(batch):
    cards = batch[1].collect()
    assert sorted(c.id for c in cards) == list(range(901, 2901))
    per_client = {}
    for c in cards:
        per_client[c.client_id] = per_client.get(c.client_id, 0) + 1
    assert set(per_client.values()) == {2} and len(per_client) == 1000
    assert len({c.card_number for c in cards}) == 2000
    assert all(len(c.card_number) == 16 and c.card_number.isdigit() for c in cards)
    assert all(len(c.cvv) == 3 and c.cvv.isdigit() for c in cards)
    assert {c.card_type_id for c in cards} == {1, 2, 3, 4, 6}
    assert all(0 <= (c.expiry_date - c.issue_date).days <= 1825 for c in cards)
    assert {c.daily_limit for c in cards} == {D("50000.00"), D("100000.00"), D("150000.00"), D("200000.00")}
    assert {(c.is_active, c.current_daily_spent) for c in cards} == {(True, D("0.00"))}


def test_transactions_and_details(batch):
    _, cards, pays, details = batch
    owner = {c.id: c.client_id for c in cards.collect()}
    rows = pays.collect()
    assert sorted(r.id for r in rows) == list(range(10_001, 15_001))
    assert all(owner[r.card_id] == r.client_id for r in rows)
    now = datetime(2026, 9, 1, 7, 30)
    assert all(now - timedelta(days=90) <= r.transaction_date <= now for r in rows)
    assert all(D("10.00") <= r.amount <= D("100010.00") for r in rows)
    assert {(r.currency, r.status) for r in rows} == {("RUB", "completed")}
    assert {r.merchant_id for r in rows} == set(range(1, 11))
    d = details.collect()
    assert sorted(x.transaction_id for x in d) == list(range(10_001, 15_001))
    assert sorted(x.id for x in d) == list(range(71, 5071))
    assert all(x.description.startswith("Transaction from ") for x in d)
    assert all(x.ip_address.startswith("192.168.") and all(0 <= int(p) <= 254 for p in x.ip_address.split(".")[2:])
               for x in d)


def test_same_rows_whatever_the_partitioning(spark, batch):
    clients = gen.generate_clients(spark, RUN, 1000, after_id=500).repartition(7)
    cards = gen.generate_cards(RUN, clients, spark.createDataFrame([(k,) for k in (1, 2, 3, 4, 6)], "id long"), after_id=900).repartition(3)
    merchants = spark.createDataFrame(gen.SEED_MERCHANTS[::-1], "id long, name string, category string, country string")
    pays = gen.generate_transactions(spark, RUN, 5000, 10_000, cards.repartition(5), merchants.repartition(4))
    assert sorted(map(tuple, pays.collect())) == sorted(map(tuple, batch[2].collect()))
    assert sorted(map(tuple, cards.collect())) == sorted(map(tuple, batch[1].collect()))


def test_seed_only_when_empty(spark):
    empty = spark.createDataFrame([], "id long, card_type string, max_limit decimal(15,2), currency string")
    seeded = gen.seed_card_types(spark, empty)
    assert [r.card_type for r in seeded.orderBy("id").collect()] == ["debit", "credit", "premium", "corporate"]
    assert gen.seed_card_types(spark, seeded).count() == 4


def test_random_rows_and_pools(spark):
    df = spark.range(1, 501).withColumn("v", F.col("id") * 3)
    a = random_rows(df, 20, seed=42).collect()
    b = random_rows(df.repartition(9).orderBy(F.desc("id")), 20, seed=42).collect()
    assert sorted(map(tuple, a)) == sorted(map(tuple, b)) and len({r.id for r in a}) == 20
    assert random_rows(df, 1000, seed=1).count() == 500
    pool = id_pool(spark.createDataFrame([(3,), (1,), (None,), (3,)], "id long")).first().ids
    assert list(pool) == [1, 3]
    idx = dense_index(spark.range(10, 60, 3).repartition(4), "id").collect()
    assert sorted((r.idx, r.id) for r in idx) == list(enumerate(range(10, 60, 3)))


def test_two_runs_append_two_batches(spark, tmp_path):
    from cardwatch.jobs.generation import bank_data_generation
    from tests.conftest import folder
    data = folder("sf0.001")
    first = {r.table_name: r for r in bank_data_generation(spark, data, n=10, output_dir=str(tmp_path)).collect()}
    second = {r.table_name: r for r in bank_data_generation(spark, data, n=10, output_dir=str(tmp_path)).collect()}
    for name, new in (("bank_clients", 10), ("cards", 20), ("payments", 50), ("payment_details", 50), ("merchants", 0)):
        assert first[name].new_rows == second[name].new_rows == new
        assert second[name].total_rows == first[name].total_rows + new
        if new:
            ids = [r.id for r in spark.read.parquet(f"{tmp_path}/{name}").collect()]
            assert len(set(ids)) == len(ids) == 2 * new
