"""The whole-warehouse jobs: a rebuild against SQL over tables rebuilt by SQL, and replication in steps."""

from __future__ import annotations

import duckdb
import pytest

from cardwatch.jobs import warehouse
from cardwatch.jobs.oracles import oracle_queries
from cardwatch.jobs.replicas import client_history, client_replica_refresh
from cardwatch.jobs.warehouse import deleted_client_purge, warehouse_rebuild, warehouse_replication
from tests.conftest import TABLES, as_bag, folder
from tests.helpers import leaves, write_tables

SQL = oracle_queries()
REBUILT = {"bank_clients": "client_replica_refresh", "merchants": "merchant_replica_refresh",
           "cards": "card_replica_refresh", "card_types": "card_type_replica_refresh"}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_rebuild_equals_marts_over_rebuilt_tables(spark, scale):
    data_dir = folder(scale)
    con = duckdb.connect()
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    required = ("client_id", "card_id", "amount", "merchant_id", "transaction_date")
    con.execute(f"CREATE TABLE rescored AS SELECT topic_offset AS alert_id, * FROM ({SQL['fraud_alert_detection']}) "
                f"WHERE {' AND '.join(f'{c} IS NOT NULL' for c in required)}")
    for name, job in REBUILT.items():
        con.execute(f"CREATE TABLE new_{name} AS {SQL[job]}")
    for name, source in {**{n: f"new_{n}" for n in REBUILT}, "fraud_alerts": "rescored"}.items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM {source}")

    rows = warehouse_rebuild(spark, data_dir)
    for name, job in (("daily_fraud_summary", "daily_fraud_summary_backfill"),
                      ("card_type_fraud_effectiveness", "card_type_effectiveness_backfill")):
        expected = con.execute(SQL[job])
        columns = [d[0] for d in expected.description]
        got = rows.where(rows.table_name == name).select(*columns).collect()
        assert got and as_bag(got) == as_bag(expected.fetchall())


def test_rebuild_scores_the_payment_log_once(spark, tmp_path, monkeypatch):
    sources, write = {}, warehouse.write_parquet

    def noted(df, path, **options):
        sources[path[len(str(tmp_path / "out")) + 1:]] = {leaf.getClass().getSimpleName() for leaf in leaves(df)}
        write(df, path, **options)

    monkeypatch.setattr(warehouse, "write_parquet", noted)
    warehouse_rebuild(spark, write_tables(spark, str(tmp_path / "in"), {}), output_dir=str(tmp_path / "out"))
    # accepted and rejected alerts come from the same kept rows
    assert sources["fraud_alerts"] == sources["quarantine/fraud_alerts"] == {"InMemoryRelation"}


def test_replication_goes_on_after_a_stop(spark, scratch_dir):
    once = warehouse_replication(spark, folder("sf0.001"), f"{scratch_dir}/once").collect()
    warehouse_replication(spark, folder("sf0.001"), f"{scratch_dir}/again", merge_at=1)
    again = warehouse_replication(spark, folder("sf0.001"), f"{scratch_dir}/again", merge_at=1).collect()
    assert as_bag(once) == as_bag(again)
    for row in once:
        assert spark.read.parquet(f"{scratch_dir}/again/tables/{row.table_name}").count() == row.rows_after


def test_current_versions_are_the_current_clients(spark):
    data_dir = folder("odd")
    current = client_history(spark, data_dir).where("is_current")
    refreshed = client_replica_refresh(spark, data_dir)
    assert as_bag(current.select(*refreshed.columns).collect()) == as_bag(refreshed.collect())
