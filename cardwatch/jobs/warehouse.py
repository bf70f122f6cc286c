"""Jobs over the whole warehouse: all replicas kept current from their streams, and a full rebuild."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cardwatch.jobs import replicas
from cardwatch.jobs.common import BACKFILL_FIRST, BACKFILL_LAST, payments, table, work_dir
from cardwatch.jobs.marts import stacked
from cardwatch.operators.changes import latest_per_key
from cardwatch.operators.investigation import marked_for_purge
from cardwatch.operators.marts import (
    EFFECTIVENESS_COLUMNS, SUMMARY_COLUMNS, RunSpan, card_type_effectiveness, daily_fraud_summary,
)
from cardwatch.operators.scoring import alert_id, detect_alerts, split_valid_alerts
from cardwatch.plans import daily
from cardwatch.plans.storage import read_partitioned, write_parquet
from cardwatch.sources.feed import FEED_RECORD_KEY, decode_feed
from cardwatch.sources.payments import RECORD_KEY, distinct_records
from cardwatch.sources.schemas import ALERT_COLUMNS, DIMENSION_FEED, PAYMENT_QUARANTINE
from cardwatch.sources.tables import read_table_stream
from cardwatch.streaming.alerts import store_time
from cardwatch.streaming.live_marts import LiveMarts, start_live_marts
from cardwatch.streaming.replication import (
    dimension_replica, dimension_store, payments_store, replication_counts, start_replicas,
)

#: Replica tables with the name that their change feed gives them, by the log that carries it.
FEEDS = {
    "dimension_feed": {"bank_clients": "clients", "merchants": "merchants", "cards": "cards", "card_types": "card_types"},
    "payment_details_feed": {"payment_details": "payment_details"},
}
REFRESH = {
    "bank_clients": replicas.client_replica_refresh,
    "merchants": replicas.merchant_replica_refresh,
    "cards": replicas.card_replica_refresh,
    "card_types": replicas.card_type_replica_refresh,
    "payment_details": replicas.payment_details_replica_refresh,
}


def warehouse_replication(spark: SparkSession, data_dir: str, output_dir: str | None = None,
                          max_files_per_trigger: int | None = None, merge_at: int = 10) -> DataFrame:
    """Keep all six warehouse tables current from their change streams; one row per table says what
    changed and how many records were set aside. The tables are written to ``tables/<name>``.

    Each log is read once, by one query that feeds all its tables. A run with the same
    ``output_dir`` goes on where the last one stopped.
    """
    out = work_dir(spark, output_dir, "warehouse_replication")
    stores = {"payments": payments_store(spark, f"{out}/payments")}
    by_log = {"payment_stream": [stores["payments"]]}
    for log, names in FEEDS.items():
        stores |= {name: dimension_store(spark, f"{out}/{name}", source) for name, source in names.items()}
        by_log[log] = [stores[name] for name in names]
    running = [start_replicas(read_table_stream(spark, data_dir, log, max_files_per_trigger), fed,
                              f"{out}/checkpoints/{log}", merge_at, available_now=True)
               for log, fed in by_log.items()]
    for query in running:
        query.awaitTermination()

    report = []
    for name, store in stores.items():
        if name == "payments":
            base, written = spark.createDataFrame([], "id long"), store.replica()
            key, schema = RECORD_KEY, PAYMENT_QUARANTINE
        else:
            base = table(spark, data_dir, name)
            written, key, schema = dimension_replica(store, base), FEED_RECORD_KEY, DIMENSION_FEED
        write_parquet(written, f"{out}/tables/{name}")
        state = store.state()
        if state is None:
            state = spark.createDataFrame([], "id long, is_deleted boolean")
        rejected = (read_partitioned(spark, f"{store.root}/quarantine", schema).select(*key).distinct()
                    .agg(F.count("*")))
        report.append(replication_counts(base, state).select(
            F.lit(name).alias("table_name"), "rows_after", "inserted_rows", "updated_rows", "deleted_rows",
            rejected.scalar().alias("quarantined_records")))
    return reduce(DataFrame.unionByName, report)


def warehouse_rebuild(spark: SparkSession, data_dir: str, first_as_of: str = BACKFILL_FIRST,
                      last_as_of: str = BACKFILL_LAST, output_dir: str | None = None) -> DataFrame:
    """Rebuild alerts, replicas and both marts from the change logs alone, as after a lost warehouse
    or a changed rule; returns the marts' rows for every daily run of the span.

    Stored alerts aren't read: the payment log is scored anew. An alert counts in the window
    that holds its payment's time, however late its record arrived.
    """
    out = work_dir(spark, output_dir, "warehouse_rebuild")
    alerts = distinct_records(detect_alerts(table(spark, data_dir, "payment_stream"))).withColumn("alert_id", alert_id()).persist()
    accepted, rejected = split_valid_alerts(alerts)
    write_parquet(rejected, f"{out}/quarantine/fraud_alerts")
    write_parquet(accepted.withColumn("created_at", store_time()).select(*ALERT_COLUMNS), f"{out}/fraud_alerts")
    alerts.unpersist()
    tables = {"payments": replicas.payment_replication(spark, data_dir, f"{out}/payments")}
    for name, refresh in REFRESH.items():
        write_parquet(refresh(spark, data_dir, f"{out}/{name}"), f"{out}/{name}/table")
        tables[name] = spark.read.parquet(f"{out}/{name}/table")

    alerts, span = spark.read.parquet(f"{out}/fraud_alerts"), RunSpan.between(first_as_of, last_as_of)
    paths = {name: f"{out}/{name}" for name in (daily.SUMMARY_MART, daily.CARD_TYPE_MART)}
    summary = daily.run_summary(alerts, tables["bank_clients"], tables["merchants"], paths[daily.SUMMARY_MART], span)
    types = daily.run_effectiveness(alerts, tables["payments"], tables["cards"], tables["card_types"],
                                    paths[daily.CARD_TYPE_MART], span)
    return _both_marts(spark, paths, summary.schema, types.schema)


def _both_marts(spark: SparkSession, paths: dict[str, str], summary: StructType, types: StructType) -> DataFrame:
    return stacked({
        daily.SUMMARY_MART: read_partitioned(spark, paths[daily.SUMMARY_MART], summary).select(*SUMMARY_COLUMNS),
        daily.CARD_TYPE_MART: read_partitioned(spark, paths[daily.CARD_TYPE_MART], types).select(*EFFECTIVENESS_COLUMNS)})


def live_marts(spark: SparkSession, data_dir: str, first_as_of: str = BACKFILL_FIRST, last_as_of: str = BACKFILL_LAST,
               output_dir: str | None = None, max_files_per_trigger: int | None = None, merge_at: int = 10) -> DataFrame:
    """Keep both marts current from the payment log and the dimension feed, read as streams; returns their rows.

    After every batch they equal a rebuild from the records read so far: late records count in their own day, changed and
    deleted payments leave their old one, and a changed dimension row applies to all its past alerts and
    payments. A run with the same ``output_dir`` goes on where the last one stopped.
    """
    out = work_dir(spark, output_dir, "live_marts")
    base = {source: table(spark, data_dir, name) for name, source in FEEDS["dimension_feed"].items()}
    span = RunSpan.between(first_as_of, last_as_of)
    marts = LiveMarts(spark, f"{out}/marts", base, span, merge_at)
    start_live_marts(*(read_table_stream(spark, data_dir, log, max_files_per_trigger) for log in ("payment_stream", "dimension_feed")),
                     marts, f"{out}/checkpoint", available_now=True).awaitTermination()
    none = table(spark, data_dir, "fraud_alerts").limit(0)
    return _both_marts(spark, marts.marts, daily_fraud_summary(none, base["clients"], base["merchants"], span).schema,
                       card_type_effectiveness(none, none.withColumn("id", F.lit(0)), base["cards"], base["card_types"], span).schema)


def deleted_client_purge(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Remove what is left of clients whom the bank has deleted; returns the removed rows' ids by table.

    The current cards, payments, payment details and alerts are written to ``tables/<name>`` without the rows that
    refer to a deleted client or to a removed row.
    """
    out = work_dir(spark, output_dir, "client_purge")
    decoded, _ = decode_feed(table(spark, data_dir, "dimension_feed"), "clients")
    last = latest_per_key(decoded.where("id IS NOT NULL"), ["id"], "topic_offset", ["is_deleted"])
    removed = {"clients": last.where("is_deleted").select("id")}
    for name, key, rows, references in (
            ("cards", "id", replicas.card_replica_refresh(spark, data_dir, f"{out}/cards"), {"client_id": "clients"}),
            ("payments", "id", payments(spark, data_dir), {"client_id": "clients", "card_id": "cards"}),
            ("payment_details", "id", replicas.payment_details_replica_refresh(spark, data_dir, f"{out}/details"),
             {"transaction_id": "payments"}),
            ("fraud_alerts", "alert_id", table(spark, data_dir, "fraud_alerts"),
             {"client_id": "clients", "card_id": "cards", "transaction_id": "payments"})):
        marked = marked_for_purge(rows, {column: removed[parent] for column, parent in references.items()})
        write_parquet(marked, f"{out}/marked/{name}", partition_by=["purged"])
        marked = spark.read.schema(marked.schema).parquet(f"{out}/marked/{name}")
        write_parquet(marked.where("NOT purged").select(*rows.columns), f"{out}/tables/{name}")
        removed[name] = marked.where("purged").select(F.col(key).alias("id"))
    return reduce(DataFrame.unionByName, [ids.distinct().select(F.lit(name).alias("table_name"), F.col("id").alias("row_id"))
                                          for name, ids in removed.items() if name != "clients"])
