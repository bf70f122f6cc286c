"""Each job that has an SQL statement of its result gives the same rows as that SQL in DuckDB."""

from __future__ import annotations

import pytest

from cardwatch.jobs import generation, marts, quality, replicas, reports, scoring, streams, warehouse
from cardwatch.jobs.oracles import oracle_queries
from tests.conftest import assert_same_bag, duckdb_rows, folder

JOBS = {
    "payment_replication": replicas.payment_replication,
    "payment_replica_daily_batches": replicas.payment_replica_daily_batches,
    "payment_replication_stream": streams.payment_replication_stream,
    "warehouse_layout_write": replicas.warehouse_layout_write,
    "payment_clustered_write": replicas.payment_clustered_write,
    "payment_upsert_only": replicas.payment_upsert_only,
    "payment_replica_as_of": replicas.payment_replica_as_of,
    "payment_conform": replicas.payment_conform,
    "timestamp_text_roundtrip": replicas.timestamp_text_roundtrip,
    "deleted_payments_audit": replicas.deleted_payments_audit,
    "status_transition_counts": replicas.status_transition_counts,
    "change_feed_routing": replicas.change_feed_routing,
    "snapshot_events": replicas.snapshot_events,
    "client_replica_refresh": replicas.client_replica_refresh,
    "merchant_replica_refresh": replicas.merchant_replica_refresh,
    "card_replica_refresh": replicas.card_replica_refresh,
    "card_type_replica_refresh": replicas.card_type_replica_refresh,
    "client_change_decode": replicas.client_change_decode,
    "card_change_decode": replicas.card_change_decode,
    "score_payment_events": scoring.score_payment_events,
    "fraud_alert_detection": scoring.fraud_alert_detection,
    "configurable_rule_scoring": scoring.configurable_rule_scoring,
    "alert_row_validation": scoring.alert_row_validation,
    "table_counts_high_water": quality.table_counts_high_water,
    "duplicate_key_report": quality.duplicate_key_report,
    "orphan_key_report": quality.orphan_key_report,
    "daily_fraud_summary": marts.daily_fraud_summary,
    "daily_fraud_summary_backfill": marts.daily_fraud_summary_backfill,
    "daily_fraud_summary_current_dims": marts.daily_fraud_summary_current_dims,
    "card_type_effectiveness": marts.card_type_effectiveness,
    "card_type_effectiveness_backfill": marts.card_type_effectiveness_backfill,
    "card_type_effectiveness_current_dims": marts.card_type_effectiveness_current_dims,
    "card_type_alert_stats": marts.card_type_alert_stats,
    "card_type_volume": marts.card_type_volume,
    "alert_load_daily": marts.alert_load_daily,
    "late_alerts_missed_by_marts": marts.late_alerts_missed_by_marts,
    "enriched_alerts": reports.enriched_alerts,
    "alert_context_at_event_time": reports.alert_context_at_event_time,
    "duplicate_alerts_per_transaction": reports.duplicate_alerts_per_transaction,
    "alert_status_daily": reports.alert_status_daily,
    "merchant_alert_rate": reports.merchant_alert_rate,
    "top_clients_by_alert_amount": reports.top_clients_by_alert_amount,
    "hourly_payment_profile": reports.hourly_payment_profile,
    "alert_replica_reconciliation": reports.alert_replica_reconciliation,
    "alert_device_context": reports.alert_device_context,
    "card_daily_limit_breaches": reports.card_daily_limit_breaches,
    "card_replica_stream": streams.card_replica_stream,
    "common_purchase_points": reports.common_purchase_points,
    "card_location_conflicts": reports.card_location_conflicts,
    "repeated_key_arrivals": streams.repeated_key_arrivals,
    "live_alert_counts_by_hour": streams.live_alert_counts_by_hour,
    "id_pool": generation.id_pool,
    "heavy_merchants_approx": reports.heavy_merchants_approx,
    "approx_distinct_cards_per_merchant": reports.approx_distinct_cards_per_merchant,
    "payment_details_replica_refresh": replicas.payment_details_replica_refresh,
    "linked_client_groups": reports.linked_client_groups,
    "rule_tuning_report": reports.rule_tuning_report,
    "country_category_dashboard": marts.country_category_dashboard,
    "seed_dimensions_if_empty": generation.seed_dimensions_if_empty,
    "client_history": replicas.client_history,
    "warehouse_replication": warehouse.warehouse_replication,
}

SQL = oracle_queries()
CASES = [(name, scale) for name in sorted(SQL) for scale in ("sf0.01", "odd")]


def test_every_sql_has_a_job():
    assert set(SQL) <= set(JOBS)


@pytest.mark.parametrize("name,scale", CASES)
def test_job_matches_sql(spark, name, scale):
    data_dir = folder(scale)
    df = JOBS[name](spark, data_dir)
    oracle_cols, oracle_rows = duckdb_rows(data_dir, SQL[name])
    assert_same_bag(df.collect(), df.columns, oracle_rows, oracle_cols, f"{name}@{scale}")
