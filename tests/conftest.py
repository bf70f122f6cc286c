"""Shared fixtures: one local Spark session, the table folders, DuckDB views."""

from __future__ import annotations

import os
import tempfile
from collections import Counter
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql import SparkSession

TABLES = ["card_types", "merchants", "bank_clients", "cards", "payment_stream", "payment_details",
          "fraud_alerts", "dimension_feed", "payment_details_feed"]


def data_root() -> str:
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="cardwatch-tests-")
    session = (SparkSession.builder.master("local[4]")
               .appName("cardwatch-tests")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
               .config("spark.sql.warehouse.dir", f"{scratch}/warehouse")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def scratch_dir():
    return tempfile.mkdtemp(prefix="cardwatch-run-")


def folder(scale: str) -> str:
    path = os.path.join(data_root(), scale)
    if not os.path.isdir(path):
        pytest.skip(f"no table folder {scale}")
    return path


def duckdb_rows(data_dir: str, sql: str):
    import duckdb
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.execute(sql)
    cols = [d[0] for d in rel.description]
    return cols, rel.fetchall()


def normalize(value):
    if value is None:
        return None
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, Decimal):
        return value.normalize() if value != 0 else Decimal(0)
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if hasattr(value, "tolist"):
        return normalize(value.tolist())
    if isinstance(value, (datetime, date)):
        return value
    return value


def as_bag(rows, columns=None):
    if columns is None:
        return Counter(tuple(normalize(v) for v in r) for r in rows)
    return Counter(tuple(normalize(r[c]) for c in columns) for r in rows)


def assert_same_bag(spark_rows, spark_cols, oracle_rows, oracle_cols, name=""):
    assert list(spark_cols) == list(oracle_cols), f"{name}: columns {spark_cols} != {oracle_cols}"
    left = as_bag(spark_rows)
    right = as_bag(oracle_rows)
    if left != right:
        only_left = list((left - right).items())[:5]
        only_right = list((right - left).items())[:5]
        raise AssertionError(f"{name}: {sum(left.values())} vs {sum(right.values())} rows; "
                             f"only in Spark {only_left}; only in oracle {only_right}")
