"""Shared fixtures: one local Spark session and the folder of test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from strata.spec import Registry, Rule, TableSpec


@pytest.fixture(scope="session")
def spark():
    session = (SparkSession.builder.master("local[4]")
               .appName("strata-tests")
               .config("spark.sql.shuffle.partitions", "4")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.ui.showConsoleProgress", "false")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    sc = session.sparkContext
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="run-", dir="/tmp"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir():
    """Folder holding sf0.001, sf0.01 and sf0.1 (from TEST_DATA_DIR)."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


CUSTOMERS = TableSpec(
    name="customers", topic="shop.public.customers",
    payload_ddl="id INT, name STRING, email STRING, city STRING, tier STRING, created_at STRING, updated_at STRING",
    tracked_columns=("name", "email", "city", "tier"), keeps_history=True,
    rules=(Rule("id_not_null", "id IS NOT NULL", 1),
           Rule("email_format", "email RLIKE '^[A-Za-z0-9._%+-]+@[A-Za-z0-9.-]+\\\\.[A-Za-z]{2,}$'", 2),
           Rule("op_known", "op IN ('c', 'r', 'u', 'd')", 3)),
)

ORDERS = TableSpec(
    name="orders", topic="shop.public.orders",
    payload_ddl="id BIGINT, customer_id INT, status STRING, total_amount DOUBLE, created_at STRING, updated_at STRING",
    rules=(Rule("id_not_null", "id IS NOT NULL", 1),
           Rule("customer_fk_present", "customer_id IS NOT NULL", 2),
           Rule("amount_non_negative", "total_amount >= 0", 3),
           Rule("status_known", "status IN ('placed', 'paid', 'shipped', 'delivered', 'cancelled', 'refunded')", 4),
           Rule("op_known", "op IN ('c', 'r', 'u', 'd')", 5)),
)


@pytest.fixture(scope="session")
def registry():
    r = Registry()
    r["customers"] = CUSTOMERS
    r["orders"] = ORDERS
    return r
