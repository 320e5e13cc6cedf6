"""Shared fixtures: one local Spark session and DuckDB over the same tables."""

from __future__ import annotations

import os

import pytest

from tomeflow.session import build_session

TABLES = [
    "authors", "books", "shoppers", "shopper_updates", "book_orders", "order_lines",
    "change_log", "cdc_messages", "order_exports", "bank_accounts", "transfer_requests",
    "employees",
]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", "tomeflow-tests", shuffle_partitions=4, driver_memory="4g")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf001() -> str:
    return os.path.join(data_root(), "sf0.001")


@pytest.fixture(scope="session")
def sf01() -> str:
    return os.path.join(data_root(), "sf0.01")


@pytest.fixture(scope="session")
def odd() -> str:
    return os.path.join(data_root(), "odd")
