import hashlib
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    collect_rows,
    settings,
)
from tillhouse.plans import facts
from tillhouse.plans.erasure import erase_inactive_customers
from tillhouse.plans.maintenance import duplicates_table

# The load date is 2025-01-01, which is 365 days after 2024-01-02.
SALES = [
    (1, 101, 7, 2, 1.5, "2024-01-01"),
    (1, 101, 7, 2, 1.5, "2024-01-01"),
    (1, 102, 7, 2, 1.5, "2024-01-01"),
    (2, 103, 7, 1, 1.5, "2024-01-02"),
    (3, 104, 8, 1, 4.0, "2023-03-01"),
    (4, 104, 8, -1, 4.0, "2024-06-01"),
    (5, 105, 8, 1, 4.0, "2023-03-01"),
    (6, 105, 8, 1, 4.0, None),
    (7, None, 8, 1, 4.0, "2024-01-01"),
]
ACTIVE_CUSTOMER_IDS = {103, 104, 105}


def list_parquet_files(lake):
    return set(Path(lake.root.removeprefix("file:")).rglob("*.parquet"))


def read_customer_ids(files):
    rows = (row for file in files for row in pq.ParquetFile(file).read().to_pylist())
    return {row.get("customer_id") for row in rows} - {None}


def test_erasure_is_noop_on_empty_fact_table(lake):
    lake.facts.create_if_absent()
    assert erase_inactive_customers(lake) == []
    assert collect_rows(lake.facts.read()) == []
