"""Test stream recovery from a failure between writing a batch and recording its commit."""

from datetime import date

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    HEADER,
    collect_row_counts,
    write_landing_file,
    fail_on_nth_call,
    table,
)
from tillhouse.sources.table import Table
from tillhouse.streaming import ingest

SALE = (1, 10, 100, 2, 5.0, "2025-01-01")
CORRECTION = (1, 10, 100, 3, 5.0, "2025-01-01")
ANONYMOUS_SALE = (2, None, 100, 1, float("nan"), "2025-01-01")


def crash_then_resume(job, *args):
    with fail_on_nth_call(Table, "refresh", 1, OSError), pytest.raises(
        StreamingQueryException
    ):
        job(*args)
    job(*args)


def test_landing_files_and_part_files_are_ingested_exactly_once(lake):
    write_landing_file(lake, "a.csv/part-0.csv", HEADER, "1,1,1,1,1,2025")
    write_landing_file(lake, "no price.csv", "order_id", "9")
    write_landing_file(lake, "_uploading.csv", HEADER, "8,1,1,1,1,2025")
    crash_then_resume(ingest.stream_landing, lake)
    write_landing_file(lake, "a.csv/part-1.csv", HEADER, "2,1,1,1,1,2025")
    write_landing_file(lake, "b.csv", f"note,{HEADER.upper()}", "x,3,1,1,1,1,2025")
    ingest.stream_landing(lake)
    loaded = collect_row_counts(
        ingest.streamed_silver_table(lake).read(), "order_id", "sys_imported_from"
    )
    assert loaded == {
        (1, "landing/a.csv"): 1,
        (2, "landing/a.csv"): 1,
        (3, "landing/b.csv"): 1,
    }
    assert ingest.get_rejected_files(lake) == {"no price.csv": "missing_column"}
