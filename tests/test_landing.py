from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col

from tests.support import (
    HEADER,
    collect_row_counts,
    list_data_files,
    write_landing_file,
    load_time,
    collect_rows,
    table,
)
from tillhouse.errors import (
    MissingColumnError,
    MissingFileError,
    ColumnNameCollisionError,
)
from tillhouse.functions.csv_text import parse_header_names
from tillhouse.plans.bronze import archive_files, archive_table, load_bronze
from tillhouse.plans.silver import load_silver, load_silver_strictly, quarantine_table
from tillhouse.sources.extracts import write_text_files
from tillhouse.sources.landing import resolve_file_name

DAY = date(2025, 1, 2)


def test_explicit_file_name_overrides_date_based_default():
    assert (
        resolve_file_name(DAY)
        == resolve_file_name(DAY, "")
        == "sales_data_20250102.csv"
    )
    assert resolve_file_name(DAY, "by hand.csv") == "by hand.csv"


def test_reader_and_audits_normalize_column_names_consistently(spark, lake):
    header = 'order_date;;;,Unit Price (EUR),{a=b},a.b-c,,code,CODE,"x, y"'
    expected = [
        "order_date",
        "UnitPriceEUR",
        "ab",
        "a.b-c",
        "_c4",
        "code5",
        "CODE6",
        "xy",
    ]
    write_landing_file(lake, "a.csv", header)
    assert lake.landing.read("a.csv").columns == expected
    headers_df = table(spark, "line string", [(header,)])
    assert collect_rows(headers_df, parse_header_names(col("line"))) == [(expected,)]


def test_reader_is_permissive(lake):
    write_landing_file(
        lake, "a.csv", "a,b", "1", "", " \t", "1,2,3", ' 1 ,"x,\\"y"', ",", "a,b"
    )
    expected = [("1", None), ("1", "2"), (" 1 ", 'x,"y'), (None, None), ("a", "b")]
    assert collect_rows(lake.landing.read("a.csv")) == expected


@pytest.mark.parametrize("n_fields", [21_000, 4_100_000])
def test_reader_ignores_any_number_of_extra_fields(lake, n_fields):
    write_landing_file(lake, "a.csv", "a,b", "1,2" + "," * n_fields, "3,4")
    assert collect_rows(lake.landing.read("a.csv")) == [("1", "2"), ("3", "4")]


@pytest.mark.parametrize("name", ["absent.csv", "*.csv", "..", "../landing/a.csv"])
def test_reader_rejects_missing_files_globs_and_path_traversal(lake, name):
    write_landing_file(lake, "a.csv", HEADER)
    with pytest.raises(MissingFileError):
        lake.landing.read(name)


def test_bronze_takes_schema_from_header_and_is_unchanged_on_column_collision(lake):
    write_landing_file(lake, "a.csv", HEADER, "1,2,3,4,5,2025-01-01;;;;;;;")
    write_landing_file(lake, "b.csv", "order id,note", "7,late")
    write_landing_file(lake, "c.csv", "a b,AB", "1,2")
    load_bronze(lake, DAY, "a.csv")
    assert collect_rows(lake.bronze.read_by_name(), "order_date") == [
        ("2025-01-01;;;;;;;",)
    ]
    load_bronze(lake, DAY, "b.csv", at=load_time(2))
    with pytest.raises(ColumnNameCollisionError):
        load_bronze(lake, DAY, "c.csv")
    assert lake.bronze.read_by_name().columns[:2] == ["orderid", "note"]
    assert collect_rows(lake.bronze.read_by_name()) == [
        ("7", "late", load_time(2), "landing/b.csv")
    ]
    with pytest.raises(MissingColumnError):
        load_silver(lake)


def test_strict_silver_load_quarantines_invalid_rows(lake):
    write_landing_file(
        lake, "a.csv", HEADER, "1,2,3,-4,0,2025-01-01", "1,,3,4,NaN,1/10/2025"
    )
    load_bronze(lake, DAY, "a.csv")
    assert load_silver_strictly(lake) == (1, 1)
    assert collect_rows(lake.silver.read(), "quantity", "total_price") == [(-4, 0.0)]
    quarantined_rows = collect_rows(
        quarantine_table(lake).read(), "price", "bad_columns"
    )
    assert quarantined_rows == [("NaN", "customer_id,price,order_date")]


def test_rearchiving_overwrites_only_specified_files(lake):
    write_landing_file(lake, "a.csv", "ORDER_ID,till,shift", "1,4,")
    write_landing_file(lake, "b.csv", "order_id", "2")
    write_landing_file(lake, "c.csv", "order_id", "3")
    write_landing_file(lake, "d.csv", "a b,ab", "1,2")
    assert list(archive_files(lake)) == ["d.csv"]
    files_before = list_data_files(archive_table(lake))
    write_landing_file(lake, "b.csv", "order_id", "5")
    write_landing_file(lake, "c.csv", "order_id")
    archive_files(lake, ["b.csv", "c.csv"])
    archived_counts = collect_row_counts(
        archive_table(lake).read(), "file_name", "order_id", "extra_fields"
    )
    assert archived_counts == {("a.csv", "1", "till=4"): 1, ("b.csv", "5", None): 1}
    assert len(files_before & list_data_files(archive_table(lake))) == 1


def test_restores_files_verbatim_and_splits_large_files_into_parts(spark, lake):
    line_texts = [f' {n},"é"' if n % 9 else "" for n in range(300)]
    line_rows = [
        (1000 * n - 5000, "large.csv", text) for n, text in enumerate(line_texts)
    ]
    line_rows += [(2, "small.csv", "later"), (1, "small.csv", " sooner ")]
    file_rows = [("large.csv", "a,b"), ("small.csv", "h")]
    write_text_files(
        lake,
        "landing",
        table(spark, "file_name string, header_text string", file_rows),
        table(
            spark,
            "line_id long, file_name string, line_text string",
            reversed(line_rows),
        ),
        part_bytes=600,
    )
    landing_dir = Path(lake.root) / "landing"
    assert (
        landing_dir / "small.csv/part-0000000.csv"
    ).read_text() == "h\n sooner \nlater\n"
    part_paths = sorted(landing_dir.glob("large.csv/part*"))
    parts = [path.read_text("utf-8").splitlines() for path in part_paths]
    assert len(parts) > 3
    assert {part[0] for part in parts} == {"a,b"}
    assert [line for part in parts for line in part[1:]] == line_texts
    assert lake.landing.read("large.csv").count() == len(list(filter(None, line_texts)))
