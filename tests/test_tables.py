from itertools import count

import pytest

from tests.support import (
    collect_rows,
    table,
)
from tillhouse.errors import SchemaMismatchError
from tillhouse.plans import queries
from tillhouse.sources.lake import LAYERS, Lake, query_tables
from tillhouse.sources.table import Table, collect_scanned_files


def make_sale(order_id, day):
    return (order_id, 1, 1, 1, 5.0, day)


def test_schema_change_requires_replace_schema(spark, lake):
    target = lake.table("gold", "numbers")
    target.overwrite(table(spark, "n int", [(1,)]))
    for new_df in (
        table(spark, "n string", [("x",)]),
        table(spark, "n int, m int", [(2, 3)]),
    ):
        with pytest.raises(SchemaMismatchError):
            target.overwrite(new_df)
    assert collect_rows(target.read()) == [(1,)]
    target.overwrite(new_df, replace_schema=True)
    assert collect_rows(target.read()) == [(2, 3)]


def test_failed_overwrite_preserves_existing_rows(spark, lake):
    target = lake.table("gold", "numbers")
    target.overwrite(spark.range(1))
    with pytest.raises(Exception, match="disk full"):
        target.overwrite(
            spark.range(9).selectExpr("if(id < 8, id, raise_error('disk full')) id")
        )
    assert collect_rows(target.read()) == [(0,)]


def test_multi_file_swap_rolls_back_and_stale_swap_is_rejected(spark, lake):
    target = lake.table("gold", "numbers")
    target.overwrite(spark.range(80, numPartitions=80))
    stale_files = collect_scanned_files(target.scan())
    target.overwrite(spark.range(1))
    with pytest.raises(FileNotFoundError):
        target.swap_in(target.stage(spark.range(5)), replacing=stale_files)
    assert target.read().count() == 1
    target.swaps.undo_last()
    assert collect_scanned_files(target.scan()) == stale_files


def test_two_lakes_cannot_share_namespaces(spark, lake):
    assert lake.create_layers() == [f"{lake.name}_{layer}" for layer in LAYERS]
    with pytest.raises(ValueError):
        Lake(spark, f"{lake.root}-other", lake.name).create_layers()


def test_query_tables_resolves_names_without_leaking_temp_views(spark):
    df = table(spark, "n int", [(1,), (2,)])
    sql = "WITH next AS (SELECT n + 1 AS n FROM numbers) SELECT n, '{n}' FROM next ORDER BY n DESC;"
    assert collect_rows(query_tables(spark, sql, numbers=df)) == [
        (3, "{n}"),
        (2, "{n}"),
    ]
    assert not spark.catalog.tableExists("numbers")


def test_lake_name_rejects_sql_injection(spark):
    with pytest.raises(ValueError):
        Lake(spark, "anywhere", "a; b")


def test_compaction_report(spark, odd_extract):
    report = collect_rows(queries.fact_compaction(spark, odd_extract))
    expected_df = spark.sql(
        "SELECT sale_year, sale_month, count(*), count(DISTINCT sys_hash), nvl(sum(quantity), 0)"
        f" FROM parquet.`{odd_extract}/fact_sales.parquet` GROUP BY ALL"
    )
    assert {row[:5] for row in report} == set(collect_rows(expected_df))
    assert {files_after for *_, files_after in report} == {1}
    assert max(files_before for *_, files_before, _ in report) > 1
