"""Test the query plan and session properties that jobs need to run on a large cluster."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import (
    HEADER,
    write_landing_file,
    settings,
)
from tillhouse.models.recommendations import recommend
from tillhouse.operators.joins import lookup
from tillhouse.plans.silver import to_silver
from tillhouse.runtime import scratch_folder


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def mock_session(master, conf):
    context = SimpleNamespace(
        master=master, getCheckpointDir=lambda: None, setCheckpointDir=str
    )
    return SimpleNamespace(conf=conf, sparkContext=context)


def test_scratch_folder_requires_shared_checkpoint_dir_on_cluster():
    session = mock_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert scratch_folder(session, "lake").startswith("hdfs:///shared/lake-")
    with pytest.raises(ValueError):
        scratch_folder(mock_session("yarn", {}), "lake")


def test_landing_to_silver_has_no_shuffle_or_python_udf(lake, capsys):
    write_landing_file(lake, "a.csv", HEADER)
    plan = get_query_plan(to_silver(lake.landing.read("a.csv"), keep=()), capsys)
    assert not re.search("Exchange|Python", plan)


def test_lookup_against_aggregate_uses_skew_join(spark, capsys):
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    }
    df = spark.range(50_000, numPartitions=8).selectExpr(
        "if(id % 9 = 0, id % 99, 1) key", "id"
    )
    with settings(spark, skew_join_conf):
        totals_df = lookup(df, df.groupBy("key").count(), ["key"]).agg(
            F.sum("id"), F.sum("count")
        )
        totals_df.collect()
        assert "skew=true" in get_query_plan(totals_df, capsys)


def test_recommendations_avoid_quadratic_growth_when_customers_buy_every_product(spark):
    purchases_df = spark.range(40_000).selectExpr(
        "explode(array(-1, -2, -3, -4, -5, id div 4)) AS customer_id",
        "id AS product_id",
        "1 AS quantity",
        "DATE '2024-01-01' AS order_date",
        "TIMESTAMP '2025-01-01' AS sys_imported_at",
    )
    assert recommend(purchases_df).count() == 10 * 10_000
