"""Check the physical plan properties that determine how jobs scale to large tables."""

import re

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from georollup.operators.hierarchy import build_ancestor_closure, expand_to_ancestors
from georollup.operators.ordering import top_k
from georollup.operators.skew import salted_join
from georollup.plans.reports import cheapest_hotels_per_place
from georollup.session import GROUP_ROWS
from georollup.sources.stored import StoredTable
from tests.support import settings


def final_plan(df):
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def test_scans_use_column_pruning_and_predicate_pushdown(spark, sample):
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(cheapest_hotels_per_place(spark, sample))
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "place_id:bigint,navigation_path:string",
        "hotel_id:bigint,place_id:bigint,nightly_price:double",
    }
    assert "GreaterThan(nightly_price,0.0)" in plan


def test_expand_to_ancestors_uses_aqe_skew_join(spark):
    places_df = spark.range(500).selectExpr(
        "id AS place_id", "'/0/' || id AS navigation_path"
    )
    hotels_df = spark.range(0, 60_000, 1, 8).selectExpr(
        "*", "if(id % 3 = 0, 7, id % 500) AS place_id"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    }
    with settings(spark, skew_join_conf):
        expanded_df = expand_to_ancestors(
            hotels_df, build_ancestor_closure(places_df), keep_empty=True
        )
        assert "skew=true" in final_plan(
            expanded_df.groupBy("place_id").agg(F.sum("id"))
        )


def test_top_k_applies_partial_limit_before_shuffle(spark):
    df = spark.range(0, 1_000, 1, 4).withColumn("key", col("id") % 2)
    assert re.search(
        r"WindowGroupLimit .* Partial", final_plan(top_k(df, ["key"], ["id"], 3))
    )


def test_upsert_writes_only_batch_rows(spark, tmp_path):
    table = StoredTable(spark, tmp_path)
    table.create(spark.range(10_000))
    files_before = set(tmp_path.rglob("*.parquet"))
    table.upsert(spark.range(5), ["id"])
    changed_files = set(tmp_path.rglob("*.parquet")) ^ files_before
    assert spark.read.parquet(*map(str, changed_files)).distinct().count() == 5
    assert table.read().count() == 10_000


def test_salted_join_distributes_hot_key_across_partitions(spark):
    root_id_expr = "CASE id % 3 WHEN 0 THEN 1 WHEN 1 THEN id END AS root_id"
    df = spark.range(0, 30_000, 1, 8).selectExpr("id", root_id_expr)
    roots_df = spark.range(1, 30_000, 2).selectExpr("id AS root_id", "-id AS value")
    salting_only_conf = {
        GROUP_ROWS.setting: "100",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.enabled": "false",
    }
    with settings(spark, salting_only_conf):
        correct_count = count_if(expr("value <=> if(root_id % 2 = 1, -root_id, null)"))
        joined_df = salted_join(df, roots_df, "root_id")
        counts = [
            count
            for _, count in joined_df.groupBy(spark_partition_id())
            .agg(correct_count)
            .collect()
        ]
    assert sum(counts) == 30_000 and max(counts) < 5_000


@pytest.mark.parametrize("layout", ["partition_by", "bucket_by"])
def test_batch_lookup_prunes_data_and_tombstone_partitions(spark, tmp_path, layout):
    df = spark.range(100).withColumn("day", col("id") % 10)
    table = StoredTable(spark, tmp_path, **{layout: ["day"]})
    table.create(df)
    table.upsert(df.filter("id < 50"), ["id", "day"], delete=df.filter("id >= 90"))
    result_df = table.rows_like(df.filter("id = 3"))
    filters = re.findall(r"PartitionFilters: \[(.*?)\]", final_plan(result_df))
    assert len(filters) >= 3 and all(" = " in predicate for predicate in filters)
    assert sorted(row.id for row in result_df.collect()) == list(range(3, 90, 10))
