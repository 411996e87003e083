from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from georollup.llm.lookup import skew_aware_lookup
from georollup.session import BROADCAST_ROWS
from tests.llm.corpora import NO_BROADCAST_SETTINGS
from tests.support import settings


def test_skewed_key_is_salted_across_partitions(spark):
    skewed_df = spark.range(0, 24_000, 1, 4).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS key"
    )
    lookup_df = (
        skewed_df.filter("key % 5 != 0")
        .groupBy("key")
        .agg(F.count("*").alias("occurrences"))
    )
    shuffle_join_settings = {
        **NO_BROADCAST_SETTINGS,
        BROADCAST_ROWS.setting: "10",
        "spark.sql.adaptive.skewJoin.enabled": "false",
    }
    with settings(spark, shuffle_join_settings):
        result = skew_aware_lookup(
            skewed_df, lookup_df.withColumn("value", col("key") * 2), salt=col("id")
        )
        is_correct = expr("value <=> if(key % 5 = 0, null, key * 2)")
        partition_counts = (
            result.groupBy(spark_partition_id()).agg(count_if(is_correct)).collect()
        )
    assert sum(count for _, count in partition_counts) == 24_000
    assert max(count for _, count in partition_counts) < 1.2 * 24_000 / 8
