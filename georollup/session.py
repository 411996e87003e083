"""Recommended Spark session settings and size thresholds for tuning the operators."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join keys even if that adds a shuffle for the next operator.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.session.timeZone": "UTC",
    # Streaming state holds the latest change for every hotel, which outgrows the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # Loops and streams rerun the same plans, but use more than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}


@dataclass(frozen=True)
class SizeThreshold:
    """A size at which an operator switches strategy. Thresholds never affect results."""

    setting: str
    default: int

    def of(self, spark: SparkSession) -> int:
        value = int(spark.conf.get(self.setting, str(self.default)))
        if value < 1:
            raise ValueError(f"{self.setting} must be positive, got {value}")
        return value


#: Maximum rows per group sorted by a single task; larger groups are range-partitioned.
GROUP_ROWS = SizeThreshold("spark.georollup.groupRows", 500_000)
#: Maximum prices shuffled per place in a dense area; above this they are only counted.
CIRCLE_ROWS = SizeThreshold("spark.georollup.circleRows", 300)
#: Rows per block on each side of a many-to-many join.
BLOCK_ROWS = SizeThreshold("spark.georollup.blockRows", 2_000)
#: Maximum number of skewed keys to broadcast.
BROADCAST_ROWS = SizeThreshold("spark.georollup.broadcastRows", 500_000)
#: Number of buckets for a new stored table that is queried by key.
TABLE_BUCKETS = SizeThreshold("spark.georollup.tableBuckets", 16)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings, overridden by ``settings``."""
    conf = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName(app_name).config(map=conf).getOrCreate()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether tasks run as driver threads rather than on separate executors."""
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")
