"""SparkSession builder with recommended settings. The jobs also run with any other session."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # Boosting checkpoints its working table repeatedly; let Spark clean up stale checkpoints.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every expression doubles the cost of building plans.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because per-member streaming state grows too large for the JVM heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def local_settings(cores: int, scratch_dir: str, memory: str = "6g") -> dict[str, str]:
    """Return Spark settings for local mode, with intermediate results in ``scratch_dir``."""
    return {
        "spark.master": f"local[{cores}]",
        "spark.checkpoint.dir": str(scratch_dir),
        "spark.driver.memory": memory,
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        "spark.sql.shuffle.partitions": str(cores),
        # The remaining settings reduce fixed overhead, which dominates on small tables.
        "spark.python.unix.domain.socket.enabled": "true",
        "spark.sql.artifact.isolation.enabled": "false",
        "spark.sql.codegen.cache.maxEntries": "5000",
        "spark.buffer.pageSize": "4m",
    }


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a SparkSession; ``settings`` extend and override the recommended settings."""
    config = {**RECOMMENDED_SETTINGS, **(settings or {})}
    return SparkSession.builder.appName("staymark").config(map=config).getOrCreate()
