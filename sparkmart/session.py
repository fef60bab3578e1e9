"""Recommended Spark session setup and library-specific configuration."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

BROADCAST_BYTES = "spark.sparkmart.broadcastBytes"
BUCKETS = "spark.sparkmart.buckets"
BUCKET_BYTES = "spark.sparkmart.bucketBytes"
GROUP_ROWS = "spark.sparkmart.groupRows"
JDBC_URL = "spark.sparkmart.jdbcUrl"

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Above 2,000 shuffle partitions Spark averages block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site costs several JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Loads run the same query plans for every batch, so cache and share the generated code.
    "spark.sql.codegen.cache.maxEntries": "1000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Start a session with the recommended settings, overridden by `settings`.

    The library gives the same results on any session; these settings are only for tuning.
    """
    builder = SparkSession.builder.appName("sparkmart")
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the same catalog and an isolated copy of the configuration."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        session.conf.set(key, value)
    return session


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the library's broadcast join threshold, as a maximum measured size in bytes."""
    return int(spark.conf.get(BROADCAST_BYTES, str(64 * 2**20)))


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession) -> int:
    """Return the number of buckets for a new keyed table; by default one per cluster core.

    With dynamic allocation few cores may be available yet, so the shuffle partition count is used.
    """
    is_dynamic = (
        spark.conf.get("spark.dynamicAllocation.enabled", "false").lower() == "true"
    )
    default = (
        shuffle_partitions(spark)
        if is_dynamic
        else spark.sparkContext.defaultParallelism
    )
    return int(spark.conf.get(BUCKETS, str(default)))


def bucket_bytes(spark: SparkSession) -> int:
    """Return the average on-disk bucket size above which a merged table gets more buckets."""
    return int(spark.conf.get(BUCKET_BYTES, str(2**30)))


def max_group_rows(spark: SparkSession) -> int:
    """Return the maximum rows per group that a single task may sort; larger groups are split."""
    return int(spark.conf.get(GROUP_ROWS, "100000"))
