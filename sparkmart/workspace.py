"""Checkpointing and caching helpers for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.errors import ConfigurationError
from sparkmart.session import is_local

SHARED_FOLDER = "spark.checkpoint.dir"
_MAX_CONCURRENT_STEPS = 8
# Spark derives its estimate from Long.MaxValue when the size of a relation is unknown.
_UNKNOWN_SIZE = 2**56


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named in `spark.checkpoint.dir`.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER, None) or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local(spark):
        raise ConfigurationError(
            f"set {SHARED_FOLDER} to a folder that all executors share"
        )
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="sparkmart-"))
    return spark.sparkContext.getCheckpointDir()


def unique_suffix() -> str:
    """Return 12 random hex digits, used to avoid name collisions between runs."""
    return uuid.uuid4().hex[:12]


def make_unique_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark)}/sparkmart/{prefix}_{unique_suffix()}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize `rows` in the shared directory and truncate the lineage."""
    sc = rows.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_folder(rows.sparkSession))
    checkpointed_df = rows.checkpoint()
    if estimated_bytes(checkpointed_df) is not None:
        return checkpointed_df
    # A checkpoint inherits its query's size estimate, and joins multiply estimates. In a loop, the
    # number of digits would grow exponentially until planning stalls, so drop an unusable estimate.
    spark = rows.sparkSession
    plan = checkpointed_df._jdf.logicalPlan()
    jdf_without_stats = spark._jsparkSession.internalCreateDataFrame(
        plan.rdd(), plan.schema(), False
    )
    return DataFrame(jdf_without_stats, spark)


def estimated_bytes(rows: DataFrame) -> int | None:
    """Return the optimizer's size estimate, based on input file sizes, or None if unknown."""
    size_bytes = int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return size_bytes if size_bytes < _UNKNOWN_SIZE else None


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache `rows` for the duration of the block; lost partitions are recomputed from lineage."""
    if rows.is_cached:
        yield rows
        return
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run independent steps concurrently and return their results in order.

    If any step fails, wait for all steps to finish before raising the first failure.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side data, such as catalog entries.

    Using Arrow embeds the rows in the query plan, so executors need no Python worker to read them.
    """
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
