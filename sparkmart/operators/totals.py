"""Maintain summary tables incrementally by applying each batch's delta.

Each summary has a state table, `<summary>__state`, that tracks the rows aggregated so far. Every
run adds one partition to it, proportional in size to the batch. Every few runs, the partitions are
compacted into one with a single row per key, so superseded rows and files don't accumulate.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, create_map, explode, lit, struct, when

from sparkmart.errors import ConfigurationError
from sparkmart.functions.quoting import quote_relation
from sparkmart.operators.definitions import Layout
from sparkmart.operators.frames import (
    latest_per_key,
    columns_except,
    filter_to_batch_range,
)
from sparkmart.operators.publishing import recover
from sparkmart.operators.tables import (
    build_table,
    ensure_table,
    overwrite_partition,
    replace_table,
)

_LAST_RUN_PROPERTY = "sparkmart.last_run"
_RUN_COLUMN = "run_no"
_RUNS_PER_FOLD = 8


class SummaryRun:
    """A single atomic update of a summary table and its state.

    The summary records the last committed run number and is published after the state is written.
    State with a later run number comes from an interrupted run, and is ignored and overwritten.
    """

    def __init__(self, spark: SparkSession, summary: str, number: int | None = None):
        definition = recover(spark, summary)
        if definition and _LAST_RUN_PROPERTY not in definition.properties:
            raise ConfigurationError(
                f"{summary} exists, but wasn't built as a running summary"
            )
        self._spark = spark
        self._summary = summary
        self._state = f"{summary}__state"
        self._properties = definition.properties if definition else {}
        self._last = int(self._properties.get(_LAST_RUN_PROPERTY, -1))
        self._number = self._last + 1 if number is None else number
        # A stream replays only its latest batch. If its batch IDs reset, new rows would be skipped.
        if self._number < self._last:
            raise ConfigurationError(
                f"{summary} is at run {self._last}, past run {self._number}"
            )

    @property
    def is_applied(self) -> bool:
        """Whether this run has already been committed to the summary."""
        return self._number == self._last

    def earlier_state(
        self, compact: Callable[[DataFrame], DataFrame]
    ) -> DataFrame | None:
        """Return the state written by committed runs, or None if there are none yet.

        When compaction is due, `compact` reduces the state to the rows that are still needed.
        """
        if self._last < 0:
            return None
        state_def = recover(self._spark, self._state)
        committed = col(_RUN_COLUMN) <= self._last
        if self._last // _RUNS_PER_FOLD < self._number // _RUNS_PER_FOLD:
            df = compact(self._read_state(committed)).withColumn(
                _RUN_COLUMN, lit(self._last)
            )
            df = state_def.layout.arrange(df).sortWithinPartitions(
                *state_def.layout.bucket_by
            )
            replace_table(df, self._state, state_def, state_def, arranged=True)
        return self._read_state(committed)

    def remember(self, rows: DataFrame, key: Sequence[str]) -> DataFrame:
        """Write this run's state, bucketed by `key` for lookups, and read it back."""
        run_df = rows.withColumn(_RUN_COLUMN, lit(self._number))
        state_def = ensure_table(
            run_df, self._state, Layout(partition_by=[_RUN_COLUMN], bucket_by=key)
        )
        partition = {_RUN_COLUMN: str(self._number)}
        overwrite_partition(
            state_def.layout.arrange(run_df), self._state, state_def, partition
        )
        return self._read_state(col(_RUN_COLUMN) == self._number)

    def plus(
        self, delta_df: DataFrame, group_by: Sequence[str], maxima: Sequence[str] = ()
    ) -> DataFrame:
        """Return the summary merged with `delta_df`, using max for `maxima` and sum otherwise."""
        if self._last < 0:
            return delta_df
        types = dict(delta_df.dtypes)
        measures = [
            (F.max(name) if name in maxima else F.sum(name))
            .cast(types[name])
            .alias(name)
            for name in columns_except(delta_df, *group_by)
        ]
        combined_df = self._spark.table(quote_relation(self._summary)).unionByName(
            delta_df
        )
        return combined_df.groupBy(*group_by).agg(*measures)

    def publish(self, totals: DataFrame) -> None:
        """Commit the run by replacing the summary table."""
        properties = {**self._properties, _LAST_RUN_PROPERTY: str(self._number)}
        build_table(totals, self._summary, properties=properties)

    def _read_state(self, run_filter: Column) -> DataFrame:
        return (
            self._spark.table(quote_relation(self._state))
            .where(run_filter)
            .drop(_RUN_COLUMN)
        )


def update_current_totals(
    batch: DataFrame,
    target: str,
    *,
    key: Sequence[str],
    newer_by: Sequence[str],
    counted: Column,
    group_by: Sequence[str],
    sums: Mapping[str, str],
) -> None:
    """Incrementally update a summary of the latest row per key from a batch of row versions.

    For each group, n_rows counts the latest rows that satisfy `counted`. `sums` maps each total's
    name to its source column; `<total>_values` counts that column's non-null values. An updated
    row is retracted from its previous group, and empty groups are dropped. Stale and duplicate
    versions are ignored.
    """
    run = SummaryRun(batch.sparkSession, target)
    state = run.earlier_state(lambda rows: latest_per_key(rows, key, ["newest"]))
    changes = run.remember(_find_version_changes(batch, state, key, newer_by), key)

    weighted = changes.select(
        explode(create_map(lit(1), "newest", lit(-1), "displaced"))
    )
    deltas = weighted.dropna().select(col("key").alias("_sign"), "value.*")
    sign = col("_sign")
    measures = [F.sum(sign).alias("n_rows")]
    for total, name in sums.items():
        measures.append(
            F.sum(when(sign > 0, col(name)).otherwise(-col(name))).alias(total)
        )
        measures.append(
            F.sum(sign * col(name).isNotNull().cast("int")).alias(f"{total}_values")
        )
    totals = run.plus(deltas.where(counted).groupBy(*group_by).agg(*measures), group_by)

    null_if_empty = {
        total: when(col(f"{total}_values") > 0, col(total)) for total in sums
    }
    run.publish(totals.where(col("n_rows") > 0).withColumns(null_if_empty))


def update_feed_totals(
    batch: DataFrame,
    batch_id: int,
    target: str,
    *,
    row_id: str,
    summarize: Callable[[DataFrame], DataFrame],
    group_by: Sequence[str],
    maxima: Sequence[str] = (),
) -> None:
    """Apply a feed's next batch to a summary idempotently, using `batch_id` to skip replays.

    Rows with the same `row_id` must be exact duplicates. `summarize` receives the deduplicated
    batch with two extra columns: copies, the row's count in this batch, and is_new, which is false
    if the row appeared in an earlier batch. It returns the `group_by` columns and the measures.
    """
    run = SummaryRun(batch.sparkSession, target, batch_id)
    if run.is_applied:
        return
    deduped_df = batch.groupBy(*batch.columns).agg(count("*").alias("copies"))
    state = run.earlier_state(lambda rows: rows.where("is_new"))
    if state is None:
        deduped_df = deduped_df.withColumn("is_new", lit(True))
    else:
        seen_df = filter_to_batch_range(state.where("is_new"), batch, row_id)
        seen_df = seen_df.select(row_id, lit(False).alias("is_new"))
        deduped_df = deduped_df.join(seen_df, row_id, "left").fillna({"is_new": True})
    run.publish(
        run.plus(summarize(run.remember(deduped_df, [row_id])), group_by, maxima)
    )


def _find_version_changes(
    batch: DataFrame,
    state: DataFrame | None,
    key: Sequence[str],
    newer_by: Sequence[str],
) -> DataFrame:
    """Return the latest row and the stored row it supersedes, if any, for each new or updated key.

    Each row's struct starts with the `newer_by` columns, so the maximum struct is the latest row.
    """
    row_struct = struct(*newer_by, *columns_except(batch, *key, *newer_by))
    versions = batch.select(
        *key, row_struct.alias("newest"), lit(False).alias("is_stored")
    )
    if state is not None:
        existing_df = state.join(batch.select(*key).distinct(), list(key), "left_semi")
        versions = versions.union(existing_df.select(*key, "newest", lit(True)))
    return (
        versions.groupBy(*key)
        .agg(
            F.max("newest").alias("newest"),
            F.max(when(col("is_stored"), col("newest"))).alias("displaced"),
        )
        .where(~col("newest").eqNullSafe(col("displaced")))
    )
