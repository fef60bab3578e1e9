"""Track the history of a keyed relation as a type 2 slowly changing dimension (SCD2).

A history table has the key, the tracked values, `valid_from` (inclusive) and `valid_to`
(exclusive, and null while the version is open). Keys deleted from the source stay open, except
with `snapshot_with_hard_deletes`.

The table is partitioned by an additional column, `shelf`. One partition holds the open versions,
and each run writes the versions it closes to a new partition.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array,
    array_compact,
    bool_or,
    coalesce,
    col,
    count,
    first,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from sparkmart.errors import ConfigurationError, KeyViolationError
from sparkmart.functions.quoting import quote_relation
from sparkmart.operators.batches import split_into_batches
from sparkmart.operators.cursors import HighMark
from sparkmart.operators.definitions import Layout
from sparkmart.operators.frames import any_null, columns_except, row_hash
from sparkmart.operators.merges import find_key_violations
from sparkmart.operators.ordering import get_max_group_size, running
from sparkmart.operators.publishing import recover
from sparkmart.operators.tables import build_table, replace_partitions
from sparkmart.session import max_group_rows
from sparkmart.workspace import checkpoint, unique_suffix

VALID_FROM = "valid_from"
VALID_TO = "valid_to"

_PARTITION_COLUMN = "shelf"
_OPEN_PARTITION = "open"
_SEEN_AT = "_seen_at"
_PREVIOUS_STATE = "_earlier"


def snapshot_by_timestamp(
    extracts: DataFrame,
    target: str,
    key: Sequence[str],
    *,
    extracted_at: str,
    updated_at: str,
) -> DataFrame:
    """Apply extracts to a history table, opening a version whenever a key's `updated_at` advances.

    The version is valid from `updated_at`. Rows whose `updated_at` is null, or no later than the
    open version, are ignored. Loading extracts together or one at a time gives the same history.
    Exact duplicates count once; an extract with a null key or conflicting rows for a key is
    rejected. Returns the stored history.
    """
    extracts, max_rows_per_key = _verified(extracts, key, extracted_at)
    candidates = extracts.withColumnsRenamed(
        {extracted_at: _SEEN_AT, updated_at: VALID_FROM}
    )
    history = _HistoryTable(extracts.sparkSession, target)
    versions = _filter_changed_versions(
        history.open_versions,
        candidates.where(col(VALID_FROM).isNotNull()),
        key,
        max_rows_per_key,
        state=col(VALID_FROM),
        differs=lambda previous: col(VALID_FROM) > previous,
    )
    return history.replace(versions)


def snapshot_by_columns(
    extracts: DataFrame,
    target: str,
    key: Sequence[str],
    *,
    extracted_at: str,
    checked: Sequence[str],
) -> DataFrame:
    """Apply extracts to a history table, opening a version whenever a `checked` column changes.

    The version is valid from its extract time, and comparisons are null-safe. Extracts no later
    than the latest stored version are ignored. Otherwise behaves like `snapshot_by_timestamp`.
    """
    history = _HistoryTable(extracts.sparkSession, target)
    if history.open_versions is not None:
        watermark = HighMark.of(history.open_versions, VALID_FROM)
        extracts = watermark.rows_beyond(extracts, extracted_at)
    extracts, max_rows_per_key = _verified(extracts, key, extracted_at)
    candidates = extracts.withColumnRenamed(extracted_at, _SEEN_AT)
    checked_values = struct(*checked)
    versions = _filter_changed_versions(
        history.open_versions,
        candidates.withColumn(VALID_FROM, col(_SEEN_AT)),
        key,
        max_rows_per_key,
        state=struct(VALID_FROM, checked_values.alias("checked")),
        differs=lambda previous: checked_values != previous["checked"],
    )
    return history.replace(versions)


def snapshot_with_hard_deletes(
    extract: DataFrame,
    target: str,
    key: Sequence[str],
    *,
    extracted_at: str,
    checked: Sequence[str],
) -> DataFrame:
    """Apply one full extract like `snapshot_by_columns`, also closing versions of missing keys.

    A key that reappears opens a new version, leaving a gap in its history. An empty extract is
    treated as a failed batch rather than a deletion of every key, and changes nothing.
    """
    history = _HistoryTable(extract.sparkSession, target)
    if history.rows is not None:
        watermark = HighMark.of(history.rows, coalesce(VALID_TO, VALID_FROM))
        extract = watermark.rows_beyond(extract, extracted_at)
    batch, *extra_batches = split_into_batches(extract, extracted_at)
    if extra_batches:
        raise ConfigurationError(
            f"expected one extract for {target}, but got {len(extra_batches) + 1}"
        )
    extract, _ = _verified(extract, key, extracted_at)

    time_type = extract.schema[extracted_at].dataType
    value_columns = columns_except(extract, *key, extracted_at)
    validity_columns = [
        col(extracted_at).alias(VALID_FROM),
        lit(None).cast(time_type).alias(VALID_TO),
    ]
    incoming_versions = extract.select(*key, *value_columns, *validity_columns)
    if history.open_versions is None:
        return history.replace(incoming_versions.distinct())
    if batch.label is None:
        return read_history(extract.sparkSession, target)
    closed_at = lit(batch.label).cast(time_type)
    return history.replace(
        _reconcile_versions(
            history.open_versions, incoming_versions, key, checked, closed_at
        )
    )


def read_history(spark: SparkSession, table: str) -> DataFrame:
    """Read a history table without its partition column."""
    return spark.table(quote_relation(table)).drop(_PARTITION_COLUMN)


def merge_versions(
    changes: DataFrame,
    target: str,
    key: Sequence[str],
    *,
    extracted_at: str,
    updated_at: str,
) -> DataFrame:
    """Merge possibly out-of-order changes into a history table and return the stored history.

    Each key has one version per distinct non-null `updated_at`, so late-arriving rows are inserted
    before newer versions. If several rows share a version, the earliest extracted supplies the
    values; the history retains `extracted_at` for this purpose.

    The table is bucketed by key, so the versions affected by a batch are found without shuffling
    the rest. A partition of closed versions is rewritten only if one of them changes.
    """
    history = _HistoryTable(
        changes.sparkSession,
        target,
        Layout(partition_by=[_PARTITION_COLUMN], bucket_by=key),
    )
    version_key = [*key, VALID_FROM]
    incoming_rows = changes.withColumnRenamed(updated_at, VALID_FROM).dropna(
        subset=version_key
    )
    value_columns = columns_except(incoming_rows, *version_key)
    incoming_keys = incoming_rows.select(*key).distinct()

    def build_versions(candidates: DataFrame, *extra_aggs: Column) -> DataFrame:
        earliest_values = min_by(struct(*value_columns), extracted_at).alias("_first")
        versions = checkpoint(
            candidates.groupBy(*version_key).agg(earliest_values, *extra_aggs)
        )
        return _with_valid_to(versions, key, get_max_group_size(versions, key))

    def prepare_for_write(versions: DataFrame) -> DataFrame:
        return history.layout.arrange(
            versions.select(*key, "_first.*", VALID_FROM, VALID_TO)
        )

    if history.rows is None:
        return history.replace(prepare_for_write(build_versions(incoming_rows)))

    stored_state = struct(
        _PARTITION_COLUMN, struct(extracted_at, VALID_TO).alias("state")
    ).alias("_stored")
    affected_rows = history.rows.join(incoming_keys, list(key), "left_semi").select(
        *incoming_rows.columns, stored_state
    )
    combined_rows = incoming_rows.unionByName(affected_rows, allowMissingColumns=True)
    versions = build_versions(combined_rows, F.max("_stored").alias("_stored"))

    old_partition = coalesce(f"_stored.{_PARTITION_COLUMN}", lit(_OPEN_PARTITION))
    is_changed = ~col("_stored.state").eqNullSafe(
        struct(f"_first.{extracted_at}", VALID_TO)
    )
    partitions = [
        row[0]
        for row in versions.where(is_changed).select(old_partition).distinct().collect()
    ]
    retained_rows = history.rows.where(col(_PARTITION_COLUMN).isin(partitions)).join(
        incoming_keys, list(key), "left_anti"
    )
    return history.replace(
        prepare_for_write(versions.where(old_partition.isin(partitions))),
        partitions,
        retained_rows,
    )


class _HistoryTable:
    """An SCD2 history table. `rows` is None before the first run."""

    def __init__(
        self,
        spark: SparkSession,
        target: str,
        layout: Layout = Layout([_PARTITION_COLUMN]),
    ):
        self._spark, self._target = spark, target
        self._stored = recover(spark, target)
        self.rows = spark.table(quote_relation(target)) if self._stored else None
        self.layout = self._stored.layout if self._stored else layout

    @property
    def open_versions(self) -> DataFrame | None:
        return (
            None
            if self.rows is None
            else self.rows.where(col(_PARTITION_COLUMN) == _OPEN_PARTITION).drop(
                _PARTITION_COLUMN
            )
        )

    def replace(
        self,
        versions: DataFrame,
        partitions: Sequence[str] = (_OPEN_PARTITION,),
        retained_rows: DataFrame | None = None,
    ) -> DataFrame:
        """Clear `partitions` except for `retained_rows`, add `versions`, and return the history."""
        partition_value = when(col(VALID_TO).isNull(), _OPEN_PARTITION).otherwise(
            f"closed_{unique_suffix()}"
        )
        output_df = versions.withColumn(_PARTITION_COLUMN, partition_value)
        if retained_rows is not None:
            output_df = output_df.unionByName(retained_rows)
        if self._stored is None:
            build_table(output_df, self._target, self.layout, arranged=True)
        else:
            replace_partitions(
                output_df,
                self._target,
                self._stored,
                [{_PARTITION_COLUMN: p} for p in partitions],
            )
        return read_history(self._spark, self._target)


def _verified(
    extracts: DataFrame, key: Sequence[str], extracted_at: str
) -> tuple[DataFrame, int]:
    """Reject null or conflicting keys, and return the rows and the estimated maximum rows per key.

    Exact duplicates never open a version, so they are removed only if they could overload a task.
    """
    extract_key = [*key, extracted_at]
    content_hash = row_hash(extracts)
    is_invalid = any_null(extract_key) | (F.min(content_hash) < F.max(content_hash))
    key_stats = extracts.groupBy(*extract_key).agg(
        is_invalid.alias("_is_broken"), count("*").alias("_n")
    )
    has_violations, max_duplicates, n_extracts = key_stats.agg(
        bool_or("_is_broken"), F.max("_n"), approx_count_distinct(extracted_at, 0.3)
    ).first()
    if has_violations:
        violations = checkpoint(find_key_violations(extracts.distinct(), extract_key))
        raise KeyViolationError(
            f"an extract has null or repeated {list(key)}", violations
        )
    max_rows_per_key = n_extracts * (max_duplicates or 0)
    if max_rows_per_key < max_group_rows(extracts.sparkSession):
        return extracts, max_rows_per_key
    return extracts.distinct(), n_extracts


def _reconcile_versions(
    open_versions: DataFrame,
    incoming_versions: DataFrame,
    key: Sequence[str],
    checked: Sequence[str],
    closed_at: Column,
) -> DataFrame:
    """Keep unchanged versions open, close changed or deleted ones, and add new versions."""
    version_struct = struct(*columns_except(incoming_versions, *key))
    combined_df = open_versions.select(*key, version_struct.alias("old")).unionByName(
        incoming_versions.select(*key, version_struct.alias("new")),
        allowMissingColumns=True,
    )
    paired_df = combined_df.groupBy(*key).agg(
        first("old", ignorenulls=True).alias("old"),
        first("new", ignorenulls=True).alias("new"),
    )
    old, new = col("old"), col("new")
    before, after = (
        when(side.isNotNull(), struct(*[side[name].alias(name) for name in checked]))
        for side in (old, new)
    )
    changed_versions = array_compact(array(old.withField(VALID_TO, closed_at), new))
    return paired_df.select(
        *key, inline(when(before == after, array(old)).otherwise(changed_versions))
    )


def _filter_changed_versions(
    open_versions: DataFrame | None,
    candidates: DataFrame,
    key: Sequence[str],
    max_rows_per_key: int,
    *,
    state: Column,
    differs: Callable[[Column], Column],
) -> DataFrame:
    """Keep the candidates that differ from the maximum preceding `state` for their key.

    Open versions are treated as the earliest rows and are included in the result.
    """
    if open_versions is not None:
        baseline_df = open_versions.drop(VALID_TO).withColumn(_SEEN_AT, lit(None))
        candidates = candidates.unionByName(baseline_df)
    comparison_df = running(
        candidates,
        _PREVIOUS_STATE,
        F.max,
        state,
        within=key,
        order_by=[_SEEN_AT],
        largest=max_rows_per_key + 1,
    )
    versions = comparison_df.where(
        col(_PREVIOUS_STATE).isNull() | differs(col(_PREVIOUS_STATE))
    )
    value_columns = columns_except(
        versions, *key, VALID_FROM, _SEEN_AT, _PREVIOUS_STATE
    )
    return _with_valid_to(
        versions.select(*key, *value_columns, VALID_FROM), key, max_rows_per_key + 1
    )


def _with_valid_to(
    versions: DataFrame, key: Sequence[str], max_rows_per_key: int
) -> DataFrame:
    """Set each version's `valid_to` to the `valid_from` of the next version for its key."""
    valid_from = col(VALID_FROM)
    return running(
        versions,
        VALID_TO,
        F.min,
        valid_from,
        within=key,
        order_by=[valid_from.desc()],
        largest=max_rows_per_key,
    )
