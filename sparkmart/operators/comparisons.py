"""Compare two relations, or consecutive extracts of the same relation."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    lead,
    posexplode,
    row_number,
    struct,
    when,
)

from sparkmart.errors import VerificationError
from sparkmart.functions.text import concat_matching_names
from sparkmart.operators.frames import columns_except, row_hash, union_all
from sparkmart.operators.joins import join_dimension
from sparkmart.workspace import checkpoint


def require_same_rows(*dfs: DataFrame) -> None:
    """Verify that the DataFrames contain the same rows, including duplicates, in any order.

    Compares row counts and sums of 64-bit row hashes to avoid shuffling the rows.
    """
    fingerprint_exprs = [count("*"), F.sum(row_hash(dfs[0]).cast("decimal(38,0)"))]
    fingerprints = union_all(df.agg(*fingerprint_exprs) for df in dfs).collect()
    if any(fingerprint != fingerprints[0] for fingerprint in fingerprints):
        raise VerificationError(
            f"the rows differ; their counts are {[f[0] for f in fingerprints]}"
        )


def diff_extracts(
    extracts: DataFrame, key: Sequence[str], extracted_at: str
) -> DataFrame:
    """Return the differences between each full extract and the previous one.

    Emits one row per later extract and differing key, with `change` ('added', 'removed' or
    'changed') and, for changed rows, `changed_columns`. Rows that share a key within an extract
    must be exact duplicates.
    """
    value_columns = columns_except(extracts, *key, extracted_at)
    # An unpartitioned window is safe here: it processes only one row per extract.
    extract_window = Window.orderBy(extracted_at)
    comparison_times = (
        extracts.select(extracted_at)
        .distinct()
        .select(
            extracted_at,
            when(row_number().over(extract_window) > 1, col(extracted_at)).alias(
                "_own"
            ),
            lead(extracted_at).over(extract_window).alias("_next"),
        )
    )
    # Each row is the "after" side for its own extract and the "before" side for the next one.
    exploded_df = join_dimension(
        extracts, checkpoint(comparison_times), [extracted_at]
    ).select(
        *key,
        struct(*value_columns).alias("_row"),
        posexplode(array("_next", "_own")).alias("_is_later", "_compared_at"),
    )
    before_agg, after_agg = (
        first(when(col("_is_later") == side, col("_row")), ignorenulls=True)
        for side in (0, 1)
    )
    paired_df = (
        exploded_df.where(col("_compared_at").isNotNull())
        .groupBy(col("_compared_at").alias(extracted_at), *key)
        .agg(before_agg.alias("_earlier"), after_agg.alias("_later"))
    )
    before, after = col("_earlier"), col("_later")
    change_type = (
        when(before.isNull(), "added")
        .when(after.isNull(), "removed")
        .otherwise("changed")
    )
    changed_columns = concat_matching_names(
        (name, ~before[name].eqNullSafe(after[name])) for name in value_columns
    )
    return paired_df.where(~before.eqNullSafe(after)).select(
        extracted_at,
        *key,
        change_type.alias("change"),
        when(change_type == "changed", changed_columns).alias("changed_columns"),
    )
