"""Point-in-time (as-of) joins between facts and a history table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, max_by

from sparkmart.operators.history import VALID_FROM, VALID_TO
from sparkmart.operators.joins import join_dimension
from sparkmart.operators.ordering import get_max_group_size, with_group_row_numbers
from sparkmart.workspace import checkpoint

# Maximum number of versions, or blocks of versions, compared with each fact in a single join.
_FAN_OUT = 64


def as_of_join(
    facts: DataFrame,
    history: DataFrame,
    key: Sequence[str],
    time_column: str,
    *,
    fact_keys: DataFrame | None = None,
) -> DataFrame:
    """Left join each fact to the version of its key that was valid at `time_column`.

    Unmatched facts get nulls, and no fact is dropped or duplicated. When a key has many versions,
    facts are first matched to blocks of versions, as in a search tree, so the cost is logarithmic
    in the length of the history. See `join_dimension` for `fact_keys`.
    """
    start, end = col(VALID_FROM), col(VALID_TO)
    is_valid = [start <= col(time_column), end.isNull() | (col(time_column) < end)]
    fact_keys = facts.select(*key) if fact_keys is None else fact_keys

    def range_join(df: DataFrame, intervals: DataFrame, on: Sequence[str]) -> DataFrame:
        return join_dimension(
            df, intervals, on, "left", conditions=is_valid, fact_keys=fact_keys
        )

    max_versions = get_max_group_size(history, key)
    block_sizes = [
        _FAN_OUT**n
        for n in range(max_versions.bit_length(), 0, -1)
        if _FAN_OUT**n < max_versions
    ]
    if block_sizes:
        numbered_df = with_group_row_numbers(
            history, "_place", within=key, order_by=[VALID_FROM], largest=max_versions
        )
        block_columns = {
            f"_block_{size}": floor((col("_place") - 1) / size) for size in block_sizes
        }
        history = checkpoint(numbered_df.withColumns(block_columns).drop("_place"))

    block_keys: list[str] = []
    for size in block_sizes:
        intervals = history.groupBy(*key, *block_keys, f"_block_{size}").agg(
            F.min(VALID_FROM).alias(VALID_FROM),
            max_by(VALID_TO, VALID_FROM).alias(VALID_TO),
        )
        facts = range_join(facts, intervals, [*key, *block_keys]).drop(
            VALID_FROM, VALID_TO
        )
        block_keys.append(f"_block_{size}")
    return range_join(facts, history, [*key, *block_keys]).drop(*block_keys)
