"""Registry of logical source names, which decouples models from source locations."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from sparkmart.errors import ConfigurationError
from sparkmart.functions.quoting import identifier, quote_relation
from sparkmart.operators.frames import union_all


@dataclass(frozen=True, kw_only=True)
class Source:
    """A data source: either a file `path`, or the `schema` and `name` of a table or view.

    `updated_at` optionally names the timestamp column used to measure source freshness.
    """

    path: str | None = None
    file_format: str = "parquet"
    schema: str | None = None
    name: str | None = None
    updated_at: str | None = None

    def __post_init__(self) -> None:
        if bool(self.path) == bool(self.name):
            raise ConfigurationError(
                "a source needs either a path or a relation's name"
            )
        if self.name and not self.schema:
            raise ConfigurationError(
                f"the schema of source relation {self.name!r} is undefined"
            )


class SourceRegistry:
    """A project's sources, keyed by case-insensitive logical name."""

    def __init__(self, spark: SparkSession, sources: Mapping[str, Source]):
        self._spark = spark
        self._declared = dict(sources)
        self._by_name = {name.lower(): source for name, source in sources.items()}
        if len(self._by_name) < len(sources):
            raise ConfigurationError(
                f"source names differ only in case: {list(sources)}"
            )

    def read(self, name: str) -> DataFrame:
        """Read the named source as a DataFrame."""
        return self._spark.sql(f"SELECT * FROM {self.in_sql(name)}")

    def in_sql(self, name: str) -> str:
        """Return the source's SQL reference for a FROM clause, e.g. in a view definition."""
        source = self._by_name.get(name.lower())
        if source is None:
            raise ConfigurationError(
                f"unknown source {name!r}; declared: {list(self._declared)}"
            )
        if source.path:
            return f"{identifier(source.file_format)}.{identifier(source.path)}"
        return quote_relation(f"{source.schema}.{source.name}")

    def freshness(self) -> DataFrame:
        """Return one row per source: source_name, n_rows, n_columns and its latest update time."""

        def compute_stats(name: str, source: Source) -> DataFrame:
            df = self.read(name)
            max_updated_at = (
                F.max(source.updated_at) if source.updated_at else lit(None)
            )
            return df.agg(
                lit(name).alias("source_name"),
                count("*").alias("n_rows"),
                lit(len(df.columns)).alias("n_columns"),
                max_updated_at.cast("timestamp_ntz").alias("newest"),
            )

        return union_all(
            compute_stats(name, source) for name, source in self._declared.items()
        )
