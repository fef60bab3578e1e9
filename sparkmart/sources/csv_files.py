"""Read and write CSV files losslessly.

Nulls stay distinct from empty strings, and spaces, quotes, backslashes and newlines are preserved.
Spark's default CSV options guarantee none of this.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from sparkmart.workspace import unique_suffix

_DIALECT = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def write_csv(df: DataFrame, folder: str) -> None:
    """Write a DataFrame to a new folder of CSV files, each with a header."""
    df.write.options(
        **_DIALECT,
        timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
        timestampNTZFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
    ).csv(folder)


def read_csv(spark: SparkSession, folder: str, schema: StructType | str) -> DataFrame:
    """Read CSV files with an explicit schema, failing on a header mismatch or malformed record.

    Records may span lines, so each file is read by one task.
    """
    return spark.read.options(
        **_DIALECT,
        multiLine="true",
        mode="FAILFAST",
        enforceSchema="false",
        # Unquoted empty fields are always null. The default nullValue makes quoted ones null too.
        nullValue=f"null-{unique_suffix()}",
    ).csv(folder, schema)
