"""Read and write text files as a DataFrame of file_name, line_no (1-based) and line_text."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    floor,
    left,
    length,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    url_decode,
    url_encode,
)

from sparkmart.operators.joins import join_dimension
from sparkmart.session import max_group_rows
from sparkmart.workspace import checkpoint

# Suffix of each file's partition directory. Also stops Spark inferring a numeric partition type.
_PARTS_SUFFIX = ".pieces"


def write_lines(lines: DataFrame, folder: str) -> None:
    """Write lines to text files in a new folder, in order and with CRLF endings.

    Each file becomes a directory of consecutive parts, so large files are written in parallel. A
    missing first line is written as an empty one, so the first record isn't read as the header.
    """
    placeholder_headers = (
        lines.groupBy("file_name")
        .agg(F.min("line_no").alias("first_line"))
        .where(col("first_line") > 1)
        .select("file_name", lit(1).alias("line_no"), lit("").alias("line_text"))
    )
    parts = lines.unionByName(placeholder_headers).select(
        concat(url_encode("file_name"), lit(_PARTS_SUFFIX)).alias("file"),
        floor(col("line_no") / max_group_rows(lines.sparkSession)).alias("piece"),
        "line_no",
        "line_text",
    )
    sorted_df = parts.repartition("file", "piece").sortWithinPartitions(
        "file", "piece", "line_no"
    )
    sorted_df.drop("line_no").write.partitionBy("file", "piece").text(
        folder, lineSep="\r\n"
    )


def read_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read a folder of plain text files, or the output of `write_lines`. Lines end in LF or CRLF.

    Large files are read in parallel blocks. Lines are numbered within each block, then offset by
    the line count of the preceding blocks, which avoids shuffling the lines themselves.
    """
    raw_df = spark.read.text(folder, lineSep="\n")
    if "piece" in raw_df.columns:
        file_name = url_decode(left("file", length("file") - len(_PARTS_SUFFIX)))
        part_no = col("piece")
    else:
        file_name = url_decode(_escape_plus_signs("_metadata.file_name"))
        part_no = lit(0)
    indexed_lines = checkpoint(
        raw_df.select(
            file_name.alias("file_name"),
            part_no.alias("piece"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("place"),
            regexp_replace("value", r"\r\z", "").alias("line_text"),
        )
    )

    block_key = ["file_name", "piece", "block"]
    window = Window.partitionBy("file_name").orderBy("piece", "block")
    block_offsets = (
        indexed_lines.groupBy(*block_key)
        .agg(count("*").alias("n_lines"), F.max("place").alias("last_place"))
        .select(
            *block_key,
            (F.sum("n_lines").over(window) - col("last_place")).alias("shift")
        )
    )
    line_no = (col("place") + col("shift")).alias("line_no")
    lines_with_offsets = join_dimension(
        indexed_lines, checkpoint(block_offsets), block_key
    )
    return lines_with_offsets.select("file_name", line_no, "line_text")


def _escape_plus_signs(uri_column: str) -> Column:
    """Percent-encode literal plus signs in a URI, which `url_decode` would turn into spaces."""
    return replace(uri_column, lit("+"), lit("%2B"))
