"""Readers for landed CSV files, each of which has its own header.

Files arrive either in a directory or packed into a table of ``path`` and ``content``, which
scales better to millions of small files. Both forms produce the same rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    get,
    min_by,
    monotonically_increasing_id,
    posexplode_outer,
    regexp_replace,
    split,
    substring_index,
    url_decode,
)

from fairdays import filesystem
from fairdays.functions.csv_text import is_filled, split_fields, split_lines, strip_bom
from fairdays.functions.times import try_date
from fairdays.runtime import stage


def unpack_lines(files_df: DataFrame) -> DataFrame:
    """Explode packed ``*.csv`` files into one row per line, each with its file's ``header`` fields.

    ``row_no`` is 0 for the header; each file's data lines are numbered from 1.
    """
    return (
        files_df.filter(col("path").endswith(".csv"))
        .withColumn("lines", split_lines(col("content")))
        .withColumn("header", split_fields(get("lines", 0)))
        .select("path", "header", posexplode_outer("lines").alias("row_no", "line"))
        .filter("row_no IS NOT NULL")
        .select("path", "row_no", "header", "line")
    )


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read a CSV file or a directory of CSV files into the same format as ``unpack_lines``.

    A large file is read in parallel, one task per block. The header and each block's line offset
    are computed from one summary row per block, then joined back to the lines.
    """
    lines_df = stage(
        spark.read.text(path, pathGlobFilter="*.csv")
        .select(
            _last_path_segments(col("_metadata.file_path"), 2).alias("path"),
            col("_metadata.file_block_start").alias("block"),
            strip_bom(col("value")).alias("line"),
        )
        .filter(is_filled(col("line")))
        .withColumn("read_no", monotonically_increasing_id())
    )
    cumulative_window = Window.partitionBy("path").orderBy("block")
    block_offsets_df = (
        lines_df.groupBy("path", "block")
        .agg(
            count("*").alias("lines"),
            F.min("read_no").alias("first_read"),
            min_by("line", "read_no").alias("first_line"),
        )
        .withColumns(
            {
                "shift": F.sum("lines").over(cumulative_window)
                - col("lines")
                - col("first_read"),
                "first_line": first("first_line").over(cumulative_window),
            }
        )
        .select(
            "path", "block", "shift", split_fields(col("first_line")).alias("header")
        )
    )
    return lines_df.join(block_offsets_df, ["path", "block"]).select(
        "path",
        (col("read_no") + col("shift")).cast("int").alias("row_no"),
        "header",
        "line",
    )


def read_run_folders(spark: SparkSession, run_dirs: Sequence[str]) -> DataFrame:
    """Read the small files in ``<run date>`` directories as one row per file.

    ``content`` is null for empty or unreadable files. Spark's scan silently skips both, so they
    are recovered from its file listing, which stays inside the JVM.
    """
    text_df = spark.read.option("ignoreCorruptFiles", True).text(
        list(run_dirs), wholetext=True, recursiveFileLookup=True
    )
    listing_df = _with_path_and_run_date(
        filesystem.list_input_files(text_df), col("uri")
    ).drop("uri")
    return listing_df.join(_to_file_rows(text_df), ["path", "run_date"], "left")


def watch_run_folders(
    spark: SparkSession, root: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Stream the files that arrive in ``<root>/<run date>``. Empty files produce no rows."""
    reader = spark.readStream.option("ignoreCorruptFiles", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _to_file_rows(reader.text(root, wholetext=True, recursiveFileLookup=True))


def _to_file_rows(text_df: DataFrame) -> DataFrame:
    files_df = _with_path_and_run_date(text_df, col("_metadata.file_path"))
    return files_df.selectExpr("path", "run_date", "value AS content")


def _with_path_and_run_date(files_df: DataFrame, uri: Column) -> DataFrame:
    return (
        files_df.withColumn("path", _last_path_segments(uri, 3))
        .withColumn("run_date", try_date(split("path", "/")[1]))
        .filter("run_date IS NOT NULL")
    )


def _last_path_segments(uri: Column, num_segments: int) -> Column:
    # Escape plus signs: they are literal in a file URI, but url_decode would turn them into spaces.
    return url_decode(
        regexp_replace(substring_index(uri, "/", -num_segments), r"\+", "%2B")
    )
