"""Rebuild CSV files from archived export lines so that past deliveries can be reloaded."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    format_string,
    greatest,
    lit,
    min_by,
    when,
)

from innmart.functions.csv_lines import is_blank, strip_carriage_return
from innmart.model.fields import FIELD_NAMES
from innmart.operators.lookup import lookup_join
from innmart.operators.sizes import get_shuffle_partitions
from innmart.sources.datasets import read_export_lines
from innmart.sources.scratch import scratch_folder

# About 40 MB of booking lines.
LINES_PER_PART = 250_000


def _quote_if_blank(line: Column) -> Column:
    """Quote lines with no visible characters, which Spark's reader would skip. Quoting does not change the record."""
    return when(line.rlike(r"[^\x00-\x20﻿]"), line).otherwise(
        format_string('"%s"', strip_carriage_return(line))
    )


def _split_into_parts(
    lines_df: DataFrame, skip_headerless: bool, lines_per_part: int
) -> DataFrame:
    """Assign each data line to a `part` by line number, and add a header row to every part."""
    line = col("raw_line")
    is_header = col("line_no") == 1
    headers_df = (
        lines_df.where(is_header)
        .groupBy("file_id")
        .agg(min_by(_quote_if_blank(line), "line_id").alias("raw_line"))
    )
    if skip_headerless:
        lines_df = lookup_join(
            lines_df, headers_df.select("file_id"), ["file_id"], "left_semi"
        )
    parts_df = lines_df.withColumn(
        "part", floor(greatest(col("line_no") - 2, lit(0)) / lines_per_part)
    )
    part_headers_df = (
        parts_df.select("file_id", "part")
        .distinct()
        .join(headers_df, "file_id", "left")
    )
    data_df = parts_df.where(~is_header).withColumn(
        "raw_line", when(is_blank(line), line).otherwise(_quote_if_blank(line))
    )
    header_exprs = {
        "line_no": lit(1),
        "raw_line": coalesce(line, lit(",".join(FIELD_NAMES))),
    }
    return data_df.unionByName(
        part_headers_df.withColumns(header_exprs), allowMissingColumns=True
    )


def land_exports(
    lines_df: DataFrame,
    output_dir: str,
    skip_headerless: bool = False,
    lines_per_part: int = LINES_PER_PART,
) -> None:
    """Append each delivery to `output_dir` as CSV files partitioned by `file_id=<id>/part=<n>`.

    Each part holds a copy of the header and up to `lines_per_part` consecutive lines, which bounds the size of each
    write. Reading the parts in order reproduces the delivered file. A delivery without a header gets the default
    header, or is skipped if `skip_headerless` is set.
    """
    (
        _split_into_parts(lines_df, skip_headerless, lines_per_part)
        .repartition(get_shuffle_partitions(lines_df.sparkSession), "file_id", "part")
        .sortWithinPartitions(
            "file_id", "part", col("line_no") != 1, "line_no", "line_id"
        )
        .select("file_id", "part", "raw_line")
        .write.mode("append")
        .partitionBy("file_id", "part")
        .text(output_dir, lineSep="\n")
    )


@contextmanager
def landed_dataset(
    spark: SparkSession, data_dir: str, skip_headerless: bool = False
) -> Iterator[str]:
    """Yield a scratch directory containing the dataset's deliveries as CSV files, and delete it on exit."""
    with scratch_folder(spark) as landing_dir:
        land_exports(read_export_lines(spark, data_dir), landing_dir, skip_headerless)
        yield landing_dir
