"""Reassemble multiline CSV records without reading each file in a single task.

In standard CSV, quotes are balanced. A multiline record therefore spans from a line with an odd
number of quotes to the next such line. A running count of these unbalanced lines determines whether
a file split starts inside a quoted field.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, row_number

from riskloom.functions.sqltext import literal

_UNBALANCED_QUOTES_SQL = (
    "(octet_length(value) - octet_length(replace(value, '\"'))) % 2"
)


def has_quoted_line_breaks(spark: SparkSession, path: str) -> bool:
    """Return whether any line has an odd number of quotes. The scan stops at the first match."""
    return not spark.read.text(path).filter(f"{_UNBALANCED_QUOTES_SQL} = 1").isEmpty()


def has_large_files(spark: SparkSession, path: str) -> bool:
    """Whether a file is larger than ``spark.sql.files.maxPartitionBytes``. None is opened."""
    max_partition_bytes = (
        spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    file_sizes = spark.read.format("binaryFile").load(path).select("length")
    return not file_sizes.filter(col("length") > max_partition_bytes).isEmpty()


def read_multiline_records(
    spark: SparkSession, path: str, line_sep: str | None = None
) -> DataFrame:
    """Return the ``file``, raw ``value`` and ``is_header`` flag of each record, in arbitrary order.

    If ``line_sep`` is omitted, both LF and CRLF are accepted. Lines are shuffled once, partitioned
    by file and block. An unclosed quote fails the read.
    """
    lines = spark.read.text(path, lineSep=line_sep or "\n").selectExpr(
        "_metadata.file_path AS file",
        "_metadata.file_block_start AS block",
        "monotonically_increasing_id() AS line",
        "value",
        f"{_UNBALANCED_QUOTES_SQL} AS unbalanced",
    )
    block_window = Window.partitionBy("file", "block").orderBy("line")
    annotated_lines = lines.join(
        _count_preceding_unbalanced_lines(lines), ["file", "block"]
    ).withColumns(
        {
            "seen": col("before") + F.sum("unbalanced").over(block_window),
            "is_header": (col("block") == 0) & (row_number().over(block_window) == 1),
        }
    )
    is_single_line = "unbalanced = 0 AND seen % 2 = 0"
    sorted_lines_expr = "sort_array(collect_list(struct(block, line, value))).value"
    multiline_records = (
        annotated_lines.filter(f"NOT ({is_single_line})")
        .groupBy("file", expr("(seen + 1) DIV 2"))
        .agg(
            expr(
                f"array_join({sorted_lines_expr}, {literal(line_sep or '\n')}) AS value"
            ),
            expr("max(is_header) AS is_header"),
        )
    )
    strip_cr_expr = r"IF(endswith(value, '\r'), left(value, length(value) - 1), value)"
    columns = "file", "value" if line_sep else f"{strip_cr_expr} AS value", "is_header"
    return (
        annotated_lines.filter(is_single_line)
        .selectExpr(*columns)
        .union(multiline_records.selectExpr(*columns))
    )


def _count_preceding_unbalanced_lines(lines: DataFrame) -> DataFrame:
    """Count the unbalanced lines preceding each ``block`` of each ``file``, as ``before``."""
    file_total = "sum(own) OVER (PARTITION BY file)"
    running_total = "sum(own) OVER (PARTITION BY file ORDER BY block)"
    error_expr = "raise_error(concat('a quote is never closed in ', file))"
    return (
        lines.groupBy("file", "block")
        .agg(F.sum("unbalanced").alias("own"))
        .selectExpr(
            "file",
            "block",
            f"IF({file_total} % 2 = 0, {running_total} - own, {error_expr}) AS before",
        )
    )
