"""Stored file content, one row per physical line, parsed into CSV fields."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.functions.csvtext import csv_cells, decode_line
from sluice.functions.text import is_space_only


def parsed_lines(lines: DataFrame) -> DataFrame:
    """object_id, line_no, text, cells, n_fields, is_blank for each stored line."""
    text = decode_line(F.col("raw"))
    return (lines
            .select("object_id", "line_no", text.alias("text"))
            .withColumn("cells", csv_cells(F.col("text")))
            .withColumn("n_fields", F.when(F.col("text").isNotNull(), F.size("cells")))
            .withColumn("is_blank", is_space_only(F.col("text"))))


def first_lines(lines: DataFrame) -> DataFrame:
    """object_id and the lowest line_no of each object (combined map-side)."""
    return lines.groupBy("object_id").agg(F.min("line_no").alias("header_line"))


def parse_raw_records(lines: DataFrame) -> DataFrame:
    """Every line parsed into its fields, marking the header (lowest line) and blank lines."""
    parsed = parsed_lines(lines)
    heads = first_lines(lines)
    return (parsed.join(heads, "object_id")
            .select("object_id", "line_no", "text", "cells",
                    F.col("n_fields").cast("int").alias("n_fields"),
                    (F.col("line_no") == F.col("header_line")).alias("is_header"),
                    "is_blank"))
