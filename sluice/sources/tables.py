"""Loading the intake tables.

The intake is described by six tables: ``landed_objects`` (a listing of
stored object versions), ``landed_lines`` (their content, one row per
physical line), ``gate_runs`` (gate triggers), ``etl_requests`` (ETL job
arguments), ``listing_records`` (records of passed files as a
header-aware CSV reader returns them) and ``listing_submissions`` (records of
files whose senders report the same listings again and again, with their ids). They are read from Parquet under a
root folder given by the caller; column pruning and filters reach the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = ("landed_objects", "landed_lines", "gate_runs", "etl_requests", "listing_records", "listing_submissions")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


class Intake:
    """The intake tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.root, name)

    @property
    def objects(self) -> DataFrame:
        return self.table("landed_objects")

    @property
    def lines(self) -> DataFrame:
        return self.table("landed_lines")

    @property
    def runs(self) -> DataFrame:
        return self.table("gate_runs")

    @property
    def requests(self) -> DataFrame:
        return self.table("etl_requests")

    @property
    def records(self) -> DataFrame:
        return self.table("listing_records")

    @property
    def submissions(self) -> DataFrame:
        return self.table("listing_submissions")
