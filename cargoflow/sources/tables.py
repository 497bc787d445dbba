"""Stored Parquet tables of the logistics data set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLES = (
    "case_sheet",
    "sheet_cells",
    "sheet_headers",
    "invoice_lines",
    "shipment_refs",
    "transfer_log",
    "stock_counts",
    "expected_stock",
    "location_taxonomy",
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
