"""Expected-stock maintenance report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoflow.queries.common import out_dir, table
from cargoflow.sources.expected import create_expected_table, upsert_expected


def expected_stock_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the expected-stock table to the shared folder, then replace every counted day from the box counts."""
    path = out_dir(spark, "expected_stock") + "/table"
    create_expected_table(table(spark, data_dir, "expected_stock"), path)
    return upsert_expected(spark, table(spark, data_dir, "stock_counts"), path)


EXPECTED_STOCK_UPSERT_SQL = """
WITH n AS (
  SELECT count_date AS as_of, lower(trim(warehouse)) AS location, CAST(coalesce(sum(box_count), 0) AS BIGINT) AS expected,
         CAST(NULL AS BIGINT) AS tolerance
  FROM stock_counts GROUP BY 1, 2
)
SELECT as_of, location, expected, tolerance FROM expected_stock WHERE as_of NOT IN (SELECT as_of FROM n)
UNION ALL SELECT * FROM n
"""
