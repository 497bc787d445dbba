"""Quantity reports over the typed movement ledger of the case sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoflow.operators import quantity as Q
from cargoflow.operators.ledger import case_events, transaction_ledger
from cargoflow.queries.common import REPORT_AS_OF, table
from cargoflow.queries.timeline import TRANSACTION_LEDGER_SQL


def _legs(spark, d):
    return transaction_ledger(table(spark, d, "case_sheet"))


def qty_monthly_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.qty_monthly_by_type(_legs(spark, data_dir))


def qty_by_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.qty_by_dimension(_legs(spark, data_dir))


def qty_inbound_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.qty_inbound_weekday(_legs(spark, data_dir))


def qty_outbound_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.qty_outbound_type(_legs(spark, data_dir))


def qty_stock_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.qty_stock_aging(_legs(spark, data_dir), REPORT_AS_OF)


def approx_cases_per_month(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.approx_cases_per_month(case_events(table(spark, data_dir, "case_sheet")))

_LEGS = "WITH legs AS (" + TRANSACTION_LEDGER_SQL + """), m AS (SELECT *, CAST(date_trunc('month', ts) AS DATE) AS month FROM legs),
spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)"""

QTY_MONTHLY_BY_TYPE_SQL = _LEGS + """, g AS (SELECT tx_type, month, sum(qty) AS qty FROM m GROUP BY 1, 2)
SELECT s.month, t.tx_type, CAST(coalesce(g.qty, 0) AS BIGINT) AS qty
FROM spine s CROSS JOIN (SELECT DISTINCT tx_type FROM g) t LEFT JOIN g ON g.month = s.month AND g.tx_type = t.tx_type
"""

QTY_OUTBOUND_TYPE_SQL = _LEGS + """, g AS (SELECT tx_type, month, sum(qty) AS qty FROM m WHERE tx_type IN ('TRANSFER_OUT', 'FINAL_OUT') GROUP BY 1, 2)
SELECT s.month, t.tx_type, CAST(coalesce(g.qty, 0) AS BIGINT) AS qty
FROM spine s CROSS JOIN (VALUES ('TRANSFER_OUT'), ('FINAL_OUT')) t(tx_type) LEFT JOIN g ON g.month = s.month AND g.tx_type = t.tx_type
"""

QTY_INBOUND_WEEKDAY_SQL = _LEGS + """
SELECT month, dayname(ts) AS weekday, CAST(sum(qty) AS BIGINT) AS qty FROM m WHERE tx_type = 'IN' GROUP BY 1, 2
"""

QTY_BY_DIMENSION_SQL = _LEGS + """, st AS (
  SELECT 'source_file' AS dimension, source_file AS value, month, qty FROM m
  UNION ALL SELECT 'location', location, month, qty FROM m UNION ALL SELECT 'to_loc', to_loc, month, qty FROM m
), g AS (SELECT dimension, value, month, sum(qty) AS qty, count(*) AS legs FROM st GROUP BY 1, 2, 3)
SELECT k.dimension, k.value, s.month, CAST(coalesce(g.qty, 0) AS BIGINT) AS qty, CAST(coalesce(g.legs, 0) AS BIGINT) AS legs
FROM (SELECT DISTINCT dimension, value FROM g) k CROSS JOIN spine s
LEFT JOIN g ON g.dimension = k.dimension AND g.value = k.value AND g.month = s.month
"""

QTY_STOCK_AGING_SQL = _LEGS + """, g AS (
  SELECT month, sum(qty) AS qty, avg(date_diff('day', CAST(ts AS DATE), DATE '2026-01-01')) AS mean_aging
  FROM m WHERE tx_type = 'IN' AND CAST(ts AS DATE) <= DATE '2026-01-01' GROUP BY 1
)
SELECT s.month, CAST(coalesce(g.qty, 0) AS BIGINT) AS qty, coalesce(g.mean_aging, 0) AS mean_aging FROM spine s LEFT JOIN g ON g.month = s.month
"""
