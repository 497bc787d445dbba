"""Monthly shipment, delivery and warehouse-flow reports over the case sheet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.operators import reports as R
from cargoflow.operators.ledger import case_events
from cargoflow.operators.transfers import monthly_warehouse_flow
from cargoflow.queries.common import REPORT_AS_OF, sql_round_half_up_ratio, table


def _ship(spark, data_dir):
    return R.shipments(table(spark, data_dir, "case_sheet"))


def month_spine(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.shipment_spine(_ship(spark, data_dir))


def monthly_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.monthly_dashboard(_ship(spark, data_dir))


def site_amount_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.site_amount_monthly(_ship(spark, data_dir))


def site_volume_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.site_volume_monthly(_ship(spark, data_dir))


def inbound_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.inbound_monthly(_ship(spark, data_dir))


def inbound_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.inbound_weekday(_ship(spark, data_dir))


def outbound_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.outbound_by_type(_ship(spark, data_dir))


def inventory_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.inventory_aging(_ship(spark, data_dir), REPORT_AS_OF)


def billing_verification(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.billing_verification(_ship(spark, data_dir))


def site_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.site_deliveries_monthly(table(spark, data_dir, "case_sheet"))


def site_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.site_summary(site_delivery(spark, data_dir))


def warehouse_inflow(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = table(spark, data_dir, "case_sheet")
    ev = case_events(cs, keep_columns=("cbm", "price"))
    return R.warehouse_inflow_monthly(ev, table(spark, data_dir, "location_taxonomy"))


def warehouse_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.warehouse_summary(warehouse_inflow(spark, data_dir))


def warehouse_transfer_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return monthly_warehouse_flow(table(spark, data_dir, "transfer_log"))


def site_cargo_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.site_cargo_summary(table(spark, data_dir, "case_sheet"))


def location_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.location_occupancy(table(spark, data_dir, "case_sheet"))


def dataset_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.dataset_totals(table(spark, data_dir, "case_sheet"))


_SHIP = """
WITH ship AS (
  SELECT site, shipment_invoice_no, etd_atd AS ts, CAST(date_trunc('month', etd_atd) AS DATE) AS month,
         coalesce(price, 0) AS amount, coalesce(cbm, 0) AS volume
  FROM case_sheet WHERE etd_atd IS NOT NULL
), spine AS (
  SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM ship
)
"""

MONTH_SPINE_SQL = _SHIP + "SELECT month FROM spine"

MONTHLY_DASHBOARD_SQL = _SHIP + """
SELECT s.month, CAST(count(ship.month) AS BIGINT) AS rows,
       CAST(round(coalesce(sum(CAST(amount AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS amount_sum,
       coalesce(""" + sql_round_half_up_ratio("sum(CAST(amount AS DECIMAL(38,6)))", "count(ship.month)") + """, 0) AS amount_mean,
       CAST(round(coalesce(sum(CAST(volume AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS volume_sum,
       coalesce(""" + sql_round_half_up_ratio("sum(CAST(volume AS DECIMAL(38,6)))", "count(ship.month)") + """, 0) AS volume_mean,
       CAST(count(DISTINCT site) AS BIGINT) AS sites, CAST(count(DISTINCT shipment_invoice_no) AS BIGINT) AS invoices
FROM spine s LEFT JOIN ship USING (month) GROUP BY s.month
"""

SITE_AMOUNT_MONTHLY_SQL = _SHIP + """
, g AS (SELECT site, month, sum(CAST(amount AS DECIMAL(38,6))) AS amount FROM ship WHERE site IS NOT NULL GROUP BY 1, 2)
, grid AS (SELECT k.site, s.month FROM (SELECT DISTINCT site FROM g) k, spine s)
SELECT grid.site, grid.month, CAST(coalesce(g.amount, 0) AS DOUBLE) AS amount,
       CAST(sum(coalesce(g.amount, 0)) OVER (PARTITION BY grid.site) AS DOUBLE) AS site_total,
       """ + sql_round_half_up_ratio("sum(coalesce(g.amount, 0)) OVER (PARTITION BY grid.site)", "(SELECT count(*) FROM spine)") + """ AS monthly_mean
FROM grid LEFT JOIN g USING (site, month)
"""

INBOUND_MONTHLY_SQL = _SHIP + """
SELECT s.month, CAST(count(p.month) AS BIGINT) AS rows,
       CAST(round(coalesce(sum(CAST(p.amount AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS amount,
       CAST(round(coalesce(sum(CAST(p.volume AS DECIMAL(38,6))), 0), 2) AS DOUBLE) AS volume
FROM spine s LEFT JOIN (SELECT * FROM ship WHERE amount > 0) p USING (month) GROUP BY s.month
"""

INBOUND_WEEKDAY_SQL = _SHIP + """
SELECT dayname(ts) AS weekday, CAST(count(*) AS BIGINT) AS rows FROM ship WHERE amount > 0 GROUP BY 1
"""

OUTBOUND_BY_TYPE_SQL = _SHIP + """
, med AS (SELECT median(volume) AS m FROM ship)
, g AS (SELECT CASE WHEN volume > (SELECT m FROM med) THEN 'TRANSFER' ELSE 'FINAL' END AS type, month, sum(amount) AS amount FROM ship GROUP BY 1, 2)
SELECT s.month, t.type, coalesce(g.amount, 0) AS amount
FROM spine s CROSS JOIN (VALUES ('TRANSFER'), ('FINAL')) t(type) LEFT JOIN g ON g.month = s.month AND g.type = t.type
"""

INVENTORY_AGING_SQL = _SHIP + """
, b AS (
  SELECT month, amount, date_diff('day', CAST(ts AS DATE), DATE '2026-01-01') AS age FROM ship
), g AS (
  SELECT CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '180+' END AS bucket,
         month, sum(amount) AS amount
  FROM b WHERE age > 0 GROUP BY 1, 2
)
SELECT s.month, t.bucket, coalesce(g.amount, 0) AS amount
FROM spine s CROSS JOIN (VALUES ('0-30'), ('31-90'), ('91-180'), ('180+')) t(bucket)
LEFT JOIN g ON g.month = s.month AND g.bucket = t.bucket
"""

BILLING_VERIFICATION_SQL = _SHIP + """
, e AS (
  SELECT month, amount, volume * 100 AS expected FROM ship
), b AS (
  SELECT month, CASE
    WHEN expected = 0 THEN CASE WHEN amount <> 0 THEN '15+' END
    WHEN abs((amount - expected) / expected * 100) = 0 THEN NULL
    WHEN abs((amount - expected) / expected * 100) <= 5 THEN '0-5'
    WHEN abs((amount - expected) / expected * 100) <= 15 THEN '5-15'
    ELSE '15+' END AS bucket FROM e
), g AS (SELECT bucket, month, count(*) AS rows FROM b WHERE bucket IS NOT NULL GROUP BY 1, 2)
SELECT s.month, t.bucket, CAST(coalesce(g.rows, 0) AS BIGINT) AS rows
FROM spine s CROSS JOIN (VALUES ('0-5'), ('5-15'), ('15+')) t(bucket)
LEFT JOIN g ON g.month = s.month AND g.bucket = t.bucket
"""

SITE_DELIVERY_SQL = """
WITH d AS (
  SELECT 'AGI' AS site, agi AS ts, cbm, price FROM case_sheet UNION ALL SELECT 'DAS', das, cbm, price FROM case_sheet
  UNION ALL SELECT 'MIR', mir, cbm, price FROM case_sheet UNION ALL SELECT 'SHU', shu, cbm, price FROM case_sheet
), m AS (SELECT site, CAST(date_trunc('month', ts) AS DATE) AS month, coalesce(cbm, 0) AS v, coalesce(price, 0) AS a FROM d WHERE ts IS NOT NULL)
, spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM m)
, g AS (SELECT site, month, sum(CAST(v AS DECIMAL(38,6))) AS volume, count(*) AS deliveries,
              sum(CAST(a AS DECIMAL(38,6))) AS amount FROM m GROUP BY 1, 2)
SELECT k.site, s.month, CAST(round(coalesce(g.volume, 0), 2) AS DOUBLE) AS volume, CAST(coalesce(g.deliveries, 0) AS BIGINT) AS deliveries,
       CAST(round(coalesce(g.amount, 0), 2) AS DOUBLE) AS amount
FROM (SELECT DISTINCT site FROM m) k CROSS JOIN spine s LEFT JOIN g ON g.site = k.site AND g.month = s.month
"""

SITE_CARGO_SUMMARY_SQL = """
SELECT site, CAST(count(price) AS BIGINT) AS price_count, CAST(round(sum(CAST(price AS DECIMAL(38,6))), 2) AS DOUBLE) AS price_sum,
       """ + sql_round_half_up_ratio("sum(CAST(price AS DECIMAL(38,6)))", "count(price)") + """ AS price_mean,
       CAST(round(sum(CAST(cbm AS DECIMAL(38,6))), 2) AS DOUBLE) AS cbm_total, CAST(round(sum(CAST(gw_kg AS DECIMAL(38,6))), 2) AS DOUBLE) AS gw_total
FROM case_sheet GROUP BY site
"""

DATASET_TOTALS_SQL = """
SELECT CAST(count(*) AS BIGINT) AS rows, CAST(count(DISTINCT site) AS BIGINT) AS sites, sum(price) AS price_total,
       sum(cbm) AS cbm_total, sum(gw_kg) AS gw_total FROM case_sheet
"""

WAREHOUSE_TRANSFER_FLOW_SQL = """
WITH t AS (
  SELECT *, regexp_replace(upper(trim(tx_type)), '\\s+', '_', 'g') AS type, coalesce(qty, 0) AS q,
         CAST(date_trunc('month', ts) AS DATE) AS month FROM transfer_log
), m AS (
  SELECT CASE WHEN type = 'TRANSFER_IN' THEN loc_to ELSE loc_from END AS location, month,
         CASE WHEN type = 'TRANSFER_IN' THEN q ELSE 0 END AS i, CASE WHEN type = 'TRANSFER_OUT' THEN q ELSE 0 END AS o
  FROM t WHERE type IN ('TRANSFER_IN', 'TRANSFER_OUT')
), g AS (SELECT location, month, sum(i) AS in_qty, sum(o) AS out_qty FROM m GROUP BY 1, 2)
, spine AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM t)
, d AS (
  SELECT k.location, s.month, CAST(coalesce(g.in_qty, 0) AS BIGINT) AS in_qty, CAST(coalesce(g.out_qty, 0) AS BIGINT) AS out_qty
  FROM (SELECT DISTINCT location FROM g) k CROSS JOIN spine s LEFT JOIN g ON g.location = k.location AND g.month = s.month
)
SELECT location, month, in_qty, out_qty, in_qty - out_qty AS net,
       CAST(sum(in_qty - out_qty) OVER (PARTITION BY location ORDER BY month) AS BIGINT) AS stock
FROM d
"""


def report_bundle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every report bundle written under the shared folder; returns the manifest of written reports."""
    from cargoflow.plans.bundle import BUNDLES, run_bundles
    from cargoflow.queries.common import out_dir

    return run_bundles(
        spark, BUNDLES, out_dir(spark, "report_bundle"),
        case_sheet=table(spark, data_dir, "case_sheet"), invoice_lines=table(spark, data_dir, "invoice_lines"),
        taxonomy=table(spark, data_dir, "location_taxonomy"), stock_counts=table(spark, data_dir, "stock_counts"),
        as_of=REPORT_AS_OF,
    )

SITE_VOLUME_MONTHLY_SQL = _SHIP + """
, g AS (SELECT site, month, sum(volume) AS volume, count(*) AS rows, sum(amount) AS amount FROM ship WHERE site IS NOT NULL GROUP BY 1, 2)
, grid AS (SELECT k.site, s.month FROM (SELECT DISTINCT site FROM g) k, spine s)
SELECT grid.site, grid.month, coalesce(g.volume, 0) AS volume, CAST(coalesce(g.rows, 0) AS BIGINT) AS rows,
  sum(coalesce(g.amount, 0)) OVER (PARTITION BY grid.site) AS site_amount,
  sum(coalesce(g.volume, 0)) OVER (PARTITION BY grid.site) AS site_volume,
  CAST(sum(coalesce(g.rows, 0)) OVER (PARTITION BY grid.site) AS BIGINT) AS site_rows
FROM grid LEFT JOIN g USING (site, month)
"""

LOCATION_OCCUPANCY_SQL = """
WITH c AS (
  SELECT 'dsv_indoor' AS location_column, count(dsv_indoor) AS rows FROM case_sheet
  UNION ALL SELECT 'dsv_al_markaz', count(dsv_al_markaz) FROM case_sheet UNION ALL SELECT 'dsv_outdoor', count(dsv_outdoor) FROM case_sheet
  UNION ALL SELECT 'dsv_mzp', count(dsv_mzp) FROM case_sheet UNION ALL SELECT 'hauler_indoor', count(hauler_indoor) FROM case_sheet
  UNION ALL SELECT 'mosb', count(mosb) FROM case_sheet UNION ALL SELECT 'aaa_storage', count(aaa_storage) FROM case_sheet
  UNION ALL SELECT 'agi', count(agi) FROM case_sheet UNION ALL SELECT 'das', count(das) FROM case_sheet
  UNION ALL SELECT 'mir', count(mir) FROM case_sheet UNION ALL SELECT 'shu', count(shu) FROM case_sheet
)
SELECT location_column, CAST(rows AS BIGINT) AS rows, round(rows * 100.0 / (SELECT count(*) FROM case_sheet), 1) AS share FROM c WHERE rows > 0
"""

SITE_SUMMARY_SQL = "WITH d AS (" + SITE_DELIVERY_SQL + """)
SELECT site, sum(volume) AS volume, CAST(sum(deliveries) AS BIGINT) AS deliveries, sum(amount) AS amount FROM d GROUP BY 1
"""
