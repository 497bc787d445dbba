"""Cleaning and data-quality reports over the case sheet and workbook cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from cargoflow.operators import quality as Q
from cargoflow.queries.common import REPORT_AS_OF, table

FILL_AS_OF = dt.datetime.combine(REPORT_AS_OF, dt.time())

# Offset (data row number) from which tail completeness is measured.
TAIL_OFFSET = 1000


def fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    f = Q.fill_missing(table(spark, data_dir, "case_sheet"), FILL_AS_OF)
    return f.select("source_file", "row_no", "case_no", "site", "pkg", "price", "etd_atd", "dsv_indoor")


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Q.clip_outliers(table(spark, data_dir, "case_sheet"))
    return c.select("source_file", "row_no", *Q.MEASURES)


def clean_case_sheet(spark: SparkSession, data_dir: str) -> DataFrame:
    c = Q.clean_case_sheet(table(spark, data_dir, "case_sheet"))
    return c.select("source_file", "row_no", "case_no", "site_norm", *Q.MEASURES)


def transform_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = table(spark, data_dir, "case_sheet")
    return Q.transform_audit(cs, clean_case_sheet(spark, data_dir))


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.column_profile(table(spark, data_dir, "case_sheet"))


def quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.quality_score(table(spark, data_dir, "case_sheet"))


def dedup_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.dedup_exact(table(spark, data_dir, "case_sheet"))


def location_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.location_audit(table(spark, data_dir, "stock_counts"), table(spark, data_dir, "location_taxonomy"))


def coerce_types(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.coerce_cells(table(spark, data_dir, "sheet_cells"))


CLIP_OUTLIERS_SQL = """
WITH f AS (
  SELECT quantile_cont(abs(price), 0.25) AS p1, quantile_cont(abs(price), 0.75) AS p3, stddev_samp(abs(price)) AS ps,
         quantile_cont(abs(cbm), 0.25) AS c1, quantile_cont(abs(cbm), 0.75) AS c3, stddev_samp(abs(cbm)) AS cs,
         quantile_cont(abs(nw_kg), 0.25) AS n1, quantile_cont(abs(nw_kg), 0.75) AS n3, stddev_samp(abs(nw_kg)) AS ns,
         quantile_cont(abs(gw_kg), 0.25) AS g1, quantile_cont(abs(gw_kg), 0.75) AS g3, stddev_samp(abs(gw_kg)) AS gs
  FROM case_sheet
)
SELECT source_file, row_no,
  CASE WHEN price IS NULL THEN NULL WHEN ps > 0 THEN least(greatest(abs(price), p1 - 1.5 * (p3 - p1)), p3 + 1.5 * (p3 - p1)) ELSE abs(price) END AS price,
  CASE WHEN cbm IS NULL THEN NULL WHEN cs > 0 THEN least(greatest(abs(cbm), c1 - 1.5 * (c3 - c1)), c3 + 1.5 * (c3 - c1)) ELSE abs(cbm) END AS cbm,
  CASE WHEN nw_kg IS NULL THEN NULL WHEN ns > 0 THEN least(greatest(abs(nw_kg), n1 - 1.5 * (n3 - n1)), n3 + 1.5 * (n3 - n1)) ELSE abs(nw_kg) END AS nw_kg,
  CASE WHEN gw_kg IS NULL THEN NULL WHEN gs > 0 THEN least(greatest(abs(gw_kg), g1 - 1.5 * (g3 - g1)), g3 + 1.5 * (g3 - g1)) ELSE abs(gw_kg) END AS gw_kg
FROM case_sheet, f
"""

DEDUP_EXACT_SQL = """
SELECT source_file, min(row_no) AS row_no FROM case_sheet
GROUP BY source_file, case_no, pkg, shipment_invoice_no, site, eq_no, description, currency, vessel, pol, pod,
  price, cbm, nw_kg, gw_kg, etd_atd, eta_ata, dsv_indoor, dsv_al_markaz, dsv_outdoor, dsv_mzp, hauler_indoor, mosb,
  aaa_storage, agi, das, mir, shu, status_current, status_location, status_storage
"""

LOCATION_AUDIT_SQL = """
WITH n AS (SELECT trim(warehouse) AS location, count(*) AS rows FROM stock_counts GROUP BY 1),
j AS (SELECT n.location, n.rows, t.loc_group FROM n LEFT JOIN location_taxonomy t USING (location)),
groups AS (SELECT DISTINCT loc_group AS name FROM location_taxonomy UNION SELECT 'UNKNOWN')
SELECT 'group' AS kind, g.name, CAST(coalesce(sum(j.rows), 0) AS BIGINT) AS rows
FROM groups g LEFT JOIN j ON coalesce(j.loc_group, 'UNKNOWN') = g.name GROUP BY g.name
UNION ALL SELECT 'unknown', location, CAST(rows AS BIGINT) FROM j WHERE loc_group IS NULL
"""
