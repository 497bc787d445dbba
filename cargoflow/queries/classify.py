"""Classification reports: canonical names, site codes, groups, types, directions, statuses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.functions import locations as LOC
from cargoflow.operators.classify import case_status
from cargoflow.operators.transfers import direction
from cargoflow.queries.common import table


def _distinct_values(*cols: DataFrame) -> DataFrame:
    out = None
    for c in cols:
        out = c if out is None else out.union(c)
    return out.distinct()


def canonical_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canonical warehouse name of every distinct free-text location value."""
    cs, sc, tl = (table(spark, data_dir, n) for n in ("case_sheet", "stock_counts", "transfer_log"))
    raw = _distinct_values(
        cs.select(F.col("status_location").alias("raw")), sc.select(F.col("warehouse").alias("raw")),
        tl.select(F.col("loc_from").alias("raw")), tl.select(F.col("loc_to").alias("raw")),
    )
    return raw.select("raw", LOC.canonical_location("raw").alias("location"))


def site_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = table(spark, data_dir, "case_sheet")
    raw = _distinct_values(cs.select(F.col("site").alias("raw")), cs.select(F.col("status_location").alias("raw")))
    return raw.select("raw", LOC.site_code("raw").alias("site_code"))


def location_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    raw = table(spark, data_dir, "stock_counts").select(F.col("warehouse").alias("raw")).distinct()
    return LOC.with_location_group(raw, "raw", table(spark, data_dir, "location_taxonomy"))


def location_types(spark: SparkSession, data_dir: str) -> DataFrame:
    cs, tl = table(spark, data_dir, "case_sheet"), table(spark, data_dir, "transfer_log")
    raw = _distinct_values(
        cs.select(F.col("site").alias("raw")), cs.select(F.col("status_location").alias("raw")),
        tl.select(F.col("loc_from").alias("raw")), tl.select(F.col("loc_to").alias("raw")),
    )
    return raw.select("raw", LOC.location_type("raw").alias("loc_type"))


def leg_directions(spark: SparkSession, data_dir: str) -> DataFrame:
    return direction(table(spark, data_dir, "transfer_log"))


def case_statuses(spark: SparkSession, data_dir: str) -> DataFrame:
    return case_status(table(spark, data_dir, "case_sheet"), table(spark, data_dir, "location_taxonomy"))


def status_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = table(spark, data_dir, "case_sheet")
    return cs.select("source_file", "row_no", LOC.status_location().alias("current_location"))


def normalized_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = table(spark, data_dir, "case_sheet")
    return cs.select("source_file", "row_no", "site", LOC.normalize_site("site").alias("site_norm"))


CANONICAL_LOCATION_SQL = """
WITH raw AS (
  SELECT status_location AS raw FROM case_sheet UNION SELECT warehouse FROM stock_counts
  UNION SELECT loc_from FROM transfer_log UNION SELECT loc_to FROM transfer_log
)
SELECT raw, CASE
  WHEN raw IS NULL OR trim(raw) = '' THEN 'UNKNOWN'
  WHEN lower(raw) LIKE '%markaz%' OR lower(raw) LIKE '%m1%' THEN 'DSV Al Markaz'
  WHEN lower(raw) LIKE '%indoor%' OR lower(raw) LIKE '%m44%' THEN 'DSV Indoor'
  WHEN lower(raw) LIKE '%out%' THEN 'DSV Outdoor'
  WHEN lower(raw) LIKE '%mosb%' THEN 'MOSB'
  WHEN lower(raw) LIKE '%mzp%' THEN 'DSV MZP'
  WHEN lower(raw) LIKE '%dhl%' THEN 'DHL WH'
  WHEN lower(raw) LIKE '%aaa%' THEN 'AAA Storage'
  ELSE trim(raw) END AS location
FROM raw
"""

LOCATION_GROUP_SQL = """
SELECT s.raw, coalesce(t.loc_group, 'UNKNOWN') AS loc_group
FROM (SELECT DISTINCT warehouse AS raw FROM stock_counts) s
LEFT JOIN location_taxonomy t ON trim(s.raw) = t.location
"""

CASE_STATUS_SQL = """
WITH u AS (
  SELECT source_file, row_no, ts, i, name FROM (
    SELECT source_file, row_no, dsv_indoor AS ts, 0 AS i, 'DSV Indoor' AS name FROM case_sheet
    UNION ALL SELECT source_file, row_no, dsv_al_markaz, 1, 'DSV Al Markaz' FROM case_sheet
    UNION ALL SELECT source_file, row_no, dsv_outdoor, 2, 'DSV Outdoor' FROM case_sheet
    UNION ALL SELECT source_file, row_no, dsv_mzp, 3, 'DSV MZP' FROM case_sheet
    UNION ALL SELECT source_file, row_no, hauler_indoor, 4, 'Hauler Indoor' FROM case_sheet
    UNION ALL SELECT source_file, row_no, mosb, 5, 'MOSB' FROM case_sheet
    UNION ALL SELECT source_file, row_no, aaa_storage, 6, 'AAA Storage' FROM case_sheet
    UNION ALL SELECT source_file, row_no, agi, 7, 'AGI' FROM case_sheet
    UNION ALL SELECT source_file, row_no, das, 8, 'DAS' FROM case_sheet
    UNION ALL SELECT source_file, row_no, mir, 9, 'MIR' FROM case_sheet
    UNION ALL SELECT source_file, row_no, shu, 10, 'SHU' FROM case_sheet
  ) WHERE ts IS NOT NULL
), latest AS (
  SELECT source_file, row_no, arg_max(name, (ts, -i)) AS location,
         bool_or(i < 7) AS in_wh, bool_or(i >= 7) AS at_site
  FROM u GROUP BY 1, 2
)
SELECT c.source_file, c.row_no, coalesce(l.in_wh, false) AS in_warehouse, coalesce(l.at_site, false) AS at_site,
       CASE WHEN l.at_site THEN 'Site' WHEN l.in_wh THEN 'Warehouse' ELSE '' END AS status,
       l.location, CASE WHEN l.location IS NOT NULL THEN coalesce(t.loc_group, 'UNKNOWN') END AS storage
FROM case_sheet c LEFT JOIN latest l USING (source_file, row_no)
LEFT JOIN location_taxonomy t ON trim(l.location) = t.location
"""

SITE_CODE_SQL = """
WITH raw AS (SELECT site AS raw FROM case_sheet UNION SELECT status_location FROM case_sheet)
SELECT raw, CASE WHEN upper(raw) LIKE '%AGI%' THEN 'AGI' WHEN upper(raw) LIKE '%DAS%' THEN 'DAS'
  WHEN upper(raw) LIKE '%MIR%' THEN 'MIR' WHEN upper(raw) LIKE '%SHU%' THEN 'SHU' ELSE 'UNK' END AS site_code FROM raw
"""

LOCATION_TYPE_SQL = """
WITH raw AS (
  SELECT site AS raw FROM case_sheet UNION SELECT status_location FROM case_sheet
  UNION SELECT loc_from FROM transfer_log UNION SELECT loc_to FROM transfer_log
), u AS (SELECT raw, upper(trim(raw)) AS v FROM raw)
SELECT raw, CASE
  WHEN v IS NULL THEN 'UNKNOWN'
  WHEN regexp_matches(v, 'DSV|DAS|MOSB|WAREHOUSE|WH|INDOOR|OUTDOOR|MARKAZ') THEN 'WAREHOUSE'
  WHEN regexp_matches(v, 'AGI|MIR|SHU|SITE|PROJECT|FIELD|CONSTRUCTION|PLANT|STATION') THEN 'SITE'
  ELSE 'UNKNOWN' END AS loc_type FROM u
"""

STATUS_LOCATION_SQL = """
WITH c AS (SELECT source_file, row_no, coalesce(nullif(trim(status_location), ''), nullif(trim(status_current), '')) AS cur FROM case_sheet)
SELECT source_file, row_no, CASE WHEN cur IS NULL THEN NULL
  WHEN lower(cur) LIKE '%markaz%' OR lower(cur) LIKE '%m1%' THEN 'DSV Al Markaz'
  WHEN lower(cur) LIKE '%indoor%' OR lower(cur) LIKE '%m44%' THEN 'DSV Indoor'
  WHEN lower(cur) LIKE '%out%' THEN 'DSV Outdoor'
  WHEN lower(cur) LIKE '%mosb%' THEN 'MOSB'
  WHEN lower(cur) LIKE '%mzp%' THEN 'DSV MZP'
  WHEN lower(cur) LIKE '%dhl%' THEN 'DHL WH'
  WHEN lower(cur) LIKE '%aaa%' THEN 'AAA Storage'
  WHEN lower(cur) LIKE '%storage%' THEN 'Storage'
  WHEN lower(cur) LIKE '%site%' THEN 'Site'
  ELSE cur END AS current_location FROM c
"""

NORMALIZE_SITE_SQL = """
SELECT source_file, row_no, site, CASE WHEN site IS NULL OR trim(site) = '' THEN 'UNKNOWN'
  WHEN upper(trim(site)) IN ('D.A.S', 'D A S') THEN 'DAS' ELSE upper(trim(site)) END AS site_norm FROM case_sheet
"""

TRANSACTION_TYPE_SQL = """
SELECT log_id, CASE WHEN upper(tx_type) LIKE '%IN%' THEN 'IN' WHEN upper(tx_type) LIKE '%OUT%' THEN 'OUT'
  WHEN upper(tx_type) LIKE '%TRANSFER%' THEN 'TRANSFER' WHEN qty > 0 THEN 'IN' WHEN qty < 0 THEN 'OUT' ELSE 'UNKNOWN' END AS direction
FROM transfer_log
"""
