"""Transfer-log reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.operators import transfers as X
from cargoflow.queries.common import table


def _log(spark, d):
    return table(spark, d, "transfer_log")


def dedup_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.dedup_tolerance(_log(spark, data_dir))


def transfer_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.transfer_pairs(_log(spark, data_dir))


def transfer_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.transfer_mismatch(_log(spark, data_dir))


def transfer_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.transfer_repair(_log(spark, data_dir))


def orphan_leg_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Legs without a counterpart, matched across mistyped routes."""
    return X.orphan_leg_repair(_log(spark, data_dir))


def transit_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.transit_quantiles(_log(spark, data_dir))


def late_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.late_legs(_log(spark, data_dir))


def month_close_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """What legs logged after a month's close changed in its figures."""
    return X.month_close_restatement(_log(spark, data_dir))


def transfer_chain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leaving legs per case in time order, resent copies once."""
    d = X.distinct_legs(_log(spark, data_dir)).where(F.col("type") == "TRANSFER_OUT")
    return d.select("case_no", "loc_from", "loc_to", "ts").orderBy("case_no", "ts", "loc_from", "loc_to")


def route_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.route_closure(_log(spark, data_dir))


def hourly_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return X.hourly_flow(_log(spark, data_dir))


_TYPED = "SELECT *, regexp_replace(upper(trim(tx_type)), '\\s+', '_', 'g') AS type FROM transfer_log"
_DISTINCT = f"SELECT case_no, loc_from, loc_to, type, qty, ts, min(log_id) AS log_id FROM ({_TYPED}) GROUP BY ALL"

DEDUP_TOLERANCE_SQL = f"""
WITH t AS ({_TYPED}), l AS (
  SELECT log_id, ts, qty, lag(ts) OVER w AS pts, lag(qty) OVER w AS pq
  FROM t WINDOW w AS (PARTITION BY case_no, loc_from, loc_to, type ORDER BY ts, log_id)
)
SELECT log_id FROM l WHERE NOT coalesce(epoch(ts) - epoch(pts) <= 300 AND abs(qty - pq) <= 0.1, false)
"""

TRANSFER_MISMATCH_SQL = f"""
WITH d AS ({_DISTINCT}), g AS (
  SELECT case_no, loc_from, loc_to,
    CAST(sum(CASE WHEN type = 'TRANSFER_OUT' THEN coalesce(qty, 0) ELSE 0 END) AS BIGINT) AS out_qty,
    CAST(sum(CASE WHEN type = 'TRANSFER_IN' THEN coalesce(qty, 0) ELSE 0 END) AS BIGINT) AS in_qty
  FROM d GROUP BY 1, 2, 3
)
SELECT case_no, loc_from, loc_to, out_qty, in_qty, in_qty - out_qty AS diff FROM g WHERE out_qty <> in_qty
"""

TRANSFER_PAIRS_SQL = f"""
WITH d AS ({_DISTINCT} HAVING type IN ('TRANSFER_OUT', 'TRANSFER_IN')), n AS (
  SELECT *, row_number() OVER (PARTITION BY case_no, loc_from, loc_to, type ORDER BY ts, log_id) AS k FROM d
), o AS (SELECT * FROM n WHERE type = 'TRANSFER_OUT'), i AS (SELECT * FROM n WHERE type = 'TRANSFER_IN')
SELECT coalesce(o.case_no, i.case_no) AS case_no, coalesce(o.loc_from, i.loc_from) AS loc_from, coalesce(o.loc_to, i.loc_to) AS loc_to,
  o.log_id AS out_id, i.log_id AS in_id, (epoch_us(i.ts) - epoch_us(o.ts)) / 3600000000.0 AS transit_hours,
  CAST(i.qty - o.qty AS BIGINT) AS qty_diff
FROM o FULL OUTER JOIN i ON (o.case_no, o.loc_from, o.loc_to, o.k) IS NOT DISTINCT FROM (i.case_no, i.loc_from, i.loc_to, i.k)
"""

LATE_LEGS_SQL = """
SELECT loc_from AS location, CAST(ts AS DATE) AS day, CAST(count(*) AS BIGINT) AS late_legs,
  CAST(max(floor((epoch_us(logged_at) - epoch_us(ts)) / 86400000000.0)) AS BIGINT) AS max_lag_days
FROM transfer_log WHERE epoch_us(logged_at) - epoch_us(ts) > 7 * 86400000000 GROUP BY 1, 2
"""

HOURLY_FLOW_SQL = f"""
WITH t AS ({_TYPED}), l AS (
  SELECT CASE WHEN type = 'TRANSFER_OUT' THEN loc_from ELSE loc_to END AS location, date_trunc('hour', ts) AS hour,
    type = 'TRANSFER_OUT' AS is_out, coalesce(qty, 0) AS q FROM t WHERE type IN ('TRANSFER_OUT', 'TRANSFER_IN')
)
SELECT location, hour, CAST(count(*) FILTER (WHERE is_out) AS BIGINT) AS out_legs,
  CAST(coalesce(sum(q) FILTER (WHERE is_out), 0) AS BIGINT) AS out_qty,
  CAST(count(*) FILTER (WHERE NOT is_out) AS BIGINT) AS in_legs, CAST(coalesce(sum(q) FILTER (WHERE NOT is_out), 0) AS BIGINT) AS in_qty
FROM l GROUP BY 1, 2
"""

ROUTE_CLOSURE_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT loc_from AS src, loc_to AS dst FROM transfer_log),
r(origin, reachable, hops) AS (
  SELECT src, dst, 1 FROM e
  UNION SELECT r.origin, e.dst, r.hops + 1 FROM r JOIN e ON r.reachable = e.src WHERE r.hops < (SELECT count(*) FROM e)
)
SELECT origin, reachable, CAST(min(hops) AS INTEGER) AS hops FROM r GROUP BY 1, 2
"""

TRANSFER_REPAIR_SQL = f"""
WITH d AS ({_DISTINCT}), g AS (
  SELECT case_no, loc_from, loc_to,
    sum(CASE WHEN type = 'TRANSFER_OUT' THEN coalesce(qty, 0) ELSE 0 END) AS o,
    sum(CASE WHEN type = 'TRANSFER_IN' THEN coalesce(qty, 0) ELSE 0 END) AS i, max(ts) AS ts
  FROM d GROUP BY 1, 2, 3
)
SELECT case_no, loc_from, loc_to, CASE WHEN i < o THEN 'TRANSFER_IN' ELSE 'TRANSFER_OUT' END AS tx_type,
  CAST(abs(i - o) AS BIGINT) AS qty, ts, true AS repaired FROM g WHERE i <> o
"""

TRANSFER_CHAIN_SQL = f"""
SELECT case_no, loc_from, loc_to, ts FROM ({_DISTINCT}) WHERE type = 'TRANSFER_OUT'
"""
