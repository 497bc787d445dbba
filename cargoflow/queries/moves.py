"""Reports on cargo moves, deliveries and double counting, each with its plain-SQL statement."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoflow.functions import rules
from cargoflow.operators import moves as M
from cargoflow.operators import routes
from cargoflow.operators.ledger import event_arrays, stock_ledger
from cargoflow.plans.stock_job import run_count_variance_job, run_delivered_stock_job
from cargoflow.queries.common import out_dir, table
from cargoflow.queries.stock import STOCK_LEGS_SQL


def cargo_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.cargo_moves(table(spark, data_dir, "case_sheet"))


def delivered_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stock with deliveries taken out, from the written move table."""
    return run_delivered_stock_job(table(spark, data_dir, "case_sheet"), out_dir(spark, "delivered_stock"))


def count_variance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Box counts against the stock that the case sheets give."""
    return run_count_variance_job(table(spark, data_dir, "stock_counts"), table(spark, data_dir, "case_sheet"), out_dir(spark, "count_variance"))


def move_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.reconcile_with_log(cargo_moves(spark, data_dir), table(spark, data_dir, "transfer_log"))


def transfer_stock_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stock just before every logged departure."""
    return M.stock_before_departures(cargo_moves(spark, data_dir), table(spark, data_dir, "transfer_log"))


def storage_group_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stays of each row's cargo per storage group, without shifts inside a group."""
    return M.group_stays(table(spark, data_dir, "case_sheet"), table(spark, data_dir, "location_taxonomy"))


def case_whereabouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each case's place by the newest entry of case sheets and transfer log."""
    return M.whereabouts(cargo_moves(spark, data_dir), table(spark, data_dir, "transfer_log"))


def common_case_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Routes of three or more stops that one case in a thousand follows, or more."""
    return routes.common_routes(cargo_moves(spark, data_dir))


def on_hand_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.on_hand_aging(table(spark, data_dir, "case_sheet"))


def double_counted_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.double_counted_arrivals(stock_ledger(table(spark, data_dir, "case_sheet")))


def stock_pairing(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.stock_pairing(event_arrays(table(spark, data_dir, "case_sheet"), status_override=False, require_case=True))


def delivery_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.delivery_lead_time(table(spark, data_dir, "case_sheet"))


def warehouse_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.warehouse_volume(M.cargo_moves(table(spark, data_dir, "case_sheet"), keep_columns=("cbm",)))


_SITES = "('AGI', 'DAS', 'MIR', 'SHU')"


def _arrivals_sql(columns: tuple[tuple[str, str], ...]) -> str:
    """SQL for every arrival of a row, numbered by time, with the place before it."""
    dates = " UNION ALL ".join(
        f"SELECT id, source_file, row_no, c, qty, coalesce(cbm, 0) AS cbm, {column} AS ts, {i} AS col_no, '{name}' AS loc FROM filled"
        for i, (column, name) in enumerate(columns)
    )
    return f"""
  WITH base AS (
    SELECT *, row_number() OVER () AS id, upper(trim(case_no)) AS c, CASE WHEN pkg <> 0 THEN pkg END AS q FROM case_sheet
  ), filled AS (
    SELECT *, CAST(coalesce(q,
      last_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      1) AS BIGINT) AS qty
    FROM base WHERE c <> ''
  ), dates AS ({dates})
  SELECT id, source_file, row_no, c AS "case", qty, cbm, ts, loc AS loc_to, row_number() OVER w AS seq, lag(loc) OVER w AS prev
  FROM dates WHERE ts IS NOT NULL WINDOW w AS (PARTITION BY id ORDER BY ts, col_no)
"""


_ARRIVALS = _arrivals_sql(rules.WAREHOUSE_COLUMNS + rules.SITE_COLUMNS)

CARGO_MOVES_SQL = f"""
SELECT source_file, row_no, CAST(seq AS INTEGER) AS seq, "case",
  CASE WHEN prev IS NULL THEN 'IN' WHEN loc_to IN {_SITES} THEN 'FINAL_OUT' ELSE 'TRANSFER_OUT' END AS move_type,
  coalesce(prev, 'SOURCE') AS loc_from, loc_to, qty, ts
FROM ({_ARRIVALS})
"""

DELIVERED_STOCK_SQL = f"""
WITH m AS (SELECT DISTINCT source_file, "case", loc_from, loc_to, qty, ts FROM ({CARGO_MOVES_SQL})), s AS (
  SELECT loc_to AS location, CAST(ts AS DATE) AS day, qty AS i, 0 AS t, 0 AS d FROM m
  UNION ALL SELECT loc_from, CAST(ts AS DATE), 0, CASE WHEN loc_to IN {_SITES} THEN 0 ELSE qty END, CASE WHEN loc_to IN {_SITES} THEN qty ELSE 0 END
  FROM m WHERE loc_from <> 'SOURCE'
), g AS (SELECT location, day, CAST(sum(i) AS BIGINT) AS i, CAST(sum(t) AS BIGINT) AS t, CAST(sum(d) AS BIGINT) AS d FROM s GROUP BY 1, 2)
SELECT location, day, CAST(sum(i - t - d) OVER w - (i - t - d) AS BIGINT) AS opening, i AS in_qty, t AS transfer_qty, d AS delivered_qty,
  CAST(sum(i - t - d) OVER w AS BIGINT) AS closing
FROM g WINDOW w AS (PARTITION BY location ORDER BY day)
"""

MOVE_LOG_RECONCILE_SQL = f"""
WITH named AS (
  SELECT *, regexp_replace(upper(trim(tx_type)), '\\s+', '_', 'g') AS type FROM transfer_log
), legs AS (SELECT DISTINCT case_no, loc_from, loc_to, type, qty, ts FROM named WHERE type = 'TRANSFER_OUT'), both_sides AS (
  SELECT "case", loc_from, loc_to, qty, 1 AS s FROM (
    SELECT DISTINCT "case", loc_from, loc_to, qty, ts FROM ({CARGO_MOVES_SQL}) WHERE move_type = 'TRANSFER_OUT')
  UNION ALL
  SELECT upper(trim(case_no)), CASE WHEN loc_from = 'Hauler Indoor' THEN 'DSV Indoor' ELSE coalesce(loc_from, 'UNKNOWN') END,
    CASE WHEN loc_to = 'Hauler Indoor' THEN 'DSV Indoor' ELSE coalesce(loc_to, 'UNKNOWN') END, coalesce(qty, 0), 0 FROM legs
), g AS (
  SELECT "case", loc_from, loc_to, CAST(sum(s) AS BIGINT) AS sheet_moves, CAST(sum(s * qty) AS BIGINT) AS sheet_qty,
    CAST(sum(1 - s) AS BIGINT) AS logged_moves, CAST(sum((1 - s) * qty) AS BIGINT) AS logged_qty
  FROM both_sides GROUP BY 1, 2, 3
)
SELECT *, CASE WHEN logged_moves = 0 THEN 'SHEET_ONLY' WHEN sheet_moves = 0 THEN 'LOG_ONLY' ELSE 'BOTH' END AS status FROM g
"""

ON_HAND_AGING_SQL = f"""
WITH a AS ({_ARRIVALS}), r AS (
  SELECT DISTINCT source_file, "case", qty, places, times FROM (
    SELECT id, source_file, "case", qty, list(loc_to ORDER BY seq) AS places, list(ts ORDER BY seq) AS times FROM a GROUP BY 1, 2, 3, 4)
), h AS (
  SELECT "case", qty, places[len(places)] AS location, date_diff('day', CAST(times[len(times)] AS DATE), (SELECT CAST(max(ts) AS DATE) FROM a)) AS age FROM r
), b AS (
  SELECT *, CASE WHEN age <= 30 THEN '0-30' WHEN age <= 90 THEN '31-90' WHEN age <= 180 THEN '91-180' ELSE '180+' END AS bucket
  FROM h WHERE location NOT IN {_SITES}
)
SELECT location, bucket, CAST(count(DISTINCT "case") AS BIGINT) AS cases, CAST(coalesce(sum(qty), 0) AS BIGINT) AS qty
FROM (SELECT DISTINCT location FROM b) CROSS JOIN (SELECT unnest(['0-30', '31-90', '91-180', '180+']) AS bucket) LEFT JOIN b USING (location, bucket)
GROUP BY 1, 2
"""

DOUBLE_COUNTED_ARRIVALS_SQL = f"""
SELECT "case", location, ts, qty, list(DISTINCT source_file ORDER BY source_file) AS files,
  CAST(qty * (count(DISTINCT source_file) - 1) AS BIGINT) AS extra_qty
FROM ({STOCK_LEGS_SQL}) WHERE tx_type = 'IN' GROUP BY 1, 2, 3, 4 HAVING count(DISTINCT source_file) > 1
"""

STOCK_PAIRING_SQL = f"""
WITH m AS (SELECT * FROM ({_arrivals_sql(rules.WAREHOUSE_COLUMNS)}) WHERE prev IS NOT NULL),
n AS (SELECT source_file, "case", ts, count(*) AS moves FROM m GROUP BY 1, 2, 3),
o AS (SELECT source_file, "case", ts, sum(qty) AS q FROM (SELECT DISTINCT source_file, "case", ts, prev, qty FROM m) GROUP BY 1, 2, 3),
i AS (SELECT source_file, "case", ts, sum(qty) AS q FROM (SELECT DISTINCT source_file, "case", ts, loc_to, qty FROM m) GROUP BY 1, 2, 3)
SELECT source_file, "case", ts, moves, CAST(o.q AS BIGINT) AS out_qty, CAST(i.q AS BIGINT) AS in_qty, CAST(i.q - o.q AS BIGINT) AS diff, i.q = o.q AS balanced
FROM n JOIN o USING (source_file, "case", ts) JOIN i USING (source_file, "case", ts)
"""

_DELIVERIES = " UNION ALL ".join(
    f"SELECT '{name}' AS site, {column} AS ts, eta_ata, coalesce({', '.join(c for c, _ in rules.WAREHOUSE_COLUMNS)}) IS NULL AS direct FROM case_sheet"
    for column, name in rules.SITE_COLUMNS
)

DELIVERY_LEAD_TIME_SQL = f"""
WITH d AS (
  SELECT site, CAST(date_trunc('month', ts) AS DATE) AS month, direct, CASE WHEN ts >= eta_ata THEN (epoch_us(ts) - epoch_us(eta_ata)) / 86400000000.0 END AS days
  FROM ({_DELIVERIES}) WHERE ts IS NOT NULL AND eta_ata IS NOT NULL
), months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM d)
SELECT s.site, m.month, count(days) AS deliveries, count(*) FILTER (WHERE direct AND days IS NOT NULL) AS direct,
  count(*) FILTER (WHERE d.site IS NOT NULL AND days IS NULL) AS backdated, avg(days) AS mean_days, median(days) AS median_days, max(days) AS max_days
FROM (SELECT DISTINCT site FROM d) s CROSS JOIN months m LEFT JOIN d ON d.site = s.site AND d.month = m.month GROUP BY 1, 2
"""

WAREHOUSE_VOLUME_SQL = f"""
WITH m AS (
  SELECT DISTINCT source_file, "case", coalesce(prev, 'SOURCE') AS loc_from, loc_to, qty, ts, CAST(cbm AS DECIMAL(30, 6)) AS cbm FROM ({_ARRIVALS})
), s AS (
  SELECT loc_to AS location, CAST(date_trunc('month', ts) AS DATE) AS month, cbm AS i, 0 AS o, qty FROM m
  UNION ALL SELECT loc_from, CAST(date_trunc('month', ts) AS DATE), 0, cbm, -qty FROM m
), months AS (SELECT CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM s),
places AS (SELECT DISTINCT location FROM s WHERE location <> 'SOURCE' AND location NOT IN {_SITES}), g AS (
  SELECT location, month, coalesce(sum(i), 0) AS i, coalesce(sum(o), 0) AS o, coalesce(sum(qty), 0) AS q
  FROM places CROSS JOIN months LEFT JOIN s USING (location, month) GROUP BY 1, 2
)
SELECT location, month, CAST(round(i, 3) AS DOUBLE) AS in_cbm, CAST(round(o, 3) AS DOUBLE) AS out_cbm,
  CAST(round(sum(i - o) OVER w, 3) AS DOUBLE) AS held_cbm, CAST(sum(q) OVER w AS BIGINT) AS held_qty
FROM g WINDOW w AS (PARTITION BY location ORDER BY month)
"""
