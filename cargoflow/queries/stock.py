"""Stock reports built on the case-sheet ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargoflow.operators import ledger as L
from cargoflow.operators import reconcile as R
from cargoflow.plans.stock_job import run_stock_job
from cargoflow.queries.common import out_dir, table


def stock_job(spark: SparkSession, data_dir: str):
    return run_stock_job(spark, table(spark, data_dir, "case_sheet"), table(spark, data_dir, "expected_stock"), out_dir(spark, "stock_job"))


def daily_stock_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily opening, in, out and closing stock per warehouse, from the written stock tables."""
    return stock_job(spark, data_dir).daily


def _daily(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.daily_stock(L.stock_ledger(table(spark, data_dir, "case_sheet")))


def _stock_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.stock_ledger(table(spark, data_dir, "case_sheet"))


def filled_quantity(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.fill_quantity(table(spark, data_dir, "case_sheet")).select("source_file", "row_no", "qty")


def case_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.case_events(table(spark, data_dir, "case_sheet"))


def transaction_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.transaction_ledger(table(spark, data_dir, "case_sheet"))


def running_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.running_balance(_stock_legs(spark, data_dir))


def latest_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    return L.latest_stock(_daily(spark, data_dir))


def latest_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot of each location at its latest day, largest stock first (no total row)."""
    return L.latest_stock(_daily(spark, data_dir), with_total=False)


def dangerous_cargo_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every daily snapshot at a dangerous-cargo warehouse."""
    tax = table(spark, data_dir, "location_taxonomy").where(F.col("loc_group") == "DangerousCargoWarehouse")
    daily = _daily(spark, data_dir)
    return daily.join(tax.select("location"), "location", "left_semi").select("location", "day", "closing")


def site_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliveries to sites (FINAL_OUT legs), newest first."""
    legs = L.transaction_ledger(table(spark, data_dir, "case_sheet")).where(F.col("tx_type") == "FINAL_OUT")
    return legs.select("case", F.col("location").alias("site"), "ts", "qty").orderBy(F.col("ts").desc(), "case")


def stock_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    cut = table(spark, data_dir, "expected_stock").select(F.col("as_of").alias("cutoff"))
    return L.stock_at(_daily(spark, data_dir), cut).select("cutoff", "location", "closing", "day")


def stock_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stock_reconcile(_daily(spark, data_dir), table(spark, data_dir, "expected_stock"))


def stock_compare(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stock_compare(_daily(spark, data_dir), table(spark, data_dir, "expected_stock"))


def stock_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.stock_gate(_daily(spark, data_dir), table(spark, data_dir, "expected_stock"))


def expected_stock_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.expected_stock_lookup(table(spark, data_dir, "expected_stock"), None)


def ledger_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _stock_legs(spark, data_dir)
    return legs.agg(
        F.count("*").alias("legs"),
        F.sum(F.when(F.col("tx_type") == "IN", F.col("qty"))).cast("long").alias("total_in"),
        F.sum(F.when(F.col("tx_type").isin("TRANSFER_OUT", "FINAL_OUT"), F.col("qty"))).cast("long").alias("total_out"),
        F.min("ts").alias("first_ts"),
        F.max("ts").alias("last_ts"),
        F.countDistinct("case").alias("cases"),
    )


def legs_per_location(spark: SparkSession, data_dir: str) -> DataFrame:
    legs = _stock_legs(spark, data_dir)
    return legs.groupBy("location").agg(F.count("*").alias("legs"), F.sum("qty").cast("long").alias("qty"))


def ledger_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of legs per type and the five busiest locations (ties by name)."""
    legs = _stock_legs(spark, data_dir)
    total = legs.agg(F.count("*").alias("_all"))
    by_type = legs.groupBy(F.col("tx_type").alias("name")).agg(F.count("*").alias("legs")).withColumn("kind", F.lit("type"))
    by_loc = (
        legs.groupBy(F.col("location").alias("name")).agg(F.count("*").alias("legs"))
        .orderBy(F.col("legs").desc(), "name").limit(5).withColumn("kind", F.lit("location"))
    )
    both = by_type.unionByName(by_loc).crossJoin(total)
    return both.select("kind", "name", "legs", (F.col("legs") * 100.0 / F.col("_all")).alias("pct"))


# The stock ledger stated in SQL over the case_sheet view: fill quantities,
# unpivot the warehouse columns, pair consecutive events, de-duplicate.
STOCK_LEGS_SQL = """
WITH base AS (
  SELECT *, upper(trim(case_no)) AS c, CASE WHEN pkg <> 0 THEN pkg END AS q FROM case_sheet
), filled AS (
  SELECT *, CAST(CASE WHEN c IS NULL THEN coalesce(q, 1) ELSE coalesce(q,
      last_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      1) END AS BIGINT) AS qty
  FROM base
), ev0 AS (
  SELECT source_file, row_no, c, qty, dsv_indoor AS ts, 0 AS col_no, 'DSV Indoor' AS location FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, dsv_al_markaz, 1, 'DSV Al Markaz' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, dsv_outdoor, 2, 'DSV Outdoor' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, dsv_mzp, 3, 'DSV MZP' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, hauler_indoor, 4, 'DSV Indoor' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, mosb, 5, 'MOSB' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, aaa_storage, 6, 'AAA Storage' FROM filled
), ev AS (
  SELECT *, lag(location) OVER (PARTITION BY source_file, row_no ORDER BY ts, col_no) AS prev_loc
  FROM ev0 WHERE ts IS NOT NULL AND c IS NOT NULL AND c <> ''
), legs AS (
  SELECT c, location, 'IN' AS tx_type, qty, ts, source_file, row_no FROM ev
  UNION ALL SELECT c, prev_loc, 'TRANSFER_OUT', qty, ts, source_file, row_no FROM ev WHERE prev_loc IS NOT NULL
)
SELECT c AS "case", location, tx_type, qty, ts, source_file, min(row_no) AS row_no FROM legs GROUP BY ALL
"""

DAILY_STOCK_SQL = """
WITH legs AS (""" + STOCK_LEGS_SQL + """), days AS (
  SELECT location, CAST(ts AS DATE) AS day,
         CAST(sum(CASE WHEN tx_type = 'IN' THEN qty ELSE 0 END) AS BIGINT) AS in_qty,
         CAST(sum(CASE WHEN tx_type <> 'IN' THEN qty ELSE 0 END) AS BIGINT) AS out_qty
  FROM legs GROUP BY 1, 2
)
SELECT location, day,
       CAST(coalesce(sum(in_qty - out_qty) OVER (PARTITION BY location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS opening,
       in_qty, out_qty,
       CAST(sum(in_qty - out_qty) OVER (PARTITION BY location ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS closing
FROM days
"""

_DAILY = "WITH daily AS (" + DAILY_STOCK_SQL + ")"

FILLED_QUANTITY_SQL = """
WITH base AS (SELECT *, upper(trim(case_no)) AS c, CASE WHEN pkg <> 0 THEN pkg END AS q FROM case_sheet)
SELECT source_file, row_no, CAST(CASE WHEN c IS NULL THEN coalesce(q, 1) ELSE coalesce(q,
    last_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
    first_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
    1) END AS BIGINT) AS qty
FROM base
"""

LEDGER_SUMMARY_SQL = "WITH legs AS (" + STOCK_LEGS_SQL + """)
SELECT CAST(count(*) AS BIGINT) AS legs, CAST(sum(CASE WHEN tx_type = 'IN' THEN qty END) AS BIGINT) AS total_in,
       CAST(sum(CASE WHEN tx_type IN ('TRANSFER_OUT', 'FINAL_OUT') THEN qty END) AS BIGINT) AS total_out,
       min(ts) AS first_ts, max(ts) AS last_ts, CAST(count(DISTINCT "case") AS BIGINT) AS cases FROM legs
"""

LEGS_PER_LOCATION_SQL = "WITH legs AS (" + STOCK_LEGS_SQL + """)
SELECT location, CAST(count(*) AS BIGINT) AS legs, CAST(sum(qty) AS BIGINT) AS qty FROM legs GROUP BY 1
"""

LEDGER_DISTRIBUTION_SQL = "WITH legs AS (" + STOCK_LEGS_SQL + """), n AS (SELECT count(*) AS n FROM legs),
t AS (SELECT 'type' AS kind, tx_type AS name, count(*) AS legs FROM legs GROUP BY 2),
l AS (SELECT 'location' AS kind, location AS name, count(*) AS legs FROM legs GROUP BY 2 ORDER BY legs DESC, name LIMIT 5)
SELECT kind, name, CAST(legs AS BIGINT) AS legs, legs * 100.0 / (SELECT n FROM n) AS pct FROM (SELECT * FROM t UNION ALL SELECT * FROM l)
"""

LATEST_STOCK_SQL = _DAILY + """, last AS (SELECT location, max(day) AS day, arg_max(closing, day) AS closing FROM daily GROUP BY 1)
SELECT location, day, closing FROM last
UNION ALL SELECT 'TOTAL', NULL, CAST(sum(closing) AS BIGINT) FROM last
"""

LATEST_SNAPSHOTS_SQL = _DAILY + """
SELECT location, max(day) AS day, arg_max(closing, day) AS closing FROM daily GROUP BY 1
"""

DANGEROUS_CARGO_STOCK_SQL = _DAILY + """
SELECT location, day, closing FROM daily
WHERE location IN (SELECT location FROM location_taxonomy WHERE loc_group = 'DangerousCargoWarehouse')
"""

STOCK_AS_OF_SQL = _DAILY + """, c AS (SELECT DISTINCT as_of AS cutoff FROM expected_stock)
SELECT c.cutoff, d.location, arg_max(d.closing, d.day) AS closing, max(d.day) AS day
FROM c JOIN daily d ON d.day <= c.cutoff GROUP BY 1, 2
"""

STOCK_RECONCILE_SQL = _DAILY + """, e AS (SELECT * FROM expected_stock WHERE as_of = (SELECT max(as_of) FROM expected_stock)),
a AS (SELECT location, arg_max(closing, day) AS actual FROM daily WHERE day <= (SELECT max(as_of) FROM expected_stock) GROUP BY 1)
SELECT e.location, e.expected, CAST(coalesce(a.actual, 0) AS BIGINT) AS actual,
       CAST(coalesce(a.actual, 0) - e.expected AS BIGINT) AS difference, abs(coalesce(a.actual, 0) - e.expected) <= 2 AS matched
FROM e LEFT JOIN a USING (location)
"""

STOCK_GATE_SQL = _DAILY + """, e AS (SELECT *, lower(trim(location)) AS k FROM expected_stock),
per_loc AS (
  SELECT c.as_of, lower(trim(x.location)) AS k, arg_max(x.closing, x.day) AS closing
  FROM (SELECT DISTINCT as_of FROM expected_stock) c JOIN daily x ON x.day <= c.as_of GROUP BY c.as_of, x.location
), a AS (SELECT as_of, k, sum(closing) AS actual FROM per_loc GROUP BY 1, 2),
m AS (SELECT e.as_of, abs(coalesce(a.actual, 0) - e.expected) <= coalesce(e.tolerance, 2) AS ok FROM e LEFT JOIN a ON a.as_of = e.as_of AND a.k = e.k)
SELECT as_of, CAST(count(*) AS BIGINT) AS locations, CAST(count(*) FILTER (WHERE ok) AS BIGINT) AS matched,
  count(*) FILTER (WHERE ok) * 100.0 / count(*) AS pass_rate, count(*) FILTER (WHERE ok) * 100.0 / count(*) >= 95 AS passed
FROM m GROUP BY 1
"""

EXPECTED_STOCK_LOOKUP_SQL = """
SELECT location, expected, CAST(coalesce(tolerance, 2) AS BIGINT) AS tolerance FROM expected_stock
WHERE as_of = (SELECT max(as_of) FROM expected_stock)
"""


def workbook_stock(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily stock rebuilt from raw workbook cells (layout detection, date parsing, sheet choice)."""
    from cargoflow.plans.workbook_job import run_workbook_stock_job

    res = run_workbook_stock_job(
        table(spark, data_dir, "sheet_cells"), table(spark, data_dir, "sheet_headers"),
        table(spark, data_dir, "expected_stock"), out_dir(spark, "workbook_stock"),
    )
    return res.daily

RUNNING_BALANCE_SQL = f"""
WITH d AS (SELECT *, CASE WHEN tx_type = 'IN' THEN qty ELSE -qty END AS delta FROM ({STOCK_LEGS_SQL}))
SELECT source_file, row_no, tx_type, ts, location, "case", CAST(delta AS BIGINT) AS delta,
  CAST(sum(delta) OVER w - delta AS BIGINT) AS opening, CAST(sum(delta) OVER w AS BIGINT) AS balance
FROM d WINDOW w AS (PARTITION BY location ORDER BY ts, tx_type, "case", source_file, row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
