"""Case timeline reports over the case sheet's events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoflow.operators import timeline as T
from cargoflow.operators.ledger import case_events
from cargoflow.queries.common import table
from cargoflow.session import written


def _events(spark, data_dir):
    return case_events(table(spark, data_dir, "case_sheet"))


def _tl(spark, data_dir):
    return T.timeline(_events(spark, data_dir))


def case_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.case_timeline(_events(spark, data_dir))


def location_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.location_frequency(_tl(spark, data_dir))


def route_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.route_frequency(_tl(spark, data_dir))


def movement_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.movement_stats(_tl(spark, data_dir))


def movement_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.movement_anomalies(_tl(spark, data_dir))


def movement_report(spark: SparkSession, data_dir: str) -> DataFrame:
    # Five parts of the report read the timeline.
    tl = written(_tl(spark, data_dir).drop("action", "qty", "source_file", "row_no", "seq"), "timeline")
    return T.movement_report(tl, T.movement_anomalies(tl))


def case_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.case_summary(_tl(spark, data_dir))


def timeline_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.timeline_integrity(_events(spark, data_dir))


def timeline_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.timeline_errors(_events(spark, data_dir))


def stay_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.stay_durations(_tl(spark, data_dir))


# Case events stated in SQL (status override, quantity filling, null case → CASE_<row_no>).
CASE_EVENTS_SQL = """
WITH base AS (
  SELECT *, upper(trim(case_no)) AS c, CASE WHEN pkg <> 0 THEN pkg END AS q,
    nullif(trim(status_location), '') AS cur FROM case_sheet
), filled AS (
  SELECT *, CAST(CASE WHEN c IS NULL THEN coalesce(q, 1) ELSE coalesce(q,
      last_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW),
      first_value(q IGNORE NULLS) OVER (PARTITION BY source_file, c ORDER BY row_no ROWS BETWEEN CURRENT ROW AND UNBOUNDED FOLLOWING),
      1) END AS BIGINT) AS qty,
    CASE WHEN cur IS NULL THEN NULL
      WHEN lower(cur) LIKE '%markaz%' OR lower(cur) LIKE '%m1%' THEN 'DSV Al Markaz'
      WHEN lower(cur) LIKE '%indoor%' OR lower(cur) LIKE '%m44%' THEN 'DSV Indoor'
      WHEN lower(cur) LIKE '%out%' THEN 'DSV Outdoor'
      WHEN lower(cur) LIKE '%mosb%' THEN 'MOSB'
      WHEN lower(cur) LIKE '%mzp%' THEN 'DSV MZP'
      WHEN lower(cur) LIKE '%dhl%' THEN 'DHL WH'
      WHEN lower(cur) LIKE '%aaa%' THEN 'AAA Storage'
      WHEN lower(cur) LIKE '%storage%' THEN 'Storage'
      WHEN lower(cur) LIKE '%site%' THEN 'Site'
      ELSE cur END AS override
  FROM base
), ev0 AS (
  SELECT source_file, row_no, c, qty, override, dsv_indoor AS ts, 0 AS col_no, 'DSV Indoor' AS loc FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, override, dsv_al_markaz, 1, 'DSV Al Markaz' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, override, dsv_outdoor, 2, 'DSV Outdoor' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, override, dsv_mzp, 3, 'DSV MZP' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, override, hauler_indoor, 4, 'DSV Indoor' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, override, mosb, 5, 'MOSB' FROM filled
  UNION ALL SELECT source_file, row_no, c, qty, override, aaa_storage, 6, 'AAA Storage' FROM filled
)
SELECT source_file, row_no,
       CAST(row_number() OVER (PARTITION BY source_file, row_no ORDER BY ts, col_no) AS INTEGER) AS seq,
       coalesce(c, 'CASE_' || CAST(row_no AS VARCHAR)) AS "case", coalesce(override, loc) AS location, ts, qty
FROM ev0 WHERE ts IS NOT NULL
"""

CASE_TIMELINE_SQL = """
WITH ev AS (""" + CASE_EVENTS_SQL + """
), t AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS entry, lag(location) OVER w AS prev_loc, lag(ts) OVER w AS prev_ts
  FROM ev WINDOW w AS (PARTITION BY "case" ORDER BY ts, source_file, row_no, seq)
)
SELECT "case", entry, ts, location, CASE WHEN qty > 0 THEN 'INBOUND' ELSE 'STATUS_CHECK' END AS action, qty, source_file,
  CASE WHEN prev_loc IS NOT NULL AND location <> prev_loc THEN prev_loc END AS movement_from,
  CASE WHEN prev_loc IS NOT NULL AND location <> prev_loc THEN location END AS movement_to,
  CASE WHEN prev_loc IS NOT NULL AND location <> prev_loc THEN (epoch_us(ts) - epoch_us(prev_ts)) / 3600000000.0 END AS hours
FROM t
"""

MOVEMENT_STATS_SQL = """
WITH tl AS (""" + CASE_TIMELINE_SQL + """)
SELECT CAST(count(DISTINCT "case") AS BIGINT) AS cases, CAST(count(movement_from) AS BIGINT) AS movements,
  avg(CASE WHEN hours > 0 THEN hours END) AS mean_hours, min(CASE WHEN hours > 0 THEN hours END) AS min_hours,
  max(CASE WHEN hours > 0 THEN hours END) AS max_hours
FROM tl
"""

ROUTE_FREQUENCY_SQL = """
WITH tl AS (""" + CASE_TIMELINE_SQL + """), g AS (
  SELECT movement_from AS from_loc, movement_to AS to_loc, CAST(count(*) AS BIGINT) AS movements
  FROM tl WHERE movement_from IS NOT NULL GROUP BY 1, 2
)
SELECT CAST(row_number() OVER (ORDER BY movements DESC, from_loc, to_loc) AS INTEGER) AS rank, from_loc, to_loc, movements
FROM g ORDER BY rank LIMIT 10
"""

LOCATION_FREQUENCY_SQL = """
WITH tl AS (""" + CASE_TIMELINE_SQL + """), g AS (SELECT location, CAST(count(*) AS BIGINT) AS entries FROM tl GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY entries DESC, location) AS INTEGER) AS rank, location, entries
FROM g ORDER BY rank LIMIT 10
"""

TIMELINE_INTEGRITY_SQL = """
WITH ev AS (""" + CASE_EVENTS_SQL + """), e AS (
  SELECT "case",
    CASE WHEN ts < lag(ts) OVER (PARTITION BY "case" ORDER BY source_file, row_no, seq) THEN 1 ELSE 0 END
    + CASE WHEN location = 'UNKNOWN' THEN 1 ELSE 0 END + CASE WHEN qty < 0 THEN 1 ELSE 0 END AS err
  FROM ev
)
SELECT "case", CAST(count(*) AS BIGINT) AS entries, CAST(sum(err) AS BIGINT) AS errors, sum(err) = 0 AS valid FROM e GROUP BY 1
"""

TIMELINE_ERRORS_SQL = """
WITH ev AS (""" + CASE_EVENTS_SQL + """), e AS (
  SELECT *, CAST(row_number() OVER w AS INTEGER) AS entry, lag(ts) OVER w AS prev_ts
  FROM ev WINDOW w AS (PARTITION BY "case" ORDER BY source_file, row_no, seq)
)
SELECT "case", entry, 'BACKWARD_TIME' AS error, source_file, row_no, location, ts, qty FROM e WHERE ts < prev_ts
UNION ALL SELECT "case", entry, 'UNKNOWN_LOCATION', source_file, row_no, location, ts, qty FROM e WHERE location = 'UNKNOWN'
UNION ALL SELECT "case", entry, 'NEGATIVE_QTY', source_file, row_no, location, ts, qty FROM e WHERE qty < 0
"""

TRANSACTION_LEDGER_SQL = """
WITH ev AS (""" + CASE_EVENTS_SQL + """), p AS (
  SELECT *, lag(location) OVER (PARTITION BY source_file, row_no ORDER BY seq) AS prev FROM ev
)
SELECT source_file, row_no, seq, 'IN' AS tx_type, "case", location, 'SOURCE' AS from_loc, location AS to_loc, qty, ts
FROM p WHERE location <> 'UNKNOWN'
UNION ALL
SELECT source_file, row_no, seq,
  CASE WHEN upper(prev) LIKE '%AGI%' OR upper(prev) LIKE '%DAS%' OR upper(prev) LIKE '%MIR%' OR upper(prev) LIKE '%SHU%'
       THEN 'FINAL_OUT' ELSE 'TRANSFER_OUT' END, "case", prev, prev, 'DESTINATION', qty, ts
FROM p WHERE prev IS NOT NULL AND prev <> 'UNKNOWN'
"""

CASE_SUMMARY_SQL = """
WITH tl AS (""" + CASE_TIMELINE_SQL + """)
SELECT "case", CAST(count(*) AS BIGINT) AS entries, CAST(count(movement_from) AS BIGINT) AS movements,
  CAST(count(DISTINCT location) AS BIGINT) AS locations, arg_min(location, entry) AS first_location, min(ts) AS first_ts,
  arg_max(location, entry) AS last_location, arg_max(ts, entry) AS last_ts,
  CAST(floor((epoch_us(arg_max(ts, entry)) - epoch_us(min(ts))) / 86400000000.0) AS BIGINT) AS days,
  list(location ORDER BY entry) AS path
FROM tl GROUP BY 1
"""

MOVEMENT_ANOMALIES_SQL = """
WITH tl AS (""" + CASE_TIMELINE_SQL + """), n AS (
  SELECT *, lag(location, 1) OVER w AS p1, lag(location, 2) OVER w AS p2, lag(location, 3) OVER w AS p3,
    lead(location) OVER w AS nl, lead(ts) OVER w AS nt
  FROM tl WINDOW w AS (PARTITION BY "case" ORDER BY entry)
)
SELECT "case", entry, 'INSTANT_MOVEMENT' AS anomaly, location, ts FROM n WHERE movement_from IS NOT NULL AND hours < 0.1
UNION ALL SELECT "case", entry, 'LONG_STAY', location, ts FROM n
  WHERE nl IS NOT NULL AND nl <> location AND (epoch_us(nt) - epoch_us(ts)) / 3600000000.0 > 720
UNION ALL SELECT "case", entry, 'LOCATION_REVISIT', location, ts FROM n
  WHERE entry >= 3 AND (p1 = location OR p2 = location OR p3 = location)
"""
