"""Bucket edges, dense grids and gap months of the monthly reports."""

import datetime as dt
import os

from cargoflow.operators import reports as R
from cargoflow.operators.months import month_spine

SHIP = "source_file string, row_no long, site string, shipment_invoice_no string, ts timestamp_ntz, month date, amount double, volume double"


def ships(spark, rows):
    full = [("f", i, s, "INV", ts, dt.date(ts.year, ts.month, 1), a, v) for i, (s, ts, a, v) in enumerate(rows)]
    return spark.createDataFrame(full, SHIP)


def test_billing_verification_edges(spark):
    ts = dt.datetime(2024, 1, 10)
    rows = [
        ("S", ts, 0.0, 0.0),     # 0 ÷ 0: dropped
        ("S", ts, 100.0, 1.0),   # exact match: dropped
        ("S", ts, 105.0, 1.0),   # exactly 5 %: 0-5
        ("S", ts, 115.0, 1.0),   # exactly 15 %: 5-15
        ("S", ts, 115.5, 1.0),   # above 15 %: 15+
        ("S", ts, 7.0, 0.0),     # x ÷ 0: 15+
    ]
    got = {r.bucket: r.rows for r in R.billing_verification(ships(spark, rows)).collect()}
    assert got == {"0-5": 1, "5-15": 1, "15+": 2}


def test_inventory_aging_edges(spark):
    as_of = dt.date(2024, 12, 31)
    rows = [("S", dt.datetime.combine(as_of - dt.timedelta(days=a), dt.time(15)), 1.0, 1.0) for a in (0, 1, 30, 31, 90, 91, 180, 181, -3)]
    out = R.inventory_aging(ships(spark, rows), as_of)
    got = {}
    for r in out.collect():
        got[r.bucket] = got.get(r.bucket, 0) + r.amount
    assert got == {"0-30": 2.0, "31-90": 2.0, "91-180": 2.0, "180+": 1.0}
    months = out.select("month").distinct().count()
    assert out.count() == months * 4


def test_dense_spine_covers_gaps(spark):
    rows = [("A", dt.datetime(2024, 1, 5), 10.0, 1.0), ("B", dt.datetime(2024, 4, 5), 5.0, 2.0)]
    s = ships(spark, rows)
    assert [r.month.month for r in month_spine(s).orderBy("month").collect()] == [1, 2, 3, 4]
    sam = R.site_amount_monthly(s).collect()
    assert len(sam) == 8
    a = {r.month.month: (r.amount, r.site_total, r.monthly_mean) for r in sam if r.site == "A"}
    assert a[1] == (10.0, 10.0, 2.5) and a[2] == (0.0, 10.0, 2.5)
    dash = {r.month.month: (r.rows, r.amount_mean) for r in R.monthly_dashboard(s).collect()}
    assert dash == {1: (1, 10.0), 2: (0, 0.0), 3: (0, 0.0), 4: (1, 5.0)}


def test_outbound_median_even_count(spark):
    ts = dt.datetime(2024, 2, 1)
    rows = [("S", ts, 1.0, v) for v in (1.0, 2.0, 3.0, 10.0)]  # median 2.5
    got = {r.type: r.amount for r in R.outbound_by_type(ships(spark, rows)).collect()}
    assert got == {"TRANSFER": 2.0, "FINAL": 2.0}


def test_warehouse_inflow_idle_month_shows_zero_stock(spark, data_root):
    tax = spark.read.parquet(os.path.join(data_root, "sf0.001", "location_taxonomy.parquet"))
    ev = spark.createDataFrame(
        [("DSV Indoor", dt.datetime(2024, 1, 3), 2.0, 10.0), ("DSV Indoor", dt.datetime(2024, 3, 3), 1.0, 5.0),
         ("AGI", dt.datetime(2024, 2, 3), 9.0, 9.0)],
        "location string, ts timestamp_ntz, cbm double, price double",
    )
    got = {r.month.month: (r.inbound, r.stock) for r in R.warehouse_inflow_monthly(ev, tax).collect()}
    assert got == {1: (2.0, 2.0), 2: (0.0, 0.0), 3: (1.0, 3.0)}


def test_stock_aging_covers_every_ledger_month(spark):
    from cargoflow.operators.quantity import qty_stock_aging

    legs = [("IN", 4, dt.datetime(2024, 1, 30)), ("IN", 2, dt.datetime(2024, 1, 31, 23)), ("TRANSFER_OUT", 4, dt.datetime(2024, 3, 1)), ("IN", 9, dt.datetime(2024, 5, 2))]
    rows = qty_stock_aging(spark.createDataFrame(legs, "tx_type string, qty long, ts timestamp_ntz"), dt.date(2024, 2, 10)).orderBy("month").collect()
    month = lambda m: dt.date(2024, m, 1)
    # Received after the date, or only sent on: the month is there, with zeros.
    assert [tuple(r) for r in rows] == [(month(1), 6, 10.5), (month(2), 0, 0.0), (month(3), 0, 0.0), (month(4), 0, 0.0), (month(5), 0, 0.0)]
