"""Case sheet → events → ledger → daily stock on a hand-built sheet."""

import datetime as dt
import os

import pytest

from cargoflow.operators import ledger as L

from .helpers import d, like_table


@pytest.fixture(scope="module")
def sheet(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    rows = [
        # A moves from DSV Indoor to DSV Outdoor; the second row of A has no quantity and repeats its first event.
        dict(source_file="f1.xlsx", row_no=0, case_no="A", pkg=2, dsv_indoor=d(1, 1), dsv_outdoor=d(1, 5)),
        dict(source_file="f1.xlsx", row_no=1, case_no=" a ", pkg=0, dsv_indoor=d(1, 1)),
        # B has no quantity at all; its site date gives no event.
        dict(source_file="f1.xlsx", row_no=2, case_no="B", pkg=None, dsv_outdoor=d(1, 5), mir=d(1, 9)),
        # C carries a status location, which replaces its places only where the status override applies.
        dict(source_file="f1.xlsx", row_no=3, case_no="C", pkg=3, dsv_indoor=d(1, 2), dsv_outdoor=d(1, 6), status_location="MIR"),
        # No case number: no stock events, a CASE_<row_no> case in the event view.
        dict(source_file="f1.xlsx", row_no=4, case_no=None, pkg=5, mosb=d(1, 3)),
    ]
    return like_table(spark, base, "case_sheet", rows)


def test_fill_quantity(sheet):
    got = {(r.row_no): r.qty for r in L.fill_quantity(sheet).collect()}
    assert got == {0: 2, 1: 2, 2: 1, 3: 3, 4: 5}


def test_daily_stock(sheet):
    daily = L.daily_stock(L.stock_ledger(sheet))
    got = sorted((r.location, r.day.day, r.opening, r.in_qty, r.out_qty, r.closing) for r in daily.collect())
    assert got == [
        ("DSV Indoor", 1, 0, 2, 0, 2),
        ("DSV Indoor", 2, 2, 3, 0, 5),
        ("DSV Indoor", 5, 5, 0, 2, 3),
        ("DSV Indoor", 6, 3, 0, 3, 0),
        ("DSV Outdoor", 5, 0, 3, 0, 3),
        ("DSV Outdoor", 6, 3, 3, 0, 6),
    ]


def test_stock_ledger_dedups_same_file_only(spark, sheet):
    legs = L.stock_ledger(sheet)
    assert legs.count() == 7
    other = sheet.where("row_no = 1").withColumn("source_file", __import__("pyspark.sql.functions", fromlist=["lit"]).lit("f2.xlsx"))
    assert L.stock_ledger(sheet.unionByName(other)).count() == 8


def test_status_override_and_final_out(sheet):
    legs = L.transaction_ledger(sheet).where("case = 'C'")
    got = sorted((r.tx_type, r.location, r.ts.day, r.from_loc, r.to_loc) for r in legs.collect())
    assert got == [("FINAL_OUT", "MIR", 6, "MIR", "DESTINATION"), ("IN", "MIR", 2, "SOURCE", "MIR"), ("IN", "MIR", 6, "SOURCE", "MIR")]


def test_case_events_null_case(sheet):
    ev = L.case_events(sheet).where("row_no = 4").collect()
    assert [(e.case, e.location, e.seq) for e in ev] == [("CASE_4", "MOSB", 1)]


def test_events_ordered_by_time_then_column(spark, data_root):
    base = os.path.join(data_root, "sf0.001")
    # The later column is dated earlier, and two columns tie.
    s = like_table(spark, base, "case_sheet", [
        dict(source_file="f", row_no=0, case_no="X", pkg=1, dsv_indoor=d(2, 3), dsv_outdoor=d(2, 1), mosb=d(2, 3)),
    ])
    ev = sorted((e.seq, e.location) for e in L.case_events(s).collect())
    assert ev == [(1, "DSV Outdoor"), (2, "DSV Indoor"), (3, "MOSB")]


def test_running_balance_and_latest(spark, sheet):
    rb = L.running_balance(L.stock_ledger(sheet)).where("location = 'DSV Indoor'").orderBy("ts", "tx_type").collect()
    assert [r.balance for r in rb] == [2, 5, 3, 0]
    assert all(r.opening + r.delta == r.balance for r in rb)
    latest = L.latest_stock(L.daily_stock(L.stock_ledger(sheet))).collect()
    assert [(r.location, r.closing) for r in latest] == [("DSV Outdoor", 6), ("DSV Indoor", 0), ("TOTAL", 6)]


def test_stock_at_cutoffs(spark, sheet):
    daily = L.daily_stock(L.stock_ledger(sheet))
    cut = spark.createDataFrame([(dt.date(2024, 1, 4),), (dt.date(2023, 12, 31),)], "cutoff date")
    got = sorted((r.cutoff.day, r.location, r.closing) for r in L.stock_at(daily, cut).collect())
    assert got == [(4, "DSV Indoor", 5)]


def test_stock_at_matches_brute_force(spark):
    import random

    rnd = random.Random(11)
    # Made-up daily rows: sparse active days with long idle gaps, several locations.
    daily = []
    for loc in ["W1", "W2", "Site X"]:
        days = sorted(rnd.sample(range(0, 120), 9))
        daily += [(loc, dt.date(2024, 1, 1) + dt.timedelta(days=x), rnd.randint(-5, 50)) for x in days]
    cuts = sorted({dt.date(2023, 12, 20) + dt.timedelta(days=rnd.randint(0, 160)) for _ in range(15)})
    want = set()
    for c in cuts:
        for loc in {r[0] for r in daily}:
            before = [r for r in daily if r[0] == loc and r[1] <= c]
            if before:
                last = max(before, key=lambda r: r[1])
                want.add((c, loc, last[2], last[1]))
    ddf = spark.createDataFrame(daily, "location string, day date, closing long")
    cdf = spark.createDataFrame([(c,) for c in cuts + cuts[:3]], "cutoff date")
    got = {tuple(r) for r in L.stock_at(ddf, cdf).collect()}
    assert got == want


def test_stock_gate_adds_locations_sharing_a_name(spark):
    from cargoflow.operators.reconcile import stock_gate

    # Made-up rows: two spellings of one warehouse, each with its own history.
    daily = spark.createDataFrame(
        [("DSV Indoor", dt.date(2024, 1, 1), 4), (" dsv indoor", dt.date(2024, 1, 3), 6), ("DSV Indoor", dt.date(2024, 1, 5), 1)],
        "location string, day date, closing long",
    )
    exp = spark.createDataFrame(
        [(dt.date(2024, 1, 4), "dsv indoor", 10, 0), (dt.date(2024, 1, 6), "DSV INDOOR", 7, 0)],
        "as_of date, location string, expected long, tolerance long",
    )
    got = {r.as_of.day: (r.matched, r.passed) for r in stock_gate(daily, exp).collect()}
    assert got == {4: (1, True), 6: (1, True)}


def test_closing_equals_opening_plus_moves(spark, data_root):
    daily = L.daily_stock(L.stock_ledger(spark.read.parquet(os.path.join(data_root, "sf0.001", "case_sheet.parquet"))))
    assert daily.where("closing <> opening + in_qty - out_qty").count() == 0


def test_result_independent_of_partitioning(spark, data_root):
    cs = spark.read.parquet(os.path.join(data_root, "sf0.001", "case_sheet.parquet"))
    a = sorted(L.daily_stock(L.stock_ledger(cs)).collect())
    b = sorted(L.daily_stock(L.stock_ledger(cs.repartition(7, "case_no"))).collect())
    assert a == b


def _fill_brute(rows):
    groups, out = {}, {}
    for r in rows:
        c = r[2].strip().upper() if r[2] is not None else None
        groups.setdefault((r[0], c), []).append(r)
    for (_, c), rs in groups.items():
        rs = sorted(rs, key=lambda r: r[1])
        vals = [r[3] if r[3] not in (None, 0) else None for r in rs]
        for i, r in enumerate(rs):
            v = vals[i]
            if v is None and c is not None:
                prev = [x for x in vals[:i] if x is not None]
                nxt = [x for x in vals[i + 1:] if x is not None]
                v = prev[-1] if prev else (nxt[0] if nxt else None)
            out[(r[0], r[1])] = 1 if v is None else v
    return out


def test_fill_quantity_buckets_match_brute_force(spark):
    import random

    rnd = random.Random(7)
    # Made-up rows: one hot case, padded and lower-case spellings, null cases, zeros and negatives.
    rows = [("f%d" % (i % 2), i, rnd.choice(["HOT", "HOT", "HOT", " hot", "B", None]), rnd.choice([None, 0, 0, 4, -2, 9])) for i in range(600)]
    df = spark.createDataFrame(rows, "source_file string, row_no long, case_no string, pkg long")
    want = _fill_brute(rows)
    for bucket in (1 << 16, 5, 1):
        got = {(r.source_file, r.row_no): r.qty for r in L.fill_quantity(df, bucket_rows=bucket).collect()}
        assert got == want


def test_only_status_location_moves_events(spark, data_root):
    t = dt.datetime(2024, 1, 1)
    sheet = like_table(spark, os.path.join(data_root, "sf0.001"), "case_sheet", [
        dict(source_file="a.xlsx", row_no=0, case_no="CX-1", pkg=1, dsv_indoor=t, status_location=" ", status_current="Storage"),
        dict(source_file="a.xlsx", row_no=1, case_no="CX-2", pkg=1, dsv_indoor=t, status_location="MOSB yard", status_current="Storage"),
    ])
    assert {(r.case, r.location) for r in L.case_events(sheet).collect()} == {("CX-1", "DSV Indoor"), ("CX-2", "MOSB")}
