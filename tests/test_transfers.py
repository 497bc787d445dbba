"""Transfer-log operators against brute-force Python on small made-up logs and on the stored log."""

import datetime as dt
import os
from collections import defaultdict

import numpy as np

from cargoflow.operators import transfers as X

SCHEMA = "log_id long, case_no string, loc_from string, loc_to string, tx_type string, qty long, ts timestamp_ntz, logged_at timestamp_ntz"


def t(m, s=0):
    return dt.datetime(2024, 1, 1, 10, 0) + dt.timedelta(minutes=m, seconds=s)


def log(spark, rows):
    return spark.createDataFrame([(i, *r, r[-1]) for i, r in enumerate(rows)], SCHEMA)


def test_dedup_tolerance_chain_and_nulls(spark):
    rows = [
        ("C1", "A", "B", "TRANSFER_OUT", 5, t(0)),
        ("C1", "A", "B", "transfer out", 5, t(4)),      # resent 4 minutes later: dropped
        ("C1", "A", "B", "TRANSFER_OUT", 5, t(8)),      # 4 minutes after a dropped leg: dropped too
        ("C1", "A", "B", "TRANSFER_OUT", 5, t(14)),     # 6 minutes later: kept
        ("C1", "A", "B", "TRANSFER_OUT", 9, t(15)),     # other quantity: kept
        ("C1", "A", "B", "TRANSFER_OUT", None, t(15, 30)),  # null quantity never matches
        ("C1", "A", "B", "TRANSFER_IN", 5, t(1)),       # other type: kept
    ]
    kept = sorted(r.log_id for r in X.dedup_tolerance(log(spark, rows)).collect())
    assert kept == [0, 3, 4, 5, 6]


def test_pairs_mismatch_repair(spark):
    rows = [
        ("C1", "A", "B", "TRANSFER_OUT", 5, t(0)),
        ("C1", "A", "B", "TRANSFER_IN", 6, t(90)),
        ("C1", "A", "B", "TRANSFER_OUT", 3, t(200)),    # never arrives
        ("C2", "B", "C", "TRANSFER_IN", 2, t(10)),      # arrival without a departure
        ("C2", "B", "C", "TRANSFER_IN", 2, t(10)),      # resent copy counts once
    ]
    lg = log(spark, rows)
    pairs = sorted((p.case_no, p.out_id, p.in_id, p.transit_hours, p.qty_diff) for p in X.transfer_pairs(lg).collect())
    assert pairs == [("C1", 0, 1, 1.5, 1), ("C1", 2, None, None, None), ("C2", None, 3, None, None)]
    mm = {(m.case_no): (m.out_qty, m.in_qty, m.diff) for m in X.transfer_mismatch(lg).collect()}
    assert mm == {"C1": (8, 6, -2), "C2": (0, 2, 2)}
    rep = {(r.case_no): (r.tx_type, r.qty) for r in X.transfer_repair(lg).collect()}
    assert rep == {"C1": ("TRANSFER_IN", 2), "C2": ("TRANSFER_OUT", 2)}
    fixed = lg.unionByName(
        X.transfer_repair(lg).selectExpr("-1L AS log_id", "case_no", "loc_from", "loc_to", "tx_type", "qty", "ts", "ts AS logged_at")
    )
    assert X.transfer_mismatch(fixed).count() == 0


def test_route_closure_brute_force(spark, data_root):
    lg = spark.read.parquet(os.path.join(data_root, "sf0.001", "transfer_log.parquet"))
    edges = {(r.loc_from, r.loc_to) for r in lg.select("loc_from", "loc_to").distinct().collect()}
    adj = defaultdict(set)
    for a, b in edges:
        adj[a].add(b)
    expect = {}
    for origin in list(adj):
        frontier, seen, hops = {origin}, set(), 0
        while frontier:
            hops += 1
            nxt = set()
            for n in frontier:
                for m in adj[n]:
                    if m not in seen:
                        seen.add(m)
                        expect[(origin, m)] = hops
                        nxt.add(m)
            frontier = nxt
    got = {(r.origin, r.reachable): r.hops for r in X.route_closure(lg).collect()}
    assert got == expect


def test_transit_quantiles_rank_error(spark, data_root):
    lg = spark.read.parquet(os.path.join(data_root, "sf0.01", "transfer_log.parquet"))
    pairs = X.transfer_pairs(lg).where("out_id IS NOT NULL AND in_id IS NOT NULL").collect()
    by_route = defaultdict(list)
    for p in pairs:
        by_route[(p.loc_from, p.loc_to)].append(p.transit_hours)
    for r in X.transit_quantiles(lg).collect():
        vals = np.sort(np.array(by_route[(r.loc_from, r.loc_to)]))
        assert r.pairs == len(vals)
        for q, got in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            lo = np.searchsorted(vals, got, "left")
            hi = np.searchsorted(vals, got, "right")
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals) + 1


def test_hourly_flow_totals(spark, data_root):
    lg = spark.read.parquet(os.path.join(data_root, "sf0.001", "transfer_log.parquet"))
    h = X.hourly_flow(lg).agg({"out_legs": "sum", "in_legs": "sum"}).collect()[0]
    typed = X.typed_legs(lg)
    assert h["sum(out_legs)"] == typed.where("type = 'TRANSFER_OUT'").count()
    assert h["sum(in_legs)"] == typed.where("type = 'TRANSFER_IN'").count()


def greedy_matches(legs, days=7):
    """The closest departure and arrival first, over and over; ``legs`` are orphans."""
    pairs = sorted(
        (i["ts"] - o["ts"], o["log_id"], i["log_id"])
        for o in legs for i in legs
        if o["out"] and not i["out"] and o["case_no"] == i["case_no"] and o["loc_from"] != i["loc_to"]
        and dt.timedelta(0) <= i["ts"] - o["ts"] <= dt.timedelta(days=days)
    )
    used, found = set(), set()
    for _, o, i in pairs:
        if not {o, i} & used:
            used |= {o, i}
            found.add((o, i))
    return found | {(x["log_id"], None) if x["out"] else (None, x["log_id"]) for x in legs if x["log_id"] not in used}


def test_orphans_equal_greedy_matching(spark):
    rng = np.random.default_rng(6)
    rows = []
    for k in range(900):
        # One case has a third of all legs; times tie often, and many routes don't fit together.
        case = "HOT" if k % 3 == 0 else f"C{rng.integers(12)}"
        place = [str(x) for x in rng.choice(list("ABCD"), 2, replace=False)]
        rows.append((case, *place, ["TRANSFER_OUT", "transfer in"][rng.integers(2)], None if k % 50 == 0 else int(rng.integers(1, 9)), t(int(rng.integers(0, 400)) * 180)))
    table = log(spark, rows)
    pairs = X.transfer_pairs(table).collect()
    alone = {p.out_id if p.in_id is None else p.in_id for p in pairs if p.out_id is None or p.in_id is None}
    legs = {r.log_id: {**r.asDict(), "out": "OUT" in r.tx_type.upper()} for r in table.collect()}
    got = X.orphan_leg_repair(table).collect()
    assert len(got) == len({(r.out_id, r.in_id) for r in got})
    assert {(r.out_id, r.in_id) for r in got} == greedy_matches([legs[i] for i in alone])
    for r in got:
        o, i = legs.get(r.out_id), legs.get(r.in_id)
        assert (r.loc_from, r.loc_to) == ((o or i)["loc_from"], (i or o)["loc_to"])
        both = o and i
        assert r.hours == ((i["ts"] - o["ts"]).total_seconds() / 3600 if both else None)
        assert r.qty_diff == (i["qty"] - o["qty"] if both and None not in (i["qty"], o["qty"]) else None)


def test_no_orphans(spark):
    rows = [("C", "A", "B", "TRANSFER_OUT", 1, t(0)), ("C", "A", "B", "TRANSFER_IN", 1, t(5))]
    assert X.orphan_leg_repair(log(spark, rows)).count() == 0 and X.orphan_leg_repair(log(spark, [])).count() == 0
