"""Storage stays, whereabouts, shared routes and closed months against plain Python versions."""

import collections
import datetime as dt
import itertools

from cargoflow.operators import moves as M
from cargoflow.operators import routes
from cargoflow.operators.transfers import month_close_restatement
from cargoflow.sources.tables import read_table

from .helpers import d, like_table

IN_GROUP = "location string, loc_group string, loc_kind string"


def test_stays_net_out_shifts_within_a_group(spark, data_dir):
    row = {"source_file": "a", "row_no": 1, "case_no": "c1", "pkg": 2}
    back = {**row, "dsv_indoor": d(1, 1), "dsv_al_markaz": d(1, 3), "mosb": d(1, 5), "agi": d(1, 9)}
    rows = [back, back, {**row, "row_no": 2, "das": d(2, 1)}, {**row, "row_no": 3}, {**row, "case_no": " ", "mosb": d(1, 1)}]
    groups = spark.createDataFrame([("DSV Indoor", "Inside", "W"), ("DSV Al Markaz", "Inside", "W"), ("AGI", None, None)], IN_GROUP)
    got = sorted(tuple(r) for r in M.group_stays(like_table(spark, data_dir, "case_sheet", rows), groups).drop("source_file", "case", "qty").collect())
    stays = [
        (1, 1, "Inside", "DSV Indoor", "DSV Al Markaz", 1, d(1, 1), d(1, 5)), (1, 2, "MOSB", "MOSB", "MOSB", 0, d(1, 5), d(1, 9)),
        (1, 3, "AGI", "AGI", "AGI", 0, d(1, 9), None),
    ]
    assert got == [s for s in stays for _ in range(2)] + [(2, 1, "DAS", "DAS", "DAS", 0, d(2, 1), None)]


def test_stays_equal_a_loop_over_moves(spark, data_root):
    data = f"{data_root}/sf0.001"
    sheet, taxonomy = read_table(spark, data, "case_sheet"), read_table(spark, data, "location_taxonomy")
    sheet = sheet.dropDuplicates(["source_file", "row_no"])
    group = {r.location: r.loc_group for r in taxonomy.collect()}
    rows = collections.defaultdict(list)
    for m in M.cargo_moves(sheet).collect():
        rows[m.source_file, m.row_no].append((m.seq, m.loc_to, m.ts, m.qty))
    want = set()
    for key, moves in rows.items():
        runs = [list(run) for _, run in itertools.groupby(sorted(moves), lambda m: group.get(m[1], m[1]))]
        for i, run in enumerate(runs):
            left = runs[i + 1][0][2] if i + 1 < len(runs) else None
            want.add((*key, i + 1, group.get(run[0][1], run[0][1]), run[0][1], run[-1][1], len(run) - 1, run[0][2], left, run[0][3]))
    got = M.group_stays(sheet, taxonomy).drop("case").collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_whereabouts_take_the_newest_evidence(spark, data_dir):
    at = lambda case, **stops: {"source_file": "a", "row_no": 1, "case_no": case, "pkg": 1, **stops}
    sheet = like_table(spark, data_dir, "case_sheet", [at("c1", mosb=d(1, 5)), at("c2", mosb=d(1, 5)), at("c3", mosb=d(1, 5)), at("c4", agi=d(1, 5))])
    leg = lambda i, case, kind, to, ts: {"log_id": i, "case_no": case, "loc_from": "MOSB", "loc_to": to, "tx_type": kind, "ts": ts}
    log = like_table(spark, data_dir, "transfer_log", [
        leg(9, " C1", "transfer out", "Hauler Indoor", d(1, 7)),
        leg(8, "c2", "TRANSFER_OUT", "DSV Indoor", d(1, 6)), leg(2, "c2", "TRANSFER_IN", "DSV Indoor", d(1, 6)),
        leg(3, "C3", "TRANSFER_IN", "MOSB", d(1, 5)), leg(4, "C5", "TRANSFER_IN", "MOSB", d(1, 5)),
        leg(5, "C6", "ADJUST", "MOSB", d(1, 5)), leg(6, "  ", "TRANSFER_IN", "MOSB", d(1, 5)),
    ])
    got = sorted(tuple(r) for r in M.whereabouts(M.cargo_moves(sheet), log).collect())
    assert got == [
        ("C1", "DSV Indoor", d(1, 7), "LOG", True, "MOSB", False), ("C2", "DSV Indoor", d(1, 6), "LOG", False, "MOSB", False),
        ("C3", "MOSB", d(1, 5), "SHEET", False, "MOSB", True), ("C4", "AGI", d(1, 5), "SHEET", False, None, None),
        ("C5", "MOSB", d(1, 5), "LOG", False, None, None),
    ]


def test_common_routes_equal_enumeration(spark, data_root):
    moves = M.cargo_moves(read_table(spark, f"{data_root}/sf0.001", "case_sheet")).checkpoint()
    stops = collections.defaultdict(list)
    for m in moves.collect():
        stops[m.case].append((m.ts, m.source_file, m.row_no, m.seq, m.loc_to))
    followed = collections.Counter()
    for entries in stops.values():
        path = [place for place, _ in itertools.groupby(e[-1] for e in sorted(entries))]
        found = {()}
        for place in path:
            found |= {(*route, place) for route in found if not route or route[-1] != place}
        followed.update(r for r in found if len(r) >= 3)
    for share in (0.001, max(followed.values()) / len(stops)):
        want = {(r, n, n / len(stops)) for r, n in followed.items() if n / len(stops) >= share}
        got = routes.common_routes(moves, share).collect()
        assert len(got) == len(want) > 0 and {(tuple(r.route), r.cases, r.share) for r in got} == want
    assert routes.common_routes(moves.limit(0)).count() == 0


def test_late_legs_restate_a_closed_month(spark, data_dir):
    leg = lambda i, kind, qty, ts, logged: {"log_id": i, "case_no": "c", "loc_from": "A", "loc_to": "B", "tx_type": kind, "qty": qty, "ts": ts, "logged_at": logged}
    log = like_table(spark, data_dir, "transfer_log", [
        leg(1, "TRANSFER_IN", 5, d(1, 31), d(2, 5, 23)), leg(2, "Transfer in", 5, d(1, 31), d(3, 1)),  # resent, first in time
        leg(3, "TRANSFER_IN", 2, d(1, 30), d(2, 6)), leg(4, "TRANSFER_IN", None, d(1, 29), d(2, 7)),
        leg(5, "TRANSFER_OUT", 4, d(1, 30), d(1, 30)), leg(6, "ADJUST", 4, d(1, 30), d(1, 30)),
    ])
    jan = dt.date(2024, 1, 1)
    assert sorted(tuple(r) for r in month_close_restatement(log).collect()) == [("A", jan, -4, -4, 0, 0), ("B", jan, 5, 7, 2, 2)]
    assert {(r.location, r.late_legs) for r in month_close_restatement(log, close_days=6).collect()} == {("A", 0), ("B", 1)}
