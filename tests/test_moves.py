"""Cargo moves, deliveries and shipments on small made-up sheets with expected values."""

import collections
import datetime as dt

from cargoflow.operators import moves as M
from cargoflow.operators import schema
from cargoflow.sources.tables import read_table

from .helpers import d, like_table

JAN = dt.date(2024, 1, 1)


def sheet(spark, data_dir):
    moved = {"source_file": "a.xlsx", "case_no": " cx-1 ", "pkg": 5, "cbm": 2.0, "eta_ata": d(1, 1), "dsv_indoor": d(1, 1), "mosb": d(1, 5), "agi": d(1, 9)}
    direct = {"source_file": "a.xlsx", "case_no": "CX-2", "pkg": 3, "eta_ata": d(1, 4), "das": d(1, 9)}
    rows = [moved, moved, direct, {"source_file": "a.xlsx", "pkg": 1, "mosb": d(1, 2)}]
    return like_table(spark, data_dir, "case_sheet", [{**r, "row_no": i} for i, r in enumerate(rows)])


def test_moves_name_origin_and_destination(spark, data_dir):
    rows = M.cargo_moves(sheet(spark, data_dir)).where("row_no IN (0, 2)").orderBy("row_no", "seq").collect()
    assert [(r.case, r.seq, r.move_type, r.loc_from, r.loc_to) for r in rows] == [
        ("CX-1", 1, "IN", "SOURCE", "DSV Indoor"), ("CX-1", 2, "TRANSFER_OUT", "DSV Indoor", "MOSB"),
        ("CX-1", 3, "FINAL_OUT", "MOSB", "AGI"), ("CX-2", 1, "IN", "SOURCE", "DAS"),
    ]


def test_stock_before_departures_equals_nested_loop(spark, data_root):
    data = f"{data_root}/sf0.001"
    moves = M.cargo_moves(read_table(spark, data, "case_sheet"))
    log = read_table(spark, data, "transfer_log")
    # Half of the departures leave at the very time of a move, which must not count yet.
    times = [r.ts for r in moves.select("ts").distinct().orderBy("ts").limit(400).collect()]
    legs = [r.asDict() for r in log.orderBy("log_id").limit(400).collect()]
    for i, leg in enumerate(legs):
        leg["ts"] = times[i % len(times)] if i % 2 else leg["ts"]
    got = M.stock_before_departures(moves, spark.createDataFrame([tuple(leg[c] for c in log.columns) for leg in legs], log.schema)).collect()
    changes = collections.defaultdict(list)
    for m in moves.select(*M.MOVE_KEY).distinct().collect():
        changes[m.loc_to].append((m.ts, m.qty))
        changes[m.loc_from].append((m.ts, -m.qty))
    departures = [leg for leg in legs if leg["tx_type"].upper().replace(" ", "_") == "TRANSFER_OUT"]
    want = set()
    for leg in departures:
        place = "DSV Indoor" if leg["loc_from"] == "Hauler Indoor" else leg["loc_from"]
        held = sum(q for ts, q in changes[place] if ts < leg["ts"])
        want.add((leg["log_id"], place, leg["ts"], leg["qty"], held, None if leg["qty"] is None else held >= leg["qty"]))
    assert len(got) == len(departures) and {tuple(r) for r in got} == want


def test_delivered_cargo_leaves_stock(spark, data_dir):
    rows = M.delivered_stock(M.cargo_moves(sheet(spark, data_dir))).collect()
    assert {(r.location, r.day.day): tuple(r)[2:] for r in rows} == {
        ("DSV Indoor", 1): (0, 5, 0, 0, 5), ("DSV Indoor", 5): (5, 0, 5, 0, 0), ("MOSB", 5): (0, 5, 0, 0, 5),
        ("MOSB", 9): (5, 0, 0, 5, 0), ("AGI", 9): (0, 5, 0, 0, 5), ("DAS", 9): (0, 3, 0, 0, 3),
    }


def test_cargo_on_hand_at_a_date(spark, data_dir):
    rows = M.on_hand_aging(sheet(spark, data_dir), dt.date(2024, 1, 6)).collect()
    assert {(r.location, r.bucket): (r.cases, r.qty) for r in rows} == {
        ("MOSB", "0-30"): (1, 5), ("MOSB", "31-90"): (0, 0), ("MOSB", "91-180"): (0, 0), ("MOSB", "180+"): (0, 0)
    }


def test_lead_time_and_volume(spark, data_dir):
    cases = sheet(spark, data_dir)
    assert {tuple(r) for r in M.delivery_lead_time(cases).collect()} == {("AGI", JAN, 2, 0, 0, 8.0, 8.0, 8.0), ("DAS", JAN, 1, 1, 0, 5.0, 5.0, 5.0)}
    held = M.warehouse_volume(M.cargo_moves(cases, keep_columns=("cbm",))).collect()
    assert {tuple(r) for r in held} == {("DSV Indoor", JAN, 2.0, 2.0, 0.0, 0), ("MOSB", JAN, 2.0, 2.0, 0.0, 0)}


def test_first_usable_value_of_a_row(spark, data_dir):
    cells = [("MR#", "none"), ("Carton", "BX-5"), ("Status_Location ", "MOSB"), ("ETA DSV Indoor", "TBA"), ("MOSB ATA", "2024-01-02")]
    rows = [{"source_file": "a", "sheet_no": 0, "row_no": 0, "col_no": i, "header": h, "value": v} for i, (h, v) in enumerate(cells)]
    rows.append({"source_file": "a", "sheet_no": 0, "row_no": 1, "col_no": 9, "header": "Remark", "value": "x"})
    found = schema.coalesce_fields(like_table(spark, data_dir, "sheet_cells", rows), JAN).orderBy("row_no").collect()
    assert [tuple(r)[3:] for r in found] == [("BX-5", "MOSB", d(1, 2)), ("ID_a|0|1", "UNKNOWN", d(1, 1))]
