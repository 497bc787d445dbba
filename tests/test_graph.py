"""Triples: typed literals on a small invoice sheet, N-Triples round trip, class ancestry."""

import os
import re
import tempfile

from pyspark.sql import functions as F

from cargoflow.operators import graph as G
from cargoflow.operators.ledger import daily_stock, stock_ledger, transaction_ledger
from cargoflow.operators.quantity import approx_cases_per_month
from cargoflow.operators.ledger import case_events

from .helpers import like_table

LINE = re.compile(r'^<([^>]*)> <([^>]*)> (?:<([^>]*)>|"((?:[^"\\]|\\.)*)"(?:\^\^<([^>]*)>)?) \.$')


def invoice_sheet(spark, data_root):
    # Made up for the test.
    rows = [
        ("SHP-1", "Outdoor", "1200.5"), ("SHP-2", "Outdoor", "80.0"), ("SHP-3", "Outdoor", "45.1"),
        ("SHP-3", "Indoor(M44)", "2000.28"), ("SHP-4", "Outdoor", "30.0"), ("SHP-5", "Outdoor", "5.0"),
    ]
    return like_table(spark, os.path.join(data_root, "sf0.001"), "invoice_lines", [
        dict(source_file="inv.xlsx", row_no=i, shipment_no=s, category=c, amount=a, operation_month="2024-01-01")
        for i, (s, c, a) in enumerate(rows)
    ])


def test_invoice_triples_typed(spark, data_root):
    t = G.invoice_triples(invoice_sheet(spark, data_root))
    amounts = t.where((F.col("predicate") == G.NS + "hasAmount") & (F.col("object") != "0")).collect()
    assert len(amounts) == 6 and all(r.datatype == G.XSD + "decimal" for r in amounts)
    assert round(sum(float(r.object) for r in amounts), 2) == 3360.88
    assert t.where(F.col("predicate") == G.RDF_TYPE).count() == 6
    dates = {r.object for r in t.where(F.col("predicate") == G.NS + "hasDate").collect()}
    assert dates == {"2024-01-01"}
    subjects = {r.subject for r in t.select("subject").distinct().collect()}
    assert G.NS + "TransportEvent_inv.xlsx_00001" in subjects


def test_every_row_has_its_own_subject(spark):
    keys = [("재고.xlsx", 123456), ("재고.xlsx", 123457), ("입고.xlsx", 123456), ("a b.xlsx", 4)]
    rows = spark.createDataFrame(keys, "source_file string, row_no long")
    subjects = {r[0] for r in rows.select(G.row_subject()).collect()}
    assert len(subjects) == 4 and G.NS + "TransportEvent_a_b.xlsx_00005" in subjects


def test_ntriples_round_trip(spark, data_root):
    cs = spark.read.parquet(os.path.join(data_root, "sf0.001", "case_sheet.parquet"))
    triples = G.case_sheet_triples(cs).unionByName(G.invoice_triples(invoice_sheet(spark, data_root)))
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/nt"
    lines = [r.value for r in G.write_ntriples(triples, path).collect()]
    parsed = set()
    for line in lines:
        m = LINE.match(line)
        assert m, line
        s, p, o_iri, o_lit, dt = m.groups()
        if o_iri is not None:
            parsed.add((s, p, o_iri, "iri", None))
        else:
            lit = o_lit.replace('\\"', '"').replace("\\n", "\n").replace("\\r", "\r").replace("\\\\", "\\")
            parsed.add((s, p, lit, "literal", dt))
    assert parsed == {tuple(r) for r in triples.collect()}


def test_ledger_graph_classes(spark, data_root):
    d = os.path.join(data_root, "sf0.001")
    cs = spark.read.parquet(f"{d}/case_sheet.parquet")
    tax = spark.read.parquet(f"{d}/location_taxonomy.parquet")
    g = G.ledger_graph(transaction_ledger(cs), daily_stock(stock_ledger(cs)), tax)
    types = {r.object for r in g.where((F.col("subject") == G.NS + "Location_AAA_Storage") & (F.col("predicate") == G.RDF_TYPE)).collect()}
    assert {G.NS + c for c in ("DangerousCargoWarehouse", "Warehouse", "Location", "Thing")} <= types
    assert g.count() == g.distinct().count()


def test_approx_cases_close_to_exact(spark, data_root):
    ev = case_events(spark.read.parquet(os.path.join(data_root, "sf0.01", "case_sheet.parquet")))
    exact = {r.month: (r.c, r.n) for r in ev.groupBy(F.trunc("ts", "month").alias("month")).agg(F.countDistinct("case").alias("c"), F.count("*").alias("n")).collect()}
    for r in approx_cases_per_month(ev).collect():
        c, n = exact[r.month]
        assert r.events == n
        assert abs(r.cases - c) <= max(1, 0.05 * c)


def test_ntriples_files_take_little_room(spark):
    row = F.format_string("%05d", "id")
    triples = spark.range(5000).select(
        G.iri(row).alias("subject"), F.lit(G.NS + "hasCase").alias("predicate"), row.alias("object"), F.lit("literal").alias("object_kind"),
        F.lit(None).cast("string").alias("datatype"),
    )
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/nt"
    text = sum(len(r.value) + 1 for r in G.write_ntriples(triples, path).collect())
    files = [f for f in os.scandir(path) if f.name.startswith("part-")]
    assert text > 5000 * 60 and sum(f.stat().st_size for f in files) < text / 5
