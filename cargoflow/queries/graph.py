"""RDF reports: row triples, N-Triples export, the ledger graph and the invoice graph job."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cargoflow.operators import graph as G
from cargoflow.operators.ledger import daily_stock, stock_ledger, transaction_ledger
from cargoflow.plans.invoice_jobs import run_invoice_graph_job
from cargoflow.queries.common import out_dir, table


def row_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Triples of every invoice line and every case-sheet row."""
    inv = G.invoice_triples(table(spark, data_dir, "invoice_lines"))
    cs = G.case_sheet_triples(table(spark, data_dir, "case_sheet"))
    return inv.unionByName(cs)


def triples_export(spark: SparkSession, data_dir: str) -> DataFrame:
    return G.write_ntriples(row_triples(spark, data_dir), out_dir(spark, "triples") + "/nt")


def ledger_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    cs = table(spark, data_dir, "case_sheet")
    legs = transaction_ledger(cs)
    daily = daily_stock(stock_ledger(cs))
    return G.ledger_graph(legs, daily, table(spark, data_dir, "location_taxonomy"))


def invoice_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    return run_invoice_graph_job(table(spark, data_dir, "invoice_lines"), out_dir(spark, "invoice_graph"))
