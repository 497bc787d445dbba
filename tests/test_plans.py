"""Plan checks: no Python evaluation, pushed-down scans, pre-aggregated stock windows."""

import os

import pytest

from cargoflow.operators.ledger import daily_stock, stock_ledger
from cargoflow.queries import quality, reports, stock, timeline, transfers

QUERIES = [
    stock.filled_quantity, stock.case_events, stock.transaction_ledger, stock.running_balance, stock.stock_gate,
    timeline.case_timeline, timeline.case_summary, timeline.movement_anomalies, reports.monthly_dashboard,
    reports.billing_verification, reports.site_delivery, quality.column_profile, quality.clip_outliers,
     transfers.transfer_pairs,
]


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("query", QUERIES, ids=[q.__name__ for q in QUERIES])
def test_no_python_in_plan(spark, data_root, query):
    p = plan(query(spark, os.path.join(data_root, "sf0.001")))
    assert "EvalPython" not in p and "PythonUDF" not in p and "MapInPandas" not in p


def test_scan_reads_only_needed_columns(spark, data_root):
    p = plan(reports.site_delivery(spark, os.path.join(data_root, "sf0.001")))
    scan = [line for line in p.splitlines() if "FileScan parquet" in line][0]
    assert "description" not in scan and "agi" in scan


def test_stock_window_runs_over_daily_aggregate(spark, data_root):
    cs = spark.read.parquet(os.path.join(data_root, "sf0.001", "case_sheet.parquet"))
    lines = daily_stock(stock_ledger(cs))._jdf.queryExecution().optimizedPlan().toString().splitlines()
    w = next(i for i, line in enumerate(lines) if "Window [" in line and "location" in line)
    below = [line for line in lines[w + 1:] if "Aggregate" in line or "Relation" in line]
    assert "Aggregate" in below[0]


def test_bundles_write_every_report_in_order(spark, data_root):
    import tempfile

    from cargoflow.operators import reports as R
    from cargoflow.plans.bundle import run_bundles
    from cargoflow.queries.common import REPORT_AS_OF

    d = os.path.join(data_root, "sf0.001")
    inputs = {
        name: spark.read.parquet(os.path.join(d, f"{table}.parquet"))
        for name, table in [("case_sheet", "case_sheet"), ("invoice_lines", "invoice_lines"),
                            ("taxonomy", "location_taxonomy"), ("stock_counts", "stock_counts")]
    }
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    one = run_bundles(spark, ["amount", "cargo"], f"{base}/a", parallel_jobs=1, as_of=REPORT_AS_OF, **inputs).collect()
    many = run_bundles(spark, ["amount", "cargo"], f"{base}/b", parallel_jobs=4, as_of=REPORT_AS_OF, **inputs).collect()
    assert [(r.bundle, r.report, r.rows) for r in one] == [(r.bundle, r.report, r.rows) for r in many]
    assert [r.report for r in one][:2] == ["monthly_dashboard", "site_amount_monthly"]
    got = {r.report: r.rows for r in many}
    assert got["monthly_dashboard"] == R.monthly_dashboard(R.shipments(inputs["case_sheet"])).count()
    assert got["dataset_totals"] == 1
