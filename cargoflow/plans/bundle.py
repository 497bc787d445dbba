"""Report bundles: named sets of reports computed from one input and written together."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from cargoflow.operators import invoices as I
from cargoflow.operators import quantity as Q
from cargoflow.operators import reports as R
from cargoflow.operators.ledger import case_events, transaction_ledger
from cargoflow.operators.quality import location_audit
from cargoflow.sources.invoices import invoice_load

BUNDLES = ("amount", "finance", "flow", "ontology", "cargo", "quantity")


def bundle_reports(*args, **kwargs) -> tuple[dict[str, Callable[[], DataFrame]], list[DataFrame]]:
    """The reports of one bundle as lazily built DataFrames, and the shared inputs persisted for them."""
    shared, reports = _bundle(*args, **kwargs)
    return reports, [shared] if shared is not None else []


def _bundle(
    name: str, case_sheet: DataFrame, invoice_lines: DataFrame, taxonomy: DataFrame, stock_counts: DataFrame, as_of
) -> tuple[DataFrame | None, dict[str, Callable[[], DataFrame]]]:
    if name == "amount":
        ship = R.shipments(case_sheet).persist(StorageLevel.MEMORY_AND_DISK)
        return ship, {
            "monthly_dashboard": lambda: R.monthly_dashboard(ship),
            "site_amount_monthly": lambda: R.site_amount_monthly(ship),
            "site_volume_monthly": lambda: R.site_volume_monthly(ship),
            "inbound_monthly": lambda: R.inbound_monthly(ship),
            "inbound_weekday": lambda: R.inbound_weekday(ship),
            "outbound_by_type": lambda: R.outbound_by_type(ship),
            "inventory_aging": lambda: R.inventory_aging(ship, as_of),
            "billing_verification": lambda: R.billing_verification(ship),
        }
    if name == "finance":
        typed = invoice_load(invoice_lines).persist(StorageLevel.MEMORY_AND_DISK)
        return typed, {
            "financial_pivot": lambda: I.financial_pivot(typed),
            "monthly_kpis": lambda: I.monthly_kpis(typed),
        }
    if name in ("flow", "ontology"):
        ev = case_events(case_sheet, keep_columns=("cbm", "price")).persist(StorageLevel.MEMORY_AND_DISK)
        reports = {
            "warehouse_flow": lambda: R.warehouse_inflow_monthly(ev, taxonomy),
            "site_delivery": lambda: R.site_deliveries_monthly(case_sheet),
            "warehouse_summary": lambda: R.warehouse_summary(R.warehouse_inflow_monthly(ev, taxonomy)),
            "site_summary": lambda: R.site_summary(R.site_deliveries_monthly(case_sheet)),
        }
        if name == "ontology":
            reports["location_audit"] = lambda: location_audit(stock_counts, taxonomy)
        return ev, reports
    if name == "cargo":
        return None, {
            "site_cargo_summary": lambda: R.site_cargo_summary(case_sheet),
            "location_occupancy": lambda: R.location_occupancy(case_sheet),
            "dataset_totals": lambda: R.dataset_totals(case_sheet),
        }
    if name == "quantity":
        legs = transaction_ledger(case_sheet).persist(StorageLevel.MEMORY_AND_DISK)
        return legs, {
            "qty_monthly_by_type": lambda: Q.qty_monthly_by_type(legs),
            "qty_by_dimension": lambda: Q.qty_by_dimension(legs),
            "qty_inbound_weekday": lambda: Q.qty_inbound_weekday(legs),
            "qty_outbound_type": lambda: Q.qty_outbound_type(legs),
            "qty_stock_aging": lambda: Q.qty_stock_aging(legs, as_of),
            "invoice_match": lambda: I.invoice_match(invoice_load(invoice_lines), case_sheet),
        }
    raise ValueError(f"unknown bundle {name!r}")


def run_bundles(spark: SparkSession, names, out_dir: str, parallel_jobs: int = 4, **inputs) -> DataFrame:
    """Write every report of the named bundles as Parquet and return a manifest (bundle, report, rows, path).

    Each bundle's shared input is persisted while its reports are written and
    released afterwards; a lost cached block is recomputed from its lineage.
    A bundle's reports are independent, so up to ``parallel_jobs`` of them run
    as concurrent Spark jobs; the manifest keeps the bundle's report order.
    """

    def write(name: str, report: str, build: Callable[[], DataFrame]) -> tuple[str, str, int, str]:
        path = f"{out_dir}/{name}/{report}"
        build().write.mode("overwrite").parquet(path)
        return name, report, spark.read.parquet(path).count(), path

    manifest = []
    with ThreadPoolExecutor(max_workers=max(1, parallel_jobs)) as pool:
        for name in names:
            reports, cached = bundle_reports(name, **inputs)
            futures = [pool.submit(write, name, report, build) for report, build in reports.items()]
            manifest += [f.result() for f in futures]
            for df in cached:
                df.unpersist()
    return spark.createDataFrame(manifest, "bundle string, report string, rows long, path string")
