"""Invoice KPIs: monthly totals and turnover, billing pivots, totals and shipment matching."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.operators.months import dense, month_of, month_spine


def monthly_kpis(typed: DataFrame) -> DataFrame:
    """Per month from the first to the last operation month: in, out, amount, net, end inventory, turnover.

    End inventory is the in − out of the month's last line (by operation
    month, then file and row).  Turnover divides by 1 where the end inventory
    is 0.  Months without lines have zero sums and null inventory and turnover.
    """
    t = typed.where(F.col("operation_month").isNotNull()).select(
        month_of("operation_month").alias("month"), "operation_month", "source_file", "row_no",
        F.col("cntr_q_in").alias("incoming"), F.col("cntr_q_out").alias("outgoing"), "amount",
    )
    g = t.groupBy("month").agg(
        F.sum("incoming").alias("incoming"), F.sum("outgoing").alias("outgoing"), F.sum("amount").alias("amount"),
        F.max_by(F.col("incoming") - F.col("outgoing"), F.struct("operation_month", "source_file", "row_no")).alias("end_inventory"),
    )
    d = dense(g, month_spine(t, "month"), [], {"incoming": 0.0, "outgoing": 0.0, "amount": 0.0})
    inv = F.col("end_inventory")
    turnover = F.col("outgoing") / F.when(inv == 0, F.lit(1.0)).otherwise(inv)
    return d.select(
        "month", "incoming", "outgoing", "amount", (F.col("incoming") - F.col("outgoing")).alias("net"),
        inv.alias("end_inventory"), turnover.alias("turnover"),
    )


def kpi_totals(monthly: DataFrame) -> DataFrame:
    """Total incoming, outgoing and amount, and the end inventory of the latest month."""
    return monthly.agg(
        F.sum("incoming").alias("total_incoming"), F.sum("outgoing").alias("total_outgoing"),
        F.sum("amount").alias("total_amount"), F.max_by("end_inventory", "month").alias("final_inventory"),
    )


def billing_totals(typed: DataFrame) -> DataFrame:
    """Lines, amount, distinct categories and the billing-month range."""
    return typed.agg(
        F.count("*").alias("rows"), F.sum("amount").alias("amount"), F.countDistinct("category").alias("categories"),
        F.min("billing_month").alias("first_month"), F.max("billing_month").alias("last_month"),
    )


def financial_pivot(typed: DataFrame) -> DataFrame:
    """Amount per billing month × category over all months and categories present, 0 where empty.

    Long form; the grid is the distinct months × distinct categories, both
    small aggregated sets.
    """
    t = typed.where(F.col("billing_month").isNotNull() & F.col("category").isNotNull())
    g = t.groupBy("billing_month", "category").agg(F.sum("amount").alias("amount"))
    months = g.select("billing_month").distinct()
    cats = g.select("category").distinct()
    grid = months.crossJoin(cats)
    return grid.join(g, ["billing_month", "category"], "left").select(
        "billing_month", "category", F.coalesce("amount", F.lit(0.0)).alias("amount")
    )


def invoice_match(typed: DataFrame, case_sheet: DataFrame) -> DataFrame:
    """Per invoice month: distinct shipments, those found on the case sheet, match rate, quantity difference."""
    inv = typed.where(F.col("operation_month").isNotNull()).select(
        month_of("operation_month").alias("month"), F.upper(F.trim("shipment_no")).alias("key"), "pkgs"
    ).where(F.col("key").isNotNull())
    per_key = inv.groupBy("month", "key").agg(F.sum("pkgs").alias("inv_pkgs"))
    cases = case_sheet.select(F.upper(F.trim("shipment_invoice_no")).alias("key"), F.coalesce("pkg", F.lit(0)).alias("pkg")).where(
        F.col("key").isNotNull()
    ).groupBy("key").agg(F.sum("pkg").alias("case_qty"))
    j = per_key.join(cases, "key", "left")
    matched = F.col("case_qty").isNotNull()
    g = j.groupBy("month").agg(
        F.count("*").alias("invoices"), F.count_if(matched).alias("matched"),
        F.sum(F.when(matched, F.col("inv_pkgs") - F.col("case_qty"))).alias("qty_diff"),
    )
    return g.select(
        "month", "invoices", "matched", (F.col("matched") / F.col("invoices")).alias("match_rate"),
        F.coalesce("qty_diff", F.lit(0.0)).cast("double").alias("qty_diff"),
    )
