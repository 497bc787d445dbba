"""Stock job from raw workbook cells of differing layouts.

Workbook cells → skip invoices, lock files and empty sheets → one sheet per
file → detect the case, quantity and warehouse-date columns per sheet → parse
dates → events → the same ledger and daily stock as the case-sheet job.
Detection works on the header table and a few sample cells per column; the
per-row assembly groups cells by (file, sheet, row), which is bounded by the
number of columns of a sheet.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.functions.text import parse_number, parse_timestamp
from cargoflow.operators import schema as S
from cargoflow.operators.ledger import daily_stock, dedup_legs, fill_quantity, movement_legs
from cargoflow.operators.reconcile import stock_reconcile
from cargoflow.plans.stock_job import write_table

SHEET = ["source_file", "sheet_no"]


def column_roles(cells: DataFrame, headers: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The chosen sheet of every readable workbook and the role of its columns.

    Roles: ``case`` (case numbers), ``qty`` (package quantity) and ``date``
    (arrival dates at ``location``).  The role table has a few rows per
    sheet, so it grows with the number of files, not with their rows.
    """
    scanned = S.workbook_scan(cells)
    chosen = S.sheet_select(headers).select(*SHEET)
    hdr = headers.join(chosen, SHEET, "left_semi")
    cel = scanned.join(chosen, SHEET, "left_semi")
    none = F.lit(None).cast("string")
    roles = (
        S.detect_case_column(hdr).select(*SHEET, "col_no", F.lit("case").alias("role"), none.alias("location"))
        .unionByName(S.detect_quantity_column(hdr).select(*SHEET, "col_no", F.lit("qty").alias("role"), none.alias("location")))
        .unionByName(S.detect_date_columns(hdr, cel).select(*SHEET, "col_no", F.lit("date").alias("role"), "location"))
    )
    return cel, roles


def workbook_rows(cells: DataFrame, headers: DataFrame) -> DataFrame:
    """Per data row of each chosen sheet: case number, quantity, warehouse events and unparseable date columns.

    The cells of role columns are gathered per (file, sheet, row) in one
    aggregation; a row's group is bounded by the sheet's column count.
    """
    cel, roles = column_roles(cells, headers)
    j = cel.join(roles, [*SHEET, "col_no"])
    role = F.col("role")
    ts = F.when(role == "date", parse_timestamp("value"))
    j = j.withColumn("_ts", ts)
    return j.groupBy(*SHEET, "row_no").agg(
        F.max(F.when(role == "case", F.col("value"))).alias("case_no"),
        F.max(F.when(role == "qty", parse_number("value"))).cast("long").alias("pkg"),
        F.array_sort(F.collect_list(F.when(F.col("_ts").isNotNull(), F.struct(F.col("_ts").alias("ts"), "col_no", "location")))).alias("_ord"),
        F.collect_list(F.when((role == "date") & F.col("_ts").isNull(), F.col("col_no"))).alias("bad_date_cols"),
    )


def rows_to_legs(rows: DataFrame) -> DataFrame:
    """Events of rows with a case number become the stock ledger's legs (quantity filled per file and case)."""
    filled = fill_quantity(rows.where(F.size("_ord") > 0))
    case = F.upper(F.trim("case_no"))
    ev = F.transform("_ord", lambda e, i: F.struct((i + 1).alias("seq"), e["ts"].alias("ts"), e["location"].alias("location")))
    with_case = filled.where(case.isNotNull() & (case != "")).select("source_file", "row_no", case.alias("case"), "qty", ev.alias("ev"))
    return dedup_legs(movement_legs(with_case, final_out_at_sites=False, drop_locations=()))


@dataclass
class WorkbookJobResult:
    ledger: DataFrame
    daily: DataFrame
    rejects: DataFrame
    reconcile: DataFrame | None


def run_workbook_stock_job(cells: DataFrame, headers: DataFrame, expected: DataFrame | None, out_dir: str, as_of: dt.date | None = None) -> WorkbookJobResult:
    """Write per-row assembly, rejects, ledger, daily stock and the reconciliation under ``out_dir``."""
    rows = write_table(workbook_rows(cells, headers), f"{out_dir}/rows")
    skipped = S.workbook_rejects(cells, headers).select(
        "source_file", F.lit(None).cast("int").alias("sheet_no"), F.lit(None).cast("long").alias("row_no"),
        F.lit(None).cast("int").alias("col_no"), "reason",
    )
    bad = rows.select(*SHEET, "row_no", F.explode("bad_date_cols").alias("col_no"), F.lit("unparseable date").alias("reason"))
    rejects = write_table(skipped.unionByName(bad), f"{out_dir}/rejects")
    ledger = write_table(rows_to_legs(rows), f"{out_dir}/ledger")
    daily = write_table(daily_stock(ledger), f"{out_dir}/daily_stock")
    rec = None
    if expected is not None:
        rec = write_table(stock_reconcile(daily, expected, as_of), f"{out_dir}/reconcile")
    return WorkbookJobResult(ledger, daily, rejects, rec)
