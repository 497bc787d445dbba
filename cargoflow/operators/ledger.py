"""Case sheet → case events → movement ledger → daily stock.

A case sheet has one row per case and one arrival-date column per warehouse.
Each filled warehouse date is an event; consecutive events of a row are a
move, giving an arriving leg at the new place and a leaving leg at the old one.
Everything up to the ledger is row-local (array functions, no shuffle); only
quantity filling shuffles, by (file, case).  Daily stock aggregates legs to
(location, day) before the running sum, so the window runs over a table of
locations × days, never over raw legs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.functions.locations import contains_site_code, status_location
from cargoflow.functions.text import blank_to_null
from cargoflow.operators.sequences import running_sums

LEG_COLUMNS = ["case", "location", "tx_type", "qty", "ts", "source_file", "row_no"]


def case_key(case_no: Column | str = "case_no") -> Column:
    """Case identity: trimmed, upper-cased case number."""
    c = F.col(case_no) if isinstance(case_no, str) else case_no
    return F.upper(F.trim(c))


# Rows per fill bucket: a case group larger than this is split into row-number ranges.
FILL_BUCKET_ROWS = 1 << 16


def fill_quantity(case_sheet: DataFrame, qty_col: str = "pkg", out_col: str = "qty", bucket_rows: int = FILL_BUCKET_ROWS) -> DataFrame:
    """Add the filled package quantity of each row.

    0 and null are missing.  Within (source_file, case) in row order a missing
    value takes the nearest earlier present one, else the nearest later one,
    else 1.  Rows without a case keep a present value, else 1.  Negative values
    are kept.

    Skew-safe: groups are split into row-number buckets of ``bucket_rows``.
    Windows run per (file, case, bucket); each bucket learns the last present
    value before it and the first one after it from a small per-bucket summary,
    so one case holding a large share of a file never lands in one task.
    """
    q = F.when(F.col(qty_col) != 0, F.col(qty_col))
    df = case_sheet.withColumn("_case", case_key()).withColumn("_q", q).withColumn("_b", F.floor(F.col("row_no") / bucket_rows))
    grp = ["source_file", "_case"]
    present = F.when(F.col("_q").isNotNull(), F.struct("row_no", "_q"))
    summary = df.where(F.col("_case").isNotNull()).groupBy(*grp, "_b").agg(
        F.max(present)["_q"].alias("_last"), F.min(present)["_q"].alias("_first")
    )
    before = Window.partitionBy(*grp).orderBy("_b").rowsBetween(Window.unboundedPreceding, -1)
    after = Window.partitionBy(*grp).orderBy(F.col("_b").desc()).rowsBetween(Window.unboundedPreceding, -1)
    summary = summary.select(
        *grp, "_b", F.last("_last", ignorenulls=True).over(before).alias("_before"),
        F.last("_first", ignorenulls=True).over(after).alias("_after"),
    )
    by_bucket = Window.partitionBy(*grp, "_b")
    earlier = by_bucket.orderBy("row_no").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    later = by_bucket.orderBy(F.col("row_no").desc()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    j = df.join(summary, [*grp, "_b"], "left")
    filled = F.coalesce(
        F.col("_q"), F.last("_q", ignorenulls=True).over(earlier), F.col("_before"),
        F.last("_q", ignorenulls=True).over(later), F.col("_after"), F.lit(1),
    )
    value = F.when(F.col("_case").isNull(), F.coalesce(F.col("_q"), F.lit(1))).otherwise(filled).cast("long")
    return j.withColumn(out_col, value).drop("_case", "_q", "_b", "_before", "_after")


def event_arrays(
    case_sheet: DataFrame,
    status_override: bool = True,
    require_case: bool = False,
    warehouse_columns=rules.WAREHOUSE_COLUMNS,
    keep_columns: tuple[str, ...] = (),
) -> DataFrame:
    """Per case-sheet row, its events as an ordered array ``ev`` of (seq, ts, location).

    ``status_override``: a filled ``status_location`` replaces the location of
    every event of the row; ``status_current`` alone moves nothing.  ``require_case``: rows with a blank case number
    give no events; otherwise a null case becomes ``CASE_<row_no>``.  Site
    columns give no events.  ``seq`` is the 1-based order by time, then
    column order.
    """
    df = fill_quantity(case_sheet)
    case = case_key()
    if require_case:
        df = df.where(case.isNotNull() & (case != ""))
        case_col = case
    else:
        case_col = F.coalesce(case, F.concat(F.lit("CASE_"), F.col("row_no").cast("string")))
    override = F.when(blank_to_null("status_location").isNotNull() & F.lit(status_override), status_location())
    raw = F.array(
        *[
            F.struct(F.col(c).alias("ts"), F.lit(i).alias("col_no"), F.lit(loc).alias("location"))
            for i, (c, loc) in enumerate(warehouse_columns)
        ]
    )
    ordered = F.array_sort(F.filter(raw, lambda e: e["ts"].isNotNull()))
    ev = F.transform(
        F.col("_ord"),
        lambda e, i: F.struct(
            (i + 1).alias("seq"),
            e["ts"].alias("ts"),
            F.coalesce(F.col("_override"), e["location"]).alias("location"),
        ),
    )
    return (
        df.select("source_file", "row_no", case_col.alias("case"), "qty", override.alias("_override"), *keep_columns, ordered.alias("_ord"))
        .where(F.size("_ord") > 0)
        .select("source_file", "row_no", "case", "qty", *keep_columns, ev.alias("ev"))
    )


def case_events(case_sheet: DataFrame, status_override: bool = True, require_case: bool = False, **kw) -> DataFrame:
    """One event per filled warehouse date of a case-sheet row, ordered within the row."""
    arr = event_arrays(case_sheet, status_override=status_override, require_case=require_case, **kw)
    keep = list(kw.get("keep_columns", ()))
    return arr.select("source_file", "row_no", "case", "qty", *keep, F.inline("ev")).select(
        "source_file", "row_no", F.col("seq").cast("int").alias("seq"), "case", "location", "ts", "qty", *keep
    )


def movement_legs(event_rows: DataFrame, final_out_at_sites: bool = True, drop_locations=("UNKNOWN",)) -> DataFrame:
    """Typed legs from the event array of each row (see ``event_arrays``).

    Every event is an IN leg at its location (from SOURCE).  Every later event
    also gives a leaving leg at the previous event's location, dated at the new
    event: FINAL_OUT if that place is a site by name, else TRANSFER_OUT (to
    DESTINATION).  Row-local: no shuffle.
    """

    def legs_of(e: Column, i: Column) -> Column:
        prev = F.get(F.col("ev"), i - 1)
        if final_out_at_sites:
            out_type = F.when(contains_site_code(prev["location"]), "FINAL_OUT").otherwise("TRANSFER_OUT")
        else:
            out_type = F.lit("TRANSFER_OUT")
        in_leg = F.struct(
            F.lit("IN").alias("tx_type"), e["location"].alias("location"), F.lit("SOURCE").alias("from_loc"),
            e["location"].alias("to_loc"), e["ts"].alias("ts"), e["seq"].alias("seq"),
        )
        out_leg = F.struct(
            out_type.alias("tx_type"), prev["location"].alias("location"), prev["location"].alias("from_loc"),
            F.lit("DESTINATION").alias("to_loc"), e["ts"].alias("ts"), e["seq"].alias("seq"),
        )
        return F.when(i == 0, F.array(in_leg)).otherwise(F.array(in_leg, out_leg))

    legs = event_rows.select("source_file", "row_no", "case", "qty", F.inline(F.flatten(F.transform("ev", legs_of))))
    if drop_locations:
        legs = legs.where(~F.col("location").isin(list(drop_locations)))
    return legs.select(
        "source_file", "row_no", F.col("seq").cast("int").alias("seq"), "tx_type", "case", "location",
        "from_loc", "to_loc", "qty", "ts",
    )


def transaction_ledger(case_sheet: DataFrame) -> DataFrame:
    """Typed movement legs of the case sheet (status override on, unknown places dropped)."""
    return movement_legs(event_arrays(case_sheet, status_override=True, require_case=False))


def stock_ledger(case_sheet: DataFrame) -> DataFrame:
    """Deduplicated IN / TRANSFER_OUT legs used for warehouse stock.

    Rows need a case number; events stay at their warehouse column; legs equal
    in case, location, type, quantity, time and file count once (copies from
    other files stay).  The kept leg carries the lowest row number; the
    grouping combines map-side before its shuffle.
    """
    rows = event_arrays(case_sheet, status_override=False, require_case=True)
    return dedup_legs(movement_legs(rows, final_out_at_sites=False, drop_locations=()))


def dedup_legs(legs: DataFrame) -> DataFrame:
    keys = ["case", "location", "tx_type", "qty", "ts", "source_file"]
    return legs.groupBy(*keys).agg(F.min("row_no").alias("row_no")).select(*LEG_COLUMNS)


def daily_movements(legs: DataFrame, exclude=rules.NON_LOCATIONS) -> DataFrame:
    """Quantity in and out per location and day with legs."""
    valid = legs.where(F.col("location").isNotNull() & ~F.col("location").isin(list(exclude)))
    is_in = F.col("tx_type") == "IN"
    is_out = F.col("tx_type").isin("TRANSFER_OUT", "FINAL_OUT")
    return valid.groupBy("location", F.to_date("ts").alias("day")).agg(
        F.sum(F.when(is_in, F.col("qty")).otherwise(0)).cast("long").alias("in_qty"),
        F.sum(F.when(is_out, F.col("qty")).otherwise(0)).cast("long").alias("out_qty"),
    )


def daily_stock(legs: DataFrame, exclude=rules.NON_LOCATIONS) -> DataFrame:
    """Opening, movements and closing stock per location and active day.

    closing = running (in − out) from the first day; opening = previous
    closing.  Idle days have no row; stock may be negative.
    """
    w = Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    closing = F.sum(F.col("in_qty") - F.col("out_qty")).over(w)
    return daily_movements(legs, exclude).select(
        "location",
        "day",
        (closing - (F.col("in_qty") - F.col("out_qty"))).cast("long").alias("opening"),
        "in_qty",
        "out_qty",
        closing.cast("long").alias("closing"),
    )


def running_balance(legs: DataFrame) -> DataFrame:
    """Stock per location after each leg, ordered by time, type, case, file and row."""
    delta = F.when(F.col("tx_type") == "IN", F.col("qty")).otherwise(-F.col("qty"))
    summed = running_sums(legs.withColumn("delta", delta.cast("long")), "location", ["ts", "tx_type", "case", "source_file", "row_no"], "delta", "balance")
    return summed.select(
        "source_file", "row_no", "tx_type", "ts", "location", "case", "delta", (F.col("balance") - F.col("delta")).alias("opening"), "balance"
    )


def latest_stock(daily: DataFrame, with_total: bool = True) -> DataFrame:
    """Closing stock of each location's latest day, largest first, then a TOTAL row."""
    last = daily.groupBy("location").agg(
        F.max("day").alias("day"), F.max_by("closing", "day").alias("closing")
    )
    ordered = last.withColumn("_o", F.lit(0))
    if with_total:
        total = last.agg(F.sum("closing").cast("long").alias("closing")).select(
            F.lit("TOTAL").alias("location"), F.lit(None).cast("date").alias("day"), "closing", F.lit(1).alias("_o")
        )
        ordered = ordered.unionByName(total)
    return ordered.orderBy("_o", F.col("closing").desc(), "location").drop("_o")


def stock_at(daily: DataFrame, cutoffs: DataFrame, cutoff_col: str = "cutoff") -> DataFrame:
    """For each cut-off date and location: closing of the last day on or before it.

    An as-of lookup by equality, never by pairing days with cut-offs: each
    daily row holds from its day until the day before the location's next
    active day (the last one until the latest cut-off).  These spans are
    exploded to calendar days, so the lookup table grows with locations ×
    calendar days, not with the data, and one equi-join on the date picks
    the row that holds at each cut-off.
    """
    c = cutoffs.select(F.col(cutoff_col).alias("cutoff")).where(F.col("cutoff").isNotNull()).distinct()
    hi = c.agg(F.max("cutoff").alias("_hi"))
    nxt = F.lead("day").over(Window.partitionBy("location").orderBy("day"))
    spans = daily.select("location", "day", "closing", nxt.alias("_next")).crossJoin(F.broadcast(hi))
    end = F.least(F.coalesce(F.date_sub("_next", 1), F.col("_hi")), F.col("_hi"))
    held = spans.where(F.col("day") <= F.col("_hi")).select(
        "location", "day", "closing", F.explode(F.sequence("day", end)).alias("cutoff")
    )
    return held.join(c, "cutoff").select("cutoff", "location", "closing", "day")


def case_sheet_rejects(case_sheet: DataFrame, warehouse_columns=rules.WAREHOUSE_COLUMNS) -> DataFrame:
    """Case-sheet rows that give no stock events, with the reason."""
    case = case_key()
    any_date = F.lit(False)
    for c, _ in warehouse_columns:
        any_date = any_date | F.col(c).isNotNull()
    reason = F.when(case.isNull() | (case == ""), "missing case_no").when(~any_date, "no warehouse date")
    return case_sheet.select("source_file", "row_no", "case_no", reason.alias("reason")).where(F.col("reason").isNotNull())
