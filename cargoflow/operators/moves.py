"""Cargo moves with their real origin and destination, deliveries to construction sites included.

The stock ledger follows cargo between warehouses only.  Here every arrival
date of a case-sheet row counts, warehouse or site, so cargo that was delivered
leaves the stock of the place it came from.  Moves are built within each row;
every report on them aggregates before it orders or fills months.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.functions.locations import canonical_location
from cargoflow.operators.ledger import case_key, event_arrays
from cargoflow.operators.months import dense, month_of, month_spine
from cargoflow.operators.quantiles import exact_quantiles
from cargoflow.operators.reports import AGING_BUCKETS, exact_sum
from cargoflow.operators.sequences import running_sums
from cargoflow.operators.transfers import distinct_legs, typed_legs

ARRIVAL_COLUMNS = rules.WAREHOUSE_COLUMNS + rules.SITE_COLUMNS
SITES = [name for _, name in rules.SITE_COLUMNS]
SOURCE = "SOURCE"
MOVE_KEY = ["source_file", "case", "loc_from", "loc_to", "qty", "ts"]
DAY_US = 86_400_000_000


def arrivals(case_sheet: DataFrame, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """Per row with a case number, its warehouse and site arrivals in order of time as the array ``ev``."""
    return event_arrays(
        case_sheet, status_override=False, require_case=True, warehouse_columns=ARRIVAL_COLUMNS, keep_columns=keep_columns
    )


def cargo_moves(case_sheet: DataFrame, keep_columns: tuple[str, ...] = ()) -> DataFrame:
    """One row per arrival, with the place the cargo came from (``SOURCE`` for a row's first)."""

    def move(e: Column, i: Column) -> Column:
        kind = F.when(i == 0, "IN").when(e["location"].isin(SITES), "FINAL_OUT").otherwise("TRANSFER_OUT")
        came_from = F.when(i == 0, SOURCE).otherwise(F.get(F.col("ev"), i - 1)["location"])
        return F.struct(
            e["seq"].cast("int").alias("seq"), kind.alias("move_type"), came_from.alias("loc_from"),
            e["location"].alias("loc_to"), e["ts"].alias("ts"),
        )

    rows = arrivals(case_sheet, keep_columns).select("source_file", "row_no", "case", "qty", *keep_columns, F.inline(F.transform("ev", move)))
    return rows.select("source_file", "row_no", "seq", "case", "move_type", "loc_from", "loc_to", "qty", "ts", *keep_columns)


def delivered_stock(moves: DataFrame) -> DataFrame:
    """Daily stock of warehouses and sites; moves repeated within a file count once.

    What left for a warehouse and what left for a site are kept apart.  Idle
    days have no row, and stock may be negative.
    """
    none, delivered = F.lit(0).cast("long"), F.col("loc_to").isin(SITES)
    side = lambda place, came, moved, gone: F.struct(
        F.col(place).alias("location"), came.alias("in_qty"), moved.alias("transfer_qty"), gone.alias("delivered_qty")
    )
    left = side("loc_from", none, F.when(~delivered, F.col("qty")).otherwise(none), F.when(delivered, F.col("qty")).otherwise(none))
    both = F.array(side("loc_to", F.col("qty"), none, none), left)
    sides = moves.select(*MOVE_KEY).distinct().select(F.to_date("ts").alias("day"), F.inline(both)).where(F.col("location") != SOURCE)
    amounts = ["in_qty", "transfer_qty", "delivered_qty"]
    days = sides.groupBy("location", "day").agg(*(F.sum(c).cast("long").alias(c) for c in amounts))
    change = F.col("in_qty") - F.col("transfer_qty") - F.col("delivered_qty")
    closing = F.sum(change).over(Window.partitionBy("location").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return days.select("location", "day", (closing - change).alias("opening"), *amounts, closing.alias("closing"))


def stock_before_departures(moves: DataFrame, log: DataFrame) -> DataFrame:
    """For every logged departure: what its warehouse held just before it by ``moves``, and whether that sufficed.

    Stock is everything that came in minus everything that left at a strictly
    earlier time; moves repeated within a file count once, the log's own legs
    don't count.  It may be negative, and is 0 before the first move.  Changes
    of stock and departures are sorted into one sequence, and a running sum
    gives each departure the changes before it; nothing is paired, and a busy
    warehouse spreads over tasks.  ``enough`` is null if the quantity is.
    """
    side = lambda place, qty: F.struct(F.col(place).alias("location"), qty.cast("long").alias("change"))
    counted = moves.select(*MOVE_KEY).distinct().select("ts", F.inline(F.array(side("loc_to", F.col("qty")), side("loc_from", -F.col("qty")))))
    changes = counted.where(F.col("location") != SOURCE).groupBy("location", "ts").agg(F.sum("change").alias("change"))
    departures = typed_legs(log).where(F.col("type") == "TRANSFER_OUT").select(canonical_location("loc_from").alias("location"), "ts", "log_id", "qty")
    # At one instant departures come first, so they don't see its changes.
    both = departures.withColumns({"change": F.lit(0).cast("long"), "later": F.lit(0)}).unionByName(changes.withColumn("later", F.lit(1)), allowMissingColumns=True)
    held = running_sums(both, "location", ["ts", "later", "log_id"], "change", "available").where(F.col("later") == 0)
    return held.select("log_id", "location", "ts", "qty", "available", (F.col("available") >= F.col("qty")).alias("enough"))


def group_stays(case_sheet: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Unbroken stays of each row's cargo in a storage group; shifts between locations of one group are netted out.

    ``taxonomy`` gives a location's ``loc_group`` by exact name, and a location
    that it lacks is a group of its own.  Stays are cut within each row's
    array of arrivals, so nothing is shuffled.  Of the taxonomy only the places
    that a case sheet can name are used, as a single row.
    """
    places = [name for _, name in ARRIVAL_COLUMNS]
    known = taxonomy.where(F.col("location").isin(places) & F.col("loc_group").isNotNull()).groupBy("location").agg(F.min("loc_group").alias("loc_group"))
    groups = known.agg(F.map_from_entries(F.collect_list(F.struct("location", "loc_group"))).alias("_groups"))
    grouped = F.transform("ev", lambda e: F.coalesce(F.try_element_at("_groups", e["location"]), e["location"]))
    rows = arrivals(case_sheet).crossJoin(F.broadcast(groups)).withColumn("_group", grouped)
    entered = F.filter(F.sequence(F.lit(0), F.size("ev") - 1), lambda i: (i == 0) | (F.get("_group", i) != F.get("_group", i - 1)))

    def stay(first: Column, i: Column) -> Column:
        following = F.get("_entered", i + 1)
        last = F.coalesce(following, F.size("ev")) - 1
        return F.struct(
            (i + 1).cast("int").alias("stay"), F.get("_group", first).alias("loc_group"),
            F.get("ev", first)["location"].alias("loc_in"), F.get("ev", last)["location"].alias("loc_out"),
            (last - first).cast("long").alias("shifts"), F.get("ev", first)["ts"].alias("entered"), F.get("ev", following)["ts"].alias("left_at"),
        )

    stays = rows.where(F.size("ev") > 0).withColumn("_entered", entered).select("source_file", "row_no", "case", "qty", F.inline(F.transform("_entered", stay)))
    return stays.select("source_file", "row_no", "stay", "case", "loc_group", "loc_in", "loc_out", "shifts", "entered", "left_at", "qty")


def whereabouts(moves: DataFrame, log: DataFrame) -> DataFrame:
    """Where each case is by the newest evidence of ``moves`` and transfer ``log``, and whether both name one place.

    A case that left for a place counts as on its way there until its arrival
    is logged; at one instant the arrival is the later leg.  The case sheet
    wins over a leg of the same time.  Each side is reduced to one row per case
    before they meet.
    """
    newest = lambda *order: F.max(F.struct(*order))
    sheet = moves.groupBy("case").agg(newest("ts", "source_file", "row_no", "seq", "loc_to").alias("_sheet"))
    legs = typed_legs(log).where(F.col("type").isin("TRANSFER_IN", "TRANSFER_OUT")).withColumn("case", case_key()).where("case <> ''")
    arrived = (F.col("type") == "TRANSFER_IN").alias("arrived")
    logged = legs.groupBy("case").agg(newest("ts", arrived, "log_id", canonical_location("loc_to").alias("loc_to")).alias("_log"))
    from_log = F.coalesce(F.col("_log.ts") > F.col("_sheet.ts"), F.col("_sheet").isNull())
    place = lambda log_first: F.when(log_first, F.col("_log.loc_to")).otherwise(F.col("_sheet.loc_to"))
    return sheet.join(logged, "case", "full").select(
        "case", place(from_log).alias("location"), F.when(from_log, F.col("_log.ts")).otherwise(F.col("_sheet.ts")).alias("since"),
        F.when(from_log, "LOG").otherwise("SHEET").alias("source"), (from_log & ~F.coalesce("_log.arrived", F.lit(True))).alias("in_transit"),
        place(~from_log).alias("other_location"), (F.col("_log.loc_to") == F.col("_sheet.loc_to")).alias("agree"),
    )


def reconcile_with_log(moves: DataFrame, log: DataFrame) -> DataFrame:
    """Moves between warehouses per case and route, as the case sheets and as the transfer log have them.

    Both sides are stacked and summed in one aggregation.  Times and
    quantities needn't agree; ``status`` says which side knows the route.
    """
    route = ["case", "loc_from", "loc_to"]
    sheet = moves.where(F.col("move_type") == "TRANSFER_OUT").select(*route, "qty", "ts").distinct()
    logged = distinct_legs(log).where(F.col("type") == "TRANSFER_OUT").select(
        case_key().alias("case"), *(canonical_location(c).alias(c) for c in ("loc_from", "loc_to")), "qty"
    )
    both = sheet.select(*route, "qty", F.lit(True).alias("_sheet")).unionByName(logged.withColumn("_sheet", F.lit(False)))
    q = F.coalesce("qty", F.lit(0))
    total = lambda where: F.sum(F.when(where, q).otherwise(0)).cast("long")
    found = both.groupBy(*route).agg(
        F.count_if("_sheet").alias("sheet_moves"), total(F.col("_sheet")).alias("sheet_qty"),
        F.count_if(~F.col("_sheet")).alias("logged_moves"), total(~F.col("_sheet")).alias("logged_qty"),
    )
    status = F.when(F.col("logged_moves") == 0, "SHEET_ONLY").when(F.col("sheet_moves") == 0, "LOG_ONLY").otherwise("BOTH")
    return found.withColumn("status", status)


def on_hand_aging(case_sheet: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Cases and packages still in each warehouse at ``as_of``, by days since their last arrival.

    ``as_of`` defaults to the date of the latest arrival; later arrivals are
    left out.  Rows repeated within a file count once.  Every warehouse with
    cargo has all four age buckets.
    """
    rows = arrivals(case_sheet).select("source_file", "case", "qty", "ev").distinct()
    if as_of is None:
        key = case_key()
        latest = F.max(F.greatest(*(F.col(c) for c, _ in ARRIVAL_COLUMNS)))
        day = case_sheet.where(key.isNotNull() & (key != "")).agg(F.to_date(latest).alias("_as_of"))
        rows = rows.crossJoin(F.broadcast(day))
    else:
        rows = rows.withColumn("_as_of", F.lit(as_of))
    so_far = F.filter("ev", lambda e: F.to_date(e["ts"]) <= F.col("_as_of"))
    last = rows.select("case", "qty", "_as_of", F.try_element_at(so_far, F.lit(-1)).alias("_last"))
    here = last.where(F.col("_last").isNotNull() & ~F.col("_last")["location"].isin(SITES))
    age = F.datediff("_as_of", F.to_date(F.col("_last")["ts"]))
    names = dict(zip((30, 90, 180), AGING_BUCKETS))
    bucket = F.lit(AGING_BUCKETS[-1])
    for days, name in reversed(names.items()):
        bucket = F.when(age <= days, name).otherwise(bucket)
    per_case = here.groupBy(F.col("_last")["location"].alias("location"), bucket.alias("bucket"), "case").agg(F.sum("qty").alias("qty"))
    filled = per_case.groupBy("location", "bucket").agg(F.count("*").alias("cases"), F.sum("qty").alias("qty"))
    amount = lambda name, c: F.coalesce(F.sum(F.when(F.col("bucket") == name, F.col(c))), F.lit(0)).cast("long").alias(c)
    all_four = F.array(*(F.struct(F.lit(name).alias("bucket"), amount(name, "cases"), amount(name, "qty")) for name in AGING_BUCKETS))
    return filled.groupBy("location").agg(all_four.alias("_b")).select("location", F.inline("_b"))


def double_counted_arrivals(stock_legs: DataFrame) -> DataFrame:
    """Arrivals that several workbooks report, and the quantity that stock therefore counts too often."""
    same = stock_legs.where(F.col("tx_type") == "IN").groupBy("case", "location", "ts", "qty").agg(
        F.array_sort(F.collect_set("source_file")).alias("files")
    )
    return same.where(F.size("files") > 1).withColumn("extra_qty", (F.col("qty") * (F.size("files") - 1)).cast("long"))


def stock_pairing(event_rows: DataFrame) -> DataFrame:
    """Quantity leaving against quantity arriving per file, case and time, after equal legs are merged.

    ``event_rows`` are arrivals per case-sheet row (``event_arrays``).  Every
    event but a row's first is a move: it leaves the place before and arrives
    at its own.
    """
    sides = lambda e, i: F.array(
        F.struct(F.lit(True).alias("leaving"), F.get(F.col("ev"), i - 1)["location"].alias("location"), e["ts"].alias("ts")),
        F.struct(F.lit(False).alias("leaving"), e["location"].alias("location"), e["ts"].alias("ts")),
    )
    later = F.flatten(F.transform("ev", lambda e, i: F.when(i > 0, sides(e, i)).otherwise(F.slice(sides(e, i), 1, 0))))
    legs = event_rows.select("source_file", "case", "qty", F.inline(later))
    merged = legs.groupBy("source_file", "case", "ts", "leaving", "location", "qty").agg(F.count("*").alias("_n"))
    total = lambda where, c: F.coalesce(F.sum(F.when(where, F.col(c))), F.lit(0)).cast("long")
    sums = merged.groupBy("source_file", "case", "ts").agg(
        total(F.col("leaving"), "_n").alias("moves"), total(F.col("leaving"), "qty").alias("out_qty"), total(~F.col("leaving"), "qty").alias("in_qty")
    )
    diff = F.col("in_qty") - F.col("out_qty")
    return sums.withColumns({"diff": diff, "balanced": diff == 0})


def delivery_lead_time(case_sheet: DataFrame) -> DataFrame:
    """Days from arrival at the port to delivery, per site and month of delivery, without gaps.

    Deliveries dated before the port arrival only count as ``backdated``;
    ``direct`` ones never stood in a warehouse.
    """
    dates = F.array(*(F.struct(F.lit(name).alias("site"), F.col(c).alias("ts")) for c, name in rules.SITE_COLUMNS))
    direct = F.coalesce(*(F.col(c) for c, _ in rules.WAREHOUSE_COLUMNS)).isNull()
    came = case_sheet.where(F.col("eta_ata").isNotNull()).select("eta_ata", direct.alias("direct"), F.inline(dates)).where(F.col("ts").isNotNull())
    days = F.timestamp_diff("MICROSECOND", F.col("eta_ata"), F.col("ts")) / DAY_US
    rows = came.select("site", month_of("ts").alias("month"), "direct", F.when(F.col("ts") >= F.col("eta_ata"), days).alias("days"))
    per_month = rows.groupBy("site", "month").agg(
        F.count("days").alias("deliveries"), F.count_if(F.col("direct") & F.col("days").isNotNull()).alias("direct"),
        F.count_if(F.col("days").isNull()).alias("backdated"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days"),
    )
    median = exact_quantiles(rows, "days", [0.5], ["site", "month"]).select("site", "month", F.col("q0").alias("median_days"))
    full = dense(per_month, month_spine(rows), ["site"], {"deliveries": 0, "direct": 0, "backdated": 0})
    return full.join(median, ["site", "month"], "left").select(
        "site", "month", "deliveries", "direct", "backdated", "mean_days", "median_days", "max_days"
    )


def warehouse_volume(moves: DataFrame) -> DataFrame:
    """Volume and packages in each warehouse at each month's end, from moves that carry their row's ``cbm``.

    Moves repeated within a file count once.  Months without moves keep the
    volume of the month before.
    """
    once = moves.withColumn("cbm", F.coalesce("cbm", F.lit(0.0))).select(*MOVE_KEY, "cbm").distinct()
    month = month_of("ts").alias("month")
    side = lambda place, sign: F.struct(F.col(place).alias("location"), F.lit(sign).alias("sign"))
    sides = once.select(month, "qty", "cbm", F.inline(F.array(side("loc_to", 1), side("loc_from", -1)))).where(~F.col("location").isin(SOURCE, *SITES))
    volume = lambda sign: F.when(F.col("sign") == sign, F.col("cbm")).otherwise(0.0)
    per_month = sides.groupBy("location", "month").agg(
        exact_sum(volume(1)).alias("_in"), exact_sum(volume(-1)).alias("_out"), F.sum(F.col("qty") * F.col("sign")).alias("_qty")
    )
    so_far = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    held = lambda c: F.coalesce(F.sum(c).over(so_far), F.lit(0))
    rounded = lambda c: F.round(F.coalesce(c, F.lit(0)), 3).cast("double")
    return dense(per_month, month_spine(once.select(month)), ["location"], {}).select(
        "location", "month", rounded(F.col("_in")).alias("in_cbm"), rounded(F.col("_out")).alias("out_cbm"),
        rounded(held(F.col("_in") - F.col("_out"))).alias("held_cbm"), held("_qty").cast("long").alias("held_qty"),
    )
