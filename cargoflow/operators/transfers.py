"""Transfer-log operators: leg typing, resend removal, pairing, reconciliation, repair, reachability.

The transfer log holds one row per leg of a move between warehouses: a
TRANSFER_OUT leg when cargo leaves and a TRANSFER_IN leg when it arrives.
Groups are per case (and route), so windows and aggregations partition on
high-cardinality keys; per-location results aggregate map-side first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.operators.sequences import day_bucket, with_neighbors
from cargoflow.session import ensure_checkpoint_dir

LEG_KEY = ["case_no", "loc_from", "loc_to"]


def leg_type(c: str = "tx_type"):
    """Transaction type read upper-cased with spaces as underscores."""
    return F.regexp_replace(F.upper(F.trim(F.col(c))), r"\s+", "_")


def typed_legs(log: DataFrame) -> DataFrame:
    return log.withColumn("type", leg_type())


def distinct_legs(log: DataFrame) -> DataFrame:
    """Legs with resent copies (equal in all columns but log_id and logged_at) counted once.

    The lowest log_id of each copy group is kept.
    """
    t = typed_legs(log)
    keys = [*LEG_KEY, "type", "qty", "ts"]
    return t.groupBy(*keys).agg(F.min("log_id").alias("log_id"), F.min("logged_at").alias("logged_at"))


def direction(log: DataFrame) -> DataFrame:
    """IN, OUT or TRANSFER from the declared type, else the quantity's sign, else UNKNOWN."""
    t = F.upper(F.col("tx_type"))
    d = (
        F.when(t.contains("IN"), "IN")
        .when(t.contains("OUT"), "OUT")
        .when(t.contains("TRANSFER"), "TRANSFER")
        .when(F.col("qty") > 0, "IN")
        .when(F.col("qty") < 0, "OUT")
        .otherwise("UNKNOWN")
    )
    return log.select("log_id", d.alias("direction"))


def dedup_tolerance(log: DataFrame, window_seconds: int = 300, qty_tolerance: float = 0.1) -> DataFrame:
    """Drop legs resent within ``window_seconds`` of the previous leg with a quantity within tolerance.

    Previous = the preceding leg of the same (case, from, to, type) by ts, log_id,
    whether or not that one is kept.  Null quantities never match.  Groups are
    split into day buckets, so a hot case does not run in one task.
    """
    t = typed_legs(log)
    nb = with_neighbors(t, [*LEG_KEY, "type"], day_bucket("ts"), ["ts", "log_id"], lags={"ts": 1, "qty": 1})
    gap = F.timestamp_diff("MICROSECOND", F.col("ts_lag1"), F.col("ts"))
    drop = (gap <= window_seconds * 1_000_000) & (F.abs(F.col("qty") - F.col("qty_lag1")) <= qty_tolerance)
    return nb.withColumn("_drop", F.coalesce(drop, F.lit(False))).where(~F.col("_drop")).select("log_id")


def transfer_balance(log: DataFrame) -> DataFrame:
    """Per (case, from, to): summed leaving and arriving quantity after resend removal (null as 0)."""
    d = distinct_legs(log)
    q = F.coalesce(F.col("qty"), F.lit(0))
    return d.groupBy(*LEG_KEY).agg(
        F.sum(F.when(F.col("type") == "TRANSFER_OUT", q).otherwise(0)).cast("long").alias("out_qty"),
        F.sum(F.when(F.col("type") == "TRANSFER_IN", q).otherwise(0)).cast("long").alias("in_qty"),
        F.max("ts").alias("last_ts"),
    )


def transfer_mismatch(log: DataFrame) -> DataFrame:
    """Moves whose leaving and arriving legs disagree in quantity."""
    b = transfer_balance(log)
    return b.where(F.col("out_qty") != F.col("in_qty")).select(
        *LEG_KEY, "out_qty", "in_qty", (F.col("in_qty") - F.col("out_qty")).alias("diff")
    )


def transfer_repair(log: DataFrame) -> DataFrame:
    """One flagged correcting leg per mismatched move, on the short side, at the move's latest time."""
    b = transfer_balance(log).where(F.col("out_qty") != F.col("in_qty"))
    return b.select(
        *LEG_KEY,
        F.when(F.col("in_qty") < F.col("out_qty"), "TRANSFER_IN").otherwise("TRANSFER_OUT").alias("tx_type"),
        F.abs(F.col("in_qty") - F.col("out_qty")).cast("long").alias("qty"),
        F.col("last_ts").alias("ts"),
        F.lit(True).alias("repaired"),
    )


def transfer_pairs(log: DataFrame) -> DataFrame:
    """Pair the k-th leaving leg of a move with its k-th arriving leg (by ts, log_id).

    Unpaired legs keep a null partner.  Legs are numbered per (case, from, to,
    type) with skew-safe positions; legs of one number meet in one aggregation.
    """
    d = distinct_legs(log).where(F.col("type").isin("TRANSFER_OUT", "TRANSFER_IN"))
    n = with_neighbors(d, [*LEG_KEY, "type"], day_bucket("ts"), ["ts", "log_id"], position="_k")
    leg = lambda kind: F.max(F.when(F.col("type") == kind, F.struct("log_id", "ts", "qty")))
    pairs = n.groupBy(*LEG_KEY, "_k").agg(leg("TRANSFER_OUT").alias("_out"), leg("TRANSFER_IN").alias("_in"))
    hours = F.timestamp_diff("MICROSECOND", F.col("_out.ts"), F.col("_in.ts")) / 3.6e9
    return pairs.select(
        *LEG_KEY, F.col("_out.log_id").alias("out_id"), F.col("_in.log_id").alias("in_id"), hours.cast("double").alias("transit_hours"),
        (F.col("_in.qty") - F.col("_out.qty")).cast("long").alias("qty_diff"),
    )


def nearest_counterparts(seekers: DataFrame, targets: DataFrame, span: int) -> DataFrame:
    """For each of ``seekers(case_no, id, at, place)``: the first of ``targets`` (same columns) of its case that isn't before it.

    It must be at most ``span`` later and at another place; of equal times the
    lowest id counts.  Returns ``id, other, gap``, without seekers that have
    none.  Every case is cut into stretches of ``span``.  A stretch also holds
    the targets of the next one, so each is searched alone, in one sorted pass.
    """
    bucket = F.floor(F.col("at") / span)
    near = targets.select("*", F.explode(F.array(bucket, bucket - 1)).alias("_bucket")).withColumn("_target", F.lit(1))
    back = Window.partitionBy("case_no", "_bucket").orderBy(F.desc("at"), F.desc("_target"), F.desc("id"))
    so_far = back.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    # The first target of a run at one place knows the one after the run; the others of the run take it from there.
    itself = F.struct("id", "at", "place")
    changes = F.when(F.lag("place").over(back) != F.col("place"), F.lag(itself).over(back))
    near = near.withColumn("_next", itself).withColumn("_change", changes).withColumn("_else", F.last("_change", ignorenulls=True).over(so_far)).drop("_change")
    rows = near.unionByName(seekers.withColumns({"_bucket": bucket, "_target": F.lit(0)}), allowMissingColumns=True)
    pair = F.last(F.when(F.col("_target") == 1, F.struct("_next", "_else")), ignorenulls=True).over(so_far)
    found = rows.withColumn("_pair", pair).where(F.col("_target") == 0)
    best = F.when(F.col("_pair._next.place") != F.col("place"), F.col("_pair._next")).otherwise(F.col("_pair._else"))
    return found.select("id", best["id"].alias("other"), (best["at"] - F.col("at")).alias("gap")).where(F.col("gap") <= span)


def orphan_leg_repair(log: DataFrame, days: int = 7) -> DataFrame:
    """Legs without a counterpart, matched across mistyped routes: one row per match and per leg that stays alone.

    A departure and an arrival of one case match if the arrival is at most
    ``days`` later and not at the place left.  The closest match first, each
    leg once; ties go to the lower departure, then arrival id.  Each round
    matches all legs that are each other's closest, which gives the same
    pairs: no other match could use up one of the two before.  Rounds are
    checkpointed.
    """
    spark = log.sparkSession
    ensure_checkpoint_dir(spark)
    pairs = transfer_pairs(log).where(F.col("out_id").isNull() | F.col("in_id").isNull())
    alone = pairs.select(F.coalesce("out_id", "in_id").alias("id"), F.col("out_id").isNotNull().alias("leaving"))
    legs = log.select(F.col("log_id").alias("id"), *LEG_KEY, "qty", F.unix_micros(F.col("ts").cast("timestamp")).alias("at")).join(alone, "id").checkpoint()
    leaving, arriving = legs.where("leaving"), legs.where("not leaving")
    free_out = leaving.select("case_no", "id", "at", F.col("loc_from").alias("place"))
    free_in = arriving.select("case_no", "id", "at", F.col("loc_to").alias("place"))
    span, matches = days * 86_400_000_000, spark.createDataFrame([], "out_id long, in_id long")
    back_in_time = lambda rows: rows.withColumn("at", -F.col("at"))
    while True:
        ahead = nearest_counterparts(free_out, free_in, span).select(F.col("id").alias("out_id"), F.col("other").alias("in_id"))
        behind = nearest_counterparts(back_in_time(free_in), back_in_time(free_out), span).select(F.col("other").alias("out_id"), F.col("id").alias("in_id"))
        mutual = ahead.join(behind, ["out_id", "in_id"]).checkpoint()
        if mutual.isEmpty():
            break
        matches = matches.union(mutual)
        free_out = free_out.join(mutual.select(F.col("out_id").alias("id")), "id", "left_anti").checkpoint()
        free_in = free_in.join(mutual.select(F.col("in_id").alias("id")), "id", "left_anti").checkpoint()
    named = lambda rows, side: rows.select(F.col("id").alias(f"{side}_id"), F.struct("case_no", "loc_from", "loc_to", "qty", "at").alias(f"_{side}"))
    both = named(leaving, "out").join(matches, "out_id", "left").join(named(arriving, "in"), "in_id", "full")
    return both.select(
        F.coalesce("_out.case_no", "_in.case_no").alias("case_no"), "out_id", "in_id",
        F.coalesce("_out.loc_from", "_in.loc_from").alias("loc_from"), F.coalesce("_in.loc_to", "_out.loc_to").alias("loc_to"),
        ((F.col("_in.at") - F.col("_out.at")) / 3.6e9).alias("hours"), (F.col("_in.qty") - F.col("_out.qty")).cast("long").alias("qty_diff"),
    )


def transit_quantiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of transit hours per route, with the exact pair count."""
    p = transfer_pairs(log).where(F.col("out_id").isNotNull() & F.col("in_id").isNotNull())
    q = F.percentile_approx("transit_hours", [0.5, 0.9, 0.99], accuracy)
    g = p.groupBy("loc_from", "loc_to").agg(F.count("*").alias("pairs"), q.alias("_q"))
    return g.select(
        "loc_from", "loc_to", "pairs",
        F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
    )


def late_legs(log: DataFrame, lag_days: int = 7) -> DataFrame:
    """Legs recorded more than ``lag_days`` after the move, per leaving warehouse and day of the move."""
    lag_us = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("logged_at"))
    late = log.where(lag_us > F.lit(lag_days) * 86_400_000_000)
    return late.groupBy(F.col("loc_from").alias("location"), F.to_date("ts").alias("day")).agg(
        F.count("*").alias("late_legs"),
        F.max(F.floor(lag_us / 86_400_000_000)).cast("long").alias("max_lag_days"),
    )


def month_close_restatement(log: DataFrame, close_days: int = 5) -> DataFrame:
    """Net quantity per warehouse and month as known when the month was closed, and as known now.

    A month closes when ``close_days`` days of the next one are over; legs
    logged from then on are late.  Resent legs count once, as first logged.
    """
    legs = distinct_legs(log).where(F.col("type").isin("TRANSFER_IN", "TRANSFER_OUT"))
    arrives, q = F.col("type") == "TRANSFER_IN", F.coalesce(F.col("qty"), F.lit(0))
    month = F.trunc("ts", "month")
    closed = F.date_add(F.add_months(month, 1), close_days).cast("timestamp_ntz")
    located = legs.select(
        F.when(arrives, F.col("loc_to")).otherwise(F.col("loc_from")).alias("location"), month.alias("month"),
        F.when(arrives, q).otherwise(-q).alias("_net"), (F.col("logged_at").cast("timestamp_ntz") >= closed).alias("_late"),
    )
    months = located.groupBy("location", "month").agg(
        F.sum(F.when(F.col("_late"), 0).otherwise(F.col("_net"))).cast("long").alias("net_closed"),
        F.sum("_net").cast("long").alias("net_now"), F.count_if("_late").alias("late_legs"),
    )
    return months.select("location", "month", "net_closed", "net_now", (F.col("net_now") - F.col("net_closed")).alias("restated"), "late_legs")


def hourly_flow(legs: DataFrame) -> DataFrame:
    """Leg count and quantity per warehouse and hour: leaving legs at loc_from, arriving at loc_to."""
    t = typed_legs(legs)
    q = F.coalesce(F.col("qty"), F.lit(0))
    is_out = F.col("type") == "TRANSFER_OUT"
    is_in = F.col("type") == "TRANSFER_IN"
    located = t.where(is_out | is_in).select(
        F.when(is_out, F.col("loc_from")).otherwise(F.col("loc_to")).alias("location"),
        F.date_trunc("hour", F.col("ts")).cast("timestamp_ntz").alias("hour"),
        is_out.alias("_out"), q.alias("_q"),
    )
    return located.groupBy("location", "hour").agg(
        F.count_if("_out").alias("out_legs"),
        F.sum(F.when(F.col("_out"), F.col("_q")).otherwise(0)).cast("long").alias("out_qty"),
        F.count_if(~F.col("_out")).alias("in_legs"),
        F.sum(F.when(~F.col("_out"), F.col("_q")).otherwise(0)).cast("long").alias("in_qty"),
    )


def monthly_warehouse_flow(log: DataFrame) -> DataFrame:
    """Monthly in and out quantity per warehouse with running stock, dense over the legs' months.

    Arriving legs add to loc_to, leaving legs remove from loc_from.  Aggregated
    to (warehouse, month) before densifying, so the cross join is warehouses ×
    months; empty months carry the stock forward.
    """
    from cargoflow.operators.months import dense, month_spine

    t = typed_legs(log)
    q = F.coalesce(F.col("qty"), F.lit(0))
    moves = t.where(F.col("type").isin("TRANSFER_IN", "TRANSFER_OUT")).select(
        F.when(F.col("type") == "TRANSFER_IN", F.col("loc_to")).otherwise(F.col("loc_from")).alias("location"),
        F.trunc("ts", "month").alias("month"),
        F.when(F.col("type") == "TRANSFER_IN", q).otherwise(0).alias("_in"),
        F.when(F.col("type") == "TRANSFER_OUT", q).otherwise(0).alias("_out"),
    )
    g = moves.groupBy("location", "month").agg(F.sum("_in").cast("long").alias("in_qty"), F.sum("_out").cast("long").alias("out_qty"))
    spine = month_spine(t.select(F.trunc("ts", "month").alias("month")), "month")
    d = dense(g, spine, ["location"], {"in_qty": 0, "out_qty": 0})
    w = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    net = F.col("in_qty") - F.col("out_qty")
    return d.select("location", "month", "in_qty", "out_qty", net.alias("net"), F.sum(net).over(w).cast("long").alias("stock"))


def route_closure(log: DataFrame, max_hops: int | None = None) -> DataFrame:
    """Every (origin, reachable) pair joined by a directed chain of logged transfers, with fewest hops.

    Breadth-first: each round joins the newest frontier to the distinct edge
    list and keeps pairs not seen before; it stops when a round adds nothing.
    The number of rounds is bounded by the longest shortest path.  Each round's
    result is checkpointed to keep the plan short.
    """
    ensure_checkpoint_dir(log.sparkSession)
    edges = log.select(F.col("loc_from").alias("src"), F.col("loc_to").alias("dst")).where(
        F.col("src").isNotNull() & F.col("dst").isNotNull()
    ).distinct().checkpoint()
    reached = edges.select(F.col("src").alias("origin"), F.col("dst").alias("reachable"), F.lit(1).alias("hops")).checkpoint()
    frontier = reached
    hops = 1
    while frontier.limit(1).count() > 0 and (max_hops is None or hops < max_hops):
        hops += 1
        f = frontier.select("origin", F.col("reachable").alias("src"))
        step = f.join(edges, "src").select("origin", F.col("dst").alias("reachable")).distinct()
        new = step.join(reached.select("origin", "reachable"), ["origin", "reachable"], "left_anti").withColumn("hops", F.lit(hops)).checkpoint()
        reached = reached.unionByName(new).checkpoint()
        frontier = new
    return reached.select("origin", "reachable", F.col("hops").cast("int"))
