"""Case timelines: ordered location history per case, movements, routes, anomalies, integrity.

Per-entry neighbours (previous places, next entry) come from one skew-safe
pass (``with_neighbors``): very large cases are cut into day buckets, so a case
holding a large share of all events is spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.operators.quantiles import exact_quantiles
from cargoflow.operators.sequences import day_bucket, with_neighbors
from cargoflow.session import written

ORDER = ["ts", "source_file", "row_no", "seq"]
FILE_ORDER = ["source_file", "row_no", "seq"]
# Data rows per bucket when a case's entries are taken in file order.
FILE_BUCKET_ROWS = 1 << 16

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000


def timeline(events: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Per case, entries in time order (then file, row, event order) with movements.

    A movement is an entry whose location differs from the previous entry's;
    ``hours`` is the time since that entry.  Non-movements have null
    movement columns.  The previous three places and the next entry are kept
    for anomaly rules.
    """
    nb = with_neighbors(
        events, ["case"], day_bucket("ts", bucket_days), ORDER,
        lags={"location": 3, "ts": 1}, leads={"location": 1, "ts": 1}, position="entry",
    )
    is_move = F.col("location_lag1").isNotNull() & (F.col("location") != F.col("location_lag1"))
    hours = F.timestamp_diff("MICROSECOND", F.col("ts_lag1"), F.col("ts")) / HOUR_US
    return nb.select(
        "case", F.col("entry").cast("int").alias("entry"), "ts", "location",
        F.when(F.col("qty") > 0, "INBOUND").otherwise("STATUS_CHECK").alias("action"),
        "qty", "source_file", "row_no", "seq",
        F.when(is_move, F.col("location_lag1")).alias("movement_from"),
        F.when(is_move, F.col("location")).alias("movement_to"),
        F.when(is_move, hours.cast("double")).alias("hours"),
        F.col("location_lag1").alias("prev_location"), F.col("location_lag2").alias("prev_location_2"),
        F.col("location_lag3").alias("prev_location_3"), F.col("location_lead1").alias("next_location"),
        F.col("ts_lead1").alias("next_ts"),
    )


def case_timeline(events: DataFrame) -> DataFrame:
    return timeline(events).select(
        "case", "entry", "ts", "location", "action", "qty", "source_file", "movement_from", "movement_to", "hours"
    )


def location_frequency(tl: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` locations with most entries (ties by name), ranked from 1."""
    g = tl.groupBy("location").agg(F.count("*").alias("entries")).orderBy(F.col("entries").desc(), "location").limit(top)
    w = Window.orderBy(F.col("entries").desc(), "location")
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "location", "entries")


def route_frequency(tl: DataFrame, top: int = 10) -> DataFrame:
    """The ``top`` most frequent directed routes (ties by from, then to), ranked from 1."""
    m = tl.where(F.col("movement_from").isNotNull())
    g = (
        m.groupBy(F.col("movement_from").alias("from_loc"), F.col("movement_to").alias("to_loc"))
        .agg(F.count("*").alias("movements"))
        .orderBy(F.col("movements").desc(), "from_loc", "to_loc").limit(top)
    )
    w = Window.orderBy(F.col("movements").desc(), "from_loc", "to_loc")
    return g.select(F.row_number().over(w).cast("int").alias("rank"), "from_loc", "to_loc", "movements")


def movement_stats(tl: DataFrame) -> DataFrame:
    """Cases, movements and mean / min / max of strictly positive movement hours."""
    pos = F.when(F.col("hours") > 0, F.col("hours"))
    return tl.agg(
        F.countDistinct("case").alias("cases"),
        F.count("movement_from").alias("movements"),
        F.avg(pos).alias("mean_hours"), F.min(pos).alias("min_hours"), F.max(pos).alias("max_hours"),
    )


def movement_anomalies(tl: DataFrame, instant_hours: float = 0.1, long_stay_hours: float = 720.0) -> DataFrame:
    """Entries flagged INSTANT_MOVEMENT, LONG_STAY (the next entry is a long movement) or LOCATION_REVISIT."""
    is_move = F.col("movement_from").isNotNull()
    next_is_move = F.col("next_location").isNotNull() & (F.col("next_location") != F.col("location"))
    next_hours = F.when(next_is_move, F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("next_ts")) / HOUR_US)
    loc = F.col("location")
    revisit = (F.col("entry") >= 3) & (
        F.coalesce(F.col("prev_location") == loc, F.lit(False))
        | F.coalesce(F.col("prev_location_2") == loc, F.lit(False))
        | F.coalesce(F.col("prev_location_3") == loc, F.lit(False))
    )
    flags = F.array(
        F.when(is_move & (F.col("hours") < instant_hours), F.lit("INSTANT_MOVEMENT")),
        F.when(next_hours > long_stay_hours, F.lit("LONG_STAY")),
        F.when(revisit, F.lit("LOCATION_REVISIT")),
    )
    f = tl.select("case", "entry", "location", "ts", F.filter(flags, lambda x: x.isNotNull()).alias("_f"))
    return f.select("case", "entry", F.explode("_f").alias("anomaly"), "location", "ts")


def case_summary(tl: DataFrame) -> DataFrame:
    """Per case: entries, movements, distinct places, first and last place and time, elapsed days, path."""
    g = tl.groupBy("case").agg(
        F.count("*").alias("entries"),
        F.count("movement_from").alias("movements"),
        F.countDistinct("location").alias("locations"),
        F.min_by("location", "entry").alias("first_location"), F.min("ts").alias("first_ts"),
        F.max_by("location", "entry").alias("last_location"), F.max_by("ts", "entry").alias("last_ts"),
        F.array_sort(F.collect_list(F.struct("entry", "location"))).alias("_p"),
    )
    days = F.floor(F.timestamp_diff("MICROSECOND", F.col("first_ts"), F.col("last_ts")) / DAY_US)
    return g.select(
        "case", "entries", "movements", "locations", "first_location",
        F.col("first_ts"), "last_location", "last_ts", days.cast("long").alias("days"),
        F.transform("_p", lambda e: e["location"]).alias("path"),
    )


def _file_order_prev_ts(events: DataFrame) -> DataFrame:
    bucket = F.struct(F.col("source_file"), F.floor(F.col("row_no") / FILE_BUCKET_ROWS))
    return with_neighbors(events, ["case"], bucket, FILE_ORDER, lags={"ts": 1}, position="_pos")


def timeline_integrity(events: DataFrame) -> DataFrame:
    """Per case, in file order (file, row, event): backward times, unknown places and negative quantities."""
    nb = _file_order_prev_ts(events)
    back = F.coalesce(F.col("ts") < F.col("ts_lag1"), F.lit(False))
    errors = back.cast("int") + F.coalesce(F.col("location") == "UNKNOWN", F.lit(False)).cast("int") + F.coalesce(F.col("qty") < 0, F.lit(False)).cast("int")
    g = nb.groupBy("case").agg(F.count("*").alias("entries"), F.sum(errors).cast("long").alias("errors"))
    return g.withColumn("valid", F.col("errors") == 0)


def timeline_errors(events: DataFrame) -> DataFrame:
    """Every single fault that ``timeline_integrity`` counts, with the entry (1-based, in file order) it stands in."""
    nb = _file_order_prev_ts(events)
    faults = F.array(
        F.when(F.col("ts") < F.col("ts_lag1"), "BACKWARD_TIME"),
        F.when(F.col("location") == "UNKNOWN", "UNKNOWN_LOCATION"),
        F.when(F.col("qty") < 0, "NEGATIVE_QTY"),
    )
    return nb.select(
        "case", F.col("_pos").cast("int").alias("entry"), F.explode(F.array_compact(faults)).alias("error"),
        "source_file", "row_no", "location", "ts", "qty",
    )


def stay_durations(tl: DataFrame, bucket_days: int = 1) -> DataFrame:
    """Per location: number of stays, mean, lower-median and longest stay in days.

    A stay runs from the first entry of a run at one location to the next
    movement of the case away from it; the last run of a case has no end and
    is left out.
    """
    starts = tl.where(F.col("prev_location").isNull() | F.col("movement_from").isNotNull()).select("case", "entry", "location", "ts")
    # Written once: the starts are counted and then ordered, and the stays feed three aggregations.
    nb = with_neighbors(written(starts, "stay_starts"), ["case"], day_bucket("ts", bucket_days), ["entry"], leads={"ts": 1})
    ended = nb.where(F.col("ts_lead1").isNotNull())
    days = F.timestamp_diff("MICROSECOND", F.col("ts"), F.col("ts_lead1")) / DAY_US
    s = written(ended.select("location", days.cast("double").alias("days")), "stays")
    g = s.groupBy("location").agg(F.count("*").alias("stays"), F.avg("days").alias("mean_days"), F.max("days").alias("max_days"))
    med = exact_quantiles(s, "days", [0.5], ["location"], method="lower").select(F.col("location").alias("_loc"), F.col("q0").alias("median_days"))
    j = g.join(med, g["location"].eqNullSafe(med["_loc"]), "left")
    return j.select("location", "stays", "mean_days", "median_days", "max_days")


def movement_report(tl: DataFrame, anomalies: DataFrame, top: int = 10) -> DataFrame:
    """Timeline totals, anomaly counts per type, the first anomalies and the top routes as one long table.

    Columns: section, name, value (a count) and detail (text of a listed item).
    """
    totals = tl.agg(F.countDistinct("case").alias("cases"), F.count("*").alias("entries"), F.count("movement_from").alias("movements"))
    tot = totals.select(F.lit("totals").alias("section"), F.inline(F.array(
        F.struct(F.lit("cases").alias("name"), F.col("cases").alias("value")),
        F.struct(F.lit("entries").alias("name"), F.col("entries").alias("value")),
        F.struct(F.lit("movements").alias("name"), F.col("movements").alias("value")),
    ))).withColumn("detail", F.lit(None).cast("string"))
    per_type = anomalies.rollup("anomaly").agg(F.count("*").alias("value")).select(
        F.lit("anomaly_count").alias("section"), F.coalesce("anomaly", F.lit("ALL")).alias("name"), "value",
        F.lit(None).cast("string").alias("detail"),
    )
    first = anomalies.orderBy("case", "entry", "anomaly").limit(top).select(
        F.lit("first_anomalies").alias("section"), F.col("anomaly").alias("name"), F.col("entry").cast("long").alias("value"),
        F.concat_ws(" ", "case", "location", F.col("ts").cast("string")).alias("detail"),
    )
    routes = route_frequency(tl, top).select(
        F.lit("top_routes").alias("section"), F.concat_ws(" -> ", "from_loc", "to_loc").alias("name"),
        F.col("movements").alias("value"), F.col("rank").cast("string").alias("detail"),
    )
    return tot.unionByName(per_type).unionByName(first).unionByName(routes)
