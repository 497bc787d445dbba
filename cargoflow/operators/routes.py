"""Routes of several stops that many cases share."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.operators.sequences import day_bucket, with_neighbors
from cargoflow.operators.timeline import ORDER
from cargoflow.session import ensure_checkpoint_dir


def case_paths(moves: DataFrame) -> DataFrame:
    """``case, path``: the stops of each case in order of time; equal neighbours are one stop.

    Neighbours are compared per day of a case, so copies of its arrivals in
    many files are gone before a case's stops come together in one array.
    """
    entries = moves.select("case", *ORDER, F.col("loc_to").alias("location")).dropDuplicates(["case", *ORDER])
    stops = with_neighbors(entries, ["case"], day_bucket("ts"), ORDER, lags={"location": 1})
    changed = stops.where(~F.col("location").eqNullSafe(F.col("location_lag1")))
    return changed.groupBy("case").agg(F.array_sort(F.collect_list(F.struct(*ORDER, "location"))).alias("_stops")).select(
        "case", F.col("_stops.location").alias("path")
    )


def common_routes(moves: DataFrame, min_share: float = 0.001, min_stops: int = 3) -> DataFrame:
    """Routes of at least ``min_stops`` stops that at least ``min_share`` of all cases follow, of any length.

    A case follows a route if its path has these stops in this order, with
    others in between or not.  A place may come back in a route, but not right
    after itself.  Frequent sequences are mined from the shorter to the longer,
    so only extensions of common routes are ever counted.
    """
    ensure_checkpoint_dir(moves.sparkSession)
    paths = case_paths(moves).select("path").checkpoint()
    long_enough = F.size("path") >= min_stops
    n = paths.agg(F.count(F.lit(1)).alias("all"), F.count_if(long_enough).alias("long")).first()
    total = max(n["all"], 1)
    # The miner rounds the share up to whole cases; a hair less keeps routes right at the limit, and the exact test follows.
    least = min(1.0, min_share * total / max(n["long"], 1) * (1 - 1e-9))
    miner = PrefixSpan(minSupport=least, maxPatternLength=2**31 - 1, sequenceCol="stops")
    found = miner.findFrequentSequentialPatterns(paths.where(long_enough).select(F.transform("path", lambda p: F.array(p)).alias("stops")))
    routes = found.select(F.flatten("sequence").alias("route"), F.col("freq").alias("cases"), (F.col("freq") / total).alias("share"))
    returns_at_once = F.exists(F.sequence(F.lit(1), F.size("route") - 1), lambda i: F.get("route", i) == F.get("route", i - 1))
    return routes.where((F.size("route") >= min_stops) & (F.col("share") >= min_share)).where(~returns_at_once)
