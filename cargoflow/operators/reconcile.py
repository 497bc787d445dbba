"""Actual stock against expected counts."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.functions.locations import canonical_location
from cargoflow.operators.ledger import stock_at


def expectation_date(expected: DataFrame, as_of: dt.date | None) -> DataFrame:
    """One-row frame holding the comparison date: the given one, else the latest expectation date."""
    if as_of is not None:
        return expected.sparkSession.range(1).select(F.lit(as_of).cast("date").alias("as_of"))
    return expected.agg(F.max("as_of").alias("as_of"))


def expected_on(expected: DataFrame, as_of: dt.date | None) -> DataFrame:
    """Expectation rows of exactly one date (no fallback to earlier dates)."""
    d = expectation_date(expected, as_of)
    return expected.join(d, "as_of", "left_semi") if as_of is None else expected.where(F.col("as_of") == F.lit(as_of))


def expected_stock_lookup(expected: DataFrame, as_of: dt.date | None, default_tolerance: int = rules.DEFAULT_TOLERANCE) -> DataFrame:
    """Location, expected count and tolerance for exactly ``as_of``; no rows if the date is absent."""
    return expected_on(expected, as_of).select(
        "location", "expected", F.coalesce("tolerance", F.lit(default_tolerance)).cast("long").alias("tolerance")
    )


def _actual_at(daily: DataFrame, dates: DataFrame) -> DataFrame:
    return stock_at(daily, dates.select(F.col("as_of").alias("cutoff")))


def stock_reconcile(daily: DataFrame, expected: DataFrame, as_of: dt.date | None = None, tolerance: int = rules.DEFAULT_TOLERANCE) -> DataFrame:
    """Per expected location of ``as_of``: actual closing (exact name, 0 if absent), difference and match."""
    exp = expected_on(expected, as_of)
    actual = _actual_at(daily, exp.select("as_of").distinct()).select(
        F.col("cutoff").alias("as_of"), "location", F.col("closing").alias("actual")
    )
    j = exp.join(actual, ["as_of", "location"], "left")
    act = F.coalesce("actual", F.lit(0)).cast("long")
    return j.select(
        "location", "expected", act.alias("actual"), (act - F.col("expected")).alias("difference"),
        (F.abs(act - F.col("expected")) <= tolerance).alias("matched"),
    )


def stock_compare(daily: DataFrame, expected: DataFrame, as_of: dt.date | None = None, tolerance: int = rules.DEFAULT_TOLERANCE) -> DataFrame:
    """Per actual location: its expectation by trimmed, lower-cased name and a verdict.

    Verdicts: match, mismatch, no_expectation; if the date has no expectation
    or all are 0, every location is ``listed``.
    """
    d = expectation_date(expected, as_of)
    actual = _actual_at(daily, d).select(F.col("cutoff").alias("as_of"), "location", F.col("closing").alias("actual"))
    exp = expected.join(d, "as_of", "left_semi").withColumn("_k", F.lower(F.trim("location")))
    one = exp.groupBy("_k").agg(F.min_by("expected", "location").alias("expected"))
    any_nonzero = exp.agg(F.coalesce(F.max(F.abs("expected")), F.lit(0)).alias("_mx"))
    j = actual.withColumn("_k", F.lower(F.trim("location"))).join(one, "_k", "left").crossJoin(any_nonzero)
    status = (
        F.when(F.col("_mx") == 0, "listed")
        .when(F.col("expected").isNull(), "no_expectation")
        .when(F.abs(F.col("actual") - F.col("expected")) <= tolerance, "match")
        .otherwise("mismatch")
    )
    return j.select("location", F.col("actual").cast("long"), F.col("expected").cast("long"), status.alias("status"))


def stock_gate(daily: DataFrame, expected: DataFrame, threshold: float = 95.0, default_tolerance: int = rules.DEFAULT_TOLERANCE) -> DataFrame:
    """One pass/fail verdict per expectation date.

    Actual stock on a date is the closing of the location's last day on or
    before it (0 if none); names compare trimmed and lower-cased, and locations
    sharing a compared name add up; a location matches within its tolerance
    (null means the default).
    """
    exp = expected.withColumn("_k", F.lower(F.trim("location")))
    dates = exp.select(F.col("as_of").alias("cutoff")).distinct()
    actual = (
        stock_at(daily, dates)
        .groupBy("cutoff", F.lower(F.trim("location")).alias("_k")).agg(F.sum("closing").alias("actual"))
        .select(F.col("cutoff").alias("as_of"), "_k", "actual")
    )
    j = exp.join(actual, ["as_of", "_k"], "left")
    ok = F.abs(F.coalesce("actual", F.lit(0)) - F.col("expected")) <= F.coalesce("tolerance", F.lit(default_tolerance))
    g = j.groupBy("as_of").agg(F.count("*").alias("locations"), F.count_if(ok).alias("matched"))
    rate = F.col("matched") * 100.0 / F.col("locations")
    return g.select("as_of", "locations", "matched", rate.alias("pass_rate"), (rate >= threshold).alias("passed"))


def count_variance(counts: DataFrame, daily_stock: DataFrame) -> DataFrame:
    """Physical counts against book stock per warehouse and date, with what was lost or found since the count before.

    All counts of a warehouse and date add up; counts without a number are left
    out.  The book value is the last closing stock up to that date, or 0.  Both
    sides are one row per warehouse and day when they are put in order.
    """
    counted = counts.where(F.col("box_count").isNotNull()).groupBy(canonical_location("warehouse").alias("location"), F.to_date("count_date").alias("day")).agg(
        F.sum("box_count").cast("long").alias("counted")
    )
    both = daily_stock.select("location", "day", "closing").unionByName(counted, allowMissingColumns=True)
    days = both.groupBy("location", "day").agg(F.max("closing").alias("closing"), F.max("counted").alias("counted"))
    in_order = Window.partitionBy("location").orderBy("day")
    book = F.coalesce(F.last("closing", ignorenulls=True).over(in_order), F.lit(0)).cast("long")
    held = days.withColumn("book", book).where(F.col("counted").isNotNull()).withColumn("variance", F.col("counted") - F.col("book"))
    change = F.col("variance") - F.lag("variance").over(in_order)
    return held.select("location", F.col("day").alias("count_date"), "counted", "book", "variance", change.alias("change"))
