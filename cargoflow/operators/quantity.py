"""Quantity reports over the movement ledger: by month, type, dimension, weekday and age."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.operators.months import dense, month_of, month_spine, values_frame

OUT_TYPES = ("TRANSFER_OUT", "FINAL_OUT")
DIMENSIONS = ("source_file", "location", "to_loc")


def with_month(legs: DataFrame) -> DataFrame:
    return legs.withColumn("month", month_of("ts"))


def qty_monthly_by_type(legs: DataFrame) -> DataFrame:
    """Quantity per spine month × transaction type present in the ledger, zero-filled."""
    m = with_month(legs)
    g = m.groupBy("tx_type", "month").agg(F.sum("qty").cast("long").alias("qty"))
    return dense(g, month_spine(m), ["tx_type"], {"qty": 0}).select("month", "tx_type", "qty")


def qty_by_dimension(legs: DataFrame, dimensions=DIMENSIONS) -> DataFrame:
    """Quantity and legs per dimension value × spine month, for several dimensions in one pass.

    Each leg is expanded once per dimension and aggregated in a single
    shuffle (the grouping-sets pattern), then densified per (dimension, value).
    """
    m = with_month(legs)
    stacked = m.select(
        "month", "qty",
        F.inline(F.array(*[F.struct(F.lit(d).alias("dimension"), F.col(d).cast("string").alias("value")) for d in dimensions])),
    )
    g = stacked.groupBy("dimension", "value", "month").agg(F.sum("qty").cast("long").alias("qty"), F.count("*").alias("legs"))
    return dense(g, month_spine(m), ["dimension", "value"], {"qty": 0, "legs": 0}).select("dimension", "value", "month", "qty", "legs")


def qty_inbound_weekday(legs: DataFrame) -> DataFrame:
    """IN quantity per month × English weekday that has legs."""
    m = with_month(legs).where(F.col("tx_type") == "IN")
    return m.groupBy("month", F.date_format("ts", "EEEE").alias("weekday")).agg(F.sum("qty").cast("long").alias("qty"))


def qty_outbound_type(legs: DataFrame) -> DataFrame:
    """TRANSFER_OUT and FINAL_OUT quantity per spine month, 0 where none."""
    m = with_month(legs)
    g = m.where(F.col("tx_type").isin(*OUT_TYPES)).groupBy("tx_type", "month").agg(F.sum("qty").cast("long").alias("qty"))
    keys = values_frame(legs.sparkSession, "tx_type", list(OUT_TYPES))
    return dense(g, month_spine(m), ["tx_type"], {"qty": 0}, keys=keys).select("month", "tx_type", "qty")


def qty_stock_aging(legs: DataFrame, as_of: dt.date) -> DataFrame:
    """Per ledger month: IN quantity received on or before ``as_of`` and its mean age in whole days, both 0 where none was."""
    m = with_month(legs)
    counted = m.where((F.col("tx_type") == "IN") & (F.to_date("ts") <= F.lit(as_of)))
    received = counted.groupBy("month").agg(
        F.sum("qty").cast("long").alias("qty"), F.avg(F.datediff(F.lit(as_of), F.to_date("ts"))).alias("mean_aging")
    )
    return dense(received, month_spine(m), [], {"qty": 0, "mean_aging": 0.0}).select("month", "qty", "mean_aging")


def approx_cases_per_month(events: DataFrame, rsd: float = 0.02) -> DataFrame:
    """Approximate distinct cases (HyperLogLog++, relative std ``rsd``) and exact event count per arrival month."""
    m = events.withColumn("month", month_of("ts"))
    return m.groupBy("month").agg(F.approx_count_distinct("case", rsd).alias("cases"), F.count("*").alias("events"))
