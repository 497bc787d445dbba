"""Gap-free monthly reports over shipments, deliveries and warehouse inflows.

A shipment is a case-sheet row with a departure date (``etd_atd``); its
amount is the price and its volume the cbm, nulls read as 0.  Every report
aggregates first and densifies afterwards, so the key × month grid is built
over aggregated keys, never over raw rows.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.operators.months import dense, month_of, month_spine, values_frame
from cargoflow.operators.quantiles import exact_quantiles

# Sums that are reported rounded are taken as exact decimals, so the rounding
# does not depend on the order in which partial sums were added.
EXACT = "decimal(38,6)"


def exact_sum(c) -> "F.Column":
    return F.sum((F.col(c) if isinstance(c, str) else c).cast(EXACT))


def round2(c) -> "F.Column":
    return F.round(c, 2).cast("double")


def exact_ratio(num, den) -> "F.Column":
    """num ÷ den kept as a decimal with 16 fractional digits, so a later round-half-up is exact."""
    return num.cast("decimal(28,6)") / den


AGING_BUCKETS = ("0-30", "31-90", "91-180", "180+")
ERROR_BUCKETS = ("0-5", "5-15", "15+")
OUTBOUND_TYPES = ("TRANSFER", "FINAL")


def shipments(case_sheet: DataFrame) -> DataFrame:
    """Case-sheet rows with a departure date, with month, amount and volume."""
    return case_sheet.where(F.col("etd_atd").isNotNull()).select(
        "source_file", "row_no", "site", "shipment_invoice_no", F.col("etd_atd").alias("ts"),
        month_of("etd_atd").alias("month"),
        F.coalesce("price", F.lit(0.0)).alias("amount"),
        F.coalesce("cbm", F.lit(0.0)).alias("volume"),
    )


def shipment_spine(ship: DataFrame) -> DataFrame:
    return month_spine(ship, "month")


def monthly_dashboard(ship: DataFrame) -> DataFrame:
    """Per spine month: rows, amount and volume sums and means, distinct sites and invoices."""
    g = ship.groupBy("month").agg(
        F.count("*").alias("rows"),
        exact_sum("amount").alias("amount_sum"), exact_ratio(exact_sum("amount"), F.count("*")).alias("amount_mean"),
        exact_sum("volume").alias("volume_sum"), exact_ratio(exact_sum("volume"), F.count("*")).alias("volume_mean"),
        F.countDistinct("site").alias("sites"), F.countDistinct("shipment_invoice_no").alias("invoices"),
    )
    d = dense(g, shipment_spine(ship), [], {})

    def z(c):
        return F.coalesce(round2(F.col(c)), F.lit(0.0)).alias(c)

    return d.select(
        "month", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"), z("amount_sum"), z("amount_mean"),
        z("volume_sum"), z("volume_mean"), F.coalesce("sites", F.lit(0)).cast("long").alias("sites"),
        F.coalesce("invoices", F.lit(0)).cast("long").alias("invoices"),
    )


def site_amount_monthly(ship: DataFrame) -> DataFrame:
    """Amount per site and spine month with the site total and its mean over all spine months."""
    spine = shipment_spine(ship)
    s = ship.where(F.col("site").isNotNull())
    g = s.groupBy("site", "month").agg(exact_sum("amount").alias("_amt"))
    d = dense(g, spine, ["site"], {})
    w = Window.partitionBy("site")
    n_months = spine.agg(F.count("*").alias("_n"))
    d = d.crossJoin(F.broadcast(n_months))
    total = F.sum(F.coalesce("_amt", F.lit(0).cast(EXACT))).over(w)
    return d.select(
        "site", "month", F.coalesce(F.col("_amt").cast("double"), F.lit(0.0)).alias("amount"), total.cast("double").alias("site_total"),
        round2(exact_ratio(total, F.col("_n"))).alias("monthly_mean"),
    )


def site_volume_monthly(ship: DataFrame) -> DataFrame:
    """Volume and rows per site and spine month, with the site's total amount, volume and rows."""
    s = ship.where(F.col("site").isNotNull())
    g = s.groupBy("site", "month").agg(
        F.sum("volume").alias("volume"), F.count("*").alias("rows"), F.sum("amount").alias("_amount")
    )
    d = dense(g, shipment_spine(ship), ["site"], {"volume": 0.0, "rows": 0, "_amount": 0.0})
    w = Window.partitionBy("site")
    return d.select(
        "site", "month", "volume", F.col("rows").cast("long"),
        F.sum("_amount").over(w).alias("site_amount"), F.sum("volume").over(w).alias("site_volume"),
        F.sum("rows").over(w).cast("long").alias("site_rows"),
    )


def inbound_monthly(ship: DataFrame) -> DataFrame:
    """Rows, amount and volume of shipments with positive amount per month, dense over all shipments' months."""
    g = ship.where(F.col("amount") > 0).groupBy("month").agg(
        F.count("*").alias("rows"), round2(exact_sum("amount")).alias("amount"), round2(exact_sum("volume")).alias("volume")
    )
    d = dense(g, shipment_spine(ship), [], {"rows": 0, "amount": 0.0, "volume": 0.0})
    return d.select("month", F.col("rows").cast("long"), "amount", "volume")


def inbound_weekday(ship: DataFrame) -> DataFrame:
    """Shipments with positive amount per English weekday name of the shipment date."""
    return ship.where(F.col("amount") > 0).groupBy(F.date_format("ts", "EEEE").alias("weekday")).agg(F.count("*").alias("rows"))


def outbound_by_type(ship: DataFrame) -> DataFrame:
    """Amount per month for shipments typed TRANSFER (volume above the median) or FINAL.

    The exact median comes from ``exact_quantiles`` (no task gathers all
    volumes); it reaches the rows as a single broadcast value, null when no
    volume is known.
    """
    med = exact_quantiles(ship, "volume", [0.5]).agg(F.max("q0").alias("_median"))
    typed = ship.crossJoin(F.broadcast(med)).withColumn(
        "type", F.when(F.col("volume") > F.col("_median"), "TRANSFER").otherwise("FINAL")
    )
    g = typed.groupBy("type", "month").agg(F.sum("amount").alias("amount"))
    keys = values_frame(ship.sparkSession, "type", list(OUTBOUND_TYPES))
    d = dense(g, shipment_spine(ship), ["type"], {"amount": 0.0}, keys=keys)
    return d.select("month", "type", "amount")


def aging_bucket(age):
    return (
        F.when(age <= 0, None)
        .when(age <= 30, "0-30").when(age <= 90, "31-90").when(age <= 180, "91-180").otherwise("180+")
    )


def inventory_aging(ship: DataFrame, as_of: dt.date) -> DataFrame:
    """Amount per shipment month and age bucket, age in whole days to ``as_of``; ages ≤ 0 dropped."""
    age = F.datediff(F.lit(as_of), F.to_date("ts"))
    b = ship.withColumn("bucket", aging_bucket(age)).where(F.col("bucket").isNotNull())
    g = b.groupBy("bucket", "month").agg(F.sum("amount").alias("amount"))
    keys = values_frame(ship.sparkSession, "bucket", list(AGING_BUCKETS))
    d = dense(g, shipment_spine(ship), ["bucket"], {"amount": 0.0}, keys=keys)
    return d.select("month", "bucket", "amount")


def billing_verification(ship: DataFrame, tariff: float = 100.0) -> DataFrame:
    """Shipment count per month and billing-error bucket against ``volume × tariff``.

    Expected 0 with a non-zero amount is in the top bucket; 0 ÷ 0 and exact
    matches are dropped.
    """
    expected = F.col("volume") * tariff
    err = F.abs(F.try_divide(F.col("amount") - expected, expected) * 100)
    bucket = (
        F.when(expected == 0, F.when(F.col("amount") != 0, "15+"))
        .when(err == 0, None)
        .when(err <= 5, "0-5").when(err <= 15, "5-15").otherwise("15+")
    )
    b = ship.withColumn("bucket", bucket).where(F.col("bucket").isNotNull())
    g = b.groupBy("bucket", "month").agg(F.count("*").alias("rows"))
    keys = values_frame(ship.sparkSession, "bucket", list(ERROR_BUCKETS))
    d = dense(g, shipment_spine(ship), ["bucket"], {"rows": 0}, keys=keys)
    return d.select("month", "bucket", F.col("rows").cast("long"))


def site_deliveries_monthly(case_sheet: DataFrame, site_columns=rules.SITE_COLUMNS) -> DataFrame:
    """Volume, deliveries and amount per site and month; each filled site date is a delivery."""
    stacked = case_sheet.select(
        F.coalesce("cbm", F.lit(0.0)).alias("_v"), F.coalesce("price", F.lit(0.0)).alias("_a"),
        F.inline(F.array(*[F.struct(F.lit(code).alias("site"), F.col(c).alias("ts")) for c, code in site_columns])),
    ).where(F.col("ts").isNotNull()).withColumn("month", month_of("ts"))
    g = stacked.groupBy("site", "month").agg(
        round2(exact_sum("_v")).alias("volume"), F.count("*").alias("deliveries"), round2(exact_sum("_a")).alias("amount")
    )
    d = dense(g, month_spine(stacked, "month"), ["site"], {"volume": 0.0, "deliveries": 0, "amount": 0.0})
    return d.select("site", "month", "volume", F.col("deliveries").cast("long"), "amount")


def site_summary(monthly: DataFrame) -> DataFrame:
    """Per site: total delivered volume, deliveries and amount."""
    return monthly.groupBy("site").agg(
        F.sum("volume").alias("volume"), F.sum("deliveries").cast("long").alias("deliveries"), F.sum("amount").alias("amount")
    )


def warehouse_inflow_monthly(events_with_measures: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Inbound volume and amount per warehouse and month with cumulative stock, dense.

    Events at a warehouse of the taxonomy (exact name) bring their row's cbm and
    price.  Stock accumulates over the months that have inflow and only then is
    the grid filled, so an idle month shows stock 0.
    """
    wh = taxonomy.where(F.col("loc_kind") == "WAREHOUSE").select("location")
    ev = events_with_measures.join(wh, "location", "left_semi").withColumn("month", month_of("ts"))
    g = ev.groupBy("location", "month").agg(
        exact_sum(F.coalesce("cbm", F.lit(0.0))).alias("_in"), exact_sum(F.coalesce("price", F.lit(0.0))).alias("_amt")
    )
    w = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    g = g.select(
        "location", "month", round2(F.col("_in")).alias("inbound"), round2(F.col("_amt")).alias("amount"),
        round2(F.sum("_in").over(w)).alias("stock"),
    )
    d = dense(g, month_spine(ev, "month"), ["location"], {"inbound": 0.0, "amount": 0.0, "stock": 0.0})
    return d.select("location", "month", "inbound", F.lit(0.0).alias("outbound"), "amount", "stock")


def warehouse_summary(monthly: DataFrame) -> DataFrame:
    """Per warehouse: total inbound, outbound, amount and the stock of the last spine month."""
    return monthly.groupBy("location").agg(
        F.sum("inbound").alias("inbound"), F.sum("outbound").alias("outbound"), F.sum("amount").alias("amount"),
        F.max_by("stock", "month").alias("current_stock"),
    )


def site_cargo_summary(case_sheet: DataFrame) -> DataFrame:
    """Per site value as written (null is its own group): price count, sum, mean, volume and weight totals."""
    return case_sheet.groupBy("site").agg(
        F.count("price").alias("price_count"), round2(exact_sum("price")).alias("price_sum"),
        round2(exact_ratio(exact_sum("price"), F.count("price"))).alias("price_mean"), round2(exact_sum("cbm")).alias("cbm_total"),
        round2(exact_sum("gw_kg")).alias("gw_total"),
    )


def location_occupancy(case_sheet: DataFrame, columns=None) -> DataFrame:
    """Per location date column: filled rows and their share of all rows (one decimal); empty columns omitted."""
    cols = [c for c, _ in (columns or (rules.WAREHOUSE_COLUMNS + rules.SITE_COLUMNS))]
    g = case_sheet.agg(F.count("*").alias("_all"), *[F.count(c).alias(c) for c in cols])
    stacked = g.select("_all", F.inline(F.array(*[F.struct(F.lit(c).alias("location_column"), F.col(c).alias("rows")) for c in cols])))
    return stacked.where(F.col("rows") > 0).select(
        "location_column", F.col("rows").cast("long"), F.round(F.col("rows") * 100.0 / F.col("_all"), 1).alias("share")
    )


def dataset_totals(case_sheet: DataFrame) -> DataFrame:
    """Rows, distinct sites as written, and total price, volume and gross weight."""
    return case_sheet.agg(
        F.count("*").alias("rows"), F.countDistinct("site").alias("sites"), F.sum("price").alias("price_total"),
        F.sum("cbm").alias("cbm_total"), F.sum("gw_kg").alias("gw_total"),
    )
