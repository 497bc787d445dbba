"""Per-row status classification of case sheets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.functions.locations import with_location_group

# Display names of the case-sheet location columns (warehouses, then sites).
LOCATION_COLUMN_NAMES: tuple[tuple[str, str], ...] = (
    ("dsv_indoor", "DSV Indoor"),
    ("dsv_al_markaz", "DSV Al Markaz"),
    ("dsv_outdoor", "DSV Outdoor"),
    ("dsv_mzp", "DSV MZP"),
    ("hauler_indoor", "Hauler Indoor"),
    ("mosb", "MOSB"),
    ("aaa_storage", "AAA Storage"),
    ("agi", "AGI"),
    ("das", "DAS"),
    ("mir", "MIR"),
    ("shu", "SHU"),
)


def case_status(case_sheet: DataFrame, taxonomy: DataFrame) -> DataFrame:
    """Warehouse and site flags, current status, latest location (ties to the leftmost column) and its group."""
    wh = [c for c, _ in rules.WAREHOUSE_COLUMNS]
    st = [c for c, _ in rules.SITE_COLUMNS]
    in_wh = F.lit(False)
    for c in wh:
        in_wh = in_wh | F.col(c).isNotNull()
    at_site = F.lit(False)
    for c in st:
        at_site = at_site | F.col(c).isNotNull()
    stamps = F.array(*[
        F.struct(F.col(c).alias("ts"), F.lit(-i).alias("neg_col"), F.lit(name).alias("location"))
        for i, (c, name) in enumerate(LOCATION_COLUMN_NAMES)
    ])
    latest = F.array_max(F.filter(stamps, lambda e: e["ts"].isNotNull()))
    base = case_sheet.select(
        "source_file", "row_no", in_wh.alias("in_warehouse"), at_site.alias("at_site"),
        F.when(at_site, "Site").when(in_wh, "Warehouse").otherwise("").alias("status"),
        latest["location"].alias("location"),
    )
    tagged = with_location_group(base, "location", taxonomy, "storage")
    return tagged.withColumn("storage", F.when(F.col("location").isNotNull(), F.col("storage")))
