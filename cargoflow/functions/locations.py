"""Classifiers of location names: canonical warehouse, site code, location type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.functions.text import blank_to_null, col_


def alias_match(c: Column | str, aliases, default: Column | None = None) -> Column:
    """First canonical name whose lower-case alias occurs in the lower-cased text."""
    low = F.lower(col_(c))
    expr = None
    for name, words in aliases:
        cond = F.lit(False)
        for w in words:
            cond = cond | low.contains(w)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(default if default is not None else F.lit(None).cast("string"))


def canonical_location(c: Column | str, aliases=rules.LEDGER_ALIASES) -> Column:
    """Canonical warehouse name: null or blank gives UNKNOWN, no match the trimmed input."""
    t = blank_to_null(c)
    return F.when(t.isNull(), F.lit("UNKNOWN")).otherwise(alias_match(t, aliases, t))


def status_location(
    status_location_col: Column | str = "status_location",
    status_current_col: Column | str = "status_current",
    aliases=rules.STATUS_ALIASES,
) -> Column:
    """Current location from the free-text status columns, or null if none is filled."""
    current = F.coalesce(blank_to_null(status_location_col), blank_to_null(status_current_col))
    return F.when(current.isNotNull(), alias_match(current, aliases, current))


def site_code(c: Column | str, codes=rules.SITE_CODES, default: str = "UNK") -> Column:
    """First site code found in the upper-cased name, else ``UNK``."""
    up = F.upper(col_(c))
    expr = None
    for code in codes:
        cond = F.coalesce(up.contains(code), F.lit(False))
        expr = F.when(cond, F.lit(code)) if expr is None else expr.when(cond, F.lit(code))
    return expr.otherwise(F.lit(default))


def contains_site_code(c: Column | str, codes=rules.SITE_CODES) -> Column:
    up = F.upper(col_(c))
    out = F.lit(False)
    for code in codes:
        out = out | F.coalesce(up.contains(code), F.lit(False))
    return out


def location_type(c: Column | str, warehouse_words=rules.WAREHOUSE_WORDS, site_words=rules.SITE_WORDS) -> Column:
    """WAREHOUSE, SITE or UNKNOWN from words in the trimmed, upper-cased name."""
    up = F.upper(F.trim(col_(c)))

    def any_of(words):
        cond = F.lit(False)
        for w in words:
            cond = cond | up.contains(w)
        return F.coalesce(cond, F.lit(False))

    return F.when(any_of(warehouse_words), "WAREHOUSE").when(any_of(site_words), "SITE").otherwise("UNKNOWN")


def header_location(c: Column | str, date_words=rules.DATE_WORDS, aliases=rules.LEDGER_ALIASES) -> Column:
    """Warehouse named by a header once the date words are deleted, else UNKNOWN."""
    s = F.lower(F.trim(F.coalesce(col_(c), F.lit(""))))
    for w in date_words:
        s = F.trim(F.replace(s, F.lit(w), F.lit("")))
    return alias_match(s, aliases, F.lit("UNKNOWN"))


def normalize_site(c: Column | str) -> Column:
    """Site code as written: trimmed, upper-cased; empty gives UNKNOWN; D.A.S and D A S give DAS."""
    up = F.upper(F.trim(col_(c)))
    return F.when(up.isNull() | (up == ""), "UNKNOWN").when(up.isin("D.A.S", "D A S"), "DAS").otherwise(up)


def with_location_group(df: DataFrame, name_col: str, taxonomy: DataFrame, out_col: str = "loc_group") -> DataFrame:
    """Add the taxonomy group of a trimmed name by exact, case-sensitive lookup; UNKNOWN if absent.

    The taxonomy is a small reference table; Catalyst broadcasts it from its
    size estimate and falls back to a sort-merge join if it ever grows.
    """
    tax = taxonomy.select(F.col("location").alias("_tax_loc"), F.col("loc_group").alias("_tax_group")).dropDuplicates(["_tax_loc"])
    joined = df.join(tax, F.trim(F.col(name_col)) == F.col("_tax_loc"), "left")
    return joined.withColumn(out_col, F.coalesce(F.col("_tax_group"), F.lit("UNKNOWN"))).drop("_tax_loc", "_tax_group")
