"""Month spines and gap-free (dense) monthly tables."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def month_of(c: Column | str) -> Column:
    """First day of the value's month, as a date."""
    return F.trunc(F.col(c) if isinstance(c, str) else c, "month")


def month_bounds(df: DataFrame, month_col: str = "month") -> DataFrame:
    """One row: the earliest and latest month."""
    return df.agg(F.min(month_col).alias("_lo"), F.max(month_col).alias("_hi"))


def month_spine(df: DataFrame, month_col: str = "month") -> DataFrame:
    """Every month from the earliest to the latest, inclusive (no rows for an empty input)."""
    b = month_bounds(df, month_col).where(F.col("_lo").isNotNull())
    return b.select(F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month"))


def spine_rows(keys: DataFrame, spine: DataFrame) -> DataFrame:
    """Every key × spine month.

    The spine is generated per key from the one-row month bounds, so the only
    join is against a single broadcast row and the output is keys × months.
    """
    b = spine.agg(F.min("month").alias("_lo"), F.max("month").alias("_hi")).where(F.col("_lo").isNotNull())
    return keys.crossJoin(F.broadcast(b)).select(
        *keys.columns, F.explode(F.sequence("_lo", "_hi", F.expr("INTERVAL 1 MONTH"))).alias("month")
    )


def dense(agg: DataFrame, spine: DataFrame, key_cols: list[str], fills: dict, keys: DataFrame | None = None) -> DataFrame:
    """Left-join an aggregate onto every key × spine month and fill the gaps.

    ``keys`` defaults to the distinct keys of ``agg``; pass a fixed key list to
    make every category appear.
    """
    if keys is None:
        keys = agg.select(*key_cols).distinct() if key_cols else None
    grid = spine.select("month") if keys is None else spine_rows(keys, spine)
    out = grid.join(agg, [*key_cols, "month"], "left")
    return out.fillna(fills) if fills else out


def values_frame(spark, name: str, values: list[str]) -> DataFrame:
    """A small fixed list of category values as a one-column frame."""
    return spark.createDataFrame([(v,) for v in values], f"{name} string")
