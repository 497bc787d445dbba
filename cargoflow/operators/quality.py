"""Cleaning and data-quality profiling of case sheets and workbook cells."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType, TimestampNTZType, TimestampType

from cargoflow.functions.locations import normalize_site
from cargoflow.functions.text import parse_number, parse_timestamp
from cargoflow.operators.quantiles import exact_quantiles

MEASURES = ("price", "cbm", "nw_kg", "gw_kg")
FILL_NUMBERS = ("pkg", "price", "cbm", "nw_kg", "gw_kg")
FILL_TEXT = ("site", "case_no", "status_current", "status_location", "status_storage")
ROW_KEYS = ("source_file", "row_no")


def fill_missing(df: DataFrame, as_of: dt.datetime, numbers=FILL_NUMBERS, texts=FILL_TEXT, unknown: str = "UNKNOWN") -> DataFrame:
    """Null timestamps → ``as_of``; null measures → 0; null site, case and status text → UNKNOWN.

    All columns are kept with their types; other values are unchanged.
    """
    out = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, (TimestampNTZType, TimestampType)):
            c = F.coalesce(c, F.lit(as_of).cast(f.dataType))
        elif f.name in numbers:
            c = F.coalesce(c, F.lit(0).cast(f.dataType))
        elif f.name in texts and isinstance(f.dataType, StringType):
            c = F.coalesce(c, F.lit(unknown))
        out.append(c.alias(f.name))
    return df.select(*out)


def iqr_fences(df: DataFrame, columns=MEASURES, exact: bool = True, accuracy: int = 10000) -> DataFrame:
    """One row of clipping fences per column: Q1 − 1.5·IQR and Q3 + 1.5·IQR of absolute values, if std > 0.

    Exact quartiles (linear interpolation at (n − 1)·p) come from
    ``exact_quantiles`` over all columns stacked into one long table, so no
    column's values are ever gathered in one task; ``exact=False`` uses
    ``percentile_approx``.
    """
    sds = df.agg(*[F.stddev_samp(F.abs(F.col(c))).alias(f"_{c}_sd") for c in columns])
    if exact:
        long = df.select(F.inline(F.array(*[
            F.struct(F.lit(c).alias("_col"), F.abs(F.col(c)).cast("double").alias("_a")) for c in columns
        ])))
        q = exact_quantiles(long, "_a", [0.25, 0.75], ["_col"])
        qs = q.agg(*[
            F.array(F.max(F.when(F.col("_col") == c, F.col("q0"))), F.max(F.when(F.col("_col") == c, F.col("q1")))).alias(f"_{c}_q")
            for c in columns
        ])
    else:
        qs = df.agg(*[F.percentile_approx(F.abs(F.col(c)), [0.25, 0.75], accuracy).alias(f"_{c}_q") for c in columns])
    g = sds.crossJoin(qs)
    sel = []
    for c in columns:
        q1, q3 = F.col(f"_{c}_q")[0], F.col(f"_{c}_q")[1]
        iqr = q3 - q1
        on = F.col(f"_{c}_sd") > 0
        sel += [F.when(on, q1 - 1.5 * iqr).alias(f"_{c}_lo"), F.when(on, q3 + 1.5 * iqr).alias(f"_{c}_hi")]
    return g.select(*sel)


def clip_outliers(df: DataFrame, columns=MEASURES, exact: bool = True) -> DataFrame:
    """Absolute values clipped to the interquartile fences of each column; nulls stay null."""
    fences = iqr_fences(df, columns, exact)
    j = df.crossJoin(F.broadcast(fences))
    out = []
    for name in df.columns:
        if name in columns:
            a = F.abs(F.col(name))
            lo, hi = F.col(f"_{name}_lo"), F.col(f"_{name}_hi")
            clipped = F.when(lo.isNull(), a).otherwise(F.least(F.greatest(a, lo), hi))
            out.append(F.when(a.isNotNull(), clipped).alias(name))
        else:
            out.append(F.col(name))
    return j.select(*out)


def clean_case_sheet(df: DataFrame, measures=MEASURES) -> DataFrame:
    """Fill null measures with 0 and null case numbers with UNKNOWN, clip the measures, add ``site_norm``."""
    filled = df.select(
        *[F.coalesce(F.col(c), F.lit(0.0)).alias(c) if c in measures else F.col(c) for c in df.columns]
    ).withColumn("case_no", F.coalesce("case_no", F.lit("UNKNOWN")))
    return clip_outliers(filled, measures).withColumn("site_norm", normalize_site("site"))


def transform_audit(before: DataFrame, after: DataFrame) -> DataFrame:
    """Rows and columns before and after a transformation, rows lost, new columns and remaining nulls."""
    new_cols = sorted(set(after.columns) - set(before.columns))
    b = before.agg(F.count("*").alias("rows_before"))
    a = after.agg(
        F.count("*").alias("rows_after"),
        sum((F.count("*") - F.count(F.col(c)) for c in after.columns), F.lit(0)).alias("nulls_after"),
    )
    return b.crossJoin(a).select(
        "rows_before", "rows_after", (F.col("rows_before") - F.col("rows_after")).alias("rows_lost"),
        F.lit(len(before.columns)).cast("long").alias("cols_before"), F.lit(len(after.columns)).cast("long").alias("cols_after"),
        F.array(*[F.lit(c) for c in new_cols]).cast("array<string>").alias("new_columns"), F.col("nulls_after").cast("long"),
    )


def column_profile(df: DataFrame) -> DataFrame:
    """Per column: type, nulls, null %, distinct values and, for numbers, min, max, mean, std, sum, non-zero count.

    Counts and numeric statistics come from one aggregation.  Distinct counts
    stack every cell as (column, value) and count the distinct pairs in two
    aggregation steps, so many exact distinct counts cost one shuffle instead
    of one expanded copy of the table per column.
    """
    aggs = [F.count("*").alias("_rows")]
    for f in df.schema.fields:
        c = F.col(f.name)
        aggs.append(F.count(c).alias(f"{f.name}__n"))
        if isinstance(f.dataType, NumericType):
            aggs += [
                F.min(c).cast("double").alias(f"{f.name}__min"), F.max(c).cast("double").alias(f"{f.name}__max"),
                F.avg(c).alias(f"{f.name}__mean"), F.stddev_samp(c).alias(f"{f.name}__std"),
                F.sum(c).cast("double").alias(f"{f.name}__sum"), F.count_if(c != 0).alias(f"{f.name}__nz"),
            ]
    g = df.agg(*aggs)
    rows = []
    for f in df.schema.fields:
        num = isinstance(f.dataType, NumericType)

        def stat(s, t="double", num=num, name=f.name):
            return F.col(f"{name}__{s}").cast(t) if num else F.lit(None).cast(t)

        nulls = F.col("_rows") - F.col(f"{f.name}__n")
        rows.append(F.struct(
            F.lit(f.name).alias("column"), F.lit(f.dataType.simpleString()).alias("type"), nulls.alias("nulls"),
            F.round(F.try_divide(nulls * 100.0, F.col("_rows")), 2).alias("null_pct"),
            stat("min").alias("min"), stat("max").alias("max"), stat("mean").alias("mean"), stat("std").alias("std"),
            stat("sum").alias("sum"), stat("nz", "long").alias("nonzero"),
        ))
    stats = g.select(F.inline(F.array(*rows)))
    cells = df.select(F.inline(F.array(*[
        F.struct(F.lit(f.name).alias("column"), F.col(f.name).cast("string").alias("value")) for f in df.schema.fields
    ]))).where(F.col("value").isNotNull())
    distinct = cells.distinct().groupBy("column").agg(F.count("*").alias("distinct"))
    out = stats.join(distinct, "column", "left")
    return out.select(
        "column", "type", "nulls", "null_pct", F.coalesce("distinct", F.lit(0)).alias("distinct"),
        "min", "max", "mean", "std", "sum", "nonzero",
    )


def quality_score(df: DataFrame, exclude=ROW_KEYS) -> DataFrame:
    """Duplicates, mean rounded null percentage and score = max(0, 100 − mean null % − duplicate %)."""
    cols = [c for c in df.columns if c not in exclude]
    rows = df.agg(F.count("*").alias("rows"), *[(F.count("*") - F.count(c)).alias(f"_n{i}") for i, c in enumerate(cols)])
    distinct = df.select(*cols).distinct().agg(F.count("*").alias("_distinct"))
    j = rows.crossJoin(distinct)
    pcts = [F.round(F.try_divide(F.col(f"_n{i}") * 100.0, F.col("rows")), 2) for i in range(len(cols))]
    mean_null = sum(pcts, F.lit(0.0)) / len(cols)
    dup = F.col("rows") - F.col("_distinct")
    dup_pct = F.coalesce(F.try_divide(dup * 100.0, F.col("rows")), F.lit(0.0))
    return j.select(
        "rows", dup.alias("duplicates"), mean_null.alias("mean_null_pct"),
        F.greatest(F.lit(0.0), 100.0 - mean_null - dup_pct).alias("score"),
    )


def dedup_exact(df: DataFrame, order_col: str = "row_no") -> DataFrame:
    """Keys of rows kept when exact copies inside one file (all columns but the row number) are removed.

    The lowest row number of each copy group stays; grouping treats nulls as
    equal and combines map-side.
    """
    keys = [c for c in df.columns if c != order_col]
    return df.groupBy(*keys).agg(F.min(order_col).alias(order_col)).select("source_file", order_col)


def location_audit(names: DataFrame, taxonomy: DataFrame, name_col: str = "warehouse") -> DataFrame:
    """Rows per taxonomy group (every group listed, plus UNKNOWN) and per unrecognised name."""
    n = names.select(F.trim(F.col(name_col)).alias("location")).groupBy("location").agg(F.count("*").alias("rows"))
    tax = taxonomy.select("location", "loc_group")
    j = n.join(tax, "location", "left")
    groups = taxonomy.select(F.col("loc_group").alias("name")).union(taxonomy.sparkSession.range(1).select(F.lit("UNKNOWN").alias("name"))).distinct()
    per_group = j.groupBy(F.coalesce("loc_group", F.lit("UNKNOWN")).alias("name")).agg(F.sum("rows").alias("rows"))
    g = groups.join(per_group, "name", "left").select(F.lit("group").alias("kind"), "name", F.coalesce("rows", F.lit(0)).cast("long").alias("rows"))
    unknown = j.where(F.col("loc_group").isNull()).select(F.lit("unknown").alias("kind"), F.col("location").alias("name"), F.col("rows").cast("long"))
    return g.unionByName(unknown)


def coerce_cells(cells: DataFrame) -> DataFrame:
    """Trimmed text, number (commas removed) and timestamp (accepted shapes, month first) of each cell."""
    return cells.select(
        "source_file", "sheet_no", "row_no", "col_no", F.trim("value").alias("value_trim"),
        parse_number("value", tokens=()).alias("value_number"), parse_timestamp("value").alias("value_date"),
    )
