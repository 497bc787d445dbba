"""Skew-safe ordered neighbours: lag, lead and position within very large groups.

A plain ``Window.partitionBy(group).orderBy(...)`` puts a whole group in one
task.  That is right for groups of ordinary size, which one shuffle brings
together.  Here each larger group is cut into ordered buckets (a value that never
decreases along the order, such as the day of a timestamp); the window runs
per (group, bucket).  Rows near a bucket edge need neighbours from adjacent
buckets, so every bucket receives "halo" copies of the last rows of the
buckets before it and the first rows of the buckets after it.  Those come
from a top-k per bucket (``row_number() <= k``, which Spark limits map-side
before the shuffle), and a small per-bucket summary supplies the number of
rows before the bucket for 1-based positions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cargoflow.session import ensure_checkpoint_dir, written


# Groups of more rows are cut into buckets.
LARGE_GROUP_ROWS = 1_000_000


def _edge_rows(d: DataFrame, gb: list[str], order: list[str], fields: Column, k: int, descending: bool, name: str) -> DataFrame:
    keys = [F.col(c).desc() for c in order] if descending else [F.col(c) for c in order]
    w = Window.partitionBy(*gb).orderBy(*keys)
    top = d.withColumn("_r", F.row_number().over(w)).where(F.col("_r") <= k)
    return top.groupBy(*gb).agg(F.array_sort(F.collect_list(fields)).alias(name))


def with_neighbors(
    df: DataFrame,
    group: list[str],
    bucket: Column,
    order: list[str],
    lags: dict[str, int] | None = None,
    leads: dict[str, int] | None = None,
    position: str | None = None,
    large_rows: int = LARGE_GROUP_ROWS,
) -> DataFrame:
    """Add ``<col>_lag<i>`` / ``<col>_lead<i>`` columns and an optional 1-based ``position`` per group.

    ``bucket`` must not decrease along ``order`` within a group; rows are
    assumed unique in ``order`` within a group.  Groups are counted first, and
    only those of more than ``large_rows`` rows are cut into buckets.
    """
    lags, leads = lags or {}, leads or {}
    # A null never equals a name, so groups with one in their key stay whole.
    counts = df.groupBy(*group).agg(F.count("*").alias("_n")).where(F.col("_n") > large_rows).dropna(subset=group)
    large = written(counts.select(*group), "large_groups")
    if large.isEmpty():
        return _in_whole_groups(df, group, order, lags, leads, position)
    # One name for over ``large_rows`` rows each.
    large = F.broadcast(large)
    rest = _in_whole_groups(df.join(large, group, "left_anti").select(*df.columns), group, order, lags, leads, position)
    return rest.unionByName(_in_buckets(df.join(large, group, "left_semi").select(*df.columns), group, bucket, order, lags, leads, position))


def _neighbor_columns(w: WindowSpec, lags: dict[str, int], leads: dict[str, int]) -> list[Column]:
    before = [F.lag(c, i).over(w).alias(f"{c}_lag{i}") for c, k in lags.items() for i in range(1, k + 1)]
    return before + [F.lead(c, i).over(w).alias(f"{c}_lead{i}") for c, k in leads.items() for i in range(1, k + 1)]


def _in_whole_groups(df: DataFrame, group: list[str], order: list[str], lags: dict[str, int], leads: dict[str, int], position: str | None) -> DataFrame:
    w = Window.partitionBy(*group).orderBy(*order)
    place = [F.row_number().over(w).cast("long").alias(position)] if position else []
    return df.select("*", *_neighbor_columns(w, lags, leads), *place)


def _in_buckets(
    df: DataFrame, group: list[str], bucket: Column, order: list[str], lags: dict[str, int], leads: dict[str, int], position: str | None
) -> DataFrame:
    # Positions need the offset that halo rows carry into every later bucket.
    n_lag = max(max(lags.values(), default=0), 1 if position else 0)
    n_lead = max(leads.values(), default=0)
    carried = list(dict.fromkeys([*order, *lags, *leads]))
    d = df.withColumn("_b", bucket)
    gb = [*group, "_b"]
    fields = F.struct(*[F.col(c) for c in carried])
    summary = d.groupBy(*gb).agg(F.count("*").alias("_n"))
    if n_lag:
        summary = summary.join(_edge_rows(d, gb, order, fields, n_lag, True, "_tail"), gb, "left")
    if n_lead:
        summary = summary.join(_edge_rows(d, gb, order, fields, n_lead, False, "_head"), gb, "left")
    ws = Window.partitionBy(*group).orderBy("_b")
    empty = F.array().cast(ArrayType(fields_type(d, carried)))
    cols = [*gb, F.coalesce(F.sum("_n").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset")]
    if n_lag:
        prev = F.concat(*[F.coalesce(F.lag("_tail", i).over(ws), empty) for i in range(n_lag, 0, -1)])
        cols.append(F.slice(prev, F.greatest(F.size(prev) - n_lag + 1, F.lit(1)), n_lag).alias("_prev"))
    if n_lead:
        nxt = F.concat(*[F.coalesce(F.lead("_head", i).over(ws), empty) for i in range(1, n_lead + 1)])
        cols.append(F.slice(nxt, 1, n_lead).alias("_next"))
    s = summary.select(*cols)
    halos = []
    if n_lag:
        halos.append(s.select(*gb, "_offset", F.explode("_prev").alias("_e"), F.lit(-1).alias("_h")))
    if n_lead:
        halos.append(s.select(*gb, "_offset", F.explode("_next").alias("_e"), F.lit(1).alias("_h")))
    u = d.withColumn("_h", F.lit(0))
    for h in halos:
        u = u.unionByName(h.select(*gb, "_offset", "_h", *[F.col("_e")[c].alias(c) for c in carried]), allowMissingColumns=True)
    w = Window.partitionBy(*gb).orderBy(*order)
    extra = _neighbor_columns(w, lags, leads)
    if position:
        local = F.sum(F.when(F.col("_h") == 0, 1).otherwise(0)).over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
        offset = F.coalesce(F.max("_offset").over(Window.partitionBy(*gb)), F.lit(0))
        extra.append((offset + local).cast("long").alias(position))
    out = u.select(*df.columns, "_h", *extra).where(F.col("_h") == 0)
    return out.drop("_h")


def fields_type(d: DataFrame, names: list[str]):
    from pyspark.sql.types import StructField, StructType

    types = {f.name: f.dataType for f in d.schema.fields}
    return StructType([StructField(n, types[n]) for n in names])


def day_bucket(ts: str | Column, days: int = 1) -> Column:
    """Bucket of a timestamp by calendar days; never decreases as time goes on."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.datediff(F.to_date(c), F.lit("1970-01-01").cast("date")) / days)


def running_sums(df: DataFrame, key: str, order: list[str], value: str, name: str) -> DataFrame:
    """``df`` with ``name``: the sum of ``value`` (long) over the rows of the same ``key`` up to this one.

    Rows are dealt into ranges of the whole order, so even the rows of one key
    at one instant spread over tasks.  Each range sums its own rows and adds
    the total of the ranges before it.  The ranges are checkpointed: a lost
    executor must not draw them anew.  Rows that are equal in ``order`` come in
    any order.
    """
    ensure_checkpoint_dir(df.sparkSession)
    ranged = df.repartitionByRange(key, *order).withColumn("_range", F.spark_partition_id()).checkpoint()
    before = Window.partitionBy(key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    totals = ranged.groupBy(key, "_range").agg(F.sum(value).alias("_total"))
    opening = totals.select(key, "_range", F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_before"))
    so_far = Window.partitionBy(key, "_range").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    summed = ranged.withColumn("_run", F.sum(value).over(so_far)).join(opening, [key, "_range"])
    return summed.withColumn(name, (F.col("_before") + F.col("_run")).cast("long")).drop("_before", "_run", "_range")
