"""Exact percentiles that never gather a whole group in one task.

Spark's exact ``percentile`` merges, per group, one in-memory map of every
distinct value; a group holding a large share of all rows would exhaust one
executor.  Here a quantile sketch (``percentile_approx``, whose rank error is
at most n / accuracy) first brackets each wanted rank between two values.
Only rows inside a bracket are counted, per distinct value (which collapses
ties map-side), and a window over that narrow band reads off the exact order
statistics.  Groups smaller than a few times the accuracy skip the sketch
and use their whole range, which is then small by definition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 100_000


def exact_quantiles(
    df: DataFrame,
    value: str,
    probs: list[float],
    group: list[str] | tuple[str, ...] = (),
    method: str = "linear",
    accuracy: int = SKETCH_ACCURACY,
) -> DataFrame:
    """Per group (null keys included): columns ``q0``, ``q1``, … for ``probs``, and ``n``.

    ``method="linear"`` is Spark's ``percentile`` / ``median``: interpolate
    between the values at 0-based ranks floor and ceil of p·(n − 1), as a
    double.  ``method="lower"`` is ``percentile_disc``: the value at 0-based
    rank ceil(p·n) − 1 (rank 0 for p = 0), in the value's own type.  Null
    values are ignored; groups without values give no row.
    """
    if method not in ("linear", "lower"):
        raise ValueError(f"unknown method {method!r}")
    group = list(group)
    k = len(probs)
    v = df.select(*group, F.col(value).alias("_v")).where(F.col("_v").isNotNull())
    margin = 2.0 / accuracy
    sketch_probs = [x for p in probs for x in (max(0.0, p - margin), min(1.0, p + margin))]
    stats = v.groupBy(*group).agg(
        F.count("*").alias("_n"), F.percentile_approx("_v", sketch_probs, accuracy).alias("_sk")
    )
    # Below 3 × accuracy values the sketch margin may be under two ranks: take every value.
    whole = F.col("_n") < 3 * accuracy
    bounds = stats.select(
        *[F.col(g).alias(f"_g{i}") for i, g in enumerate(group)], "_n",
        F.when(~whole, F.col("_sk")).alias("_sk"),
    )
    gcols = [f"_g{i}" for i in range(len(group))]
    # One row per group: adaptive execution broadcasts it when the shuffle shows it small.
    if group:
        j = v.join(bounds, [v[g].eqNullSafe(bounds[f"_g{i}"]) for i, g in enumerate(group)])
    else:
        j = v.crossJoin(F.broadcast(bounds))

    def tag(i):
        # Per bracket: the value itself inside it, a null "below" marker under it, nothing above it.
        lo, hi = F.col("_sk")[2 * i], F.col("_sk")[2 * i + 1]
        inside = F.col("_sk").isNull() | ((F.col("_v") >= lo) & (F.col("_v") <= hi))
        return (
            F.when(inside, F.struct(F.lit(i).alias("_i"), F.col("_v").alias("_v")))
            .when(F.col("_v") < lo, F.struct(F.lit(i).alias("_i"), F.lit(None).cast(v.schema["_v"].dataType).alias("_v")))
        )

    keys = [*gcols, "_n"]
    tags = F.filter(F.array(*[tag(i) for i in range(k)]), lambda x: x.isNotNull())
    band = j.select(*keys, F.inline(tags))
    # Map-side combine collapses ties and the below markers before the shuffle.
    counted = band.groupBy(*keys, "_i", "_v").agg(F.count("*").alias("_c"))
    w = Window.partitionBy(*keys, "_i").orderBy(F.col("_v").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.select(*keys, "_i", "_v", "_c", F.sum("_c").over(w).alias("_end")).withColumn(
        "_start", F.col("_end") - F.col("_c")
    )
    p = F.element_at(F.array(*[F.lit(float(x)) for x in probs]), F.col("_i") + 1)

    def at_rank(r):
        return F.max(F.when((F.col("_start") <= r) & (r < F.col("_end")), F.col("_v")))

    if method == "linear":
        h = p * (F.col("_n") - 1)
        picked = ranked.groupBy(*keys, "_i").agg(at_rank(F.floor(h)).alias("_a"), at_rank(F.ceil(h)).alias("_b"))
        a, b = F.col("_a").cast("double"), F.col("_b").cast("double")
        q = F.when(F.floor(h) == F.ceil(h), a).otherwise((F.ceil(h) - h) * a + (h - F.floor(h)) * b)
    else:
        picked = ranked.groupBy(*keys, "_i").agg(at_rank(F.greatest(F.ceil(p * F.col("_n")) - 1, F.lit(0))).alias("_q"))
        q = F.col("_q")
    # Every group here has values, so a null means that the sketch's bracket missed the rank.
    q = F.coalesce(q, F.raise_error(F.lit(f"a quantile of {value} lies outside its sketch bracket; use a higher accuracy")))
    out = picked.select(*keys, "_i", q.alias("_q")).groupBy(*keys).agg(
        *[F.max(F.when(F.col("_i") == i, F.col("_q"))).alias(f"q{i}") for i in range(k)]
    )
    return out.select(*[F.col(g).alias(name) for g, name in zip(gcols, group)], F.col("_n").alias("n"), *[f"q{i}" for i in range(k)])
