"""Skew-safe neighbours equal plain windows, whatever the bucket size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cargoflow.operators.sequences import day_bucket, with_neighbors


@pytest.mark.parametrize("days", [1, 3, 10_000])
def test_neighbors_match_plain_window(spark, days):
    rnd = random.Random(days)
    base = dt.datetime(2024, 1, 1)
    # Made-up events: one hot group with most rows, a few small groups, ties on time broken by seq.
    rows = [
        (rnd.choice(["HOT"] * 6 + ["a", "b"]), base + dt.timedelta(hours=rnd.randint(0, 24 * 20)), i, rnd.choice("XYZ"))
        for i in range(400)
    ]
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, seq long, loc string")
    got = with_neighbors(
        df, ["g"], day_bucket("ts", days), ["ts", "seq"], lags={"loc": 3, "ts": 1}, leads={"loc": 2}, position="pos"
    )
    w = Window.partitionBy("g").orderBy("ts", "seq")
    want = df.select(
        "*", *[F.lag("loc", i).over(w).alias(f"loc_lag{i}") for i in (1, 2, 3)], F.lag("ts", 1).over(w).alias("ts_lag1"),
        *[F.lead("loc", i).over(w).alias(f"loc_lead{i}") for i in (1, 2)], F.row_number().over(w).cast("long").alias("pos"),
    )
    g = got.select(*want.columns)
    assert g.exceptAll(want).count() == 0 and want.exceptAll(g).count() == 0


def test_positions_without_lags(spark):
    base = dt.datetime(2024, 1, 1)
    df = spark.createDataFrame([("g", base + dt.timedelta(days=i // 3), i) for i in range(20)], "g string, ts timestamp_ntz, seq long")
    got = sorted((r.seq, r.pos) for r in with_neighbors(df, ["g"], day_bucket("ts"), ["ts", "seq"], position="pos").collect())
    assert got == [(i, i + 1) for i in range(20)]


@pytest.mark.parametrize("large_rows", [0, 60])
def test_only_large_groups_are_cut(spark, large_rows):
    base = dt.datetime(2024, 1, 1)
    rows = [("HOT" if i % 4 else f"g{i % 12}", base + dt.timedelta(hours=i * 7 % 200), i) for i in range(300)]
    df = spark.createDataFrame(rows, "g string, ts timestamp_ntz, seq long")
    found = lambda large: with_neighbors(
        df, ["g"], day_bucket("ts"), ["ts", "seq"], lags={"seq": 2}, leads={"ts": 1}, position="pos", large_rows=large
    )
    assert sorted(map(str, found(large_rows).collect())) == sorted(map(str, found(300).collect()))
    # Groups of ordinary size are brought together by a single shuffle.
    assert found(300)._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning") == 1
