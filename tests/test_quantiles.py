"""Exact quantiles by sketch brackets against Spark's exact aggregates."""

import random

import pytest

from cargoflow.operators.quantiles import exact_quantiles


@pytest.fixture(scope="module")
def values(spark):
    rnd = random.Random(5)
    rows = []
    # Made-up values: one hot group with heavy ties, a spread group, tiny groups, a null key and null values.
    rows += [("hot", float(rnd.choice([0, 0, 0, 1, 2, 2.5, 7])), ) for _ in range(3000)]
    rows += [("wide", rnd.gauss(100, 30)) for _ in range(2000)]
    rows += [("one", 4.0), ("two", 1.0), ("two", 9.0), (None, 3.0), (None, 5.0), ("nulls", None), ("empty", None)]
    rows += [("wide", None)] * 5
    return spark.createDataFrame(rows, "g string, x double")


@pytest.mark.parametrize("accuracy", [20, 100_000])
def test_linear_matches_percentile(spark, values, accuracy):
    probs = [0.0, 0.25, 0.5, 0.75, 0.9, 1.0]
    got = {tuple(r[:1]): tuple(r[2:]) for r in exact_quantiles(values, "x", probs, ["g"], "linear", accuracy).collect()}
    want = {
        tuple(r[:1]): tuple(r[1])
        for r in values.where("x IS NOT NULL").groupBy("g").agg(__import__("pyspark.sql.functions", fromlist=["F"]).percentile("x", probs)).collect()
    }
    assert set(got) == set(want)
    for k in want:
        assert got[k] == pytest.approx(want[k], rel=1e-12, abs=1e-12)


@pytest.mark.parametrize("accuracy", [20, 100_000])
def test_lower_matches_percentile_disc(spark, values, accuracy):
    values.createOrReplaceTempView("qvals")
    for p in (0.1, 0.5, 0.75):
        got = {r.g: r.q0 for r in exact_quantiles(values, "x", [p], ["g"], "lower", accuracy).collect()}
        want = {
            r.g: r.q for r in spark.sql(
                f"SELECT g, percentile_disc({p}) WITHIN GROUP (ORDER BY x) AS q FROM qvals WHERE x IS NOT NULL GROUP BY g"
            ).collect()
        }
        assert got == want


def test_without_groups(spark, values):
    from pyspark.sql import functions as F

    got = exact_quantiles(values, "x", [0.5], accuracy=20).collect()
    want = values.agg(F.median("x")).collect()[0][0]
    assert len(got) == 1 and got[0].q0 == pytest.approx(want, rel=1e-12)
    assert got[0].n == values.where("x IS NOT NULL").count()
