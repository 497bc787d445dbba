"""Cleaning and profiling: brute-force checks with numpy and hand-built rows."""

import datetime as dt
import os

import numpy as np

from cargoflow.operators import quality as Q
from cargoflow.sources.tables import read_table


def test_clip_outliers_matches_numpy(spark):
    vals = [100.5, 200.0, -50.0, None, 1000.0]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(vals)], "row_no long, cbm double")
    got = [r.cbm for r in Q.clip_outliers(df, ["cbm"]).orderBy("row_no").collect()]
    a = np.abs(np.array([v for v in vals if v is not None]))
    q1, q3 = np.percentile(a, [25, 75])
    hi = q3 + 1.5 * (q3 - q1)
    assert got == [100.5, 200.0, 50.0, None, min(1000.0, hi)]
    assert got[-1] == 868.1875


def test_clip_constant_column_untouched(spark):
    df = spark.createDataFrame([(i, 7.0) for i in range(4)], "row_no long, cbm double")
    assert {r.cbm for r in Q.clip_outliers(df, ["cbm"]).collect()} == {7.0}


def test_column_profile_brute_force(spark, data_root):
    cs = read_table(spark, os.path.join(data_root, "sf0.001"), "case_sheet")
    pdf = cs.toPandas()
    prof = {r.column: r for r in Q.column_profile(cs).collect()}
    for col in ("price", "pkg", "site", "dsv_indoor"):
        s = pdf[col]
        r = prof[col]
        assert r.nulls == int(s.isna().sum())
        assert r.distinct == int(s.dropna().nunique())
    p = pdf["price"].dropna()
    assert abs(prof["price"].mean - p.mean()) < 1e-6 and abs(prof["price"].std - p.std(ddof=1)) < 1e-6
    assert prof["price"].nonzero == int((p != 0).sum())
    assert prof["site"].min is None


def test_quality_score_and_duplicates(spark):
    df = spark.createDataFrame(
        [("f", 0, "A", None), ("f", 1, "A", None), ("f", 2, "B", 1.0), ("f", 3, None, 2.0)],
        "source_file string, row_no long, a string, b double",
    )
    r = Q.quality_score(df).collect()[0]
    assert (r.rows, r.duplicates) == (4, 1)
    assert r.mean_null_pct == (25.0 + 50.0) / 2
    assert r.score == 100 - 37.5 - 25.0


def test_dedup_exact_keeps_lowest_row_per_file(spark):
    df = spark.createDataFrame(
        [("f1", 5, "A", None), ("f1", 2, "A", None), ("f2", 9, "A", None), ("f1", 3, "B", 1)],
        "source_file string, row_no long, case_no string, pkg long",
    )
    got = sorted(tuple(r) for r in Q.dedup_exact(df).collect())
    assert got == [("f1", 2), ("f1", 3), ("f2", 9)]
    again = df.join(Q.dedup_exact(df), ["source_file", "row_no"], "left_semi")
    assert sorted(tuple(r) for r in Q.dedup_exact(again).collect()) == got


def test_fill_missing_types_kept(spark, data_root):
    cs = read_table(spark, os.path.join(data_root, "sf0.001"), "case_sheet")
    as_of = dt.datetime(2026, 1, 1)
    f = Q.fill_missing(cs, as_of)
    assert [(x.name, x.dataType) for x in f.schema] == [(x.name, x.dataType) for x in cs.schema]
    assert f.where("etd_atd IS NULL OR pkg IS NULL OR case_no IS NULL OR site IS NULL").count() == 0
    assert f.where("description IS NULL").count() == cs.where("description IS NULL").count()


def test_transform_audit(spark):
    before = spark.createDataFrame([("f", 0, None, 1.0), ("f", 1, "x", None)], "source_file string, row_no long, site string, cbm double")
    after = before.fillna({"cbm": 0.0}).withColumn("site_norm", before.site)
    r = Q.transform_audit(before, after).collect()[0]
    assert (r.rows_before, r.rows_after, r.rows_lost, r.cols_before, r.cols_after) == (2, 2, 0, 4, 5)
    assert r.new_columns == ["site_norm"] and r.nulls_after == 2
