"""Profiles of arriving files against exact values."""

import collections

from pyspark.sql import functions as F

from cargoflow.sources.tables import read_table
from cargoflow.streaming.profiles import file_sketches, merged_profiles, profile_new_files


def check(profiles, rows, types):
    """Every profile fits the exact values of its file, or of all files."""
    cells = collections.defaultdict(list)
    for r in rows:
        for column, value in r.asDict().items():
            cells[r.source_file, column].append(value)
            cells[None, column].append(value)
    assert len(profiles) == len(cells) and {(p.source_file, p.column) for p in profiles} == set(cells)
    for p in profiles:
        values = cells[p.source_file, p.column]
        there = [v for v in values if v is not None]
        assert (p.rows, p.nulls) == (len(values), len(values) - len(there))
        assert abs(p.distinct - len(set(there))) <= 0.05 * len(set(there))
        if types[p.column] in ("string", "timestamp", "timestamp_ntz", "date") or not there:
            assert (p.min, p.max, p.p25, p.p50, p.p75) == (None,) * 5
            continue
        assert (p.min, p.max) == (min(there), max(there))
        for share, value in ((0.25, p.p25), (0.5, p.p50), (0.75, p.p75)):
            slack = max(1, 0.01 * len(there))
            assert sum(v < value for v in there) - slack <= share * len(there) <= sum(v <= value for v in there) + slack


def test_profiles_of_files_in_waves(spark, data_root, tmp_path):
    sheet = read_table(spark, f"{data_root}/sf0.001", "case_sheet").cache()
    files = sorted(r[0] for r in sheet.select("source_file").distinct().collect())
    dirs = [str(tmp_path / name) for name in ("profiles", "checkpoint")]
    # The first file lands a second time with the last ones.
    for i, wave in enumerate((files[:1], files[1:], files[:1])):
        sheet.where(F.col("source_file").isin(wave)).coalesce(1).write.parquet(str(tmp_path / "landing" / f"wave_{i}"))
        found = profile_new_files(spark, str(tmp_path / "landing" / "*"), sheet.schema, *dirs)
        check(found.collect(), sheet.where(F.col("source_file").isin(files[: 1 if i == 0 else None])).collect(), dict(sheet.dtypes))


def test_empty_texts_and_columns_without_values(spark):
    rows = spark.createDataFrame([("a", "", 0.0, None), ("a", " ", -0.0, None), ("b", None, None, None), ("b", "x", 5.0, None)], "source_file string, t string, v double, n int")
    check(merged_profiles(file_sketches(rows)).collect(), rows.collect(), dict(rows.dtypes))
    assert merged_profiles(file_sketches(rows.limit(0))).count() == 0
