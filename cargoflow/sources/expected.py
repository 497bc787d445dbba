"""Expected stock per location and day: lookup and upsert from physical box counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def counts_to_expected(counts: DataFrame) -> DataFrame:
    """Per count date and lower-cased, trimmed warehouse: summed box counts (nulls skipped) as expected stock."""
    c = counts.select(F.col("count_date").alias("as_of"), F.lower(F.trim("warehouse")).alias("location"), "box_count")
    return c.groupBy("as_of", "location").agg(F.sum("box_count").cast("long").alias("expected")).select(
        "as_of", "location", F.coalesce("expected", F.lit(0)).cast("long").alias("expected"), F.lit(None).cast("long").alias("tolerance")
    )


def create_expected_table(expected: DataFrame, path: str) -> None:
    """Store an expected-stock table partitioned by day, so a day can be replaced on its own."""
    # One file per day: a day holds one row per location, so its group is small.
    expected.select("location", "expected", "tolerance", "as_of").repartition("as_of").write.mode("overwrite").partitionBy(
        "as_of"
    ).parquet(path)


def upsert_expected(spark: SparkSession, counts: DataFrame, path: str) -> DataFrame:
    """Replace the expectations of every counted day with the day's counts; other days stay as they are.

    Only the partitions of counted days are overwritten (dynamic partition
    overwrite), so the rest of the table is never rewritten.
    """
    new = counts_to_expected(counts)
    prev = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "dynamic")
    try:
        new.select("location", "expected", "tolerance", "as_of").repartition("as_of").write.mode("overwrite").partitionBy(
            "as_of"
        ).parquet(path)
    finally:
        spark.conf.set("spark.sql.sources.partitionOverwriteMode", prev)
    return read_expected(spark, path)


def read_expected(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path).select(
        F.col("as_of").cast("date"), "location", F.col("expected").cast("long"), F.col("tolerance").cast("long")
    )
