"""Column profiles of arriving files, kept as mergeable sketches.

Each new file is profiled alone and its counts and sketches are stored.  The
profile of all files merges what is stored, so old rows are never read again
and the order in which files arrive doesn't matter.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructType

# Accuracy of the sketches: distinct counts err by 3.2 % at most in 95 of 100 cases, ranks by 0.4 % in 99.
DISTINCT_LG_K = 12
QUANTILE_K = 800
STORED = "source_file string, column string, rows long, nulls long, min double, max double, values binary, ranks binary"


def file_sketches(rows: DataFrame) -> DataFrame:
    """One row per source file and column of ``rows``: counts, range and sketches, from a single aggregation."""
    aggs, profiles = [F.count(F.lit(1)).alias("_rows")], []
    for i, f in enumerate(rows.schema.fields):
        c, number = F.col(f.name), isinstance(f.dataType, NumericType)
        c = c.cast("double") + F.lit(0.0) if number else c  # one zero instead of two
        # Hashes instead of values, because the sketch leaves out empty texts.
        aggs += [F.count(c).alias(f"_n{i}"), F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), DISTINCT_LG_K).alias(f"_values{i}")]
        if number:
            aggs += [F.min(c).alias(f"_min{i}"), F.max(c).alias(f"_max{i}"), F.kll_sketch_agg_double(c, QUANTILE_K).alias(f"_ranks{i}")]
        of = lambda name, kind: (F.col(f"_{name}{i}") if number else F.lit(None)).cast(kind).alias(name)
        profiles.append(F.struct(
            F.lit(f.name).alias("column"), F.col("_rows").alias("rows"), (F.col("_rows") - F.col(f"_n{i}")).alias("nulls"),
            of("min", "double"), of("max", "double"), F.col(f"_values{i}").alias("values"), of("ranks", "binary"),
        ))
    return rows.groupBy("source_file").agg(*aggs).select("source_file", F.inline(F.array(*profiles)))


def _readable(sketches: DataFrame) -> DataFrame:
    """Profiles with distinct counts and quartiles read off their sketches."""

    def quartile(rank: float) -> Column:
        return F.when(F.kll_sketch_get_n_double("ranks") > 0, F.kll_sketch_get_quantile_double("ranks", F.lit(rank)))

    return sketches.select(
        "source_file", "column", "rows", "nulls", F.hll_sketch_estimate("values").alias("distinct"), "min", "max",
        quartile(0.25).alias("p25"), quartile(0.5).alias("p50"), quartile(0.75).alias("p75"),
    )


def merged_profiles(stored: DataFrame) -> DataFrame:
    """Every file's profile, and that of all files together with a null ``source_file``."""
    total = stored.groupBy("column").agg(
        F.sum("rows").alias("rows"), F.sum("nulls").alias("nulls"), F.min("min").alias("min"), F.max("max").alias("max"),
        F.hll_union_agg("values").alias("values"), F.kll_merge_agg_double("ranks").alias("ranks"),
    )
    return _readable(stored).unionByName(_readable(total.withColumn("source_file", F.lit(None).cast("string"))))


def profile_new_files(spark: SparkSession, landing_dir: str, schema: StructType, profiles_dir: str, checkpoint_dir: str) -> DataFrame:
    """Profile the source files that are new in ``landing_dir`` and return the profiles of all so far.

    A source file arrives whole.  If it lands again later, its stored profile
    stands.  Each trigger writes a folder of its own, which a retry overwrites.
    """
    known = lambda: spark.read.schema(f"{STORED}, batch_id long").parquet(profiles_dir)
    spark.createDataFrame([], STORED).write.mode("ignore").parquet(f"{profiles_dir}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        before = known().where(F.col("batch_id") < batch_id).select("source_file").distinct()
        file_sketches(batch.join(before, "source_file", "left_anti").select(*batch.columns)).write.mode("overwrite").parquet(f"{profiles_dir}/batch_id={batch_id}")

    rows = spark.readStream.schema(schema).parquet(landing_dir)
    rows.writeStream.foreachBatch(write_batch).option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start().awaitTermination()
    return merged_profiles(known().drop("batch_id"))
