"""Daily stock kept up to date as case-sheet files arrive, without a rebuild.

Balances have two levels.  ``days`` holds the movements of every location and
day, one partition per month; ``months`` holds what each month changed in all.
Stock at the start of a day is the sum of the months before and of the days
before within its month.  So a leg of any date rewrites the month that it falls
into, and shifts the stock after it through one number.

Each batch writes folders of its own: the names of its files, and the months
that it changed, whole.  A month is read from the last batch that wrote it, and
a batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoflow.operators.ledger import daily_movements, stock_ledger
from cargoflow.operators.months import month_of

DAYS = "location string, day date, in_qty long, out_qty long, month date, batch_id long"
MONTHS = "location string, change long, month date, batch_id long"
FILES = "source_file string, batch_id long"


def _stored(spark: SparkSession, table_dir: str, part: str, columns: str, before: int) -> DataFrame:
    """What batches before ``before`` wrote; of each month only the last version."""
    rows = spark.read.schema(columns).parquet(f"{table_dir}/{part}").where(F.col("batch_id") < before)
    if part == "files":
        return rows
    # Folder names alone tell the versions.
    versions = spark.read.schema(MONTHS).parquet(f"{table_dir}/months").where(F.col("batch_id") < before)
    last = versions.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    return rows.join(last, ["month", "batch_id"])


def add_files(batch: DataFrame, batch_id: int, table_dir: str) -> None:
    """Add the files of ``batch`` (case-sheet rows with ``_path``) that no earlier batch has added."""
    spark = batch.sparkSession
    known = _stored(spark, table_dir, "files", FILES, batch_id).select("source_file")
    first = batch.groupBy("source_file", "row_no").agg(F.min("_path").alias("_first"))
    once = batch.join(first, ["source_file", "row_no"]).where(F.col("_path") == F.col("_first")).drop("_first", "_path")
    fresh = once.join(known, "source_file", "left_anti")
    own = f"{table_dir}/new_days/batch_id={batch_id}"
    daily_movements(stock_ledger(fresh)).withColumn("month", month_of("day")).write.mode("overwrite").parquet(own)
    added = spark.read.schema("location string, day date, in_qty long, out_qty long, month date").parquet(own)

    # As many values as there are calendar months; as literals they prune the partitions that are read.
    touched = [r.month for r in added.select("month").distinct().collect()]
    old = _stored(spark, table_dir, "days", DAYS, batch_id).where(F.col("month").isin(touched)).select(added.columns)
    totals = (F.sum(c).alias(c) for c in ("in_qty", "out_qty"))
    days = old.union(added).groupBy("location", "day", "month").agg(*totals)
    days.write.mode("overwrite").partitionBy("month").parquet(f"{table_dir}/days/batch_id={batch_id}")
    written = spark.read.schema(DAYS).parquet(f"{table_dir}/days").where(F.col("batch_id") == batch_id)
    changes = written.groupBy("location", "month").agg(F.sum(F.col("in_qty") - F.col("out_qty")).alias("change"))
    changes.write.mode("overwrite").partitionBy("month").parquet(f"{table_dir}/months/batch_id={batch_id}")
    # Last, so a batch that fails on the way hasn't added its files.
    fresh.select("source_file").distinct().write.mode("overwrite").parquet(f"{table_dir}/files/batch_id={batch_id}")


def read_daily_stock(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored daily stock, with the columns of ``daily_stock``.

    Windows order the days of one month and the months of one location, never
    all days of a location.
    """
    newest = 1 << 62
    earlier = Window.partitionBy("location").orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
    months = _stored(spark, table_dir, "months", MONTHS, newest).select("location", "month", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("start"))
    within = Window.partitionBy("location", "month").orderBy("day").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    change = F.col("in_qty") - F.col("out_qty")
    days = _stored(spark, table_dir, "days", DAYS, newest).withColumn("run", F.sum(change).over(within)).join(months, ["location", "month"])
    closing = F.col("start") + F.col("run")
    return days.select("location", "day", (closing - change).alias("opening"), "in_qty", "out_qty", closing.alias("closing"))


def refresh_daily_stock(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str) -> DataFrame:
    """Add every file not yet seen under ``landing_dir`` to the stored daily stock, and return that.

    Files must be complete.  A file counts once, also if it lands again under
    another path or the job restarts; the order of files doesn't matter.
    """
    for part, columns in (("files", FILES), ("days", DAYS), ("months", MONTHS)):
        # Empty first parts, so that the folders can be read before the first batch has written to them.
        keys = [c for c in ("batch_id", "month") if c in columns]
        spark.createDataFrame([], columns).drop(*keys).write.mode("ignore").parquet(f"{table_dir}/{part}/batch_id=-1" + "/month=1900-01-01" * (len(keys) > 1))
    stream = spark.readStream.schema(schema).parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("_path"))
    query = (
        stream.writeStream.foreachBatch(lambda batch, batch_id: add_files(batch, batch_id, table_dir))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return read_daily_stock(spark, table_dir)
