"""Streaming views of the transfer log: hourly flow and leg reconciliation.

Both read the log's files as a stream, keep their aggregation state in the
checkpoint (so a restart resumes it) and apply late legs whenever they
arrive: there is no watermark, because one back-dated leg changes an old
result.  Triggers run in update mode: each one appends only the groups it
changed, with their new totals, under its own batch number, so a trigger's
cost follows the arriving files rather than everything seen so far.  The
current result is the latest change of every group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoflow.operators.transfers import LEG_KEY, hourly_flow, leg_type

HOURLY_KEY = ["location", "hour"]


def _run_updates(agg: DataFrame, changes_dir: str, checkpoint_dir: str) -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A retried batch rewrites only its own folder, so replays never double-count.
        batch.write.mode("overwrite").parquet(f"{changes_dir}/batch_id={batch_id}")

    q = (
        agg.writeStream.outputMode("update").foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    q.awaitTermination()


def current_totals(spark: SparkSession, changes_dir: str, keys: list[str]) -> DataFrame:
    """The latest change of every group (its running totals), from the appended change files."""
    ch = spark.read.parquet(changes_dir)
    values = [c for c in ch.columns if c not in (*keys, "batch_id")]
    latest = ch.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_l"))
    return latest.select(*keys, *[F.col("_l")[v].alias(v) for v in values])


def stream_hourly_flow(spark: SparkSession, landing_dir: str, schema: StructType, result_dir: str, checkpoint_dir: str) -> DataFrame:
    """Leg count and quantity per warehouse and hour, maintained over arriving log files."""
    legs = spark.readStream.schema(schema).parquet(landing_dir)
    _run_updates(hourly_flow(legs), result_dir, checkpoint_dir)
    return current_totals(spark, result_dir, HOURLY_KEY)


def stream_reconcile(spark: SparkSession, landing_dir: str, schema: StructType, result_dir: str, checkpoint_dir: str) -> DataFrame:
    """Moves whose leaving and arriving quantities differ, maintained over arriving log files.

    Resent legs are removed by streaming de-duplication on every column but
    log_id and logged_at; the de-duplication state is partitioned by that key
    across the state store.
    """
    legs = spark.readStream.schema(schema).parquet(landing_dir).withColumn("type", leg_type())
    distinct = legs.dropDuplicates([*LEG_KEY, "type", "qty", "ts"])
    q = F.coalesce(F.col("qty"), F.lit(0))
    agg = distinct.groupBy(*LEG_KEY).agg(
        F.sum(F.when(F.col("type") == "TRANSFER_OUT", q).otherwise(0)).cast("long").alias("out_qty"),
        F.sum(F.when(F.col("type") == "TRANSFER_IN", q).otherwise(0)).cast("long").alias("in_qty"),
    )
    _run_updates(agg, result_dir, checkpoint_dir)
    cur = current_totals(spark, result_dir, LEG_KEY)
    return cur.where(F.col("out_qty") != F.col("in_qty")).select(
        *LEG_KEY, "out_qty", "in_qty", (F.col("in_qty") - F.col("out_qty")).alias("diff")
    )
