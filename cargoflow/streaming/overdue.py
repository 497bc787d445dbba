"""Watch over transfers: moves whose cargo wasn't logged as arrived some days after its departure was logged.

What a move owes changes only with its legs and, some days later, when its
departures fall due.  So a move is open while a departure isn't due yet, and
settled from then on.  Each batch works on the moves of its own legs and on the
open ones; their number follows the last days of the log, not its length.  All
legs are kept in a written table, dealt into buckets by case, from which late
legs load the settled moves that they reopen.

Each batch writes folders of its own and reads those before it, so a batch
replayed after a failure replaces its own output.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoflow.operators.transfers import LEG_KEY, distinct_legs

BUCKETS = 64


def owed_over_time(legs: DataFrame, days: int) -> DataFrame:
    """``at, missing`` per move: departed quantity that is due, less arrived quantity, at each time it changes."""
    q = F.coalesce("qty", F.lit(0)).cast("long")
    due = F.col("type") == "TRANSFER_OUT"
    steps = distinct_legs(legs).where(F.col("type").isin("TRANSFER_OUT", "TRANSFER_IN")).select(
        *LEG_KEY, F.when(due, F.expr(f"logged_at + INTERVAL {days} DAYS")).otherwise(F.col("logged_at")).alias("at"), F.when(due, q).otherwise(-q).alias("change")
    )
    so_far = Window.partitionBy(*LEG_KEY).orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return steps.groupBy(*LEG_KEY, "at").agg(F.sum("change").alias("change")).withColumn("missing", F.sum("change").over(so_far))


def overdue_transfers(legs: DataFrame, until, days: int = 7) -> DataFrame:
    """Per move: since when cargo was first overdue up to ``until``, how much then, and how much is open by all its legs.

    Moves that never were have a null ``overdue_since``.  ``pending`` tells
    whether a departure falls due after ``until``.
    """
    late = (F.col("missing") > 0) & (F.col("at") <= F.lit(until))
    first = F.min(F.when(late, F.struct("at", "missing")))
    moves = owed_over_time(legs, days).groupBy(*LEG_KEY).agg(first.alias("first"), F.sum("change").alias("open"), (F.max("at") > F.lit(until)).alias("pending"))
    return moves.select(
        *LEG_KEY, F.col("first.at").alias("overdue_since"), F.col("first.missing").alias("missing_qty"), F.greatest("open", F.lit(0)).cast("long").alias("open_qty"), "pending"
    )


def watch_batch(batch: DataFrame, batch_id: int, table_dir: str, schema: StructType, days: int) -> None:
    """Add the legs of one batch and bring the moves that they or the passing time change up to date."""
    spark = batch.sparkSession
    columns = schema.toDDL()
    before = lambda part, extra="": spark.read.schema(f"{columns}, {extra}batch_id long").parquet(f"{table_dir}/{part}").where(F.col("batch_id") < batch_id)
    own = f"{table_dir}/legs/batch_id={batch_id}"
    batch.withColumn("bucket", F.pmod(F.hash("case_no"), F.lit(BUCKETS))).write.mode("overwrite").partitionBy("bucket").parquet(own)
    new = spark.read.schema(f"{columns}, bucket int").parquet(own)

    touched = [r.bucket for r in new.select("bucket").distinct().collect()]
    moves = new.select(*LEG_KEY).distinct()
    earlier = before("legs", "bucket int, ").where(F.col("bucket").isin(touched)).join(moves, LEG_KEY, "left_semi")
    waiting = before("open").where(F.col("batch_id") == batch_id - 1)
    # A leg that comes from both tables counts once, like any leg sent twice.
    legs = new.select(schema.names).union(earlier.select(schema.names)).union(waiting.select(schema.names))
    until = max(filter(None, (new.agg(F.max("logged_at")).first()[0], before("open").agg(F.max("logged_at")).first()[0], before("latest").agg(F.max("logged_at")).first()[0])), default=None)
    new.select(schema.names).where(F.col("logged_at") == F.lit(until)).limit(1).write.mode("overwrite").parquet(f"{table_dir}/latest/batch_id={batch_id}")

    result = f"{table_dir}/moves/batch_id={batch_id}"
    overdue_transfers(legs, until, days).write.mode("overwrite").parquet(result)
    pending = spark.read.parquet(result).where("pending").select(*LEG_KEY)
    legs.join(pending, LEG_KEY, "left_semi").write.mode("overwrite").parquet(f"{table_dir}/open/batch_id={batch_id}")


def watch_overdue_transfers(
    spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str, days: int = 7
) -> DataFrame:
    """Process every log file not yet seen under ``landing_dir``; returns all moves that were overdue at some time.

    The result is that of ``overdue_transfers`` over the whole log, in whatever
    order its legs arrive; a restart goes on where the job stopped.
    """
    for part in ("legs", "open", "latest"):
        # Empty first parts, so that the folders can be read before the first batch has written to them.
        spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{table_dir}/{part}/batch_id=-1" + "/bucket=0" * (part == "legs"))
    query = (
        spark.readStream.schema(schema).parquet(landing_dir)
        .writeStream.foreachBatch(partial(watch_batch, table_dir=table_dir, schema=schema, days=days))
        .option("checkpointLocation", checkpoint_dir).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    found = ["overdue_since", "missing_qty", "open_qty"]
    last = spark.read.parquet(f"{table_dir}/moves").groupBy(*LEG_KEY).agg(F.max_by(F.struct(*found), "batch_id").alias("last"))
    return last.select(*LEG_KEY, "last.*").where("overdue_since is not null")
