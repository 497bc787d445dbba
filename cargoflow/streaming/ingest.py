"""Incremental ingest: new files are added to a table that equals a batch load of all files.

The file source records every file it has read in the stream checkpoint, so a
restart continues where it stopped.  Each micro-batch first stores its new rows
in the table's hidden ``_rows`` folder.  A row is known by ``source_file`` and
``row_no``: rows that another batch has stored are skipped, and of copies of a
file that land together, the first path counts.  Then the batch builds the
result anew for the source files that it touched, from all their rows, because
quantities are filled and legs compared within a file.  Readers take each
source file from the last batch that built it.

Both folders hold one sub-folder per batch and are overwritten by it, so a
batch replayed after a failure replaces its own output.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cargoflow.operators.ledger import stock_ledger
from cargoflow.sources.invoices import invoice_load

INVOICE_COLUMNS = (
    "source_file", "row_no", "shipment_no", "category", "operation_month", "billing_month", "amount", "total_cost",
    "transaction_type",
)


ROWS = "_rows"
KEYS = ["source_file", "row_no"]


def new_rows(batch: DataFrame, known: DataFrame, path_col: str) -> DataFrame:
    """Rows of ``batch`` whose key is not in ``known``, each key from one landed file; without ``path_col``.

    Source files that landed once and are not in ``known`` are new as a whole.
    Of the others, keys are compared first, and whole rows are shuffled only
    for source files with new keys.  Lists of source files are broadcast.
    """
    landed = batch.groupBy("source_file").agg((F.min(path_col) != F.max(path_col)).alias("_twice"))
    met = known.select("source_file", F.lit(True).alias("_met")).distinct()
    files = landed.join(met, "source_file", "left").select("source_file", (F.col("_twice") | F.col("_met").isNotNull()).alias("_compare"))
    among = lambda rows, some: rows.join(F.broadcast(some.select("source_file")), "source_file", "left_semi")
    whole = among(batch.where(F.col("row_no").isNotNull()), files.where(~F.col("_compare")))
    compared = among(batch, files.where("_compare"))
    fresh = compared.groupBy(*KEYS).agg(F.min(path_col).alias(path_col)).join(known.select(*KEYS).distinct(), KEYS, "left_anti")
    parts = among(compared, fresh.select("source_file").distinct()).join(fresh, [*KEYS, path_col])
    return whole.unionByName(parts).drop(path_col)


def run_ingest(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType,
    table_dir: str,
    checkpoint_dir: str,
    transform: Callable[[DataFrame], DataFrame],
    max_files_per_trigger: int | None = None,
) -> None:
    """Process every file not yet seen under ``landing_dir`` and stop (``availableNow``)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.parquet(landing_dir).select("*", F.col("_metadata.file_path").alias("_path"))
    rows_dir = f"{table_dir}/{ROWS}"
    # An empty first part, so that the folder can be read before the first batch has written to it.
    spark.createDataFrame([], schema).write.mode("ignore").parquet(f"{rows_dir}/batch_id=-1")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        stored = batch.sparkSession.read.schema(f"{schema.toDDL()}, batch_id long")
        own = f"{rows_dir}/batch_id={batch_id}"
        new_rows(batch, stored.parquet(rows_dir).where(F.col("batch_id") != batch_id), "_path").write.mode("overwrite").parquet(own)
        touched = stored.parquet(own).select("source_file").distinct()
        whole = stored.parquet(rows_dir).drop("batch_id").join(F.broadcast(touched), "source_file", "left_semi")
        transform(whole).write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")

    q = (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()


def case_sheet_ledger_rows(batch: DataFrame) -> DataFrame:
    """Ledger legs of whole case-sheet files (quantity fill and de-duplication are per file)."""
    return stock_ledger(batch).select("case", "location", "tx_type", "qty", "ts", "source_file", "row_no")


def typed_invoice_rows(batch: DataFrame) -> DataFrame:
    return invoice_load(batch).select(*INVOICE_COLUMNS)


def read_ingested(spark: SparkSession, table_dir: str) -> DataFrame:
    """The table as it stands: every source file as its last batch built it."""
    built = spark.read.parquet(table_dir)
    last = built.groupBy("source_file").agg(F.max("batch_id").alias("batch_id"))
    return built.join(F.broadcast(last), ["source_file", "batch_id"]).drop("batch_id")


def ingest_case_sheets(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    run_ingest(spark, landing_dir, schema, table_dir, checkpoint_dir, case_sheet_ledger_rows, **kw)
    return read_ingested(spark, table_dir)


def ingest_invoices(spark: SparkSession, landing_dir: str, schema: StructType, table_dir: str, checkpoint_dir: str, **kw) -> DataFrame:
    run_ingest(spark, landing_dir, schema, table_dir, checkpoint_dir, typed_invoice_rows, **kw)
    return read_ingested(spark, table_dir)
