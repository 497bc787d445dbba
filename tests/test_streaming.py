"""Incremental and streaming jobs equal their batch results, across restarts and re-landed files."""

import datetime as dt
import os
import tempfile
from collections import defaultdict

from pyspark.sql import functions as F

from cargoflow.functions import rules
from cargoflow.operators.ledger import daily_stock, stock_ledger
from cargoflow.operators.transfers import hourly_flow, transfer_mismatch
from cargoflow.streaming.daily_stock import refresh_daily_stock
from cargoflow.streaming.ingest import ingest_case_sheets, new_rows, read_ingested
from cargoflow.streaming.overdue import watch_overdue_transfers
from cargoflow.streaming.transfers import stream_hourly_flow, stream_reconcile

from .conftest import rows_of


def land(df, path):
    df.repartition("source_file").write.parquet(path) if "source_file" in df.columns else df.write.parquet(path)


def run_waves(spark, df, split_col, ingest):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/table", f"{base}/ckpt"
    keys = sorted(r[0] for r in df.select(split_col).distinct().collect())
    half = keys[: len(keys) // 2]
    first = df.where(F.col(split_col).isin(half))
    rest = df.where(~F.col(split_col).isin(half))
    land(first, f"{landing}/w1")
    ingest(spark, f"{landing}/*", df.schema, out, ckpt)
    land(rest, f"{landing}/w2")
    ingest(spark, f"{landing}/*", df.schema, out, ckpt)
    land(first, f"{landing}/w3")
    return ingest(spark, f"{landing}/*", df.schema, out, ckpt)


def test_case_sheet_ingest_equals_batch(spark, data_root):
    cs = spark.read.parquet(os.path.join(data_root, "sf0.001", "case_sheet.parquet"))
    got = run_waves(spark, cs, "source_file", ingest_case_sheets)
    want = stock_ledger(cs).select("case", "location", "tx_type", "qty", "ts", "source_file", "row_no")
    assert rows_of(got.select(*want.columns)) == rows_of(want)


def test_refreshed_daily_stock_equals_batch(spark, data_dir):
    sheet = spark.read.parquet(os.path.join(data_dir, "case_sheet.parquet"))
    # Small files by case, so that legs of all months come in every wave, and one wave with a single leg of an old month.
    files = sheet.withColumn("source_file", F.concat("source_file", F.lit("-"), F.pmod(F.hash("case_no"), F.lit(5)).cast("string")))
    old = sheet.where("case_no is not null and mosb is not null").orderBy("mosb", "row_no").limit(1)
    nothing = {c: F.lit(None).cast("timestamp_ntz" if sheet.schema[c].dataType.typeName() == "timestamp_ntz" else "timestamp") for c, _ in rules.WAREHOUSE_COLUMNS if c != "mosb"}
    late = old.withColumns({"source_file": F.lit("late.xlsx"), **nothing})
    waves = [files.where("source_file not like '%-1'"), files.where("source_file like '%-1' or source_file like '%-2'"), late]
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    seen = None
    for i, wave in enumerate(waves):
        wave.write.parquet(f"{base}/landing/w{i}")
        got = refresh_daily_stock(spark, f"{base}/landing/*", sheet.schema, f"{base}/table", f"{base}/checkpoint")
        seen = wave if seen is None else seen.union(wave.join(seen.select("source_file").distinct(), "source_file", "left_anti").select(seen.columns))
        want = daily_stock(stock_ledger(seen))
        assert rows_of(got) == rows_of(want)
    # The late leg rewrote its own month and no other.
    written = [[d for d in os.listdir(f"{base}/table/days/batch_id={i}") if d.startswith("month=")] for i in range(3)]
    assert len(written[2]) == 1 and len(written[0]) > 5


def stream_waves(spark, log, job):
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ckpt = f"{base}/landing", f"{base}/result", f"{base}/ckpt"
    years = sorted(r[0] for r in log.select(F.year("logged_at")).distinct().collect())
    result = None
    for y in years:
        log.where(F.year("logged_at") == y).write.parquet(f"{landing}/y{y}")
        result = job(spark, f"{landing}/*", log.schema, out, ckpt)
    return result


def test_stream_reconcile_equals_batch(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "transfer_log.parquet"))
    got = stream_waves(spark, log, stream_reconcile)
    assert rows_of(got) == rows_of(transfer_mismatch(log))


def test_stream_hourly_equals_batch(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "transfer_log.parquet"))
    got = stream_waves(spark, log, stream_hourly_flow)
    assert rows_of(got) == rows_of(hourly_flow(log))


def plain_overdue(legs, days=7):
    """Overdue moves by asking at every time at which anything changes."""
    first, until = {}, max(leg.logged_at for leg in legs)
    for leg in legs:
        key = (leg.case_no, leg.loc_from, leg.loc_to, leg.tx_type.upper().replace(" ", "_"), leg.qty, leg.ts)
        first[key] = min(first.get(key, leg.logged_at), leg.logged_at)
    moves = defaultdict(list)
    for (*move, kind, qty, _), at in first.items():
        moves[tuple(move)].append((at + dt.timedelta(days=days), qty or 0) if kind == "TRANSFER_OUT" else (at, -(qty or 0)))
    rows = set()
    for move, steps in moves.items():
        for t in sorted(at for at, _ in steps if at <= until):
            missing = sum(q for at, q in steps if at <= t)
            if missing > 0:
                rows.add((*move, t, missing, max(sum(q for _, q in steps), 0)))
                break
    return rows


def test_overdue_transfers_in_any_order(spark, data_root):
    log = spark.read.parquet(os.path.join(data_root, "sf0.001", "transfer_log.parquet"))
    want = plain_overdue(log.collect())
    base = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Newest legs first, and legs of one move apart, so that settled moves open again.
    when = F.when(F.col("log_id") % 5 == 0, 2).when(F.year("logged_at") > 2024, 0).otherwise(1)
    for wave in range(3):
        log.where(when == wave).write.parquet(f"{base}/landing/w{wave}")
        got = watch_overdue_transfers(spark, f"{base}/landing/*", log.schema, f"{base}/table", f"{base}/checkpoint")
    assert want and {tuple(r) for r in got.collect()} == want and got.count() == len(want)
    # What waits is far less than the log.
    assert spark.read.parquet(f"{base}/table/open/batch_id=2").count() < 0.1 * log.count()


def test_new_rows_of_files_seen_in_part(spark):
    # Made-up files: "new" lands once, "twice" at two paths, "grown" has one more row than is known, "same" has none.
    rows = [("new", 1, "a"), ("new", 1, "a"), ("twice", 1, "a"), ("twice", 1, "b"), ("twice", 2, "b"), ("grown", 1, "a"), ("grown", 2, "a"), ("same", 1, "a")]
    batch = spark.createDataFrame(rows, "source_file string, row_no long, _path string")
    known = spark.createDataFrame([("grown", 1), ("same", 1), ("other", 1)], "source_file string, row_no long")
    assert rows_of(new_rows(batch, known, "_path")) == [("grown", 2), ("new", 1), ("new", 1), ("twice", 1), ("twice", 2)]


def test_reading_the_table_shuffles_no_rows(spark):
    path = tempfile.mkdtemp(prefix="run-", dir="/tmp") + "/table"
    spark.createDataFrame([("a", 1, 0), ("a", 2, 1), ("b", 3, 0)], "source_file string, qty long, batch_id long").write.partitionBy("batch_id").parquet(path)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    # As with tables too large to be broadcast.
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        table = read_ingested(spark, path)
        assert "SortMergeJoin" not in table._jdf.queryExecution().executedPlan().toString()
        assert rows_of(table) == [("a", 2), ("b", 3)]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
