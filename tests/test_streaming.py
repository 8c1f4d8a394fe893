import tempfile
import uuid

import pytest
from pyspark.sql import functions as F

from larder.plans import stream_jobs as jobs
from larder.streaming import ledger as sl
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("job,sql", [
    (jobs.stock_levels_stream, sl.STOCK_LEVELS_STREAM_SQL),
    (jobs.stock_alerts_stream, sl.STOCK_ALERTS_STREAM_SQL),
    (jobs.daily_sales_stream, sl.DAILY_SALES_STREAM_SQL),
], ids=["stock_levels_stream", "stock_alerts_stream", "daily_sales_stream"])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_final_state_matches_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_matches(job(spark, location), duck(location), sql)


def _split_ledger(spark, location, parts):
    """Write the stored ledger as ``parts`` files in posting order, for a multi-batch stream."""
    folder = tempfile.mkdtemp(prefix="ledger-parts-")
    ledger = spark.read.parquet(f"{location}/inventory_ledger.parquet").withColumn(
        "_pos", F.monotonically_increasing_id())
    bounds = ledger.agg(F.min("_pos"), F.max("_pos")).first()
    width = (bounds[1] - bounds[0]) // parts + 1
    for i in range(parts):
        lo = bounds[0] + i * width
        part = ledger.filter((F.col("_pos") >= lo) & (F.col("_pos") < lo + width)).drop("_pos")
        part.coalesce(1).write.parquet(f"{folder}/part-{i:03d}")
    return folder


def test_restart_neither_loses_nor_double_counts(spark, sf001):
    folder = _split_ledger(spark, sf001, 4)
    run_id = f"restart-{uuid.uuid4().hex}"
    # First run sees only the first two files; the rest arrive later.
    first = jobs.stock_levels_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-00[01]", files_per_batch=1)
    assert first.count() > 0
    final = jobs.daily_sales_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-*")
    assert final.count() > 0
    again = jobs.stock_levels_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-00[0-3]")
    assert_matches(again, duck(sf001), sl.STOCK_LEVELS_STREAM_SQL)
    rerun = jobs.stock_levels_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-00[0-3]")
    assert_matches(rerun, duck(sf001), sl.STOCK_LEVELS_STREAM_SQL)


def test_alert_changes_clear_when_stock_rises(spark, sf001):
    folder = _split_ledger(spark, sf001, 3)
    run_id = f"alerts-{uuid.uuid4().hex}"
    jobs.stock_alerts_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-*", files_per_batch=1)
    from larder.sources.sinks import run_folder
    log = sl.UpdateLog(f"{run_folder(spark, 'stock_alerts_stream', run_id)}/alert_changes", ["product_id"])
    latest = sl.alert_log_view(spark, log)
    batches = spark.read.parquet(log.path).select("batch_id").distinct().count()
    assert batches == 3
    cleared = latest.filter(~F.col("in_alert")).count()
    alerted = latest.filter(F.col("in_alert")).select("product_id")
    final = jobs.stock_alerts_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-*").select("product_id")
    assert cleared > 0 and alerted.subtract(final).count() == 0


def test_compaction_keeps_the_view(spark, sf001):
    from larder.sources.sinks import run_folder
    folder = _split_ledger(spark, sf001, 4)
    run_id = f"compact-{uuid.uuid4().hex}"
    jobs.stock_levels_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-00[01]", files_per_batch=1)
    log = sl.UpdateLog(f"{run_folder(spark, 'stock_levels_stream', run_id)}/balance_updates", ["product_id"])
    assert log.compact(spark, sl.BALANCE) == 1
    final = jobs.stock_levels_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-00[0-3]", files_per_batch=1)
    assert_matches(final, duck(sf001), sl.STOCK_LEVELS_STREAM_SQL)
    assert log.compact(spark, sl.BALANCE) == 3
    assert_matches(sl.balances_view(spark, log), duck(sf001), sl.STOCK_LEVELS_STREAM_SQL)


def test_jobs_compact_after_enough_batches(spark, sf001):
    from larder.sources.sinks import run_folder
    folder = _split_ledger(spark, sf001, 3)
    run_id = f"auto-{uuid.uuid4().hex}"
    out = jobs.daily_sales_stream(spark, sf001, run_id=run_id, source=f"{folder}/part-*", files_per_batch=1,
                                  compact_after=2)
    log = sl.UpdateLog(f"{run_folder(spark, 'daily_sales_stream', run_id)}/daily_updates", ["product_id", "day"])
    assert log._latest_base(spark) == 2
    assert_matches(out, duck(sf001), sl.DAILY_SALES_STREAM_SQL)
