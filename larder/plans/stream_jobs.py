"""Streaming jobs over the ledger: balances, alerts and daily sales, each run until caught up.

A job reads the ledger files under ``location`` as a stream, keeps its state and progress in a checkpoint in its
run folder, and returns the current view read from its update log, compacting the log once ``compact_after``
batches have piled up since the last base. Passing the same ``run_id`` again resumes
from the checkpoint and only processes files that arrived since.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.sources.sinks import run_folder
from larder.sources.tables import Tables, table_path
from larder.streaming import ledger as sl


def ledger_source(location: str) -> str:
    """Stream source of the stored ledger: the table's file or folder (a glob, so both forms work)."""
    return table_path(location, "inventory_ledger") + "*"


def stock_levels_stream(spark: SparkSession, location: str, run_id: str | None = None,
                        source: str | None = None, files_per_batch: int | None = 1000,
                        compact_after: int | None = 100) -> DataFrame:
    """Current stock of every product seen in the ledger stream."""
    folder = run_folder(spark, "stock_levels_stream", run_id)
    log = sl.UpdateLog(f"{folder}/balance_updates", ["product_id"])
    stream = sl.ledger_stream(spark, source or ledger_source(location), files_per_batch)
    sl.run_to_end(sl.stream_balances(stream), log, f"{folder}/checkpoint")
    log.maybe_compact(spark, sl.BALANCE, compact_after)
    return sl.balances_view(spark, log)


def stock_alerts_stream(spark: SparkSession, location: str, run_id: str | None = None,
                        source: str | None = None, files_per_batch: int | None = 1000,
                        compact_after: int | None = 100) -> DataFrame:
    """Low-stock alerts over the ledger stream; the alert change log is written per micro-batch."""
    products = Tables(spark, location).products
    folder = run_folder(spark, "stock_alerts_stream", run_id)
    balances = sl.UpdateLog(f"{folder}/balance_updates", ["product_id"])
    changes = sl.UpdateLog(f"{folder}/alert_changes", ["product_id"])
    stream = sl.ledger_stream(spark, source or ledger_source(location), files_per_batch)
    sl.run_to_end(sl.stream_balances(stream), balances, f"{folder}/checkpoint",
                  also=changes.writer(sl.alert_changes(products)))
    balances.maybe_compact(spark, sl.BALANCE, compact_after)
    changes.maybe_compact(spark, sl.ALERT, compact_after)
    return sl.current_alerts(products, sl.balances_view(spark, balances))


def daily_sales_stream(spark: SparkSession, location: str, run_id: str | None = None,
                       source: str | None = None, files_per_batch: int | None = 1000,
                       compact_after: int | None = 100) -> DataFrame:
    """Units sold per product and day from the ledger stream; late rows still count."""
    folder = run_folder(spark, "daily_sales_stream", run_id)
    log = sl.UpdateLog(f"{folder}/daily_updates", ["product_id", "day"])
    stream = sl.ledger_stream(spark, source or ledger_source(location), files_per_batch)
    sl.run_to_end(sl.stream_daily_sales(stream), log, f"{folder}/checkpoint")
    log.maybe_compact(spark, sl.DAILY, compact_after)
    return sl.daily_view(spark, log)
