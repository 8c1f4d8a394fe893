"""Catalog and vendor upkeep jobs.

On a writable store (``store:<folder>``) a job changes the tables; tables at any other location are left as they are, and the job changes a copy
in its run folder. The refused input rows are kept with the run. Repeating a run with the same ``run_id`` changes nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.operators import maintenance
from larder.operators.joins import join_small
from larder.sources.sinks import publish, run_folder
from larder.sources.store import KEYS, Changes, writable
from larder.sources.tables import Tables
from larder.sources.uploads import numbered_rows, read_product_csv, upload_previews, upload_rows


def import_report(batch: maintenance.Batch) -> DataFrame:
    """One row: rows read, added and skipped (added + skipped = read)."""
    added = batch.rows.agg(F.count(F.lit(1)).alias("added"))
    skipped = batch.rejects.agg(F.count(F.lit(1)).alias("skipped"))
    return added.crossJoin(skipped).withColumn("rows_read", F.col("added") + F.col("skipped"))


def _change(spark: SparkSession, location: str, job: str, run_id: str | None, table: str, work: Callable[[Tables], maintenance.Batch],
            edits: bool = False) -> maintenance.Batch:
    """Add the new rows of a batch to ``table``, or with ``edits`` put changed rows in the place of the old ones, once for a ``run_id``."""
    def changes(t: Tables) -> Changes:
        batch = work(t)
        new = publish(batch.changed, run_folder(spark, f"{job}-steps"), "changed")
        return Changes(remove={table: new} if edits else {}, append={table: new}, results={"accepted": batch.rows, "rejected": batch.rejects})

    store = writable(spark, location, job, run_id)
    done = store.apply(run_id or uuid.uuid4().hex, changes)
    return maintenance.Batch(done["accepted"], done["rejected"], store.tables().read(table), done[table])


def import_products_run(spark: SparkSession, location: str, run_id: str | None = None) -> maintenance.Batch:
    return _change(spark, location, "import_products", run_id, "products",
                   lambda t: maintenance.import_products(t.products, upload_rows(t.product_uploads)))


def import_products(spark: SparkSession, location: str) -> DataFrame:
    """Import catalog upload rows as new active products; returns the added rows."""
    return import_products_run(spark, location).rows


def import_product_files_run(spark: SparkSession, location: str, files: str | list[str], run_id: str | None = None) -> dict[str, DataFrame]:
    """Import catalog CSV files, in the order of their names, into the product table, once for a ``run_id``.

    Returns ``outcomes``, one row per file row (upload_file, row_number, sku, added, reason when skipped); ``report``, the rows read, added and
    skipped of each file; ``previews``, the first three rows of each file; and ``products``, the catalog rows that were added. The rules are
    those of :func:`larder.operators.maintenance.import_products`: a product that an earlier row or file added counts as known.
    """
    def work(t: Tables) -> Changes:
        folder = run_folder(spark, "import_product_files-steps")
        uploads = publish(numbered_rows(read_product_csv(spark, files)), folder, "uploads")
        batch = maintenance.import_products(t.products, uploads)
        skipped = publish(batch.rejects, folder, "skipped").select("row_id", "reason")
        outcomes = publish(uploads.join(skipped, "row_id", "left").select(
            "row_id", "upload_file", "row_number", "sku", F.col("reason").isNull().alias("added"), "reason"), folder, "outcomes")
        report = outcomes.groupBy("upload_file").agg(F.count(F.lit(1)).alias("rows_read"), F.count_if("added").alias("added"),
                                                     F.count_if(~F.col("added")).alias("skipped"))
        return Changes(append={"products": maintenance.with_new_ids(batch.rows, t.products)},
                       results={"outcomes": outcomes.drop("row_id"), "report": report, "previews": upload_previews(uploads)})

    return writable(spark, location, "import_product_files", run_id).apply(run_id or uuid.uuid4().hex, work)


def import_product_files(spark: SparkSession, location: str, files: str | list[str], run_id: str | None = None) -> DataFrame:
    """Import catalog CSV files and tell for every file row whether it became a product."""
    return import_product_files_run(spark, location, files, run_id)["outcomes"].select("upload_file", "row_number", "sku", "added")


def add_products(spark: SparkSession, location: str, entries: DataFrame, run_id: str | None = None) -> DataFrame:
    """Add a batch of typed product entries (row_id, sku, name, category, unit, price, reorder_pt as typed) with the
    entry form's checks and defaults; writes the new catalog and the refused entries, returns the accepted rows."""
    return _change(spark, location, "add_products", run_id, "products", lambda t: maintenance.add_products(t.products, entries)).rows


def update_products(spark: SparkSession, location: str, changes: DataFrame, run_id: str | None = None) -> DataFrame:
    """Apply a batch of product edits keyed by SKU (same columns as entries); writes and returns the new catalog."""
    return _change(spark, location, "update_products", run_id, "products", lambda t: maintenance.update_products(t.products, changes), edits=True).table


def set_products_active(spark: SparkSession, location: str, ids: DataFrame, active: bool,
                        run_id: str | None = None) -> DataFrame:
    """Set the active flag of the listed products (a DataFrame of product_id); writes and returns the new catalog.
    History is untouched. ``larder.operators.maintenance.never_moved`` lists products that never moved."""
    def work(t: Tables) -> Changes:
        listed = publish(t.products.filter(F.col("is_active") != active).join(ids.select("product_id").distinct(), "product_id", "left_semi"),
                         run_folder(spark, "set_products_active-steps"), "listed")
        return Changes(remove={"products": listed}, append={"products": maintenance.set_products_active(listed, listed, active)})

    store = writable(spark, location, "set_products_active", run_id)
    store.apply(run_id or uuid.uuid4().hex, work)
    return store.tables().products


DELETABLE = ("reorder_suggestions", "forecasts", "inventory_ledger", "sale_items", "purchase_items", "products")


def delete_products(spark: SparkSession, location: str, ids: DataFrame, run_id: str | None = None) -> DataFrame:
    """Hard-delete the listed products (a DataFrame of product_id) and every row that refers to them from six
    tables; sale and order headers stay. Writes the six tables and returns per-table row counts."""
    def work(t: Tables) -> Changes:
        gone = publish(ids.select("product_id").distinct(), run_folder(spark, "delete_products-steps"), "deleted_ids")
        removed = [join_small(t.read(name), gone, "product_id", "left_semi") for name in DELETABLE]
        counts = [t.read(name).agg(F.count(F.lit(1)).alias("rows_before")).crossJoin(rows.agg(F.count(F.lit(1)).alias("rows_removed"))).select(
            F.lit(name).alias("table_name"), "rows_before", "rows_removed", (F.col("rows_before") - F.col("rows_removed")).alias("rows_after"))
            for name, rows in zip(DELETABLE, removed)]
        by_key = {name: gone for name in DELETABLE if KEYS.get(name) == "product_id"}
        return Changes(remove=by_key, replace={name: maintenance.without_products(t.read(name), gone) for name in DELETABLE if name not in by_key},
                       results={"counts": reduce(DataFrame.unionByName, counts)})

    return writable(spark, location, "delete_products", run_id).apply(run_id or uuid.uuid4().hex, work)["counts"]


def add_vendors(spark: SparkSession, location: str, entries: DataFrame, run_id: str | None = None) -> DataFrame:
    """Add a batch of vendors (source_vendor_id, name, contact, address, lead_time_days) with the form's checks and
    no duplicate check; writes the new vendor table and the refused rows, returns the accepted rows."""
    return _change(spark, location, "add_vendors", run_id, "vendor_master", lambda t: maintenance.add_vendors(t.vendors, entries)).rows
