"""Moving sales and purchase orders between stores as CSV files."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from larder.operators.documents import documents_with_lines
from larder.sources.exchange import read_csv_table, write_csv_table
from larder.sources.sinks import run_folder
from larder.sources.store import Changes, Store
from larder.sources.tables import Tables

DOCUMENT_TABLES = ("sale_headers", "sale_items", "purchases", "purchase_items")


def export_documents(spark: SparkSession, location: str, folder: str) -> None:
    """Write all sales, purchase orders and their lines as CSV files, one subfolder of ``folder`` for each table."""
    t = Tables(spark, location)
    for name in DOCUMENT_TABLES:
        write_csv_table(t.read(name), f"{folder}/{name}")


def load_documents(store: Store, folder: str, run_id: str) -> None:
    """Append the sales, orders and lines in the CSV files of ``folder`` to ``store``, all together and once for a ``run_id``."""
    store.apply(run_id, lambda t: Changes(append={name: read_csv_table(store.spark, f"{folder}/{name}", name) for name in DOCUMENT_TABLES}))


def csv_exchange(spark: SparkSession, location: str) -> DataFrame:
    """Download all sales and orders as CSV files, upload them into an empty store, and list the documents with their lines from there."""
    folder = run_folder(spark, "csv_exchange")
    export_documents(spark, location, f"{folder}/files")
    store = Store(spark, f"{folder}/store")
    load_documents(store, f"{folder}/files", uuid.uuid4().hex)
    t = store.tables()
    return documents_with_lines(t.sales, t.sale_items, t.purchases, t.purchase_items)
