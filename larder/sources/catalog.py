"""Keeping a store's tables in the session's catalog, laid out so that lines and their documents meet without a shuffle."""

from __future__ import annotations

from pyspark.sql import SparkSession

from larder.schemas import TABLES
from larder.sources.tables import CATALOG_PREFIX, read_table

#: Documents and their lines are dealt into the same buckets by the document's id.
DOCUMENT_IDS = {"sale_headers": "sale_id", "sale_items": "sale_id", "purchases": "purchase_id", "purchase_items": "purchase_id"}


def save_to_catalog(spark: SparkSession, location: str, database: str, buckets: int) -> str:
    """Save all tables at ``location`` into catalog ``database`` and return the location to read them from.

    Choose ``buckets`` so that one holds a few hundred megabytes of lines. Tables that are there already are not written over.
    """
    for name in TABLES:
        table = read_table(spark, location, name)
        if name in DOCUMENT_IDS:
            key = DOCUMENT_IDS[name]
            table.repartition(buckets, key).write.bucketBy(buckets, key).sortBy(key).saveAsTable(f"{database}.{name}")
        else:
            table.write.saveAsTable(f"{database}.{name}")
    return CATALOG_PREFIX + database
