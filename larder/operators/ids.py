"""Allocating new surrogate ids for appended rows.

New sales, orders, products and vendors need ids above the table's current maximum, and those ids must not change
if Spark recomputes a lost partition (``monotonically_increasing_id`` can). Rows are numbered by a key that is unique
in the batch: rows are spread over buckets, numbered inside each bucket by the key, and each bucket is offset by the
sizes of the buckets before it. The offsets table has one row per bucket, so broadcasting it is bounded by the number
of buckets, not by the data.

Buckets are a hash of the key (one shuffle) unless ``ordered`` is asked for; then they are key ranges, so that ids
follow the key order (for example row numbers that must follow file order).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.sources.sinks import publish, run_folder


def _buckets(df: DataFrame) -> int:
    spark = df.sparkSession
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def allocate_ids(df: DataFrame, order_by: list[str], id_col: str, after: DataFrame | int = 0,
                 ordered: bool = False) -> DataFrame:
    """Add ``id_col`` numbering ``df`` as after+1, after+2, ... by the unique key ``order_by``.

    ``after`` is usually the current maximum id of the target table, given as the one-row DataFrame of
    :func:`max_id`, or an int. With ``ordered`` the ids follow the key order across the whole batch; otherwise
    only within a bucket.
    """
    n = _buckets(df)
    if ordered:
        # Ranges come from a sample and may differ each time they are worked out, so the buckets are written once.
        bucketed = publish(df.repartitionByRange(n, *order_by).withColumn("_bucket", F.spark_partition_id()),
                           run_folder(df.sparkSession, "ordered_ids"), "buckets")
    else:
        bucketed = df.withColumn("_bucket", F.pmod(F.xxhash64(*order_by), F.lit(n)).cast("int"))
    numbered = bucketed.withColumn("_rn", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order_by)))
    sizes = numbered.groupBy("_bucket").agg(F.max("_rn").alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
                   F.lit(0)).alias("_before"))
    out = numbered.join(F.broadcast(offsets), "_bucket")
    if isinstance(after, int):
        base = F.lit(after).cast("long")
    else:
        out = out.crossJoin(F.broadcast(after))
        base = F.col("_after")
    return out.withColumn(id_col, (base + F.col("_before") + F.col("_rn")).cast("long")).drop(
        "_bucket", "_rn", "_before", "_after")


def max_id(table: DataFrame, column: str) -> DataFrame:
    """One-row DataFrame with the table's largest ``column`` (0 when empty), for :func:`allocate_ids`."""
    return table.agg(F.coalesce(F.max(column), F.lit(0)).cast("long").alias("_after"))
