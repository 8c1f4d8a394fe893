"""Reading and appending the store's tables over JDBC.

Shops that keep their tables in an operational database read them with :func:`read_jdbc_table`; a numeric column
(usually the key) splits the read into parallel range queries, so a large table is not pulled through one
connection. :func:`append_jdbc` appends a batch of new rows with batched inserts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder import schemas
from larder.sources.tables import conform


def read_jdbc_table(spark: SparkSession, url: str, name: str, properties: dict[str, str] | None = None,
                    partition_column: str | None = None, lower_bound: int | None = None,
                    upper_bound: int | None = None, num_partitions: int | None = None) -> DataFrame:
    """Read table ``name`` over JDBC and conform it to its declared schema.

    With ``partition_column`` and bounds, Spark issues ``num_partitions`` range queries in parallel; rows outside
    the bounds are still read (by the first and last range), the bounds only set the stride.
    """
    reader = (spark.read.format("jdbc").option("url", url).option("dbtable", name)
              .option("preferTimestampNTZ", True))
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        reader = (reader.option("partitionColumn", partition_column).option("lowerBound", lower_bound)
                  .option("upperBound", upper_bound).option("numPartitions", num_partitions or 1))
    return conform(reader.load(), schemas.TABLES[name], name)


def append_jdbc(df: DataFrame, url: str, name: str, properties: dict[str, str] | None = None,
                batch_size: int = 1000) -> None:
    """Append ``df`` to table ``name`` with batched inserts; existing rows are untouched."""
    writer = df.write.format("jdbc").option("url", url).option("dbtable", name).option("batchsize", batch_size)
    for key, value in (properties or {}).items():
        writer = writer.option(key, value)
    writer.mode("append").save()
