"""Intermediate tables of the operators.

A table that several later steps read is written once under the cluster's shared folder and read back. That cuts its
lineage, so a lost executor costs a file read, and it holds no memory. Tables are dropped with the shared folder.

Spark sends rows to Python in batches of 10,000. With whole documents that is tens of megabytes, which the executor and its
Python worker hold several times over. While a table is written, batches are bounded in bytes too.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from larder.sources.sinks import run_folder

_BATCH = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def stage(df: DataFrame, name: str) -> DataFrame:
    """``df`` as written to a fresh folder of the shared checkpoint folder and read back. A batch size that the session sets
    itself is left alone."""
    spark, path = df.sparkSession, run_folder(df.sparkSession, name)
    bounded = spark.conf.get(_BATCH, None) is not None
    if not bounded:
        spark.conf.set(_BATCH, str(_BATCH_BYTES))
    try:
        df.write.parquet(path)
    finally:
        if not bounded:
            spark.conf.unset(_BATCH)
    return spark.read.schema(df.schema).parquet(path)
