"""Writing job outputs.

Parquet files cannot be updated in place, so every job that changes a table writes a new snapshot of it into a
run folder and never writes over its own input. A snapshot is published once: data goes to a fresh attempt folder
and, once it is complete, a small pointer of that attempt names it. A rerun with the same run folder finds the pointer and reuses the
snapshot instead of writing duplicates; an attempt cut short by a failure is simply never pointed to. Nothing is
deleted.

Run folders live under the cluster's shared checkpoint folder (``spark.checkpoint.dir``), read from the session.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def shared_folder(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, as set in ``spark.checkpoint.dir``."""
    folder = None
    try:
        folder = spark.sparkContext.getCheckpointDir()
    except Exception:
        folder = None
    if not folder:
        folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        raise RuntimeError("spark.checkpoint.dir is not set; jobs write their outputs under that shared folder")
    return folder.rstrip("/")


def run_folder(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder of one run of ``job``. Pass the same ``run_id`` to resume a stopped run."""
    return f"{shared_folder(spark)}/larder/{job}/{run_id or uuid.uuid4().hex}"


def _committed_attempt(spark: SparkSession, base: str) -> str | None:
    """The completed attempt of snapshot ``base``: each attempt writes its own pointer once its data is complete, and
    a pointer cut short by a failure holds no rows, so only finished attempts are seen. The first one wins."""
    try:
        rows = spark.read.text(f"{base}/_committed-*").agg(F.min("value")).first()
    except AnalysisException:
        return None
    return rows[0] if rows else None


def read_published(spark: SparkSession, folder: str, name: str, schema) -> DataFrame | None:
    """Snapshot ``name`` in ``folder`` as published, or None when no attempt of it has completed."""
    attempt = _committed_attempt(spark, f"{folder}/{name}")
    return None if attempt is None else spark.read.schema(schema).parquet(f"{folder}/{name}/{attempt}")


def publish(df: DataFrame, folder: str, name: str, partition_by: list[str] | None = None) -> DataFrame:
    """Write ``df`` as snapshot ``name`` in ``folder`` once, and return the snapshot as read back.

    Reading back cuts the lineage: later steps start from the written files, so a lost executor costs a file
    read, not a recomputation of the whole job.
    """
    spark = df.sparkSession
    base = f"{folder}/{name}"
    attempt = _committed_attempt(spark, base)
    if attempt is None:
        attempt = f"attempt-{uuid.uuid4().hex}"
        writer = df.write.mode("errorifexists")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(f"{base}/{attempt}")
        spark.range(0, 1, 1, 1).select(F.lit(attempt).alias("value")).write.mode("errorifexists").text(
            f"{base}/_committed-{attempt}")
    return spark.read.schema(df.schema).parquet(f"{base}/{attempt}")


def append_rows(existing: DataFrame, batch: DataFrame) -> DataFrame:
    """The table after appending ``batch``: every existing row untouched, plus every batch row."""
    return existing.unionByName(batch.select(*existing.columns))


def replace_by_key(existing: DataFrame, fresh: DataFrame, processed: DataFrame, keys: list[str]) -> DataFrame:
    """Drop every existing row of a processed key, then add the fresh rows.

    ``processed`` lists the keys that were recomputed; a processed key without fresh rows ends with none, and
    unprocessed keys keep their rows. An anti join on the keys, so no row is compared with another.
    """
    kept = existing.join(processed.select(*keys).distinct(), keys, "left_anti")
    return kept.unionByName(fresh.select(*existing.columns))
