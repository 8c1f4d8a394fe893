"""A store's tables that jobs can change.

A writable store is a folder with the files that its runs wrote and a small version file for each run that changed it. A version lists the folders
that make up every table, so writing that one file makes all of a run's changes visible together; a run cut short
leaves files that no version names. Files are never changed or deleted: readers of an earlier version go on undisturbed.

A store can be opened over tables that lie elsewhere. It refers to their files instead of copying them.

Ids rise with time. A change of rows by key therefore touches few stretches of ids, and only these are written anew: each has a folder
of its own from the first change on. One run at a time may change a store; if two do, readers stop with an error.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.schemas import TABLES, WRITTEN_TABLES
from larder.sources.sinks import run_folder
from larder.sources.tables import STORE_PREFIX, Tables, conform, latest_version, read_parts

#: Tables whose rows can be changed by key.
KEYS = {"products": "product_id", "vendor_master": "vendor_id", "purchases": "purchase_id", "forecasts": "product_id",
        "reorder_suggestions": "product_id", "product_vendors": "product_id"}
IDS_PER_FOLDER = 1_000_000


@dataclass
class Changes:
    """What a run does to the tables: first ``remove`` all rows with the given keys (of the tables in KEYS), then ``append`` rows; or ``replace`` a
    table as a whole. ``results`` are kept with the run and belong to no table."""

    append: dict[str, DataFrame] = field(default_factory=dict)
    remove: dict[str, DataFrame] = field(default_factory=dict)
    replace: dict[str, DataFrame] = field(default_factory=dict)
    results: dict[str, DataFrame] = field(default_factory=dict)


class Store:
    """The writable store in the folder ``root``. If there is none yet, it starts with the tables at ``location``, or with empty ones."""

    def __init__(self, spark: SparkSession, root: str, location: str | None = None, ids_per_folder: int = IDS_PER_FOLDER):
        self.spark, self.root, self.ids_per_folder = spark, root.rstrip("/"), ids_per_folder
        if latest_version(spark, self.root) is None:
            self._publish({"number": 0, "parts": [{"table": name, "location": location} for name in TABLES] if location else [], "runs": {}})

    @property
    def location(self) -> str:
        """Where jobs and reports find the tables."""
        return STORE_PREFIX + self.root

    def tables(self) -> Tables:
        """The tables as they are now."""
        return Tables(self.spark, self.location)

    def apply(self, run_id: str, work: Callable[[Tables], Changes]) -> dict[str, DataFrame]:
        """Make the changes that ``work`` derives from the current tables. A run that the store has seen changes nothing again.

        Returns what the run wrote: its results by name, and the rows it appended by table.
        """
        version = latest_version(self.spark, self.root)
        if run_id not in version["runs"]:
            changes, folder = work(self.tables()), f"{self.root}/runs/{uuid.uuid4().hex}"
            rows = {name: conform(df, (TABLES | WRITTEN_TABLES)[name], name) for name, df in (changes.append | changes.replace).items()}
            for name, df in (rows | changes.results).items():
                df.write.parquet(f"{folder}/{name}")
            parts = [part for part in version["parts"] if part["table"] not in changes.replace]
            for name, keys in changes.remove.items():
                keys.select(KEYS[name]).distinct().write.parquet(f"{folder}/{name}-removed")
                parts = self._without_keys(parts, name, self._written(folder, f"{name}-removed"), f"{folder}/{name}-kept")
            parts = parts + [{"table": name, "path": f"{folder}/{name}"} for name in rows]
            version = {"number": version["number"] + 1, "parts": parts,
                       "runs": version["runs"] | {run_id: {"folder": folder, "names": [*rows, *changes.results]}}}
            self._publish(version)
        run = version["runs"][run_id]
        return {name: self._written(run["folder"], name) for name in run["names"]}

    def _written(self, folder: str, name: str) -> DataFrame:
        return self.spark.read.parquet(f"{folder}/{name}")

    def _without_keys(self, parts: list[dict], name: str, keys: DataFrame, path: str) -> list[dict]:
        """``parts`` of all tables where table ``name`` has lost its rows with one of ``keys``.

        Folders of other stretches of ids stay. Parts that hold ids of any stretch are divided into such folders.
        """
        key = KEYS[name]
        stretch: Column = F.coalesce(F.floor(F.col(key) / self.ids_per_folder).cast("long"), F.lit(-1))
        touched = {r.stretch for r in keys.select(stretch.alias("stretch")).distinct().collect()}  # one value for a million ids
        if not touched:
            return parts
        old = [p for p in parts if p["table"] == name and p.get("stretch", min(touched)) in touched]
        kept = read_parts(self.spark, name, old).join(keys, key, "left_anti")
        kept.withColumn("stretch", stretch).repartition("stretch").write.partitionBy("stretch").parquet(path)
        files = self.spark.read.schema(kept.schema).option("recursiveFileLookup", True).parquet(path).inputFiles()
        stretches = sorted({int(file.rsplit("/stretch=", 1)[1].split("/")[0]) for file in files if "/stretch=" in file})
        return [p for p in parts if p not in old] + [{"table": name, "stretch": n, "path": f"{path}/stretch={n}"} for n in stretches]

    def _publish(self, version: dict) -> None:
        path = f"{self.root}/versions/{version['number']:08d}-{uuid.uuid4().hex}"
        self.spark.range(0, 1, 1, 1).select(F.lit(json.dumps(version)).alias("value")).write.text(path)


def writable(spark: SparkSession, location: str, job: str, run_id: str | None = None) -> Store:
    """The writable store at ``location``. Tables that lie elsewhere stay as they are: the job changes a copy in its run folder."""
    if location.startswith(STORE_PREFIX):
        return Store(spark, location[len(STORE_PREFIX):])
    return Store(spark, run_folder(spark, job, run_id), location)
