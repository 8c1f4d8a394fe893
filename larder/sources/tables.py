"""Reading the store's tables with their declared schemas.

A table lives at ``<location>/<name>.parquet`` (a file or a folder of part files), or in a catalog database
(``catalog:<database>``). :func:`read_table` binds
columns by name, casts them to the declared type and fails on a missing column or on a value that cannot take
its type, so a bad file stops the job instead of silently producing NULLs. Tables that jobs change lie in a writable store
(``store:<folder>``, see :mod:`larder.sources.store`).
"""

from __future__ import annotations

import json
from functools import cached_property, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType, NumericType, StructType

from larder import schemas


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column."""


def table_path(location: str, name: str) -> str:
    return f"{location.rstrip('/')}/{name}.parquet"


def _conform(col_name: str, stored, declared) -> Column:
    col = F.col(col_name)
    if stored == declared:
        return col
    cast = col.try_cast(declared)
    # Raise on values that do not convert, whatever the session's ANSI setting; whole numbers must not lose a fraction.
    changed = cast.isNull()
    if isinstance(declared, IntegralType) and isinstance(stored, NumericType):
        changed = changed | (cast != col)
    return F.when(col.isNotNull() & changed,
                  F.raise_error(F.concat(F.lit(f"value of {col_name} does not convert to {declared.simpleString()}: "),
                                         col.cast("string")))).otherwise(cast).alias(col_name)


def conform(df: DataFrame, schema: StructType, name: str = "table") -> DataFrame:
    """Select the declared columns of ``df`` by name, cast to their declared types."""
    # Names match case-insensitively, like Spark's own column resolution (databases may upper-case them).
    stored = {f.name.lower(): (f.name, f.dataType) for f in df.schema.fields}
    missing = [f.name for f in schema.fields if f.name.lower() not in stored]
    if missing:
        raise SchemaMismatch(f"{name} lacks column(s) {', '.join(missing)}")
    return df.select([_conform(stored[f.name.lower()][0], stored[f.name.lower()][1], f.dataType).alias(f.name)
                      for f in schema.fields])


CATALOG_PREFIX = "catalog:"
STORE_PREFIX = "store:"


def latest_version(spark: SparkSession, root: str) -> dict | None:
    """The newest version of the writable store in ``root``: the parts of its tables and the runs that changed them. None without a store."""
    try:
        files = spark.read.text(f"{root}/versions/*").inputFiles()
    except AnalysisException:
        return None
    folders = sorted({file.rsplit("/", 2)[1] for file in files})
    if not folders:
        return None
    if len(folders) > 1 and folders[-1].split("-")[0] == folders[-2].split("-")[0]:
        raise RuntimeError(f"two runs changed {root} at the same time: {folders[-2]} and {folders[-1]}")
    return json.loads(spark.read.text(f"{root}/versions/{folders[-1]}").first().value)


def read_parts(spark: SparkSession, name: str, parts: list[dict]) -> DataFrame:
    """The rows of ``parts`` of a writable store's table: folders written by its runs, and the tables of the location that it was opened over."""
    schema = (schemas.TABLES | schemas.WRITTEN_TABLES)[name]
    frames = [read_table(spark, part["location"], name) for part in parts if "location" in part]
    folders = [part["path"] for part in parts if "path" in part]
    if folders or not frames:
        frames.append(spark.read.schema(schema).parquet(*folders) if folders else spark.createDataFrame([], schema))
    return reduce(DataFrame.unionByName, frames)


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    """Read table ``name`` and conform it to its declared schema.

    ``location`` is a folder holding ``<name>.parquet``, ``catalog:<database>`` for tables saved in the session's
    catalog (where bucketing by document id, if the tables were saved with it, lets joins skip their shuffle), or
    ``store:<folder>`` for a writable store, read as it is at the time of the call.
    """
    if location.startswith(STORE_PREFIX):
        version = latest_version(spark, location[len(STORE_PREFIX):])
        if version is None:
            raise FileNotFoundError(f"no store at {location}")
        return read_parts(spark, name, [part for part in version["parts"] if part["table"] == name])
    schema = schemas.TABLES[name]
    if location.startswith(CATALOG_PREFIX):
        return conform(spark.table(f"{location[len(CATALOG_PREFIX):]}.{name}"), schema, name)
    return conform(spark.read.parquet(table_path(location, name)), schema, name)


class Tables:
    """Lazy accessors for the store's tables under one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def read(self, name: str) -> DataFrame:
        return read_table(self.spark, self.location, name)

    @cached_property
    def products(self) -> DataFrame:
        return self.read("products")

    @cached_property
    def vendors(self) -> DataFrame:
        return self.read("vendor_master")

    @cached_property
    def sales(self) -> DataFrame:
        return self.read("sale_headers")

    @cached_property
    def sale_items(self) -> DataFrame:
        return self.read("sale_items")

    @cached_property
    def purchases(self) -> DataFrame:
        return self.read("purchases")

    @cached_property
    def purchase_items(self) -> DataFrame:
        return self.read("purchase_items")

    @cached_property
    def ledger(self) -> DataFrame:
        return self.read("inventory_ledger")

    @cached_property
    def forecasts(self) -> DataFrame:
        return self.read("forecasts")

    @cached_property
    def suggestions(self) -> DataFrame:
        return self.read("reorder_suggestions")

    @cached_property
    def product_vendors(self) -> DataFrame:
        return self.read("product_vendors")

    @cached_property
    def cart_lines(self) -> DataFrame:
        return self.read("cart_lines")

    @cached_property
    def product_uploads(self) -> DataFrame:
        return self.read("product_uploads")
