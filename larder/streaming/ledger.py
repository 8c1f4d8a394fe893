"""Stock balances, low-stock alerts and daily sales kept current while ledger rows arrive as a stream.

The ledger is read with Structured Streaming from its files (new files are new rows). A balance never expires,
and a back-dated receipt still counts, so the aggregations carry no watermark and drop nothing for lateness; their
state holds one row per product (per product and day for daily sales).

Each micro-batch's updated rows are appended, tagged with the batch id, to an update log through
``foreachBatch``. The values are absolute (a balance, not a change), so if a batch is replayed after a failure the
replay writes the same values again and the current view (the latest value per key) is unchanged: the log is
idempotent without deleting anything. State and source progress live in the checkpoint folder, so a restarted
query neither loses nor double-counts rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType, DateType, IntegerType, LongType, StringType, StructField, StructType

from larder import schemas
from larder.operators import stock as st
from larder.policy import DEFAULT_POLICY, SALE, Policy
from larder.sources.sinks import publish, read_published


def ledger_stream(spark: SparkSession, path: str, files_per_batch: int | None = None) -> DataFrame:
    """The ledger at ``path`` (a folder or a glob) as a stream with the declared schema, in file order."""
    reader = spark.readStream.schema(schemas.INVENTORY_LEDGER)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path)


def stream_balances(ledger: DataFrame) -> DataFrame:
    """Running stock per product over every row seen, whatever its type or date."""
    return ledger.groupBy("product_id").agg(F.sum("quantity_change").cast("long").alias("current_stock"))


def stream_daily_sales(ledger: DataFrame) -> DataFrame:
    """Running units sold per product and calendar day (SALE rows, sign flipped; returns reduce it)."""
    sales = ledger.filter(F.col("transaction_type") == SALE)
    return sales.groupBy("product_id", F.to_date("transaction_date").alias("day")).agg(
        (-F.sum("quantity_change")).cast("long").alias("units_sold"))


@dataclass
class UpdateLog:
    """An append-only log of per-batch updated rows, partitioned by batch id, and the keys that identify a row.

    :meth:`compact` publishes the current view as a base snapshot; later reads take the newest base plus only the
    batches after it (partition pruning on ``batch_id``), so reading the view does not slow down as the log grows.
    Nothing is ever deleted.
    """

    path: str
    keys: list[str]

    @property
    def bases(self) -> str:
        return f"{self.path}_bases"

    def writer(self, transform=None):
        def write(batch: DataFrame, batch_id: int) -> None:
            rows = transform(batch, batch_id) if transform else batch
            (rows.withColumn("batch_id", F.lit(batch_id).cast("long"))
             .write.mode("append").partitionBy("batch_id").parquet(self.path))
        return write

    def _latest_base(self, spark: SparkSession) -> int | None:
        try:
            pointers = spark.read.text(f"{self.bases}/upto-*/_committed-*")
        except AnalysisException:
            return None
        upto = F.regexp_extract(F.input_file_name(), r"upto-([0-9]+)/", 1).cast("long")
        return pointers.select(upto.alias("upto")).agg(F.max("upto")).first()[0]

    def _combined(self, spark: SparkSession, full: StructType) -> DataFrame:
        log = spark.read.schema(full).parquet(self.path)
        upto = self._latest_base(spark)
        base = None if upto is None else read_published(spark, self.bases, f"upto-{upto:019d}", full)
        return log if base is None else base.unionByName(log.filter(F.col("batch_id") > upto))

    def _latest(self, rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in self.keys and c != "batch_id"]
        latest = rows.groupBy(*self.keys).agg(
            F.max_by(F.struct(*values, "batch_id"), F.col("batch_id")).alias("_v"))
        return latest.select(*self.keys, *[F.col(f"_v.{c}").alias(c) for c in values + ["batch_id"]])

    def current(self, spark: SparkSession, schema: StructType) -> DataFrame:
        """The latest value of every key: the row of its highest batch id (replayed copies are identical)."""
        return self._latest(self._combined(spark, _with_batch(schema))).drop("batch_id")

    def maybe_compact(self, spark: SparkSession, schema: StructType, every: int | None) -> int | None:
        """Compact when at least ``every`` batches arrived since the newest base (None: never)."""
        if not every:
            return None
        full = _with_batch(schema)
        newest = spark.read.schema(full).parquet(self.path).agg(F.max("batch_id")).first()[0]
        base = self._latest_base(spark)
        if newest is None or newest - (-1 if base is None else base) < every:
            return None
        return self.compact(spark, schema)

    def compact(self, spark: SparkSession, schema: StructType) -> int | None:
        """Publish the current view (with each key's batch id) as a base; returns the last batch id it covers."""
        rows = self._combined(spark, _with_batch(schema))
        upto = rows.agg(F.max("batch_id")).first()[0]
        if upto is None:
            return None
        publish(self._latest(rows.filter(F.col("batch_id") <= upto)), self.bases, f"upto-{upto:019d}")
        return upto


def _with_batch(schema: StructType) -> StructType:
    return StructType(schema.fields + [StructField("batch_id", LongType())])


def run_to_end(query_df: DataFrame, log: UpdateLog, checkpoint: str, also=None) -> StreamingQuery:
    """Process everything available now in micro-batches, then stop (rerun later to pick up new files).

    ``also`` is an optional second log writer fed from the same micro-batch, which is then cached once.
    """
    write = log.writer()
    if also is not None:
        def write_both(batch: DataFrame, batch_id: int) -> None:
            batch.persist()
            try:
                also(batch, batch_id)
                log.writer()(batch, batch_id)
            finally:
                batch.unpersist()
        write = write_both
    query = (query_df.writeStream.outputMode("update")
             .foreachBatch(write)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return query


def _fields(*pairs) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in pairs])


# Rows of the update logs, without their batch id.
BALANCE = _fields(("product_id", LongType()), ("current_stock", LongType()))
ALERT = _fields(("product_id", LongType()), ("label", StringType()), ("current_stock", LongType()),
                ("threshold", IntegerType()), ("severity", StringType()), ("message", StringType()),
                ("in_alert", BooleanType()))
DAILY = _fields(("product_id", LongType()), ("day", DateType()), ("units_sold", LongType()))


def balances_view(spark: SparkSession, log: UpdateLog) -> DataFrame:
    return log.current(spark, BALANCE)


def alert_log_view(spark: SparkSession, log: UpdateLog) -> DataFrame:
    """Latest alert change per product, as emitted by the micro-batches."""
    return log.current(spark, ALERT)


def daily_view(spark: SparkSession, log: UpdateLog) -> DataFrame:
    return log.current(spark, DAILY)


def alert_changes(products: DataFrame, policy: Policy = DEFAULT_POLICY):
    """A ``foreachBatch`` transform turning updated balances into alert changes for the products touched.

    Each touched active product gets its alert row as of this batch, with ``in_alert`` false when its stock has
    risen above the threshold (the alert is cleared).
    """
    catalog = products.filter(F.col("is_active")).select("product_id", "sku", "name", "reorder_threshold")

    def transform(batch: DataFrame, batch_id: int) -> DataFrame:
        rows = batch.join(catalog, "product_id", "inner").withColumn(
            "threshold", F.coalesce("reorder_threshold", F.lit(policy.default_threshold)).cast("int"))
        sold_out = F.col("current_stock") <= 0
        return rows.select(
            "product_id",
            F.concat(F.col("name"), F.lit(" ("), F.col("sku"), F.lit(")")).alias("label"),
            "current_stock", "threshold",
            F.when(sold_out, "HIGH").otherwise("MEDIUM").alias("severity"),
            F.when(sold_out, "Out of stock!").otherwise("Stock critically low").alias("message"),
            (F.col("current_stock") <= F.col("threshold")).alias("in_alert"))
    return transform


# Reference SQL of the final state of each stream, computed over the whole ledger at once.
STOCK_LEVELS_STREAM_SQL = """
SELECT product_id, CAST(SUM(quantity_change) AS BIGINT) AS current_stock FROM inventory_ledger GROUP BY product_id"""

DAILY_SALES_STREAM_SQL = """
SELECT product_id, CAST(transaction_date AS DATE) AS day, CAST(-SUM(quantity_change) AS BIGINT) AS units_sold
FROM inventory_ledger WHERE transaction_type = 'SALE' GROUP BY product_id, CAST(transaction_date AS DATE)"""

STOCK_ALERTS_STREAM_SQL = st.STOCK_ALERTS_SQL


def current_alerts(products: DataFrame, balances: DataFrame, policy: Policy = DEFAULT_POLICY) -> DataFrame:
    """Alerts over the current balances; active products never seen in the stream count with stock 0."""
    stock = products.join(balances, "product_id", "left").select(
        "product_id", "sku", "name", "category", "selling_price", "is_active",
        F.coalesce("current_stock", F.lit(0).cast("long")).alias("current_stock"),
        F.coalesce("reorder_threshold", F.lit(policy.default_threshold)).cast("int").alias("threshold"))
    return st.stock_alerts(stock)
