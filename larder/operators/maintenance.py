"""Catalog and vendor upkeep: imports, form entries, edits, activation, hard deletes and new vendors.

Every operation is a batch transformation returning the new or changed rows plus the rejected input rows with a
reason. "First valid row of a SKU wins" and "last valid change wins" are decided with a per-SKU aggregate
(smallest or largest row id) and a semi join, not a window over a SKU's rows, so a SKU repeated on many rows is
combined map-side.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.functions.columns import first_failure, is_number_text, truncate_int
from larder.operators.ids import allocate_ids, max_id
from larder.operators.joins import join_small
from larder.policy import DEFAULT_POLICY, Policy

PRODUCT_COLUMNS = ["product_id", "sku", "name", "category", "unit", "selling_price", "reorder_threshold", "is_active"]
DEFAULT_CATEGORY = "Other"
DEFAULT_UNIT = "Pc"


@dataclass
class Batch:
    """The accepted rows of a batch, the refused ones with a reason, the table after the batch, and its rows that are new or changed."""

    rows: DataFrame
    rejects: DataFrame
    table: DataFrame
    changed: DataFrame


def _blank(text: Column) -> Column:
    return F.coalesce(F.trim(text) == "", F.lit(True))


def _decimal(text: Column) -> Column:
    """Decimal value of number text, cut after the third decimal: all that rounding to cents and truncating depend on."""
    digits = F.regexp_extract(F.trim(text), r"^[+-]?[0-9]+(\.[0-9]{1,3})?", 0)
    return F.when(is_number_text(text), digits.try_cast("decimal(38,3)"))


def _price(text: Column) -> Column:
    """Number text rounded half up to cents; NULL when it is not a number or too large for the column."""
    return F.round(_decimal(text), 2).try_cast("decimal(12,2)")


def _threshold(text: Column) -> Column:
    """Number text truncated toward zero; NULL when it is not a number or too large for the column."""
    return truncate_int(_decimal(text))


def _negative(text: Column) -> Column:
    return F.coalesce(F.trim(text).rlike(r"^-[0-9.]*[1-9]"), F.lit(False)) & is_number_text(text)


def _first_per_sku(valid: DataFrame, products: DataFrame, last: bool = False) -> DataFrame:
    """Of the valid rows whose SKU is not in the catalog, the first (or last) row of each SKU by row_id."""
    fresh = valid.join(products.select("sku"), "sku", "left_anti")
    pick = F.max("row_id") if last else F.min("row_id")
    chosen = fresh.groupBy("sku").agg(pick.alias("row_id"))
    return fresh.join(chosen, ["sku", "row_id"], "left_semi")


def with_new_ids(added: DataFrame, products: DataFrame) -> DataFrame:
    """Accepted rows of a batch with product ids above the catalog's largest."""
    return allocate_ids(added, ["row_id"], "product_id", max_id(products, "product_id"))


def import_products(products: DataFrame, uploads: DataFrame) -> Batch:
    """Import upload rows as new active products; the first valid row of a SKU wins, known SKUs are skipped.

    Text is kept as given (leading zeros and spaces in SKUs stay); a blank category or unit becomes NULL; the price
    is rounded half up to cents and the threshold truncated toward zero. Negative numbers are accepted; numbers that
    their column can't hold are refused.
    """
    price, threshold = _price(F.col("price")), _threshold(F.col("reorder_pt"))
    checked = uploads.withColumn("reason", first_failure(
        (~_blank(F.col("sku")), "blank sku"),
        (~_blank(F.col("name")), "blank name"),
        (~_blank(F.col("price")), "blank price"),
        (is_number_text(F.col("price")), "price is not a number"),
        (is_number_text(F.col("reorder_pt")), "reorder point is not a number"),
        (price.isNotNull(), "price is too large"),
        (threshold.isNotNull(), "reorder point is too large")))
    valid = checked.filter(F.col("reason").isNull()).select(
        "row_id", "sku", "name",
        F.when(~_blank(F.col("category")), F.col("category")).alias("category"),
        F.when(~_blank(F.col("unit")), F.col("unit")).alias("unit"),
        price.alias("selling_price"),
        threshold.alias("reorder_threshold"),
        F.lit(True).alias("is_active"))
    added = _first_per_sku(valid, products)
    rows = added.select("row_id", *PRODUCT_COLUMNS[1:])
    return _added_products(products, rows, _rejects(checked, added))


def _rejects(checked: DataFrame, added: DataFrame) -> DataFrame:
    """Every input row not added, with its reason (a duplicate or known SKU when its own checks passed)."""
    return (checked.join(added.select("row_id"), "row_id", "left_anti")
            .select("row_id", "sku", F.coalesce("reason", F.lit("sku already in catalog or earlier row"))
                    .alias("reason")))


def _added_products(products: DataFrame, rows: DataFrame, rejects: DataFrame) -> Batch:
    new = with_new_ids(rows, products).select(*PRODUCT_COLUMNS)
    return Batch(rows, rejects, products.select(*PRODUCT_COLUMNS).unionByName(new), new)


def add_products(products: DataFrame, entries: DataFrame, policy: Policy = DEFAULT_POLICY) -> Batch:
    """Add typed product entries with the entry form's checks and defaults.

    Price and threshold are absent unless they are numbers; present ones must be >= 0. Defaults: category
    'Other', unit 'Pc', price 0.00, threshold ``policy.default_threshold``. SKUs already in the catalog or on an
    earlier accepted entry are refused.
    """
    price, threshold = _price(F.col("price")), _threshold(F.col("reorder_pt"))
    checked = entries.withColumn("reason", first_failure(
        (~_blank(F.col("sku")), "blank sku"),
        (~_blank(F.col("name")), "blank name"),
        (~_negative(F.col("price")), "negative price"),
        (~_negative(F.col("reorder_pt")), "negative reorder point"),
        (price.isNotNull() | ~is_number_text(F.col("price")), "price is too large"),
        (threshold.isNotNull() | ~is_number_text(F.col("reorder_pt")), "reorder point is too large")))
    valid = checked.filter(F.col("reason").isNull()).select(
        "row_id", "sku", "name",
        F.when(~_blank(F.col("category")), F.col("category")).otherwise(DEFAULT_CATEGORY).alias("category"),
        F.when(~_blank(F.col("unit")), F.col("unit")).otherwise(DEFAULT_UNIT).alias("unit"),
        F.coalesce(price, F.lit(0).cast("decimal(12,2)")).alias("selling_price"),
        F.coalesce(threshold, F.lit(policy.default_threshold)).alias("reorder_threshold"),
        F.lit(True).alias("is_active"))
    added = _first_per_sku(valid, products)
    rows = added.select("row_id", *PRODUCT_COLUMNS[1:])
    return _added_products(products, rows, _rejects(checked, added))


def update_products(products: DataFrame, changes: DataFrame) -> Batch:
    """Apply edits keyed by SKU (exact match); the last valid change of a SKU wins; SKU, id and flag never change.

    A valid change has a non-blank name and numeric price and reorder point >= 0. Blank category and unit become
    'Other' and 'Pc'. Products without a valid change are unchanged; an unknown SKU changes nothing.
    """
    price, threshold = _price(F.col("price")), _threshold(F.col("reorder_pt"))
    known = changes.join(products.select("sku"), "sku", "left_semi")
    checked = known.withColumn("reason", first_failure(
        (~_blank(F.col("name")), "blank name"),
        (is_number_text(F.col("price")) & ~_negative(F.col("price")), "price is not a number >= 0"),
        (is_number_text(F.col("reorder_pt")) & ~_negative(F.col("reorder_pt")), "reorder point is not a number >= 0"),
        (price.isNotNull(), "price is too large"),
        (threshold.isNotNull(), "reorder point is too large")))
    valid = checked.filter(F.col("reason").isNull())
    last = valid.groupBy("sku").agg(F.max("row_id").alias("row_id"))
    chosen = valid.join(last, ["sku", "row_id"], "left_semi").select(
        "sku", F.col("name").alias("_name"),
        F.when(~_blank(F.col("category")), F.col("category")).otherwise(DEFAULT_CATEGORY).alias("_category"),
        F.when(~_blank(F.col("unit")), F.col("unit")).otherwise(DEFAULT_UNIT).alias("_unit"),
        price.alias("_price"), threshold.alias("_threshold"),
        F.lit(True).alias("_changed"))
    merged = products.join(chosen, "sku", "left")
    changed = F.coalesce(F.col("_changed"), F.lit(False))

    def pick(new: str, old: str) -> Column:
        return F.when(changed, F.col(new)).otherwise(F.col(old)).alias(old)

    after = merged.select("product_id", "sku", pick("_name", "name"), pick("_category", "category"),
                          pick("_unit", "unit"), pick("_price", "selling_price"),
                          pick("_threshold", "reorder_threshold"), "is_active", changed.alias("_edited"))
    table, edited = after.drop("_edited"), after.filter("_edited").drop("_edited")
    rejects = checked.filter(F.col("reason").isNotNull()).select("row_id", "sku", "reason")
    return Batch(edited.select("product_id", "sku"), rejects, table, edited)


def set_products_active(products: DataFrame, ids: DataFrame, active: bool) -> DataFrame:
    """The catalog with ``is_active`` set to ``active`` for the listed product ids; history is untouched."""
    listed = ids.select("product_id").distinct().withColumn("_listed", F.lit(True))
    return products.join(listed, "product_id", "left").select(
        *[F.when(F.col("_listed"), F.lit(active)).otherwise(F.col("is_active")).alias("is_active")
          if c == "is_active" else F.col(c) for c in PRODUCT_COLUMNS])


def never_moved(products: DataFrame, ledger: DataFrame) -> DataFrame:
    """Product ids without any ledger row (the ledger is reduced to distinct ids before the anti join)."""
    return products.select("product_id").join(ledger.select("product_id").distinct(), "product_id", "left_anti")


def without_products(table: DataFrame, ids: DataFrame) -> DataFrame:
    """``table`` without the rows of the listed products; identical rows are removed one by one.

    The id list is size-checked and broadcast when small, so fact rows are not shuffled by product.
    """
    return join_small(table, ids.select("product_id").distinct(), "product_id", "left_anti")


def add_vendors(vendors: DataFrame, entries: DataFrame) -> Batch:
    """Add vendors with a non-blank name and a lead time that is NULL (becoming 0) or >= 0; no duplicate check.

    ``entries`` carries ``source_vendor_id`` identifying each submitted row; new ids follow it, above the current
    maximum vendor id.
    """
    checked = entries.withColumn("reason", first_failure(
        (~_blank(F.col("name")), "blank name"),
        (F.col("lead_time_days").isNull() | (F.col("lead_time_days") >= 0), "negative lead time")))
    accepted = checked.filter(F.col("reason").isNull()).select(
        "source_vendor_id", "name", "contact", "address",
        F.coalesce("lead_time_days", F.lit(0)).alias("lead_time_days"))
    with_ids = allocate_ids(accepted, ["source_vendor_id"], "vendor_id", max_id(vendors, "vendor_id"))
    new = with_ids.select(*vendors.columns)
    rejects = checked.filter(F.col("reason").isNotNull()).select("source_vendor_id", "reason")
    return Batch(accepted, rejects, vendors.unionByName(new), new)


_NUM = r"'^[+-]?[0-9]+(\.[0-9]+)?$'"


def number_sql(col: str) -> str:
    """SQL of the decimal value of number text in ``col``, cut after the third decimal (NULL when not a number)."""
    return (f"CASE WHEN regexp_full_match(trim({col}), {_NUM}) "
            f"THEN TRY_CAST(regexp_extract(trim({col}), '^[+-]?[0-9]+(\\.[0-9]{{1,3}})?') AS DECIMAL(38,3)) END")


#: SQL: whether the numbers ``price_n`` and ``thr_n`` fit their columns, where they are numbers.
NUMBERS_FIT_SQL = ("(price_n IS NULL OR TRY_CAST(round(price_n, 2) AS DECIMAL(12,2)) IS NOT NULL) "
                   "AND (thr_n IS NULL OR TRY_CAST(trunc(thr_n) AS INTEGER) IS NOT NULL)")


IMPORT_PRODUCTS_SQL = f"""
WITH v AS (
  SELECT row_id, sku, name, NULLIF(trim(category), '') IS NULL AS cat_blank, category,
         NULLIF(trim(unit), '') IS NULL AS unit_blank, unit, {number_sql('price')} AS price_n,
         {number_sql('reorder_pt')} AS thr_n
  FROM product_uploads
  WHERE trim(sku) <> '' AND trim(name) <> '' AND trim(price) <> ''),
ok AS (SELECT * FROM v WHERE price_n IS NOT NULL AND thr_n IS NOT NULL AND {NUMBERS_FIT_SQL}
       AND sku NOT IN (SELECT sku FROM products WHERE sku IS NOT NULL)),
first AS (SELECT * FROM ok WHERE row_id IN (SELECT MIN(row_id) FROM ok GROUP BY sku))
SELECT row_id, sku, name, CASE WHEN cat_blank THEN NULL ELSE category END AS category,
       CASE WHEN unit_blank THEN NULL ELSE unit END AS unit,
       CAST(round(price_n, 2) AS DECIMAL(12,2)) AS selling_price, CAST(trunc(thr_n) AS INTEGER) AS reorder_threshold,
       true AS is_active
FROM first"""
