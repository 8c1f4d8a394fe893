import tempfile

import pytest
from pyspark.errors import PySparkException

from larder.sources.tables import SchemaMismatch, conform, read_table
from larder.sources.uploads import read_product_csv, upload_previews
from larder import schemas


def test_read_table_keeps_every_row(spark, odd):
    ledger = read_table(spark, odd, "inventory_ledger")
    assert ledger.schema == schemas.INVENTORY_LEDGER
    assert ledger.count() == spark.read.parquet(f"{odd}/inventory_ledger.parquet").count()


def test_missing_column_fails(spark):
    df = spark.createDataFrame([(1, "SALE", 3)], "product_id long, transaction_type string, reference_id long")
    with pytest.raises(SchemaMismatch):
        conform(df, schemas.INVENTORY_LEDGER, "inventory_ledger")


def test_value_that_does_not_convert_fails(spark):
    df = spark.createDataFrame([("7", "SALE", "1", "x", "2031-01-01 10:00:00")],
                               "product_id string, transaction_type string, reference_id string, "
                               "quantity_change string, transaction_date string")
    with pytest.raises(PySparkException):
        conform(df, schemas.INVENTORY_LEDGER, "inventory_ledger").collect()


def test_convertible_values_are_cast(spark):
    df = spark.createDataFrame([("7", "SALE", None, "-2", "2031-01-01 10:00:00")],
                               "product_id string, transaction_type string, reference_id string, "
                               "quantity_change string, transaction_date string")
    row = conform(df, schemas.INVENTORY_LEDGER, "inventory_ledger").first()
    assert (row.product_id, row.reference_id, row.quantity_change) == (7, None, -2)


def _write(folder, name, text):
    path = f"{folder}/{name}"
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_csv_fields_bound_by_header_name(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    # Made-up catalog rows: the second file lists the same fields in another order, with an extra column.
    first = _write(folder, "a.csv", "SKU,Name,Category,Unit,Price,Reorder_Pt\n"
                                    "A1,Milk,Dairy,Ltr,50,10\n"
                                    "B2, Bread ,Bakery,Pc,40,\n"
                                    "007,\"Nuts, salted\",Snacks,Kg,300.50,10.7\n"
                                    "C3,Tea,Beverages,Box,abc,5\n")
    second = _write(folder, "b.csv", "Name,Price,Extra,SKU,Reorder_Pt,Unit,Category\n"
                                     "Jam,12,zzz,D4,3,Jar,Spreads\n")
    rows = read_product_csv(spark, [first, second])
    got = {r.sku: r for r in rows.collect()}
    assert got["D4"].name == "Jam" and got["D4"].price == "12" and got["D4"].category == "Spreads"
    assert got["B2"].name == " Bread " and got["B2"].reorder_pt == ""
    assert got["007"].name == "Nuts, salted" and got["007"].reorder_pt == "10.7"
    ids = [r.row_id for r in sorted(rows.collect(), key=lambda r: r.row_id)]
    assert ids == sorted(set(ids)) and len(ids) == 5
    ordered = [r.sku for r in sorted(rows.collect(), key=lambda r: r.row_id) if r.upload_file.endswith("a.csv")]
    assert ordered == ["A1", "B2", "007", "C3"]
    preview = upload_previews(rows).collect()
    assert sorted(r.sku for r in preview if r.upload_file.endswith("a.csv")) == ["007", "A1", "B2"]


def test_csv_missing_header_fails(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    path = _write(folder, "bad.csv", "SKU,Name,Category,Unit,Price\nA1,Milk,Dairy,Ltr,50\n")
    with pytest.raises(PySparkException):
        read_product_csv(spark, path).collect()


def test_catalog_location_reads_saved_tables(spark, sf0001):
    db = "larder_catalog_test"
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {db} LOCATION '{tempfile.mkdtemp(prefix='warehouse-')}'")
    ledger = spark.read.parquet(f"{sf0001}/inventory_ledger.parquet")
    ledger.write.mode("overwrite").bucketBy(4, "product_id").saveAsTable(f"{db}.inventory_ledger")
    back = read_table(spark, f"catalog:{db}", "inventory_ledger")
    assert back.schema == schemas.INVENTORY_LEDGER
    assert back.count() == ledger.count()


def test_csv_header_with_byte_order_mark(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    # A made-up upload saved with a byte-order mark before the first header name.
    path = _write(folder, "bom.csv", "\ufeffSKU,Name,Category,Unit,Price,Reorder_Pt\nA1,Milk,Dairy,Ltr,50,10\n")
    rows = read_product_csv(spark, path).collect()
    assert [(r.sku, r.name, r.price) for r in rows] == [("A1", "Milk", "50")]


@pytest.mark.parametrize("ansi", ["true", "false"])
@pytest.mark.parametrize("value", [2.7, 5_000_000_000.0])
def test_numbers_that_do_not_fit_fail(spark, ansi, value):
    df = spark.createDataFrame([(7, "SALE", 1, value, "2031-01-01 10:00:00")],
                               "product_id long, transaction_type string, reference_id long, quantity_change double, transaction_date string")
    before = spark.conf.get("spark.sql.ansi.enabled")
    spark.conf.set("spark.sql.ansi.enabled", ansi)
    try:
        with pytest.raises(PySparkException):
            conform(df, schemas.INVENTORY_LEDGER, "inventory_ledger").collect()
    finally:
        spark.conf.set("spark.sql.ansi.enabled", before)


def test_wide_csv(spark):
    extra = ",".join(f"x{i}" for i in range(70))
    path = _write(tempfile.mkdtemp(prefix="uploads-"), "w.csv", f"{extra},SKU,Name,Category,Unit,Price,Reorder_Pt\n{extra},A1,Milk,Dairy,Ltr,50,10\n")
    row = read_product_csv(spark, path).first()
    assert (row.sku, row.reorder_pt) == ("A1", "10")


def test_row_ids_of_a_large_csv_are_dense_and_in_file_order(spark):
    rows = 600_000
    lines = "".join(f"S{i},Item,Other,Pc,1,{i}\n" for i in range(rows))
    path = _write(tempfile.mkdtemp(prefix="uploads-"), "l.csv", "SKU,Name,Category,Unit,Price,Reorder_Pt\n" + lines)
    found = read_product_csv(spark, path)
    assert found.count() == rows
    assert found.where("row_id <> cast(reorder_pt as long) + 1").isEmpty()
