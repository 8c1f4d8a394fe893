"""Stock-out history, ledger reconciliation, and tables as CSV files."""

import datetime as dt

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from larder import schemas
from larder.operators import audit
from larder.plans import catalog_jobs
from larder.sources.exchange import read_csv_table, write_csv_table
from larder.sources.store import Store


def test_stockout_spells_by_hand(spark):
    products = spark.createDataFrame([(1, True), (2, True), (3, False), (4, True), (5, True)], "product_id long, is_active boolean")
    end = dt.date(2031, 3, 31)
    # Product 1 closes five days with 0, 4, 0, -2 and 3; its rows are out of order. Product 4 had stock from long ago until today.
    rows = [(1, end, 5), (1, end - dt.timedelta(3), 4), (1, end - dt.timedelta(1), -2), (1, end - dt.timedelta(2), -4), (4, end, -6),
            (4, dt.date(2030, 1, 1), 6), (5, dt.date(2030, 1, 1), 1), (5, end + dt.timedelta(1), -1), (3, end, -1)]
    ledger = spark.createDataFrame(rows, "product_id long, transaction_date date, quantity_change int").withColumn(
        "transaction_date", F.col("transaction_date").cast("timestamp_ntz"))
    found = {r[0]: r[1:] for r in audit.stockout_history(products, ledger, end, days=5).collect()}
    assert found == {1: (3, 2, end - dt.timedelta(1)), 2: (5, 5, end), 4: (1, 1, end)}


def test_reconciliation_by_hand(spark):
    ledger = spark.createDataFrame([("PURCHASE", 1, 7, 12), ("PURCHASE", 1, 7, 12), ("SALE", 5, 7, -1), ("SALE", None, 7, -2), ("SALE", None, 7, -2),
                                    ("PURCHASE", 2, 7, 3), ("ADJUSTMENT", None, 7, 9), ("SALE", None, 8, 0)],
                                   "transaction_type string, reference_id long, product_id long, quantity_change int")
    sale_items = spark.createDataFrame([(5, 7, 1), (6, 7, 4)], "sale_id long, product_id long, quantity int")
    purchases = spark.createDataFrame([(1, "RECEIVED"), (2, "PENDING")], "purchase_id long, status string")
    purchase_items = spark.createDataFrame([(1, 7, 12), (2, 7, 3)], "purchase_id long, product_id long, quantity int")
    found = {tuple(r) for r in audit.ledger_reconciliation(ledger, sale_items, purchases, purchase_items).collect()}
    assert found == {("PURCHASE", 1, 7, 12, 24), ("SALE", None, 7, 0, -4), ("SALE", 6, 7, -4, 0), ("PURCHASE", 2, 7, 0, 3)}


# Made-up cells that CSV files often spoil.
TEXTS = [None, "", " ", "\\N", "\\\\N", "\\", "N", "null", "007", "a,b", 'say "hi"', '"', "two\nlines", "two\r\nlines", "\rstart", " padded ", "é漢🙂", "#no", "a\tb", "\\\"", "'x"]


def test_any_text_survives_csv(spark, tmp_path):
    rows = [(i, t, TEXTS[-1 - i], t, i) for i, t in enumerate(TEXTS)]
    table = spark.createDataFrame(rows, schemas.VENDORS).repartition(3)
    write_csv_table(table, str(tmp_path / "vendors"))
    back = read_csv_table(spark, str(tmp_path / "vendors"), "vendor_master")
    assert sorted(map(tuple, back.collect())) == sorted(rows, key=lambda r: r[0])
    assert back.schema == schemas.VENDORS


@pytest.mark.parametrize("text", ["1,2,3\n", "1,2,3,4,5,6\n", "x,2,2031-01-01 00:00:00,1.00,PENDING\n", "1,2,someday,1.00,PENDING\n", "1,2,,1.005x,PENDING\n"])
def test_unreadable_row_stops_the_load(spark, tmp_path, text):
    (tmp_path / "purchases").mkdir()
    (tmp_path / "purchases" / "a.csv").write_text("purchase_id,vendor_id,purchase_date,total_amount,status\n7,,,,\n" + text)
    with pytest.raises(PySparkException):
        read_csv_table(spark, str(tmp_path / "purchases"), "purchases").collect()


def test_missing_column_stops_the_load(spark, tmp_path):
    (tmp_path / "purchases").mkdir()
    (tmp_path / "purchases" / "a.csv").write_text("purchase_id,vendor_id,purchase_date,status,total_amount\n7,,,,\n")
    with pytest.raises(Exception, match="CSV header"):
        read_csv_table(spark, str(tmp_path / "purchases"), "purchases").collect()


def test_catalog_files_from_typed_cells_to_products(spark, tmp_path):
    # Made-up catalog files: repeated SKUs within and across files, cells with commas, quotes, spaces and line breaks.
    header = "SKU,Name,Category,Unit,Price,Reorder_Pt\n"
    (tmp_path / "b.csv").write_text('Reorder_Pt,Price,Colour,Name,SKU,Unit,Category\n3,9.50,red,"Jam, ""best""\nof all",007,Jar,\n1,1,,Again,A1,Pc,\n')
    (tmp_path / "a.csv").write_text(header + "A1,Milk,Dairy,Ltr,50,10\nA1,Milk,Dairy,Ltr,50,10\n A1, Milk ,,,5,1.9\nC3,Tea,,,abc,5\n,,,,,\nOLD,Old,,,1,1\n")
    store = Store(spark, str(tmp_path / "store"))
    known = "7 as product_id, 'OLD' as sku, 'Old' as name, null as category, null as unit, null as selling_price, null as reorder_threshold, true as is_active"
    store.apply("load", lambda t: catalog_jobs.Changes(append={"products": spark.range(1).selectExpr(*known.split(", "))}))
    run = catalog_jobs.import_product_files_run(spark, store.location, [str(tmp_path / "b.csv"), str(tmp_path / "a.csv")], run_id="upload 1")
    found = [tuple(r) for r in run["outcomes"].orderBy("upload_file", "row_number").select("upload_file", "row_number", "sku", "added").collect()]
    assert found == [("a.csv", 1, "A1", True), ("a.csv", 2, "A1", False), ("a.csv", 3, " A1", True), ("a.csv", 4, "C3", False), ("a.csv", 5, "", False),
                     ("a.csv", 6, "OLD", False), ("b.csv", 1, "007", True), ("b.csv", 2, "A1", False)]
    assert run["outcomes"].filter("added = (reason is not null)").count() == 0
    assert {tuple(r) for r in run["report"].collect()} == {("a.csv", 6, 2, 4), ("b.csv", 2, 1, 1)} and run["previews"].count() == 5
    products = {r.sku: r for r in store.tables().products.collect()}
    assert products["007"].name == 'Jam, "best"\nof all' and products[" A1"].reorder_threshold == 1 and products["007"].is_active
    assert len(products) == 4 and sorted(r.product_id for r in products.values()) == [7, 8, 9, 10]
    catalog_jobs.import_product_files(spark, store.location, str(tmp_path / "a.csv"), run_id="upload 1")
    assert store.tables().products.count() == 4
