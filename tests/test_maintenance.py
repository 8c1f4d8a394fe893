from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import maintenance
from larder.plans import catalog_jobs as jobs
from tests.oracle import assert_matches, duck

CASES = [
    (jobs.import_products, maintenance.IMPORT_PRODUCTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_matches(job(spark, location), duck(location), sql)


def _uploads(spark, rows):
    schema = "row_id long, upload_file string, sku string, name string, category string, unit string, " \
             "price string, reorder_pt string"
    return spark.createDataFrame([(i + 1, "f.csv", *r) for i, r in enumerate(rows)], schema)


def test_import_by_hand(spark):
    products = spark.createDataFrame(
        [(1, "A1", "Milk", "Dairy", "Ltr", None, 10, True)],
        "product_id long, sku string, name string, category string, unit string, selling_price decimal(12,2), "
        "reorder_threshold int, is_active boolean")
    rows = [("A1", "Milk", "Dairy", "Ltr", "50", "10"), ("B2", "Bread", "Bakery", "Pc", "40", "5"),
            ("B2", "Bread again", "Bakery", "Pc", "41", "5"), ("C3", "Bad price", "Beverages", "Box", "abc", "5"),
            ("C3", "Tea", "Beverages", "Box", "120", "5"), ("D4", "No threshold", "Other", "Pc", "10", ""),
            ("007", "Nuts, salted", "Snacks", "Kg", "300.50", "10.7")]
    batch = maintenance.import_products(products, _uploads(spark, rows))
    added = {r.sku: (r.name, r.reorder_threshold) for r in batch.rows.collect()}
    assert added == {"B2": ("Bread", 5), "C3": ("Tea", 5), "007": ("Nuts, salted", 10)}
    assert batch.rejects.count() == 4
    table = batch.table.collect()
    assert len(table) == 4 and sorted(r.product_id for r in table) == [1, 2, 3, 4]


def test_import_counts_sum_to_rows_read(spark, sf001):
    batch = jobs.import_products_run(spark, sf001)
    report = jobs.import_report(batch).first()
    assert report.rows_read == spark.read.parquet(f"{sf001}/product_uploads.parquet").count()


def test_delete_leaves_no_orphans(spark, odd):
    ids = spark.read.parquet(f"{odd}/products.parquet").filter(~F.col("is_active")).select("product_id")
    counts = {r.table_name: r for r in jobs.delete_products(spark, odd, ids).collect()}
    assert set(counts) == set(jobs.DELETABLE)
    assert all(r.rows_after == r.rows_before - r.rows_removed for r in counts.values())
    assert counts["products"].rows_removed == spark.read.parquet(f"{odd}/products.parquet").filter(
        ~F.col("is_active")).count()


CATALOG = ("product_id long, sku string, name string, category string, unit string, selling_price decimal(12,2), "
           "reorder_threshold int, is_active boolean")


def _catalog(spark):
    return spark.createDataFrame([(1, "A1", "Milk", "Dairy", "Ltr", Decimal("50.00"), None, True),
                                  (2, "B2", "Bread", "Bakery", "Pc", Decimal("40.00"), 5, False)], CATALOG)


def test_add_products_form_checks_and_defaults(spark):
    # Made-up form entries, including blank, negative and repeated ones.
    rows = [("C3", "Tea", "", " ", "", ""), ("C3", "Tea again", "Beverages", "Box", "5", "1"),
            ("A1", "Milk again", "Dairy", "Ltr", "1", "1"), ("D4", " ", "Other", "Pc", "1", "1"),
            ("E5", "Jam", "Spreads", "Jar", "-1", "2"), ("F6", "Salt", "Grocery", "Kg", "12.345", "3.9"),
            ("G7", "Rice", "Grocery", "Kg", "abc", "x")]
    batch = maintenance.add_products(_catalog(spark), _uploads(spark, rows))
    added = {r.sku: r for r in batch.rows.collect()}
    assert set(added) == {"C3", "F6", "G7"}
    assert (added["C3"].name, added["C3"].category, added["C3"].unit, added["C3"].selling_price,
            added["C3"].reorder_threshold) == ("Tea", "Other", "Pc", Decimal("0.00"), 10)
    assert (added["F6"].selling_price, added["F6"].reorder_threshold) == (Decimal("12.35"), 3)
    assert (added["G7"].selling_price, added["G7"].reorder_threshold) == (Decimal("0.00"), 10)
    assert batch.rejects.count() == 4
    assert sorted(r.product_id for r in batch.table.collect()) == [1, 2, 3, 4, 5]


def test_update_products_last_valid_change_wins(spark):
    # Made-up edits: two valid changes of A1 (the later wins), an invalid one after them, an unknown SKU.
    rows = [("A1", "Milk 1L", "Dairy", "Ltr", "55", "8"), ("A1", "Milk 2L", "", "", "60.005", "9.9"),
            ("A1", "Milk bad", "Dairy", "Ltr", "-1", "8"), ("Z9", "Ghost", "Other", "Pc", "1", "1")]
    table = {r.sku: r for r in maintenance.update_products(_catalog(spark), _uploads(spark, rows)).table.collect()}
    a1 = table["A1"]
    assert (a1.product_id, a1.name, a1.category, a1.unit, a1.selling_price, a1.reorder_threshold, a1.is_active) == (
        1, "Milk 2L", "Other", "Pc", Decimal("60.01"), 9, True)
    assert table["B2"].name == "Bread" and table["B2"].is_active is False and "Z9" not in table


def test_add_vendors_checks_and_new_ids(spark):
    vendors = spark.createDataFrame([(7, "Acme", None, None, 3)],
                                    "vendor_id long, name string, contact string, address string, lead_time_days int")
    # Made-up vendor form rows, one duplicate name and one with a blank name.
    entries = spark.createDataFrame([(1, "Acme", "", None, None), (2, "  ", None, None, 1), (3, "Bolt", None, "x", -1),
                                     (4, "Cork", "c", "a", 2)],
                                    "source_vendor_id long, name string, contact string, address string, "
                                    "lead_time_days int")
    batch = maintenance.add_vendors(vendors, entries)
    assert {(r.source_vendor_id, r.lead_time_days) for r in batch.rows.collect()} == {(1, 0), (4, 2)}
    assert sorted(r.vendor_id for r in batch.table.collect()) == [7, 8, 9]
    assert {r.source_vendor_id for r in batch.rejects.collect()} == {2, 3}


def test_set_active_flags_only_listed(spark):
    products = _catalog(spark)
    ids = spark.createDataFrame([(2,), (2,), (9,)], "product_id long")
    on = {r.product_id: r.is_active for r in maintenance.set_products_active(products, ids, True).collect()}
    assert on == {1: True, 2: True}
    off = {r.product_id: r.is_active for r in maintenance.set_products_active(products, ids.limit(0), False).collect()}
    assert off == {1: True, 2: False}


def test_large_numbers_are_taken_or_refused_never_defaulted(spark):
    rows = [("L1", "Ship", "Other", "Pc", "5000000000", "1500000000"), ("L2", "Too dear", "Other", "Pc", "10000000000", "1"),
            ("L3", "Too many", "Other", "Pc", "1", "2147483648"), ("L4", "Long", "Other", "Pc", "1.00499999999999", "9.99999999999"),
            ("L5", "Longer", "Other", "Pc", "9" * 60, "1")]
    for job in (maintenance.import_products, maintenance.add_products):
        batch = job(_catalog(spark), _uploads(spark, rows))
        added = {r.sku: (r.selling_price, r.reorder_threshold) for r in batch.rows.collect()}
        assert added == {"L1": (Decimal("5000000000.00"), 1500000000), "L4": (Decimal("1.00"), 9)}
        assert {r.sku: r.reason for r in batch.rejects.collect()} == {
            "L2": "price is too large", "L3": "reorder point is too large", "L5": "price is too large"}
    edits = [("A1", *rows[0][1:]), ("A1", *rows[1][1:]), ("B2", *rows[3][1:]), ("B2", "Tiny", "Other", "Pc", "-0.00001", "1")]
    batch = maintenance.update_products(_catalog(spark), _uploads(spark, edits))
    assert {r.sku: (r.selling_price, r.reorder_threshold) for r in batch.table.collect()} == {
        "A1": (Decimal("5000000000.00"), 1500000000), "B2": (Decimal("1.00"), 9)}
    assert batch.rejects.count() == 2
