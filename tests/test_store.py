"""The writable store: changes of a run appear together and once, and small edits leave other files alone."""

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from larder.operators import postings as posting_ops
from larder.plans import postings
from larder.sources.store import Changes, Store
from larder.sources.tables import latest_version, read_table

NOW = dt.datetime(2031, 3, 31, 18)


def folders(store, table):
    return {p.get("path") for p in latest_version(store.spark, store.root)["parts"] if p["table"] == table}


def orders(spark, rows):
    return spark.createDataFrame([(i, 1, NOW, None, status) for i, status in rows],
                                 "purchase_id long, vendor_id long, purchase_date timestamp_ntz, total_amount decimal(18,2), status string")


def lines(spark, rows):
    return spark.createDataFrame(rows, "id long, purchase_id long, product_id long, quantity int, cost_price decimal(12,2)")


def test_changes_appear_together_and_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    before = store.tables()
    first = Changes(append={"purchases": orders(spark, [(1, "PENDING")]), "purchase_items": lines(spark, [(1, 1, 7, 2, None)])},
                    results={"note": spark.range(3)})
    done = store.apply("monday", lambda t: first)
    assert done["note"].count() == 3 and done["purchases"].count() == 1
    again = store.apply("monday", lambda t: pytest.fail("a known run must not be worked out again"))
    assert again["note"].count() == 3
    assert store.tables().purchases.count() == store.tables().purchase_items.count() == 1
    assert before.purchases.count() == 1 and before.ledger.count() == 0  # tables are read when first asked for


def test_a_run_that_fails_changes_nothing(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    bad = lines(spark, [(1, 1, 7, 2, None)]).withColumn("quantity", F.raise_error(F.lit("lost")).cast("int"))
    with pytest.raises(Exception, match="lost"):
        store.apply("monday", lambda t: Changes(append={"purchases": orders(spark, [(1, "PENDING")]), "purchase_items": bad}))
    assert store.tables().purchases.count() == 0
    store.apply("monday", lambda t: Changes(append={"purchases": orders(spark, [(1, "PENDING")])}))
    assert store.tables().purchases.count() == 1


def test_edits_keep_the_files_of_other_ids(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"), ids_per_folder=10)
    store.apply("load", lambda t: Changes(append={"purchases": orders(spark, [(i, "PENDING") for i in range(40)])}))
    def put(rows):
        return lambda t: Changes(remove={"purchases": orders(spark, rows)}, append={"purchases": orders(spark, rows)})

    store.apply("first edit", put([(5, "RECEIVED")]))
    before = folders(store, "purchases")
    store.apply("second edit", put([(31, "RECEIVED"), (41, "PENDING")]))
    kept = {f.rsplit("=", 1)[1] for f in before & folders(store, "purchases") if "stretch=" in f}
    assert kept == {"0", "1", "2"}
    found = {r.purchase_id: r.status for r in store.tables().purchases.collect()}
    assert store.tables().purchases.count() == 41
    assert {i for i, status in found.items() if status == "RECEIVED"} == {5, 31}


def test_two_runs_at_the_same_time_are_noticed(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    version = latest_version(spark, store.root)
    for _ in range(2):
        store._publish(version | {"number": 1})
    with pytest.raises(RuntimeError, match="at the same time"):
        store.tables().purchases


def test_receiving_over_one_store_adds_each_line_once(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.apply("load", lambda t: Changes(append={"purchases": orders(spark, [(1, "PENDING"), (2, "pending"), (3, None)]),
                                                  "purchase_items": lines(spark, [(1, 1, 7, 2, None), (2, 1, 7, 3, None), (3, 2, 7, 9, None)])}))
    asked = spark.createDataFrame([(1,), (1,), (2,), (3,)], "purchase_id long")
    assert postings.receive_purchases(spark, store.location, asked, NOW).count() == 2
    assert postings.receive_purchases(spark, store.location, asked, NOW).count() == 0
    ledger = store.tables().ledger
    assert ledger.agg(F.count("*"), F.sum("quantity_change")).first()[:] == (2, 5)
    assert {r.purchase_id: r.status for r in store.tables().purchases.collect()} == {1: "RECEIVED", 2: "pending", 3: None}


def test_cart_takes_date_and_status_of_its_first_line_that_has_them(spark):
    products = spark.createDataFrame([(10, True), (11, False)], "product_id long, is_active boolean")
    vendors, ids = spark.createDataFrame([(1,)], "vendor_id long"), spark.createDataFrame([(1, 1)], "purchase_id long, id long")
    day = dt.date(2031, 3, 1)
    cart = spark.createDataFrame(
        [(1, 1, 11, 1, 1, 1, None, "PENDING"), (1, 2, 10, 1, 1, 1, day, None), (1, 3, 10, 1, 1, 1, day + dt.timedelta(9), "RECEIVED")],
        "cart_id long, line_no int, product_id long, quantity int, vendor_id long, cost_price int, po_date date, status string")
    order = posting_ops.split_purchase_orders(products, vendors, ids, ids, cart.withColumn("cost_price", F.col("cost_price").cast("decimal(12,2)")),
                                              NOW).lines.first()
    assert (order.purchase_date, order.status, order.line_count) == (dt.datetime(2031, 3, 1, 18), "PENDING", 2)
