import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import postings
from larder.plans import postings as jobs
from tests.oracle import assert_matches, duck

CASES = [
    (jobs.post_sales, postings.POST_SALES_SQL),
    (jobs.split_purchase_orders, postings.SPLIT_PURCHASE_ORDERS_SQL),
    (jobs.post_purchase_receipts, postings.POST_PURCHASE_RECEIPTS_SQL),
    (jobs.cart_totals, postings.CART_TOTALS_SQL),
    (jobs.draft_purchase_lines, postings.DRAFT_PURCHASE_LINES_SQL),
    (jobs.reorder_purchase_orders, postings.REORDER_PURCHASE_ORDERS_SQL),
    (jobs.suggest_to_receive, postings.SUGGEST_TO_RECEIVE_SQL),
]

NOW = dt.datetime(2031, 3, 31, 18, 0, 0)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_matches(job(spark, location), duck(location), sql)


def test_sale_posting_ids_and_ledger(spark, sf001):
    run = jobs.post_sales_run(spark, sf001)
    sales = spark.read.parquet(f"{sf001}/sale_headers.parquet")
    items = spark.read.parquet(f"{sf001}/sale_items.parquet")
    top_sale = sales.agg(F.max("sale_id")).first()[0]
    top_item = items.agg(F.max("id")).first()[0]
    headers = run.headers.collect()
    lines = run.items.collect()
    assert len({h.sale_id for h in headers}) == len(headers) and min(h.sale_id for h in headers) == top_sale + 1
    assert sorted(r.id for r in lines) == list(range(top_item + 1, top_item + 1 + len(lines)))
    assert {r.sale_id for r in lines} == {h.sale_id for h in headers}
    ledger = run.ledger.agg(F.sum("quantity_change"), F.count("*")).first()
    assert ledger[0] == -sum(r.quantity for r in lines) and ledger[1] == len(lines)
    total_in = spark.read.parquet(f"{sf001}/cart_lines.parquet").filter("cart_type = 'SALE'").count()
    assert run.rejects.count() + len(lines) == total_in


def _cart(spark, rows, status):
    schema = ("cart_id long, line_no int, product_id long, quantity int, vendor_id long, cost_price decimal(12,2), "
              "po_date date, status string")
    return spark.createDataFrame([(1, i + 1, p, q, v, Decimal(c), dt.date(2031, 3, 20), status)
                                  for i, (v, p, q, c) in enumerate(rows)], schema)


def test_vendor_split_by_hand(spark):
    products = spark.createDataFrame([(10, True), (11, True)], "product_id long, is_active boolean")
    vendors = spark.createDataFrame([(1, "A"), (2, "B")], "vendor_id long, name string")
    purchases = spark.createDataFrame([(7,)], "purchase_id long")
    items = spark.createDataFrame([(40,)], "id long")
    rows = [(2, 10, 3, "5.00"), (1, 11, 1, "20.00"), (2, 10, 2, "4.50")]
    for status, ledger_rows in (("RECEIVED", 3), ("PENDING", 0), ("CANCELLED", 0)):
        posting = postings.split_purchase_orders(products, vendors, purchases, items, _cart(spark, rows, status), NOW)
        orders = sorted(posting.lines.collect(), key=lambda r: r.order_seq)
        assert [(o.vendor_id, o.line_count, o.total_amount) for o in orders] == [
            (2, 2, Decimal("24.00")), (1, 1, Decimal("20.00"))]
        assert orders[0].purchase_date == dt.datetime(2031, 3, 20, 18, 0)
        assert sorted(h.purchase_id for h in posting.headers.collect()) == [8, 9]
        assert posting.ledger.count() == ledger_rows


def test_receiving_twice_adds_nothing(spark):
    purchases = spark.createDataFrame([(8, "PENDING"), (9, "RECEIVED"), (10, "pending")],
                                      "purchase_id long, status string")
    items = spark.createDataFrame([(1, 8, 10, 3), (2, 8, 10, 2), (3, 9, 11, 1), (4, 10, 12, 5)],
                                  "id long, purchase_id long, product_id long, quantity int")
    first = postings.receive_purchases(purchases, items, purchases.select("purchase_id"), NOW)
    assert sorted(r.purchase_item_id for r in first.ledger.collect()) == [1, 2]
    again = postings.receive_purchases(first.purchases, items, purchases.select("purchase_id"), NOW)
    assert again.ledger.count() == 0
    assert {r.purchase_id: r.status for r in first.purchases.collect()} == {8: "RECEIVED", 9: "RECEIVED", 10: "pending"}


def test_suggest_to_receive_raises_stock_by_ordered_quantity(spark, sf001):
    out = jobs.suggest_to_receive(spark, sf001)
    drafted = jobs.reorder_purchase_orders(spark, sf001).agg(F.sum("units")).first()[0]
    sums = out.agg(F.sum("received"), F.sum(F.col("stock_after") - F.col("stock_before"))).first()
    assert sums[0] == drafted == sums[1]


def test_draft_overrides_and_ratio(spark):
    suggestions = spark.createDataFrame([(1, 10, "PENDING"), (2, 5, "PENDING"), (3, 0, "PENDING"), (4, 7, "CLOSED")],
                                        "product_id long, recommended_quantity long, status string")
    products = spark.createDataFrame([(i, Decimal("10.05"), True) for i in range(1, 5)],
                                     "product_id long, selling_price decimal(12,2), is_active boolean")
    vendors = spark.createDataFrame([(1, 9)], "product_id long, vendor_id long")
    drafts = {r.product_id: r for r in postings.draft_purchase_lines(suggestions, products, vendors).collect()}
    assert set(drafts) == {1, 2}
    assert drafts[1].cost_price == Decimal("7.04") and drafts[1].vendor_id == 9 and drafts[2].vendor_id is None
    full = postings.draft_purchase_lines(suggestions, products, vendors, cost_ratio=1.0).collect()
    assert {r.cost_price for r in full} == {Decimal("10.05")}
    overrides = spark.createDataFrame([(1, 3, None), (2, None, Decimal("1.50"))],
                                      "product_id long, quantity long, cost_price decimal(12,2)")
    changed = {r.product_id: r for r in postings.draft_purchase_lines(suggestions, products, vendors,
                                                                        overrides=overrides).collect()}
    assert (changed[1].quantity, changed[1].cost_price, changed[1].line_total) == (3, Decimal("7.04"), Decimal("21.12"))
    assert (changed[2].quantity, changed[2].cost_price) == (5, Decimal("1.50"))


def test_append_keeps_existing_rows(spark, sf0001):
    ledger = spark.read.parquet(f"{sf0001}/inventory_ledger.parquet")
    # Made-up receipt rows, one an exact copy of an existing row: both must stay.
    batch = ledger.limit(1).unionByName(ledger.limit(1).withColumn("quantity_change", F.lit(99)))
    after = jobs.append_ledger_rows(spark, sf0001, batch)
    assert after.count() == ledger.count() + 2
    assert after.exceptAll(ledger).count() == 2 and ledger.exceptAll(after).count() == 0


def test_receive_job_only_pending_requested(spark, sf0001):
    purchases = spark.read.parquet(f"{sf0001}/purchases.parquet")
    items = spark.read.parquet(f"{sf0001}/purchase_items.parquet")
    some = purchases.filter("status = 'PENDING'").select("purchase_id").limit(3)
    wanted = {r.purchase_id for r in some.collect()}
    rows = jobs.receive_purchases(spark, sf0001, some.unionByName(purchases.filter("status <> 'PENDING'")
                                                                   .select("purchase_id").limit(2)))
    assert {r.reference_id for r in rows.collect()} <= wanted
    assert rows.count() == items.filter(F.col("purchase_id").isin(list(wanted))).count()
