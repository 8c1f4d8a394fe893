from decimal import Decimal

import pytest

from larder.operators import dashboard, registers
from larder.plans import reports as jobs
from tests.oracle import assert_matches, duck, rows_of


def test_dashboard_side_lists(spark, sf001):
    from larder.operators import stock as st
    bundle = jobs.dashboard_bundle(spark, sf001)
    con = duck(sf001)
    assert_matches(bundle.top_sellers, con, dashboard.TOP_SELLERS_SQL, ordered=True)
    assert_matches(bundle.urgent_reorders, con, st.URGENT_REORDERS_SQL, ordered=True)
    assert_matches(bundle.forecast_by_day, con, dashboard.FORECAST_BY_DAY_SQL, ordered=True)


def test_approx_top_sellers_within_error(spark, sf001):
    got = {r[0]: r[1] for r in rows_of(jobs.approx_top_sellers(spark, sf001))}
    exact = dict(duck(sf001).execute(
        "SELECT product_id, SUM(quantity) FROM sale_items GROUP BY product_id ORDER BY 2 DESC").fetchall())
    ranked = sorted(exact.values(), reverse=True)
    assert len(got) == min(20, len(exact))
    for pid, est in got.items():
        assert abs(est - exact[pid]) <= 0.01 * abs(exact[pid])
    must = {p for p, u in exact.items() if u >= 1.02 * ranked[19]}
    assert must <= set(got)


@pytest.mark.parametrize("term,expected", [("7", 7), ("PO-007", 7), ("po-7", 7), ("12", 12), ("po-012", 12),
                                           ("PO-x", None), ("acme", None)])
def test_order_number(term, expected):
    assert registers.order_number(term) == expected


def test_sales_search_counts(spark):
    # Made-up sale 10 with lines of Milk and Bread, total 90.00.
    sales = spark.createDataFrame([(10, None, Decimal("90.00"))], "sale_id long, sale_date timestamp_ntz, total_amount decimal(18,2)")
    items = spark.createDataFrame([(1, 10, 1), (2, 10, 2)], "id long, sale_id long, product_id long")
    products = spark.createDataFrame([(1, "Milk"), (2, "Bread")], "product_id long, name string")
    by_name = registers.search_sales(sales, items, products, "milk").collect()
    assert [(r.sale_id, r.items_count, float(r.total_amount)) for r in by_name] == [(10, 1, 90.0)]
    by_id = registers.search_sales(sales, items, products, "1").collect()
    assert [(r.sale_id, r.items_count) for r in by_id] == [(10, 2)]
    assert registers.search_sales(sales, items, products, "tea").count() == 0


def _alert_inputs(spark):
    stock = spark.createDataFrame(
        [(1, "S1", "Low", None, Decimal("2.00"), True, 0, 10), (2, "S2", "Some", None, None, True, 5, 10),
         (3, "S3", "Lots", None, Decimal("4.00"), True, 60, 10), (4, "S4", "Off", None, None, False, 0, 10)],
        "product_id long, sku string, name string, category string, selling_price decimal(12,2), "
        "is_active boolean, current_stock long, threshold int")
    products = spark.createDataFrame([(1, "S1", "Low", Decimal("2.00"), True), (4, "S4", "Off", None, False)],
                                     "product_id long, sku string, name string, selling_price decimal(12,2), "
                                     "is_active boolean")
    suggestions = spark.createDataFrame([(1, 30, "PENDING"), (4, 8, "PENDING"), (1, 9, "pending")],
                                        "product_id long, recommended_quantity long, status string")
    return stock, suggestions, products


def test_read_product_csv_job_writes_previews(spark, sf001):
    import uuid
    from larder.sources.sinks import run_folder
    run_id = f"previews-{uuid.uuid4().hex}"
    rows = jobs.read_product_csv(spark, sf001, run_id=run_id)
    assert_matches(rows, duck(sf001), "SELECT * FROM product_uploads")
    previews = spark.read.parquet(f"{run_folder(spark, 'read_product_csv', run_id)}/previews/attempt-*")
    per_file = {r.upload_file: r.n for r in previews.groupBy("upload_file").count().withColumnRenamed(
        "count", "n").collect()}
    stored = rows.groupBy("upload_file").count().collect()
    assert per_file == {r.upload_file: min(3, r["count"]) for r in stored}


def test_vendor_spend_adds_up_to_all_orders(spark, sf001):
    total = jobs.vendor_spend(spark, sf001).groupBy().sum("total_spend").first()[0]
    assert total == jobs.Tables(spark, sf001).purchases.groupBy().sum("total_amount").first()[0]
