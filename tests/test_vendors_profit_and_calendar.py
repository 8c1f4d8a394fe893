"""Vendors, profit, lead times and holidays; tables in the catalog; catalog edits on a writable store."""

import contextlib
import datetime as dt
import io
import tempfile
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from larder.operators import demand, documents, profit, replenishment, vendors
from larder.plans import catalog_jobs, vendor_jobs
from larder.plans import replenishment as plans
from larder.plans.reports import monthly_profit
from larder.sources.catalog import save_to_catalog
from larder.sources.store import Changes, Store
from larder.sources.tables import Tables
from tests.oracle import assert_matches, duck

CASES = [(plans.lead_time_reorder, replenishment.LEAD_TIME_REORDER_SQL), (vendor_jobs.delivery_times, vendors.DELIVERY_TIMES_SQL),
         (vendor_jobs.merge_vendors, vendors.MERGE_VENDORS_SQL), (monthly_profit, profit.MONTHLY_PROFIT_SQL)]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which, job, sql):
    location = request.getfixturevalue(which)
    assert_matches(job(spark, location), duck(location), sql)


def test_profit_by_hand(spark):
    """10 bought at 2.00, then 10 at 3.00; months that sell 12, -4 and 6, then 9 with only 6 left."""
    days = [dt.date(2031, m, 5) for m in (1, 2, 3, 4)]
    sales = spark.createDataFrame(list(enumerate(days)), "sale_id long, sale_date date")
    items = spark.createDataFrame([(i, 7, q, Decimal(5)) for i, q in enumerate((12, -4, 6, 9))] + [(99, 7, 50, Decimal(1))],
                                  "sale_id long, product_id long, quantity int, unit_price decimal(12,2)")
    purchases = spark.createDataFrame([(1, None, "RECEIVED"), (2, days[0], "RECEIVED"), (3, days[0], "PENDING")],
                                      "purchase_id long, purchase_date date, status string")
    bought = spark.createDataFrame([(5, 1, 7, 5, Decimal(3)), (6, 1, 7, 5, Decimal(3)), (8, 2, 7, 7, Decimal(2)), (9, 2, 7, 3, Decimal(2)),
                                    (1, 3, 7, 50, Decimal(1)), (2, 2, 7, 4, None)],
                                   "id long, purchase_id long, product_id long, quantity int, cost_price decimal(12,2)")
    found = profit.monthly_profit(sales, items, purchases, bought).orderBy("month").collect()
    assert [r.cost for r in found] == [26, -10, 16, 18] and [r.uncosted_units for r in found] == [0, 0, 0, 3]
    assert [r.profit for r in found] == [34, -10, 14, 27]


def test_merged_vendors_stay_merged(spark, odd, tmp_path):
    store = Store(spark, str(tmp_path / "store"), odd)
    first = vendor_jobs.merge_vendors(spark, store.location)
    before = {name: sorted(map(str, store.tables().read(name).collect())) for name in ("vendor_master", "purchases", "product_vendors", "cart_lines")}
    again = vendor_jobs.merge_vendors(spark, store.location)
    assert {name: sorted(map(str, store.tables().read(name).collect())) for name in before} == before
    assert first.agg(F.sum("merged")).first()[0] == Tables(spark, odd).vendors.count() and again.filter("merged > 1").count() == 0
    gone = Tables(spark, odd).vendors.join(first, "vendor_id", "left_anti").select("vendor_id")
    assert gone.count() and all(store.tables().read(name).join(gone, "vendor_id", "left_semi").count() == 0 for name in before)
    assert store.tables().purchases.count() == Tables(spark, odd).purchases.count()


def test_own_holidays_change_flags_and_forecasts(spark, sf0001):
    shop_days = spark.sql("select explode(sequence(date'2031-03-03', date'2031-04-20', interval 9 days)) as holiday_date")
    flags = {r.day: r.is_holiday for r in plans.calendar_features(spark, sf0001, shop_days).collect()}
    assert flags[dt.date(2031, 3, 3)] == 1 and flags[dt.date(2031, 1, 26)] == 0
    assert {r.day for r in plans.calendar_features(spark, sf0001).collect() if r.is_holiday} >= {dt.date(2031, 1, 26)}
    usual, own = (plans.forecast_demand(spark, sf0001, holidays=h).filter("fallback_reason is null").select("product_id", "step", "predicted_demand")
                  for h in (None, shop_days))
    assert usual.exceptAll(own).count() > 0
    assert demand.calendar_features(spark.createDataFrame([(None,)], "day date"), holidays=shop_days.limit(0)).first().is_holiday == 0


def test_lines_meet_their_documents_without_a_shuffle(spark, sf0001):
    spark.sql(f"CREATE DATABASE larder_documents LOCATION '{tempfile.mkdtemp(prefix='warehouse-')}'")
    location = save_to_catalog(spark, sf0001, "larder_documents", buckets=4)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = io.StringIO()
        with contextlib.redirect_stdout(plan):
            t = Tables(spark, location)
            found = documents.documents_with_lines(t.sales, t.sale_items, t.purchases, t.purchase_items)
            found.explain()
        assert "SortMergeJoin" in plan.getvalue() and "Exchange" not in plan.getvalue()
        assert_matches(found, duck(sf0001), documents.DOCUMENTS_WITH_LINES_SQL)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_catalog_edits_and_the_nightly_run_change_a_store(spark, sf0001, tmp_path):
    store = Store(spark, str(tmp_path / "store"), sf0001)
    old = store.tables().products
    some = old.filter("is_active").limit(3).select("product_id")
    ids = {r.product_id for r in some.collect()}
    after = catalog_jobs.set_products_active(spark, store.location, spark.createDataFrame([(i,) for i in ids], "product_id long"), False)
    assert after.count() == old.count() and after.exceptAll(old).count() == 3
    plans.run_plan(spark, store.location, use_model=False, run_id="night")
    t = store.tables()
    active = t.products.filter("is_active")
    kept = Tables(spark, sf0001).forecasts.join(active, "product_id", "left_anti").count()
    assert t.forecasts.count() == kept + 28 * active.count()
    assert t.suggestions.join(active, "product_id", "left_semi").groupBy("product_id").count().filter("count > 1").count() == 0
    counts = catalog_jobs.delete_products(spark, store.location, spark.createDataFrame([(i,) for i in ids], "product_id long"))
    for row in counts.collect():
        table = store.tables().read(row.table_name)
        assert table.count() == row.rows_after and table.filter(F.col("product_id").isin(*ids)).count() == 0


def test_store_without_tables_reads_empty(spark, tmp_path):
    store = Store(spark, str(tmp_path / "store"))
    store.apply("none", lambda t: Changes())
    assert plans.lead_time_reorder(spark, store.location).count() == 0 and vendor_jobs.merge_vendors(spark, store.location).count() == 0
