import datetime as dt
from decimal import Decimal

from larder.operators import catalog, registers

PURCHASES = "purchase_id long, vendor_id long, purchase_date timestamp_ntz, total_amount decimal(18,2), status string"


def test_purchase_labels(spark):
    rows = [(7, 1, dt.datetime(2031, 9, 4, 0, 5), Decimal("1234567.50"), "RECEIVED"),
            (1234, 1, dt.datetime(2031, 9, 4, 13, 30), None, "PENDING"),
            (8, None, None, Decimal("0.5"), "pending"), (9, None, None, Decimal("12"), None)]
    got = {r.purchase_id: r for r in registers.register_labels(spark.createDataFrame(rows, PURCHASES)).collect()}
    assert (got[7].po_label, got[7].date_text, got[7].amount_text, got[7].status_label) == (
        "PO-007", "04 Sep 2031, 12:05 AM", "₹1,234,567.50", "Received")
    assert (got[1234].po_label, got[1234].date_text, got[1234].amount_text, got[1234].status_label) == (
        "PO-1234", "04 Sep 2031, 01:30 PM", "₹0.00", "Pending")
    assert (got[8].date_text, got[8].amount_text, got[8].status_label) == ("N/A", "₹0.50", "Cancelled")
    assert got[9].status_label == "Cancelled"


def test_sale_and_product_labels(spark):
    sales = spark.createDataFrame([(42, dt.datetime(2031, 3, 31, 23, 59), Decimal("99.99"))],
                                  "sale_id long, sale_date timestamp_ntz, total_amount decimal(18,2)")
    row = registers.sale_labels(sales).first()
    assert (row.sale_label, row.date_text, row.amount_text) == ("SALE-42", "31 Mar 2031, 11:59 PM", "₹99.99")
    products = spark.createDataFrame(
        [(1, "007", "Nuts, salted", Decimal("1299.00"), True), (2, "SKU-1", "Crème", None, False)],
        "product_id long, sku string, name string, selling_price decimal(12,2), is_active boolean")
    got = {r.product_id: r for r in catalog.product_labels(products).collect()}
    assert (got[1].pick_label, got[1].price_text, got[1].status_label) == ("[007] Nuts, salted", "₹1,299.00", "Active")
    assert (got[2].pick_label, got[2].price_text, got[2].status_label) == ("[SKU-1] Crème", None, "Inactive")


def test_sales_periods(spark):
    as_of = dt.date(2031, 3, 31)
    sales = spark.createDataFrame(
        [(1, dt.datetime(2031, 3, 31, 8), None), (2, dt.datetime(2031, 3, 24, 0, 0), None),
         (3, dt.datetime(2031, 3, 23, 23, 59), None), (4, dt.datetime(2031, 4, 2, 9), None)],
        "sale_id long, sale_date timestamp_ntz, total_amount decimal(18,2)")
    items = spark.createDataFrame([(1, 1), (2, 1), (3, 2)], "id long, sale_id long")
    ids = {p: [r.sale_id for r in registers.sales_register(sales, items, p, as_of).collect()]
           for p in registers.PERIODS}
    assert ids == {"All": [4, 3, 2, 1], "Today": [1], "Last 7 Days": [4, 2, 1]}
    counts = {r.sale_id: r.items_count for r in registers.sales_register(sales, items, "All", as_of).collect()}
    assert counts == {1: 2, 2: 1, 3: 0, 4: 0}


def test_purchase_register_filters(spark):
    purchases = spark.createDataFrame(
        [(12, 1, None, None, "PENDING"), (13, 2, None, Decimal("5"), "RECEIVED"), (14, 3, None, None, "PENDING"),
         (15, None, None, None, "PENDING")], PURCHASES)
    items = spark.createDataFrame([(1, 12), (2, 12), (3, 13)], "id long, purchase_id long")
    vendors = spark.createDataFrame([(1, "Acme Foods"), (2, "acme "), (3, "")], "vendor_id long, name string")

    def ids(**kw):
        return sorted(r.purchase_id for r in registers.purchase_register(purchases, items, vendors, **kw).collect())

    assert ids() == [12, 13, 14, 15]
    assert ids(search="po-012") == [12] and ids(search="12") == [12] and ids(search="PO-x") == [12, 13, 14, 15]
    assert ids(search="ACME") == [12, 13]
    assert ids(vendor="acme ") == [13]
    assert ids(search="acme", status="PENDING") == [12]
    names = {r.purchase_id: (r.vendor_name, r.items_count, r.total_amount)
             for r in registers.purchase_register(purchases, items, vendors).collect()}
    assert names[14] == ("Unknown Vendor", 0, Decimal("0.00")) and names[15][0] == "Unknown Vendor"
    assert names[12] == ("Acme Foods", 2, Decimal("0.00"))


def test_search_terms_are_literal_and_case_blind(spark):
    from larder.operators import stock as st
    stock = spark.createDataFrame(
        [(1, "A_1", "50% OFF Tea", None, None, True, 0, 10), (2, "A11", "500 off tea", None, None, True, 1, 10),
         (3, "b-3", "Green TEA", None, None, True, 2, 10), (4, "c-4", "Coffee", None, None, True, 3, 10)],
        "product_id long, sku string, name string, category string, selling_price decimal(12,2), "
        "is_active boolean, current_stock long, threshold int")
    urgent = st.urgent_reorders(stock)

    def ids(term):
        return sorted(r.product_id for r in catalog.filter_by_name_or_sku(urgent, term).collect())

    assert ids("%") == [1] and ids("a_1") == [1] and ids("TeA") == [1, 2, 3] and ids(None) == [1, 2, 3, 4]
