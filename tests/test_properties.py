"""Properties on generated inputs, checked against plain Python."""

import datetime as dt
from decimal import Decimal

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st_
from pyspark.sql import functions as F

from larder.operators import postings
from larder.operators import stock as st
from larder.operators.ids import allocate_ids

SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))

PRODUCTS = ("product_id long, sku string, name string, category string, unit string, selling_price decimal(12,2), "
            "reorder_threshold int, is_active boolean")
LEDGER = "product_id long, transaction_type string, reference_id long, quantity_change int, transaction_date timestamp_ntz"

products_ = st_.lists(st_.tuples(st_.integers(1, 12), st_.one_of(st_.none(), st_.integers(0, 30)), st_.booleans()),
                      max_size=10, unique_by=lambda r: r[0])
ledger_ = st_.lists(st_.tuples(st_.integers(0, 14), st_.integers(-40, 40)), max_size=40)


@SETTINGS
@given(products_, ledger_, st_.integers(1, 7))
def test_stock_classes_match_python(spark, products, moves, parts):
    prods = spark.createDataFrame([(p, f"S{p}", f"N{p}", None, None, None, t, a) for p, t, a in products], PRODUCTS)
    # Identical movement rows are allowed and each counts.
    ledger = spark.createDataFrame([(p, "SALE", None, q, dt.datetime(2031, 1, 1)) for p, q in moves],
                                   LEDGER).repartition(parts)
    stock = st.stock_levels(prods, ledger)
    got = {r.product_id: (r.current_stock, r.threshold) for r in stock.collect()}
    want = {p: (sum(q for pid, q in moves if pid == p), 10 if t is None else t) for p, t, _ in products}
    assert got == want
    active = {p for p, _, a in products if a}
    low = {r.product_id for r in st.low_stock(stock).collect()}
    out = {r.product_id for r in st.out_of_stock(stock).collect()}
    need = {r.product_id for r in st.reorder_needed(stock).collect()}
    assert low == {p for p in active if 0 < want[p][0] <= want[p][1]}
    assert out == {p for p in active if want[p][0] <= 0}
    assert not (low & out) and low | out == need
    assert st.quantity_on_hand(ledger).first()[0] == sum(q for _, q in moves)


@SETTINGS
@given(st_.lists(st_.tuples(st_.integers(0, 5), st_.integers(0, 50)), max_size=60, unique=True),
       st_.integers(0, 1000), st_.integers(1, 9), st_.booleans())
def test_ids_dense_unique_and_stable(spark, keys, after, parts, ordered):
    df = spark.createDataFrame(keys, "a long, b long")
    first = {(r.a, r.b): r.id for r in allocate_ids(df, ["a", "b"], "id", after, ordered).collect()}
    again = {(r.a, r.b): r.id for r in allocate_ids(df.repartition(parts), ["a", "b"], "id", after,
                                                     ordered).collect()}
    assert sorted(first.values()) == list(range(after + 1, after + 1 + len(keys)))
    assert first == again
    if ordered:
        assert [first[k] for k in sorted(keys)] == sorted(first.values())


lines_ = st_.lists(st_.tuples(st_.integers(1, 3), st_.integers(1, 4), st_.integers(-1, 5),
                              st_.one_of(st_.none(), st_.integers(-2, 500))), min_size=1, max_size=12)


@SETTINGS
@given(lines_)
def test_vendor_split_conserves_accepted_lines(spark, rows):
    products = spark.createDataFrame([(1, True), (2, True), (3, False)], "product_id long, is_active boolean")
    vendors = spark.createDataFrame([(1, "A"), (2, "B")], "vendor_id long, name string")
    purchases = spark.createDataFrame([(100,)], "purchase_id long")
    items = spark.createDataFrame([(500,)], "id long")
    schema = ("cart_id long, line_no int, product_id long, quantity int, vendor_id long, cost_price decimal(12,2), "
              "po_date date, status string")
    # Made-up purchase cart with vendor 3 unknown, product 3 inactive, product 4 missing and odd quantities/costs.
    cart = spark.createDataFrame(
        [(7, i + 1, p, q, v, None if c is None else Decimal(c) / 100, dt.date(2031, 3, 1), "RECEIVED")
         for i, (v, p, q, c) in enumerate(rows)], schema)
    posting = postings.split_purchase_orders(products, vendors, purchases, items, cart, dt.datetime(2031, 3, 31, 18))
    ok = [(v, p, q, c) for v, p, q, c in rows if v in (1, 2) and p in (1, 2) and q >= 1 and c is not None and c >= 0]
    orders = posting.lines.collect()
    assert sum(o.line_count for o in orders) == len(ok) == posting.ledger.count()
    assert sum(o.total_amount for o in orders) == sum(Decimal(c) / 100 * q for _, _, q, c in ok)
    assert posting.rejects.count() + len(ok) == len(rows)
    assert sorted(o.order_seq for o in orders) == list(range(1, len(orders) + 1))
    assert posting.items.agg(F.count_distinct("id")).first()[0] == len(ok)
