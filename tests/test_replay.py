"""The replay of the reorder rule: against SQL, and day by day by hand."""

import datetime as dt

import pytest

from larder.operators.replay import REORDER_REPLAY_SQL, reorder_replay
from larder.plans import replenishment as plans
from tests.oracle import assert_matches, duck


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_matches_sql(spark, request, which):
    location = request.getfixturevalue(which)
    assert assert_matches(plans.reorder_replay(spark, location), duck(location), REORDER_REPLAY_SQL)


def test_days_by_hand(spark):
    """Five days. Product 1 starts with 6 units, sells 4 a day and waits two days for orders; product 2 never moved and needs no stock;
    product 3 is inactive; product 4 owes units, so it starts empty, and its vendor is unknown."""
    first = dt.date(2031, 3, 1)
    days = [first + dt.timedelta(days=d) for d in range(5)]
    products = spark.createDataFrame([(1, True, 2), (2, True, 0), (3, False, 5), (4, True, None)], "product_id long, is_active boolean, reorder_threshold int")
    sales = spark.createDataFrame([*enumerate(days)], "sale_id long, sale_date date")
    items = spark.createDataFrame([(i, 1, 4) for i in range(5)] + [(0, 3, 9), (4, 4, 3), (3, 4, -7)], "sale_id long, product_id long, quantity int")
    ledger = spark.createDataFrame([(1, 6, first - dt.timedelta(days=1)), (1, 100, first), (4, -5, first - dt.timedelta(days=9))],
                                   "product_id long, quantity_change int, transaction_date date")
    vendors = spark.createDataFrame([(7, 2), (8, None)], "vendor_id long, lead_time_days int")
    supplied = spark.createDataFrame([(1, 7), (2, 8)], "product_id long, vendor_id long")
    found = {r.product_id: tuple(r)[1:] for r in reorder_replay(
        products, sales, items, ledger, supplied, vendors, days[-1], days=5).collect()}
    # Day 0: 2 left, 116 ordered (29.4 * 4 - 2 = 115.6). Day 1: 2 lost, none left. Day 2: 116 arrive, then 4 a day.
    assert found[1] == (20, 2, 1, 116, 1, 104)
    assert found[2] == (0, 0, 0, 0, 5, 0)
    # Day 0: 20 ordered, twice the usual threshold; they arrive on day 1 and serve day 4. 17 left is above 8.4 * 1.5.
    assert found[4] == (3, 0, 1, 20, 1, 17)
    assert set(found) == {1, 2, 4}
