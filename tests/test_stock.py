import pytest

from larder.operators import stock as ops


def _stock_rows(spark, rows):
    schema = ("product_id long, sku string, name string, category string, selling_price decimal(12,2), "
              "is_active boolean, current_stock long, threshold int")
    return spark.createDataFrame(rows, schema)


def test_alert_classes_by_hand(spark):
    # (stock, threshold) pairs with the class each must get.
    cases = [(-3, 10, "HIGH"), (0, 0, "HIGH"), (1, 10, "MEDIUM"), (10, 10, "MEDIUM"), (11, 10, None),
             (50, 2, None), (51, 10, "over"), (100, 20, None), (101, 20, "over")]
    stock = _stock_rows(spark, [(i, f"S{i}", f"P{i}", None, None, True, s, t) for i, (s, t, _) in enumerate(cases)])
    alerts = {r.product_id: r.severity for r in ops.stock_alerts(stock).collect()}
    over = {r.product_id for r in ops.overstock_alerts(stock).collect()}
    for i, (_, _, want) in enumerate(cases):
        if want == "over":
            assert i in over and i not in alerts
        else:
            assert alerts.get(i) == want and i not in over


def test_health_score_exact_integers(spark):
    # 29 healthy of 100 active products must score 29, not 28.
    rows = [(i, "s", "n", None, None, True, 100 if i < 29 else 0, 10) for i in range(100)]
    row = ops.health_score(_stock_rows(spark, rows)).collect()[0]
    assert (row.active_products, row.reorder_count, row.health_score, row.healthy) == (100, 71, 29, False)
    empty = ops.health_score(_stock_rows(spark, [])).collect()[0]
    assert (empty.active_products, empty.health_score, empty.healthy) == (0, 100, True)
