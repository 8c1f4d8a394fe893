import contextlib
import io

from larder.operators.joins import join_small


def test_same_rows_broadcast_or_shuffled(spark):
    # A hot key holding most rows, plus keys absent from the small side.
    big = spark.createDataFrame([(1 if i % 3 else i, i) for i in range(3000)], "k long, v long")
    small = spark.createDataFrame([(1,), (3,), (9,)], "k long")
    for how in ("inner", "left_semi", "left_anti"):
        broadcast = join_small(big, small, "k", how)
        shuffled = join_small(big, small, "k", how, max_rows=0)
        assert sorted(broadcast.collect()) == sorted(shuffled.collect())
    plan = io.StringIO()
    with contextlib.redirect_stdout(plan):
        join_small(big, small, "k").explain()
    assert "BroadcastHashJoin" in plan.getvalue()
