import uuid

from pyspark.sql import functions as F

from larder.sources.jdbc import append_jdbc, read_jdbc_table
from larder.sources.tables import read_table


def test_ledger_round_trip_through_embedded_database(spark, sf0001):
    # An in-memory embedded database inside the Spark JVM: no server and no port.
    url = f"jdbc:derby:memory:larder{uuid.uuid4().hex};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    ledger = read_table(spark, sf0001, "inventory_ledger")
    append_jdbc(ledger, url, "inventory_ledger", props, batch_size=500)
    append_jdbc(ledger.limit(10), url, "inventory_ledger", props)
    back = read_jdbc_table(spark, url, "inventory_ledger", props, partition_column="product_id",
                           lower_bound=0, upper_bound=5000, num_partitions=4)
    assert [(f.name, f.dataType) for f in back.schema] == [(f.name, f.dataType) for f in ledger.schema]
    assert back.rdd.getNumPartitions() == 4
    want = ledger.agg(F.count("*"), F.sum("quantity_change")).first()
    got = back.agg(F.count("*"), F.sum("quantity_change")).first()
    assert got[0] == want[0] + 10
    assert got[1] is not None and back.subtract(ledger).count() == 0 and ledger.subtract(back).count() == 0
