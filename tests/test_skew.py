"""Skewed inputs: a third of the rows on one key and a third with a null key."""

from pyspark.sql import functions as F

from mercato.operators.enrich import enrich_orders, left_join_spreading_nulls
from mercato.plans import analytics as A


def _skewed(spark, n=30_000):
    # made-up order lines: one hot customer, many null customer ids, a long tail
    rows = []
    for i in range(n):
        if i % 3 == 0:
            cid = None
        elif i % 3 == 1:
            cid = "hot"
        else:
            cid = f"c{i % 500}"
        rows.append((f"o{i // 2}", cid, "mch_hot" if i % 3 else f"m{i % 50}", float(i % 7)))
    return spark.createDataFrame(rows, "order_id string, customer_id string, merchant_id string, "
                                       "total_price double")


def test_enrich_orders_under_skew(spark):
    orders = _skewed(spark)
    customers = spark.createDataFrame(
        [("hot", "2024", "iOS", 1, False), ("hot", "2023", "Web", 2, True)]
        + [(f"c{k}", "2022", "Android", k, False) for k in range(0, 500, 2)],
        "customer_id string, created_at string, last_used_platform string, loyalty_points int, "
        "is_blocked boolean")
    out = enrich_orders(orders, customers)
    n_null = orders.where("customer_id is null").count()
    n_hot = orders.where("customer_id = 'hot'").count()
    n_tail = orders.where("customer_id like 'c%'").count()
    assert out.count() == n_null + 2 * n_hot + n_tail
    assert out.where("customer_id is null and created_at is null").count() == n_null
    assert out.where("customer_id = 'c1'").where("created_at is not null").count() == 0


def test_null_keys_spread_over_partitions(spark):
    orders = _skewed(spark)
    right = spark.createDataFrame([("hot", 1)], "customer_id string, v int")
    salted = left_join_spreading_nulls(orders, right, "customer_id", ["v"])
    assert salted.count() == orders.count()
    lk = orders.select(F.coalesce("customer_id", F.pmod(F.xxhash64(*orders.columns), F.lit(65536))
                                  .cast("string")).alias("_jk")).where("_jk != 'hot'")
    sizes = (lk.repartition(16, "_jk").groupBy(F.spark_partition_id().alias("p")).count()
             .collect())
    biggest = max(r["count"] for r in sizes)
    assert biggest < 0.2 * orders.count()


def test_hot_merchant_aggregates_are_exact(spark):
    orders = _skewed(spark).withColumn("merchant_earning", F.col("total_price")) \
        .withColumn("market", F.lit(1))
    top = {r.merchant_id: r.earnings for r in A.top_merchants_per_market(orders).collect()}
    want = orders.where("merchant_id = 'mch_hot'").agg(F.sum("merchant_earning")).first()[0]
    assert top["mch_hot"] == want
