"""Customer versions, overlapping exports, product pairs, delivery predictions and catalog tables."""

import datetime as dt
import statistics

import pytest
from pyspark.sql import functions as F

from mercato.operators.overlaps import OVERLAPPING_EXPORTS_SQL
from mercato.plans import jobs
from mercato.plans.customers import CUSTOMER_HISTORY_SQL, customer_history
from mercato.plans.delivery_times import predict_delivery_minutes
from mercato.plans.products import PRODUCTS_BOUGHT_TOGETHER_SQL, products_bought_together
from mercato.sources.catalog import RECREATE_WAREHOUSE_SQL
from mercato.sources.tables import LANDING_SCHEMA, order_lines
from tests.oracle import assert_same, duck

STATEMENTS = {"customer_history": CUSTOMER_HISTORY_SQL, "overlapping_exports": OVERLAPPING_EXPORTS_SQL,
              "products_bought_together": PRODUCTS_BOUGHT_TOGETHER_SQL, "manage_warehouse_tables": RECREATE_WAREHOUSE_SQL}


@pytest.mark.parametrize("name", STATEMENTS)
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_matches_sql(spark, name, folder, request):
    d = request.getfixturevalue(folder)
    assert_same(getattr(jobs, name)(spark, d), duck(d), STATEMENTS[name])


def test_returning_values_start_a_version(spark):
    at = lambda day, hour=0: dt.datetime(2024, 7, day, hour, tzinfo=dt.timezone.utc)
    record = lambda points: f'{{"Customer ID": "c1", "Loyalty Points": {points}}},'
    json_name, csv_name = "Market 1 Customers 1.json", "Market 1 Customers 2.csv"
    lines = [(json_name, 0, "[", at(1)), (json_name, 1, record(5), at(1)), (json_name, 2, record(7), at(2)),
             (json_name, 3, record(7), at(3)), (json_name, 4, record(5), at(4)), (json_name, 5, "]", at(4)),
             (csv_name, 0, "Customer ID", at(4)), (csv_name, 1, "c1,,,,,,8", at(4)), ("Customers.json", 1, record(9), at(5))]
    got = customer_history(spark.createDataFrame(lines, LANDING_SCHEMA)).orderBy("valid_from").collect()
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert [(r.loyalty_points, utc(r.valid_from), utc(r.valid_to)) for r in got] == [
        (5, at(1), at(2)), (7, at(2), at(4)), (8, at(4), None)]


def test_large_orders_are_paired_in_parts(spark):
    rows = [("big", f"s{i}") for i in range(40)] + [("small", "s1"), ("small", "s2"), ("one", "s1"), ("one", None)]
    frame = spark.createDataFrame(rows * 2, "order_id string, sku string")
    got = {r[:2]: r[2:] for r in map(tuple, products_bought_together(frame, part=7).collect())}
    assert len(got) == 40 * 39 // 2 and got["s1", "s2"] == (2, 3, 2, 2 / 3, 1.0, 2 * 3 / 6)


def test_predictions_beat_the_median_and_ignore_later_fields(spark, data_root, scratch):
    lines = order_lines(spark, f"{data_root}/sf0.1")
    cutoff = dt.datetime(2024, 6, 1, tzinfo=dt.timezone.utc)
    rows = predict_delivery_minutes(lines, f"{scratch}/a").collect()
    past = [r.m for r in lines.groupBy("order_id").agg(F.min("order_time").alias("o"), F.min("delivery_time").alias("d"))
            .where(F.col("o") < F.lit(cutoff)).select(((F.unix_micros("d") - F.unix_micros("o")) / 60e6).cast("long").alias("m"))
            .where("m >= 0").collect()]
    known = [r for r in rows if r.actual_minutes is not None and r.actual_minutes >= 0]
    error = lambda predict: statistics.mean(abs(r.actual_minutes - predict(r)) for r in known)
    assert len(known) >= 200 and error(lambda r: r.predicted_minutes) < 0.9 * error(lambda r: statistics.median(past))
    recent = F.col("order_time") >= F.lit(cutoff)
    changed = lines.withColumns({c: F.when(recent, None).otherwise(F.col(c)) for c in
                                 ("pickup_time", "delivery_time", "order_status", "ratings", "reviews")})
    again = {r.order_id: r.predicted_minutes for r in predict_delivery_minutes(changed, f"{scratch}/b").collect()}
    assert again == {r.order_id: r.predicted_minutes for r in rows}


def test_one_market_is_read_alone(spark, sf0001):
    first = jobs.manage_warehouse_tables(spark, sf0001).collect()
    assert sorted(first) == sorted(jobs.manage_warehouse_tables(spark, sf0001).collect())
    one = spark.table("warehouse.orders").where("market = 1")
    assert "PartitionFilters: [isnotnull(market" in one._jdf.queryExecution().toString()
