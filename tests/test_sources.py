import os
import uuid

import pytest
from pyspark.sql import functions as F

from mercato.operators import changes as CH
from mercato.operators.cleaning import normalize_columns
from mercato.plans import sql as S
from mercato.sources import tables
from tests.oracle import assert_same, duck, normalise


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_ad_hoc_sql_and_change_detection_match_duckdb(spark, request, which):
    d = request.getfixturevalue(which)
    got = S.run_sql(spark, S.AD_HOC_SQL, tables.customer_records(spark, d),
                    tables.order_lines(spark, d), tables.delivery_tasks(spark, d))
    assert_same(got, duck(d), S.AD_HOC_SQL)
    assert_same(CH.detect_changed_files(tables.file_snapshots(spark, d)), duck(d),
                CH.DETECT_CHANGED_FILES_SQL)


def test_change_detection_cases(spark):
    # made-up polls: a file unchanged, one edited, one new and one that vanishes and returns
    rows = [(1, "same", "a"), (1, "edited", "b"), (1, "gone", "c"),
            (2, "same", "a"), (2, "edited", "b2"), (2, "new", "d"),
            (3, "same", "a"), (3, "edited", "b2"), (3, "new", "d"), (3, "gone", "c")]
    snaps = spark.createDataFrame(rows, "poll_id long, file_name string, md5 string")
    got = sorted(tuple(r) for r in CH.detect_changed_files(snaps).collect())
    assert got == [(2, "edited", "modified"), (2, "new", "new")]


def test_normalize_columns_keeps_other_characters(spark):
    df = spark.createDataFrame([(1, 2, 3)], "`Number of employees` int, `Distance (in km)` int, "
                                            "`Total_Time_Taken(min)` int")
    assert normalize_columns(df).columns == ["number_of_employees", "distance_(in_km)",
                                             "total_time_taken(min)"]


def test_file_readers_round_trip(spark, scratch, sf0001):
    import json as _json

    from mercato.schemas import CUSTOMER_FIELDS, ORDER_FIELDS
    from mercato.sources.files import read_by_format

    folder = os.path.join(scratch, "exports")
    os.makedirs(folder)
    customers = tables.customer_records(spark, sf0001).where("market = 1").orderBy(
        "customer_id").limit(20).collect()
    with open(os.path.join(folder, "Market 1 Customers.json"), "w") as f:
        recs = [{raw: r[name] for raw, name, _ in CUSTOMER_FIELDS} for r in customers]
        f.write(_json.dumps(recs, indent=1))
    source = tables.order_lines(spark, sf0001).where("market = 2")
    for c in ("order_time", "pickup_time", "delivery_time"):  # exports carry whole seconds
        source = source.withColumn(c, F.date_trunc("second", c))
    orders = spark.createDataFrame(source.limit(30).collect(), source.schema)
    staged = os.path.join(scratch, "staged")
    (orders.drop("market").toDF(*[raw for raw, _, _ in ORDER_FIELDS]).coalesce(1).write
     .option("header", "true").option("escape", '"').option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false")
     .option("timestampFormat", "yyyy-MM-dd HH:mm:ss").csv(staged))
    part = [p for p in os.listdir(staged) if p.endswith(".csv")][0]
    os.rename(os.path.join(staged, part), os.path.join(folder, "Market 2 Orders.csv"))

    got_c = read_by_format(spark, [os.path.join(folder, "Market 1 Customers.json")],
                           CUSTOMER_FIELDS)
    assert {r.market for r in got_c.collect()} == {1}
    assert normalise([tuple(r)[:9] for r in got_c.drop("file_name", "file_format").collect()]) \
        == normalise([tuple(r) for r in customers])
    got_o = read_by_format(spark, [os.path.join(folder, "Market 2 Orders.csv")], ORDER_FIELDS)
    want = [tuple(r) for r in orders.collect()]
    assert normalise([tuple(r) for r in got_o.drop("file_name", "file_format").collect()]) \
        == normalise(want)


def test_catalog_tables(spark, scratch):
    from mercato.sources import catalog

    catalog.create_tables(spark, "mercato_test_db", os.path.join(scratch, "db"))
    names = {r.tableName for r in catalog.show_tables(spark, "mercato_test_db").collect()}
    assert names >= {"customer_records", "order_lines", "delivery_tasks"}
    cols = [r.col_name for r in catalog.describe_table(spark, "mercato_test_db",
                                                       "customer_records").collect()]
    assert "customer_id" in cols and "market" in cols
    catalog.drop_tables(spark, "mercato_test_db")
    assert catalog.show_tables(spark, "mercato_test_db").count() == 0


def test_plain_delivery_join_repeats_tasks(spark):
    from mercato.operators.enrich import enrich_deliveries, enrich_deliveries_plain, enrich_orders

    # made-up order with three lines and one delivery task
    orders = spark.createDataFrame([("7", "c"), ("7", "c"), ("7", "c")],
                                   "order_id string, customer_id string")
    customers = spark.createDataFrame([("c", "2024", "iOS", 1, False)],
                                      "customer_id string, created_at string, "
                                      "last_used_platform string, loyalty_points int, "
                                      "is_blocked boolean")
    tasks = spark.createDataFrame([("t", "ORD-7-1")], "task_id string, order_id string")
    assert enrich_deliveries(tasks, orders, customers).count() == 1
    assert enrich_deliveries_plain(tasks, enrich_orders(orders, customers)).count() == 3


def test_typed_csv_takes_only_decimal_numbers(spark, scratch):
    from pyspark.sql import types as T

    from mercato.schemas import ORDER_FIELDS
    from mercato.sources.files import read_by_format, read_csv_typed
    path = os.path.join(scratch, "Market 1 Orders.csv")
    with open(path, "w") as f:
        f.write("Order ID,Distance (in km)\na,12d\nb,1.5\nc,NaN\nd,\n")
    schema = T.StructType().add("Order ID", "string").add("Distance (in km)", "double")
    assert [r[1] for r in read_csv_typed(spark, [path], schema).orderBy("`Order ID`").collect()] == [None, 1.5, None, None]
    assert read_by_format(spark, ["notes.txt"], ORDER_FIELDS).columns == read_by_format(spark, [path], ORDER_FIELDS).columns


def test_csv_export_queries_scan_their_lines_once(spark, sf0001):
    from mercato.plans import jobs
    for job in (jobs.parse_order_exports, jobs.late_order_lines, jobs.repair_delivery_exports,
                jobs.quarantine_bad_delivery_lines, jobs.normalize_export_headers):
        plan = job(spark, sf0001)._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("Relation [") == 1 and "Join" not in plan, job.__name__
