"""Running the deliveries: the busiest moments, and orders set against their delivery tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.text import first_digit_run
from mercato.functions.time import utc_date
from mercato.session import materialize

_MICROS_PER_HOUR = 3_600_000_000


def peak_open_orders(order_lines: DataFrame) -> DataFrame:
    """Per market and UTC day: orders started, and the most orders under way when one of them starts.

    An order is under way from its first order time until just before its last delivery
    time. Orders without both, or delivered no later than ordered, are left out. Ties go
    to the earliest moment.

    The running count is kept per market and hour, on top of the orders still open when
    the hour begins, so that one busy market is counted by many tasks.
    """
    orders = (order_lines.groupBy("market", "order_id")
              .agg(F.min("order_time").alias("start"), F.max("delivery_time").alias("end"))
              .where(F.col("end") > F.col("start")))
    change = lambda at, started, ended: F.struct(F.col(at).alias("at"), F.lit(started).alias("started"),
                                                 F.lit(ended).alias("ended"))
    moments = (orders.select("market", F.inline(F.array(change("start", 1, 0), change("end", 0, 1))))
               .groupBy("market", "at").agg(F.sum("started").alias("started"), F.sum("ended").alias("ended"))
               .withColumn("hour", F.floor(F.unix_micros("at") / _MICROS_PER_HOUR)))
    moments = materialize(moments, "order-moments")
    change_so_far = F.sum(F.col("started") - F.col("ended"))
    earlier_hours = Window.partitionBy("market").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    hours = (moments.groupBy("market", "hour").agg(change_so_far.alias("change"))
             .select("market", "hour", F.coalesce(F.sum("change").over(earlier_hours), F.lit(0)).alias("open_before")))
    in_hour = Window.partitionBy("market", "hour").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    running = (moments.withColumn("change", change_so_far.over(in_hour)).join(hours, ["market", "hour"])
               .where("started > 0")
               .select("market", utc_date("at").alias("day"), "at", "started",
                       (F.col("open_before") + F.col("change")).alias("under_way")))
    return (running.groupBy("market", "day")
            .agg(F.sum("started").alias("orders_started"), F.max("under_way").alias("peak_orders"),
                 F.min_by("at", F.struct(-F.col("under_way"), "at")).alias("peak_time")))


PEAK_OPEN_ORDERS_SQL = """
WITH orders AS (
  SELECT market, order_id, min(order_time) AS s, max(delivery_time) AS e
  FROM order_lines GROUP BY ALL HAVING max(delivery_time) > min(order_time)),
moments AS (
  SELECT market, moment, sum(started) AS started, sum(sum(change)) OVER (PARTITION BY market ORDER BY moment) AS under_way
  FROM (SELECT market, s AS moment, 1 AS started, 1 AS change FROM orders
        UNION ALL SELECT market, e, 0, -1 FROM orders)
  GROUP BY market, moment)
SELECT market, CAST(moment AS DATE) AS day, CAST(sum(started) AS BIGINT) AS orders_started,
       CAST(max(under_way) AS BIGINT) AS peak_orders, arg_min(moment, (-under_way, moment)) AS peak_time
FROM moments WHERE started > 0 GROUP BY ALL
"""


def order_delivery_reconciliation(order_lines: DataFrame, delivery_tasks: DataFrame) -> DataFrame:
    """Orders and tasks per market, order status and delivery outcome.

    A task belongs to the order whose id is the first run of digits in its reference. An
    order is 'successful' with one successful task, 'unsuccessful' with other tasks only,
    and 'no_task' without any. Repeated lines and tasks count once.
    """
    tasks = materialize(
        delivery_tasks.select(first_digit_run("order_id").alias("order_id"), "task_id",
                              F.coalesce(F.col("task_status") == "Successful", F.lit(False)).alias("successful"))
        .where("order_id <> ''").groupBy("order_id", "task_id").agg(F.max("successful").alias("successful")),
        "tasks-of-orders")
    outcomes = tasks.groupBy("order_id").agg(
        F.when(F.max("successful"), "successful").otherwise("unsuccessful").alias("outcome"))
    orders = (order_lines.select("market", "order_status", "order_id").distinct()
              .join(outcomes, "order_id", "left").fillna("no_task", ["outcome"]))
    return (orders.join(tasks.select("order_id", "task_id"), "order_id", "left")
            .groupBy("market", "order_status", "outcome")
            .agg(F.countDistinct("order_id").alias("orders"), F.countDistinct("task_id").alias("tasks")))


ORDER_DELIVERY_RECONCILIATION_SQL = """
WITH tasks AS (
  SELECT regexp_extract(order_id, '[0-9]+') AS order_id, task_id, task_status FROM delivery_tasks),
outcomes AS (
  SELECT order_id, CASE WHEN bool_or(task_status = 'Successful') THEN 'successful' ELSE 'unsuccessful' END AS outcome
  FROM tasks WHERE order_id <> '' GROUP BY order_id)
SELECT o.market, o.order_status, coalesce(u.outcome, 'no_task') AS outcome,
       count(DISTINCT o.order_id) AS orders, count(DISTINCT t.task_id) AS tasks
FROM order_lines o LEFT JOIN outcomes u ON o.order_id = u.order_id
     LEFT JOIN tasks t ON t.order_id = u.order_id
GROUP BY ALL
"""
