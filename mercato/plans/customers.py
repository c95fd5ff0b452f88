"""Customers over time: the history of their records, and scores of how they order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mercato.functions.text import entity_of_name, is_data_file_name, standalone_number
from mercato.operators.entities import parse_entity_lines
from mercato.operators.ranking import score_of, score_starts
from mercato.plans.exports import order_field_sql
from mercato.plans.ingest import _customer_columns_sql
from mercato.schemas import CUSTOMER_FIELDS, names
from mercato.session import materialize


def customer_history(lines: DataFrame) -> DataFrame:
    """Every version of every customer's record in the customer exports, with the time span in which it held.

    A version begins when a record differs from the one before it in any field,
    and ends where the next begins; the current one has no end. Records without a
    customer_id, and exports without a market, are left out. Of records written at
    the same time the last one of the greatest file name counts.
    """
    exports = lines.where((F.col("line_no") > 0) & is_data_file_name("file_name")
                          & (entity_of_name("file_name") == "customers")
                          & standalone_number("file_name").isNotNull())
    fields = names(CUSTOMER_FIELDS)
    records = (parse_entity_lines(exports, "customers", ("file_name", "line_no", "written_at"))
               .where("customer_id is not null").withColumn("market", standalone_number("file_name")))
    # One record per customer and time is left before the windows.
    last = records.groupBy("market", "customer_id", "written_at").agg(
        F.max_by(F.struct(*fields[1:]), F.struct("file_name", "line_no")).alias("record"))
    customer = Window.partitionBy("market", "customer_id").orderBy("written_at")
    before = F.lag(F.struct("record")).over(customer)
    versions = (last.withColumn("before", before)
                .where(F.col("before").isNull() | ~F.col("before.record").eqNullSafe(F.col("record"))))
    return versions.select("market", "customer_id", "record.*", F.col("written_at").alias("valid_from"),
                           F.lead("written_at").over(customer).alias("valid_to"))


def _csv_columns_sql() -> str:
    columns = []
    for k, (_, name, kind) in enumerate(CUSTOMER_FIELDS):
        field = f"CASE lower(f[{k + 1}]) WHEN 'true' THEN true WHEN 'false' THEN false END" \
            if kind.simpleString() == "boolean" else order_field_sql(k, kind)
        columns.append(f"{field} AS {name}")
    return ", ".join(columns)


CUSTOMER_HISTORY_SQL = f"""
WITH x AS (
  SELECT *, TRY_CAST(nullif(regexp_extract(' ' || file_name || ' ',
           '[^\\p{{L}}\\p{{Nd}}_]([0-9]+)[^\\p{{L}}\\p{{Nd}}_]', 1), '') AS INTEGER) AS market
  FROM (SELECT * FROM landing_lines UNION ALL SELECT * FROM landing_growth)
  WHERE line_no > 0 AND regexp_matches(file_name, '(csv|json)$') AND contains(lower(file_name), 'customers')),
j AS (
  SELECT *, CASE WHEN json_valid(raw) AND json_type(raw) = 'OBJECT' THEN raw END AS t
  FROM (SELECT *, regexp_replace(line, ',$', '') AS raw FROM x WHERE suffix(file_name, 'json'))),
c AS (
  SELECT *, regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,"]*),', 1) AS f FROM x WHERE suffix(file_name, 'csv')),
records AS (
  SELECT market, written_at, file_name, line_no, {_customer_columns_sql()} FROM j
  UNION ALL
  SELECT market, written_at, file_name, line_no, {_csv_columns_sql()} FROM c),
last AS (
  SELECT * FROM records WHERE customer_id IS NOT NULL AND market IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY market, customer_id, written_at
                             ORDER BY file_name DESC, line_no DESC) = 1),
compared AS (
  SELECT *, row(last_used_platform, is_blocked, created_at, language, outstanding_amount, loyalty_points,
                number_of_employees) AS record,
         lag(record) OVER w AS before, row_number() OVER w AS n
  FROM last WINDOW w AS (PARTITION BY market, customer_id ORDER BY written_at))
SELECT market, customer_id, last_used_platform, is_blocked, created_at, language, outstanding_amount,
       loyalty_points, number_of_employees, written_at AS valid_from,
       lead(written_at) OVER (PARTITION BY market, customer_id ORDER BY written_at) AS valid_to
FROM compared WHERE n = 1 OR record IS DISTINCT FROM before
"""


def customer_value_scores(order_lines: DataFrame) -> DataFrame:
    """Scores from 1 to 5 for how recently, how often and for how much each customer orders.

    A score tells in which fifth of all customers the value lies: 1 + floor(5 * share of
    customers with a strictly lower value). Equal values get equal scores. Amounts compare
    as exact sums in cents; customers without any amount are lowest. Customers without an
    id or any order time are left out.
    """
    customers = materialize(
        order_lines.where("customer_id is not null").groupBy("customer_id")
        .agg(F.max("order_time").alias("last_order_time"), F.countDistinct("order_id").alias("orders"),
             F.sum("total_price").alias("total_spent"),
             F.sum(F.col("total_price").cast("decimal(38,12)")).cast("decimal(38,2)").alias("_amount"))
        .where("last_order_time is not null").withColumn("_time", F.unix_micros("last_order_time")), "customer-values")
    n = customers.count()
    scores = [score_of(value, score_starts(customers, value, n)).alias(name) for name, value in
              (("recency_score", "_time"), ("frequency_score", "orders"), ("spend_score", "_amount"))]
    return customers.select("customer_id", "last_order_time", "orders", "total_spent", *scores)


CUSTOMER_VALUE_SCORES_SQL = """
WITH customers AS (
  SELECT customer_id, max(order_time) AS last_order_time, count(DISTINCT order_id) AS orders,
         sum(total_price) AS total_spent, round(sum(CAST(total_price AS DECIMAL(38,12))), 2) AS amount
  FROM order_lines WHERE customer_id IS NOT NULL GROUP BY customer_id HAVING max(order_time) IS NOT NULL),
lower AS (
  SELECT *, count(*) OVER () AS n, rank() OVER (ORDER BY last_order_time) - 1 AS w_time,
         rank() OVER (ORDER BY orders) - 1 AS w_orders, rank() OVER (ORDER BY amount NULLS FIRST) - 1 AS w_amount
  FROM customers)
SELECT customer_id, last_order_time, orders, total_spent, CAST(1 + 5 * w_time // n AS INTEGER) AS recency_score,
       CAST(1 + 5 * w_orders // n AS INTEGER) AS frequency_score, CAST(1 + 5 * w_amount // n AS INTEGER) AS spend_score
FROM lower
"""
