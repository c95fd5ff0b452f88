"""Adding customer attributes to order lines and delivery tasks.

Orders match customers on customer_id (exact text, any market), keeping every
line; a customer id stored several times repeats its lines. Deliveries reach
the customer through their order in two hops and get exactly one attribute set
per task: the least of the candidates their order's lines would get.

Both joins read their left side once and give rows with a null key a
salted stand-in key that can never match, so null keys spread over all
partitions instead of piling into one; a hot real key is split by adaptive
execution's skew-join handling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import first_digit_run
from mercato.schemas import CUSTOMER_ATTRIBUTES

_ATTR_TYPES = {"created_at": "string", "last_used_platform": "string",
               "loyalty_points": "int", "is_blocked": "boolean"}


def _null_attrs():
    return [F.lit(None).cast(t).alias(n) for n, t in _ATTR_TYPES.items()]


_SALTS = 1 << 16


def left_join_spreading_nulls(left: DataFrame, right: DataFrame, key: str,
                              right_cols: list[str]) -> DataFrame:
    """``left`` LEFT JOIN ``right`` on ``key`` (exact equality; null keys never match).

    Rows with a null key get a salted key (a per-row hash) and a null flag that no
    right row has, so they keep their null attributes while spreading evenly.
    """
    salt = (F.pmod(F.xxhash64(*[F.col(c) for c in left.columns]), F.lit(_SALTS))).cast("string")
    lk = left.select("*", F.coalesce(F.col(key), salt).alias("_jk"),
                     F.col(key).isNull().alias("_jnull"))
    rk = right.select(F.col(key).alias("_jk"), F.lit(False).alias("_jnull"), *right_cols) \
        .where(F.col("_jk").isNotNull())
    return lk.join(rk, ["_jk", "_jnull"], "left").select(*left.columns, *right_cols)


def enrich_orders(orders: DataFrame, customers: DataFrame, key: str = "customer_id") -> DataFrame:
    """Order lines with created_at, last_used_platform, loyalty_points, is_blocked added."""
    attrs = customers.select(F.col("customer_id").alias(key), *CUSTOMER_ATTRIBUTES)
    return left_join_spreading_nulls(orders, attrs, key, CUSTOMER_ATTRIBUTES)


def least_attributes_per_order(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """order_id -> least attribute set (nulls first) among its lines' candidates.

    A line's candidates are the attribute sets of every customer row with its
    customer_id, or one all-null set when it has none. The minimum distributes
    over lines and customer rows, so it is computed on small pre-aggregates:
    distinct (order_id, customer_id) pairs and one least set per customer id.
    """
    pairs = (orders.where(F.col("order_id").isNotNull())
             .select("order_id", "customer_id").distinct())
    per_customer = (customers.groupBy("customer_id")
                    .agg(F.min(F.struct(*CUSTOMER_ATTRIBUTES)).alias("a")))
    keyed = pairs.where(F.col("customer_id").isNotNull()).join(per_customer, "customer_id", "left")
    null_set = F.struct(*_null_attrs())
    unkeyed = pairs.where(F.col("customer_id").isNull()).select("order_id", null_set.alias("a"))
    cands = keyed.select("order_id", F.coalesce("a", null_set).alias("a")).unionByName(unkeyed)
    return cands.groupBy("order_id").agg(F.min("a").alias("a")).select("order_id", "a.*")


def enrich_deliveries(deliveries: DataFrame, orders: DataFrame, customers: DataFrame,
                      clean_ids: bool = True, only_referenced_orders: bool = False) -> DataFrame:
    """Each delivery task once, its order_id cleaned, with its order's least attribute set.

    With ``only_referenced_orders`` (for a batch of new tasks against a large
    order table), orders are first semi-joined to the tasks' order numbers, so
    only the referenced orders are aggregated.
    """
    tasks = deliveries.withColumn("order_id", first_digit_run("order_id")) if clean_ids \
        else deliveries
    if only_referenced_orders:
        wanted = tasks.where(F.col("order_id").isNotNull()).select("order_id").distinct()
        orders = orders.select("order_id", "customer_id").join(wanted, "order_id", "left_semi")
    per_order = least_attributes_per_order(orders, customers)
    return left_join_spreading_nulls(tasks, per_order, "order_id", CUSTOMER_ATTRIBUTES)


def enrich_deliveries_plain(deliveries: DataFrame, enriched_orders: DataFrame) -> DataFrame:
    """Deliveries joined to every enriched line of their order (one row per task and line).

    The plain two-hop join: a task repeats once per line of its order, which
    inflates delivery totals; ``enrich_deliveries`` gives one row per task instead.
    """
    tasks = deliveries.withColumn("order_id", first_digit_run("order_id"))
    attrs = enriched_orders.select("order_id", *CUSTOMER_ATTRIBUTES)
    return tasks.join(attrs, "order_id", "left").select(*tasks.columns, *CUSTOMER_ATTRIBUTES)


def enriched_order_preview(orders: DataFrame, customers: DataFrame, n: int = 100) -> DataFrame:
    """First n enriched rows of (order_id, customer_id, last_used_platform), ascending, nulls first.

    Every line has at least one enriched row, so only the first n lines are joined.
    """
    by_ids = [F.col("order_id").asc_nulls_first(), F.col("customer_id").asc_nulls_first()]
    first = orders.select("order_id", "customer_id").orderBy(*by_ids).limit(n)
    rows = enrich_orders(first, customers).select("order_id", "customer_id", "last_used_platform")
    return rows.orderBy(*by_ids, F.col("last_used_platform").asc_nulls_first()).limit(n)


_ORDER_COLS = """order_id, order_status, category_name, sku, customization_group, customization_option,
quantity, unit_price, cost_price, total_cost_price, total_price, order_total, sub_total, tax,
delivery_charge, tip, discount, remaining_balance, payment_method, additional_charge, taxable_amount,
transaction_id, currency_symbol, transaction_status, promo_code, customer_id, merchant_id, description,
distance_in_km, order_time, pickup_time, delivery_time, ratings, reviews, merchant_earning,
commission_amount, commission_payout_status, order_preparation_time, debt_amount,
redeemed_loyalty_points, consumed_loyalty_points, cancellation_reason, flat_discount,
checkout_template_name, checkout_template_value, market"""

_DELIVERY_COLS = """task_id, order_id, relationship, team_name, task_type, notes, agent_id, agent_name,
distance_m, total_time_taken_min, task_status, ref_images, rating, review, latitude, longitude, tags,
promo_applied, custom_template_id, task_details_qty, task_details_amount, special_instructions, tip,
delivery_charges, discount, subtotal, payment_type, task_category, earning, pricing, market"""

ENRICH_ORDERS_SQL = f"""
SELECT {', '.join('o.' + c.strip() for c in _ORDER_COLS.split(','))},
       c.created_at, c.last_used_platform, c.loyalty_points, c.is_blocked
FROM order_lines o LEFT JOIN customer_records c ON o.customer_id = c.customer_id
"""

ENRICH_DELIVERIES_SQL = f"""
WITH t AS (
  SELECT * REPLACE (CASE WHEN order_id IS NULL THEN NULL
                         ELSE coalesce(regexp_extract(order_id, '[0-9]+', 0), '') END AS order_id)
  FROM delivery_tasks),
cand AS (
  SELECT o.order_id, c.created_at, c.last_used_platform, c.loyalty_points, c.is_blocked
  FROM order_lines o LEFT JOIN customer_records c ON o.customer_id = c.customer_id),
best AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY order_id ORDER BY created_at ASC NULLS FIRST,
      last_used_platform ASC NULLS FIRST, loyalty_points ASC NULLS FIRST,
      is_blocked ASC NULLS FIRST) AS rn
    FROM cand) WHERE rn = 1)
SELECT {', '.join('t.' + c.strip() for c in _DELIVERY_COLS.split(','))},
       b.created_at, b.last_used_platform, b.loyalty_points, b.is_blocked
FROM t LEFT JOIN best b ON t.order_id = b.order_id
"""

PREVIEW_ENRICHED_ORDERS_SQL = """
SELECT o.order_id, o.customer_id, c.last_used_platform
FROM order_lines o LEFT JOIN customer_records c ON o.customer_id = c.customer_id
ORDER BY o.order_id ASC NULLS FIRST, o.customer_id ASC NULLS FIRST,
         c.last_used_platform ASC NULLS FIRST
LIMIT 100
"""
