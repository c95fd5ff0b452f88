"""Column-name normalisation, order-id cleaning and market tagging."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import first_digit_run, standalone_number, stored_column_name


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its stored form: lower case, spaces to '_', rest kept."""
    return df.toDF(*[stored_column_name(c) for c in df.columns])


def clean_order_id(df: DataFrame, col: str = "order_id") -> DataFrame:
    """Replace an order reference by its first run of digits ('' if none, null stays null)."""
    return df.withColumn(col, first_digit_run(col))


def tag_market(df: DataFrame, file_name_col: str = "file_name", out: str = "market") -> DataFrame:
    """Add the market number read from the file name (first standalone number, else null)."""
    return df.withColumn(out, standalone_number(file_name_col))


def clean_delivery_order_ids(deliveries: DataFrame) -> DataFrame:
    """task_id, the stored order reference and the order number it carries."""
    return deliveries.select("task_id", F.col("order_id").alias("order_id_raw"),
                             first_digit_run("order_id").alias("order_id"))


CLEAN_DELIVERY_ORDER_IDS_SQL = """
SELECT task_id, order_id AS order_id_raw,
       CASE WHEN order_id IS NULL THEN NULL ELSE coalesce(regexp_extract(order_id, '[0-9]+', 0), '') END AS order_id
FROM delivery_tasks
"""
