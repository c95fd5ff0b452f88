"""Warehouse tables in a Spark catalog: create, list and drop, partitioned by market.

The customer table declares its required fields; Spark's file tables do not
enforce NOT NULL on write, so ``mercato.plans.quality.split_valid_customers``
checks them before loading.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.schemas import (
    CUSTOMER_SCHEMA, DELIVERY_SCHEMA, ENRICHED_DELIVERY_SCHEMA, ENRICHED_ORDER_SCHEMA, ORDER_SCHEMA,
    REQUIRED_CUSTOMER_FIELDS,
)
from mercato.session import new_run_dir

TABLES = {
    "customer_records": CUSTOMER_SCHEMA,
    "order_lines": ENRICHED_ORDER_SCHEMA,
    "delivery_tasks": ENRICHED_DELIVERY_SCHEMA,
}


def _ddl_type(t) -> str:
    return t.simpleString().upper()


def create_tables(spark: SparkSession, database: str, location: str | None = None) -> None:
    """Create the database and the three tables (Parquet, partitioned by market) if absent."""
    loc = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")
    for name, schema in TABLES.items():
        cols = ", ".join(f"`{f.name}` {_ddl_type(f.dataType)}" for f in schema.fields)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{database}`.`{name}` ({cols}) USING parquet "
                  f"PARTITIONED BY (market)")


def show_tables(spark: SparkSession, database: str) -> DataFrame:
    """Tables of the database (the session's temporary views left out)."""
    return spark.sql(f"SHOW TABLES IN `{database}`").where("NOT isTemporary")


def describe_table(spark: SparkSession, database: str, name: str) -> DataFrame:
    return spark.sql(f"DESCRIBE TABLE `{database}`.`{name}`")


def drop_tables(spark: SparkSession, database: str) -> None:
    for name in TABLES:
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")


def rebuild_tables(spark: SparkSession, database: str, tables: dict[str, DataFrame]) -> None:
    """Drop the named tables of a database if present, and create them anew with the given rows.

    Rows are stored by market, so that a query of one market skips the others. Each
    rebuild writes to a new folder: earlier files stay, and readers of the old
    table are not disturbed.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, rows in tables.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        (rows.write.partitionBy("market").option("path", new_run_dir(spark, f"table-{name}"))
         .saveAsTable(f"`{database}`.`{name}`"))


def describe_columns(rows: DataFrame, table_name: str, required: list[str] | None = None) -> DataFrame:
    """One row per column: its position from 1, type, whether it is required, and how many rows lack a value."""
    nulls = rows.agg(F.count("*").alias("total"), *(F.count_if(F.col(f"`{c}`").isNull()).alias(f"n{i}")
                                                     for i, c in enumerate(rows.columns)))
    described = F.array(*(F.struct(
        F.lit(table_name).alias("table_name"), F.lit(i + 1).alias("position"), F.lit(field.name).alias("column_name"),
        F.lit(field.dataType.simpleString()).alias("data_type"), F.lit(field.name in (required or [])).alias("required"),
        F.col("total").alias("total_rows"), F.col(f"n{i}").alias("nulls")) for i, field in enumerate(rows.schema.fields)))
    return nulls.select(F.inline(described))


def recreate_warehouse(spark: SparkSession, database: str, customers: DataFrame, orders: DataFrame,
                       deliveries: DataFrame) -> DataFrame:
    """Recreate the tables customers, orders and deliveries, and describe their columns as stored."""
    tables = {"customers": customers, "orders": orders, "deliveries": deliveries}
    rebuild_tables(spark, database, tables)
    described = None
    for name, rows in tables.items():
        stored = spark.table(f"`{database}`.`{name}`").select(*(f"`{c}`" for c in rows.columns))
        one = describe_columns(stored, name, REQUIRED_CUSTOMER_FIELDS if name == "customers" else None)
        described = one if described is None else described.unionByName(one)
    return described


def _nulls_sql(table_name: str, source: str, schema, required: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table_name}' AS table_name, {i + 1} AS position, '{f.name}' AS column_name, "
        f"'{f.dataType.simpleString()}' AS data_type, {str(f.name in required).lower()} AS required, "
        f"count(*) AS total_rows, count(*) - count({f.name}) AS nulls FROM {source}"
        for i, f in enumerate(schema.fields))


RECREATE_WAREHOUSE_SQL = " UNION ALL ".join([
    _nulls_sql("customers", "customer_records", CUSTOMER_SCHEMA, REQUIRED_CUSTOMER_FIELDS),
    _nulls_sql("orders", "order_lines", ORDER_SCHEMA, []),
    _nulls_sql("deliveries", "delivery_tasks", DELIVERY_SCHEMA, [])])
