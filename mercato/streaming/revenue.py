"""Running line revenue per market and category as order exports stream in.

A stateful Structured Streaming aggregation: each arriving order export line
past its file's ledger offset, in a file with a market, is typed like any
order export line and added to the (market, category_name) totals kept in the
state store. The state is checkpointed, so a restart neither loses nor double
counts lines, and the totals do not depend on batch boundaries. The ledger is
a small static table (one row per file) joined to the stream.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.text import entity_of_name, standalone_number
from mercato.sources import fs
from mercato.operators.parse import ORDER_LINE_SCHEMA, decimals_as_text, parse_csv_line, typed_fields


TOTALS_SCHEMA = T.StructType([
    T.StructField("market", T.IntegerType()), T.StructField("category_name", T.StringType()),
    T.StructField("lines", T.LongType()), T.StructField("revenue", T.DoubleType()),
])


def order_lines_past_offset(lines: DataFrame, ledger: DataFrame) -> DataFrame:
    """Order export data lines past their file's ledger offset, typed, with their market."""
    offsets = ledger.select("file_name", F.greatest(F.col("last_data_processed"), F.lit(0))
                            .alias("_off"))
    orders = lines.where((F.col("line_no") > 0) & F.col("file_name").endswith("csv")
                         & (entity_of_name("file_name") == "orders"))
    with_market = orders.withColumn("market", standalone_number("file_name")) \
        .where(F.col("market").isNotNull())
    past = (with_market.join(offsets, "file_name", "left")
            .where((F.col("line_no") - 1) >= F.coalesce(F.col("_off"), F.lit(0))))
    return past.select("market", parse_csv_line(F.col("line"), decimals_as_text(ORDER_LINE_SCHEMA)).alias("r")) \
        .select("market", *typed_fields("r", ORDER_LINE_SCHEMA)).select("market", "category_name", "total_price")


def revenue_by_market_category(rows: DataFrame) -> DataFrame:
    return rows.groupBy("market", "category_name").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue"))


def start_streaming_revenue(lines: DataFrame, ledger: DataFrame, checkpoint: str, output: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Keep running totals; after every micro-batch the full result is written to a new
    folder under ``output`` (see ``read_latest_totals``)."""
    totals = revenue_by_market_category(order_lines_past_offset(lines, ledger))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        folder = f"{output}/epoch={epoch_id:012d}-{uuid.uuid4().hex[:12]}"
        batch.write.mode("errorifexists").parquet(folder)

    return (totals.writeStream.outputMode("complete").foreachBatch(publish)
            .option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"processingTime": "30 seconds"})).start())


def read_latest_totals(spark, output: str) -> DataFrame:
    """Totals written after the latest completed micro-batch (empty before any)."""
    done = fs.glob_names(spark, f"{output}/epoch=*/_SUCCESS")
    if not done:
        return spark.createDataFrame([], TOTALS_SCHEMA)
    latest = max(done, key=lambda p: p.rstrip("/").split("/")[-2])
    return spark.read.schema(TOTALS_SCHEMA).parquet(latest.rsplit("/", 1)[0])
