"""Continuous ingestion of the landing folder with Structured Streaming.

Landing lines arrive as a stream (new files and lines appended to files
already seen). What is known of each file, the number of its next line and the
rows taken so far, is kept as one row per file, so a micro-batch reads only its
own lines and those still waiting, however long the history has become:

1. it writes its lines to a new folder ``landing_store/attempt=<epoch>-<id>/bucket=<b>``
   (a replayed epoch writes another copy; readers drop repeated lines);
2. lines that follow their file's last taken line without a gap are taken; a file
   whose later lines overtook earlier ones waits until the gap is filled, so that
   its data rows are never counted past a missing line;
3. the batch ingestion runs over the lines taken, against the published ledger;
4. the files' new state and the lines still waiting are written, state last.

The ledger decides what counts as loaded. A stop before step 4 leaves the old
state: the replayed lines are in the ledger and add no rows. A file whose ledger
entry is behind its state, because its load failed or its entity was reset, is read
again from the stored lines; only then is history read. Together with the stream's
own checkpoint this gives exactly-once loading whatever the batch sizes, trigger
timing or restarts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.text import is_data_file_name, standalone_number
from mercato.operators.landing import file_stats
from mercato.plans.ingest import ENTITY_TABLE, run_ingest
from mercato.session import materialize
from mercato.sources import fs
from mercato.sources.tables import LANDING_SCHEMA
from mercato.sources.warehouse import Warehouse

_LANDING_COLS = LANDING_SCHEMA.fieldNames()
STORE_BUCKETS = 64
#: Per file: the number of the next line to take, and the data rows and last write time up to there.
STATE = "file_name string, next_no bigint, taken_rows bigint, last_written timestamp"


def _bucket(name_col) -> F.Column:
    return F.pmod(F.xxhash64(name_col), F.lit(STORE_BUCKETS)).cast("int")


def landing_stream(spark: SparkSession, folder: str, pattern: str | None = None,
                   files_per_trigger: int | None = None) -> DataFrame:
    """Stream of landing lines from Parquet files in a folder (new files as they appear)."""
    reader = spark.readStream.schema(LANDING_SCHEMA)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def landing_table_stream(spark: SparkSession, table: str) -> DataFrame:
    """Stream of landing lines from a stored table, be it one Parquet file or a folder of parts."""
    if fs.glob_names(spark, f"{table}/*"):
        return landing_stream(spark, table)
    folder, name = table.rstrip("/").rsplit("/", 1)
    return landing_stream(spark, folder, pattern=name)


def _store(wh: Warehouse) -> str:
    return f"{wh.root}/landing_store"


def _seen_lines(wh: Warehouse, buckets: list[int] | None = None) -> DataFrame:
    """Every landing line seen so far (optionally only some buckets), once each."""
    if not fs.glob_names(wh.spark, f"{_store(wh)}/attempt=*/bucket=*"):
        return wh.spark.createDataFrame([], LANDING_SCHEMA)
    stored = wh.spark.read.parquet(_store(wh))
    if buckets is not None:
        stored = stored.where(F.col("bucket").isin(buckets))  # partition pruning
    return stored.select(*_LANDING_COLS).dropDuplicates(["file_name", "line_no"])


def _file_state(wh: Warehouse) -> tuple[DataFrame, DataFrame]:
    """The state of every data file after the last completed batch, and the lines that wait for a gap."""
    spark = wh.spark
    done = fs.glob_names(spark, f"{wh.root}/stream_state/batch=*/_SUCCESS")
    if not done:
        return spark.createDataFrame([], STATE), spark.createDataFrame([], LANDING_SCHEMA)
    latest = max(done).rsplit("/", 1)[0]
    name = latest.rsplit("/", 1)[1]
    return (spark.read.schema(STATE).parquet(latest),
            spark.read.schema(LANDING_SCHEMA).parquet(f"{wh.root}/stream_waiting/{name}"))


def _save_file_state(wh: Warehouse, state: DataFrame, waiting: DataFrame) -> None:
    number = len(fs.glob_names(wh.spark, f"{wh.root}/stream_state/batch=*/_SUCCESS"))
    name = f"batch={number:09d}-{uuid.uuid4().hex[:12]}"
    waiting.select(*_LANDING_COLS).write.mode("errorifexists").parquet(f"{wh.root}/stream_waiting/{name}")
    state.coalesce(1).write.mode("errorifexists").parquet(f"{wh.root}/stream_state/{name}")


def load_arrived_lines(wh: Warehouse, arrived: DataFrame) -> None:
    """Load the lines that continue their files without a gap; keep the others waiting."""
    state, waiting = _file_state(wh)
    arrived = arrived.where(is_data_file_name("file_name")).select(*_LANDING_COLS)
    ledger = wh.ledger().select("file_name", "last_data_processed")
    behind = standalone_number("file_name").isNotNull() & (
        F.coalesce("taken_rows", F.lit(0)) > F.coalesce("last_data_processed", F.lit(0)))
    touched = (arrived.select("file_name").distinct().join(state, "file_name", "left")
               .join(ledger, "file_name", "left").withColumn("behind", behind)
               .select("file_name", F.when(F.col("behind"), 0).otherwise(F.coalesce("next_no", F.lit(0))).alias("next_no"),
                       F.when(F.col("behind"), 0).otherwise(F.coalesce("taken_rows", F.lit(0))).alias("taken_rows"),
                       "last_written", "behind").checkpoint(eager=True))
    lines = arrived.unionByName(waiting)
    again = touched.where("behind")
    # At most STORE_BUCKETS small numbers come back to the driver.
    buckets = [r.b for r in again.select(_bucket(F.col("file_name")).alias("b")).distinct().collect()]
    if buckets:
        lines = lines.unionByName(_seen_lines(wh, buckets).join(again, "file_name", "left_semi"))
    pending = materialize(lines.join(touched.select("file_name", "next_no"), "file_name")
                          .where(F.col("line_no") >= F.col("next_no")).select(*_LANDING_COLS)
                          .dropDuplicates(["file_name", "line_no"]), "pending-lines")

    spans = pending.groupBy("file_name").agg(F.count(F.lit(1)).alias("n"), F.min("line_no").alias("lo"),
                                             F.max("line_no").alias("hi"))
    earlier = touched.select("file_name", "next_no", F.col("last_written").alias("_before"))
    # Lines taken before, the header aside, are data rows too.
    stats = (file_stats(pending).join(spans, "file_name").join(earlier, "file_name")
             .where((F.col("lo") == F.col("next_no")) & (F.col("n") == F.col("hi") - F.col("lo") + 1))
             .withColumn("data_rows", F.col("data_rows") + F.greatest(F.col("next_no") - 1, F.lit(0)))
             .withColumn("last_written", F.greatest("last_written", "_before"))
             .checkpoint(eager=True))
    if not stats.isEmpty():
        run_ingest(wh, pending, stats=stats)

    # A closing bracket is no data row unless records follow it, so it waits for what comes next.
    taken = stats.select("file_name", F.coalesce("closing_no", F.col("hi") + 1).alias("next_no"),
                         F.col("data_rows").alias("taken_rows"), "last_written")
    left = touched.join(taken, "file_name", "left_anti").select(*taken.columns)
    others = state.join(touched, "file_name", "left_anti").select(*taken.columns)
    still = pending.join(taken.select("file_name", F.col("next_no").alias("_next")), "file_name", "left") \
        .where(F.col("_next").isNull() | (F.col("line_no") >= F.col("_next")))
    _save_file_state(wh, taken.unionByName(left).unionByName(others),
                     still.select(*_LANDING_COLS).unionByName(waiting.join(touched, "file_name", "left_anti")))


def start_continuous_ingest(wh: Warehouse, lines: DataFrame, checkpoint: str,
                            trigger: dict | None = None) -> StreamingQuery:
    """Start loading a stream of landing lines into the warehouse; returns the running query."""
    spark = wh.spark
    stored_schema = T.StructType([*LANDING_SCHEMA.fields, T.StructField("bucket", T.IntegerType())])

    def process(batch: DataFrame, epoch_id: int) -> None:
        path = f"{_store(wh)}/attempt={epoch_id}-{uuid.uuid4().hex[:12]}"
        (batch.select(*_LANDING_COLS, _bucket(F.col("file_name")).alias("bucket"))
         .write.mode("errorifexists").partitionBy("bucket").parquet(path))
        written = spark.read.schema(stored_schema).parquet(path)
        if not written.isEmpty():
            load_arrived_lines(wh, written)

    writer = (lines.writeStream.foreachBatch(process)
              .option("checkpointLocation", checkpoint)
              .trigger(**(trigger or {"processingTime": "30 seconds"})))
    return writer.start()


def continuous_ingest_summary(wh: Warehouse, since: int) -> DataFrame:
    """Per data file seen by the stream: lines loaded since a version, and its ledger value."""
    seen = _file_state(wh)[0].select("file_name")
    loaded = None
    for table in ENTITY_TABLE.values():
        part = (wh.table(table, since=since, lineage=True)
                .select(F.col("_source_file").alias("file_name"), "_source_line").distinct())
        loaded = part if loaded is None else loaded.unionByName(part)
    per_file = loaded.groupBy("file_name").agg(F.count(F.lit(1)).alias("total_loaded"))
    ledger = wh.ledger().select("file_name", F.col("last_data_processed").alias("ledger_rows"))
    return (seen.join(per_file, "file_name", "left").join(ledger, "file_name", "left")
            .select("file_name", F.coalesce("total_loaded", F.lit(0)).cast("bigint")
                    .alias("total_loaded"), "ledger_rows"))


def run_continuous_ingest(wh: Warehouse, lines: DataFrame, checkpoint: str) -> DataFrame:
    """Drain the stream (available-now trigger) and return the per-file summary."""
    start = wh.version()
    query = start_continuous_ingest(wh, lines, checkpoint, trigger={"availableNow": True})
    query.awaitTermination()
    if query.exception() is not None:
        raise RuntimeError(str(query.exception()))
    return continuous_ingest_summary(wh, since=start)
