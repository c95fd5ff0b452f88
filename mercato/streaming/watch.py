"""Watching a real landing folder whose files appear and grow.

Each check lists the folder, reads the files whose size or modification time
differs from the last check, and loads their rows past the ledger. What a check
saw is stored only after its load is published. A stop in between means that the
next check reads those files again, finds their rows in the ledger and adds
nothing. The folder itself is only read. Exporters should append whole lines: a
line that is still being written counts as it stands.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mercato.functions.text import is_data_file_name
from mercato.plans.ingest import plan_files, run_ingest
from mercato.session import materialize
from mercato.sources import fs
from mercato.sources.landing_files import folder_listing, read_landing_folder
from mercato.sources.warehouse import Warehouse

SEEN = "file_name string, size_bytes bigint, modified_at timestamp, entity string, market int, data_rows bigint"
REPORT = ["file_name", "entity", "market", "ledger_offset", "data_rows", "loaded", "quarantined", "status"]


def _last_seen(wh: Warehouse) -> DataFrame:
    """Data files as the last completed check saw them."""
    checks = fs.glob_names(wh.spark, f"{wh.root}/watched/check=*/_SUCCESS")
    if not checks:
        return wh.spark.createDataFrame([], SEEN)
    return wh.spark.read.schema(SEEN).parquet(max(checks).rsplit("/", 1)[0])


def load_changes(wh: Warehouse, folder: str) -> DataFrame:
    """Load what is new in the folder; one status row per data file now in it, as ``run_ingest`` reports them."""
    spark, seen = wh.spark, _last_seen(wh)
    number = len(fs.glob_names(spark, f"{wh.root}/watched/check=*/_SUCCESS"))
    listing = materialize(folder_listing(spark, folder).where(is_data_file_name("file_name")), "folder-listing")
    key = ["file_name", "size_bytes", "modified_at"]
    same = listing.join(seen, key)
    changed = [r.file_name for r in listing.join(seen, key, "left_anti").collect()]
    # Files left alone keep their row count; only the ledger may have moved on.
    idle = plan_files(same.withColumn("file_format", F.lit(None).cast("string"))
                      .withColumn("closing_no", F.lit(None).cast("bigint"))
                      .withColumn("last_written", F.col("modified_at")), wh.ledger())
    report = idle.withColumn("loaded", F.lit(0).cast("bigint")).withColumn("quarantined", F.lit(0).cast("bigint"))
    report = report.select(*REPORT)
    if changed:
        result = run_ingest(wh, read_landing_folder(spark, folder, changed))
        if result.failures:
            raise RuntimeError(f"the load failed: {result.failures}")
        report = report.unionByName(result.status.select(*REPORT))
    report = materialize(report, "watch-report")
    (listing.join(report.select("file_name", "entity", "market", "data_rows"), "file_name").coalesce(1)
     .write.mode("errorifexists").parquet(f"{wh.root}/watched/check={number:09d}-{uuid.uuid4().hex[:12]}"))
    return report


def start_watching(wh: Warehouse, folder: str, checkpoint: str, every: str = "30 seconds") -> StreamingQuery:
    """Check the folder again and again until the returned query is stopped."""
    ticks = wh.spark.readStream.format("rate").load()
    return (ticks.writeStream.foreachBatch(lambda batch, epoch: load_changes(wh, folder) and None)
            .option("checkpointLocation", checkpoint).trigger(processingTime=every).start())
