"""Detecting new and modified landing files from successive polls of the folder.

A poll is one row per file: (poll_id, poll_time, file_name, size_bytes,
modified_at, md5). ``snapshot_folder`` takes a poll of a real folder from
its files' sizes and lines; ``detect_changed_files`` compares polls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from mercato.sources.landing_files import decoded_file_name, read_landing_folder


def detect_changed_files(snapshots: DataFrame) -> DataFrame:
    """Files new in a poll, or whose digest differs from their latest earlier sighting.

    Files of the first poll are the starting state. A vanished file is not
    reported, nor one that returns with its last seen digest. The window is per
    file and holds one row per poll that saw it, so it stays small.
    """
    first_poll = snapshots.agg(F.min("poll_id")).first()[0]
    seen = snapshots.select("poll_id", "file_name", "md5").dropDuplicates(["poll_id", "file_name"])
    prev = F.lag("md5").over(Window.partitionBy("file_name").orderBy("poll_id"))
    change = (F.when(F.col("_prev").isNull(), F.lit("new"))
              .when(F.col("_prev") != F.col("md5"), F.lit("modified")))
    return (seen.withColumn("_prev", prev)
            .where(F.col("poll_id") != F.lit(first_poll))
            .select("poll_id", "file_name", change.alias("change"))
            .where(F.col("change").isNotNull()))


DETECT_CHANGED_FILES_SQL = """
WITH s AS (SELECT DISTINCT poll_id, file_name, md5 FROM file_snapshots),
p AS (SELECT poll_id, file_name, md5,
             lag(md5) OVER (PARTITION BY file_name ORDER BY poll_id) AS prev FROM s)
SELECT poll_id, file_name, CASE WHEN prev IS NULL THEN 'new' ELSE 'modified' END AS change
FROM p
WHERE poll_id <> (SELECT min(poll_id) FROM file_snapshots)
  AND (prev IS NULL OR prev <> md5)
"""


def snapshot_folder(spark: SparkSession, folder: str, poll_id: int) -> DataFrame:
    """One poll of a folder of text files: name, size, modification time and digest of each.

    The digest covers the file's size and every line with its position. It is
    summed up from line hashes across tasks, so files of any size get one. It
    differs from the MD5 of the bytes and compares only with polls taken here.
    """
    files = spark.read.format("binaryFile").load(folder).select(
        decoded_file_name(F.element_at(F.split("path", "/"), -1)).alias("file_name"),
        F.col("length").alias("size_bytes"), F.col("modificationTime").alias("modified_at"))
    sums = (read_landing_folder(spark, folder).groupBy("file_name")
            .agg(F.bit_xor(F.xxhash64("line_no", "line")).alias("h1"),
                 F.bit_xor(F.xxhash64("line", "line_no", F.lit(1))).alias("h2")))
    return files.join(sums, "file_name", "left").select(
        F.lit(poll_id).cast("bigint").alias("poll_id"), F.current_timestamp().alias("poll_time"),
        "file_name", "size_bytes", "modified_at",
        F.md5(F.concat_ws(":", "size_bytes", "h1", "h2")).alias("md5"))
