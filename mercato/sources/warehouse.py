"""Warehouse tables with atomic, idempotent commits, on plain Parquet.

Layout under ``root`` (a shared folder):

  tables/<table>/attempt=<id>/              rows appended by one commit attempt
  ledger/attempt=<id>/                      the whole ingestion ledger written by an attempt
  commits/version=<n>/attempt=<id>/         commit record: (table_name, action, attempt)

A commit n first writes each table's rows into a fresh attempt folder, then
the whole ledger, then the commit record; Spark's file committer writes
``_SUCCESS`` only after every file of a write is in place, so commit n is
published exactly when one ``commits/version=<n>/attempt=<id>/_SUCCESS``
exists. Every write goes to a folder of its own attempt, so nothing is ever
overwritten or deleted. Readers see
base rows (tables loaded by earlier exports, read from ``base_dir``) plus the
attempt folders named by published commits only. A stop anywhere leaves
either the old or the new state; a retry takes a new attempt id for the same
n, so files of a failed attempt are never read and need no clean-up. One
writer at a time is assumed.

Appended rows carry two lineage columns, ``_source_file`` and ``_source_line``
(the landing line each row came from); ``table()`` returns the declared
columns unless asked for lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from mercato.schemas import (
    CUSTOMER_SCHEMA, DELIVERY_SCHEMA, ENRICHED_DELIVERY_SCHEMA, ENRICHED_ORDER_SCHEMA, ORDER_SCHEMA,
)
from mercato.sources import fs
from mercato.sources.tables import LEDGER_SCHEMA, table_path

QUARANTINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("pieces", T.IntegerType()), T.StructField("line", T.StringType()),
])

# Declared columns of each table, as readers see them.
TABLE_SCHEMAS = {
    "customer_records": CUSTOMER_SCHEMA,
    "order_lines": ORDER_SCHEMA,
    "delivery_tasks": DELIVERY_SCHEMA,
    "delivery_quarantine": QUARANTINE_SCHEMA,
}

# Columns as stored by loads: orders and deliveries keep the customer attributes
# they were enriched with (null for rows loaded before this library).
STORED_SCHEMAS = {
    **TABLE_SCHEMAS,
    "order_lines": ENRICHED_ORDER_SCHEMA,
    "delivery_tasks": ENRICHED_DELIVERY_SCHEMA,
}

LINEAGE_FIELDS = [T.StructField("_source_file", T.StringType()),
                  T.StructField("_source_line", T.LongType())]
LINEAGE = [f.name for f in LINEAGE_FIELDS]

COMMIT_SCHEMA = T.StructType([T.StructField("table_name", T.StringType()),
                              T.StructField("action", T.StringType()),
                              T.StructField("attempt", T.StringType())])


class Commit:
    """One commit attempt: appends and resets, published together with a ledger."""

    def __init__(self, wh: "Warehouse", version: int):
        self.wh = wh
        self.version = version
        self.attempt = f"{version}-{uuid.uuid4().hex[:12]}"
        self.actions: list[tuple[str, str, str]] = []

    def append(self, name: str, rows: DataFrame) -> DataFrame:
        """Write rows (declared columns plus lineage) for this attempt; returns them as written."""
        path = f"{self.wh.root}/tables/{name}/attempt={self.attempt}"
        rows.write.mode("errorifexists").parquet(path)
        self.actions.append((name, "append", self.attempt))
        return self.wh.spark.read.schema(self.wh.full_schema(name)).parquet(path)

    def discard(self, name: str) -> None:
        """Leave a table's appended rows out of this commit; their files stay unread."""
        self.actions = [a for a in self.actions if a[:2] != (name, "append")]

    def reset(self, name: str) -> None:
        """Drop every earlier row of the table (base rows included) as of this commit."""
        self.actions.append((name, "reset", self.attempt))

    def publish(self, ledger: DataFrame) -> None:
        """Write this attempt's ledger, then the commit record: the commit point."""
        spark = self.wh.spark
        ledger.select(*LEDGER_SCHEMA.fieldNames()).write.mode("errorifexists").parquet(
            f"{self.wh.root}/ledger/attempt={self.attempt}")
        actions = self.actions + [("", "ledger", self.attempt)]
        spark.createDataFrame(actions, COMMIT_SCHEMA).coalesce(1).write.mode("errorifexists") \
            .parquet(f"{self.wh.root}/commits/version={self.version}/attempt={self.attempt}")


class Warehouse:
    def __init__(self, spark: SparkSession, root: str, base_dir: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_dir = base_dir

    @staticmethod
    def full_schema(name: str) -> T.StructType:
        return T.StructType(list(STORED_SCHEMAS[name].fields) + LINEAGE_FIELDS)

    def no_rows(self, name: str) -> DataFrame:
        """An empty table with all stored columns."""
        return self.spark.createDataFrame([], self.full_schema(name))

    # commit log ---------------------------------------------------------------
    def _published_records(self) -> dict[int, str]:
        """Published commit number -> folder of its record, from one listing of _SUCCESS markers."""
        out = {}
        for path in fs.glob_names(self.spark,
                                  f"{self.root}/commits/version=*/attempt=*/_SUCCESS"):
            parts = path.rstrip("/").split("/")
            try:
                n = int(parts[-3].split("=", 1)[1])
            except (IndexError, ValueError):
                continue
            out[n] = "/".join(parts[:-1])
        return out

    def _published(self) -> list[int]:
        return sorted(self._published_records())

    def version(self) -> int:
        """Latest published commit (0 when none)."""
        return max(self._published(), default=0)

    def begin(self) -> Commit:
        return Commit(self, self.version() + 1)

    def _log(self, version: int) -> list[tuple[int, str, str, str]]:
        """(version, table, action, attempt) of every published commit up to ``version``.

        The log is metadata, a few rows per commit, read in one job and kept per
        version: published commits never change.
        """
        cached = getattr(self, "_log_cache", None)
        if cached is not None and cached[0] == version:
            return cached[1]
        # Only complete records count: a stopped attempt may have left files beside the published one.
        paths = [path for n, path in sorted(self._published_records().items()) if n <= version]
        rows = []
        if paths:
            with_version = T.StructType(COMMIT_SCHEMA.fields
                                        + [T.StructField("version", T.IntegerType())])
            log = (self.spark.read.schema(with_version)
                   .option("basePath", f"{self.root}/commits").parquet(*paths))
            rows = [(r.version, r.table_name, r.action, r.attempt) for r in log.collect()]
        self._log_cache = (version, sorted(rows))
        return self._log_cache[1]

    def _actions(self, name: str, version: int) -> list[tuple[int, str, str]]:
        """(version, action, attempt) of a table's published commits up to version."""
        return [(n, a, att) for n, t, a, att in self._log(version) if t == name]

    def compact(self, name: str) -> int:
        """Rewrite a table's live rows as one attempt folder in a new commit; returns it.

        Long-running loads leave one small folder per commit; compaction keeps
        reads cheap. Rows, lineage and the ledger are unchanged.
        """
        rows = self.table(name, lineage=True, stored=True)
        commit = self.begin()
        commit.reset(name)
        commit.append(name, rows)
        commit.publish(self.ledger())
        return commit.version

    # reads --------------------------------------------------------------------
    def _base(self, name: str) -> DataFrame | None:
        if name in ("customer_records", "order_lines", "delivery_tasks") and self.base_dir \
                and fs.exists(self.spark, table_path(self.base_dir, name)):
            schema = TABLE_SCHEMAS[name]
            return self.spark.read.parquet(table_path(self.base_dir, name)).select(
                *[F.col(f.name).cast(f.dataType) for f in schema.fields])
        return None

    def table(self, name: str, version: int | None = None, lineage: bool = False,
              since: int | None = None, stored: bool = False) -> DataFrame:
        """Rows of a table as of a published version (latest by default).

        With ``since``, only rows appended by commits after that version; with
        ``stored``, every stored column (customer attributes on orders and deliveries).
        """
        v = self.version() if version is None else version
        acts = self._actions(name, v)
        # A reset in commit n drops rows of earlier commits (and base rows); rows
        # appended by commit n itself stay.
        last_reset = max([n for n, a, _ in acts if a == "reset"], default=0)
        attempts = [att for n, a, att in acts if a == "append" and n >= last_reset
                    and (since is None or n > since)]
        full = self.full_schema(name)
        declared = STORED_SCHEMAS[name] if stored else TABLE_SCHEMAS[name]
        cols = [f.name for f in declared.fields] + (LINEAGE if lineage else [])
        parts = []
        base = self._base(name) if (last_reset == 0 and since is None) else None
        if base is not None:
            present = set(base.columns)
            parts.append(base.select(*[F.col(f.name) if f.name in present
                                       else F.lit(None).cast(f.dataType).alias(f.name)
                                       for f in full.fields]))
        if attempts:
            paths = [f"{self.root}/tables/{name}/attempt={a}" for a in attempts]
            parts.append(self.spark.read.schema(full).parquet(*paths))
        if not parts:
            return self.no_rows(name).select(*cols)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out.select(*cols)

    def ledger(self, version: int | None = None) -> DataFrame:
        """The ingestion ledger as of a published version (the base ledger before any)."""
        v = self.version() if version is None else version
        if v > 0:
            # The commit record's folder names its attempt, which also wrote the ledger.
            record = self._published_records()[v]
            attempt = record.rstrip("/").rsplit("attempt=", 1)[1]
            return self.spark.read.schema(LEDGER_SCHEMA).parquet(
                f"{self.root}/ledger/attempt={attempt}")
        if self.base_dir and fs.exists(self.spark, table_path(self.base_dir, "ingest_ledger")):
            return self.spark.read.parquet(table_path(self.base_dir, "ingest_ledger")).select(
                *[F.col(f.name).cast(f.dataType) for f in LEDGER_SCHEMA.fields])
        return self.spark.createDataFrame([], LEDGER_SCHEMA)

    def ledgers(self) -> DataFrame:
        """Every published ledger version at once, with its number in ``version``."""
        found = None
        for v, record in sorted(self._published_records().items()):
            attempt = record.rstrip("/").rsplit("attempt=", 1)[1]
            one = self.spark.read.schema(LEDGER_SCHEMA).parquet(f"{self.root}/ledger/attempt={attempt}")
            one = one.withColumn("version", F.lit(v))
            found = one if found is None else found.unionByName(one)
        return found if found is not None else self.spark.createDataFrame([], LEDGER_SCHEMA).withColumn("version", F.lit(0))
