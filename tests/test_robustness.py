"""Layouts of the input, stopped commits and failed loads."""

import os

import pytest
from pyspark.sql import functions as F

from mercato.operators.changes import detect_changed_files, snapshot_folder
from mercato.operators.parse import csv_tokens
from mercato.plans import ingest, jobs
from mercato.sources import tables
from mercato.sources.warehouse import COMMIT_SCHEMA, Warehouse


@pytest.fixture()
def both_layouts(spark, sf0001, scratch):
    """The same tables with landing_lines as one file and as a folder of parts, and an empty ledger."""
    one, parts = os.path.join(scratch, "one"), os.path.join(scratch, "parts")
    os.makedirs(one), os.makedirs(parts)
    for folder in (one, parts):
        for name in ("customer_records", "order_lines", "delivery_tasks", "landing_lines"):
            if (folder, name) != (parts, "landing_lines"):
                os.symlink(os.path.join(sf0001, f"{name}.parquet"), os.path.join(folder, f"{name}.parquet"))
        tables.ingest_ledger(spark, sf0001).limit(0).write.parquet(os.path.join(folder, "ingest_ledger.parquet"))
    (spark.read.parquet(os.path.join(sf0001, "landing_lines.parquet")).repartition(3)
     .write.parquet(os.path.join(parts, "landing_lines.parquet")))
    return one, parts


@pytest.mark.parametrize("job", ["streaming_revenue_by_category", "continuous_ingest"])
def test_streams_read_a_table_in_either_layout(spark, both_layouts, job):
    def rows(d):
        return sorted(str([round(v, 2) if isinstance(v, float) else v for v in r])
                      for r in getattr(jobs, job)(spark, d).collect())
    one, parts = map(rows, both_layouts)
    assert one and one == parts


def test_stopped_commit_record_is_not_read(spark, sf0001, scratch):
    wh = Warehouse(spark, scratch + "/wh", base_dir=sf0001)
    row = wh.table("customer_records", lineage=True).limit(1)
    first = wh.begin()
    first.append("customer_records", row)
    left = f"{wh.root}/commits/version={first.version}/attempt={first.attempt}"
    spark.createDataFrame(first.actions, COMMIT_SCHEMA).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(left)
    second = wh.begin()
    second.append("customer_records", row)
    second.publish(wh.ledger())
    assert wh.table("customer_records", since=0).count() == 1


def test_failed_delivery_load_keeps_no_rejected_lines(spark, both_layouts, scratch, monkeypatch):
    wh = Warehouse(spark, scratch + "/wh", base_dir=both_layouts[0])
    lines = tables.landing_lines(spark, both_layouts[0])
    with monkeypatch.context() as patch:
        def fail(*args, **kwargs):
            raise ValueError("stopped on purpose")
        patch.setattr(ingest, "enrich_deliveries", fail)
        assert "stopped on purpose" in ingest.run_ingest(wh, lines).failures["deliveries"]
    ingest.run_ingest(wh, lines)
    stored = wh.table("delivery_quarantine")
    assert stored.count() == stored.distinct().count() > 0


def test_digests_show_edits_and_swapped_lines(spark, scratch):
    def write(name, text):
        with open(os.path.join(scratch, name), "w") as f:
            f.write(text)
    write("same.csv", "a\nb\n"), write("swapped.csv", "a\nb\n"), write("edited.csv", "a\nb\n")
    before = snapshot_folder(spark, scratch, 1).collect()
    write("swapped.csv", "b\na\n"), write("edited.csv", "a\nc\n")
    polls = spark.createDataFrame(before + snapshot_folder(spark, scratch, 2).collect())
    assert {(r.file_name, r.change) for r in detect_changed_files(polls).collect()} == {
        ("swapped.csv", "modified"), ("edited.csv", "modified")}


def test_long_quoted_field(spark):
    line = '1,"' + "x" * 100_000 + '""y",2'
    row = spark.createDataFrame([(line,)], "line string").select(csv_tokens(F.col("line")).alias("t")).first()
    assert len(row.t) == 3 and len(row.t[1]) == 100_005


def test_repaired_deliveries_are_written_in_parts_with_headers(spark, sf0001):
    rows = jobs.repair_delivery_exports(spark, sf0001)
    folder = os.path.dirname(rows.inputFiles()[0].removeprefix("file:").replace("///", "/")).replace("/rows", "/csv")
    lines = []
    for name in os.listdir(folder):
        if name.endswith(".csv"):
            with open(os.path.join(folder, name), encoding="utf-8") as f:
                header, *data = f.read().splitlines()
            assert header.startswith("Task_ID,")
            lines += data
    assert sorted(lines) == sorted(r.repaired for r in rows.collect())
