import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from mercato.plans import exports as X
from mercato.plans import ingest as I
from mercato.sources import tables
from mercato.sources.tables import LANDING_SCHEMA, LEDGER_SCHEMA
from mercato.sources.warehouse import Warehouse
from mercato.streaming import continuous as CI
from mercato.streaming import revenue as SR
from tests.oracle import duck, normalise


def _stage_chunks(spark, d, folder, n_chunks):
    """Split the landing lines into Parquet files in written_at order (the arrival order)."""
    lines = tables.landing_lines(spark, d)
    ordered = lines.withColumn("_chunk", F.ntile(n_chunks).over(
        __import__("pyspark.sql.window", fromlist=["Window"]).Window.orderBy("written_at",
                                                                              "file_name",
                                                                              "line_no")))
    paths = []
    for i in range(1, n_chunks + 1):
        p = os.path.join(folder, f"chunk-{i:03d}")
        ordered.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(p)
        part = [f for f in os.listdir(p) if f.endswith(".parquet")][0]
        paths.append(os.path.join(p, part))
    return paths


def _feed(paths, folder, upto, shuffled=False):
    """Copy chunk files into the watched folder, with increasing modification times
    (arrival order) unless shuffled."""
    os.makedirs(folder, exist_ok=True)
    order = list(range(upto))
    if shuffled:
        order = order[::-1]
    for rank, i in enumerate(order):
        dst = os.path.join(folder, f"lines-{i:03d}.parquet")
        if not os.path.exists(dst):
            shutil.copy(paths[i], dst)
            os.utime(dst, (1_700_000_000 + rank * 10, 1_700_000_000 + rank * 10))


def _expected_summary(d):
    con = duck(d)
    status = con.execute(I.RUN_FULL_INGEST_SQL).fetchall()
    out = []
    for f, entity, market, off, rows, loaded, quarantined, st in status:
        if market is None:
            led = con.execute("SELECT last_data_processed FROM ingest_ledger WHERE file_name = ?",
                              [f]).fetchone()
            out.append((f, 0, led[0] if led else None))
        else:
            out.append((f, loaded, max(rows, off)))
    return normalise(out)


@pytest.mark.parametrize("chunks,shuffled", [(1, False), (5, False), (5, True)])
def test_continuous_ingest_matches_one_batch_run(spark, scratch, sf001, chunks, shuffled):
    paths = _stage_chunks(spark, sf001, os.path.join(scratch, "staged"), chunks)
    feed = os.path.join(scratch, "feed")
    _feed(paths, feed, len(paths), shuffled=shuffled)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), base_dir=sf001)
    stream = CI.landing_stream(spark, feed, files_per_trigger=1)
    got = CI.run_continuous_ingest(wh, stream, os.path.join(scratch, "ckpt"))
    assert normalise(got.collect()) == _expected_summary(sf001)
    clean = Warehouse(spark, os.path.join(scratch, "clean"), base_dir=sf001)
    I.run_ingest(clean, tables.landing_lines(spark, sf001))
    assert normalise(I.rows_added(wh, since=0).collect()) == \
        normalise(I.rows_added(clean, since=0).collect())


def test_continuous_ingest_survives_restart(spark, scratch, sf001):
    paths = _stage_chunks(spark, sf001, os.path.join(scratch, "staged"), 6)
    feed = os.path.join(scratch, "feed")
    wh = Warehouse(spark, os.path.join(scratch, "wh"), base_dir=sf001)
    ckpt = os.path.join(scratch, "ckpt")
    _feed(paths, feed, 3)
    CI.run_continuous_ingest(wh, CI.landing_stream(spark, feed, files_per_trigger=2), ckpt)
    _feed(paths, feed, 6)
    CI.run_continuous_ingest(wh, CI.landing_stream(spark, feed, files_per_trigger=2), ckpt)
    got = CI.continuous_ingest_summary(wh, since=0)
    assert normalise(got.collect()) == _expected_summary(sf001)


def test_later_batches_do_not_read_history(spark, scratch, sf001, monkeypatch):
    paths = _stage_chunks(spark, sf001, os.path.join(scratch, "staged"), 3)
    wh = Warehouse(spark, os.path.join(scratch, "wh"), base_dir=sf001)

    def history(*args):
        raise AssertionError("stored lines were read again")

    monkeypatch.setattr(CI, "_seen_lines", history)
    for path in paths:
        CI.load_arrived_lines(wh, spark.read.parquet(path))
    assert normalise(CI.continuous_ingest_summary(wh, since=0).collect()) == _expected_summary(sf001)


def test_reset_files_load_again_from_their_first_line(spark, scratch):
    name, at = "Market 1 Customers 01.json", dt.datetime(2024, 7, 1)
    record = lambda i: f'{{"Customer ID": "c{i}"}},'
    texts = ["[", record(1), record(2), record(3), "]"]
    lines = [(name, i, text, at) for i, text in enumerate(texts)]
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    feed = os.path.join(scratch, "feed")

    def load(rows):
        spark.createDataFrame(rows, LANDING_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        CI.run_continuous_ingest(wh, CI.landing_stream(spark, feed), os.path.join(scratch, "ckpt"))
        return sorted(r.customer_id for r in wh.table("customer_records").collect())

    assert load(lines[:2]) == ["c1"]
    assert load(lines[3:4]) == ["c1"]  # line 2 is missing, so line 3 waits
    assert load(lines[2:3]) == ["c1", "c2", "c3"]
    I.reset_entity(wh, "customers")
    assert load(lines[4:]) == ["c1", "c2", "c3"]
    assert [r.last_data_processed for r in wh.ledger().collect()] == [3]


def _batch_revenue(spark, d, ledger):
    lines = tables.landing_lines(spark, d)
    rows = SR.order_lines_past_offset(lines, ledger)
    return normalise(SR.revenue_by_market_category(rows).collect())


def test_streaming_revenue_equals_batch_and_survives_restart(spark, scratch, sf001):
    empty_ledger = spark.createDataFrame([], LEDGER_SCHEMA)
    want = _batch_revenue(spark, sf001, empty_ledger)
    assert want, "expected order lines to count"
    # the batch form agrees with the whole-file order export parser
    parsed = X.parse_order_exports(tables.landing_lines(spark, sf001))
    from mercato.operators.landing import discover_landing_files
    marked = discover_landing_files(tables.landing_lines(spark, sf001)) \
        .where("market is not null").select("file_name", "market")
    direct = (parsed.join(marked, "file_name").groupBy("market", "category_name")
              .agg(F.count(F.lit(1)).alias("lines"), F.sum("total_price").alias("revenue")))
    assert normalise(direct.collect()) == want

    paths = _stage_chunks(spark, sf001, os.path.join(scratch, "staged"), 4)
    feed = os.path.join(scratch, "feed")
    ckpt, out = os.path.join(scratch, "ckpt"), os.path.join(scratch, "totals")
    _feed(paths, feed, 2)
    q = SR.start_streaming_revenue(CI.landing_stream(spark, feed, files_per_trigger=1),
                                   empty_ledger, ckpt, out, trigger={"availableNow": True})
    q.awaitTermination()
    _feed(paths, feed, 4)
    q = SR.start_streaming_revenue(CI.landing_stream(spark, feed, files_per_trigger=1),
                                   empty_ledger, ckpt, out, trigger={"availableNow": True})
    q.awaitTermination()
    assert normalise(SR.read_latest_totals(spark, out).collect()) == want


def test_streaming_revenue_respects_ledger(spark, scratch, sf001):
    ledger = tables.ingest_ledger(spark, sf001)
    feed = os.path.join(scratch, "feed")
    _feed(_stage_chunks(spark, sf001, os.path.join(scratch, "staged"), 2), feed, 2)
    out = os.path.join(scratch, "totals")
    q = SR.start_streaming_revenue(CI.landing_stream(spark, feed), ledger,
                                   os.path.join(scratch, "ckpt"), out,
                                   trigger={"availableNow": True})
    q.awaitTermination()
    got = normalise(SR.read_latest_totals(spark, out).collect())
    assert got == _batch_revenue(spark, sf001, ledger)


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_streaming_revenue_job_matches_sql(spark, request, which):
    from mercato.plans import jobs

    d = request.getfixturevalue(which)
    from tests.oracle import assert_same
    assert_same(jobs.streaming_revenue_by_category(spark, d), duck(d),
                X.STREAMING_REVENUE_BY_CATEGORY_SQL)


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_continuous_ingest_job_matches_sql(spark, request, which):
    from mercato.plans import ingest as I
    from mercato.plans import jobs
    from tests.oracle import assert_same

    d = request.getfixturevalue(which)
    assert_same(jobs.continuous_ingest(spark, d), duck(d), I.CONTINUOUS_INGEST_SQL)
