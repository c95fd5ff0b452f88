import pytest
from pyspark.sql import functions as F

from mercato.plans import ingest as I
from mercato.sources import tables
from mercato.sources.warehouse import Warehouse
from tests.brute import parse_customer_line
from tests.oracle import assert_same, duck, normalise


def _wh(spark, scratch, d):
    return Warehouse(spark, scratch + "/wh", base_dir=d)


@pytest.mark.parametrize("which", ["sf001", "sf0001", "odd_dir"])
def test_run_status_and_ledger_match_sql(spark, request, scratch, which):
    d = request.getfixturevalue(which)
    wh = _wh(spark, scratch, d)
    res = I.run_ingest(wh, tables.landing_lines(spark, d))
    con = duck(d)
    assert_same(res.status, con, I.RUN_FULL_INGEST_SQL)
    assert_same(res.ledger, con, I.LEDGER_AFTER_RUN_SQL)


def test_rerun_loads_nothing(spark, scratch, sf001):
    wh = _wh(spark, scratch, sf001)
    lines = tables.landing_lines(spark, sf001)
    first = I.run_ingest(wh, lines)
    sizes = {t: wh.table(t).count() for t in ("customer_records", "order_lines", "delivery_tasks")}
    second = I.run_ingest(wh, lines)
    statuses = {r.status for r in second.status.collect()}
    assert statuses <= {"unchanged", "shrunk", "no_market"}
    assert second.status.agg(F.sum("loaded")).first()[0] == 0
    assert sizes == {t: wh.table(t).count() for t in sizes}
    assert normalise(first.ledger.collect()) == normalise(second.ledger.collect())


def test_customers_loaded_match_python(spark, scratch, sf001):
    wh = _wh(spark, scratch, sf001)
    res = I.run_ingest(wh, tables.landing_lines(spark, sf001), entities=("customers",))
    got = res.appended["customer_records"].drop("_source_file", "_source_line").collect()
    con = duck(sf001)
    offsets = dict(con.execute("SELECT file_name, last_data_processed FROM ingest_ledger").fetchall())
    rows = con.execute("""SELECT file_name, line_no, line FROM landing_lines
                          WHERE suffix(file_name, 'json') AND contains(lower(file_name), 'customers')
                          ORDER BY 1, 2""").fetchall()
    by_file = {}
    for f, n, line in rows:
        by_file.setdefault(f, []).append((n, line))
    want = []
    import re
    for f, items in by_file.items():
        m = re.search(r"(?<![^\W\d_])(?<!\d)(\d+)(?!\d)(?![^\W\d_])", f)
        market = int(m.group(1)) if m else None
        data = [line for n, line in items if n > 0]
        if data and data[-1] == "]":
            data = data[:-1]
        off = offsets.get(f, 0)
        if market is None or len(data) <= off:
            continue
        want += [parse_customer_line(line) + (market,) for line in data[off:]]
    assert normalise([tuple(r) for r in got]) == normalise(want)


def test_order_and_delivery_enrichment_counts(spark, scratch, sf0001):
    wh = _wh(spark, scratch, sf0001)
    res = I.run_ingest(wh, tables.landing_lines(spark, sf0001))
    orders = res.appended["order_lines"]
    customers = wh.table("customer_records")
    per_line = (orders.groupBy("_source_file", "_source_line", "customer_id").count()
                .join(customers.groupBy("customer_id").agg(F.count(F.lit(1)).alias("m")),
                      "customer_id", "left"))
    for r in per_line.collect():
        assert r["count"] == max(1, r.m or 0) or r.customer_id is None
    deliveries = res.appended["delivery_tasks"]
    loaded = res.status.where("entity = 'deliveries'").agg(F.sum("loaded")).first()[0]
    assert deliveries.count() == loaded


class Stop(BaseException):
    """Simulates the process dying: not an error the run may catch."""


@pytest.mark.parametrize("stop_at", ["tables", "orders", "deliveries", "ledger"])
def test_stop_anywhere_then_rerun_equals_one_run(spark, scratch, sf001, stop_at, monkeypatch):
    lines = tables.landing_lines(spark, sf001)
    clean = Warehouse(spark, scratch + "/clean", base_dir=sf001)
    I.run_ingest(clean, lines)
    want = normalise(I.rows_added(clean, since=0).collect())
    want_ledger = normalise(clean.ledger().collect())

    wh = Warehouse(spark, scratch + "/broken", base_dir=sf001)
    if stop_at == "tables":
        with pytest.raises(I.StopAfterTableWrites):
            I.run_ingest(wh, lines, stop_after_tables=True)
    else:
        from mercato.sources import warehouse as W
        original_append, original_publish = W.Commit.append, W.Commit.publish

        def failing_append(self, name, rows):
            if (stop_at, name) in {("orders", "order_lines"), ("deliveries", "delivery_tasks")}:
                raise Stop("simulated stop during the write")
            return original_append(self, name, rows)

        def failing_publish(self, ledger):
            ledger.select(*ledger.columns).write.mode("overwrite").parquet(
                f"{self.wh.root}/ledger/version={self.version}")
            raise Stop("simulated stop before the commit record")

        monkeypatch.setattr(W.Commit, "append", failing_append)
        if stop_at == "ledger":
            monkeypatch.setattr(W.Commit, "publish", failing_publish)
        try:
            I.run_ingest(wh, lines)
        except Stop:
            pass
        monkeypatch.setattr(W.Commit, "append", original_append)
        monkeypatch.setattr(W.Commit, "publish", original_publish)
    assert wh.version() == 0
    I.run_ingest(wh, lines)
    assert normalise(I.rows_added(wh, since=0).collect()) == want
    assert normalise(wh.ledger().collect()) == want_ledger


def test_failed_entity_is_skipped_then_caught_up(spark, scratch, sf001, monkeypatch):
    lines = tables.landing_lines(spark, sf001)
    clean = Warehouse(spark, scratch + "/clean", base_dir=sf001)
    I.run_ingest(clean, lines)
    from mercato.sources import warehouse as W
    original_append = W.Commit.append

    def failing_append(self, name, rows):
        if name == "customer_records":
            raise OSError("simulated write failure")
        return original_append(self, name, rows)

    wh = Warehouse(spark, scratch + "/wh", base_dir=sf001)
    monkeypatch.setattr(W.Commit, "append", failing_append)
    res = I.run_ingest(wh, lines)
    monkeypatch.setattr(W.Commit, "append", original_append)
    assert set(res.failures) == {"customers"}
    assert {r.status for r in res.status.collect()} <= {"failed", "shrunk", "no_market",
                                                          "unchanged"}
    assert wh.table("order_lines", since=0).count() == 0
    I.run_ingest(wh, lines)
    assert normalise(I.rows_added(wh, since=0).collect()) == \
        normalise(I.rows_added(clean, since=0).collect())


def test_resume_after_failure_job(spark, scratch, sf001):
    wh = Warehouse(spark, scratch + "/wh", base_dir=sf001)
    got = I.resume_after_failure(wh, tables.landing_lines(spark, sf001))
    clean = Warehouse(spark, scratch + "/clean", base_dir=sf001)
    I.run_ingest(clean, tables.landing_lines(spark, sf001))
    assert normalise(got.collect()) == normalise(I.rows_added(clean, since=0).collect())


def test_reset_entity_ledger(spark, scratch, sf001):
    wh = _wh(spark, scratch, sf001)
    remaining = I.reset_entity(wh, "orders")
    assert_same(remaining, duck(sf001), I.RESET_ENTITY_LEDGER_SQL)
    assert wh.table("order_lines").count() == 0
    res = I.run_ingest(wh, tables.landing_lines(spark, sf001))
    offs = {r.file_name: r.ledger_offset for r in res.status.where("entity = 'orders'").collect()}
    assert offs and all(v == 0 for v in offs.values())
    with pytest.raises(ValueError):
        I.reset_entity(wh, "nothing")


def test_upsert_is_idempotent_and_replaces_orders(spark, scratch, sf001):
    wh = _wh(spark, scratch, sf001)
    lines = tables.landing_lines(spark, sf001)
    once = I.upsert_orders(wh, lines)
    once_rows = normalise(once.collect())
    twice = I.upsert_orders(wh, lines)
    assert normalise(twice.collect()) == once_rows
    base = tables.order_lines(spark, sf001)
    from mercato.operators.landing import discover_landing_files
    from mercato.plans.exports import parse_order_exports
    with_market = discover_landing_files(lines).where("market is not null").select("file_name")
    exported = parse_order_exports(lines).where("order_id is not null") \
        .join(with_market, "file_name", "left_semi")
    ids = {r.order_id for r in exported.select("order_id").distinct().collect()}
    kept = base.where(~F.col("order_id").isin(list(ids))).count()
    assert once.where(~F.col("order_id").isin(list(ids))).count() == kept
    # each exported order now comes from exactly one export file
    per_order = (wh.table("order_lines", lineage=True).where(F.col("_source_file").isNotNull())
                 .groupBy("order_id").agg(F.countDistinct("_source_file").alias("files")))
    assert per_order.where("files > 1").count() == 0
    assert per_order.count() == len(ids)


def test_compaction_keeps_rows_and_ledger(spark, scratch, sf001):
    wh = _wh(spark, scratch, sf001)
    lines = tables.landing_lines(spark, sf001)
    I.run_ingest(wh, lines)
    before = {t: normalise(wh.table(t, lineage=True).collect())
              for t in ("customer_records", "delivery_tasks")}
    ledger = normalise(wh.ledger().collect())
    for t in before:
        wh.compact(t)
    assert {t: normalise(wh.table(t, lineage=True).collect()) for t in before} == before
    assert normalise(wh.ledger().collect()) == ledger
    again = I.run_ingest(wh, lines)
    assert again.status.agg(F.sum("loaded")).first()[0] == 0


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_ingest_customer_files_matches_sql(spark, request, scratch, which):
    d = request.getfixturevalue(which)
    wh = _wh(spark, scratch, d)
    res = I.run_ingest(wh, tables.landing_lines(spark, d), entities=("customers",))
    got = res.appended["customer_records"].drop("_source_file", "_source_line")
    assert_same(got, duck(d), I.INGEST_CUSTOMER_FILES_SQL)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_ingest_order_files_matches_sql(spark, request, scratch, which):
    d = request.getfixturevalue(which)
    wh = _wh(spark, scratch, d)
    res = I.run_ingest(wh, tables.landing_lines(spark, d), entities=("customers", "orders"))
    got = res.appended["order_lines"].drop("_source_file", "_source_line")
    assert_same(got, duck(d), I.INGEST_ORDER_FILES_SQL)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_ingest_delivery_files_matches_sql(spark, request, scratch, which):
    d = request.getfixturevalue(which)
    wh = _wh(spark, scratch, d)
    res = I.run_ingest(wh, tables.landing_lines(spark, d))
    got = res.appended["delivery_tasks"].drop("_source_file", "_source_line")
    assert_same(got, duck(d), I.INGEST_DELIVERY_FILES_SQL)


@pytest.mark.parametrize("which", ["sf0001", "sf001"])
def test_resume_and_upsert_match_sql(spark, request, scratch, which):
    d = request.getfixturevalue(which)
    lines = tables.landing_lines(spark, d)
    got = I.resume_after_failure(Warehouse(spark, scratch + "/r", base_dir=d), lines)
    assert_same(got, duck(d), I.RESUME_AFTER_FAILURE_SQL)
    merged = I.upsert_orders(Warehouse(spark, scratch + "/u", base_dir=d), lines)
    assert_same(merged, duck(d), I.UPSERT_CHANGED_ORDERS_SQL)
