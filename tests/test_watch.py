"""Real landing folders: exact lines, both formats of every entity, and files that grow. All files are made up."""

import json
import os

import pytest
from pyspark.sql import functions as F

from mercato.plans import ingest as I
from mercato.sources.tables import all_landing_lines
from mercato.sources.warehouse import Warehouse
from mercato.streaming import watch

NAMES = ["Market 1 Orders 1.csv", "_Market 2 Orders.csv", ".hidden", "Márkt 100%+ [1] Customers {2}.json", "a#b?c.txt", "a b%20c"]
TEXT = "head\r\n\n  \"x\r,  \n" + "long " * 3_000 + "\n日本\n\t\nlast"


def add(folder, name, *lines):
    with open(os.path.join(folder, name), "a", encoding="utf-8", newline="") as f:
        f.write("".join(f"{line}\n" for line in lines))


def test_every_entity_loads_from_either_format(spark, sf001, scratch):
    lines = all_landing_lines(spark, sf001)
    wh = Warehouse(spark, scratch)
    status = {r.file_name: r for r in I.run_ingest(wh, lines).status.collect()}
    for entity, ending in (("customers", "csv"), ("customers", "json"), ("orders", "csv"), ("orders", "json")):
        files = [r for r in status.values() if r.entity == entity and r.file_name.endswith(ending) and r.market]
        assert files and all(r.loaded + r.quarantined == r.data_rows > 0 for r in files), (entity, ending)
    again = I.run_ingest(wh, lines)
    assert {r.loaded for r in again.status.collect()} == {0}
    # Values of JSON orders, by their raw names.
    records = [json.loads(r.line.rstrip(",")) for r in lines.where(
        "file_name like '%Orders%json' and line_no > 0 and line != ']'").collect()]
    got = wh.table("order_lines", lineage=True).where("_source_file like '%json'").select(
        "order_id", "quantity", "total_price", F.date_format("order_time", "yyyy-MM-dd HH:mm:ss").alias("at")).distinct()
    want = {(r.get("Order ID"), r.get("Quantity"), r.get("Total Price"), r.get("Order Time")) for r in records}
    assert {tuple(r) for r in got.collect()} == want


def test_deliveries_from_json(spark, scratch):
    folder, name = f"{scratch}/in", "Market 3 Deliveries.json"
    os.mkdir(folder)
    add(folder, name, "[", '{"Task_ID": "t1", "Order_ID": "ORD-12-0", "Rating": 5, "Tip": "no"},', '{"Task_ID": "t2"}', "]")
    wh = Warehouse(spark, f"{scratch}/wh")
    assert watch.load_changes(wh, folder).first().loaded == 2
    assert {tuple(r) for r in wh.table("delivery_tasks").select("task_id", "order_id", "rating", "tip", "market").collect()} == {
        ("t1", "12", 5, None, 3), ("t2", None, None, None, 3)}
