"""Typed rows of an entity from its export lines, whichever format each file has.

CSV fields bind by position and JSON values by exact raw name. Delivery lines of
CSV exports are repaired first; those that cannot be are left to quarantine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mercato.functions.text import first_digit_run
from mercato.operators.parse import parse_csv_records, parse_json_records
from mercato.operators.repair import parse_repaired_deliveries, repair_delivery_lines
from mercato.schemas import FIELDS_OF_ENTITY

FORMATS = ("csv", "json")


def parse_entity_lines(data: DataFrame, entity: str, keep: tuple[str, ...] = ("file_name", "line_no"),
                       formats: tuple[str, ...] = FORMATS) -> DataFrame:
    """Data lines of one entity's exports as its typed columns after the ``keep`` columns.

    ``formats`` names the endings that occur in ``data``, so that no parser is
    planned for files that are not there.
    """
    fields = FIELDS_OF_ENTITY[entity]
    parsed = None
    for ending in formats or FORMATS[:1]:
        lines = data.where(F.col("file_name").endswith(ending))
        if ending == "json":
            rows = parse_json_records(lines, fields, keep)
            if entity == "deliveries":
                rows = rows.withColumn("order_id", first_digit_run("order_id"))
        elif entity == "deliveries":
            rows = parse_repaired_deliveries(repair_delivery_lines(lines, keep=keep), keep=keep)
        else:
            rows = parse_csv_records(lines, fields, keep)
        parsed = rows if parsed is None else parsed.unionByName(rows)
    return parsed
