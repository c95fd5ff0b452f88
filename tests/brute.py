"""Plain-Python reference implementations used to check the Spark parsers."""

from __future__ import annotations

import csv
import datetime as dt
import json
import re

from mercato.schemas import CUSTOMER_FIELDS, ORDER_FIELDS

_INT_RE = re.compile(r"^[+-]?[0-9]+$")
_DBL_RE = re.compile(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$")
_TS_RE = re.compile(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")


def typed(text, typ):
    name = typ.simpleString()
    if text is None or text == "":
        return None
    if name == "string":
        return text
    if name == "int":
        if _INT_RE.match(text) and -2**31 <= int(text) < 2**31:
            return int(text)
        return None
    if name == "double":
        return float(text) if _DBL_RE.match(text) else None
    if name == "timestamp":
        if not _TS_RE.match(text):
            return None
        try:
            return dt.datetime.strptime(text, "%Y-%m-%d %H:%M:%S")
        except ValueError:
            return None
    raise ValueError(name)


def csv_fields(line):
    return next(csv.reader([line], doublequote=True)) if line != "" else [""]


def parse_order_line(line):
    f = csv_fields(line)
    f = f + [None] * (len(ORDER_FIELDS) - len(f))
    return tuple(typed(f[i], t) for i, (_, _, t) in enumerate(ORDER_FIELDS))


def parse_customer_line(line):
    text = line[:-1] if line.endswith(",") else line
    try:
        obj = json.loads(text)
    except ValueError:
        obj = None
    if not isinstance(obj, dict):
        return tuple([None] * len(CUSTOMER_FIELDS))
    out = []
    for raw, _, t in CUSTOMER_FIELDS:
        v = obj.get(raw)
        name = t.simpleString()
        if name == "string":
            out.append(v if isinstance(v, str) else None)
        elif name == "boolean":
            out.append(v if isinstance(v, bool) else None)
        elif name == "int":
            ok = isinstance(v, int) and not isinstance(v, bool) and -2**31 <= v < 2**31
            out.append(v if ok else None)
        else:
            ok = isinstance(v, (int, float)) and not isinstance(v, bool)
            out.append(float(v) if ok else None)
    return tuple(out)
