"""Property tests: column expressions and the CSV parser against plain Python."""

import csv
import io
import re

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from mercato.functions.text import first_digit_run, standalone_number, stored_name_expr
from mercato.operators.parse import csv_tokens, parse_csv_line, unquote_csv_field
from mercato.operators.repair import repair_delivery_lines

SETTINGS = settings(max_examples=25, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])
NAMES = st.text(alphabet=st.sampled_from(list("ab_ .-#é12 09()")), max_size=20)


def _py_standalone(name):
    m = re.search(r"(?<!\w)([0-9]+)(?!\w)", name)
    if not m:
        return None
    v = int(m.group(1))
    return v if v < 2**31 else None


@SETTINGS
@given(st.lists(NAMES, min_size=1, max_size=30))
def test_name_functions_match_python(spark, names):
    df = spark.createDataFrame([(n,) for n in names], "n string")
    got = df.select("n", first_digit_run("n").alias("d"), standalone_number("n").alias("m"),
                    stored_name_expr("n").alias("s")).collect()
    for r in got:
        m = re.search(r"[0-9]+", r.n)
        assert r.d == (m.group(0) if m else "")
        assert r.m == _py_standalone(r.n)
        assert r.s == r.n.lower().replace(" ", "_")


FIELD = st.text(alphabet=st.sampled_from(list('ab ,"x1é')), max_size=6)


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=5), min_size=1, max_size=20))
def test_csv_parser_matches_python_csv(spark, rows):
    from pyspark.sql import types as T

    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    schema = T.StructType([T.StructField(f"f{i}", T.StringType()) for i in range(5)])
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r for r in df.select("i", parse_csv_line(df.line, schema).alias("r"))
           .select("i", "r.*").collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line])) if line else [""]
        want = [None if v == "" else v for v in want] + [None] * (5 - len(want))
        assert [got[i][f"f{k}"] for k in range(5)] == want[:5], line


@SETTINGS
@given(st.lists(st.integers(min_value=1, max_value=40), min_size=1, max_size=20))
def test_repair_keeps_or_rejects_every_line(spark, widths):
    lines = [(f"d.csv", n, ",".join(f"v{k}" for k in range(w))) for n, w in enumerate(widths)]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    kept = {r.line_no: r for r in repair_delivery_lines(df).collect()}
    for _, n, line in lines:
        w = len(line.split(","))
        if 30 <= w <= 35:
            assert len(kept[n].repaired.split(",")) == 30
        else:
            assert n not in kept


@SETTINGS
@given(st.lists(st.lists(FIELD, min_size=1, max_size=6), min_size=1, max_size=20))
def test_csv_tokenizer_matches_python_csv(spark, rows):
    from pyspark.sql import functions as F

    lines = []
    for fields in rows:
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(fields)
        lines.append(buf.getvalue())
    df = spark.createDataFrame([(i, line) for i, line in enumerate(lines)], "i int, line string")
    got = {r.i: r.v for r in df.select(
        "i", F.transform(csv_tokens(F.col("line")), unquote_csv_field).alias("v")).collect()}
    for i, line in enumerate(lines):
        want = next(csv.reader([line])) if line else [""]
        # Python's reader cannot tell a quoted empty field from an empty one
        assert [None if v == "" else v for v in got[i]] == \
            [None if v == "" else v for v in want], line
