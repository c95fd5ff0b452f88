import datetime as dt

import pytest

from mercato.operators import landing as L
from mercato.operators import repair as RP
from mercato.plans import exports as X
from mercato.sources import tables
from tests.brute import parse_customer_line, parse_order_line
from tests.oracle import assert_same, duck, normalise

SQL_CASES = {
    "discover_landing_files": (lambda ln, led: L.discover_landing_files(ln),
                               L.DISCOVER_LANDING_FILES_SQL),
    "landing_file_row_counts": (lambda ln, led: L.landing_file_row_counts(ln),
                                L.LANDING_FILE_ROW_COUNTS_SQL),
    "rows_after_ledger_offset": (L.rows_after_ledger_offset, L.ROWS_AFTER_LEDGER_OFFSET_SQL),
    "normalize_export_headers": (lambda ln, led: L.normalize_export_headers(ln),
                                 L.NORMALIZE_EXPORT_HEADERS_SQL),
    "shrunk_or_vanished_files": (lambda ln, led: L.shrunk_or_vanished_files(led, ln),
                                 L.SHRUNK_OR_VANISHED_FILES_SQL),
    "repair_delivery_exports": (lambda ln, led: X.repair_delivery_exports(ln),
                                RP.REPAIR_DELIVERY_EXPORTS_SQL),
    "quarantine_bad_delivery_lines": (lambda ln, led: X.quarantine_bad_delivery_lines(ln),
                                      RP.QUARANTINE_BAD_DELIVERY_LINES_SQL),
}


@pytest.mark.parametrize("which", ["sf001", "sf0001", "odd_dir"])
@pytest.mark.parametrize("name", sorted(SQL_CASES))
def test_landing_matches_sql(spark, request, which, name):
    d = request.getfixturevalue(which)
    fn, sql = SQL_CASES[name]
    df = fn(tables.landing_lines(spark, d), tables.ingest_ledger(spark, d))
    assert_same(df, duck(d), sql)


def _lines(con, pattern_sql):
    return con.execute(f"SELECT file_name, line_no, line, written_at FROM landing_lines "
                       f"WHERE {pattern_sql} ORDER BY 1, 2").fetchall()


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_parse_order_exports_matches_python_csv(spark, request, which):
    d = request.getfixturevalue(which)
    got = X.parse_order_exports(tables.landing_lines(spark, d)).collect()
    con = duck(d)
    rows = _lines(con, "line_no > 0 AND suffix(file_name, 'csv') AND contains(lower(file_name), "
                       "'orders') AND NOT contains(lower(file_name), 'customers')")
    want = [(f, n) + parse_order_line(line) for f, n, line, _ in rows]
    assert normalise([tuple(r) for r in got]) == normalise(want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_parse_customer_exports_matches_python_json(spark, request, which):
    d = request.getfixturevalue(which)
    got = X.parse_customer_exports(tables.landing_lines(spark, d)).collect()
    con = duck(d)
    rows = con.execute("""
        SELECT file_name, line_no, line FROM landing_lines x
        WHERE suffix(file_name, 'json') AND contains(lower(file_name), 'customers') AND line_no > 0
          AND NOT (line = ']' AND line_no = (SELECT max(line_no) FROM landing_lines y
                                             WHERE y.file_name = x.file_name))""").fetchall()
    want = [(f, n) + parse_customer_line(line) for f, n, line in rows]
    assert normalise([tuple(r) for r in got]) == normalise(want)


def test_customer_json_types_are_strict(spark):
    # made-up records for the test: wrong JSON types, a missing key and an unknown key
    lines = spark.createDataFrame([
        ("a.json", 1, '{"Customer ID": 12, "Is Blocked": 0, "Loyalty Points": 5.5, '
                      '"Outstanding Amount": 3, "Extra": 1},'),
        ("a.json", 2, '{"Customer ID": "c2", "Is Blocked": true, "Loyalty Points": 7}'),
        ("a.json", 3, 'not json'),
    ], "file_name string, line_no long, line string")
    from mercato.operators.parse import parse_customer_records
    got = {r.line_no: r for r in parse_customer_records(lines).collect()}
    assert got[1].customer_id is None and got[1].is_blocked is None
    assert got[1].loyalty_points is None and got[1].outstanding_amount == 3.0
    assert got[2].customer_id == "c2" and got[2].is_blocked is True and got[2].loyalty_points == 7
    assert got[2].language is None
    assert all(v is None for v in list(got[3])[2:])


def test_order_csv_edge_cases(spark):
    from mercato.operators.parse import parse_order_lines
    # made-up lines: quoted commas and quotes, a bad int, a short row and a long row
    good = '1,"Done, really","a ""b""",s,,,3.0,1.5,,,,,,,,,,,card ,,,,,,,c1,m1,,,2024-06-30 13:00:27'
    lines = spark.createDataFrame(
        [("o.csv", 1, good), ("o.csv", 2, "2,x"), ("o.csv", 3, ",".join(["9"] * 60))],
        "file_name string, line_no long, line string")
    got = {r.line_no: r for r in parse_order_lines(lines).collect()}
    r = got[1]
    assert (r.order_status, r.category_name, r.quantity, r.unit_price) == \
        ("Done, really", 'a "b"', None, 1.5)
    assert r.payment_method == "card " and r.customer_id == "c1"
    assert r.order_time == dt.datetime(2024, 6, 30, 13, 0, 27)
    assert got[2].order_status == "x" and got[2].sku is None
    assert got[3].quantity == 9 and got[3].checkout_template_value == "9"


def test_repair_edge_cases(spark):
    # made-up delivery export lines: a comma-split line, a well-formed line and a short one
    split = ("T1,ORD-42,0,R1,North,Delivery,leave,outside,A7,Agent 7,1200.5,18.0,Completed,,5,"
             "good,5.6,-0.2,,,C1,2,30.0,ring,twice,1.0,4.0,0.0,30.0,Cash,Food,3.5,flat,,")
    fixed = ("T1,ORD-42-0,R1,North,Delivery,leave outside,A7,Agent 7,1200.5,18.0,Completed,,5,"
             "good,5.6,-0.2,,,C1,2,30.0,ring twice,1.0,4.0,0.0,30.0,Cash,Food,3.5,flat")
    lines = spark.createDataFrame(
        [("d.csv", 1, split), ("d.csv", 2, fixed), ("d.csv", 3, "a,b,c")],
        "file_name string, line_no long, line string")
    rep = {r.line_no: r for r in RP.repair_delivery_lines(lines).collect()}
    assert rep[1].repaired == fixed and rep[1].kind == "split"
    assert rep[2].repaired == fixed and rep[2].kind == "plain"
    assert 3 not in rep
    bad = RP.quarantine_delivery_lines(lines).collect()
    assert [(b.line_no, b.pieces) for b in bad] == [(3, 3)]
    typed = RP.parse_repaired_deliveries(RP.repair_delivery_lines(lines)).collect()
    assert {t.order_id for t in typed} == {"42"}
    assert typed[0].notes == "leave outside" and typed[0].rating == 5


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_late_order_lines_matches_python(spark, request, which):
    d = request.getfixturevalue(which)
    got = X.late_order_lines(tables.landing_lines(spark, d)).collect()
    con = duck(d)
    rows = _lines(con, "line_no > 0 AND suffix(file_name, 'csv') AND contains(lower(file_name), "
                       "'orders') AND NOT contains(lower(file_name), 'customers')")
    late = {}
    for f, _, line, written in rows:
        t = parse_order_line(line)[29]
        w = written.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if t is not None and (w - t) > dt.timedelta(hours=48):
            n, oldest = late.get(f, (0, t))
            late[f] = (n + 1, min(oldest, t))
    want = [(f, n, o) for f, (n, o) in late.items()]
    assert normalise([tuple(r) for r in got]) == normalise(want)


@pytest.mark.parametrize("which", ["sf001", "odd_dir"])
def test_header_binding_law(spark, request, which):
    """Reordering a file's columns, header included, does not change its rows; on the
    exports as written, binding by header equals binding by position where headers agree."""
    d = request.getfixturevalue(which)
    lines = tables.landing_lines(spark, d)
    by_header = X.load_with_header_binding(lines)
    by_position = X.parse_order_exports(lines)
    from mercato.operators.parse import parse_order_lines_by_header
    import csv
    import io
    raw = [r for r in lines.where("file_name like '%rders%csv'").collect()]
    target = sorted({r.file_name for r in raw})[0]
    rows = sorted([r for r in raw if r.file_name == target], key=lambda r: r.line_no)

    def reorder(text):
        f = next(csv.reader([text]))
        f = f[::-1]
        buf = io.StringIO()
        csv.writer(buf, lineterminator="").writerow(f)
        return buf.getvalue()

    shuffled = spark.createDataFrame(
        [(r.file_name, r.line_no, reorder(r.line)) for r in rows],
        "file_name string, line_no long, line string")
    data = shuffled.where("line_no > 0")
    a = parse_order_lines_by_header(shuffled, data).collect()
    b = by_header.where(by_header.file_name == target).collect()
    assert normalise([tuple(r) for r in a]) == normalise([tuple(r) for r in b])
    canonical = [r.file_name for r in lines.where("line_no = 0").collect()
                 if r.line.startswith("Order ID,Order Status,Category Name")]
    h = by_header.where(by_header.file_name.isin(canonical)).collect()
    p = by_position.where(by_position.file_name.isin(canonical)).collect()
    assert normalise([tuple(r) for r in h]) == normalise([tuple(r) for r in p])


def test_infer_export_schema_types(spark, sf001):
    got = {(r.file_name, r.column_name): r.inferred_type for r in
           X.infer_export_schema(tables.landing_lines(spark, sf001)).collect()}
    orders = [k for k in got if "Orders" in k[0] and k[0].endswith("csv")]
    assert orders
    f = orders[0][0]
    assert got[(f, "quantity")] in ("int", "bigint")
    assert got[(f, "unit_price")] == "double"
    assert got[(f, "order_time")] == "timestamp"
    cust = [k for k in got if k[0].endswith("json")]
    assert cust and got[(cust[0][0], "customer_id")] == "string"


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_order_export_sql_statements(spark, request, which):
    d = request.getfixturevalue(which)
    lines = tables.landing_lines(spark, d)
    assert_same(X.parse_order_exports(lines), duck(d), X.PARSE_ORDER_EXPORTS_SQL)
    assert_same(X.late_order_lines(lines), duck(d), X.LATE_ORDER_LINES_SQL)


@pytest.mark.parametrize("which", ["sf0001", "sf001", "odd_dir"])
def test_header_binding_and_customer_parse_sql(spark, request, which):
    from mercato.plans import ingest as I

    d = request.getfixturevalue(which)
    lines = tables.landing_lines(spark, d)
    assert_same(X.load_with_header_binding(lines), duck(d), X.LOAD_WITH_HEADER_BINDING_SQL)
    assert_same(X.parse_customer_exports(lines), duck(d), I.PARSE_CUSTOMER_EXPORTS_SQL)


def test_only_decimal_text_is_a_number(spark):
    from mercato.operators.parse import parse_order_lines
    # made-up unit prices
    texts = ["12", "-1.5e2", ".5", "7.", "12d", "1f", "0x1p3", "NaN", "Infinity", " 3", "3 ", "1,2"]
    lines = spark.createDataFrame([("o.csv", i, f'1,,,,,,,"{t}"') for i, t in enumerate(texts)],
                                  "file_name string, line_no long, line string")
    got = [r.unit_price for r in parse_order_lines(lines).orderBy("line_no").collect()]
    assert got == [12.0, -150.0, 0.5, 7.0] + [None] * 8
    assert got == [parse_order_line(r.line)[7] for r in lines.orderBy("line_no").collect()]


def test_quoted_header_names_bind(spark):
    from mercato.operators.parse import parse_order_lines_by_header
    from mercato.schemas import ORDER_FIELDS
    first, second = ORDER_FIELDS[0][0], ORDER_FIELDS[1][0]
    lines = spark.createDataFrame([("o.csv", 0, f'"{second}","a, b","{first}"'), ("o.csv", 1, "Done,x,5")],
                                  "file_name string, line_no long, line string")
    row = parse_order_lines_by_header(lines, lines.where("line_no > 0")).first()
    assert (str(row[ORDER_FIELDS[0][1]]), row[ORDER_FIELDS[1][1]]) == ("5", "Done")
