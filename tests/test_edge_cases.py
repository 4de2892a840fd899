"""Edge cases of cleaning, typing, validation and routing on small invented
rows (the order values below are made up for the tests)."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from orderflow.contract import ORDER_CONTRACT as C
from orderflow.operators import clean
from orderflow.operators.route import first_rows, route, with_arrival
from orderflow.operators.validate import assert_dates_parse, type_feed
from orderflow.plans.routing import _payload_digest
from orderflow.session import prepare
from orderflow.sources import csv_lines
from orderflow.sources.tables import feed_schema

VALID = {
    "OrderID": "12", "OrderDate": "5/7/2020", "UnitCost": "1.5", "Price": "2.50", "OrderQty": "3",
    "CostOfSales": "4.5", "Sales": "7.50", "Profit": "3.0", "Channel": "Online", "PromotionName": "None",
    "ProductName": "Lamp", "Manufacturer": "Acme", "ProductSubCategory": "Lamps",
    "ProductCategory": "Home", "Region": "Europe", "City": "Paris", "Country": "France",
}


def feed(spark, *changes, file_id=1):
    rows = []
    for i, change in enumerate(changes):
        r = {**VALID, **change}
        rows.append((file_id, i + 2, *[r[c] for c in C.columns]))
    return spark.createDataFrame(rows, feed_schema())


def typed_one(spark, **change):
    prepare(spark)
    return type_feed(feed(spark, change)).first()


@pytest.mark.parametrize(
    "text,expected",
    [("5/7/2020", dt.date(2020, 5, 7)), ("05/07/2020", dt.date(2020, 5, 7)), (" 5/7/2020 ", dt.date(2020, 5, 7)),
     ("2/30/2020", None), ("5/7/20", None), ("2020-05-07", None), ("99/99/9999", None), ("2/29/2000", dt.date(2000, 2, 29))],
)
def test_dates(spark, text, expected):
    r = typed_one(spark, OrderDate=text)
    assert r["OrderDate"] == expected
    assert r["reason"] == (None if expected else "bad_date:OrderDate")


@pytest.mark.parametrize(
    "text,expected",
    [("12", 12), ("12.0", 12), ("007", 7), ("+7", 7), ("-3", -3), ("12.", 12), ("12.5", None), ("1e3", None),
     ("12,5", None), ("2147483648", None), ("2147483647", 2147483647), ("abc", None), ("#A17", None)],
)
def test_keys(spark, text, expected):
    r = typed_one(spark, OrderID=text)
    assert r["OrderID"] == expected
    assert r["reason"] == (None if expected is not None else "bad_number:OrderID")


@pytest.mark.parametrize(
    "text,expected",
    [("1.005", Decimal("1.01")), ("-1.005", Decimal("-1.01")), ("9999999999.995", None), ("nan", None),
     ("inf", None), ("1_000", None), ("$12.99", None), (".5", Decimal("0.50")), ("12.99.1", None), ("1e3", None)],
)
def test_price(spark, text, expected):
    r = typed_one(spark, Price=text)
    assert r["Price"] == expected


def test_sales_scale_and_quantity_rounding(spark):
    assert typed_one(spark, Sales="50.1414")["Sales"] == Decimal("50.14")
    for text, qty in [("12.5", 13), ("-2.5", -3), ("0.5", 1), ("24.0", 24), ("five", None), ("99999999999", None)]:
        assert typed_one(spark, OrderQty=text)["OrderQty"] == qty


def test_cleaning_keeps_tabs_and_blanks_become_null(spark):
    prepare(spark)
    df = feed(spark, {"City": "\tParis ", "Country": "   ", "Channel": "  "})
    trimmed = clean.trim_strings(df).first()
    assert trimmed["City"] == "\tParis" and trimmed["Country"] == ""
    blank = clean.blank_to_null(df).first()
    assert blank["Country"] is None and blank["Channel"] is None
    twice = clean.blank_to_null(clean.blank_to_null(df)).collect()
    assert twice == clean.blank_to_null(df).collect()
    r = type_feed(df).first()
    assert r["reason"] == "null:Country" and r["City"] == "\tParis"


def test_placeholders_and_first_failure_order(spark):
    assert typed_one(spark, ProductName="NaN")["reason"] == "placeholder:ProductName"
    assert typed_one(spark, ProductName=" none\t")["reason"] == "placeholder:ProductName"
    assert typed_one(spark, ProductName=" None")["reason"] == "placeholder:ProductName"
    assert typed_one(spark, Channel="NaN")["reason"] is None
    assert typed_one(spark, Sales="", Manufacturer="")["reason"] == "null:Sales"
    # A later required column's NULL outranks an earlier column's bad number.
    assert typed_one(spark, OrderID="abc", Country="")["reason"] == "null:Country"


def test_length_counts_code_points(spark):
    assert typed_one(spark, City="é" * 150)["reason"] is None
    assert typed_one(spark, City="é" * 151)["reason"] == "too_long:City"
    assert typed_one(spark, PromotionName="x" * 151)["reason"] == "too_long:PromotionName"


def test_strict_dates_fail_even_on_count(spark):
    prepare(spark)
    df = type_feed(feed(spark, {}, {"OrderDate": "13/45/2020"}), keep_clean_text=True)
    with pytest.raises(Exception, match="malformed OrderDate"):
        assert_dates_parse(df).count()
    ok = type_feed(feed(spark, {}, {"OrderDate": ""}), keep_clean_text=True)
    assert assert_dates_parse(ok).count() == 2


def _routed(spark, df, files=None):
    prepare(spark)
    files = files or spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "file_id long, received_at timestamp")
    return route(type_feed(with_arrival(df, files)))


def test_keys_compare_as_integers(spark):
    out = _routed(spark, feed(spark, {"OrderID": "7"}, {"OrderID": "007"})).orderBy("line_no").collect()
    assert [r["status"] for r in out] == ["inserted", "duplicate"]


def test_invalid_rows_claim_no_key(spark):
    df = feed(spark, {"Price": "abc"}, {}, {}, {"Price": ""})
    out = _routed(spark, df).orderBy("line_no").collect()
    assert [r["status"] for r in out] == ["error", "inserted", "duplicate", "error"]


def test_arrival_order_follows_received_at(spark):
    early = feed(spark, {"Profit": "1"}, file_id=2)
    late = feed(spark, {"Profit": "2"}, file_id=1)
    files = spark.createDataFrame(
        [(1, dt.datetime(2021, 1, 1)), (2, dt.datetime(2020, 1, 1))], "file_id long, received_at timestamp"
    )
    prepare(spark)
    typed = type_feed(with_arrival(early.unionByName(late), files))
    (winner,) = first_rows(typed, ["OrderID", "file_id", "Profit"]).collect()
    assert winner["file_id"] == 2 and winner["Profit"] == Decimal("1")


def test_repeated_line_gives_one_winner(spark):
    df = feed(spark, {})
    out = _routed(spark, df.unionByName(df)).groupBy("status").count().collect()
    assert {r["status"]: r["count"] for r in out} == {"inserted": 1, "duplicate": 1}


def test_stored_keys_make_duplicates(spark):
    prepare(spark)
    files = spark.createDataFrame([(1, dt.datetime(2020, 1, 1))], "file_id long, received_at timestamp")
    typed = type_feed(with_arrival(feed(spark, {"OrderID": "12"}, {"OrderID": "13"}), files))
    stored = spark.createDataFrame([(12,)], "orderid long")
    out = {r["OrderID"]: r["status"] for r in route(typed, stored_keys=stored).collect()}
    assert out == {12: "duplicate", 13: "inserted"}


def test_csv_line_parsing(spark):
    # Raw lines made up for the test: a quoted comma, doubled quotes, a short
    # line, a long line and an empty line.
    lines = spark.createDataFrame(
        [
            (1, 1, " OrderID ,Product.Name,City"),
            (1, 2, '1,"Panel 9"" wide, white",Paris'),
            (1, 3, "2,Lamp"),
            (1, 4, "3,Desk,Rome,extra"),
            (1, 5, ""),
        ],
        "file_id long, line_no long, line string",
    )
    rows = {(r["line_no"], r["field_no"]): r["value"] for r in csv_lines.scan_fields(lines).collect()}
    assert rows[(2, 2)] == 'Panel 9" wide, white'
    assert rows[(3, 3)] is None
    assert (4, 4) not in rows and 5 not in {k[0] for k in rows}
    header = csv_lines.headers(lines).first()
    assert header["names"] == ["OrderID", "Product.Name", "City"]


def test_colliding_headers_fail(spark):
    lines = spark.createDataFrame([(1, 1, "OrderID, OrderID"), (1, 2, "1,2")], "file_id long, line_no long, line string")
    with pytest.raises(Exception, match="equal once stripped"):
        csv_lines.contract_rows(lines).collect()


def test_absent_required_column_fails_every_row(spark):
    prepare(spark)
    header = ",".join(c for c in C.columns if c != "Country")
    line = ",".join(VALID[c] for c in C.columns if c != "Country")
    lines = spark.createDataFrame([(1, 1, header), (1, 2, line), (1, 3, line)], "file_id long, line_no long, line string")
    typed = type_feed(csv_lines.contract_rows(lines))
    assert {r["reason"] for r in typed.collect()} == {"absent:Country"}
    header = ",".join(c for c in C.columns if c != "City")
    line = ",".join(VALID[c] for c in C.columns if c != "City")
    lines = spark.createDataFrame([(1, 1, header), (1, 2, line)], "file_id long, line_no long, line string")
    assert type_feed(csv_lines.contract_rows(lines)).first()["reason"] is None


def test_audit_lines_name_the_key_as_written(spark):
    from orderflow.functions.messages import outcome_message

    df = spark.createDataFrame(
        [("duplicate", "7077.0", None), ("error", None, "null:OrderID"), ("error", "12", "bad_number:Price")],
        "status string, key_text string, reason string",
    )
    short = [r[0] for r in df.select(outcome_message(F.col("status"), F.col("key_text"))).collect()]
    assert short == ["[DUPLICATE] OrderID 7077.0", "[ERROR] OrderID None", "[ERROR] OrderID 12"]
    detailed = [r[0] for r in df.select(outcome_message(F.col("status"), F.col("key_text"), F.col("reason"))).collect()]
    assert detailed == ["[DUPLICATE] OrderID 7077.0", "[ERROR] OrderID None: null:OrderID", "[ERROR] OrderID 12: bad_number:Price"]


@pytest.mark.parametrize("text,money,quantity", [(".0", 0, 0), (".5", Decimal("0.5"), 1), ("5.", 5, 5), (".", None, None), ("-.5", Decimal("-0.5"), -1), ("+", None, None)])
def test_dots_at_either_end(spark, text, money, quantity):
    r = typed_one(spark, Price=text, OrderQty=text)
    assert (r["Price"], r["OrderQty"]) == (money, quantity)
    assert r["reason"] == (None if money is not None else "bad_number:Price")


def test_payload_digests_tell_rows_apart(spark):
    rows = [("ab", "c"), ("a", "bc"), ("ab", None), ("ab", "-"), ("ab", ""), (None, "ab"), ("ab", "c")]
    digests = spark.createDataFrame(rows, "x string, y string").select(_payload_digest(["x", "y"]).alias("d")).collect()
    assert len({bytes(r.d) for r in digests}) == 6
    assert digests[0] == digests[-1]
