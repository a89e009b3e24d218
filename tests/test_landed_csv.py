"""Landed CSV lines parsed by each file's own header."""

import pytest

from sharelens.sources.landed_csv import ingest_landed_csv, normalize_headers, preview_rows

SCHEMA = "file_name string, line_no bigint, line string"

# Made-up landed files: a byte-order mark, another header order, an extra
# column, quoted commas and quotes, missing tokens, cut and empty lines.
LINES = [
    ("a.csv", 1, "﻿Sale Date,Product-ID,Store/ID,Company,Quantity,Unit Price,Revenue\r"),
    ("a.csv", 2, '2024-01-05,P1,F1,"Pharma Ponte, Ltda",2,15.00,30.00\r'),
    ("a.csv", 3, '2024-01-06,P2, F2 ,"Drogaria ""Boa Hora""",NA,#N/A,'),
    ("a.csv", 4, "2024-01-07,P3,F3,Own,1,9.00"),
    ("a.csv", 5, ""),
    ("a.csv", 6, '2024-01-08,P4,F4,"open,1,2,3'),
    ("a.csv", 7, '2024-01-09,P4,F4,"Own" Ltda,1,2,"3'),
    ("a.csv", 8, "," * 200_000),
    ("a.csv", 9, '"' * 200_001),
    ("lost.csv", 2, "2024-01-09,P4,F4,Own,1,2,3"),
    ("b.csv", 1, " SALE DATE ,PRODUCT ID,STORE ID,COMPANY,QUANTITY,UNIT-PRICE,REVENUE,Channel"),
    ("b.csv", 2, "2024-02-01,P5,F5,Chain,3,1.50,4.50,web"),
    ("b.csv", 3, "2024-02-02,P6,F6,None,null,N/A,NaN,store"),
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame(LINES, SCHEMA)


def test_headers_are_cleaned_per_file(lines):
    got = {(r.file_name, r.position): (r.raw_name, r.clean_name, r.collides) for r in normalize_headers(lines).collect()}
    assert got[("a.csv", 1)] == ("Sale Date", "sale_date", False)
    assert got[("a.csv", 3)] == ("Store/ID", "store_id", False)
    assert got[("b.csv", 1)] == (" SALE DATE ", "sale_date", False)
    assert got[("b.csv", 8)] == ("Channel", "channel", False)


def test_lines_are_read_by_their_header(lines):
    rows, quarantine = ingest_landed_csv(lines)
    got = {(r.file_name, r.line_no): r for r in rows.collect()}
    assert set(got) == {("a.csv", 2), ("a.csv", 3), ("a.csv", 7), ("b.csv", 2), ("b.csv", 3)}
    assert (got[("a.csv", 7)].company, got[("a.csv", 7)].revenue) == ("Own Ltda", "3")
    first = got[("a.csv", 2)]
    assert (first.company, first.revenue, first.unit_price) == ("Pharma Ponte, Ltda", "30.00", "15.00")
    second = got[("a.csv", 3)]
    assert (second.store_id, second.company, second.quantity, second.unit_price, second.revenue) == (
        " F2 ",
        'Drogaria "Boa Hora"',
        None,
        None,
        None,
    )
    assert got[("b.csv", 2)].revenue == "4.50"
    assert (got[("b.csv", 3)].company, got[("b.csv", 3)].quantity) == (None, None)
    reasons = {(r.file_name, r.line_no): r.reason for r in quarantine.collect()}
    assert reasons == {
        ("a.csv", 4): "field_count", ("a.csv", 5): "empty_line", ("a.csv", 6): "field_count",
        ("a.csv", 8): "field_count", ("a.csv", 9): "field_count", ("lost.csv", 2): "no_header",
    }


def test_colliding_headers_fail(spark):
    bad = spark.createDataFrame([("c.csv", 1, "Sale Date,sale-date,x,y,z,w,v"), ("c.csv", 2, "1,2,3,4,5,6,7")], SCHEMA)
    flags = {r.position: r.collides for r in normalize_headers(bad).collect()}
    assert flags[1] and flags[2] and not flags[3]
    rows, _ = ingest_landed_csv(bad)
    with pytest.raises(Exception, match="colliding header names"):
        rows.collect()


def test_preview_takes_five_lines_after_header(spark):
    many = spark.createDataFrame([("d.csv", i, f"line {i}") for i in range(1, 10)], SCHEMA)
    assert sorted(r.line_no for r in preview_rows(many).collect()) == [2, 3, 4, 5, 6]
