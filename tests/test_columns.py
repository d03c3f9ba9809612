"""Scalar cleaning rules on hand-written values."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from munitab.functions.columns import (cast_numeric_lenient, classify_treatment, decimal_comma_text,
                                       download_file_name, month_start_date, parse_locale_number,
                                       whole_number_key)


def _one(spark, expr, values, type_="string"):
    df = spark.createDataFrame([(v,) for v in values], f"x {type_}")
    return [r[0] for r in df.select(expr(F.col("x"))).collect()]


def test_cast_numeric_lenient(spark):
    values = [" 12 ", "1.234", "-3", "1e3", "+4", ".5", "1,5", "abc", "", "-", "1.234.567",
              "Inf", "NaN", "1d", None]
    assert _one(spark, cast_numeric_lenient, values) == [
        12.0, 1.234, -3.0, 1000.0, 4.0, 0.5, None, None, None, None, None, None, None, None, None]


def test_whole_number_key(spark):
    values = ["05602", "13101.0", " 13101 ", "13101.5", "abc", "", "99999", None]
    assert _one(spark, whole_number_key, values) == [5602, 13101, 13101, None, None, None, 99999, None]


def test_parse_locale_number(spark):
    values = ["1.234,5", "12,75", "-3,5", "aprox 7,25 t", "1.000", "12.5", "0,5", "s/i", "", None, "NA"]
    assert _one(spark, parse_locale_number, values) == [
        1234.5, 12.75, -3.5, 7.25, 1000.0, 125.0, 0.5, None, None, None, None]


def test_month_start_date(spark):
    df = spark.createDataFrame([(2020, "Febrero"), (2020, "total"), (2021, "march"), (2019, "12"),
                                (2019, None), (2018, "ENERO")], "y int, m string")
    got = [r[0] for r in df.select(month_start_date("y", "m")).collect()]
    assert [None if d is None else d.isoformat() for d in got] == [
        "2020-02-01", None, "2021-03-01", "2019-12-01", None, "2018-01-01"]


def test_classify_treatment(spark):
    values = ["Compostaje", "Pre-reciclado", "No reciclable", "Reciclaje de papel",
              "RECICLAJE", "Valorización energética", None, "Relleno sanitario"]
    assert _one(spark, classify_treatment, values) == [
        "Valorización", "Valorización", "Valorización", "Valorización",
        "Eliminación", "Eliminación", "Eliminación", "Eliminación"]


def test_download_file_name(spark):
    values = ["http://h/download/a/download/b.csv", "http://h/resource/x", "http://h/download/noext",
              "http://h/download/f.csv?version=2", "http://h/Download/F.csv", None,
              "http://h/download/f.csv\n", "http://h/download/a\nb.csv"]
    assert _one(spark, download_file_name, values) == [
        "a/download/b.csv", None, None, "f.csv?version=2", None, None, "f.csv\n", "a\nb.csv"]


@pytest.mark.parametrize("value,text", [(1.5, "1,5"), (12.0, "12"), (1e7, "10000000"),
                                        (0.0, "0"), (-3.25, "-3,25"), (None, None)])
def test_decimal_comma_text(spark, value, text):
    assert _one(spark, decimal_comma_text, [value], "double") == [text]


def test_records_by_name_reads_messy_csv():
    from munitab.functions.delimited import records_by_name, split_header

    # made-up file text: byte-order mark, CRLF, quoted ';' and line break, repeated column
    text = ('\ufeffa;b;a;c\r\n1;"x;y";dup;NA\r\n\r\n2;"li\nne ""q""";; 3 \r\n;;\r\n4\r\n')
    assert split_header(text) == ["a", "b", "a", "c"]
    assert list(records_by_name(text, ["c", "a", "b", "missing"])) == [
        (1, [None, "1", "x;y", None]),
        (2, ["3", "2", 'li\nne "q"', None]),
        (3, [None, None, None, None]),
        (4, [None, "4", None, None]),
    ]
