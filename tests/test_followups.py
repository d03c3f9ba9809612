"""Follow-up jobs on small made-up tables, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt

from munitab.functions.columns import cast_numeric_lenient
from munitab.plans.waste import WASTE_COLUMNS, rejected_records, repaired_codes
from munitab.sources.landed import COMUNAS_SCHEMA


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


def test_dropped_records_and_their_likely_codes(spark):
    comunas = spark.createDataFrame([
        (5101, "Ñuble", 5, "r"), (5101, "N\u0303uble ", 5, "r"),  # one commune, two spellings
        (5102, "Alto", 5, "r"), (5103, "ALTO", 5, "r"), (6101, "Alto", 6, "r"), (None, "Sur", 5, "r"),
    ], COMUNAS_SCHEMA)

    def record(no, code, name, region, tonnes="1,5"):
        known = {"id_comuna": code, "comuna": name, "id_region": region, "cantidad_toneladas": tonnes}
        return ("f", no, *(known.get(c) for c in WASTE_COLUMNS))

    rows = spark.createDataFrame([
        record(1, "05101", "Ñuble", "5"), record(2, "99", " ñuble", "05"), record(3, "abc", "alto", "5"),
        record(4, None, "ALTO", "6.0", "s/i"), record(5, "99", "Nuble", "5"), record(6, "99", None, "5"),
        record(7, "99", "Sur", "5"), record(8, "99", "Alto", None),
    ], "file_path string, record_no bigint, " + ", ".join(f"`{c}` string" for c in WASTE_COLUMNS))
    assert [r[1::2] for r in _rows(rejected_records(rows, comunas))] == [
        (2, "unknown_commune"), (3, "bad_code"), (4, "bad_code"), *((n, "unknown_commune") for n in (5, 6, 7, 8))]
    assert [(r[1], *r[4:]) for r in _rows(repaired_codes(rows, comunas))] == [
        (2, 1, 5101, 1.5), (3, 2, None, 1.5), (4, 1, 6101, None), (5, 0, None, 1.5),
        (6, 0, None, 1.5), (7, 0, None, 1.5), (8, 0, None, 1.5)]


def test_numbers_beyond_a_double_are_null(spark):
    texts = spark.createDataFrame([("1e999",), ("-1e999",), ("1e300",)], "t string")
    assert [r[0] for r in texts.select(cast_numeric_lenient("t")).collect()] == [None, None, 1e300]
