"""Jobs that bring subjects together, against plain Python over the same rows."""

from __future__ import annotations

import datetime as dt

import pytest
from munitab.plans import  waste


def test_names_in_use_for_unnamed_codes(spark):
    rows = spark.createDataFrame([("05101", " Áb ", "1.000,5"), ("5101.0", "áb", "s/i"), ("7", "x", "3"), ("9", "", "3"),
                                  ("abc", "x", "3"), ("8", "Y", None)],
                                 "id_comuna string, comuna string, cantidad_toneladas string")
    panel = spark.createDataFrame([("5101", "ÁB"), ("5101", "ÁB"), ("8", None), ("7", "x")], "code string, municipality string")
    comunas = spark.createDataFrame([(5101, None), (7, None), (7, "X"), (None, "z")], "cut_comuna bigint, comuna string")
    found = sorted(map(tuple, waste.names_in_use(rows, panel, comunas).collect()))
    assert found == [(8, "y", False, 1, 0, None), (5101, "áb", True, 2, 2, 1000.5)]
