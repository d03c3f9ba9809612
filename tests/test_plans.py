"""Plan shape: broadcast dimension joins, pushed filters, Python only where needed."""

from __future__ import annotations

import contextlib
import io
import re

from munitab.plans import crime, indicators, portal, waste
from munitab.sources.landed import read_comunas, read_table


def _nodes(plan: str, name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {name}", plan, re.M))


def _plan(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_monthly_fact_plan(spark, sf001):
    plan = _plan(crime.monthly_fact(read_table(spark, sf001, "crime_pages"), read_comunas(spark, sf001)))
    assert "BroadcastHashJoin LeftOuter" in plan
    assert "EqualTo(preset,incivilidades y robos)" in plan
    assert _nodes(plan, "MapInArrow") == 1
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_fetch_status_reads_no_python_and_no_body_shuffle(spark, sf001):
    plan = _plan(crime.crime_fetch_status(spark, sf001))
    assert "MapInArrow" not in plan and "EvalPython" not in plan
    exchange = [line for line in plan.splitlines() if "hashpartitioning(" in line]
    assert exchange and all("html" not in line for line in exchange)


def test_panel_filters_reach_the_scan(spark, sf001):
    plan = _plan(indicators.indicator_panel_select(spark, sf001))
    assert "PushedFilters: [IsNotNull(year), In(variable_id" in plan or "In(variable_id" in plan
    assert "GreaterThanOrEqual(year,2019)" in plan and "LessThanOrEqual(year,2022)" in plan


def test_waste_fact_plan(spark, sf001):
    plan = _plan(waste.waste_treatment(spark, sf001))
    assert "BroadcastHashJoin Inner" in plan
    assert _nodes(plan, "MapInArrow") == 1
    assert "EvalPython" not in plan


def test_portal_pages_are_parsed_once(spark, sf001, monkeypatch):
    parses = []
    parse = portal.page_links
    monkeypatch.setattr(portal, "page_links", lambda *a, **k: parses.append(a) or parse(*a, **k))
    plan = _plan(portal.download_manifest(spark, sf001))
    assert len(parses) == 1 and "MapInArrow" not in plan and "html" not in plan


def test_rejected_records_come_from_one_parse(spark, sf001):
    assert _nodes(_plan(waste.waste_rejected_rows(spark, sf001)), "MapInArrow") == 1


def test_long_fields_and_impossible_years_load(spark):
    from munitab.plans.waste import csv_rows, typed_records

    text = "año;id_comuna;cantidad_toneladas;razon_social\n99999999999;13101;1,5;" + "x" * 200_000 + "\n"
    files = spark.createDataFrame(
        [(1, "a/gm-sinader-2020.csv", "2024-01-01 00:00:00", bytearray(text.encode()))],
        "file_id bigint, file_path string, downloaded_at string, content binary")
    rows = csv_rows(files.withColumn("downloaded_at", files["downloaded_at"].cast("timestamp")))
    row = typed_records(rows).first()
    assert (row["año"], row["cut_comuna"], row["toneladas"]) == (None, 13101, 1.5)


def test_columns_without_a_place_of_their_own_are_kept_by_name(spark):
    from munitab.operators.delimited import file_records

    files = spark.createDataFrame([("a", "x;new;b\n1; 2 ;3\n4;NA;5\n"), ("b", "b\n6\n")],
                                  "file_path string, text string")
    rows = file_records(files, ["b"]).orderBy("file_path", "record_no").collect()
    assert [(r.b, r.other_columns) for r in rows] == [
        ("3", {"x": "1", "new": "2"}), ("5", {"x": "4"}), ("6", {})]
