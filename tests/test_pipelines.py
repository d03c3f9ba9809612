"""End-to-end jobs on small made-up landed tables with odd rows."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from munitab.plans import crime, dimension, portal, waste
from munitab.sources.landed import (COMUNAS_SCHEMA, CRIME_PAGES_SCHEMA, PORTAL_PAGES_SCHEMA,
                                    WASTE_FILES_SCHEMA)
from tests.test_markup import PAGE

T0 = dt.datetime(2024, 1, 1, 12, 0)


def _tables(spark, **frames) -> str:
    """Write made-up landed tables to a fresh folder and return it."""
    root = tempfile.mkdtemp(prefix="landed-")
    for name, df in frames.items():
        df.coalesce(1).write.parquet(os.path.join(root, f"{name}.parquet"))
    return root


def _comunas(spark):
    # made-up dimension rows: a duplicate code, a null code and a null name
    rows = [(13106, "Estación Central", 13, "Metropolitana"), (13402, "Buin", 13, "Metropolitana"),
            (5602, "Algarrobo", 5, "Valparaíso"), (5602, "Algarrobo bis", 5, "Valparaíso"),
            (None, "Sin código", 13, "Metropolitana"), (7777, None, 7, "Maule")]
    return spark.createDataFrame(rows, COMUNAS_SCHEMA)


def _crime_pages(spark):
    later = T0 + dt.timedelta(days=3)
    rows = [
        (1, 13106, 2020, "incivilidades y robos", T0, PAGE),
        (1, 13106, 2020, "incivilidades y robos", T0, PAGE),                 # exact copy
        (2, 13106, 2021, "incivilidades y robos", T0, None),                  # failed fetch
        (3, 13106, 2022, "incivilidades y robos", T0, "<p>error</p>"),        # no table
        (4, 99999, 2020, "incivilidades y robos", T0, PAGE),                  # unknown commune
        (5, 5602, 2020, "incivilidades y robos", T0, PAGE.replace(">9<", ">7<")),
        (6, 5602, 2020, "incivilidades y robos", later, PAGE),                # newer revision wins
        (7, 5602, 2020, "incivilidades y robos", later + dt.timedelta(days=1), None),  # newer but failed
        (8, 13106, 2020, "robos", later, PAGE.replace("Hurtos", "Robo frustrado")),  # other preset
    ]
    return spark.createDataFrame(rows, CRIME_PAGES_SCHEMA)


def test_crime_monthly_on_made_up_pages(spark):
    d = _tables(spark, comunas=_comunas(spark), crime_pages=_crime_pages(spark))
    rows = crime.crime_monthly(spark, d).collect()
    got = [(r.fecha.isoformat() if r.fecha else None, r.cut_comuna, r.delito, r.delito_n, r.comuna)
           for r in rows]
    # ordered by commune then month; commune 5602 is listed twice in the dimension
    keys = [(r[1], r[0]) for r in got]
    assert keys == sorted(keys, key=lambda k: (k[0], k[1] or "9999"))
    assert sorted(got, key=str) == sorted([
        (f, c, d_, n, name)
        for c, names in ((5602, ("Algarrobo", "Algarrobo bis")), (13106, ("Estación Central",)),
                         (99999, (None,)))
        for name in names
        for f, d_, n in (("2020-01-01", "Riña pública", 9.0), ("2020-01-01", "Hurtos", 0.0),
                         ("2020-02-01", "Riña pública", 4.0), ("2020-02-01", "Hurtos", None))
    ], key=str)


def test_fetch_status_and_latest(spark):
    status = {r.page_id: r.status for r in crime.fetch_status(_crime_pages(spark)).collect()}
    assert status == {1: "ok", 2: "missing", 3: "no_table", 4: "ok", 5: "ok", 6: "ok",
                      7: "missing", 8: "ok"}
    latest = {(r.cut_comuna, r.anio, r.preset): (r.page_id, r.n_fetches, r.n_failed)
              for r in crime.latest_fetch(crime.fetch_status(_crime_pages(spark))).collect()}
    assert latest[(5602, 2020, "incivilidades y robos")] == (6, 3, 1)
    assert latest[(13106, 2021, "incivilidades y robos")] == (None, 1, 1)


def test_table_detection_ignores_comments_scripts_attributes(spark):
    pages = spark.createDataFrame([
        (1, "<!-- <table> -->"), (2, "<script>var t = '<table>';</script>"),
        (3, '<div title="<table>">x</div>'), (4, "<TABLE border=1><tr><td>1</td></tr></TABLE>"),
        (5, "   \n "), (6, "<tablex>"), (7, "<table/>")], "page_id long, html string")
    got = {r.page_id: r.s for r in pages.select("page_id", crime.status_column().alias("s")).collect()}
    assert got == {1: "no_table", 2: "no_table", 3: "no_table", 4: "ok", 5: "missing",
                   6: "no_table", 7: "ok"}


# ---------------------------------------------------------------- waste

HEADER = "año;id_region;region;id_provincia;id_comuna;comuna;razon_social;id_vu;tipo_residuo;" \
         "tratamiento_nivel_1;tratamiento_nivel_2;tratamiento_nivel_3;cantidad_toneladas"


def _waste_files(spark):
    # made-up downloads: BOM UTF-8, Latin-1 with reordered and extra columns, decoys
    utf8 = ("\ufeff" + HEADER + "\r\n"
            '2015;13;RM;134;13402;Buin;"Empresa; S.A.";VU-1;x;y;z;Compostaje;1.234,5\r\n'
            '2015;13;RM;134;05602;Algarrobo;"Linea\nquebrada";VU-2;x;y;z;RECICLAJE;12,75\r\n'
            "NA;13;RM;134;abc;X;r;VU-3;x;y;z;Reciclaje;s/i\r\n"
            "2016;13;RM;134;99999;X;r;VU-4;x;y;z;;aprox 7,25 t\r\n").encode("utf-8")
    latin = ("id_comuna;cantidad_toneladas;tratamiento_nivel_3;año;observaciones\n"
             " 13402 ;-3,5;Valorización energética;2017;revisada\n"
             "13402.0;0,5;No reciclable;2017;\n").encode("latin-1")
    rows = [
        (1, "d/gm-sinader-2015.csv", dt.datetime(2024, 2, 1), utf8),
        (2, "d/gm-sinader-2017.csv", dt.datetime(2024, 2, 2), b"id_comuna;cantidad_toneladas\n1;1\n"),
        (3, "d/gm-sinader-2017.csv", dt.datetime(2024, 2, 3), latin),         # newer download wins
        (4, "d/otro-2019.csv", dt.datetime(2024, 2, 4), utf8),                 # not a data file
        (5, "d/GM-SINADER-2009.csv", dt.datetime(2024, 2, 5), utf8),          # case differs
        (6, "d/gm-sinader-2021.xlsx", dt.datetime(2024, 2, 6), b"PK\x03\x04\xff"),
    ]
    return spark.createDataFrame(rows, WASTE_FILES_SCHEMA)


def test_waste_treatment_and_rejects(spark):
    d = _tables(spark, comunas=_comunas(spark), waste_files=_waste_files(spark))
    fact = sorted((r["año"], r.cut_comuna, r.tratamiento, r.toneladas, r.comuna, r.tipo_tratamiento)
                  for r in waste.waste_treatment(spark, d).collect())
    assert fact == sorted([
        (2015, 13402, "Compostaje", 1234.5, "Buin", "Valorización"),
        (2015, 5602, "RECICLAJE", 12.75, "Algarrobo", "Eliminación"),
        (2015, 5602, "RECICLAJE", 12.75, "Algarrobo bis", "Eliminación"),
        (2017, 13402, "Valorización energética", -3.5, "Buin", "Eliminación"),
        (2017, 13402, "No reciclable", 0.5, "Buin", "Valorización"),
    ])
    rejects = sorted((r.file_path, r.record_no, r.id_comuna, r.reason)
                     for r in waste.waste_rejected_rows(spark, d).collect())
    assert rejects == [("d/gm-sinader-2015.csv", 3, "abc", "bad_code"),
                       ("d/gm-sinader-2015.csv", 4, "99999", "unknown_commune")]
    profile = {r.file_id: r for r in waste.waste_file_profile(spark, d).collect()}
    assert [fid for fid, r in sorted(profile.items()) if r.selected] == [1, 3]
    assert profile[1].has_bom and profile[1].encoding == "utf-8" and profile[1].n_records == 4
    assert profile[1].header[0] == "año"
    assert profile[3].encoding == "latin-1" and profile[3].header == [
        "id_comuna", "cantidad_toneladas", "tratamiento_nivel_3", "año", "observaciones"]
    assert profile[6].encoding == "latin-1" and profile[6].header is None
    dups = waste.waste_file_duplicates(spark, d).collect()
    assert [(r.file_path, r.n_downloads, r.n_contents) for r in dups] == [("d/gm-sinader-2017.csv", 2, 2)]


# ---------------------------------------------------------------- portal

def test_manifest_and_worklist(spark):
    base = "http://datos-residuos.example"
    index = (f'<a href="/dataset/generacion-municipal-x/resource/r1">a</a>'
             f'<a href="/dataset/generacion_municipal-x/resource/r2">b</a><a>no href</a>'
             f'<!-- <a href="/dataset/generacion-municipal-x/resource/r3"> --><a href="/otro">c</a>')
    res1 = (f'<a href="{base}/d/download/gm-sinader-2015.csv">x</a>'
            f'<a href="{base}/d/download/gm-sinader-2015.xlsx">y</a>')
    res2 = f'<a href="{base}/d/download/gm-sinader-2015.csv">x</a><a href="{base}/d/file.pdf">p</a>'
    t = dt.datetime(2024, 3, 1)
    pages = spark.createDataFrame([
        (1, f"{base}/dataset/generacion-municipal-x", t, index),
        (2, f"{base}/dataset/generacion-municipal-x/resource/r1", t, res1),
        (3, f"{base}/dataset/generacion_municipal-x/resource/r2", t, res2),
        (4, f"{base}/dataset/generacion-municipal-x/resource/r1", t - dt.timedelta(days=1), "<a href='old.csv'>"),
        (5, f"{base}/dataset/generacion_municipal-x/resource/r2", t + dt.timedelta(days=1), None),
    ], PORTAL_PAGES_SCHEMA)
    downloaded = spark.createDataFrame(
        [(1, "scraping/lote/gm-sinader-2015.csv", t, b"x")], WASTE_FILES_SCHEMA)
    d = _tables(spark, portal_pages=pages, waste_files=downloaded)
    got = sorted((r.url, r.file_name, r.dest_path) for r in portal.download_manifest(spark, d).collect())
    assert got == [(f"{base}/d/download/gm-sinader-2015.csv", "gm-sinader-2015.csv",
                    "reciclaje/datos/scraping/gm-sinader-2015.csv"),
                   (f"{base}/d/download/gm-sinader-2015.xlsx", "gm-sinader-2015.xlsx",
                    "reciclaje/datos/scraping/gm-sinader-2015.xlsx")]
    todo = [r.file_name for r in portal.download_worklist(spark, d).collect()]
    assert todo == ["gm-sinader-2015.xlsx"]
    ranks = sorted((r.first_seen, r.file_url) for r in portal.distinct_links(spark, d).collect())
    assert [r[0] for r in ranks] == [1, 2] and ranks[0][1].endswith(".csv")


# ---------------------------------------------------------------- dimension and requests

@pytest.mark.parametrize("preset,length", [("incivilidades", 1001), ("delitos sexuales", 181),
                                           ("robos", 744), ("incivilidades y robos", 1745)])
def test_request_blocks_have_portal_lengths(spark, preset, length):
    grid = spark.createDataFrame([(5602, 2020)], "cut_comuna long, anio int")
    body = dimension.request_bodies(grid, preset).first().body
    fixed = len("medida=1&tipoVal=2&anio%5B%5D=2020") + 524 + len("&comuna%5B%5D=5602&seleccion=2&descarga=false")
    assert len(body) == fixed + length
    assert "&delitos_nombres%5B%5D=Lesiones+menos+graves%2C+graves+o+grav%C3%ADsimas" in body or \
        preset in ("delitos sexuales", "robos")


def test_unknown_preset_raises():
    with pytest.raises(ValueError):
        dimension.preset_pairs("protocolo")


def test_dimension_issues(spark):
    extra = spark.createDataFrame([(1101, "Cu\u0301lemu", 1, "R"), (1102, "Buin ", 1, "R")],
                                  COMUNAS_SCHEMA)
    issues = sorted(((r.cut_comuna, r.issue) for r in dimension.issues(
        _comunas(spark).union(extra)).collect()), key=str)
    assert issues == sorted([(5602, "duplicate_code"), (5602, "duplicate_code"), (None, "null_code"),
                             (7777, "null_name"), (1101, "not_nfc"), (1102, "untrimmed_name")],
                            key=str)


def test_dimension_csv_declared_types(spark):
    root = tempfile.mkdtemp(prefix="dim-csv-")
    path = os.path.join(root, "comunas.csv")
    with open(path, "w", encoding="utf-8") as f:
        # made-up dimension rows
        f.write("cut_comuna;comuna;cut_region;region\n13402;Buin;13;Metropolitana\n"
                "13106;Estación Central;13;Metropolitana\n5602;Algarrobo;5;Valparaíso\n")
    from munitab.sources.landed import read_dimension_csv

    df = read_dimension_csv(spark, path)
    assert [f.dataType.typeName() for f in df.schema.fields] == ["long", "string", "integer", "string"]
    assert sorted(tuple(r) for r in df.collect())[0] == (5602, "Algarrobo", 5, "Valparaíso")


def test_csv_round_trips(spark, sf001):
    fact = waste.waste_treatment(spark, sf001)
    back = waste.waste_csv_export(spark, sf001)
    assert back.schema["año"].dataType.typeName() == "integer"
    def key(r):
        return tuple("" if v is None else str(v) for v in r)

    assert sorted(map(key, back.collect())) == sorted(map(key, fact.collect()))

    from munitab.functions.columns import parse_locale_number
    from munitab.plans import indicators

    panel = indicators.green_area_panel(spark, sf001)
    exported = indicators.green_area_export(spark, sf001)
    parsed = exported.select("indicador", F.col("cut_comuna").cast("bigint"), "comuna",
                             F.col("año").cast("int"), parse_locale_number("valor").alias("valor"))
    assert sorted(map(key, parsed.collect())) == sorted(map(key, panel.collect()))


def test_recovery_by_commune_adds_up(spark, sf001):
    fact = waste.waste_treatment(spark, sf001)
    rates = waste.recovery_by_commune(fact)
    totals = rates.agg(F.sum("n_records"), F.sum("toneladas"), F.sum("toneladas_valorizadas")).first()
    want = fact.agg(F.count(F.lit(1)), F.sum("toneladas"),
                    F.sum(F.when(F.col("tipo_tratamiento") == "Valorización", F.col("toneladas")))).first()
    assert totals[0] == want[0]
    assert abs(totals[1] - want[1]) < 1e-6 * abs(want[1])
    assert abs(totals[2] - want[2]) < 1e-6 * abs(want[2])


def test_crime_table_jobs_on_made_up_pages(spark):
    from munitab.functions.markup import first_table_grid

    comunas, pages = _comunas(spark), _crime_pages(spark)
    d = _tables(spark, comunas=comunas, crime_pages=pages)
    rows = pages.dropDuplicates(["page_id"]).collect()
    ok = {r.page_id: r for r in rows if r.html and "<table" in r.html.lower()}

    grids = {pid: first_table_grid(r.html) for pid, r in ok.items()}
    table = sorted((r.page_id, r.row_no, tuple(r.cells)) for r in crime.html_first_table(spark, d).collect())
    assert table == sorted((pid, i + 1, tuple(row)) for pid, g in grids.items() for i, row in enumerate(g))

    long = crime.unpivot_months(spark, d).collect()
    assert len(long) == sum((len(g) - 2) * (len(g[0]) - 1) for g in grids.values())
    assert {(r.page_id, r.delitos, r.mes, r.cifra) for r in long if r.page_id == 8} >= {
        (8, "Robo frustrado", "Enero", "0")}

    headers = {r.page_id: r for r in crime.crime_page_headers(spark, d).collect()}
    assert set(headers) == set(ok)
    assert all(h.n_columns == 3 and h.n_data_rows == 3 and not h.months_ok for h in headers.values())
    assert headers[1].header == ["Enero", "Febrero"]

    profile = {(r.preset, r.delitos): (r.n_pages, r.n_rows, r.first_year, r.last_year)
               for r in crime.crime_offence_profile(spark, d).collect()}
    assert profile[("incivilidades y robos", "Hurtos")] == (4, 4, 2020, 2020)
    assert profile[("robos", "Robo frustrado")] == (1, 1, 2020, 2020)

    unmatched = [(r.cut_comuna, r.n_pages, r.first_year, r.last_year)
                 for r in crime.crime_unmatched_communes(spark, d).collect()]
    assert unmatched == [(99999, 1, 2020, 2020)]

    region = {(r.cut_region, r.fecha.isoformat(), r.delito): (r.total, r.n_communes)
              for r in crime.region_crime_monthly(spark, d).collect()}
    # commune 5602 is listed twice in region 5, so its rows count twice
    assert region[(5, "2020-01-01", "Riña pública")] == (18.0, 1)
    assert region[(13, "2020-02-01", "Hurtos")] == (None, 1)

    archive = sorted((r.page_id, r.anio, r.html) for r in crime.crime_raw_archive(spark, d).collect())
    assert archive == sorted((r.page_id, r.anio, r.html) for r in rows)

    review = crime.crime_commune_review(spark, d, comuna="Estación Central").collect()
    assert len(review) == 4 and {r.cut_comuna for r in review} == {13106}
    assert crime.crime_commune_review(spark, d, comuna="estación central").count() == 0


def test_grouped_counts_option(spark):
    page = PAGE.replace(">0<", ">1.234<")
    pages = spark.createDataFrame([(1, 13106, 2020, "incivilidades y robos", T0, page)], CRIME_PAGES_SCHEMA)
    plain = {r.delito_n for r in crime.monthly_fact(pages, _comunas(spark)).collect()}
    grouped = {r.delito_n for r in crime.monthly_fact(pages, _comunas(spark), grouped_counts=True).collect()}
    assert 1.234 in plain and 1234.0 in grouped


def test_request_manifest_over_the_dimension(spark, sf001):
    rows = dimension.request_manifest(spark, sf001).collect()
    codes = {r.cut_comuna for r in spark.read.parquet(os.path.join(sf001, "comunas.parquet"))
             .where("cut_comuna IS NOT NULL").collect()}
    assert {r.cut_comuna for r in rows} == codes and len(rows) == 14 * len(codes)
    fixed = {r.body_length - len(str(r.anio)) - len(str(r.cut_comuna)) for r in rows}
    assert len(fixed) == 1
    assert all(r.body.startswith(f"medida=1&tipoVal=2&anio%5B%5D={r.anio}&") and
               r.body.endswith(f"&comuna%5B%5D={r.cut_comuna}&seleccion=2&descarga=false") for r in rows)


def test_waste_fact_from_a_download_folder(spark):
    from munitab.sources.landed import read_download_folder

    folder = tempfile.mkdtemp(prefix="downloads-")
    # made-up downloads: one UTF-8 file with a byte-order mark, one Latin-1 file with reordered
    # columns, and a file the load must skip
    with open(os.path.join(folder, "gm-sinader-2015.csv"), "wb") as f:
        f.write(("\ufeff" + HEADER + "\n2015;13;RM;134;13402;Buin;r;VU-1;x;y;z;Compostaje;1.234,5\n")
                .encode("utf-8"))
    with open(os.path.join(folder, "gm-sinader-2016.csv"), "wb") as f:
        f.write("id_comuna;cantidad_toneladas;tratamiento_nivel_3;año\n05602;12,5;Relleno;2016\n"
                .encode("latin-1"))
    with open(os.path.join(folder, "otro.csv"), "wb") as f:
        f.write(b"id_comuna;cantidad_toneladas\n13402;1\n")
    files = read_download_folder(spark, folder, "*gm-sinader*.csv")
    assert files.count() == 2
    fact = sorted((r["año"], r.cut_comuna, r.tratamiento, r.toneladas, r.comuna)
                  for r in waste.treatment_fact(waste.csv_rows(files), _comunas(spark)).collect())
    assert fact == [(2015, 13402, "Compostaje", 1234.5, "Buin"),
                    (2016, 5602, "Relleno", 12.5, "Algarrobo"),
                    (2016, 5602, "Relleno", 12.5, "Algarrobo bis")]


def test_reports_on_the_made_up_waste_files(spark):
    d = _tables(spark, comunas=_comunas(spark), waste_files=_waste_files(spark))
    labels = sorted(map(tuple, waste.waste_treatment_labels(spark, d).select(
        "tratamiento", "tipo_tratamiento", "n_records", "toneladas").collect()))
    # Commune 5602 is listed twice, so its record counts twice.
    assert labels == [("Compostaje", "Valorización", 1, 1234.5), ("No reciclable", "Valorización", 1, 0.5),
                      ("RECICLAJE", "Eliminación", 2, 25.5), ("Valorización energética", "Eliminación", 1, -3.5)]
    review = waste.waste_commune_review(spark, d, comuna="Buin", year=2017).collect()
    assert sorted((r.cut_comuna, r["año"], r.toneladas) for r in review) == [(13402, 2017, -3.5), (13402, 2017, 0.5)]
    assert sorted(map(tuple, waste.approx_waste_quantiles(spark, d).collect())) == [
        (5, "Eliminación", 2, 12.75, 12.75, 12.75), (13, "Eliminación", 1, -3.5, -3.5, -3.5),
        (13, "Valorización", 2, 0.5, 1234.5, 1234.5)]
