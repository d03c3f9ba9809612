"""Commune dimension checks, commune-year grid and portal request bodies."""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab import catalog
from munitab.functions.columns import strip_spaces
from munitab.functions.text import nfc
from munitab.sources.landed import read_comunas


def issues(comunas: DataFrame) -> DataFrame:
    """One row per dimension row and problem it has.

    Problems: null_code, null_name, duplicate_code (every row of a code held
    twice or more), untrimmed_name, not_nfc.  Repeated rows repeat.
    """
    code_counts = (comunas.where(F.col("cut_comuna").isNotNull())
                   .groupBy("cut_comuna").agg(F.count(F.lit(1)).alias("_n")))
    rows = comunas.join(code_counts, "cut_comuna", "left")
    name = F.col("comuna")
    found = F.array(
        F.when(F.col("cut_comuna").isNull(), F.lit("null_code")),
        F.when(name.isNull(), F.lit("null_name")),
        F.when(F.col("_n") >= 2, F.lit("duplicate_code")),
        F.when(name != strip_spaces(name), F.lit("untrimmed_name")),
        F.when(name != nfc(name), F.lit("not_nfc")),
    )
    return (rows.select("cut_comuna", "comuna", "cut_region",
                        F.explode(F.filter(found, lambda x: x.isNotNull())).alias("issue")))


def year_grid(comunas: DataFrame, years=catalog.CRIME_YEARS) -> DataFrame:
    """Every distinct commune code with every year of the range: the fetch plan."""
    lo, hi = years
    codes = comunas.where(F.col("cut_comuna").isNotNull()).select("cut_comuna").distinct()
    return codes.select("cut_comuna", F.explode(F.sequence(F.lit(lo), F.lit(hi))).alias("anio"))


def _pairs(key: str, values) -> list:
    return [(f"{key}[]", str(v)) for v in values]


def preset_pairs(preset: str) -> list[tuple[str, str]]:
    """Form fields of an offence preset, in the portal's order."""
    if preset not in catalog.CRIME_PRESETS:
        raise ValueError(f"unknown offence preset {preset!r}; "
                         f"choose one of {sorted(catalog.CRIME_PRESETS)}")
    out: list[tuple[str, str]] = []
    for groups, offences in catalog.CRIME_PRESETS[preset]:
        out += _pairs("delitos_agrupados", groups)
        out += _pairs("delitos_agrupados_nombres", [catalog.CRIME_GROUPS[g] for g in groups])
        out += _pairs("delitos", offences)
        out += _pairs("delitos_nombres", [catalog.CRIME_OFFENCES[o] for o in offences])
    return out


def period_pairs() -> list[tuple[str, str]]:
    """Form fields selecting every quarter and month of a year."""
    return (_pairs("trimestre", range(1, 5)) + _pairs("mes", range(1, 13))
            + _pairs("mes_nombres", catalog.SPANISH_MONTHS))


def _encoded(pairs) -> F.Column:
    parts = [F.concat(F.url_encode(F.lit(k)), F.lit("="), F.url_encode(F.lit(v))) for k, v in pairs]
    return F.concat(*[F.concat(F.lit("&"), p) for p in parts]) if parts else F.lit("")


def request_bodies(units: DataFrame, preset: str) -> DataFrame:
    """Add the form-encoded request body of each (cut_comuna, anio) and its length.

    Keys and values are encoded as an HTML form does (space as '+', '[]' as
    '%5B%5D'); fixed fragments fold to constants in the plan.
    """
    body = F.concat(
        F.lit("medida=1&tipoVal=2"),
        F.lit("&"), F.url_encode(F.lit("anio[]")), F.lit("="), F.col("anio").cast("string"),
        _encoded(period_pairs()),
        _encoded(preset_pairs(preset)),
        F.lit("&"), F.url_encode(F.lit("comuna[]")), F.lit("="), F.col("cut_comuna").cast("string"),
        F.lit("&seleccion=2&descarga=false"),
    )
    return units.select("cut_comuna", "anio", F.lit(preset).alias("preset"), body.alias("body"),
                        F.length(body).alias("body_length"))


# ------------------------------------------------------------------ jobs

def dimension_issues(spark: SparkSession, tables_dir: str) -> DataFrame:
    return issues(read_comunas(spark, tables_dir))


def commune_year_grid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return year_grid(read_comunas(spark, tables_dir))


def request_manifest(spark: SparkSession, tables_dir: str,
                     preset: str = catalog.DEFAULT_PRESET) -> DataFrame:
    """Request body for every commune and year of the crime fetch plan."""
    return request_bodies(year_grid(read_comunas(spark, tables_dir)), preset)


# ------------------------------------------------------------------ reference SQL
# Plain SQL of what the jobs return, over the landed tables as views; tests
# run it in DuckDB and compare.

DIMENSION_ISSUES_SQL = r"""
WITH d AS (SELECT *, count(*) OVER (PARTITION BY cut_comuna) AS n FROM comunas)
SELECT cut_comuna, comuna, cut_region, 'null_code' AS issue FROM d WHERE cut_comuna IS NULL
UNION ALL
SELECT cut_comuna, comuna, cut_region, 'null_name' FROM d WHERE comuna IS NULL
UNION ALL
SELECT cut_comuna, comuna, cut_region, 'duplicate_code' FROM d
  WHERE cut_comuna IS NOT NULL AND n >= 2
UNION ALL
SELECT cut_comuna, comuna, cut_region, 'untrimmed_name' FROM d
  WHERE comuna <> regexp_replace(comuna, '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g')
UNION ALL
SELECT cut_comuna, comuna, cut_region, 'not_nfc' FROM d WHERE comuna <> nfc_normalize(comuna)
"""

YEAR_GRID_SQL = """
SELECT DISTINCT cut_comuna, CAST(y AS INTEGER) AS anio
FROM comunas, range(2010, 2024) AS t(y)
WHERE cut_comuna IS NOT NULL
"""
