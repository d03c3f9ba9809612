"""Municipal indicator panel: selection, green-area panel, revisions, names.

Landed table ``indicator_values`` is a long panel (indicator, commune code as
text, name as the panel spells it, year, value, retrieval time) in which a
cell may be retrieved again later with a revised value.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab import catalog
from munitab.functions.columns import decimal_comma_text, whole_number_key
from munitab.functions.text import name_key
from munitab.operators.distribution import equal_width_breaks, histogram
from munitab.session import fresh_path
from munitab.sources.landed import read_comunas, read_table


def select_panel(panel: DataFrame, ids=tuple(catalog.GREEN_AREA_INDICATORS),
                 years=catalog.GREEN_AREA_YEARS) -> DataFrame:
    """Rows of the chosen indicators within a year range, unchanged.

    Both predicates reach the Parquet scan as pushed filters.
    """
    lo, hi = years
    return panel.where(F.col("variable_id").isin(*ids) & F.col("year").between(lo, hi))


def green_areas(panel: DataFrame, indicators=catalog.GREEN_AREA_INDICATORS,
                years=catalog.GREEN_AREA_YEARS) -> DataFrame:
    """(indicador, cut_comuna, comuna, año, valor): the green-area panel.

    One row per indicator, commune code and year, at the cell's latest
    retrieval (values unadjusted).  ``indicador`` is the short name of the
    indicator; the commune code is read as a whole number.  The indicator
    and year filters run before the per-cell choice, so they reach the scan.
    """
    names = F.create_map(*[x for k, v in indicators.items() for x in (F.lit(k), F.lit(v))])
    rows = current_values(select_panel(panel, tuple(indicators), years))
    return rows.select(
        F.element_at(names, F.col("variable_id")).alias("indicador"),
        whole_number_key("code").alias("cut_comuna"),
        F.col("municipality").alias("comuna"),
        F.col("year").alias("año"),
        F.col("value").alias("valor"),
    )


def write_decimal_comma_csv(df: DataFrame, path: str, partition_by: str | None = None) -> None:
    """';'-separated CSV with a header and decimal commas, one folder per partition value."""
    out = df.select(*[decimal_comma_text(f.name).alias(f.name)
                      if f.dataType.typeName() in ("double", "float") else F.col(f.name)
                      for f in df.schema.fields])
    writer = (out.write.mode("overwrite").option("sep", ";").option("header", True)
              .option("escape", '"').option("nullValue", "NA")
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False))
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.csv(path)


def revisions(panel: DataFrame) -> DataFrame:
    """Cells retrieved at two or more instants, first and latest value compared.

    One aggregate per cell: ``min``/``max`` over (instant, value order) pick
    the value at the first and the last instant (greatest value among rows
    of that instant, nulls losing), combined map-side before the shuffle.
    """
    v = F.col("value")
    first_key = F.struct(F.col("retrieved_at"), v.isNull().alias("null_last"),
                         (-v).alias("neg_value"))
    last_key = F.struct(F.col("retrieved_at"), v.isNotNull().alias("present"), v.alias("value"))
    cells = (panel.groupBy("variable_id", "code", "year")
             .agg(F.countDistinct("retrieved_at").alias("n_retrievals"),
                  F.min(first_key).alias("first"), F.max(last_key).alias("last"))
             .where(F.col("n_retrievals") >= 2))
    first_value = -F.col("first.neg_value")
    last_value = F.col("last.value")
    return cells.select("variable_id", "code", "year", "n_retrievals",
                        first_value.alias("first_value"), last_value.alias("last_value"),
                        (~first_value.eqNullSafe(last_value)).alias("changed"))


def geography_by_name(names: DataFrame, comunas: DataFrame) -> DataFrame:
    """Match panel spellings to the dimension by a normalised name key.

    Names and dimension rows compare after NFC normalisation, trimming and
    lower-casing; accents still count.  Unmatched names keep one row with
    null dimension columns; a name matching two rows gives two.
    """
    dim = (comunas.where(F.col("comuna").isNotNull())
           .select("cut_comuna", "comuna", "cut_region", "region", name_key("comuna").alias("k")))
    keyed = names.select("municipality", name_key("municipality").alias("k"))
    return (keyed.join(dim, "k", "left")
            .select("municipality", "cut_comuna", "comuna", "cut_region", "region"))


def current_values(panel: DataFrame) -> DataFrame:
    """The panel with each cell at its latest retrieval.

    A cell is (variable_id, code, year); its value is the one retrieved last
    (the greatest value among rows of that instant, nulls losing), chosen by
    one map-side combined aggregate per cell.
    """
    v = F.col("value")
    last_key = F.struct(F.col("retrieved_at"), v.isNotNull().alias("present"), v.alias("value"),
                        F.col("municipality"))
    cells = panel.groupBy("variable_id", "code", "year").agg(F.max(last_key).alias("last"))
    return cells.select("variable_id", "code", F.col("last.municipality").alias("municipality"),
                        "year", F.col("last.value").alias("value"),
                        F.col("last.retrieved_at").alias("retrieved_at"))


# ------------------------------------------------------------------ jobs

def _panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "indicator_values")


def indicator_panel_select(spark: SparkSession, tables_dir: str,
                           ids=tuple(catalog.GREEN_AREA_INDICATORS),
                           years=catalog.GREEN_AREA_YEARS) -> DataFrame:
    return select_panel(_panel(spark, tables_dir), ids, years)


def green_area_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    return green_areas(_panel(spark, tables_dir))


def green_area_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions(_panel(spark, tables_dir))


def join_geography_by_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    names = (_panel(spark, tables_dir).select("municipality")
             .where(F.col("municipality").isNotNull()).distinct())
    return geography_by_name(names, read_comunas(spark, tables_dir))


def indicator_current_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return current_values(_panel(spark, tables_dir))


def indicator_breaks(spark: SparkSession, tables_dir: str, bins: int = catalog.DEFAULT_BINS) -> DataFrame:
    return equal_width_breaks(_panel(spark, tables_dir), "value", bins)


def indicator_histogram(spark: SparkSession, tables_dir: str, bins: int = catalog.DEFAULT_BINS) -> DataFrame:
    return histogram(_panel(spark, tables_dir), "value", bins, checkpoint_input=False)


def green_area_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the green-area panel as ';' CSV with decimal commas, one folder per
    indicator, and return it as read back (values stay text, as written)."""
    path = fresh_path(spark, "green-areas", out_root)
    write_decimal_comma_csv(green_area_panel(spark, tables_dir), path, partition_by="indicador")
    back = (spark.read.option("sep", ";").option("header", True).option("nullValue", "NA")
            .option("escape", '"').option("inferSchema", False).csv(path))
    return back.select("indicador", "cut_comuna", "comuna", "año", "valor")


# ------------------------------------------------------------------ reference SQL
# Plain SQL statements of what the jobs return, over the landed tables as
# views; tests run them in DuckDB and compare.

PANEL_SELECT_SQL = """
SELECT variable_id, code, municipality, year, value, retrieved_at
FROM indicator_values
WHERE variable_id IN (4037, 4039, 512) AND year BETWEEN 2019 AND 2022
"""

GREEN_AREA_PANEL_SQL = r"""
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY variable_id, code, year
                               ORDER BY retrieved_at DESC, value IS NULL, value DESC,
                                        municipality DESC NULLS LAST) AS rn
  FROM indicator_values
  WHERE variable_id IN (4037, 4039, 512) AND year BETWEEN 2019 AND 2022),
p AS (SELECT *, TRY_CAST(trim(code) AS DOUBLE) AS x FROM r WHERE rn = 1)
SELECT CASE variable_id WHEN 4037 THEN 'plazas' WHEN 4039 THEN 'parques' ELSE 'mantenida' END
         AS indicador,
       CASE WHEN regexp_full_match(trim(code), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
             AND floor(x) = x THEN CAST(x AS BIGINT) END AS cut_comuna,
       municipality AS comuna, year AS "año", value AS valor
FROM p
"""

CELL_REVISIONS_SQL = """
WITH c AS (
  SELECT variable_id, code, year, count(DISTINCT retrieved_at) AS n_retrievals,
         min(retrieved_at) AS t0, max(retrieved_at) AS t1
  FROM indicator_values GROUP BY variable_id, code, year
  HAVING count(DISTINCT retrieved_at) >= 2),
v AS (
  SELECT c.variable_id, c.code, c.year, c.n_retrievals,
    (SELECT max(i.value) FROM indicator_values i
      WHERE i.variable_id = c.variable_id AND i.code = c.code AND i.year = c.year
        AND i.retrieved_at = c.t0) AS first_value,
    (SELECT max(i.value) FROM indicator_values i
      WHERE i.variable_id = c.variable_id AND i.code = c.code AND i.year = c.year
        AND i.retrieved_at = c.t1) AS last_value
  FROM c)
SELECT *, first_value IS DISTINCT FROM last_value AS changed FROM v
"""

BREAKS_SQL = """
WITH b AS (SELECT min(value) AS lo, max(value) AS hi FROM indicator_values
           WHERE value IS NOT NULL AND isfinite(value))
SELECT CAST(e AS INTEGER) AS edge_no,
       CASE WHEN e = 30 THEN hi ELSE lo + e * ((hi - lo) / 30) END AS edge
FROM b, range(0, 31) AS t(e)
WHERE lo IS NOT NULL
"""

HISTOGRAM_SQL = """
WITH v AS (SELECT value AS x FROM indicator_values WHERE value IS NOT NULL AND isfinite(value)),
b AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 30 AS w FROM v),
binned AS (
  SELECT CASE WHEN lo = hi THEN 1
              ELSE CAST(greatest(1, least(30, ceil((x - lo) / w - 1e-7))) AS INTEGER) END AS bin
  FROM v, b),
bins AS (
  SELECT CAST(k AS INTEGER) AS bin,
         lo + (k - 1) * w AS lower,
         CASE WHEN k = 30 THEN hi ELSE lo + k * w END AS upper
  FROM b, range(1, 31) AS t(k) WHERE lo IS NOT NULL AND lo < hi
  UNION ALL
  SELECT 1, lo, hi FROM b WHERE lo = hi)
SELECT bins.bin, bins.lower, bins.upper, count(binned.bin) AS n
FROM bins LEFT JOIN binned ON binned.bin = bins.bin
GROUP BY bins.bin, bins.lower, bins.upper
"""

NAME_MATCH_SQL = r"""
WITH n AS (SELECT DISTINCT municipality FROM indicator_values WHERE municipality IS NOT NULL),
d AS (SELECT * FROM comunas WHERE comuna IS NOT NULL)
SELECT n.municipality, d.cut_comuna, d.comuna, d.cut_region, d.region
FROM n LEFT JOIN d
  ON lower(regexp_replace(nfc_normalize(n.municipality), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
   = lower(regexp_replace(nfc_normalize(d.comuna), '^[\s\p{Z}]+|[\s\p{Z}]+$', '', 'g'))
"""

CURRENT_VALUES_SQL = """
WITH r AS (
  SELECT *, row_number() OVER (PARTITION BY variable_id, code, year
                               ORDER BY retrieved_at DESC, value IS NULL, value DESC,
                                        municipality DESC NULLS LAST) AS rn
  FROM indicator_values)
SELECT variable_id, code, municipality, year, value, retrieved_at FROM r WHERE rn = 1
"""
