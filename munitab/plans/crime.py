"""Crime portal: archived responses -> fetch status -> tables -> monthly fact.

Landed table ``crime_pages`` holds one row per fetch (commune, year, preset,
fetch time, response body).  Exact copies of a fetch share its ``page_id``.
The jobs here classify fetches, pick the response that counts per unit,
extract its first HTML table, reshape it to months and join the commune
dimension.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab import catalog, releases
from munitab.functions.columns import cast_numeric_lenient, month_start_date, parse_locale_number
from munitab.operators.copies import without_copies
from munitab.operators.markup import grid_rows, has_table, page_grids
from munitab.operators.tables import join_dimension, latest_id_per_key, sort_nulls_last
from munitab.session import shuffle_partitions, work_root
from munitab.sources.landed import read_comunas, read_table

OK, MISSING, NO_TABLE = "ok", "missing", "no_table"
FETCH_COLUMNS = ("page_id", "cut_comuna", "anio", "preset", "fetched_at")
FACT_COLUMNS = ("fecha", "cut_comuna", "delito", "delito_n", "comuna", "cut_region", "region")


# ------------------------------------------------------------------ status

def status_column(html: str = "html"):
    """'missing' for a null or blank body, 'no_table' without a table, else 'ok'."""
    h = F.col(html)
    return (F.when(h.isNull() | h.rlike(r"(?U)^\s*$"), F.lit(MISSING))
            .when(has_table(h), F.lit(OK))
            .otherwise(F.lit(NO_TABLE)))


def fetch_status(pages: DataFrame) -> DataFrame:
    """One row per distinct fetch with its status; the body is not carried.

    Status is computed map-side on each row, then copies collapse in a hash
    aggregate over narrow columns only, so the page bodies never shuffle.
    """
    rows = pages.select(*FETCH_COLUMNS, "html")
    return rows.select(*FETCH_COLUMNS, status_column().alias("status")).distinct()


def ok_pages(pages: DataFrame, *keep: str) -> DataFrame:
    """Rows of usable responses (copies included), with ``keep`` columns and html."""
    rows = pages.select(*dict.fromkeys([*keep, *FETCH_COLUMNS]), "html")
    return rows.where(status_column() == F.lit(OK)).select(*keep, "html")


def latest_fetch(status: DataFrame) -> DataFrame:
    """Per (commune, year, preset): fetch counts and the ok page that counts.

    The page that counts is the ok page with the greatest fetched_at, ties to
    the larger page_id; units without one get null page_id and fetched_at.
    """
    unit = ["cut_comuna", "anio", "preset"]
    counts = (status.groupBy(*unit)
              .agg(F.count(F.lit(1)).alias("n_fetches"),
                   F.count(F.when(F.col("status") != F.lit(OK), F.lit(1))).alias("n_failed")))
    best = latest_id_per_key(status, unit, "fetched_at", "page_id",
                             where=F.col("status") == F.lit(OK))
    return counts.join(best, unit).select(*unit, "page_id", "fetched_at", "n_fetches", "n_failed")


def chosen_pages(pages: DataFrame, preset: str, status: DataFrame | None = None) -> DataFrame:
    """Per (commune, year): the latest ok page of ``preset``, one copy, with html.

    ``status`` may be a stored fetch status of the preset's pages; without
    it the status is computed from the bodies.
    """
    of_preset = pages.where(F.col("preset") == F.lit(preset))
    if status is None:
        status = fetch_status(of_preset)
    best = latest_id_per_key(status.where(F.col("status") == F.lit(OK)),
                             ["cut_comuna", "anio"], "fetched_at", "page_id")
    # A commune has one page a year here, so none is hot, and its rows end up in
    # one file of the fact.
    return page_bodies(of_preset, best.select("page_id"), spread_by="cut_comuna")


def page_bodies(pages: DataFrame, ids: DataFrame, spread_by: str = "page_id") -> DataFrame:
    """(page_id, cut_comuna, anio, html) of some pages, one copy each.

    The bodies are spread over the full shuffle width for the parse that follows;
    this also serves the copy removal, so it is the only shuffle of bodies.
    """
    return (pages.select("page_id", "cut_comuna", "anio", "html")
            .join(ids, "page_id", "left_semi")
            .repartition(shuffle_partitions(pages.sparkSession), spread_by)
            .distinct())


# ------------------------------------------------------------------ tables

def distinct_grids(pages: DataFrame, *keep: str) -> DataFrame:
    """(page_id, keep..., grid) for every distinct ok page.

    Bodies are parsed where they lie and only the (smaller) grids shuffle to
    collapse copies of a fetch.
    """
    cols = ("page_id", *[k for k in keep if k != "page_id"])
    return page_grids(ok_pages(pages, *cols), keep=cols).distinct()


def table_rows(grids: DataFrame) -> DataFrame:
    """(page_id, row_no, cells) of each page's first table."""
    return grid_rows(grids)


def unpivot_grid(grids: DataFrame, header_row: int = 2) -> DataFrame:
    """Long cells of each wide table: (keys..., row_no, col_no, delitos, mes, cifra).

    Row ``header_row`` names the columns; it and the rows above are dropped.
    Every later row gives one output row per column 2..width, with its first
    cell as label.  Nothing is filtered or cast.
    """
    keys = [c for c in grids.columns if c != "grid"]
    rows = grids.select(*keys,
                        F.try_element_at("grid", F.lit(header_row)).alias("header"),
                        F.posexplode("grid").alias("rpos", "cells"))
    rows = rows.where(F.col("rpos") >= header_row)
    cells = rows.select(*keys, "header", "rpos",
                        F.col("cells")[0].alias("delitos"),
                        F.posexplode("cells").alias("cpos", "cifra"))
    return (cells.where(F.col("cpos") >= 1)
            .select(*keys,
                    (F.col("rpos") + 1).cast("int").alias("row_no"),
                    (F.col("cpos") + 1).cast("int").alias("col_no"),
                    "delitos",
                    F.try_element_at("header", (F.col("cpos") + 1).cast("int")).alias("mes"),
                    "cifra"))


def page_headers(grids: DataFrame) -> DataFrame:
    """Layout of each page: header months, width, data rows, months check."""
    row2 = F.try_element_at("grid", F.lit(2))
    header = F.when(F.size("grid") >= 2, F.slice(row2, 2, F.greatest(F.size(row2) - 1, F.lit(0))))
    months = F.array(*[F.lit(m) for m in catalog.SPANISH_MONTHS])
    return grids.select(
        "page_id",
        header.alias("header"),
        F.coalesce(F.size(row2), F.lit(0)).cast("int").alias("n_columns"),
        F.greatest(F.size("grid") - 2, F.lit(0)).cast("int").alias("n_data_rows"),
        F.coalesce(header == months, F.lit(False)).alias("months_ok"),
    )


# ------------------------------------------------------------------ fact

def page_counts(bodies: DataFrame, subtotals=catalog.SUBTOTAL_LABELS, grouped_counts: bool = False,
                keep: tuple[str, ...] = ()) -> DataFrame:
    """(fecha, cut_comuna, delito, delito_n, anio, page_id, keep...): the counts of every page by month and offence.

    Counts are read as plain numbers ('1.234' is 1.234).  ``grouped_counts``
    reads them with '.' as thousands grouping instead ('1.234' is 1234).
    """
    long = unpivot_grid(page_grids(bodies, keep=("page_id", "cut_comuna", "anio", *keep)))
    kept = long.where(F.col("delitos").isNotNull() & ~F.col("delitos").isin(*subtotals))
    return kept.select(
        month_start_date("anio", "mes").alias("fecha"),
        "cut_comuna",
        F.col("delitos").alias("delito"),
        (parse_locale_number("cifra") if grouped_counts else cast_numeric_lenient("cifra"))
        .alias("delito_n"),
        "anio", "page_id", *keep,
    )


def monthly_counts(pages: DataFrame, preset: str = catalog.DEFAULT_PRESET,
                   status: DataFrame | None = None, **options) -> DataFrame:
    """(fecha, cut_comuna, delito, delito_n): ``page_counts`` of the page that counts for each unit."""
    return page_counts(chosen_pages(pages, preset, status), **options).drop("anio", "page_id")


def monthly_fact(pages: DataFrame, comunas: DataFrame, preset: str = catalog.DEFAULT_PRESET,
                 **options) -> DataFrame:
    """The tidy monthly crime fact, unsorted: ``monthly_counts`` with the commune dimension."""
    counts = monthly_counts(pages, preset, **options)
    return join_dimension(counts, comunas.select("cut_comuna", "comuna", "cut_region", "region"),
                          how="left").select(*FACT_COLUMNS)


def rejected_pages(pages: DataFrame, preset: str = catalog.DEFAULT_PRESET) -> DataFrame:
    """Distinct fetches of ``preset`` that are not usable, with their status."""
    return (fetch_status(pages.where(F.col("preset") == F.lit(preset)))
            .where(F.col("status") != F.lit(OK)))


@dataclass
class CrimeOutputs:
    """Paths of the tables that one run writes."""

    fact: str
    rejected: str
    status: str
    comunas: str

    @classmethod
    def below(cls, folder: str) -> CrimeOutputs:
        return cls(*(f"{folder}/{t}" for t in ("fact", "rejected", "fetch_status", "comunas")))


def write_fact(fact: DataFrame, comunas: DataFrame, paths: CrimeOutputs) -> None:
    """Write the fact, and the dimension it was joined to.

    Rows are sorted by commune and month within each file so that Parquet
    statistics let readers skip row groups by commune.
    """
    fact.sortWithinPartitions("cut_comuna", "fecha").write.parquet(paths.fact)
    comunas.write.parquet(paths.comunas)


def write_monthly_fact(pages: DataFrame, comunas: DataFrame, version: str,
                       preset: str = catalog.DEFAULT_PRESET) -> CrimeOutputs:
    """Write fetch status, rejected pages, dimension and fact as Parquet below a new folder."""
    paths = CrimeOutputs.below(version)
    # The status of every fetch is computed once, from the bodies, and stored;
    # the rejects and the choice of pages both read the stored narrow table.
    fetch_status(pages.where(F.col("preset") == F.lit(preset))).write.parquet(paths.status)
    status = pages.sparkSession.read.parquet(paths.status)
    status.where(F.col("status") != F.lit(OK)).write.parquet(paths.rejected)
    write_fact(monthly_fact(pages, comunas, preset, status=status), comunas, paths)
    return paths


def publish_monthly_fact(spark: SparkSession, tables_dir: str, folder: str | None = None,
                         preset: str = catalog.DEFAULT_PRESET) -> CrimeOutputs:
    """Build the fact and make it what readers of ``folder`` see, in place of earlier output."""
    folder = folder or output_folder(spark)
    version = releases.new_version(folder)
    paths = write_monthly_fact(read_table(spark, tables_dir, "crime_pages"), read_comunas(spark, tables_dir),
                               version, preset)
    releases.publish(spark, folder, version, preset)
    return paths


def output_folder(spark: SparkSession, name: str = "crime_monthly") -> str:
    """Where an output is published unless the caller names a folder."""
    return f"{work_root(spark)}/{name}"


def read_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    return spark.read.parquet(fact_path).select(*FACT_COLUMNS)


def published_fact(spark: SparkSession, folder: str | None = None) -> DataFrame:
    """The newest published crime fact, whole, ordered by commune and month."""
    version = releases.current_version(spark, folder or output_folder(spark))
    return order_fact(read_fact(spark, CrimeOutputs.below(version).fact))


# Codes of one name that a scan filters by; of a name with more, all files are read.
MOST_CODES = 1000


def fact_of_commune(spark: SparkSession, paths: CrimeOutputs, comuna: str) -> DataFrame:
    """The fact's rows of one commune, by exact name.

    The fact is laid out by code, so the name's codes are looked up first and let
    the scan skip all other communes.
    """
    named = F.col("comuna") == F.lit(comuna)
    codes = [r[0] for r in spark.read.parquet(paths.comunas).where(named).select("cut_comuna").distinct()
             .limit(MOST_CODES + 1).collect()]
    rows = read_fact(spark, paths.fact).where(named)
    return rows if len(codes) > MOST_CODES else rows.where(F.col("cut_comuna").isin(codes))


def order_fact(fact: DataFrame) -> DataFrame:
    """Order by commune then month, nulls last; offence and count only spread
    a hot commune over several range partitions."""
    return sort_nulls_last(fact, "cut_comuna", "fecha", "delito", "delito_n")


# ------------------------------------------------------------------ jobs

def crime_monthly(spark: SparkSession, tables_dir: str,
                  preset: str = catalog.DEFAULT_PRESET, folder: str | None = None) -> DataFrame:
    """Build and publish the monthly crime fact; return it as read back, ordered."""
    return order_fact(read_fact(spark, publish_monthly_fact(spark, tables_dir, folder, preset).fact))


def crime_fetch_status(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fetch_status(read_table(spark, tables_dir, "crime_pages"))


def crime_latest_fetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return latest_fetch(fetch_status(read_table(spark, tables_dir, "crime_pages")))


def crime_raw_archive(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Publish every distinct fetch, failures included, as gzip Parquet by year; return it as read back."""
    folder = folder or output_folder(spark, "crime_raw_archive")
    version = releases.new_version(folder)
    (without_copies(read_table(spark, tables_dir, "crime_pages"), "page_id")
     .write.option("compression", "gzip").partitionBy("anio").parquet(version))
    releases.publish(spark, folder, version)
    return published_archive(spark, version)


def published_archive(spark: SparkSession, version: str) -> DataFrame:
    return (spark.read.parquet(version)
            .select("page_id", "cut_comuna", F.col("anio").cast("int"), "preset", "fetched_at", "html"))


def crime_commune_review(spark: SparkSession, tables_dir: str, comuna: str = "Centro Capital",
                         folder: str | None = None) -> DataFrame:
    """Build and publish the crime fact, then show one commune's rows, by exact name, as written."""
    return fact_of_commune(spark, publish_monthly_fact(spark, tables_dir, folder), comuna)


def html_first_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    grids = distinct_grids(read_table(spark, tables_dir, "crime_pages"))
    return table_rows(grids)


def crime_page_headers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return page_headers(distinct_grids(read_table(spark, tables_dir, "crime_pages")))


def unpivot_months(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unpivot_grid(distinct_grids(read_table(spark, tables_dir, "crime_pages")))


def cast_numeric_lenient_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct cell text of the crime tables, read as a plain number."""
    cells = unpivot_months(spark, tables_dir).select("cifra").distinct()
    return cells.select("cifra", cast_numeric_lenient("cifra").alias("delito_n"))


def crime_offence_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per preset and row label: pages, rows and years where the label appears."""
    grids = distinct_grids(read_table(spark, tables_dir, "crime_pages"), "preset", "anio")
    rows = (grids.select("page_id", "preset", "anio", F.posexplode("grid").alias("rpos", "cells"))
            .where(F.col("rpos") >= 2)
            .select("page_id", "preset", "anio", F.col("cells")[0].alias("delitos")))
    return (rows.groupBy("preset", "delitos")
            .agg(F.countDistinct("page_id").alias("n_pages"),
                 F.count(F.lit(1)).alias("n_rows"),
                 F.min("anio").alias("first_year"),
                 F.max("anio").alias("last_year")))


def crime_unmatched_communes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Requested commune codes the dimension does not know."""
    pages = read_table(spark, tables_dir, "crime_pages").select("page_id", "cut_comuna", "anio")
    known = read_comunas(spark, tables_dir).select("cut_comuna").where(F.col("cut_comuna").isNotNull())
    unknown = pages.join(known.distinct(), "cut_comuna", "left_anti")
    return (unknown.groupBy("cut_comuna")
            .agg(F.countDistinct("page_id").alias("n_pages"),
                 F.min("anio").alias("first_year"),
                 F.max("anio").alias("last_year")))


def region_crime_monthly(spark: SparkSession, tables_dir: str,
                         preset: str = catalog.DEFAULT_PRESET) -> DataFrame:
    """Monthly crime counts rolled up to regions."""
    fact = monthly_fact(read_table(spark, tables_dir, "crime_pages"),
                        read_comunas(spark, tables_dir), preset)
    return (fact.where(F.col("cut_region").isNotNull() & F.col("fecha").isNotNull())
            .groupBy("cut_region", "fecha", "delito")
            .agg(F.sum("delito_n").alias("total"),
                 F.countDistinct("cut_comuna").alias("n_communes")))


def approx_units_fetched(spark: SparkSession, tables_dir: str, rsd: float = 0.01) -> DataFrame:
    """Per preset: exact distinct pages and an estimate of units with an ok page."""
    status = fetch_status(read_table(spark, tables_dir, "crime_pages"))
    unit = F.when(F.col("status") == F.lit(OK), F.struct("cut_comuna", "anio"))
    return (status.groupBy("preset")
            .agg(F.countDistinct("page_id").alias("n_pages"),
                 F.approx_count_distinct(unit, rsd).alias("n_units")))


# ------------------------------------------------------------------ reference SQL
# Plain SQL statements of what some jobs return, over the landed tables as
# views; tests run them in DuckDB and compare.  The status is written with
# regex removals instead of a token scan, so it shares no code with the job.

FETCH_STATUS_SQL = r"""
SELECT DISTINCT page_id, cut_comuna, anio, preset, fetched_at,
  CASE
    WHEN html IS NULL OR regexp_matches(html, '^\s*$') THEN 'missing'
    WHEN len(list_filter(
           regexp_extract_all(
             regexp_replace(
               regexp_replace(html, '(?s)<!--.*?(-->|$)', '', 'g'),
               '(?is)<script\b[^>]*>.*?(</script\s*>|$)', '', 'g'),
             '<[a-zA-Z](?:[^>"'']|"[^"]*"|''[^'']*'')*>?'),
           lambda t: regexp_matches(t, '^(?i)<table[\s/>]'))) > 0 THEN 'ok'
    ELSE 'no_table'
  END AS status
FROM crime_pages
"""

LATEST_FETCH_SQL = f"""
WITH s AS ({FETCH_STATUS_SQL}),
units AS (
  SELECT cut_comuna, anio, preset, count(DISTINCT page_id) AS n_fetches,
         count(DISTINCT page_id) FILTER (WHERE status <> 'ok') AS n_failed
  FROM s GROUP BY cut_comuna, anio, preset),
best AS (
  SELECT cut_comuna, anio, preset, page_id, fetched_at,
         row_number() OVER (PARTITION BY cut_comuna, anio, preset
                            ORDER BY fetched_at DESC, page_id DESC) AS rn
  FROM s WHERE status = 'ok')
SELECT u.cut_comuna, u.anio, u.preset, b.page_id, b.fetched_at, u.n_fetches, u.n_failed
FROM units u LEFT JOIN best b
  ON b.rn = 1 AND b.cut_comuna = u.cut_comuna AND b.anio = u.anio AND b.preset = u.preset
"""

UNITS_FETCHED_SQL = f"""
WITH s AS ({FETCH_STATUS_SQL})
SELECT preset, count(DISTINCT page_id) AS n_pages,
       count(DISTINCT CASE WHEN status = 'ok' THEN cut_comuna::VARCHAR || '/' || anio::VARCHAR END)
         AS n_units
FROM s GROUP BY preset
"""

UNMATCHED_COMMUNES_SQL = """
SELECT cut_comuna, count(DISTINCT page_id) AS n_pages, min(anio) AS first_year, max(anio) AS last_year
FROM crime_pages
WHERE cut_comuna NOT IN (SELECT cut_comuna FROM comunas WHERE cut_comuna IS NOT NULL)
GROUP BY cut_comuna
"""

DAILY_OUTCOMES_SQL = f"""
WITH s AS ({FETCH_STATUS_SQL})
SELECT CAST(timezone('UTC', fetched_at) AS DATE) AS day, status, count(DISTINCT page_id) AS n_fetches
FROM s GROUP BY 1, 2
"""
