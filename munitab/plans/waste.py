"""Waste generation: downloaded CSV files -> records -> classified waste fact.

Landed table ``waste_files`` holds one row per download (path, time, bytes).
The load reads the latest download of every ``gm-sinader`` ``.csv`` path,
decodes it (UTF-8, else Latin-1), splits records, stacks files by column
name, reads commune codes and decimal-comma tonnages, keeps records of known
communes and classifies each treatment as recovery or disposal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab import catalog
from munitab.functions.columns import (cast_numeric_lenient, classify_treatment, parse_locale_number,
                                       whole_number_key)
from munitab.functions.text import name_key
from munitab.operators.delimited import (decoded_text, encoding_of, file_headers, file_records,
                                         has_bom)
from munitab.operators.distribution import histogram
from munitab.operators.tables import join_dimension, latest_id_per_key
from munitab.session import fresh_path, shuffle_partitions
from munitab.sources.landed import read_comunas, read_table
from munitab.sources.large_csv import read_large_files

# Columns of the published files, by header name; any others are kept in a map.
WASTE_COLUMNS = (
    "año", "id_region", "region", "id_provincia", "id_comuna", "comuna", "razon_social",
    "id_vu", "tipo_residuo", "tratamiento_nivel_1", "tratamiento_nivel_2",
    "tratamiento_nivel_3", "cantidad_toneladas", "observaciones",
)
FACT_COLUMNS = ("año", "cut_comuna", "tratamiento", "toneladas", "comuna", "cut_region",
                "region", "tipo_tratamiento")


def is_data_file(path_col: str = "file_path", mark: str = catalog.WASTE_FILE_MARK):
    """A data file: its path contains the mark (case-sensitive) and ends in '.csv'."""
    p = F.col(path_col)
    return p.contains(mark) & p.endswith(".csv")


def selected_files(files: DataFrame) -> DataFrame:
    """file_id of the latest download of every data-file path."""
    latest = latest_id_per_key(files.where(is_data_file()).select("file_id", "file_path", "downloaded_at"),
                               ["file_path"], "downloaded_at", "file_id")
    return latest.select("file_id")


def selected_texts(files: DataFrame) -> DataFrame:
    """(file_id, file_path, text) of the files the load reads, decoded.

    A file is one indivisible unit of record splitting (quoted fields may
    hold line breaks), so the selected files are spread by id over the full
    shuffle width to keep any task from parsing many of them in a row.
    """
    chosen = files.join(selected_files(files), "file_id", "left_semi")
    return (chosen.select("file_id", "file_path", decoded_text("content").alias("text"))
            .repartition(shuffle_partitions(files.sparkSession), "file_id"))


def csv_rows(files: DataFrame) -> DataFrame:
    """Every record of the selected files, all fields as text, stacked by name."""
    return file_records(selected_texts(files), WASTE_COLUMNS)


def folder_csv_rows(spark: SparkSession, folder: str) -> DataFrame:
    """``csv_rows`` of downloaded files that lie below ``folder``, however large one of them is."""
    return read_large_files(spark, folder, WASTE_COLUMNS, f"*{catalog.WASTE_FILE_MARK}*.csv")


def typed_records(rows: DataFrame) -> DataFrame:
    return rows.select(
        "file_path", "record_no", "id_comuna",
        whole_number_key("año").try_cast("int").alias("año"),
        whole_number_key("id_comuna").alias("cut_comuna"),
        F.col("tratamiento_nivel_3").alias("tratamiento"),
        parse_locale_number("cantidad_toneladas").alias("toneladas"),
    )


def known_communes(comunas: DataFrame) -> DataFrame:
    return comunas.where(F.col("comuna").isNotNull()).select("cut_comuna", "comuna", "cut_region", "region")


def treatment_fact(rows: DataFrame, comunas: DataFrame) -> DataFrame:
    """The waste fact: records of known communes, typed and classified."""
    typed = typed_records(rows)
    joined = join_dimension(typed, known_communes(comunas), how="inner")
    return joined.select("año", "cut_comuna", "tratamiento", "toneladas", "comuna",
                         "cut_region", "region",
                         classify_treatment("tratamiento").alias("tipo_tratamiento"))


def dropped_rows(rows: DataFrame, comunas: DataFrame) -> DataFrame:
    """Records the fact drops: their commune code is unreadable or not a known commune's."""
    codes = known_communes(comunas).select(F.col("cut_comuna").alias("known"))
    return rows.join(codes, whole_number_key("id_comuna") == F.col("known"), "left_anti")


def rejected_records(rows: DataFrame, comunas: DataFrame) -> DataFrame:
    """Records the fact drops, with the reason: 'bad_code' or 'unknown_commune'."""
    reason = F.when(whole_number_key("id_comuna").isNull(), F.lit("bad_code"))
    return dropped_rows(rows, comunas).select(
        "file_path", "record_no", "id_comuna", reason.otherwise(F.lit("unknown_commune")).alias("reason"))


def repaired_codes(rows: DataFrame, comunas: DataFrame) -> DataFrame:
    """Dropped records with the code that their commune name and region point to.

    Names match as in ``name_key``.  ``n_candidates`` counts the codes that fit;
    a code is proposed only when exactly one does.
    """
    named = (comunas.where(F.col("cut_comuna").isNotNull() & F.col("comuna").isNotNull())
             .select("cut_comuna", name_key("comuna").alias("name"),
                     F.col("cut_region").cast("double").alias("in_region"))
             .groupBy("name", "in_region")
             .agg(F.countDistinct("cut_comuna").alias("n"), F.min("cut_comuna").alias("code")))
    dropped = dropped_rows(rows, comunas).select(
        "file_path", "record_no", "comuna", "id_region", name_key("comuna").alias("name"),
        cast_numeric_lenient("id_region").alias("in_region"),
        parse_locale_number("cantidad_toneladas").alias("toneladas"))
    return dropped.join(named, ["name", "in_region"], "left").select(
        "file_path", "record_no", "comuna", "id_region",
        F.coalesce("n", F.lit(0)).cast("bigint").alias("n_candidates"),
        F.when(F.col("n") == 1, F.col("code")).alias("cut_comuna"), "toneladas")


def names_in_use(rows: DataFrame, indicators: DataFrame, comunas: DataFrame) -> DataFrame:
    """(cut_comuna, nombre, listed, n_waste, n_indicators, toneladas) for codes without a name.

    ``nombre`` is every name that waste records or indicator rows use with the code,
    as in ``name_key``; ``listed`` tells whether the dimension has the code at all.
    """
    def used(code: str, name: str, source: DataFrame, **columns: Column) -> DataFrame:
        return source.select(whole_number_key(code).alias("cut_comuna"), name_key(name).alias("nombre"),
                             *(c.alias(n) for n, c in columns.items()))

    one, none = F.lit(1), F.lit(0)
    seen = used("id_comuna", "comuna", rows, n_waste=one, n_indicators=none,
                toneladas=parse_locale_number("cantidad_toneladas")).union(
        used("code", "municipality", indicators, n_waste=none, n_indicators=one, toneladas=F.lit(None).cast("double")))
    codes = (comunas.groupBy("cut_comuna").agg(F.max(F.col("comuna").isNotNull()).alias("named"), F.lit(True).alias("listed")))
    return (seen.where("cut_comuna is not null and nombre <> ''").groupBy("cut_comuna", "nombre")
            .agg(*(F.sum(c).alias(c) for c in ("n_waste", "n_indicators", "toneladas")))
            .join(codes, "cut_comuna", "left").where(~F.coalesce("named", F.lit(False)))
            .select("cut_comuna", "nombre", F.coalesce("listed", F.lit(False)).alias("listed"), "n_waste", "n_indicators",
                    "toneladas"))


# ------------------------------------------------------------------ jobs

def commune_name_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Names proposed for commune codes that the dimension does not name, so their tonnes can be regained."""
    return names_in_use(waste_csv_rows(spark, tables_dir), read_table(spark, tables_dir, "indicator_values"),
                        read_comunas(spark, tables_dir))


def waste_csv_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return csv_rows(read_table(spark, tables_dir, "waste_files"))


def waste_treatment(spark: SparkSession, tables_dir: str) -> DataFrame:
    return treatment_fact(waste_csv_rows(spark, tables_dir), read_comunas(spark, tables_dir))


def waste_rejected_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return rejected_records(waste_csv_rows(spark, tables_dir), read_comunas(spark, tables_dir))


def waste_code_repair(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A commune code for each dropped record, so that its tonnes can be regained."""
    return repaired_codes(waste_csv_rows(spark, tables_dir), read_comunas(spark, tables_dir))


def waste_file_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per download: selected or not, encoding, byte-order mark, header, records."""
    files = read_table(spark, tables_dir, "waste_files")
    profiled = files.select("file_id", "file_path", encoding_of("content").alias("encoding"),
                            has_bom("content").alias("has_bom"))
    headers = file_headers(selected_texts(files)).withColumn("selected", F.lit(True))
    out = profiled.join(headers, "file_id", "left")
    return out.select("file_id", "file_path", F.coalesce("selected", F.lit(False)).alias("selected"),
                      "encoding", "has_bom", "header", "n_records")


def waste_file_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths downloaded more than once and whether the copies differ.

    Contents are compared by SHA-256 digest, computed where the bytes lie, so
    only 32-byte digests shuffle.
    """
    files = read_table(spark, tables_dir, "waste_files")
    return (files.select("file_path", "downloaded_at", F.sha2("content", 256).alias("digest"))
            .groupBy("file_path")
            .agg(F.count(F.lit(1)).alias("n_downloads"),
                 F.countDistinct("digest").alias("n_contents"),
                 F.min("downloaded_at").alias("first_at"),
                 F.max("downloaded_at").alias("last_at"))
            .where(F.col("n_downloads") >= 2))


def parse_locale_number_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct tonnage text of the waste records, read as a number."""
    texts = waste_csv_rows(spark, tables_dir).select("cantidad_toneladas").distinct()
    return texts.select("cantidad_toneladas",
                        parse_locale_number("cantidad_toneladas").alias("toneladas"))


def waste_treatment_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every treatment label with its class, record count and tonnes."""
    fact = waste_treatment(spark, tables_dir)
    return (fact.groupBy("tratamiento", "tipo_tratamiento")
            .agg(F.count(F.lit(1)).alias("n_records"),
                 F.sum("toneladas").alias("toneladas")))


def waste_tonnes_histogram(spark: SparkSession, tables_dir: str,
                           bins: int = catalog.DEFAULT_BINS) -> DataFrame:
    return histogram(waste_treatment(spark, tables_dir), "toneladas", bins)


def approx_waste_quantiles(spark: SparkSession, tables_dir: str,
                           accuracy: int = 10_000) -> DataFrame:
    """Median, 90th and 99th percentile tonnage per region and treatment class.

    ``percentile_approx`` keeps a mergeable sketch per group, so a hot region
    is combined map-side; rank error is at most n / accuracy.
    """
    fact = waste_treatment(spark, tables_dir).where(F.col("toneladas").isNotNull())
    q = F.percentile_approx("toneladas", [0.5, 0.9, 0.99], accuracy)
    return (fact.groupBy("cut_region", "tipo_tratamiento")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
            .select("cut_region", "tipo_tratamiento", "n",
                    F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                    F.col("q")[2].alias("p99")))


def recovery_by_commune(fact: DataFrame) -> DataFrame:
    """Per commune and year: records, tonnes, recovered tonnes and recovery share.

    Tonnes sum the non-null record tonnages (negative corrections included);
    the share is recovered over total tonnes, null when the total is zero.
    """
    tonnes = F.col("toneladas")
    recovered = F.when(F.col("tipo_tratamiento") == F.lit(catalog.RECOVERY), tonnes)
    out = (fact.groupBy("cut_comuna", "comuna", "cut_region", "año")
           .agg(F.count(F.lit(1)).alias("n_records"),
                F.sum(tonnes).alias("toneladas"),
                F.coalesce(F.sum(recovered), F.when(F.sum(tonnes).isNotNull(), F.lit(0.0)))
                .alias("toneladas_valorizadas")))
    share = F.when(F.col("toneladas") != 0, F.col("toneladas_valorizadas") / F.col("toneladas"))
    return out.withColumn("tasa_valorizacion", share)


def waste_recovery_by_commune(spark: SparkSession, tables_dir: str) -> DataFrame:
    return recovery_by_commune(waste_treatment(spark, tables_dir))


def write_fact_csv(fact: DataFrame, path: str) -> None:
    """Comma CSV with a header; null as 'NA', quotes doubled; replaces earlier output."""
    (fact.write.mode("overwrite").option("header", True).option("nullValue", "NA")
     .option("quote", '"').option("escape", '"').option("encoding", "UTF-8")
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(path))


def read_fact_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read a written fact CSV back with inferred types ('NA' is null)."""
    return (spark.read.option("header", True).option("inferSchema", True)
            .option("nullValue", "NA").option("quote", '"').option("escape", '"')
            .option("multiLine", True).csv(path))


def waste_csv_export(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Write the waste fact as a comma CSV and return it as read back, types inferred."""
    path = fresh_path(spark, "waste-csv", out_root)
    write_fact_csv(waste_treatment(spark, tables_dir), path)
    return read_fact_csv(spark, path)


def waste_commune_review(spark: SparkSession, tables_dir: str, comuna: str = "Centro Capital",
                         year: int = 2015, csv_path: str | None = None) -> DataFrame:
    """Waste records of one commune (exact name) in one year, from the written CSV.

    Without ``csv_path`` the fact is built and written first.  The year comes
    back numeric from type inference, as a reader of the CSV sees it.
    """
    path = csv_path or fresh_path(spark, "waste-csv")
    if csv_path is None:
        write_fact_csv(waste_treatment(spark, tables_dir), path)
    back = read_fact_csv(spark, path)
    return back.where((F.col("comuna") == F.lit(comuna)) & (F.col("año") == F.lit(year)))


# ------------------------------------------------------------------ reference SQL
# Plain SQL of what a job returns, over the landed tables as views; tests run
# it in DuckDB and compare.

DUPLICATE_DOWNLOADS_SQL = """
SELECT file_path, count(*) AS n_downloads, count(DISTINCT content) AS n_contents,
       min(downloaded_at) AS first_at, max(downloaded_at) AS last_at
FROM waste_files GROUP BY file_path HAVING count(*) >= 2
"""
