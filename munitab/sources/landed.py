"""Readers of the landed tables and files.

Every reader takes a path.  Tables are Parquet unless stated; columns are
selected by name so that projections reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

COMUNAS_SCHEMA = T.StructType([
    T.StructField("cut_comuna", T.LongType()),
    T.StructField("comuna", T.StringType()),
    T.StructField("cut_region", T.IntegerType()),
    T.StructField("region", T.StringType()),
])

CRIME_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("cut_comuna", T.LongType()),
    T.StructField("anio", T.IntegerType()),
    T.StructField("preset", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

PORTAL_PAGES_SCHEMA = T.StructType([
    T.StructField("page_id", T.LongType()),
    T.StructField("url", T.StringType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("html", T.StringType()),
])

WASTE_FILES_SCHEMA = T.StructType([
    T.StructField("file_id", T.LongType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("downloaded_at", T.TimestampType()),
    T.StructField("content", T.BinaryType()),
])

INDICATOR_SCHEMA = T.StructType([
    T.StructField("variable_id", T.IntegerType()),
    T.StructField("code", T.StringType()),
    T.StructField("municipality", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("retrieved_at", T.TimestampType()),
])

TABLE_SCHEMAS = {
    "comunas": COMUNAS_SCHEMA,
    "crime_pages": CRIME_PAGES_SCHEMA,
    "portal_pages": PORTAL_PAGES_SCHEMA,
    "waste_files": WASTE_FILES_SCHEMA,
    "indicator_values": INDICATOR_SCHEMA,
}


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A landed table by name, with its declared schema when it has one."""
    reader = spark.read
    schema = TABLE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(tables_dir, name))


def read_comunas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The commune dimension with declared types (code, name, region code, region)."""
    return read_table(spark, tables_dir, "comunas")


def read_dimension_csv(spark: SparkSession, path: str) -> DataFrame:
    """The commune dimension as a ';'-separated UTF-8 CSV file with a header row.

    Types are declared, not inferred.  Texts may hold ';', doubled quotes and
    line breaks inside quotes; they lose blanks and tabs at both ends, and empty
    or 'NA' then means null.
    """
    rows = (spark.read.schema(COMUNAS_SCHEMA)
            .options(sep=";", header=True, encoding="UTF-8", multiLine=True, quote='"', escape='"')
            .csv(path))
    for field in COMUNAS_SCHEMA.fields:
        if field.dataType.typeName() == "string":
            text = F.btrim(F.col(field.name), F.lit(" \t"))
            rows = rows.withColumn(field.name, F.when(~text.isin("", "NA"), text))
    return rows


def stream_table(spark: SparkSession, tables_dir: str, name: str, max_files: int | None = None) -> DataFrame:
    """A landed table as a stream of its Parquet files, in arrival order.

    A table may be one file or a folder of files.  A stream takes a plain path for a
    folder only; a pattern, here one that fits nothing else, may also name a file.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(TABLE_SCHEMAS[name])
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_download_folder(spark: SparkSession, folder: str, glob: str = "*",
                         recursive: bool = True) -> DataFrame:
    """Downloaded files of a folder in the shape of the ``waste_files`` table.

    Spark's ``binaryFile`` source lists and reads the files whose name
    matches ``glob`` (e.g. ``*gm-sinader*``); ``file_id`` is a 64-bit hash of
    the path, ``downloaded_at`` the file's modification time.
    """
    files = (spark.read.format("binaryFile").option("pathGlobFilter", glob)
             .option("recursiveFileLookup", recursive).load(folder))
    return files.select(F.xxhash64("path").alias("file_id"), F.col("path").alias("file_path"),
                        F.col("modificationTime").alias("downloaded_at"), "content")
