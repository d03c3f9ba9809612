"""Waste files loaded as they arrive: a content is parsed once, however often it is fetched.

Every load publishes a version with two tables: ``files`` lists the data files
that count now, with the digest of their content and the version that parsed it;
``records`` holds the records of contents that the load before did not have.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab import releases
from munitab.functions.columns import unix_day
from munitab.operators.delimited import decoded_text, file_records
from munitab.plans.crime_releases import month_of
from munitab.plans.waste import WASTE_COLUMNS, selected_files
from munitab.session import fresh_path, shuffle_partitions
from munitab.sources.landed import read_table

LOG = "month date, n_files bigint, n_parsed bigint, n_records bigint"


def content_digests(files: DataFrame) -> DataFrame:
    """(file_id, file_path, downloaded_at, digest), computed where the bytes lie."""
    return files.select("file_id", "file_path", "downloaded_at", F.sha2("content", 256).alias("digest"))


def load_files(files: DataFrame, digests: DataFrame, folder: str, label: str | None = None) -> str:
    """Publish the records of the latest download of every data file at ``folder``.

    ``digests`` has a row for each download that counts, ``files`` their contents.
    Contents that the current version at ``folder`` lists are not read again.
    Returns the new version's folder.
    """
    spark = files.sparkSession
    version = releases.new_version(folder)
    chosen = digests.join(selected_files(digests), "file_id", "left_semi").select("file_id", "file_path", "digest")
    if releases.releases(spark, folder).isEmpty():
        known = spark.createDataFrame([], "digest string, parsed_in string")
    else:
        known = (spark.read.parquet(f"{releases.current_version(spark, folder)}/files")
                 .select("digest", "parsed_in").distinct())
    own = F.lit(version.rsplit("/", 1)[1])
    (chosen.join(known, "digest", "left").withColumn("parsed_in", F.coalesce("parsed_in", own))
     .write.parquet(f"{version}/files"))
    # One download stands for all with the same content.
    fresh = (spark.read.parquet(f"{version}/files").where(F.col("parsed_in") == own)
             .groupBy("digest").agg(F.min("file_id").alias("file_id")))
    texts = (files.select("file_id", "content").join(fresh, "file_id")
             .select("digest", decoded_text("content").alias("text"))
             .repartition(shuffle_partitions(spark), "digest"))
    (file_records(texts, WASTE_COLUMNS, key_col="digest").withColumnRenamed("file_path", "digest")
     .withColumn("parsed_in", own).write.parquet(f"{version}/records"))
    releases.publish(spark, folder, version, label)
    return version


def loaded_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the files that count now, as ``plans.waste.csv_rows`` returns them."""
    version = releases.current_version(spark, folder)
    files = spark.read.parquet(f"{version}/files").select("file_path", "digest", "parsed_in")
    # At most one name for every load; the current one is there even if it parsed nothing.
    parsed_in = {r["parsed_in"] for r in files.select("parsed_in").distinct().collect()} | {version.rsplit("/", 1)[1]}
    records = spark.read.parquet(*(f"{folder.rstrip('/')}/versions/{v}/records" for v in sorted(parsed_in)))
    return records.join(files, ["digest", "parsed_in"]).select(
        "file_path", *(c for c in records.columns if c not in ("digest", "parsed_in")))


def load_every_month(files: DataFrame, folder: str) -> DataFrame:
    """Load at the end of every calendar month with downloads what came until then, and return the log.

    Log: ``n_files`` that count, ``n_parsed`` contents new in that load and
    ``n_records`` a reader of the output sees afterwards.
    """
    spark = files.sparkSession
    path = f"{fresh_path(spark, 'waste-digests')}/digests"
    content_digests(files).write.parquet(path)
    digests = spark.read.parquet(path)
    months = digests.select(month_of("downloaded_at").alias("month")).where("month is not null").distinct().collect()
    log = []
    for month in sorted(r["month"] for r in months):
        so_far = digests.where(unix_day("downloaded_at") < F.add_months(F.lit(month), 1))
        version = load_files(files, so_far, folder, month.isoformat())
        listed = spark.read.parquet(f"{version}/files")
        own = F.when(F.col("parsed_in") == version.rsplit("/", 1)[1], F.col("digest"))
        counts = listed.agg(F.count(F.lit(1)), F.countDistinct(own)).first()
        log.append((month, *counts, loaded_rows(spark, folder).count()))
    return spark.createDataFrame(log, LOG)


def waste_loads(spark: SparkSession, tables_dir: str, folder: str | None = None) -> DataFrame:
    """Replay a year of monthly loads under one name; what each had to parse anew."""
    # A replay starts from nothing, so it gets a folder of its own unless one is named.
    return load_every_month(read_table(spark, tables_dir, "waste_files"),
                            folder or fresh_path(spark, "waste_loads"))
