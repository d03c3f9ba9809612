"""The crime fact published anew every month, as a recurring collection does."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from munitab import catalog, releases
from munitab.functions.columns import unix_day
from munitab.operators.tables import join_dimension, latest_id_per_key
from munitab.plans.crime import (FACT_COLUMNS, OK, CrimeOutputs, fetch_status, output_folder, page_bodies,
                                 page_counts, write_fact)
from munitab.session import fresh_path
from munitab.sources.landed import read_comunas, read_table

UNIT = ["cut_comuna", "anio"]
LOG = "month date, n_rows bigint, n_units bigint, n_new bigint, n_replaced bigint"


def month_of(time: str):
    return F.trunc(unix_day(time), "month")


def page_changes(status: DataFrame) -> DataFrame:
    """(cut_comuna, anio, page_id, since, until, replaces) from the fetch status of one preset.

    A unit's page counts from the month ``since`` on, up to but without ``until``
    (null: it still does).  ``replaces`` tells whether another page counted before.
    """
    ok = status.where(F.col("status") == F.lit(OK)).withColumn("since", month_of("fetched_at"))
    # A unit has at most one row a month here, however often it was fetched.
    order = Window.partitionBy(*UNIT).orderBy("since")
    return latest_id_per_key(ok, [*UNIT, "since"], "fetched_at", "page_id").select(
        *UNIT, "page_id", "since", F.lead("since").over(order).alias("until"),
        (F.row_number().over(order) > 1).alias("replaces"))


def months_between(first: date, last: date) -> list[date]:
    span = range(first.year * 12 + first.month - 1, last.year * 12 + last.month)
    return [date(m // 12, m % 12 + 1, 1) for m in span]


def publish_monthly_releases(pages: DataFrame, comunas: DataFrame, folder: str,
                             preset: str = catalog.DEFAULT_PRESET) -> DataFrame:
    """Publish the fact of every calendar month at ``folder``, in order, and return the log.

    A month's release is the fact over all pages fetched before its end.  Each page
    that counts in any release is parsed once, and its rows are stored with the commune
    and the months they count in; a release then only reads its rows.  Log: ``n_units`` with a usable page, ``n_new`` without one
    in the release before, ``n_replaced`` whose page is another one now.
    """
    spark = pages.sparkSession
    limits = pages.agg(F.min(month_of("fetched_at")).alias("first"), F.max(month_of("fetched_at")).alias("last")).first()
    if limits["first"] is None:
        return spark.createDataFrame([], LOG)
    work = fresh_path(spark, "crime-releases")
    fetch_status(pages.where(F.col("preset") == F.lit(preset))).write.parquet(f"{work}/status")
    status = spark.read.parquet(f"{work}/status")
    page_changes(status).write.parquet(f"{work}/changes")
    changes = spark.read.parquet(f"{work}/changes")
    span = ("since", "until")
    bodies = page_bodies(pages, changes.select("page_id")).join(changes.select("page_id", *span), "page_id", "left")
    join_dimension(page_counts(bodies, keep=span), comunas).select(*FACT_COLUMNS, *span).write.parquet(f"{work}/facts")
    facts = spark.read.parquet(f"{work}/facts")

    months, n_rows = months_between(limits["first"], limits["last"]), []
    for month in months:
        version = releases.new_version(folder)
        paths = CrimeOutputs.below(version)
        end = F.add_months(F.lit(month), 1)
        so_far = status.where(unix_day("fetched_at") < end)
        so_far.write.parquet(paths.status)
        so_far.where(F.col("status") != F.lit(OK)).write.parquet(paths.rejected)
        own = facts.where((F.col("since") <= F.lit(month)) & (F.col("until").isNull() | (F.col("until") > F.lit(month))))
        write_fact(own.select(*FACT_COLUMNS), comunas, paths)
        releases.publish(spark, folder, version, month.isoformat())
        n_rows.append((month, spark.read.parquet(paths.fact).count()))

    fresh = (changes.groupBy(F.col("since").alias("month"))
             .agg(F.count_if(~F.col("replaces")).alias("n_new"), F.count_if("replaces").alias("n_replaced")))
    # One row a month from here on.
    log = (spark.createDataFrame(n_rows, "month date, n_rows bigint").join(fresh, "month", "left")
           .na.fill(0, ["n_new", "n_replaced"]))
    return log.select("month", "n_rows", F.sum("n_new").over(Window.orderBy("month")).alias("n_units"),
                      "n_new", "n_replaced")


def crime_releases(spark: SparkSession, tables_dir: str, folder: str | None = None,
                   preset: str = catalog.DEFAULT_PRESET) -> DataFrame:
    """Replay a year of monthly releases under one name; what each added or replaced."""
    return publish_monthly_releases(read_table(spark, tables_dir, "crime_pages"), read_comunas(spark, tables_dir),
                                    folder or output_folder(spark, "crime_releases"), preset)
