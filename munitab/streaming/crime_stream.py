"""Crime portal archive as a stream: fetch monitoring and the upserted fact.

Both jobs read ``crime_pages`` with Structured Streaming, in file arrival
order, and keep their offsets in a checkpoint folder below the shared work
root, so that a restarted run resumes without losing or double-counting
fetches.  What they know of earlier fetches lies in narrow files per
micro-batch, not in streaming state: no page body is kept or moved for it, and
its size in memory does not depend on the history.  No watermark drops late
rows, because every fetch must count however late it lands.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from munitab import catalog
from munitab.functions.columns import unix_day
from munitab.operators.tables import join_dimension
from munitab.plans.crime import FACT_COLUMNS, FETCH_COLUMNS, OK, order_fact, page_counts, status_column
from munitab.session import fresh_path
from munitab.sources.landed import read_comunas, stream_table
from munitab.streaming.page_store import PageStore, read_or_empty, run_available

FETCHES = "page_id bigint, cut_comuna bigint, anio int, preset string, fetched_at timestamp, status string"


def store_fetches(batch: DataFrame, folder: str, batch_id: int) -> DataFrame:
    """Write the fetches of a micro-batch with their status, without bodies, and read them back."""
    path = f"{folder}/batch_id={batch_id}"
    (batch.select(*FETCH_COLUMNS, status_column().alias("status")).distinct()
     .write.mode("overwrite").parquet(path))
    return batch.sparkSession.read.schema(FETCHES).parquet(path)


# ------------------------------------------------------------------ monitoring

def fetch_outcomes(fetches: DataFrame) -> DataFrame:
    """Number of distinct fetches per UTC day and status; copies of a fetch share its page_id."""
    return (fetches.select("page_id", unix_day("fetched_at").alias("day"), "status").distinct()
            .groupBy("day", "status").agg(F.count(F.lit(1)).alias("n_fetches")))


def crime_fetch_outcomes_daily(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                               max_files: int | None = None) -> DataFrame:
    """Run (or resume) the collection of fetch outcomes and count them by day.

    Each micro-batch stores its fetches under its id, so that a repeated one
    writes the same files; copies that land in different ones are left out when
    counting.
    """
    folder = f"{out_dir or fresh_path(spark, 'fetch-outcomes')}"
    stream = stream_table(spark, tables_dir, "crime_pages", max_files)

    def keep(batch: DataFrame, batch_id: int) -> None:
        store_fetches(batch, f"{folder}/fetches", batch_id)

    run_available(stream.writeStream.foreachBatch(keep), f"{folder}/_checkpoint")
    return fetch_outcomes(read_or_empty(spark, f"{folder}/fetches", FETCHES))


# ------------------------------------------------------------------ upserted fact

def fact_store(folder: str) -> PageStore:
    return PageStore(folder, "cut_comuna bigint, anio int",
                     "fecha date, cut_comuna bigint, delito string, delito_n double, anio int, page_id bigint")


def crime_monthly_stream(spark: SparkSession, tables_dir: str, out_dir: str | None = None,
                         preset: str = catalog.DEFAULT_PRESET,
                         max_files: int | None = None) -> DataFrame:
    """Run (or resume) the upserted monthly crime fact and read it, ordered.

    A unit's rows come from its usable page with the greatest fetched_at (ties to
    the larger page_id) of all that have landed; older or failed pages never
    replace them.  Rejected fetches are kept with their status.
    """
    folder = out_dir or fresh_path(spark, "crime-stream")
    store = fact_store(f"{folder}/fact")
    stream = stream_table(spark, tables_dir, "crime_pages", max_files).where(F.col("preset") == F.lit(preset))

    def upsert(batch: DataFrame, batch_id: int) -> None:
        fetched = store_fetches(batch, f"{folder}/fetches", batch_id)
        store.add(fetched.where(F.col("status") == F.lit(OK)), batch, batch_id, page_counts)

    run_available(stream.writeStream.foreachBatch(upsert), f"{folder}/_checkpoint")
    store.compact(spark)
    fact = join_dimension(store.rows(spark).select("fecha", "cut_comuna", "delito", "delito_n"),
                          read_comunas(spark, tables_dir)
                          .select("cut_comuna", "comuna", "cut_region", "region"), how="left")
    return order_fact(fact.select(*FACT_COLUMNS))


def rejected_fetches(spark: SparkSession, out_dir: str) -> DataFrame:
    """Distinct rejected fetches set aside by the streaming fact."""
    fetches = read_or_empty(spark, f"{out_dir}/fetches", FETCHES).select(*FETCH_COLUMNS, "status")
    return fetches.where(F.col("status") != F.lit(OK)).distinct()
