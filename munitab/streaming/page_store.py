"""Rows derived from the newest page of each unit, kept current by a stream.

Every micro-batch writes two small sets of files under its id: one pointer per
unit it brought a page for, and the rows of these pages.  Readers take each
unit's newest pointer and the rows that belong to it, so an older page never
replaces a newer one, whatever the order of arrival.  A repeated micro-batch
writes the same files again.  The stream itself keeps no state but its offsets.

When superseded rows outnumber the valid ones, the valid ones are written anew
and published as the base that readers begin with (see ``munitab.releases``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.utils import AnalysisException

from munitab import releases
from munitab.operators.tables import latest_per_key


def read_or_empty(spark: SparkSession, path: str, schema: T.StructType | str) -> DataFrame:
    """A Parquet folder, or no rows while it does not exist."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def run_available(writer, checkpoint: str) -> None:
    """Process everything that has landed since the last run, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@dataclass(frozen=True)
class PageStore:
    """``unit`` and ``row`` are schemas as text; rows carry their page_id."""

    folder: str
    unit: str
    row: str

    @property
    def keys(self) -> list[str]:
        return [c.split()[0] for c in self.unit.split(", ")]

    def _stored(self, spark: SparkSession, table: str, schema: str) -> DataFrame:
        """A table of the published base and of all micro-batches after it."""
        schema = f"{schema}, batch_id bigint"
        last = releases.releases(spark, self.folder).orderBy(F.desc("number")).first()
        batches = read_or_empty(spark, f"{self.folder}/{table}", schema)
        if last is None:
            return batches
        base = read_or_empty(spark, f"{self.folder}/versions/{last.version}/{table}", schema)
        return base.union(batches.where(F.col("batch_id") > int(last.label)))

    def pointers(self, spark: SparkSession) -> DataFrame:
        """(unit..., fetched_at, page_id, batch_id): the page that counts for each unit."""
        found = self._stored(spark, "units", f"{self.unit}, page_id bigint, fetched_at timestamp")
        newest = latest_per_key(found, self.keys, ["fetched_at", "page_id", "batch_id"])
        return newest.select(*self.keys, "latest.*")

    def rows(self, spark: SparkSession) -> DataFrame:
        """The rows of the pages that count, with those columns of their unit that they lack."""
        more = [k for k in self.keys if f"{k} " not in self.row]
        return self._stored(spark, "rows", self.row).join(
            self.pointers(spark).select(*more, "page_id", "batch_id"), ["page_id", "batch_id"])

    def add(self, fetched: DataFrame, bodies: DataFrame, batch_id: int,
            derive: Callable[[DataFrame], DataFrame]) -> None:
        """Store what the newest page of each unit in a micro-batch gives, if it is news.

        ``fetched`` has the unit, page_id and fetched_at of usable pages; on it alone the
        choice is made.  ``bodies`` adds html; ``derive`` turns those of the chosen
        pages into rows.
        """
        spark = fetched.sparkSession
        newest = latest_per_key(fetched, self.keys, ["fetched_at", "page_id"]).select(*self.keys, "latest.*")
        known = (self.pointers(spark).where(F.col("batch_id") < batch_id)
                 .select(*self.keys, F.struct("fetched_at", "page_id").alias("known")))
        units = f"{self.folder}/units/batch_id={batch_id}"
        (newest.join(known, self.keys, "left").where("known is null or struct(fetched_at, page_id) > known")
         .drop("known").write.mode("overwrite").parquet(units))
        chosen = spark.read.parquet(units).select("page_id")
        pages = bodies.select("page_id", *self.keys, "html").join(chosen, "page_id", "left_semi")
        (derive(pages.dropDuplicates(["page_id"]))
         .write.mode("overwrite").parquet(f"{self.folder}/rows/batch_id={batch_id}"))

    def compact(self, spark: SparkSession) -> bool:
        """Publish the valid rows as the new base if most stored ones are superseded."""
        stored, pointers = self._stored(spark, "rows", self.row), self.pointers(spark)
        valid = stored.join(pointers.select("page_id", "batch_id").distinct(), ["page_id", "batch_id"], "left_semi")
        last = stored.agg(F.max("batch_id")).first()[0]
        if last is None or stored.count() <= 2 * valid.count():
            return False
        version = releases.new_version(self.folder)
        valid.write.parquet(f"{version}/rows")
        pointers.write.parquet(f"{version}/units")
        releases.publish(spark, self.folder, version, str(max(last, pointers.agg(F.max("batch_id")).first()[0])))
        return True
