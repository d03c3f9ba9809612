"""Named outputs that every run replaces as a whole, without deleting anything.

Each run writes its tables to a new version folder and then appends one small
record that names this version.  The newest record says what readers of the
output see: all tables of one version, never a mixture and never a half-written
one.  Whoever still reads an older version can finish, because its files stay.

    <folder>/versions/<id>/<table>   the tables of one version, as Parquet
    <folder>/releases                the records, JSON
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

RECORD = "number bigint, version string, label string, published_at timestamp"


def new_version(folder: str) -> str:
    """A new version folder of the output at ``folder``; no reader sees it before ``publish``."""
    return f"{folder.rstrip('/')}/versions/{uuid.uuid4().hex}"


def releases(spark: SparkSession, folder: str) -> DataFrame:
    """(number, version, label, published_at) of everything published at ``folder`` so far."""
    try:
        return spark.read.schema(RECORD).json(f"{folder.rstrip('/')}/releases")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], RECORD)


def _newest(spark: SparkSession, folder: str) -> Row | None:
    return releases(spark, folder).orderBy(F.desc("number"), F.desc("version")).first()


def publish(spark: SparkSession, folder: str, version: str, label: str | None = None) -> None:
    """Make ``version``, a folder that ``new_version`` named and that is fully written, the current one.

    The record appears when Spark commits its file, at once or not at all.  Of two
    runs that publish at the same time one is current afterwards, whole.
    """
    last = _newest(spark, folder)
    record = (last.number + 1 if last else 1, version.rsplit("/", 1)[1], label, datetime.now(timezone.utc))
    spark.createDataFrame([record], RECORD).coalesce(1).write.mode("append").json(f"{folder.rstrip('/')}/releases")


def current_version(spark: SparkSession, folder: str) -> str:
    """The folder of the version that readers of ``folder`` see; an error if nothing is published."""
    last = _newest(spark, folder)
    if last is None:
        raise FileNotFoundError(f"nothing has been published at {folder}")
    return f"{folder.rstrip('/')}/versions/{last.version}"
