"""Waste files loaded month by month: only new contents are parsed, readers see all records."""

import datetime as dt
import tempfile

import pytest

from munitab import releases
from munitab.plans import waste, waste_loads
from tests.compare import rows_of_spark


def plain(rows):
    """Records without their map column, which cannot be sorted."""
    return rows_of_spark(rows.drop("other_columns"))


@pytest.mark.parametrize("tables", ["tiny", "odd"])
def test_monthly_loads_end_with_the_records_of_one_whole_load(spark, request, tables):
    folder, out = request.getfixturevalue(tables), tempfile.mkdtemp(prefix="loads-")
    log = waste_loads.waste_loads(spark, folder, out).orderBy("month").collect()
    want = waste.waste_csv_rows(spark, folder)
    assert plain(waste_loads.loaded_rows(spark, out).select(want.columns)) == plain(want)
    assert log[-1].n_records == want.count() and len(log) == releases.releases(spark, out).count()


def test_one_new_file_causes_one_parse(spark):
    # Made-up files: b.csv has the content of a.csv, then changes; a.csv is fetched again unchanged.
    header = "id_comuna;cantidad_toneladas\n"
    downloads = [(1, "gm-sinader/a.csv", dt.datetime(2024, 1, 5), header + "1;2,5\n"),
                 (2, "gm-sinader/b.csv", dt.datetime(2024, 1, 6), header + "1;2,5\n"),
                 (3, "gm-sinader/a.csv", dt.datetime(2024, 2, 5), header + "1;2,5\n"),
                 (4, "gm-sinader/b.csv", dt.datetime(2024, 3, 5), header + "1;2,5\n2;3\n")]
    files = spark.createDataFrame([(i, p, t, bytearray(c.encode())) for i, p, t, c in downloads],
                                  "file_id bigint, file_path string, downloaded_at timestamp, content binary")
    out = tempfile.mkdtemp(prefix="loads-")
    log = waste_loads.load_every_month(files, out).orderBy("month").collect()
    assert [tuple(r)[1:] for r in log] == [(2, 1, 2), (2, 0, 2), (2, 1, 3)]
    rows = waste_loads.loaded_rows(spark, out).select("file_path", "id_comuna").collect()
    assert sorted(map(tuple, rows)) == [("gm-sinader/a.csv", "1"), ("gm-sinader/b.csv", "1"), ("gm-sinader/b.csv", "2")]
    assert waste_loads.load_every_month(files.limit(0), tempfile.mkdtemp()).count() == 0
