"""Files split over tasks give the records that the csv module finds in whole files."""

import csv
import io
import os
import random

import pytest

from munitab.functions.delimited import records_by_name
from munitab.plans.waste import WASTE_COLUMNS
from munitab.sources.large_csv import open_after, read_large_files


def test_quotes_are_followed_as_the_csv_module_does():
    rng = random.Random(4)
    for _ in range(20_000):
        line = "".join(rng.choices('";a\r ', k=rng.randrange(9)))
        for inside in (False, True):
            text = ('"' if inside else "") + line
            # The field is open if a line after it is taken into it.
            rows = list(csv.reader(io.StringIO(text + "\nnext", newline=""), delimiter=";"))
            assert open_after(line.encode(), inside) == (rows[-1] != ["next"]), (line, inside)


def made_up_file(seed: int, end: str) -> str:
    rng = random.Random(seed)
    fields = ["a", "x;y", 'say ""so""', f"two{end}lines", f"{end}{end}", "", "NA", 'in"side', " ñ "]

    def field():
        text = rng.choice(fields)
        return f'"{text}"' if ";" in text or '""' in text or end in text or rng.random() < 0.2 and '"' not in text else text

    rows = [";".join(field() for _ in range(3)) for _ in range(300)]
    return f"id_comuna;comuna;nota{end}" + end.join(rows) + end * rng.randrange(2)


@pytest.fixture(params=[1500])
def small_parts(spark, request):
    spark.conf.set("spark.sql.files.maxPartitionBytes", str(request.param))
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")


def test_several_tasks_read_one_file(spark, tmp_path, small_parts):
    texts = {"a.csv": "﻿" + made_up_file(1, "\n"), "b.csv": made_up_file(2, "\r\n"), "c.csv": made_up_file(3, "\n"),
             "open.csv": 'id_comuna;comuna\n1;x\n2;"never closed\n' + "3;y\n" * 500, "header.csv": "id_comuna;nota", "empty.csv": ""}
    for name, text in texts.items():
        (tmp_path / name).write_bytes(text.encode("latin-1" if name == "c.csv" else "utf-8"))
    (tmp_path / "other.txt").write_text("id_comuna\n1\n")
    assert spark.read.text(str(tmp_path / "a.csv")).rdd.getNumPartitions() > 3
    found = {name: [] for name in texts}
    for r in read_large_files(spark, str(tmp_path), ["comuna", "id_comuna", "region"], "*.csv").collect():
        found[os.path.basename(r.file_path)].append((r.record_no, r.comuna, r.id_comuna, r.region, r.other_columns.get("nota")))
    for name, text in texts.items():
        want = [tuple(values) for _, values in records_by_name(text, ["comuna", "id_comuna", "region", "nota"])]
        rows = sorted(found[name], key=lambda r: r[0])
        assert [r[1:] for r in rows] == want, name
        assert len({r[0] for r in rows}) == len(rows)


@pytest.mark.parametrize("small_parts", [20_000], indirect=True)
def test_landed_files_give_the_same_records_split_or_whole(spark, tmp_path, odd, small_parts):
    files = [r for r in spark.read.parquet(os.path.join(odd, "waste_files.parquet")).collect() if r.file_path.endswith(".csv")]
    for r in files:
        (tmp_path / f"{r.file_id}.csv").write_bytes(r.content)
    found = read_large_files(spark, str(tmp_path), WASTE_COLUMNS).collect()
    for r in files:
        try:
            text = r.content.decode()
        except UnicodeDecodeError:
            text = r.content.decode("latin-1")
        rows = sorted(f for f in found if f.file_path.endswith(f"/{r.file_id}.csv"))
        assert [list(f)[2:-1] for f in rows] == [v for _, v in records_by_name(text, list(WASTE_COLUMNS))]
