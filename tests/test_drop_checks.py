"""Broken records are found again unchanged, and files are compared with the one before in their dataset."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carelake.plans import ingest as ing
from carelake.plans.drop_checks import check_drops
from carelake.session import work_path
from carelake.sources import landing as L
from carelake.sources.parquet import read_stored

FILES = "file_id long, folder string, file_name string, size_bytes long, modified_at timestamp_ntz, content string"

# Made-up drops: the second file has one long and one short record, the third other columns and types.
DROPS = {
    1: ("a.csv", "n,b,b\n1,x,2\n3,y,4\n"),
    2: ("a.csv", 'n,b,b\n1,x,2\n2,"y\nz",3,extra,"""more"""\n\n4\n'),
    3: ("A.CSV", "n,b,c\n1.5,7,NA\n"),
    4: ("a.csv", ""),
    5: ("a.csv", "n,b,b\n1,x,2\n3,y,4\n"),
    6: ("b.csv", "n,b,b\n1,x,2\n3,y,4\n"),
    7: ("b.csv", "n,b,b\r\n"),
    8: ("note.txt", "n,b\n1,2,3\n"),
}


@pytest.fixture(scope="module")
def drops(spark):
    return spark.createDataFrame([(i, "d", n, len(t), dt.datetime(2024, 1, i), t) for i, (n, t) in DROPS.items()], FILES)


def test_checks(spark, drops):
    aside = work_path(spark, "aside")
    rows = {r.file_id: tuple(r)[1:] for r in check_drops(drops, aside).collect()}
    a, b = "datasets/a_parquet", "datasets/b_parquet"
    assert rows == {
        1: (a, 3, 2, 0, [], [], [], None),
        2: (a, 3, 3, 2, [], [], [], None),
        3: (a, 3, 1, 0, ["c"], ["b.1"], ["b", "n"], None),
        4: (a, 0, 0, 0, [], [], [], None),
        5: (a, 3, 2, 0, ["b.1"], ["c"], ["b", "n"], 1),
        6: (b, 3, 2, 0, [], [], [], None),
        7: (b, 3, 0, 0, [], [], [], None),
    }
    assert sorted(map(tuple, spark.read.parquet(aside).collect())) == [(2, 2, '2,"y\nz",3,extra,"""more"""'), (2, 3, "4")]


def test_checks_of_given_drops(spark, data_root):
    files = spark.read.parquet(f"{data_root}/odd/landing_files.parquet")
    aside = work_path(spark, "aside")
    rows = check_drops(files, aside).collect()
    assert len(rows) == files.where(F.lower("file_name").endswith(".csv")).count()
    assert sum(r.ragged_records for r in rows) == spark.read.parquet(aside).count()


def test_ingest_keeps_the_text_of_ragged_records(spark, drops, tmp_path):
    expected = {'2,"y\nz",3,extra,"""more"""', "4"}
    target = work_path(spark, "ingest")
    for _ in range(2):
        ing.ingest_files(spark, drops, target)
        assert sorted(r.record for r in read_stored(spark, f"{target}/{ing.SET_ASIDE}").collect()) == sorted(expected)
    for i, (name, text) in DROPS.items():
        (tmp_path / str(i)).mkdir()
        (tmp_path / str(i) / name).write_bytes(text.encode())
    other = work_path(spark, "ingest")
    ing.ingest_csv_folder(spark, str(tmp_path), other)
    assert {r.record for r in read_stored(spark, f"{other}/{ing.SET_ASIDE}").collect()} == expected
    for name in ("a", "b"):
        tables = [read_stored(spark, f"{t}/datasets/{name}_parquet") for t in (target, other)]
        assert sorted(tables[0].columns) == sorted(tables[1].columns)
        assert tables[0].exceptAll(tables[1].select(*[f"`{c}`" for c in tables[0].columns])).isEmpty()
        assert tables[0].count() == tables[1].count()


def test_numbers_end_with_the_field(spark):
    content = 'n,x\n"12\n","1.5\n"\n'
    files = spark.createDataFrame([(1, "d", "a.csv", len(content), dt.datetime(2024, 1, 1), content)], FILES)
    assert {r.inferred_type for r in L.column_types(files).collect()} == {"string"}
