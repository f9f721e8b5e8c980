"""A withdrawn drop leaves the stored tables as if it had never arrived."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from carelake.plans.ingest import ingest_files
from carelake.plans.withdrawal import withdraw_folder
from carelake.session import work_path
from carelake.sources.parquet import append_stored, exists, read_stored, stored_below, withdraw_stored

FILES = "file_id long, folder string, file_name string, size_bytes long, modified_at timestamp_ntz, content string"


def contents(spark, target):
    """Columns, types and sorted rows of every table stored below ``target``, records set aside included."""
    paths = stored_below(spark, f"{target}/datasets") | {"set_aside": f"{target}/set_aside"}
    found = {}
    for name, path in paths.items():
        table = read_stored(spark, path)
        columns = sorted(table.columns)
        if columns:
            rows = table.select(*[F.col(f"`{c}`") for c in columns]).collect()
            found[name] = (sorted((f.name, f.dataType.typeName()) for f in table.schema), sorted(map(repr, rows)))
    return found


def ingested(spark, files):
    target = work_path(spark, "ingest")
    ingest_files(spark, files, target)
    return target


@pytest.fixture(scope="module")
def drops(spark):
    """Made-up drops: the second adds a column, a wider type, a dataset of its own and a record that is too long."""
    texts = [
        ("one", "a.csv", "n,t\n1,x\n2,y"),
        ("two", "a.csv", "n,t,more\n1,x,\nmany,z,5\n7,q,5,surplus"),
        ("two", "b.csv", "k\n1"),
        ("three", "a.csv", "n,t\n2,y\n3,z"),
        ("three", "c.csv", "k\n1"),
    ]
    rows = [(i, folder, name, len(text), dt.datetime(2024, 1, i + 1), text) for i, (folder, name, text) in enumerate(texts)]
    return spark.createDataFrame(rows, FILES)


def test_folder_never_ingested_changes_nothing(spark, drops):
    target = ingested(spark, drops.where("folder <> 'two'"))
    before = contents(spark, target)
    withdraw_folder(spark, drops, "two", target)
    withdraw_folder(spark, drops, "no such folder", target)
    assert contents(spark, target) == before
    assert not exists(spark, f"{target}/datasets/b_parquet")


def test_rows_from_elsewhere_are_not_lost(spark, drops):
    target = ingested(spark, drops)
    path = f"{target}/datasets/a_parquet"
    append_stored(read_stored(spark, path).limit(1).withColumn("t", F.lit("from another program")), path)
    before = contents(spark, target)
    with pytest.raises(ValueError, match="none of the given files"):
        withdraw_folder(spark, drops, "two", target)
    part = ingested(spark, drops.where("folder <> 'three'"))
    with pytest.raises(ValueError, match="were ingested"):
        withdraw_folder(spark, drops, "two", part)
    assert contents(spark, target) == before


def test_withdrawn_table_can_be_stored_again(spark):
    path = work_path(spark, "table")
    append_stored(spark.range(3), path)
    reader = read_stored(spark, path)
    withdraw_stored(spark, path)
    assert read_stored(spark, path).columns == [] and reader.count() == 3
    append_stored(spark.range(2), path)
    assert read_stored(spark, path).count() == 2
