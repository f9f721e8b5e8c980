"""Citations followed through successive exports, by hand and against plain Python."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os

import pytest
from pyspark.sql import functions as F

from carelake.plans.citation_follow_up import CITATION_DATASET, HEADERS, citation_follow_up
from carelake.plans.ingest import ingest_files
from carelake.session import work_path
from carelake.sources.landing import NULL_TOKENS
from carelake.sources.parquet import read_stored

FILES = "file_id long, folder string, file_name string, size_bytes long, modified_at timestamp_ntz, content string"
HEADER = "CMS Certification Number (CCN),Survey Date,Deficiency Tag Number,Scope Severity Code,Correction Date,Inspection Text"


def export(file_id, month, *records, name="nh_healthcitations.csv"):
    """A made-up export."""
    text = "\n".join([HEADER, *records])
    return (file_id, f"drop{file_id}", name, len(text), dt.datetime(2024, month, 1), text)


def test_citations_of_made_up_exports(spark):
    files = [
        export(9, 1, "01,d1,F1,G,,first", "01,d1,F2,D,2024-01-02,gone", "02,d1,F1,E,NA,", ",d1,F1,E,,no id", "01,d1,F1,H,,\"a \"\"b\"\",\nc\""),
        export(3, 2, "01,d1,F1,D,2024-02-01,NA", "1,d1,F1,D,,other id", name="NH_HealthCitations.CSV"),
        export(4, 3, "zz,d1,F1,A,,not this export", name="nh_penalties.csv"),
    ]
    rows = sorted(tuple(r) for r in citation_follow_up(spark.createDataFrame(files, FILES)).collect())
    assert rows == [
        ("01", "d1", "F1", 9, "H", "D", "2024-02-01", "corrected", 'a "b",\nc'),
        ("01", "d1", "F2", 9, "D", "D", "2024-01-02", "struck", "gone"),
        ("02", "d1", "F1", 9, "E", "E", None, "open", None),
        ("1", "d1", "F1", 3, "D", "D", None, "open", "other id"),
    ]


def followed(exports):
    """The same by plain Python: ``exports`` is ``(file_id, content)`` in order."""
    found, newest = {}, {}
    for file_id, content in exports:
        header, *rows = csv.reader(io.StringIO(content.lstrip("﻿"), newline=""))
        at = [[h.lower() for h in header].index(h) for h in HEADERS.values()]
        listed = {}
        for row in filter(None, rows):
            values = [None if row[i] in NULL_TOKENS else row[i] for i in at]
            if None not in values[:3]:
                listed[tuple(values[:3])] = values[3:]
        for key, (severity, corrected, text) in listed.items():
            first = found.get(key, (file_id, severity, None, None, None, None))
            found[key] = (*first[:2], severity, corrected, first[4] if text is None else text, file_id)
            newest[key[0]] = file_id
    for key, (first, severity, last, corrected, text, file_id) in found.items():
        status = "struck" if file_id != newest[key[0]] else "corrected" if corrected else "open"
        yield (*key, first, severity, last, corrected, status, text)


@pytest.mark.parametrize("folder", ["sf0.01", "sf0.1", "odd"])
def test_citations_equal_plain_python(spark, data_root, folder):
    files = spark.read.parquet(os.path.join(data_root, folder, "inspection_files.parquet"))
    exports = [(r.file_id, r.content) for r in files.orderBy("modified_at", "file_id").collect()]
    rows = {tuple(r) for r in citation_follow_up(files).collect()}
    assert rows == set(followed(exports)) and {r[7] for r in rows} == {"open", "corrected", "struck"}

    newest = files.orderBy(F.desc("modified_at")).limit(1)
    again = newest.withColumns({"file_id": F.lit(99).cast("long"), "modified_at": F.col("modified_at") + F.expr("interval 1 day")})
    assert {tuple(r) for r in citation_follow_up(files.unionByName(again)).collect()} == rows


def test_texts_are_stored_unchanged(spark, odd):
    files = spark.read.parquet(os.path.join(odd, "inspection_files.parquet"))
    target = work_path(spark, "ingest")
    ingest_files(spark, files, target)
    stored = {r[0] for r in read_stored(spark, f"{target}/{CITATION_DATASET}").select("Inspection Text").collect()}
    sent = set()
    for file in files.collect():
        header, *rows = csv.reader(io.StringIO(file.content.lstrip("﻿"), newline=""))
        sent |= {row[header.index("Inspection Text")] for row in rows if row}
    assert sent - set(NULL_TOKENS) == stored
