"""Facility versions, quarterly trends and alert episodes against plain Python over the same exports."""

from __future__ import annotations

import csv
import datetime as dt
import io
import itertools
import os
import time

import pytest

from carelake.plans import facility_history as fh
from carelake.sources.landing import NULL_TOKENS

HEADERS = [
    "State",
    "Number of Certified Beds",
    "Average Number of Residents per Day",
    "Reported Total Nurse Staffing Hours per Resident per Day",
    "Total Amount of Fines in Dollars",
    "Total nursing staff turnover",
]
CCN = "CMS Certification Number (CCN)"
FILES = "file_id long, folder string, file_name string, size_bytes long, modified_at timestamp_ntz, content string"


def export(file_id, day, rows, header=(CCN, *HEADERS), name="nh_providerinfo.csv"):
    """A made-up export."""
    text = "\n".join(",".join(map(str, row)) for row in [header, *rows]) if header else ""
    return (file_id, f"drop{file_id}", name, len(text), day, text)


@pytest.fixture(scope="module")
def odd_files(spark):
    """Made-up exports: absences, changes, repeated records and headers, null tokens and text for numbers."""
    day = lambda month: dt.datetime(2023, month, 5)
    same = ("01", "TX", 100, 80, 4.5, 0, 50)
    files = [
        export(1, day(1), [same, ("02", "TX", 10, 11, 3.0, "NA", "unknown"), ("", "TX", 1, 1, 1, 1, 1), ("03", "", 0, 5, 4.2, 1, 1)]),
        export(2, day(2), [same, same[:4] + (3.9, 0, 50)]),
        export(3, day(5), [same, ("02", "TX", 10, 11, 3.0, "", "n/a")]),
        export(5, day(11), [("TX", "02", "XX", 3.5)], header=("state", CCN, "State", HEADERS[3])),
        export(4, day(11), [same, ("03", "NY", 10, 11, "", 1, 1)], name="NH_ProviderInfo.CSV"),
        export(6, day(12), [same], name="nh_penalties.csv"),
        export(7, day(12), [], header=()),
    ]
    return spark.createDataFrame(files, FILES)


def test_versions_of_odd_exports(spark, odd_files):
    rows = sorted(tuple(r) for r in fh.facility_history(odd_files).collect())
    day = lambda month: dt.datetime(2023, month, 5)
    assert rows == [
        ("01", 1, day(1), day(2), "TX", 100.0, 80.0, 4.5, 0.0, 50.0),
        ("01", 2, day(2), day(5), "TX", 100.0, 80.0, 3.9, 0.0, 50.0),
        ("01", 3, day(5), None, "TX", 100.0, 80.0, 4.5, 0.0, 50.0),
        ("02", 1, day(1), day(11), "TX", 10.0, 11.0, 3.0, None, None),
        ("02", 5, day(11), None, "TX", None, None, 3.5, None, None),
        ("03", 1, day(1), day(11), None, 0.0, 5.0, 4.2, 1.0, 1.0),
        ("03", 4, day(11), None, "NY", 10.0, 11.0, None, 1.0, 1.0),
    ]


def test_quarters_of_odd_exports(odd_files):
    rows = {(r.state, r.quarter): tuple(r)[2:] for r in fh.quarterly_state_trend(odd_files).collect()}
    two = (2, 3.75, 50.0, 45.5 / 55)
    assert rows[("TX", "2023-Q1")] == pytest.approx((2, 3.45, 50.0, 45.5 / 55, None))
    assert rows[("TX", "2023-Q2")] == rows[("TX", "2023-Q3")][:4] + (0.3,) == (*two, 0.3)
    assert rows[("TX", "2023-Q4")] == (2, 4.0, 50.0, 0.8, 0.25)
    assert rows[(None, "2023-Q1")] == (1, 4.2, 1.0, None, None) and rows[("NY", "2023-Q4")] == (1, None, 1.0, 1.1, None)
    assert len(rows) == 8


def python_exports(folder):
    """``(file_id, moment, {ccn: figures})`` of every facility export, in order."""
    import pyarrow.parquet as pq

    found = []
    for f in pq.read_table(os.path.join(folder, "landing_files.parquet")).to_pylist():
        if f["file_name"].lower() != "nh_providerinfo.csv" or not f["size_bytes"]:
            continue
        header, *rows = csv.reader(io.StringIO(f["content"].lstrip("﻿"), newline=""))
        at = [header.index(h) if h in header else None for h in [CCN, *HEADERS]]
        listed = {}
        for row in rows:
            values = [None if i is None or row[i] in NULL_TOKENS else row[i] for i in at] if row else [None]
            if values[0] is not None:
                listed[values[0]] = (values[1], *[float(v) if v and v != "unknown" else None for v in values[2:]])
        found.append((f["file_id"], f["modified_at"], listed))
    return sorted(found, key=lambda e: (e[1], e[0]))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_history_equals_plain_python(spark, data_root, folder):
    path = os.path.join(data_root, folder)
    expected, versions = set(), {}
    for file_id, moment, listed in python_exports(path):
        for ccn, figures in listed.items():
            if ccn not in versions or versions[ccn][-1][2] != figures:
                versions.setdefault(ccn, []).append((file_id, moment, figures))
    for ccn, held in versions.items():
        for (file_id, moment, figures), later in itertools.zip_longest(held, held[1:]):
            expected.add((ccn, file_id, moment, later and later[1], *figures))
    files = spark.read.parquet(os.path.join(path, "landing_files.parquet"))
    rows = [tuple(r) for r in fh.facility_history(files).collect()]
    assert len(rows) == len(expected) and set(rows) == expected

    latest = fh.export_files(files).orderBy("modified_at", "file_id").tail(1)
    again = spark.createDataFrame([(10**6, *latest[0][1:4], dt.datetime(2030, 1, 1), latest[0].content)], files.schema)
    assert {tuple(r) for r in fh.facility_history(files.unionByName(again)).collect()} == expected


def python_episodes(exports):
    now, found = {}, []
    for file_id, moment, listed in exports:
        for ccn, (_, beds, residents, hours, *_) in listed.items():
            ratio = residents / beds if residents is not None and beds and beds > 0 else None
            for rule, value, broken, worse in (
                ("low_staffing", hours, hours is not None and hours < 4.1, min),
                ("over_capacity", ratio, ratio is not None and ratio > 1, max),
            ):
                episode = now.get((ccn, rule))
                if value is not None and broken:
                    if not episode:
                        episode = now[(ccn, rule)] = [ccn, rule, file_id, moment, None, 0, value]
                        found.append(episode)
                    episode[5:] = episode[5] + 1, worse(episode[6], value)
                elif value is not None and episode:
                    now.pop((ccn, rule))[4] = moment
    return {tuple(e) for e in found}
