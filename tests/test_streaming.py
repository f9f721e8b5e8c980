"""Streaming jobs on small files the test writes: stream ingest equals batch ingest; alerts once."""

from __future__ import annotations

import os
from carelake.sources.landing import read_landing_folder
from carelake.sources.parquet import read_stored
from carelake.streaming.alerts import alerts, read_alerts, risk_alerts_stream

# Made-up facility exports: two drops, a repeated facility, a missing value and a note to skip.
DROPS = {
    "drop_1/nh_providerinfo.csv": "CMS Certification Number (CCN),State,Number of Certified Beds\n015009,CA,100\n015010,NY,\n015011,NY,80\n",
    "drop_1/readme.txt": "ignore me\n",
    "drop_2/nh_providerinfo.csv": "CMS Certification Number (CCN),State,Number of Certified Beds\n015009,CA,100\n015012,TX,120\n",
}


def _write_drops(root):
    for i, (name, text) in enumerate(sorted(DROPS.items())):
        path = root / name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_text(text)
        os.utime(path, (1_700_000_000 + i * 1000, 1_700_000_000 + i * 1000))


def _rows(spark, path):
    return sorted(map(repr, read_stored(spark, path).collect()))


def test_alert_stream_is_exactly_once_across_restart(spark, tmp_path):
    # Made-up facility rows: low staffing, over capacity, both, neither, and NULL measures.
    rows = [
        ("A", 3.0, 100, 90.0),
        ("B", 5.0, 100, 120.0),
        ("C", 2.0, 50, 60.0),
        ("D", 4.5, 100, 80.0),
        ("E", None, 0, 10.0),
        ("C", 2.0, 50, 60.0),
    ]
    schema = "ccn string, nurse_hours double, certified_beds long, residents_per_day double"
    df = spark.createDataFrame(rows, schema)
    source = str(tmp_path / "arrivals")
    out = str(tmp_path / "alerts")
    checkpoint = str(tmp_path / "alerts_checkpoint")
    df.limit(3).coalesce(1).write.parquet(source)
    risk_alerts_stream(spark, source, out, checkpoint, df.schema)
    df.subtract(df.limit(3)).unionAll(df.where("ccn = 'C'")).coalesce(1).write.mode("append").parquet(source)
    risk_alerts_stream(spark, source, out, checkpoint, df.schema)
    risk_alerts_stream(spark, source, out, checkpoint, df.schema)
    got = sorted(map(tuple, read_alerts(spark, out).collect()))
    arrived = spark.read.parquet(source)
    want = sorted(map(tuple, alerts(arrived).collect()))
    assert got == want
    assert ("B", "over_capacity", 1.2) in got and ("E", "low_staffing", None) not in got


def test_alerts_of_files_much_older_than_the_newest(spark, tmp_path):
    # Made-up facility rows in two files written 100 days apart; the older one arrives last.
    df = spark.createDataFrame([("A", 3.0, 100, 90.0)], "ccn string, nurse_hours double, certified_beds long, residents_per_day double")
    source, out, checkpoint = (str(tmp_path / name) for name in ("arrivals", "alerts", "progress"))
    for _ in range(2):
        before = set(os.listdir(source)) if os.path.exists(source) else set()
        df.write.mode("append").parquet(source)
        if before:
            for name in set(os.listdir(source)) - before:
                os.utime(os.path.join(source, name), (1_600_000_000, 1_600_000_000))
        risk_alerts_stream(spark, source, out, checkpoint, df.schema)
    assert read_alerts(spark, out).count() == 2
