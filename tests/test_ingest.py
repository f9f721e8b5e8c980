"""Landing parsing against Python's csv module, and the ingest laws (idempotent, restartable, safe)."""

from __future__ import annotations

import csv
import datetime as dt
import io
import os
import time

import pytest
from pyspark.sql import functions as F

from carelake.plans import ingest as ing
from carelake.sources import landing as L
from carelake.sources.parquet import read_stored, replace_stored
from carelake.session import work_path

FILES_SCHEMA = "file_id long, folder string, file_name string, size_bytes long, modified_at timestamp, content string"


def brute_fields(content: str):
    text = content[1:] if content.startswith("﻿") else content
    rows = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    if not rows:
        return []
    header, data = rows[0], rows[1:]
    out = []
    for rno, rec in enumerate(data, start=1):
        for i, v in enumerate(rec, start=1):
            out.append((rno, i, header[i - 1] if i <= len(header) else None, v))
    return out


def test_csv_fields_match_python_csv_on_landing_files(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "landing_files.parquet"))
    got = {}
    for r in L.csv_fields(files).collect():
        got.setdefault(r.file_id, []).append((r.record_no, r.column_index, r.column_name, r.value))
    listed = files.where(L.is_listed(F.col("file_name"), F.col("size_bytes"))).collect()
    assert listed
    for f in listed:
        assert sorted(got.get(f.file_id, [])) == sorted(brute_fields(f.content)), f.file_name


def test_csv_parsing_edge_cases(spark):
    # Made-up file content covering quoting, line ends and null tokens.
    content = '﻿id,"a,b",id\r\n1,"x ""q"" y",\r\n2,"two\nlines",NA\n\n3,,""\n'
    files = spark.createDataFrame([(1, "d", "T.CSV", len(content), dt.datetime(2024, 1, 1), content)], FILES_SCHEMA)
    rows = sorted((r.record_no, r.column_index, r.column_name, r.value) for r in L.csv_fields(files).collect())
    assert rows == sorted(brute_fields(content))
    types = {r.column_name: (r.inferred_type, r.missing) for r in L.infer_types(L.csv_fields(files)).collect()}
    assert types["id"] == ("bigint", 0)
    assert types["a,b"][0] == "string"
    assert types["id.1"] == ("double", 3)


def test_type_inference_rules(spark):
    # Made-up columns, one per inference rule.
    content = "CMS Certification Number (CCN),n,x,b,t,e\n015009,1,1.5,True,a,NA\n14E247,-2,inf,False,b,\n"
    files = spark.createDataFrame([(1, "d", "a.csv", len(content), dt.datetime(2024, 1, 1), content)], FILES_SCHEMA)
    types = {r.column_name: r.inferred_type for r in L.infer_types(L.csv_fields(files)).collect()}
    assert types == {
        "CMS Certification Number (CCN)": "string",
        "n": "bigint",
        "x": "double",
        "b": "boolean",
        "t": "string",
        "e": "double",
    }


def test_dataset_names(spark):
    files = spark.createDataFrame(
        [(1, "d", "My_File.CSV", 5, dt.datetime(2024, 1, 1), "a\n1\n"), (2, "d", "a.csv.csv", 5, dt.datetime(2024, 1, 1), "a\n1\n"), (3, "d", "n.txt", 5, dt.datetime(2024, 1, 1), "x")],
        FILES_SCHEMA,
    )
    got = {r.file_name: r.dataset for r in L.dataset_names(files).collect()}
    assert got == {"My_File.CSV": "datasets/my_file_parquet", "a.csv.csv": "datasets/a_parquet_parquet"}


def _stored(spark, target, dataset):
    df = read_stored(spark, f"{target}/{dataset}")
    return df.columns, sorted(map(repr, df.collect()))


def test_ingest_twice_and_restart_equal_one_run(spark, sf001):
    files = spark.read.parquet(os.path.join(sf001, "landing_files.parquet"))
    once = work_path(spark, "t_once")
    audits = ing.ingest_files(spark, files, once)
    datasets = ing.stored_datasets(audits)
    again = ing.ingest_files(spark, files, once)
    assert sum(a.rows_added for a in again) == 0
    by_ds = {}
    for a in audits:
        by_ds[a.dataset] = by_ds.get(a.dataset, 0) + a.rows_added
    for ds in datasets:
        cols, rows = _stored(spark, once, ds)
        assert len(rows) == by_ds[ds]
        assert len(set(rows)) == len(rows)
    restart = work_path(spark, "t_restart")
    early = [r.folder for r in files.groupBy("folder").agg(F.min("modified_at").alias("t")).orderBy("t").collect()][:2]
    ing.ingest_files(spark, files.where(F.col("folder").isin(*early)), restart)
    ing.ingest_files(spark, files, restart)
    for ds in datasets:
        assert _stored(spark, restart, ds) == _stored(spark, once, ds)


def test_header_only_file_adds_columns_no_rows(spark):
    content = "CMS Certification Number (CCN),Survey Date\n"
    files = spark.createDataFrame([(1, "d", "s.csv", len(content), dt.datetime(2024, 1, 1), content)], FILES_SCHEMA)
    target = work_path(spark, "t_header")
    audits = ing.ingest_files(spark, files, target)
    assert [(a.rows_read, a.rows_added) for a in audits] == [(0, 0)]
    df = read_stored(spark, f"{target}/datasets/s_parquet")
    assert df.columns == ["CMS Certification Number (CCN)", "Survey Date"] and df.count() == 0


def test_unreadable_history_raises_and_is_kept(spark, tmp_path):
    path = str(tmp_path / "broken")
    os.makedirs(path)
    # Made-up corrupt Parquet bytes.
    with open(os.path.join(path, "part-0.parquet"), "wb") as fh:
        fh.write(b"not parquet at all")
    batch = spark.createDataFrame([(1, "a")], "k long, v string")
    with pytest.raises(Exception):
        ing.merge_into_stored(batch, path)
    assert open(os.path.join(path, "part-0.parquet"), "rb").read() == b"not parquet at all"


def test_missing_history_is_empty(spark, tmp_path):
    df = read_stored(spark, str(tmp_path / "never_written"))
    assert df.columns == [] and df.count() == 0


def test_rewrite_from_own_rows_keeps_data(spark, tmp_path):
    path = str(tmp_path / "sink")
    base = spark.createDataFrame([(1, "a"), (1, "a"), (2, None)], "k long, v string")
    replace_stored(base, path)
    stored = read_stored(spark, path)
    replace_stored(stored.unionByName(stored).distinct(), path)
    assert sorted(map(tuple, read_stored(spark, path).collect()), key=repr) == sorted([(1, "a"), (2, None)], key=repr)


def test_merge_widens_types_and_is_idempotent(spark, tmp_path):
    path = str(tmp_path / "widen")
    ing.merge_into_stored(spark.createDataFrame([(1, 2)], "k long, r long"), path)
    added = ing.merge_into_stored(spark.createDataFrame([(1, 2.0), (3, 4.5)], "k long, r double"), path)
    assert added == 1
    df = read_stored(spark, path)
    assert dict(df.dtypes)["r"] == "double"
    assert ing.merge_into_stored(spark.createDataFrame([(3, 4.5)], "k long, r double"), path) == 0
    assert sorted(map(tuple, df.collect())) == [(1, 2.0), (3, 4.5)]


def _sequential_ingest(spark, files, target):
    """File-at-a-time ingest built from the generic operators, as a brute-force comparison."""
    from carelake.operators.clean import clean_table

    listed = files.where(L.is_listed(F.col("file_name"), F.col("size_bytes")))
    records = L.csv_records(listed)
    types = {(r.file_id, r.column_index): r.inferred_type for r in L.infer_types(L.csv_fields(listed)).collect()}
    metas = listed.select("file_id", "file_name", "modified_at").orderBy("modified_at", "file_id").collect()
    headers = {r.file_id: r.header for r in L.csv_headers(records).collect()}
    for m in metas:
        header = headers[m.file_id]
        names = L.deduplicated_names(header)
        kinds = ["string" if h == L.CCN_HEADER else types.get((m.file_id, i + 1), "double") for i, h in enumerate(header)]
        table = records.where((F.col("file_id") == m.file_id) & (F.col("record_no") > 0)).select(
            *[L.typed_value(F.try_element_at("fields", F.lit(i + 1)), t).alias(n) for i, (n, t) in enumerate(zip(names, kinds))]
        )
        dataset = "datasets/" + m.file_name.lower().replace(".csv", "_parquet")
        ing.merge_into_stored(clean_table(table), f"{target}/{dataset}")


def test_set_wise_ingest_equals_file_at_a_time(spark, odd):
    files = spark.read.parquet(os.path.join(odd, "landing_files.parquet"))
    fast = work_path(spark, "t_fast")
    audits = ing.ingest_files(spark, files, fast)
    slow = work_path(spark, "t_slow")
    _sequential_ingest(spark, files, slow)
    for ds in ing.stored_datasets(audits):
        a_cols, a_rows = _stored(spark, fast, ds)
        b_cols, b_rows = _stored(spark, slow, ds)
        assert a_cols == b_cols, ds
        assert a_rows == b_rows, ds


def test_folder_of_csv_files_is_ingested_registered_and_queried(spark, tmp_path):
    from carelake.sources.catalog import register_stored, run_sql

    # Made-up facility exports in two drop folders; the note and the empty file must be skipped.
    drop1 = tmp_path / "landing" / "drop_1"
    drop2 = tmp_path / "landing" / "drop_2"
    drop1.mkdir(parents=True)
    drop2.mkdir(parents=True)
    (drop1 / "NH_ProviderInfo.CSV").write_bytes(
        "﻿CMS Certification Number (CCN),Provider Name,State,Number of Certified Beds,Average Number of Residents per Day\r\n"
        '015009,"Oak, Hall",CA,100,90.5\r\n14E247,"The ""Pines""",NY,0,N/A\r\n'.encode("utf-8")
    )
    (drop2 / "nh_providerinfo.csv").write_bytes(
        b"CMS Certification Number (CCN),Provider Name,State,Number of Certified Beds,Average Number of Residents per Day,Overall Rating\n"
        b"015009,\"Oak, Hall\",CA,100,90.5,4\n"
    )
    (drop2 / "notes.txt").write_bytes(b"not data\n")
    (drop2 / "empty.csv").write_bytes(b"")
    os.utime(drop1 / "NH_ProviderInfo.CSV", (1_700_000_000, 1_700_000_000))
    os.utime(drop2 / "nh_providerinfo.csv", (1_700_100_000, 1_700_100_000))

    files = L.read_landing_folder(spark, str(tmp_path / "landing"))
    assert sorted(r.file_name for r in L.source_manifest(files).collect()) == ["NH_ProviderInfo.CSV", "nh_providerinfo.csv"]
    target = str(tmp_path / "silver")
    audits = ing.ingest_files(spark, files, target)
    assert {a.dataset for a in audits} == {"datasets/nh_providerinfo_parquet"}
    stored = read_stored(spark, f"{target}/datasets/nh_providerinfo_parquet")
    assert stored.columns[-1] == "Overall Rating"
    assert sorted(r[0] for r in stored.select("CMS Certification Number (CCN)").collect()) == ["015009", "015009", "14E247"]
    register_stored(spark, "nh_providerinfo_parquet", f"{target}/datasets/nh_providerinfo_parquet")
    out = run_sql(spark, 'SELECT "provider name" AS n, SUM("number of certified beds") AS beds FROM nh_providerinfo_parquet GROUP BY 1')
    assert sorted((r.n, r.beds) for r in out.collect()) == sorted([("Oak, Hall", 200.0), ('The "Pines"', 0.0)])


def test_dataset_name_overrides(spark):
    files = spark.createDataFrame(
        [(1, "d", "NH_Penalties_Oct2024.csv", 5, dt.datetime(2024, 1, 1), "a\n1\n"), (2, "d", "x.csv", 5, dt.datetime(2024, 1, 1), "a\n1\n")],
        FILES_SCHEMA,
    )
    got = {r.file_name: r.dataset for r in L.dataset_names(files, overrides={"nh_penalties_oct2024.csv": "penalties"}).collect()}
    assert got == {"NH_Penalties_Oct2024.csv": "datasets/penalties", "x.csv": "datasets/x_parquet"}


def test_csv_reader_path_equals_row_path(spark, sf001, tmp_path):
    files = spark.read.parquet(os.path.join(sf001, "landing_files.parquet")).collect()
    root = tmp_path / "landing"
    for f in files:
        # One folder per file id keeps two files of the same name apart.
        path = root / str(f.file_id) / f.folder / f.file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(f.content.encode("utf-8"))
        ts = f.modified_at.replace(tzinfo=dt.timezone.utc).timestamp()
        os.utime(path, (ts, ts))
    by_rows = str(tmp_path / "by_rows")
    by_reader = str(tmp_path / "by_reader")
    a = ing.ingest_files(spark, L.read_landing_folder(spark, str(root)), by_rows)
    b = ing.ingest_csv_folder(spark, str(root), by_reader)
    assert [(x.dataset, x.rows_read, x.rows_cleaned, x.rows_added) for x in a] == [
        (x.dataset, x.rows_read, x.rows_cleaned, x.rows_added) for x in b
    ]
    for ds in ing.stored_datasets(a):
        assert _stored(spark, by_rows, ds) == _stored(spark, by_reader, ds), ds


def test_csv_reader_path_with_spaces_and_percent_in_names(spark, tmp_path):
    # Made-up file whose folder and name need URI encoding.
    folder = tmp_path / "drop one"
    folder.mkdir()
    (folder / "nh penalties 100%.csv").write_bytes(b"CMS Certification Number (CCN),Fine Amount\n015009,10.5\n015010,\n")
    audits = ing.ingest_csv_folder(spark, str(tmp_path), str(tmp_path / "out"))
    assert [(a.dataset, a.rows_read, a.rows_added) for a in audits] == [("datasets/nh penalties 100%_parquet", 2, 2)]


def test_hashed_history_comparison_gives_the_same_tables(spark, sf001, monkeypatch):
    files = spark.read.parquet(os.path.join(sf001, "landing_files.parquet"))
    plain = work_path(spark, "t_plain")
    ing.ingest_files(spark, files, plain)
    second_plain = ing.ingest_files(spark, files, plain)
    monkeypatch.setattr(ing, "HASHED_MERGE_BYTES", -1)
    hashed = work_path(spark, "t_hashed")
    audits = ing.ingest_files(spark, files, hashed)
    second_hashed = ing.ingest_files(spark, files, hashed)
    assert [a.rows_added for a in second_plain] == [a.rows_added for a in second_hashed] == [0] * len(audits)
    for ds in ing.stored_datasets(audits):
        assert _stored(spark, plain, ds) == _stored(spark, hashed, ds), ds


# Made-up text with quotes inside fields, a lone carriage return, blank lines and an unclosed quote.
ODD_CSV = 'id,note\r\n1,the "big" one\r\n2,5" pipe\n\n3,a\rb\r\n"4","x ""y"", z\nnext"\r\n,\r\n5,"open, to the end\n'


def _landing_file(spark, content, name="s.csv"):
    when = dt.datetime(2024, 1, 1)
    return spark.createDataFrame([(1, "d", name, len(content.encode()), when, content)], FILES_SCHEMA)


def test_no_text_is_lost_at_quotes_and_carriage_returns(spark):
    rows = L.csv_fields(_landing_file(spark, ODD_CSV)).orderBy("record_no", "column_index").collect()
    values = [r.value for r in rows]
    assert values[:10] == ["1", 'the "big" one', "2", '5" pipe', "3", "a\rb", "4", 'x "y", z\nnext', "", ""]
    assert values[10:] == ["5", '"open, to the end\n']


def test_repeated_names_stay_apart():
    assert L.deduplicated_names(["a", "a.1", "a"]) == ["a", "a.1", "a.2"]
    assert L.deduplicated_names(["State", "state", "STATE"]) == ["State", "state.1", "STATE.2"]
    assert L.deduplicated_names(["x", "x", "y"]) == ["x", "x.1", "y"]


def test_header_only_file_has_types(spark):
    files = _landing_file(spark, "CMS Certification Number (CCN),Beds\n")
    found = L.column_types(files).orderBy("column_index").collect()
    assert [(r.column_name, r.inferred_type, r.missing) for r in found] == [("CMS Certification Number (CCN)", "string", 0), ("Beds", "double", 0)]


def test_a_cut_first_write_counts_as_never_stored(spark, tmp_path):
    path = str(tmp_path / "cut")
    os.makedirs(os.path.join(path, "version=000001", "_temporary"))
    batch = spark.createDataFrame([(1, "a"), (1, "a")], "k long, v string")
    assert ing.merge_into_stored(batch, path) == 1
    assert [tuple(r) for r in read_stored(spark, path).collect()] == [(1, "a")]


def test_a_plain_parquet_table_is_continued(spark, tmp_path):
    path = str(tmp_path / "plain")
    spark.createDataFrame([(1, "a"), (2, "b")], "k long, v string").write.parquet(path)
    # A take-over that was cut short must not hide the old rows.
    os.makedirs(os.path.join(path, "version=000001"))
    batch = spark.createDataFrame([(2, "b"), (3, "c")], "k long, v string")
    assert ing.merge_into_stored(batch, path) == 1
    assert sorted(tuple(r) for r in read_stored(spark, path).collect()) == [(1, "a"), (2, "b"), (3, "c")]


def test_parsing_a_long_file_takes_time_in_proportion(spark):
    lines = "\n".join(f"{i},made-up text {i}" for i in range(100_000))
    files = spark.createDataFrame([(1, "x.csv", len(lines), "id,text\n" + lines)], "file_id long, file_name string, size_bytes long, content string")
    began = time.monotonic()
    assert L.parsed_records(files).agg(F.sum(F.size("fields"))).first()[0] == 200_002
    assert time.monotonic() - began < 30
