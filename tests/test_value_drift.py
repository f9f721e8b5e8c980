"""Quartiles from stored summaries against sorted values of the earlier files."""

from __future__ import annotations

import pytest

from carelake.jobs.history import value_drift_watch
from carelake.sources import landing as L


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_drift_of_given_drops(spark, data_root, folder):
    path = f"{data_root}/{folder}"
    files = spark.read.parquet(f"{path}/landing_files.parquet")
    names = {(r.file_id, r.column_index): r for r in L.column_types(files).collect()}
    values = {}
    for r in L.csv_fields(files).collect():
        column = names[(r.file_id, r.column_index)]
        if column.inferred_type in ("bigint", "double") and r.value not in L.NULL_TOKENS:
            values.setdefault((r.file_id, column.column_name), []).append(float(r.value))
    datasets = {r.file_id: r.dataset for r in L.dataset_names(files).collect()}
    order = [r.file_id for r in files.orderBy("modified_at", "file_id").collect()]
    rows = {(r.file_id, r.column_name): r for r in value_drift_watch(spark, path).collect()}
    assert rows.keys() == values.keys() and len(rows) > 10
    for (file_id, name), mine in values.items():
        row = rows[(file_id, name)]
        before = [i for i in order[: order.index(file_id)] if datasets.get(i) == datasets[file_id]]
        history = sorted(v for i in before for v in values.get((i, name), []))
        assert (row.file_values, row.earlier_values) == (len(mine), len(history))
        if not history:
            assert row.q1 is row.q3 is row.outside is None
            continue
        for found, share in ((row.q1, 0.25), (row.q3, 0.75)):
            low, high = sum(v < found for v in history) + 1, sum(v <= found for v in history)
            slack = 1 + 0.001 * len(history)
            assert found in history and low - slack <= share * len(history) <= high + slack
        margin = 1.5 * (row.q3 - row.q1)
        assert row.outside == sum(v < row.q1 - margin or v > row.q3 + margin for v in mine)
