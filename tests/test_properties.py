"""Laws of cleaning and merging on generated small tables with NULLs and repeats."""

from __future__ import annotations

from hypothesis import given, settings
from hypothesis import strategies as st

from carelake.operators.clean import clean_table_with_stats
from carelake.operators.merge import incremental_merge

row = st.tuples(
    st.sampled_from(["a", "b", "c"]),
    st.one_of(st.none(), st.integers(min_value=-20, max_value=20).map(float), st.just(1000.0)),
    st.one_of(st.none(), st.sampled_from(["x", "y", "Z"])),
)
rows = st.lists(row, min_size=1, max_size=25)
SCHEMA = "k string, v double, t string"


@settings(max_examples=15, deadline=None)
@given(data=rows)
def test_cleaning_laws(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    result = clean_table_with_stats(df)
    out = result.df.collect()
    fences = result.fences["v"]
    present_v = [r[1] for r in data if r[1] is not None]
    present_t = [r[2] for r in data if r[2] is not None]
    # No NULL remains in a column that had a value; capped values lie within the fences.
    assert all(r.v is not None for r in out) or not present_v
    assert all(r.t is not None for r in out) or not present_t
    for r in out:
        if r.v is not None and fences.lower is not None:
            assert fences.lower <= r.v <= fences.upper
    # Filling leaves present values alone: every present text survives unchanged.
    assert {r[2] for r in data if r[2] is not None} <= {r.t for r in out}
    # One output row per distinct filled row.
    assert len(out) <= len(data)


def _order(r):
    return tuple((x is None, x if x is not None else 0) for x in r)


@settings(max_examples=15, deadline=None)
@given(history=rows, batch=rows)
def test_merge_laws(spark, history, batch):
    h = spark.createDataFrame(history, SCHEMA)
    b = spark.createDataFrame(batch, SCHEMA)
    once = incremental_merge(h, b)
    twice = incremental_merge(once, b)
    once_rows = sorted(map(tuple, once.collect()), key=_order)
    assert once_rows == sorted(map(tuple, twice.collect()), key=_order)
    # Nothing stored is lost, nothing repeats.
    assert set(history) <= set(once_rows) and set(batch) <= set(once_rows)
    assert len(set(once_rows)) == len(once_rows)
