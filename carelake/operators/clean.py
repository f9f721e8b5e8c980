"""Table cleaning: fill gaps, drop repeated rows, cap outliers, in that order.

The order changes the answer and is kept on purpose:

1. medians and modes are taken over all input rows, repeats included;
2. filling can make rows equal, and repeated whole rows are dropped afterwards (NULL equals NULL);
3. quartiles are taken over the de-duplicated rows, and capping may create new repeats, which
   are returned (a later merge removes them).

Cleaned numeric columns are always double. Columns named in ``exclude`` (identifiers such as a
certification number) are neither filled numerically nor capped.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame

from carelake.functions.expressions import numeric_columns, other_columns
from carelake.operators.profile import columns_with_gaps
from carelake.functions.stats import exact_medians
from carelake.operators.impute import fill_values, mode_fill_values
from carelake.operators.outliers import Fences, cap_outliers, iqr_fences
from carelake.session import shared_dir


@dataclass
class CleanResult:
    """The cleaned rows and the statistics used to produce them."""

    df: DataFrame
    medians: dict
    modes: dict
    fences: dict[str, Fences]


def clean_table_with_stats(
    df: DataFrame, exclude: tuple[str, ...] = (), cut_lineage: bool = True
) -> CleanResult:
    """Clean ``df`` and return the rows together with the medians, modes and fences used.

    With ``cut_lineage`` the de-duplicated rows are checkpointed to the session's checkpoint
    folder, so the quartile pass and the final projection read them instead of repeating the scan
    and the de-duplication shuffle, and a lost executor does not recompute the whole chain.
    """
    nums = numeric_columns(df, exclude)
    others = [c for c in other_columns(df) if c not in nums]
    # Only columns with gaps need a fill value; one cheap pass finds them, so complete columns
    # (often long texts) are never grouped by value.
    gaps = columns_with_gaps(df)
    medians = {c: None for c in nums} | exact_medians(df, [c for c in nums if c in gaps])
    modes = {c: None for c in others} | mode_fill_values(df, [c for c in others if c in gaps])
    filled = fill_values(fill_values(df, medians, as_double=tuple(nums)), modes)
    deduped = filled.distinct()
    if cut_lineage:
        shared_dir(df.sparkSession)
        deduped = deduped.checkpoint(eager=True)
    fences = iqr_fences(deduped, nums)
    return CleanResult(cap_outliers(deduped, fences), medians, modes, fences)


def clean_table(df: DataFrame, exclude: tuple[str, ...] = (), cut_lineage: bool = True) -> DataFrame:
    """Fill, de-duplicate and cap ``df`` with its own statistics; see the module notes."""
    return clean_table_with_stats(df, exclude, cut_lineage).df
