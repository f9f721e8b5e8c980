"""Cleaning and data-quality jobs over a folder of Parquet tables.

Each job takes ``(spark, data_dir)`` and returns a DataFrame. Statistics (medians, modes,
quartiles) are computed by distributed aggregates and applied as literals.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from carelake.functions.expressions import numeric_columns
from carelake.operators import outliers as out
from carelake.operators import profile
from carelake.operators.clean import clean_table as _clean
from carelake.operators.impute import fill_median, fill_median_approx, fill_mode
from carelake.operators.types import narrowest_integer_types
from carelake.session import read_table

DATASET_TABLES = (
    "providers",
    "vbp_performance",
    "penalties",
    "quality_measures",
    "health_citations",
    "citation_tags",
    "landing_files",
)
"""Every table of the care-facility data set."""

MEASURE_TABLES = ("providers", "vbp_performance", "penalties", "quality_measures", "health_citations")
"""The fact and dimension tables that carry numeric measures."""

QUALITY_SCORES = ["q1_score", "q2_score", "q3_score", "q4_score", "four_quarter_avg"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values per column of every table, with the table's row count."""
    return _union([profile.null_profile(read_table(spark, data_dir, t), t) for t in DATASET_TABLES])


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows that repeat an earlier identical row, per table."""
    return _union([profile.duplicate_count(read_table(spark, data_dir, t), t) for t in DATASET_TABLES])


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One data-quality line per table: rows, repeats, missing cells, columns with gaps."""
    return _union([profile.quality_report(read_table(spark, data_dir, t), t) for t in DATASET_TABLES])


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility measures with gaps filled by each column's exact median."""
    providers = read_table(spark, data_dir, "providers")
    return fill_median(providers, numeric_columns(providers))


def impute_mode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Penalty text and date columns with gaps filled by each column's mode."""
    penalties = read_table(spark, data_dir, "penalties")
    return fill_mode(penalties, unknown_text=False)


def impute_median_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality scores with gaps filled by a median within 0.001 n ranks."""
    qm = read_table(spark, data_dir, "quality_measures")
    return fill_median_approx(qm, QUALITY_SCORES, rel_error=0.001)


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """One copy of each distinct inspection citation row."""
    return read_table(spark, data_dir, "health_citations").distinct()


def iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact quartiles and fences of every numeric column of the measure tables."""
    tables = {t: read_table(spark, data_dir, t) for t in MEASURE_TABLES}
    fences = out.iqr_fences_of_tables(tables)
    return _union([out.fences_frame(spark, t, fences[t]) for t in MEASURE_TABLES])


def iqr_fences_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles within 0.001 n ranks and fences of the two largest tables' numeric columns."""
    frames = []
    for t in ("quality_measures", "health_citations"):
        df = read_table(spark, data_dir, t)
        frames.append(out.fences_frame(spark, t, out.iqr_fences_approx(df, rel_error=0.001)))
    return _union(frames)


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values the interquartile capping would move, per numeric column."""
    tables = {t: read_table(spark, data_dir, t) for t in MEASURE_TABLES}
    fences = out.iqr_fences_of_tables(tables)
    return _union([out.outlier_counts(tables[t], fences[t], t) for t in MEASURE_TABLES])


def iqr_cap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Facility measures capped to their interquartile fences, no row dropped."""
    providers = read_table(spark, data_dir, "providers")
    return out.cap_outliers(providers, out.iqr_fences(providers))


def optimize_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Narrowest lossless integer type of every numeric column of the measure tables."""
    rows = []
    for t in MEASURE_TABLES:
        df = read_table(spark, data_dir, t)
        for c, (src, dst) in narrowest_integer_types(df).items():
            rows.append((t, c, src, dst))
    schema = T.StructType(
        [
            T.StructField("table_name", T.StringType(), False),
            T.StructField("column_name", T.StringType(), False),
            T.StructField("input_type", T.StringType(), False),
            T.StructField("output_type", T.StringType(), False),
        ]
    )
    return spark.createDataFrame(rows, schema)


def clean_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility table cleaned: filled, de-duplicated, capped."""
    return _clean(read_table(spark, data_dir, "providers"), exclude=("ccn",))


def clean_vbp_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """The facility performance table cleaned."""
    return _clean(read_table(spark, data_dir, "vbp_performance"), exclude=("ccn",))


def clean_penalties(spark: SparkSession, data_dir: str) -> DataFrame:
    """The penalties table cleaned."""
    return _clean(read_table(spark, data_dir, "penalties"), exclude=("ccn",))


def clean_quality_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The quality measure table cleaned."""
    return _clean(read_table(spark, data_dir, "quality_measures"), exclude=("ccn",))


def clean_health_citations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The inspection citation table cleaned, long texts and skewed tags included."""
    return _clean(read_table(spark, data_dir, "health_citations"), exclude=("ccn",))
