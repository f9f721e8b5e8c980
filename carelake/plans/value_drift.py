"""Judge the numbers in each export against all earlier ones, from stored summaries alone.

A file leaves one quantile sketch per number column. Sketches merge, so the history of a column is the merged
sketches of the earlier files, whatever their number; their rows are not read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.operators.outliers import IQR_FACTOR
from carelake.session import shared_dir
from carelake.sources import landing as L

ACCURACY = 32_768
"""Size of the sketches: ranks are off by about 0.0002 of the values, and exact for columns of fewer values."""


def number_values(files: DataFrame) -> DataFrame:
    """``(file_id, column_name, value)``: the present, finite numbers of every number column, repeated names numbered."""
    shared_dir(files.sparkSession)
    cells = L.record_cells(L.parsed_records(files)).checkpoint()
    types = L.infer_types(cells).where(F.col("inferred_type").isin("bigint", "double"))
    types = types.select(F.col("file_id").alias("id"), F.col("column_index").alias("index"), F.col("column_name").alias("name"))
    numbers = cells.join(types, (F.col("file_id") == F.col("id")) & (F.col("column_index") == F.col("index")))
    value = F.when(~L.is_missing(F.col("value")), F.col("value").try_cast("double"))
    return numbers.select("file_id", F.col("name").alias("column_name"), value.alias("value")).where("abs(value) < double('infinity')")


def summarise_files(files: DataFrame, values: DataFrame) -> DataFrame:
    """``(file_id, dataset, modified_at, column_name, file_values, sketch)``: what a file leaves for later ones."""
    sketches = values.groupBy("file_id", "column_name").agg(F.count("*").alias("file_values"), F.kll_sketch_agg_double("value", ACCURACY).alias("sketch"))
    listed = files.select("file_id", L.dataset_name(F.col("file_name")).alias("dataset"), "modified_at")
    return listed.join(sketches, "file_id")


def value_drift(values: DataFrame, summaries: DataFrame) -> DataFrame:
    """``(file_id, column_name, file_values, earlier_values, q1, q3, outside)`` per file and number column.

    ``q1`` and ``q3`` are quartiles of the column's values in all earlier files of the dataset, by arrival and then file
    id; ``outside`` counts this file's values beyond the fences that follow from them. All three are NULL for the first
    file with the column. Only ``summaries`` tell about earlier files.
    """
    earlier = Window.partitionBy("dataset", "column_name").orderBy("modified_at", "file_id").rowsBetween(Window.unboundedPreceding, -1)
    history = summaries.withColumn("earlier_values", F.coalesce(F.sum("file_values").over(earlier), F.lit(0)))
    history = history.withColumn("merged", F.kll_merge_agg_double("sketch", ACCURACY).over(earlier))
    quartiles = [F.when(F.col("earlier_values") > 0, F.kll_sketch_get_quantile_double("merged", F.lit(p))).alias(c) for c, p in (("q1", 0.25), ("q3", 0.75))]
    # Stored, because a merged sketch may give another value next time.
    history = history.select("file_id", "column_name", "file_values", "earlier_values", *quartiles).checkpoint()
    margin = F.lit(IQR_FACTOR) * (F.col("q3") - F.col("q1"))
    beyond = (F.col("value") < F.col("q1") - margin) | (F.col("value") > F.col("q3") + margin)
    columns = ["file_id", "column_name", "file_values", "earlier_values", "q1", "q3"]
    counted = values.join(history, ["file_id", "column_name"]).groupBy(*columns).agg(F.count_if(beyond).alias("outside"))
    return counted.select(*columns, F.when(F.col("q1").isNotNull(), F.col("outside")).alias("outside"))
