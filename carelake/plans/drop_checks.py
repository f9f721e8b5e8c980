"""Checks of arriving drops before they are ingested: broken records, changed columns and types, files sent again."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import shared_dir
from carelake.sources import landing as L

NO_NAMES = "cast(array() as array<string>)"


def unique_names(header: F.Column) -> F.Column:
    """Header names with repeats numbered: the second ``State`` becomes ``State.1``."""

    def name(text: F.Column, i: F.Column) -> F.Column:
        before = F.size(F.filter(F.slice(header, F.lit(1), i), lambda other: other == text))
        return F.when(before == F.lit(0), text).otherwise(F.concat(text, F.lit("."), before.cast("string")))

    return F.transform(header, name)


def check_drops(files: DataFrame, aside: str) -> DataFrame:
    """One row per CSV file of a landing zone, compared with the file before it in its dataset.

    ``header_fields``, ``records`` and ``ragged_records`` count fields and data records; a record is ragged if it
    has more or fewer fields than the header. ``added_columns`` and ``missing_columns`` are the names that only
    this file has, or only the last non-empty file of the dataset before it. ``retyped_columns`` have values of
    another type than there. ``copy_of`` is the first earlier file of the dataset with the same content. Files
    are taken in order of arrival and then file id; the types leave ragged records out. An empty
    file has zeros and empty lists.

    Every ragged record is written to ``aside`` as ``(file_id, record_no, record)`` with its text unchanged.
    """
    spark = files.sparkSession
    csv = files.where(F.lower("file_name").endswith(".csv"))
    csv = csv.select("file_id", "modified_at", "size_bytes", L.dataset_name(F.col("file_name")).alias("dataset"), F.sha2("content", 256).alias("digest"))
    shared_dir(spark)
    parsed = L.parsed_records(files).checkpoint()
    broken = parsed.where("record_no > 0 and ragged is not null").select("file_id", "record_no", F.col("ragged").alias("record"))
    broken.write.parquet(aside)

    counts = parsed.groupBy("file_id").agg(
        F.max(F.when(F.col("record_no") == 0, F.col("fields"))).alias("header"),
        F.count_if(F.col("record_no") > 0).alias("records"),
        F.count("ragged").alias("ragged_records"),
    )
    values = L.record_cells(parsed.where("ragged is null"))
    typed = L.column_profiles(values).where("present > 0").groupBy("file_id").agg(F.collect_list(F.struct("column_name", "inferred_type")).alias("types"))

    checked = csv.join(counts, "file_id", "left").join(typed, "file_id", "left")
    order = ("modified_at", "file_id")
    filled = F.col("size_bytes") > 0
    checked = checked.withColumn("names", F.coalesce(unique_names(F.col("header")), F.expr(NO_NAMES)))
    # Empty files make a group of their own, so the file before is never one of them.
    series = Window.partitionBy("dataset", filled).orderBy(*order)
    checked = checked.withColumn("before", F.lag(F.struct("names", "types")).over(series))
    copies = Window.partitionBy("dataset", "digest").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)

    def compared(names: F.Column) -> F.Column:
        return F.when(filled & F.col("before").isNotNull(), F.sort_array(F.array_distinct(names))).otherwise(F.expr(NO_NAMES))

    other_type = lambda now: F.exists("before.types", lambda old: (old.column_name == now.column_name) & (old.inferred_type != now.inferred_type))
    retyped = F.transform(F.filter("types", other_type), lambda c: c.column_name)
    none = F.lit(0).cast("long")
    return checked.select(
        "file_id",
        "dataset",
        F.when(F.col("header").isNotNull(), F.size("header")).otherwise(0).cast("long").alias("header_fields"),
        F.coalesce("records", none).alias("records"),
        F.coalesce("ragged_records", none).alias("ragged_records"),
        compared(F.array_except("names", "before.names")).alias("added_columns"),
        compared(F.array_except("before.names", "names")).alias("missing_columns"),
        compared(F.coalesce(retyped, F.expr(NO_NAMES))).alias("retyped_columns"),
        F.when(filled, F.min("file_id").over(copies)).alias("copy_of"),
    )
