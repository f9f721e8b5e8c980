"""Takes a faulty drop back out of the stored tables, as if it had never arrived."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.functions.expressions import col
from carelake.operators.merge import union_by_name
from carelake.plans.ingest import SET_ASIDE, CleanedFiles, cleaned_files, dataset_table
from carelake.sources import landing as L
from carelake.sources.parquet import empty_frame, exists, read_stored, replace_stored, withdraw_stored


def _types(table: DataFrame) -> dict:
    return {f.name: f.dataType for f in table.schema.fields}


_STORED, _KEPT, _LEAVING = 1, 2, 4


def _without(spark: SparkSession, path: str, kept: DataFrame, withdrawn: DataFrame) -> DataFrame | None:
    """What the table at ``path`` should hold from now on; ``None`` if it holds just that already."""
    before = read_stored(spark, path)
    if not before.columns:
        return None
    # All three are compared in one pass: every distinct row with the tables that hold it.
    rows = before.withColumn("_held", F.lit(_STORED))
    for table, mark in ((kept, _KEPT), (withdrawn, _LEAVING)):
        if table.columns:
            rows = union_by_name(rows, table.withColumn("_held", F.lit(mark)))
    held = rows.groupBy(*[col(c) for c in rows.columns if c != "_held"]).agg(F.bit_or("_held").alias("_held"))
    found = {r["_held"] for r in held.select("_held").distinct().collect()}
    if any(marks & _KEPT and not marks & _STORED for marks in found):
        raise ValueError(f"{path} lacks rows of the given files; name only files that were ingested")
    if _STORED in found:
        raise ValueError(f"{path} holds rows that none of the given files delivered; they would be lost")
    return None if _types(before) == _types(kept) and _STORED | _LEAVING not in found else kept


def withdraw_folder(
    spark: SparkSession,
    files: DataFrame,
    folder: str,
    target: str,
    prefix: str = L.DATASET_PREFIX,
    string_columns: tuple[str, ...] = (L.CCN_HEADER,),
    overrides: dict[str, str] | None = None,
    cleaned: CleanedFiles | None = None,
) -> None:
    """Withdraw the files of one landing folder from the tables that ``files`` were ingested into.

    Afterwards the tables below ``target`` equal those of an ingest of all other files: rows that another folder delivered
    too stay; columns and wider types that only this folder brought are gone; and a dataset that nothing else
    delivered reads as never stored. ``cleaned`` are the same files as :func:`cleaned_files` gives them, if the caller has
    them from the ingest; else they are cleaned here. The other arguments are those of the ingest.

    Only datasets that the folder has files of are touched. They are built anew from the cleaned files, once without
    the folder and once from it alone. Every stored row must come from one of the two, else an error is raised before
    anything changes. Then each table gets its new version in one step, so a reader sees the old or the new
    table at any moment, and a withdrawal that was stopped can be started again. A folder that was never ingested
    changes nothing.
    """
    dataset = L.dataset_name(F.col("file_name"), prefix, overrides)
    mine = F.col("folder").eqNullSafe(F.lit(folder))
    withdrawn = files.where(mine & L.is_listed(F.col("file_name"), F.col("size_bytes")))
    datasets = [r.dataset for r in withdrawn.select(dataset.alias("dataset")).distinct().orderBy("dataset").collect()]
    if not datasets:
        return
    if cleaned is None:
        cleaned = cleaned_files(spark, files.where(dataset.isin(datasets)), prefix, string_columns, overrides)
    leaving = {r.file_id for r in withdrawn.select("file_id").collect()}

    target = target.rstrip("/")
    new = {}
    for name in datasets:
        kept = _without(
            spark,
            f"{target}/{name}",
            dataset_table(spark, cleaned, name, lambda file_id: file_id not in leaving),
            dataset_table(spark, cleaned, name, lambda file_id: file_id in leaving),
        )
        if kept is not None:
            new[f"{target}/{name}"] = kept
    aside = f"{target}/{SET_ASIDE}"
    if exists(spark, aside):
        records = read_stored(spark, aside)
        if records.columns:
            left = records.join(withdrawn.select("file_id"), "file_id", "left_anti")
            if left.count() < records.count():
                new[aside] = empty_frame(spark) if left.isEmpty() else left
    for path, table in new.items():
        if table.columns:
            replace_stored(table, path)
        else:
            withdraw_stored(spark, path)
