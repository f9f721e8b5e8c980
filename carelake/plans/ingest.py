"""The folder ingest job: parse, type, clean and merge every CSV drop into stored Parquet tables.

For each listed CSV file, in order of arrival (``modified_at``, then ``file_id``):

1. parse it (header, quotes, byte-order mark) and type its columns by the rules of
   :func:`carelake.sources.landing.infer_types`, keeping the certification number as text;
2. clean it with its own statistics, by the rules of :func:`carelake.operators.clean.clean_table`
   (all files are cleaned together, each with its own medians, modes and quartiles);
3. merge it into its dataset's stored table as a distinct union, aligning columns by name and
   widening types (:func:`merge_into_stored`).

Only metadata reaches the driver: one row per file (name, arrival, header, record count) and one
row per file column (inferred type). Each file's rows are parsed, cleaned and merged by Spark
jobs. Because merging is a distinct union that never updates or deletes, re-running the job over
files already stored adds nothing, and a run stopped part-way can simply be started again.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col
from carelake.functions.joins import broadcast_if_small
from carelake.functions.stats import quantiles_of_values
from carelake.operators.impute import UNKNOWN as L_UNKNOWN
from carelake.operators.merge import align, anti_join_rows, anti_join_rows_hashed, new_rows, row_hash
from carelake.operators.outliers import IQR_FACTOR
from carelake.operators.types import common_type
from carelake.session import run_together, shared_dir, work_path
from carelake.sources import landing as L
from carelake.sources.parquet import append_stored, empty_frame, exists, read_stored, replace_stored, stored_below, stored_bytes

HASHED_MERGE_BYTES = 1 << 30
"""Stored size above which new rows are found by row hashes first (see ``anti_join_rows_hashed``)."""

SET_ASIDE = "set_aside"
"""Folder, below an ingest target, of the records that don't fit their header."""


@dataclass(frozen=True)
class FileAudit:
    """What one file contributed: rows parsed, rows after cleaning, rows newly stored."""

    file_id: int
    dataset: str
    rows_read: int
    rows_cleaned: int
    rows_added: int


AUDIT_SCHEMA = T.StructType(
    [
        T.StructField("file_id", T.LongType(), False),
        T.StructField("dataset", T.StringType(), False),
        T.StructField("rows_read", T.LongType(), False),
        T.StructField("rows_cleaned", T.LongType(), False),
        T.StructField("rows_added", T.LongType(), False),
    ]
)


def _counted(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """``df`` with an observed row count, read after the job that consumes it has run."""
    obs = Observation()
    return df.observe(obs, F.count(F.lit(1)).alias(name)), obs


def merge_into_stored(batch: DataFrame, path: str) -> int:
    """Merge ``batch`` into the dataset stored at ``path``; return the number of rows added.

    The stored table is the distinct union of everything merged so far. New rows are appended
    when the stored column types are unchanged (new columns are allowed); when a type widens, a
    new version holding all rows in the widened types replaces the old one after it is written.
    An unreadable stored table raises instead of being treated as empty.
    """
    spark = batch.sparkSession
    history = read_stored(spark, path)
    if not history.columns:
        fresh, obs = _counted(batch.distinct())
        replace_stored(fresh, path)
        return int(obs.get["rows"])
    h, b = align(history, batch)
    stored_types = {f.name: f.dataType for f in history.schema.fields}
    widened = any(stored_types[f.name] != f.dataType for f in h.schema.fields if f.name in stored_types)
    if stored_bytes(spark, path) > HASHED_MERGE_BYTES:
        fresh, obs = _counted(anti_join_rows_hashed(b.distinct(), h, list(h.columns)))
    else:
        fresh, obs = _counted(new_rows(b.distinct(), h))
    if widened:
        replace_stored(h.unionByName(fresh), path)
    else:
        append_stored(fresh, path)
    return int(obs.get["rows"])


@dataclass(frozen=True)
class _FileMeta:
    file_id: int
    dataset: str
    header: list
    rows_read: int


def _file_metadata(listing: list, parsed: DataFrame) -> list[_FileMeta]:
    """Per file of ``listing``, in its order: dataset, header and number of data records."""
    header = F.max(F.when(F.col("record_no") == F.lit(0), F.col("fields"))).alias("header")
    read = parsed.groupBy("file_id").agg(header, F.count_if(F.col("record_no") > F.lit(0)).alias("rows_read"))
    found = {r.file_id: r for r in read.collect()}
    empty = Row(header=None, rows_read=0)
    rows = [(f, found.get(f.file_id, empty)) for f in listing]
    return [_FileMeta(f.file_id, f.dataset, list(r.header or []), int(r.rows_read)) for f, r in rows]


def column_values(data: DataFrame) -> DataFrame:
    """Parsed records as one row per field, in the form that the type inference takes."""
    long = data.select("file_id", F.posexplode("fields").alias("pos", "value"))
    return long.select("file_id", (F.col("pos") + F.lit(1)).cast("int").alias("column_index"), F.lit("").alias("column_name"), "value")


def inferred_types(data: DataFrame) -> dict[tuple[int, int], str]:
    """The type of every column of parsed records, by file id and column number from 1."""
    types = L.infer_types(column_values(data), ()).select("file_id", "column_index", "inferred_type")
    return {(r.file_id, r.column_index): r.inferred_type for r in types.collect()}


def set_aside(data: DataFrame, target: str) -> None:
    """Keep the text of records with more or fewer fields than their header, as ``(file_id, record)``.

    They are ingested with the fields that the header names; this table below ``target`` holds what else they say.
    """
    ragged = data.where(F.col("ragged").isNotNull()).select("file_id", F.col("ragged").alias("record"))
    if not ragged.isEmpty():
        merge_into_stored(ragged, f"{target.rstrip('/')}/{SET_ASIDE}")


NUM, TXT, BOOL = "num", "txt", "bool"
"""How a parsed column is held while cleaning: as a double, as text, or as a boolean's text."""

_VALUE = T.StructType([T.StructField("num", T.DoubleType(), True), T.StructField("txt", T.StringType(), True)])


def _kind(inferred_type: str) -> str:
    if inferred_type in ("bigint", "double"):
        return NUM
    return BOOL if inferred_type == "boolean" else TXT


@dataclass(frozen=True)
class _FilePlan:
    meta: _FileMeta
    order: int
    names: list[str]
    kinds: list[str]
    base: int


def _typed(kind: F.Column, field: F.Column) -> F.Column:
    """One parsed field as ``(num, txt)``: a double for numeric columns, text otherwise."""
    present = F.when(~L.is_missing(field), field)
    num = F.when(kind == F.lit(NUM), present.try_cast("double"))
    txt = F.when(kind == F.lit(TXT), present).when(
        kind == F.lit(BOOL),
        F.when(field == F.lit("True"), F.lit("true")).when(field == F.lit("False"), F.lit("false")),
    )
    return F.struct(num.alias("num"), txt.alias("txt"))


def _long(rows: DataFrame, part: str) -> DataFrame:
    """``(cid, value)`` of every present ``num`` or ``txt`` value; ``cid`` = file base + position."""
    exploded = rows.select("base", F.posexplode("vals").alias("pos", "v"))
    return exploded.select(
        (F.col("base") + F.col("pos")).alias("cid"), F.col(f"v.{part}").alias("value")
    ).where(F.col("value").isNotNull())


def _text_modes(values: DataFrame) -> dict[int, str]:
    """Most frequent text per column id, ties to the smallest by code points (one job)."""
    counts = values.groupBy("cid", "value").agg(F.count(F.lit(1)).alias("c"))
    best = counts.groupBy("cid").agg(
        F.min(F.struct((-F.col("c")).alias("neg"), F.col("value").alias("value"))).alias("m")
    )
    return {r.cid: r.m["value"] for r in best.collect()}


def _per_file(spark: SparkSession, plans: list[_FilePlan], values: dict[str, list], schema: str) -> DataFrame:
    """A small table ``(file_id, ...)`` with one array per file, indexed by column position."""
    rows = [(p.meta.file_id, *[[v[p.base + i] for i in range(len(p.names))] for v in values.values()]) for p in plans]
    return spark.createDataFrame(rows, schema)


def clean_files(spark: SparkSession, data: DataFrame, plans: list[_FilePlan]) -> tuple[DataFrame, dict[int, int]]:
    """Every file cleaned with its own statistics, all files at once; and the number of cleaned rows by file.

    ``data`` holds one row per data record: ``file_id`` and ``fields``, the fields as text.
    Rows are held as ``(file_id, _order, base, vals)`` where ``vals`` is an array of
    ``(num, txt)``. Medians, modes and quartiles are computed per (file, column) for all files in
    shared jobs; the small per-file tables of fill values and fences are broadcast (one row per
    file). De-duplication is per file, and its result is checkpointed.
    """
    total = sum(len(p.names) for p in plans)
    layout = spark.createDataFrame(
        [(p.meta.file_id, p.order, p.kinds, p.base) for p in plans],
        "file_id long, _order int, kinds array<string>, base int",
    )
    # Side tables hold one row per file; their size is known here, so the broadcast is checked.
    side_bytes = 64 * len(plans) + 24 * total
    rows = data.join(broadcast_if_small(layout, side_bytes), "file_id").select(
        "file_id",
        "_order",
        "base",
        F.transform("kinds", lambda k, i: _typed(k, F.try_element_at("fields", i + F.lit(1)))).alias("vals"),
    )

    longest = max(p.meta.rows_read for p in plans)
    medians, modes = run_together(
        spark,
        lambda: quantiles_of_values(_long(rows, "num"), total, [0.5], longest),
        lambda: _text_modes(_long(rows, "txt")),
    )
    fill_num: list = [None] * total
    fill_txt: list = [None] * total
    for p in plans:
        for i, kind in enumerate(p.kinds):
            gid = p.base + i
            if kind == NUM:
                fill_num[gid] = medians[gid][0]
            else:
                fill_txt[gid] = modes.get(gid, L_UNKNOWN if kind == TXT else None)
    fills = _per_file(
        spark, plans, {"n": fill_num, "t": fill_txt}, "file_id long, fn array<double>, ft array<string>"
    )
    filled = rows.join(broadcast_if_small(fills, side_bytes + 64 * total), "file_id").select(
        "file_id",
        "_order",
        "base",
        F.transform(
            "vals",
            lambda v, i: F.struct(
                F.coalesce(v["num"], F.try_element_at("fn", i + F.lit(1))).alias("num"),
                F.coalesce(v["txt"], F.try_element_at("ft", i + F.lit(1))).alias("txt"),
            ),
        ).alias("vals"),
    )
    shared_dir(spark)
    deduped = filled.distinct().checkpoint(eager=True)

    quartiles, counts = run_together(
        spark,
        lambda: quantiles_of_values(_long(deduped, "num"), total, [0.25, 0.75], longest),
        lambda: {r["file_id"]: r["n"] for r in deduped.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).collect()},
    )
    lo: list = [None] * total
    hi: list = [None] * total
    for gid, (q1, q3) in quartiles.items():
        if q1 is not None:
            lo[gid] = q1 - IQR_FACTOR * (q3 - q1)
            hi[gid] = q3 + IQR_FACTOR * (q3 - q1)
    bounds = _per_file(spark, plans, {"lo": lo, "hi": hi}, "file_id long, lo array<double>, hi array<double>")

    def cap(v: F.Column, i: F.Column) -> F.Column:
        low = F.try_element_at("lo", i + F.lit(1))
        high = F.try_element_at("hi", i + F.lit(1))
        num = F.when(v["num"] < low, low).when(v["num"] > high, high).otherwise(v["num"])
        return F.struct(num.alias("num"), v["txt"].alias("txt"))

    capped = deduped.join(broadcast_if_small(bounds, side_bytes), "file_id")
    return capped.select("file_id", "_order", F.transform("vals", cap).alias("vals")), counts


def _column_kinds(plans: list[_FilePlan]) -> dict[str, set]:
    """How the files hold each column, in the order in which they introduce the columns."""
    kinds: dict[str, set] = {}
    for p in plans:
        for n, k in zip(p.names, p.kinds):
            kinds.setdefault(n, set()).add(k)
    return kinds


def _stored_type(kinds: set) -> T.DataType:
    """The type of a column that files hold in these ways."""
    if kinds == {NUM}:
        return T.DoubleType()
    return T.BooleanType() if kinds == {BOOL} else T.StringType()


def _dataset_rows(
    spark: SparkSession, cleaned: CleanedFiles, plans: list[_FilePlan], place: dict[int, int] | None = None
) -> DataFrame:
    """The cleaned rows of one dataset's files as one table, columns aligned by name.

    Columns appear in the order files introduce them. A column numeric in every file is double,
    boolean in every file is boolean, and text otherwise (numbers and booleans then in text form).
    A file without a column gives NULL there. One projection serves all files. ``_order`` is the file's place in
    arrival order, or what ``place`` gives for its id.
    """
    kinds = _column_kinds(plans)
    positions = spark.createDataFrame(
        [(p.meta.file_id, place[p.meta.file_id] if place else p.order, {n: i + 1 for i, n in enumerate(p.names)}) for p in plans],
        "file_id long, _order int, pos map<string,int>",
    )
    width = sum(len(n) + 8 for p in plans for n in p.names)
    mine = cleaned.rows.drop("_order")
    if len(plans) < len(cleaned.plans):
        # Ids in a condition are part of the code that Spark compiles, so a batch of one file does without.
        mine = mine.where(F.col("file_id").isin(*[p.meta.file_id for p in plans]))
    mine = mine.join(
        broadcast_if_small(positions, 64 * len(plans) + width), "file_id"
    )
    out = []
    for n in kinds:
        v = F.try_element_at("vals", F.try_element_at("pos", F.lit(n)))
        if kinds[n] == {NUM}:
            out.append(v["num"].alias(n))
        elif kinds[n] == {BOOL}:
            out.append(F.when(v["txt"] == F.lit("true"), F.lit(True)).when(v["txt"] == F.lit("false"), F.lit(False)).alias(n))
        else:
            out.append(F.coalesce(v["txt"], v["num"].cast("string")).alias(n))
    return mine.select("_order", *out)


def _fresh_rows(spark: SparkSession, rows: DataFrame, path: str) -> tuple[DataFrame, DataFrame | None, bool]:
    """A dataset's cleaned rows that are not stored at ``path`` yet, each once with its lowest ``_order``.

    Also returns the stored rows with the columns and types of both, if there are any, and whether a stored type widens.
    """
    data_cols = [c for c in rows.columns if c != "_order"]
    grouped = rows.groupBy(*[col(c) for c in data_cols]).agg(F.min("_order").alias("_order"))
    history = read_stored(spark, path)
    widened = False
    h = None
    if history.columns:
        h, grouped = align(history, grouped)
        h = h.drop("_order")
        stored = {f.name: f.dataType for f in history.schema.fields}
        widened = any(stored[f.name] != f.dataType for f in h.schema.fields if f.name in stored)
        compare = anti_join_rows_hashed if stored_bytes(spark, path) > HASHED_MERGE_BYTES else anti_join_rows
        grouped = compare(grouped, h, list(h.columns))
    return grouped, h, widened


def _merge_dataset(spark: SparkSession, rows: DataFrame, path: str) -> dict[int, int]:
    """Merge a dataset's cleaned rows into its stored table; rows added per file order.

    A row is credited to the first file (in arrival order) that holds it, unless it is stored
    already. New rows are appended, or, when a stored type widens, written with all stored rows
    as a new version.
    """
    grouped, h, widened = _fresh_rows(spark, rows, path)
    shared_dir(spark)
    fresh = grouped.checkpoint(eager=True)
    added = {r["_order"]: r["n"] for r in fresh.groupBy("_order").agg(F.count(F.lit(1)).alias("n")).collect()}
    out_cols = [c for c in fresh.columns if c != "_order"]
    new = fresh.select(*[col(c) for c in out_cols])
    if h is None:
        replace_stored(new, path)
    elif widened:
        replace_stored(h.select(*[col(c) for c in out_cols]).unionByName(new), path)
    elif added:
        append_stored(new, path)
    return added


@dataclass(frozen=True)
class CleanedFiles:
    """Files parsed, typed and cleaned, each with its own statistics, and ready to be merged.

    ``rows`` are those of :func:`clean_files`, ``records`` the parsed data records, ``counts`` the cleaned rows by file.
    """

    rows: DataFrame
    records: DataFrame
    plans: list[_FilePlan]
    counts: dict[int, int]


def ingest_files(
    spark: SparkSession,
    files: DataFrame,
    target: str,
    prefix: str = L.DATASET_PREFIX,
    string_columns: tuple[str, ...] = (L.CCN_HEADER,),
    overrides: dict[str, str] | None = None,
) -> list[FileAudit]:
    """Ingest every listed CSV file of a landing zone into stored tables below ``target``.

    The dataset ``datasets/x_parquet`` is stored at ``<target>/datasets/x_parquet``; ``overrides`` names
    other datasets for some lower-cased file names. Every file is
    cleaned with its own statistics; all files are cleaned together in a fixed number of jobs,
    and each dataset is merged once. The result equals merging the files one at a time in arrival
    order: merging is a distinct union, and a row counts as added by the first file holding it.
    Returns one audit entry per file in arrival order.
    """
    cleaned = cleaned_files(spark, files, prefix, string_columns, overrides)
    return merge_files(spark, cleaned, target) if cleaned else []


def cleaned_files(
    spark: SparkSession,
    files: DataFrame,
    prefix: str = L.DATASET_PREFIX,
    string_columns: tuple[str, ...] = (L.CCN_HEADER,),
    overrides: dict[str, str] | None = None,
) -> CleanedFiles | None:
    """Parse, type and clean every listed CSV file in a fixed number of jobs; ``None`` if no file is listed."""
    listed = files.where(L.is_listed(F.col("file_name"), F.col("size_bytes")))
    dataset = L.dataset_name(F.col("file_name"), prefix, overrides).alias("dataset")
    listing = listed.select("file_id", "modified_at", dataset).orderBy("modified_at", "file_id").collect()
    if not listing:
        return None
    if len(listing) > 1:
        # Many files often lie in few partitions; spread out, all tasks take part in this and the later steps.
        listed = listed.repartition(min(len(listing), 4 * spark.sparkContext.defaultParallelism), "file_id")
    # Parsed once; every later step reads the records from the shared folder.
    shared_dir(spark)
    parsed = L.parsed_records(listed).checkpoint()
    data = parsed.where(F.col("record_no") > F.lit(0))
    metas, inferred = run_together(spark, lambda: _file_metadata(listing, parsed), lambda: inferred_types(data))
    return clean_rows(spark, data, metas, inferred, string_columns)


def clean_rows(
    spark: SparkSession,
    data: DataFrame,
    metas: list[_FileMeta],
    inferred: dict[tuple[int, int], str],
    string_columns: tuple[str, ...] = (L.CCN_HEADER,),
) -> CleanedFiles:
    """Clean parsed files: ``data`` is ``(file_id, fields, ragged)``, ``metas`` in arrival order."""
    plans, base = [], 0
    for order, meta in enumerate(metas):
        names = L.deduplicated_names(meta.header)
        types = [
            "string" if meta.header[i] in string_columns else inferred.get((meta.file_id, i + 1), "double")
            for i in range(len(names))
        ]
        plans.append(_FilePlan(meta, order, names, [_kind(t) for t in types], base))
        base += len(names)

    cleaned, counts = clean_files(spark, data, plans)
    return CleanedFiles(cleaned, data, plans, counts)


def merge_files(spark: SparkSession, cleaned: CleanedFiles, target: str) -> list[FileAudit]:
    """Merge cleaned files into the stored tables below ``target``; one audit entry per file in arrival order."""
    merges = [
        lambda ds=ds, plans=plans: _merge_dataset(spark, _dataset_rows(spark, cleaned, plans), f"{target.rstrip('/')}/{ds}")
        for ds, plans in plans_by_dataset(cleaned).items()
    ]
    _, *merged = run_together(spark, lambda: set_aside(cleaned.records, target), *merges)
    added = {order: n for counts in merged for order, n in counts.items()}
    return [
        FileAudit(p.meta.file_id, p.meta.dataset, p.meta.rows_read, cleaned.counts.get(p.meta.file_id, 0), added.get(p.order, 0))
        for p in cleaned.plans
    ]


def plans_by_dataset(cleaned: CleanedFiles) -> dict[str, list[_FilePlan]]:
    """The files of every dataset in arrival order, datasets in the order of their first file."""
    datasets: dict[str, list[_FilePlan]] = {}
    for p in cleaned.plans:
        datasets.setdefault(p.meta.dataset, []).append(p)
    return datasets


def dataset_table(spark: SparkSession, cleaned: CleanedFiles, dataset: str, wanted: Callable[[int], bool]) -> DataFrame:
    """The table that a first ingest of the ``wanted`` files, chosen by id, would store for ``dataset``."""
    plans = [p for p in plans_by_dataset(cleaned).get(dataset, []) if wanted(p.meta.file_id)]
    return _dataset_rows(spark, cleaned, plans).drop("_order").distinct() if plans else empty_frame(spark)


def _stretches(steps: list[list[_FilePlan]], stored: dict[str, T.DataType]) -> list[list[list[_FilePlan]]]:
    """``steps`` cut before each one that widens a column which the steps before it have stored."""
    stretches: list[list[list[_FilePlan]]] = []
    for step in steps:
        types = {n: _stored_type(kinds) for n, kinds in _column_kinds(step).items()}
        merged = stored | {n: common_type(stored[n], t) if n in stored else t for n, t in types.items()}
        if not stretches or any(merged[n] != t for n, t in stored.items()):
            stretches.append([])
        stretches[-1].append(step)
        stored = merged
    return stretches


def merge_in_steps(
    spark: SparkSession, cleaned: CleanedFiles, steps: dict[str, list[_FilePlan]], path: str, after_step: Callable[[str], None]
) -> None:
    """Merge one dataset's files into its table step by step; ``after_step`` gets each step's name once it is stored.

    The table passes through the same states as if each step's files were merged alone. What every step adds is
    found together, though: the stored rows are compared again only after a step that widens a type.
    """
    names = iter(steps)
    for stretch in _stretches(list(steps.values()), {f.name: f.dataType for f in read_stored(spark, path).schema.fields}):
        known = read_stored(spark, path).columns
        place = {p.meta.file_id: k for k, step in enumerate(stretch) for p in step}
        rows = _dataset_rows(spark, cleaned, [p for step in stretch for p in step], place)
        fresh, history, widened = _fresh_rows(spark, rows, path)
        schema = T.StructType([f for f in fresh.schema.fields if f.name != "_order"])
        # One folder per step, so that each step reads no rows but its own; a large step is written by several tasks.
        stage = work_path(spark, "steps")
        fresh.repartitionByRange("_order", row_hash(schema.names)).write.partitionBy("_order").parquet(stage)
        for k, step in enumerate(stretch):
            columns = known + [n for n in _column_kinds(step) if n not in known]
            own = f"{stage}/_order={k}"
            added = exists(spark, own)
            new = spark.read.schema(schema).parquet(own) if added else spark.createDataFrame([], schema)
            new = new.select(*[col(c) for c in columns])
            if k == 0 and history is None:
                replace_stored(new, path)
            elif k == 0 and widened:
                replace_stored(history.select(*[col(c) for c in columns]).unionByName(new), path)
            elif added or len(columns) > len(known):
                append_stored(new, path)
            known = columns
            after_step(next(names))


def ingest_csv_folder(
    spark: SparkSession,
    folder: str,
    target: str,
    prefix: str = L.DATASET_PREFIX,
    string_columns: tuple[str, ...] = (L.CCN_HEADER,),
    multi_line: bool = True,
    overrides: dict[str, str] | None = None,
) -> list[FileAudit]:
    """Ingest the CSV files below ``folder`` with Spark's CSV reader, for files of any size.

    Unlike :func:`ingest_files`, no file is held in one row: the listing reads no content, only
    each file's header record is read on the driver, and the data records are parsed by Spark's
    CSV reader (quotes, doubled quotes, quoted line breaks with ``multi_line``; set it to False to
    split large files across tasks when no field holds a line break). Cleaning and merging are the
    same as for :func:`ingest_files`.
    """
    from carelake.sources.csv_files import list_csv_files

    files = list_csv_files(spark, folder).orderBy("modified_at", "file_id").collect()
    return ingest_csv_paths(spark, files, target, prefix, string_columns, multi_line, overrides)


def ingest_csv_paths(
    spark: SparkSession,
    files: list,
    target: str,
    prefix: str = L.DATASET_PREFIX,
    string_columns: tuple[str, ...] = (L.CCN_HEADER,),
    multi_line: bool = True,
    overrides: dict[str, str] | None = None,
) -> list[FileAudit]:
    """Ingest listed CSV files (rows with ``file_id, path, file_name, modified_at``) in place."""
    from carelake.sources.csv_files import csv_data_rows, read_header

    files = sorted(files, key=lambda f: (f.modified_at, f.file_id))
    if not files:
        return []
    headers = {f.file_id: read_header(spark, f.path) for f in files}
    shared_dir(spark)
    data = csv_data_rows(spark, [(f.file_id, f.path, headers[f.file_id]) for f in files], multi_line).checkpoint()
    counts = {r["file_id"]: r["n"] for r in data.groupBy("file_id").agg(F.count(F.lit(1)).alias("n")).collect()}
    names = {f.file_id: f.file_name.lower() for f in files}
    datasets = {i: prefix + (overrides or {}).get(name, name.replace(".csv", "_parquet")) for i, name in names.items()}
    metas = [
        _FileMeta(f.file_id, datasets[f.file_id], headers[f.file_id], counts.get(f.file_id, 0))
        for f in files
    ]
    return merge_files(spark, clean_rows(spark, data, metas, inferred_types(data), string_columns), target)


def audit_frame(spark: SparkSession, audits: list[FileAudit]) -> DataFrame:
    """The per-file audit as a table."""
    return spark.createDataFrame(
        [(a.file_id, a.dataset, a.rows_read, a.rows_cleaned, a.rows_added) for a in audits], AUDIT_SCHEMA
    )


def stored_datasets(audits: list[FileAudit]) -> list[str]:
    """Datasets touched by a run, in first-touch order."""
    seen: list[str] = []
    for a in audits:
        if a.dataset not in seen:
            seen.append(a.dataset)
    return seen


def dataset_summary(spark: SparkSession, audits: list[FileAudit], target: str) -> DataFrame:
    """Per dataset: files merged, data records read and rows in the stored table now."""
    rows = []
    for ds in stored_datasets(audits):
        mine = [a for a in audits if a.dataset == ds]
        stored = read_stored(spark, f"{target.rstrip('/')}/{ds}").count()
        rows.append((ds, len(mine), sum(a.rows_read for a in mine), stored))
    return spark.createDataFrame(rows, "dataset string, files bigint, rows_read bigint, rows_stored bigint")


def stored_dataset_counts(spark: SparkSession, target: str, prefix: str = L.DATASET_PREFIX) -> DataFrame:
    """``(dataset, rows_stored)`` for every dataset stored below ``target``."""
    found = stored_below(spark, f"{target.rstrip('/')}/{prefix.rstrip('/')}")
    rows = [(f"{prefix}{name}", read_stored(spark, path).count()) for name, path in found.items()]
    return spark.createDataFrame(rows, "dataset string, rows_stored bigint")
