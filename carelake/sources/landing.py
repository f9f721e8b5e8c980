"""Landing drops: listing CSV files, parsing them into fields, inferring column types.

A landing zone is a table of files with the columns ``file_id``, ``folder``, ``file_name``,
``size_bytes``, ``modified_at`` and ``content`` (the whole file as UTF-8 text). It can come from
an existing table of received files, or from a folder on any Hadoop-compatible file system via
:func:`read_landing_folder` (Spark's ``binaryFile`` source).

Parsing runs entirely in Spark SQL expressions: records are split at line ends outside quotes,
fields at commas outside quotes, and quoted fields are unquoted (a doubled quote reads as one).
Every file is parsed by the task that holds its row, so files parse in parallel with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

DATASET_PREFIX = "datasets/"
CCN_HEADER = "CMS Certification Number (CCN)"

NULL_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)
"""Field texts read as missing values (the default null markers of common CSV readers)."""

# A quote opens a quoted section only at the start of a field; anywhere else it is text. Inside, a
# doubled quote stands for one, and commas and line ends are text; a section never closed runs to the
# end. Possessive quantifiers keep the Java regex engine from backtracking on long fields.
_QUOTED = '"(?:[^"]++|"")*+(?:"|\\z)'
_REST = "(?:[^,\r\n]++|\r(?!\n))*+"
# One record: fields up to LF or CRLF, from the start of a line that is not blank.
_RECORD = f"(?<![^\n])(?!\r?\n|\\z)(?:{_QUOTED})?+{_REST}(?:,(?:{_QUOTED})?+{_REST})*+"
# One field: at the start of a record or after a comma.
_FIELD = f"(?<=^|,)(?:{_QUOTED})?+[^,]*+"

INTEGER_PATTERN = "^[+-]?[0-9]+\\z"
DECIMAL_PATTERN = "^[+-]?(?:[0-9]+\\.?[0-9]*|\\.[0-9]+)(?:[eE][+-]?[0-9]+)?\\z|^[+-]?(?i:inf|infinity)\\z"
BOOLEAN_VALUES = ("True", "False")


def read_landing_folder(spark: SparkSession, path: str, recursive: bool = True) -> DataFrame:
    """A landing zone from a folder: one row per file below ``path``, content decoded as UTF-8.

    ``file_id`` is a stable hash of the full path; ``folder`` is the parent folder's path.
    """
    raw = (
        spark.read.format("binaryFile")
        .option("recursiveFileLookup", str(recursive).lower())
        .load(path)
    )
    return raw.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", "^(.*)/[^/]*$", 1).alias("folder"),
        F.regexp_extract("path", "([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").alias("modified_at"),
        F.decode(F.col("content"), "UTF-8").alias("content"),
    )


def is_listed(file_name: F.Column, size_bytes: F.Column) -> F.Column:
    """A CSV file worth reading: name ends in ``.csv`` in any letter case and it is not empty."""
    return F.lower(file_name).endswith(F.lit(".csv")) & (size_bytes > F.lit(0))


def source_manifest(files: DataFrame) -> DataFrame:
    """The CSV files of a landing zone with their size; notes and empty files are left out."""
    return files.where(is_listed(F.col("file_name"), F.col("size_bytes"))).select(
        "file_id", "folder", "file_name", "size_bytes"
    )


def dataset_name(
    file_name: F.Column, prefix: str = DATASET_PREFIX, overrides: dict[str, str] | None = None
) -> F.Column:
    """Stored dataset of a file: the prefix, then the lower-cased name with each ``.csv`` as ``_parquet``.

    ``overrides`` maps lower-cased file names to dataset names that replace the rule.
    """
    lowered = F.lower(file_name)
    name = F.replace(lowered, F.lit(".csv"), F.lit("_parquet"))
    if overrides:
        pairs = [F.lit(x) for kv in sorted(overrides.items()) for x in kv]
        name = F.coalesce(F.try_element_at(F.create_map(*pairs), lowered), name)
    return F.concat(F.lit(prefix), name)


def dataset_names(
    files: DataFrame, prefix: str = DATASET_PREFIX, overrides: dict[str, str] | None = None
) -> DataFrame:
    """``(file_id, file_name, dataset)`` for every listed CSV file."""
    listed = files.where(is_listed(F.col("file_name"), F.col("size_bytes")))
    return listed.select(
        "file_id", "file_name", dataset_name(F.col("file_name"), prefix, overrides).alias("dataset")
    )


def _unquote(f: F.Column) -> F.Column:
    quoted = f.startswith(F.lit('"')) & f.endswith(F.lit('"')) & (F.length(f) >= F.lit(2))
    inner = f.substr(F.lit(2), F.length(f) - F.lit(2))
    return F.when(quoted, F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(f)


def split_fields(record: F.Column) -> F.Column:
    """The fields of one CSV record, unquoted; an empty field is the empty string."""
    return F.transform(F.regexp_extract_all(record, F.lit(_FIELD), 0), _unquote)


def file_records(files: DataFrame) -> DataFrame:
    """``(file_id, records)``: each listed file's records as an array of text, header first.

    A leading byte-order mark is dropped; records end at LF or CRLF outside quotes; blank lines
    are skipped. One row per file, so later steps need no join to find a file's header.
    """
    listed = files.where(is_listed(F.col("file_name"), F.col("size_bytes")))
    return listed.select("file_id", records_of(F.col("content")).alias("records"))


def records_of(content: F.Column) -> F.Column:
    """The records of one file's text as an array, without a leading byte-order mark."""
    text = F.regexp_replace(content, "^\\x{FEFF}", "")
    return F.regexp_extract_all(text, F.lit(_RECORD), 0)


def numbered_records(parsed: DataFrame, *columns: str) -> DataFrame:
    """One row ``(columns..., record_no, record)`` per entry of ``records``; the header is record 0.

    The outer form keeps Spark from checking for empty files first, which would parse every text several times.
    """
    rows = parsed.select(*columns, F.posexplode_outer("records").alias("record_no", "record"))
    return rows.where(F.col("record_no").isNotNull())


def csv_records(files: DataFrame) -> DataFrame:
    """``(file_id, record_no, fields)``: record 0 is the header, data records count from 1."""
    return file_records(files).select("file_id", F.posexplode("records").alias("record_no", "record")).select(
        "file_id", F.col("record_no").cast("long").alias("record_no"), split_fields(F.col("record")).alias("fields")
    )


def parsed_records(files: DataFrame) -> DataFrame:
    """``(file_id, record_no, fields, ragged)``: the records of ``csv_records``, the broken ones with their text.

    ``ragged`` is a record's unchanged text if it has more or fewer fields than its file's header, else NULL.
    """
    # The header is read before the records are dealt out; else every row would carry its whole file along.
    parsed = file_records(files).withColumn("header", split_fields(F.get("records", F.lit(0))))
    rows = numbered_records(parsed, "file_id", "header")
    rows = rows.withColumn("fields", split_fields(F.col("record")))
    ragged = F.when(F.size("fields") != F.size("header"), F.col("record"))
    return rows.select("file_id", F.col("record_no").cast("long").alias("record_no"), "fields", ragged.alias("ragged"))


def record_cells(parsed: DataFrame) -> DataFrame:
    """``(file_id, column_index, column_name, value)`` of the data records of ``parsed_records``.

    A column without a name in the header is left out; a short record has NULLs at its end.
    """
    headers = parsed.where("record_no = 0").select(F.col("file_id").alias("id"), F.col("fields").alias("header"))
    rows = parsed.where("record_no > 0").join(headers, F.col("file_id") == F.col("id"))
    cells = rows.select("file_id", F.posexplode(F.arrays_zip(F.col("header").alias("column_name"), F.col("fields").alias("value"))).alias("pos", "cell"))
    return cells.select("file_id", (F.col("pos") + F.lit(1)).alias("column_index"), "cell.*").where("column_name is not null")


def csv_headers(records: DataFrame) -> DataFrame:
    """``(file_id, header)``: the header fields of each file, unchanged."""
    return records.where(F.col("record_no") == F.lit(0)).select("file_id", F.col("fields").alias("header"))


def csv_fields(files: DataFrame) -> DataFrame:
    """One row per data field: ``file_id, record_no, column_index, column_name, value``.

    ``column_name`` is the header text at that position (repeats allowed); values stay text and
    null tokens are not yet replaced. Header-only files give no rows. Each file's header is taken
    from the same row as its records, so parsing is one narrow pass with no shuffle.
    """
    per_file = file_records(files).where(F.size("records") > F.lit(0)).select(
        "file_id",
        split_fields(F.element_at("records", 1)).alias("header"),
        F.slice("records", 2, F.greatest(F.size("records") - F.lit(1), F.lit(0))).alias("data"),
    )
    records = per_file.select("file_id", "header", F.posexplode("data").alias("pos", "record")).select(
        "file_id", "header", (F.col("pos") + F.lit(1)).cast("long").alias("record_no"), split_fields(F.col("record")).alias("fields")
    )
    return records.select(
        "file_id", "record_no", F.posexplode("fields").alias("pos", "value"), "header"
    ).select(
        "file_id",
        "record_no",
        (F.col("pos") + F.lit(1)).cast("int").alias("column_index"),
        F.try_element_at("header", F.col("pos") + F.lit(1)).alias("column_name"),
        "value",
    )


def deduplicated_names(names: list[str]) -> list[str]:
    """Header names with repeats renamed by position: the second ``State`` becomes ``State.1``.

    Names that differ only in case count as repeats, and a new name never takes one that the header has.
    """
    header = {n.lower() for n in names}
    taken: set[str] = set()
    out = []
    for n in names:
        name, k = n, 0
        while name.lower() in taken or (k and name.lower() in header):
            k += 1
            name = f"{n}.{k}"
        taken.add(name.lower())
        out.append(name)
    return out


def is_missing(value: F.Column) -> F.Column:
    """Whether a CSV field is a missing value (empty or a null token)."""
    return value.isNull() | value.isin(*NULL_TOKENS)


def infer_types(fields: DataFrame, string_columns: tuple[str, ...] = (CCN_HEADER,)) -> DataFrame:
    """Type of each file's column: ``(file_id, column_index, column_name, inferred_type, missing)``.

    Over the present values of the column: ``string`` for a header in ``string_columns``; else
    ``bigint`` if all are signed digit strings that fit 64 bits; else ``double`` if all are decimal
    numbers; else ``boolean`` if all are True or False; else ``string``. A column without present
    values is ``double``. All files are typed by one aggregate.
    """
    return column_profiles(fields, string_columns).drop("present")


def column_profiles(fields: DataFrame, string_columns: tuple[str, ...] = (CCN_HEADER,)) -> DataFrame:
    """:func:`infer_types` with the number of ``present`` values."""
    v = F.col("value")
    present = ~is_missing(v)
    pv = F.when(present, v)
    # The name depends on (file, position) only; grouping on it keeps a hash aggregate.
    agg = fields.groupBy("file_id", "column_index", "column_name").agg(
        F.count(pv).alias("_present"),
        F.count_if(~present).alias("missing"),
        F.bool_and(F.when(present, pv.rlike(INTEGER_PATTERN) & pv.try_cast("bigint").isNotNull())).alias("_int"),
        F.bool_and(F.when(present, pv.rlike(DECIMAL_PATTERN))).alias("_dec"),
        F.bool_and(F.when(present, pv.isin(*BOOLEAN_VALUES))).alias("_bool"),
    )
    inferred = (
        F.when(F.col("column_name").isin(*string_columns), F.lit("string"))
        .when(F.col("_present") == F.lit(0), F.lit("double"))
        .when(F.col("_int"), F.lit("bigint"))
        .when(F.col("_dec"), F.lit("double"))
        .when(F.col("_bool"), F.lit("boolean"))
        .otherwise(F.lit("string"))
    )
    # A repeated header is renamed by its position among the same names of its file.
    same = Window.partitionBy("file_id", "column_name").orderBy("column_index")
    nth = F.row_number().over(same) - F.lit(1)
    renamed = F.when(nth == F.lit(0), F.col("column_name")).otherwise(
        F.concat(F.col("column_name"), F.lit("."), nth.cast("string"))
    )
    return agg.select(
        "file_id", "column_index", renamed.alias("column_name"), inferred.alias("inferred_type"), "missing", F.col("_present").alias("present")
    )


def typed_value(value: F.Column, inferred_type: str) -> F.Column:
    """A CSV field converted to its column's inferred type; missing values become NULL."""
    v = F.when(~is_missing(value), value)
    if inferred_type == "boolean":
        return F.when(v == F.lit("True"), F.lit(True)).when(v == F.lit("False"), F.lit(False))
    if inferred_type == "string":
        return v
    return v.cast(inferred_type)


def column_types(files: DataFrame, string_columns: tuple[str, ...] = (CCN_HEADER,)) -> DataFrame:
    """:func:`infer_types` for every column of every listed file, also where a file has a header only.

    A column without any field is typed like one without present values, with 0 missing.
    """
    header = F.posexplode(split_fields(F.element_at("records", 1))).alias("pos", "header_name")
    headers = file_records(files).where(F.size("records") > F.lit(0)).select("file_id", header)
    headers = headers.select("file_id", (F.col("pos") + F.lit(1)).cast("int").alias("column_index"), "header_name")
    typed = infer_types(csv_fields(files), string_columns)
    empty = F.when(F.col("header_name").isin(*string_columns), F.lit("string")).otherwise(F.lit("double"))
    filled = {
        "column_name": F.coalesce("column_name", "header_name"),
        "inferred_type": F.coalesce("inferred_type", empty),
        "missing": F.coalesce("missing", F.lit(0)),
    }
    return typed.join(headers, ["file_id", "column_index"], "full").withColumns(filled).select(*typed.columns)
