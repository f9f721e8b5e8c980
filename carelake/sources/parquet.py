"""Stored datasets as Snappy Parquet folders that survive failed and self-reading rewrites.

Layout of a stored dataset at ``path``::

    path/version=000001/part-*.snappy.parquet, _SUCCESS
    path/version=000002/...

A version becomes visible only once Spark's job commit has written its ``_SUCCESS`` marker, and
readers take the highest committed version. Replacing a dataset therefore writes a complete new
version next to the old one, so a rewrite computed from the stored rows never reads and deletes
the same files, and a failed rewrite leaves the previous version in place. Appending rows with
unchanged (or only added) columns writes more part files into the current version; readers
merge the schemas of those files by column name.

A dataset that is no longer wanted gets a last version that holds only the marker ``_WITHDRAWN``: it reads as never
stored, while readers of the version before keep their files.

A plain Parquet folder without versions is read as it is, so tables written by other tools load
as history too. File-system access goes through Hadoop's FileSystem API, so any Hadoop-compatible
store (HDFS, S3A, ABFS, local) works.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

_VERSION = re.compile(r"^version=(\d+)$")
COMPRESSION = "snappy"
WITHDRAWN = "_WITHDRAWN"


def hadoop_fs(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as it takes it."""
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    return jpath.getFileSystem(conf), jpath


def _versions(spark: SparkSession, path: str) -> list[tuple[int, str, bool]]:
    """``(number, path, committed)`` of every version folder, oldest first."""
    fs, jpath = hadoop_fs(spark, path)
    if not fs.exists(jpath):
        return []
    out = []
    for status in fs.listStatus(jpath):
        if not status.isDirectory():
            continue
        name = status.getPath().getName()
        m = _VERSION.match(name)
        if m:
            child = status.getPath()
            committed = fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(child, "_SUCCESS"))
            out.append((int(m.group(1)), child.toString(), committed))
    return sorted(out)


def _plain_entries(spark: SparkSession, path: str) -> list[str]:
    """Data files and folders at ``path`` that belong to no version."""
    fs, jpath = hadoop_fs(spark, path)
    found = [status.getPath() for status in fs.listStatus(jpath)]
    return sorted(p.toString() for p in found if p.getName()[0] not in "_." and not _VERSION.match(p.getName()))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether anything is stored at ``path``."""
    fs, jpath = hadoop_fs(spark, path)
    return bool(fs.exists(jpath))


def stored_below(spark: SparkSession, folder: str) -> dict[str, str]:
    """Name and path of every dataset stored directly below ``folder``, by name; none if it is missing.

    Withdrawn datasets are left out.
    """
    fs, jpath = hadoop_fs(spark, folder)
    if not fs.exists(jpath):
        return {}
    paths = [status.getPath() for status in fs.listStatus(jpath) if status.isDirectory()]
    found = {p.getName(): p.toString() for p in sorted(paths, key=lambda p: p.getName())}
    return {name: path for name, path in found.items() if not is_withdrawn(spark, path)}


def current_version(spark: SparkSession, path: str) -> str | None:
    """Path of the highest committed version, or ``None`` for an unversioned or missing folder."""
    committed = [p for _, p, ok in _versions(spark, path) if ok]
    return committed[-1] if committed else None


def is_withdrawn(spark: SparkSession, path: str) -> bool:
    """Whether the dataset at ``path`` was withdrawn and not stored again since."""
    target = current_version(spark, path)
    return target is not None and exists(spark, f"{target}/{WITHDRAWN}")


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Bytes of the current version at ``path`` (0 when nothing is stored), from file metadata."""
    if not exists(spark, path):
        return 0
    target = current_version(spark, path) or path
    fs, jpath = hadoop_fs(spark, target)
    return int(fs.getContentSummary(jpath).getLength())


def empty_frame(spark: SparkSession) -> DataFrame:
    """A table with no rows and no columns: the history of a dataset never stored."""
    return spark.createDataFrame([], T.StructType([]))


def read_stored(spark: SparkSession, path: str) -> DataFrame:
    """The stored rows at ``path``; an empty table when nothing was ever stored there.

    A missing path counts as "no history", and so does a folder that holds nothing but versions whose
    write never finished. A folder that exists but cannot be read (corrupt or foreign files, denied
    access) raises, so a later write can never overwrite data it failed to read.
    """
    if not exists(spark, path) or is_withdrawn(spark, path):
        return empty_frame(spark)
    versions = _versions(spark, path)
    target = current_version(spark, path)
    if target is None and versions:
        # Only a first write that was cut short leaves versions without a committed one. What else lies
        # here is the plain table that this write was to take over.
        plain = _plain_entries(spark, path)
        return spark.read.option("basePath", path).option("mergeSchema", "true").parquet(*plain) if plain else empty_frame(spark)
    return spark.read.option("mergeSchema", "true").parquet(target or path)


def _next_version(spark: SparkSession, path: str) -> str:
    versions = _versions(spark, path)
    number = (versions[-1][0] + 1) if versions else 1
    return f"{path.rstrip('/')}/version={number:06d}"


def replace_stored(df: DataFrame, path: str) -> str:
    """Store ``df`` as a new complete version at ``path`` and return the version's path.

    Safe when ``df`` is computed from the rows stored at ``path``: the old version is neither
    overwritten nor deleted, and it stays current until the new one is committed.
    """
    target = _next_version(df.sparkSession, path)
    df.write.mode("errorifexists").option("compression", COMPRESSION).parquet(target)
    return target


def withdraw_stored(spark: SparkSession, path: str) -> None:
    """Make the dataset at ``path`` read as never stored. Its data files stay for readers that began before."""
    target = _next_version(spark, path)
    for marker in (WITHDRAWN, "_SUCCESS"):
        fs, file = hadoop_fs(spark, f"{target}/{marker}")
        fs.create(file, False).close()


def append_stored(df: DataFrame, path: str) -> str:
    """Append rows to the current version at ``path`` (creating the first version if needed).

    The rows must have the stored column types; new columns are allowed and read back as NULL
    for older rows. Use :func:`replace_stored` when types change.
    """
    spark = df.sparkSession
    target = current_version(spark, path)
    if target is None or is_withdrawn(spark, path):
        history = read_stored(spark, path)
        # A plain Parquet table from elsewhere becomes the first version, its own files untouched.
        return replace_stored(history.unionByName(df, allowMissingColumns=True) if history.columns else df, path)
    df.write.mode("append").option("compression", COMPRESSION).parquet(target)
    return target
