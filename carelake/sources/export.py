"""Result export: save a metric result as CSV files with a header line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import col


def export_csv(df: DataFrame, path: str, mode: str = "errorifexists") -> None:
    """Write ``df`` as CSV with a header at ``path`` (a folder of part files).

    NULL is written as an empty field. The default mode refuses to overwrite an existing result.
    """
    df.write.mode(mode).option("header", True).option("emptyValue", "").csv(path)


def read_exported_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read an exported CSV folder as text and cast each column back to ``schema``.

    Empty fields come back as NULL.
    """
    text_schema = T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])
    raw = spark.read.option("header", True).schema(text_schema).csv(path)
    return raw.select(
        *[
            F.when(col(f.name) != F.lit(""), col(f.name)).cast(f.dataType).alias(f.name)
            for f in schema.fields
        ]
    )
