"""Risk alerts: facility rows that break the staffing minimum or the bed limit, as they arrive.

A stateless stream: each arriving facility row yields zero, one or two alerts

* ``low_staffing`` with value = nurse hours, when hours are below the benchmark (4.1);
* ``over_capacity`` with value = residents / beds, when beds are positive and the ratio is above 1.

Alerts go to a Parquet file sink, which records the files of each committed batch in its own log,
so readers of the alert folder see every alert exactly once even across failures and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carelake.plans.metrics import MIN_STAFFING_HOURS


def alerts(rows: DataFrame, benchmark: float = MIN_STAFFING_HOURS, max_utilization: float = 1.0) -> DataFrame:
    """``(ccn, rule, value)`` for every rule a facility row breaks; NULL measures raise nothing."""
    hours = F.col("nurse_hours").cast("double")
    beds = F.col("certified_beds").cast("double")
    ratio = F.when(beds > F.lit(0.0), F.col("residents_per_day").cast("double") / beds)
    low = F.when(hours < F.lit(benchmark), F.struct(F.lit("low_staffing").alias("rule"), hours.alias("value")))
    over = F.when(
        ratio > F.lit(max_utilization), F.struct(F.lit("over_capacity").alias("rule"), ratio.alias("value"))
    )
    found = rows.select(F.col("ccn"), F.explode(F.array(low, over)).alias("a")).where(F.col("a").isNotNull())
    return found.select("ccn", "a.rule", "a.value")


def risk_alerts_stream(
    spark: SparkSession,
    source: str,
    alert_path: str,
    checkpoint: str,
    schema,
    files_per_batch: int = 1,
) -> None:
    """Append alerts for every facility file below ``source`` to the table at ``alert_path``.

    Processes what has arrived (``availableNow``) and returns; progress is kept in ``checkpoint``.
    """
    # Files far older than the newest one count too: by default the source would skip them.
    options = {"maxFilesPerTrigger": files_per_batch, "maxFileAge": "36500d"}
    rows = spark.readStream.schema(schema).options(**options).parquet(source)
    query = (
        alerts(rows)
        .writeStream.format("parquet")
        .option("path", alert_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def read_alerts(spark: SparkSession, alert_path: str) -> DataFrame:
    """The committed alerts (the sink's log excludes files of uncommitted batches)."""
    return spark.read.parquet(alert_path)
