"""Each facility's history: which figures held from when until when, and trends that count it once.

The stored tables keep every version of a facility that any export ever listed, so a plain sum over them counts a
changed facility several times. Here successive exports with the same figures become one version with
the time for which it held, and a report for a day takes the one version that held on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.functions.expressions import round_places, safe_ratio
from carelake.sources.facility_exports import FIGURES, export_files, facility_records


def last_records(records: DataFrame) -> DataFrame:
    """One row per file and facility: the last record where a file lists an id more than once."""
    last = F.max(F.struct("record_no", *FIGURES)).alias("last")
    rows = records.groupBy("ccn", "file_id", "modified_at").agg(last)
    return rows.select("ccn", "file_id", "modified_at", *[F.col(f"last.{c}").alias(c) for c in FIGURES])


def facility_history(files: DataFrame) -> DataFrame:
    """``(ccn, first_file_id, valid_from, valid_to, state, measures...)``: one row per version of a facility.

    A version is a run of successive exports, by arrival and then file id, that list the facility with the same
    figures (NULL equals NULL). It holds from the arrival of its first export until that of the next version;
    the last one has no end. An export that doesn't list a facility says nothing about it, so it ends no
    version. Sending the newest export again therefore adds no row.
    """
    exports = Window.partitionBy("ccn").orderBy("modified_at", "file_id")
    figures = F.struct(*FIGURES)
    rows = last_records(facility_records(files))
    rows = rows.withColumn("before", F.lag(figures).over(exports)).withColumn("nth", F.row_number().over(exports))
    versions = rows.where((F.col("nth") == 1) | ~figures.eqNullSafe(F.col("before")))
    until = F.lead("modified_at").over(exports)
    return versions.select("ccn", F.col("file_id").alias("first_file_id"), F.col("modified_at").alias("valid_from"), until.alias("valid_to"), *FIGURES)


def quarterly_state_trend(files: DataFrame) -> DataFrame:
    """Per state and quarter: facilities, mean staffing and turnover, bed utilization and the change in staffing.

    A facility counts in a quarter with the version that held at its end, so its last known figures carry over
    quarters without an export. Quarters run from the first facility export to the last. ``hours_change`` is the
    change of the mean staffing hours against the quarter before; a NULL state is a state of its own.
    """
    history = facility_history(files)
    latest = export_files(files).agg(F.max("modified_at")).first()[0]
    first_held = F.date_trunc("quarter", F.col("valid_from"))
    last_held = F.coalesce(F.date_trunc("quarter", F.col("valid_to")) - F.expr("interval 3 months"), F.date_trunc("quarter", F.lit(latest)))
    held = history.withColumns({"from": first_held, "to": last_held}).where(F.col("from") <= F.col("to"))
    held = held.withColumn("start", F.explode(F.sequence("from", "to", F.expr("interval 3 months"))))
    figures = held.groupBy("state", "start").agg(
        F.count("*").alias("facilities"),
        F.avg("nurse_hours").alias("avg_nurse_hours"),
        F.avg("turnover_pct").alias("avg_turnover_pct"),
        safe_ratio(F.avg("residents_per_day"), F.avg("certified_beds")).alias("bed_utilization"),
    )
    state = Window.partitionBy("state").orderBy("start")
    follows = F.lag("start").over(state) == F.col("start") - F.expr("interval 3 months")
    change = F.when(follows, F.col("avg_nurse_hours") - F.lag("avg_nurse_hours").over(state))
    quarter = F.concat(F.year("start").cast("string"), F.lit("-Q"), F.quarter("start").cast("string"))
    return figures.select(
        "state", quarter.alias("quarter"), "facilities", "avg_nurse_hours", "avg_turnover_pct", "bed_utilization", round_places(change, 2).alias("hours_change")
    )
