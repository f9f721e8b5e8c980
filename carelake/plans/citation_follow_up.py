"""Follows inspection citations through successive exports: still open, corrected or struck from the list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carelake.sources.facility_exports import export_records
from carelake.sources.facility_tables import TEXT_HEADERS
from carelake.sources.landing import DATASET_PREFIX

CITATION_DATASET = f"{DATASET_PREFIX}nh_healthcitations_parquet"
KEY = ("ccn", "survey_date", "deficiency_tag")
HEADERS = {
    "ccn": TEXT_HEADERS["ccn"],
    "survey_date": "survey date",
    "deficiency_tag": "deficiency tag number",
    "severity": "scope severity code",
    "correction_date": "correction date",
    "inspection_text": "inspection text",
}
"""Columns of the citation export: short name and lower-cased header."""


def citation_follow_up(files: DataFrame) -> DataFrame:
    """One row per citation (facility, survey date and deficiency tag, as exact text) of all exports.

    Exports follow each other by arrival, then file id; of a citation listed twice in a file the last record counts.
    ``first_severity`` and ``last_severity`` come from the first and the last export that list the citation, the
    correction date from the last, and the text from the last that has one. A citation is ``struck`` if the last export
    with any citation of its facility lacks it, else ``corrected`` if it has a correction date, else ``open``.
    Records without a full key are skipped. Sending the newest export again changes nothing.
    """
    records = export_records(files, HEADERS, CITATION_DATASET).where(" and ".join(f"{c} is not null" for c in KEY))
    # Both groupings use this one distribution, so each text is moved once, and a facility's citations spread out.
    records = records.repartition(*KEY)
    details = ("severity", "correction_date", "inspection_text")
    listed = records.groupBy(*KEY, "modified_at", "file_id").agg(*[F.max_by(F.struct(c), "record_no")[c].alias(c) for c in details])

    export = F.struct("modified_at", "file_id")
    with_text = F.when(F.col("inspection_text").isNotNull(), export)
    citations = listed.groupBy(*KEY).agg(
        F.min(export)["file_id"].alias("first_file_id"),
        F.min_by(F.struct("severity"), export)["severity"].alias("first_severity"),
        F.max_by(F.struct("severity"), export)["severity"].alias("last_severity"),
        F.max_by(F.struct("correction_date"), export)["correction_date"].alias("correction_date"),
        F.max_by("inspection_text", with_text).alias("inspection_text"),
        F.max(export).alias("last_export"),
    )
    newest = citations.groupBy("ccn").agg(F.max("last_export").alias("newest"))
    status = F.when(F.col("last_export") != F.col("newest"), "struck").when(F.col("correction_date").isNotNull(), "corrected").otherwise("open")
    return citations.join(newest, "ccn").select(
        *KEY, "first_file_id", "first_severity", "last_severity", "correction_date", status.alias("status"), "inspection_text"
    )
