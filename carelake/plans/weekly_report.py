"""The weekly report: what inspections and penalties brought in each state, against the week before."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelake.functions.expressions import nan_to_null
from carelake.plans.inspections import SEVERE_LETTERS, citation_arrivals


def weekly_state_report(citations: DataFrame, penalties: DataFrame, tags: DataFrame) -> DataFrame:
    """One row per state and week (from its Monday), quiet weeks included.

    A citation is new in the week in which it first arrived; copies sent again later don't count. Exact repeats of a
    penalty count once. Weeks run from the first arrival or penalty in the tables to the last. ``top_tag`` is the
    deficiency cited most often that week (of ties the smallest tag), and ``citations_change`` compares the new
    citations with the week before. All tables are reduced to one row per state and week before they meet.
    """
    harm = F.count_if(F.col("scope_severity").isin(*SEVERE_LETTERS))
    by_tag = citation_arrivals(citations).groupBy("state", F.trunc("received_at", "week").alias("week_start"), "deficiency_tag")
    by_tag = by_tag.agg(F.count("*").alias("n"), harm.alias("harm"))
    most = F.min(F.when(F.col("deficiency_tag").isNotNull(), F.struct((-F.col("n")).alias("rank"), "deficiency_tag")))
    cited = by_tag.groupBy("state", "week_start").agg(
        F.sum("n").alias("new_citations"), F.sum("harm").alias("harm_citations"), most["deficiency_tag"].alias("top_tag")
    )
    fined = penalties.distinct().groupBy("state", F.trunc("penalty_date", "week").alias("week_start")).agg(
        F.sum(nan_to_null(F.col("fine_amount"), T.DoubleType())).alias("fines"),
        F.count_if(F.col("penalty_type") == F.lit("Payment Denial")).alias("payment_denials"),
    )
    facts = cited.unionByName(fined, allowMissingColumns=True)

    days = citations.select(F.to_date("received_at").alias("day")).unionByName(penalties.select(F.col("penalty_date").alias("day")))
    first, last = days.agg(F.trunc(F.min("day"), "week"), F.trunc(F.max("day"), "week")).first()
    weeks = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"), F.expr("interval 7 days"))
    quiet = facts.select("state").distinct().withColumn("week_start", F.explode(weeks))

    counts = ("new_citations", "harm_citations", "fines", "payment_denials")
    totals = [F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in counts]
    report = facts.unionByName(quiet, allowMissingColumns=True).where("week_start is not null")
    report = report.groupBy("state", "week_start").agg(*totals, F.max("top_tag").alias("top_tag"))
    described = tags.groupBy(F.col("deficiency_tag").alias("top_tag")).agg(F.min("tag_description").alias("top_description"))
    before = F.lag("new_citations").over(Window.partitionBy("state").orderBy("week_start"))
    return report.join(described, "top_tag", "left").select(
        "state", "week_start", "new_citations", "harm_citations", "top_tag", "top_description", "fines", "payment_denials",
        (F.col("new_citations") - before).alias("citations_change"),
    )


def report_documents(report: DataFrame) -> DataFrame:
    """``(week_start, document)``: every week's report as a Markdown text with one line per state."""
    change = F.when(F.col("citations_change").isNull(), "").otherwise(F.format_string("%+d", "citations_change"))
    top = F.concat_ws(": ", "top_tag", "top_description")
    cells = [F.coalesce("state", F.lit("no state")), F.col("new_citations"), change, F.col("harm_citations"), top, F.format_number("fines", 2), F.col("payment_denials")]
    line = F.concat(F.lit("| "), F.concat_ws(" | ", *[c.cast("string") for c in cells]), F.lit(" |"))
    weeks = report.groupBy("week_start").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("state", line.alias("line")))), lambda s: s["line"]).alias("lines"),
        F.format_string(
            "%,d new citations, %,d of them with harm; %s dollars of fines; %,d payment denials.",
            F.sum("new_citations"), F.sum("harm_citations"), F.format_number(F.sum("fines"), 2), F.sum("payment_denials"),
        ).alias("total"),
    )
    title = F.concat(F.lit("# Inspections and penalties, week of "), F.col("week_start").cast("string"))
    head = "| State | New citations | Change | With harm | Cited most | Fines | Payment denials |\n| --- | --- | --- | --- | --- | --- | --- |"
    return weeks.select("week_start", F.concat_ws("\n", title, F.lit(""), "total", F.lit(""), F.lit(head), "lines").alias("document"))


def save_reports(report: DataFrame, path: str) -> None:
    """Write one text file per week, each in the folder ``week_start=<Monday>`` below ``path``."""
    report_documents(report).write.partitionBy("week_start").text(path)
