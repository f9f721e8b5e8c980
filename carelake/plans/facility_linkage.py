"""Link performance rows to their facilities although ids are damaged and names are spelled differently.

Ids that agree as text are taken first, then those that agree without leading zeros. Only what is left is compared by
name, city and state. Names may differ in one letter; such names have a text in common that is left when one letter is
taken out of each, so they meet in a join on these texts, and no two facilities are compared
that aren't nearly alike. A link is made only where it is the single best one for both sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carelake.session import shared_dir

SAME_ID, LOST_ZEROS, SIMILAR, NONE = "same id", "lost zeros", "similar", "none"


def plain_text(text: str) -> F.Column:
    """Lower case, single spaces, none at the ends."""
    return F.trim(F.regexp_replace(F.lower(text), r"\s+", " "))


def _profiles(rows: DataFrame, ids: DataFrame, side: str) -> DataFrame:
    """Each spelling of a facility with one id that has it, whether others do too, and the texts it may be found by.

    A facility without a city can meet those of any city in its state, by keys of its own.
    """
    spelled = rows.join(ids, "ccn", "left_semi").select("ccn", "state", plain_text("city").alias("city"), plain_text("provider_name").alias("name"))
    profiles = spelled.where("name is not null and state is not null").groupBy("state", "city", "name").agg(F.min("ccn").alias("ccn"), (F.min("ccn") != F.max("ccn")).alias("shared"))
    without_one = F.transform(F.sequence(F.lit(1), F.length("name")), lambda i: F.concat(F.substr("name", F.lit(1), i - 1), F.substr("name", i + 1)))
    texts = F.array_distinct(F.concat(F.array("name"), F.when(F.length("name") > 0, without_one).otherwise(F.array("name"))))
    no_city = {"left": ("left:", "right:"), "right": ("right:", "left:")}[side]
    places = F.when(F.col("city").isNull(), F.array(F.lit(no_city[0]))).otherwise(F.array(F.concat(F.lit("city:"), "city"), F.lit(no_city[1])))
    keyed = profiles.withColumn("place", F.explode(places)).withColumn("text", F.explode(texts))
    return keyed.select(F.xxhash64("state", "place", "text").alias("key"), *[F.col(c).alias(f"{side}_{c}") for c in profiles.columns])


def similar_facilities(performance: DataFrame, facilities: DataFrame, left_ids: DataFrame, right_ids: DataFrame) -> DataFrame:
    """``(ccn, linked_ccn)`` of the facilities among the given ids that are alike and each other's single best match."""
    pairs = _profiles(performance, left_ids, "left").join(_profiles(facilities, right_ids, "right"), "key")
    city = F.col("left_city").eqNullSafe(F.col("right_city"))
    alike = (F.col("left_state") == F.col("right_state")) & (city | F.col("left_city").isNull() | F.col("right_city").isNull())
    distance = F.levenshtein("left_name", "right_name", 1)
    pairs = pairs.withColumn("distance", distance).where(alike & (F.col("distance") >= 0))
    pairs = pairs.select("left_ccn", "left_shared", "right_ccn", "right_shared", (F.col("distance") + F.when(city, 0).otherwise(2)).alias("score"))
    for side, other in (("left", "right"), ("right", "left")):
        best = F.min("score").over(Window.partitionBy(f"{side}_ccn"))
        pairs = pairs.withColumn("best", best).where("score = best").drop("best").distinct()
        same = Window.partitionBy(f"{side}_ccn")
        single = (F.min(f"{other}_ccn").over(same) == F.max(f"{other}_ccn").over(same)) & ~F.max(f"{other}_shared").over(same)
        pairs = pairs.withColumn("single", single).where("single").drop("single")
    return pairs.select(F.col("left_ccn").alias("ccn"), F.col("right_ccn").alias("linked_ccn")).distinct()


def link_facilities(performance: DataFrame, facilities: DataFrame) -> DataFrame:
    """``(ccn, linked_ccn, link)`` for every id in ``performance``; no facility is linked twice.

    ``link`` says what the link rests on: ``same id``; ``lost zeros`` for ids that agree without leading zeros, paired in text
    order; ``similar`` for facilities alike in name, city and state despite case, white space and one wrong or missing letter,
    where an unknown city may be any; ``none`` where nothing fits or two facilities fit equally well.
    """
    left = performance.select("ccn").where("ccn is not null").distinct()
    right = facilities.select(F.col("ccn").alias("linked_ccn")).where("ccn is not null").distinct()
    shared_dir(performance.sparkSession)
    # Ids with their exact partner, of either side, if they have one.
    ids = left.join(right, F.col("ccn") == F.col("linked_ccn"), "full").checkpoint()
    digits = Window.partitionBy("digits").orderBy("id")
    rest = [
        ids.where(f"{other} is null").select(F.col(own).alias("id"), F.regexp_replace(own, "^0+", "").alias("digits")).withColumn("nth", F.row_number().over(digits))
        for own, other in (("ccn", "linked_ccn"), ("linked_ccn", "ccn"))
    ]
    zeros = rest[0].withColumnRenamed("id", "ccn").join(rest[1].withColumnRenamed("id", "linked_ccn"), ["digits", "nth"]).select("ccn", "linked_ccn").checkpoint()
    open_left = ids.where("linked_ccn is null").select("ccn").join(zeros, "ccn", "left_anti")
    open_right = ids.where("ccn is null").select("linked_ccn").join(zeros, "linked_ccn", "left_anti").withColumnRenamed("linked_ccn", "ccn")
    similar = similar_facilities(performance, facilities, open_left, open_right)

    same = ids.where("ccn is not null and linked_ccn is not null").withColumn("link", F.lit(SAME_ID))
    found = same.unionByName(zeros.withColumn("link", F.lit(LOST_ZEROS)))
    others = open_left.join(similar, "ccn", "left").withColumn("link", F.when(F.col("linked_ccn").isNull(), NONE).otherwise(SIMILAR))
    return found.unionByName(others)
