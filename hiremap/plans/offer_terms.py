"""Words and word pairs that offers use, by quarter, to follow which tools and skills employers ask for."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.plans.reposts import words


def count_terms(offers: DataFrame) -> DataFrame:
    """Offers of each quarter that have a term in their ``description``; a null term counts all offers of the quarter.

    A term is a word or two consecutive words, in upper case and without accents. Offers without
    ``date_publication`` don't count. Each offer counts once for a term, and tasks add up their own offers
    before the shuffle, so common words don't crowd one task.
    """
    worded = offers.where("date_publication is not null").select(
        F.trunc("date_publication", "quarter").alias("trimestre"), words("description").alias("mots")
    )
    following = F.slice("mots", F.lit(2), F.size("mots"))
    # The last word has none after it, which makes a null pair.
    pairs = F.zip_with("mots", following, lambda word, after: F.concat(word, F.lit(" "), after))
    terms = F.array_distinct(F.concat("mots", pairs, F.array(F.lit(None).cast("string"))))
    return worded.select("trimestre", F.explode(terms).alias("terme")).groupBy("trimestre", "terme").agg(F.count("*").alias("n_offres"))


def term_trends(counts: DataFrame) -> DataFrame:
    """The share of a quarter's offers that have each term of ``count_terms``, and its change on the quarter before.

    The change is null if the quarter before had no offers.
    """
    quarters = counts.where("terme is null").select("trimestre", F.col("n_offres").alias("offres"))
    before = quarters.select(F.add_months("trimestre", 3).alias("trimestre"), F.col("offres").alias("offres_avant"))
    # One row for each quarter of the calendar.
    totals = F.broadcast(quarters.join(before, "trimestre", "left"))
    over_time = Window.partitionBy("terme").orderBy("trimestre")
    follows = F.lag("trimestre").over(over_time) == F.add_months("trimestre", -3)
    n_before = F.when(follows, F.lag("n_offres").over(over_time)).otherwise(0)
    trends = counts.where("terme is not null").withColumn("n_avant", n_before).join(totals, "trimestre")
    part = F.col("n_offres") / F.col("offres")
    return trends.select(
        "trimestre", "terme", "n_offres", part.alias("part"), (part - F.col("n_avant") / F.col("offres_avant")).alias("evolution")
    )
