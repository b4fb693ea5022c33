"""What the offers of any period cover, from one small summary for each day.

Distinct companies, communes and departments can't be added up over days. Each day therefore keeps a
sketch of each: sketches merge into that of a period, whose estimate is within about 2 percent, and
exact as long as few are counted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from hiremap.functions import month_start

#: Binary logarithm of a sketch's size; 14 gives a standard error of 0.7 percent in at most 16 kB.
SKETCH_SIZE = 14
COUNTED = {"n_entreprises": "siren", "n_communes": "code_commune", "n_departements": "code_departement"}


def daily_coverage(detail: DataFrame) -> DataFrame:
    """The summary of each publication day: its number of offers and a sketch for each thing counted."""
    sketches = [F.hll_sketch_agg(c, F.lit(SKETCH_SIZE)).alias(n) for n, c in COUNTED.items()]
    return detail.where("date_publication is not null").groupBy("date_publication").agg(F.count("*").alias("n_offres"), *sketches)


def coverage_by_period(days: DataFrame) -> DataFrame:
    """Every period from one month with offers to the same or a later one, answered from ``daily_coverage``."""
    merged = [F.sum("n_offres").alias("n_offres"), *[F.hll_union_agg(n).alias(n) for n in COUNTED]]
    months = days.groupBy(month_start("date_publication").alias("mois")).agg(*merged)
    # One row for each month of the calendar: few enough for all of them to be listed beside each.
    listed = months.withColumn("tous", F.collect_list("mois").over(Window.partitionBy()))
    starts = listed.withColumn("debut", F.explode(F.filter("tous", lambda m: m <= F.col("mois"))))
    periods = starts.withColumn("fin", F.explode(F.filter("tous", lambda m: m >= F.col("mois"))))
    estimates = [F.hll_sketch_estimate(n).alias(n) for n in COUNTED]
    return periods.groupBy("debut", "fin").agg(*merged).select("debut", "fin", "n_offres", *estimates)
