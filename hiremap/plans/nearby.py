"""Offers within reach of each commune, across the borders of departments and regions.

Communes are placed in a grid of cubes around the globe whose edges are as long as the distance asked
for. Two that are near each other are then in the same cube or in cubes that touch, whatever their
latitude, so that only those are paired and measured.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.operators.quantiles import exact_percentiles

EARTH_KM = 6371
REACH_KM = 30
#: Salaries are counted by brackets of so many euros a year; the last one has no upper end.
BRACKET_EUROS = 5_000
BRACKETS = 20


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on the sphere between two points in degrees."""
    up = F.pow(F.sin(F.radians(lat_b - lat_a) / 2), 2)
    along = F.pow(F.sin(F.radians(lon_b - lon_a) / 2), 2) * F.cos(F.radians(lat_a)) * F.cos(F.radians(lat_b))
    return 2 * EARTH_KM * F.asin(F.sqrt(F.least(up + along, F.lit(1.0))))


def _cube(km: float) -> list[Column]:
    """Numbers of the cube that holds a commune, along the three axes."""
    lat, lon = F.radians("latitude"), F.radians("longitude")
    place = F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)
    return [F.floor(p * EARTH_KM / km) for p in place]


def near_communes(communes: DataFrame, others: DataFrame, km: float = REACH_KM, on: Sequence[str] = ()) -> DataFrame:
    """Pairs ``code_commune`` and ``near`` (a commune of ``others``) at most ``km`` apart, a commune itself included.

    Only rows that agree in the columns ``on`` are paired. Further columns of ``others`` are kept.
    """
    steps = F.array(*[F.lit(i) for i in (-1, 0, 1)])
    a = communes.where("latitude is not null and longitude is not null")
    a = a.select("code_commune", "latitude", "longitude", *on, *[c.alias(n) for n, c in zip("xyz", _cube(km), strict=True)])
    for axis in "xyz":
        a = a.withColumn("step", F.explode(steps)).withColumn(axis, F.col(axis) + F.col("step")).drop("step")
    kept = [c for c in others.columns if c not in ("code_commune", "latitude", "longitude", *on)]
    b = others.select(F.col("code_commune").alias("near"), F.col("latitude").alias("lat"), F.col("longitude").alias("lon"),
                      *on, *kept, *[c.alias(n) for n, c in zip("xyz", _cube(km), strict=True)])
    away = great_circle_km(F.col("latitude"), F.col("longitude"), F.col("lat"), F.col("lon"))
    return a.join(b, ["x", "y", "z", *on]).where(away <= km).select("code_commune", "near", *kept)


def offers_near_communes(detail: DataFrame, communes: DataFrame, km: float = REACH_KM) -> DataFrame:
    """Offers and their median salary within ``km`` of each commune that has any so near.

    Offers are first counted by commune and salary, so that the work grows with those and not with the offers.
    Around each commune they are then counted by salary bracket. That tells which bracket holds the median, so
    that single salaries are only compared within it; the offers below and above it count as a whole.
    """
    placed = detail.where("latitude is not null and longitude is not null")
    counts = placed.groupBy("code_commune", "latitude", "longitude", "salaire_annuel").agg(F.count("*").alias("n"))
    # Never null: else a filter on the salary would repeat the expression that computes it.
    bracket = F.greatest(F.lit(0), F.least(F.lit(BRACKETS - 1), F.floor(F.col("salaire_annuel") / BRACKET_EUROS)))
    counts = counts.withColumn("bracket", F.when(F.isnull("salaire_annuel"), -1).otherwise(bracket).cast("int"))

    # upto_0: offers without a salary; upto_i: these and those in the first i brackets. They add up over communes.
    upto = [f"upto_{i}" for i in range(BRACKETS + 1)]
    sources = counts.groupBy("code_commune", "latitude", "longitude").agg(
        *[F.sum(F.when(F.col("bracket") < i, F.col("n")).otherwise(0)).alias(c) for i, c in enumerate(upto)]
    )
    totals = near_communes(communes, sources, km).groupBy("code_commune").agg(*[F.sum(c).alias(c) for c in upto])

    # With the offers in the order of their salaries, the median lies between those at these two places.
    unpaid, n = F.col(upto[0]), F.col(upto[-1])
    first, last = unpaid + F.floor((n - unpaid - 1) / 2), unpaid + F.floor((n - unpaid) / 2)
    brackets = [sum((F.col(c) <= place).cast("int") for c in upto[1:]) for place in (first, last)]
    below = F.greatest(unpaid, *[F.when(F.col(c) <= first, F.col(c)) for c in upto]) - unpaid
    above = n - F.least(n, *[F.when(F.col(c) > last, F.col(c)) for c in upto])
    outside = [(float("-inf"), below), (float("inf"), above), (None, unpaid)]
    others = totals.select("code_commune", F.inline(F.array(*[
        F.struct(F.lit(value).cast("double").alias("salaire_annuel"), offers.alias("n")) for value, offers in outside
    ])))
    middle = totals.select("code_commune", F.explode(F.array_distinct(F.array(*brackets))).alias("bracket"))
    inside = near_communes(communes.join(middle, "code_commune"), counts, km, on=["bracket"])

    reached = inside.select("code_commune", "salaire_annuel", "n").unionByName(others)
    figures = exact_percentiles(reached, ["code_commune"], "salaire_annuel", [0.5], ["salaire_median"], keep_empty=True, weight="n")
    named = communes.select("code_commune", "commune", "code_departement")
    return figures.join(named, "code_commune").select(
        "code_commune", "commune", "code_departement", F.col("n_rows").alias("n_offres"), "salaire_median"
    )
