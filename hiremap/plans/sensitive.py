"""Columns that hold SIRETs or company names, for the data catalogue to tag."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from hiremap.functions.text import strip_unicode_space

#: Fourteen digits, single spaces between them allowed, that are not part of a longer run.
FOURTEEN_DIGITS = "(?<![0-9])(?<![0-9] )[0-9](?: ?[0-9]){13}(?! ?[0-9])"


def holds_siret(text: str) -> Column:
    """True if a text holds fourteen digits with a valid check digit."""
    runs = F.regexp_extract_all(text, F.lit(FOURTEEN_DIGITS), F.lit(0))
    return F.exists(runs, lambda run: F.call_function("luhn_check", F.translate(run, " ", "")))


def _values(name: str, table: DataFrame) -> DataFrame:
    columns = [f.name for f in table.schema if isinstance(f.dataType, StringType)]
    # A row of its own for each column, so that columns without values are reported too.
    listed = table.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, columns))).alias("colonne"), F.lit(None).cast("string").alias("valeur"))
    return table.unpivot([], columns, "colonne", "valeur").where("valeur is not null").union(listed).select(F.lit(name).alias("nom_table"), "*")


def sensitive_columns(tables: Mapping[str, DataFrame], companies: DataFrame) -> DataFrame:
    """For each string column of ``tables``: its non-null values, those that hold a SIRET, and those that are a company's name.

    Names are the ``denomination`` of ``companies``; case and outer white space don't matter. Values are counted
    before they are compared with the names, and values longer than every name are not compared at all, so long
    texts are never shuffled. Each table needs a string column.
    """
    names = companies.select(F.lower(strip_unicode_space("denomination")).alias("nom")).where("nom <> ''").distinct()
    longest = names.select(F.max(F.length("nom"))).scalar()
    values = reduce(DataFrame.union, [_values(name, table) for name, table in tables.items()])
    counted = (
        values.select("nom_table", "colonne", "valeur", strip_unicode_space("valeur").alias("texte"))
        .select(
            "nom_table",
            "colonne",
            F.when(F.length("texte") <= longest, F.lower("texte")).alias("nom"),
            F.isnotnull("valeur").cast("long").alias("n"),
            F.coalesce(holds_siret("valeur"), F.lit(False)).cast("long").alias("siret"),
        )
        .groupBy("nom_table", "colonne", "nom")
        .agg(F.sum("n").alias("n"), F.sum("siret").alias("siret"))
    )
    named = counted.join(names.withColumn("connu", F.lit(1)), "nom", "left")
    return named.groupBy("nom_table", "colonne").agg(
        F.sum("n").alias("n_valeurs"), F.sum("siret").alias("n_siret"), F.sum(F.when(F.col("connu") == 1, F.col("n")).otherwise(0)).alias("n_noms")
    )
