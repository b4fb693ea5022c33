"""Which salary texts the salary grammar reads, and what the others look like."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hiremap.functions.salary import with_salary_columns


def salary_form(text: str) -> Column:
    """A salary text in lower case with plain single spaces and '0' for each number: 'TJM 1 450,50 €' is 'tjm 0 €'."""
    spaced = F.regexp_replace(F.lower(text), "[ \\t\\n\\f\\r\\u00A0\\u202F]+", " ")
    return F.regexp_replace(F.trim(spaced), "[0-9]+(?:[ .,][0-9]+)*", "0")


def salary_text_coverage(texts: DataFrame) -> DataFrame:
    """Count and share of the texts in ``salaire_libelle`` by form, with an example of each form.

    Texts of which an annual salary can be read count together, under a null form that is always there.
    Null texts don't count. Each distinct text is parsed once, however often it occurs.
    """
    counted = texts.where("salaire_libelle is not null").groupBy("salaire_libelle").agg(F.count("*").alias("n"))
    unread = F.isnull("salaire_annuel_min")
    formed = with_salary_columns(counted).select(
        F.when(unread, salary_form("salaire_libelle")).alias("forme"),
        F.when(unread, F.col("salaire_libelle")).alias("exemple"),
        "n",
    )
    read = texts.sparkSession.range(1).selectExpr("string(null) forme", "string(null) exemple", "0L n")
    forms = formed.union(read).groupBy("forme").agg(F.min("exemple").alias("exemple"), F.sum("n").alias("n_offres"))
    return forms.withColumn("part", F.try_divide("n_offres", counted.select(F.sum("n")).scalar()))
