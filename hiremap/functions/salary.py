"""Reading pay period and gross annual amounts from free-text salaries.

The grammar covers the shapes job boards publish ("Annuel de 40000.00 Euros à
45000.00 Euros sur 12 mois", "Mensuel de ...", "Horaire de ...", "45-55 k€",
"entre 42 000 et 48 000 € par an") and is written as native regular expressions so
that it runs on the executors with no Python UDF:

* the text is lower-cased, no-break spaces become spaces, a space that separates
  thousands (a digit, then exactly three digits) is removed and a decimal comma is
  read as a point;
* ``sur N mois`` gives the number of payments, 12 by default;
* the period is hourly (``horaire``, ``heure``), else monthly (``mensuel``, or
  ``mois`` outside ``sur N mois``), else yearly (``annuel``, the word ``an``, or a
  ``k`` right after a number), else unknown;
* amounts need ``€`` or ``euro``: the first number is the minimum, a number right
  after ``à``, ``-`` or ``et`` is the maximum (else the minimum), and ``k``
  multiplies both by 1000;
* annual amounts are hourly x 1820 (35 h x 52 weeks), monthly x payments, or the
  yearly amount. Without a period or an amount both are null; inverted ranges are
  kept for the quality checks to report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

HOURS_PER_YEAR = 1820
DEFAULT_PAYMENTS = 12

_NUMBER = "([0-9]+(?:\\.[0-9]+)?)"
_PAYMENTS = "sur\\s+([0-9]+)(?:\\.[0-9]+)?\\s+mois"
_THOUSANDS = "[0-9]\\s*k(?=euro|(?![a-z]))"
_AMOUNT_TYPE = "decimal(24,4)"


def normalized_salary_text(c: Column | str) -> Column:
    """Lower case, plain spaces, thousands joined and a decimal point."""
    t = F.lower(F.col(c) if isinstance(c, str) else c)
    t = F.regexp_replace(t, "[\\u00A0\\u202F]", " ")
    t = F.regexp_replace(t, "(?<=[0-9]) (?=[0-9]{3}(?![0-9]))", "")
    return F.regexp_replace(t, "([0-9]),([0-9])", "$1.$2")


def salary_period(t: Column) -> Column:
    """'hour', 'month', 'year' or null, from normalised text."""
    # Plain words are found with substring tests, which generate far less code than
    # regular expressions in wide projections.
    without_payments = F.regexp_replace(t, _PAYMENTS, " ")
    return (
        F.when(t.contains("horaire") | t.contains("heure"), F.lit("hour"))
        .when(t.contains("mensuel") | without_payments.contains("mois"), F.lit("month"))
        .when(
            t.contains("annuel") | t.rlike("\\ban\\b|" + _THOUSANDS),
            F.lit("year"),
        )
    )


def salary_struct(c: Column | str) -> Column:
    """Struct of ``salaire_periode``, ``salaire_annuel_min``, ``salaire_annuel_max``.

    A single expression, handy for small lookups; ``with_salary_columns`` computes
    the same values in stages, which keeps generated code small in wide projections.
    """
    t = normalized_salary_text(c)
    return _annual(t, salary_period(t))


def _annual(t: Column, period: Column) -> Column:
    n = F.regexp_extract(t, _PAYMENTS, 1)
    payments = F.when(n != "", n.try_cast("int")).otherwise(F.lit(DEFAULT_PAYMENTS))
    has_currency = t.contains("€") | t.contains("euro")
    # No match extracts '', which the cast turns into null.
    first = F.regexp_extract(t, _NUMBER, 1).try_cast(_AMOUNT_TYPE)
    upper_pattern = "(?:à|-|\\bet\\b)\\s*" + _NUMBER
    second = F.regexp_extract(t, upper_pattern, 1).try_cast(_AMOUNT_TYPE)
    scale = F.when(t.rlike(_THOUSANDS), F.lit(1000)).otherwise(F.lit(1))
    factor = (
        F.when(period == "hour", F.lit(HOURS_PER_YEAR))
        .when(period == "month", payments)
        .when(period == "year", F.lit(1))
    )
    usable = period.isNotNull() & has_currency & first.isNotNull()
    lo = F.when(usable, (first * scale * factor).cast("double"))
    hi = F.when(usable, (F.coalesce(second, first) * scale * factor).cast("double"))
    return F.struct(
        period.alias("salaire_periode"),
        lo.alias("salaire_annuel_min"),
        hi.alias("salaire_annuel_max"),
    )


def with_salary_columns(df: DataFrame, text_col: str = "salaire_libelle") -> DataFrame:
    """Add ``salaire_periode``, ``salaire_annuel_min`` and ``salaire_annuel_max``.

    The normalised text and the period are materialised as intermediate columns,
    so each regular expression is evaluated once per row.
    """
    staged = df.withColumn("__salary_text", normalized_salary_text(text_col))
    staged = staged.withColumn("__salary_period", salary_period(F.col("__salary_text")))
    staged = staged.withColumn(
        "__salary", _annual(F.col("__salary_text"), F.col("__salary_period"))
    )
    return staged.select(
        *df.columns,
        F.col("__salary.salaire_periode").alias("salaire_periode"),
        F.col("__salary.salaire_annuel_min").alias("salaire_annuel_min"),
        F.col("__salary.salaire_annuel_max").alias("salaire_annuel_max"),
    )
