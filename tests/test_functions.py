"""Column expressions: accent folding, codes, company names and salary grammar."""

from __future__ import annotations

import unicodedata

from hypothesis import given, settings
from hypothesis import strategies as st

from hiremap.functions import (
    canonical_code,
    canonical_naf,
    clean_identifier,
    company_name_key,
    fold_accents,
)
from hiremap.functions.salary import salary_struct, with_salary_columns


def _nfd_strip(s: str) -> str:
    return "".join(c for c in unicodedata.normalize("NFD", s) if not unicodedata.category(c).startswith("M"))


LATIN = st.text(
    alphabet=st.characters(min_codepoint=0x20, max_codepoint=0x24F, exclude_categories=("Cs",)),
    max_size=30,
)


@settings(max_examples=25, deadline=None)
@given(st.lists(LATIN, min_size=1, max_size=20))
def test_fold_accents_matches_nfd(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r[0] for r in df.select(fold_accents("t")).collect()]
    assert got == [_nfd_strip(t) for t in texts]


def test_fold_keeps_letters_nfd_keeps(spark):
    df = spark.createDataFrame([("Œ Æ Ø Ł é Å ñ",)], "t string")
    assert df.select(fold_accents("t")).first()[0] == "Œ Æ Ø Ł e A n"


def test_identifier_and_codes(spark):
    rows = [
        (" 123 456 789 00012 ", "1400"),
        ("\t a1\n", "75 012"),
        (" x ", "99100"),
        (None, "2a123"),
        ("", "123456"),
        ("", "ABCDE"),
        ("", None),
    ]
    df = spark.createDataFrame(rows, "i string, c string")
    got = df.select(clean_identifier("i"), canonical_code("c")).collect()
    assert [tuple(r) for r in got] == [
        ("12345678900012", "01400"),
        ("a1", "75012"),
        ("x", "99100"),
        (None, "2A123"),
        ("", None),
        ("", None),
        ("", None),
    ]


def test_canonical_code_is_idempotent(spark):
    df = spark.createDataFrame([("1400",), ("75 012",), ("2b001",), ("123",)], "c string")
    once = df.select(canonical_code("c").alias("c"))
    twice = once.select(canonical_code("c").alias("c"))
    assert once.collect() == twice.collect()


def test_canonical_naf(spark):
    df = spark.createDataFrame([("6201z",), (" 62.01Z",), ("62.01z",), ("XYZ",), (None,)], "c string")
    assert [r[0] for r in df.select(canonical_naf("c")).collect()] == [
        "62.01Z",
        "62.01Z",
        "62.01Z",
        "XYZ",
        None,
    ]


def test_company_name_key(spark):
    df = spark.createDataFrame(
        [("Société Générale SA",), (" l'Oréal  S.A.S ",), ("SAS",), ("Data-Sasu Conseil",), (None,)],
        "n string",
    )
    assert [r[0] for r in df.select(company_name_key("n")).collect()] == [
        "SOCIETE GENERALE",
        "L OREAL S A S",
        "",
        "DATA CONSEIL",
        None,
    ]


# Salary texts with their period and annual range.
SALARY_CASES = [
    ("Annuel de 40000.00 Euros à 50000.00 Euros sur 12 mois", "year", 40000.0, 50000.0),
    ("Mensuel de 3000,50 Euros à 3500,00 Euros sur 13 mois", "month", 39006.5, 45500.0),
    ("Horaire de 20,00 Euros", "hour", 36400.0, 36400.0),
    ("2 500 € par mois", "month", 30000.0, 30000.0),
    ("45-55 k€", "year", 45000.0, 55000.0),
    ("entre 42 000 et 48 000 € par an", "year", 42000.0, 48000.0),
    ("entre 53 000 et 65 000 € par an", "year", 53000.0, 65000.0),
    ("Annuel de 60000 Euros à 50000 Euros", "year", 60000.0, 50000.0),
    ("Horaire de 30,22 Euros", "hour", 55000.4, 55000.4),
    ("500 €", None, None, None),
    ("Selon profil", None, None, None),
    (None, None, None, None),
]


def test_salary_cases(spark):
    df = spark.createDataFrame([(c[0],) for c in SALARY_CASES], "salaire_libelle string")
    got = [tuple(r) for r in df.select(salary_struct("salaire_libelle").alias("s")).select("s.*").collect()]
    assert got == [c[1:] for c in SALARY_CASES]
    staged = with_salary_columns(df).select("salaire_periode", "salaire_annuel_min", "salaire_annuel_max")
    assert [tuple(r) for r in staged.collect()] == [c[1:] for c in SALARY_CASES]
