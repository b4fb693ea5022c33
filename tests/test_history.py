"""Offer and register histories against brute-force Python over small hand-made rows."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hiremap.plans import history
from hiremap.sources.schemas import OFFER_RAW_SCHEMA

D = dt.date
T = dt.datetime


def _offer(id_offre, run_date, created, salaire=None):
    row = {f.name: None for f in OFFER_RAW_SCHEMA.fields}
    row.update(
        id_offre=id_offre,
        run_date=run_date,
        date_creation=created,
        salaire_libelle=salaire,
        intitule="Data engineer",
        description="x",
        type_contrat="CDI",
        code_rome="M1811",
        appellation_libelle="Data engineer",
        departement="75",
    )
    return tuple(row[f.name] for f in OFFER_RAW_SCHEMA.fields)


# Made-up extract rows: repeats within a run, dirty ids, a blank and a null id,
# a revised salary, a null salary, and an offer seen in one run only.
OFFERS = [
    _offer("A1", D(2024, 3, 1), T(2024, 2, 20, 23, 30), "Annuel de 40000 Euros"),
    _offer(" A1\t", D(2024, 3, 1), T(2024, 2, 20, 23, 30), "Annuel de 40000 Euros"),
    _offer("A1", D(2024, 3, 5), T(2024, 2, 20, 23, 30), "Annuel de 42000 Euros"),
    _offer("A1", D(2024, 3, 9), T(2024, 2, 20, 23, 30), None),
    _offer("a1", D(2024, 3, 9), T(2024, 3, 8, 0, 0), "Selon profil"),
    _offer("B2", D(2024, 4, 1), T(2024, 4, 1, 8, 0), "Mensuel de 3000 Euros"),
    _offer("B2", D(2024, 4, 1), T(2024, 4, 1, 8, 0), "Mensuel de 2900 Euros"),
    _offer("B2", D(2024, 4, 2), T(2024, 4, 1, 8, 0), "Mensuel de 3000 Euros"),
    _offer("   ", D(2024, 4, 2), T(2024, 4, 1, 8, 0), "Mensuel de 3000 Euros"),
    _offer(None, D(2024, 4, 2), T(2024, 4, 1, 8, 0), "Mensuel de 3000 Euros"),
    _offer("C3", D(2024, 5, 1), None, None),
]


def _clean(i):
    if i is None:
        return None
    return "".join(ch for ch in i if ch not in " \t\n\f\r").strip()


def _offers_df(spark):
    return spark.createDataFrame(OFFERS, OFFER_RAW_SCHEMA)


def test_offer_lifetimes_match_brute_force(spark):
    rows = defaultdict(list)
    for r in OFFERS:
        rec = dict(zip(OFFER_RAW_SCHEMA.fieldNames(), r))
        k = _clean(rec["id_offre"])
        if k:
            rows[k].append(rec)
    expected = {}
    for k, rs in rows.items():
        runs = [r["run_date"] for r in rs]
        created = [r["date_creation"] for r in rs if r["date_creation"] is not None]
        first_created = min(created) if created else None
        expected[k] = (
            first_created,
            min(runs),
            max(runs),
            len(set(runs)),
            len(rs),
            (max(runs) - min(runs)).days + 1,
            (min(runs) - first_created.date()).days if first_created else None,
        )
    got = {r["offre_id"]: tuple(r)[1:] for r in history.offer_lifetimes(_offers_df(spark)).collect()}
    assert got == expected
    assert got["A1"][-1] == 10  # created 20 February (UTC), first seen 1 March


def test_salary_revisions_match_brute_force(spark):
    texts = defaultdict(list)
    for r in OFFERS:
        rec = dict(zip(OFFER_RAW_SCHEMA.fieldNames(), r))
        k = _clean(rec["id_offre"])
        if k and rec["salaire_libelle"] is not None:
            texts[k].append((rec["run_date"], rec["salaire_libelle"]))
    expected = {}
    for k, ts in texts.items():
        distinct = {t for _, t in ts}
        if len(distinct) > 1:
            first = min(ts)
            last = max(ts)
            expected[k] = (len(distinct), first[0], first[1], last[0], last[1])
    got = {r["offre_id"]: tuple(r)[1:] for r in history.salary_revisions(_offers_df(spark)).collect()}
    assert got == expected
    assert set(got) == {"A1", "B2"}


SITE_SCHEMA = (
    "siret string, siren string, nomenclature_activite_principale string, libelle_commune string, "
    "code_postal string, code_commune string, etat_administratif string, date_debut date, run_date date"
)

# Made-up register rows over three snapshots: a closure, a reclassification written
# with different dirt, an exact repeat, a site missing from the middle snapshot and
# a blank SIRET.
SITES = [
    ("11111111100011", "111111111", "62.01Z", "PARIS", "75001", "75101", "A", D(2020, 1, 1), D(2024, 10, 1)),
    ("11111111100011", "111111111", "62.01Z", "PARIS", "75001", "75101", "A", D(2020, 1, 1), D(2024, 11, 1)),
    ("11111111100011", "111111111", "62.01Z", "PARIS", "75001", "75101", "F", D(2020, 1, 1), D(2024, 12, 1)),
    ("22222222200022", "222222222", "62.01z", "LYON", "69001", "69381", "A", D(2021, 1, 1), D(2024, 10, 1)),
    ("222 222 222 00022", "222222222", " 62.01Z", "LYON", "69001", "69381", "A", D(2021, 1, 1), D(2024, 11, 1)),
    ("22222222200022", "222222222", "70.22Z", "LYON", "69001", "69381", "A", D(2021, 1, 1), D(2024, 12, 1)),
    ("22222222200022", "222222222", "70.22Z", "LYON", "69001", "69381", "A", D(2021, 1, 1), D(2024, 12, 1)),
    ("33333333300033", "333333333", "62.02A", "NANTES", "44000", "44109", "A", D(2019, 1, 1), D(2024, 10, 1)),
    ("33333333300033", "333333333", "62.02A", "NANTES", "44000", "44109", "F", D(2019, 1, 1), D(2024, 12, 1)),
    ("  ", "444444444", "62.01Z", "LILLE", "59000", "59350", "F", D(2019, 1, 1), D(2024, 12, 1)),
]


def test_register_state_changes(spark):
    got = sorted(tuple(r) for r in history.register_state_changes(spark.createDataFrame(SITES, SITE_SCHEMA)).collect())
    assert got == [
        ("11111111100011", D(2024, 11, 1), D(2024, 12, 1), "A", "F", "62.01Z", "62.01Z"),
        ("22222222200022", D(2024, 11, 1), D(2024, 12, 1), "A", "A", "62.01Z", "70.22Z"),
    ]


def test_closed_employer_offers(spark):
    offers = spark.createDataFrame(
        [
            ("o1", "11111111100011", "DATA ENGINEER", D(2024, 12, 2), D(2024, 12, 3)),
            ("o2", "22222222200022", "DATA ANALYST", D(2024, 12, 2), D(2024, 12, 3)),
            ("o3", "33333333300033", "DATA SCIENTIST", D(2024, 12, 2), D(2024, 12, 3)),
            ("o4", None, "DATA ENGINEER", D(2024, 12, 2), D(2024, 12, 3)),
            ("o5", "55555555500055", "DATA ENGINEER", D(2024, 12, 2), D(2024, 12, 3)),
        ],
        "offre_id string, siret string, intitule_poste string, date_publication date, run_date date",
    )
    # Made-up register rows: site 1 is closed in the newest snapshot; sites 2 and 3
    # have both an active and a closed row there (not closed); site 5 is closed only
    # in an older snapshot and absent from the newest one.
    sites = spark.createDataFrame(SITES + [
        ("22222222200022", "222222222", "70.22Z", "LYON", "69001", "69381", " F", D(2021, 1, 1), D(2024, 12, 1)),
        ("33333333300033", "333333333", "62.02A", "NANTES", "44000", "44109", "A", D(2019, 1, 1), D(2024, 12, 1)),
        ("55555555500055", "555555555", "62.02A", "NANTES", "44000", "44109", "F", D(2019, 1, 1), D(2024, 11, 1)),
    ], SITE_SCHEMA)
    got = sorted(r["offre_id"] for r in history.closed_employer_offers(offers, sites).collect())
    assert got == ["o1"]


def test_publication_delays_match_brute_force(spark):
    first = {}
    for r in OFFERS:
        rec = dict(zip(OFFER_RAW_SCHEMA.fieldNames(), r))
        k = _clean(rec["id_offre"])
        if not k:
            continue
        key = (rec["departement"], k)
        runs, created = first.get(key, ([], []))
        runs.append(rec["run_date"])
        if rec["date_creation"] is not None:
            created.append(rec["date_creation"])
        first[key] = (runs, created)
    expected = {}
    for (dep, _), (runs, created) in first.items():
        delay = (min(runs) - min(created).date()).days if created else None
        expected[(dep, delay)] = expected.get((dep, delay), 0) + 1
    got = {(r["departement"], r["delai_jours"]): r["n_offres"] for r in history.publication_delays(_offers_df(spark)).collect()}
    assert got == expected
    assert got[("75", None)] == 1  # C3 has no creation time


def test_states_padded_with_a_tab_are_no_change(spark):
    rows = [("1", "A", "2024-11-01"), ("1", "A\t", "2024-12-01"), ("2", "A", "2024-11-01"), ("2", "\tF ", "2024-12-01")]
    sites = spark.createDataFrame(rows, "siret string, etat_administratif string, run_date string").selectExpr(
        "siret", "etat_administratif", "'62.01Z' nomenclature_activite_principale", "date(run_date) run_date"
    )
    assert [(r.siret, r.ancien_etat, r.nouvel_etat) for r in history.register_state_changes(sites).collect()] == [("2", "A", "F")]
